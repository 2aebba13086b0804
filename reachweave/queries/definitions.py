"""Common table expressions (CTEs) shared by the reference SQL of several queries."""


def edges_cte(table: str) -> str:
    """Build the `edges` and `nodes` CTEs from the distinct non-null edges in `table`."""
    return f"""
edges AS (SELECT DISTINCT src, dst FROM {table} WHERE src IS NOT NULL AND dst IS NOT NULL),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)"""


def shortest_paths_cte(
    cte_name: str = "pairs", edges: str = "edges", graph: str = "0"
) -> str:
    """Build a CTE for the transitive closure of `edges` with minimum `hops`; `graph` is the graph id expression."""
    return f"""
{cte_name}(graph, src, dst, hops) USING KEY (graph, src, dst) AS (
    SELECT {graph}, src, dst, 1::BIGINT FROM {edges}
    UNION ALL
    SELECT DISTINCT p.graph, p.src, e.dst, p.hops + 1
    FROM {cte_name} p JOIN (SELECT {graph} AS graph, src, dst FROM {edges}) e ON e.graph = p.graph AND e.src = p.dst
    ANTI JOIN recurring.{cte_name} k ON k.graph = p.graph AND k.src = p.src AND k.dst = e.dst)"""


def data_lines_cte(table: str, cte_name: str = "data_lines") -> str:
    """Build a CTE of the deduplicated data lines in `table`, parsing `src` and `dst` as integers (null if invalid)."""

    def parse_node_id_sql(position: int) -> str:
        field = f"split_part(line_text, chr(9), {position})"
        return f"CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({field}) AS BIGINT) END"

    return f"""
{cte_name} AS (
    SELECT DISTINCT *, {parse_node_id_sql(1)} AS src, {parse_node_id_sql(2)} AS dst
    FROM {table} WHERE line_text <> '' AND NOT starts_with(line_text, '#'))"""


def listed(cte_name: str, list_name: str) -> str:
    return f"""
{cte_name} AS (SELECT DISTINCT peer_id AS node FROM watch_list WHERE list_name = '{list_name}' AND peer_id IS NOT NULL)"""


PEER_EDGES = f"WITH RECURSIVE {edges_cte('peer_links')}"
PEER_CLOSURE = f"{PEER_EDGES}, {shortest_paths_cte()}"
RELAY_CLOSURE = f"WITH RECURSIVE {edges_cte('relay_links')}, {shortest_paths_cte()}"
ORIGINS = listed("origins", "origin")

DOUBLING_ROUND = "ceil(log2(hops))::BIGINT"

CHANGES = """
changes AS (
    SELECT DISTINCT *, change_kind = 'add' AS is_up FROM link_events
    WHERE src IS NOT NULL AND dst IS NOT NULL AND change_kind IN ('add', 'drop')),
deciding AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1)"""

CHANGED_NETWORK = f"""{CHANGES},
start_edges AS (
    SELECT DISTINCT src, dst FROM peer_links WHERE src IS NOT NULL AND dst IS NOT NULL
    QUALIFY crawl_no = max(crawl_no) OVER ()),
final_edges AS (
    SELECT src, dst FROM start_edges ANTI JOIN deciding USING (src, dst)
    UNION SELECT src, dst FROM deciding WHERE is_up)"""
