"""Column expressions for parsing and formatting edge-list lines (`line_text`).

A line is empty, a comment that starts with '#', or a data line. Lines are not trimmed before
classification. The first two fields of a data line are the edge's node ids; extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    contains,
    expr,
    isnull,
    lit,
    split_part,
    when,
)

TAB = "\t"

IS_EMPTY_LINE = "line_text = ''"
IS_COMMENT_LINE = "startswith(line_text, '#')"
IS_DATA_LINE = f"NOT ({IS_EMPTY_LINE} OR {IS_COMMENT_LINE})"

# ASCII digits with an optional sign and surrounding spaces. A cast alone is too permissive.
_NODE_ID_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def parse_node_id(position: int, delimiter: str = TAB) -> Column:
    """Parse the node id in the field at 1-based `position`; null if it is not a valid 64-bit integer."""
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    field = split_part("line_text", lit(delimiter), lit(position))
    return when(
        expr(IS_DATA_LINE) & field.rlike(_NODE_ID_PATTERN), field.try_cast("long")
    )


def get_malformed_reason(delimiter: str = TAB) -> Column:
    """Return the reason a line is malformed, or null if it is valid. Requires the parsed `src` and `dst` columns."""
    return (
        when(expr(f"NOT {IS_DATA_LINE} OR (src IS NOT NULL AND dst IS NOT NULL)"), None)
        .when(~contains("line_text", lit(delimiter)), "missing_field")
        .when(isnull("src"), "bad_src")
        .otherwise("bad_dst")
    )


def format_edge_line(delimiter: str = TAB) -> Column:
    """Format `src` and `dst` as a delimited edge-list line."""
    return concat_ws(delimiter, "src", "dst")
