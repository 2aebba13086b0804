"""Temporal operators on links and pairs: change logs, validity intervals and runs of consecutive snapshots.

A change event has `event_id`, `src`, `dst`, `event_time` and `is_up`, which is true for an added link and
false for a dropped one. A link's state is set by its latest event, ordered by time and then by id.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from reachweave.operators.questions import (
    SearchGraph,
    answer_requests,
    search_both_ends,
)
from reachweave.operators.relations import IS_VALID_PAIR, PAIR_COLUMNS
from reachweave.plans.joins import lookup
from reachweave.plans.workspace import Sized, aggregate

LINK_STATE_SCHEMA = "src bigint, dst bigint, is_up boolean, last_event_id bigint, changed_at timestamp_ntz"

_LATEST_EVENT_SQL = "max(struct(event_time, event_id, is_up))"


def filter_link_changes(events: DataFrame) -> DataFrame:
    """Keep add and drop events with non-null endpoints. Also supports streaming DataFrames."""
    changes = events.where(f"{IS_VALID_PAIR} AND change_kind IN ('add', 'drop')")
    return changes.selectExpr("*", "change_kind = 'add' AS is_up").drop("change_kind")


def get_latest_link_state(changes: DataFrame) -> DataFrame:
    """Return `is_up`, `last_event_id` and `changed_at` from the latest event for each link."""
    return aggregate(changes, PAIR_COLUMNS, f"{_LATEST_EVENT_SQL} AS last").selectExpr(
        "src",
        "dst",
        "last.is_up",
        "last.event_id AS last_event_id",
        "last.event_time AS changed_at",
    )


def build_validity_intervals(base_links: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the half-open intervals [`up_from`, `up_until`) during which each link exists.

    `base_links` holds the links that exist before any change; a null bound means unbounded. Each link's
    changes are sorted within hourly buckets and the buckets are then chained, so that a constantly
    flapping link is not sorted by a single task.
    """
    states = aggregate(
        changes, ["src", "dst", "event_time"], f"{_LATEST_EVENT_SQL}.is_up AS is_up"
    ).selectExpr("*", "to_date(event_time) AS day", "hour(event_time) AS hour")
    keys = ["src", "dst", "day", "hour"]
    buckets = aggregate(states, keys, "min(event_time) AS first_change")
    chained = buckets.selectExpr(
        *keys,
        "lead(first_change) OVER (PARTITION BY src, dst ORDER BY day, hour) AS later",
    )
    with_next_change = states.selectExpr(
        "*",
        f"lead(event_time) OVER (PARTITION BY {', '.join(keys)} ORDER BY event_time) AS next_change",
    )
    intervals = (
        with_next_change.where("is_up")
        .join(chained, keys)
        .selectExpr(
            "src",
            "dst",
            "event_time AS up_from",
            "coalesce(next_change, later) AS up_until",
        )
    )
    initial_states = aggregate(
        base_links.selectExpr("src", "dst", "NULL AS event_time").union(
            changes.select("src", "dst", "event_time")
        ),
        PAIR_COLUMNS,
        "max(event_time IS NULL) AS at_start",
        "min(event_time) AS up_until",
    )
    return intervals.union(
        initial_states.where("at_start").selectExpr(
            "src", "dst", "NULL AS up_from", "up_until"
        )
    )


def answer_as_of(requests: Sized, intervals: Sized) -> Sized:
    """Add `reachable` to requests with non-null endpoints, using the links valid as of each request's `asked_at`.

    Each timestamp needs its own search, but these searches stop at high-degree hubs. Unresolved requests
    then go through two time-independent searches: pairs connected by permanent links are always reachable,
    and pairs not connected by the union of all links never are. A full search runs only for requests
    whose path between hubs depends on the timestamp.
    """
    keys = [*PAIR_COLUMNS, "asked_at", "hop_limit"]
    graph = SearchGraph.of(intervals)
    validity_condition = (
        "coalesce(up_from <= asked_at, true) AND coalesce(asked_at < up_until, true)"
    )
    search = partial(
        search_both_ends, graph=graph, context=keys[2:], usable=validity_condition
    )
    with_hop_limit = requests.select(
        "*", f"coalesce(bigint(max_hops), {2**63 - 1}) AS hop_limit"
    )
    distinct_requests = with_hop_limit.select(*keys, "hop_limit AS max_hops").distinct()
    walks, hub_stops = search(distinct_requests)
    reachable = walks.select(*keys)
    if hub_stops:
        hub_requests = _crossings(lookup(hub_stops, walks, keys, "anti"), keys).save()
        permanent_links = intervals.where(
            "up_from IS NULL AND up_until IS NULL"
        ).select(*PAIR_COLUMNS)
        lower_bound = answer_requests(hub_requests, permanent_links).select(
            "question.*", "reachable"
        )
        lower_bound = lower_bound.save(open="count_if(NOT reachable)")
        reachable = reachable.union(lower_bound.where("reachable").select(*keys))
        if lower_bound.metrics["open"]:
            unresolved = lower_bound.where("NOT reachable").select(
                *keys, "hop_limit AS max_hops"
            )
            upper_bound = answer_requests(
                unresolved, intervals.select(*PAIR_COLUMNS).distinct().save()
            )
            remaining = upper_bound.where("reachable").select(*keys, "max_hops")
            reachable = reachable.union(
                search(remaining, stop_at_hubs=False).walks.select(*keys)
            )
    results = lookup(
        with_hop_limit, reachable.select("*", "true AS found"), keys, "left"
    )
    return results.select(*requests.df.columns, "found IS NOT NULL AS reachable")


def _crossings(hub_stops: Sized, keys: list[str]) -> Sized:
    """Build one request per `question`, between the highest-degree nodes its forward and backward searches reached."""
    hub_sql = "max(if({}, struct(edges, here, hops), NULL))".format
    return hub_stops.aggregate(
        keys, f"{hub_sql('NOT backward')} AS first", f"{hub_sql('backward')} AS last"
    ).select(
        f"struct({', '.join(keys)}) AS question",
        "coalesce(first.here, src) AS src",
        "coalesce(last.here, dst) AS dst",
        "hop_limit - coalesce(first.hops, 0) - coalesce(last.hops, 0) AS max_hops",
    )


def find_consecutive_runs(pairs: Sized, snapshots: DataFrame, id_col: str) -> DataFrame:
    """Return each pair's maximal runs of consecutive snapshots, from `first` to `last` (gaps and islands).

    `pairs` has a row for each snapshot that contains a pair. `snapshots` lists all snapshots,
    including empty ones; their ids may have gaps. Both windows hold one row per snapshot.
    """
    snapshot_ids = snapshots.select(id_col).distinct()
    ranked_ids = snapshot_ids.selectExpr(
        "*", f"row_number() OVER (ORDER BY {id_col}) AS place"
    )
    ranked_pairs = lookup(
        pairs.select(id_col, "src", "dst"), pairs.workspace.save(ranked_ids), [id_col]
    ).df
    runs = ranked_pairs.selectExpr(
        "*", "place - row_number() OVER (PARTITION BY src, dst ORDER BY place) AS run"
    )
    return aggregate(
        runs, ["src", "dst", "run"], f"min({id_col}) AS first", f"max({id_col}) AS last"
    ).drop("run")
