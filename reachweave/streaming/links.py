"""Streaming jobs for link state, hourly counts and two-hop routes. All consume link events.

Results are the same even if events are late, duplicated or out of order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reachweave.operators.relations import PAIR_COLUMNS
from reachweave.operators.timeline import (
    LINK_STATE_SCHEMA,
    get_latest_link_state,
    filter_link_changes,
)
from reachweave.plans.joins import join, lookup, prefilter_by_keys
from reachweave.plans.workspace import Sized, Workspace, aggregate
from reachweave.sources.store import Table
from reachweave.streaming.job import StreamJob
from reachweave.streaming.repeats import (
    filter_to_batch_time_range,
    truncate_to_hour_sql,
    save_with_time_range,
    unseen,
)


class LinkState(StreamJob):
    """Maintains `links`: whether each link is up, according to its latest event by event time.

    The table merges in event order rather than arrival order, so upserts need not read existing rows.
    """

    TABLES = {
        "links": Table(
            LINK_STATE_SCHEMA,
            keys=PAIR_COLUMNS,
            merge={
                "is_up": "max(struct(changed_at, last_event_id, is_up)).is_up",
                "last_event_id": "max(struct(changed_at, last_event_id, is_up)).last_event_id",
                "changed_at": "max(changed_at)",
            },
        )
    }

    def changes(
        self, batch: DataFrame, workspace: Workspace
    ) -> Mapping[str, DataFrame]:
        return {"links": get_latest_link_state(filter_link_changes(batch))}


class HourlyLinkCounts(StreamJob):
    """Maintains `hours`: counts of adds, drops, new edges and late events per event-time hour.

    An edge counts as new in the hour of its earliest add. If an even earlier add arrives, the count
    is retracted from the previously recorded hour and added to the correct one.
    """

    COUNTS = ("adds", "drops", "new_edges", "late_events")
    TABLES = {
        "hours": Table(
            "hour_start timestamp_ntz, adds bigint, drops bigint, new_edges bigint, late_events bigint",
            keys=["hour_start"],
            merge={name: f"sum({name})" for name in COUNTS},
        ),
        "first_adds": Table(
            "src bigint, dst bigint, added_at timestamp_ntz", keys=PAIR_COLUMNS
        ),
        "events": Table("event_id bigint, event_time timestamp_ntz"),
    }

    def changes(
        self, batch: DataFrame, workspace: Workspace
    ) -> Mapping[str, DataFrame]:
        batch_events = save_with_time_range(
            workspace, filter_link_changes(batch).distinct(), "event_time"
        )
        new_events = unseen(
            batch_events, self.store.read("events", workspace), "event_id", "event_time"
        )

        first_adds = batch_events.where("is_up").aggregate(
            PAIR_COLUMNS, "min(event_time) AS added_at"
        )
        stored_first_adds = prefilter_by_keys(
            self.store.read("first_adds", workspace), batch_events, PAIR_COLUMNS
        ).rename(added_at="stored_at")
        first_add_updates = (
            lookup(first_adds, stored_first_adds, PAIR_COLUMNS, "left")
            .where("stored_at IS NULL OR added_at < stored_at")
            .save()
            .df
        )

        event_counts = new_events.df.selectExpr(
            "event_time AS moment",
            "int(is_up) AS adds",
            "int(NOT is_up) AS drops",
            "int(logged_at > event_time + INTERVAL 1 HOUR) AS late_events",
        )
        new_edge_deltas = first_add_updates.selectExpr(
            "stack(2, added_at, 1, stored_at, -1) AS (moment, new_edges)"
        ).dropna()
        hourly_counts = aggregate(
            event_counts.unionByName(
                new_edge_deltas, allowMissingColumns=True
            ).selectExpr("*", f"{truncate_to_hour_sql('moment')} AS hour_start"),
            ["hour_start"],
            *(f"coalesce(sum({name}), 0) AS {name}" for name in self.COUNTS),
        )
        return {
            "hours": hourly_counts,
            "first_adds": first_add_updates,
            "events": new_events.df,
        }


class TwoHopRoutes(StreamJob):
    """Maintains `routes`: pairs of add events that form a walk, the second at most `seconds` after the first.

    Each batch is joined with itself and with the stored adds near its time range. The join key includes
    a time bucket, so an add at a high-degree node is compared only with adds in the same or next bucket.
    """

    TABLES = {
        "routes": Table(
            "first_event_id bigint, second_event_id bigint, src bigint, via bigint, dst bigint"
        ),
        "adds": Table(
            "event_id bigint, src bigint, dst bigint, event_time timestamp_ntz"
        ),
    }

    def __init__(self, spark: SparkSession, path: str, seconds: int = 600):
        if seconds < 1:
            raise ValueError("seconds must be at least 1")
        super().__init__(spark, path)
        self._seconds = seconds

    def changes(
        self, batch: DataFrame, workspace: Workspace
    ) -> Mapping[str, DataFrame]:
        adds = (
            filter_link_changes(batch)
            .where("is_up")
            .select("event_id", *PAIR_COLUMNS, "event_time")
            .distinct()
        )
        batch_adds = save_with_time_range(workspace, adds, "event_time")
        stored_adds = filter_to_batch_time_range(
            self.store.read("adds", workspace), batch_adds, "event_time", self._seconds
        )
        new_adds = unseen(batch_adds, stored_adds, "event_id", "event_time")
        routes = self._routes(new_adds, stored_adds.union(new_adds)).union(
            self._routes(stored_adds, new_adds)
        )
        return {"routes": routes, "adds": new_adds.df}

    def _routes(self, left: Sized, right: Sized) -> DataFrame:
        bucket_expr = f"((event_time - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL {self._seconds} SECONDS)"
        first_hops = left.select(
            "event_id AS first_event_id", "src", "dst AS via", "event_time"
        )
        first_hops = first_hops.select("*", f"{bucket_expr} AS slot").union(
            first_hops.select("*", f"{bucket_expr} + 1 AS slot")
        )
        second_hops = right.select(
            "event_id AS second_event_id",
            "src AS via",
            "dst",
            "event_time AS later",
            f"{bucket_expr} AS slot",
        )
        within_window = f"later BETWEEN event_time AND event_time + INTERVAL {self._seconds} SECONDS"
        routes = join(first_hops, second_hops, ["via", "slot"]).where(
            f"first_event_id <> second_event_id AND {within_window}"
        )
        return routes.select("first_event_id", "second_event_id", "src", "via", "dst")
