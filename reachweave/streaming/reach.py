"""Streaming jobs that maintain or query reachability."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from reachweave.operators.condensation import Condensation
from reachweave.operators.hub_index import HubIndex, ask_index, build_index
from reachweave.operators.maintenance import extend_closure, compute_hop_changes
from reachweave.operators.questions import SearchGraph, answer_requests
from reachweave.operators.relations import IS_VALID_PAIR, PAIR_COLUMNS, distinct_edges
from reachweave.operators.search import min_hops_from_origins
from reachweave.operators.timeline import (
    LINK_STATE_SCHEMA,
    get_latest_link_state,
    filter_link_changes,
)
from reachweave.plans.joins import lookup, prefilter_by_keys, upsert_rows
from reachweave.plans.workspace import Sized, Workspace, aggregate
from reachweave.sources.store import Table
from reachweave.streaming.job import StreamJob
from reachweave.streaming.repeats import (
    truncate_to_hour_sql,
    save_with_time_range,
    unseen,
)


class ClosureGrowth(StreamJob):
    """Maintains `pairs`: the transitive closure of all links added so far.

    Consumes link events. `since` is the time a pair became reachable; a late add can insert pairs
    and backdate existing ones. The relevant `links` are stored in a separate table so that
    searches do not scan `pairs`.
    """

    TABLES = {
        "pairs": Table(
            "src bigint, dst bigint, since timestamp_ntz",
            keys=PAIR_COLUMNS,
            read_by=PAIR_COLUMNS,
        ),
        "links": Table(
            "src bigint, dst bigint, since timestamp_ntz",
            keys=PAIR_COLUMNS,
            read_by=["src"],
        ),
    }

    def changes(
        self, batch: DataFrame, workspace: Workspace
    ) -> Mapping[str, DataFrame]:
        added_links = workspace.save(
            aggregate(
                filter_link_changes(batch).where("is_up"),
                PAIR_COLUMNS,
                "min(event_time) AS since",
            )
        )
        if not added_links.rows:
            return {}
        pairs, links = extend_closure(
            self.store.read("pairs", workspace),
            self.store.read("links", workspace),
            added_links,
        )
        return {"pairs": pairs.df, "links": links.df}


class OriginReach(StreamJob):
    """Maintains `reach`: the nodes currently reachable from the origins, with their minimum hop counts.

    Consumes link events and stores the state of every link in `links`.
    """

    NEEDS_BEGINNING = True
    TABLES = {
        "reach": Table(
            "node bigint, hops bigint",
            keys=["node"],
            alive="hops IS NOT NULL",
            read_by=["node"],
        ),
        "links": Table(LINK_STATE_SCHEMA, keys=PAIR_COLUMNS, read_by=PAIR_COLUMNS),
        "origins": Table("node bigint"),
    }

    def begin(self, links: DataFrame, origins: DataFrame) -> OriginReach:
        """Store the initial links and the nodes reachable from `origins` (`node`). No-op if already initialized."""
        if not self.store.version:
            with Workspace(self.spark) as workspace:
                edges = distinct_edges(workspace, links)
                origin_nodes = workspace.save(
                    origins.selectExpr("bigint(node)").dropna().distinct()
                )
                link_states = edges.df.selectExpr(
                    "*", "true AS is_up", "NULL AS last_event_id", "NULL AS changed_at"
                )
                reach = min_hops_from_origins(origin_nodes, edges).df
                self.store.commit(
                    {"reach": reach, "links": link_states, "origins": origin_nodes.df},
                    begun=True,
                )
        return self

    def changes(
        self, batch: DataFrame, workspace: Workspace
    ) -> Mapping[str, DataFrame]:
        reach, links, origins = (
            self.store.read(name, workspace) for name in ("reach", "links", "origins")
        )
        latest_states = workspace.save(
            get_latest_link_state(filter_link_changes(batch))
        )
        order_expr = "struct(changed_at, last_event_id)"
        stored_states = prefilter_by_keys(links, latest_states, PAIR_COLUMNS).select(
            *PAIR_COLUMNS, "is_up AS was_up", f"{order_expr} AS decided_by"
        )
        link_updates = lookup(latest_states, stored_states, PAIR_COLUMNS, "left").where(
            f"decided_by IS NULL OR {order_expr} > decided_by"
        )
        link_updates = link_updates.select(
            *latest_states.df.columns, "is_up <> coalesce(was_up, false) AS flipped"
        )
        link_updates = link_updates.save(flipped="count_if(flipped)")
        state_changes = link_updates.where(
            "flipped", rows=link_updates.metrics["flipped"]
        ).select(*PAIR_COLUMNS, "is_up")
        if not state_changes.rows:
            return {"links": link_updates.df}
        edges = (
            upsert_rows(
                links.select(*PAIR_COLUMNS, "is_up"), state_changes, PAIR_COLUMNS
            )
            .where("is_up")
            .select(*PAIR_COLUMNS)
        )
        hop_changes = compute_hop_changes(reach, origins, edges, state_changes)
        return {
            "links": link_updates.df,
            "reach": hop_changes.selectExpr("node", "new_hops AS hops"),
        }


class RequestAnswers(StreamJob):
    """Answers a stream of reachability requests, maintaining `answers` and hourly totals in `hours`.

    The stored hub index determines whether a walk exists. Only reachable requests with a hop limit
    need a search of the stored graph, so `hops` is populated only for those.
    """

    NEEDS_BEGINNING = True
    OUTCOMES = {
        "reachable": "reachable",
        "unreachable": "NOT reachable",
        "invalid": "reachable IS NULL",
    }
    TABLES = {
        "members": Table(
            "node bigint, component bigint, cyclic boolean", read_by=["node"]
        ),
        "hubs": Table(
            "component bigint, outgoing boolean, hub bigint", read_by=["component"]
        ),
        "degrees": Table(
            "node bigint, out_degree bigint, in_degree bigint", read_by=["node"]
        ),
        "arcs": Table(
            "backward boolean, here bigint, there bigint, edges_there bigint",
            read_by=["here"],
        ),
        "answers": Table(
            "request_id bigint, asked_at timestamp_ntz, reachable boolean, hops bigint"
        ),
        "hours": Table(
            "hour_start timestamp_ntz, reachable bigint, unreachable bigint, invalid bigint",
            keys=["hour_start"],
            merge={name: f"sum({name})" for name in OUTCOMES},
        ),
    }

    def begin(self, links: DataFrame) -> RequestAnswers:
        """Build and store the index and graph used to answer all requests. No-op if already initialized."""
        if not self.store.version:
            with Workspace(self.spark) as workspace:
                edges = distinct_edges(workspace, links)
                (members, hubs), graph = build_index(
                    Condensation(edges)
                ), SearchGraph.of(edges)
                tables = {
                    "members": members.df,
                    "hubs": hubs.df,
                    "degrees": graph.degrees.df,
                    "arcs": graph.arcs.df,
                }
                self.store.commit(tables, begun=True)
        return self

    def changes(
        self, batch: DataFrame, workspace: Workspace
    ) -> Mapping[str, DataFrame]:
        batch_requests = save_with_time_range(workspace, batch.distinct(), "asked_at")
        new_requests = unseen(
            batch_requests,
            self.store.read("answers", workspace),
            "request_id",
            "asked_at",
        )
        answers = self._answer(new_requests).df
        hourly_counts = aggregate(
            answers.selectExpr(
                f"{truncate_to_hour_sql('asked_at')} AS hour_start", "reachable"
            ),
            ["hour_start"],
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in self.OUTCOMES.items()
            ),
        )
        return {"answers": answers, "hours": hourly_counts}

    def _answer(self, requests: Sized) -> Sized:
        read_table = partial(self.store.read, workspace=requests.workspace)
        index = HubIndex(read_table("members"), read_table("hubs"))
        needs_search = "reachable AND max_hops IS NOT NULL"
        index_results = ask_index(index, requests).save(
            limited=f"count_if({needs_search})"
        )
        answers = index_results.where(f"NOT ({needs_search})").select(
            *requests.df.columns,
            f"if({IS_VALID_PAIR}, reachable, NULL) AS reachable",
            "bigint(NULL) AS hops",
        )
        hop_limited_requests = index_results.where(
            needs_search, rows=index_results.metrics["limited"]
        ).select(*requests.df.columns)
        if not hop_limited_requests.rows:
            return answers
        return answers.union(
            answer_requests(
                hop_limited_requests,
                SearchGraph(read_table("degrees"), read_table("arcs"), index),
            )
        ).save()
