"""Repair conversation role sequences at minimum cost and render them for training.

A valid conversation is an optional system turn followed by one or more user/assistant turn pairs.
This is modelled as a state machine whose state is the last role. Each input turn is kept, merged
into the previous turn, or relabelled, possibly after inserting empty turns. The minimum transition
costs form a 4 x 4 matrix per turn, and dynamic programming over those matrices finds the
minimum-cost repair.

The matrices of consecutive turns can be combined with a min-plus product. Very long conversations
are therefore split into parts that are reduced in parallel, and only the per-part matrices are
needed to resolve the states at part boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    inline,
    lit,
    lower,
    make_valid_utf8,
    struct,
    trim,
    udf,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reachweave.llm.tables import join_lookup_table
from reachweave.plans.joins import lookup
from reachweave.plans.workspace import Sized, Workspace, aggregate

TURNS_PER_PART = 1_024

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}

# Names used for the three roles in chat logs.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human"),
    ASSISTANT: ("assistant", "bot", "model"),
}

_DEFAULT_BOUNDARY_EXPRS = (f"{START} AS entry", "int(NULL) AS leaving")

_RESULT_SCHEMA = (
    "text string, roles array<string>, n_turns bigint, n_merged bigint, n_relabelled bigint, n_inserted bigint, "
    "cost double"
)


class ChatTemplate(NamedTuple):
    """Format for rendering turns. `marker` is escaped in turn text to prevent injection of fake turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    merge_joint: str = "\n\n"
    marker: str = "<|"
    escaped_marker: str = "<\\|"


class RepairAction(NamedTuple):
    """The action applied to one input turn, and the roles of any empty turns inserted before it."""

    cost: float
    action: str
    inserted: tuple[int, ...] = ()


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair. The defaults prefer a single merge or insertion to relabelling a known role."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0
    name_unknown_role: float = 0.5

    def move(self, role: int | None, from_state: int, to_state: int) -> RepairAction:
        """Return the minimum-cost action for a turn of `role` to transition from `from_state` to `to_state`."""
        label_cost = (
            0.0
            if role == to_state
            else self.name_unknown_role if role is None else self.relabel
        )
        options = [RepairAction(np.inf, "")]
        if from_state == to_state != START:
            options.append(RepairAction(label_cost + self.merge, "merge"))
        if (inserted := _find_shortest_role_path(from_state, to_state)) is not None:
            options.append(
                RepairAction(label_cost + self.insert * len(inserted), "add", inserted)
            )
        return min(options)

    def ending(self, state: int) -> tuple[int, ...]:
        """Return the roles of the empty turns needed to complete a conversation from `state`."""
        return (
            ()
            if state == ASSISTANT
            else (*_find_shortest_role_path(state, ASSISTANT), ASSISTANT)
        )

    @cached_property
    def matrices(self) -> dict[int | None, np.ndarray]:
        return {
            role: np.array(
                [[self.move(role, src, dst).cost for dst in STATES] for src in STATES]
            )
            for role in (*ROLES, None)
        }

    def cheapest_states(
        self, matrices: Sequence[np.ndarray], entry_state: int, exit_state: int | None
    ) -> list[int]:
        """Return the minimum-cost state path, including both ends. An `exit_state` of None ends the conversation."""
        costs = np.where(np.array(STATES) == entry_state, 0, np.inf)
        backpointers = []
        for matrix in matrices:
            totals = costs[:, None] + matrix
            backpointers.append(totals.argmin(axis=0))
            costs = totals.min(axis=0)
        if exit_state is None:
            exit_state = int(
                np.argmin(
                    costs + [self.insert * len(self.ending(state)) for state in STATES]
                )
            )
        states = [exit_state]
        for predecessors in reversed(backpointers):
            states.append(int(predecessors[states[-1]]))
        return states[::-1]


def format_chats(
    workspace: Workspace,
    turns: DataFrame,
    repairs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render the conversations in `turns` (conv_id, turn, role, text).

    Returns conv_id, `part`, the rendered `text`, the `roles` of the turns that start in it, the counts of
    input, merged, relabelled and inserted turns, and the `cost`. Each conversation produces one row
    unless it exceeds `turns_per_part` turns. In that case, concatenate its texts in `part` order; the
    repair is still optimal for the whole conversation.

    Input rows are deduplicated. Turns are ordered by `turn`, nulls first, with ties broken by role and
    then by text hash. Null text is treated as empty. A null or unknown role is inferred and counts as
    relabelled. Turns with a null conv_id form one conversation. Other columns are ignored.
    """
    if turns_per_part < 2:
        raise ValueError("turns_per_part must be at least 2")
    role_name = lower(trim("role"))
    role = coalesce(
        *(
            when(role_name.isin(*aliases), state)
            for state, aliases in ROLE_ALIASES.items()
        )
    )
    text = coalesce(make_valid_utf8("text"), lit(""))
    keyed = turns.select(
        struct("conv_id").alias("chat"), "turn", role.alias("role"), text.alias("text")
    )
    keyed = keyed.withColumn("digest", xxhash64("text"))
    long_chats = workspace.save(
        keyed.groupBy("chat").count().where(f"count > {turns_per_part}").select("chat")
    )
    short_chat_turns = (
        join_lookup_table(keyed, long_chats, ["chat"], "anti", skewed=True)
        if long_chats.rows
        else keyed
    )
    parts = _collect_turns(short_chat_turns, ["chat"]).selectExpr(
        "chat", "0L AS part", "turns", *_DEFAULT_BOUNDARY_EXPRS
    )
    if long_chats.rows:
        long_chat_turns = join_lookup_table(
            keyed, long_chats, ["chat"], "semi", skewed=True
        )
        parts = parts.unionByName(
            _split_long_chats(workspace, long_chat_turns, repairs, turns_per_part)
        )
    render_input = parts.select("chat.conv_id", "part", "turns", "entry", "leaving")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    render_batches = partial(
        _render_batches, repairs, template, to_arrow_type(result_schema)
    )
    return render_input.mapInArrow(
        render_batches, StructType([*render_input.schema[:2], *result_schema])
    )


def render_turns(
    turns: Sequence[tuple[int | None, str]],
    repairs: RepairCosts,
    template: ChatTemplate,
    entry_state: int = START,
    exit_state: int | None = None,
) -> tuple:
    """Repair and render consecutive turns (role, text), returning the result columns of `format_chats`."""
    states = repairs.cheapest_states(
        [repairs.matrices[role] for role, _ in turns], entry_state, exit_state
    )
    fragments, roles, stats = [], [], Counter()

    def start_turn(role: int) -> None:
        if roles or entry_state != START:
            fragments.append(template.closing)
        fragments.append(template.opening.format(role=ROLES[role]))
        roles.append(ROLES[role])

    for (role, text), from_state, to_state in zip(turns, states, states[1:]):
        repair = repairs.move(role, from_state, to_state)
        for inserted_role in repair.inserted:
            start_turn(inserted_role)
        if repair.action == "merge":
            fragments.append(template.merge_joint)
        else:
            start_turn(to_state)
        fragments.append(text.replace(template.marker, template.escaped_marker))
        stats.update(cost=repair.cost, inserted=len(repair.inserted))
        stats.update(merged=repair.action == "merge", relabelled=role != to_state)
    if exit_state is None:
        for inserted_role in repairs.ending(states[-1]):
            start_turn(inserted_role)
            stats.update(cost=repairs.insert, inserted=1)
        fragments.append(template.closing)
    return (
        "".join(fragments),
        roles,
        len(turns),
        stats["merged"],
        stats["relabelled"],
        stats["inserted"],
        stats["cost"],
    )


def _find_shortest_role_path(from_state: int, to_state: int) -> tuple[int, ...] | None:
    """Return the intermediate roles on the shortest path to `to_state`, or None if it is unreachable."""
    paths: list[tuple[int, ...]] = [()]
    for path in paths:
        allowed = ALLOWED_TRANSITIONS[path[-1] if path else from_state]
        if to_state in allowed:
            return path
        paths += [(*path, role) for role in allowed if role not in path]
    return None


def _collect_turns(turns: DataFrame, keys: list[str]) -> DataFrame:
    """Collect sorted, distinct turns per key. Repartition first to avoid many small partial-aggregation lists."""
    sorted_turns_expr = (
        "sort_array(collect_set(struct(turn, role, digest, text))) AS turns"
    )
    return aggregate(turns.repartition(*keys), keys, sorted_turns_expr)


def _render_batches(
    repairs: RepairCosts,
    template: ChatTemplate,
    kind: pa.StructType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rendered = []
        for turns, entry_state, exit_state in zip(
            batch["turns"], batch["entry"].to_pylist(), batch["leaving"].to_pylist()
        ):
            messages = [(turn["role"], turn["text"]) for turn in turns.as_py()]
            rendered.append(
                render_turns(messages, repairs, template, entry_state, exit_state)
            )
        columns = [batch["conv_id"], batch["part"], *pa.array(rendered, kind).flatten()]
        yield pa.record_batch(columns, names=["conv_id", "part", *kind.names])


def _min_plus_product(matrices: Sequence) -> list[float]:
    """Return the min-plus product of the cost matrices as a flat list."""
    square_matrices = (
        np.reshape(matrix, (len(STATES), len(STATES))) for matrix in matrices
    )
    return (
        reduce(
            lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), square_matrices
        )
        .ravel()
        .tolist()
    )


def _split_long_chats(
    workspace: Workspace, turns: DataFrame, repairs: RepairCosts, part_size: int
) -> DataFrame:
    """Split conversations into parts using a distributed sort, which works even if all turn numbers are equal."""
    ordered = turns.distinct().orderBy("chat", "turn", "role", "digest")
    numbered = workspace.save(
        ordered.withColumn(
            "part", expr(f"monotonically_increasing_id() DIV {part_size}")
        )
    )
    parts = workspace.save(_collect_turns(numbered.df, ["chat", "part"]))
    matrix_udf = udf(
        lambda roles: _min_plus_product([repairs.matrices[role] for role in roles]),
        "array<double>",
    )
    steps = workspace.save(
        parts.df.select("chat", "part", matrix_udf("turns.role").alias("matrix"))
    )
    return lookup(
        parts, _compute_boundary_states(steps, repairs, part_size), ["chat", "part"]
    ).df


def _compute_boundary_states(
    steps: Sized, repairs: RepairCosts, block_size: int
) -> Sized:
    """Return the `entry` and `leaving` states of each step (chat, part, matrix) on its chat's minimum-cost path.

    Steps are recursively combined into larger blocks until each conversation is a single block.
    """
    workspace = steps.workspace
    max_steps = (
        steps.aggregate(["chat"], "count(1) AS steps").df.agg(F.max("steps")).first()[0]
    )
    block_expr = f"part DIV {block_size}" if max_steps > block_size else "0L"
    blocks = steps.select("*", f"{block_expr} AS block").aggregate(
        ["chat", "block"], "sort_array(collect_list(struct(part, matrix))) AS steps"
    )
    if max_steps > block_size:
        product_udf = udf(_min_plus_product, "array<double>", useArrow=False)
        combined = blocks.df.select("chat", "block", product_udf("steps.matrix"))
        block_states = _compute_boundary_states(
            workspace.save(combined.toDF("chat", "part", "matrix")), repairs, block_size
        )
        blocks = lookup(blocks, block_states.rename(part="block"), ["chat", "block"])
    else:
        blocks = blocks.select("*", *_DEFAULT_BOUNDARY_EXPRS)

    @udf("array<struct<part: bigint, entry: int, leaving: int>>")
    def resolve_boundaries(block_steps, entry_state, exit_state):
        matrices = [
            np.reshape(step.matrix, (len(STATES), len(STATES))) for step in block_steps
        ]
        states = [
            *repairs.cheapest_states(matrices, entry_state, exit_state)[:-1],
            exit_state,
        ]
        return [
            (step.part, *boundaries)
            for step, *boundaries in zip(block_steps, states, states[1:])
        ]

    return workspace.save(
        blocks.df.select(
            "chat", inline(resolve_boundaries("steps", "entry", "leaving"))
        )
    )
