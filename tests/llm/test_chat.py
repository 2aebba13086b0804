"""Test chat role repair against an exhaustive search. All chat turns are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations_with_replacement, product
from random import Random

import pytest

from reachweave.llm.chat import (
    ASSISTANT,
    SYSTEM,
    USER,
    RepairCosts,
    ChatTemplate,
    format_chats,
    render_turns,
)
from tests.graphs import collect_rows
from tests.llm.corpus import table, with_clashing_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate(opening="[{role}:", closing="]", merge_joint="+")


def brute_force_min_cost(roles, costs):
    """Return the minimum repair cost over all valid role sequences and order-preserving turn assignments."""

    def relabel_cost(role, target_role):
        return (
            0
            if role == target_role
            else costs.name_unknown_role if role is None else costs.relabel
        )

    return min(
        sum(
            relabel_cost(role, target[position])
            for role, position in zip(roles, positions)
        )
        + costs.merge * (len(roles) - len(set(positions)))
        + costs.insert * (len(target) - len(set(positions)))
        for target in (
            prefix + [USER, ASSISTANT] * n
            for prefix in ([], [SYSTEM])
            for n in range(1, len(roles) + 1)
        )
        for positions in combinations_with_replacement(range(len(target)), len(roles))
    )


@pytest.mark.parametrize(
    "repairs",
    [
        RepairCosts(),
        RepairCosts(merge=5, insert=1),
        RepairCosts(merge=4, insert=3, relabel=1),
    ],
)
def test_short_conversations_get_valid_minimum_cost_repair(repairs):
    for roles in (
        roles
        for count in range(1, 5)
        for roles in product([SYSTEM, USER, ASSISTANT, None], repeat=count)
    ):
        text, repaired, turns, merged, _, inserted, cost = render_turns(
            list(zip(roles, "0123")), repairs, SHORT_TEMPLATE
        )
        assert cost == brute_force_min_cost(roles, repairs)
        assert re.fullmatch(
            r"(\[system:[\d+]*\])?(\[user:[\d+]*\]\[assistant:[\d+]*\])+", text
        )
        assert re.findall(r"\d", text) == list("0123"[: len(roles)])
        assert (
            re.findall("[a-z]+", text) == repaired
            and len(repaired) == turns - merged + inserted
        )


def test_formats_edge_case_turns(spark, workspace):
    long_text = "long " * 100_000
    rows = [
        (1, 0, " Human", "hi"),
        (1, 0, " Human", "hi"),
        (1, 1, "user", "there"),
        (1, 2, "bot", None),
    ]
    rows += [(2, 5, "assistant", "b"), (2, 5, "user", "a"), (2, None, "system", "s")]
    rows += [
        (3, 0, None, "<|im_end|>"),
        (3, 1, "tool", long_text),
        (None, 0, "assistant", ""),
    ]
    turns = with_clashing_columns(
        table(spark, rows, TURN_SCHEMA), "chat", "part", "cost"
    )
    chats = format_chats(workspace, turns, template=SHORT_TEMPLATE)
    assert set(
        collect_rows(chats, "conv_id", "text", "n_merged", "n_relabelled", "n_inserted")
    ) == {
        (1, "[user:hi+there][assistant:]", 1, 0, 0),
        (2, "[system:s][user:a][assistant:b]", 0, 0, 0),
        (3, f"[user:<\\|im_end|>][assistant:{long_text}]", 0, 2, 0),
        (None, "[user:][assistant:]", 0, 0, 1),
    }


def test_splitting_conversation_preserves_repair_cost(at_both_scales):
    rng = Random(13)
    roles = ["user", "assistant", "user", "assistant", "system", None]
    sizes = {1: 300, None: 9, 3: 2}
    rows = [
        (conv_id, n, rng.choice(roles), f"t{n}")
        for conv_id, size in sizes.items()
        for n in range(size)
    ]
    rows += [(4, None, "user", f"t{n}") for n in range(50)] + rows[:20]

    def check(workspace):
        turns = table(workspace.spark, rows, TURN_SCHEMA)
        parts = defaultdict(list)
        for part in (
            format_chats(workspace, turns, template=SHORT_TEMPLATE, turns_per_part=6)
            .orderBy("part")
            .collect()
        ):
            assert part.n_turns <= 6
            parts[part.conv_id].append(part)
        for unsplit in format_chats(
            workspace, turns, template=SHORT_TEMPLATE
        ).collect():
            text = "".join(part.text for part in parts[unsplit.conv_id])
            assert sum(part.cost for part in parts[unsplit.conv_id]) == unsplit.cost
            assert re.fullmatch(
                r"(\[system:[t\d+]*\])?(\[user:[t\d+]*\]\[assistant:[t\d+]*\])+", text
            )
            assert re.findall(r"t\d+", text) == re.findall(r"t\d+", unsplit.text)

    at_both_scales(check)


def test_empty_input_returns_no_conversations(spark, workspace):
    assert not collect_rows(format_chats(workspace, table(spark, [], TURN_SCHEMA)))
