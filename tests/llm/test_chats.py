"""Tests for chat role repair, checked against exhaustive search. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import combinations_with_replacement, pairwise, product

import pytest

from shelfgauge.llm.chats import (
    NEXT_ROLES,
    START,
    ChatTemplate,
    RepairCosts,
    RoleRepair,
    format_chats,
)
from shelfgauge.llm.queries import formatted_chats
from tests.helpers import read_table, to_records, to_sorted_tuples
from tests.llm.corpus import with_clashing_columns

ROLES = ("system", "user", "assistant", "tool", None)
BRACKET_TEMPLATE = ChatTemplate("[{role}:", "]", "+")


def make_turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )


def is_valid_role_sequence(roles) -> bool:
    transitions = pairwise([START, *roles])
    return roles[-1] == "assistant" and all(
        next_role in NEXT_ROLES[role] for role, next_role in transitions
    )


VALID_ROLE_SEQUENCES = [
    roles
    for n in range(2, 8)
    for roles in product(ROLES[:4], repeat=n)
    if is_valid_role_sequence(roles)
]


def min_repair_cost(input_roles, costs: RepairCosts) -> int:
    """Return the minimum cost over all valid role sequences and order-preserving turn alignments."""
    return min(
        costs.merge * (len(input_roles) - len(set(positions)))
        + costs.insert * (len(valid_roles) - len(set(positions)))
        + sum(
            (
                costs.guess
                if role is None
                else costs.relabel * (role != valid_roles[position])
            )
            for role, position in zip(input_roles, positions)
        )
        for valid_roles in VALID_ROLE_SEQUENCES
        for positions in combinations_with_replacement(
            range(len(valid_roles)), len(input_roles)
        )
    )


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(5, 4, 2, 0), RepairCosts(7, 2, 3, 1)]
)
def test_repair_plan_has_minimum_cost(costs):
    repair = RoleRepair(costs)
    for input_roles in (roles for n in (1, 2, 3) for roles in product(ROLES, repeat=n)):
        steps = repair.plan(input_roles, START, None)
        total_cost = sum(step.cost for step in steps) + repair.ending_cost(
            steps[-1].role
        )
        assert total_cost == min_repair_cost(input_roles, costs), input_roles


def test_renders_each_repair_type(spark):
    chats = {
        "[system:0][user:1][assistant:2]": ["system", " Human", "GPT"],
        "[user:0+1][assistant:2]": ["user", "user", "assistant"],
        "[user:][assistant:0][user:1][assistant:]": ["assistant", "user"],
        "[user:0][assistant:1][user:2][assistant:3]": [
            "user",
            None,
            "system",
            "narrator",
        ],
    }
    rows = [
        (conv_id, turn, role, str(turn))
        for conv_id, roles in enumerate(chats.values())
        for turn, role in enumerate(roles)
    ]
    result_df = format_chats(make_turns(spark, rows[::-1]), template=BRACKET_TEMPLATE)
    expected_edits = [(0, 0, 0, 0), (1, 0, 0, 2), (0, 0, 2, 6), (0, 3, 0, 8)]
    columns = (
        "conv_id",
        "text",
        "n_merged",
        "n_relabelled",
        "n_inserted",
        "repair_cost",
    )
    assert to_sorted_tuples(result_df, *columns) == [
        (n, text, *expected_edits[n]) for n, text in enumerate(chats)
    ]


def test_edge_case_rows_sort_deterministically_and_loss_spans_cover_assistant_text(
    spark,
):
    answer = "🌾 " + "long " * 50_000
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, None, "system", None),
    ]
    rows += [(None, 2**62, "assistant", answer)] * 2
    (chat,) = format_chats(
        with_clashing_columns(make_turns(spark, rows), "part", "turns")
    ).collect()
    assert chat.text == (
        "<|im_start|>system\n<|im_end|>\n<|im_start|>user\na\n\nb<|im_end|>\n"
        f"<|im_start|>assistant\n{answer}<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [answer]
    assert format_chats(make_turns(spark, [])).isEmpty()


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(2)
    rows = [
        (conv_id, turn // 2, rng.choice(ROLES), f"<{turn}>")
        for conv_id, n_turns in ((1, 200), (None, 23), (3, 7), (4, 8))
        for turn in range(n_turns)
    ]

    def compute_totals(part_turns):
        parts_by_conv = defaultdict(list)
        for part in to_records(
            format_chats(make_turns(spark, rows + rows[:9]), part_turns=part_turns)
        ):
            assert part["n_turns"] <= part_turns
            parts_by_conv[part["conv_id"]].append(part)
        for parts in parts_by_conv.values():
            parts.sort(key=lambda part: part["part"])
            roles = [role for part in parts for role in part["roles"]]
            text = "".join(part["text"] for part in parts)
            assert is_valid_role_sequence(roles)
            assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(roles)
        metrics = ("n_turns", "repair_cost")
        return {
            key: [sum(p[metric] for p in parts) for metric in metrics]
            for key, parts in parts_by_conv.items()
        }

    assert compute_totals(7) == compute_totals(1_000)


def test_sample_conversations_have_valid_roles_and_preserve_text(spark, small_tables):
    chats = {
        row["conv_id"]: row for row in to_records(formatted_chats(spark, small_tables))
    }
    assert all(is_valid_role_sequence(chat["roles"]) for chat in chats.values())
    for turn in read_table(small_tables, "conversations"):
        assert turn["text"] in chats[turn["conv_id"]]["text"]
