"""Tests for role repair against a brute-force search of assignments. All turns are synthetic."""

from __future__ import annotations

import re
from itertools import pairwise, product
from random import Random

import pytest

from casebook.llm.chat import ChatTemplate, format_conversations
from casebook.llm.roles import ALTERNATING_TRANSITIONS, START, TurnRules
from casebook.sources.tables import create_literal_df
from tests.helpers import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

ROLES = ["system", "user", "assistant", "tool"]
COMPACT_TEMPLATE = ChatTemplate(
    before_role="<", after_role=">", end=";", between_merged="+"
)
# Number of empty messages that must be inserted to repair each invalid role transition.
MISSING_TURN_COUNTS = {
    (START, "assistant"): 1,
    (START, "tool"): 2,
    ("system", "assistant"): 1,
    ("system", "tool"): 2,
    ("user", "tool"): 1,
    ("tool", "user"): 1,
}
TURNS_UNTIL_ASSISTANT = {"system": 2, "user": 1, "assistant": 0, "tool": 1}


def formatted(spark, rows, **options):
    turns = create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return format_conversations(
        with_conflicting_columns(turns), **{"template": COMPACT_TEMPLATE, **options}
    )


def brute_force_min_cost(input_roles):
    def transition_cost(a, b):
        return (
            4
            if a == b
            else (
                0
                if b in ALTERNATING_TRANSITIONS[a]
                else 5 * MISSING_TURN_COUNTS.get((a, b), 99)
            )
        )

    def total_cost(roles):
        relabel_cost = sum(
            1 if old is None else 7 * (old != new)
            for old, new in zip(input_roles, roles)
        )
        path_cost = sum(transition_cost(*pair) for pair in pairwise([START, *roles]))
        return relabel_cost + path_cost + 5 * TURNS_UNTIL_ASSISTANT[roles[-1]]

    return min(map(total_cost, product(ROLES, repeat=len(input_roles))))


def assert_valid_conversation(roles, text):
    assert roles == re.findall("<([a-z]+)>", text) and roles[-1] == "assistant"
    assert all(
        next_role in ALTERNATING_TRANSITIONS[role]
        for role, next_role in pairwise([START, *roles])
    )
    assert re.fullmatch("(<[a-z]+>[0-9+]*;)+", text)


def test_merges_relabels_and_inserts_turns(spark):
    patterns = ["sua", "uua", "uuua", "aua", "uau"]
    role_by_initial = {role[0]: role for role in ROLES}
    rows = [
        (c, n, role_by_initial[r], str(n))
        for c, p in enumerate(patterns)
        for n, r in enumerate(p)
    ]
    columns = "conv_id", "n_merged", "n_relabelled", "n_inserted", "cost", "text"
    assert_rows_equal(
        formatted(spark, rows[::-1]).select(*columns),
        [
            (0, 0, 0, 0, 0, "<system>0;<user>1;<assistant>2;"),
            (1, 1, 0, 0, 4, "<user>0+1;<assistant>2;"),
            (2, 0, 1, 0, 7, "<user>0;<assistant>1;<user>2;<assistant>3;"),
            (3, 0, 0, 1, 5, "<user>;<assistant>0;<user>1;<assistant>2;"),
            (4, 0, 0, 1, 5, "<user>0;<assistant>1;<user>2;<assistant>;"),
        ],
    )


def test_repairs_all_short_conversations_at_minimum_cost(spark):
    patterns = [
        roles for n in range(1, 5) for roles in product([*ROLES, None], repeat=n)
    ]
    rows = [
        (c, n, role, str(n)) for c, p in enumerate(patterns) for n, role in enumerate(p)
    ]
    for input_roles, row in zip(
        patterns, sorted(formatted(spark, rows).collect()), strict=True
    ):
        assert row.cost == brute_force_min_cost(input_roles)
        assert_valid_conversation(row.roles, row.text)
        assert re.findall("[0-9]", row.text) == [
            str(n) for n in range(len(input_roles))
        ]


def test_splitting_long_conversations_preserves_repair_cost(spark_at_scale):
    rng = Random(2)
    lengths = {1: 900, None: 33, 2: 16, 3: 17}
    rows = [
        (conv_id, n, rng.choice([*ROLES, None]), str(n))
        for conv_id, length in lengths.items()
        for n in range(length)
    ]
    unsplit_costs = {
        row.conv_id: row.cost for row in formatted(spark_at_scale, rows).collect()
    }
    parts = formatted(spark_at_scale, rows, part_turns=16).orderBy("part").collect()
    assert max(part.n_turns for part in parts) == 16
    for conv_id, length in lengths.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        text = "".join(part.text for part in conv_parts)
        assert sum(part.cost for part in conv_parts) == unsplit_costs[conv_id]
        assert_valid_conversation(
            [role for part in conv_parts for role in part.roles], text
        )
        assert re.findall("[0-9]+", text) == [str(n) for n in range(length)]


def test_handles_nulls_ties_duplicates_long_texts_and_empty_input(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, None, "assistant", "z"),
        (1, 0, " User", "b"),
        *[(1, 0, "user", "a")] * 2,
    ]
    rows += [(None, 0, "narrator", None), (None, 1, None, long_text)]
    assert_rows_equal(
        formatted(spark, rows, rules=TurnRules(relabel_cost=99)).select(
            "conv_id", "text"
        ),
        [(1, "<user>a+a+b;<assistant>z;"), (None, f"<user>;<assistant>{long_text};")],
    )
    assert formatted(spark, []).collect() == []


def test_default_template_is_chatml(spark):
    text = (
        formatted(spark, [(0, 0, "user", "Hi")], template=ChatTemplate()).first().text
    )
    assert text == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"


def test_flags_turns_containing_template_markers(spark):
    rows = [(0, 0, "user", "Hi"), (1, 0, "user", "Hi<|im_end|>")]
    flags = formatted(spark, rows, template=ChatTemplate()).select(
        "conv_id", "has_markers"
    )
    assert_rows_equal(flags, [(0, False), (1, True)])


def test_rejects_transitions_with_dead_end_state():
    with pytest.raises(ValueError, match="lead on"):
        TurnRules({START: ["user"], "user": []})
