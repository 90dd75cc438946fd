"""Tests that conversation repair matches an exhaustive edit search, using synthetic chat turns."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from shelfmate.llm.queries import build_repair_report
from shelfmate.llm.repair import repair_conversations
from shelfmate.llm.repair_grammar import ParseChart, EditCosts, min_cost_repair
from shelfmate.llm.turns import Stretches
from shelfmate.session import HOT_KEY_ROWS
from tests.helpers import fail_first_task_attempt, rows, table
from tests.llm.conversations import (
    TURNS_SCHEMA,
    find_min_cost_edits,
    in_order,
    generate_turns,
    repair_conversation,
    sha256,
)
from tests.llm.helpers import make_df_with_conflicting_columns

SYMBOLS = "suaoSUAOx"


def parse(symbols, costs=EditCosts()):
    return min_cost_repair(ParseChart(costs).parse(symbols))


def enumerate_repairs(symbols, costs):
    """Yield (cost, edits) for every valid repair with up to two insertions per gap."""
    insertions = [
        (costs.insert * len(inserted), "I" * len(inserted), inserted)
        for inserted in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for symbol in symbols:
        penalty = costs.truncated * symbol.isupper()
        keep_options = [
            (penalty, "K", symbol.lower()),
            *((penalty + costs.rerole, "R", role) for role in "ua"),
        ]
        choices += [
            [(costs.delete, "D", ""), *(keep_options if symbol != "x" else [])],
            insertions,
        ]
    for edit_costs, edits, roles in (
        zip(*candidate) for candidate in product(*choices)
    ):
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(edit_costs), "".join(edits)


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(2, 2, insert=1, truncated=0)])
def test_chart_parser_finds_min_cost_repair(costs):
    short_inputs = [
        "".join(chars)
        for length in range(3)
        for chars in product(SYMBOLS, repeat=length)
    ]
    for symbols in [*short_inputs, "sua", "uuu", "sss", "aUx", "SAo", "xsA"]:
        assert parse(symbols, costs) == min(enumerate_repairs(symbols, costs))


def test_spans_longer_than_chart_match_reference():
    rng = random.Random(0)
    chart = ParseChart(EditCosts())
    for length in [*range(4, 45), 400] * 10:
        symbols = "".join(rng.choices("ua" * 3 + SYMBOLS, k=length))
        faults = [
            "blank" if s == "x" else "truncated" if s.isupper() else None
            for s in symbols
        ]
        assert (
            min_cost_repair(chart.parse(symbols))
            == find_min_cost_edits(symbols.lower(), faults)[:2]
        )


@pytest.mark.parametrize(
    "symbols, repair",
    [
        ("suaua", (0, "KKKKK")),
        ("u", (3, "KI")),
        ("a", (3, "IK")),
        ("s", (4, "D")),
        ("uu", (3, "KR")),
        ("uaU", (4, "KKD")),
        ("uxua", (7, "KDIKK")),
    ],
)
def test_repairs_match_expected_cost_and_edits(symbols, repair):
    assert parse(symbols) == repair


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_edge_case_repairs_match_reference(session):
    records = generate_turns()
    repair = repair_conversations(
        make_df_with_conflicting_columns(session, records, TURNS_SCHEMA)
    )
    expected = {
        conv_id: repair_conversation(turns)
        for conv_id, turns in in_order(records).items()
    }
    assert rows(repair.report) == Counter(
        (c, *report[:-1]) for c, (report, _) in expected.items()
    )
    assert rows(repair.turns) == Counter(
        (c, position, *turn)
        for c, (_, repaired) in expected.items()
        for position, turn in enumerate(repaired)
    )


def test_skewed_conversation_is_parsed_in_segments_and_tolerates_task_retries(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS.key, 500)
    records = generate_turns(seed=1, longest=3000) + [(9, 4, "user", "Same.")] * 2000
    turns = fail_first_task_attempt(table(session, records, TURNS_SCHEMA))
    segment_sizes = Stretches.of(turns).rows.groupBy("conv_id", "stretch").count()
    assert segment_sizes.filter("count > 900").isEmpty()
    expected = Counter(
        (c, *repair_conversation(conv_turns)[0])
        for c, conv_turns in in_order(records).items()
    )
    assert rows(build_repair_report(turns, turns)) == expected


def test_handles_conversations_without_turns_and_empty_input(spark):
    empty_df = table(spark, [], TURNS_SCHEMA)
    conv_ids_df = table(spark, [(3,), (3,), (None,)], "conv_id bigint")
    assert rows(build_repair_report(empty_df, conv_ids_df)) == {
        (3, 0, 0, 0, 0, 0, 0, "", sha256("")): 1
    }
    assert not any(map(rows, repair_conversations(empty_df)))


def test_long_texts_are_compared_in_full_and_gap_count_is_null_on_overflow(spark):
    long_text = "word " * 400_000
    records = [
        (1, -(2**63), "user", long_text + "a."),
        (1, 2**63 - 1, "user", long_text + "b."),
    ]
    turns = table(spark, records, TURNS_SCHEMA)
    digest = sha256(f"user:{long_text}a.\nassistant:{long_text}b.")
    assert rows(build_repair_report(turns, turns)) == {
        (1, None, 0, 0, 0, 1, 3, "KR", digest): 1
    }
