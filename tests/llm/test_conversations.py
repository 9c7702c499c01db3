"""All chat turns in these tests are synthetic."""

import random
from collections import Counter
from itertools import product

import pytest

from citydesk.llm.conversations import repair_conversations, transcript_digests
from citydesk.llm.queries import read_table, repair_with_digests
from citydesk.llm.repair_grammar import ACCEPTING_SYMBOLS, cyk_parse, parse, turn_cell
from tests.llm.repair_search import find_min_cost_script, build_report_rows
from tests.llm.support import to_multiset, generate_text, with_conflicting_columns

TERMINALS = [*product("suat", [None, "truncated"]), ("u", "blank")]


@pytest.fixture
def turns_of(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return lambda rows: spark.createDataFrame(rows, schema).coalesce(3)


def get_min_cost_repair(cell):
    return min(cell[symbol] for symbol in ACCEPTING_SYMBOLS if symbol in cell)


def brute_force_repair(terminals):
    turns = [(role_initial, "") for role_initial, _ in terminals]
    return find_min_cost_script(turns, [defect for _, defect in terminals])[:2]


def test_cyk_finds_min_cost_repair_for_all_short_conversations():
    for length in range(1, 5):
        for terminals in product(TERMINALS, repeat=length):
            cells = [turn_cell(*terminal) for terminal in terminals]
            assert get_min_cost_repair(cyk_parse(cells)) == brute_force_repair(
                terminals
            )


def test_hierarchical_parse_matches_full_cyk_parse():
    rng = random.Random(0)
    for length in range(9, 40):
        terminals = rng.choices(TERMINALS, k=length)
        cells = [turn_cell(*terminal) for terminal in terminals]
        assert parse(cells) == cyk_parse(cells)
        assert get_min_cost_repair(parse(cells)) == brute_force_repair(terminals)


def test_repair_matches_hand_computed_example(turns_of):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello! "),
        (1, 3, "user", "Why?"),
        (1, 3, "user", "Why?"),
        (1, 4, "user", "Because"),
        (1, 6, "user", " \n"),
    ]
    repairs = repair_conversations(turns_of(rows))
    assert to_multiset(repairs.report) == Counter([(1, 2, 1, 1, 1, 4, 17, "KIKKDRD")])
    assert sorted(to_multiset(repairs.turns)) == [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "", "I", None),
        (1, 2, "assistant", "Hello! ", "K", 2),
        (1, 3, "user", "Why?", "K", 3),
        (1, 4, "assistant", "Because", "R", 4),
    ]


def test_long_conversations_are_parsed_in_multilevel_spans(turns_of):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "tool"]
    endings = [".", "?\n", "!", ""]
    rows = [
        (conv_id, rng.randrange(length), rng.choice(roles), f"{i}{rng.choice(endings)}")
        for conv_id, length in enumerate([1, 2, 5, 6, 7, 36, 37, 400, *[4] * 50])
        for i in rng.choices(range(length), k=length)
    ]
    repairs = repair_conversations(turns_of(rows), span_parts=6)
    result_df = repairs.report.join(
        transcript_digests(repairs.turns), "conv_id", "left"
    )
    all_deleted_expr = "translate(audit, 'D', '') = ''"
    digest_expr = f"if({all_deleted_expr}, sha2('', 256), sha256)"
    assert to_multiset(
        result_df.selectExpr(*repairs.report.columns, digest_expr)
    ) == build_report_rows(rows)


def test_handles_edge_case_rows_and_missing_conversations(turns_of):
    rows = [
        (None, None, None, None),
        (None, 1, "user", "Who am I?"),
        (1, None, "user", "No number."),
        (1, None, "assistant", "None here either."),
        (2, 0, "", "😀."),
        (2, 0, "usager", f"{generate_text(1, 100_000)}."),
        (2, 5, "Assistant", "Ends in a no-break space.\xa0"),
        (3, 0, "user", None),
        (3, 1, "user", ""),
        *[(4, 0, "system", "Again.")] * 40,
    ]
    expected_turns_df = turns_of([*rows, (5, 0, "user", "Lost.")])
    result_df = repair_with_digests(
        with_conflicting_columns(turns_of(rows)), expected_turns_df
    )
    assert to_multiset(result_df) == build_report_rows(rows, expected=[5])


def test_handles_empty_input_and_rejects_invalid_settings(turns_of):
    repairs = repair_conversations(turns_of([]))
    assert repairs.report.collect() == repairs.turns.collect() == []
    with pytest.raises(ValueError):
        repair_conversations(turns_of([]), span_parts=1)


def test_sample_conversations_match_reference_repairs(spark, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    assert to_multiset(repair_with_digests(turns_df, turns_df)) == build_report_rows(
        turns_df.collect()
    )
