"""Test detection of benchmark items, verbatim or with changed parameters. All items are synthetic."""

import random
import re
import time

import pytest

from rotaledger.llm.decontamination import find_leaks
from tests.llm import corpora
from tests.llm.corpora import (
    frame,
    make_documents,
    make_edge_case_documents,
    generate_text,
    rows,
)

TRIP_TEMPLATE = (
    "{0} walks {1} {2} to the market and meets {3} there. On the way back {4} takes a path that"
    " is {5} {6} longer. How far does {7} walk in all?"
)
NUMERIC_TEXT = "Sum of 3 14 15 92 65 35 89 79 32 38 46 26 43"
ITEMS = [
    (1, TRIP_TEMPLATE.format("Alice", 3, "miles", "Bob", "Alice", 2, "miles", "she")),
    (2, generate_text(2, 40, "east")),
    (7, generate_text(2, 40, "east")),
    (3, "Which river flows through old Velmora?"),
    (4, NUMERIC_TEXT),
    (5, "the market"),
    (6, None),
    (None, generate_text(8, 30)),
]
TEXTS = {
    "copy": f"{generate_text(10, 30_000)} {ITEMS[0][1]} {generate_text(11, 20)}",
    "new parameters": TRIP_TEMPLATE.format(
        "Ravi", "1,200.5", "km", "Zoë", "Ravi", "seven", "km", "he"
    ),
    "clashing slots": TRIP_TEMPLATE.format(
        "Ravi", 9, "km", "Zoë", "Kim", 8, "dollars", "he"
    ),
    "upper case": f"{ITEMS[1][1].upper()}!!",
    "a stretch": " ".join(ITEMS[1][1].split()[5:18]),
    "too short a stretch": " ".join(ITEMS[1][1].split()[5:17]),
    "short item": "Quiz: which river flows through old Tarsk? Nobody knew.",
    "same figures": NUMERIC_TEXT,
    "other figures": "Sum of 1 2 3 4 5 6 7 8 9 10 11 12 13",
    "two items": f"{ITEMS[1][1]}\n{ITEMS[-1][1]}\n{ITEMS[1][1]}",
    "clean": f"Alice walks to the market. {generate_text(12, 300, 'east')}",
}
DOCS = [
    *make_documents(TEXTS.values()),
    *make_edge_case_documents(),
    *[{"doc_id": None, "text": NUMERIC_TEXT}] * 2,
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(2)


def compute_coverage_by_text(spark, texts, items, **options) -> dict[str, list[tuple]]:
    leaks_df = find_leaks(
        frame(spark, make_documents(texts)),
        benchmark(spark, enumerate(items)),
        **options,
    )
    return {
        row["text"]: [(leak["item_id"], leak["coverage"]) for leak in row["leaks"]]
        for row in rows(leaks_df)
    }


@pytest.fixture(scope="module")
def found(spark):
    docs_df = frame(
        spark, DOCS, *corpora.INTERNAL_COLUMN_NAMES, "leaks", "contaminated"
    )
    return rows(find_leaks(docs_df, benchmark(spark, ITEMS)))


def get_leaks_for_case(result_rows: list[dict], case: str) -> list[dict]:
    return next(row["leaks"] for row in result_rows if row["text"] == TEXTS[case])


@pytest.mark.parametrize(
    "case, items",
    [
        ("copy", [1]),
        ("new parameters", [1]),
        ("clashing slots", []),
        ("upper case", [2, 7]),
        ("a stretch", [2, 7]),
        ("too short a stretch", []),
        ("short item", [3]),
        ("same figures", [4]),
        ("other figures", []),
        ("two items", [None, 2, 7]),
        ("clean", []),
    ],
)
def test_detects_expected_benchmark_items(found, case, items):
    assert [leak["item_id"] for leak in get_leaks_for_case(found, case)] == items


def test_leak_reports_span_coverage_and_changed_slots(found):
    [exact_leak], [modified_leak] = get_leaks_for_case(
        found, "copy"
    ), get_leaks_for_case(found, "new parameters")
    assert TEXTS["copy"][exact_leak["start"] : exact_leak["end"]] + "?" == ITEMS[0][1]
    assert (exact_leak["coverage"], exact_leak["changed_slots"]) == (1, 0)
    assert (modified_leak["coverage"], modified_leak["changed_slots"]) == (1, 5)
    assert get_leaks_for_case(found, "upper case")[0]["coverage"] == 1


def test_detects_numeric_questions_but_ignores_numeric_tables(spark):
    race_template = (
        "{} ran {} km in {} minutes and {} ran {} {} in {} minutes. Who was faster?"
    )
    item_numbers, other_numbers = (
        " ".join(map(str, range(start, start + 30))) for start in (100, 500)
    )
    items = [
        race_template.format("Tom", 5, 30, "Sue", 8, "km", 45),
        "What is 15% of 80 dollars?",
        f"Find the mean of these: {item_numbers}",
        f"{item_numbers}: which of them are prime?",
        "Add 12 kg, 15 kg, 7 kg, 9 kg",
    ]
    expected = {
        race_template.format("Tom", 7, 41, "Sue", 9, "km", 52): [(0, 1)],
        race_template.format("Ravi", 7, 41, "Kim", 9, "km", 52): [(0, 1)],
        "What is 20% of 50 dollars?": [(1, 1)],
        "What is 20% of 50 euros?": [(1, 1)],
        f"Now find the mean of these: {other_numbers} and stop.": [(2, 1)],
        f"Take 1 2 {other_numbers}: which of them are prime?": [(3, 1)],
        "Add 3 kg, 4 kg, 5 kg, 6 kg": [(4, 1)],
        other_numbers: [],
        f"We sold these: {other_numbers}, which was fine.": [],
        "Flour 3 kg, 4 kg, 5 kg, 6 kg": [],
    }
    assert compute_coverage_by_text(spark, expected, items) == expected


def test_detects_common_rewrites_and_short_items(spark):
    apples_template = (
        "{0} has {2} apples and gives 5 apples to {1}. How many apples does {0} have left after"
        " lunch today?"
    )
    prices_template = (
        "A shirt costs {} and a hat costs {}. How much do both of them cost together?"
    )
    items = [
        apples_template.format("Tom", "Sue", 12),
        prices_template.format("40 dollars", "15 dollars"),
        "Please mark the bill as paid before the end of the evening.",
        "What is entropy?",
        "Photosynthesis",
        "Where is the Moon?",
    ]
    expected = {
        apples_template.format("Mary Jane", "John Smith", 30): [(0, 1)],
        apples_template.format("Mark", "Bill", 30): [(0, 1)],
        apples_template.format("ravi", "kim", 30): [(0, 1)],
        apples_template.format("Ravi", "O'Brien", "two hundred forty-one").upper(): [
            (0, 1)
        ],
        prices_template.format("$70", "$25"): [(1, 1)],
        prices_template.format("€ 2 million", "25€"): [(1, 1)],
        "What is entropy?": [(3, 1)],
        "Quiz: what is ENTROPY? Nobody knew.": [(3, 1)],
        "Topics\nPhotosynthesis\nRoots": [(4, 1)],
        "Where is the Nile?": [(5, 1)],
        "They asked what is entropy good for, and how photosynthesis works.": [],
        "What is enthalpy? This is the End. I wonder where is the point of it.": [],
    }
    assert compute_coverage_by_text(spark, expected, items) == expected


def test_random_rewrites_match_regex_reference(spark):
    rng = random.Random(5)
    words = "buys sells from with and then gives the a box of pears to more than each bill".split()
    slot_values = {
        "N": ["Ravi", "Kim", "Mary Jane", "Bill", "Jean-Luc", "Zoë"],
        "F": ["7", "1,200.5", "twenty five", "3 million", "64"],
        "P": ["$70", "41 dollars", "€ 9", "six euros", "18%"],
    }

    def generate_template() -> list[str]:
        slots = rng.choices(["N1", "N2", "F1", "F2"], k=5) + ["P1"]
        return [
            part
            for slot in rng.sample(slots, 6)
            for part in (slot, *rng.sample(words, 2))
        ]

    def render_template(parts: list[str], mutation_rate: float) -> str:
        bindings = {
            part: rng.choice(slot_values.get(part[0], [part]))
            for part in sorted(set(parts))
        }
        return " ".join(
            (
                rng.choice(slot_values.get(part[0], words))
                if rng.random() < mutation_rate
                else bindings[part]
            )
            for part in parts
        )

    def compile_template(parts: list[str]) -> re.Pattern:
        def build_subpattern(index: int, part: str) -> str:
            if part[0] not in slot_values:
                return part
            choices = "|".join(map(re.escape, slot_values[part[0]]))
            return f"(?P={part})" if part in parts[:index] else f"(?P<{part}>{choices})"

        return re.compile(
            rf"\. {' '.join(map(build_subpattern, range(len(parts)), parts))}\."
        )

    templates = [generate_template() for _ in range(12)]
    original_values = {
        "N1": "Tom",
        "N2": "Sue",
        "F1": "12",
        "F2": "five",
        "P1": "40 dollars",
    }
    items = [
        " ".join(original_values.get(part, part) for part in parts)
        for parts in templates
    ]
    texts = [
        f"{generate_text(seed, 20)}. {render_template(rng.choice(templates), rng.choice([0, 0.1]))}. {generate_text(seed, 9)}"
        for seed in range(300)
    ]
    expected = {
        text: [
            item_id
            for item_id, parts in enumerate(templates)
            if compile_template(parts).search(text)
        ]
        for text in texts
    }
    assert 100 < sum(map(len, expected.values())) < 250
    actual = compute_coverage_by_text(
        spark, texts, items, max_conflicts=0, min_tokens=99, min_coverage=1
    )
    assert {
        text: [item_id for item_id, _ in leaks] for text, leaks in actual.items()
    } == expected


def test_long_runs_of_repeated_numbers_finish_within_time_limit(spark):
    start_time = time.monotonic()
    expected = {"0 " * 50_000: [(0, 1)], "0 " * 20: [(0, 0.01)], "0 " * 12: []}
    assert compute_coverage_by_text(spark, expected, ["0 " * 2000]) == expected
    assert time.monotonic() - start_time < 120


def test_preserves_all_rows_and_does_not_flag_edge_case_documents(found):
    corpora.assert_passed_through(found, DOCS)
    assert all(row["contaminated"] == bool(row["leaks"]) for row in found)
    assert sum(row["contaminated"] for row in found) == 7 + 2


def test_handles_empty_benchmark_and_empty_corpus(spark):
    [row] = rows(
        find_leaks(frame(spark, make_documents([NUMERIC_TEXT])), benchmark(spark, []))
    )
    assert (row["contaminated"], row["leaks"]) == (False, [])
    assert rows(find_leaks(frame(spark, []), benchmark(spark, ITEMS))) == []
