"""Tests that mixing meets its targets using minimum-KL sampling rates and integer copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from rotaledger.crosscheck import render_sql
from rotaledger.llm import queries
from rotaledger.llm.mixing import assign_copies, explode_copies
from tests.compare import assert_same_rows, run_sql
from tests.llm import brute_force, corpora
from tests.llm.corpora import frame, make_documents, make_edge_case_documents, rows


def make_source_documents(source: str | None, start_id: int, count: int) -> list[dict]:
    rng = random.Random(start_id)
    texts = ("w " * math.ceil(rng.lognormvariate(4, 1)) for _ in range(count))
    return make_documents(texts, start_id, source=source)


DOCS = [
    *make_source_documents("web", 0, 1500),
    *make_documents(["the same text"] * 1500, 2000, source="web"),
    *make_source_documents("books", 4000, 400),
    *make_source_documents("Zines", 5000, 20),
    *make_source_documents("spam", 6000, 30),
    *make_documents([" "], 7000, source="blank"),
    *make_edge_case_documents(),
]
WEIGHTS = [("web", 2.0), ("books", 1.0), ("books", 1.5), ("Zines", 4.0), (None, 1.0)]
WEIGHTS += [("blank", 9.0), ("absent", 9.0), ("mirror", None)]


def weights(spark, records=WEIGHTS):
    return spark.createDataFrame(records, "source string, weight double").coalesce(1)


def group_by_source(records: list[dict]) -> dict[str | None, list[dict]]:
    groups = defaultdict(list)
    for row in records:
        groups[row["source"]].append(row)
    return groups


def solve_tilted_rates(sizes: list[int], target: float) -> list[float]:
    """Use bisection to find the exponentially tilted sampling rates that meet the target size."""

    def compute_rates(multiplier: float) -> list[float]:
        return [
            math.exp(min(multiplier * size, math.log(3))) * bool(size) for size in sizes
        ]

    low, high = -50.0, 50.0
    for _ in range(100):
        mid = (low + high) / 2
        is_below_target = (
            sum(rate * size for rate, size in zip(compute_rates(mid), sizes)) < target
        )
        low, high = (mid, high) if is_below_target else (low, mid)
    return compute_rates(low)


@pytest.fixture(scope="module")
def planned(spark):
    docs_df = frame(
        spark,
        DOCS,
        *corpora.INTERNAL_COLUMN_NAMES,
        "cell",
        "plan",
        "stratum",
        "size",
        "copies"
    )
    return assign_copies(docs_df, weights(spark))


@pytest.fixture(scope="module")
def found(planned):
    return rows(planned)


def test_preserves_all_rows_and_computes_sizes(found):
    corpora.assert_passed_through(found, DOCS)
    assert all(row["size"] == len(brute_force.words(row["text"])) for row in found)
    assert all(row["copies"] == 0 for row in found if row["size"] == 0)


def test_capped_source_shortfall_is_redistributed_by_weight(found):
    sizes = {row["source"]: row["source_size"] for row in found}
    size_per_weight = (sum(sizes.values()) - 3 * sizes["Zines"]) / 5.5
    expected = {
        "web": 2 * size_per_weight,
        "books": 2.5 * size_per_weight,
        None: size_per_weight,
        "Zines": 3 * sizes["Zines"],
    }
    expected |= {"spam": 0, "blank": 0, "mirror": 0}
    assert {row["source"]: row["target"] for row in found} == pytest.approx(expected)


def test_rates_match_exponential_tilting(found):
    for source_rows in group_by_source(found).values():
        expected = solve_tilted_rates(
            [row["size"] for row in source_rows], source_rows[0]["target"]
        )
        assert [row["rate"] for row in source_rows] == pytest.approx(expected, abs=1e-4)


def test_copy_counts_round_rates_and_approximate_targets(found):
    assert all(
        math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"])
        for row in found
    )
    for source, source_rows in group_by_source(found).items():
        abs_error = abs(
            sum(row["size"] * row["copies"] for row in source_rows)
            - source_rows[0]["target"]
        )
        assert abs_error <= (
            3 if source else max(row["size"] for row in source_rows) / 2
        )


def test_assignments_do_not_depend_on_partitioning(spark, found):
    def count_assignments(records: list[dict]) -> Counter:
        return Counter((row["doc_id"], row["rate"], row["copies"]) for row in records)

    rerun_df = assign_copies(frame(spark, DOCS[::-1]).repartition(2), weights(spark))
    assert count_assignments(rows(rerun_df)) == count_assignments(found)


def test_explode_copies_emits_one_row_per_copy(planned, found):
    expected = Counter(
        (row["doc_id"], n + 1) for row in found for n in range(row["copies"])
    )
    assert (
        Counter(map(tuple, explode_copies(planned)["doc_id", "copy"].collect()))
        == expected
    )


def test_zero_length_power_gives_uniform_rate_per_source(spark):
    docs_df = frame(spark, make_source_documents("web", 0, 200))
    result_df = assign_copies(
        docs_df, weights(spark), size=length("text"), share=0.5, length_power=0
    )
    assert [row["rate"] for row in rows(result_df)] == pytest.approx([0.5] * 200)


def test_empty_input(spark):
    assert rows(assign_copies(frame(spark, []), weights(spark, []))) == []


def test_source_mix_meets_reference_sql_targets(spark, sample_root):
    folder = sample_root / "sf0.01"
    expected = run_sql(render_sql("source_targets"), folder)
    mixed_df = queries.source_mix(spark, folder)
    assert_same_rows(mixed_df.select(*expected.column_names), expected)
    totals_df = mixed_df.groupBy("source_size", "target").agg(
        F.sum("taken"), expr("max(copies)")
    )
    for _, target, sampled_size, max_copies in totals_df.collect():
        assert sampled_size == pytest.approx(target, rel=0.01) and max_copies <= 3
