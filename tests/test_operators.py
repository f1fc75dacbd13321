"""Test the generic operators and receipt coverage against brute-force implementations."""

import random
from collections import Counter
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import example, given, strategies
from hypothesis import settings as search_settings
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from rotaledger.ledger.coverage import (
    build_coverage_bitmaps,
    get_covered_ranges,
    aggregate_unpaid_installments,
    with_coverage,
    with_first_payment,
)
from rotaledger.operators.components import connected_components
from rotaledger.operators.joins import as_of_join, left_join_many
from rotaledger.operators.ordering import (
    with_row_number,
    running_total,
    with_latest_before,
)
from rotaledger.operators.ranges import (
    SHORT_RANGE,
    dyadic_cells,
    interval_join,
    merge_integer_intervals,
)
from tests.compare import to_tuples
from tests.graphs import find_connected_components

PAGE_BOUNDARY_VALUES = [
    -(2**31),
    -65,
    -64,
    -1,
    0,
    1,
    2,
    15,
    16,
    63,
    64,
    65,
    127,
    128,
    129,
    500,
    2**31 - 1,
]
NUMBERS = strategies.sampled_from([None, *PAGE_BOUNDARY_VALUES])


def frame(spark, rows: list[tuple], schema: str):
    column_names = [field.split()[0] for field in schema.split(",")]
    return spark.createDataFrame(pa.table(dict(zip(column_names, zip(*rows)))), schema)


def counted(df) -> Counter:
    return Counter(to_tuples(df.toArrow()))


def contains(low, high, value) -> bool:
    return None not in (low, high, value) and low <= value <= high


@search_settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.tuples(
            strategies.integers(1, 12), NUMBERS, NUMBERS, strategies.integers(1, 3)
        ),
        min_size=20,
    )
)
@example([(1, -(2**31), 2**31 - 1, 2), (1, 1, 2, 1), (2, 63, 64, 1), (3, 2, 129, 1)])
def test_paged_coverage_matches_receipt_ranges(spark, ranges):
    def with_default_columns(df):
        return df.selectExpr(
            "*", "1L AS groupid", "'A' AS tkt_suffix", "1 AS is_active"
        )

    installments = [None, *PAGE_BOUNDARY_VALUES]
    tickets_df = with_default_columns(
        frame(spark, [(ticket,) for ticket in range(1, 13)], "tktno int")
    )
    schedule_df = frame(
        spark,
        [(1, installment) for installment in installments],
        "groupid bigint, installno int",
    )
    receipts_df = with_default_columns(
        frame(
            spark, ranges, "tktno int, installfrom int, installto int, receipt_date int"
        )
    )
    first_paid = {
        (ticket, installment): min(
            (
                day
                for receipt_ticket, low, high, day in ranges
                if receipt_ticket == ticket and contains(low, high, installment)
            ),
            default=None,
        )
        for ticket in range(1, 13)
        for installment in installments
    }

    payments_df = with_first_payment(tickets_df, schedule_df, receipts_df).select(
        "tktno", "installno", "paid_at"
    )
    assert counted(payments_df) == Counter(
        (*key, day) for key, day in first_paid.items()
    )

    coverage_df = with_coverage(
        tickets_df,
        schedule_df,
        receipts_df,
        ever=lit(True),
        early=expr("receipt_date = 1"),
    )
    assert counted(
        coverage_df.select("tktno", "installno", "ever", "early")
    ) == Counter((*key, day is not None, day == 1) for key, day in first_paid.items())

    covered_ranges = counted(
        get_covered_ranges(build_coverage_bitmaps(receipts_df)).select(
            "tktno", "installfrom", "installto"
        )
    )
    for (ticket, installment), day in first_paid.items():
        assert any(
            range_ticket == ticket and contains(*interval, installment)
            for range_ticket, *interval in covered_ranges
        ) == (day is not None)


def test_interval_join_handles_short_and_long_ranges(spark):
    lengths = [-1, 0, 1, SHORT_RANGE - 1, SHORT_RANGE, SHORT_RANGE + 1, 2**31 - 2]
    ranges = [(key, 1, 1 + length) for key in (1, None) for length in lengths] + [
        (1, None, 5)
    ]
    points = [
        (key, point)
        for key in (1, 1, 2, None)
        for point in (None, 0, 1, 2, 32, 33, 34, 35, 2**31 - 1)
    ]
    joined_df = interval_join(
        frame(spark, points, "key int, at int"),
        frame(spark, ranges, "key int, low int, high int"),
        ["key"],
        at="at",
        low="low",
        high="high",
    )
    assert counted(joined_df) == Counter(
        (key, point, low, high)
        for key, point in points
        for range_key, low, high in ranges
        if key is not None and key == range_key and contains(low, high, point)
    )


def generate_boundary_integers(count: int) -> list[int]:
    """Generate integers at or near powers of two of either sign, clamped to the int64 range."""
    rng = random.Random(count)
    candidates = (
        rng.choice([1, -1]) * 2 ** rng.choice([0, 5, 6, 7, 8, rng.randrange(64), 63])
        + rng.choice([-1, 0, 1, rng.randint(-40, 40)])
        for _ in range(count)
    )
    return [min(max(value, -(2**63)), 2**63 - 1) for value in candidates]


def test_dyadic_cells_cover_range_exactly_with_bounded_cell_count(spark):
    intervals = {
        tuple(sorted(bounds))
        for bounds in zip(
            generate_boundary_integers(400), generate_boundary_integers(401)
        )
    }
    cells_df = dyadic_cells(
        frame(spark, list(intervals), "low bigint, high bigint"), "low", "high"
    )
    cells_by_interval = {interval: [] for interval in intervals}
    for low, high, level, cell in to_tuples(cells_df.toArrow()):
        cells_by_interval[low, high].append((cell << level, cell + 1 << level))
    for (low, high), cell_bounds in cells_by_interval.items():
        starts, ends = zip(*sorted(cell_bounds))
        assert (*starts, high + 1) == (low, *ends)
        assert len(cell_bounds) <= 4 * (SHORT_RANGE + (high - low).bit_length())


@pytest.mark.parametrize("grid", [0, 3])
def test_interval_join_matches_brute_force_across_int64_range(spark, grid):
    intervals = list(
        zip(generate_boundary_integers(150), generate_boundary_integers(151))
    )
    points = generate_boundary_integers(200)
    points_df = frame(spark, [(point,) for point in points], "at bigint")
    ranges_df = frame(spark, intervals, "low bigint, high bigint")
    assert counted(
        interval_join(points_df, ranges_df, [], "at", "low", "high", grid)
    ) == Counter(
        (point, *interval)
        for point in points
        for interval in intervals
        if contains(*interval, point)
    )


def test_interval_join_avoids_cartesian_product_for_open_ended_ranges(spark):
    points_df = spark.range(1_000_000).selectExpr("1 AS key", "int(id) AS at")
    ranges_df = spark.range(999_000, 1_019_000).selectExpr(
        "1 AS key", "id AS low", "1 << 30 AS high"
    )
    # A Cartesian product would have 20 billion rows.
    assert (
        interval_join(points_df, ranges_df, ["key"], "at", "low", "high").count()
        == 1000 * 1001 // 2
    )


def test_unpaid_installments_are_priced_once_per_equivalence_class(spark):
    ticket_exprs = ["1L AS groupid", "int(id) AS tktno", "'A' AS tkt_suffix"]
    tickets_df = spark.range(6000).selectExpr(
        *ticket_exprs, "if(id % 2 = 0, 10, NULL) AS rate"
    )
    schedule_df = spark.range(1, 101).selectExpr(
        "1L AS groupid", "int(id) AS installno"
    )
    # Receipts start at different unscheduled installments, which must not create extra classes.
    receipt_exprs = [
        "-int(id % 50) AS installfrom",
        "int(id % 3 * 10) AS installto",
        "1 AS is_active",
    ]
    bitmaps_df = build_coverage_bitmaps(
        spark.range(6000).selectExpr(*ticket_exprs, *receipt_exprs)
    )
    priced_row_counts = []

    def with_fee(installments_df):
        priced_row_counts.append(installments_df.count())
        return installments_df.selectExpr("*", "installno * coalesce(rate, 1) AS fee")

    subtotals_df = aggregate_unpaid_installments(
        tickets_df,
        schedule_df,
        bitmaps_df,
        ["rate"],
        with_fee,
        F.sum("fee").alias("fee"),
    )
    # Each rate has three equivalence classes on the bitmap page ending at 63 and one on the next.
    assert priced_row_counts == [2 * (63 + 53 + 43 + 37)]
    assert dict(subtotals_df.groupBy("tktno").sum("fee").collect()) == {
        n: sum(range(n % 3 * 10 + 1, 101)) * (1 if n % 2 else 10) for n in range(6000)
    }


def test_with_latest_before_propagates_state_across_hot_key_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)

    def generate_rows(count: int) -> list[tuple]:
        keys = [1] * 7 + [2, None]
        times = [None, *range(40)]
        return [(rng.choice(keys), rng.choice(times), n) for n in range(count)]

    rows = generate_rows(400)
    history = [(*change, rng.choice([None, change[2]])) for change in generate_rows(40)]

    def get_expected_state(key, time):
        key_history = (
            change[1:]
            for change in history
            if None not in (key, time, change[1]) and change[0] == key
        )
        return max(
            (change for change in key_history if change[0] < time), default=[None]
        )[-1]

    result_df = with_latest_before(
        frame(spark, rows, "key int, time int, n int"),
        frame(spark, history, "key int, time int, n int, state int"),
        ["key"],
        "time",
        ["n"],
    )
    assert counted(result_df) == Counter(
        (*row, get_expected_state(*row[:2])) for row in rows
    )


def test_merges_adjacent_nested_and_duplicate_intervals(spark):
    intervals = [
        (1, 2),
        (3, 3),
        (5, 20),
        (6, 7),
        (6, 7),
        (9, 9),
        (22, 2**31 - 1),
        (2**31 - 1, 2**31 - 1),
    ]
    ranges_df = frame(
        spark, [(1, *interval) for interval in intervals], "key int, low int, high int"
    )
    merged_df = merge_integer_intervals(ranges_df, ["key"], "low", "high")
    assert sorted(counted(merged_df).elements()) == [
        (1, 1, 3),
        (1, 5, 20),
        (1, 22, 2**31 - 1),
    ]


def test_running_totals_accumulate_across_hot_key_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    rows = [
        (rng.choice([1] * 6 + [None] * 3 + [2]), n, rng.randint(-5, 9))
        for n in range(600)
    ]
    df = frame(spark, rng.sample(rows, len(rows)), "key int, n int, value int")
    totals_by_key, expected = Counter(), Counter()
    for key, n, value in rows:
        totals_by_key[key] += value
        expected[key, n, value, totals_by_key[key]] += 1
    assert counted(running_total(df, ["key"], ["n"], "value", "total")) == expected
    assert counted(with_row_number(df, [], ["n"], "place")) == Counter(
        (*row, row[1] + 1) for row in rows
    )


def test_left_join_many_matches_builtin_left_join(spark):
    left_df = frame(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key int, name string"
    )
    right_df = frame(
        spark, [(1, 7), (1, 7), (1, 8), (None, 9), (3, 9)], "key int, value int"
    )
    assert counted(left_join_many(left_df, right_df, ["key"])) == counted(
        left_df.join(right_df, "key", "left")
    )


def test_as_of_join_returns_latest_state_even_if_null(spark):
    def make_date(day):
        return date(2024, 1, day)

    df = frame(
        spark,
        [(1, make_date(n)) for n in (1, 2, 3, 3, 5)] + [(2, make_date(5))],
        "key int, day date",
    )
    history_df = frame(
        spark,
        [(1, make_date(2), "x"), (1, make_date(4), None)],
        "key int, day date, state string",
    )
    assert counted(as_of_join(df, history_df, ["key"], "day")) == {
        (1, make_date(1), None): 1,
        (1, make_date(2), "x"): 1,
        (1, make_date(3), "x"): 2,
        (1, make_date(5), None): 1,
        (2, make_date(5), None): 1,
    }


def test_connected_components_handles_long_chain_hub_and_edge_cases(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-300, 300), 600)
    edges = [*zip(chain, chain[1:]), *((5000, 1000 + n) for n in range(200))]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges += [(9000, 9000), (9001, None), (2**63 - 1, -(2**63)), *edges[:20]]
    root_by_node = find_connected_components(edges)
    sizes = Counter(root_by_node.values())
    components_df = connected_components(
        frame(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert counted(components_df) == Counter(
        (node, root, sizes[root]) for node, root in root_by_node.items()
    )


@pytest.mark.parametrize("links", [[(1, 1)], [(None, 1)]])
def test_connected_components_ignores_self_loops_and_null_endpoints(spark, links):
    assert connected_components(
        frame(spark, links, "a bigint, b bigint"), "a", "b"
    ).isEmpty()
