"""Check physical query plans for scalability regressions."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, xxhash64

from rotaledger.jobs import get_all_jobs, get_jobs_by_subject
from rotaledger.ledger.dues import open_dues
from rotaledger.operators.joins import lookup
from rotaledger.plans.exchange.load import validate_and_route
from rotaledger.plans.sketches.activity import branch_month_summaries
from rotaledger.session import force_skew_join_optimization
from rotaledger.sources import folders
from rotaledger.sources.tables import DataFrameSource, Tables

SUBJECTS = (
    "collection",
    "outstanding",
    "position",
    "statement",
    "audits",
    "members",
    "treasury",
)
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|Exchange SinglePartition"

# This job's only unpartitioned window processes one row per block, not every row of the table.
GLOBAL_ROW_NUMBER_JOBS = {"reportable_groups_paged"}


@pytest.fixture
def as_if_large(settings):
    """Simulate large tables by disabling auto-broadcast and lowering the skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def steps_of(spark, tangle_folder, monkeypatch):
    """Provide a function that returns a job's materialized intermediate DataFrames and its result."""
    original_through = folders._through

    def capture_steps(job_name: str) -> list:
        intermediate_dfs = []

        def spy_through(folder, rows, reader):
            intermediate_dfs.append(rows)
            return original_through(folder, rows, reader)

        monkeypatch.setattr(folders, "_through", spy_through)
        result_df = get_all_jobs()[job_name](spark, tangle_folder)
        return [*intermediate_dfs, result_df]

    return capture_steps


def plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def get_final_plan(rows) -> str:
    rows.collect()
    return plan(rows).partition("== Initial Plan ==")[0]


def find_table_scans(rows, table: str) -> list[str]:
    return [line for line in plan(rows).splitlines() if f"/{table}.parquet" in line]


def get_nodes_above_scan(rows, table: str) -> list[str]:
    """Return the plan node names from the table's only scan up to the root."""
    nodes, depth = [], None
    for line in reversed(plan(rows).splitlines()):
        node = line.lstrip(" :+-")
        if (
            f"/{table}.parquet" in line
            or depth is not None
            and len(line) - len(node) < depth
        ):
            nodes.append(node.split()[0].partition("(")[0])
            depth = len(line) - len(node)
    assert nodes.count("FileScan") == 1
    return nodes


@pytest.mark.parametrize("subject", SUBJECTS)
def test_no_cross_join_python_udf_or_single_partition_exchange(
    as_if_large, steps_of, subject
):
    for job_name in get_jobs_by_subject()[subject]:
        expected = (
            ["Exchange SinglePartition"] if job_name in GLOBAL_ROW_NUMBER_JOBS else []
        )
        assert (
            re.findall(
                UNSCALABLE_OPERATOR_PATTERN, "".join(map(plan, steps_of(job_name)))
            )
            == expected
        ), job_name


def test_receipts_are_scanned_once_with_predicate_pushdown_and_column_pruning(
    spark, as_if_large, tangle_folder
):
    lines = plan(get_all_jobs()["arrears_aging"](spark, tangle_folder)).splitlines()
    [scan] = [line for line in lines if "receipts.parquet" in line]
    assert (
        "EqualTo(is_active,1)" in scan
        and "LessThanOrEqual(receipt_date,2024-06-30" in scan
    )
    assert "credit_value" not in scan and "entered_at" not in scan


def test_statement_scans_receipts_and_auctions_once_per_use(as_if_large, steps_of):
    steps = steps_of("ticket_statement_report")
    assert sum(len(find_table_scans(step, "receipts")) for step in steps) == len(
        ["folded", "paid late"]
    )
    auction_scans = [
        scan for step in steps for scan in find_table_scans(step, "auctions")
    ]
    assert len(auction_scans) == len(["bounds", "dividends", "days", "wins"])
    assert sum("bids" in scan for scan in auction_scans) == 1


def test_outstanding_report_builds_roster_once(as_if_large, steps_of):
    steps = steps_of("area_outstanding_report")
    for table in ("holders", "members", "chit_groups", "receipts"):
        assert sum(len(find_table_scans(step, table)) for step in steps) == 1, table


def test_position_report_applies_holder_filter_once(spark, as_if_large, tangle_folder):
    report_df = get_all_jobs()["group_position_report"](spark, tangle_folder)
    assert (
        sum("joinings" in scan for scan in find_table_scans(report_df, "holders")) == 1
    )
    assert len(find_table_scans(report_df, "holders")) == len(
        ["the roster", "former holders of transfers"]
    )


def test_branch_report_filters_ledger_before_aggregation(
    spark, as_if_large, tangle_folder
):
    report_df = get_all_jobs()["area_collection_report"](
        spark, tangle_folder, branch_id=1
    )
    nodes = get_nodes_above_scan(report_df, "running_account")
    assert nodes[: nodes.index("HashAggregate")].count("BroadcastHashJoin") == 2
    assert nodes.index("HashAggregate") < nodes.index("Exchange")

    tables = Tables(spark, tangle_folder)
    filtered_df = tables.enough_for(
        spark.sql("SELECT 2L AS groupid, 1L AS member_id")
    ).entries
    expected_df = tables.entries.where("groupid = 2 OR groupid = -1 AND member_id = 1")
    assert filtered_df.count() == expected_df.count() > 0


def test_unallocated_entries_are_not_shuffled_by_group(
    spark, as_if_large, tangle_folder
):
    tables = Tables(spark, tangle_folder)
    nodes = get_nodes_above_scan(branch_month_summaries(tables), "running_account")
    assert nodes.index("ObjectHashAggregate") < nodes.index("Exchange")
    _, *subplans = re.split(
        r"\n   [:+]- ", plan(validate_and_route(tables, "running_account"))
    )
    [unallocated_plan] = [
        subplan for subplan in subplans if "EqualTo(group_id,-1)" in subplan
    ]
    assert "Exchange" not in unallocated_plan


def test_top_defaulters_applies_group_limit_before_shuffle(
    spark, as_if_large, tangle_folder
):
    defaulters_df = get_all_jobs()["top_defaulters_per_area"](spark, tangle_folder)
    assert re.search(r"WindowGroupLimit .*Partial", plan(defaulters_df))


def test_lookup_splits_skewed_partition_unlike_plain_join(spark, as_if_large):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id) AS key", "hash(id) AS load"
    )
    lookup_df = spark.range(1000).groupBy(expr("id % 500 AS key")).count()
    aggregates = (F.max("load"), F.sum("count"))
    assert "skew=true" in get_final_plan(
        lookup(skewed_df, lookup_df, ["key"]).agg(*aggregates)
    )
    assert "skew=true" not in get_final_plan(
        skewed_df.join(lookup_df, "key", "left").agg(*aggregates)
    )


def test_all_open_dues_joins_handle_skew_from_ticket_with_many_holders(
    spark, as_if_large, tangle_folder
):
    read_table = Tables(spark, tangle_folder).as_stored
    hot_key_predicate = "groupid = 1 AND tktno = 1 AND tkt_suffix = 'A'"
    copy_index = explode(expr(f"sequence(1, if({hot_key_predicate}, 20000, 1))"))
    source_dfs = {name: read_table(name) for name in ("chit_groups", "receipts")}
    # Keep all installments on one bitmap page so the ticket has a single key in every join.
    source_dfs["auctions"] = read_table("auctions").where("installno BETWEEN 1 AND 9")
    replicated_df = read_table("holders").withColumn("copy", copy_index).repartition(8)
    holders_df = replicated_df.withColumn("id", xxhash64("id", "copy"))
    dues_df = open_dues(
        Tables(spark, DataFrameSource({**source_dfs, "holders": holders_df})),
        "2024-06-30",
    )
    final_plan = get_final_plan(dues_df.agg(F.max("holder_id"), F.sum("share")))
    assert final_plan.count("skew=true") == len(
        ["groups", "pages", "coverage", "schedule"]
    )


def test_skew_join_optimization_is_forced_unless_explicitly_configured(spark):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session = spark.newSession()
    session.conf.set(config_key, "false")
    force_skew_join_optimization(session)
    assert session.conf.get(config_key) == "false"
    session.conf.unset(config_key)
    force_skew_join_optimization(session)
    assert session.conf.get(config_key) == "true"
