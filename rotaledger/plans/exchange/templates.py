"""Parameterized SQL report templates."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from string import Formatter
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rotaledger.defaults import CUTOFF, PERIOD_START
from rotaledger.operators.joins import union_all
from rotaledger.sources.tables import Source, Tables

COLLECTOR_TOTALS = """
SELECT m.fcno, sum(r.receipt_count) AS receipt_count,
       CAST(coalesce(sum(r.collected), 0) AS decimal(30,2)) AS collected
FROM (SELECT holder_id, groupid, count(*) AS receipt_count, sum(credit_value) AS collected
      FROM {receipts}
      WHERE is_active = 1
        AND receipt_date >= CAST(:first_day AS date) AND receipt_date < date_add(:last_day, 1)
      GROUP BY holder_id, groupid) r
JOIN {holders} h ON h.holder_id = r.holder_id
JOIN {members} m ON m.member_id = h.member_id
WHERE (:branch_id = 0
       OR r.groupid IN (SELECT groupid FROM {chit_groups} WHERE branchid = :branch_id))
  AND (:area_ids IS NULL OR array_contains(CAST(:area_ids AS array<bigint>), m.area_id))
  AND (:member_name = '' OR m.member_name = :member_name)
GROUP BY m.fcno
"""


@dataclass(frozen=True)
class CollectorRun:
    """Parameters for one run of `COLLECTOR_TOTALS`. The defaults disable its optional filters."""

    first_day: date = PERIOD_START
    last_day: date = CUTOFF
    branch_id: int = 0
    area_ids: Sequence[int] | None = None
    member_name: str = ""


SAVED_RUNS = (
    CollectorRun(),
    CollectorRun(date(2023, 1, 1), date(2024, 12, 31), branch_id=1),
    CollectorRun(area_ids=(1, 2, 3)),
    CollectorRun(area_ids=()),
    CollectorRun(member_name="x' OR '1'='1"),
)


def run_template(
    spark: SparkSession,
    source: Source,
    statement: str,
    params: Mapping[str, Any] | Sequence[Any],
) -> DataFrame:
    """Run a SQL statement with `{name}` table placeholders and `:name` or `?` parameter markers.

    Spark binds the parameters, which prevents SQL injection. A list of any length binds as a
    single array. An unbound parameter raises `ValueError`.
    """
    tables = Tables(spark, source)
    table_dfs = {
        name: tables[name] for _, name, _, _ in Formatter().parse(statement) if name
    }
    if isinstance(params, Mapping):
        bind_values = {name: _to_bind_value(value) for name, value in params.items()}
    else:
        bind_values = [_to_bind_value(value) for value in params]
    try:
        return spark.sql(statement, args=bind_values, **table_dfs)
    except PySparkException as error:
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            param_name = error.getMessageParameters()["name"]
            raise ValueError(f"the run lacks a value for {param_name}") from error
        raise


def _to_bind_value(value: Any) -> Any:
    return list(value) if isinstance(value, (tuple, set, range)) else value


def bound_report_query(
    spark: SparkSession, source: Source, *, runs: Sequence[CollectorRun] = SAVED_RUNS
) -> DataFrame:
    """Return receipt counts and totals per collector for each template run, numbered from 1."""
    if not runs:
        raise ValueError("give at least one run")
    results = (
        run_template(spark, source, COLLECTOR_TOTALS, asdict(run)) for run in runs
    )
    return union_all(
        result.select(lit(run_no).alias("run_no"), "*")
        for run_no, result in enumerate(results, start=1)
    )
