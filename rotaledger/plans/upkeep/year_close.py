"""Year-end close of the running account: archive old entries and carry balances forward."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, expr, isnotnull, lit, xxhash64, year

from rotaledger.defaults import YEAR_START
from rotaledger.functions.dates import DateLike, is_before, is_on_or_before, instant
from rotaledger.functions.money import clamp_zero
from rotaledger.ledger.accounts import balance
from rotaledger.ledger.terms import IS_ACTIVE
from rotaledger.operators.joins import union_all
from rotaledger.sources.folders import create_scratch_folder
from rotaledger.sources.schemas import SCHEMAS, select_and_cast
from rotaledger.sources.stored import StoredTable, Version
from rotaledger.sources.tables import MissingColumnsError, Source, as_source

_ENTRY_SCHEMA = SCHEMAS["running_account"].columns

# Carry-forward entries are sums and need more precision. `carried_count` is null for other entries.
CLOSED_LEDGER_SCHEMA = (
    f"{_ENTRY_SCHEMA.replace('decimal(15,2)', 'decimal(30,2)')}, carried_count bigint"
)

_ACCOUNT_KEYS = ["group_id", "member_id", "ticket_no", "tkt_suffix"]


class LedgerArchive(StoredTable):
    """An append-only archive of original entries closed out of one ledger, partitioned by year."""

    def add(self, entries: DataFrame, origin: str) -> None:
        """Archive entries from the ledger state identified by `origin`.

        If that state was closed before, skip the entries archived since then.
        """
        oldest_first = list(self.versions())[::-1]
        origins = [version.note["origin"] for version in oldest_first]
        if origin in origins:
            entries = entries.exceptAll(
                self._assemble(oldest_first[origins.index(origin) :])
            )
        entries_with_year = entries.withColumn("year", year("transaction_date"))
        self.write(entries_with_year, ["year"], origin=origin)

    def live_versions(self) -> list[Version]:
        return list(self.versions())

    def _assemble(self, versions: list[Version]) -> DataFrame:
        return union_all(map(self.rows_of, versions)).drop("year")


def ledger_year_close(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    closing_date: DateLike = YEAR_START,
) -> DataFrame:
    """Close the source's running account, which may have been closed before; see `close_ledger`."""
    source = as_source(source)
    try:
        ledger = source.read(spark, "running_account", CLOSED_LEDGER_SCHEMA)
    except MissingColumnsError:
        ledger = source.read(spark, "running_account", _ENTRY_SCHEMA)
    return close_ledger(
        ledger, folder or create_scratch_folder(spark, "close"), closing_date
    )


def close_ledger(ledger: DataFrame, folder: str, closing_date: DateLike) -> DataFrame:
    """Replace entries before the closing date with balances, then write and return the ledger.

    The replaced entries are archived in `<folder>/archive`. Each account's active entries are
    rolled up into one carry-forward entry on the closing date, whose `carried_count` is the number
    of original entries. The new ledger is committed to `<folder>/ledger` only after it has been
    read back and its balances reconciled. The input is not modified, and reruns are idempotent.
    """
    if "carried_count" not in ledger.columns:
        ledger = ledger.withColumn("carried_count", lit(None))
    ledger = select_and_cast(ledger, CLOSED_LEDGER_SCHEMA)
    is_carry_forward = isnotnull("carried_count")
    is_before_close = is_before("transaction_date", closing_date)
    is_closed = (
        is_before_close
        | is_carry_forward & is_on_or_before("transaction_date", closing_date)
    ).eqNullSafe(True)
    carry_forward = (
        ledger.filter(is_closed)
        .filter(IS_ACTIVE)
        .groupBy(*_ACCOUNT_KEYS)
        .agg(
            clamp_zero(balance()).alias("credit"),
            clamp_zero(-balance()).alias("debit"),
            expr("sum(coalesce(carried_count, 1)) AS carried_count"),
        )
        .withColumns({"transaction_date": instant(closing_date), "is_active": lit(1)})
    )
    closed_ledger = select_and_cast(
        union_all([ledger.filter(~is_closed), carry_forward]), CLOSED_LEDGER_SCHEMA
    )

    spark = ledger.sparkSession
    ledger_table = StoredTable(spark, f"{folder}/ledger")
    with ledger_table.writing(closed_ledger) as staged:
        _check_balances(ledger, ledger_table.rows_of(staged), closing_date)
        # A checksum of the carry-forward entries identifies the closes already applied.
        origin = (
            ledger.filter(is_carry_forward)
            .agg(bit_xor(xxhash64(*ledger.columns)))
            .first()[0]
        )
        to_archive = ledger.filter(is_before_close & ~is_carry_forward).drop(
            "carried_count"
        )
        LedgerArchive(spark, f"{folder}/archive").add(
            select_and_cast(to_archive, _ENTRY_SCHEMA), str(origin)
        )
    return ledger_table.read()


def _check_balances(
    before: DataFrame, after: DataFrame, closing_date: DateLike
) -> None:
    reversals = after.withColumns({"credit": col("debit"), "debit": col("credit")})
    differences = (
        before.unionByName(reversals)
        .filter(IS_ACTIVE)
        .groupBy(*_ACCOUNT_KEYS)
        .agg(
            balance().alias("in_all"),
            balance(is_on_or_before("transaction_date", closing_date)).alias(
                "at_close"
            ),
        )
    )
    if mismatch_count := differences.filter("in_all != 0 OR at_close != 0").count():
        raise RuntimeError(
            f"closing would change the balance of {mismatch_count} accounts"
        )
