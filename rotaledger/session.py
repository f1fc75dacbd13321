"""Build a Spark session with the recommended settings for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# These can only be set at Spark startup.
STARTUP_SETTINGS = {
    # A single report generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every expression makes wide reports slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

RECOMMENDED_SETTINGS = {
    **_SKEW_JOIN_SETTINGS,
    # Prefer a shuffled hash join to a sort-merge join when all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let identical stages reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Spark regenerates the whole plan description after every stage; simple mode is cheaper.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using the recommended settings as defaults.

    These settings affect performance only, not results.
    """
    builder = SparkSession.builder.appName("rotaledger")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _set_conf_defaults(spark, RECOMMENDED_SETTINGS)
    return spark


def force_skew_join_optimization(spark: SparkSession) -> None:
    """Let Spark split skewed join partitions even if that requires an extra shuffle.

    The reports rely on this for consecutive joins on a group or ticket key. Plans without skew
    are unaffected, and a value set by the caller is not overridden.
    """
    _set_conf_defaults(spark, _SKEW_JOIN_SETTINGS)


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for streams started in this context, unless a state store is already configured.

    The streams accept arbitrarily late data, so their state is unbounded and would exceed the heap.
    """
    return _temporary_conf_defaults(spark, _ROCKSDB_SETTINGS)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each query in this context ends, instead of at garbage collection.

    A job that materializes each step then only needs disk space for its largest shuffle.
    """
    return _temporary_conf_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    applied_keys = _set_conf_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
