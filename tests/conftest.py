"""Shared Spark session and test data fixtures."""

import os
from decimal import Decimal
from pathlib import Path

import pytest

from rotaledger.jobs import get_all_jobs
from rotaledger.session import build_session
from tests.books import Books
from tests.compare import to_tuples
from tests.tangled import generate_fuzzed_books


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test plans run once on small inputs, so the optimizing JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the folder containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangle() -> Books:
    """Return a small fuzzed dataset with nulls, duplicates and extreme values."""
    return generate_fuzzed_books(seed=7)


@pytest.fixture(scope="session")
def tangle_folder(tangle, tmp_path_factory) -> str:
    return tangle.write(tmp_path_factory.mktemp("tangle"))


@pytest.fixture
def store(tmp_path_factory):
    """Provide a function that writes a dataset to a new folder and returns its path."""
    return lambda dataset: dataset.write(tmp_path_factory.mktemp("books"))


@pytest.fixture
def run(spark, store, settings):
    """Provide a job runner that returns sorted rows (nulls first), with decimals as floats for readability."""
    settings({"spark.sql.shuffle.partitions": "2"})

    def run_job(job_name: str, dataset: Books, **parameters) -> list[tuple]:
        rows = to_tuples(
            get_all_jobs()[job_name](spark, store(dataset), **parameters).toArrow()
        )
        normalized_rows = (
            tuple(float(v) if isinstance(v, Decimal) else v for v in row)
            for row in rows
        )
        return sorted(
            normalized_rows,
            key=lambda row: [(value is not None, value) for value in row],
        )

    return run_job
