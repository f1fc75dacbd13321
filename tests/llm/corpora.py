"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "th an er ing ou st wh ed".split(),
    "south": "ción ña os que ll ado ez í".split(),
    "east": "sch ung ö tz ein keit ß pf".split(),
}

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "key computed found entities edits count token line digest planned".split()
)


def generate_text(seed: int, num_words: int, lang: str = "north") -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def make_documents(
    texts: Iterable[str | None], start_id: int = 0, **columns
) -> list[dict]:
    """Create documents with consecutive IDs."""
    return [
        {"doc_id": start_id + i, "text": text, **columns}
        for i, text in enumerate(texts)
    ]


def make_edge_case_documents() -> list[dict]:
    """Create documents with nulls in every column, empty, blank and long texts, and duplicate IDs and rows."""
    duplicate_doc = {
        "doc_id": 9100,
        "text": generate_text(91, 60),
        "lang": "north",
        "source": "mirror",
    }
    return [
        *make_documents(
            [None, "", " \t\n", "x", "123 !!", "\U0001f642 né 漢字   \0"], 9000
        ),
        *make_documents([generate_text(92, 30_000), "z" * 70_000], 9010, lang="north"),
        duplicate_doc,
        duplicate_doc,
        {"doc_id": 9100, "text": generate_text(93, 50)},
        {"doc_id": None, "text": generate_text(94, 50)},
        {"doc_id": None, "text": None},
    ]


def frame(spark: SparkSession, docs: Sequence[dict], *extra_columns: str) -> DataFrame:
    """Create a document DataFrame with up to three partitions. Each extra column holds its own name."""
    table = pa.Table.from_pylist(list(docs), DOCUMENT_SCHEMA)
    for name in extra_columns:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def tables(folder: Path, docs: Sequence[dict], items: Iterable[tuple] = ()) -> str:
    """Write documents and (id, text) benchmark items as Parquet tables and return the folder path."""
    benchmark = [dict(zip(ITEM_SCHEMA.names, item)) for item in items]
    pq.write_table(
        pa.Table.from_pylist(list(docs), DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(benchmark, ITEM_SCHEMA), folder / "benchmark.parquet"
    )
    return str(folder)


def rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def assert_passed_through(actual_rows: list[dict], docs: Sequence[dict]) -> None:
    """Assert that all input documents, including duplicates, and their extra columns are preserved."""

    def normalize_rows(records: Sequence[dict]) -> list[str]:
        return sorted(
            repr([row.get(name) for name in DOCUMENT_SCHEMA.names]) for row in records
        )

    assert normalize_rows(actual_rows) == normalize_rows(docs)
    assert all(
        row[name] == name for row in actual_rows for name in INTERNAL_COLUMN_NAMES
    )
