"""Wildcard pattern tables match like the equivalent regexes. All triggers are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit

from rotaledger.crosscheck import render_sql
from rotaledger.functions.text import matches_wildcard
from rotaledger.operators.wildcards import wildcard_candidates, wildcard_join
from rotaledger.plans.shop import stored_listener_match
from rotaledger.plans.shop.events import LISTENER_SCHEMA, LISTENERS
from rotaledger.sources.schemas import create_summary_df
from rotaledger.sources.tables import DataFrameSource, Tables
from tests.books import Books
from tests.compare import assert_same_rows, run_sql, to_tuples


def filter_matching_texts(pattern: str, texts: list[str]) -> list[str]:
    regex = re.compile(".*".join(map(re.escape, pattern.split("*"))), re.DOTALL)
    longest_literal = max(pattern.split("*"), key=len)
    return [text for text in texts if longest_literal in text and regex.fullmatch(text)]


def test_random_patterns_match_regex_reference_per_join_key(spark):
    rng = random.Random(1)
    tokens = [
        "a",
        "a",
        "b",
        "é😀",
        "/",
        "\n",
        "%",
        "_",
        "\\",
        ".",
        "\x02",
        "\x03",
        "ab" * 20,
    ]

    def generate_rows(count: int, wildcard_weight: int) -> list[tuple]:
        pool = tokens + ["*"] * wildcard_weight
        strings = ["".join(rng.choices(pool, k=rng.randrange(6))) for _ in range(count)]
        return [(rng.choice([1, 1, 2, None]), text) for text in [*strings, None, None]]

    def create_df(rows: list[tuple], column_name: str):
        return spark.createDataFrame(
            pa.table(dict(zip(["key", column_name], zip(*rows))))
        )

    patterns = generate_rows(500, 9)
    texts = generate_rows(500, 1)
    expected = {
        (key, pattern, text)
        for key, pattern in patterns
        if None not in (key, pattern)
        for text in filter_matching_texts(
            pattern, [t for k, t in texts if k == key and t is not None]
        )
    }
    joined_df = wildcard_join(
        create_df(patterns, "p"), create_df(texts, "t"), ["key"], "p", "t"
    )
    assert Counter(to_tuples(joined_df.toArrow())) == Counter(expected)


def test_many_wildcards_cause_no_backtracking(spark):
    is_match = matches_wildcard(lit("a" * 5000), "*a" * 40 + "*b*")
    assert spark.range(1).select(is_match).first()[0] is False


def test_candidate_count_stays_near_match_count_for_10k_listeners(spark, store):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]

    def make_trigger() -> list[str]:
        kind = rng.choice(["model", "view"])
        stage = rng.choice(["before", "after"])
        return [kind, *rng.sample(words, 3), stage]

    fired = [make_trigger() for _ in range(2000)]
    names = ["/".join(parts) for parts in fired]
    patterns = ["*", "*/before"]
    while len(patterns) < 10_000:
        masked, parts = rng.sample(range(5), rng.randrange(3)), rng.choice(
            [*fired, make_trigger()]
        )
        patterns.append(
            "/".join("*" if n in masked else part for n, part in enumerate(parts))
        )
    rows = [
        {
            "listener_code": f"l{n}",
            "pattern": pattern,
            "sort_order": n % 7,
            "enabled": n % 9 != 8,
        }
        for n, pattern in enumerate(patterns)
    ]
    assert sum(pattern.startswith("*") for pattern in patterns) > 1000

    run_counts, expected = Counter(), Counter()
    for row in sorted(rows, key=lambda row: (row["sort_order"], row["listener_code"])):
        for name in (
            filter_matching_texts(row["pattern"], names) if row["enabled"] else []
        ):
            run_counts[name] += 1
            expected[name, row["listener_code"], run_counts[name]] += 1
    listeners = spark.createDataFrame(pa.Table.from_pylist(rows))
    books = Books().add("shop_requests", request_id=1, fired=names)
    requests = Tables(spark, store(books)).requests
    source = DataFrameSource({"listeners": listeners, "shop_requests": requests})
    matches_df = stored_listener_match(spark, source).drop("request_id", "trigger_no")
    assert Counter(to_tuples(matches_df.toArrow())) == expected

    texts = requests.selectExpr("explode(fired) AS text")
    candidate_count = wildcard_candidates(
        listeners.filter("enabled"), texts, [], "pattern", "text"
    ).count()
    assert candidate_count < 1.5 * expected.total()


def test_stored_and_configured_listeners_return_same_rows(spark, tangle_folder):
    rows = [
        (hook.code, hook.pattern, hook.sort_order, hook.enabled) for hook in LISTENERS
    ]
    frames = {
        "hooks": create_summary_df(
            spark, [*rows, ("blank", None, 0, True)], LISTENER_SCHEMA
        ),
        "shop_requests": Tables(spark, tangle_folder).requests,
    }
    expected = run_sql(render_sql("event_listener_match"), tangle_folder)
    assert_same_rows(
        stored_listener_match(spark, DataFrameSource(frames), table="hooks"), expected
    )
    frames["hooks"] = frames["hooks"].filter("false")
    assert stored_listener_match(
        spark, DataFrameSource(frames), table="hooks"
    ).isEmpty()
