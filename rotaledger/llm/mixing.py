"""Resample sources to target mixture weights using entropy balancing.

The method follows Hainmueller, "Entropy balancing for causal effects" (2012). Among the sampling
rates that meet each source's token target, it picks those closest to one copy per document:

    minimise     sum(rate * log(rate) - rate + 1)
    subject to   sum(rate * size) = target in each source, and rate <= max_copies

The solution is the exponential tilt `rate = min(exp(multiplier * size), max_copies)`, whose
Lagrange multipliers minimise the convex dual. Each Newton step on the dual is one aggregation over
*cells*, the document counts grouped by source and size. Sources are disjoint, so the Hessian is
diagonal and the multipliers can stay in a DataFrame regardless of the number of sources.
"""

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from rotaledger.llm.frames import unique_column_name, sanitize_text
from rotaledger.operators.ordering import with_row_number
from rotaledger.session import force_skew_join_optimization
from rotaledger.sources.folders import materialize

# Decimal sums are order-independent, which makes the rates reproducible on any cluster.
_EXACT_DECIMAL_TYPE = "decimal(38,9)"

# After this many Newton steps, alternate with bisection to guarantee termination.
_TRUSTED_STEPS = 12


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null text counts as 0."""
    return regexp_count(sanitize_text(), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, ordered by code point with nulls last."""
    sources = docs.select(isnull("source").alias("unnamed"), "source").distinct()
    weight_idx = ((col("place") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_idx)
    return with_row_number(sources, [], sources.columns, "place").select(
        "source", weight.alias("weight")
    )


def assign_copies(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    length_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add the sampling plan columns `size`, `source_size`, `target`, `rate` and integer `copies`.

    The token budget, `share` of all tokens, is split across sources in proportion to `weights`
    (`source`, `weight`). Each target is capped at `max_copies` times the source's size, and the
    excess is redistributed to the other sources by weight. `size` is a document's token count and
    defaults to the word count of its full, untruncated text.

    Rates are tilted by `size ** length_power`. At 1, entropy is measured per document, and the
    rates of long documents change most. At 0, it is measured per token, and each source keeps its
    length distribution.

    Each rate is rounded up or down so that a source misses its target by at most half the size of
    its longest document. Within a source and size, a hash of `doc_id` and `seed` deterministically
    selects the documents to round up. Rows that also share a `doc_id`, including null, are all
    counted and are rounded the same way.

    A null source is treated as its own source. Sources without a positive weight get a target of 0,
    and multiple weights for one source are summed. Null and empty texts have size 0 and no copies.
    All rows and other columns are preserved; existing columns with any of the five output names are
    overwritten. Empty input produces empty output.
    """
    if share < 0 or max_copies < 1 or not 0 <= length_power <= 1:
        raise ValueError("need share >= 0, max_copies >= 1 and 0 <= length_power <= 1")
    force_skew_join_optimization(docs.sparkSession)
    size = word_count() if size is None else greatest(size.cast("bigint"), lit(0))
    docs = docs.withColumn("size", size)
    sample_hash = xxhash64("doc_id", lit(seed))

    hashed_docs = materialize(
        docs.select(_stratum_key(), "size", sample_hash.alias("draw"))
    )
    cells = materialize(
        hashed_docs.groupBy("stratum", "size")
        .count()
        .withColumn("lever", F.pow("size", length_power))
    )
    sources = _solve_multipliers(
        cells, _compute_token_targets(cells, weights, share, max_copies), max_copies
    )
    cell_rates = cells.join(sources, "stratum").select(
        "stratum",
        "size",
        "count",
        "source_size",
        "target",
        _sampling_rate(max_copies).alias("rate"),
    )

    join_key = unique_column_name(docs, "cell")
    plan_col = unique_column_name(docs, "plan")
    cell_plans = _with_cutoffs(cell_rates, hashed_docs).select(
        struct("stratum", "size").alias(join_key),
        struct("source_size", "target", "rate", "cutoff").alias(plan_col),
    )
    docs_with_plan = docs.withColumn(join_key, struct(_stratum_key(), "size")).join(
        materialize(cell_plans), join_key
    )
    output_cols = {
        name: col(plan_col)[name] for name in ("source_size", "target", "rate")
    }
    copies = floor(output_cols["rate"]) + when(
        sample_hash <= col(plan_col).cutoff, 1
    ).otherwise(0)
    return docs_with_plan.withColumns(
        {**output_cols, "copies": copies.cast("int")}
    ).drop(join_key, plan_col)


def explode_copies(docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, numbering the copies from 1 in the `copy` column."""
    return docs.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def _stratum_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("stratum")


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(expr("exp(multiplier * lever)"), lit(max_copies))
    return when(expr("size > 0 AND target > 0"), F.round(capped_rate, 12)).otherwise(
        0.0
    )


def _exact_sum(value: Column) -> Column:
    return coalesce(F.sum(value.cast(_EXACT_DECIMAL_TYPE)).cast("double"), lit(0.0))


def _compute_token_targets(
    cells: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Set targets by water-filling: raise tokens per unit weight until no new source is capped."""
    weight = col("weight")
    token_cap = col("source_size") * max_copies
    source_weights = (
        weights.filter(weight > 0)
        .groupBy(_stratum_key())
        .agg(_exact_sum(weight).alias("weight"))
    )
    source_sizes = cells.groupBy("stratum").agg(
        expr("sum(count * size) AS source_size"),
        expr("min(lever) FILTER (WHERE size > 0) AS shortest"),
        expr("max(lever) FILTER (WHERE size > 0) AS longest"),
    )
    sources = materialize(
        source_sizes.join(source_weights, "stratum", "left").fillna(0, ["weight"])
    )
    scale = 0.0
    while True:
        is_capped = token_cap <= weight * scale
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            _exact_sum(col("source_size")),
            _exact_sum(when(is_capped, token_cap)),
            _exact_sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (share * total_tokens - capped_tokens) / uncapped_weight)
            <= scale
        ):
            return sources.withColumn("target", least(token_cap, weight * scale))
        scale = next_scale


def _solve_multipliers(
    cells: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Minimise the dual with a bracketed Newton's method.

    The bracket is needed because the `max_copies` cap makes the gradient non-smooth. Its initial
    bounds are the multipliers that give the longest and shortest document the source's mean rate.
    """
    bounds = [
        expr(f"ln(try_divide(target, source_size)) / {col_name}")
        for col_name in ("shortest", "longest")
    ]
    is_capped = col("target") >= col("source_size") * max_copies
    midpoint = expr("sign(low) * sqrt(low * high)")
    state_cols = ["stratum", "source_size", "target", "low", "high", "multiplier"]
    sources = (
        targets.withColumns({"low": least(*bounds), "high": greatest(*bounds)})
        .withColumn("multiplier", when(is_capped, col("high")).otherwise(midpoint))
        .select(*state_cols)
    )

    expected_tokens = col("count") * col("size") * _sampling_rate(max_copies)
    derivative = when(
        _sampling_rate(max_copies) < max_copies, expected_tokens * col("lever")
    )
    has_converged = expr("abs(gradient) <= greatest(0.01, 1e-9 * target)")
    newton_update = expr("multiplier - try_divide(gradient, hessian)")
    updated_bounds = {
        "low": expr("if(gradient < 0, multiplier, low)"),
        "high": expr("if(gradient > 0, multiplier, high)"),
    }
    for step in itertools.count():
        sources = materialize(
            cells.join(sources, "stratum")
            .groupBy(*state_cols)
            .agg(
                _exact_sum(expected_tokens).alias("tokens"),
                _exact_sum(derivative).alias("hessian"),
            )
            .withColumn("gradient", col("tokens") - col("target"))
        )
        if sources.filter(~has_converged).isEmpty():
            return sources
        allow_newton = lit(step < _TRUSTED_STEPS or step % 2 == 0)
        next_multiplier = (
            when(has_converged, col("multiplier"))
            .when(
                allow_newton
                & (newton_update > col("low"))
                & (newton_update < col("high")),
                newton_update,
            )
            .otherwise(midpoint)
        )
        sources = (
            sources.withColumns(updated_bounds)
            .withColumn("multiplier", next_multiplier)
            .select(*state_cols)
        )


def _with_cutoffs(cell_rates: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Add each cell's `cutoff`: the highest hash among its rounded-up documents, or null if none.

    A source with n tokens has fewer than sqrt(2n) + 1 cells, so one task can round them
    sequentially. The number of documents per cell is unbounded, so they are ranked in blocks.
    """
    schema = cell_rates.withColumn("place", lit(None).cast("bigint")).schema
    round_up_counts = cell_rates.groupBy("stratum").applyInArrow(
        _allocate_round_ups, schema
    )
    ranked_docs = with_row_number(hashed_docs, ["stratum", "size"], ["draw"], "place")
    cutoffs = ranked_docs.withColumnRenamed("draw", "cutoff")
    return round_up_counts.join(cutoffs, ["stratum", "size", "place"], "left")


def _allocate_round_ups(cells: pa.Table) -> pa.Table:
    """Add `place`, the number of documents to round up in each cell of a single source.

    Cells are processed in descending size order, carrying the rounding residual (in tokens)
    forward. Of the two candidate counts, prefer the one whose residual the remaining cells can
    still absorb, then the one with the smaller absolute residual.
    """
    cells = cells.sort_by([("size", "descending")])
    sizes = cells["size"].to_numpy()
    fractions = cells["rate"].to_numpy() % 1
    n_eligible = np.where(fractions > 0, cells["count"].to_numpy(), 0)
    token_quota = n_eligible * sizes * fractions
    remaining_quota, remaining_capacity = (
        tokens.sum() - tokens.cumsum() for tokens in (token_quota, n_eligible * sizes)
    )

    carry = 0.0
    round_up_counts = np.zeros(len(cells), np.int64)
    for cell in np.flatnonzero(n_eligible):
        carry += token_quota[cell]
        candidates = np.clip(
            math.floor(carry / sizes[cell]) + np.arange(2), 0, n_eligible[cell]
        )
        residuals = carry - candidates * sizes[cell]
        absorbable = residuals.clip(
            -remaining_quota[cell], remaining_capacity[cell] - remaining_quota[cell]
        )
        best = np.lexsort([abs(residuals), abs(residuals - absorbable)])[0]
        round_up_counts[cell], carry = candidates[best], residuals[best]
    return cells.append_column("place", pa.array(round_up_counts))
