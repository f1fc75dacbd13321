"""Redact PII and the ordinary terms that would disclose it. Implemented entirely in Spark SQL.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(2016). A protected entity `e` has information content `-log p(e)`, of which a term `t` discloses
`log(p(e, t) / (p(e) p(t)))`, their pointwise mutual information. Probabilities are fractions of
all documents in the corpus. A term that discloses too much of any entity is replaced by a broader
term that passes the same test, or removed if there is none.

Broader terms are derived from the corpus, following Sanderson and Croft, "Deriving concept
hierarchies from text" (1999): a more frequent term subsumes one that rarely occurs without it.

Entities are detected once. Texts that contain any are split into bounded-length passages and
tokenised with offsets, so all term processing uses joins and scales linearly with text length.
For texts without entities, only passages containing an unsafe term are materialised and tokenised.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    arrays_overlap,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
)

from rotaledger.llm.frames import unique_column_name, sanitize_text
from rotaledger.llm.personal_data import WORD_CHARACTER, may_contain_pii, find_pii_spans
from rotaledger.llm.spans import (
    ColumnTransform,
    gaps,
    let,
    find_match_spans,
    replace_spans,
)
from rotaledger.operators.joins import lookup
from rotaledger.session import force_skew_join_optimization, eager_shuffle_cleanup
from rotaledger.sources.folders import materialize, materialized

GENERALIZED, REMOVED = "generalized", "removed"

_TERM = f"{WORD_CHARACTER}++"
_GAP_AND_TERM = f"[^{WORD_CHARACTER}]*+{_TERM}"
# A sentence, or 32 words of a longer one.
_PASSAGE = rf"{_TERM}(?:[^{WORD_CHARACTER}.!?\n]++{_TERM}){{0,31}}+"

# Minimum fraction of a term's texts in which a broader term must occur in the same passage.
_SUBSUMPTION_THRESHOLD = 0.8
# Terms in more than this fraction of all documents are too generic to serve as broader terms.
_MAX_BROADER_TERM_SHARE = 0.25
# Maximum number of common terms to broadcast. Affects shuffle size, not results.
_MAX_COMMON_TERMS = 500_000
# Texts with more unsafe words skip the passage prefilter, since checking each passage against
# such a long list would be quadratic in the text length. Does not affect results.
_MAX_PREFILTER_WORDS = 256
# A conservative bound on the floating-point error of a few logarithms.
_LOG_TOLERANCE = 1e-9


def stem(term: Column) -> Column:
    """Crudely generalise a term in any language: `car*` for `cardiology`, null for a short word."""
    return when(length(term) > 3, concat(left(term, lit(3)), lit("*")))


@dataclass(frozen=True)
class SanitizationPolicy:
    """Settings for which entities are protected and how much of them a term may disclose.

    E-mail addresses, IP addresses, card and phone numbers are always protected; `listed` adds
    names or diagnoses. A term is unsafe once it discloses the fraction `max_disclosure` of an
    entity's information, regardless of how few texts contain both or how far apart they are.

    Two settings, both off by default, retain more words at the cost of privacy. With a finite
    `reach`, a co-occurrence found in only one distinct text has full weight if the term is within
    that many characters of an entity, and weight `reach / distance` otherwise.
    `smoothing` adds that many pseudo-documents per term, containing the entity at its base rate.

    `generalize` overrides the corpus-derived taxonomy: it maps a lower-case term to a broader one
    or null. Unsafe terms are redacted from documents that contain an entity, or from all documents
    if `everywhere` is set.
    """

    listed: Sequence[str] = ()
    max_disclosure: float = 0.9
    reach: float = math.inf
    smoothing: float = 0.0
    generalize: ColumnTransform | None = None
    everywhere: bool = False

    def __post_init__(self) -> None:
        if self.reach <= 0 or self.smoothing < 0:
            raise ValueError("need reach > 0 and smoothing >= 0")


DEFAULT_POLICY = SanitizationPolicy()


@dataclass(frozen=True)
class _CorpusStats:
    """Materialised statistics for a corpus of `size` documents.

    `texts` has the distinct texts to edit, and `holders` maps each to its entities. `others` has
    the texts without entities, and is populated only if the policy sets `everywhere`.
    `frequencies` has each term's document frequency (`with_term`) over the whole corpus; `common`
    is the subset of most frequent terms, which stays small for any corpus.
    """

    size: int
    texts: DataFrame
    others: DataFrame
    holders: DataFrame
    passages: DataFrame
    frequencies: DataFrame
    common: DataFrame


def find_disclosing_terms(
    docs: DataFrame, policy: SanitizationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each unsafe `term` or generalisation with its maximum `disclosure` of any entity."""
    return _find_unsafe_terms(_compute_corpus_stats(docs, policy), policy).select(
        "term", "disclosure"
    )


def sanitize(docs: DataFrame, policy: SanitizationPolicy = DEFAULT_POLICY) -> DataFrame:
    """Redact full texts, adding `spans` (`kind`, `start`, `end`, `replacement`) and `sanitized_text`.

    Entity spans come first, ordered by kind and start, followed by generalised and then removed
    terms. Offsets are in code points. Null or empty text is unchanged and has no spans, and run
    time is linear in text length. Duplicate rows count as separate documents. A term exactly at
    the threshold is unsafe, and ties between equally rare broader terms break by code point order.
    All rows and other columns are preserved, regardless of id; existing `spans` and
    `sanitized_text` columns are overwritten. Empty input gives empty output.
    """
    digest_col, spans_col = (
        unique_column_name(docs, name) for name in ("digest", "planned")
    )
    corpus = _compute_corpus_stats(docs, policy)
    with eager_shuffle_cleanup(docs.sparkSession):
        unsafe = materialize(_find_unsafe_terms(corpus, policy))
    with (
        eager_shuffle_cleanup(docs.sparkSession),
        _editable_corpus(docs, corpus, unsafe, policy) as editable,
    ):
        replacements = materialize(
            _plan_replacements(editable, unsafe, policy).toDF(digest_col, spans_col)
        )

    # Join only the documents that can have spans.
    is_candidate = lit(policy.everywhere) | may_contain_pii(
        sanitize_text(), policy.listed
    )
    joined = (
        docs.filter(is_candidate)
        .withColumn(digest_col, _digest())
        .join(replacements, digest_col, "left")
    )
    result = docs.filter(~is_candidate).unionByName(
        joined.drop(digest_col), allowMissingColumns=True
    )
    result = result.withColumn("spans", coalesce(spans_col, array())).drop(spans_col)
    sanitized = replace_spans(
        sanitize_text(), col("spans"), lambda span: span.replacement
    )
    return result.withColumn("sanitized_text", when(col("text").isNotNull(), sanitized))


def _digest() -> Column:
    return unhex(sha2(sanitize_text(), 256))


def _compute_corpus_stats(docs: DataFrame, policy: SanitizationPolicy) -> _CorpusStats:
    force_skew_join_optimization(docs.sparkSession)
    docs = docs.select(sanitize_text().alias("text"))
    with eager_shuffle_cleanup(docs.sparkSession):
        annotated = materialize(_texts_with_entities(docs, policy))
        texts = annotated.filter("size(entities) > 0")
        entity_free_texts = annotated.filter("size(entities) = 0")
        entity_index = materialize(_build_entity_index(texts))
        max_entity_counts = entity_index.groupBy("text_id").agg(
            F.max("with_entity").alias("with_commonest")
        )
        passages = materialize(
            _split_passages(texts.join(max_entity_counts, "text_id"), "with_commonest")
        )
        frequencies = materialize(_document_frequencies(docs, texts, policy))
        min_frequency = frequencies.select(
            F.sum("with_term") / _MAX_COMMON_TERMS
        ).scalar()
        common_terms = materialize(
            frequencies.filter(col("with_term") >= min_frequency)
        )
    return _CorpusStats(
        docs.count(),
        texts,
        entity_free_texts,
        entity_index,
        passages,
        frequencies,
        common_terms,
    )


def _deduplicate_texts(docs: DataFrame, *columns: Column) -> DataFrame:
    """Return one row per distinct text, with its `digest`, `copies` count and the given columns."""
    hashed = docs.select(_digest().alias("digest"), *columns)
    first_values = (first(name).alias(name) for name in hashed.columns[1:])
    return hashed.groupBy("digest").agg(count("*").alias("copies"), *first_values)


def _texts_with_entities(docs: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Return the distinct texts that the policy may edit, with `entities` and a hashed `text_id`.

    Every row has a `text_hash`, but `text` is null unless it contains an entity.
    """
    # Wrap in a generator so that Spark does not re-evaluate PII detection in the filter.
    entities = explode(array(find_pii_spans(col("text"), policy.listed)))
    has_entity = F.size("entities") > 0
    texts = _deduplicate_texts(
        docs.withColumn("entities", entities).filter(
            lit(policy.everywhere) | has_entity
        ),
        col("entities"),
        xxhash64("text").alias("text_hash"),
        when(has_entity, col("text")).alias("text"),
    )
    return texts.withColumn("text_id", xxhash64(monotonically_increasing_id()))


def _build_entity_index(texts: DataFrame) -> DataFrame:
    """Map each `text_id` to the `signature` and document frequency (`with_entity`) of its entities."""
    entity = explode(array_distinct("entities.entity")).alias("entity")
    mentions = texts.select("text_id", "copies", entity)
    # Entities in exactly the same texts have the same statistics, so they are scored only once.
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), bit_xor("text_id").alias("signature")
    )
    entity_index = lookup(mentions, entity_stats, ["entity"], "inner")
    return entity_index.select("text_id", "signature", "with_entity").distinct()


def _document_frequencies(
    docs: DataFrame, texts: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Count the documents (`with_term`) that contain each `term` outside entity spans."""
    all_terms = array_distinct(regexp_extract_all(lower("text"), lit(_TERM), 0))
    all_terms = _with_broader_terms(all_terms, policy)
    non_entity_text = concat_ws(" ", gaps(col("text"), col("entities")).value)
    non_entity_terms = transform(
        regexp_extract_all(non_entity_text, lit(_TERM), 0), lambda word: lower(word)
    )
    non_entity_terms = _with_broader_terms(array_distinct(non_entity_terms), policy)
    # Count terms in all raw texts, then correct those that differ once entities are excluded.
    deltas_expr = "stack(2, array_except(written, own), -copies, array_except(own, written), copies)"
    corrections = (
        texts.withColumns({"written": all_terms, "own": non_entity_terms})
        .selectExpr(f"{deltas_expr} AS (terms, copies)")
        .selectExpr("explode(terms) AS term", "copies")
    )
    return (
        docs.select(explode(all_terms).alias("term"), expr("1L AS copies"))
        .union(corrections)
        .groupBy("term")
        .agg(F.sum("copies").alias("with_term"))
    )


@contextmanager
def _editable_corpus(
    docs: DataFrame, corpus: _CorpusStats, unsafe: DataFrame, policy: SanitizationPolicy
) -> Iterator[_CorpusStats]:
    """Yield the corpus with all texts the policy edits; added texts are materialised until exit."""
    if not policy.everywhere:
        yield corpus
        return
    with (
        materialized(_texts_with_unsafe_terms_only(docs, corpus, unsafe)) as texts,
        materialized(_unsafe_passages(docs, texts)) as passages,
    ):
        yield replace(
            corpus,
            texts=corpus.texts.unionByName(
                texts.drop("unsafe_terms"), allowMissingColumns=True
            ),
            passages=corpus.passages.unionByName(passages, allowMissingColumns=True),
        )


def _texts_with_unsafe_terms_only(
    docs: DataFrame, corpus: _CorpusStats, unsafe: DataFrame
) -> DataFrame:
    """Return the `digest` and `text_id` of each distinct text with an unsafe term but no entity.

    `unsafe_terms` lists the terms, or is null if there are too many. Texts and terms are shuffled
    as hashes. A collision only retains an extra passage, since edits use the actual words.
    """
    docs = docs.select(sanitize_text().alias("text"))
    word = explode(array_distinct(regexp_extract_all("text", lit(_TERM), 0)))
    # Hash in a separate projection so that Spark evaluates it per text rather than per word.
    words = docs.withColumn("text_hash", xxhash64("text")).withColumn("word", word)
    term_hash = xxhash64("term").alias("term_hash")
    term_set = collect_set("term")
    return (
        _drop_common_safe_words(words.withColumn("term", lower("word")), corpus, unsafe)
        .select("text_hash", term_hash)
        .join(unsafe.select("term", term_hash), "term_hash")
        .groupBy("text_hash")
        .agg(
            when(F.size(term_set) <= _MAX_PREFILTER_WORDS, term_set).alias(
                "unsafe_terms"
            )
        )
        .join(corpus.others, "text_hash")
        .select("digest", "text_id", "entities", "unsafe_terms")
    )


def _unsafe_passages(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the passages of `texts` that may need editing. The rest are not used downstream."""
    full_texts = _deduplicate_texts(docs, sanitize_text().alias("text")).join(
        texts, "digest"
    )
    words = regexp_extract_all("passage", lit(_TERM), 0)
    is_unsafe = arrays_overlap(
        transform(words, lambda word: lower(word)), "unsafe_terms"
    )
    passages = _split_passages(full_texts, "unsafe_terms")
    return passages.filter(isnull("unsafe_terms") | is_unsafe).drop("unsafe_terms")


def _split_passages(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each `passage` between entities, its offset (`origin`) and the nearest entity bounds."""
    segments = texts.select(
        "text_id",
        "copies",
        *passthrough_cols,
        F.size("entities").alias("last"),
        posexplode(gaps(col("text"), col("entities"))).alias("number", "gap"),
    )
    passage = explode(find_match_spans(col("gap.value"), _PASSAGE, isnotnull))
    return segments.withColumn("found", passage).selectExpr(
        "text_id",
        "copies",
        *passthrough_cols,
        "found.value AS passage",
        "gap.start + found.start AS origin",
        "if(number > 0, gap.start, NULL) AS entity_before",
        "if(number < last, gap.end, NULL) AS entity_after",
    )


def _tokenize_passages(passages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each word as a lower-case `term`, with `start`, `end` and `distance` to an entity."""
    tokenized = passages.withColumn(
        "steps", regexp_extract_all("passage", lit(_GAP_AND_TERM), 0)
    )
    words = posexplode(regexp_extract_all("passage", lit(_TERM), 0)).alias(
        "place", "word"
    )
    return (
        tokenized.select("*", words)
        .withColumn(
            "end", expr("origin + length(concat_ws('', slice(steps, 1, place + 1)))")
        )
        .withColumn("start", col("end") - length("word"))
        .selectExpr(
            *("text_id", "copies", "origin", "start", "end", *passthrough_cols),
            "lower(word) AS term",
            "least(start - entity_before, entity_after - end) AS distance",
        )
    )


def _with_broader_terms(terms: Column, policy: SanitizationPolicy) -> Column:
    """Extend distinct terms with their generalisations, if the policy defines a taxonomy."""

    def add_generalizations(base_terms: Column) -> Column:
        return array_union(
            base_terms, transform(base_terms, lambda term: policy.generalize(term))
        )

    return let(terms, add_generalizations) if policy.generalize else terms


def _find_candidate_terms(
    corpus: _CorpusStats, policy: SanitizationPolicy
) -> DataFrame:
    """Per text, return each `term` that may disclose one of its entities, with its minimum `distance`.

    A term cannot disclose more than its own information content. A common term with too little to
    disclose even the text's most frequent entity is safe for all of them, so it is filtered out
    before the shuffles.
    """
    term_information = log(lit(corpus.size + policy.smoothing))
    term_information -= log(col("with_term") + policy.smoothing)
    threshold = policy.max_disclosure * log(corpus.size / col("with_commonest"))
    is_safe = (col("term") == col("common_term")) & (
        term_information < threshold - _LOG_TOLERANCE
    )
    common_terms = corpus.common.withColumnRenamed("term", "common_term")
    return (
        _tokenize_passages(corpus.passages, "with_commonest")
        .withColumn("term", explode(_with_broader_terms(array("term"), policy)))
        .join(broadcast(common_terms), is_safe, "left_anti")
        .groupBy("text_id", "copies", "term")
        .agg(F.min("distance").alias("distance"))
    )


def _find_unsafe_terms(corpus: _CorpusStats, policy: SanitizationPolicy) -> DataFrame:
    """Return each unsafe `term` with its document frequency (`with_term`) and maximum `disclosure`."""
    cooccurrences = (
        corpus.holders.join(_find_candidate_terms(corpus, policy), "text_id")
        .groupBy("signature", "with_entity", "term")
        .agg(F.sum("copies"), count("*"), F.min("distance"))
        .toDF("signature", "with_entity", "term", "with_both", "texts", "distance")
    )

    is_weak_evidence = (col("texts") == 1) & (col("distance") > policy.reach)
    weight = when(is_weak_evidence, policy.reach / col("distance")).otherwise(1.0)
    # Disclosure is 1 minus the fraction of information still unknown: -log p(e | t) / -log p(e).
    inverse_frequency = lit(corpus.size) / col("with_entity")
    term_count = col("with_term") + policy.smoothing
    joint_count = col("with_both") * weight + policy.smoothing / inverse_frequency
    disclosure = 1 - try_divide(log(term_count / joint_count), log(inverse_frequency))
    return (
        cooccurrences.join(corpus.frequencies, "term")
        .filter(disclosure >= policy.max_disclosure)
        .groupBy("term", "with_term")
        .agg(F.max(disclosure).alias("disclosure"))
    )


def _drop_common_safe_words(
    words: DataFrame, corpus: _CorpusStats, unsafe: DataFrame
) -> DataFrame:
    """Drop words whose `term` is common and safe (the bulk of any text) without shuffling them."""
    safe_terms = corpus.common.select("term").join(unsafe, "term", "left_anti")
    return words.join(broadcast(safe_terms), "term", "left_anti")


def _join_unsafe_terms(
    words: DataFrame, corpus: _CorpusStats, unsafe: DataFrame
) -> DataFrame:
    """Join words to the unsafe terms."""
    return _drop_common_safe_words(words, corpus, unsafe).join(unsafe, "term")


def _find_subsuming_terms(
    corpus: _CorpusStats, unsafe: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Map each unsafe `term` to the rarest safe term that subsumes it (`broader`, in brackets).

    Requires at least two texts, since one cannot distinguish subsumption from chance co-occurrence.
    """
    text_counts = (
        occurrences.groupBy("term")
        .agg(count_distinct("text_id").alias("texts"))
        .filter("texts > 1")
    )
    max_frequency = _MAX_BROADER_TERM_SHARE * corpus.size
    generic_terms = corpus.common.filter(col("with_term") > max_frequency).selectExpr(
        "term AS broader"
    )
    context_terms = array_distinct(regexp_extract_all("context", lit(_TERM), 0))
    # Aggregate a term's passages per text before tokenising, so that each text counts once.
    cooccurrences = (
        lookup(
            occurrences.select("term", "with_term", "text_id", "origin"),
            text_counts,
            ["term"],
            "inner",
        )
        .join(corpus.passages, ["text_id", "origin"])
        .groupBy("term", "with_term", "texts", "text_id")
        .agg(concat_ws(" ", collect_set(lower("passage"))).alias("context"))
        .withColumn("broader", explode(context_terms))
        .join(broadcast(generic_terms), "broader", "left_anti")
        .groupBy("term", "with_term", "texts", "broader")
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= _SUBSUMPTION_THRESHOLD * col("texts"))
    )
    return (
        cooccurrences.join(unsafe.selectExpr("term AS broader"), "broader", "left_anti")
        .join(
            corpus.frequencies.filter("with_term > 1").toDF("broader", "with_broader"),
            "broader",
        )
        .filter(col("with_broader").between(col("with_term") + 1, max_frequency))
        .groupBy("term")
        .agg(
            expr(
                "concat('[', min(struct(with_broader, broader)).broader, ']') AS broader"
            )
        )
    )


def _plan_replacements(
    corpus: _CorpusStats, unsafe: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Return each editable text's digest and all its spans with their replacements."""
    occurrences = materialize(
        _join_unsafe_terms(
            _tokenize_passages(corpus.passages).drop("distance"), corpus, unsafe
        )
    )
    if policy.generalize is None:
        broader_terms = _find_subsuming_terms(corpus, unsafe, occurrences)
    else:
        broader_terms = unsafe.select(
            "term", policy.generalize(col("term")).alias("broader")
        )
        broader_terms = broader_terms.join(
            unsafe.selectExpr("term AS broader"), "broader", "left_anti"
        )

    def build_span(
        kind: Column, start: Column, end: Column, replacement: Column
    ) -> Column:
        placeholder = concat(lit("["), upper(kind), lit("]"))
        replacement_text = coalesce(replacement, placeholder).alias("replacement")
        return struct(
            kind.alias("kind"), start.alias("start"), end.alias("end"), replacement_text
        )

    kind = when(col("broader").isNull(), REMOVED).otherwise(GENERALIZED)
    edit = build_span(kind, col("start"), col("end"), col("broader"))
    edits = lookup(occurrences, broader_terms, ["term"]).groupBy("text_id")
    edits = edits.agg(collect_list(edit).alias("edits"))
    entity_spans = transform(
        "entities",
        lambda entity: build_span(entity.kind, entity.start, entity.end, lit(None)),
    )
    spans = concat(entity_spans, sort_array(coalesce("edits", array())))
    return corpus.texts.join(edits, "text_id", "left").select("digest", spans)
