"""Detect and redact credentials using three regex patterns and a conditional random field (CRF).

The CRF assigns each token a BIO (begin, inside, outside) tag, using Viterbi decoding over whole
texts. It catches what the patterns miss: bearer tokens, passwords in URLs, private keys, service
keys and secrets mentioned in prose. No manual labels are needed: it is trained on corpus excerpts
weakly labelled by the patterns, and on synthetic secrets injected into those excerpts.
"""

import random
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from rotaledger.llm import arrays
from rotaledger.llm.crf import LinearChainCrf
from rotaledger.llm.frames import sample_excerpt, sanitize_text, with_computed
from rotaledger.llm.secret_examples import (
    Example,
    Span,
    inject_labelled_lines,
    generate_formatted_negative,
)
from rotaledger.llm.secret_features import (
    AFTER_BLANK,
    FEATURE_COUNT,
    TokenFeatures,
    extract_token_features,
)

OUTSIDE, BEGIN, INSIDE = range(3)

# Maps each kind to (regex, minimum secret length). The last capture group is the secret itself.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED = "tagged"
KINDS = (*PATTERNS, TAGGED)

_HASH_BUCKETS = 1 << 52


class _Finding(NamedTuple):
    """A detected span whose secret runs from `hidden` to `end`. Field order sets the sort order."""

    start: int
    kind: int
    end: int
    hidden: int


def train_secret_tagger(
    docs: DataFrame,
    *,
    sample_size: int = 500,
    excerpt_chars: int = 400,
    num_synthetic: int = 3000,
    labelled_examples: Iterable[Example] = (),
    seed: int = 0,
) -> LinearChainCrf:
    """Train a secret tagger adapted to the given corpus, which may be empty.

    The training set contains up to `sample_size` hash-sampled excerpts of `excerpt_chars`
    characters, `num_synthetic` texts with injected lines, a third as many negative examples in
    unusual formats, and any span-annotated texts passed as `labelled_examples`.
    """
    examples = _weakly_label_excerpts(
        _sample_excerpts(docs, sample_size, excerpt_chars)
    )
    contexts = [text for text, spans in examples if not spans] or [""]
    rng = random.Random(seed)
    for i in range(num_synthetic):
        examples.append(
            inject_labelled_lines(rng.choice(contexts) if i % 4 else "", rng)
        )
    examples.extend(
        generate_formatted_negative(rng.choice(contexts), rng)
        for _ in range(num_synthetic // 3)
    )
    examples.extend(labelled_examples)

    tokens = extract_token_features(
        pa.array([text for text, _ in examples], pa.string())
    )
    tags = _spans_to_bio_tags(tokens, [spans for _, spans in examples])
    shape = (FEATURE_COUNT, INSIDE + 1)
    shuffle_rng = np.random.default_rng(seed)
    # Forbid INSIDE after whitespace so that each word of a secret needs its own evidence.
    # Otherwise a small bias would accumulate over a long sequence.
    forbidden_tags = [(AFTER_BLANK, INSIDE)]
    return LinearChainCrf.fit(
        tokens.features, tags, tokens.offsets, shape, shuffle_rng, forbidden_tags
    )


def scan_secrets(
    docs: DataFrame, tagger: LinearChainCrf, mask: str = "[SECRET]"
) -> DataFrame:
    """Scan each text in full and add `secrets` spans (`kind`, `start`, `end`) and `redacted_text`.

    Spans use code point offsets and are ordered by start, then by `KINDS`. Each pattern reports its
    leftmost non-overlapping matches, so different kinds may overlap. Predicted spans are added
    unless already covered by secrets the patterns matched. Redaction replaces each secret with
    `mask` but preserves the key name in an assignment.

    Null and empty texts have no spans and are unchanged. Long texts are not truncated, so memory
    use grows with text length. Viterbi breaks ties in the order outside, begin, inside. All rows,
    including duplicates, are kept with their other columns; existing `secrets` and `redacted_text`
    columns are overwritten. Empty input produces empty output.
    """
    output_schema = "secrets array<struct<kind: string, start: int, end: int>>, redacted_text string"
    scanned = with_computed(
        docs, sanitize_text(), partial(_scan_batch, tagger, mask), output_schema
    )
    return scanned.withColumn("redacted_text", coalesce("redacted_text", "text"))


def _scan_batch(tagger: LinearChainCrf, mask: str, texts: pa.Array) -> list[list]:
    """Return each text's secret spans and its redacted text (None if it has no spans)."""
    findings = _find_pattern_matches(texts)
    for text_index, spans in _predict_spans(tagger, texts).items():
        is_covered = np.zeros(max(end for _, end in spans), bool)
        for finding in findings[text_index]:
            is_covered[finding.hidden : finding.end] = True
        new_spans = (
            (start, end) for start, end in spans if not is_covered[start:end].all()
        )
        findings[text_index] += [
            _Finding(start, KINDS.index(TAGGED), end, start) for start, end in new_spans
        ]
    return [
        [
            [(KINDS[kind], start, end) for start, kind, end, _ in sorted(text_findings)]
            for text_findings in findings
        ],
        [
            _redact(text.as_py(), text_findings, mask) if text_findings else None
            for text, text_findings in zip(texts, findings)
        ],
    ]


def _find_pattern_matches(texts: pa.Array) -> list[list[_Finding]]:
    findings = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in enumerate(PATTERNS.values()):
        # Prefilter with Arrow's regex engine, which rejects most texts much faster than `re`.
        for text_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            findings[text_index] += [
                _Finding(match.start(), kind, match.end(), match.start(match.lastindex))
                for match in re.finditer(pattern, texts[text_index].as_py(), re.ASCII)
                if len(match[match.lastindex]) >= min_length
            ]
    return findings


def _predict_spans(tagger: LinearChainCrf, texts: pa.Array) -> dict[int, list[Span]]:
    tokens = extract_token_features(texts)
    tags = tagger.decode(tokens.features, tokens.offsets)
    boundaries = np.append(tokens.offsets, np.flatnonzero(tags == BEGIN))
    run_starts, run_ends = arrays.find_true_runs(tags != OUTSIDE, boundaries)
    text_indices = tokens.offsets.searchsorted(run_starts, "right") - 1
    spans = {}
    for text_index, start, end in zip(
        text_indices, tokens.starts[run_starts], tokens.ends[run_ends - 1]
    ):
        spans.setdefault(text_index, []).append((int(start), int(end)))
    return spans


def _redact(text: str, findings: list[_Finding], mask: str) -> str:
    def iter_unredacted_parts() -> Iterator[str]:
        cursor = None
        for secret_start, end in sorted(
            (finding.hidden, finding.end) for finding in findings
        ):
            if cursor is None or secret_start > cursor:
                yield text[cursor:secret_start]
            cursor = max(cursor or 0, end)
        yield text[cursor:]

    return mask.join(iter_unredacted_parts())


def _sample_excerpts(docs: DataFrame, sample_size: int, excerpt_chars: int) -> pa.Array:
    """Return excerpts of the lowest-hash documents, sorting only about `2 * sample_size` rows."""
    hashed = docs.select(
        "text", pmod(xxhash64("doc_id", "text"), lit(_HASH_BUCKETS)).alias("draw")
    )
    candidates = hashed.filter(
        col("draw") < 2 * sample_size / max(docs.count(), 1) * _HASH_BUCKETS
    )
    ranked = candidates.select(
        "draw", sample_excerpt(excerpt_chars).alias("text")
    ).orderBy("draw", "text")
    return ranked.limit(sample_size).toArrow()["text"].combine_chunks()


def _weakly_label_excerpts(excerpts: pa.Array) -> list[Example]:
    """Label excerpts with the patterns, dropping any with an unmatched random-looking value."""
    spans = [
        [(finding.hidden, finding.end) for finding in findings]
        for findings in _find_pattern_matches(excerpts)
    ]
    tokens = extract_token_features(excerpts)
    ambiguous_counts = arrays.segment_sum(
        tokens.is_random & (_spans_to_bio_tags(tokens, spans) == OUTSIDE),
        tokens.offsets,
    )
    return list(compress(zip(excerpts.to_pylist(), spans), ambiguous_counts == 0))


def _spans_to_bio_tags(tokens: TokenFeatures, spans: list[list[Span]]) -> np.ndarray:
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text_start, text_end, text_spans in zip(
        tokens.offsets, tokens.offsets[1:], spans
    ):
        for start, end in sorted(text_spans, reverse=True):
            tag_start = text_start + tokens.ends[text_start:text_end].searchsorted(
                start, "right"
            )
            tag_end = text_start + tokens.starts[text_start:text_end].searchsorted(end)
            tags[tag_start:tag_end] = INSIDE
            tags[tag_start:tag_end][:1] = BEGIN
    return np.where((tags == INSIDE) & (tokens.features[0] == AFTER_BLANK), BEGIN, tags)
