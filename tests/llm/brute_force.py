"""Brute-force reference implementations of the corpus operators."""

import base64
import math
import os
import re
from collections import Counter
from collections.abc import Callable, Sequence
from pathlib import Path

import regex
import tiktoken
import xxhash

from rotaledger.llm.merge_replay import SPLIT_PATTERN


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def build_tiktoken_encoding(ranks: dict[bytes, int] | None = None) -> tiktoken.Encoding:
    if ranks is None:
        vocab_bytes = Path(
            os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
        ).read_bytes()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_bytes.splitlines())
        }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def fingerprint(text: str | None) -> int:
    tokens = words(text)
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    component_ids = [None] * num_nodes
    for start in range(num_nodes):
        queue = [start]
        for node in queue:
            if component_ids[node] is None:
                component_ids[node] = start
                queue += [
                    n
                    for n in range(num_nodes)
                    if component_ids[n] is None and has_edge(node, n)
                ]
    return component_ids


def fit_unigram_scorer(
    training_texts: Sequence[str | None],
) -> Callable[[str | None], tuple]:
    counts = Counter(token for text in training_texts for token in [*words(text), None])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score_text(text: str | None) -> tuple:
        token_counts = [counts[token] for token in [*words(text), None]]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts),
        )

    return score_text


def remove_repeated_spans(
    texts: Sequence[str | None], window_size: int
) -> dict[str | None, tuple[list, bytes]]:
    def get_windows(text: str | None) -> list[bytes]:
        data = (text or "").encode()
        return [data[i : i + window_size] for i in range(len(data) - window_size + 1)]

    counts = Counter(window for text in texts for window in get_windows(text))
    results = {}
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(get_windows(text)):
            if counts[window] > 1:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        removed_spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        results[text] = removed_spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    detectors = {
        "assign": (assignment_pattern, lambda match: len(match[2]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
    }
    return sorted(_find_entity_matches(text, detectors), key=lambda span: span[1])


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: re.Match) -> list[int]:
        return [int(char) for char in match[0] if char.isdigit()]

    def is_valid_card(match: re.Match) -> bool:
        luhn_terms = (
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return 16 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return (
        _find_entity_matches(text, detectors) if re.search("[0-9@]", text or "") else []
    )


def find_disclosing_word_spans(
    texts: Sequence[str],
) -> dict[str, list[tuple[int, int]]]:
    """Return each text's spans of words with a disclosure score of at least 0.9 for any corpus entity."""
    term_spans_by_text = {}
    term_counts = Counter()
    entity_counts = Counter()
    cooccurrence_counts = Counter()
    for text in texts:
        entities, masked_text = set(), text
        for entity_type, start, end in personal_data(text):
            value = text[start:end].lower()
            entities.add(
                re.sub("[^0-9]", "", value)
                if entity_type in ("card", "phone")
                else value
            )
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
        matches = regex.finditer(r"[\p{L}\p{M}\p{N}]+", masked_text)
        term_spans_by_text[text] = {match.span(): match[0].lower() for match in matches}
        terms = set(term_spans_by_text[text].values())
        term_counts.update(terms)
        entity_counts.update(entities)
        cooccurrence_counts.update(
            (term, entity) for term in terms for entity in entities
        )
    disclosing_terms = {
        term
        for (term, entity), pair_count in cooccurrence_counts.items()
        if term_counts[term] / pair_count <= (len(texts) / entity_counts[entity]) ** 0.1
    }
    return {
        text: [span for span in term_by_span if term_by_span[span] in disclosing_terms]
        for text, term_by_span in term_spans_by_text.items()
    }


def _find_entity_matches(
    text: str | None, detectors: dict
) -> list[tuple[str, int, int]]:
    return [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
