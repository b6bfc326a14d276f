"""Brute-force, single-machine reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import combinations, cycle

import numpy as np
from tokenizers import Tokenizer

from martloom.llm.tokenizing import resolve_tokenizer_path
from martloom.llm.url_filter import Rule

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff([False, *mask, False])).tolist()
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))


def drop_masked(items, mask: list[bool]) -> list:
    return [item for item, is_masked in zip(items, mask, strict=True) if not is_masked]


def duplicate_byte_masks(texts: list[str | None], window_size: int) -> list[list[bool]]:
    """Return a mask per text marking the bytes in any window that occurs more than once."""
    encoded_texts = [(text or "").encode() for text in texts]
    starts_by_text = [
        range(len(encoded) - window_size + 1) for encoded in encoded_texts
    ]
    counts = Counter(
        hash(b[i : i + window_size])
        for b, starts in zip(encoded_texts, starts_by_text)
        for i in starts
    )
    masks = [[False] * len(encoded) for encoded in encoded_texts]
    for encoded, starts, mask in zip(encoded_texts, starts_by_text, masks, strict=True):
        for start in starts:
            if counts[hash(encoded[start : start + window_size])] > 1:
                mask[start : start + window_size] = [True] * window_size
    return masks


def duplicate_word_masks(texts: list[str | None], ngram_size: int) -> list[list[bool]]:
    """Return a mask per text marking the words in any n-gram seen earlier in input order."""
    seen, masks = set(), []
    for words in map(words_of, texts):
        masks.append([False] * len(words))
        for start in range(len(words) - ngram_size + 1):
            ngram = tuple(words[start : start + ngram_size])
            if ngram in seen:
                masks[-1][start : start + ngram_size] = [True] * ngram_size
            seen.add(ngram)
    return masks


def iter_line_spans(lines: list[str]):
    trimmed = [line.strip(" \t\r\x0b\x0c") for line in lines]
    for start, stop in combinations(range(len(lines) + 1), 2):
        yield start, stop, tuple(trimmed[start:stop])


def deduplicate_lines(
    texts: list[str | None],
    min_lines: int,
    min_chars: int,
    min_documents: int | None = None,
) -> list[list[str]]:
    """Return each text's non-blank lines, dropping repeats of long or frequent enough spans."""
    nonblank_lines = [
        [line for line in (text or "").split("\n") if words_of(line)] for text in texts
    ]
    docs_by_span = defaultdict(set)
    for doc_id, lines in enumerate(nonblank_lines):
        for _, _, span in iter_line_spans(lines):
            docs_by_span[span].add(doc_id)
    seen, deduplicated = set(), []
    for lines in nonblank_lines:
        mask = [False] * len(lines)
        for start, stop, span in iter_line_spans(lines):
            if span in seen and len(span) >= min_lines:
                is_frequent = (
                    min_documents is not None
                    and len(docs_by_span[span]) >= min_documents
                )
                if is_frequent or sum(map(len, span)) >= min_chars:
                    mask[start:stop] = [True] * len(span)
            seen.add(span)
        deduplicated.append(drop_masked(lines, mask))
    return deduplicated


def shingles(text: str | None, ngram_size: int = 5) -> frozenset[tuple[str, ...]]:
    words = words_of((text or "").encode().lower().decode())
    starts = range(max(len(words) - ngram_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + ngram_size]) for start in starts)


def connected_components(
    sets: list[frozenset], threshold_percent: int = 75
) -> list[int]:
    """Label each set with the lowest index in its component of the Jaccard similarity graph."""
    inverted_index = defaultdict(list)
    for set_id, elements in enumerate(sets):
        for element in elements:
            inverted_index[element].append(set_id)
    pairs = {
        pair
        for set_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(set_ids, 2)
    }
    labels = np.arange(len(sets))
    for left, right in pairs:
        overlap = len(sets[left] & sets[right])
        if 100 * overlap >= threshold_percent * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            min_label, max_label = sorted(labels[[left, right]])
            labels[labels == max_label] = min_label
    return labels.tolist()


def nearest_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int = 10
) -> list[tuple[float, int]]:
    """Return ``(distance, id)`` for the ``k`` nearest vectors, excluding the query itself."""
    ids = [vector_id for vector_id in vectors if vector_id != query_id]
    distances = np.linalg.norm(
        np.array([vectors[i] for i in ids]) - vectors[query_id], axis=1
    )
    return sorted(zip(distances.tolist(), ids, strict=True))[:k]


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    duplicate_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(duplicate_positions),
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def token_ids(name: str, text: str | None) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def mixing_targets(sizes: Mapping[str | None, int]) -> dict[str | None, float]:
    """Allocate 1.5x the total word count by weights 5, 2, 1, capping each source at 2x its size."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        total_weight = sum(uncapped_weights.values())
        targets = {
            name: remaining_budget * weight / total_weight
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in targets if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def match_url_rule(
    url: str | None, rules: Sequence[Rule]
) -> tuple[str, str, Rule | None]:
    """Return the URL's host, path and longest matching rule, if any."""
    host, slash, path = (
        (url or "").partition("://")[2].split("?")[0].split("#")[0].partition("/")
    )
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.host + rule.path), default=None),
    )
