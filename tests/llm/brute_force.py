"""Brute-force reference implementations of the corpus operators in pure Python."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def benchmark_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_benchmark_matches(
    texts, items, ngram_size_fn=lambda n_words: min(n_words, 13)
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, number of words covered by benchmark n-grams, and matching item ids."""
    ngram_index = {}
    for item_id, text in items:
        words = benchmark_words(text)
        size = ngram_size_fn(len(words))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    results, sizes = [], set(map(len, ngram_index))
    for words in map(benchmark_words, texts):
        matched_positions, matched_ids = set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (len(words), len(matched_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + bool(words))
    )


def find_similar_pairs(sets_by_id: dict, threshold: float) -> list[tuple]:
    numer, denom = Fraction(str(threshold)).as_integer_ratio()
    pairs = []
    for (id_a, set_a), (id_b, set_b) in combinations(sorted(sets_by_id.items()), 2):
        if denom * min(len(set_a), len(set_b)) >= numer * max(
            len(set_a), len(set_b), 1
        ):
            if denom * (n_shared := len(set_a & set_b)) >= numer * (
                n_union := len(set_a) + len(set_b) - n_shared
            ):
                pairs.append((id_a, id_b, n_shared, n_union))
    return pairs


def components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right)
        for left, right, *_ in edges
        if component_ids[left] != component_ids[right]
    ]:
        for left, right in unmerged_edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return component_ids


def without_repeats(texts, window: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove duplicated substrings, returning the removed byte ranges and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[pos : pos + window])
        for data in encoded_texts
        for pos in range(len(data) - window + 1)
    )
    results = []
    for data in encoded_texts:
        removed = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if counts[hash(data[pos : pos + window])] > 1:
                removed[pos : pos + window] = b"\1" * window
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def _extract_digits(match: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", match)))


def _is_valid_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
