"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Sequence

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

Span = tuple[str, int, int]


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def _extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    weighted = (digit * (1 + i % 2) for i, digit in enumerate(digits))
    return 16 <= len(digits) <= 19 and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0


_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}

_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}


def _find_spans(text: str | None, rules: dict) -> list[Span]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def secrets(text: str | None) -> list[Span]:
    return sorted(_find_spans(text, _SECRET_RULES), key=lambda span: span[1])


def personal_data(text: str | None) -> list[Span]:
    return _find_spans(text, _PII_RULES)


def _sliding_windows(items: Sequence, size: int) -> list:
    return [items[i : i + size] for i in range(len(items) - size + 1)]


def _merge_marked_windows(mask: Sequence[bool], size: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows whose start positions are set in `mask` into spans."""
    spans = []
    for start in (i for i, is_marked in enumerate(mask) if is_marked):
        span_start = spans.pop()[0] if spans and start <= spans[-1][1] else start
        spans.append((span_start, start + size))
    return spans


def remove_spans(items: Sequence, spans: Sequence[tuple[int, int]]) -> list:
    removed_indices = {i for start, end in spans for i in range(start, end)}
    return [item for i, item in enumerate(items) if i not in removed_indices]


def find_duplicate_byte_spans(
    texts: Sequence[str | None], size: int
) -> list[list[tuple[int, int]]]:
    windows = [_sliding_windows((text or "").encode(), size) for text in texts]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        _merge_marked_windows([counts[window] > 1 for window in doc_windows], size)
        for doc_windows in windows
    ]


def find_duplicate_passage_spans(
    rows: Sequence[tuple], size: int
) -> list[list[tuple[int, int]]]:
    ids = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    windows = [_sliding_windows(tuple(split_words(text)), size) for _, text in rows]
    min_doc_ids = {}
    for doc_id, doc_windows in zip(ids, windows, strict=True):
        for window in doc_windows:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    pairs = zip(ids, windows, strict=True)
    return [
        _merge_marked_windows(
            [min_doc_ids[window] < doc_id for window in doc_windows], size
        )
        for doc_id, doc_windows in pairs
    ]


def compute_text_signals(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(_sliding_windows(words, 8))
    repeated_spans = _merge_marked_windows(
        [counts[window] > 1 for window in _sliding_windows(words, 8)], 8
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        sum(end - start for start, end in repeated_spans),
    )


def simhash(text: str | None, size: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = _sliding_windows(words, min(size, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def find_near_duplicate_groups(
    fingerprints: Sequence[int], max_distance: int
) -> set[frozenset[int]]:
    groups: list[set[int]] = []
    for fingerprint in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any(
                ((fingerprint ^ other) % 2**64).bit_count() <= max_distance
                for other in group
            )
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {fingerprint}.union(*matching_groups)
        ]
    return set(map(frozenset, groups))
