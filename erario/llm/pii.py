"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass over each text finds the anchors for all PII kinds: at-signs, URL
schemes, digit pairs and cue words. A small parser runs only at those anchors to find the bounds of
the value and validate it. Documents are processed in their input partitions, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import product
from string import digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from erario.llm import pii_parsers as parsers
from erario.llm.arrays import MAX_BATCH_BYTES, chunked
from erario.llm.rows import nest_rows, text_or_empty, unnest_rows, refresh_char_count


class PiiKind(NamedTuple):
    """A kind of PII, with its lowercase ASCII `anchors` and the parser to run at each one."""

    name: str
    anchors: Sequence[str]
    parse: Callable[[str, int, int, int], parsers.Match | None]


def _expand_combinations(*choices: Sequence[str]) -> list[str]:
    return ["".join(parts) for parts in product(*choices)]


# PII detected by format alone.
BASE_KINDS = (
    PiiKind("email", ["@"], parsers.email),
    PiiKind("ip", _expand_combinations(digits, ".", digits), parsers.ip_address),
    PiiKind("card", _expand_combinations(digits, ["", " ", "-"], digits), parsers.card),
    PiiKind("phone", _expand_combinations("+", digits), parsers.phone),
)

_NUMBER_CUE_SUFFIXES = [" number", " no", " #", ":"]

# PII detected from the surrounding context.
CONTEXT_KINDS = (
    PiiKind(
        "adjacent_card", _expand_combinations(digits, digits), parsers.adjacent_card
    ),
    PiiKind(
        "adjacent_phone", _expand_combinations("+", digits), parsers.adjacent_phone
    ),
    PiiKind("url_login", ["://"], parsers.url_login),
    PiiKind(
        "local_phone",
        _expand_combinations(
            ["tel", "phone", "telephone", "mobile", "fax"], _NUMBER_CUE_SUFFIXES
        ),
        parsers.local_phone,
    ),
    PiiKind("iban", ["iban"], parsers.iban),
    PiiKind(
        "account",
        _expand_combinations(["account", "acct", "routing"], _NUMBER_CUE_SUFFIXES),
        parsers.identifier,
    ),
    PiiKind(
        "personal_id",
        [
            "ssn",
            "dni",
            *_expand_combinations(
                ["passport", "social security", "tax id"], _NUMBER_CUE_SUFFIXES
            ),
        ],
        parsers.identifier,
    ),
)

DEFAULT_KINDS = BASE_KINDS + CONTEXT_KINDS

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class PiiScanner:
    """Aho-Corasick scanner for the given PII kinds, built once per task."""

    def __init__(self, kinds: Sequence[PiiKind] = DEFAULT_KINDS) -> None:
        self._kinds = kinds
        kind_ids_by_anchor = defaultdict(list)
        for kind_id, kind in enumerate(kinds):
            for anchor in kind.anchors:
                kind_ids_by_anchor[anchor].append(kind_id)
        self._automaton = ahocorasick.Automaton()
        for anchor, kind_ids in kind_ids_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), kind_ids))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return the kind, start and end of each PII match, ordered by kind and then by start."""
        # Each non-ASCII character becomes one question mark, so offsets match the original text.
        normalized = text.encode("ascii", "replace").lower().decode()
        floors, matches = [0] * len(self._kinds), []
        for last_index, (length, kind_ids) in self._automaton.iter(normalized):
            start = last_index + 1 - length
            for kind_id in kind_ids:
                if start >= floors[kind_id]:
                    match = self._kinds[kind_id].parse(
                        normalized, start, last_index + 1, floors[kind_id]
                    )
                    if match:
                        floors[kind_id] = match.end
                        if match.valid:
                            matches.append((kind_id, match.start, match.end))
        return [
            (self._kinds[kind_id].name, start, end)
            for kind_id, start, end in sorted(matches)
        ]

    def mask(self, text: str) -> str:
        """Replace each PII match with a placeholder for its kind, such as `[EMAIL]`."""
        parts, cursor = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def find_pii(docs: DataFrame, kinds: Sequence[PiiKind] = DEFAULT_KINDS) -> DataFrame:
    """Add a `pii` column of (`kind`, `start`, `end`) spans, ordered by kind and then by start.

    Offsets are zero-based code point positions, and the end is exclusive. Matches of one kind are
    leftmost and non-overlapping, and substrings of a match that fails validation are not retried.
    Matches of different kinds may overlap. A null or empty text has no spans.
    """

    @arrow_udf(_SPANS_TYPE)
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner(kinds)
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py()) for text in texts], _ARROW_SPANS_TYPE
            )

    return unnest_rows(nest_rows(docs), pii=find_spans(text_or_empty()))


def mask_pii(docs: DataFrame, kinds: Sequence[PiiKind] = DEFAULT_KINDS) -> DataFrame:
    """Mask the spans that `find_pii` detects in `text`, and update `n_chars` if present.

    Overlapping spans share the placeholder of the first span. A null text stays null.
    """

    @arrow_udf("string")
    def mask_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner(kinds)
        for texts in batches:
            for chunk in chunked((text.as_py() for text in texts), MAX_BATCH_BYTES):
                text_pairs = zip(chunk, map(scanner.mask, chunk), strict=True)
                yield pa.array(
                    [None if new == old else new for old, new in text_pairs],
                    pa.string(),
                )

    # The UDF returns null for unchanged texts to avoid sending them back to the JVM.
    text = coalesce(mask_texts(text_or_empty()), col("row.text").cast("string"))
    return refresh_char_count(unnest_rows(nest_rows(docs), text=text))
