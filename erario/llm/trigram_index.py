"""An inverted index from trigrams to documents, used to prefilter candidates for a regex search.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Texts and patterns are
normalized the same way: ASCII letters are lowercased and non-ASCII characters become `?`. Postings
are bitmaps over blocks of 64 ids, so frequent trigrams cause no skew and intersection is one AND.
"""

import operator
import re
import sys
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    exists,
    explode,
    greatest,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    shiftright,
    substring,
    transform,
    when,
)

from erario.functions.columns import let
from erario.llm.rows import text_or_empty

if sys.version_info >= (3, 11):
    from re import _parser as regex_syntax
else:
    import sre_parse as regex_syntax

_BLOCK_BITS = 6
_PIECE_BYTES = 2048

# Subpatterns that can match more strings than this are not enumerated.
_MAX_STRINGS = 8

# Syntax that Spark's regex engine interprets differently from Python's: nested character classes,
# `\v`, octal escapes, and the comments and Unicode case flags.
_INCOMPATIBLE_SYNTAX = re.compile(
    r"\[\^?\]?(\\.|[^\]\\])*(\[|&&)|\\[v0]|\(\?[a-z]*[xu]"
)


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query over trigrams: the AND of `terms`, or their OR if `either` is set."""

    terms: frozenset["TrigramQuery | str"] = frozenset()
    either: bool = False

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        nested = (
            term.trigrams() for term in self.terms if isinstance(term, TrigramQuery)
        )
        return {term for term in self.terms if isinstance(term, str)}.union(*nested)

    def bitmap(self, postings: Mapping[str, Column]) -> Column:
        """Return the bitmap of matching documents in a block, given each trigram's bitmap."""
        term_bitmaps = (
            postings[term] if isinstance(term, str) else term.bitmap(postings)
            for term in self.terms
        )
        return reduce(
            Column.bitwiseOR if self.either else Column.bitwiseAND, term_bitmaps
        )


# The query for a pattern with no required trigrams.
MATCH_ALL = TrigramQuery()


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query satisfied by every text that contains a match for `pattern`.

    Returns `MATCH_ALL` if no trigram is required or the pattern uses Spark-specific syntax.
    """
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        parsed = regex_syntax.parse(pattern, re.ASCII)
    except (re.error, ValueError):
        return MATCH_ALL
    return _as_query(_analyze_sequence(parsed))


# The result of analyzing a subpattern: the exact strings it matches, or a necessary condition.
_PatternInfo = frozenset[str] | TrigramQuery


def _analyze_sequence(nodes: Iterable[tuple]) -> _PatternInfo:
    """Enumerate matching strings up to `_MAX_STRINGS`, then fall back to a trigram query."""
    conditions, strings = [], frozenset([""])
    for opcode, value in nodes:
        node_info = _analyze_node(str(opcode), value)
        if isinstance(node_info, TrigramQuery):
            conditions += [_as_query(strings), node_info]
            strings = frozenset([""])
        elif len(strings) * len(node_info) > _MAX_STRINGS:
            conditions.append(_as_query(strings))
            strings = node_info
        else:
            strings = frozenset(
                prefix + suffix for prefix in strings for suffix in node_info
            )
    return _all_of([*conditions, _as_query(strings)]) if conditions else strings


def _analyze_node(opcode: str, value) -> _PatternInfo:
    if opcode == "LITERAL":
        return frozenset([chr(value).lower() if value < 128 else "?"])
    if opcode == "RANGE" and value[1] - value[0] < _MAX_STRINGS:
        return _merge_alternatives(
            [_analyze_node("LITERAL", code) for code in range(value[0], value[1] + 1)]
        )
    if opcode == "IN":
        return _merge_alternatives([_analyze_node(str(op), arg) for op, arg in value])
    if opcode == "BRANCH":
        return _merge_alternatives([_analyze_sequence(branch) for branch in value[1]])
    if opcode == "SUBPATTERN":
        return _analyze_sequence(value[-1])
    if opcode.endswith("_REPEAT"):
        min_repeats, max_repeats, body = value
        if min_repeats:
            return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
        if max_repeats == 1:
            return _merge_alternatives([frozenset([""]), _analyze_sequence(body)])
    return MATCH_ALL


def _merge_alternatives(alternatives: list[_PatternInfo]) -> _PatternInfo:
    if all(isinstance(alternative, frozenset) for alternative in alternatives):
        strings = reduce(operator.or_, alternatives)
        if len(strings) <= _MAX_STRINGS:
            return strings
    return _any_of(map(_as_query, alternatives))


def _as_query(description: _PatternInfo) -> TrigramQuery:
    if isinstance(description, TrigramQuery):
        return description
    return _any_of(
        TrigramQuery(frozenset(string[i : i + 3] for i in range(len(string) - 2)))
        for string in description
    )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries) - {MATCH_ALL}
    return next(iter(terms)) if len(terms) == 1 else TrigramQuery(terms)


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else TrigramQuery(terms, either=True)


def doc_block_id(doc_id: Column) -> Column:
    """Return the id of the block that contains the document."""
    return shiftright(doc_id.cast("long"), _BLOCK_BITS)


def doc_bitmask(doc_id: Column) -> Column:
    """Return a block bitmap with only this document's bit set."""
    bit_offset = doc_id.cast("long").bitwiseAND(2**_BLOCK_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_offset)


def build_index(docs_df: DataFrame) -> DataFrame:
    """Build the postings: per `trigram` and `block`, a bitmap of the `documents` containing it.

    Persist the index to reuse it across scans. If it is queried directly, Spark builds only the
    requested postings. Documents with null ids are skipped, and duplicate ids share postings.
    """

    def split_into_chunks(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(_PIECE_BYTES))
        return transform(starts, lambda start: substring(data, start, _PIECE_BYTES + 2))

    normalized = lower(
        regexp_replace(text_or_empty("text"), r"[^\x00-\x7F]", "?")
    ).cast("binary")
    doc_id = col("doc_id")
    positions = sequence(lit(1), greatest(length("piece") - 2, lit(1)))
    return (
        docs_df.filter(doc_id.isNotNull())
        .select(
            doc_block_id(doc_id).alias("block"),
            doc_bitmask(doc_id).alias("bit"),
            explode(let(normalized, split_into_chunks)).alias("piece"),
        )
        .filter(length("piece") >= 3)
        .withColumn("at", explode(positions))
        .groupBy(
            substring("piece", col("at"), 3).cast("string").alias("trigram"), "block"
        )
        .agg(bit_or("bit").alias("documents"))
    )


def search_index(index_df: DataFrame, queries: list[TrigramQuery]) -> DataFrame:
    """Return each matching `block` with its `candidates`, an array of one bitmap per query."""
    trigram = col("trigram")
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = {
        term: bit_or(when(trigram == term, col("documents")).otherwise(0))
        for term in query_trigrams
    }
    return (
        index_df.filter(trigram.isin(query_trigrams))
        .groupBy("block")
        .agg(array(*(query.bitmap(postings) for query in queries)).alias("candidates"))
        .filter(exists("candidates", lambda bitmap: bitmap != 0))
    )
