"""Detect credentials in text using only built-in Spark functions.

Each rule's regex is compiled into a Boolean query over a trigram index, and the regex is evaluated
only on the candidate documents. A rule with no required trigrams falls back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from erario.functions.columns import let
from erario.llm.rows import nest_rows, text_or_empty, unnest_rows
from erario.llm.trigram_index import (
    MATCH_ALL,
    doc_bitmask,
    doc_block_id,
    build_index,
    search_index,
    build_trigram_query,
)
from erario.operators.staging import prepare_lookup


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. `pattern` is a Spark regex that must not match the empty string.

    A match whose capture `group` is shorter than `min_length` characters is discarded, but still
    consumes the matched text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Secrets identified by their general format.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# PEM-style private keys. Line breaks may be escaped, as they are in JSON. If the END line is
# missing, the match extends over all consecutive base64 lines.
_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_SEPARATOR = r"(?:\s|\\[rn]){1,32}"
_KEY_HEADERS = rf"(?:{_KEY_SEPARATOR}[A-Za-z-]+: [^\r\n\\]{{0,200}}(?=[\r\n\\])){{0,8}}"
_TERMINATED_KEY = rf"{_KEY_HEADERS}[A-Za-z0-9+/=\s\\]*-----END {_KEY_LABEL}"
_UNTERMINATED_KEY = rf"(?:{_KEY_SEPARATOR}[A-Za-z0-9+/=]{{40,}})++"

# Secrets identified by a documented prefix or header.
PREFIX_RULES = (
    SecretRule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}(?:{_TERMINATED_KEY}|{_UNTERMINATED_KEY})?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +[A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("repository_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
)

DEFAULT_RULES = BASE_RULES + PREFIX_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a `secrets` column with each match's `kind`, `start` and `end`, sorted by start and rule.

    Offsets are zero-based code point positions, and `end` is exclusive. Matches of one rule are
    leftmost and non-overlapping, but matches of different rules may overlap. `index` is a
    precomputed `build_index(docs)`; if omitted, the required postings are built on the fly. Null
    or empty text has no matches. Documents with a null id are not indexed, so they are scanned
    with every rule.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    index_queries = [query for query in queries.values() if query != MATCH_ALL]
    nested_df = nest_rows(docs)
    doc_id = col("row.doc_id")
    if index_queries:
        candidates_df = search_index(
            build_index(docs) if index is None else index, index_queries
        )
        # Null ids can join to any block, so use the text hash as their join key to avoid skew.
        nested_df = nested_df.withColumn(
            "block", coalesce(doc_block_id(doc_id), xxhash64(text_or_empty()))
        )
        nested_df = nested_df.join(prepare_lookup(candidates_df), "block", "left")

    def is_candidate(query) -> Column:
        if query == MATCH_ALL:
            return lit(True)
        bitmap = col("candidates")[index_queries.index(query)]
        return doc_id.isNull() | coalesce(
            bitmap.bitwiseAND(doc_bitmask(doc_id)) != 0, lit(False)
        )

    def apply_rule(rule_idx: int, rule: SecretRule) -> Column:
        has_match = is_candidate(queries[rule]) & text_or_empty().rlike(rule.pattern)
        return when(
            has_match, _find_rule_spans(text_or_empty(), rule, rule_idx)
        ).otherwise(array())

    matches = sort_array(
        concat(*(apply_rule(rule_idx, rule) for rule_idx, rule in enumerate(rules)))
    )
    fields = ("kind", "start", "end")
    secrets = transform(
        matches, lambda span: struct(*(span[f].alias(f) for f in fields))
    )
    return unnest_rows(nested_df, secrets=secrets)


def _find_rule_spans(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return the spans matched by a rule.

    Spark does not expose match offsets, so they are derived from cumulative match and gap lengths.
    """

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda string: F.length(string))

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(split(text, rule.pattern)), 1, size(match_lengths)
        )
        ends = let(
            zip_with(gap_lengths, match_lengths, lambda gap, length: gap + length),
            _prefix_sums,
        )
        return zip_with(ends, match_lengths, build_span)

    def build_span(end: Column, length: Column) -> Column:
        sort_fields = ((end - length).alias("start"), lit(rule_idx).alias("rule"))
        return struct(*sort_fields, end.alias("end"), lit(rule.kind).alias("kind"))

    pattern = lit(rule.pattern)
    all_spans = let(get_lengths(regexp_extract_all(text, pattern, 0)), build_spans)
    group_lengths = get_lengths(regexp_extract_all(text, pattern, rule.group))
    return array_compact(
        zip_with(
            all_spans,
            group_lengths,
            lambda span, length: when(length >= rule.min_length, span),
        )
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums in log n passes, avoiding the quadratic cost of repeated appends."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - stride)))

    exponents = sequence(lit(0), ceil(log2(size(numbers))).cast("int"))
    return aggregate(exponents, numbers.cast("array<int>"), scan_step)
