"""Rule-based quality filtering for documents and their source hosts.

A document that fails a rule is rejected. A host with a far higher failure rate than usual is
rejected entirely, since its other pages tend to be low-quality content that the rules miss. Failure
rates are first shrunk towards a beta prior fitted to all hosts, so a small host is not rejected
over a few bad pages. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from erario.functions.columns import any_of, let
from erario.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    with_document_key,
    text_or_empty,
    unnest_rows,
)
from erario.operators.staging import (
    checkpoint,
    prepare_lookup,
    salted_lookup_join,
    stage,
)

_SPACE = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 8

# Minimum and maximum prior strength, as an equivalent number of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1e9)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document or a host."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    # A host is rejected if its smoothed pass rate is below this fraction of the corpus pass rate.
    min_relative_pass_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate."""

    mean: float
    strength: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.strength) / (documents + self.strength)


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row per document with `doc_id`, the `compute_text_signals` counts and flags.

    `base_failed` flags texts that are too short or too repetitive, including null and empty ones.
    `rule_failed` also flags those with too many symbols or duplicate lines. `host` is derived from
    `source`, with a smoothed `host_failure_rate` and `host_rejected`. A document is `kept` if
    neither it nor its host is rejected. Without a source, only the document-level rules apply.
    Duplicate rows each count towards their host, and IDs may be null.
    """
    return _evaluate_documents(docs, rules).drop(*DOCUMENT_KEY_COLUMNS)


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that `judge_documents` marks as `kept`, with all columns unchanged."""
    host = coalesce("host", lit("")).alias("host")
    rejected = (
        _evaluate_documents(docs, rules)
        .filter(~col("kept"))
        .select(*DOCUMENT_KEY_COLUMNS, host)
        .distinct()
    )
    keyed_docs = with_document_key(docs).withColumn(
        "host", coalesce(extract_host(col("row.source")), lit(""))
    )
    return unnest_rows(
        keyed_docs.join(prepare_lookup(rejected), rejected.columns, "left_anti")
    )


def _evaluate_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    signals = with_document_key(docs).select(
        *DOCUMENT_KEY_COLUMNS,
        "row.doc_id",
        extract_host(col("row.source")).alias("host"),
        inline(array(compute_text_signals(text_or_empty()))),
    )
    documents = _apply_rules(stage(signals), rules)
    hosts = evaluate_hosts(documents, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    joined = salted_lookup_join(documents, hosts, ["host"], DOCUMENT_KEY_COLUMNS)
    joined = joined.withColumn("host_rejected", coalesce("host_rejected", lit(False)))
    is_kept = ~col("rule_failed") & ~col("host_rejected")
    return joined.select(*documents.columns, *hosts.columns[1:], is_kept.alias("kept"))


def _apply_rules(signals: DataFrame, rules: QualityRules) -> DataFrame:
    def exceeds_percent(numerator: str, denominator: str, percent: int) -> Column:
        return 100 * col(numerator) > percent * col(denominator)

    too_short = col("n_words") < rules.min_words
    base_failed = too_short | exceeds_percent(
        "n_repeat_words", "n_words", rules.max_repeat_percent
    )
    too_many_symbols = exceeds_percent(
        "n_symbols", "word_chars", rules.max_symbol_percent
    )
    too_many_dup_lines = exceeds_percent(
        "n_dup_lines", "n_lines", rules.max_dup_line_percent
    )
    return signals.withColumns(
        {
            "base_failed": base_failed,
            "rule_failed": base_failed | too_many_symbols | too_many_dup_lines,
        }
    )


def evaluate_hosts(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate `rule_failed` by `host` into counts, a smoothed rate and a rejection flag."""
    hosts = checkpoint(
        documents.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), count_if("rule_failed").alias("failures"))
    )
    prior = fit_prior(hosts)
    failure_rate = prior.shrink(col("failures"), col("documents"))
    is_rejected = 1 - failure_rate < rules.min_relative_pass_rate * (1 - prior.mean)
    return hosts.withColumns(
        {"host_failure_rate": failure_rate, "host_rejected": is_rejected}
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to the hosts' `failures` and `documents` by weighted moments.

    Follows Kleinman, "Proportions with extraneous variance" (1973). If there is no overdispersion,
    or too few hosts to estimate it, the prior gets the maximum strength so no host is an outlier.
    """
    doc_count = col("documents").cast("double")
    failure_count = col("failures").cast("double")
    (
        num_hosts,
        total_docs,
        total_failures,
        sum_squared_counts,
        weighted_squared_rates,
    ) = hosts.agg(
        F.count("*"),
        F.sum(doc_count),
        F.sum(failure_count),
        F.sum(doc_count * doc_count),
        F.sum(failure_count * failure_count / doc_count),
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not num_hosts:
        return BetaPrior(0.0, max_strength)
    mean = total_failures / total_docs
    variance = mean * (1 - mean)
    excess_variation = (
        weighted_squared_rates - total_failures * mean - variance * (num_hosts - 1)
    )
    max_excess = variance * (
        total_docs - sum_squared_counts / total_docs - (num_hosts - 1)
    )
    if excess_variation <= 0 or max_excess <= 0:
        return BetaPrior(mean, max_strength)
    return BetaPrior(
        mean, min(max(max_excess / excess_variation - 1, min_strength), max_strength)
    )


def extract_host(source: Column) -> Column:
    """Return a URL's domain, or any other source name, in lowercase and without leading `www.`."""
    url_pattern = r"(?s)\A[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*).*"
    domain = regexp_replace(lower(trim(source.cast("string"))), url_pattern, "$1")
    return nullif(regexp_replace(domain, r"\Awww\.", ""), lit(""))


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return array_remove(split(text, f"[{_SPACE}]+"), "")


def compute_text_signals(text: Column) -> Column:
    """Return a struct of quality signal counts for a non-null text.

    Fields: `n_words`, `word_chars`, `n_symbols`, `n_lines` (non-blank lines), `n_dup_lines` (those
    that duplicate an earlier line) and `n_repeat_words` (words covered by repeated 8-grams).
    """

    def build_signals(words: Column, lines: Column) -> Column:
        signals = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(size(words) <= _WINDOW_WORDS, 0).otherwise(
                _count_words_in_repeated_windows(words)
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
    )
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_signals(words, lines)),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    A text's windows are only sorted and compared word by word if two of them have the same hash.
    """

    def get_window(start: Column) -> list[Column]:
        # Inside a lambda, `slice` would copy all the words for every window.
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def find_repeated_starts(sorted_hashes: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return any_of(
                (entry["hash"] == other["hash"])
                & (array(get_window(entry["at"])) == array(get_window(other["at"])))
                for other in (
                    get(sorted_hashes, index - 1),
                    get(sorted_hashes, index + 1),
                )
            )

        return sort_array(F.filter(sorted_hashes, has_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, index: least(
                lit(_WINDOW_WORDS), start - get(starts, index - 1)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    def count_repeated_words(hashes: Column) -> Column:
        indexed_hashes = transform(
            hashes, lambda value, start: struct(value.alias("hash"), start.alias("at"))
        )
        repeated_starts = let(sort_array(indexed_hashes), find_repeated_starts)
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(repeated_starts, count_covered_words)
        )

    window_starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    return let(
        transform(window_starts, lambda start: xxhash64(*get_window(start))),
        count_repeated_words,
    )
