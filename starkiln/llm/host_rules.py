"""Document-level and host-level quality rules, implemented with built-in Spark functions only.

If most of a host's documents fail, its remaining documents are rejected too. Each host's failure rate is shrunk towards
the corpus rate using a beta prior fitted to all hosts, so a small sample (two failures in three) does not reject it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.columns import (
    ColumnOrName,
    as_column,
    first_matching_label,
    named,
)
from starkiln.llm.tables import DOCUMENTS
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import materialize

SIGNALS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3

# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class Rules:
    """Quality thresholds. Repeats and symbols are percentages of words; duplicate lines are a percentage of lines."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 25
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def first_broken(self, signals: Column) -> Column:
        """Return the name of the first rule a document violates, or null if it passes all rules."""
        return first_matching_label(
            {
                "too_short": signals.n_words < self.min_words,
                "repeated_phrases": 100 * signals.n_repeat_words
                > self.max_repeat_percent * signals.n_words,
                "symbols": 100 * signals.n_symbols
                > self.max_symbol_percent * signals.n_words,
                "repeated_lines": 100 * signals.n_dup_lines
                > self.max_dup_line_percent * signals.n_lines,
            }
        )


DEFAULT_RULES = Rules()


class BetaPrior(NamedTuple):
    alpha: float
    beta: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        return (failures + self.alpha) / (documents + self.alpha + self.beta)


def evaluate_quality_rules(
    docs: DataFrame,
    host: ColumnOrName = "source",
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's text signals and its document-level and host-level rule results.

    The ``keep`` columns are nested in a ``document`` struct, so they cannot collide with output columns.

    A document is ``kept`` if it has no ``broken_rule`` and ``host_accepted`` is true. Null text has no words and fails
    as too short. Documents with a null host are unrelated, so only document-level rules apply to them. Duplicate rows
    are counted separately, long texts are not truncated, and empty input produces empty output.
    """
    signals_df = docs.select(
        F.struct(*map(as_column, keep)).alias("document"),
        as_column(host).alias("host"),
        text_signals(F.col("text")).alias("signals"),
    )
    checked_docs = materialize(signals_df).withColumn(
        "broken_rule", rules.first_broken(F.col("signals"))
    )
    evaluated_docs = lookup_join(
        checked_docs,
        evaluate_hosts(checked_docs, rules.max_host_failure_rate),
        ["host"],
    )
    host_accepted = F.coalesce("host_accepted", F.lit(True))
    return evaluated_docs.select(
        "document",
        "signals.*",
        "broken_rule",
        "host",
        "host_failure_rate",
        *named(
            {
                "host_accepted": host_accepted,
                "kept": host_accepted & F.isnull("broken_rule"),
            }
        ),
    )


def filter_by_quality_rules(
    docs: DataFrame, host: ColumnOrName = "source", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality_rules`, with their columns unchanged."""
    return (
        evaluate_quality_rules(docs, host, rules, keep=docs.columns)
        .filter("kept")
        .select("document.*")
    )


def extract_host(url: ColumnOrName) -> Column:
    """Return a URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(as_column(url), F.lit("HOST"))), r"^www\.", ""
    )


def evaluate_hosts(checked_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute smoothed failure rates, rejecting hosts whose smoothed and raw rates both exceed the maximum."""
    counts = named({"documents": F.count("*"), "failures": F.count("broken_rule")})
    host_counts = materialize(
        checked_docs.filter("host IS NOT NULL").groupBy("host").agg(*counts)
    )
    smoothed_rate = fit_prior(host_counts).shrink(F.col("failures"), F.col("documents"))
    is_accepted = (
        F.least(smoothed_rate, F.expr("failures / documents")) <= max_failure_rate
    )
    return host_counts.select(
        "host",
        smoothed_rate.alias("host_failure_rate"),
        is_accepted.alias("host_accepted"),
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to host failure rates by moment matching, correcting for sampling variance (Kleinman, 1973)."""
    n_hosts, n_docs, n_failures, squared_sizes, squared_rates = host_counts.selectExpr(
        "count(*)",
        "sum(documents)",
        "sum(failures)",
        "sum(pow(documents, 2))",
        "sum(pow(failures, 2) / documents)",
    ).first()
    mean = n_failures / n_docs if n_hosts else 0.0
    min_strength, strength = _PRIOR_STRENGTH_BOUNDS
    if 0 < mean < 1 and 1 < n_hosts < n_docs:
        chi_squared = (squared_rates - n_docs * mean**2) / (mean * (1 - mean))
        correlation = (chi_squared - (n_hosts - 1)) / (
            n_docs - squared_sizes / n_docs - (n_hosts - 1)
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def text_signals(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. Blank lines are not counted."""
    text = F.coalesce(text, F.lit(""))
    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
    )

    def compute_signals(tokens: Column) -> Column:
        counts = [
            F.size(tokens.words),
            F.length(F.concat_ws("", tokens.words)),
            F.regexp_count(text, F.lit(_SYMBOL)),
            F.size(tokens.lines),
            F.size(tokens.lines) - F.size(F.array_distinct(tokens.lines)),
            F.when(
                F.size(tokens.words) > _WINDOW_WORDS,
                _let(tokens.words, _count_repeated_words),
            ).otherwise(0),
        ]
        return F.struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(SIGNALS, counts, strict=True)
            )
        )

    return _let(tokenized, compute_signals)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so n-grams are first sorted by a packed key (hash in the
    high bits, position in the low bits). Only n-grams with matching hashes are then compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32) + start,
    )
    candidates = F.transform(
        _items_with_duplicate_keys(keys, lambda key: F.shiftright(key, 32)), decode_key
    )
    repeats = _items_with_duplicate_keys(candidates, lambda candidate: candidate.phrase)
    positions = F.transform(
        repeats,
        lambda repeat: F.sequence(repeat.start, repeat.start + (_WINDOW_WORDS - 1)),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _items_with_duplicate_keys(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the array items whose key is not unique. ``key_fn`` must return a prefix of the item's sort key."""

    def select_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            return key_fn(item).isin(
                *(key_fn(F.get(sorted_items, index + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_items, has_duplicate_key)

    return _let(F.sort_array(items), select_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once per row. Spark would re-evaluate it per element if a lambda referenced it directly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and rule results, using its source as the host."""
    base_failed = F.coalesce(
        F.col("broken_rule").isin("too_short", "repeated_phrases"), F.lit(False)
    )
    return evaluate_quality_rules(DOCUMENTS.read(spark, data_dir)).select(
        "document.doc_id",
        *(name for name in SIGNALS if name != "n_lines"),
        base_failed.alias("base_failed"),
        "kept",
        "broken_rule",
        "host_failure_rate",
    )
