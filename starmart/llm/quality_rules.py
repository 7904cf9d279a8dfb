"""Quality rules with adaptive limits per language and source.

What is normal for one source indicates low quality in another, so only two base rules have fixed thresholds. Mergeable
quantile sketches estimate the quartiles of each signal per language and source, and a document fails if it lies far
outside them. Sketches are built per task and only they are shuffled, so a dominant source causes no skew, and results
are deterministic. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.frames import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    bind,
    join_lookup,
    with_document_key,
    unnest_row,
    split_words,
)
from starmart.llm.sketches import rollup_sketches, quantiles, build_quantile_sketch
from starmart.operators.combine import join_null_safe
from starmart.sources.folders import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
GROUP_COLUMNS = ("lang", "source")

_START_BITS = 31


@dataclass(frozen=True)
class Signal:
    """A SQL ratio of `text_statistics` fields, checked for high outliers, and also low outliers if `two_sided`.

    Most documents have no symbols or repetition at all. `least_spread` is a lower bound on the interquartile range,
    so that a single occurrence does not make a document an outlier.
    """

    name: str
    ratio: str
    least_spread: float
    two_sided: bool = False

    def is_outside(self, limits: Column) -> Column:
        return ~expr(self.ratio).between(limits["low"], limits["high"])


SIGNALS = (
    Signal("word_length", "try_divide(word_chars, n_words)", 0.3, two_sided=True),
    Signal("symbols", "try_divide(n_symbols, n_words)", 0.02),
    Signal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.08),
    Signal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.07),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. Each limit lies `reach` interquartile ranges beyond its quartile.

    A (language, source) group with fewer than `min_group` documents falls back to its language's limits, and a language
    that small falls back to the corpus limits. Limits are computed only from documents that pass the base rules,
    `min_words` and `max_repeat_percent`.
    """

    signals: Sequence[Signal] = SIGNALS
    reach: float = 6.0
    min_group: int = 100
    min_words: int = 50
    max_repeat_percent: int = 50
    sketch_error: float = 0.01


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Items must sort primarily by that key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def matches_adjacent_key(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, matches_adjacent_key)

    return bind(sort_array(items), filter_adjacent_duplicates)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is encoded as one integer, with a truncated hash in the high bits and its start index in the low bits.
    Sorting these rules out most trigrams. The remaining candidates are compared by their text.
    """

    def encode_trigram(word: Column, start: Column) -> Column:
        return shiftleft(
            xxhash64(word, words[start + 1], words[start + 2]), _START_BITS
        ).bitwiseOR(start)

    def decode_trigram(encoded: Column) -> Column:
        start = encoded.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        text = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, index: least(start - get(starts, index - 1), lit(3))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    trigrams = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), encode_trigram
    )
    candidates = _items_with_duplicate_keys(
        trigrams, lambda encoded: shiftright(encoded, _START_BITS)
    )
    repeated = _items_with_duplicate_keys(
        transform(candidates, decode_trigram), lambda trigram: trigram["text"]
    )
    return bind(sort_array(repeated["start"]), count_covered_words)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for a null text.

    `word_chars` counts code points in words, `n_lines` the lines containing a word, `n_dup_lines` those that duplicate
    an earlier line, and `n_repeat_words` the words in trigrams that occur more than once.
    """
    content = coalesce(text, lit(""))

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(content, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        split(content, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        split_words(content),
        lambda words: bind(lines_with_words, lambda lines: build_stats(words, lines)),
    )


def compute_adaptive_limits(doc_stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute a `limits` struct per language and source (`depth` 2), per language (1) and for the corpus (0)."""
    ratios = [
        expr(signal.ratio).cast("double").alias(signal.name) for signal in rules.signals
    ]
    values = doc_stats.unpivot(list(GROUP_COLUMNS), ratios, "signal", "value")
    sketches = rollup_sketches(
        build_quantile_sketch(
            values, [*GROUP_COLUMNS, "signal"], "value", rules.sketch_error
        ),
        GROUP_COLUMNS,
    )
    quartiles = quantiles(sketches, {"lower": 0.25, "upper": 0.75})
    eligible = quartiles.where((col("n") >= rules.min_group) | (col("depth") == 0))

    def build_limits(signal: Signal) -> Column:
        q1, q3 = (
            F.min(when(col("signal") == signal.name, col(name)))
            for name in ("lower", "upper")
        )
        margin = greatest(q3 - q1, lit(signal.least_spread)) * rules.reach
        low = q1 - margin if signal.two_sided else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)

    return eligible.groupBy("depth", *GROUP_COLUMNS).agg(
        struct(*map(build_limits, rules.signals)).alias("limits")
    )


def _with_group_columns(docs: DataFrame) -> DataFrame:
    return with_document_key(docs).withColumns(
        {name: col("row")[name].cast("string") for name in GROUP_COLUMNS}
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's key, `lang`, `source`, `text_statistics` fields, `base_failed`, `failed_signals` and `kept`.

    A null or empty text fails the base rules, and there is no maximum length. Limits are inclusive. Null is a regular
    language or source, duplicate rows each count, other columns are ignored, and empty input produces empty output.
    """
    raw_stats = _with_group_columns(docs).select(
        *DOCUMENT_KEY, *GROUP_COLUMNS, inline(array(text_statistics("row.text")))
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    doc_stats = materialize(raw_stats).withColumn(
        "base_failed", too_short | too_repetitive
    )
    limits = materialize(
        compute_adaptive_limits(doc_stats.where("not base_failed"), rules)
    )

    with_limits = doc_stats
    depths = range(len(GROUP_COLUMNS), 0, -1)
    for depth in depths:
        group_limits = limits.where(col("depth") == depth).select(
            *GROUP_COLUMNS[:depth], col("limits").alias(f"limits_{depth}")
        )
        with_limits = join_lookup(with_limits, group_limits, GROUP_COLUMNS[:depth])
    corpus_limits = limits.where("depth = 0").select("limits").scalar()
    with_limits = with_limits.withColumn(
        "limits", coalesce(*(f"limits_{depth}" for depth in depths), corpus_limits)
    )

    failures = [
        when(signal.is_outside(col("limits")[signal.name]), signal.name)
        for signal in rules.signals
    ]
    evaluated = with_limits.select(
        *doc_stats.columns, array_compact(array(*failures)).alias("failed_signals")
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_signals") == 0)
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving duplicates and all columns, whatever their names."""
    join_keys = [*DOCUMENT_KEY, *GROUP_COLUMNS]
    rejected = materialize(
        evaluate_quality(docs, rules).where("not kept").select(join_keys).distinct()
    )
    return unnest_row(
        join_null_safe(_with_group_columns(docs), rejected, join_keys, "left_anti")
    )
