"""URL filtering with allow/block rules, falling back to character-level language models when no rule matches.

One variable-order Markov model is trained on the URLs the rules allow and another on those they block. Witten-Bell
smoothing weights each context by how well it has been observed and interpolates with shorter contexts. A URL's
score is its per-character log-likelihood ratio, which is calibrated into a probability on a holdout set. The
models are stored as count tables, and everything runs on built-in Spark functions.
"""

from collections.abc import Sequence
from math import log
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    exp,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from starmart.errors import InvalidRequest
from starmart.llm.frames import nest_row, join_lookup, unnest_row
from starmart.operators.combine import join_skewed
from starmart.sources.folders import Materializer, materialize, scratch_tables

ALLOW, BLOCK = VERDICTS = "allow", "block"

COMMON_GRAMS = 100_000

_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER = 1 / 256
_CALIBRATION_FOLDS = 5


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


def _parse_url(url: Column) -> list[Column]:
    """Parse a URL into `host`, `path` and `address` (the URL without its scheme, used as model input)."""
    url_text = coalesce(url, lit(""))
    host, path, suffix = (
        regexp_extract(url_text, r"(?s)://([^/?#]*)([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    address = when(url_text.contains("://"), concat(host, path, suffix)).otherwise(
        url_text
    )
    return [host.alias("host"), path.alias("path"), address.alias("address")]


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a (`rule`, `verdict`) struct, or null. Block rules win ties."""
    host, cases = col("host"), []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & col(
            "path"
        ).startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        cases.append(when(is_match, rule_struct))
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _explode_ngrams(order: int) -> Column:
    """Explode `address` into n-grams: each character and the end marker, with the `order` preceding characters."""
    padded = concat(lit(_START * order), "address", lit(_END))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")


def _expand_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Emit one row per n-gram and context `depth`, where `event` is the `context` plus the final character."""
    expanded = ngrams.withColumn("depth", explode(sequence(lit(0), lit(order))))
    return expanded.selectExpr(
        "*",
        "right(gram, depth + 1) as event",
        "left(right(gram, depth + 1), depth) as context",
    )


class MarkovModels(NamedTuple):
    """Count tables per verdict: event counts, and each context's total count and number of distinct successors."""

    events: DataFrame
    contexts: DataFrame
    order: int

    @classmethod
    def fit(
        cls, examples: DataFrame, order: int, keep: Materializer = materialize
    ) -> "MarkovModels":
        """Fit both models by counting n-grams over all rows of `address` and `verdict`."""
        ngram_counts = [
            count_if(col("verdict") == verdict).alias(f"{verdict}_count")
            for verdict in VERDICTS
        ]
        ngrams = (
            examples.select("verdict", _explode_ngrams(order))
            .groupBy("gram")
            .agg(*ngram_counts)
        )
        event_counts = [
            F.sum(f"{verdict}_count").alias(f"{verdict}_count") for verdict in VERDICTS
        ]
        events = keep(
            _expand_contexts(ngrams, order)
            .groupBy("context", "event")
            .agg(*event_counts)
        )
        totals = [
            F.sum(f"{verdict}_count").alias(f"{verdict}_total") for verdict in VERDICTS
        ]
        distinct_counts = [
            count_if(col(f"{verdict}_count") > 0).alias(f"{verdict}_kinds")
            for verdict in VERDICTS
        ]
        return cls(
            events.drop("context"),
            keep(events.groupBy("context").agg(*totals, *distinct_counts)),
            order,
        )

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Add the allow/block log-likelihood ratio of each n-gram's final character. N-grams must be distinct."""
        counts = join_lookup(
            _expand_contexts(ngrams, self.order), self.events, ["event"]
        )
        counts = join_lookup(counts, self.contexts, ["context"]).fillna(0)
        stat_cols = [
            f"{verdict}_{stat}"
            for verdict in VERDICTS
            for stat in ("count", "total", "kinds")
        ]
        backoff_chain = sort_array(collect_list(struct("depth", *stat_cols))).alias(
            "chain"
        )

        def log_probability(verdict: str) -> Column:
            def interpolate(backoff_prob: Column, level: Column) -> Column:
                count, total, num_distinct = (
                    level[f"{verdict}_{stat}"] for stat in ("count", "total", "kinds")
                )
                return coalesce(
                    try_divide(
                        count + num_distinct * backoff_prob, total + num_distinct
                    ),
                    backoff_prob,
                )

            return F.log(aggregate("chain", lit(_UNSEEN_CHARACTER), interpolate))

        log_ratio = (log_probability(ALLOW) - log_probability(BLOCK)).alias("log_ratio")
        return (
            counts.groupBy(ngrams.columns)
            .agg(backoff_chain)
            .select(*ngrams.columns, log_ratio)
        )

    def scores(
        self, addresses: DataFrame, keep: Materializer = materialize
    ) -> DataFrame:
        """Return a `score` per `address_id`: the mean per-character log-likelihood ratio of its `address`.

        The `COMMON_GRAMS` most frequent n-grams, which cover all hot keys, are broadcast. Only the rest are shuffled.
        """
        ngrams = addresses.select("address_id", _explode_ngrams(self.order))
        ratios = keep(self._log_ratios(ngrams.groupBy("gram").count()))
        common = broadcast(
            keep(
                ratios.orderBy(desc("count"), "gram").limit(COMMON_GRAMS).drop("count")
            )
        )
        rare = join_skewed(
            ngrams.join(common, "gram", "left_anti"), ratios.drop("count"), ["gram"]
        )
        # Decimal sums are order-independent, so verdicts do not depend on partitioning.
        mean = F.sum(col("log_ratio").cast("decimal(8,5)")).cast("double") / F.count(
            "*"
        )
        return (
            ngrams.join(common, "gram")
            .unionByName(rare)
            .groupBy("address_id")
            .agg(mean.alias("score"))
        )


def _allow_probability(scored: DataFrame) -> Column:
    """Calibrate `score` with a logistic curve, modelling each verdict's holdout scores as equal-variance Gaussians."""
    holdout = when(col("held_out"), col("score"))
    moments = [
        F.count(holdout).alias("n"),
        avg(holdout).alias("mean"),
        var_pop(holdout).alias("variance"),
    ]
    is_untrained = bool_and("held_out").alias("unlearnt")
    class_stats = (
        scored.where("verdict is not null")
        .groupBy("verdict")
        .agg(is_untrained, *moments)
    )
    stats_by_verdict = {
        row.verdict: row for row in class_stats.collect() if not row.unlearnt
    }
    if len(stats_by_verdict) < len(VERDICTS):
        return lit(1.0)
    pos = stats_by_verdict[ALLOW]
    neg = stats_by_verdict[BLOCK]
    log_odds = col("score")
    if min(pos.n, neg.n) > 1 and pos.mean > neg.mean:
        variance = (pos.n * pos.variance + neg.n * neg.variance) / (
            pos.n + neg.n - 2
        ) + 1e-6
        log_odds = (log_odds - (pos.mean + neg.mean) / 2) * (
            pos.mean - neg.mean
        ) / variance + log(pos.n / neg.n)
    return 1 / (1 + exp(-log_odds))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 5,
    min_probability: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `verdict`, `score` and `allow_probability`.

    The longest matching rule takes precedence, and block rules win ties. An unmatched page is allowed if its
    probability is at least `min_probability` or either model has no training data. If calibration is not possible,
    the raw score is used as the log-odds. A URL that is null or lacks `://` gets an empty host and path and is
    classified by the models. Addresses are deduplicated for training and never truncated. All rows and columns are
    preserved, except that existing columns with those six names are replaced. Empty input returns empty output.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise InvalidRequest(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    labelled = nest_row(pages, *_parse_url(col("url"))).withColumn(
        "ruling", _match_rule(rules)
    )
    with scratch_tables(pages.sparkSession) as keep:
        deduped = (
            labelled.select("address", "ruling.verdict")
            .groupBy("address")
            .agg(F.max("verdict").alias("verdict"))
        )
        is_holdout = pmod(xxhash64("address"), lit(_CALIBRATION_FOLDS)) == 0
        addresses = keep(
            deduped.withColumns(
                {"address_id": monotonically_increasing_id(), "held_out": is_holdout}
            )
        )
        models = MarkovModels.fit(
            addresses.where("verdict is not null and not held_out"), order, keep
        )
        scored = materialize(
            addresses.join(models.scores(addresses, keep), "address_id")
        )

    calibrated = scored.select(
        "address", "score", _allow_probability(scored).alias("allow_probability")
    )
    model_verdict = when(col("allow_probability") >= min_probability, ALLOW).otherwise(
        BLOCK
    )
    return unnest_row(
        join_skewed(labelled, calibrated, ["address"]),
        host=col("host"),
        path=col("path"),
        rule=col("ruling.rule"),
        verdict=coalesce("ruling.verdict", model_verdict),
        score=col("score"),
        allow_probability=col("allow_probability"),
    )
