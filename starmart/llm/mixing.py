"""Mix sources to target weights by upsampling and downsampling their documents.

Only per-source sums are shuffled. Each document's copy count is derived from its source's sampling rate and a hash,
so a dominant source causes no skew, and a retried task emits the same rows. This sampling can miss a small source's
target by 20%, so the best of several seeds can be selected for each source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.errors import InvalidRequest
from starmart.llm.frames import nest_row, join_lookup, unnest_row, split_words
from starmart.operators.combine import join_null_safe
from starmart.operators.sliced import SlicedRows, row_number
from starmart.sources.folders import materialize, scratch_tables

Weights = Mapping[str | None, float] | Sequence[float]


def _token_count(size: Column | None) -> Column:
    return (F.size(split_words("text")) if size is None else zeroifnull(size)).alias(
        "tokens"
    )


def _copy_count() -> Column:
    """Return the number of copies of a row to emit, given its source's `rate` and `seed` and its `identity` hash."""
    uniform = shiftrightunsigned(
        xxhash64(col("seed").cast("bigint"), "identity"), 11
    ) / float(1 << 53)
    return floor("rate") + (uniform < col("rate") % 1).cast("int")


def _with_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return source_sizes.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ordered = SlicedRows.cut(
        source_sizes.withColumn("unnamed", isnull("source")), [], ["unnamed", "source"]
    )
    weight = get(
        lit(list(map(float, weights))), ((col("place") - 1) % len(weights)).cast("int")
    )
    return ordered.with_columns(place=row_number()).rows.select(
        *source_sizes.columns, weight.alias("weight")
    )


def _size_per_weight(sources: DataFrame, share: float, size_cap: Column) -> float:
    """Return the target size per unit of weight, after redistributing the excess of sources that reach their cap."""
    unit_size = 0.0
    while True:
        is_capped = col("weight") * unit_size >= size_cap
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, size_cap).otherwise(0)
        )
        next_unit_size = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_unit_size is None or next_unit_size <= unit_size:
            return unit_size
        unit_size = next_unit_size


def compute_source_rates(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the `source_size`, `weight`, `target` and sampling `rate` of each `source`.

    A token budget of `share` times the corpus size is allocated by weight. Each target is capped at `max_epochs` times
    its source's size, and the excess is redistributed to the other sources. `weights` is either a mapping from source
    to weight, with 0 for omitted sources, or a list assigned round-robin to the sources in code point order. Null is a
    regular source and sorts last. `size` is a document's token count and defaults to its word count; a null or empty
    document counts as 0, and duplicate rows each count. A source without tokens has rate 0, and empty input produces
    empty output.
    """
    if (
        not weights
        or min(
            share,
            max_epochs,
            *(weights.values() if isinstance(weights, Mapping) else weights)
        )
        < 0
    ):
        raise InvalidRequest(
            "a mix needs weights, and no weight, share or number of epochs may be negative"
        )
    size_cap = col("source_size") * float(max_epochs)
    with scratch_tables(docs.sparkSession) as materialize_scratch:
        source_sizes = materialize_scratch(
            docs.groupBy(col("source").cast("string")).agg(
                F.sum(_token_count(size)).alias("source_size")
            )
        )
        sources = materialize_scratch(_with_weights(source_sizes, weights))
        target = least(
            col("weight") * _size_per_weight(sources, share, size_cap), size_cap
        )
        rate = zeroifnull(try_divide(target, "source_size"))
        return materialize(sources.withColumns({"target": target, "rate": rate}))


def with_closest_seeds(
    docs: DataFrame,
    rates: DataFrame,
    seeds: Sequence[int] = range(32),
    identity: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Return `rates` with the `seed` for each source that brings `mix_sources` closest to its target.

    All seeds are evaluated in one pass, and n seeds reduce the sampling error to about 1/n of its usual value. Seed
    selection biases a document's sampling probability only if it is large enough to dominate its source's error. Ties
    go to the lowest seed. Sizes and sources are handled as in `compute_source_rates`, and a source without rows is
    dropped.
    """
    if not seeds:
        raise InvalidRequest("there must be a seed to choose")
    doc_sizes = docs.select(
        col("source").cast("string"),
        _token_count(size),
        xxhash64(*identity).alias("identity"),
    )
    with_rates = join_lookup(
        doc_sizes, rates.select("source", "rate", "target"), ["source"], "inner"
    )
    trials = with_rates.withColumn("seed", explode(lit(list(seeds))))
    abs_error = F.abs(F.sum(_copy_count() * col("tokens")) - F.max("target")).alias(
        "miss"
    )
    best_seed = F.min(struct("miss", "seed"))["seed"].alias("seed")
    source_seeds = (
        trials.groupBy("source", "seed").agg(abs_error).groupBy("source").agg(best_seed)
    )
    return materialize(
        join_null_safe(rates.drop("seed"), source_seeds, ["source"], "inner")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Emit each row floor(rate) times, plus once more with probability equal to the rate's fractional part.

    Sampling hashes the `identity` columns with the source's seed, or with `seed` if `rates` has no such column. Rows
    that are equal or null in those columns share the same draw, and each of them is copied. Documents are copied in
    full, however long or empty, and keep exactly the input columns, whatever their names. A source missing from
    `rates` is dropped.
    """
    seeded_rates = (
        rates if "seed" in rates.columns else rates.withColumn("seed", lit(seed))
    )
    nested = nest_row(
        docs, col("source").cast("string"), xxhash64(*identity).alias("identity")
    )
    with_rates = join_lookup(
        nested, seeded_rates.select("source", "rate", "seed"), ["source"], "inner"
    )
    return unnest_row(
        with_rates.select(
            "row", explode(array_repeat(lit(0), _copy_count().cast("int")))
        )
    )
