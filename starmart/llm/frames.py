"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    xxhash64,
)

from starmart.operators.combine import join_null_safe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")

BROADCAST_BYTES = 16 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def split_words(text: Column | str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def to_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8, treating null as empty. Python's `bytes.split()` then matches `split_words` exactly."""
    return coalesce(text, lit("")).cast("binary")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once. Inlined into a lambda, it would be evaluated per element."""
    return transform(array(value), lambda x: func(x))[0]


def nest_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a `row` struct, so that their names cannot collide with the added `columns`."""
    return df.select(struct("*").alias("row"), *columns)


def unnest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct back into the original columns, adding or replacing the given `columns`."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Nest each document in a `row` struct and add the `DOCUMENT_KEY` columns."""
    return nest_row(
        docs, col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash")
    )


def document_order(*tiebreakers: Column | str) -> Column:
    """Build a sort key struct that orders by id (nulls last), then by text hash, then by `tiebreakers`."""
    return struct(isnull("doc_id").alias("no_id"), *DOCUMENT_KEY, *tiebreakers)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a materialized lookup table on keys that may be null or skewed.

    The lookup is scanned first to estimate its size, and broadcast only if it fits in `BROADCAST_BYTES`. Otherwise
    both sides are shuffled, and adaptive query execution splits the skewed partitions.
    """
    size_bytes = (
        lookup.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return join_null_safe(
        df, broadcast(lookup) if size_bytes <= BROADCAST_BYTES else lookup, keys, how
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each table write, so that files do not accumulate on local disks."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
