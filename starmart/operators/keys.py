"""Filter a large table by a batch of keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, count, expr, zeroifnull

from starmart.operators.combine import join_skewed, union_all

BROADCAST_KEYS = 1_000_000
_FILTER_WORDS = 1 << 20


def mark_candidates(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col` to flag rows that may match `keys`, with some false positives but no false negatives.

    The keys are broadcast as a single-hash Bloom filter of bounded size, so `df` is not shuffled.
    """
    dtypes = dict(df.dtypes)
    hash_expr = f"xxhash64({', '.join(f'try_cast({key} as {dtypes[key]})' for key in keys.columns)})"
    word_index = expr(f"pmod(shiftright({hash_expr}, 6), {_FILTER_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int({hash_expr} & 63))")
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined.select(
        *df.columns, (zeroifnull("_bits").bitwiseAND(bit_mask) != 0).alias(flag_col)
    )


@dataclass(frozen=True)
class KeySet:
    """A set of numeric keys, with their count and the min/max of the first key column.

    The min/max range lets scans skip row groups. Up to `BROADCAST_KEYS` keys are broadcast to avoid a shuffle,
    so small batches are cheap regardless of table size. Larger key sets use a shuffle join, with the rows
    prefiltered by `mark_candidates`.
    """

    keys: DataFrame
    size: int
    lowest: int | None
    highest: int | None

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySet":
        """Build a KeySet with its statistics. Each use re-evaluates `keys`, so materialize them first if expensive."""
        return cls(
            keys,
            *keys.agg(
                count("*"), F.min(keys.columns[0]), F.max(keys.columns[0])
            ).first(),
        )

    def __len__(self) -> int:
        return self.size

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast(self.keys), self.keys.columns, how).select(df.columns)

    def _join_candidates(self, marked: DataFrame, how: str) -> DataFrame:
        return join_skewed(
            marked.where("_candidate").drop("_candidate"),
            self.keys.distinct(),
            self.keys.columns,
            how,
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Return the matching rows, or all rows in the key range if there are too many keys to broadcast."""
        df = df.where(col(self.keys.columns[0]).between(self.lowest, self.highest))
        return self._join(df, "left_semi") if self.size <= BROADCAST_KEYS else df

    def matching(self, df: DataFrame) -> DataFrame:
        if self.size <= BROADCAST_KEYS:
            return self.near(df)
        return self._join_candidates(
            mark_candidates(self.near(df), self.keys, "_candidate"), "left_semi"
        )

    def others_in_parts(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the unmatched rows as two DataFrames: those identified without a shuffle, and the rest."""
        if self.size <= BROADCAST_KEYS:
            return self._join(df, "left_anti"), df.where("false")
        marked = mark_candidates(df, self.keys, "_candidate")
        return marked.where("not _candidate").drop("_candidate"), self._join_candidates(
            marked, "left_anti"
        )

    def others(self, df: DataFrame) -> DataFrame:
        return union_all(self.others_in_parts(df))

    def others_of_unique(self, df: DataFrame) -> DataFrame:
        """Like `others`, but with a single anti join. Use when keys are unique and most rows may match."""
        if self.size <= BROADCAST_KEYS:
            return self._join(df, "left_anti")
        # Force a sort-merge join: based on compressed file size, Spark would broadcast several million keys.
        return df.join(self.keys.hint("merge"), self.keys.columns, "left_anti").select(
            df.columns
        )
