"""As-of joins: match each row to the history version in effect on its date.

The history is converted to non-overlapping validity periods, and each period is exploded into the few time buckets
it overlaps. This allows a plain equi-join on key and bucket. The large side is scanned once with no window
function, so it can be a stream. Keys with many periods get narrower buckets, so each row is compared with only
a few periods at roughly equal cost. Adaptive query execution (AQE), which splits hot keys by byte size, can then
balance the load.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, lead

from starmart.functions.dates import Calendar
from starmart.operators.combine import join_skewed

BUCKET_DAYS = 366
BUSY_KEYS = 10_000
# A key is hot if it averages more than this many periods per default-width bucket.
_HOT_KEY_PERIODS = 8


def deduplicate_daily_versions(
    history: DataFrame, keys: Sequence[str], start: str, value: str
) -> DataFrame:
    """Return one row per key and day (`valid_from`), keeping the highest value. Nulls rank lowest."""
    valid_history = history.dropna(subset=[*keys, start])
    return valid_history.groupBy(*keys, col(start).alias("valid_from")).agg(
        F.max(value).alias(value)
    )


def close_periods(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `valid_to` to daily versions: the next version's start date, or null for the latest version."""
    return versions.withColumn(
        "valid_to",
        lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from")),
    )


def _hot_key_bucket_widths(
    periods: DataFrame, keys: Sequence[str], span: Calendar
) -> DataFrame:
    """Return a bucket `_width` of about two periods for up to `BUSY_KEYS` hot keys with the most periods."""
    hot_keys = (
        periods.groupBy(*keys)
        .count()
        .where(col("count") * BUCKET_DAYS > _HOT_KEY_PERIODS * span.day_count)
    )
    width = ceil(2 * span.day_count / col("count")).cast("int").alias("_width")
    return broadcast(
        hot_keys.orderBy(desc("count"), *keys).limit(BUSY_KEYS).select(*keys, width)
    )


def join_periods(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    at: str,
    span: Calendar,
    how: str = "left",
) -> DataFrame:
    """Join each row to its key's period where `valid_from <= at < valid_to`. Null bounds are open-ended.

    `span` is the expected date range and only affects performance: dates outside it go to the first or last bucket.
    """
    widths = _hot_key_bucket_widths(periods, keys, span)
    max_offset = span.day_count - 1

    def bucket_sql(date_expr: str, default_offset: int = 0) -> str:
        day_offset = (
            f"coalesce(datediff({date_expr}, date'{span.first_day}'), {default_offset})"
        )
        return f"int(least(greatest({day_offset}, 0), {max_offset}) div coalesce(_width, {BUCKET_DAYS}))"

    def add_bucket(side: DataFrame, bucket_expr: str) -> DataFrame:
        return side.join(widths, list(keys), "left").selectExpr(
            *side.columns, f"{bucket_expr} as _bucket"
        )

    buckets = f"explode(sequence({bucket_sql('valid_from')}, {bucket_sql('date_sub(valid_to, 1)', max_offset)}))"
    in_range = f"(valid_from is null or valid_from <= {at}) and (valid_to is null or {at} < valid_to)"
    joined = join_skewed(
        add_bucket(df, bucket_sql(at)),
        add_bucket(periods, buckets),
        [*keys, "_bucket"],
        how,
        in_range,
    )
    return joined.drop("_bucket")


def join_asof(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    value: str,
    span: Calendar,
) -> DataFrame:
    """Add `start` and `value` from the latest history row starting on or before `at`, or nulls if there is none.

    Each input row appears exactly once. A null value in the latest version does not fall back to an older value.
    """
    periods = close_periods(
        deduplicate_daily_versions(history, keys, start, value), keys
    )
    return (
        join_periods(df, periods, keys, at, span)
        .withColumnRenamed("valid_from", start)
        .drop("valid_to")
    )
