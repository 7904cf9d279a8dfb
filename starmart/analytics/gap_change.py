"""Driver analysis for the change in price gap between two years."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from starmart.cube.sales import CubeSource, open_cube
from starmart.cube.star import UNKNOWN
from starmart.functions.money import ratio
from starmart.operators.combine import all_of
from starmart.operators.totals import cube_grouping_sets
from starmart.sources.folders import materialize

ATTRIBUTES = (
    "production_type",
    "color",
    "size",
    "territory_name",
    "job_title",
    "status",
    "channel",
)
REMAINDER = "all other sales"

Segment = Mapping[str, Any]
"""Maps each attribute that defines a segment to its member value."""


def _segment_condition(segment: Segment) -> Column:
    return all_of(
        col(attribute).eqNullSafe(member) for attribute, member in segment.items()
    )


def _segment_totals(
    cells: DataFrame, attributes: Sequence[str], max_attributes: int
) -> DataFrame:
    """Sum `lines` and `change` for every segment. Bit i of `used` is set if the segment uses attribute i."""
    subsets = cube_grouping_sets(attributes, max_attributes)[1:]
    masks = [sum(1 << attributes.index(name) for name in subset) for subset in subsets]
    members = [
        expr(f"if(bit_get(used, {bit}) = 1, {name}, null) as {name}")
        for bit, name in enumerate(attributes)
    ]
    segments = cells.withColumn("used", explode(lit(masks))).groupBy("used", *members)
    return segments.agg(F.sum("lines").alias("lines"), F.sum("change").alias("change"))


def _iter_top_segments(
    cells: DataFrame, attributes: Sequence[str], max_attributes: int, min_share: float
) -> Iterator[Segment]:
    """Greedily yield the best-scoring segment of the remaining cells in the direction of the overall change.

    Segments are scored by split gain, as in a regression tree: the reduction in squared error of the change per
    line. This avoids favouring large segments that just follow the overall trend, or a few outlier lines.
    """
    lines, change = cells.agg(
        zeroifnull(F.sum("lines")), zeroifnull(F.sum("change"))
    ).first()
    direction = -1 if change < 0 else 1
    min_lines = min_share * lines
    while lines:
        share = col("lines") / lines
        excess = F.round((col("change") - share * float(change)) * direction, 2)
        gain = excess * excess / (share * (1 - share))
        best = (
            _segment_totals(cells, attributes, max_attributes)
            .where((col("lines") >= min_lines) & (col("lines") < lines) & (excess > 0))
            .orderBy(gain.desc(), bit_count("used"), "used", *attributes)
            .first()
        )
        if best is None:
            return
        segment = {
            name: best[name]
            for bit, name in enumerate(attributes)
            if best.used >> bit & 1
        }
        yield segment
        cells = cells.where(~_segment_condition(segment))
        lines = lines - best.lines
        change = change - best.change


def _label(rank: int, segment: Segment) -> Column:
    text = " and ".join(
        f"{name} = {UNKNOWN if member is None else member}"
        for name, member in segment.items()
    )
    return struct(lit(rank).alias("place"), lit(text or REMAINDER).alias("segment"))


def explain_change(
    cells: DataFrame,
    attributes: Sequence[str],
    max_segments: int,
    max_attributes: int,
    min_share: float,
) -> DataFrame:
    """Attribute the change in `cells` to the top segments and a remainder.

    `cells` must have the attribute columns plus `lines_before`, `lines_after`, `gap_before` and `gap_after`. Each
    cell is assigned to the first matching segment, so segments are disjoint and the output rows sum to the total.
    """
    totals = {
        "lines": expr("lines_before + lines_after"),
        "change": expr("gap_after - gap_before"),
    }
    cells = materialize(cells.withColumns(totals))
    segments = [
        *islice(
            _iter_top_segments(cells, attributes, max_attributes, min_share),
            max_segments,
        ),
        {},
    ]
    labels = [
        when(_segment_condition(segment), _label(rank, segment))
        for rank, segment in enumerate(segments, 1)
    ]

    sum_columns = ["lines_before", "lines_after", "gap_before", "gap_after"]
    by_segment = cells.groupBy(coalesce(*labels).alias("label"))
    by_segment = by_segment.agg(
        *(F.sum(name).alias(name) for name in [*sum_columns, *totals])
    )
    added_lines = expr("lines_after - lines_before")
    volume_effect = coalesce(
        added_lines * ratio("gap_before", "lines_before"), expr("double(change)")
    )
    return by_segment.select(
        "label.*",
        *sum_columns,
        col("change").alias("gap_change"),
        *(
            ratio(name, cells.agg(F.sum(name)).scalar()).alias(f"share_of_{name}")
            for name in ("change", "lines")
        ),
        volume_effect.alias("volume_effect"),
        (col("change") - volume_effect).alias("pricing_effect"),
    ).orderBy("place")


def price_gap_drivers(
    spark: SparkSession,
    source: CubeSource,
    before: int = 2012,
    after: int = 2013,
    attributes: Sequence[str] = ATTRIBUTES,
    count: int = 5,
    combined: int = 3,
    min_share: float = 0.0,
) -> DataFrame:
    """Find the `count` combinations of product, seller and order attributes that best explain the price gap change.

    Each segment uses up to `combined` attributes and covers at least `min_share` of the lines (default: no minimum).
    Its change is decomposed into `volume_effect` (change in line count) and `pricing_effect` (change in gap per line).
    """
    years = {"before": before, "after": after}
    cube = open_cube(spark, source)
    yearly = cube.query(
        ["gap_lines", "total_gap"],
        ["year", *attributes],
        {"year": list(years.values())},
    )
    pivot_columns = [
        zeroifnull(F.sum(when(col("year") == year, col(measure)))).alias(
            f"{name}_{period}"
        )
        for name, measure in {"lines": "gap_lines", "gap": "total_gap"}.items()
        for period, year in years.items()
    ]
    return explain_change(
        yearly.groupBy(*attributes).agg(*pivot_columns),
        attributes,
        count,
        combined,
        min_share,
    )
