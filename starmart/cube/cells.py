"""Aggregate fact tables into cube cells.

Facts have different grains, so they are joined only after aggregation, never row by row. Subtotals are
rolled up from the finest-grained cells rather than from duplicated fact rows. A cell's `_level` is a bitmask
with one bit set per rolled-up attribute, which distinguishes a subtotal from the null member.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from starmart.cube.filters import Selection
from starmart.cube.model import Measure, OnMember, OverAll, Ratio, Sum
from starmart.cube.star import UNKNOWN, StarSchema, sum_by
from starmart.functions.money import ratio
from starmart.operators.combine import all_of, any_of, join_null_safe, union_all

Grouping = tuple[str, ...]


@dataclass(frozen=True)
class CellQuery:
    """A cube query that computes `measures` (in dependency order) for each of the `groupings` of `by`."""

    star: StarSchema
    measures: Sequence[Measure]
    by: Sequence[str]
    where: Mapping[str, Selection]
    groupings: Sequence[Collection[str]]
    as_text: bool = False

    def is_total(self, attribute: str) -> Column:
        """Return whether a cell is rolled up over all members of the attribute."""
        return expr(f"(_level & {1 << self.by.index(attribute)}) != 0")

    def _level_of(self, grouping: Collection[str]) -> int:
        return sum(
            1 << position
            for position, name in enumerate(self.by)
            if name not in grouping
        )

    def _of_kind(self, measure_type: type) -> list:
        return [
            measure for measure in self.measures if isinstance(measure, measure_type)
        ]

    def _reach(self, fact: str) -> Grouping:
        return self.star.model.reached(fact, self.by)

    def _filters(self, fact: str) -> dict[str, Selection]:
        return {
            name: self.where[name] for name in self.star.model.reached(fact, self.where)
        }

    @cached_property
    def _guests(self) -> dict[str, list[str]]:
        """Map each fact to scan (the host) to the embedded facts that can share that scan.

        An embedded fact must have the same filters as its host and be grouped by a subset of the host's attributes.
        """
        facts = {measure.fact: [] for measure in self._of_kind(Sum)}
        for fact in list(facts):
            host = self.star.tables.host_of(fact)
            has_same_filters = host in facts and self._filters(host) == self._filters(
                fact
            )
            if has_same_filters and set(self._reach(fact)) <= set(self._reach(host)):
                facts[host] += [fact, *facts.pop(fact)]
        return facts

    def facts_by_reach(self) -> dict[Grouping, list[str]]:
        """Group the facts to scan by their query grain: the attributes in `by` that they are related to."""
        facts = defaultdict(list)
        for fact in self._guests:
            facts[self._reach(fact)].append(fact)
        return facts

    def _addends(self, fact: str, attributes: Grouping) -> DataFrame:
        """Select the attributes and one additive column per base or `OverAll` measure of a fact and its embedded facts.

        A filter that an `OverAll` measure must ignore does not drop rows. It sets the other measures to null instead.
        """
        predicates = {fact: "true"} | {
            embedded: f"in_{embedded}" for embedded in self._guests[fact]
        }
        base_measures = [
            measure for measure in self._of_kind(Sum) if measure.fact in predicates
        ]
        sums = {
            m.name: expr(f"if({predicates[m.fact]}, {m.value}, null)").cast(m.type)
            for m in base_measures
        }
        for measure in (
            measure for measure in self._of_kind(OnMember) if measure.measure in sums
        ):
            sums[f"_others_{measure.name}"] = (
                ~col(measure.attribute).eqNullSafe(measure.member)
            ).cast("bigint")
        overall = [
            measure for measure in self._of_kind(OverAll) if measure.measure in sums
        ]
        filters = self._filters(fact)
        ignored = {measure.attribute for measure in overall}
        mask_filters = {
            name: filters.pop(name) for name in list(filters) if name in ignored
        }

        def mask_measure(measure: str, ignoring: str | None = None) -> Column:
            conditions = [
                selection.holds(name)
                for name, selection in mask_filters.items()
                if name != ignoring
            ]
            return (
                when(all_of(conditions), col(measure)) if conditions else col(measure)
            )

        df = self.star.tables.fact(
            fact, self.star.key_ranges(filters), self._guests[fact]
        )
        text_columns = (
            expr(f"coalesce(string({name}), '{UNKNOWN}') as {name}")
            for name in attributes
        )
        return self.star.describe(
            df.withColumns(sums), [*attributes, *mask_filters], filters, sums
        ).select(
            *(text_columns if self.as_text else attributes),
            *(mask_measure(name).alias(name) for name in sums),
            *(
                mask_measure(m.measure, ignoring=m.attribute).alias(m.name)
                for m in overall
            ),
        )

    def _totals(
        self,
        facts: Sequence[str],
        attributes: Grouping,
        grouping_sets: Collection[Grouping],
    ) -> DataFrame:
        """Aggregate facts that are related to the same attributes into cells for the given grouping sets."""
        groupings = sorted(
            {
                tuple(name for name in attributes if name in grouping)
                for grouping in grouping_sets
            }
        )
        df = union_all(self._addends(fact, attributes) for fact in facts)
        sum_columns = df.columns[len(attributes) :]
        if len(groupings) > 1:
            df = sum_by(df, attributes, sum_columns)
        elif groupings == [attributes] and len(attributes) > 1:
            return sum_by(df, attributes, sum_columns).withColumn(
                "_level", lit(self._level_of(attributes))
            )
        # Grouping sets also make `_level` a non-literal column, so windows and joins always have a key.
        bits = [
            f"bigint(grouping({name})) * {1 << self.by.index(name)}"
            for name in attributes
        ]
        level = expr(" + ".join(bits or ["grouping_id()"])) + self._level_of(attributes)
        return df.groupingSets(
            [list(grouping) for grouping in groupings], *attributes
        ).agg(
            level.alias("_level"),
            *(expr(f"sum({name}) as {name}") for name in sum_columns),
        )

    def _repeat_guests(self, cells: DataFrame, attributes: Grouping) -> DataFrame:
        """Sum each embedded fact's measures across the attributes that are related only to its host."""
        for measure in (
            measure for measure in self._of_kind(Sum) if measure.name in cells.columns
        ):
            if (grain := self._reach(measure.fact)) != attributes:
                cells = cells.withColumn(
                    measure.name,
                    F.sum(measure.name).over(Window.partitionBy("_level", *grain)),
                )
        return cells

    def _spread_over_members(self, cells: DataFrame, attributes: Grouping) -> DataFrame:
        """Sum each `OverAll` measure across its attribute before applying the filter on that attribute."""
        overall = [
            m
            for m in self._of_kind(OverAll)
            if m.name in cells.columns and m.attribute in attributes
        ]
        for measure in overall:
            window = Window.partitionBy(
                "_level", *(a for a in attributes if a != measure.attribute)
            )
            cells = cells.withColumn(measure.name, F.sum(measure.name).over(window))
        for attribute in {measure.attribute for measure in overall} & self.where.keys():
            cells = cells.where(
                self.is_total(attribute) | self.where[attribute].holds(attribute)
            )
        return cells

    def _drill_across(self) -> DataFrame:
        """Join the aggregates of all facts. A fact's totals repeat across attributes that it is unrelated to.

        The finest-grained facts determine the output cells. If no fact is related to every attribute, each keeps
        its own cells with the other attributes rolled up. This avoids a cross join, such as every product with
        every currency.
        """
        facts = self.facts_by_reach()
        finest = [
            grain
            for grain in facts
            if not any(set(grain) < set(other) for other in facts)
        ]
        grouping_sets = {
            tuple(a for a in grain if a in grouping)
            for grain in finest
            for grouping in self.groupings
        }
        totals = {
            grain: self._repeat_guests(
                self._totals(facts[grain], grain, grouping_sets), grain
            )
            for grain in facts
        }
        totals = {
            grain: self._spread_over_members(cells, grain)
            for grain, cells in totals.items()
        }
        if len(finest) == 1:
            cells = totals.pop(finest[0])
        else:
            cells = union_all(
                totals[grain].select(*grain, "_level") for grain in finest
            ).distinct()
            cells = cells.where(
                col("_level").isin(
                    [self._level_of(grouping) for grouping in grouping_sets]
                )
            )
        for grain, coarser in totals.items():
            cells = cells.withColumn(
                "_coarser", col("_level").bitwiseOR(self._level_of(grain))
            )
            coarser = coarser.withColumnRenamed("_level", "_coarser")
            cells = join_null_safe(cells, coarser, ["_coarser", *grain])
        return cells

    def _is_on_member(self, measure: OnMember) -> Column:
        """Return whether a cell belongs to the measure's member.

        The cell must be grouped by, or filtered to a single member of, an attribute of the same dimension role,
        and contain no rows from other members.
        """
        role = self.star.model.role_of(measure.attribute)
        is_sliced = any(
            selection.is_single
            for name, selection in self.where.items()
            if name in role.attributes
        )
        is_grouped = any_of(
            ~self.is_total(name) for name in self.by if name in role.attributes
        )
        return (is_grouped | is_sliced) & col(f"_others_{measure.name}").eqNullSafe(0)

    def compute(self, formatted: bool = False) -> DataFrame:
        """Compute the cells, evaluating calculated measures after aggregation at every level."""
        cells = self._drill_across()
        with_defaults = [
            measure for measure in self._of_kind(Sum) if measure.if_empty is not None
        ]
        cells = cells.withColumns(
            {m.name: coalesce(m.name, lit(m.if_empty)) for m in with_defaults}
        )
        calculated = {
            measure.name: (measure.display if formatted else ratio)(
                measure.numerator, measure.denominator
            )
            for measure in self._of_kind(Ratio)
        }
        for measure in self._of_kind(OnMember):
            is_included = self._is_on_member(measure) != lit(measure.inverted)
            calculated[measure.name] = when(
                is_included, col(measure.measure)
            ).otherwise(0)
        return cells.withColumns(calculated)
