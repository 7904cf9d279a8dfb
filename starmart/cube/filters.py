"""Include and exclude filters on attribute members."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull

from starmart.errors import InvalidRequest


@dataclass(frozen=True)
class Selection:
    """The members of an attribute to include or exclude. None represents the null member."""

    members: tuple[Any, ...]
    excluded: bool = False

    def holds(self, attribute: str) -> Column:
        """Return a predicate that is true for selected members and false or null otherwise."""
        is_listed = col(attribute).isin(
            [member for member in self.members if member is not None]
        )
        if None in self.members:
            is_listed |= isnull(attribute)
        return ~is_listed.eqNullSafe(True) if self.excluded else is_listed

    @property
    def is_single(self) -> bool:
        return not self.excluded and len(set(self.members)) == 1


def excluding(*members: Any) -> Selection:
    """Select all members except the given ones."""
    return Selection(members, excluded=True)


def parse_selections(where: Mapping[str, Any] | None) -> dict[str, Selection]:
    """Normalize each filter value (a member, a collection of members or a Selection) to a Selection."""

    def to_selection(value: Any) -> Selection:
        if isinstance(value, Selection):
            return value
        is_collection = isinstance(value, Collection) and not isinstance(value, str)
        return Selection(tuple(value) if is_collection else (value,))

    return {
        attribute: to_selection(value) for attribute, value in (where or {}).items()
    }


def build_filters(
    where: Mapping[str, Any] | None, exclude: Mapping[str, Any] | None
) -> dict[str, Selection]:
    """Build filters that keep the members in `where` and drop those in `exclude`."""
    included = parse_selections(where)
    excluded = parse_selections(exclude)
    if conflicts := included.keys() & excluded.keys():
        raise InvalidRequest(
            f"either keep or drop members of {', '.join(sorted(conflicts))}, not both"
        )
    return included | {
        name: excluding(*selection.members) for name, selection in excluded.items()
    }
