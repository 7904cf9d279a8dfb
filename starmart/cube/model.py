"""Cube model definitions: dimensions, roles and measures."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame

from starmart.errors import InvalidRequest


@dataclass(frozen=True)
class Dimension:
    """A dimension and its attributes, the first of which is the primary key.

    `captions` and `sort_by` map an attribute to the attribute used to display or sort it. `key_ranges` maps
    an attribute to a function returning a member's min and max key, so filters can be pushed down to the
    fact scan. `grows` marks a dimension that scales with the data and may be too large to broadcast.
    `lists_unknown` includes the Unknown member in member lists.
    """

    name: str
    attributes: Sequence[str]
    hierarchies: Mapping[str, Sequence[str]] = field(default_factory=dict)
    captions: Mapping[str, str] = field(default_factory=dict)
    sort_by: Mapping[str, str] = field(default_factory=dict)
    key_ranges: Mapping[str, Callable[[Any], tuple[Any, Any]]] = field(
        default_factory=dict
    )
    grows: bool = True
    lists_unknown: bool = False

    @property
    def key(self) -> str:
        return self.attributes[0]


@dataclass(frozen=True)
class Role:
    """A role in which facts reference a dimension. `prefix` disambiguates attributes of role-playing dimensions."""

    name: str
    dimension: Dimension
    prefix: str = ""

    @property
    def key(self) -> str:
        return self.prefix + self.dimension.key

    @property
    def attributes(self) -> dict[str, str]:
        """Mapping of role-prefixed attribute names to dimension column names."""
        return {self.prefix + name: name for name in self.dimension.attributes}


@dataclass(frozen=True)
class Sum:
    """A base measure that sums a SQL expression over a fact. Defaults to `if_empty` if there are no values."""

    name: str
    fact: str
    value: str
    type: str
    if_empty: int | None = None

    @property
    def inputs(self) -> Sequence[str]:
        return ()


@dataclass(frozen=True)
class OverAll:
    """A base measure totaled over all members of an attribute, ignoring grouping and filters on that attribute."""

    name: str
    measure: str
    attribute: str

    @property
    def inputs(self) -> Sequence[str]:
        return (self.measure,)


@dataclass(frozen=True)
class Ratio:
    """The per-cell ratio of two measures. `display` formats the result as a string."""

    name: str
    numerator: str
    denominator: str
    display: Callable[[str, str], Column]

    @property
    def inputs(self) -> Sequence[str]:
        return (self.numerator, self.denominator)


@dataclass(frozen=True)
class OnMember:
    """A measure restricted to one member's cells, and 0 elsewhere. `inverted` negates the condition."""

    name: str
    measure: str
    attribute: str
    member: Any
    inverted: bool = False

    @property
    def inputs(self) -> Sequence[str]:
        return (self.measure,)


Measure = Sum | OverAll | Ratio | OnMember

KeyRanges = Mapping[str, Sequence[tuple[Any, Any]]]
"""Inclusive (min, max) ranges for a subset of a fact's key columns."""


class CubeTables(Protocol):
    """Provider of a cube's fact and dimension tables."""

    def host_of(self, name: str) -> str | None:
        """Return another fact with a row for every row of this one, if a shared scan is cheaper, or None."""

    def fact(
        self,
        name: str,
        key_ranges: KeyRanges | None = None,
        shared_facts: Collection[str] = (),
    ) -> DataFrame:
        """Return a fact table with its roles' foreign keys. Attributes already on the fact are never joined.

        Implementations may prune rows outside `key_ranges` to reduce I/O. Each of the `shared_facts` is read in
        the same scan and adds its columns, plus an `in_<fact>` flag that is true for rows belonging to it.
        """

    def dimension(self, name: str, attributes: Collection[str]) -> DataFrame:
        """Return a dimension table with one row per key and at least the given attributes."""


def _get_by_name(kind: str, registry: Mapping[str, Any], name: str) -> Any:
    if name not in registry:
        raise InvalidRequest(
            f"unknown {kind} {name!r}; choose from {', '.join(registry)}"
        )
    return registry[name]


@dataclass(frozen=True)
class Model:
    """A cube's dimension roles and measures. `facts` maps each fact to the names of its related roles."""

    roles: Sequence[Role]
    facts: Mapping[str, Collection[str]]
    measures: Sequence[Measure]

    def measure(self, name: str) -> Measure:
        return _get_by_name(
            "measure", {measure.name: measure for measure in self.measures}, name
        )

    def role_of(self, attribute: str) -> Role:
        return _get_by_name(
            "attribute",
            {name: role for role in self.roles for name in role.attributes},
            attribute,
        )

    def roles_of(self, fact: str) -> list[Role]:
        return [
            role
            for role in self.roles
            if role.name in _get_by_name("fact", self.facts, fact)
        ]

    def levels(self, hierarchy: str) -> list[str]:
        hierarchies = {
            role.prefix + name: [role.prefix + level for level in levels]
            for role in self.roles
            for name, levels in role.dimension.hierarchies.items()
        }
        return _get_by_name("hierarchy", hierarchies, hierarchy)

    def reached(self, fact: str, attributes: Iterable[str]) -> tuple[str, ...]:
        """Return the subset of `attributes` related to the fact."""
        return tuple(
            name for name in attributes if self.role_of(name) in self.roles_of(fact)
        )

    def with_inputs(self, names: Iterable[str]) -> list[Measure]:
        """Return the named measures and their transitive dependencies, with dependencies first."""
        ordered: dict[Measure, None] = {}
        for measure in map(self.measure, names):
            ordered |= dict.fromkeys([*self.with_inputs(measure.inputs), measure])
        return list(ordered)
