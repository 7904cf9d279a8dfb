"""Declared table schemas, with the keys and constraints that Parquet itself cannot enforce."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. `parent` names the table a foreign key references; `formula` defines a computed column."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False
    parent: str | None = None
    formula: str | None = None

    @property
    def can_overflow(self) -> bool:
        return self.type.startswith("decimal") and self.formula is None


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column name and the SQL expression for its non-null integer value.

    Partitions named 'month' have YYYYMM values and are nested under a year partition.
    """

    name: str
    expression: str

    @property
    def levels(self) -> dict[str, str]:
        year_level = (
            {"year": f"({self.expression}) div 100"} if self.name == "month" else {}
        )
        return year_level | {self.name: self.expression}


BY_MONTH = Partitioning("month", "coalesce(date_id div 100, 0)")
# Recent orders have nearby ids, so a batch touches few partitions. The modulo caps the partition count.
BY_ORDER_RANGE = Partitioning("orders", "pmod(order_id div 4194304, 256)")


def partition_by_month(column: str) -> Partitioning:
    """Return a monthly partitioning on a date or timestamp column."""
    return Partitioning("month", f"year({column}) * 100 + month({column})")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns, primary key and partitioning."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None

    @classmethod
    def of(
        cls, name: str, ddl: str, partitioning: Partitioning | None = None
    ) -> "TableSpec":
        """Create a spec without constraints from a DDL string like 'id bigint, price decimal(10,2)'."""
        fields = tuple(Field(*column.split()) for column in ddl.split(", "))
        return cls(name, fields, partitioning=partitioning)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def computed(self) -> list[str]:
        return [field.name for field in self.fields if field.formula]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def foreign_keys(self) -> dict[str, str]:
        """Map each foreign key column to its parent table, whose key column has the same name."""
        return {field.name: field.parent for field in self.fields if field.parent}
