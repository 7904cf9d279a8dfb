"""Source tables of the order system, read with declared schemas."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import InvalidRequest, SchemaMismatch
from starmart.session import run_concurrently
from starmart.sources.database import Database
from starmart.sources.folders import Folder
from starmart.sources.footers import read_distinct_schemas
from starmart.sources.spec import TableSpec

_ORDER_HEADER_SCHEMA = (
    "order_date date, seller_id bigint, status int, is_online boolean, rate_id bigint, "
    "total_due decimal(19,4)"
)

_SOURCE_SCHEMAS = {
    "order_line": (
        "line_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(19,4), "
        "discount decimal(10,4), recorded_at timestamp_ntz"
    ),
    "order_header": f"order_id bigint, {_ORDER_HEADER_SCHEMA}, recorded_at timestamp_ntz",
    "order_change": (
        "change_id bigint, order_id bigint, change_kind string, changed_at timestamp_ntz, "
        f"published_at timestamp_ntz, {_ORDER_HEADER_SCHEMA}"
    ),
    "product": (
        "product_id bigint, product_name string, product_number string, make_flag boolean, color string, "
        "product_size string, list_price decimal(19,4)"
    ),
    "price_history": (
        "product_id bigint, start_date date, list_price decimal(19,4), recorded_at timestamp_ntz"
    ),
    "currency_rate": "rate_id bigint, rate_date date, to_currency string, average_rate decimal(19,4)",
    "person": (
        "entity_id bigint, first_name string, last_name string, person_type string, is_employee boolean, "
        "job_title string, salaried boolean, gender string, is_seller boolean, territory_id bigint, "
        "commission decimal(19,4)"
    ),
    "entity_address": "entity_id bigint, address_id bigint",
    "address": "address_id bigint, city string, postal_code string, state_id bigint",
    "territory": "territory_id bigint, territory_name string, group_name string, country_code string",
    "state_province": "state_id bigint, state_code string, state_name string, country_code string",
    "code_list": "list_name string, entry_code string, entry_text string",
}

SOURCE_TABLES = {
    name: TableSpec.of(name, columns) for name, columns in _SOURCE_SCHEMAS.items()
}

# Tables read by a full load: everything except the change feed.
SNAPSHOT_TABLES = tuple(name for name in SOURCE_TABLES if name != "order_change")

FILE_METADATA_SCHEMA = "path string, length bigint, modified bigint"

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def _validate_schema(
    table: str, actual_types: Mapping[str, str], where: str = ""
) -> None:
    """Fail fast on missing columns, which Spark reads as nulls, and type mismatches, which it only detects mid-job."""
    mismatches = []
    for column in SOURCE_TABLES[table].fields:
        if column.name not in actual_types:
            mismatches.append(f"{table}.{column.name} is absent")
        elif actual_types[column.name] != column.type:
            mismatches.append(
                f"{table}.{column.name} is {actual_types[column.name]}, not {column.type}"
            )
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches) + where)


@dataclass(frozen=True)
class Extracts:
    """Reader for source tables in a database or in a folder of `<table>.parquet` files or folders.

    Each table is validated before it is returned, so no job can publish rows read with the wrong schema.
    """

    spark: SparkSession
    origin: str | Database
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    _verified_files: set[str] = field(default_factory=set, repr=False, compare=False)

    def read(self, table: str) -> DataFrame:
        if table in self.overrides:
            return self.overrides[table]
        if isinstance(self.origin, Database):
            return self.origin.read(self.spark, SOURCE_TABLES[table])
        return self._read_paths(table, [f"{self.origin}/{table}.parquet"])

    def _read_paths(
        self, table: str, paths: Sequence[str], **options: str
    ) -> DataFrame:
        spec = SOURCE_TABLES[table]
        df = self.spark.read.schema(spec.ddl).options(**options).parquet(*paths)
        if unverified_files := sorted(set(df.inputFiles()) - self._verified_files):
            for file, file_types in read_distinct_schemas(self.spark, unverified_files):
                partition_types = {
                    column.name: column.type
                    for column in spec.fields
                    if f"/{column.name}=" in file
                }
                _validate_schema(table, partition_types | file_types, f" in {file}")
            self._verified_files.update(unverified_files)
        return df

    def files(self, table: str) -> DataFrame | None:
        """List a table's files as `FILE_METADATA_SCHEMA` rows without opening them; return None if not file-based."""
        if table in self.overrides or isinstance(self.origin, Database):
            return None
        listing = self.spark.read.format("binaryFile").load(
            f"{self.origin}/{table}.parquet"
        )
        return listing.selectExpr(
            "path", "length", "unix_millis(modificationTime) as modified"
        )

    def read_files(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of a table's files, given paths returned by `files`."""
        is_partitioned = any(
            "=" in path.rpartition(f"/{table}.parquet")[2] for path in paths
        )
        options = (
            {"basePath": f"{self.origin}/{table}.parquet"} if is_partitioned else {}
        )
        return self._read_paths(
            table, [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths], **options
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        if isinstance(self.origin, Database):
            raise InvalidRequest("only a folder of extracts can be read as a stream")
        # By default Spark ignores a file that was last modified over a week before the newest one.
        reader = self.spark.readStream.schema(SOURCE_TABLES[table].ddl).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A literal path must be a folder, while a glob pattern can also match a single file.
        return reader.parquet(f"{self.origin}/{{{table}.parquet}}")

    def replacing(self, **tables: DataFrame) -> "Extracts":
        """Return a copy with the given tables overridden, for example by one batch of order lines."""
        return replace(self, overrides={**self.overrides, **tables})

    def verify(self, tables: Iterable[str] = SNAPSHOT_TABLES) -> None:
        """Validate schemas eagerly instead of on first read, raising SchemaMismatch if any file does not match."""
        for table, df in run_concurrently(
            self.spark, {table: partial(self.read, table) for table in tables}
        ).items():
            _validate_schema(table, dict(df.dtypes))

    def fingerprint(self) -> str | None:
        """Fingerprint the snapshot files to detect changes. Return None for a database or when overrides are set."""
        if self.overrides or isinstance(self.origin, Database):
            return None
        folder = Folder(self.spark, self.origin)
        return " ".join(
            [
                folder.location,
                *(folder.stamp(f"{table}.parquet") for table in SNAPSHOT_TABLES),
            ]
        )
