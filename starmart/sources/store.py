"""A Parquet table store with atomic multi-table commits.

Jobs follow the write-audit-publish pattern. Rows are always written to a new subfolder, which is invisible
to readers until a small JSON manifest references it. The same manifest holds the job's progress metadata
(`notes`), so a job that fails at any point commits either both its data and its progress, or neither.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import ConcurrentPublish, MissingTable
from starmart.operators.conform import with_computed_columns
from starmart.operators.keys import KeySet
from starmart.sources.folders import COMPRESSION, Folder, generate_output_path
from starmart.sources.spec import Field, TableSpec

Folders = list[str]
Compactor = Callable[[DataFrame], DataFrame]

FOLDER_LIMIT = 16
_SMALL_FILE_BYTES = 1 << 20
_SMALL_FILE_LIMIT = 4


def _get_write_root(folder: str) -> str:
    """Return the root folder, `<table>/<id>`, of the write that created `folder`."""
    return "/".join(folder.split("/")[:2])


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _with_partition_columns(
    df: DataFrame, spec: TableSpec, partition_exprs: Mapping[str, str]
) -> DataFrame:
    return df.selectExpr(
        *spec.columns,
        *(f"{expr} as {column}" for column, expr in partition_exprs.items()),
    )


def get_partition_values(df: DataFrame, spec: TableSpec) -> set[int]:
    """Return the distinct partition values in `df`, such as months, under the partitioning of `spec`."""
    return {
        row[0]
        for row in df.selectExpr(spec.partitioning.expression).distinct().collect()
    }


class TableStore:
    """The last published snapshot of the tables at `location`. Defaults to a new location in the shared folder."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self._root = Folder(spark, location or generate_output_path(spark, "tables"))
        latest_manifest = self._root.last_name("_manifests/*.json")
        self._manifest = (
            self._root.read_json(f"_manifests/{latest_manifest}")
            if latest_manifest
            else {"version": 0, "tables": {}, "notes": {}}
        )

    @property
    def location(self) -> str:
        return self._root.location

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._manifest["notes"]

    @property
    def table_names(self) -> list[str]:
        return list(self._manifest["tables"])

    def has(self, spec: TableSpec) -> bool:
        return spec.name in self._manifest["tables"]

    def folders(
        self, spec: TableSpec, partitions: Collection[int] | None = None
    ) -> Folders:
        """Return a table's published folders, optionally pruned to `partitions`."""
        if not self.has(spec):
            raise MissingTable(
                f"no table {spec.name} has been published at {self.location}"
            )
        folders = self._manifest["tables"][spec.name]
        if partitions is None:
            return list(folders)
        return [
            folder for folder in folders if _parse_partition_value(folder) in partitions
        ]

    def folders_outside(self, spec: TableSpec, partitions: Collection[int]) -> Folders:
        return [
            folder
            for folder in self.folders(spec)
            if _parse_partition_value(folder) not in partitions
        ]

    def read(
        self, spec: TableSpec, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a published table with its declared schema."""
        return self.read_folders(spec, self.folders(spec, partitions))

    def read_matching(self, spec: TableSpec, keys: KeySet) -> DataFrame:
        """Read the rows matching `keys`, with partition pruning. The table must be partitioned by those keys."""
        return keys.matching(self.read(spec, get_partition_values(keys.keys, spec)))

    def partitions(self, spec: TableSpec) -> set[int]:
        return set(map(_parse_partition_value, self.folders(spec)))

    def read_folders(
        self, spec: TableSpec, folders: Folders, split_by: str | None = None
    ) -> DataFrame:
        """Read the given folders, published or not. `split_by` restores that partition column of a single write."""
        reader = self.spark.read
        if split_by:
            spec = TableSpec(spec.name, (*spec.fields, Field(split_by, "string")))
        if not folders:
            null_columns = [
                f"cast(null as {field.type}) as {field.name}" for field in spec.fields
            ]
            return self.spark.range(0).selectExpr(*null_columns).where("false")
        if split_by:
            reader = reader.option(
                "basePath", f"{self.location}/{_get_write_root(folders[0])}"
            )
        paths = [f"{self.location}/{folder}" for folder in folders]
        return reader.schema(spec.ddl).parquet(*paths).select(spec.columns)

    def stored_types(self, spec: TableSpec) -> list[tuple[str, str]]:
        """Return the column names and types declared in a table's Parquet files."""
        folders = self.folders(spec)
        df = (
            self.spark.read.parquet(f"{self.location}/{folders[0]}")
            if folders
            else self.read(spec)
        )
        return df.dtypes

    def write_empty(self, spec: TableSpec) -> Folders:
        """Write an empty Parquet file with the table's schema."""
        partition_cols = spec.partitioning.levels if spec.partitioning else ()
        folder = "/".join(
            [spec.name, uuid4().hex, *(f"{column}=0" for column in partition_cols)]
        )
        self.read_folders(spec, []).write.parquet(f"{self.location}/{folder}")
        return [folder]

    def write(
        self, spec: TableSpec, df: DataFrame, split_by: str | None = None
    ) -> Folders:
        """Write `df` to new, unpublished folders. `split_by` adds a top-level partition column."""
        partition_exprs = ({split_by: split_by} if split_by else {}) | (
            spec.partitioning.levels if spec.partitioning else {}
        )
        df = _with_partition_columns(df, spec, partition_exprs)
        if spec.partitioning:
            # Rebalance so each partition gets a few well-sized files instead of one small file per task.
            df = df.drop(*spec.computed).hint("rebalance", *partition_exprs)
            if "order_id" in spec.columns:
                # The rows of an order share most of their keys, so clustering them improves compression.
                df = df.sortWithinPartitions(*partition_exprs, "order_id")
            df = with_computed_columns(df, spec)
        return self._write_files(spec, df, partition_exprs)

    def write_grouped(self, spec: TableSpec, df: DataFrame) -> Folders:
        """Write `df` without a shuffle. It should be clustered by partition, as it is when read from a store."""
        return self._write_files(
            spec,
            _with_partition_columns(df, spec, spec.partitioning.levels),
            spec.partitioning.levels,
        )

    def _write_files(
        self, spec: TableSpec, df: DataFrame, partition_cols: Collection[str]
    ) -> Folders:
        write_root = f"{spec.name}/{uuid4().hex}"
        writer = df.select(*spec.columns, *partition_cols).write.partitionBy(
            *partition_cols
        )
        writer.parquet(f"{self.location}/{write_root}", compression=COMPRESSION)
        return self._root.paths(
            "/".join([write_root, *(f"{column}=*" for column in partition_cols)])
        )

    def write_compacted(
        self,
        spec: TableSpec,
        df: DataFrame,
        folder_limit: int = FOLDER_LIMIT,
        condense: Compactor | None = None,
    ) -> Folders:
        """Append `df` and return the table's `compacted` folders plus the new ones. The table need not exist yet."""
        return self.compacted(spec, folder_limit, condense) + self.write(spec, df)

    def compacted(
        self,
        spec: TableSpec,
        folder_limit: int = FOLDER_LIMIT,
        condense: Compactor | None = None,
    ) -> Folders:
        """Compact the small folders of each partition that has reached `folder_limit`, and return the table's folders.

        `condense` may drop superseded rows from the data being compacted.
        """
        folders = self.folders(spec) if self.has(spec) else []
        folders_by_partition = defaultdict(list)
        for folder in folders:
            folders_by_partition[
                _parse_partition_value(folder) if spec.partitioning else 0
            ].append(folder)
        groups_to_compact = (
            group
            for group in folders_by_partition.values()
            if len(group) >= folder_limit
        )
        if not (
            small_folders := [
                folder
                for group in groups_to_compact
                for folder in self._small_folders(group)
            ]
        ):
            return folders
        df = self.read_folders(spec, small_folders)
        compacted_folders = self.write(
            spec, condense(df) if condense else df.hint("rebalance")
        )
        return [
            folder for folder in folders if folder not in small_folders
        ] + compacted_folders

    def _small_folders(self, folders: Folders) -> Folders:
        """Select folders to compact, in ascending order of size.

        Takes the smaller half, then each folder no larger than the running total, so large ones are rarely rewritten.
        """
        selected, total_bytes = [], 0
        for size, folder in sorted(
            (self._root.size(folder), folder) for folder in folders
        ):
            if len(selected) > len(folders) // 2 and size > total_bytes:
                break
            selected.append(folder)
            total_bytes += size
        return selected

    def write_partitions(
        self, spec: TableSpec, df: DataFrame, partitions: Collection[int]
    ) -> Folders:
        """Write `df` and return the table's folders with `partitions` replaced by the new data."""
        return self.folders_outside(spec, partitions) + self.write(spec, df)

    def write_merged(
        self,
        spec: TableSpec,
        keys: KeySet,
        df: DataFrame,
        partitions: Collection[int] | None = None,
    ) -> Folders:
        """Upsert by deleting the rows that match `keys` and inserting `df`, rewriting only the affected partitions.

        Pass `partitions` to limit the key lookup to those known to contain the keys. `df` is evaluated twice, so
        materialize it first if it is expensive. Rows known to be unaffected are copied without a shuffle, unless
        their partitions are fragmented into many small files.
        """
        incoming_df = df.select(spec.columns)
        affected_partitions = get_partition_values(
            keys.matching(self.read(spec, partitions)).unionByName(incoming_df), spec
        )
        if not affected_partitions:
            return self.folders(spec)
        existing_df = self.read(spec, affected_partitions)
        if self._is_fragmented(
            spec, affected_partitions, len(existing_df.inputFiles())
        ):
            return self.write_partitions(
                spec,
                keys.others(existing_df).unionByName(incoming_df),
                affected_partitions,
            )
        unshuffled_df, shuffled_df = keys.others_in_parts(existing_df)
        return self.write_partitions(
            spec, shuffled_df.unionByName(incoming_df), affected_partitions
        ) + self.write_grouped(spec, unshuffled_df)

    def _is_fragmented(
        self, spec: TableSpec, partitions: Collection[int], file_count: int
    ) -> bool:
        if file_count < _SMALL_FILE_LIMIT * len(partitions):
            return False
        return (
            sum(map(self._root.size, self.folders(spec, partitions)))
            < _SMALL_FILE_BYTES * file_count
        )

    def publish(self, tables: Mapping[TableSpec, Folders | None], **notes: Any) -> None:
        """Atomically commit the given tables' folders and update `notes`. A table mapped to None is unregistered."""
        merged_tables = self._manifest["tables"] | {
            spec.name: folders for spec, folders in tables.items()
        }
        active_tables = {
            name: folders
            for name, folders in merged_tables.items()
            if folders is not None
        }
        self._write_manifest(active_tables, self._manifest["notes"] | notes)

    def publish_only(self, tables: Mapping[TableSpec, Folders], **notes: Any) -> None:
        """Publish `tables` and `notes`, replacing the entire contents of the manifest."""
        self._write_manifest(
            {spec.name: folders for spec, folders in tables.items()}, notes
        )

    def _write_manifest(
        self, tables: Mapping[str, Folders], notes: Mapping[str, Any]
    ) -> None:
        manifest = {
            "version": self._manifest["version"] + 1,
            "tables": tables,
            "notes": notes,
        }
        try:
            self._root.create_json(
                f"_manifests/{manifest['version']:010d}.json", manifest
            )
        except FileExistsError as exc:
            raise ConcurrentPublish(
                f"{self.location} changed while this job was running"
            ) from exc
        self._manifest = manifest

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df`, publish it and return the stored rows."""
        self.publish({spec: self.write(spec, df)})
        return self.read(spec)

    def create_missing(self, specs: Sequence[TableSpec]) -> None:
        """Publish an empty table for each spec that is not in the store yet."""
        missing = {spec: [] for spec in specs if not self.has(spec)}
        if missing:
            self.publish(missing)

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned writes. A retention job may delete them while no job uses the location."""
        tables = self._manifest["tables"]
        referenced_roots = {
            _get_write_root(folder) for folders in tables.values() for folder in folders
        }
        write_roots = [
            folder for table in tables for folder in self._root.paths(f"{table}/*")
        ]
        return [
            f"{self.location}/{folder}"
            for folder in write_roots
            if folder not in referenced_roots
        ]
