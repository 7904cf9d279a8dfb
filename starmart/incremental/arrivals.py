"""Incremental discovery of the source files that a job has not processed yet.

Progress is tracked per file rather than by a timestamp watermark, since rows may share a timestamp or arrive late.
"""

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame

from starmart.sources.extracts import FILE_METADATA_SCHEMA, Extracts
from starmart.sources.folders import Materializer
from starmart.sources.spec import TableSpec
from starmart.sources.store import Folders, TableStore


def file_log_spec(consumer: str) -> TableSpec:
    return TableSpec.of(f"files_read_by_{consumer}", FILE_METADATA_SCHEMA)


@dataclass(frozen=True)
class Arrivals:
    """The `rows` in a table's new or rewritten files, and a `digest` that identifies that set of files.

    A source that is not file-based, such as a database, returns all its rows on every run and has no digest. Jobs
    must therefore still detect rows that they have already applied.
    """

    rows: DataFrame
    digest: str | None = None
    files: DataFrame | None = None
    log: TableSpec | None = None

    @classmethod
    def find(
        cls,
        store: TableStore,
        extracts: Extracts,
        table: str,
        consumer: str,
        materializer: Materializer,
    ) -> "Arrivals | None":
        """Return the arrivals that are not yet in the consumer's file log, or None if there are no new files."""
        if (files := extracts.files(table)) is None:
            return cls(extracts.read(table))
        log = file_log_spec(consumer)
        files = materializer(
            files.join(store.read(log), log.columns, "left_anti")
            if store.has(log)
            else files
        )
        if not (new_files := sorted(files.collect())):
            return None
        digest = sha256(repr(new_files).encode()).hexdigest()
        return cls(
            extracts.read_files(table, [file.path for file in new_files]),
            digest,
            files,
            log,
        )

    def write_log(self, store: TableStore) -> dict[TableSpec, Folders]:
        """Log the files as processed. This takes effect when the log is published together with the job's output."""
        return (
            {self.log: store.write_compacted(self.log, self.files)} if self.log else {}
        )
