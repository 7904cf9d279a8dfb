"""Exceptions that abort a job. A job that raises one of these has published no new data."""

from pyspark.sql import DataFrame


class StarmartError(Exception):
    """Base class for problems with a job's input or storage location that the user must fix."""


class InvalidRequest(StarmartError, ValueError):
    """The arguments refer to something that does not exist or conflict with each other."""


class SchemaMismatch(StarmartError):
    """A declared column is missing from a source table or has a different data type."""


class MissingTable(StarmartError):
    """No published table with the given name exists at the location."""


class LocationInUse(StarmartError):
    """The location contains data that the job would unintentionally overwrite or duplicate."""


class ConcurrentPublish(StarmartError):
    """Another job published to the same location after this one had opened it."""


class DimensionKeyError(StarmartError):
    """The stored warehouse has a duplicate dimension key or an orphaned foreign key."""


class ExportRefused(StarmartError):
    """The database rejected an export. The previous export is left intact."""


class LoadRefused(StarmartError):
    """A load failed the warehouse's validation rules. `report` lists the violations."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report
