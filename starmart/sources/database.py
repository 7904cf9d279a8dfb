"""Parallel reads and bulk loads for relational databases over JDBC."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from starmart.errors import ExportRefused, SchemaMismatch
from starmart.sources.spec import Field, TableSpec

# Database types accepted for each declared type. An out-of-range integer fails when it is cast.
_INTEGRAL_TYPE_PATTERN = r"tinyint|smallint|int|bigint|decimal\(\d+,0\)"
_COMPATIBLE_TYPE_PATTERNS = {
    "int": _INTEGRAL_TYPE_PATTERN,
    "bigint": _INTEGRAL_TYPE_PATTERN,
    "timestamp_ntz": "timestamp(_ntz)?",
}


def _is_lossless_cast(declared_type: str, db_type: str) -> bool:
    """Return whether casting the database type to the declared type preserves every value."""
    if declared_type.startswith("decimal") and db_type.startswith("decimal"):
        precision, scale, db_precision, db_scale = map(
            int, re.findall(r"\d+", declared_type + db_type)
        )
        return db_scale <= scale and db_precision - db_scale <= precision - scale
    return bool(
        re.fullmatch(
            _COMPATIBLE_TYPE_PATTERNS.get(declared_type, declared_type), db_type
        )
    )


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and table operations.

    `options` are passed to Spark's JDBC source (user, password and so on). `connections` is the maximum
    number of concurrent connections per table. `relations` maps a declared table name to the table, view
    or aliased subquery to use when the name in the database differs.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000
    relations: Mapping[str, str] = field(default_factory=dict)

    def _relation(self, table: str) -> str:
        return self.relations.get(table, table)

    def _dialect(self, spark: SparkSession) -> Any:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc").options(
            fetchsize=self.batch_rows, preferTimestampNTZ=True
        )
        return reader.options(url=self.url, **self.options)

    def _key_ranges(
        self, spark: SparkSession, relation: str, key: str
    ) -> dict[str, object]:
        """Return JDBC options that partition a read on a numeric key, with one range per connection."""
        quoted_key = self._dialect(spark).quoteIdentifier(key)
        bounds_query = f"SELECT MIN({quoted_key}) AS lowest, MAX({quoted_key}) AS highest FROM {relation}"
        lower_bound, upper_bound = self._reader(spark).load(query=bounds_query).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": key,
            "lowerBound": int(lower_bound),
            "upperBound": int(upper_bound),
            "numPartitions": self.connections,
        }

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read a table with its declared types, in parallel key ranges if its first column is a bigint."""
        relation = self._relation(spec.name)
        df = self._reader(spark).load(dbtable=relation)
        db_names = {name.lower(): name for name in df.columns}
        db_types = dict(df.dtypes)
        for column in spec.fields:
            if column.name not in db_names:
                raise SchemaMismatch(
                    f"{spec.name}.{column.name} is absent from the database"
                )
            if not _is_lossless_cast(
                column.type, db_type := db_types[db_names[column.name]]
            ):
                raise SchemaMismatch(
                    f"{spec.name}.{column.name} is {db_type} in the database, not {column.type}"
                )
        if spec.fields[0].type == "bigint" and self.connections > 1:
            partition_options = self._key_ranges(
                spark, relation, db_names[spec.columns[0]]
            )
            df = self._reader(spark).load(dbtable=relation, **partition_options)
        return df.select(
            [
                df[db_names[column.name]].cast(column.type).alias(column.name)
                for column in spec.fields
            ]
        )

    def count(self, spark: SparkSession, spec: TableSpec) -> int:
        """Return a table's row count, pushing the count down to the database."""
        query = f"SELECT COUNT(*) AS row_count FROM {self._relation(spec.name)}"
        return int(self._reader(spark).load(query=query).first()[0])

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JDBC connection in a transaction that commits on success and rolls back on error."""
        properties = spark._jvm.java.util.Properties()
        properties.update(self.options)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _catalogue(
        self, spark: SparkSession, spec: TableSpec, method_name: str, column: str
    ) -> list[str]:
        """Return one column of a JDBC DatabaseMetaData result for a table. Connection errors propagate unchanged."""
        with self._transaction(spark) as connection:
            metadata, name = connection.getMetaData(), self._relation(spec.name)
            if (
                metadata.storesUpperCaseIdentifiers()
                or metadata.storesLowerCaseIdentifiers()
            ):
                name = (
                    name.upper()
                    if metadata.storesUpperCaseIdentifiers()
                    else name.lower()
                )
            schema_name, _, table = name.rpartition(".")
            extra_args = [None] if method_name == "getTables" else []
            table_identifier = (
                connection.getCatalog(),
                schema_name or connection.getSchema(),
                table,
            )
            result_set = getattr(metadata, method_name)(*table_identifier, *extra_args)
            return [result_set.getString(column) for _ in iter(result_set.next, False)]

    def exists(self, spark: SparkSession, spec: TableSpec) -> bool:
        # getTables treats an underscore as a wildcard, so check the returned names for a literal match.
        table_names = self._catalogue(spark, spec, "getTables", "TABLE_NAME")
        return self._relation(spec.name).rpartition(".")[2].lower() in map(
            str.lower, table_names
        )

    def enforced_keys(
        self, spark: SparkSession, spec: TableSpec
    ) -> tuple[list[str], list[str]]:
        """Return a table's primary key columns and foreign key columns from the database metadata."""
        primary_key = self._catalogue(spark, spec, "getPrimaryKeys", "COLUMN_NAME")
        return primary_key, self._catalogue(
            spark, spec, "getImportedKeys", "FKCOLUMN_NAME"
        )

    def _column_definition(
        self, spark: SparkSession, column: Field, is_indexed: bool = False
    ) -> str:
        dialect = self._dialect(spark)
        jdbc_type = dialect.getJDBCType(
            spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(column.type)
        )
        sql_type = (
            jdbc_type.get().databaseTypeDefinition()
            if jdbc_type.isDefined()
            else column.type
        )
        if column.type == "string" and (is_indexed or not jdbc_type.isDefined()):
            # Few databases can index unbounded text, so key columns always use their declared length.
            sql_type = f"VARCHAR({column.max_length})"
        elif column.type.startswith("decimal"):
            # Spark reduces the scale when a database caps precision. Keep the declared scale at the cost of range.
            sql_type = f"{sql_type.partition(',')[0]},{column.type.partition(',')[2]}"
        return f"{dialect.quoteIdentifier(column.name)} {sql_type}"

    def create_statement(self, spark: SparkSession, spec: TableSpec) -> str:
        """Build CREATE TABLE DDL in this database's dialect, with NOT NULL, primary key and foreign key constraints."""
        quote = self._dialect(spark).quoteIdentifier
        clauses = []
        for column in spec.fields:
            is_primary_key = column.name in spec.primary_key
            definition = self._column_definition(
                spark, column, is_primary_key or bool(column.parent)
            )
            clauses.append(
                f"{definition} NOT NULL"
                if is_primary_key or column.required
                else definition
            )
        if spec.primary_key:
            clauses.append(f"PRIMARY KEY ({', '.join(map(quote, spec.primary_key))})")
        for key, parent in spec.foreign_keys.items():
            clauses.append(
                f"FOREIGN KEY ({quote(key)}) REFERENCES {self._relation(parent)} ({quote(key)})"
            )
        return f"CREATE TABLE {self._relation(spec.name)} ({', '.join(clauses)})"

    def _execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        with self._transaction(spark) as connection:
            statement = connection.createStatement()
            for sql in statements:
                statement.execute(sql)

    @contextmanager
    def staging(
        self, spark: SparkSession, specs: Sequence[TableSpec]
    ) -> Iterator["Database"]:
        """Yield a Database that maps `specs` to new, unconstrained staging tables, which are dropped on exit."""
        staging_names = {spec.name: f"staged_{uuid4().hex[:20]}" for spec in specs}
        define_column = partial(self._column_definition, spark)
        ddl_by_table = {
            staging_names[spec.name]: ", ".join(map(define_column, spec.fields))
            for spec in specs
        }
        self._execute(
            spark,
            [
                f"CREATE TABLE {name} ({definitions})"
                for name, definitions in ddl_by_table.items()
            ],
        )
        try:
            yield replace(self, relations={**self.relations, **staging_names})
        finally:
            self._execute(spark, [f"DROP TABLE {name}" for name in ddl_by_table])

    def take_over(
        self, spark: SparkSession, specs: Sequence[TableSpec], staging_db: "Database"
    ) -> None:
        """Overwrite tables (listed parents first) from staging in one transaction. A key violation rolls it back."""
        self._execute(
            spark,
            [
                self.create_statement(spark, spec)
                for spec in specs
                if not self.exists(spark, spec)
            ],
        )
        statements = [
            f"DELETE FROM {self._relation(spec.name)}" for spec in reversed(specs)
        ]
        for spec in specs:
            columns = ", ".join(map(self._dialect(spark).quoteIdentifier, spec.columns))
            select_query = f"SELECT {columns} FROM {staging_db.relations[spec.name]}"
            statements.append(
                f"INSERT INTO {self._relation(spec.name)} ({columns}) {select_query}"
            )
        try:
            self._execute(spark, statements)
        except Py4JJavaError as error:
            raise ExportRefused(error.java_exception.getMessage()) from error

    def _write(self, spec: TableSpec, df: DataFrame, mode: str) -> None:
        writer = df.select(spec.columns).write.format("jdbc").mode(mode)
        writer.options(
            url=self.url,
            dbtable=self._relation(spec.name),
            truncate=True,
            batchsize=self.batch_rows,
            numPartitions=self.connections,
            **self.options,
        ).save()

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Bulk-insert rows, which the database checks against the table's constraints."""
        self._write(spec, df, "append")

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite a table with a bulk insert, preserving its definition if the database supports TRUNCATE."""
        self._write(spec, df, "overwrite")
