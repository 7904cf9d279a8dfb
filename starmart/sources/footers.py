"""Read the physical schemas of a table's Parquet files.

Spark infers a table's schema from one file, and schema merging hides columns that are missing from only some
files. This module therefore reads every footer, without scanning rows. Large file lists are grouped by schema on
the executors, and Spark's own converter then resolves the column types of one file per group.
"""

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

_FOOTER_BATCH_SIZE = 1000
_MAX_READERS = 64


def select_one_file_per_schema(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Group files by footer schema and partition columns, and return the first file of each group.

    A file that Arrow cannot read, e.g. on a file system that only Hadoop supports, forms its own group.
    """

    @arrow_udf("string")
    def schema_signature_udf(uris: pa.Array) -> pa.Array:
        resolve_file_system = cache(FileSystem.from_uri)

        def read_schema_signature(uri: str) -> str:
            folder, _, file_name = uri.rpartition("/")
            try:
                file_system, path = resolve_file_system(re.sub("^s3a:", "s3:", folder))
                columns = pq.read_metadata(
                    f"{path}/{unquote(file_name)}", filesystem=file_system
                ).schema
            except (OSError, pa.ArrowException):
                return uri
            column_types = [
                (c.path, c.physical_type, str(c.logical_type), c.max_repetition_level)
                for c in columns
            ]
            return repr((column_types, re.findall("/([^/=]+)=", uri)))

        with ThreadPoolExecutor(_MAX_READERS) as pool:
            return pa.array(
                pool.map(read_schema_signature, uris.to_pylist()), pa.string()
            )

    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        len(files) // _FOOTER_BATCH_SIZE + 1
    )
    first_files_df = (
        files_df.withColumn("layout", schema_signature_udf("file"))
        .groupBy("layout")
        .agg(F.min("file").alias("file"))
    )
    return sorted(row.file for row in first_files_df.select("file").collect())


def read_distinct_schemas(
    spark: SparkSession, files: Sequence[str]
) -> Iterator[tuple[str, dict[str, str]]]:
    """Yield a representative file and its column types for each distinct schema among the files."""
    if len(files) > _MAX_READERS:
        files = select_one_file_per_schema(spark, files)
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_conf.setInt("parquet.metadata.read.parallelism", _MAX_READERS)
    converter_class = getattr(
        jvm,
        "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter",
    )
    converter = converter_class(spark._jsparkSession.sessionState().conf())
    path_class = getattr(jvm, "org.apache.hadoop.fs.Path")
    uri_class = getattr(jvm, "java.net.URI")
    read_footers = getattr(
        jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readAllFootersInParallel

    paths = (path_class(uri_class(file)) for file in files)
    seen_schemas = set()
    while statuses := [
        path.getFileSystem(hadoop_conf).getFileStatus(path)
        for path in islice(paths, _FOOTER_BATCH_SIZE)
    ]:
        footers = read_footers(hadoop_conf, statuses, True)
        for footer in map(footers.get, range(len(statuses))):
            parquet_schema = footer.getParquetMetadata().getFileMetaData().getSchema()
            if (schema_string := parquet_schema.toString()) not in seen_schemas:
                seen_schemas.add(schema_string)
                fields = StructType.fromDDL(converter.convert(parquet_schema).toDDL())
                yield footer.getFile().toString(), {
                    field.name: field.dataType.simpleString() for field in fields
                }
