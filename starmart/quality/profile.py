"""Data profiling of the source extracts, for review before a load."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.combine import union_all
from starmart.sources.extracts import SNAPSHOT_TABLES
from starmart.warehouse.build import Source, WarehouseBuild


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Compute row and null counts per column, plus blank count and maximum length for strings, in a single pass."""

    def build_stats_expr(column: str, is_string: bool) -> str:
        blank_count = f"count_if(rtrim({column}) = '')" if is_string else "bigint(null)"
        max_length = f"max(length({column}))" if is_string else "int(null)"
        return (
            f"struct('{table}' as table_name, '{column}' as column_name, count(*) as row_count, "
            f"count(*) - count({column}) as null_count, {blank_count} as blank_count, {max_length} as max_length)"
        )

    stats_sql = ", ".join(
        build_stats_expr(column, dtype == "string") for column, dtype in df.dtypes
    )
    return df.selectExpr(f"array({stats_sql}) as columns").selectExpr("inline(columns)")


def scan_source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column that a full load reads. Raises SchemaMismatch if one is missing or has the wrong type."""
    extracts = WarehouseBuild.of(spark, source).extracts
    extracts.verify()
    return union_all(
        profile_columns(extracts.read(table), table) for table in SNAPSHOT_TABLES
    )
