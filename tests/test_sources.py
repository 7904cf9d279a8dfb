import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from starmart.errors import (
    ConcurrentPublish,
    InvalidRequest,
    MissingTable,
    SchemaMismatch,
)
from starmart.incremental.lines import append_currency_sales
from starmart.operators import keys as key_sets
from starmart.operators.keys import KeySet
from starmart.plans.table_loads import fact_currency_sales, fact_price_gap
from starmart.sources.database import Database
from starmart.sources.extracts import SOURCE_TABLES, Extracts
from starmart.sources.folders import materialize, scratch_tables, get_shared_folder
from starmart.sources.footers import select_one_file_per_schema
from starmart.sources.spec import BY_MONTH, TableSpec
from starmart.sources.store import TableStore
from starmart.streaming.lines import stream_currency_sales
from starmart.warehouse import schema
from tests import made_up
from tests.comparing import assert_matches_reference, assert_same_rows
from tests.made_up import create_df

DATED_TABLE = TableSpec.of("dated", "k bigint, date_id int", BY_MONTH)


def dated(spark, *rows):
    return create_df(spark, DATED_TABLE.ddl, rows)


def test_written_rows_are_invisible_until_published(spark, location):
    store = TableStore(spark, location)
    store.replace(DATED_TABLE, dated(spark, (1, 20110101)))
    folders = store.write_compacted(DATED_TABLE, dated(spark, (2, None)))
    assert_same_rows(TableStore(spark, location).read(DATED_TABLE), [(1, 20110101)])
    store.publish({DATED_TABLE: folders}, progress=2)
    reopened_store = TableStore(spark, location)
    assert_same_rows(reopened_store.read(DATED_TABLE), [(1, 20110101), (2, None)])
    assert reopened_store.notes == {"progress": 2}


@pytest.mark.parametrize("broadcast_keys", [0, key_sets.BROADCAST_KEYS])
def test_merge_rewrites_only_affected_partitions(
    spark, location, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(key_sets, "BROADCAST_KEYS", broadcast_keys)
    store = TableStore(spark, location)
    store.replace(
        DATED_TABLE,
        dated(spark, (1, 20130201), (2, 20120101), (3, 20130101), (4, 20130102)),
    )
    (unaffected_folder,) = store.folders(DATED_TABLE, [201302])
    keys = KeySet.of(create_df(spark, "k bigint", [(2,), (3,), (3,), (9,)]))
    store.publish(
        {
            DATED_TABLE: store.write_merged(
                DATED_TABLE, keys, dated(spark, (3, 20140101))
            )
        }
    )
    assert_same_rows(
        store.read(DATED_TABLE), [(1, 20130201), (3, 20140101), (4, 20130102)]
    )
    assert store.folders(DATED_TABLE, [201302, 201201]) == [
        unaffected_folder
    ] and unaffected_folder.endswith("/year=2013/month=201302")


def test_small_appends_are_compacted_at_partition_folder_limit(spark, location):
    store = TableStore(spark, location)
    store.replace(DATED_TABLE, dated(spark, (0, 20110101)))
    (unaffected_folder,) = store.folders(DATED_TABLE, [201101])
    for key in range(1, 6):
        store.publish(
            {
                DATED_TABLE: store.write_compacted(
                    DATED_TABLE, dated(spark, (key, 20120101)), folder_limit=2
                )
            }
        )
        assert 1 <= len(store.folders(DATED_TABLE, [201201])) <= 2
    assert_same_rows(store.read(DATED_TABLE).select("k"), [(key,) for key in range(6)])
    assert store.folders(DATED_TABLE, [201101]) == [unaffected_folder]


def test_compaction_skips_large_folder_and_drops_superseded_rows(spark, location):
    store = TableStore(spark, location)
    store.replace(
        DATED_TABLE, spark.range(1, 50_000).selectExpr("id as k", "20120101 as date_id")
    )
    (large_folder,) = store.folders(DATED_TABLE)
    for _ in range(4):
        folders = store.write_compacted(
            DATED_TABLE, dated(spark, (0, 20120101)), 3, lambda df: df.distinct()
        )
        store.publish({DATED_TABLE: folders})
    assert (
        len(folders) == 3
        and large_folder in folders
        and store.read(DATED_TABLE).where("k = 0").count() == 2
    )


def test_concurrent_publish_rejects_stale_writer(spark, location):
    first_writer = TableStore(spark, location)
    second_writer = TableStore(spark, location)
    first_writer.replace(DATED_TABLE, dated(spark, (1, 20110101)))
    with pytest.raises(ConcurrentPublish):
        second_writer.replace(DATED_TABLE, dated(spark, (2, 20110101)))
    assert_same_rows(TableStore(spark, location).read(DATED_TABLE), [(1, 20110101)])


def test_replaced_rows_stay_readable_and_are_listed_for_retention(spark, location):
    store = TableStore(spark, location)
    previous_df = store.replace(DATED_TABLE, dated(spark, (1, 20110101)))
    assert store.unused_folders() == []
    store.replace(DATED_TABLE, dated(spark, (2, 20110101)))
    assert_same_rows(previous_df, [(1, 20110101)])
    assert_same_rows(
        spark.read.parquet(*store.unused_folders()), [(1, 20110101, 2011, 201101)]
    )


def test_reading_unpublished_table_raises_with_table_name(spark, location):
    with pytest.raises(MissingTable, match="dated"):
        TableStore(spark, location).read(DATED_TABLE)


def test_rejects_location_with_glob_characters(spark, location):
    with pytest.raises(InvalidRequest):
        TableStore(spark, f"{location}[2]")


def test_scratch_cleanup_removes_only_its_own_tables(spark):
    unrelated_df = materialize(spark.range(2))
    with scratch_tables(spark) as materialize_scratch:
        files = [
            Path(file.removeprefix("file://"))
            for file in materialize_scratch(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unrelated_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    create_df(spark, "entity_id int", [(1,)]).write.parquet(
        str(tmp_path / "entity_address.parquet")
    )
    expected = "entity_address.entity_id is int, not bigint; entity_address.address_id is absent"
    with pytest.raises(SchemaMismatch, match=expected):
        Extracts(spark, str(tmp_path)).verify(["entity_address"])


def add_lines_with_invalid_schema(
    source: str, discount_type: pa.DataType | None
) -> None:
    """Add an order line file with `discount` cast to `discount_type`, or dropped if that is None."""
    folder = Path(source) / "order_line.parquet"
    lines = pq.read_table(folder)
    invalid_lines = lines.drop_columns("discount")
    invalid_lines = (
        invalid_lines.append_column("discount", lines["discount"].cast(discount_type))
        if discount_type
        else invalid_lines
    )
    pq.write_table(invalid_lines, folder / "part-9999 [late].parquet")


@pytest.mark.parametrize(
    ("discount", "problem"), [(None, "absent"), (pa.float64(), "double")]
)
@pytest.mark.parametrize(
    "job", [fact_price_gap, append_currency_sales, stream_currency_sales]
)
def test_schema_mismatch_in_one_file_fails_job_before_publish(
    spark, tmp_path, location, job, discount, problem
):
    source = made_up.write_tables(tmp_path, **made_up.SAMPLE_TABLES)
    add_lines_with_invalid_schema(source, discount)
    with pytest.raises(
        SchemaMismatch, match=f"order_line.discount is {problem}.*part-9999"
    ):
        job(spark, source, location)
    assert TableStore(spark, location).table_names == []


@pytest.mark.parametrize(
    ("discount", "problem"),
    [(None, "absent"), (pa.decimal128(11, 4), r"decimal\(11,4\)")],
)
def test_executors_detect_schema_mismatch_in_one_of_many_files(
    spark, shop, tmp_path, discount, problem
):
    folder = tmp_path / "a b%" / "order_line.parquet"
    lines = pq.read_table(f"{shop}/order_line.parquet")
    folder.mkdir(parents=True)
    for file_index in range(200):
        pq.write_table(lines, folder / f"part {file_index}%.parquet")
    assert (
        len(
            select_one_file_per_schema(
                spark,
                Extracts(spark, str(folder.parent)).read("order_line").inputFiles(),
            )
        )
        == 1
    )
    add_lines_with_invalid_schema(str(folder.parent), discount)
    with pytest.raises(
        SchemaMismatch, match=f"order_line.discount is {problem}.*part-9999"
    ):
        Extracts(spark, str(folder.parent)).read("order_line")


def test_files_unreadable_by_arrow_fall_back_to_spark(spark):
    files = ["madeup://host/a.parquet", "madeup://host/b.parquet"]
    assert select_one_file_per_schema(spark, files) == files


def test_schema_mismatch_in_new_file_fails_restarted_stream(spark, tmp_path, location):
    source = made_up.write_tables(tmp_path, **made_up.SAMPLE_TABLES)
    stream_currency_sales(spark, source, location)
    add_lines_with_invalid_schema(source, None)
    with pytest.raises(SchemaMismatch, match="order_line.discount is absent"):
        stream_currency_sales(spark, source, location)
    assert TableStore(spark, location).read(schema.FACT_CURRENCY_SALES).count() == 4


def test_loads_partitioned_source_with_special_characters_in_file_names(
    spark, shop, tmp_path, location
):
    source = tmp_path / "source"
    for table in ("order_header", "currency_rate"):
        made_up.add_file(source, table, made_up.SAMPLE_TABLES[table])
    lines = pq.read_table(f"{shop}/order_line.parquet")
    pq.write_to_dataset(
        lines,
        source / "order_line.parquet",
        ["quantity"],
        basename_template="a b[{i}]%.parquet",
    )
    append_currency_sales(spark, str(source), location)
    assert_matches_reference(
        TableStore(spark, location).read(schema.FACT_CURRENCY_SALES),
        shop,
        "fact_currency_sales",
    )


def test_fingerprint_changes_only_when_source_files_change(spark, tmp_path):
    extracts = Extracts(spark, made_up.write_tables(tmp_path))
    initial_fingerprint = extracts.fingerprint()
    assert extracts.fingerprint() == initial_fingerprint
    made_up.add_file(tmp_path, "entity_address", [(1, 1)])
    assert extracts.fingerprint() != initial_fingerprint


@pytest.fixture
def database(spark):
    """Return an in-memory Derby database embedded in the test JVM. It opens no port and writes no log file."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    jdbc_options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    return Database(
        f"jdbc:derby:memory:{uuid4().hex};create=true", jdbc_options, connections=3
    )


def test_builds_fact_from_database_with_mapped_table_names(spark, shop, database):
    mapped_database = replace(database, relations={"currency_rate": "fx"})
    for table in ("order_header", "order_line", "currency_rate"):
        mapped_database.replace(SOURCE_TABLES[table], Extracts(spark, shop).read(table))
    assert_matches_reference(
        fact_currency_sales(spark, mapped_database), shop, "fact_currency_sales"
    )


def test_database_read_handles_empty_table_and_reports_missing_column(spark, database):
    database.replace(DATED_TABLE, dated(spark))
    assert database.read(spark, DATED_TABLE).isEmpty()
    with pytest.raises(SchemaMismatch, match="dated.note"):
        database.read(spark, TableSpec.of("dated", "k bigint, note string"))


@pytest.mark.parametrize(
    "stored_as", ["string", "double", "decimal(20,6)", "decimal(25,2)"]
)
def test_database_read_reports_column_requiring_lossy_cast(spark, database, stored_as):
    database.replace(
        TableSpec.of("prices", f"price {stored_as}"),
        create_df(spark, f"price {stored_as}", []),
    )
    with pytest.raises(SchemaMismatch, match="prices.price is"):
        database.read(spark, TableSpec.of("prices", "price decimal(19,4)"))


def test_exists_distinguishes_connection_failure_from_missing_table(spark, database):
    database.replace(DATED_TABLE, dated(spark))
    assert database.exists(spark, DATED_TABLE) and not database.exists(
        spark, replace(DATED_TABLE, name="da_ed")
    )
    with pytest.raises(Exception, match="not found"):
        replace(database, url="jdbc:derby:memory:never_created").exists(
            spark, DATED_TABLE
        )
