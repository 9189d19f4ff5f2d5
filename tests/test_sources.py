"""Tests for source reads and table publishing. Phone numbers and national IDs are synthetic."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from samplekit import limits
from samplekit.errors import ConflictError, DeliveryError, SampleKitError, SourceError
from samplekit.plans.features import subscriber_features
from samplekit.plans.frame import valid_identities
from samplekit.runs import OUTPUT_DATABASE_SETTING, Run
from samplekit.sources.formats import FORMATS
from samplekit.sources.schemas import SCHEMAS
from samplekit.sources.scratch import (
    materialise,
    materialise_and_aggregate,
    get_scratch_dir,
)
from samplekit.sources.tables import StoredTable
from samplekit.sources.warehouse import Warehouse
from samplekit.streaming.identities import stream_valid_identities
from samplekit.streaming.usage import stream_daily_usage
from tests.made_up import make_call_event, utc_datetime
from tests.odd_tables import SKEWED_MSISDN
from tests.support import (
    add_file,
    arrow_table,
    assert_same_rows,
    run_reference_query,
    frame,
    records,
    settings,
    collect_sorted_tuples,
)


def parts(spark, *rows):
    return frame(spark, "text string, part int", rows)


def test_failed_write_or_audit_leaves_table_unchanged(spark, out):
    table = StoredTable(spark, out).replace(parts(spark, ("old", 1)))

    def failing_audit(rows):
        raise DeliveryError(f"{rows.count()} rows refused")

    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(4).selectExpr("if(id = 3, raise_error('broken'), id) AS id")
        )
    with pytest.raises(DeliveryError, match="1 rows"):
        table.replace(parts(spark, ("new", 1)), audit=failing_audit)
    assert collect_sorted_tuples(StoredTable(spark, out).read()) == [("old", 1)]


def test_writes_preserve_reader_snapshot_and_existing_files(spark, out):
    table = StoredTable(spark, out).replace(parts(spark, ("old", 1)))
    snapshot_df = table.read()
    old_folders = table.folders
    old_files = set(Path(out).rglob("*"))
    table.replace(parts(spark, ("new", 1)), notes={"step": 2}).append(
        parts(spark, ("more", 2))
    )
    assert collect_sorted_tuples(snapshot_df) == [("old", 1)]
    assert collect_sorted_tuples(StoredTable(spark, out).read()) == [
        ("more", 2),
        ("new", 1),
    ]
    assert old_files < set(Path(out).rglob("*"))
    assert table.superseded_folders() == old_folders


def test_only_written_or_named_partitions_are_replaced(spark, out):
    table = StoredTable(spark, out, partition_by="part")
    table.replace(parts(spark, ("a", 1), ("b", 2), ("c", 3), ("d", None)))
    original_folders = table.folders
    table.replace_partitions(parts(spark, ("new", 1)), values=[2])
    assert table.superseded_folders() == original_folders[:2]
    assert collect_sorted_tuples(table.read()) == [("c", 3), ("d", None), ("new", 1)]


def test_large_partition_is_written_by_multiple_tasks(spark, out):
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "if(id % 1000 = 0, 1, 2) AS part"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        small, large = StoredTable(spark, out, partition_by="part").replace(df).folders
    assert (
        len(list(Path(small).glob("*.parquet")))
        == 1
        < len(list(Path(large).glob("*.parquet")))
    )


def test_stale_writer_raises_conflict(spark, out):
    stale_writer = StoredTable(spark, out)
    StoredTable(spark, out).replace(parts(spark, ("first", 1)))
    with pytest.raises(ConflictError):
        stale_writer.replace(parts(spark, ("second", 1)))
    assert collect_sorted_tuples(StoredTable(spark, out).read()) == [("first", 1)]


@pytest.mark.parametrize("file_format", FORMATS)
def test_edge_case_strings_round_trip_in_every_format(spark, out, file_format):
    # Synthetic strings that expose quoting and escaping bugs.
    texts = [
        None,
        "",
        " ",
        " a ",
        "007",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "\\N",
        "null",
        "#x",
    ]
    texts += [
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "\t",
        "é\U0001f334",
        "﻿a",
        "\x00",
        "x" * 100_000,
    ]
    df = parts(spark, *((text, index) for index, text in enumerate(texts)))
    StoredTable(spark, out, file_format=file_format).replace(df)
    assert collect_sorted_tuples(
        StoredTable(spark, out).read()
    ) == collect_sorted_tuples(df)


def test_changing_table_format_raises_conflict(spark, out):
    StoredTable(spark, out, file_format="csv").replace(parts(spark, ("a", 1)))
    with pytest.raises(ConflictError, match="csv"):
        StoredTable(spark, out, file_format="json")


def test_catalog_entry_tracks_latest_version_and_rejects_other_locations(
    spark, tmp_path, out
):
    spark.sql("CREATE DATABASE results")
    with settings(spark, {OUTPUT_DATABASE_SETTING: "results"}):
        for text in ("old", "new"):
            Run(spark, "job", out).publish("parts", parts(spark, (text, 1)))
            assert collect_sorted_tuples(spark.table("results.parts")) == [(text, 1)]
        with pytest.raises(ConflictError):
            Run(spark, "job", str(tmp_path / "other")).publish(
                "parts", parts(spark, ("other", 1))
            )
    catalog_df = Warehouse(spark, tmp_path).sample("catalog:results.parts", wave=5)
    assert collect_sorted_tuples(catalog_df) == [("new", 1, 5, None)]


def test_focused_on_filters_msisdns_only_within_broadcast_limit(spark, odd_dir):
    warehouse = Warehouse(spark, odd_dir)
    msisdns_df = frame(
        spark, "msisdn string", [(SKEWED_MSISDN,), (SKEWED_MSISDN,), (None,)]
    )
    events_df = warehouse.read("usage_events")
    expected_count = events_df.filter(events_df.msisdn == SKEWED_MSISDN).count()
    assert (
        warehouse.focused_on(msisdns_df).read("usage_events").count()
        == expected_count
        > 0
    )
    with settings(spark, {limits.BROADCAST_ROWS: "2"}):
        assert (
            warehouse.focused_on(msisdns_df).read("usage_events").count()
            == events_df.count()
        )


def write_source(data_dir, table, rows=(), **overrides):
    columns = {
        name: dtype for name, dtype in (SCHEMAS[table] | overrides).items() if dtype
    }
    pq.write_table(arrow_table(columns, rows), data_dir / f"{table}.parquet")


@pytest.mark.parametrize(
    ("table", "changes", "complaint"),
    [
        ("subscriber_profile", {"geohash": None}, "geohash is missing"),
        ("subscriber_profile", {"age": "double"}, "age is double, not int"),
        ("identity_b", {"extra": "string"}, "different schemas"),
    ],
)
def test_rejects_source_with_invalid_schema(spark, tmp_path, table, changes, complaint):
    write_source(tmp_path, "identity_a")
    write_source(tmp_path, table, **changes)
    with pytest.raises(SourceError, match=complaint):
        Warehouse(spark, tmp_path).checked(["identity_a", table])


@pytest.mark.parametrize("job", [subscriber_features, stream_daily_usage])
def test_missing_column_fails_job_without_explicit_validation(spark, tmp_path, job):
    write_source(tmp_path, "subscriber_accounts")
    write_source(tmp_path, "usage_events", amount=None)
    with pytest.raises(SourceError, match="usage_events.amount is missing"):
        job(spark, tmp_path)


def test_missing_column_in_later_file_fails_stream_until_fixed(spark, tmp_path, out):
    first_event, second_event = (
        make_call_event(n, n, utc_datetime(3, 1)) for n in (1, 2)
    )
    add_file(tmp_path, "usage_events", [first_event])
    stream_daily_usage(spark, tmp_path, output_dir=out)
    late_rows = arrow_table(SCHEMAS["usage_events"], [second_event])
    late_file = tmp_path / "usage_events.parquet" / "part-001.parquet"
    pq.write_table(late_rows.drop_columns("amount"), late_file)
    with pytest.raises(SourceError, match="usage_events.amount is missing"):
        stream_daily_usage(spark, tmp_path, output_dir=out)
    pq.write_table(late_rows, late_file)
    assert collect_sorted_tuples(
        stream_daily_usage(spark, tmp_path, output_dir=out).select("amount")
    ) == [(200,)]


def test_bigint_age_is_cast_to_int(spark, tmp_path):
    row = ("6281400000001", [], [], [], 30, None, None, date(2026, 3, 1))
    write_source(tmp_path, "subscriber_profile", [row], age="bigint")
    df = (
        Warehouse(spark, tmp_path)
        .checked(["subscriber_profile"])
        .read("subscriber_profile")
    )
    assert dict(df.dtypes) == SCHEMAS["subscriber_profile"]
    assert collect_sorted_tuples(df.select("age")) == [(30,)]


def test_batch_and_stream_read_catalog_tables_with_numeric_msisdns(spark):
    spark.sql("CREATE DATABASE registry")
    day, nik = date(2026, 3, 1), "0123450101900001"
    for table, msisdn in (("identity_a", 6281400000001), ("identity_b", 6289500000002)):
        df = frame(spark, "dt_id date, msisdn bigint, nik string", [(day, msisdn, nik)])
        df.write.partitionBy("dt_id").saveAsTable(f"registry.{table}")
    expected = [("6281400000001", nik, "brand_a"), ("6289500000002", nik, "brand_b")]
    assert (
        collect_sorted_tuples(valid_identities(spark, "catalog:registry")) == expected
    )
    streamed_df = stream_valid_identities(spark, "catalog:registry")
    assert (
        collect_sorted_tuples(streamed_df.select("msisdn", "nik", "brand")) == expected
    )


def test_batch_and_stream_read_date_partitioned_sources(spark, odd_dir, tmp_path):
    for table in ("identity_a", "identity_b"):
        df = Warehouse(spark, odd_dir).read(table)
        df.write.partitionBy("dt_id").parquet(str(tmp_path / f"{table}.parquet"))
    for job in (valid_identities, stream_valid_identities):
        assert_same_rows(
            records(job(spark, tmp_path)), run_reference_query(odd_dir, job.__name__)
        )


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialise(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints


@pytest.mark.parametrize(("n", "highest"), [(5, 4), (0, None)])
def test_materialise_and_aggregate_returns_rows_and_metrics(spark, n, highest):
    df, metrics = materialise_and_aggregate(
        spark.range(n).distinct(), n="count(*)", top="max(id)"
    )
    assert (df.count(), metrics) == (n, {"n": n, "top": highest})


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SampleKitError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
