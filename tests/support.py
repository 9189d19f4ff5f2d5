"""Helpers for building small tables and comparing results."""

import csv
import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from samplekit import limits
from samplekit.definitions import load_query
from samplekit.sources.files import Folder
from samplekit.sources.schemas import SCHEMAS

Tables = Mapping[str, Sequence[tuple]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

# Force small inputs through the large-data code paths: disable broadcast joins, and shard keys
# and strata with more than a few rows.
LARGE_DATA_SETTINGS = {
    limits.BROADCAST_ROWS: "0",
    limits.ROWS_PER_SHARD: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crash_before_publishing(path_end: str) -> Iterator[None]:
    """Inject and expect a crash before writing the control file whose path ends in `path_end`."""
    original_create_json = Folder.create_json

    def failing_create_json(folder, name, content):
        if f"{folder.path}/{name}".endswith(path_end):
            raise RuntimeError("simulated crash")
        original_create_json(folder, name, content)

    with patch.object(Folder, "create_json", failing_create_json):
        with pytest.raises(Exception, match="simulated crash"):
            yield


def arrow_table(columns: Mapping[str, str], rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    columns = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(arrow_table(columns, rows))


def add_file(data_dir: Path | str, table: str, rows: Sequence[tuple]) -> None:
    """Append rows to a source table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        arrow_table(SCHEMAS[table], rows), table_dir / f"part-{part_index:03d}.parquet"
    )


def write_warehouse(data_dir: Path, tables: Tables, n_files: int = 1) -> str:
    """Write all source tables; any missing from `tables` are written empty."""
    for table in SCHEMAS:
        for part_index in range(n_files):
            add_file(data_dir, table, tables.get(table, [])[part_index::n_files])
    return str(data_dir)


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL on DuckDB over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = str(path / "*.parquet" if path.is_dir() else path)
            connection.read_parquet(file_pattern).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> list[dict]:
    """Run the named reference SQL query and return its rows."""
    return query(data_dir, load_query(name)).to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sorted(
        (tuple(record.values()) for record in records(df)), key=_nulls_last_key
    )


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance of 1e-9 for floats."""
    assert len(actual) == len(expected)
    sorted_results = (
        sorted(rows, key=lambda row: _nulls_last_key(row.values()))
        for rows in (actual, expected)
    )
    for left, right in zip(*sorted_results):
        assert list(left) == list(right)
        assert all(
            _values_match(left[name], right[name]) for name in left
        ), f"{left} != {right}"


def read_audit_entries(output_dir: Path | str, event: str) -> list[dict]:
    """Read a job's audit log entries for one event type, oldest first."""
    files = sorted(Path(output_dir).glob(f"log/*-{event}.json"))
    return [json.loads(file.read_text()) for file in files]


def read_delivered_csv(output_dir: Path | str, delimiter: str = ",") -> list[dict]:
    """Read every CSV file under the delivery folder, as a consumer ignoring the manifest would."""
    rows = []
    for path in sorted(Path(output_dir, "delivery").rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows.extend(csv.DictReader(csv_file, delimiter=delimiter))
    return rows


def _nulls_last_key(values) -> list:
    values = [
        round(value, 4) if isinstance(value, float) else value for value in values
    ]
    return [(value is None, value) for value in values]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
