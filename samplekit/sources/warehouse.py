"""Access to source tables stored in a Parquet directory or a catalog database."""

from collections.abc import Sequence
from copy import copy

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from samplekit import limits
from samplekit.concurrency import parallel_map
from samplekit.errors import SourceError
from samplekit.functions.sql import literal
from samplekit.sources.files import Folder
from samplekit.sources.inbox import read_lines
from samplekit.sources.schemas import IDENTITY_BRANDS, SCHEMAS, ddl
from samplekit.sources.tables import StoredTable

CATALOG_PREFIX = "catalog:"
CHECK_EVERY_SOURCE_SETTING = "spark.samplekit.checkEverySource"

# Settings that override a raw source with a table maintained by this library.
HISTORY_PATH_SETTING = "spark.samplekit.historyPath"
LABELS_PATH_SETTING = "spark.samplekit.labelsPath"
MONTHLY_PATH_SETTING = "spark.samplekit.monthlyPath"

MISSING_COLUMN_MESSAGE = "is missing from a file"

# Placeholder for a sample that has been drawn but not yet assigned a wave number.
UNNUMBERED_WAVE = 0

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}

# Per-type sentinels that never occur in source data. Streams read them when a file lacks a column.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<no such column>'",
    "int": "-2147483611",
    "bigint": "-9223372036854775783L",
    "date": "DATE'1601-02-03'",
    "timestamp": "TIMESTAMP'1901-02-03 04:05:06.789012Z'",
}


class Warehouse:
    """Reads the source tables using their declared schemas.

    ``data_dir`` is either a directory with a ``<table>.parquet`` file or directory per table, or
    ``catalog:<database>``. Three job outputs can override sources, by argument or session setting:
    the sample history from ``send_wave``, the labels from ``label_table_upsert`` and the totals
    from ``monthly_usage`` or ``stream_monthly_features``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        history_path: str | None = None,
        labels_path: str | None = None,
        monthly_path: str | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.history_path = history_path or spark.conf.get(HISTORY_PATH_SETTING, None)
        self.labels_path = labels_path or spark.conf.get(LABELS_PATH_SETTING, None)
        self.monthly_path = monthly_path or spark.conf.get(MONTHLY_PATH_SETTING, None)
        self._in_catalog = self.data_dir.startswith(CATALOG_PREFIX)
        self._location = self.data_dir.removeprefix(CATALOG_PREFIX)
        self._check_all = (
            self._in_catalog
            or spark.conf.get(CHECK_EVERY_SOURCE_SETTING, "") != "false"
        )
        self._opened: dict[str, DataFrame] = {}
        self.focus: DataFrame | None = None
        self.is_live = False

    @property
    def stand_ins(self) -> list[str]:
        """Paths of the tables configured as source overrides."""
        return list(
            filter(None, (self.history_path, self.labels_path, self.monthly_path))
        )

    def read(self, table: str) -> DataFrame:
        """Read a source table. Its files are listed once, so every read sees the same rows."""
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self.in_focus(self._opened[table])

    def in_focus(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the ``msisdn`` values in ``focus``, if set and ``df`` has the column."""
        if self.focus is None or "msisdn" not in df.columns:
            return df
        return df.join(broadcast(self.focus), "msisdn", "left_semi")

    def live(self) -> "Warehouse":
        """Return a copy that reads current source data, bypassing any reuse directory."""
        live_warehouse = copy(self)
        live_warehouse.is_live = True
        return live_warehouse

    def unfocused(self) -> "Warehouse":
        """Return a copy without the ``msisdn`` filter."""
        unfiltered = copy(self)
        unfiltered.focus = None
        return unfiltered

    def focused_on(self, lines_df: DataFrame) -> "Warehouse":
        """Return a warehouse for a job that needs only the ``msisdn`` values in ``lines_df``.

        If ``lines_df`` is small enough to broadcast, other rows are filtered out on read, before
        any shuffle. Otherwise no filter is added, since it would require shuffling the raw rows by
        ``msisdn``. In both cases, the job must still join its result to ``lines_df``.
        """
        if lines_df.count() > limits.get_broadcast_rows(self.spark):
            return self
        filtered = copy(self)
        filtered.focus = lines_df.select("msisdn").distinct()
        return filtered

    def checked(self, tables: Sequence[str]) -> "Warehouse":
        """Validate tables against their declared schemas, raising ``SourceError`` on a mismatch.

        Tables are normally validated on first read. This validates several up front and in
        parallel, and also checks that both identity tables have the same schema.
        """
        raw_dfs = dict(
            zip(tables, parallel_map(self.spark, self._read_as_stored, tables))
        )
        self._opened |= {
            table: _conform_to_schema(table, df) for table, df in raw_dfs.items()
        }
        if (
            len(
                {
                    frozenset(raw_dfs[name].dtypes)
                    for name in IDENTITY_BRANDS
                    if name in raw_dfs
                }
            )
            > 1
        ):
            raise SourceError(f"{' and '.join(IDENTITY_BRANDS)} have different schemas")
        return self

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a source table as a file stream."""
        # By default, Spark skips late-arriving files more than a week older than the newest file.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option(
                "maxBytesPerTrigger", limits.get_bytes_per_batch(self.spark)
            )
        if self._in_catalog:
            return _conform_to_schema(table, reader.table(f"{self._location}.{table}"))
        name = f"{table}.parquet"
        if Folder(self.spark, self._location).has_file(name):
            # File streams require a directory or a glob, so wrap a single file in a glob pattern.
            name = f"{{{name}}}"
        if not self._check_all:
            return reader.schema(ddl(table)).parquet(f"{self._location}/{name}")
        try:
            self.read(table)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        return _read_validated_stream(reader, table, f"{self._location}/{name}")

    def sample(self, path: str | None = None, wave: int = UNNUMBERED_WAVE) -> DataFrame:
        """Read the sample at ``path``, or all submitted waves by default.

        ``path`` may be a ``StoredTable``, plain Parquet or ``catalog:<database>.<table>``. A newly
        drawn sample has no wave columns, so it is assigned ``wave`` and a null ``submitted_on``.
        """
        if not (path := path or self.history_path):
            return self.read("stored_sample")
        if path.startswith(CATALOG_PREFIX):
            df = self.spark.table(path.removeprefix(CATALOG_PREFIX))
        else:
            table = StoredTable(self.spark, path)
            df = table.read() if table.exists else self.spark.read.parquet(path)
        column_defaults = {"wave": f"{wave:d}", "submitted_on": "date(NULL)"}
        default_exprs = (
            f"{sql} AS {name}"
            for name, sql in column_defaults.items()
            if name not in df.columns
        )
        return df.selectExpr("*", *default_exprs)

    def provider_lines(self, inbox: str | None = None) -> DataFrame:
        """Read the ``provider_lines`` table, or the text files in ``inbox`` if given."""
        return (
            self.read("provider_lines")
            if inbox is None
            else read_lines(self.spark, inbox)
        )

    def _open(self, table: str) -> DataFrame:
        if self._check_all:
            return _conform_to_schema(table, self._read_as_stored(table))
        return self.spark.read.schema(ddl(table)).parquet(
            f"{self._location}/{table}.parquet"
        )

    def _read_as_stored(self, table: str) -> DataFrame:
        if self._in_catalog:
            return self.spark.table(f"{self._location}.{table}")
        return self.spark.read.parquet(f"{self._location}/{table}.parquet")


def _conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Validate and cast to the declared schema. Integers and ``msisdn`` accept any integer type."""
    actual_types, errors = dict(df.dtypes), []
    for column, expected_type in SCHEMAS[table].items():
        accepts_integer = expected_type in _INTEGER_TYPES or column == "msisdn"
        if column not in actual_types:
            errors.append(f"{table}.{column} is missing")
        elif actual_types[column] != expected_type and not (
            accepts_integer and actual_types[column] in _INTEGER_TYPES
        ):
            errors.append(
                f"{table}.{column} is {actual_types[column]}, not {expected_type}"
            )
    if errors:
        raise SourceError("; ".join(errors))
    casts = (
        f"CAST({column} AS {data_type}) AS {column}"
        for column, data_type in SCHEMAS[table].items()
    )
    return df.selectExpr(*casts)


def _read_validated_stream(
    reader: DataStreamReader, table: str, path: str
) -> DataFrame:
    """Return a stream that fails, instead of reading null, if a file lacks a referenced column."""
    schema = StructType.fromDDL(ddl(table))
    validated_exprs = []
    for column, data_type in SCHEMAS[table].items():
        schema[column].metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[data_type]
        }
        error_expr = (
            f"raise_error({literal(f'{table}.{column} {MISSING_COLUMN_MESSAGE}')})"
        )
        validated_exprs.append(
            f"if({column} = {_MISSING_COLUMN_SENTINELS[data_type]}, {error_expr}, {column}) AS {column}"
        )
    return reader.schema(schema).parquet(path).selectExpr(*validated_exprs)
