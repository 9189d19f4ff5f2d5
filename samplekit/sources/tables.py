"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files first, so a failed job would leave no table. Instead,
each write goes to a new directory and is then committed by a small versioned manifest that lists
the table's current data directories::

    <table>/data/load=<id>/[<partition>=<value>/]part-...
    <table>/versions/00000007.json

This module never deletes data. A table can list its superseded directories for manual cleanup.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from samplekit.errors import ConflictError, SourceError
from samplekit.functions.sql import literal
from samplekit.sources.files import Folder
from samplekit.sources.formats import FORMATS

Metadata = Mapping[str, Any]
Audit = Callable[[DataFrame], object]


class StoredTable:
    """A versioned table that supports one writer at a time.

    ``notes`` is metadata committed atomically with the data, so a restarted job can recover its
    exact progress. An ``audit`` callback receives the data read back from the new files and can
    raise to abort the commit. If ``schema`` is given, a table that was never written reads as
    empty. The file format is fixed by the first write and defaults to Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        file_format: str | None = None,
        schema: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._current = {"version": 0, "folders": [], "schema": schema, "notes": {}}
        if versions := self._folder.names_in("versions"):
            self._current = self._folder.read_json(f"versions/{versions[-1]}")
        self._format = FORMATS[self._current.get("format") or file_format or "parquet"]
        if file_format not in (None, self._format.name):
            raise ConflictError(
                f"{path} is stored as {self._format.name}, not {file_format}"
            )

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self._current["version"] > 0

    @property
    def notes(self) -> Metadata:
        """Metadata stored with the latest commit."""
        return self._current["notes"]

    @property
    def folders(self) -> list[str]:
        """Data directories of the current version, for external readers."""
        return self._full_paths(self._current["folders"])

    def superseded_folders(self) -> list[str]:
        """List directories unused by the current version. Do not call while a job is writing."""
        active_folders = set(self._current["folders"])
        partitioned_loads = {
            folder.partition("/")[0] for folder in active_folders
        } - active_folders
        folders = set(self._folder.names_in("data")) - partitioned_loads
        folders.update(
            *(self._partitions_in(load_dir) for load_dir in partitioned_loads)
        )
        return self._full_paths(sorted(folders - active_folders))

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        if self._current["schema"] is None:
            raise SourceError(f"no table has been published at {self._folder.path}")
        return self._scan(self._current["folders"], self._current["schema"])

    def replace(
        self,
        df: DataFrame,
        *,
        notes: Metadata | None = None,
        audit: Audit | None = None,
    ) -> "StoredTable":
        """Atomically overwrite the table with ``df``."""
        return self._publish(df, self._write(df, audit), notes)

    def append(self, df: DataFrame, *, notes: Metadata | None = None) -> "StoredTable":
        """Append ``df`` to the table."""
        return self._publish(df, self._current["folders"] + self._write(df), notes)

    def replace_partitions(
        self,
        df: DataFrame,
        *,
        values: Iterable[object] = (),
        notes: Metadata | None = None,
        audit: Audit | None = None,
    ) -> "StoredTable":
        """Overwrite the partitions present in ``df`` and drop any others listed in ``values``."""
        return self._publish_partitions(df, self._write(df, audit), values, notes)

    def adopt_partitions(
        self,
        template_df: DataFrame,
        place_files: Callable[[str], None],
        values: Iterable[object],
    ) -> DataFrame:
        """Overwrite partitions with externally written files and return their rows.

        ``place_files`` is called with the destination directory, relative to the table root. The
        files must have the same schema as ``template_df``.
        """
        load_dir = _new_load_partition()
        place_files(f"data/{load_dir}")
        folders = self._partitions_in(load_dir)
        self._publish_partitions(template_df, folders, values, None)
        return self._scan(folders, _ddl(template_df))

    def expose_as(self, table_name: str) -> None:
        """Point an external catalog table at the current data, which must be in one directory.

        Catalog readers switch atomically and no files are modified. If the catalog table already
        exists for a different path or schema, it is left unchanged and ``ConflictError`` is raised.
        """
        (folder,) = self.folders
        catalog = self._spark.catalog
        schema = self.read().schema
        if not catalog.tableExists(table_name):
            catalog.createTable(
                table_name, folder, self._format.name, schema, self._folder.path
            )
            return
        path_matches = catalog.getTable(table_name).description == self._folder.path
        if not path_matches or self._spark.table(table_name).schema != schema:
            raise ConflictError(
                f"{table_name} does not show the table at {self._folder.path}"
            )
        self._spark.sql(
            f"ALTER TABLE IDENTIFIER({literal(table_name)}) SET LOCATION {literal(folder)}"
        )

    def _write(self, df: DataFrame, audit: Audit | None = None) -> list[str]:
        load_dir = _new_load_partition()
        if self._partition_by:
            # Rebalance for even file sizes: large partitions are split and small ones get one file.
            df = df.hint("rebalance", self._partition_by)
        writer = df.write.format(self._format.name).options(
            **self._format.write_options
        )
        writer.save(
            f"{self._folder.path}/data/{load_dir}", partitionBy=self._partition_by
        )
        folders = self._partitions_in(load_dir) if self._partition_by else [load_dir]
        if audit:
            audit(self._scan(folders, _ddl(df)))
        return folders

    def _publish_partitions(
        self,
        df: DataFrame,
        new_folders: list[str],
        values: Iterable[object],
        notes: Metadata | None,
    ) -> "StoredTable":
        replaced = {_partition_name(folder) for folder in new_folders}
        replaced.update(f"{self._partition_by}={value}" for value in values)
        retained_folders = [
            name
            for name in self._current["folders"]
            if _partition_name(name) not in replaced
        ]
        return self._publish(df, retained_folders + new_folders, notes)

    def _publish(
        self, df: DataFrame, folders: list[str], notes: Metadata | None
    ) -> "StoredTable":
        version = self._current["version"] + 1
        manifest = {
            "version": version,
            "format": self._format.name,
            "schema": _ddl(df),
            "folders": folders,
            "notes": notes or {},
        }
        self._folder.create_json(f"versions/{version:08d}.json", manifest)
        self._current = manifest
        return self

    def _scan(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.format(self._format.name).schema(schema)
        reader = reader.options(
            basePath=f"{self._folder.path}/data", **self._format.read_options
        )
        return reader.load(self._full_paths(folders)).drop("load")

    def _partitions_in(self, load_dir: str) -> list[str]:
        return [
            f"{load_dir}/{name}" for name in self._folder.names_in(f"data/{load_dir}")
        ]

    def _full_paths(self, folders: list[str]) -> list[str]:
        return [f"{self._folder.path}/data/{folder}" for folder in folders]


def _new_load_partition() -> str:
    return f"load=x{uuid.uuid4().hex}"


def _partition_name(folder: str) -> str:
    return folder.rpartition("/")[2]


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
