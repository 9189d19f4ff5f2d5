"""File formats for table storage and delivery."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with the write and read options needed to round-trip data."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


# RFC 4180 quoting. Nulls are written as empty fields and empty strings as "".
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARQUET = FileFormat("parquet")

JSON_LINES = FileFormat("json", {"ignoreNullFields": "false"}, {"mode": "FAILFAST"})

CSV = FileFormat(
    "csv",
    # Multiline CSV files are not splittable on read, so cap the number of records per file.
    write_options={**_CSV_DIALECT, "maxRecordsPerFile": "1000000"},
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        # Spark reads "" as null unless nullValue is set to a different sentinel.
        "nullValue": uuid.uuid4().hex,
    },
)

FORMATS = {file_format.name: file_format for file_format in (CSV, JSON_LINES, PARQUET)}
