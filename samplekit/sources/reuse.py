"""Cache shared intermediate tables across jobs.

The frame, labels and features each require a scan of the largest sources, and dozens of jobs depend
on them. If the session configures a reuse directory, the first job that needs one of these tables
writes it there and later jobs read it. This also keeps the population consistent across jobs, even
if the sources change between runs. The cache is never invalidated: use a new directory for new
source data. Sharing eligibility checks always bypass the cache.
"""

import inspect
import zlib
from collections.abc import Callable
from contextlib import suppress
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame

from samplekit.errors import ConflictError
from samplekit.sources.tables import StoredTable
from samplekit.sources.warehouse import Warehouse

REUSE_DIR_SETTING = "spark.samplekit.reuseDir"


def reusable(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Cache the result of ``build(warehouse, *options)`` in the reuse directory, keyed by options."""

    @wraps(build)
    def read_or_build(warehouse: Warehouse, *args: Any, **kwargs: Any) -> DataFrame:
        reuse_dir = warehouse.spark.conf.get(REUSE_DIR_SETTING, "")
        if not reuse_dir or warehouse.is_live:
            return build(warehouse, *args, **kwargs)

        bound = inspect.signature(build).bind(warehouse.unfocused(), *args, **kwargs)
        bound.apply_defaults()
        override_hashes = (
            f"{zlib.crc32(path.encode()):08x}" for path in warehouse.stand_ins
        )
        path = f"{reuse_dir}/{'_'.join([build.__name__, *map(str, bound.args[1:]), *override_hashes])}"
        table = StoredTable(warehouse.spark, path)
        if not table.exists:
            # If two jobs build the table concurrently, both use the version committed first.
            with suppress(ConflictError):
                table.replace(build(*bound.args), notes={"sources": warehouse.data_dir})
            table = StoredTable(warehouse.spark, path)
        if table.notes.get("sources") != warehouse.data_dir:
            raise ConflictError(f"{path} was not built from {warehouse.data_dir}")
        return warehouse.in_focus(table.read())

    return read_or_build
