"""Exactly-once micro-batch processing.

On restart, Spark replays the batch that was in progress. Each table commit records its batch ID,
so a replay skips the tables that the batch has already been applied to.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from samplekit.errors import SourceError
from samplekit.functions.sql import Value, is_in
from samplekit.operators.rows import categories
from samplekit.runs import Run
from samplekit.sources.tables import StoredTable
from samplekit.sources.warehouse import MISSING_COLUMN_MESSAGE

Merge = Callable[[DataFrame], DataFrame]


def process_available_batches(
    run: Run, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with each available micro-batch and its batch ID, then stop."""
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{run.folder.path}/stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if match := re.search(
            rf"USER_RAISED_EXCEPTION\] (\S+ {MISSING_COLUMN_MESSAGE})", str(error)
        ):
            raise SourceError(match[1]) from error
        raise
    finally:
        query.stop()
    run.record("caught_up")


def is_batch_applied(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch has already been committed to the table."""
    return table.notes.get("batch_id", -1) >= batch_id


def upsert(
    table: StoredTable, updates_df: DataFrame, batch_id: int, merge: Merge
) -> None:
    """Merge ``updates_df`` with existing rows and overwrite the table, skipping applied batches."""
    if not is_batch_applied(table, batch_id):
        table.replace(
            merge(table.read().unionByName(updates_df)), notes={"batch_id": batch_id}
        )


class StagedUpsert:
    """Upserts into a table that is too large to rewrite for every batch of a backlog.

    A run's first batch, usually its only one, is merged directly into the table. Later batches are
    pre-aggregated and staged in ``<name>_staged`` until :meth:`finish` merges them all at once.
    ``merge`` must therefore give the same result whether applied once or to its own partial results.
    """

    def __init__(
        self,
        run: Run,
        name: str,
        schema: str,
        merge: Merge,
        partition_by: str | None = None,
    ) -> None:
        self._table = run.table(name, schema=schema, partition_by=partition_by)
        self._staged = run.table(f"{name}_staged")
        self._merge = merge
        self._partition_by = partition_by
        self._is_rewritten = False

    def add(
        self,
        updates_df: DataFrame,
        batch_id: int,
        partitions: Sequence[Value] = (),
        *,
        is_merged: bool = False,
    ) -> None:
        """Upsert or stage a batch unless already processed. Passing ``partitions`` saves a scan.

        Set ``is_merged`` if ``merge`` has already been applied to ``updates_df``. It is then only
        reapplied when the updates are combined with stored rows.
        """
        if is_batch_applied(self._table, batch_id) or is_batch_applied(
            self._staged, batch_id
        ):
            return
        if self._has_backlog or self._is_rewritten:
            stage = self._staged.append if self._has_backlog else self._staged.replace
            stage(
                updates_df if is_merged else self._merge(updates_df),
                notes={"batch_id": batch_id},
            )
        else:
            self._rewrite(updates_df, batch_id, partitions, is_merged=is_merged)

    def finish(self) -> DataFrame:
        """Merge any batches staged by this run or an interrupted one, and return the table."""
        if self._has_backlog:
            self._rewrite(self._staged.read(), self._staged.notes["batch_id"])
        return self._table.read()

    @property
    def _has_backlog(self) -> bool:
        return self._staged.exists and not is_batch_applied(
            self._table, self._staged.notes["batch_id"]
        )

    def _rewrite(
        self,
        updates_df: DataFrame,
        batch_id: int,
        partitions: Sequence[Value] = (),
        *,
        is_merged: bool = False,
    ) -> None:
        existing_df = self._table.read()
        overwrite = self._table.replace
        if self._partition_by:
            affected_partitions = partitions or categories(
                updates_df, self._partition_by
            )
            existing_df = existing_df.filter(
                is_in(self._partition_by, affected_partitions)
            )
            overwrite = self._table.replace_partitions
        combined_df = existing_df.unionByName(updates_df)
        if self._table.exists or not is_merged:
            combined_df = self._merge(combined_df)
        overwrite(combined_df, notes={"batch_id": batch_id})
        self._is_rewritten = True
