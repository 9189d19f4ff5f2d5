"""Erasure of retained data for phone lines that are under a sharing restriction."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from samplekit.functions.sql import literal, named_columns
from samplekit.operators.joins import lookup_join
from samplekit.operators.pseudonyms import salted_hash
from samplekit.operators.rows import union_all
from samplekit.plans.provider_files import IS_HEADER, PILOT_SALT, with_fields
from samplekit.runs import Run, job
from samplekit.sources.scratch import materialise
from samplekit.sources.warehouse import Warehouse

# Maps each retained table to its record ID column.
RECORD_IDS = {
    "stored_sample": "msisdn",
    "provider_returns": "return_id",
    "provider_lines": "line_id",
}


@job
def restricted_data_erasure(
    spark: SparkSession,
    data_dir: str,
    *,
    salt: str = PILOT_SALT,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the sample and provider responses under ``kept``, excluding restricted phone lines.

    If all of a person's sampled lines are restricted, their responses are erased too. The wave and
    hash of each erased line, using the ``salt`` it was delivered with, are written to
    ``deletion_list`` for the provider. Returns the row count for each remaining record.

    The first run filters the source tables as it copies them, so erased rows are never stored. When
    a later run erases more, the superseded folders are logged as ``to_purge``. No job here deletes
    files, so the erasure is complete only once the retention job has removed those folders.
    """
    run = Run(spark, "restricted_data_erasure", output_dir)
    warehouse = Warehouse(spark, data_dir)
    tables = {name: run.table(f"kept/{name}") for name in RECORD_IDS}
    current_dfs = {
        name: t.read() if t.exists else warehouse.read(name)
        for name, t in tables.items()
    }

    accounts = warehouse.read("subscriber_accounts").filter("sharing_restricted")
    restricted = materialise(
        accounts.select("msisdn", salted_hash(spark, "msisdn", salt))
    )
    delivered = current_dfs["stored_sample"].select("wave", "msisdn", "nik").distinct()
    delivered = materialise(
        lookup_join(delivered, restricted, ["msisdn"], "left", spread_by="wave, nik")
    )
    people = delivered.groupBy("nik").agg(
        *named_columns(orphaned="count(hash_msisdn) = count(*)")
    )
    fully_restricted_people = people.filter("orphaned").select("nik")

    def filter_provider_lines(lines: DataFrame) -> DataFrame:
        key_exprs = (
            f"if({IS_HEADER}, NULL, nik) AS nik",
            "lower(hash_msisdn) AS hash_msisdn",
        )
        keyed_lines = with_fields(lines).selectExpr(*lines.columns, *key_exprs)
        return _anti_join(
            _anti_join(keyed_lines, restricted.select("hash_msisdn")),
            fully_restricted_people,
        )

    erasure_filters: dict[str, Callable[[DataFrame], DataFrame]] = {
        "provider_returns": lambda responses: _anti_join(
            responses, fully_restricted_people
        ),
        "provider_lines": filter_provider_lines,
        # Process the sample last so that a restarted run finds the same lines and people to erase.
        "stored_sample": lambda sample: _anti_join(sample, restricted.select("msisdn")),
    }
    deletion_requests = delivered.filter("hash_msisdn IS NOT NULL").select(
        "wave", "hash_msisdn"
    )
    existing_requests = run.table(
        "deletion_list", schema="wave int, hash_msisdn string"
    ).read()
    run.publish(
        "deletion_list", deletion_requests.unionByName(existing_requests).distinct()
    )
    for name, apply_filter in erasure_filters.items():
        table = tables[name]
        remaining = apply_filter(current_dfs[name]).select(*current_dfs[name].columns)
        n_erased = current_dfs[name].count() - remaining.count()
        if n_erased or not table.exists:
            table.replace(remaining)
        run.record("erased", table=name, n_rows=n_erased)
        if stale_folders := table.superseded_folders():
            run.record("to_purge", warn=True, table=name, folders=stale_folders)

    record_id_dfs = (
        tables[name]
        .read()
        .select(
            *named_columns(source_table=literal(name), record_id=f"string({id_col})")
        )
        for name, id_col in RECORD_IDS.items()
    )
    return (
        union_all(record_id_dfs)
        .groupBy("source_table", "record_id")
        .agg(*named_columns(n_rows="count(*)"))
    )


def _anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return lookup_join(
        df, keys_df, keys_df.columns, "left_anti", spread_by=", ".join(df.columns)
    )
