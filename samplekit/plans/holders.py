"""Line holder history (SCD Type 2), used to link each income to the holder in that year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from samplekit.functions.dates import Period, is_between
from samplekit.functions.identifiers import msisdn_brand
from samplekit.functions.sql import literal, named_columns
from samplekit.operators.rows import categories, union_all
from samplekit.plans.frame import SMALLEST_NIK, valid_registrations
from samplekit.runs import Run, job
from samplekit.sources.schemas import IDENTITY_BRANDS
from samplekit.sources.warehouse import Warehouse

_SPELL_SCHEMA = (
    "msisdn string, spell_no int, nik string, days array<date>, valid_to date"
)


@job
def line_holder_history(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    until: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the identity rows from ``since`` to ``until`` into ``spells``, and return all spells.

    A spell is a run of observed days with the same holder, defined as the line's smallest valid id
    on each day. Gaps do not end a spell. Each month is loaded as a separate batch. Spells store
    their days, so late-arriving data can split or merge them and reloading a day is idempotent.
    """
    run = Run(spark, "line_holder_history", output_dir)
    warehouse = Warehouse(spark, data_dir)
    table = run.table("spells", schema=_SPELL_SCHEMA)
    extract_dates = union_all(
        warehouse.read(source).select("dt_id") for source in IDENTITY_BRANDS
    )
    months = categories(
        extract_dates.filter(is_between("dt_id", since, until)), "trunc(dt_id, 'month')"
    )
    registrations = valid_registrations(warehouse.read, since, until)
    for month in months:
        batch = registrations.filter(Period(month, months=1).contains_day("dt_id"))
        table.replace(
            _merge_spells(table.read(), batch, first_day=max(month, since or month))
        )
        run.record("loaded", month=month, since=since, until=until)
    return table.read().selectExpr(
        "msisdn",
        "spell_no",
        f"{msisdn_brand('msisdn')} AS brand",
        "nik",
        "array_min(days) AS valid_from",
        "array_max(days) AS last_seen",
        "valid_to",
        "bigint(size(days)) AS n_days",
    )


def _merge_spells(
    spells: DataFrame, registrations: DataFrame, first_day: date
) -> DataFrame:
    """Merge registrations into the spells, reprocessing only the days from ``first_day`` onwards.

    Rows are first deduplicated per line and day, so the number of days bounds each line's window.
    """
    is_before_cutoff = f"day -> day < {literal(first_day)}"
    is_on_or_after_cutoff = f"day -> day >= {literal(first_day)}"
    retained_spells = spells.selectExpr(
        "msisdn", "nik", f"filter(days, {is_before_cutoff}) AS days"
    )
    days_to_reprocess = spells.selectExpr(
        "msisdn", "nik", f"explode(filter(days, {is_on_or_after_cutoff})) AS dt_id"
    )
    daily_holders = (
        days_to_reprocess.unionByName(registrations.select(*days_to_reprocess.columns))
        .groupBy("msisdn", "dt_id")
        .agg(*named_columns(nik=SMALLEST_NIK))
        .selectExpr("msisdn", "nik", "array(dt_id) AS days")
    )
    window = "OVER (PARTITION BY msisdn ORDER BY days[0])"
    return (
        retained_spells.filter("size(days) > 0")
        .unionByName(daily_holders)
        .selectExpr("*", f"NOT nik <=> lag(nik) {window} AS is_new_holder")
        .selectExpr("*", f"int(sum(int(is_new_holder)) {window}) AS spell_no")
        .groupBy("msisdn", "spell_no", "nik")
        .agg(*named_columns(days="sort_array(flatten(collect_list(days)))"))
        .selectExpr("*", f"lead(days[0]) {window} AS valid_to")
    )
