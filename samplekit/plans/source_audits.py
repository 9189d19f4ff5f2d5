"""Data quality audits of the snapshot and lookup tables that sampling depends on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions.arithmetic import is_under_percent
from samplekit.functions.attributes import is_blank
from samplekit.functions.identifiers import msisdn_brand
from samplekit.functions.sql import first_match, literal, named_columns, explode_records
from samplekit.operators.profiles import key_uniqueness
from samplekit.operators.rows import union_all
from samplekit.plans.frame import identities, with_tier_lookup
from samplekit.runs import job
from samplekit.sources.schemas import SNAPSHOT_DATES
from samplekit.sources.warehouse import Warehouse

EXPECTED_KEYS = {
    **{table: ("msisdn", date_col) for table, date_col in SNAPSHOT_DATES.items()},
    "geohash_tier": ("geohash_6",),
}


@job
def source_key_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness in each of the frame's sources, since duplicates cause join fan-out."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        key_uniqueness(warehouse.read(table), key_cols).selectExpr(
            f"{literal(table)} AS source_table", "*"
        )
        for table, key_cols in EXPECTED_KEYS.items()
    )


@job
def snapshot_fanout_audit(
    spark: SparkSession, data_dir: str, *, since: date = defaults.SNAPSHOT_START_DATE
) -> DataFrame:
    """Report the per-line fan-out that joining the sources without deduplication would cause.

    The fan-out is computed from row counts, without running the full join.
    """
    warehouse = Warehouse(spark, data_dir)
    is_recent = f"partition_month >= {literal(since)}"
    snapshots = warehouse.read("subscriber_profile").filter(is_recent)
    profile_counts = (
        with_tier_lookup(snapshots, warehouse.read("geohash_tier"))
        .groupBy("msisdn")
        .agg(*named_columns(profile_rows="sum(coalesce(lookup_rows, 1))"))
    )
    ses_counts = (
        warehouse.read("subscriber_ses")
        .filter(is_recent)
        .groupBy("msisdn")
        .agg(*named_columns(class_rows="count(*)"))
    )
    return (
        identities(warehouse, since)
        .join(profile_counts, "msisdn")
        .join(ses_counts, "msisdn", "left")
        .selectExpr("brand", "profile_rows * coalesce(class_rows, 1) AS rows_per_line")
        .groupBy("brand", "rows_per_line")
        .agg(
            *named_columns(
                n_lines="count(*)", n_surplus_rows="count(*) * (rows_per_line - 1)"
            )
        )
    )


@job
def tier_fallback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by neighbourhood tier source, and mismatches between profile and lookup tiers.

    One brand has no tier in its profiles, so any lookup miss drops that line from the frame.
    """
    warehouse = Warehouse(spark, data_dir)
    profiles = with_tier_lookup(
        warehouse.read("subscriber_profile"), warehouse.read("geohash_tier")
    )
    source_conditions = {
        "direct": "neighborhood_tier IS NOT NULL",
        "lookup": "lookup_tier IS NOT NULL",
        "no_geohash": "geohash IS NULL OR length(geohash) < 6",
    }
    group_cols = named_columns(
        brand=msisdn_brand("msisdn"),
        tier_source=first_match(source_conditions, "unrated_cell"),
    )
    count_cols = named_columns(
        n_rows="count(*)",
        n_both="count(neighborhood_tier, lookup_tier)",
        n_disagree="count_if(neighborhood_tier <> lookup_tier)",
    )
    return (
        profiles.select("*", *group_cols)
        .groupBy("brand", "partition_month", "tier_source")
        .agg(*count_cols)
    )


@job
def profile_missing_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    max_missing_pct: int = defaults.MAX_MISSING_PCT,
) -> DataFrame:
    """Check each profile field's monthly null and blank rate against ``max_missing_pct``."""
    blank_conditions = {
        "kabupaten": f"forall(kabupaten, item -> {is_blank('item')})",
        "province": f"forall(province, item -> {is_blank('item')})",
        "user_persona": f"forall(user_persona, item -> {is_blank('item')})",
        "age": "false",
        "neighborhood_tier": "trim(neighborhood_tier) = ''",
        "geohash": "trim(geohash) = ''",
    }
    count_exprs = {
        field: f"struct(count_if({field} IS NULL) AS n_null, count_if({condition}) AS n_blank)"
        for field, condition in blank_conditions.items()
    }
    field_counts = explode_records(
        {"field_name": literal(field), "gaps": field} for field in count_exprs
    )
    return (
        Warehouse(spark, data_dir)
        .read("subscriber_profile")
        .groupBy("partition_month")
        .agg(*named_columns(n_rows="count(*)", **count_exprs))
        .select("partition_month", "n_rows", field_counts)
        .select("partition_month", "field_name", "n_rows", "gaps.*")
        .selectExpr(
            "*",
            "100 * (n_null + n_blank) / n_rows AS missing_pct",
            f"{is_under_percent('n_null + n_blank', 'n_rows', max_missing_pct)} AS passed",
        )
    )
