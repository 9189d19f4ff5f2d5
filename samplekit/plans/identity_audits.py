"""Data quality audits of the national ID (NIK) as the join key between lines and income."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions import identifiers
from samplekit.functions.attributes import DEMOGRAPHICS, all_not_null
from samplekit.functions.dates import completed_years
from samplekit.functions.sql import first_match, literal, named_columns, unpivot_columns
from samplekit.operators.components import connected_components
from samplekit.operators.joins import lookup_join
from samplekit.operators.rows import most_frequent, union_all
from samplekit.plans.frame import identities, profiles, valid_registrations
from samplekit.runs import job
from samplekit.sources.schemas import IDENTITY_BRANDS
from samplekit.sources.scratch import materialise
from samplekit.sources.warehouse import Warehouse

# 2 ** 15 HyperLogLog registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def _read_raw_registrations(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.read(table).selectExpr(f"{literal(table)} AS source_table", "*")
        for table in IDENTITY_BRANDS
    )


@job
def nik_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NIK validation results per source and day to detect degraded feeds."""
    daily_row_count = "sum(n_rows) OVER (PARTITION BY source_table, dt_id)"
    return (
        _read_raw_registrations(Warehouse(spark, data_dir))
        .selectExpr("*", f"{identifiers.nik_validation_status('nik')} AS verdict")
        .groupBy("source_table", "dt_id", "verdict")
        .agg(*named_columns(n_rows="count(*)", n_lines="count(DISTINCT msisdn)"))
        .selectExpr("*", f"100 * n_rows / {daily_row_count} AS pct")
    )


@job
def brand_prefix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count MSISDNs per identity table and prefix, and how many appear in both tables."""
    row_counts = {
        table: f"count_if(source_table = {literal(table)})" for table in IDENTITY_BRANDS
    }
    in_both = " AND ".join(
        ["msisdn IS NOT NULL", *(f"{table} > 0" for table in IDENTITY_BRANDS)]
    )
    brand = identifiers.msisdn_brand("prefix")
    expected_brand = first_match(
        {
            name: f"source_table = {literal(table)}"
            for table, name in IDENTITY_BRANDS.items()
        }
    )
    counts = {
        "n_rows": "sum(line_rows)",
        "n_lines": "count(msisdn)",
        "n_lines_in_both": "count_if(in_both)",
    }
    return (
        _read_raw_registrations(Warehouse(spark, data_dir))
        .groupBy("msisdn")
        .agg(*named_columns(**row_counts))
        .select(
            "msisdn",
            *named_columns(prefix=identifiers.msisdn_prefix("msisdn"), in_both=in_both),
            unpivot_columns(IDENTITY_BRANDS, "source_table", "line_rows"),
        )
        .filter("line_rows > 0")
        .groupBy("source_table", "prefix")
        .agg(
            *named_columns(
                brand=brand, accepted=f"{brand} <=> {expected_brand}", **counts
            )
        )
    )


@job
def stale_nik_picks(
    spark: SparkSession, data_dir: str, *, since: date = defaults.SNAPSHOT_START_DATE
) -> DataFrame:
    """List lines whose minimum NIK, which the sampling frame selects, is not their latest.

    Submitting such a line would return the income of a previous owner.
    """
    ownership_history = (
        valid_registrations(Warehouse(spark, data_dir).read, since)
        .groupBy("msisdn", "brand", "nik")
        .agg(*named_columns(first_seen="min(dt_id)", last_seen="max(dt_id)"))
    )
    newest_first = "struct(-unix_date(last_seen), nik)"
    nik_aggs = named_columns(
        picked_nik="min(nik)",
        newest_nik=f"min_by(nik, {newest_first})",
        picked_last_seen="min_by(last_seen, nik)",
        newest_first_seen=f"min_by(first_seen, {newest_first})",
        n_niks="count(*)",
    )
    return (
        ownership_history.groupBy("msisdn", "brand")
        .agg(*nik_aggs)
        .filter("picked_nik <> newest_nik")
    )


@job
def shared_nik_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    max_personal_lines: int = defaults.MAX_PERSONAL_LINES,
) -> DataFrame:
    """List NIKs shared by multiple lines; ``bulk`` flags likely dealer and placeholder IDs."""
    warehouse = Warehouse(spark, data_dir)
    summary_aggs = named_columns(
        n_lines="count(*)",
        n_brands=" + ".join(
            f"bigint(bool_or(brand = {literal(brand)}))"
            for brand in identifiers.BRAND_PREFIXES
        ),
        first_msisdn="min(msisdn)",
        n_provinces="count(DISTINCT province)",
        n_in_frame=f"count_if({all_not_null(DEMOGRAPHICS)})",
        bulk=f"count(*) > {max_personal_lines}",
    )
    lines = identities(warehouse).join(profiles(warehouse), "msisdn", "left")
    return lines.groupBy("nik").agg(*summary_aggs).filter("n_lines > 1")


@job
def nik_age_consistency(
    spark: SparkSession, data_dir: str, *, tolerance_years: int = 1
) -> DataFrame:
    """Compare each line's profile age with the birth date encoded in its NIK.

    A mismatch suggests that the line's user is not its registered owner.
    """
    warehouse = Warehouse(spark, data_dir)
    failure_conditions = {
        "impossible_date": "birth_date IS NULL",
        "no_age": "profile_age IS NULL",
        "mismatch": f"abs(bigint(nik_age) - profile_age) > {tolerance_years}",
    }
    return (
        identities(warehouse)
        .join(profiles(warehouse), "msisdn")
        .selectExpr("*", f"{identifiers.nik_birth_date('nik')} AS birth_date")
        .selectExpr(
            "msisdn",
            f"{identifiers.nik_sex('nik')} AS sex",
            "birth_date",
            f"{completed_years('birth_date', 'partition_month')} AS nik_age",
            "age AS profile_age",
        )
        .selectExpr(
            "*", f"{first_match(failure_conditions, otherwise='ok')} AS verdict"
        )
    )


@job
def district_province_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines whose province differs from the most frequent province for their district.

    District and province are the first elements of two separate lists, which may not be aligned.
    """
    locations = materialise(
        profiles(Warehouse(spark, data_dir))
        .select("msisdn", "kabupaten", "province")
        .filter(all_not_null(["kabupaten", "province"]))
    )
    mode_aggs = named_columns(
        usual_province=most_frequent("province", "lines"),
        usual_share="max(lines) / sum(lines)",
    )
    pair_counts = locations.groupBy("kabupaten", "province").agg(
        *named_columns(lines="count(*)")
    )
    districts = pair_counts.groupBy("kabupaten").agg(*mode_aggs)
    return (
        lookup_join(locations, districts, ["kabupaten"], spread_by="msisdn")
        .filter("province <> usual_province")
        .select("msisdn", "kabupaten", "province", "usual_province", "usual_share")
    )


@job
def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lines into connected components linked by shared or changed NIKs.

    Within a cluster, a returned income cannot be attributed to one line. The graph uses NIKs as
    nodes: only lines that changed owner create edges, so it covers a small part of the subscriber
    base, and a placeholder NIK on millions of lines is a single node.
    """
    registrations = valid_registrations(Warehouse(spark, data_dir).read)
    line_niks = materialise(
        registrations.selectExpr("msisdn", "bigint(nik) AS nik").distinct()
    )
    lines = materialise(
        line_niks.groupBy("msisdn").agg(*named_columns(node="min(nik)", ids="count(*)"))
    )
    edges = lookup_join(line_niks, lines.filter("ids > 1"), ["msisdn"], spread_by="nik")
    roots = connected_components(edges, "nik", "node")

    members = lookup_join(lines, roots, ["node"], "left", spread_by="msisdn")
    members = materialise(members.selectExpr("msisdn", "coalesce(root, node) AS root"))
    clusters = (
        members.groupBy("root")
        .agg(*named_columns(cluster_id="min(msisdn)", n_lines="count(*)"))
        .join(
            roots.groupBy("root").agg(*named_columns(other_niks="count(*)")),
            "root",
            "left",
        )
    )
    return lookup_join(members, clusters, ["root"], spread_by="msisdn").selectExpr(
        "msisdn", "cluster_id", "n_lines", "1 + coalesce(other_niks, 0) AS n_niks"
    )


@job
def approx_universe_size(
    spark: SparkSession, data_dir: str, *, window_days: int = 30
) -> DataFrame:
    """Estimate distinct valid lines and people over the trailing ``window_days`` for each day.

    Each brand and day is aggregated once into HyperLogLog sketches. Rolling windows and the brand
    ``all`` are unions of those sketches, so no identity row is shuffled or read twice.
    """
    sketch_aggs = named_columns(
        day_rows="count(*)",
        lines=f"hll_sketch_agg(msisdn, {_SKETCH_BITS})",
        people=f"hll_sketch_agg(nik, {_SKETCH_BITS})",
    )
    union_aggs = named_columns(
        day_rows="sum(day_rows)",
        lines="hll_union_agg(lines)",
        people="hll_union_agg(people)",
    )
    trailing_window = (
        "OVER (PARTITION BY brand ORDER BY unix_date(dt_id)"
        f" RANGE BETWEEN {window_days - 1} PRECEDING AND CURRENT ROW)"
    )
    return (
        valid_registrations(Warehouse(spark, data_dir).read)
        .groupBy("brand", "dt_id")
        .agg(*sketch_aggs)
        .selectExpr("explode(array(brand, 'all')) AS brand", "* EXCEPT (brand)")
        .groupBy("brand", "dt_id")
        .agg(*union_aggs)
        .selectExpr(
            "brand",
            "dt_id",
            f"sum(day_rows) {trailing_window} AS n_rows",
            f"hll_sketch_estimate(hll_union_agg(lines) {trailing_window}) AS approx_lines",
            f"hll_sketch_estimate(hll_union_agg(people) {trailing_window}) AS approx_people",
        )
    )
