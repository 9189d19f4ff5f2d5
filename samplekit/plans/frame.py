"""Build the sampling frame, the population that samples are drawn from, out of the raw sources.

Every source is deduplicated to one row per line before any join, so duplicate rows and extra months
cannot inflate a line's selection probability, and all joins share one partitioning by ``msisdn``.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions import attributes
from samplekit.functions.attributes import DEMOGRAPHICS
from samplekit.functions.dates import is_between
from samplekit.functions.identifiers import msisdn_brand, has_brand_prefix, is_valid_nik
from samplekit.functions.sql import first_match, literal, named_columns
from samplekit.operators.joins import lookup_join
from samplekit.operators.profiles import exclusion_funnel
from samplekit.operators.rows import categories, first_per_key, union_all
from samplekit.runs import job
from samplekit.sources.reuse import reusable
from samplekit.sources.schemas import IDENTITY_BRANDS
from samplekit.sources.warehouse import Warehouse

FRAME_SOURCES = (
    *IDENTITY_BRANDS,
    "subscriber_profile",
    "subscriber_ses",
    "geohash_tier",
)

ATTRIBUTES = (
    "kabupaten",
    "province",
    "user_persona",
    "age_bin",
    "neighborhood_tier",
    "neighborhood_tier_grouped",
    "ses_category",
)
SAMPLE_COLUMNS = ("msisdn", "nik", "brand", *ATTRIBUTES)

EXCLUSION_RULES = {
    "no_valid_nik": "nik IS NULL",
    "no_persona": "user_persona IS NULL",
    "no_province": "province IS NULL",
    "no_tier": "neighborhood_tier IS NULL",
    "unknown_tier": "neighborhood_tier IS NOT NULL AND neighborhood_tier_grouped IS NULL",
    "no_age": "age IS NULL",
    "no_ses": "ses_category IS NULL",
}

# Valid ids have 16 digits, so casting to bigint preserves order and avoids a sort-based aggregate.
SMALLEST_NIK = "lpad(string(min(bigint(nik))), 16, '0')"

_LINE = ("msisdn",)
_NEWEST_FIRST = "-unix_date(partition_month)"


def valid_registrations(
    read_table: Callable[[str], DataFrame],
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return identity rows with a well-formed national id and a number of their table's brand.

    ``read_table`` loads a source table, as a batch or as a stream.
    """
    registrations = union_all(
        read_table(table).filter(has_brand_prefix("msisdn", brand))
        for table, brand in IDENTITY_BRANDS.items()
    )
    valid_rows = registrations.filter(
        f"{is_between('dt_id', since, until)} AND {is_valid_nik('nik')}"
    )
    return valid_rows.selectExpr("*", f"{msisdn_brand('msisdn')} AS brand")


@reusable
def identities(
    warehouse: Warehouse,
    since: date = defaults.SNAPSHOT_START_DATE,
    until: date | None = None,
) -> DataFrame:
    """Return one national id and brand per line with a valid registration in the date range."""
    return _reduce_identities(valid_registrations(warehouse.read, since, until), _LINE)


@reusable
def profiles(
    warehouse: Warehouse,
    since: date = defaults.SNAPSHOT_START_DATE,
    until: date | None = None,
) -> DataFrame:
    """Return one enriched profile per line, from the snapshots in the date range."""
    is_in_range = is_between("partition_month", since, until)
    return _reduce_profiles(
        warehouse.read("subscriber_profile").filter(is_in_range),
        warehouse.read("subscriber_ses").filter(is_in_range),
        warehouse.read("geohash_tier"),
        _LINE,
    )


@reusable
def frame(
    warehouse: Warehouse,
    since: date = defaults.SNAPSHOT_START_DATE,
    until: date | None = None,
) -> DataFrame:
    """Return the lines that can be sampled, each with its ``stratum_key``."""
    return join_frame_sources(
        identities(warehouse, since, until), profiles(warehouse, since, until)
    )


def join_frame_sources(
    line_identities: DataFrame,
    line_profiles: DataFrame,
    join_keys: Sequence[str] = _LINE,
    also: Sequence[str] = (),
) -> DataFrame:
    """Join deduplicated identities and profiles, keeping lines with no null stratum columns.

    ``also`` lists additional profile columns to include.
    """
    stratum_expr = f"{attributes.stratum_key()} AS stratum_key"
    return (
        line_profiles.filter(attributes.all_not_null(DEMOGRAPHICS))
        .join(line_identities, list(join_keys))
        .selectExpr(*join_keys, "nik", "brand", *ATTRIBUTES, stratum_expr, *also)
    )


def join_by_person(lines: DataFrame, people: DataFrame, how: str = "left") -> DataFrame:
    """Join lines to a table with one row per ``nik``, handling skew from placeholder ids."""
    return lookup_join(
        lines, people, ["nik"], how, spread_by="msisdn", costly_rows=True
    )


def with_tier_lookup(snapshots: DataFrame, tiers: DataFrame) -> DataFrame:
    """Left-join each profile row to the tier lookup on its home geohash cell.

    ``lookup_tier`` is the cell's minimum tier and ``lookup_rows`` its row count in the lookup; both
    are null for an unmatched cell.
    """
    tier_lookup = (
        tiers.filter("geohash_6 IS NOT NULL")
        .groupBy("geohash_6")
        .agg(
            *named_columns(lookup_tier="min(neighborhood_tier)", lookup_rows="count(*)")
        )
    )
    keyed_snapshots = snapshots.selectExpr(
        "*", f"{attributes.geohash_cell('geohash')} AS geohash_6"
    )
    return lookup_join(
        keyed_snapshots,
        tier_lookup,
        ["geohash_6"],
        "left",
        spread_by="msisdn",
        max_table_rows=tiers.count(),
    )


def _reduce_identities(registrations: DataFrame, keys: Sequence[str]) -> DataFrame:
    lines = registrations.groupBy(*keys).agg(*named_columns(nik=SMALLEST_NIK))
    return lines.selectExpr("*", f"{msisdn_brand('msisdn')} AS brand")


def _reduce_profiles(
    snapshots: DataFrame, ses: DataFrame, tiers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    persona = attributes.first_element_excluding(
        "user_persona", attributes.CATCH_ALL_PERSONA
    )
    enriched_profiles = with_tier_lookup(snapshots, tiers).selectExpr(
        *keys,
        "partition_month",
        f"{attributes.first_element('kabupaten')} AS kabupaten",
        f"{attributes.first_element('province')} AS province",
        f"{persona} AS user_persona",
        "age",
        "coalesce(neighborhood_tier, lookup_tier) AS neighborhood_tier",
    )
    tie_break = ["province", "kabupaten", "user_persona", "age", "neighborhood_tier"]
    latest_profiles = first_per_key(
        enriched_profiles, keys, [_NEWEST_FIRST, *tie_break]
    )
    latest_ses = first_per_key(
        ses.filter("cat IS NOT NULL"), keys, [_NEWEST_FIRST, "cat"]
    )
    tier_group = attributes.group_label("neighborhood_tier", attributes.TIER_GROUPS)
    return latest_profiles.join(
        latest_ses.drop("partition_month"), list(keys), "left"
    ).selectExpr(
        *keys,
        "partition_month",
        "kabupaten",
        "province",
        "user_persona",
        "age",
        f"{attributes.bin_label('age', attributes.AGE_BINS)} AS age_bin",
        "neighborhood_tier",
        f"{tier_group} AS neighborhood_tier_grouped",
        "cat AS ses_category",
    )


@job
def valid_identities(
    spark: SparkSession, data_dir: str, *, since: date = defaults.SNAPSHOT_START_DATE
) -> DataFrame:
    """List every line with a well-formed national id, the key on which the provider matches.

    A line that was seen with several ids keeps the smallest.
    """
    return identities(Warehouse(spark, data_dir), since)


@job
def base_profile(
    spark: SparkSession, data_dir: str, *, since: date = defaults.SNAPSHOT_START_DATE
) -> DataFrame:
    """Return the latest monthly profile snapshot for each line in the subscriber base.

    Arrays are reduced to their first usable element and age is binned. A missing neighbourhood tier
    is looked up from the home location, and the latest known socioeconomic (SES) category is added.
    """
    return profiles(Warehouse(spark, data_dir), since)


@job
def sampling_frame(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = defaults.SNAPSHOT_START_DATE,
    until: date | None = None,
) -> DataFrame:
    """List the lines that can be sampled: those with a valid id and all six stratum values.

    Set ``until`` to exclude later rows, e.g. to use a single snapshot or rebuild an earlier frame.
    """
    return frame(Warehouse(spark, data_dir), since, until)


@job
def exclusion_report(
    spark: SparkSession, data_dir: str, *, since: date = defaults.SNAPSHOT_START_DATE
) -> DataFrame:
    """Report how many lines of the subscriber base each rule excludes from the sampling frame."""
    warehouse = Warehouse(spark, data_dir)
    subscriber_base = profiles(warehouse, since).join(
        identities(warehouse, since), "msisdn", "left"
    )
    return exclusion_funnel(subscriber_base, EXCLUSION_RULES)


@job
def single_snapshot_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a frame per monthly snapshot and count each stratum's retained, moved and new lines.

    High turnover means that a sample stops matching its strata soon after it is drawn.
    """
    warehouse = Warehouse(spark, data_dir)
    snapshots = warehouse.read("subscriber_profile")
    keys = ["msisdn", "snapshot"]
    monthly_profiles = _reduce_profiles(
        snapshots.selectExpr("*", "partition_month AS snapshot"),
        warehouse.read("subscriber_ses").selectExpr("*", "partition_month AS snapshot"),
        warehouse.read("geohash_tier"),
        keys,
    )
    months = categories(snapshots, "partition_month")
    all_months = f"CAST(array({', '.join(map(literal, months))}) AS ARRAY<DATE>)"
    matching_snapshots = (
        f"filter({all_months}, day -> trunc(day, 'month') = trunc(dt_id, 'month'))"
    )
    registrations = valid_registrations(warehouse.read)
    monthly_identities = _reduce_identities(
        registrations.selectExpr("*", f"explode({matching_snapshots}) AS snapshot"),
        keys,
    )

    previous_month = first_match(
        {
            previous: f"snapshot = {literal(current)}"
            for previous, current in zip(months, months[1:])
        }
    )
    window = "OVER (PARTITION BY msisdn ORDER BY snapshot)"
    previous_key = f"if(lag(snapshot) {window} = {previous_month}, lag(stratum_key) {window}, NULL)"
    counts = named_columns(
        stratum_n="count(*)",
        n_stayed="count_if(earlier_key = stratum_key)",
        n_moved="count_if(earlier_key <> stratum_key)",
        n_new="count_if(earlier_key IS NULL)",
    )
    return (
        join_frame_sources(monthly_identities, monthly_profiles, keys)
        .selectExpr(
            "snapshot AS partition_month",
            "stratum_key",
            f"{previous_key} AS earlier_key",
        )
        .groupBy("partition_month", "stratum_key")
        .agg(*counts)
    )
