"""Build income labels from provider responses."""

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions.identifiers import is_sixteen_digits
from samplekit.functions.sql import literal, named_columns
from samplekit.operators.ranks import MEDIAN, quantiles
from samplekit.runs import job
from samplekit.sources.reuse import reusable
from samplekit.sources.scratch import materialise
from samplekit.sources.tables import StoredTable
from samplekit.sources.warehouse import Warehouse

LABEL_KEY = ("nik", "tax_year")

HAS_LABEL_KEY = f"(tax_year IS NOT NULL AND {is_sixteen_digits('nik')})"
LATEST_ANSWER = "max(struct(received_ts, return_id, match_status, annual_income))"
HAS_INCOME = "(match_status = 'matched' AND annual_income > 0)"


def labels(warehouse: Warehouse) -> DataFrame:
    """Return ``annual_income`` per person and tax year, using the corrected table if configured."""
    if warehouse.labels_path:
        all_labels = StoredTable(warehouse.spark, warehouse.labels_path).read()
    else:
        all_labels = returned_labels(warehouse)
    return all_labels.filter("annual_income > 0").select(*LABEL_KEY, "annual_income")


@reusable
def returned_labels(warehouse: Warehouse) -> DataFrame:
    """Build labels from ``provider_returns``, without applying any follow-up files."""
    return build_labels(warehouse.read("provider_returns"))


def build_labels(responses: DataFrame) -> DataFrame:
    """Return one row per person and tax year whose latest response includes an income."""
    return (
        responses.filter(HAS_LABEL_KEY)
        .groupBy(*LABEL_KEY)
        .agg(
            *named_columns(answer=LATEST_ANSWER, n_versions="count(DISTINCT return_id)")
        )
        .selectExpr("*", "answer.*")
        .filter(HAS_INCOME)
        .selectExpr(*LABEL_KEY, "annual_income", "received_ts", "n_versions")
    )


def get_incomes_for_year(
    warehouse: Warehouse,
    tax_year: int = defaults.LABEL_YEAR,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return ``annual_income`` per ``nik`` for a tax year, from ``known`` (default: all labels)."""
    known = labels(warehouse) if known is None else known
    return known.filter(f"tax_year = {tax_year}").select("nik", "annual_income")


def sampled_lines(warehouse: Warehouse) -> DataFrame:
    """Return each distinct ``msisdn`` ever submitted for labelling, flagged as ``sampled``."""
    return (
        warehouse.sample()
        .select("msisdn")
        .distinct()
        .selectExpr("msisdn", "true AS sampled")
    )


def labelled_people(warehouse: Warehouse) -> DataFrame:
    """Return each distinct ``nik`` with a label for any year, flagged as ``labelled``."""
    return (
        labels(warehouse).select("nik").distinct().selectExpr("nik", "true AS labelled")
    )


def matched_people(warehouse: Warehouse) -> DataFrame:
    """Return each ``nik`` the provider ever matched, with or without income, flagged as ``matched``."""
    matches = warehouse.read("provider_returns").filter(
        "match_status = 'matched' AND nik IS NOT NULL"
    )
    return matches.select("nik").distinct().selectExpr("nik", "true AS matched")


@job
def income_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate provider responses to one income per person and tax year.

    The latest response takes precedence: a correction replaces a label and a withdrawal removes it.
    """
    return returned_labels(Warehouse(spark, data_dir))


@job
def income_label_jumps(
    spark: SparkSession, data_dir: str, *, min_ratio: float = 5
) -> DataFrame:
    """Flag outlier labels for review by comparing each person's income across tax years.

    ``usual_income`` is the person's median label. For an even count, it is the middle value closer
    by ratio to the global median. People with a single label are excluded. A label is ``suspect``
    if it differs from ``usual_income`` by a factor of at least ``min_ratio``. A ``ratio`` near 10
    or 0.1 suggests an extra or missing digit rather than a real change in income.
    """
    all_labels = materialise(labels(Warehouse(spark, data_dir)))
    global_median = quantiles(all_labels, "annual_income", {"median": MEDIAN}).scalar()
    low = "own[(size(own) - 1) >> 1]"
    high = "own[size(own) >> 1]"
    person_median = (
        f"if(double({low}) * {high} < double(median) * median, {high}, {low})"
    )
    deviation_ratio = (
        "greatest(annual_income, usual_income) / least(annual_income, usual_income)"
    )
    return (
        all_labels.selectExpr(
            "*", "sort_array(collect_list(annual_income) OVER (PARTITION BY nik)) own"
        )
        .filter("size(own) > 1")
        .withColumn("median", global_median)
        .selectExpr(*all_labels.columns, f"{person_median} AS usual_income")
        .selectExpr("*", "annual_income / usual_income AS ratio")
        .selectExpr("*", f"{deviation_ratio} >= {literal(min_ratio)} AS suspect")
    )
