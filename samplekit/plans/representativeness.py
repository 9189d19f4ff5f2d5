"""Profile the stored sample's distributions and compare them with the population."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from samplekit.functions.arithmetic import rounded_percent
from samplekit.functions.attributes import DEMOGRAPHICS, STRATUM_COLUMNS, stratum_key
from samplekit.functions.sql import first_match, named_columns, unpivot_columns, total
from samplekit.operators.profiles import value_counts
from samplekit.plans.frame import frame, join_by_person, profiles
from samplekit.plans.labels import labelled_people, sampled_lines
from samplekit.plans.quotas import count_strata, with_proportional_quota
from samplekit.runs import job
from samplekit.sources.warehouse import Warehouse

# Line counts at each stage of the labelling funnel.
_STAGE_COUNTS = {
    "n_frame": "count(*)",
    "n_submitted": "count(sampled)",
    "n_labelled": "count_if(sampled AND labelled)",
}


@job
def distribution_profile(
    spark: SparkSession, data_dir: str, *, sample_path: str | None = None
) -> DataFrame:
    """Return the count and percentage of distinct sampled lines for each value of seven dimensions.

    A line stored with two values is counted under both.
    """
    sample = (
        Warehouse(spark, data_dir)
        .sample(sample_path)
        .fillna({"ses_category": "(null)"})
    )
    n_lines = sample.selectExpr("count(DISTINCT msisdn)").scalar()
    return (
        value_counts(sample, [*STRATUM_COLUMNS, "neighborhood_tier"], distinct="msisdn")
        .withColumn("n_lines", n_lines)
        .selectExpr(
            "dimension", "value", "n", f"{rounded_percent('n', 'n_lines')} AS pct"
        )
        .orderBy("dimension", desc("n"), "value")
    )


@job
def sample_vs_base(
    spark: SparkSession, data_dir: str, *, sample_path: str | None = None
) -> DataFrame:
    """Compare each wave's demographic distributions with those of the full subscriber base."""
    warehouse = Warehouse(spark, data_dir)
    sample = warehouse.sample(sample_path)
    sample_counts = value_counts(sample, DEMOGRAPHICS, ["wave"], distinct="msisdn")
    waves = sample.selectExpr("collect_set(wave)").scalar()
    base_counts = (
        value_counts(profiles(warehouse), DEMOGRAPHICS)
        .withColumn("waves", waves)
        .selectExpr("explode(waves) AS wave", "dimension", "value", "n AS n_base")
    )

    def pct_expr(count_col: str) -> str:
        return f"try_divide(100 * {count_col}, sum({count_col}) OVER (PARTITION BY wave, dimension))"

    return (
        sample_counts.unionByName(base_counts, allowMissingColumns=True)
        .groupBy("wave", "dimension", "value")
        .agg(*named_columns(n_sample=total("n"), n_base=total("n_base")))
        .select(
            "*",
            *named_columns(
                sample_pct=pct_expr("n_sample"), base_pct=pct_expr("n_base")
            ),
        )
        .selectExpr("*", "sample_pct - base_pct AS diff_points")
    )


@job
def allocation_check(
    spark: SparkSession, data_dir: str, *, sample_path: str | None = None
) -> DataFrame:
    """Compare each wave's lines per stratum with a proportional allocation of the same size."""
    warehouse = Warehouse(spark, data_dir)
    sample = warehouse.sample(sample_path)
    sample_counts = (
        sample.selectExpr("wave", "msisdn", f"{stratum_key()} AS stratum_key")
        .filter("stratum_key IS NOT NULL")
        .groupBy("wave", "stratum_key")
        .agg(*named_columns(drawn="count(DISTINCT msisdn)"))
    )
    targets = sample.groupBy("wave", "brand").agg(
        *named_columns(target="count(DISTINCT msisdn)")
    )
    strata = count_strata(frame(warehouse), ["brand", "stratum_key"]).join(
        targets, "brand"
    )
    gap = "coalesce(drawn, 0) - coalesce(quota, 0)"
    status_conditions = {
        "unknown_stratum": "quota IS NULL",
        "short": f"{gap} < 0",
        "over": f"{gap} > 0",
    }
    return (
        with_proportional_quota(strata, within=["wave", "brand"])
        .join(sample_counts, ["wave", "stratum_key"], "full")
        .filter("quota > 0 OR drawn > 0")
        .selectExpr(
            "wave",
            "stratum_key",
            "coalesce(quota, 0) AS expected",
            "coalesce(drawn, 0) AS drawn",
            f"{gap} AS gap",
            f"{first_match(status_conditions, otherwise='met')} AS verdict",
        )
    )


@job
def representativeness_scores(
    spark: SparkSession, data_dir: str, *, sample_path: str | None = None
) -> DataFrame:
    """Compute chi-square and distance from the sampling frame per wave, brand and dimension.

    ``distance`` is the total variation distance: the fraction of sampled lines that would have to
    change value to match the frame's distribution.
    """
    warehouse = Warehouse(spark, data_dir)
    dimension_window = "OVER (PARTITION BY brand, dimension)"
    frame_counts = value_counts(frame(warehouse), DEMOGRAPHICS, ["brand"]).selectExpr(
        "* EXCEPT (n)",
        "n AS frame_n",
        f"sum(n) {dimension_window} AS brand_n",
        f"count(*) {dimension_window} AS n_values",
    )
    sample = warehouse.sample(sample_path)
    observed = (
        value_counts(sample, DEMOGRAPHICS, ["wave", "brand"], distinct="msisdn")
        .withColumnRenamed("n", "observed")
        .join(frame_counts, ["brand", "dimension", "value"])
        .selectExpr(
            "*", "sum(observed) OVER (PARTITION BY wave, brand, dimension) AS n"
        )
        .selectExpr("*", "n * (frame_n / brand_n) AS expected")
    )
    # An unobserved value contributes exactly its expected count to both sums.
    unobserved_expected = "n * ((brand_n - sum(frame_n)) / brand_n)"
    score_cols = named_columns(
        n_unseen="n_values - count(*)",
        chi_square=f"sum(pow(observed - expected, 2) / expected) + {unobserved_expected}",
        distance=f"(sum(abs(observed - expected)) + {unobserved_expected}) / (2 * n)",
    )
    per_dimension = observed.groupBy(
        "wave", "brand", "dimension", "n", "n_values", "brand_n"
    )
    return per_dimension.agg(*score_cols).drop("brand_n")


@job
def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the frame by brand, province and SES to find unsampled or unlabelled segments."""
    levels = ("brand", "province", "ses_category")
    lines = _frame_with_stage_flags(Warehouse(spark, data_dir), *levels)
    gap_conditions = {"unsampled": "n_submitted = 0", "unlabelled": "n_labelled = 0"}
    coverage = first_match(gap_conditions, otherwise="covered")
    return (
        lines.rollup(*levels)
        .agg(
            *named_columns(
                depth=f"{len(levels)} - bit_count(grouping_id())", **_STAGE_COUNTS
            )
        )
        .selectExpr("depth", *levels, *_STAGE_COUNTS, f"{coverage} AS coverage")
    )


@job
def labelled_sample_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the labelled sample's bias relative to the frame, split by sampling and matching.

    For each stratum value, ``draw_gap`` is the percentage-point change from the frame to the
    submitted lines, and ``match_gap`` is the change from submitted to labelled lines. Correct the
    first with a better sampling design, and the second with oversampling or weighting.
    """
    lines = _frame_with_stage_flags(Warehouse(spark, data_dir), *STRATUM_COLUMNS)
    dimension_window = "OVER (PARTITION BY dimension)"
    pct_exprs = {
        f"{stage}_pct": f"try_divide(100 * n_{stage}, sum(n_{stage}) {dimension_window})"
        for stage in ("frame", "submitted", "labelled")
    }
    gap_cols = named_columns(
        draw_gap="submitted_pct - frame_pct", match_gap="labelled_pct - submitted_pct"
    )
    return (
        lines.select("sampled", "labelled", unpivot_columns(STRATUM_COLUMNS))
        .groupBy("dimension", "value")
        .agg(*named_columns(**_STAGE_COUNTS))
        .select("*", *named_columns(**pct_exprs))
        .select("*", *gap_cols)
    )


def _frame_with_stage_flags(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return the frame with a line-level ``sampled`` flag and a person-level ``labelled`` flag."""
    lines = frame(warehouse).select("msisdn", "nik", *columns)
    lines = lines.join(sampled_lines(warehouse), "msisdn", "left")
    return join_by_person(lines, labelled_people(warehouse))
