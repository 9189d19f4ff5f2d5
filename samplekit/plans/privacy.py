"""Privacy review: pre-handoff checks, k-anonymity audits and anonymised releases."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from samplekit.errors import QualityGateError
from samplekit.functions.sql import literal, named_columns, explode_records, total
from samplekit.operators.joins import lookup_join
from samplekit.operators.rows import categories, first_per_key
from samplekit.plans.frame import join_by_person
from samplekit.plans.sample_quality import eligibility_issues
from samplekit.runs import Run, job
from samplekit.sources.scratch import materialise, materialise_and_aggregate
from samplekit.sources.warehouse import Warehouse

MIN_GROUP_SIZE = 5

# Quasi-identifier sets are cumulative: each entry extends the previous set.
_ADDED_FIELDS = (
    ("province", "age_bin"),
    ("ses_category", "neighborhood_tier_grouped"),
    ("user_persona",),
    ("kabupaten", "neighborhood_tier"),
)
FIELD_SETS = dict(enumerate(accumulate(_ADDED_FIELDS), start=1))

# Generalisation masks these from left to right: first the district, then also the province.
RELEASED_FIELDS = ("kabupaten", "province", "age_bin", "ses_category")
GENERALISATION_LEVELS = (0, 1, 2)

# Checklist items. Lines with a blocking issue must not be shared; lines with an advisory issue
# disclose personal data for little benefit.
BLOCKING_ITEMS = ("restricted", "no_account", "minor", "nik_changed")
ADVISORY_ITEMS = ("inactive", "no_valid_nik", "sent_before")


@job
def handoff_checklist(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_path: str | None = None,
    stop_on_failure: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the checklist that the data protection officer signs before a wave is sent.

    Each item counts the affected lines per wave. Items are the ``sample_eligibility_recheck``
    issues, plus ``sent_before`` for people in an earlier wave. For a sample at ``sample_path``, all
    stored waves count as earlier. A wave is cleared if no line has a blocking issue. The result is
    stored as ``checklist``; with ``stop_on_failure``, a blocked wave raises ``QualityGateError``.
    """
    run = Run(spark, "handoff_checklist", output_dir)
    checklist = run.publish(
        "checklist", _build_checklist(Warehouse(spark, data_dir), sample_path)
    )
    if blocked := categories(checklist.filter("NOT wave_cleared"), "wave"):
        run.record("blocked_waves", warn=True, waves=blocked)
        if stop_on_failure:
            raise QualityGateError(
                f"waves {blocked} hold lines that must not be shared"
            )
    return checklist


def _build_checklist(warehouse: Warehouse, sample_path: str | None) -> DataFrame:
    sample = warehouse.sample(sample_path).select("wave", "msisdn", "nik").distinct()
    first_waves = (
        warehouse.sample().groupBy("nik").agg(*named_columns(first_wave="min(wave)"))
    )
    is_repeat = "first_wave IS NOT NULL" if sample_path else "first_wave < wave"
    repeat_flags = (
        join_by_person(sample, first_waves)
        .groupBy("wave", "msisdn")
        .agg(
            *named_columns(
                issue=f"if(bool_or({is_repeat}), 'sent_before', NULL)", is_line="true"
            )
        )
    )
    issues = eligibility_issues(warehouse, sample_path)

    items = (*BLOCKING_ITEMS, *ADVISORY_ITEMS)
    counts = {item: f"count_if(issue = {literal(item)})" for item in items}
    checklist = explode_records(
        {
            "item": literal(item),
            "blocking": literal(item in BLOCKING_ITEMS),
            "n_lines": "n_lines",
            "n_affected": item,
        }
        for item in items
    )
    return (
        repeat_flags.unionByName(issues, allowMissingColumns=True)
        .groupBy("wave")
        .agg(*named_columns(n_lines="count(is_line)", **counts))
        .select(
            "wave",
            checklist,
            *named_columns(wave_cleared=f"{' + '.join(BLOCKING_ITEMS)} = 0"),
        )
    )


@job
def handoff_anonymity_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_path: str | None = None,
    min_crowd: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Measure k-anonymity per wave for each cumulative set of quasi-identifiers.

    A line is at risk if fewer than ``min_crowd`` lines in its wave share its values.
    """
    group_cols = ["wave", "field_set", "field_values"]
    field_sets = explode_records(
        {"field_set": literal(set_id), "field_values": f"array({', '.join(fields)})"}
        for set_id, fields in FIELD_SETS.items()
    )
    sample = Warehouse(spark, data_dir).sample(sample_path)
    members = materialise(sample.select("wave", "msisdn", field_sets).distinct())
    groups = members.groupBy(*group_cols).agg(*named_columns(size="count(*)"))
    small_groups = groups.filter(f"size < {min_crowd}")

    group_stats = groups.groupBy("wave", "field_set").agg(
        *named_columns(
            n_groups="count(*)", min_size="min(size)", n_singletons="count_if(size = 1)"
        )
    )
    line_stats = (
        lookup_join(members, small_groups, group_cols, "left", spread_by="msisdn")
        .groupBy("wave", "field_set", "msisdn")
        .agg(*named_columns(at_risk="count(size) > 0"))
        .groupBy("wave", "field_set")
        .agg(*named_columns(n_lines="count(*)", n_lines_at_risk="count_if(at_risk)"))
    )
    return line_stats.join(group_stats, ["wave", "field_set"]).select(
        "wave",
        "field_set",
        "n_lines",
        "n_groups",
        "min_size",
        "n_singletons",
        "n_lines_at_risk",
    )


@job
def anonymised_release(
    spark: SparkSession,
    data_dir: str,
    *,
    min_crowd: int = MIN_GROUP_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return a k-anonymous version of the sample (k = ``min_crowd``) with identifiers removed.

    Groups smaller than k have their district masked (``blur`` 1), then their province (``blur`` 2).
    Records in groups still smaller than k are suppressed. The count for each outcome is logged.
    """
    run = Run(spark, "anonymised_release", output_dir)
    sample = (
        Warehouse(spark, data_dir).sample().select("msisdn", "wave", *RELEASED_FIELDS)
    )
    records = materialise(
        first_per_key(sample, ["msisdn"], ["-bigint(wave)", *RELEASED_FIELDS])
    )

    groups = records.groupBy(*RELEASED_FIELDS).agg(
        *named_columns(size="count(*)", blur="int(NULL)")
    )
    for level in GENERALISATION_LEVELS:
        unmasked_cols = ", ".join(RELEASED_FIELDS[level:])
        group_size = (
            f"sum(if(blur IS NULL, size, 0)) OVER (PARTITION BY {unmasked_cols})"
        )
        level_expr = f"coalesce(blur, if({group_size} >= {min_crowd}, {level}, NULL))"
        groups = groups.selectExpr(*RELEASED_FIELDS, "size", f"{level_expr} AS blur")

    level_aggs = {
        f"blur_{level}": total("size", f"blur = {level}")
        for level in GENERALISATION_LEVELS
    }
    groups, counts = materialise_and_aggregate(
        groups,
        n_groups="count(*)",
        suppressed=total("size", "blur IS NULL"),
        **level_aggs,
    )
    run.record("released", min_crowd=min_crowd, **counts)
    released = lookup_join(
        records,
        groups.filter("blur IS NOT NULL"),
        RELEASED_FIELDS,
        spread_by="msisdn",
        max_table_rows=counts["n_groups"],
        null_safe=True,
    )
    return released.selectExpr(
        "if(blur >= 1, '*', kabupaten) AS kabupaten",
        "if(blur >= 2, '*', province) AS province",
        "age_bin",
        "ses_category",
        "blur",
    )
