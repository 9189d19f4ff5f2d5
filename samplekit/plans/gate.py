"""Data quality checks that a new stratified sample must pass before it is stored or delivered."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from samplekit.errors import QualityGateError
from samplekit.functions.attributes import STRATUM_COLUMNS, stratum_key
from samplekit.functions.sql import named_columns
from samplekit.runs import Run


@dataclass(frozen=True)
class CheckResult:
    """The result of one check, with the number of failing rows or strata."""

    name: str
    n_bad: int
    passed: bool


def enforce_quality_gate(
    run: Run,
    sample: DataFrame,
    quotas: DataFrame,
    max_missing_pct: int = 0,
    stratum_columns: Sequence[str] = STRATUM_COLUMNS,
) -> int:
    """Log all checks and return the sample's row count, or raise ``QualityGateError`` on failure.

    Every stratum must match its quota exactly and ``msisdn`` must be unique. The national id and
    each stratum column must have no nulls, or a null percentage below ``max_missing_pct``.
    """
    null_count_exprs = {
        f"missing_{name}": f"count_if({name} IS NULL)"
        for name in ("nik", *STRATUM_COLUMNS)
    }
    quota_mismatches = (
        sample.selectExpr(
            f"{stratum_key(stratum_columns)} AS stratum_key", "1L AS surplus"
        )
        .unionByName(quotas.selectExpr("stratum_key", "-quota AS surplus"))
        .groupBy("stratum_key")
        .agg(*named_columns(surplus="sum(surplus)"))
        .selectExpr("count_if(surplus <> 0)")
    )
    metrics = sample.agg(
        *named_columns(
            n_rows="count(*)", n_lines="count(DISTINCT msisdn)", **null_count_exprs
        )
    )
    (counts,) = metrics.withColumn("off_quota", quota_mismatches.scalar()).collect()
    n_rows = counts["n_rows"]
    n_off_quota = counts["off_quota"]
    n_duplicates = n_rows - counts["n_lines"]
    checks = [
        CheckResult("strata_off_quota", n_off_quota, n_off_quota == 0),
        CheckResult("repeated_msisdn", n_duplicates, n_duplicates == 0),
    ]
    for name in null_count_exprs:
        n_null = counts[name]
        checks.append(
            CheckResult(
                name, n_null, n_null == 0 or 100 * n_null < max_missing_pct * n_rows
            )
        )

    failed_checks = [check.name for check in checks if not check.passed]
    run.record(
        "quality",
        warn=bool(failed_checks),
        n_rows=n_rows,
        checks=list(map(asdict, checks)),
    )
    if failed_checks:
        raise QualityGateError(f"the sample failed: {', '.join(failed_checks)}")
    return n_rows
