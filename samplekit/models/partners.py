"""Export one pseudonymised income score per consenting person to a credit-scoring partner."""

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions.dates import Period
from samplekit.functions.sql import first_match, named_columns
from samplekit.models.applicability import model_applicability_report
from samplekit.models.scoring import income_train_and_score
from samplekit.operators.pseudonyms import salted_hash
from samplekit.operators.rows import category_counts
from samplekit.plans.frame import identities, profiles
from samplekit.plans.handoff import reads_back_as
from samplekit.plans.universe import IS_RESTRICTED, with_eligibility_verdict
from samplekit.runs import Run, job
from samplekit.sources.outbox import Layout, Outbox
from samplekit.sources.scratch import materialise
from samplekit.sources.tables import StoredTable
from samplekit.sources.warehouse import Warehouse

# For trial runs only. Production exports must pass the secret salt agreed with the partner.
TRIAL_SALT = "partner-salt"

_ELIGIBLE_FILTER = "FILTER (WHERE verdict = 'eligible')"


@job
def partner_score_export(
    spark: SparkSession,
    data_dir: str,
    *,
    scores_path: str | None = None,
    salt: str = TRIAL_SALT,
    file_format: str = "parquet",
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``delivery`` with the hashed id and income score of each exportable person.

    Reads scores from ``scores_path``, or trains a model if it is not given. A person is exported
    if they have an eligible line, at most ten lines in total, and no line that is or may be
    restricted. Their score is the maximum over their eligible lines, since secondary lines
    understate income, and it is ``trusted`` if the model applies to all of those lines. Exclusion
    counts are logged by reason.
    """
    run = Run(spark, "partner_score_export", output_dir)
    if salt == TRIAL_SALT:
        run.record(
            "trial_salt",
            warn=True,
            advice="pass a secret salt before sharing this output",
        )
    if scores_path is None:
        income_train_and_score(spark, data_dir, output_dir=f"{run.folder.path}/scoring")
    scores = StoredTable(spark, scores_path or f"{run.folder.path}/scoring/scores")
    predictions = scores.read().select("msisdn", "predicted_income")
    metadata = scores.notes
    if not metadata.get("promoted", True):
        run.record(
            "model_failed_validation",
            warn=True,
            model_version=metadata["model_version"],
        )
    applicability_df = model_applicability_report(
        spark,
        data_dir,
        period=Period.parse(metadata["period"]),
        model_dir=metadata["model_dir"],
        version=metadata["model_version"],
    )
    scored_lines = predictions.join(
        applicability_df.select("msisdn", "trusted"), "msisdn", "left"
    )
    people = materialise(
        _aggregate_by_person(Warehouse(spark, data_dir).live(), scored_lines)
    )

    exportable_people = people.filter("outcome = 'exported'")
    export_df = exportable_people.select(
        salted_hash(spark, "nik", salt), "n_lines", "income_score", "trusted"
    )
    outbox = Outbox(run, Layout(export_df.columns, file_format=file_format))
    outbox.deliver(export_df, reads_back_as(export_df))
    outcome_counts = category_counts(people, "outcome")
    run.record(
        "exported", model_version=metadata["model_version"], people=outcome_counts
    )
    return outbox.read(export_df)


def _aggregate_by_person(warehouse: Warehouse, scored_lines: DataFrame) -> DataFrame:
    ages = profiles(warehouse).select("msisdn", "age")
    accounts = warehouse.read("subscriber_accounts")
    consent = accounts.selectExpr("msisdn", f"{IS_RESTRICTED} AS barred")
    aggregations = named_columns(
        n_held="count(*)",
        n_barred="count_if(barred)",
        n_lines=f"count(*) {_ELIGIBLE_FILTER}",
        income_score=f"max(predicted_income) {_ELIGIBLE_FILTER}",
        trusted=f"bool_and(trusted IS TRUE) {_ELIGIBLE_FILTER}",
    )
    exclusion_rules = {
        "too_many_lines": f"n_held > {defaults.MAX_PERSONAL_LINES}",
        "restricted_line": "n_barred > 0",
        "no_eligible_line": "n_lines = 0",
    }
    return (
        with_eligibility_verdict(
            identities(warehouse).join(ages, "msisdn", "left"), warehouse
        )
        .join(consent, "msisdn", "left")
        .join(scored_lines, "msisdn", "left")
        .groupBy("nik")
        .agg(*aggregations)
        .selectExpr(
            "*", f"{first_match(exclusion_rules, otherwise='exported')} AS outcome"
        )
    )
