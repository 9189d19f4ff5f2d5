"""Prepare samples for delivery to the external provider.

The provider matches on the national id, so it stays in plaintext. The phone number is exported only
as a hash, and other columns only if they are on the allowlist below.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from samplekit.errors import DeliveryError
from samplekit.functions.identifiers import is_valid_nik, is_full_match
from samplekit.functions.sql import first_match, is_in, literal, named_columns, total
from samplekit.operators.joins import lookup_join
from samplekit.operators.profiles import value_counts
from samplekit.operators.pseudonyms import salted_hash, unsalted_hash
from samplekit.operators.rows import categories, collect_summary, collect_aggregates
from samplekit.plans.sample_quality import wave_checks
from samplekit.runs import Run, job
from samplekit.sources.outbox import Layout, Outbox
from samplekit.sources.scratch import materialise
from samplekit.sources.tables import Audit
from samplekit.sources.warehouse import UNNUMBERED_WAVE, Warehouse

# For trial runs only. A production hand-off must pass a secret salt.
PLACEHOLDER_SALT = "SALT_PLACEHOLDER"

# Allowlist of fields that may be shared externally, in the agreed order, with the purpose of each.
FIELD_PURPOSES = {
    "hash_msisdn": "salted hash of the phone number, to link answers back to lines",
    "nik": "national id in clear, the key on which the provider matches",
    "kabupaten": "district, for information",
    "province": "province, a stratum",
    "user_persona": "behavioural segment, a stratum",
    "age_bin": "age group, a stratum",
    "neighborhood_tier": "neighbourhood tier, for information",
    "neighborhood_tier_grouped": "neighbourhood tier group, a stratum",
    "ses_category": "socioeconomic class, a stratum",
}
DELIVERED_COLUMNS = tuple(FIELD_PURPOSES)
SHARED_COLUMNS = DELIVERED_COLUMNS[1:]
MATCHING_KEY = "nik"

_FORMAT_RULES = {
    "hash_msisdn": is_full_match("hash_msisdn", "[0-9a-f]{64}"),
    "hash_nik": is_full_match("hash_nik", "[0-9a-f]{64}"),
    "nik": is_valid_nik("nik"),
}


def delivery_layout(
    fields: Sequence[str] = SHARED_COLUMNS,
    headers: Sequence[str] = (),
    file_format: str = "csv",
    delimiter: str = ",",
) -> Layout:
    """Build a layout of the hashed number and approved ``fields``, with optional ``headers``."""
    columns = _approved_columns(fields)
    if MATCHING_KEY not in columns:
        raise ValueError(f"the provider cannot match without {MATCHING_KEY}")
    if headers and len(set(headers)) != len(columns):
        raise ValueError(f"one distinct header is needed for each of {columns}")
    return Layout(columns, dict(zip(columns, headers)), file_format, delimiter)


def _approved_columns(fields: Sequence[str]) -> tuple[str, ...]:
    if disallowed_fields := sorted(set(fields) - set(SHARED_COLUMNS)):
        raise ValueError(f"{disallowed_fields} may not be shared")
    return ("hash_msisdn", *dict.fromkeys(fields))


def pseudonymise_sample(
    run: Run, sample: DataFrame, salt: str, *leading_columns: str
) -> DataFrame:
    """Select ``leading_columns``, the salted hash of ``msisdn`` and the allowlisted columns."""
    if salt == PLACEHOLDER_SALT:
        run.record(
            "trial_salt",
            warn=True,
            advice="pass a secret salt before sharing this output",
        )
    return sample.select(
        *leading_columns, salted_hash(run.spark, "msisdn", salt), *SHARED_COLUMNS
    )


def reads_back_as(expected: DataFrame) -> Audit:
    """Return an audit that checks files for valid ids and exactly the expected columns and rows."""

    def compute_fingerprint(df: DataFrame) -> dict:
        row_hash = f"xxhash64(to_json(struct({', '.join(expected.columns)})))"
        rules = (
            rule for column, rule in _FORMAT_RULES.items() if column in expected.columns
        )
        is_valid = " AND ".join(["true", *rules])
        return collect_aggregates(
            df,
            n_rows="count(*)",
            n_usable=f"count_if({is_valid})",
            checksum=total(f"CAST({row_hash} AS DECIMAL(28, 0))"),
        )

    def audit(actual: DataFrame) -> None:
        if actual.columns != expected.columns:
            raise DeliveryError(f"{actual.columns} are not the agreed columns")
        actual_fingerprint = compute_fingerprint(actual)
        if actual_fingerprint["n_usable"] != actual_fingerprint["n_rows"]:
            raise DeliveryError("the files hold malformed hashes or national ids")
        if actual_fingerprint != compute_fingerprint(expected):
            raise DeliveryError("the files do not hold this sample under this salt")

    return audit


@job
def external_handoff(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_path: str | None = None,
    salt: str = PLACEHOLDER_SALT,
    fields: Sequence[str] = SHARED_COLUMNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``sample_external`` with all sample rows, using salted hashes for phone numbers.

    Use ``fields`` to restrict the other columns when the privacy review approves only a subset.
    """
    columns = _approved_columns(fields)
    run = Run(spark, "external_handoff", output_dir)
    sample = Warehouse(spark, data_dir).sample(sample_path)
    export_df = pseudonymise_sample(run, sample, salt).select(*columns)
    published = run.publish("sample_external", export_df)
    run.record("handed_off", fields=published.columns)
    return published


def select_identifiers(sample: DataFrame, *, salt: str | None) -> DataFrame:
    """Return distinct pairs of hashed number and valid id. Pass ``salt=None`` to skip salting."""
    pairs = sample.filter(is_valid_nik("nik")).select("msisdn", "nik").distinct()
    if salt is None:
        return pairs.select(unsalted_hash("msisdn"), "nik")
    return pairs.select(salted_hash(sample.sparkSession, "msisdn", salt), "nik")


@job
def minimal_handoff(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_path: str | None = None,
    salt: str | None = None,
    unsalted: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``sample_minimal`` with only national ids and hashed phone numbers.

    Requires either a ``salt`` or, if the receiving system accepts nothing else, an explicit
    ``unsalted=True``. Anyone can reverse unsalted hashes by brute-forcing all phone numbers.
    """
    if unsalted != (salt is None):
        raise ValueError("pass either a salt or unsalted=True")
    run = Run(spark, "minimal_handoff", output_dir)
    sample = Warehouse(spark, data_dir).sample(sample_path)
    published = run.publish("sample_minimal", select_identifiers(sample, salt=salt))
    run.record(
        "handed_off",
        warn=salt is None,
        fields=published.columns,
        salted=salt is not None,
    )
    return published


@job
def unsalted_handoff(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run ``minimal_handoff`` with UNSALTED, and therefore reversible, hashes as a fallback."""
    return minimal_handoff(
        spark, data_dir, sample_path=sample_path, unsalted=True, output_dir=output_dir
    )


@job
def provider_file_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_path: str | None = None,
    new_wave: int = UNNUMBERED_WAVE,
    salt: str = PLACEHOLDER_SALT,
    fields: Sequence[str] = SHARED_COLUMNS,
    headers: Sequence[str] = (),
    file_format: str = "csv",
    delimiter: str = ",",
    only_passing_waves: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each wave as pseudonymised files under ``delivery``, and return them as read back.

    The files contain the hashed number and the approved ``fields``, with the provider's ``headers``
    if given. Rows with a missing or invalid national id, and lines with conflicting rows in a wave,
    are quarantined in ``held_back``. With ``only_passing_waves``, so are whole waves that fail
    quality control. Files are published to ``delivery`` only after an integrity check, overwriting
    that wave's earlier files. A new sample at ``sample_path`` is delivered as wave ``new_wave``.
    """
    layout = delivery_layout(fields, headers, file_format, delimiter)
    run = Run(spark, "provider_file_delivery", output_dir)
    sample = Warehouse(spark, data_dir).sample(sample_path, new_wave)
    failed_waves = []
    if only_passing_waves:
        failed_waves = categories(wave_checks(sample).filter("NOT passed"), "wave")
    return deliver_waves(run, sample, salt, layout, failed_waves)


def deliver_waves(
    run: Run,
    sample: DataFrame,
    salt: str,
    layout: Layout,
    failed_waves: Sequence[int] = (),
) -> DataFrame:
    """Deliver each wave's valid rows, quarantine the rest, and read the whole delivery back."""
    flagged_rows = materialise(_with_exclusion_reason(sample, failed_waves))
    counts = named_columns(
        n_delivered="count_if(reason IS NULL)", n_held_back="count(reason)"
    )
    wave_summaries = collect_summary(flagged_rows.groupBy("wave").agg(*counts))
    wave_numbers = [summary["wave"] for summary in wave_summaries]

    quarantine_table = run.table("held_back", partition_by="wave")
    quarantine_table.replace_partitions(
        flagged_rows.filter("reason IS NOT NULL"), values=wave_numbers
    )
    export_df = pseudonymise_sample(
        run, flagged_rows.filter("reason IS NULL"), salt, "wave"
    )
    export_df = export_df.select("wave", *layout.columns)
    outbox = Outbox(run, layout)
    outbox.deliver(export_df, reads_back_as(export_df), wave_numbers)
    run.record(
        "delivered", waves=wave_summaries, fields=layout.columns, folders=outbox.folders
    )
    return outbox.read(export_df)


@job
def delivery_specification(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_path: str | None = None,
    fields: Sequence[str] = SHARED_COLUMNS,
) -> DataFrame:
    """Build a data dictionary for the provider, with per-wave statistics for each plaintext field.

    The statistics cover the rows that would be delivered and expose no field values, so they can be
    sent ahead of the files.
    """
    flagged_rows = _with_exclusion_reason(
        Warehouse(spark, data_dir).sample(sample_path), failed_waves=[]
    )
    field_stats = named_columns(
        n_rows="sum(n)",
        n_null=total("n", "value IS NULL"),
        n_values="count(value)",
        max_length="max(length(value))",
        needs_quoting=r"""count_if(value RLIKE '[",\r\n]') > 0""",
    )
    fields = delivery_layout(fields).columns[1:]
    definitions = {
        FIELD_PURPOSES[name]: f"field_name = {literal(name)}" for name in fields
    }
    is_matching_key = f"field_name = {literal(MATCHING_KEY)}"
    field_metadata = named_columns(
        definition=first_match(definitions), matching_key=is_matching_key
    )
    return (
        value_counts(flagged_rows.filter("reason IS NULL"), fields, ["wave"])
        .withColumnRenamed("dimension", "field_name")
        .groupBy("wave", "field_name")
        .agg(*field_stats)
        .select("*", *field_metadata)
    )


def _with_exclusion_reason(sample: DataFrame, failed_waves: Sequence[int]) -> DataFrame:
    keys = ["wave", "msisdn"]
    rows = sample.select(*keys, *SHARED_COLUMNS).distinct()
    variant_counts = (
        rows.filter(is_valid_nik("nik"))
        .groupBy(*keys)
        .agg(*named_columns(variants="count(*)"))
    )
    rows = lookup_join(
        rows,
        variant_counts.filter("variants > 1"),
        keys,
        "left",
        spread_by=", ".join(SHARED_COLUMNS),
    )
    exclusion_rules = {
        "missing_nik": "nik IS NULL",
        "invalid_nik": f"NOT {is_valid_nik('nik')}",
        "conflicting_rows": "variants > 1",
        "wave_failed_qc": is_in("wave", failed_waves),
    }
    return rows.selectExpr(
        *keys, *SHARED_COLUMNS, f"{first_match(exclusion_rules)} AS reason"
    )
