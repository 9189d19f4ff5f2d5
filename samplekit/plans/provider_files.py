"""Parse the provider's follow-up files, link their records to MSISDNs and upsert labels.

Each job reads the ``provider_lines`` table, or the text files in ``inbox`` if it is given.
"""

from pyspark.sql import DataFrame, SparkSession

from samplekit.functions.dates import utc_month
from samplekit.functions.identifiers import is_sixteen_digits, is_full_match
from samplekit.functions.sql import first_match, literal, named_columns, explode_records
from samplekit.operators.joins import lookup_join
from samplekit.operators.pseudonyms import salted_hash
from samplekit.operators.rows import category_counts, collect_summary
from samplekit.plans.labels import LABEL_KEY, build_labels, returned_labels
from samplekit.runs import Run, job
from samplekit.sources.scratch import materialise
from samplekit.sources.tables import StoredTable
from samplekit.sources.warehouse import Warehouse

# Trial salt used for the hashes submitted in the pilot.
PILOT_SALT = "pilot-salt"

LINE_FIELDS = ("hash_msisdn", "nik", "tax_year", "annual_income", "remark")
_RECORD_COLUMNS = LINE_FIELDS[:-1]
_LINE_KEY = ["line_id", "file_name"]
_LABEL_COLUMNS = (*LABEL_KEY, "annual_income", "received_ts")
_AS_STARTING_LABEL = (*_LABEL_COLUMNS, "bigint(NULL) AS line_id", "true AS at_start")
_AS_CHANGE = (*_LABEL_COLUMNS, "line_id", "false AS at_start")

IS_HEADER = "hash_msisdn = 'hash_msisdn'"


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into ``fields`` and add the first four as trimmed, unvalidated columns."""
    text = (
        r"if(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line)"
    )
    fields = {
        name: f"trim(get(fields, {index}))"
        for index, name in enumerate(_RECORD_COLUMNS)
    }
    split_lines = lines.selectExpr("*", f"split({text}, '[|]') AS fields")
    # Use a generator so that Spark does not inline the split into every downstream filter.
    return split_lines.select("*", explode_records([fields]))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and blanks, add a validation ``status`` and cast the fields of ``ok`` lines."""
    failure_conditions = {
        "bad_field_count": f"size(fields) <> {len(LINE_FIELDS)}",
        "bad_hash": f"NOT {is_full_match('hash_msisdn', '[0-9a-fA-F]{64}')}",
        "bad_nik": f"NOT {is_sixteen_digits('nik')}",
        "bad_year": f"NOT {is_full_match('tax_year', '[0-9]{4}')}",
        "bad_income": f"NOT {is_full_match('annual_income', '[0-9]{0,15}')}",
    }
    typed_fields = {
        "hash_msisdn": "lower(hash_msisdn)",
        "nik": "nik",
        "tax_year": "try_cast(tax_year AS INT)",
        "annual_income": "try_cast(annual_income AS BIGINT)",
    }
    return (
        with_fields(lines)
        .filter(f"NOT ({IS_HEADER} OR size(fields) = 1 AND hash_msisdn = '')")
        .selectExpr("*", f"{first_match(failure_conditions, otherwise='ok')} AS status")
        .selectExpr(
            *lines.columns,
            "status",
            *(
                f"if(status = 'ok', {expr}, NULL) AS {name}"
                for name, expr in typed_fields.items()
            ),
        )
    )


def _read_accepted_records(warehouse: Warehouse, inbox: str | None) -> DataFrame:
    return (
        parse_lines(warehouse.provider_lines(inbox))
        .filter("status = 'ok'")
        .drop("raw_line")
    )


@job
def provider_return_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse the provider's files into ``records`` and write malformed lines to ``quarantine``.

    Malformed lines never fail the job, and previously ingested lines are skipped. Returns the
    status of every stored line.
    """
    run = Run(spark, "provider_return_ingest", output_dir)
    parsed = parse_lines(Warehouse(spark, data_dir).provider_lines(inbox))
    valid_lines = parsed.filter("status = 'ok'").drop("raw_line")
    invalid_lines = parsed.filter("status <> 'ok'").drop(*_RECORD_COLUMNS)
    records = _append_new_lines(run.table("records"), valid_lines)
    quarantine = _append_new_lines(run.table("quarantine"), invalid_lines)
    stored = records.unionByName(quarantine, allowMissingColumns=True)
    run.record("ingested", lines=category_counts(stored, "status"))
    return stored.select(*_LINE_KEY, "status", *_RECORD_COLUMNS)


def _append_new_lines(table: StoredTable, lines: DataFrame) -> DataFrame:
    if table.exists:
        lines = lines.join(table.read(), _LINE_KEY, "left_anti")
    return table.append(lines).read()


@job
def label_table_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert late responses, corrections and withdrawals into the ``labels`` table.

    Files are batched into deliveries by arrival month, and each delivery is committed separately.
    A delivery is skipped only if its file names and contents are unchanged since its last merge.
    The latest record takes precedence and withdrawals remain as tombstones (rows without an
    income), so the merge is idempotent and order-independent. Other jobs read the table when it is
    passed as ``labels_path``.
    """
    run = Run(spark, "label_table_upsert", output_dir)
    warehouse = Warehouse(spark, data_dir)
    table = run.table("labels")
    if not table.exists:
        table.replace(returned_labels(warehouse).selectExpr(*_AS_STARTING_LABEL))

    month = f"string({utc_month('received_ts')}) AS delivery"
    records = _read_accepted_records(warehouse, inbox).selectExpr(
        *_AS_CHANGE, "file_name", month
    )
    records = materialise(records)
    checksum = f"sum(CAST(xxhash64({', '.join(records.columns)}) AS DECIMAL(28, 0)))"
    fingerprint = named_columns(content=f"concat(count(*), '/', {checksum})")
    deliveries = collect_summary(records.groupBy("delivery").agg(*fingerprint))
    for delivery in sorted(deliveries, key=lambda delivery: delivery["delivery"]):
        name = delivery["delivery"]
        merged = table.notes.get("deliveries", {})
        if merged.get(name) != delivery["content"]:
            changes = records.filter(f"delivery = {literal(name)}").drop(
                "file_name", "delivery"
            )
            metadata = {"deliveries": {**merged, name: delivery["content"]}}
            table.replace(
                _get_latest_records(table.read().unionByName(changes)), notes=metadata
            )
            run.record("merged", delivery=name)

    outcome = first_match(
        {"kept": "line_id IS NULL", "updated": "at_start"}, otherwise="inserted"
    )
    active_labels = table.read().filter("annual_income > 0")
    return active_labels.selectExpr(*_LABEL_COLUMNS, f"{outcome} AS outcome")


def build_corrected_labels(responses: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the labels that ``label_table_upsert`` would produce from these responses and lines."""
    changes = parse_lines(lines).filter("status = 'ok'").selectExpr(*_AS_CHANGE)
    records = (
        build_labels(responses).selectExpr(*_AS_STARTING_LABEL).unionByName(changes)
    )
    return (
        _get_latest_records(records).filter("annual_income > 0").select(*_LABEL_COLUMNS)
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    # Initial labels have a null line_id, which sorts first, so file records win timestamp ties.
    aggs = named_columns(
        newest="max(struct(received_ts, line_id, annual_income))",
        at_start="bool_or(at_start)",
    )
    return (
        records.groupBy(*LABEL_KEY)
        .agg(*aggs)
        .selectExpr(*LABEL_KEY, "newest.*", "at_start")
    )


@job
def pseudonym_relink(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    salt: str = PILOT_SALT,
    history_path: str | None = None,
) -> DataFrame:
    """Resolve each returned hash to its MSISDN, using the salt it was submitted with.

    ``nik_differs`` flags a response whose NIK was never submitted with that MSISDN.
    """
    warehouse = Warehouse(spark, data_dir, history_path=history_path)
    records = _read_accepted_records(warehouse, inbox)
    responses = materialise(records.select("line_id", "nik", "hash_msisdn"))
    hash_lookup = (
        warehouse.read("subscriber_accounts")
        .select("msisdn", salted_hash(spark, "msisdn", salt))
        .join(responses.select("hash_msisdn").distinct(), "hash_msisdn")
    )
    submitted = (
        warehouse.sample()
        .groupBy("msisdn", "nik")
        .agg(*named_columns(wave="max(wave)"))
    )
    responses = lookup_join(
        responses, hash_lookup, ["hash_msisdn"], "left", spread_by="line_id"
    )
    responses = lookup_join(
        responses, submitted, ["msisdn", "nik"], "left", spread_by="line_id"
    )
    status_conditions = {"unknown_hash": "msisdn IS NULL", "linked": "wave IS NOT NULL"}
    link_status = (
        f"{first_match(status_conditions, otherwise='nik_differs')} AS link_status"
    )
    return responses.selectExpr("line_id", "nik", "msisdn", link_status, "wave")
