"""Resolve a web archive's "not modified" revisit records to their original responses.

A crawler that receives a 304 stores no payload. The content comes from the latest preceding full
response for the same URL, provided that the validators match, and its headers are updated as a
cache would do under RFC 9111. Payloads are never shuffled during resolution.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from samplekit.functions.sql import first_match, is_in, named_columns
from samplekit.llm.ordering import PRECEDING_ROWS_FRAME, range_partition
from samplekit.llm.urls import canonical_url
from samplekit.operators.joins import lookup_join
from samplekit.sources.scratch import materialise

# Hop-by-hop headers and headers that describe the stored payload. A 304 must not replace them.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_IS_FULL_RESPONSE = "record_type = 'response' AND status = 200 AND truncated IS NULL"
_IS_REVISIT = (
    "record_type = 'revisit' AND (status = 304 OR profile LIKE '%/server-not-modified')"
)
_PAYLOAD_EXPR = "coalesce(payload, X'')"
_SORT_COLUMNS = [
    "canonical_url",
    "captured_at",
    "is_revisit",
    "record_id",
    "payload_sha256",
]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the parsed WARC records, with its ``outcome``.

    - ``resolved``: the ETags match or, if either side has none, the Last-Modified values do.
      A weak ETag in the revisit also matches its strong form; a strong ETag only matches itself.
    - ``unverified``: an original exists, but no validator is present on both sides.
    - ``validator_mismatch``: the page changed in between, and that version is not in the archive.
    - ``no_original``: there is no preceding untruncated 200 response, or the URL or date is null or
      unparseable.

    The first two include the original's payload digest and size, and the merged ``headers``. A
    response with the same timestamp counts as preceding, with ties broken by the largest record id.
    Duplicate rows are preserved. Null headers and payloads are treated as empty, and payloads of
    any size are hashed in full. Other columns are ignored, and empty input produces empty output.
    """
    captures = records.filter(f"({_IS_FULL_RESPONSE}) OR ({_IS_REVISIT})").selectExpr(
        "record_id",
        f"{canonical_url('url')} AS canonical_url",
        "captured_at",
        "record_type = 'revisit' AS is_revisit",
        "coalesce(headers, array()) AS headers",
        f"unhex(sha2({_PAYLOAD_EXPR}, 256)) AS payload_sha256",
        f"bigint(length({_PAYLOAD_EXPR})) AS payload_bytes",
    )
    is_usable = "is_revisit OR canonical_url IS NOT NULL AND captured_at IS NOT NULL"
    with_originals = _with_latest_original(materialise(captures).filter(is_usable))
    connection = _header_value("headers", "connection")
    with_validators = with_originals.select(
        "*",
        *named_columns(
            new_tag=_header_value("headers", "etag"),
            old_tag=_header_value("original.headers", "etag"),
            same_date=" = ".join(
                _header_value(side, "last-modified")
                for side in ("headers", "original.headers")
            ),
            hop_by_hop=rf"split(lower(coalesce({connection}, '')), '[\\s,]+')",
        ),
    )
    validators_match = "coalesce(new_tag IN (old_tag, 'W/' || old_tag), same_date)"
    outcome = first_match(
        {
            "no_original": "original IS NULL",
            "resolved": validators_match,
            "unverified": f"{validators_match} IS NULL",
        },
        "validator_mismatch",
    )
    is_protected = (
        f"{is_in('h.name', PROTECTED_HEADERS)} OR array_contains(hop_by_hop, h.name)"
    )
    classified = with_validators.select(
        "*",
        *named_columns(
            outcome=outcome, updates=f"filter(headers, h -> NOT ({is_protected}))"
        ),
    )
    unchanged_headers = (
        "filter(original.headers, h -> NOT array_contains(updates.name, h.name))"
    )
    restored_columns = {
        "payload_sha256": "lower(hex(original.payload_sha256))",
        "payload_bytes": "original.payload_bytes",
        "headers": f"concat({unchanged_headers}, updates)",
    }
    is_restored = is_in("outcome", ["resolved", "unverified"])
    return classified.selectExpr(
        "record_id",
        "canonical_url",
        "captured_at",
        "outcome",
        "original.record_id AS original_id",
        "original.captured_at AS original_captured_at",
        *(
            f"if({is_restored}, {value}, NULL) AS {name}"
            for name, value in restored_columns.items()
        ),
    )


def with_payloads(revisits: DataFrame, records: DataFrame) -> DataFrame:
    """Add each resolved revisit's ``payload``; it is null for the others.

    Rows with a widely shared payload, or with none, are distributed across tasks to avoid skew.
    """
    join_keys = ["payload_sha256"]
    payloads = records.filter(_IS_FULL_RESPONSE).selectExpr(
        "record_id",
        f"sha2({_PAYLOAD_EXPR}, 256) AS payload_sha256",
        f"{_PAYLOAD_EXPR} AS payload",
    )
    revisits = materialise(revisits)
    required_digests = revisits.select(*join_keys).distinct()
    matched_payloads = lookup_join(
        payloads, required_digests, join_keys, "left_semi", spread_by="record_id"
    )
    distinct_payloads = matched_payloads.drop("record_id").dropDuplicates(join_keys)
    restored = lookup_join(
        revisits, distinct_payloads, join_keys, "left", spread_by="record_id"
    )
    return restored.select(*revisits.columns, "payload")


def _header_value(headers: str, name: str) -> str:
    return f"get(filter({headers}, h -> h.name = '{name}'), 0).value"


def _with_latest_original(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest preceding response, as the nullable struct ``original``.

    Captures are range-partitioned by URL and time, so a frequently crawled URL spans many tasks.
    Only the last response of each partition is carried forward to later partitions.
    """
    partitioned = range_partition(captures, _SORT_COLUMNS)
    fields = ", ".join([*_SORT_COLUMNS, "payload_bytes", "headers"])
    response = f"if(is_revisit, NULL, struct({fields}))"
    last_responses = partitioned.groupBy("part").agg(
        *named_columns(response=f"max({response})")
    )
    carried_forward = last_responses.selectExpr(
        "part",
        f"last(response, true) OVER (ORDER BY part {PRECEDING_ROWS_FRAME}) AS inherited",
    )
    window = f"OVER (PARTITION BY part ORDER BY {', '.join(_SORT_COLUMNS)} {PRECEDING_ROWS_FRAME})"
    revisits = partitioned.selectExpr(
        "*", f"last({response}, true) {window} AS own"
    ).filter("is_revisit")
    latest = "coalesce(own, inherited)"
    return revisits.join(broadcast(carried_forward), "part").selectExpr(
        *captures.columns,
        f"if({latest}.canonical_url = canonical_url, {latest}, NULL) AS original",
    )
