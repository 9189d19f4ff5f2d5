"""Declared schemas of the source tables."""

_IDENTITY = {"dt_id": "date", "msisdn": "string", "nik": "string"}

SCHEMAS = {
    "identity_a": _IDENTITY,
    "identity_b": _IDENTITY,
    "subscriber_profile": {
        "msisdn": "string",
        "kabupaten": "array<string>",
        "province": "array<string>",
        "user_persona": "array<string>",
        "age": "int",
        "neighborhood_tier": "string",
        "geohash": "string",
        "partition_month": "date",
    },
    "subscriber_ses": {"msisdn": "string", "cat": "string", "partition_month": "date"},
    "geohash_tier": {"geohash_6": "string", "neighborhood_tier": "string"},
    "subscriber_accounts": {
        "msisdn": "string",
        "activated_on": "date",
        "line_status": "string",
        "plan_type": "string",
        "device_segment": "string",
        "sharing_restricted": "boolean",
    },
    "usage_events": {
        "event_id": "bigint",
        "msisdn": "string",
        "event_ts": "timestamp",
        "received_ts": "timestamp",
        "event_type": "string",
        "amount": "bigint",
        "volume_kb": "bigint",
        "bundle_tier": "int",
        "country": "string",
        "note": "string",
    },
    "stored_sample": {
        "msisdn": "string",
        "nik": "string",
        "brand": "string",
        "kabupaten": "string",
        "province": "string",
        "user_persona": "string",
        "age_bin": "string",
        "neighborhood_tier": "string",
        "neighborhood_tier_grouped": "string",
        "ses_category": "string",
        "wave": "int",
        "submitted_on": "date",
    },
    "provider_returns": {
        "return_id": "bigint",
        "nik": "string",
        "tax_year": "int",
        "match_status": "string",
        "annual_income": "bigint",
        "received_ts": "timestamp",
    },
    "provider_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "received_ts": "timestamp",
        "raw_line": "string",
    },
    "quota_targets": {
        "age_bin": "string",
        "ses_category": "string",
        "target_weight": "int",
        "expected_match_pct": "int",
    },
}

# Each brand registers its subscriber lines in a separate table.
IDENTITY_BRANDS = {"identity_a": "brand_a", "identity_b": "brand_b"}

# Snapshot date column of each snapshot source.
SNAPSHOT_DATES = {
    "identity_a": "dt_id",
    "identity_b": "dt_id",
    "subscriber_profile": "partition_month",
    "subscriber_ses": "partition_month",
}


def ddl(table: str) -> str:
    """Return a source table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )
