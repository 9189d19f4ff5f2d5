"""Validation and parsing of phone numbers (``msisdn``) and national ids (``nik``).

Values are validated without trimming or normalisation because the provider uses exact matching.
"""

from samplekit.functions.sql import first_match, literal

# Phone number prefixes assigned to each brand.
BRAND_PREFIXES = {
    "brand_a": ("62814", "62815", "62816", "62855", "62856", "62857", "62858"),
    "brand_b": ("62895", "62896", "62897", "62898", "62899"),
}

# NIK format: area (6 digits), birth day (2, plus 40 for women), month (2), year (2), serial (4).
NIK_PATTERN = (
    "[0-9]{6}(0[1-9]|[12][0-9]|3[01]|4[1-9]|[56][0-9]|7[01])(0[1-9]|1[0-2])[0-9]{6}"
)
FEMALE_DAY_OFFSET = 40
# Two-digit birth years up to and including this value are interpreted as 20xx.
BIRTH_YEAR_PIVOT = 25

MSISDN_PATTERN = "62[0-9]{8,13}"


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches. Avoids ``$``, which accepts a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def is_valid_nik(nik: str) -> str:
    """Check whether a national id is well formed. Impossible dates such as 31 February pass."""
    return is_full_match(nik, NIK_PATTERN)


def is_sixteen_digits(nik: str) -> str:
    """Check for exactly 16 digits, the looser validation used for ids returned by the provider."""
    return is_full_match(nik, "[0-9]{16}")


def nik_validation_status(nik: str) -> str:
    """Return a national id's first validation failure reason, or ``valid``."""
    day = f"try_cast(substr({nik}, 7, 2) AS INT)"
    month = f"try_cast(substr({nik}, 9, 2) AS INT)"
    failure_conditions = {
        "missing": f"{nik} IS NULL OR {nik} = ''",
        "bad_length": f"length({nik}) <> 16",
        "not_digits": f"NOT {is_sixteen_digits(nik)}",
        "bad_day": f"NOT ({day} BETWEEN 1 AND 31 OR {day} BETWEEN 41 AND 71)",
        "bad_month": f"{month} NOT BETWEEN 1 AND 12",
    }
    return first_match(failure_conditions, otherwise="valid")


def nik_sex(nik: str) -> str:
    """Extract the sex (``F`` or ``M``) from a valid national id."""
    return f"if(int(substr({nik}, 7, 2)) > {FEMALE_DAY_OFFSET}, 'F', 'M')"


def nik_birth_date(nik: str) -> str:
    """Extract the birth date from a valid national id, or null if the date does not exist."""
    day = f"int(substr({nik}, 7, 2)) % {FEMALE_DAY_OFFSET}"
    short_year = f"int(substr({nik}, 11, 2))"
    year = f"{short_year} + if({short_year} <= {BIRTH_YEAR_PIVOT}, 2000, 1900)"
    return f"try_cast(concat_ws('-', string({year}), substr({nik}, 9, 2), string({day})) AS DATE)"


def is_usable_msisdn(msisdn: str) -> str:
    """Check whether a phone number is in digits-only international format."""
    return is_full_match(msisdn, MSISDN_PATTERN)


def has_brand_prefix(msisdn: str, brand: str) -> str:
    """Check whether a number has one of the brand's prefixes. Supports Parquet filter pushdown."""
    predicates = (
        f"startswith({msisdn}, {literal(prefix)})" for prefix in BRAND_PREFIXES[brand]
    )
    return f"({' OR '.join(predicates)})"


def msisdn_brand(msisdn: str) -> str:
    """Return the brand for a phone number's prefix, or null if the prefix is unknown."""
    return first_match(
        {brand: has_brand_prefix(msisdn, brand) for brand in BRAND_PREFIXES}
    )


def msisdn_prefix(msisdn: str) -> str:
    """Return the five-digit prefix that identifies a phone number's brand."""
    return f"left({msisdn}, 5)"
