"""Expressions that map raw profile fields to the categories used for stratified sampling."""

from collections.abc import Iterable, Mapping, Sequence

from samplekit.functions.sql import first_match, is_in, literal

# Inclusive lower bound of each age bin; the lowest bin is open-ended.
AGE_BINS = {"<18": None, "18-24": 18, "25-34": 25, "35-44": 35, "45-54": 45, "55+": 55}

# The five neighbourhood tiers, rolled up into the three groups used for quotas.
TIER_GROUPS = {
    "High": ("Upper High", "Lower High"),
    "Med": ("Upper Med", "Lower Med"),
    "Low": ("Low",),
}
TIERS = tuple(tier for tiers in TIER_GROUPS.values() for tier in tiers)

CATCH_ALL_PERSONA = "Others"

DEMOGRAPHICS = (
    "province",
    "user_persona",
    "age_bin",
    "neighborhood_tier_grouped",
    "ses_category",
)
STRATUM_COLUMNS = ("brand", *DEMOGRAPHICS)


def first_element(array: str) -> str:
    """Return the first element of an array, or null if the array is null or empty."""
    return f"get({array}, 0)"


def first_element_excluding(array: str, excluded_value: str) -> str:
    """Return the first element that is neither null nor ``excluded_value``."""
    return first_element(
        f"array_except({array}, array({literal(excluded_value)}, NULL))"
    )


def bin_label(value: str, bins: Mapping[str, int | None]) -> str:
    """Return a value's bin label. ``bins`` maps labels to lower bounds in ascending order."""
    return first_match(
        {
            label: (
                f"{value} IS NOT NULL"
                if lower_bound is None
                else f"{value} >= {lower_bound}"
            )
            for label, lower_bound in reversed(list(bins.items()))
        }
    )


def group_label(value: str, groups: Mapping[str, Sequence[str]]) -> str:
    """Return the name of the group containing the value, or null if there is none."""
    return first_match(
        {name: is_in(value, members) for name, members in groups.items()}
    )


def geohash_cell(geohash: str) -> str:
    """Truncate a geohash to precision 6 (about 1 km), the granularity of neighbourhood tiers."""
    return f"left({geohash}, 6)"


def all_not_null(columns: Iterable[str]) -> str:
    """Check whether all of the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def stratum_key(columns: Sequence[str] = STRATUM_COLUMNS) -> str:
    """Concatenate the columns into a stratum key, which is null if any column is null."""
    return "concat(" + ", '||', ".join(columns) + ")"


def get_stratum_columns(stratify_by: Iterable[str]) -> tuple[str, ...]:
    """Validate the stratum columns and return them in canonical order, always including brand."""
    if unknown := sorted(set(stratify_by) - set(STRATUM_COLUMNS)):
        raise ValueError(
            f"{unknown} are not among the stratum columns {STRATUM_COLUMNS}"
        )
    return tuple(
        column for column in STRATUM_COLUMNS if column in ("brand", *stratify_by)
    )


def is_blank(text: str) -> str:
    """Check whether a string is null, empty or only spaces."""
    return f"({text} IS NULL OR trim({text}) = '')"
