"""SQL expressions for parsing and canonicalising URLs."""

from samplekit.functions.sql import literal

# Captures scheme, host, port, path and query, skipping any userinfo and fragment.
_URL_PATTERN = literal(
    r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::(\d*))?"
    r"([^?#]*)(?:\?([^#]*))?"
)
# Matches the registered domain, allowing for country-code second-level domains (example.co.uk).
_DOMAIN_PATTERN = literal(
    r"([^.]+(?:\.(?:ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}|\.[^.]+)?)$"
)
# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = literal(r"^(?i)(utm_\w+|fbclid|gclid|msclkid)(=|$)|^$")
# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = literal(
    r"^(?i)%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
)
_PERCENT_ESCAPE_PATTERN = literal(r"^(?i)%[0-9a-f]{2}")
_TRAILING_DOT_SEGMENT_PATTERN = literal(r"/\.\.?$")


def extract_host(url: str) -> str:
    """Extract the lowercase host, or null if the URL has none."""
    return f"nullif(lower(trim(TRAILING '.' FROM {_extract_url_part(url, 2)})), '')"


def registered_domain(host: str) -> str:
    """Strip subdomains from the host. IPv4 addresses are returned unchanged."""
    return f"if({host} RLIKE '^[0-9.]+$', {host}, regexp_extract({host}, {_DOMAIN_PATTERN}))"


def canonical_url(url: str) -> str:
    """Return the canonical form of a URL, or null if it has no host.

    Drops the scheme, userinfo, ``www.``, default port, fragment and tracking parameters, and
    sorts the remaining parameters. Path case is preserved. Percent-encoding and the dot segments
    ``.`` and ``..`` are normalised per RFC 3986.
    """
    host = rf"regexp_replace({extract_host(url)}, '^www\\.', '')"
    scheme_and_port = (
        f"concat(lower({_extract_url_part(url, 1)}), ':', {_extract_url_part(url, 3)})"
    )
    port = (
        f"regexp_replace({scheme_and_port}, '^(http:80$|https:443$|[^:]*:$|[^:]*)', '')"
    )
    path, unfiltered_query = (
        _normalise_percent_encoding(f"trim({_extract_url_part(url, group_index)})")
        for group_index in (4, 5)
    )
    parameters = f"filter(split({unfiltered_query}, '&'), pair -> pair NOT RLIKE {_TRACKING_PARAM_PATTERN})"
    query = (
        f"coalesce('?' || nullif(array_join(sort_array({parameters}), '&'), ''), '')"
    )
    return f"concat({host}, {port}, {_remove_dot_segments(path)}, {query})"


def _normalise_percent_encoding(text: str) -> str:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""
    normalised_prefix = f"""CASE
        WHEN piece RLIKE {_UNRESERVED_ESCAPE_PATTERN} THEN string(unhex(substr(piece, 2, 2)))
        WHEN piece RLIKE {_PERCENT_ESCAPE_PATTERN} THEN upper(left(piece, 3))
        ELSE left(piece, 3)
    END"""
    pieces = f"transform(split({text}, '(?=%)'), piece -> {normalised_prefix} || substr(piece, 4))"
    return f"array_join({pieces}, '')"


def _remove_dot_segments(path: str) -> str:
    """Resolve dot segments to an absolute path. ``..`` cannot traverse above the root."""
    relative_path = f"regexp_replace(regexp_replace({path}, {_TRAILING_DOT_SEGMENT_PATTERN}, '$0/'), '^/', '')"
    return f"""aggregate(split({relative_path}, '/'), '', (walked, segment) -> CASE segment
        WHEN '.' THEN walked
        WHEN '..' THEN regexp_replace(walked, '/[^/]*$', '')
        ELSE walked || '/' || segment
    END)"""


def _extract_url_part(url: str, group_index: int) -> str:
    return f"regexp_extract({url}, {_URL_PATTERN}, {group_index})"
