"""URL parsing and canonicalization as native column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    concat,
    concat_ws,
    greatest,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    transform,
    unhex,
    upper,
    when,
)

from carelake.llm.columns import ColumnOrName, ascii_lower, sanitize_text

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters, which only identify the traffic source.
_TRACKING_PARAM = r"(?i)^(utm_[a-z_]*|gclid|fbclid|msclkid|mc_cid|mc_eid)(=|\z)"
# Percent-encoded unreserved characters (letters, digits and `-._~`), safe to decode per RFC 3986.
_UNRESERVED_ESCAPE = r"(?i)^(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the raw path, from the host to `?` or `#`; empty if the URL is null or lacks `://`."""
    return _extract_url_part(url, 2)


def canonical_url(url: ColumnOrName) -> Column:
    """Canonicalize a URL to `host/path?query`, or return null if it has no host.

    Removes the scheme, user info, ports 80 and 443, fragment, tracking parameters, and empty or
    dot path segments. Sorts the remaining parameters and normalizes percent-encoding.
    """
    host = regexp_replace(extract_host(url), r"(?s)^.*@|\.?(:(80|443)?)?\z", "")
    raw_segments = F.filter(
        split(_normalize_percent_encoding(extract_path(url)), "/"),
        lambda s: ~s.isin("", "."),
    )
    resolved_segments = aggregate(
        raw_segments, array().cast("array<string>"), _apply_path_segment
    )
    segments = when(array_contains(raw_segments, ".."), resolved_segments).otherwise(
        raw_segments
    )
    parameters = F.filter(
        split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    path_and_query = concat_ws("?", array_join(segments, "/"), query)
    return concat(nullif(host, lit("")), lit("/"), path_and_query)


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return regexp_extract(sanitize_text(url), _HOST_PATH_QUERY, group)


def _apply_path_segment(folders: Column, segment: Column) -> Column:
    parent = F.slice(folders, 1, greatest(size(folders) - 1, lit(0)))
    return when(segment == "..", parent).otherwise(array_append(folders, segment))


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column, index: Column) -> Column:
        digits = left(part, lit(2))
        rest = substr(part, lit(3))
        return (
            when(index == 0, part)
            .when(
                digits.rlike(_UNRESERVED_ESCAPE),
                concat(unhex(digits).cast("string"), rest),
            )
            .when(digits.rlike(r"\p{XDigit}{2}"), concat(lit("%"), upper(digits), rest))
            .otherwise(concat(lit("%"), part))
        )

    return array_join(transform(split(text, "%"), normalize_escape), "")
