"""URL canonicalization: map equivalent URLs to a single normalized form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    substr,
    transform,
    unhex,
    upper,
    when,
)

# Patterns for the scheme, host and port, path and query (RFC 3986). Archives may wrap a URL in angle brackets.
ORIGIN = r"\A[\s<]*+([A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#>\s]*+)"
PATH = ORIGIN + r"([^?#>]*+)"
QUERY = r"\A[^?#]*+\?([^#>]*+)"
DEFAULT_PORT = r"\A(http://.*):80\z|\A(https://.*):443\z"
TRACKING_PARAMETER = r"(?i)\A(utm_[a-z]+|gclid|fbclid)(=|\z)"
ESCAPED_UNRESERVED = r"(?i)\A%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def canonical_url(url: Column) -> Column:
    """Normalize a URL per RFC 3986, drop userinfo, fragment and tracking parameters, and sort the other parameters.

    Differences in scheme, leading www, path case and trailing slash are preserved. Returns null if there is no host.
    """
    scheme, host = (regexp_extract(url, ORIGIN, group) for group in (1, 2))
    origin = regexp_replace(
        lower(concat(scheme, nullif(host, lit("")))), DEFAULT_PORT, "$1$2"
    )
    path = _remove_dot_segments(
        _normalize_percent_encoding(rtrim(regexp_extract(url, PATH, 3)))
    )
    params = split(
        _normalize_percent_encoding(rtrim(regexp_extract(url, QUERY, 1))), "&"
    )
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER)
    )
    query = regexp_replace(
        array_join(sort_array(filtered_params), "&"), r"\A(?=.)", "?"
    )
    return concat(origin, path, query)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters (letters, digits and -._~) and uppercase all other escapes."""

    def normalize_escape(token: Column) -> Column:
        hex_digits = token.substr(2, 2)
        rest = substr(token, lit(4))
        decoded = when(
            token.rlike(ESCAPED_UNRESERVED),
            concat(unhex(hex_digits).cast("string"), rest),
        )
        return decoded.when(
            token.startswith("%"), concat(lit("%"), upper(hex_digits), rest)
        ).otherwise(token)

    return array_join(
        transform(split(text, "(?=%[0-9A-Fa-f]{2})"), normalize_escape), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        dot_cases = when(segment == ".", acc).when(
            segment == "..", regexp_replace(acc, r"/[^/]*\z", "")
        )
        return dot_cases.otherwise(concat(acc, lit("/"), segment))

    relative_path = substr(regexp_replace(path, r"(/\.\.?)\z", "$1/"), lit(2))
    return aggregate(split(relative_path, "/"), lit(""), apply_segment)
