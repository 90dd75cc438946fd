"""URL parsing and canonicalization using built-in column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    when,
)

ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Groups: scheme, host, path, query.
URL_PATTERN = r"(?s)^(.*?)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source and do not affect page content.
TRACKING_PARAMETER_PATTERN = r"(?i)^(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|\z)"
DEFAULT_PORT_PATTERN = r"(?s)^(http://.*):80\z|^(https://.*):443\z"


def url_host(url: Column | str) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Nulls and values without ``://`` yield an empty string.
    """
    return _lower_ascii(_part(url, 2))


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``; empty for nulls and values without ``://``."""
    return _part(url, 3)


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL to its canonical form. Nulls and values without ``://`` are unchanged.

    The scheme and host are lowercased, and an empty path becomes ``/``. The default port, fragment
    and tracking parameters are removed; the remaining query parameters are sorted.
    """
    origin = _lower_ascii(concat(_part(url, 1), lit("://"), _part(url, 2)))
    query_params = F.filter(
        split(_part(url, 4), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    path = coalesce(nullif(url_path(url), lit("")), lit("/"))
    base_url = concat(regexp_replace(origin, DEFAULT_PORT_PATTERN, "$1$2"), path)
    raw_url = col(url) if isinstance(url, str) else url
    return when(raw_url.contains("://"), concat_ws("?", base_url, query)).otherwise(
        raw_url
    )


def _part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
