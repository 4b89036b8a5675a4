"""Column expressions for parsing and canonicalizing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters used only for traffic attribution.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_SCHEME_PATTERN = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://"
_HOST_PATTERN = _SCHEME_PATTERN + r"(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_PORT_PATTERN = _HOST_PATTERN + r"(?::0*(\d*))?"
_PATH_PATTERN = _PORT_PATTERN + r"([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the lowercase host without user info, port or trailing dot. Returns null if the URL is not absolute."""
    return F.nullif(
        F.rtrim(F.lower(F.regexp_extract(url, _HOST_PATTERN, 2)), F.lit(".")), F.lit("")
    )


def url_path(url: Column) -> Column:
    """Extract the path without the query string or fragment, defaulting to ``/``."""
    return F.coalesce(
        F.nullif(F.rtrim(F.regexp_extract(url, _PATH_PATTERN, 4)), F.lit("")),
        F.lit("/"),
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form. Returns null if it has no host.

    Lowercases the scheme and host, removes user info, default ports, the fragment and tracking parameters, and sorts
    the remaining parameters. The path keeps its case and trailing slash, since servers may treat those as significant.
    """
    scheme = F.lower(F.regexp_extract(url, _SCHEME_PATTERN, 1))
    port = F.regexp_extract(url, _PORT_PATTERN, 3)
    origin = F.concat(scheme, F.lit("://"), url_host(url), F.lit(":"), port)
    params = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    canonical_params = F.sort_array(
        F.filter(
            params,
            lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
        )
    )
    return F.concat(
        F.regexp_replace(origin, r"^(http:.*):80$|^(https:.*):443$|:$", "$1$2"),
        url_path(url),
        F.regexp_replace(F.array_join(canonical_params, "&"), "^(?=.)", "?"),
    )
