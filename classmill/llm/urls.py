"""Column expressions for parsing URLs."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from classmill.llm.columns import ascii_lower

# Common multi-label public suffixes. For any other host, the last label is used as the suffix.
MULTI_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "edu.au",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS = r"^([0-9.]+|\[.*\])$"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def path_of(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``; empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def bare_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def public_suffix(
    host: Column, suffixes: Collection[str] = MULTI_LABEL_SUFFIXES
) -> Column:
    """Return a bare host's longest match in ``suffixes``, falling back to its last label; empty for an IP address."""
    return F.when(host.rlike(_IP_ADDRESS), F.lit("")).otherwise(
        _last_labels(host, suffixes, 0)
    )


def registered_domain(
    host: Column, suffixes: Collection[str] = MULTI_LABEL_SUFFIXES
) -> Column:
    """Return the public suffix plus one label (eTLD+1). An IP address is returned unchanged."""
    return F.when(host.rlike(_IP_ADDRESS), host).otherwise(
        _last_labels(host, suffixes, 1)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url.cast("string"), _AFTER_SCHEME, group), F.lit("")
    )


def _last_labels(
    host: Column, suffixes: Collection[str], n_extra_labels: int
) -> Column:
    labels = F.substring_index(host, ".", -1 - n_extra_labels)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_listed = F.substring_index(host, ".", -n_labels).isin(
            [s for s in suffixes if s.count(".") + 1 == n_labels]
        )
        labels = F.when(
            is_listed, F.substring_index(host, ".", -n_labels - n_extra_labels)
        ).otherwise(labels)
    return labels
