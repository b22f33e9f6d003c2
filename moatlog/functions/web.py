"""SQL expression builders for parsing URLs."""

from __future__ import annotations

from moatlog.functions.sql import case_when, quote, regex_replace

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.-]*+)://"
# Spark's parse_url rejects spaces in paths and underscores in hosts, both of which are common in logs.
_URL = rf"(?s){_SCHEME}(?:([^/?#]*)@)?([^/?#]*?)(?::(\d{{1,5}}))?(?![^/?#])([^?#]*+)(?:\?([^#]*+))?(?:#(.*))?"


def is_absolute_url(url: str) -> str:
    return f"({url} RLIKE {quote(_SCHEME)})"


def tokenize_url(url: str) -> str:
    """Split a URL into tokens for ``extract_url_parts`` with one regex match, or return null if it is not absolute.

    '#' is a safe delimiter because only the last token can contain it.
    """
    return case_when(
        is_absolute_url(url),
        f"split({regex_replace(url, _URL, '$1#$2#$3#$4#$5#$6#$7')}, '#', 7)",
    )


def extract_url_parts(tokens: str) -> dict[str, str]:
    """Extract undecoded URL parts from ``tokenize_url`` output. Missing parts are null; passwords are never returned."""
    scheme, credentials, host, port, path, query, fragment = (
        f"get({tokens}, {index})" for index in range(7)
    )
    parts = {
        "scheme": f"lower({scheme})",
        "username": f"substring_index({credentials}, ':', 1)",
        "host": f"lower({host})",
        "port": port,
        "path": path,
        "query": query,
        "fragment": fragment,
    }
    nullable_parts = {
        name: case_when(f"{part} <> ''", part) for name, part in parts.items()
    }
    return nullable_parts | {"port": f"try_cast({port} AS INT)"}
