"""Absolute URLs from the references that pages hold."""

from __future__ import annotations

import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Executors get this module's code with each UDF (pickled by value), so they
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:")
# scheme, authority, path, query and fragment, each with its mark
_PARTS = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL)


def without_dots(path: str) -> str:
    """The path with its ``.`` and ``..`` segments worked out."""
    *folders, last = path.split("/")
    out: list[str] = []
    for segment in folders + ([last] if last not in (".", "..") else [last, ""]):
        if segment == "..":
            del out[max(1, len(out) - 1):]
        elif segment != ".":
            out.append(segment)
    return "/".join(out)


def absolute(reference: str, base: str | None) -> str | None:
    """``reference`` as a link on a page at ``base`` (RFC 3986, section 5.2); nothing is re-encoded.

    None if it needs a base and there is no absolute one.
    """
    if _SCHEME.match(reference):
        return reference
    if base is None or not _SCHEME.match(base):
        return None
    scheme, host, path, query, _ = (part or "" for part in _PARTS.fullmatch(base).groups())
    _, own_host, own_path, own_query, fragment = _PARTS.fullmatch(reference).groups()
    if own_host is not None:
        host, path, query = own_host, without_dots(own_path), own_query
    elif own_path:
        folder = "" if own_path.startswith("/") else path[:path.rfind("/") + 1] or ("/" if host else "")
        path, query = without_dots(folder + own_path), own_query
    elif own_query is not None:
        query = own_query
    return "".join(part or "" for part in (scheme, host, path, query, fragment))


def folder_of(url: Column) -> Column:
    """A URL up to and including its last slash; empty without one."""
    return F.regexp_extract(url, "(?s)^(.*/)", 1)


def listing_page_url(section: Column, page: Column) -> Column:
    """The address of a news section's listing page by number."""
    return F.concat(section, F.lit("go-to-page,"), page.cast("string"), F.lit(".html"))
