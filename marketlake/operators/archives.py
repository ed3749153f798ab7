"""Filing archive expansion.

``archive_contents`` opens each ZIP in memory (no local files) and returns the
archive's instance members, in archive order, as text.  Every member is read
in full so a truncated download is detected; a member that is not UTF-8 gets
an error instead of text.  The work is per row inside an Arrow-batched pandas
UDF; Spark partitions the archives across tasks.
"""

from __future__ import annotations

import io
import sys
import zipfile

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Executors get this module's code with each UDF (pickled by value), so they
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INSTANCE_SUFFIX = ".xbrl"

MEMBER_TYPE = T.StructType([
    T.StructField("member", T.StringType()),
    T.StructField("member_pos", T.IntegerType()),
    T.StructField("xml", T.StringType()),
    T.StructField("error", T.StringType()),
])

CONTENTS_TYPE = T.StructType([
    T.StructField("open_error", T.StringType()),
    T.StructField("read_error", T.StringType()),
    T.StructField("members", T.ArrayType(MEMBER_TYPE)),
])


def expand_archive(content: bytes | None, suffix: str = INSTANCE_SUFFIX) -> dict:
    """Instance members of one ZIP, with archive-level open and read errors."""
    if content is None:
        return {"open_error": "no content", "read_error": None, "members": []}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        infos = archive.infolist()
    except Exception as exc:
        return {"open_error": f"{type(exc).__name__}: {exc}", "read_error": None, "members": []}
    members, read_error = [], None
    for pos, info in enumerate(infos):
        try:
            data = archive.read(info)
            failure = None
        except Exception as exc:
            data, failure = None, f"{type(exc).__name__}: {exc}"
            read_error = read_error or f"{info.filename}: {failure}"
        if not info.filename.endswith(suffix):
            continue
        xml = None
        if data is not None:
            try:
                xml = data.decode("utf-8")
            except UnicodeDecodeError as exc:
                failure = f"not UTF-8: {exc}"
        members.append({"member": info.filename, "member_pos": pos, "xml": xml, "error": failure})
    return {"open_error": None, "read_error": read_error, "members": members}


def _archive_contents(content: pd.Series) -> pd.DataFrame:
    rows = [expand_archive(c) for c in content]
    return pd.DataFrame({
        "open_error": [r["open_error"] for r in rows],
        "read_error": [r["read_error"] for r in rows],
        "members": [r["members"] for r in rows],
    })


# Pure, but non-deterministic to Catalyst: filters on its output are then not
# pushed below joins, so each archive is expanded once and only after the
# archives to read have been selected.
archive_contents = F.pandas_udf(_archive_contents, CONTENTS_TYPE).asNondeterministic()
