"""Table scans with declared schemas.

A table named ``name`` under ``root`` is ``root/name.parquet`` (a file or a
folder of part files).  Other formats go through ``fmt``; a document store
connector is just another ``fmt`` with its own ``options``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan one table with its declared schema.

    Column pruning and filter pushdown reach the scan because the result is a
    plain file-source relation.
    """
    schema = schema or schemas.BY_NAME[name]
    reader = spark.read.format(fmt).schema(schema)
    if options:
        reader = reader.options(**options)
    path = table_path(root, name) if fmt == "parquet" else os.path.join(root, name)
    return reader.load(path)


def read_archive_files(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """Downloaded archives as ``binaryFile`` rows, renamed to the archive schema.

    ``recursiveFileLookup`` walks sub-folders; ``pathGlobFilter`` keeps the
    archive files only.
    """
    df = (spark.read.format("binaryFile")
          .option("pathGlobFilter", glob)
          .option("recursiveFileLookup", "true")
          .load(folder))
    return df.select("path", df["modificationTime"].alias("modification_time"), "length", "content")
