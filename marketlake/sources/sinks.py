"""Sinks with rerun-safe semantics.

* ``replace_partitions`` - dynamic partition overwrite: a rerun for a period
  replaces that period's rows and leaves every other period alone.
* ``append_new_rows`` - append only rows whose key is not stored yet, so a
  rerun on the same input adds nothing.
* ``write_quarantine`` - rejects go to their own table, good rows go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def clustered_for_write(df: DataFrame, partition_by: list[str], cluster_by: list[str] | None = None) -> DataFrame:
    """Range-partition rows by the output partition columns before a
    partitioned write.

    Each task then holds a contiguous run of partition values, so the write
    produces about one file per task plus one per partition value, instead of
    one file per (task, value) pair.  A deterministic hash of the row breaks
    ties, so the sampled range bounds can split one large partition value
    (a busy month) over several tasks, and a retried task gets the same rows.
    With ``cluster_by`` the rows are also ordered by those columns inside
    each file, so Parquet row-group statistics on them are tight and range
    filters skip most row groups.
    """
    cluster_by = list(cluster_by or [])
    ranged = df.repartitionByRange(*partition_by, *cluster_by, F.xxhash64(*df.columns))
    return ranged.sortWithinPartitions(*partition_by, *cluster_by) if cluster_by else ranged


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions present in ``df`` (a rerun never duplicates rows)."""
    (clustered_for_write(df, partition_by).write.format(fmt)
       .mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .save(path))


def stored_or_empty(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty frame with ``schema`` before its first write."""
    if _exists(spark, path):
        return spark.read.format(fmt).schema(schema).load(path)
    return spark.createDataFrame([], schema)


def append_new_rows(
    df: DataFrame,
    path: str,
    keys: list[str],
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    cluster_by: list[str] | None = None,
) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not yet stored at ``path``.

    When ``keys`` include the partition columns, the stored side is first
    narrowed to the partition values present in ``df`` (a semi join on
    partition columns, which Spark turns into partition pruning), so only the
    partitions the batch touches are read.  Returns the rows that were new.
    """
    spark = df.sparkSession
    stored = stored_or_empty(spark, path, df.schema, fmt).select(*keys)
    parts = [c for c in (partition_by or []) if c in keys]
    if parts:
        stored = stored.join(df.select(*parts).distinct(), parts, "left_semi")
    new = df.join(stored, keys, "left_anti")
    if partition_by:
        writer = (clustered_for_write(new, partition_by, cluster_by)
                  .write.format(fmt).mode("append").partitionBy(*partition_by))
    else:
        writer = new.write.format(fmt).mode("append")
    writer.save(path)
    return new


def write_quarantine(rejects: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the quarantine table with the current rejects."""
    rejects.write.format(fmt).mode("overwrite").save(path)
