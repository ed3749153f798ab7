"""Remove boilerplate lines: those that many different sites publish.

How many sites a line is on is first estimated: HyperLogLog sketches, one small
state per line, merge in partial aggregates before anything is shuffled, however
often a line occurs.  Only lines whose estimate is near the threshold have their
sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.documents import NO_ID, sha256_hex, table, text_tag
from marketlake.session import ensure_checkpoint_dir

#: Sites from which on a line is boilerplate.
MIN_SITES = 8
#: White space around a line, which does not tell lines apart.
AROUND = " \t\r\v\f"
#: Estimates within this share of the threshold are counted exactly; some ten standard errors of a sketch.
NEAR = 0.25


def _name(line: Column) -> Column:
    """What lines are compared by; null for blank ones."""
    bare = F.btrim(line, F.lit(AROUND))
    return F.when(bare != "", F.xxhash64(bare))


def drop_boilerplate(docs: DataFrame, site: Column, min_sites: int = MIN_SITES) -> DataFrame:
    """Each document without the lines that at least ``min_sites`` sites have.

    Lines are separated by newlines and compared without white space around
    them; blank lines stay.  A null ``site`` is no site.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed`` and
    ``kept`` (remaining lines, joined by newlines).  Null and empty texts have
    one blank line; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        F.xxhash64(site.cast("string")).alias("site"), site.isNotNull().alias("sited"))
    texts = texts.withColumns({"id": F.coalesce("doc_id", F.lit(NO_ID)), "tag": text_tag(F.col("text"))})
    names = F.transform(F.split("text", "\n"), _name)
    lines = texts.select("id", "tag", "site", "sited", F.explode(F.array_distinct(names)).alias("line")).where(
        F.col("line").isNotNull())
    sited = lines.where("sited")
    repeated = sited.groupBy("line").agg(F.min("site").alias("a"), F.max("site").alias("b"), F.count("*").alias("n"))
    repeated = repeated.where((F.col("a") != F.col("b")) & (F.col("n") >= min_sites)).select("line")
    spread = (sited.join(repeated, "line", "left_semi").groupBy("line")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12))).alias("sites")).checkpoint())
    near = spread.where(F.abs(F.col("sites") - min_sites) <= max(1, NEAR * min_sites)).select("line")
    exact = (sited.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("exact"))
             .where(F.col("exact") >= min_sites).select("line"))
    boilerplate = spread.where(F.col("sites") > min_sites + max(1, NEAR * min_sites)).select("line").union(exact)
    gone = lines.join(boilerplate, "line").groupBy("id", "tag").agg(F.collect_set("line").alias("gone"))
    own = F.transform(F.split("text", "\n"), lambda x: F.struct(x.alias("text"), _name(x).alias("line")))
    stay = F.filter(own, lambda x: x["line"].isNull() | ~F.array_contains("gone", x["line"]))
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(stay["text"], "\n"))
    n_lines = F.size(F.split("text", "\n"))
    return (texts.select("doc_id", "id", "tag", "text").join(gone, ["id", "tag"], "left").select(
        "doc_id", n_lines.cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), F.lit(0)).otherwise(n_lines - F.size(stay)).cast("long").alias("n_removed"),
        kept.alias("kept")))


def boilerplate_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Boilerplate lines removed from every document, and the digest of what is left; a source is a site."""
    found = drop_boilerplate(table(spark, folder, "documents"), F.col("source"))
    return found.select("doc_id", "n_lines", "n_removed", sha256_hex(F.col("kept")).alias("kept_sha256"))
