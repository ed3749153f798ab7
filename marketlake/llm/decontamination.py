"""Find benchmark passages in training documents by winnowing.

Texts are reduced to fingerprints: of every stretch of consecutive k-gram hashes
the smallest is kept.  Two texts that share a window of ``WINDOW`` words share
the stretch inside it and therefore a fingerprint, so no shared window is missed
although only about two in seven k-grams are looked up.  Documents with a hit
then have their hits extended to the whole windows that agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.documents import keyed, table
from marketlake.session import ensure_checkpoint_dir

#: Consecutive words that count as a benchmark passage.
WINDOW = 10
#: Words of the hashed k-grams; a window holds ``WINDOW - GRAM + 1`` of them.
GRAM = 5
#: Benchmark windows up to which they are sent to every task; beyond, they are joined by shuffling.
BROADCAST_ROWS = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: digits, letters and all non-ASCII characters, A-Z in lower case."""
    words = F.filter(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN_WORDS), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _grams(hashes: Column, size: int) -> Column:
    """A hash for every ``size`` consecutive words."""
    starts = F.when(F.size(hashes) >= size, F.sequence(F.lit(0), F.size(hashes) - size))
    return F.transform(starts, lambda i: F.xxhash64(F.lit(size), *(F.get(hashes, i + k) for k in range(size))))


def _prints(docs: DataFrame, short: list[int]) -> DataFrame:
    """Fingerprints ``print`` of texts given as ``hashes``.

    ``short`` are the lengths of items below a window; every gram of such a
    length is a fingerprint.
    """
    stretch, grams = WINDOW - GRAM + 1, F.col("grams")
    starts = F.when(F.size(grams) >= stretch, F.sequence(F.lit(0), F.size(grams) - stretch))
    smallest = F.transform(starts, lambda i: F.least(*(F.get(grams, i + k) for k in range(stretch))))
    found = [smallest, *(_grams(F.col("hashes"), n) for n in short)]
    rest = [c for c in docs.columns if c != "hashes"]
    # the grams are a column of their own before a lambda indexes them: they are then built once a row
    return (docs.withColumn("grams", _grams(F.col("hashes"), GRAM))
            .select(*rest, F.explode(F.array_distinct(F.concat(*(F.coalesce(f, F.array()) for f in found)))).alias("print")))


def _windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Every window of texts given as ``hashes``: its ``begin``, ``width`` and ``name``."""
    def windows(width: int) -> Column:
        return F.transform(_grams(F.col("hashes"), width), lambda g, i: F.struct(
            i.alias("begin"), F.lit(width).alias("width"), g.alias("name")))

    found = map(windows, widths)
    rest = [c for c in docs.columns if c != "hashes"]
    return docs.select(*rest, F.inline(F.concat(*(F.coalesce(f, F.array()) for f in found))))


def find_benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark the words of each document that repeat a passage of a benchmark item.

    A passage is a window of ten consecutive words of an item; an item with fewer
    words is one passage, an item without words none.  Every document word inside
    an occurrence is hit.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit``,
    ``n_items`` (items with a passage in the document), ``items`` (their ids as
    strings, sorted), ``contaminated``, and ``id`` and ``tag``, which identify
    the row in ``documents.keyed``.  Null texts have no words; items that share
    an id are one item, and one without an id is called "null"; other columns
    are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = keyed(docs)
    items = (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"),
                              word_hashes(F.col("text").cast("string")).alias("hashes"))
             .where(F.size("hashes") > 0).withColumn("own", F.least(F.size("hashes"), F.lit(WINDOW))).checkpoint())
    widths = sorted(r.own for r in items.select("own").distinct().collect())  # at most ``WINDOW`` numbers
    if not widths:
        return _result(texts, spark.createDataFrame([], "id long, tag long, n_hit long, items array<string>"))
    short = [n for n in widths if n < WINDOW]
    windows = _windows(items, widths).where("width = own").select("item", "name", "width").distinct().checkpoint()
    prints = _prints(items.where(F.col("own") == WINDOW).select("hashes"), [])
    prints = prints.union(windows.where(F.col("width") < WINDOW).select("name")).distinct().checkpoint()
    small = windows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    sent = F.broadcast if small else (lambda df: df)

    hashed = texts.select("id", "tag", word_hashes(F.col("text")).alias("hashes"))
    hit = _prints(hashed, short).join(sent(prints), "print", "left_semi").select("id", "tag").distinct()
    suspects = (texts.select("id", "tag", "text").join(hit, ["id", "tag"], "left_semi").distinct()
                .select("id", "tag", word_hashes(F.col("text")).alias("hashes")))
    spans = (_windows(suspects, widths).join(sent(windows), ["name", "width"])
             .select("id", "tag", "item", "begin", (F.col("begin") + F.col("width")).alias("end")))
    before = Window.partitionBy("id", "tag").orderBy("begin", "end", "item").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0))))
    hits = (spans.withColumn("fresh", fresh).groupBy("id", "tag")
            .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items")))
    return _result(texts, hits)


def _result(texts: DataFrame, hits: DataFrame) -> DataFrame:
    n_words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long")
    return (texts.select("doc_id", "id", "tag", n_words.alias("n_words")).join(hits, ["id", "tag"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"), "id", "tag"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and from how many items."""
    found = find_benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
