"""Find credentials in texts, and tell copied examples from ones that look live.

Three patterns give the base findings.  Corpus-wide ownership then judges every
candidate by its hash: a token that many owners publish is an example somebody
copied, one that a single owner has may open a door.  Between them, where two
owners have it, repositories decide: one each is what a fork leaves behind, more
are an example's spread.  That also decides on a fourth, looser pattern, which
would flag too much on its own: such a token is reported only if it looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.documents import NO_ID, table, text_tag
from marketlake.session import ensure_checkpoint_dir

#: Kind, pattern, group that holds the secret, and the length it needs; kinds in the order they are listed.
BASE_KINDS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
]
#: Tokens of mixed letters and digits, reported only where they look live.
OWNED_KIND = ("owned", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{32,}", 0, 32)
#: Owners from which on a secret counts as a copied example, however few repositories they have it in.
COPIED_OWNERS = 3


def _matches(text: Column, place: int, pattern: str, group: int) -> Column:
    """Every match of a pattern: the text since the one before, the match, and its secret."""
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"))
    listed = F.transform(F.filter(rows, lambda r: r["whole"].isNotNull()), lambda r, i: F.struct(
        F.lit(place).alias("kind"), i.alias("at"), F.length(r["gap"]).alias("gap"),
        F.length(r["whole"]).alias("size"), r["secret"].alias("secret")))
    return F.when(F.regexp_like(text, F.lit(pattern)), listed)


def find_secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """List the credentials of every text with their positions.

    ``repository`` and ``owner`` say where a document comes from; null counts as
    one more of them.  Spans are written ``kind:start:end`` in code points, end
    exclusive, ordered by start and then kind, and joined by commas.

    Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access``,
    ``n_hex``, ``base`` (spans of those three kinds), ``spans`` (also the tokens
    that look live and touch no base span), ``n_live`` and ``n_copied`` (how many
    of these look live, and how many are copied examples) and ``repositories``
    (for each of ``spans``, how many repositories have its secret).  A secret
    looks live if one owner has it, or fewer than ``COPIED_OWNERS`` in one
    repository each; any other is copied.  Null and empty texts have none; other
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kinds = [*BASE_KINDS, OWNED_KIND]
    names = F.array(*(F.lit(k[0]) for k in kinds))
    least = F.array(*(F.lit(k[3]) for k in kinds))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.struct(F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
                   F.coalesce(owner.cast("string"), F.lit("")).alias("owner"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), key.alias("from"))
    found = F.concat(*(F.coalesce(_matches(F.col("text"), i, pattern, group), F.array())
                       for i, (_, pattern, group, _) in enumerate(kinds)))
    # documents are told apart by id and text; equal ones of several places have their findings once for each
    place = [F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), text_tag(F.col("text")).alias("tag")]
    before = Window.partitionBy("id", "tag", "repository", "owner", "kind").orderBy("at")
    spans = (rows.select(*place, "from.*", F.inline(found)).distinct()
             .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
             .where(F.length("secret") >= F.get(least, F.col("kind")))
             .select("id", "tag", "repository", "owner", "kind", (F.col("end") - F.col("size")).alias("start"), "end",
                     F.xxhash64("secret").alias("secret")).checkpoint())
    # first one row per place a secret is found in, so a secret copied everywhere is counted in parts
    spread = (spans.groupBy("secret", "repository", "owner").agg(F.count("*").alias("n"))
              .groupBy("secret").agg(F.count_distinct("owner").alias("owners"),
                                     F.count("*").alias("repositories")))
    live = (F.col("owners") == 1) | ((F.col("owners") < COPIED_OWNERS) & (F.col("repositories") == F.col("owners")))
    judged = spans.drop("repository", "owner").distinct().join(spread.withColumn("live", live), "secret")
    base_end = F.max(F.when(F.col("kind") < len(BASE_KINDS), F.col("end"))).over(
        Window.partitionBy("id", "tag").orderBy("start", "kind"))
    next_base = F.min(F.when(F.col("kind") < len(BASE_KINDS), F.col("start"))).over(
        Window.partitionBy("id", "tag").orderBy(F.desc("start"), F.desc("kind")))
    free = (F.coalesce(base_end, F.lit(0)) <= F.col("start")) & (F.coalesce(next_base, F.col("end")) >= F.col("end"))
    base = F.col("kind") < len(BASE_KINDS)
    span = F.struct("start", "kind", "end", "repositories")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    per_doc = (judged.withColumn("free", free).where(base | (F.col("free") & F.col("live")))
               .groupBy("id", "tag").agg(
                   *(F.count_if(F.col("kind") == i).alias(f"n_{k[0]}") for i, k in enumerate(BASE_KINDS)),
                   joined(F.collect_list(F.when(base, span))).alias("base"), joined(F.collect_list(span)).alias("spans"),
                   F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_copied"),
                   F.array_join(F.array_sort(F.collect_list(span))["repositories"], ",").alias("repositories")))
    counts = [f"n_{k[0]}" for k in BASE_KINDS]
    return rows.select("doc_id", *place).join(per_doc, ["id", "tag"], "left").select(
        "doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("base", "spans")),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_copied")),
        F.coalesce("repositories", F.lit("")).alias("repositories"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in every document; a source is an owner, its part in one language a repository."""
    found = find_secrets(table(spark, folder, "documents"), F.concat_ws("/", "source", "lang"), F.col("source"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans",
                        "n_live", "n_copied", "repositories")
