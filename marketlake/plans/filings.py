"""Filing jobs: XBRL archives to one financial record per filing.

Chain (each an operator below):

1. select links (year, period, security type, instance archives) from the
   filing site's listing;
2. resolve each link to its newest downloaded copy by file name - metadata
   only, so archive bytes are read just for the chosen copies;
3. expand archives in memory, flatten instance members once, accept
   well-formed ``xbrl``/``xbrli:xbrl`` roots;
4. read the first context's identifier and resolve the ticker;
5. take the first accepted, matching member per archive and its metrics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlake.functions.dates import to_utc_micros, utc_instant
from marketlake.functions.text import strip_unicode
from marketlake.operators.archives import archive_contents
from marketlake.operators.facts import (
    METRICS,
    metric_source_rows,
    metric_values,
    with_metric_sources,
)
from marketlake.operators.dimensions import possible_matches
from marketlake.operators.matching import with_first_code
from marketlake.operators.xbrl import instance_parts
from marketlake.sources.sinks import replace_partitions, stored_or_empty, write_quarantine
from marketlake.sources.tables import read_table
from marketlake.session import ensure_checkpoint_dir

ACCEPTED_ROOTS = ["xbrl", "xbrli:xbrl"]
SCHEME_MARK = "idx.co.id"
SHARES = "Saham"
INSTANCE_LINK = "instance.zip"
PERIOD_CODES = {"annual": "audit", "quarterly": "tw1"}
REPEAT_MARK = r" \(1\)\.zip$"
SNIFF_SCHEME = "http://www.idx.co.id"
SNIFF_MIN_CHARS = 100
DEFAULT_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


# --------------------------------------------------------------------------
# Links and archive files
# --------------------------------------------------------------------------

def link_file_name(url: Column) -> Column:
    """Last path segment of a link."""
    return F.substring_index(url, "/", -1)


def archive_file_name(path: Column) -> Column:
    """File name of a downloaded archive, with a repeat download's ' (1)' removed."""
    return F.regexp_replace(F.substring_index(path, "/", -1), REPEAT_MARK, ".zip")


def instance_links(links: DataFrame) -> DataFrame:
    return links.filter(F.col("url").contains(INSTANCE_LINK))


def share_instance_links(links: DataFrame) -> DataFrame:
    return instance_links(links).filter(F.col("security_type") == SHARES)


def select_links(links: DataFrame, year: int, period: str) -> DataFrame:
    """Distinct qualifying links with their first listing and listing count."""
    code = PERIOD_CODES.get(period, "audit")
    q = share_instance_links(links).filter((F.col("year") == year) & (F.col("period_code") == code))
    return (q.groupBy("url")
             .agg(F.min_by(F.struct("year", "period_code", "page", "pos"), F.struct("page", "pos")).alias("_f"),
                  F.count(F.lit(1)).alias("listings"))
             .select("url", "_f.year", "_f.period_code", "_f.page", "_f.pos", "listings"))


def all_share_links(links: DataFrame) -> DataFrame:
    """Every distinct listed-share instance link with year and period_code of its first row."""
    return (share_instance_links(links).groupBy("url")
            .agg(F.min_by(F.struct("year", "period_code"), F.struct("page", "pos")).alias("_f"))
            .select("url", "_f.year", "_f.period_code"))


def all_copies(links: DataFrame, archives: DataFrame) -> DataFrame:
    """Every downloaded copy that serves a link, repeated downloads included.

    Uses archive metadata only (Parquet reads no ``content`` for this).
    """
    files = archives.select("path", "modification_time", archive_file_name(F.col("path")).alias("_name"))
    return links.withColumn("_name", link_file_name(F.col("url"))).join(files, "_name", "inner").drop("_name")


def newest_copy(links: DataFrame, archives: DataFrame) -> DataFrame:
    """Per link, the downloaded copy with the greatest (modification_time, path)."""
    served = all_copies(links, archives)
    keep = [c for c in links.columns if c != "url"]
    newest = F.max_by(F.struct("path", "modification_time"), F.struct("modification_time", "path"))
    return (served.groupBy("url", *keep).agg(newest.alias("_a"))
                  .select("url", *keep, "_a.path", "_a.modification_time"))


# --------------------------------------------------------------------------
# Members and documents
# --------------------------------------------------------------------------

def expanded_archives(archives: DataFrame) -> DataFrame:
    """``(path, modification_time, length, open_error, read_error, members)``."""
    return archives.select("path", "modification_time", "length",
                           archive_contents("content").alias("_c")).select(
        "path", "modification_time", "length", "_c.open_error", "_c.read_error", "_c.members")


def instance_members(archives: DataFrame) -> DataFrame:
    """Instance members of readable archives: ``(path, member, member_pos, xml, error)``.

    An archive with one damaged member is left out whole.
    """
    ex = expanded_archives(archives).filter(F.col("open_error").isNull() & F.col("read_error").isNull())
    return ex.select("path", F.explode("members").alias("m")).select("path", "m.*")


def parsed_members(members: DataFrame) -> DataFrame:
    """Members with their flattened instance (``doc``) and acceptance."""
    parsed = members.withColumn("doc", F.when(F.col("xml").isNotNull(), instance_parts("xml")))
    return (parsed.drop("xml")
                  .withColumn("well_formed", F.coalesce(F.col("doc.well_formed"), F.lit(False)))
                  .withColumn("root", F.when(F.col("well_formed"), F.col("doc.root")))
                  .withColumn("accepted", F.col("well_formed") & F.col("root").isin(*ACCEPTED_ROOTS)))


def identifier(doc: str = "doc") -> Column:
    """Reporting entity of the first context: stripped, upper-cased, empty as null.

    An identifier carrying attributes must have a scheme containing the
    exchange's domain; a bare identifier is accepted.
    """
    d = F.col(doc)
    text = F.upper(d["id_text"])
    scheme_ok = (F.coalesce(d["id_n_attrs"], F.lit(0)) == 0) | F.coalesce(d["id_scheme"].contains(SCHEME_MARK), F.lit(False))
    return F.when(d["id_found"] & scheme_ok & (F.coalesce(text, F.lit("")) != ""), text)


def accepted_documents(members: DataFrame, tickers: DataFrame) -> DataFrame:
    """Accepted members with ``identifier``, ``scheme`` and matched ``ticker``."""
    docs = (parsed_members(members).filter("accepted")
            .withColumn("identifier", identifier())
            .withColumn("scheme", F.col("doc.id_scheme")))
    return with_first_code(docs, F.col("identifier"), "ticker", tickers)


def first_valid(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Per archive, the first matching member by ``member_pos`` with ``columns``.

    An aggregation (partial merge before the shuffle), not a window, so an
    archive with very many members is never gathered into one task.
    """
    pick = F.min_by(F.struct(*columns), "member_pos")
    return (documents.filter(F.col("ticker").isNotNull())
                     .groupBy("path").agg(pick.alias("_f"))
                     .select("path", "_f.*"))


def documents_with_metrics(members: DataFrame, tickers: DataFrame) -> DataFrame:
    return with_metric_sources(accepted_documents(members, tickers), "doc.facts")


_SRC = [f"_src_{m}" for m in METRICS]


def filing_records(links: DataFrame, archives: DataFrame, tickers: DataFrame,
                   keep_empty: bool = False, copies_of=newest_copy) -> DataFrame:
    """One record per link with a usable member: link columns, archive path,
    modification_time, ticker and metric sources.

    ``copies_of`` chooses the downloads that are read for each link.

    With ``keep_empty`` a link whose newest copy has no usable member is kept
    with a null ticker, so a newer empty copy can replace an older record.
    """
    copies = copies_of(links, archives.select("path", "modification_time"))
    # Archive bytes are large, so they are parsed where they are read and only
    # the records are joined.
    needed = possible_matches(archives, "path", copies)
    docs = documents_with_metrics(instance_members(needed), tickers)
    firsts = first_valid(docs, ["member", "member_pos", "ticker", *_SRC])
    return copies.join(firsts, "path", "left" if keep_empty else "inner")


# --------------------------------------------------------------------------
# Queries: links and files
# --------------------------------------------------------------------------

def select_filings(spark: SparkSession, root: str, year: int = 2024, period: str = "annual") -> DataFrame:
    return select_links(read_table(spark, root, "filing_links"), year, period)


def first_filing_links(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First ``n`` share instance links per year and period in listing order."""
    links = share_instance_links(read_table(spark, root, "filing_links"))
    placed = (links.groupBy("url")
                   .agg(F.min_by(F.struct("year", "period_code", "page", "pos"), F.struct("page", "pos")).alias("_f"))
                   .select("url", "_f.*"))
    w = Window.partitionBy("year", "period_code").orderBy("page", "pos", "url")
    return (placed.withColumn("rank", F.row_number().over(w))
                  .filter(F.col("rank") <= n)
                  .select("year", "period_code", F.col("rank").cast("int"), "url"))


def pending_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Instance links whose archive has not landed under either file name."""
    links = instance_links(read_table(spark, root, "filing_links"))
    files = read_table(spark, root, "filing_archives").select(archive_file_name(F.col("path")).alias("_name"))
    firsts = (links.groupBy("url")
                   .agg(F.min_by(F.struct("year", "period_code", "security_type"),
                                 F.struct("listed_at", "page", "pos")).alias("_f"))
                   .select("url", "_f.*", link_file_name(F.col("url")).alias("_name")))
    return firsts.join(files.distinct(), "_name", "left_anti").drop("_name")


def new_archive_files(spark: SparkSession, root: str, cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """Files present now minus files present at ``cutoff``."""
    files = read_table(spark, root, "filing_archives").select("path", "modification_time", "length")
    then = files.filter(F.col("modification_time") < utc_instant(to_utc_micros(cutoff))).select("path")
    return files.join(then, "path", "left_anti")


def latest_archive(spark: SparkSession, root: str) -> DataFrame:
    """Per file name, the newest copy among repeated downloads."""
    files = read_table(spark, root, "filing_archives").select("path", "modification_time")
    newest = F.max_by(F.struct("path", "modification_time"), F.struct("modification_time", "path"))
    return (files.groupBy(archive_file_name(F.col("path")).alias("file_name"))
                 .agg(newest.alias("_n"), F.count(F.lit(1)).alias("copies"))
                 .select("file_name", "_n.path", "_n.modification_time", "copies"))


# --------------------------------------------------------------------------
# Queries: archives and members
# --------------------------------------------------------------------------

def archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Instance members as text, plus one reject row per archive that does not open."""
    ex = expanded_archives(read_table(spark, root, "filing_archives"))
    members = (ex.filter(F.col("open_error").isNull())
                 .select("path", F.explode("members").alias("m")).select("path", "m.*"))
    rejects = ex.filter(F.col("open_error").isNotNull()).select(
        "path", F.lit(None).cast("string").alias("member"), F.lit(None).cast("int").alias("member_pos"),
        F.lit(None).cast("string").alias("xml"), F.col("open_error").alias("error"))
    return members.unionByName(rejects)


def corrupt_archives(spark: SparkSession, root: str, archives: DataFrame | None = None) -> DataFrame:
    """Archives that do not open as ZIP files or whose members cannot all be read."""
    archives = archives if archives is not None else read_table(spark, root, "filing_archives")
    return corrupt_of(archives)


def corrupt_of(archives: DataFrame) -> DataFrame:
    ex = expanded_archives(archives)
    return (ex.filter(F.col("open_error").isNotNull() | F.col("read_error").isNotNull())
              .select("path", "length", "modification_time"))


def xbrl_parse_status(spark: SparkSession, root: str) -> DataFrame:
    members = instance_members(read_table(spark, root, "filing_archives"))
    return parsed_members(members).select("path", "member", "well_formed", "root", "accepted")


def entity_identifiers(spark: SparkSession, root: str) -> DataFrame:
    members = instance_members(read_table(spark, root, "filing_archives"))
    docs = parsed_members(members).filter("accepted")
    return docs.select("path", "member", identifier().alias("identifier"), F.col("doc.id_scheme").alias("scheme"))


def ticker_match(spark: SparkSession, root: str) -> DataFrame:
    members = instance_members(read_table(spark, root, "filing_archives"))
    docs = accepted_documents(members, read_table(spark, root, "tickers"))
    return docs.filter(F.col("identifier").isNotNull()).select("path", "member", "identifier", "ticker")


def unmatched_filings(spark: SparkSession, root: str, archives: DataFrame | None = None) -> DataFrame:
    archives = archives if archives is not None else read_table(spark, root, "filing_archives")
    members = instance_members(archives)
    docs = accepted_documents(members, read_table(spark, root, "tickers"))
    reason = F.when(F.col("identifier").isNull(), F.lit("no_identifier")).otherwise(F.lit("no_ticker"))
    return (docs.filter(F.col("ticker").isNull())
                .select("path", "member", "identifier", reason.alias("reason")))


def first_valid_filing(spark: SparkSession, root: str) -> DataFrame:
    members = instance_members(read_table(spark, root, "filing_archives"))
    docs = accepted_documents(members, read_table(spark, root, "tickers"))
    return first_valid(docs, ["member", "member_pos", "ticker"])


def sniffed_entity(xml: Column) -> Column:
    """Text of the first filled ``identifier`` element in the exchange's scheme, without parsing the document.

    It reaches from the end of the start tag to the closing tag, and holds no other element.
    """
    # each piece begins inside a start tag, and only text may come before the closing one
    elements = F.filter(F.transform(F.split(xml, "<identifier"), lambda rest, i: F.struct(
        i.alias("place"), F.substring_index(rest, ">", 1).alias("attributes"),
        F.regexp_extract(rest, "^[^>]*>([^<]+)</identifier>", 1).alias("text"))),
        lambda e: (e["place"] > 0) & e["attributes"].contains(f'scheme="{SNIFF_SCHEME}"') & (e["text"] != ""))
    return F.get(elements, F.lit(0))["text"]


def ticker_sniff(spark: SparkSession, root: str) -> DataFrame:
    """Ticker check on the raw text, falling back to the parsed identifier."""
    tickers = read_table(spark, root, "tickers")
    members = instance_members(read_table(spark, root, "filing_archives")).filter(F.col("xml").isNotNull())
    raw = F.coalesce(sniffed_entity(F.col("xml")), F.lit(""))
    sniffed = (members.withColumn("_long", F.length(strip_unicode("xml")) >= SNIFF_MIN_CHARS)
                      .withColumn("_x", F.when(raw != "", strip_unicode(raw))))
    docs = parsed_members(sniffed).withColumn(
        "_id", F.when(F.col("accepted"), identifier()))
    docs = with_first_code(docs, F.upper(F.col("_x")), "_x_code", tickers)
    docs = with_first_code(docs, F.col("_id"), "_id_code", tickers)
    from_regex = F.coalesce(F.col("_x_code"), F.concat(F.lit("UNKNOWN("), F.col("_x"), F.lit(")")))
    from_id = F.coalesce(F.col("_id_code"), F.concat(F.lit("UNKNOWN("), F.col("_id"), F.lit(")")))
    sniff = (F.when(~F.col("_long"), F.lit(None).cast("string"))
              .when(F.col("_x").isNotNull(), from_regex)
              .otherwise(from_id))
    return docs.select("path", "member", sniff.alias("sniff"))


def fact_profile(spark: SparkSession, root: str) -> DataFrame:
    """Core-taxonomy facts at depth 1-3 across accepted members."""
    members = instance_members(read_table(spark, root, "filing_archives"))
    docs = parsed_members(members).filter("accepted")
    facts = docs.select("path", "member", F.explode("doc.profile").alias("p"))
    per_doc = (facts.groupBy(F.col("p.name").alias("tag"), "path", "member")
                    .agg(F.count(F.lit(1)).alias("n"), F.count_if("p.with_text").alias("t")))
    return (per_doc.groupBy("tag")
                   .agg(F.count(F.lit(1)).alias("documents"),
                        F.sum("n").alias("occurrences"),
                        F.sum("t").alias("with_text")))


def filing_metrics(spark: SparkSession, root: str) -> DataFrame:
    members = instance_members(read_table(spark, root, "filing_archives"))
    docs = with_metric_sources(parsed_members(members).filter("accepted"), "doc.facts")
    return docs.select("path", "member", *metric_values())


def _chosen_documents(spark: SparkSession, root: str) -> DataFrame:
    members = instance_members(read_table(spark, root, "filing_archives"))
    docs = documents_with_metrics(members, read_table(spark, root, "tickers"))
    return first_valid(docs, ["member", "member_pos", "ticker", *_SRC])


def filing_metric_sources(spark: SparkSession, root: str) -> DataFrame:
    firsts = _chosen_documents(spark, root)
    return (firsts.select("path", "member", F.explode(metric_source_rows()).alias("s"))
                  .select("path", "member", "s.metric", "s.tag", "s.raw_text", "s.value"))


def metric_coverage(spark: SparkSession, root: str) -> DataFrame:
    firsts = _chosen_documents(spark, root)
    rows = firsts.select(F.explode(metric_source_rows()).alias("s"))
    return (rows.groupBy(F.col("s.metric").alias("metric"), F.col("s.tag").alias("tag"))
                .agg(F.count(F.lit(1)).alias("documents"),
                     F.count_if(F.col("s.value").isNotNull()).alias("numeric")))


# --------------------------------------------------------------------------
# Queries: records
# --------------------------------------------------------------------------

def filing_ingest(spark: SparkSession, root: str, year: int = 2024, period: str = "annual",
                  archives: DataFrame | None = None) -> DataFrame:
    """Records for one report year and period, ticker matched from the document.

    ``archives`` defaults to the landed archive table; pass
    ``sources.tables.read_archive_files(spark, folder)`` to read the ZIP
    files themselves.
    """
    links = select_links(read_table(spark, root, "filing_links"), year, period).select("url")
    archives = archives if archives is not None else read_table(spark, root, "filing_archives")
    recs = filing_records(links, archives, read_table(spark, root, "tickers"))
    return recs.select("path", "ticker", F.lit(year).cast("int").alias("year"),
                       F.lit(period).alias("period"), *metric_values())


def all_records(spark: SparkSession, root: str) -> DataFrame:
    links = all_share_links(read_table(spark, root, "filing_links"))
    return filing_records(links, read_table(spark, root, "filing_archives"), read_table(spark, root, "tickers"))


def financials_all_periods(spark: SparkSession, root: str) -> DataFrame:
    return all_records(spark, root).select("path", "ticker", "year", "period_code", *metric_values())


def latest_financials(spark: SparkSession, root: str) -> DataFrame:
    """One record per (ticker, year, period_code): the newest archive wins."""
    return newest_per_key(latest_financial_records(spark, root)).drop("modification_time")


def newest_per_key(records: DataFrame) -> DataFrame:
    cols = [c for c in records.columns if c not in ("ticker", "year", "period_code")]
    pick = F.max_by(F.struct(*cols), F.struct("modification_time", "path"))
    return (records.groupBy("ticker", "year", "period_code").agg(pick.alias("_r"))
                   .select("ticker", "year", "period_code", "_r.*"))


def filing_coverage(spark: SparkSession, root: str) -> DataFrame:
    recs = all_records(spark, root)
    quarter = F.when(F.col("period_code").isin("tw1", "tw2", "tw3"), F.col("period_code"))
    return (recs.groupBy("ticker", "year")
                .agg(F.bool_or(F.col("period_code") == "audit").alias("has_annual"),
                     F.count_distinct(quarter).cast("int").alias("quarters"),
                     F.count(F.lit(1)).alias("records")))


def duplicate_filings(spark: SparkSession, root: str) -> DataFrame:
    recs = all_records(spark, root).select("ticker", "year", "period_code", "path", F.col("_src_revenue.value").alias("revenue"))
    return (recs.groupBy("ticker", "year", "period_code")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.array_sort(F.collect_list("path")).alias("paths"),
                     F.count_distinct("revenue").alias("revenues"))
                .filter(F.col("records") > 1))


# --------------------------------------------------------------------------
# Jobs with sinks
# --------------------------------------------------------------------------

def member_rejects(spark: SparkSession, root: str, archives: DataFrame | None = None) -> DataFrame:
    """Instance members that cannot be used: unreadable, not UTF-8, not
    well-formed, or with another root element - with the reason."""
    archives = archives if archives is not None else read_table(spark, root, "filing_archives")
    members = instance_members(archives)
    parsed = parsed_members(members).filter(~F.col("accepted"))
    reason = (F.when(F.col("error").isNotNull(), F.col("error"))
               .when(~F.col("well_formed"), F.concat(F.lit("not well-formed: "), F.coalesce(F.col("doc.parse_error"), F.lit(""))))
               .otherwise(F.concat(F.lit("root element "), F.col("root"))))
    return parsed.select("path", "member", "member_pos", reason.alias("reason"))


def run_filing_job(spark: SparkSession, root: str, out_path: str, year: int = 2024,
                   period: str = "annual", rejects_path: str | None = None,
                   member_rejects_path: str | None = None, review_path: str | None = None,
                   archives: DataFrame | None = None) -> DataFrame:
    """Write one year and period's records partitioned by year and period.

    Dynamic partition overwrite replaces that period on a rerun; an empty
    result writes nothing.  Corrupt archives go to ``rejects_path``, unusable
    instance members to ``member_rejects_path`` and accepted documents that
    name no listed ticker to ``review_path``; the job goes on without them.
    ``archives`` defaults to the landed archive table.
    """
    recs = filing_ingest(spark, root, year, period, archives)
    if rejects_path:
        write_quarantine(corrupt_archives(spark, root, archives), rejects_path)
    if member_rejects_path:
        write_quarantine(member_rejects(spark, root, archives), member_rejects_path)
    if review_path:
        write_quarantine(unmatched_filings(spark, root, archives), review_path)
    if recs.isEmpty():
        return recs
    replace_partitions(recs, out_path, ["year", "period"])
    return recs


def run_backfill(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write every period's records, partitioned by year and period_code."""
    recs = financials_all_periods(spark, root)
    replace_partitions(recs, out_path, ["year", "period_code"])
    return recs


def merge_latest(spark: SparkSession, records: DataFrame, table_path: str) -> DataFrame:
    """Upsert ``records`` into the financials table keyed by (ticker, year, period_code).

    ``records`` has the columns of ``latest_financials`` plus
    ``modification_time``.  The newest archive by (modification_time, path)
    wins; merging only older archives changes nothing.  Only the ``year``
    partitions the batch touches are read and rewritten; the merged rows are
    checkpointed first because they are computed from the table being
    replaced.
    """
    schema = records.schema
    stored = stored_or_empty(spark, table_path, schema)
    touched = records.select("year").distinct()
    merged = newest_per_key(stored.join(touched, "year", "left_semi").unionByName(records))
    ensure_checkpoint_dir(spark)
    out = merged.select(*schema.names).checkpoint()
    replace_partitions(out, table_path, ["year"])
    return out


def latest_financial_records(spark: SparkSession, root: str) -> DataFrame:
    """Records in the shape ``merge_latest`` takes (``latest_financials`` plus
    the archive's ``modification_time``)."""
    return all_records(spark, root).select("ticker", "year", "period_code", "path", "modification_time",
                                           *metric_values())
