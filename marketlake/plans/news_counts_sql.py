"""Reference SQL (DuckDB dialect) for the news collection reports in
``news_counts``."""

# Date of an article: the leading yyyy-mm-dd of the trimmed date text when it
# is a real date followed by nothing, a space or 'T'.
_DATED = r"""
WITH a AS (
  SELECT *,
    CASE WHEN regexp_matches(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[ T])')
         THEN try_strptime(substr(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d')::DATE
    END AS d
  FROM articles
), dated AS (
  SELECT *, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month FROM a WHERE d IS NOT NULL
)
"""

MONTHLY_NEWS_COUNTS_ALL_SQL = _DATED + """
SELECT year, month, count(title) AS article_count FROM dated GROUP BY year, month
"""

YEARLY_NEWS_COUNTS_ALL_SQL = _DATED + """
SELECT year, count(title) AS article_count FROM dated GROUP BY year
"""

# Default as_of 2025-07-01 Jakarta: June 2025.
MONTHLY_NEWS_COUNTS_SQL = _DATED + """
SELECT year, month, count(title) AS article_count FROM dated
WHERE year = 2025 AND month = 6 GROUP BY year, month
"""

# Default as_of 2025-01-01 Jakarta: 2024.
YEARLY_NEWS_COUNTS_SQL = _DATED + """
SELECT year, count(title) AS article_count FROM dated WHERE year = 2024 GROUP BY year
"""

UNDATED_ARTICLES_SQL = _DATED + """
SELECT url, date_text, count(*) AS rows FROM a WHERE d IS NULL GROUP BY url, date_text
"""

REPEATED_ARTICLE_URLS_SQL = """
SELECT url, count(*) AS copies, count(DISTINCT title) AS titles, count(DISTINCT body) AS bodies
FROM articles GROUP BY url HAVING count(*) > 1
"""

SUMMARY_FALLBACKS_SQL = _DATED + """
SELECT year, month, count(*) AS rows,
       count(*) FILTER (WHERE summary = body) AS fallback,
       count(*) FILTER (WHERE summary IS NULL) AS missing
FROM dated GROUP BY year, month
"""

TICKER_NEWS_MENTIONS_SQL = _DATED + r"""
SELECT t.ticker, year, month, count(DISTINCT url) AS articles
FROM dated JOIN tickers t
  ON regexp_matches(dated.title, '(^|[^\pL\p{Nd}])' || t.ticker || '($|[^\pL\p{Nd}])')
GROUP BY t.ticker, year, month
"""

TICKER_MONTHLY_OVERVIEW_SQL = r"""
WITH u AS (
  SELECT ticker, ts, seq,
         max(CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE open END) AS open,
         max(CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan' THEN NULL ELSE high END) AS high,
         max(CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan' THEN NULL ELSE low END) AS low,
         max(CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END) AS close,
         max(volume) AS volume,
         CAST(ts AT TIME ZONE 'Asia/Jakarta' AS DATE) AS d
  FROM quotes
  WHERE regexp_replace(ticker, '\.JK$', '') IN (SELECT ticker FROM tickers)
  GROUP BY ticker, ts, seq
), bars AS (
  SELECT ticker, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         first(open ORDER BY ts, seq) AS open, max(high) AS high, min(low) AS low,
         last(close ORDER BY ts, seq) AS close, CAST(sum(volume) AS BIGINT) AS volume
  FROM u GROUP BY ticker, year(d), month(d)
), a AS (
  SELECT *,
    CASE WHEN regexp_matches(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[ T])')
         THEN try_strptime(substr(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d')::DATE
    END AS d
  FROM articles
), m AS (
  SELECT t.ticker AS code, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         count(DISTINCT url) AS n
  FROM a JOIN tickers t
    ON regexp_matches(a.title, '(^|[^\pL\p{Nd}])' || t.ticker || '($|[^\pL\p{Nd}])')
  WHERE d IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT b.ticker, b.year, b.month, b.open, b.high, b.low, b.close, b.volume, coalesce(m.n, 0) AS mentions
FROM bars b LEFT JOIN m
  ON regexp_replace(b.ticker, '\.JK$', '') = m.code AND b.year = m.year AND b.month = m.month
"""
