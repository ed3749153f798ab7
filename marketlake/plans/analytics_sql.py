"""Reference SQL (DuckDB dialect) for the analytics queries that can be stated
exactly."""

SECTOR_MONTHLY_VOLUME_SQL = r"""
WITH u AS (
  SELECT ticker, ts, seq, max(volume) AS volume,
         CAST(ts AT TIME ZONE 'Asia/Jakarta' AS DATE) AS d
  FROM quotes
  WHERE regexp_replace(ticker, '\.JK$', '') IN (SELECT ticker FROM tickers)
  GROUP BY ticker, ts, seq
)
SELECT t.sector, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(sum(u.volume) AS BIGINT) AS volume, count(DISTINCT u.ticker) AS tickers, count(*) AS bars
FROM u JOIN tickers t ON regexp_replace(u.ticker, '\.JK$', '') = t.ticker
GROUP BY t.sector, year(d), month(d)
"""
