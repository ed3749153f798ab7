"""Reference SQL (DuckDB dialect) for the price queries.

NaN is tested as ``lower(CAST(x AS VARCHAR)) LIKE '%nan'``: DuckDB orders NaN above every number
and treats all NaNs as equal.

Each constant states, over the landing tables registered as views under
their own names, what the query of the same name in ``prices`` returns.
Tests run both and compare.
"""

# Cleaned universe rows: universe tickers (without '.JK'), NaN read as null,
# one row per landed seq, with the Jakarta local date.
_UNIVERSE = """
WITH u AS (
  SELECT ticker, ts, seq,
         max(CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE open END) AS open,
         max(CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan' THEN NULL ELSE high END) AS high,
         max(CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan' THEN NULL ELSE low END) AS low,
         max(CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END) AS close,
         max(volume) AS volume,
         max(CASE WHEN lower(CAST(dividends AS VARCHAR)) LIKE '%nan' THEN NULL ELSE dividends END) AS dividends,
         max(CASE WHEN lower(CAST(stock_splits AS VARCHAR)) LIKE '%nan' THEN NULL ELSE stock_splits END) AS stock_splits,
         max(fetched_at) AS fetched_at,
         CAST(ts AT TIME ZONE 'Asia/Jakarta' AS DATE) AS d
  FROM quotes
  WHERE regexp_replace(ticker, '\\.JK$', '') IN (SELECT ticker FROM tickers)
  GROUP BY ticker, ts, seq
)
"""

_BAR = """
  first(open ORDER BY ts, seq) AS open,
  max(high) AS high,
  min(low) AS low,
  last(close ORDER BY ts, seq) AS close,
  CAST(sum(volume) AS BIGINT) AS volume
"""

QUOTE_INGEST_SQL = _UNIVERSE + """
SELECT ticker, ts, open, high, low, close, volume, dividends, stock_splits, seq, fetched_at FROM u
"""

DAILY_BARS_ALL_SQL = _UNIVERSE + f"""
SELECT ticker, d AS date, {_BAR} FROM u GROUP BY ticker, d
"""

MONTHLY_BARS_ALL_SQL = _UNIVERSE + f"""
SELECT ticker, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, {_BAR}
FROM u GROUP BY ticker, year(d), month(d)
"""

YEARLY_BARS_ALL_SQL = _UNIVERSE + f"""
SELECT ticker, CAST(year(d) AS INTEGER) AS year, {_BAR} FROM u GROUP BY ticker, year(d)
"""

DAILY_BARS_SQL = _UNIVERSE + f"""
SELECT ticker, d AS date, {_BAR} FROM u
WHERE d = (SELECT max(d) FROM u)
GROUP BY ticker, d
"""

# Default as_of 2025-07-01 00:00 Jakarta: the month before is June 2025.
MONTHLY_BARS_SQL = _UNIVERSE + f"""
SELECT ticker, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, {_BAR}
FROM u WHERE year(d) = 2025 AND month(d) = 6
GROUP BY ticker, year(d), month(d)
"""

# Default as_of 2025-01-01 00:00 Jakarta: the year before is 2024.
YEARLY_BARS_SQL = _UNIVERSE + f"""
SELECT ticker, CAST(year(d) AS INTEGER) AS year, {_BAR}
FROM u WHERE year(d) = 2024
GROUP BY ticker, year(d)
"""

LATEST_TRADING_DAY_SQL = _UNIVERSE + """
SELECT d AS latest_date, count(*) AS rows FROM u
WHERE d = (SELECT max(d) FROM u)
GROUP BY d
"""

TRADING_DAYS_SQL = _UNIVERSE + """
SELECT d AS trade_date, count(DISTINCT ticker) AS tickers, count(*) AS bars
FROM u GROUP BY d
"""

LATEST_DAY_MISSING_TICKERS_SQL = _UNIVERSE + """
SELECT ticker, max(d) AS last_date FROM u
GROUP BY ticker
HAVING max(d) < (SELECT max(d) FROM u)
"""

REPEATED_BARS_SQL = """
SELECT ticker, ts,
       count(DISTINCT seq) AS fetches,
       count(*) AS rows,
       count(DISTINCT volume) AS volumes,
       min(seq) AS first_seq,
       max(seq) AS last_seq
FROM quotes
GROUP BY ticker, ts
HAVING count(DISTINCT seq) > 1
"""

QUOTE_REJECTS_SQL = """
WITH r AS (
  SELECT seq, ticker, ts,
    CASE
      WHEN regexp_replace(ticker, '\\.JK$', '') NOT IN (SELECT ticker FROM tickers) THEN 'unknown_ticker'
      WHEN close IS NULL OR lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN 'missing_close'
      WHEN high IS NOT NULL AND NOT lower(CAST(high AS VARCHAR)) LIKE '%nan' AND low IS NOT NULL AND NOT lower(CAST(low AS VARCHAR)) LIKE '%nan' AND high < low
        THEN 'inverted_range'
      WHEN (open IS NOT NULL AND NOT lower(CAST(open AS VARCHAR)) LIKE '%nan' AND open <= 0)
        OR (high IS NOT NULL AND NOT lower(CAST(high AS VARCHAR)) LIKE '%nan' AND high <= 0)
        OR (low IS NOT NULL AND NOT lower(CAST(low AS VARCHAR)) LIKE '%nan' AND low <= 0)
        OR (close IS NOT NULL AND NOT lower(CAST(close AS VARCHAR)) LIKE '%nan' AND close <= 0) THEN 'nonpositive_price'
    END AS reason
  FROM quotes
)
SELECT DISTINCT seq, ticker, ts, reason FROM r WHERE reason IS NOT NULL
"""

DEDUPLICATED_QUOTES_SQL = _UNIVERSE + """
SELECT ticker, ts,
       last(open ORDER BY seq) AS open,
       last(high ORDER BY seq) AS high,
       last(low ORDER BY seq) AS low,
       last(close ORDER BY seq) AS close,
       last(volume ORDER BY seq) AS volume,
       max(seq) AS seq,
       last(fetched_at ORDER BY seq) AS fetched_at,
       count(*) AS fetches
FROM u GROUP BY ticker, ts
"""

TICKER_MONTH_COVERAGE_SQL = _UNIVERSE + """
SELECT ticker, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(DISTINCT d) AS days,
       count(*) AS bars,
       count(*) FILTER (WHERE volume = 0) AS zero_volume_bars,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume_bars,
       count(*) FILTER (WHERE fetched_at > ts + INTERVAL 1 DAY) AS late_bars
FROM u GROUP BY ticker, year(d), month(d)
"""

TOP_VOLUME_TICKERS_MONTHLY_SQL = _UNIVERSE + """
, m AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, ticker,
         CAST(sum(volume) AS BIGINT) AS volume
  FROM u GROUP BY 1, 2, 3
  HAVING sum(volume) IS NOT NULL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY volume DESC, ticker ASC) AS INTEGER) AS rank
  FROM m
)
SELECT year, month, rank, ticker, volume FROM r WHERE rank <= 10
"""

LAST_BAR_PER_TICKER_SQL = _UNIVERSE + f"""
, last_day AS (SELECT ticker AS t, max(d) AS ld FROM u GROUP BY ticker)
SELECT ticker, d AS date, {_BAR}
FROM u JOIN last_day ON u.ticker = last_day.t AND u.d = last_day.ld
GROUP BY ticker, d
"""
