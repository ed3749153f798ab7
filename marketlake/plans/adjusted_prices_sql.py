"""Reference SQL (DuckDB dialect) for the adjusted bars and the market totals."""

from marketlake.plans.prices_sql import _BAR, _UNIVERSE

ADJUSTED_BARS_SQL = _UNIVERSE + f""", bars AS (
  SELECT ticker, d AS date, {_BAR},
         coalesce(arg_max(stock_splits, seq) FILTER (stock_splits > 0), 1) AS split,
         coalesce(arg_max(dividends, seq) FILTER (dividends > 0), 0) AS dividend
  FROM u GROUP BY ticker, d
), priced AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM bars
), factors AS (
  SELECT *, CASE WHEN before > dividend THEN (1 - dividend / before) / split ELSE 1 / split END AS own FROM priced
), later AS (
  SELECT *, coalesce(product(own) OVER w, 1) AS factor, coalesce(product(split) OVER w, 1) AS shares FROM factors
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT ticker, date, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close,
       volume * shares AS volume, factor FROM later
"""

MARKET_TOTALS_SQL = _UNIVERSE + """, latest AS (
  SELECT ticker, ts, d, arg_max(struct_pack(c := close, v := volume), seq) AS bar FROM u GROUP BY ticker, ts, d
), traded AS (
  SELECT l.ticker, d, t.sector, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, bar.c AS close, bar.v AS volume
  FROM latest l JOIN tickers t ON regexp_replace(l.ticker, '\\.JK$', '') = t.ticker
)
SELECT CASE grouping(sector, year, month) WHEN 0 THEN 'sector_month' WHEN 4 THEN 'month' WHEN 3 THEN 'sector' ELSE 'all' END AS level,
       sector, year, month, CAST(sum(volume) AS BIGINT) AS volume, sum(close * volume) AS value,
       count(DISTINCT ticker) AS tickers, count(DISTINCT d) AS dates
FROM traded GROUP BY GROUPING SETS ((sector, year, month), (year, month), (sector), ()) HAVING count(*) > 0
"""

TICKER_CORRELATIONS_SQL = _UNIVERSE + f""", calendar AS (
  SELECT d AS date, row_number() OVER (ORDER BY d) AS n FROM (SELECT DISTINCT d FROM u WHERE volume > 0)
), adjusted AS ({ADJUSTED_BARS_SQL}), closes AS (
  SELECT ticker, date, n, close, lag(n) OVER w AS last_n, lag(close) OVER w AS last_close
  FROM adjusted JOIN calendar USING (date) WINDOW w AS (PARTITION BY ticker ORDER BY date)
), returns AS (
  SELECT ticker, date, close / last_close - 1 AS change FROM closes
  WHERE last_n = n - 1 AND last_close <> 0 AND close IS NOT NULL
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS dates,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM returns a JOIN returns b ON a.date = b.date AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker HAVING count(*) >= 3
"""
