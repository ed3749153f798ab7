"""Reference SQL (DuckDB) for the alerts on missing bars."""

MISSING_BAR_ALERTS_SQL = """
WITH bars AS (
    SELECT q.ticker, CAST(q.ts + INTERVAL 7 HOUR AS DATE) AS date, q.fetched_at, q.volume
    FROM (SELECT ticker, timezone('UTC', ts) AS ts, timezone('UTC', fetched_at) AS fetched_at, volume FROM quotes) q
    WHERE regexp_replace(q.ticker, '\\.JK$', '') IN (SELECT ticker FROM tickers)
),
in_time AS (SELECT * FROM bars WHERE fetched_at <= date + INTERVAL 20 HOUR),
missed AS (
    SELECT DISTINCT t.ticker || '.JK' AS ticker, d.date
    FROM (SELECT DISTINCT date FROM in_time WHERE volume > 0) d
    JOIN tickers t ON t.is_active AND t.listed_on <= d.date
    WHERE NOT EXISTS (SELECT 1 FROM in_time i WHERE i.ticker = t.ticker || '.JK' AND i.date = d.date)
)
SELECT m.ticker, m.date, max(b.date) AS last_date
FROM missed m
LEFT JOIN bars b ON b.ticker = m.ticker AND b.date < m.date AND b.fetched_at <= m.date + INTERVAL 20 HOUR
GROUP BY m.ticker, m.date
"""
