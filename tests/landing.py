"""Writing small landing tables, and comparing a query with its reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

LANDING_TABLES = ["tickers", "quotes", "listing_pages", "article_pages", "articles",
                  "filing_links", "filing_archives"]


def write_rows(spark, root: str, name: str, schema, rows: list[dict]) -> None:
    """Write a landing table from rows that leave out what doesn't matter."""
    values = [tuple(row.get(field.name) for field in schema.fields) for row in rows]
    spark.createDataFrame(values, schema).write.parquet(f"{root}/{name}.parquet")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(rows):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, list):
            return tuple(v)
        return v
    return sorted(repr(tuple(norm(x) for x in r)) for r in rows)


def assert_matches_sql(df, folder: str, sql: str):
    spark_rows = normalise(df.collect())
    con = duck(folder)
    ref = con.execute(sql)
    names = [d[0] for d in ref.description]
    ref_rows = normalise(ref.fetchall())
    assert df.columns == names
    assert len(spark_rows) == len(ref_rows)
    assert spark_rows == ref_rows
