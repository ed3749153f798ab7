"""marketlake: Spark jobs for an exchange's market data.

Three families of jobs share one library:

* prices  - land fetched quote bars, then roll them up into daily, monthly and
  yearly OHLCV bars;
* news    - turn saved listing and article pages into stored, summarised
  articles and count them per period;
* filings - expand downloaded XBRL archives, resolve the reporting company and
  extract twelve standard financial metrics.

Every operator is a ``DataFrame -> DataFrame`` function; I/O lives in
``marketlake.sources``.  Query functions in ``marketlake.plans`` take
``(spark, root)`` where ``root`` is the folder holding the landing tables.
"""

__all__ = ["schemas"]
