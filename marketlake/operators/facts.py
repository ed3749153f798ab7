"""Choosing reported values from flattened XBRL facts.

Everything here is a Spark expression over the arrays produced by
``operators.xbrl.instance_parts`` - evaluated per document, with no shuffle.

Value of one tag ``T`` (among the root's ``idx-cor:T`` children):

* repeated tag - the first occurrence with text whose ``contextRef`` contains
  ``CurrentYear`` or that has no attributes; else occurrence 0 if it has text;
* single tag - its text; or, when it has no text, its first attributed,
  non-repeated child with text and a ``CurrentYear`` context, else the first
  such child with text;
* otherwise no value.

A metric takes the first candidate tag, in priority order, that yields a
value; the text is converted to a number afterwards, so text that is not a
number gives null without trying later tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import DECIMAL_NUMBER
from marketlake.operators.xbrl import FACT_PREFIX

CURRENT_CONTEXT = "CurrentYear"

# Metric column -> candidate tags (local names, prefix idx-cor:), in priority order.
METRIC_TAGS: dict[str, list[str]] = {
    "revenue": ["SalesAndRevenue"],
    "gross_profit": ["GrossProfit"],
    "operating_profit": ["ProfitLossFromContinuingOperations", "ProfitLoss"],
    "net_profit": ["ProfitLoss", "ProfitLossAttributableToParentEntity"],
    "cash": ["CashAndCashEquivalents"],
    "total_assets": ["Assets"],
    "short_term_borrowing": ["ShortTermBankLoans", "ShortTermLoans"],
    "long_term_borrowing": ["LongTermBankLoans", "LongTermLoans"],
    "total_equity": ["Equity", "EquityAttributableToEquityOwnersOfParentEntity"],
    "cash_from_operating": ["NetCashFlowsReceivedFromUsedInOperatingActivities",
                            "CashGeneratedFromUsedInOperations"],
    "cash_from_investing": ["NetCashFlowsReceivedFromUsedInInvestingActivities"],
    "cash_from_financing": ["NetCashFlowsReceivedFromUsedInFinancingActivities"],
}

METRICS = list(METRIC_TAGS)
TAGS = sorted({t for tags in METRIC_TAGS.values() for t in tags})


def tag_value_sql(facts: str, tag: str) -> str:
    """SQL expression: chosen text of tag ``tag`` in the ``facts`` array, or null.

    Written as one SQL expression (one round trip to build it) rather than as
    nested column calls.  ``get`` returns null past the end of an array.
    """
    name = FACT_PREFIX + tag
    occ = f"filter({facts}, f -> f.name = '{name}')"
    current = "coalesce(contains({v}.context_ref, '" + CURRENT_CONTEXT + "'), false)"
    preferred = f"filter({occ}, f -> f.text IS NOT NULL AND ({current.format(v='f')} OR f.n_attrs = 0))"
    repeated = f"coalesce(get({preferred}, 0).text, get({occ}, 0).text)"
    kids = f"filter(get({occ}, 0).children, c -> c.text IS NOT NULL AND c.n_attrs > 0 AND NOT c.repeated)"
    nested = f"coalesce(get(filter({kids}, c -> {current.format(v='c')}), 0).text, get({kids}, 0).text)"
    single = f"coalesce(get({occ}, 0).text, {nested})"
    return f"CASE WHEN size({occ}) > 1 THEN {repeated} WHEN size({occ}) = 1 THEN {single} END"


def tag_value(facts: str, tag: str) -> Column:
    """Chosen text of tag ``tag`` in the array column named ``facts``, or null."""
    return F.expr(tag_value_sql(facts, tag))


def _tag_col(tag: str) -> str:
    return f"_tag_{tag}"


def with_metric_sources(df: DataFrame, facts: str = "facts") -> DataFrame:
    """Add, per metric, a struct ``(tag, raw_text, value)`` named after the metric.

    Tag values are computed once per tag in a first projection and shared by
    the metrics that list the same tag.
    """
    tagged = df.withColumns({_tag_col(t): tag_value(facts, t) for t in TAGS})
    number = DECIMAL_NUMBER.replace("\\", "\\\\")
    metric_cols = {}
    for metric, tags in METRIC_TAGS.items():
        raw = "coalesce(" + ", ".join(_tag_col(t) for t in tags) + ")"
        source = "coalesce(" + ", ".join(f"CASE WHEN {_tag_col(t)} IS NOT NULL THEN '{t}' END" for t in tags) + ")"
        value = f"CASE WHEN {raw} RLIKE '{number}' THEN CAST({raw} AS DOUBLE) END"
        metric_cols[f"_src_{metric}"] = F.expr(
            f"named_struct('tag', {source}, 'raw_text', {raw}, 'value', {value})")
    return tagged.withColumns(metric_cols).drop(*[_tag_col(t) for t in TAGS])


def metric_values(prefix: str = "_src_") -> list[Column]:
    """The twelve metric columns (doubles) from ``with_metric_sources``."""
    return [F.col(f"{prefix}{m}.value").alias(m) for m in METRICS]


def metric_source_rows(prefix: str = "_src_") -> Column:
    """Array of ``(metric, tag, raw_text, value)``, one per metric, for unpivoting."""
    return F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{prefix}{m}.tag").alias("tag"),
                              F.col(f"{prefix}{m}.raw_text").alias("raw_text"),
                              F.col(f"{prefix}{m}.value").alias("value")) for m in METRICS])
