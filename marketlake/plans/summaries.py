"""Training a summariser on the summaries that are stored already, and using it."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import listing_date
from marketlake.functions.text import strip_unicode
from marketlake.operators.phrase_ranker import fit_ranker, ranker_model
from marketlake.operators.summarize import default_model
from marketlake.plans.article_upkeep import summary_failed
from marketlake.plans.news_ingest import with_summary
from marketlake.session import scratch_path
from marketlake.sources.tables import read_table

DEFAULT_CUTOFF = "2025-01-01"


def train_summariser(articles: DataFrame, model_path: str, cutoff: str | dt.date = DEFAULT_CUTOFF) -> bool:
    """Fit a summariser on articles dated before ``cutoff`` and save it at ``model_path``.

    Only articles whose stored summary is a good one count.  Returns whether there
    were any; without them nothing is saved.
    """
    dated = articles.where(listing_date("date_text") < F.lit(cutoff).cast("date"))
    model = fit_ranker(dated.where(~summary_failed()).select("body", "summary").distinct())
    if model is not None:
        model.write().overwrite().save(model_path)
    return model is not None


def saved_summariser(model_path: str):
    """The summariser saved at ``model_path``, as a ``model_factory`` for the news jobs."""
    return ranker_model(LogisticRegressionModel.load(model_path))


def trained_summaries(spark: SparkSession, root: str, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Summaries of the articles dated on or after ``cutoff``, from a model trained on the older ones.

    Without any older article with a good summary the untrained model is used.
    """
    articles = read_table(spark, root, "articles")
    path = scratch_path(spark, "summariser")
    factory = saved_summariser(path) if train_summariser(articles, path, cutoff) else default_model
    recent = articles.where((listing_date("date_text") >= F.lit(cutoff).cast("date")) & (strip_unicode("body") != ""))
    return with_summary(recent.select("url", "body").distinct(), factory).select("url", "body", "summary")
