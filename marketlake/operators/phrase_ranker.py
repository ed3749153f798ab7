"""A summariser that learns from good summaries which parts of an article to take.

An article is cut into phrases: at most ``PHRASE_WORDS`` neighbouring words of
one sentence.  A logistic regression, fitted by Spark over all stored pairs of
body and summary, estimates for each phrase how likely its words are part of the
summary: from where it stands, and from how much its words are what the article
is about.  A summary then takes the phrases that make the expected overlap with a
good summary largest.  A sentence is always taken from its beginning on.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.pieces import pieces

# Executors get this module's code with each UDF (pickled by value), so they
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PHRASE_WORDS = 8
_SENTENCE = re.compile(r"[.!?][\"')\]]*$")
_LETTERS = re.compile(r"\w+")


def phrases(text: str) -> Iterator[tuple[int, list[str], list[float]]]:
    """Each phrase's sentence number, its words and its features, in text order."""
    words = text.split()
    stems = [" ".join(_LETTERS.findall(word.lower())) for word in words]
    frequent = Counter(stem for stem in stems if len(stem) > 3)
    most = max(frequent.values(), default=1)
    sentence, start, at = 0, 0, 0
    while at < len(words):
        end = at + 1
        while end < len(words) and end - at < PHRASE_WORDS and not _SENTENCE.search(words[end - 1]):
            end += 1
        own = stems[at:end]
        yield sentence, words[at:end], [
            at / 100, math.log1p(at), math.log1p(sentence), math.log1p(at - start), at / len(words), math.log1p(len(words)),
            sum(frequent[stem] for stem in own) / len(own) / most, float(any(map(str.isdigit, "".join(own))))]
        if _SENTENCE.search(words[end - 1]):
            sentence, start = sentence + 1, end
        at = end


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each phrase how many of its words the summary has, and how many it lacks; repeats match one to one."""
    for batch in batches:
        for bodies, summaries in pieces(batch.column("body"), batch.column("summary")):
            labels, weights, values = [], [], []
            for body, summary in zip(bodies, summaries):
                left = Counter(summary.lower().split())
                for _, words, features in phrases(body):
                    held = 0
                    for word in words:
                        if left[word.lower()] > 0:
                            left[word.lower()] -= 1
                            held += 1
                    for label, count in ((1.0, held), (0.0, len(words) - held)):
                        if count:
                            labels.append(label)
                            weights.append(float(count))
                            values.append(features)
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels, pa.float64()), pa.array(weights, pa.float64()), pa.array(values, pa.list_(pa.float64()))],
                names=["label", "weight", "features"])


def fit_ranker(pairs: DataFrame) -> LogisticRegressionModel | None:
    """Fit the phrase ranker on all rows of ``pairs`` (``body`` and its good ``summary``); None without any."""
    examples = (pairs.where("body IS NOT NULL AND summary IS NOT NULL").select("body", "summary")
                .mapInArrow(_examples, "label double, weight double, features array<double>")
                .withColumn("features", array_to_vector("features")))
    if examples.isEmpty():
        return None
    return LogisticRegression(weightCol="weight", maxIter=30, regParam=1e-4).fit(examples)


def chosen_phrases(sizes: list[int], chances: list[float], max_words: int) -> list[int]:
    """The phrases that make the expected overlap with a good summary largest.

    Overlap is twice the shared words over the words of both.  For a given
    length the likeliest phrases are best, so only as many sets as there are
    phrases have to be compared.
    """
    expected = sum(n * p for n, p in zip(sizes, chances))
    best, best_overlap, taken, total, shared = 0, -1.0, [], 0, 0.0
    for i in sorted(range(len(sizes)), key=lambda i: (-chances[i], i)):
        if total + sizes[i] > max_words:
            break
        taken.append(i)
        total += sizes[i]
        shared += sizes[i] * chances[i]
        overlap = 2 * shared / (total + expected)
        if overlap > best_overlap:
            best, best_overlap = len(taken), overlap
    return sorted(taken[:best])


def ranker_model(model: LogisticRegressionModel) -> Callable[[], Callable[[str, int, int], str]]:
    """The fitted ranker as a model factory for ``operators.summarize.summarize``."""
    weights, intercept = [float(w) for w in model.coefficients], float(model.intercept)

    def summary(text: str, max_words: int, min_words: int) -> str:
        found, chances, sentence = list(phrases(text)), [], None
        for number, _, features in found:
            z = intercept + sum(w * x for w, x in zip(weights, features))
            chance = 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))
            # no phrase is likelier than those before it in its sentence, so they are taken first
            chances.append(min(chance, chances[-1]) if number == sentence else chance)
            sentence = number
        picked = chosen_phrases([len(words) for _, words, _ in found], chances, max_words)
        return " ".join(word for i in picked for word in found[i][1]) or text

    return lambda: summary
