"""The trained summariser: better than plain baselines on held-out articles, and within its budget."""

from __future__ import annotations

from collections import Counter

import pytest

from landing import write_rows
from marketlake import schemas
from marketlake.operators.phrase_ranker import chosen_phrases, phrases
from marketlake.operators.summarize import frequency_summary
from marketlake.plans import summaries


def overlap(one: str, two: str) -> float:
    a, b = Counter(one.lower().split()), Counter(two.lower().split())
    return 2 * sum((a & b).values()) / (a.total() + b.total())


def budget(body: str) -> int:
    return min(150, len(body.split()) // 2 + 20)


def test_beats_baselines_on_held_out_articles(spark, sf01):
    got = {(r.url, r.body): r.summary for r in summaries.trained_summaries(spark, sf01).collect()}
    assert got and all(0 < len(s.split()) <= budget(body) for (_, body), s in got.items())
    stored = [(r.url, r.body, r.summary) for r in spark.read.parquet(f"{sf01}/articles.parquet").collect()
              if (r.url, r.body) in got and r.summary and r.summary.strip() and r.summary != r.body]
    assert len(stored) > 20

    def mean(summarise):
        return sum(overlap(summarise(url, body), good) for url, body, good in stored) / len(stored)
    trained = mean(lambda url, body: got[url, body])
    assert trained > mean(lambda _, body: " ".join(body.split()[:budget(body)])) + 0.02
    assert trained > mean(lambda _, body: frequency_summary(body, budget(body), 0)) + 0.02


@pytest.mark.parametrize("where", ["first", "last"])
def test_learns_where_summaries_come_from(spark, tmp_dir, where):
    # Articles made up for the test: their summary is the first or the last sentence.
    def article(i, day):
        sentences = [" ".join(f"w{i}x{s}x{w}" for w in range(9)) + "." for s in range(8)]
        return {"url": f"u{i}", "title": "t", "date_text": day, "body": " ".join(sentences),
                "summary": sentences[0 if where == "first" else -1]}
    rows = [article(i, "2024-05-01") for i in range(150)] + [article(i, "2025-02-01") for i in range(200, 210)]
    write_rows(spark, tmp_dir, "articles", schemas.ARTICLES, rows)
    good = {r["url"]: r["summary"] for r in rows}
    got = summaries.trained_summaries(spark, tmp_dir).collect()
    assert len(got) == 10 and all(overlap(r.summary, good[r.url]) > 0.8 for r in got)


def test_without_anything_to_learn_from(spark, tmp_dir):
    rows = [{"url": "u", "title": None, "date_text": "01/02/25", "body": "one two three", "summary": None},
            {"url": "u", "title": None, "date_text": "01/02/25", "body": "one two three", "summary": ""},
            {"url": "v", "title": None, "date_text": "2025-01-01", "body": " ", "summary": "x"},
            {"url": "w", "title": None, "date_text": "2024-12-31", "body": "old", "summary": "old"}]
    write_rows(spark, tmp_dir, "articles", schemas.ARTICLES, rows)
    assert [tuple(r) for r in summaries.trained_summaries(spark, tmp_dir).collect()] == [("u", "one two three", "one two three")]


def test_phrases_hold_every_word_and_end_with_sentences():
    text = "One two. " + "w " * 20 + 'end." Last  part'
    found = list(phrases(text))
    assert [w for _, words, _ in found for w in words] == text.split()
    assert [(n, len(words)) for n, words, _ in found] == [(0, 2), (1, 8), (1, 8), (1, 5), (2, 2)]


def test_choice_is_the_best_of_all_sets():
    sizes, chances = [3, 8, 2, 5], [0.9, 0.2, 0.7, 0.5]
    expected = sum(n * p for n, p in zip(sizes, chances))

    def value(chosen):
        return 2 * sum(sizes[i] * chances[i] for i in chosen) / (sum(sizes[i] for i in chosen) + expected)
    sets = [[i for i in range(4) if mask >> i & 1] for mask in range(1, 16)]
    assert value(chosen_phrases(sizes, chances, 100)) == max(map(value, sets))
