"""A task passes on what it makes of texts piece by piece, so its memory does not grow with Spark's batches."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from marketlake.operators import html, phrase_ranker

TEXT = "A sentence made up for the test, with 12 words in it. " * 40


def examples(rows):
    return phrase_ranker._examples(iter([pa.RecordBatch.from_pydict({"body": [TEXT] * rows, "summary": [TEXT[:200]] * rows})]))


def bodies(rows):
    return html._body_text(iter([pa.array([f'<div id="zoomthis">{TEXT}</div>'] * rows)]))


def listings(rows):
    item = '<li><b>2024-01-01</b><a href="/a">title</a></li>'
    return html._listing_parts(iter([pa.array([f'<div class="box"><ul class="news">{item * 20}</ul></div>'] * rows)]))


def peak(results) -> int:
    tracemalloc.start()
    try:
        for _ in results:
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("work", [examples, bodies, listings])
def test_memory_does_not_grow_with_the_batch(work):
    peak(work(1))  # what is made once, such as compiled patterns
    assert peak(work(1000)) < 2 * peak(work(200))


def test_every_row_comes_back_in_order():
    pages = [None if i % 7 == 0 else f'<div id="zoomthis">text {i}</div>' for i in range(1234)]
    found = pa.chunked_array(html._body_text(iter([pa.array(pages[:1000]), pa.array(pages[1000:])]))).to_pylist()
    assert found == [None if i % 7 == 0 else f"text {i}" for i in range(1234)]
