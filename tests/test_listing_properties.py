"""Property test: listing extraction on generated pages equals the pairing
the generator intends (links and dates paired by position across the page)."""

from __future__ import annotations

import html as htmllib

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.operators.html import parse_listing

words = st.text(alphabet=st.sampled_from(list("abcXYZ &<>\"'")), min_size=1, max_size=12)
pad = st.sampled_from(["", " ", "\t", "\n  ", " "])
href = st.sampled_from(["/news/a.html", "/news/b-1.html", "http://www.newsdesk.example/x.html", "https://other.example/y"])
item = st.one_of(
    st.tuples(st.just("full"), words, words, href, pad),
    st.tuples(st.just("nodate"), words, words, href, pad),
    st.tuples(st.just("advert"), words, words, href, pad),
)


def _li(kind, date, title, link, p):
    d = f"<b>{p}{htmllib.escape(date)}{p}</b>"
    a = f'<a href="{link}">{p}{htmllib.escape(title)}{p}</a>'
    if kind == "full":
        return f"<li>{d}{a}</li>"
    if kind == "nodate":
        return f"<li>{a}</li>"
    return f'<li class="ad">{d}<span>Iklan</span></li>'


@settings(max_examples=200, deadline=None)
@given(st.lists(item, max_size=12), st.lists(item, max_size=3), st.booleans())
def test_pairing_by_position(items, sidebar, sidebar_first):
    main = '<div class="box"><h2>x</h2><ul class="news">' + "".join(_li(*i) for i in items) + "</ul></div>"
    side = '<div class="box sidebar"><ul class="news">' + "".join(_li(*i) for i in sidebar) + "</ul></div>"
    page = "<html><body>" + (side + main if sidebar_first else main + side) + "</body></html>"
    parsed = parse_listing(page)
    links = [(title.strip(), link) for kind, _, title, link, _ in items if kind != "advert"]
    dates = [date.strip() for kind, date, _, _, _ in items if kind != "nodate"]
    assert [(x["title"], x["href"]) for x in parsed["links"]] == links
    assert parsed["dates"] == dates
