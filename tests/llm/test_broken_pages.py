"""Deep, broken and spanned markup."""

from __future__ import annotations

import time

import pytest

from quern.llm.html_text import layout, parse


@pytest.mark.parametrize("page", ["<div " * 200_000, "<div>" * 200_000, "<a b='" * 150_000 + ">", "<p>" + "<b>" * 300_000, "<!x " * 250_000])
def test_a_megabyte_of_unclosed_tags_takes_linear_time(page):
    start = time.process_time()
    layout(parse(page))
    # Quadratic time would take minutes.
    assert time.process_time() - start < 10


@pytest.mark.parametrize("depth", [1, 149, 160, 2_000])
def test_hidden_text_stays_hidden_at_any_depth(depth):
    page = "<div>" * depth + "seen<div hidden>not <b>this</b></div> too" + "</div>" * depth + " end"
    assert layout(parse(page)).split() == ["seen", "too", "end"]


def test_an_open_quote_ends_with_its_tag():
    assert layout(parse("<p title=\"x>one</p><p>two")) == "one\n\ntwo"


@pytest.mark.parametrize(("rows", "text"), [
    ("<td colspan=2>ab<td>c<tr><td>1<td>2<td>3", "ab    c\n1  2  3"),
    ("<td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e", "a  b\n   c\nd  e"),
    ("<td colspan=2>a long title<td>c<tr><td>1<td>2<td>3", "a long title  c\n1  2          3"),
    ("<td colspan=x>a<td>b<tr><td colspan=0>c<td colspan=9999999999999>d", "a  b\nc  d"),
])
def test_cells_stand_in_their_columns(rows, text):
    assert layout(parse(f"<table><tr>{rows}</table>")) == text
