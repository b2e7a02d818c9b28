"""Pages that leave out tags, or put text where a table has no place for it."""

from __future__ import annotations

import pytest

from quern.llm.html_text import layout, parse


@pytest.mark.parametrize(("page", "text"), [
    ("<head><title>T</title><p>Hello", "Hello"),
    ("<html><head>\n<meta charset=utf-8><title>T</title>\nHello <b>you</b>", "Hello you"),
    ("<head><title>T</title><style>p{}</style></head><body><p>Hello", "Hello"),
    ("<table><tbody>one<tr>two<td>a<td>b</tr>three</tbody></table>", "onetwothree\na  b"),
    ("<table><tr><form><td>a</td></form><td>b</td></tr></table>", "a\nb"),
    ("<table><caption>c</caption><tbody><td>a<td>b</table>", "c\na  b"),
])
def test_all_visible_text_is_kept(page, text):
    assert layout(parse(page)) == text
