"""How pages are laid out as text."""

from __future__ import annotations

import pytest

from hourcast.llm.html_text import page_text

CASES = {
    "highlighted code": ("<pre>\n<span>def f():</span>\n    <span>x</span> = <b>1</b>\n\n<i>f()</i>\n</pre><p>end",
                         "def f():\n    x = 1\n\nf()\n\nend"),
    "code in one piece": ("a<pre>  b\n  c</pre>d", "a\n\n  b\n  c\n\nd"),
    "page laid out in a cell": ("<table><tr><td><h1>Title</h1><p>One<p>Two<ul><li>a<li>b</ul></table>", "Title\n\nOne\n\nTwo\n\n- a\n- b"),
    "lines of neighbouring cells": ("<table><tr><td>a<br>bb<td>c<br>d<tr><td>ee<td>f</table>", "a   c\nbb  d\nee  f"),
    "spanned columns": ("<table><tr><th colspan=2>Name<th>Age<tr><td>Ann<td>Lee<td>41</table>", "Name      Age\nAnn  Lee  41"),
    "drawing": ("<svg><defs/><title>no</title><rect/><img/><text>Label</text></svg> after", "Label after"),
    "shown in hidden": ('<div style="visibility:hidden">no<b style="visibility: visible">yes</b>no</div>', "yes"),
    "gone with all in it": ('<div style="display:none">no<b style="visibility: visible">no</b></div>yes', "yes"),
}


@pytest.mark.parametrize("name", CASES)
def test_layout(name):
    page, text = CASES[name]
    assert page_text(page) == text


def test_a_long_cell_does_not_pad_other_rows():
    page = "<table>" + f"<tr><td>{'word ' * 20_000}<td>x" + "<tr><td>a<td>b" * 1000 + "</table>"
    assert len(page_text(page)) < 2 * len(page) + 70_000
    assert len(page_text("<table>" + "<tr><td colspan=1000>a<td>b" * 100 + "</table>")) < 1000
