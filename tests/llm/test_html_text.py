"""All HTML pages in these tests, including the malformed ones, are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from gablemark.llm.html_text import extract_text, render_page
from tests.llm.corpus import table, with_clashing_columns
from tests.support import values

LAYOUT_CASES = {
    "<h1>A</h1><p>b\n  c<b>d</b><p>e<div>f</div><div>g</div>": "A\n\nb cd\n\ne\n\nf\ng",
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li><p>e</ol><li></ul>f": "- a\n- b\n  9. c\n     d\n\n  10. e\n\nf",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n  b\nc\n\n  d",
    "x<pre>\n a  b\n\n  <i>c</i></pre>": "x\n\n a  b\n\n  c",
    "1 < 2 &amp; 3 &lt;b&gt; &copy; <a title='>'>x": "1 < 2 & 3 <b> © x",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
}
TABLE_CASES = {
    "<table><tr><th>Name<th>N<tr><td>Al<td>12</table>z": "Name  N\nAl    12\n\nz",
    "<table><td>a<br>bb<td>c<tr><td colspan=2>wide cell<td>d": "a   c\nbb\nwide cell  d",
    "<table><tr><td rowspan=2>aa<td>b<tr><td>c</table>": "aa  b\n    c",
    "<table><caption>T</caption><tbody><tr><td>日本<td>x<tr><td>a<td>y</td>stray</table>": "T\nstray\n日本  x\na     y",
    "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table></table>": "a  b   c\n   dd  e",
    "<table><tr><td hidden>no<td>a<tr hidden><td>no<tr><td>b</table>": "a\nb",
}
VISIBILITY_CASES = {
    "<head><title>no</title><style>p{}</style>a<script>x='</p><p>no'</script><!-- <p>no -->b": "ab",
    "<p hidden>no<p>a<li style='color:red; DISPLAY: none'>no<li>b": "a\n\n- b",
    "<div style=visibility:hidden>no<b style='visibility:visible'>a</b></div>": "a",
    "<template><p>no</template><noscript>no</noscript><dialog>no</dialog><span aria-hidden=true>a": "a",
    "<details><summary>a</summary>no<p>no</details><details open>b</details>": "a\nb",
    "<svg><title>no</title><style/><text>a</text></svg><script>no": "a",
}
STYLESHEET_CASES = {
    "<p class='x ad'>no<p class=Ad>a<p id=i>no</p><STYLE>/* p{display:none} */ .ad, P#i { display: none }</STYLE>": "a",
    "<style>#i{display:block} .x{display:none} p{display:none}</style><p id=i class=x>a<p class=x>no<p>no": "a",
    "<style>.x{display:none}.y{display:block}</style><p class='y x'>a<p class=x style='display:block'>b": "a\n\nb",
    "<style>.x{display:none !important}</style><p class=x style='display:block'>no<p>a": "a",
    "<style>@import 'a{'; .x{visibility:hidden} b{visibility:visible}</style><p class=x>no<b>a": "a",
    "<style>@media print{p{display:none}} nav p, p:hover, p.x.y, :is(i,p,b){display:none}</style><p class=x>a": "a",
    "<style media=print>p{display:none}</style><noscript><style>p{display:none}</style></noscript><p>a": "a",
    "<!-- <style>p{display:none}</style> --><script>'<style>p{display:none}</style>'</script><p>a": "a",
    "<style>.tabs > .tab.open{display:block} .tab{display:none}</style><div class=tabs><p class='tab open'>a": "a",
    "<style>.row{display:block}</style><span class=row>a</span><span class=row>b</span><span>c</span>d": "a\nb\ncd",
    "<div style='white-space: pre-wrap'>a  b\nc</div>d  e<li style=white-space:pre>f\ng": "a  b\nc\nd e\n- f\n  g",
}


@pytest.mark.parametrize(
    ("html", "text"),
    (LAYOUT_CASES | TABLE_CASES | VISIBILITY_CASES | STYLESHEET_CASES).items(),
)
def test_renders_expected_text(html, text):
    assert render_page(html)[1] == text


TAGS = "p div b a ul ol li table tr td th tbody caption pre h1 br dd blockquote select option button".split()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=40,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    _, text = render_page("".join(f"{tag}w{index}." for index, tag in enumerate(tags)))
    assert sorted(map(int, re.findall(r"w(\d+)\.", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<table><tr><td colspan=999>"],
)
def test_deeply_nested_html_is_fully_rendered(opening):
    _, text = render_page(f"{opening}>x " * 5000)
    assert text.count("x") == 5000
    assert len(text) < 5000 * 500


@pytest.mark.parametrize(
    "piece",
    ["{", "}", "/*", "a,", "(", " ", "<style ", "i{display:none}", ";display:none"],
)
def test_large_malformed_stylesheet_does_not_drop_text(piece):
    assert (
        render_page(
            f"<p>a<style>{piece * 50_000}i{{{piece * 50_000};display:none}}</style>b"
        )[1]
        == "ab"
    )


def test_oversized_numeric_entity_is_left_unchanged():
    assert render_page("<p>&#" + "1" * 5000)[1] == "&#" + "1" * 5000


def test_oversized_cell_overflows_without_padding_other_rows():
    _, text = render_page(
        "<table><tr><td>" + "x" * 1_000_000 + "<td>y" + "<tr><td>a<td>b" * 1000
    )
    assert text.count("x") == 1_000_000 and len(text) < 1_100_000


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None, None),
        (1, "u", ""),
        *[(2, "u", "<title> A &amp;\nB </title>c")] * 2,
    ]
    pages_df = with_clashing_columns(
        table(spark, rows, "page_id long, url string, html string")
    )
    assert values(extract_text(pages_df)) == [
        (None, None, None, ""),
        (1, "u", None, ""),
        *[(2, "u", "A & B", "c")] * 2,
    ]
    assert extract_text(pages_df.limit(0)).collect() == []
