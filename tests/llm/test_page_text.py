"""Main text of pages: small pages made up for the tests."""

from __future__ import annotations

import random
import re

from ticketlens.llm.page_text import _tree, align, extract_page_text, layout, read_blocks


def text_of(html: str) -> str:
    return "\n".join(text for _, text in read_blocks(html)[1])


def test_parts_around_the_article_are_left_out():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head>
    <body class="with-sidebar"><header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <div class="ad">Buy</div><!-- <p>no</p> --><article><header><h1>Title &amp;  more</h1></header>
    <p>One<br>two <b>three</b>&nbsp;four<p>Five <span class="share-buttons">Share</span><form>Mail</form>
    <section id="comments"><article><p>First!</p></article></section></article>
    <aside>More</aside><div role="contentinfo">Imprint</div><footer>&copy; us</footer></body></html>"""
    assert text_of(html) == "Title & more\nOne two three four\nFive"


def test_pages_without_landmarks_and_damaged_pages():
    assert text_of("<div><p>a < b &lt; c</p>tail</div>") == "a < b < c\ntail"
    assert text_of("plain text") == "plain text"
    assert text_of("") == ""
    assert text_of("<p>cut &am") == "cut &am"
    assert text_of("<p>cut <a href='x") == "cut"
    assert text_of("<div class='widget'><p>all there is</p></div>") == "all there is"
    assert text_of("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>") == "a\nb\nc\nd"


def test_only_what_an_element_is_leaves_it_out():
    assert text_of('<div><p style="overflow:hidden">a</p><p title="The hidden garden">b</p><p data-role="nav">c</p><p>d</p></div>') == "a\nb\nc\nd"
    assert text_of("<div><p>a</p><p hidden>b</p><p HIDDEN=''>c</p><p class=promo>d</p></div>") == "a"
    assert text_of('<p>Top</p><div class="has-sidebar"><p>Text</p><div class="sidebar">More</div></div>') == "Top\nText"
    wrapped = '<p>Top</p><div class="sidebar-layout"><p>x</p><article><p>Text</p><p class="share">Share</p></article></div>'
    assert text_of(wrapped) == "Text"
    assert text_of(wrapped.replace("article>", "main>")) == "Text"
    assert text_of('<article>Text</article><div class="related"><article>Other</article></div>') == "Text"


def test_alignment_keeps_order_and_skips_what_only_one_page_has():
    short, _ = layout(read_blocks("<div><h1>a</h1><p>b</p></div>")[0])
    longer, _ = layout(read_blocks("<div><ul><li>x</li></ul><h1>a</h1><pre>y</pre><p>b</p></div>")[0])
    assert align(short, longer) == {0: 0, 1: 1, 2: 4, 3: 6}


def test_template_of_a_host_is_dropped_and_varying_text_kept(spark):
    rows = [(i, "http://a.example/x", f"<div><p>Welcome to our site</p><p>Text {i}</p></div>") for i in range(20)]
    rows += [(100 + i, "http://b.example/x", "<div><p>Welcome to our site</p></div>") for i in range(20)]
    rows += [(200, None, None), (201, "", ""), (202, "http://a.example/y", "<h1>Alone</h1>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_page_text(pages).collect()}
    assert len(texts) == len(rows)
    assert all(texts[i] == f"Text {i}" for i in range(20))
    assert texts[100] == "Welcome to our site"
    assert (texts[200], texts[201], texts[202]) == ("", "", "Alone")


def largest_match(a, b):
    """Plain recursive size of the largest match, as a check."""
    if a.label != b.label:
        return 0
    best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children, 1):
        for j, y in enumerate(b.children, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + largest_match(x, y))
    return 1 + best[-1][-1]


def test_alignment_is_the_largest_there_is():
    def page(rng, depth=0):
        return "<" + rng.choice("ab") + "".join(page(rng, depth + 1) for _ in range(rng.randrange(5 - depth))) + ">"

    rng = random.Random(5)
    for _ in range(300):
        one, two = f"<r{page(rng)}{page(rng)}>", f"<r{page(rng)}{page(rng)}>"
        found = align(one, two)
        assert len(found) == len(set(found.values())) == largest_match(_tree(one, {}), _tree(two, {}))
        labels = [re.findall(r"<(\w)", text) for text in (one, two)]
        assert all(labels[0][i] == labels[1][j] for i, j in found.items())
        assert sorted(found.values()) == [found[i] for i in sorted(found)]


def test_deep_and_long_pages_are_aligned():
    deep = [layout(read_blocks("<div>" * n + "<p>x</p>")[0])[0] for n in (3000, 2900)]
    assert len(align(*deep)) == 2901
    long = ["<r" + "<a>" * k + "<b>" * 5000 + "<c>>" for k in (1, 2)]
    assert len(align(*long)) == 5003
