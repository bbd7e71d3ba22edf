"""The main text of small made-up sites, and node importance against plain counts."""

import collections
import math

import pytest

from tillbook.llm import page_text

MENU = "<nav><ul><li><a href=/>Home</a><li>News</ul></nav>"


def read(html):
    return [(b["text"], b["trust"] == 1) for b in page_text.read_page(html)[0]]


def test_blocks_are_read_from_careless_markup():
    assert read("<p><b>One &amp; two<br>three <i>four</i><p>five\n  six</b>!<div>a<hr>b</div>&copy;") == [
        ("One & two three four", True), ("five six!", True), ("a", True), ("b", True), ("©", True)]
    assert read("<table><tr><td>a<td>b<tr><th>c</table><ul><li>x<ul><li>y</ul><li>z</ul>") == [
        ("a b", True), ("c", True), ("x", True), ("y", True), ("z", True)]
    assert read("<script>var t='</p>'</script><style>p{}</style><!-- <p>no</p> --><title>t</title>") == []
    assert read("text </b></div></p> < 3 & more") == [("text", True), ("< 3 & more", True)]


@pytest.mark.parametrize("aside", [
    "<nav>x</nav>", "<header>x</header>", "<footer>x</footer>", "<aside>x</aside>", "<form>x<input></form>", "<div class=ad>x</div>",
    "<div class='cookie-notice'>x</div>", "<section id=comments><p>x</section>", "<div role=navigation>x</div>"])
def test_declared_asides_are_told_from_the_article(aside):
    body = "<article><header><h1>Title</h1></header><p>Main text.</article>"
    assert read(aside + body + aside) == [("x", False), ("Title", True), ("Main text.", True), ("x", False)]
    assert read(f"<div class='with-sidebar'><p>Text.</p>{aside}</div>") == [("Text.", True), ("x", False)]


def test_text_outside_a_declared_article_is_aside():
    assert read("<p>More for you<article><p>Story.</article>") == [("More for you", False), ("Story.", True)]


def site(host, number):
    """A page whose notice and teaser don't say what they are."""
    return (f"http://{host}/{number}", f"<body>{MENU}<div class=c7>All prices include tax.</div><div class=text><p>Story {number} of {host}."
                                       f"<p>It ends {'well' * number}.</div><div class=c9><p>Read the paper<p>every day</div></body>")


def test_branches_that_a_site_repeats_are_removed(spark):
    pages = [(i, *site("a.example", i)) for i in range(12)] + [(20, *site("b.example", 1))]
    pages += [(30, None, None), (31, "x", ""), (None, "http://A.example:80/0", pages[0][2])]
    rows = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in page_text.main_text(rows).collect()}
    assert len(found) == len(pages) and found[30] == found[31] == ""
    assert all(found[i] == f"Story {i} of a.example.\n\nIt ends {'well' * i}." for i in range(12)) and found[None] == found[0]
    # One page alone can't tell that a text repeats.
    assert found[20].startswith("All prices") and "Home" not in found[20]
    assert page_text.main_text(rows.limit(0)).count() == 0


def test_importance_is_the_entropy_of_texts_and_shapes(spark):
    texts = ["same", "same", "same", "own", "other", "same"]
    pages = [(i, "http://h/", f"<div><p>{t}<p>{'end' if i < 2 else i}</div>") for i, t in enumerate(texts)]
    rows = page_text.read_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.node: r.importance for r in page_text.node_importance(rows).collect()}
    spread = collections.Counter(x for i, t in enumerate(texts) if i != 1 for x in {t, "end" if i < 2 else str(i)})
    measured = 1 - sum(math.log(n) for n in spread.values()) / len(spread) / math.log(5)  # pages 0 and 1 are equal
    expected = (5 * measured + page_text.NEW_SITE) / (5 + page_text.NEW_SITE)
    shape = page_text.NEW_SITE / (5 + page_text.NEW_SITE)  # always built alike
    assert sorted(found.values()) == pytest.approx(sorted([expected, shape]))
