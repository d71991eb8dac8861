"""Main text of web pages made up for the test, and minimum cuts against all labellings."""

import random
from itertools import product

import pytest

from chatfunnel.llm.main_text import content, source_side, with_main_text

LONG = "The harbour was quiet that morning, and nobody on the pier expected the small boat to return before the storm had passed over the bay."
PAGES = {
    "marked": (f"<title>No</title><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Title &amp; more</h1><p>Short.<p>{LONG}</article><footer>&copy; us</footer>", f"Title & more Short. {LONG}"),
    "nested": (f"<main><header><h1>Title</h1></header><p>{LONG}</p><aside>See also</aside><div class='ad'>{LONG} Buy!</div><p>End</p>"
               f"<section id=comments><article><p>{LONG} I agree.</p></article></section></main>", f"Title {LONG} End"),
    "wrapped in a form": (f"<body><form><div class=cookie-notice>We use cookies.</div><article><p>{LONG}</p><form>Your e-mail <input></form></article></form>", LONG),
    "without hints": (f"<div><a href=a>News</a></div><div><a href=b>Sport</a></div><div><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></div><div><a href=c>Imprint</a></div>", f"{LONG} Yes. {LONG}"),
    "broken": ("<article><p>a <b>b<br>c\n\t d</i><![if x]><!-- no --><script>'</p>'</script> &eacute;&am</p", "a b c d é&am"),
    "plain text": (LONG, LONG),
    "only a menu": ("<nav>Home</nav>", ""),
}
ODDS = [100 * (kind // 3 % 4) - 50 - 150 * (kind % 3) for kind in range(24)]


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    html, text = PAGES[name]
    assert content(html, ODDS) == text


def test_minimum_cut_matches_all_labellings():
    random.seed(3)
    for _ in range(200):
        n = random.randrange(1, 8)
        costs = [random.randrange(-9, 10) for _ in range(n)]
        links = [(a, b, random.randrange(8)) for a in range(n) for b in range(a) if random.random() < 0.5]

        def price(inside):
            return sum(abs(c) for c, x in zip(costs, inside) if (c > 0) != x and c) + sum(c for a, b, c in links if inside[a] != inside[b])
        assert price(source_side(costs, links)) == min(map(price, product([False, True], repeat=n)))


def test_odd_rows_and_long_pages(spark):
    long = "<article>" + "<p>word &lt;b&gt;</p>" * 20000 + "</article><nav>" + "<li>x" * 20000
    pages = [(1, None, "old"), (2, "", "old"), (None, PAGES["marked"][0], None), (1, PAGES["marked"][0], "old"), (3, long, "x")]
    rows = with_main_text(spark.createDataFrame(pages, "page_id long, html string, text string")).collect()
    assert [r.text for r in rows] == ["", "", PAGES["marked"][1], PAGES["marked"][1], " ".join(["word <b>"] * 20000)]
    assert with_main_text(spark.createDataFrame([], "html string")).count() == 0
