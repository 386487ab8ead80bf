import itertools
import random

from pyspark.sql import functions as F

from revlake.llm.main_text import extract_main_text, main_text, source_side

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p><p>no";</script>
<body class="has-sidebar"><header><h2>Site name</h2></header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, and this sentence is long enough to look like a paragraph of prose.</p></div>
<article><h1>Caf&eacute;  &amp; bar</h1><p>First <b>bo</b>ld
 line<br>second &lt;line&gt;.<p>Is.<div class="ad">Buy this now</div><p>Last&#33;
<section id="comments"><p>A reader writes a long comment, with many words in it, about what the article said.</p></section></article>
<form><label>Name</label><select><option>x</select></form><aside>More</aside><footer>&copy; us</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Café & bar First bold line second <line>. Is. Last!"


def test_page_without_article_element():
    prose = "A paragraph of plain prose that goes on for a while, as the main text of a page does. " * 2
    links = "".join(f"<li><a href=/{i}>Go to part {i}</a></li>" for i in range(8))
    page = f"<div><ul>{links}</ul></div><div><p>{prose}</p><p>Short.</p><p>{prose}</p></div>"
    assert main_text(page) == " ".join(f"{prose} Short. {prose}".split())


def test_odd_pages(spark):
    odd = [None, "", " ", "<", "<script>never closed", "<nav>only", "<p>" * 20_000, "<article>" + "<p><b>word " * 5_000, "&am"]
    pages = spark.createDataFrame([(p, "x") for p in odd * 2], "html string, text string")
    got = [r.t for r in pages.select(extract_main_text(F.col("html")).alias("t")).collect()]
    assert got[:7] == ["", "", "", got[3], "", "", ""] and got[7] == " ".join(["word"] * 5_000)
    assert got[9:] == got[:9]


def test_cut_has_the_least_cost():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randint(1, 6)
        edges = [(n, i, rng.random(), 0.0) if rng.random() < 0.5 else (i, n + 1, rng.random(), 0.0) for i in range(n)]
        edges += [(a, b, c := rng.random() / 2, c) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.6]
        cost = lambda side: sum(c if a in side and b not in side else back if b in side and a not in side else 0 for a, b, c, back in edges)
        best = min(cost({n, *some}) for k in range(n + 1) for some in itertools.combinations(range(n), k))
        assert abs(cost(source_side(n + 2, edges, n, n + 1)) - best) < 1e-6
