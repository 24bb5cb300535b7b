"""All pages here are made up for the tests."""

import re
from html import unescape

import numpy as np
import pytest

from linkrank.llm.boosting import fit_boosted_trees
from linkrank.llm.html_text import main_text, text_of_pages, train_page_model

PROSE = "The river rose in the night, and by morning the lower fields were under water. Nobody had seen it come so high."
LINKS = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(8))


def test_boosted_trees_learn_an_interaction():
    rnd = np.random.default_rng(0)
    x = rnd.normal(size=(3000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_boosted_trees(x[:2000], y[:2000], count=60)
    assert ((model.log_odds(x[2000:]) > 0) == (y[2000:] == 1)).mean() > 0.93


PAGES = {
    f"<html><head><title>T</title></head><body><nav><ul>{LINKS}</ul></nav><article><h1>High &amp; wide</h1><p>{PROSE}</p><div class='ad'>Buy  now</div><p>Caf&eacute;\n  open<br>late.</p></article><footer>&copy; us</footer>": f"High & wide\n{PROSE}\nCafé open late.",
    f"<body><header>Site</header><main><p>{PROSE}<p>Second <b>bold</b> one.</main><aside>More</aside><div id='comments'><p>Nice text, thanks for it!</p></div>": f"{PROSE}\nSecond bold one.",
    f"<div class=cookie-notice>We use cookies.</div><div class='post-content'><p>{PROSE}</p><script>var a = '<p>no</p>';</script><style>p{{}}</style><p>End.</p></div><form>Name <input></form>": f"{PROSE}\nEnd.",
    f"<body><div><ul>{LINKS}</ul></div><div><p>{PROSE}</p><p>{PROSE}</p><p>{PROSE}</p></div></body>": f"{PROSE}\n{PROSE}\n{PROSE}",
    f"<article><div><div><p>{PROSE} <span class='advert'>Buy <span>it</span> now</span> So it was<script>x</script> told.</p></div></div></article>": f"{PROSE} So it was told.",
    f"<article><p>{PROSE}</p><p>Then <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>": f"{PROSE}\nThen x=2 holds.",
    f"<article><p>{PROSE}</p><p>{PROSE}</p></article><section><h3>What others say</h3><div>Ann: Great, thanks!</div><div>Bob: I saw it too.</div></section>": f"{PROSE}\n{PROSE}",
    "": "",
    None: "",
    "<nav>only a menu</nav>": "",
}


def test_keeps_the_article_and_nothing_else(spark, data_root):
    model = train_page_model(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))
    long = "<article>" + "<p>word &lt;</p>" * 20_000 + "<div>" * 3000
    rows = [(i, None, html, 0) for i, html in enumerate([*PAGES, long])]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int"), model).orderBy("page_id").collect()
    assert [r.text for r in found[:-1]] == list(PAGES.values())
    assert found[-1].text == "\n".join(["word <"] * 20_000)


def test_pages_table(spark, data_root):
    data = f"{data_root}/sf0.01"
    html = {r.page_id: r.html for r in spark.read.parquet(f"{data}/pages.parquet").collect()}
    rows = text_of_pages(spark, data).collect()
    assert len(rows) == len(html)
    for r in rows:
        article = re.search(r"<article>(.*)</article>", html[r.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)


@pytest.mark.parametrize("pages", [[], [(1, "u", None)]])
def test_nothing_to_learn_from(spark, pages):
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert [r.text for r in main_text(table, train_page_model(table)).collect()] == [""] * len(pages)


def test_learns_the_names_that_a_site_gives_its_parts(spark):
    def page(sign, other):
        return f"<div {sign}><div class='kolumne'><p>{PROSE}</p></div></div><div {other}><div class='randspalte'><p>{PROSE}</p></div></div>"

    told = spark.createDataFrame([(i, page("class='content'", "class='sidebar'")) for i in range(60)], "page_id long, html string")
    model = train_page_model(told)
    silent = spark.createDataFrame([(1, None, page("", ""))], "page_id long, url string, html string")
    assert main_text(silent, model).first().text == PROSE
