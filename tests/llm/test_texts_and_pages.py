"""Infilling examples and main texts of pages against plain versions. All rows are made up for the tests."""

import re

import numpy as np
from corpus_rows import ODD, frame
from pyspark.sql import functions as F

from tessera.llm import fill_in_middle, main_text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def test_cuts_stand_behind_whole_tokens():
    texts = ["", " ", "a", " a", "a ", "  ab  c\n", "é ü　x  ", "one two three " * 60]
    for one in range(5):
        for two in range(5):
            draws = np.full(len(texts), one), np.full(len(texts), two)
            found = zip(*(part.tolist() for part in fill_in_middle.cuts([t.encode() for t in texts], *draws)))
            for text, (n, start, end) in zip(texts, found):
                ends = [0, *(m.end() for m in TOKEN.finditer(text))]
                assert (n, start, end) == (len(ends) - 1, *(ends[k] for k in sorted((one % len(ends), two % len(ends)))))


def test_ranks_count_each_class():
    classes = np.random.default_rng(3).integers(0, 4, 1000).astype(np.uint8)
    matrix = fill_in_middle.WaveletMatrix(classes)
    for kind in range(4):
        assert (matrix.rank(kind, np.arange(1001)) == np.concatenate([[0], np.cumsum(classes == kind)])).all()


def test_infilling_examples_restore_the_text(spark):
    rows = [*ODD, *((100 + n, f"word {n} and  more\ttext é " * (n % 9)) for n in range(200)), (900, "has <S> in it")]
    docs = frame(spark, rows)
    found = fill_in_middle.fill_in_middle(docs).withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert sorted((r.doc_id or 0, r.restored) for r in found) == sorted((i or 0, t or "") for i, t in rows)
    forms = {form: sum(r.form == form for r in found) for form in ("plain", "spm", "psm")}
    assert forms["plain"] > 70 and forms["spm"] > forms["psm"] > 5
    assert all(r.output.startswith("<S>" if r.form == "spm" else "<P>") and r.prefix_chars is not None for r in found if r.form != "plain")
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


PARAGRAPHS = [f"Paragraph {i} has a fair amount of running text, as articles do &amp; should, and <a href='x'>a link</a>." for i in range(6)]
WANT = [re.sub("<[^>]*>", "", p).replace("&amp;", "&") for p in PARAGRAPHS]
AROUND = """<title>T</title><style>p{margin:0}</style><script>var t = "<p>no</p>";</script>
<div id="header"><p>The name of the site and a long line about what it is and what it wants to be for you.</div>
<ul class="menu"><li><a href="a">Home</a><li><a href="b">About</a></ul>
<div class="cookie-notice"><p>We use cookies on this site so that you get the best of all experiences. Read on to learn more.</div>%s
<div class="sideBar"><p>Other text that would be long enough to count as an article if it stood elsewhere on the page.</div>
<section id="comments"><article><p>I think that this is a great article, and that everyone should read it at once.</article></section>
<form><p>Subscribe to the letter<select><option>now</select></form><footer>&copy; the site</footer>"""


def test_main_text_with_and_without_article_marks():
    inner = "<h1>The  title</h1>" + "".join(f"<p>{p}" for p in PARAGRAPHS) + '<div class="ad">Buy this</div><p>The <b>end</b>.<br>'
    for page in (AROUND % f"<article>{inner}</article>", AROUND % f'<div class="content">{inner}</div>',
                 "<form>" + AROUND.replace("<form>", "<div class=login>").replace("</form>", "</div>") % f"<main>{inner}</main>"):
        assert main_text.main_text(page).split("\n") == ["The title", *WANT, "The end."]


def test_lines_of_links_are_no_article():
    menu = "".join(f"<p><a href='{i}'>Section number {i} of this site</a></p>" for i in range(8))
    page = menu + "".join(f"<p>{p}</p>" for p in PARAGRAPHS) + menu
    assert main_text.main_text(page).split("\n") == WANT


def test_odd_pages(spark):
    rows = [(1, None, "u"), (2, "", None), (3, "no markup &lt;at&gt; all", "u"), (4, "<p>one<!-- never closed", "u"), (5, "<div><p " * 20_000, "u"),
            (6, "<article>" + "<p>x y</p>" * 50_000 + "</article>", "u"), (3, "no markup &lt;at&gt; all", "u"), (None, "<script>x", "u")]
    pages = spark.createDataFrame([(*row, "t") for row in rows], "page_id long, html string, url string, text string")
    found = {(r.page_id, r.url): (r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    assert found == {(1, "u"): ("", 0), (2, None): ("", 0), (3, "u"): ("no markup <at> all", 18), (4, "u"): ("one", 3), (5, "u"): ("", 0),
                     (6, "u"): ("\n".join(["x y"] * 50_000), 199_999), (None, "u"): ("", 0)}
    assert main_text.extract_main_text(pages).count() == len(rows) and main_text.extract_main_text(pages.limit(0)).count() == 0
