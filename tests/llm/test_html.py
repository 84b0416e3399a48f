"""The pages are made up."""

import time

from pyspark.sql import functions as F

from hustings.llm.html import extract_text, main_text

LONG = "This paragraph holds enough plain text to count as content of the page, word after word after word."
AROUND = ('<header><a href="/">Home</a> Site name</header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>'
          '<div class="cookie-notice">We use cookies and much more text than anyone wants to read on a page.</div>'
          '<aside>Related stories</aside>')
AFTER = ('<div id="comments"><p>' + LONG + ' says a reader</p></div><form><label>Mail</label><input><button>Send</button></form>'
         '<div class="ad">Buy now</div><footer>&copy; owner</footer>')


def test_article_is_returned_whole():
    page = (f"<html><head><title>T</title><style>p{{}}</style></head><body>{AROUND}<article><header><h1>Head &amp; line</h1>"
            f"<span>by someone</span></header><p>{LONG}<br><p><b>Sh</b>ort\n  one.</p><script>var a='<p>';</script>"
            f"<p>{LONG}</p><ul><li>a<li>b</ul></article>{AFTER}")
    assert main_text(page) == f"Head & line {LONG} Short one. {LONG} a b"


def test_page_without_article_element():
    page = f"<body>{AROUND}<div><h1>Title</h1><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div></div>{AFTER}</body>"
    assert main_text(page) == f"Title {LONG} Short. {LONG}"


def test_odd_pages(spark):
    pages = [None, "", "<nav>menu</nav>", "plain words only", "<article>" + "<p>x" * 50_000, "<p>open <b>tags", "</div></p>text<"]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("text", F.lit(1))
    got = {r.page_id: r.text for r in extract_text(df).collect()}
    assert [got[i] for i in (0, 1, 2, 3, 5)] == ["", "", "", "plain words only", "open tags"]
    assert got[4] == " ".join("x" * 50_000) and got[6].startswith("text")
    assert extract_text(df.limit(0)).count() == 0


def test_all_articles_of_a_page_are_joined():
    parts = [f"Part {i}. {LONG} {LONG}" for i in range(3)]
    page = f"<body>{AROUND}" + "".join(f"<article><p>{p}</p></article>" for p in parts) + f"{AFTER}</body>"
    assert main_text(page) == " ".join(parts)


def test_long_link_list_inside_an_article_is_left_out():
    links = "".join(f"<ul><li><a><b>k{i}</b></a></li></ul>" for i in range(40))
    text = main_text(f"<article><p>{LONG}</p><p>{LONG}</p>{links}<p>{LONG}</p></article>")
    assert text.count(LONG) == 3 and "k20" not in text


def test_wrappers_with_names_of_surroundings_keep_the_article():
    body = f"<p>{LONG}</p><p>{LONG}</p>" * 4
    want = " ".join([LONG] * 8)
    for start, end in (("<div class='layout has-sidebar'>", "</div>"), ("<article class='post no-comments social'>", "</article>"),
                       ("<form id='aspnetForm'>", "</form>"), ("<form><div class='page widget'>", "</div></form>")):
        assert main_text(f"<body>{AROUND}{start}{body}<div class='sidebar'>Buy now</div>{end}{AFTER}</body>") == want, start


def test_short_paragraphs_of_an_article_stay():
    short = [f"Short {i}." for i in range(20)]
    page = f"<article><p>{LONG * 5}</p>" + "".join(f"<p>{s}</p>" for s in short) + f"<p>{LONG * 3}</p></article>"
    assert main_text(page) == " ".join([LONG * 5, *short, LONG * 3])


def test_tables_of_an_article_stay_whole():
    cells = "".join(f"<tr><td><a href='#'><b>k{i}</b></a></td><td><i><a>v{i}</a></i></td></tr>" for i in range(40))
    text = main_text(f"<body>{AROUND}<article><p>{LONG}</p><p>{LONG}</p><table>{cells}</table><p>{LONG}</p></article>{AFTER}</body>")
    assert text == " ".join([LONG, LONG, *[f"k{i} v{i}" for i in range(40)], LONG])


def test_broken_markup_takes_no_longer_than_its_size():
    start = time.monotonic()
    assert main_text("<p>Some text a < b " + "<a " * 350_000) == "Some text a < b"
    assert main_text("<div>" * 40_000 + "x" + "</b>" * 40_000) == "x"
    assert time.monotonic() - start < 20
