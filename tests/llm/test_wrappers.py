"""Main text of pages that the test makes up."""

from __future__ import annotations

import time

import pytest

from billrun.llm.wrappers import align, blocks, extract_text, main_part, main_text, page_wrapper

SCHEMA = "page_id long, url string, html string, host string, main string, text string"


def texts(spark, pages):
    rows = [(i, u, h, "h", "m", "t") for i, (u, h) in enumerate(pages)]
    return [r.text for r in sorted(extract_text(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.page_id)]


SEMANTIC = """<!DOCTYPE html><html><head><title>T{0}</title><script>var a="</p>";</script></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home{0}</a></li></ul></nav><div class="ad">Buy {0}</div><!-- x > --><article><header><h1>Head {0}</h1></header>
<p><b>First &amp; {0}</b>&nbsp; line<br>goes on<p>Second  <a href="x>y">linked</a> part</p><form><input> Search</form><ul><li>one<li>two</ul>
<aside>Note</aside><div id="comments"><p>Nice {0}</p></div></article><footer>&copy; {0}</footer>"""
PLAIN = """<div class=top><a href=/>Home</a> <a href=/n>News</a></div><div class="box"><div>Follow us every day for more</div><div class="x1"><p>Story {0} begins here and has some length</p>
<p>It {0} goes on for a while and then some more</p></div></div><div class="sidebar">Other {0} things</div><div class="cookie-notice">We use cookies</div>"""


@pytest.mark.parametrize("n", [1, 5])
def test_templates(spark, n):
    pages = [("https://a.example/%d" % i, SEMANTIC.format(f"é{i}")) for i in range(n)]
    pages += [("http://b.example:80/", PLAIN.format(f"no{i}")) for i in range(n)]
    got = texts(spark, pages)
    for i in range(n):
        assert got[i] == f"Head é{i}\nFirst & é{i} line goes on\nSecond linked part\none\ntwo"
        assert got[n + i] == f"Story no{i} begins here and has some length\nIt no{i} goes on for a while and then some more"


AROUND = ['<body class="single has-sidebar">{}', '<div class="content no-sidebar">{}</div>', "<form action=/>{}</form>"]


@pytest.mark.parametrize("around,tag", [(a, t) for a in AROUND for t in ("article", "div")] + [('<div class="promo">{}</div><p>Skip', "article")])
def test_names_around_the_main_part(spark, around, tag):
    inner = "<nav>Home</nav><{1}><p>Story {0} begins here</p><p>It {0} goes on for a while</p><div class=sidebar>Other</div></{1}><div id=comments><article id=c1>{2}</article></div>"
    pages = [("https://c.example/%d" % i, around.format(inner.format(i, tag, "Nice words " * 30))) for i in range(3)]
    assert texts(spark, pages) == [f"Story {i} begins here\nIt {i} goes on for a while" for i in range(3)]


@pytest.mark.parametrize("n", [1, 3])
def test_title_and_lead_beside_the_body(spark, n):
    page = "<div class=top>Our site for all</div><div><h1>Title {0}</h1><p>Lead {0}</p><div><p>" + "Body {0} " * 40 + "</p><p>More {0}</p></div></div>"
    flat = "<h1>Title {0}</h1><p>One {0}</p><p>Two {0}</p>"
    got = texts(spark, [("https://d.example/", page.format(i)) for i in range(n)] + [("https://e.example/", flat.format(i)) for i in range(n)])
    for i in range(n):
        said = [f"Title {i}", f"Lead {i}", " ".join([f"Body {i}"] * 40), f"More {i}"]
        assert [line for line in got[i].split("\n") if line != "Our site for all"] == said
        assert n == 1 or "Our site" not in got[i]
        assert got[n + i] == f"Title {i}\nOne {i}\nTwo {i}"


def test_only_whole_texts_are_fixed(spark):
    start = "Same long start of a text " * 10
    page = "<div><div>{1}</div><p>One {0}</p><section>{1}but here it goes on {0}</section></div>"
    got = texts(spark, [("https://f.example/", page.format(i, start)) for i in range(3)])
    assert got == [f"One {i}\n{start}but here it goes on {i}" for i in range(3)]


def test_notices_within_the_article_go_and_copies_stay(spark):
    page = "<article><h1>Title {0}</h1><p>" + "Story {0} " * 20 + "</p><p>Subscribe to our letter for daily news.</p><p>End {0}</p></article>"
    got = texts(spark, [("https://g.example/", page.format(i)) for i in range(6)] + [("https://h.example/", page.format(0))] * 6)
    for i in range(6):
        assert got[i] == f"Title {i}\n{' '.join([f'Story {i}'] * 20)}\nEnd {i}"
        assert "Subscribe" in got[6 + i]


def test_a_name_is_judged_as_a_whole(spark):
    kept = ["ad-hoc-report", "search-results-study", "no-comments", "socialScience"]
    gone = ["ad", "ad-box", "cookieNotice", "site-footer x-sidebar", "newsletter_signup-form", "post-comments", "comment-12"]
    page = "<article><p>Start</p>" + "".join(f'<p class="{name}">{name}</p>' for name in kept + gone) + "</article>"
    assert texts(spark, [("https://i.example/", page)]) == ["\n".join(["Start", *kept])]


@pytest.mark.parametrize("piece", ["a <b ", "<div>some text ", "</p><b>x", "<div class=ad>x</i>", "<div><a>x</div></a>"])
def test_time_grows_with_the_length_of_a_page(piece):
    page = piece * (1_000_000 // len(piece))
    began = time.process_time()
    main_text(page, main_part(page_wrapper(page)) | {"notices": []})
    assert time.process_time() - began < 20


def test_cut_off_pages():
    said = {"<p>a<script>x > y": "a", "<p>a<!-- x > y": "a", "<p>a<!-- x": "a", "<p>a <b": "a <b", "a < b": "a < b", "<p>a<script>x</script>b": "ab"}
    assert {page: "\n".join(text for _, text, _ in blocks(page)) for page in said} == said


def test_odd_pages(spark):
    pages = [(None, None), ("x", ""), ("u", "just text < 3 & more"), ("u", "<article>" + "<p>a b</p>" * 20_000), ("u", "<div><div " * 2000), ("u", "<article><p>cut off <b"), ("u", "<p title='>'>A</p>")]
    got = texts(spark, pages)
    assert got[:3] == ["", "", "just text < 3 & more"]
    assert got[3] == "\n".join(["a b"] * 20_000)
    assert texts(spark, []) == []


def test_alignment_makes_optional_repeated_and_slots():
    wrapper = page_wrapper("<h1>A</h1><p>x</p><hr><div>same</div>")
    align(wrapper, page_wrapper("<h1>B</h1><p>x</p><p>y</p><section>new</section><div>same</div>"))
    assert [part[:4] for part in wrapper[5]] == [["h1", False, False, None], ["p", False, True, None], ["section", True, False, "new"], ["div", False, False, "same"]]
