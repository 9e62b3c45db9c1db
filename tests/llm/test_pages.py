"""Page operators on small made-up pages."""

import html
import re

import pytest

from pedalspark.llm import html_text, url_rules

PAGE = "page_id long, url string, html string, host int"


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], PAGE)


def test_addresses_and_given_rules(spark, nothing):
    cases = {
        "http://Sub.Example.org/es/1?x#y": ("sub.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://a.com/de/?q=://b.org/": ("a.com", "/de/", "com/de/", "block"),
        "http://a.com/fr/1": ("a.com", "/fr/1", "com/fr/", "allow"),
        "http://example.org": ("example.org", "", None, None),
        "http://net.net#/de/": ("net.net", "", None, None),
        "no address": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, url, None, i) for i, url in enumerate(cases)] * 2, PAGE)
    rows = url_rules.judge_urls(pages).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        host, path, rule, verdict = list(cases.values())[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")
    assert url_rules.judge_urls(nothing).count() == 0


def test_rules_are_learnt_from_given_verdicts(spark):
    urls = [f"http://s{i % 7}.com/{'de' if i % 3 else 'fr'}/{i}" for i in range(90)]
    urls += [f"http://x.net/{lang}/{i}" for i in range(5) for lang in ("de", "fr", "it")]
    pages = spark.createDataFrame([(i, url, None, 0) for i, url in enumerate(urls)], PAGE)
    found = url_rules.judge_urls(pages).filter("rule IS NULL").collect()
    assert {(r.path[:4], r.verdict) for r in found} >= {("/de/", "block"), ("/fr/", "allow")}
    assert {r.verdict for r in found if r.path.startswith("/de/")} == {"block"}


def test_main_text_of_an_untidy_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>menu</ul></nav>
    <div id="cookie-notice">We use</div><header>Site</header>
    <article class="post"><header><h1>News &amp;\n views</h1></header><p>One <b>two</b>&nbsp;three
    <p>Four<span class="ad"> buy</span> five<br>six<script>var a="</p>"</script>
    <ul><li>a<li>b</ul><form><p>name</p></form><p>1 < 2</p>
    <div class="comments"><p>first!</p></div></article><aside>more</aside><footer>&copy;</footer>"""
    expected = "News & views\nOne two three\nFour five six\na\nb\n1 < 2"
    assert html_text.main_text(page, "article") == expected
    assert html_text.main_text(None, "article") == html_text.main_text("", None) == ""


def test_names_with_frame_words_around_the_text():
    story, short = f"<p>{'word ' * 40}", "<div class='sidebar'><p>more</div>"
    line = ("word " * 40).strip()
    for page in (
        f"<body class='no-sidebar has-header'>{story}{short}",
        f"<div class='content-sidebar-wrap'>{short}<div class='post'>{story}</div></div>",
        f"<div class='page-with-header'>{story}</div>{short}",
    ):
        assert html_text.main_text(page, "") == line
    article = "<article><h1>Title</h1><section id='related-work'><p>Others</section></article>"
    comments = f"<div class='comments'><article class='comment'><p>first!</article></div>{short}"
    page = f"<div class='content-sidebar-wrap'>{article}{comments}</div><p>{'other ' * 40}"
    assert html_text.main_text(page, "article") == "Title\nOthers\n" + ("other " * 40).strip()


def test_wrappers_show_repeated_and_optional_parts():
    one = "<body><nav><#><p><#><footer><#>"
    many = "<body><nav><#>(<p><#>)+<footer><#>"
    assert html_text.align(one, many) == many
    assert html_text.align("<body><nav><#>(<p><#>)+", many) == "<body><nav><#>(<p><#>)+<footer>?<#>?"


def test_the_region_is_found_without_an_article(spark):
    body = "<div class='top'>Site name</div><div class='story'>{}</div><div class='more'>Short</div>"
    story = "<p>" + "word " * 80 + "</p>"
    pages = [(i, "http://a.b/1", body.format(story * (1 + i % 3)), 0) for i in range(9)]
    pages += [(20, None, None, 0), (21, "http://c.d/", "", 0), (22, "x", "plain text", 0)]
    frame = spark.createDataFrame(pages, PAGE)
    rows = {r.page_id: r for r in html_text.extract_text(frame).collect()}
    line = ("word " * 80).strip()
    assert [rows[i].text for i in range(3)] == ["\n".join([line] * n) for n in (1, 2, 3)]
    assert (rows[20].text, rows[20].n_chars, rows[21].text, rows[22].text) == ("", 0, "", "plain text")


def test_texts_that_repeat_in_a_slot_of_the_wrapper_are_frame(spark):
    body = "<div class=top>Site name</div>{}<table><tr><td>{}</table><ul><li>Home<li>Prices</ul>"
    stories = [("<p>Story %d" % i) * (1 + i % 3) for i in range(8)]
    pages = [(i, "http://a.b/", body.format(story, "cell " * i), 0) for i, story in enumerate(stories)]
    # The same words are text where they stand in another slot, and copies of one page are no evidence.
    pages += [(8, "http://a.b/", body.format("<h2>Site name</h2><p>Story 8", "cell"), 0)]
    pages += [(i, "http://c.d/", "<p>One<div>Two</div>", 0) for i in (10, 11, 12, 13)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, PAGE)).collect()}
    assert found[1] == "Story 1\nStory 1\ncell" and found[8] == "Site name\nStory 8\ncell"
    assert found[10] == found[13] == "One\nTwo"


def test_text_beside_the_region_stays_if_it_differs(spark):
    lead = "<div class=top>Site</div><div class=content><div class=lead>{0} lead</div><div class=rest>{1}</div></div>"
    main = "<div class=top>Site</div><main><h1>Title {0}</h1><article><p>{1}</article></main>"
    pages = [(i, "http://a.b/", lead.format(i, f"rest {i} " * 9), 0) for i in range(5)]
    pages += [(i, "http://c.d/", main.format(i, f"text {i} " * 9), 0) for i in range(10, 15)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, PAGE)).collect()}
    assert found[3] == "3 lead\n" + ("rest 3 " * 9).strip()
    assert found[12] == "Title 12\n" + ("text 12 " * 9).strip()


def test_stored_pages_against_their_article_element(spark, small_dir, nothing):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    for page in pages.collect():
        article = re.search(r"<article>(.*?)</article>", page.html, re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", " ", part) for part in re.split(r"</?(?:p|h1)>", article))
        blocks = (" ".join(html.unescape(block).split()) for block in blocks)
        assert found[page.page_id] == "\n".join(filter(None, blocks))
    assert html_text.extract_text(nothing).count() == 0


@pytest.mark.parametrize(
    "inside",
    [
        '<p>Read <a title="The hidden cost">this study</a> now</p>', '<p class="lg:flex hidden md:block">shown on wide screens</p>',
        '<pre>x = 1 <span class="hljs-comment"># one</span> <span class="comment"># two</span></pre>',
        '<div class="share-price">12.50 EUR</div>', '<section class="related-work"><p>Others found the same</p></section>',
        "<p data-x='display:none'>kept</p>",
    ],
)
def test_marks_that_only_look_like_a_frame_keep_their_text(inside):
    plain = " ".join(re.sub("<[^>]*>", "", inside).split())
    page = f"<body><article><p>{'Long text. ' * 30}</p>{inside}</article></body>"
    assert html_text.main_text(page, "article").split("\n")[1] == plain


@pytest.mark.parametrize(
    "mark", ['class="site-footer"', 'class="x share-buttons"', 'id="cookie-notice"', "hidden", 'hidden=""', 'style="display: none"', "role=navigation"]
)
def test_marked_parts_go(mark):
    page = f"<body><div><p>{'Long text. ' * 30}</p></div><div {mark}><p>frame</p></div></body>"
    assert "frame" not in html_text.main_text(page, "div")


def test_varied_pages_leave_wrappers_bounded_and_lose_no_text(spark):
    """Made-up pages of one host that share no layout."""
    texts = [f"Words of page {i}" for i in range(300)]
    layout = ["".join(f'<div class="c{(i * k) % 997}">' for k in range(2, 30)) for i in range(300)]
    pages = spark.createDataFrame([(i, "http://a.org/", f"{layout[i]}<p>{text}</p>", 0) for i, text in enumerate(texts)], PAGE)
    wrapper = html_text.infer_wrappers(pages).first()
    assert len(html_text._nodes(wrapper.wrapper)) <= html_text.WIDEST and wrapper.pages == 300
    assert sorted(r.text for r in html_text.extract_text(pages).collect()) == sorted(texts)


def test_repeated_texts_beyond_a_wrapper_are_frame(spark):
    """Made-up pages of one host, the first of which fills its wrapper."""
    stories = [f"Words of page {i} " * 9 for i in range(6)]
    page = '<article><p>{}</article><section class="legal"><p>All rights reserved</section>'
    html = ["".join(f'<div class="a{i}">' for i in range(html_text.WIDEST))] + [page.format(story) for story in stories]
    pages = spark.createDataFrame([(i, "http://a.org/", text, 0) for i, text in enumerate(html)], PAGE).coalesce(1)
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found == {0: "", **{i: story.strip() for i, story in enumerate(stories, 1)}}
