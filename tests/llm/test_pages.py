"""URL rules and main text of pages."""

import html
import re
import time

from wellcrest.llm import html_text, rows, url_filter


def judged_by_hand(url):
    at = (url or "").find("://")
    if at < 0:
        return "", "", None, "allow"
    host, path = re.match(r"([^/?#]*)([^?#]*)", url[at + 3 :]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in url_filter.RULES if (f".{host}").endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    best = max(fits, key=len, default=None)
    return host, path, best, url_filter.RULES.get(best, "allow")


def test_url_rules_match_brute_force(spark, data_root):
    odd = [
        None, "", "example.com/en/", "https://WWW.Example.com/en/a?b=/es/", "http://example.com", "http://a.example.com/en", "://net/es/x#/fr/",
        "http://badexample.com/en/1", "http://x.net/fr/../es/", "ftp://É.com//en/", "http://com/", "http://a.b://net/es/", "http://net?/es/", "http://a.com/x\ny",
        "http://a.net/fr/" + "x/" * 50_000, "http://" + "a." * 50_000 + "com/en/",
    ]
    pages = rows.table(spark, f"{data_root}/sf0.01", "pages").select("url").unionByName(spark.createDataFrame([(u,) for u in [*odd, odd[3]]], "url string"))
    rules = spark.createDataFrame([*url_filter.RULES.items(), (None, "block"), ("com/", None)], "rule string, verdict string")
    got = url_filter.judge(pages, rules).collect()
    assert len(got) == pages.count()
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == judged_by_hand(r.url), r.url


def test_rules_of_any_depth(spark):
    rules = {"b.com/x/y/": "block", "a.b.com/x/": "allow", "b.com/x/y/z": "allow", "b.com": "block", "com/": "allow"}
    urls = ["http://a.b.com/x/y/z", "http://b.com/x/y/z?q", "http://b.com/x/y/", "http://b.com", "http://c.a.b.com/x/", "http://b.com/y"]
    found = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame([*rules.items()], "rule string, verdict string"))
    assert {r.url: r.rule for r in found.collect()} == dict(zip(urls, ["b.com/x/y/z", "b.com/x/y/z", "b.com/x/y/", "b.com", "a.b.com/x/", "com/"]))
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    assert url_filter.judge(pages, found.select("rule", "verdict").limit(0)).first().verdict == "allow"
    assert url_filter.judge(pages.limit(0), found.select("rule", "verdict")).collect() == []


def test_url_rules_stay_in_the_engine(spark, data_root):
    plan = url_filter.page_verdicts(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_articles_are_whole(spark, data_root):
    source = {r.page_id: r.html for r in rows.table(spark, f"{data_root}/sf0.01", "pages").collect()}
    for r in html_text.page_texts(spark, f"{data_root}/sf0.01").collect():
        article = re.search(r"<article>(.*?)(</article>|<footer>|$)", source[r.page_id], re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"<(?!/?(?:p|h1)>)/?[a-z][^>]*>", " ", article))
        lines = [" ".join(html.unescape(b).split()) for b in blocks]
        assert r.text == "\n".join(x for x in lines if x), r.page_id
        assert r.n_chars == len(r.text)


LONG = "This is a paragraph of the article with enough words to stand out from its surroundings."


def test_unwanted_parts_go():
    page = f"""<body class="has-sidebar"><header><h1>Site</h1></header><div id="main-menu"><a href="/">Home</a></div>
    <div class="cookie-notice">We use cookies on this site, as everyone does, and need you to agree.</div>
    <main><h1>Title &amp; more</h1><p>{LONG}<p>Short.<aside>See also this long list of other things.</aside><ul><li>One<li>Two</ul>
    <form><label>Name</label><input></form><script>if (a < b) "<p>x</p>"</script><p>{LONG}</p>
    <section class="comments"><p>{LONG} I liked it!</p></section></main><footer>End {LONG}</footer>"""
    assert html_text.main_text(page) == f"Title & more\n{LONG}\nShort.\nOne\nTwo\n{LONG}"


def test_elements_end_where_the_next_begins():
    items = "<ul><li class='share'>Tweet<li>Real item one<li>Real item two<ul><li>Inner</ul></ul>"
    cells = "<table><tr class='ads'><td>Buy<td>Now<tr><td class='share'>Tweet<td>Cell<th>Head</table>"
    terms = "<dl><dt class='menu'>Gone<dd>Kept<dt>Term</dl>"
    page = f"<main><p>{LONG}</p>{items}{cells}{terms}</main>"
    assert html_text.main_text(page).split("\n") == [LONG, "Real item one", "Real item two", "Inner", "Cell", "Head", "Kept", "Term"]


def test_all_articles_and_only_main():
    second = "<article><p>Short second one.</p></article>"
    links = "<article><a href='/1'>Another page</a></article>"
    assert html_text.main_text(f"<article><p>{LONG}</p></article>{second}{links}") == f"{LONG}\nShort second one."
    outside = f"<div><p>{LONG} Outside.</p></div>"
    assert html_text.main_text(f"{outside}<main><p>{LONG}</p><p>End.</p></main>{outside}") == f"{LONG}\nEnd."


def test_time_grows_with_the_page_alone():
    started = time.process_time()
    for part in ("<li>item number one", "<span>word ", "<b><i>x</b>", "<div>text ", "<td>cell ", "</p><p>para "):
        assert "x" in html_text.main_text(f"<main><p>x {LONG}</p>{part * 100_000}")
    assert time.process_time() - started < 60


def test_pages_without_landmarks_and_odd_pages():
    plain = f'<div><a href="1">One</a> <a href="2">Two</a></div><div><h2>Head</h2><p>{LONG}</p><p>Yes.</p></div><div><a href="3">More</a></div>'
    assert html_text.main_text(plain) == f"Head\n{LONG}\nYes."
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<!-- x -->", "<script>")] == [""] * 5
    assert html_text.main_text("only text") == "only text"
    assert html_text.main_text("<p>" + "long " * 200_000) == ("long " * 200_000).strip()


def test_short_sections_stay_without_landmarks():
    sections = [f"<section><h2>Part {i}</h2><p>{LONG * 6}</p></section>" for i in range(5)]
    sections.insert(3, "<section><h2>Short part</h2><p>A short paragraph.</p></section><table><tr><td>Cell<td><a href='/x'>Linked</a></table>")
    menu = '<div><a href="1">One</a> <a href="2">Two</a></div>'
    want = [x for i in range(5) for x in (["Short part", "A short paragraph.", "Cell", "Linked"] if i == 3 else []) + [f"Part {i}", LONG * 6]]
    for page in (f"{menu}<div>{''.join(sections)}</div>{menu}", f"<body>{menu}{''.join(sections)}{menu}</body>"):
        assert html_text.main_text(page).split("\n") == want


def test_names_of_article_parts_stay():
    page = f"""<article class="post share-enabled"><h2 id="search-algorithms">Search</h2><section id="social-policy"><p>{LONG}</p></section>
    <div class="menu-planning"><p>Meals.</p></div><div class="related-posts"><p>{LONG}</p></div><div class="share"><p>Tell others!</p></div>
    <div id="comments"><p>{LONG} Well said!</p></div><article class="comment"><p>{LONG} So true!</p></article></article>"""
    assert html_text.main_text(page) == f"Search\n{LONG}\nMeals."
    assert html_text.main_text(f'<div><h2 id="related-work">Related work</h2><p>{LONG}</p></div>') == f"Related work\n{LONG}"
