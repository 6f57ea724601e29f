"""Main text of made-up pages in several layouts, and of stored pages against a plain reading."""

import re
from html import unescape

from tallyframe.llm import html_text


def _texts(spark, *pages):
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    df = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in df.orderBy("page_id").collect()]


def test_stored_pages_match_their_article_element(spark, sf001):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = html_text.page_texts(spark, sf001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*?)</article>", pages[r["page_id"]], re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"</?b>", "", b).replace("<br>", " ")).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r["text"] == "\n\n".join(b for b in blocks if b)
        assert r["n_chars"] == len(r["text"])


def test_text_behind_scripts_is_read():
    scripts = [
        "<script>for(i=0;i<n;i++){f(i)}</script>",
        "<script><!-- \nf()</script>",
        "<SCRIPT>if (a<b) s = '</p>'</SCRIPT >",
        "<script><!-- w('<script>f()</script>') --></script>",
        "<style>a<b{}</style>",
        "<script>'</scripts>'</script>",
    ]
    for script in scripts:
        assert list(html_text.text_blocks(f"<p>one</p>{script}<p>two</p>{script}three")) == [("p", "one"), ("p", "two"), ("", "three")], script
    assert list(html_text.text_blocks("<p>one</p><script>f()")) == [("p", "one")]


def test_forgotten_end_tags_and_quotes_hide_no_text():
    for part in (
        "<datalist id=d><option value=a><option value=b></datalist>",
        "<select><option>a<option>b</select>",
        "<select><option>a<option>b",
        "<button>Buy",
        "<button>Buy<i></i>",
        "<option value=1>One",
        "<button>Buy</button><button>Sell</button>",
        "<svg><text>a</text></svg>",
    ):
        assert [t for _, t in html_text.text_blocks(f"<p>one</p>{part}<p>two</p><p>three</p><button>x</button>")] == ["one", "two", "three"], part
    for tag in ("<a title=John's>", "<a title='>' href=\"a>b\">", "<a x=1 \">", "<a title = 'b>c'>"):
        assert list(html_text.text_blocks(f"<p>one {tag}two</a> it's</p>three")) == [("p", "one two it's"), ("", "three")], tag


def test_parts_of_an_article_stay():
    body = "<p>A sentence of the article.</p>" * 3
    text = "\n\n".join(["A sentence of the article."] * 3)
    pages = {
        f"<article><div class='entry-header'><h1>Title</h1></div>{body}</article>": f"Title\n\n{text}",
        f"<article><h1>T</h1>{body}<div class='section related-work'><p>Others</p></div><div id='related-posts'><p>More</p></div></article>": f"T\n\n{text}\n\nOthers",
        f"<div class=post><h1>T</h1>{body}</div><div><article><h2>Next</h2><p>A teaser.</p></article></div>": f"T\n\n{text}",
        f"<div class=tips><p>Short text.</p></div><article>{body}</article>": text,
    }
    for page, want in pages.items():
        blocks = list(html_text.text_blocks(f"<body>{page}</body>"))
        assert html_text.main_text(page, set()) == want, page
        assert html_text.article_paths(html_text.page_wrapper(blocks)), page


def test_layout_without_article_element(spark):
    page = (
        "<html><head><title>t</title><script>if (a < b) '<p>no</p>'</script></head><body><header><h1>Site</h1></header>"
        "<div id='side-menu'><p>Menu of all pages and many words in it</p></div><div class=wrap><div class='post'><h2>Title {0}</h2>"
        "<p>First &amp; <i>last</i>\n  words&nbsp;{0}.<p>More text that is long enough {0}<br>new line</div>"
        "<div class='comments'><p>Reader says {0} and more and more and more</p></div></div><footer>(c) {0}</footer></body></html>"
    )
    got = _texts(spark, *((f"https://a.example/{i}", page.format(i)) for i in range(4)))
    assert got == [f"Title {i}\n\nFirst & last words {i}.\n\nMore text that is long enough {i} new line" for i in range(4)]


def test_names_of_the_page_layout_do_not_hide_the_article():
    post = "<h1>Title</h1><p>A post of some length.</p>"
    side = "<div class=sidebar><p>Other posts</p></div>"
    pages = [
        f"<body class='right-sidebar'><article>{post}</article>{side}</body>",
        f"<html class='cookies-not-set'><body class='has-sidebar'><div>{post}</div>{side}</body></html>",
        f"<body><div class='has-sidebar'><div class='content-sidebar-wrap'><article>{post}</article>{side}</div></div></body>",
        f"<body><div id='no-banner'><div class='post'>{post}</div>{side}</div></body>",
        f"<body><form id=f><div class='post'>{post}</div>{side}</form></body>",
        f"<body><div class='has-sidebar'><article>{post}</article></div><div class='comments'>{'<p>A reader says more' * 9}</div></body>",
        f"<body><div class='post'>{post}</div><div class='comments'>{'<p>A reader says more' * 9}</div></body>",
    ]
    for page in pages:
        wrapper = html_text.page_wrapper(list(html_text.text_blocks(page)))
        assert html_text.main_text(page, html_text.article_paths(wrapper)) == "Title\n\nA post of some length.", page


def test_shared_texts_stay_in_the_article_and_go_outside(spark):
    page = "<article><h1>{0}</h1><div><p>Follow us</p></div><section><p>Body {0}</p></section></article>"
    pages = [("http://b.example/", page.format(i)) for i in range(4)]
    assert _texts(spark, *pages)[2] == "2\n\nFollow us\n\nBody 2"
    assert _texts(spark, *[("http://c.example/", page.format(7))] * 4)[0] == "7\n\nFollow us\n\nBody 7"
    recipe = "<div class=top><p>{1}</p></div><div class=post><h1>Soup {0}</h1><h2>Ingredients</h2><p>{0} leeks</p><h3>Method</h3><div>Cook {0} minutes</div></div>"
    for n in (2, 3, 5):
        pages = [("http://f.example/", recipe.format(i, "The same words stand on top of every page. " * 5)) for i in range(n)]
        assert _texts(spark, *pages)[1] == "Soup 1\n\nIngredients\n\n1 leeks\n\nMethod\n\nCook 1 minutes"


def test_wrapper_marks_slots_repeats_and_options():
    one = html_text.page_wrapper([("ul/li", "x"), ("ul/li", "y"), ("p", "same"), ("h1", "a")])
    two = html_text.page_wrapper([("ul/li", "z"), ("div", "extra"), ("p", "same"), ("h1", "b")])
    merged = html_text.align(one, two)
    assert [(s.path, s.text, s.repeated, s.optional) for s in merged] == [
        ("ul/li", None, True, False), ("div", "extra", False, True), ("p", "same", False, False), ("h1", None, False, False),
    ]


def test_wrapper_size_depends_on_the_layout(spark):
    bodies = ["<p>a</p><ul><li>b</ul>", "<h2>c</h2><p>d</p>", "<ul><li>e</ul><h2>f</h2><pre>g</pre>", "<pre>h</pre><p>i</p><h2>j</h2>"]
    page = "<body class='postid-{0}'><div id='content-{0}' class='post-{0} post tag-t{0}'><h1 id='title-{0}'>T{0}</h1>{1}{2}</div><div id='comments-{0}'>No</div></body>"
    rows = [("g.example", page.format(i, bodies[i % 4], bodies[i // 4 % 4])) for i in range(200)]
    sizes = []
    for n in (20, 200):
        df = spark.createDataFrame(rows[:n], "host string, html string").repartition(7)
        (row,) = html_text.infer_wrappers(df).collect()
        slots = html_text._load(row["wrapper"])
        assert sum(s.chars for s in slots) == sum(len(t) for _, h in rows[:n] for _, t in html_text.text_blocks(h))
        sizes.append(len(slots))
        paths = html_text.article_paths(slots)
        assert html_text.main_text(rows[5][1], paths) == "T5\n\nc\n\nd\n\nc\n\nd"
    assert max(sizes) <= 16


def test_odd_pages(spark):
    pages = [(None, None), ("", ""), ("no url", "plain text"), ("http://d.example", "<p>cut <b>off"), ("http://d.example", "<div" * 2000), ("http://e.example", "<p>" + "long " * 50_000)]
    got = _texts(spark, *pages, pages[3])
    assert got[:4] == ["", "", "plain text", "cut off"] and got[6] == "cut off"
    assert len(got[5]) == 5 * 50_000 - 1
    assert html_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
