"""Tests for article extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import random
import re
import time

import pytest

from ordermill.llm import extraction
from ordermill.llm.containers import Page
from ordermill.llm.extraction import infer_templates, extract_articles, extract_host
from ordermill.llm.markup import Outline
from ordermill.llm.page_hints import get_hints
from ordermill.llm.queries import page_articles
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns
from tests.support import (
    collect_multiset,
    create_df,
    get_physical_plan,
    read_rows,
    collect_tuples,
    values,
)

PAGE_SCHEMA = "page_id long, url string, html string"

# Page templates with headline and paragraph placeholders. {x} is non-article text, {menu} a link list and {n} a number.
SEMANTIC_LAYOUTS = {
    "landmarks": "<header><h1>Site</h1><p>{x}</header><nav>{menu}</nav><main><article><header>{h1}<p>By Ada</p>"
    "</header>{body}<aside>{x}</aside><form>{x}<button>Send</button></form><footer>{x}</footer>"
    "<section><article><p>{x}</article></section></article></main><footer>{x}</footer>",
    "classes": "<div id=cookieNotice>{x}</div><div class='wrap has-sidebar'><div class='post post-{n}'>{h1}"
    "<div class=byline>By Ada</div><div class=entry-content>{body}<div class=ad-slot>{x}</div></div></div>"
    "<div id=comments><p>{x}<p>{x}<p>{x}</div><div class=sidebar><p>{x}</div></div>",
    "misleading wrappers": "<form><div class=content-sidebar-wrap><div class='story comments-open'>{h1}{body}</div>"
    "<div class=sidebar><p>{x}<p>{x}</div></div></form>",
    "own header": "<div class=k1><header><h1>Site</h1></header><div><header>{h1}By Ada</header>{body}</div></div>",
    "table": "<table><tr><td colspan=2>{x}<tr><td>{menu}<td>{h1}{body}<tr><td>{x}</table>",
    "nameless": "<div>{menu}</div><div>{x}</div><div><div>{h1}{body}{menu}<div><h3>2 comments</h3><p>{x}<p>{x}</div>"
    "</div><div><p>{x}</div></div><p>{x}",
    "headline apart": "<div class=k1>{menu}</div><div class=k2>{h1}<div class=k3>{body}</div></div><div class=k4>End",
}
# Separating this layout's article from its call to action and adjacent text requires other pages from the same host.
OPAQUE_LAYOUT = (
    "<div class=k1>{menu}</div><div class=k2 id=item-{n}><div class=k3>{body}<div class=k7>Do join our club.</div>"
    "</div><div class=k4>{unsigned}</div></div>"
)
# Layouts with no semantic class names or IDs, where a short article or a single comment misleads single-page extraction.
UNLABELLED_LAYOUTS = [
    "<div>{links}</div><div><div>{h1}{body}</div><div>{comments}</div><div><p>{x}</p>{menu}</div></div><div>{x}</div>",
    "<div class=a><h1>Site</h1>{links}</div><div class=s><h3>About</h3><p>{x}</div><div class=c><h2>{title}</h2>{body}"
    "</div><div class=q>{comments}</div>",
    "<div class=s><p>{x}</p>{menu}</div><div class=c>{body}</div><div class=q>{comments}</div><div class=f>{x}</div>",
    "<div class=c><div class=t>{title}</div>{boxes}</div><div class=q>{comments}</div><div>{x}</div>",
    "<table><tr><td>{links}<tr><td>{menu}<td><font>{h1}{lines}</font><td>{x}<tr><td>{x}</table>",
    "<article>{h1}{body}<p>{links}<div class=q>{comments}</div></article>",
    "<div>{links}</div>{h1}{body}<hr><p>{links}",
    "<div class=w><div class=k>{h1}{lead}</div><div class=k>{rest}</div></div><div class=q>{comments}</div>",
    "<div class=w><div class=i>{h1}{lead}</div><div class=b>{rest}</div></div><div class=q>{comments}</div>",
    "<div class=c>{h1}{body}</div><div><article><h3>More</h3><p>{x}</article><article><p>{x}</article></div>",
]


def generate_sentence(rng: random.Random, num_words: int = 20) -> str:
    return " ".join(generate_words(num_words, rng.randrange(10**9))) + "."


def make_page(
    layout: str, seed: int, paragraphs: int = 3, comments: int = 0, num_words: int = 20
) -> tuple[str, str]:
    rng = random.Random(seed)
    title = generate_sentence(rng, 5)
    texts = [generate_sentence(rng, num_words) for _ in range(paragraphs)]
    links = [f"<a href=/>{word}</a>" for word in generate_words(6, seed)]
    renderers = {
        "x": lambda: generate_sentence(rng),
        "n": lambda: str(seed),
        "title": lambda: title,
        "h1": lambda: f"<h1>{title}</h1>",
        "body": lambda: "".join(f"<p>{text}</p>" for text in texts),
        "lead": lambda: f"<p>{texts[0]}",
        "rest": lambda: "".join(f"<p>{text}" for text in texts[1:]),
        "boxes": lambda: "".join(f"<div>{text}</div>" for text in texts),
        "lines": lambda: "<br><br>".join(texts),
        "links": lambda: " | ".join(links),
        "menu": lambda: f"<ul><li>{'<li>'.join(links)}</ul>",
        "unsigned": lambda: "".join(
            f"<p>{generate_sentence(rng)}" for _ in range(comments)
        ),
        "comments": lambda: "".join(
            f"<div class=r><b>ada</b><p>{generate_sentence(rng)}</div>"
            for _ in range(comments)
        ),
    }
    page = f"<html><head><title>{title} | Site</title></head><body class=page-{seed}>{layout}</body></html>"
    headline = [title] if "{h1}" in layout or "{title}" in layout else []
    return re.sub(r"{(\w+)}", lambda match: renderers[match[1]](), page), "\n\n".join(
        headline + texts
    )


def extract_single_page(markup: str | None) -> str:
    page = Page(markup)
    return page.text(page.choice())


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("a<b>b</b> \n c&amp;lt;&nbsp;&#x1F600;&eacute 1 < 2", ["ab c&lt; 😀é 1 < 2"]),
        ("<p>a<br>b<br> <br>c<hr>d</p>e</p>f", ["a b", "c", "d", "e", "f"]),
        ("<P><b>a<p>b</b><UL><li>c<li>d</ul></div></span>e", ["a", "b", "c", "d", "e"]),
        (
            'a<script>"</p><!--"</SCRIPT >b<style>p{}</style><!-- <p> -->c<?x?><!-->d',
            ["abcd"],
        ),
        (
            """<a title="x>y" alt='>' b=it's>a</a><img src=x><svg><text>b</text><path d="1"/></svg>c""",
            ["ac"],
        ),
        (
            "<h2>a</h3>b<table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "a <span hidden>b</span><span class=ad>c</span><i style='display: none'>d</i>e",
            ["a e"],
        ),
        (f"&#{'9' * 5_000};&#{'0' * 5_000}65;<p class='cut off", ["�A"]),
        ("a<!-- never closed <p>b", ["a"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [block.text for block in Outline(markup).blocks] == blocks


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>x",
        "<a ",
        "<",
        "</i>",
        '<p a="',
        "<section><h1>x",
        "<ul><h2>x</h2>",
    ],
)
def test_pathological_markup_takes_linear_time(unit):
    start = time.process_time()
    extraction.ballot(unit * 30_000)
    assert time.process_time() - start < 5


def test_selector_steps_ignore_page_specific_ids_and_classes():
    first = get_hints("div", ' id="post-17" class="b a tag-cats"')
    second = get_hints("div", " class='a b' id=post-9f31")
    assert first.step == second.step == "div#post-*.a.b"
    assert get_hints("div", " class=k1").step != get_hints("div", " class=k2").step


@pytest.mark.parametrize("paragraphs", [1, 6])
@pytest.mark.parametrize("layout", SEMANTIC_LAYOUTS)
def test_extracts_semantic_layouts_without_host_template(layout, paragraphs):
    page, article = make_page(SEMANTIC_LAYOUTS[layout], 1, paragraphs)
    assert extract_single_page(page) == article


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_preserves_all_blocks_of_mixed_content_article(wrapper):
    long_text = generate_sentence(random.Random(0), 60)
    body = (
        f"<h1>T</h1><p>{long_text}<p>Ok.<p>Ok.<section><h2 id=social-life>A</h2><p>See <a href=/>this</a>."
        "<ul><li>one<li>two</ul></section><section><h2>B</h2><blockquote>Said.</blockquote><p><a href=/>A link</a>"
        "<table><tr><th>Comments<td>5</table><pre>x  <span class=comment># y</span></pre></section>"
    )
    expected = [
        "T",
        long_text,
        "Ok.",
        "Ok.",
        "A",
        "See this.",
        "one",
        "two",
        "B",
        "Said.",
        "A link",
    ]
    expected += ["Comments", "5", "x # y"]
    assert extract_single_page(
        f"<div>Welcome</div><{wrapper}>{body}</{wrapper}><div>Imprint</div>"
    ) == "\n\n".join(expected)


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<blockquote><p>Said.<footer>Ada</footer></blockquote>", ["Said.", "Ada"]),
        ("<table><tr class=header><th>Age<tr><td>3</table>", ["Age", "3"]),
        ("<table><tr><th class=head><p>Age</th><tr><td>3</table>", ["Age", "3"]),
        ("<ul class=toc><li>Eggs<li>Flour</ul>", ["Eggs", "Flour"]),
        ("<pre><span class=hljs-comment># remark</span></pre>", ["# remark"]),
        (
            "<h2>Comments</h2><p>They begin with a hash.",
            ["Comments", "They begin with a hash."],
        ),
        (
            "<ul><li>Like<li>Share</ul><p>Related: all of <a href=/>us</a>",
            ["Like", "Share", "Related: all of us"],
        ),
        (
            "<section id=first-steps><h2>1. First steps<a class=headerlink href=#>¶</a></h2><p>Go.</section>"
            "<section id=file-menu><h2>2. File menu</h2><p>Open.</section>"
            "<section id=comments><h2>Comments</h2><p>Nice.</section><div id=newsletter><h3>Newsletter</h3>Join</div>",
            ["1. First steps", "Go.", "2. File menu", "Open."],
        ),
    ],
)
def test_preserves_content_with_boilerplate_like_names(markup, blocks):
    assert extract_single_page(
        f"<article><h1>T</h1><p>First.</p>{markup}</article>"
    ).split("\n\n") == ["T", "First.", *blocks]


@pytest.mark.parametrize("after", [[], ["Last."]])
@pytest.mark.parametrize(
    "markup",
    [
        "<h2>Related articles</h2><ul><li><a href=/>One</a><li><a href=/>Two</a></ul>",
        "<h3>3 Comments</h3><div class=comment>Nice.</div>",
        "<p>Advertisement<p>Share this: <a href=/>Mail</a> | <a href=/>Print</a><p>Related: <a href=/>A story</a>",
        "<div class=cookiebanner>Agree</div><div class=adbox>Buy</div><div id=commentsection><p>Nice.</div>",
        "<a class=skip-link href=#c>Skip</a><h2>Table of contents</h2><ol><li><a href=#a>A</a><li><a href=#b>B</ol>",
    ],
)
def test_removes_boilerplate_and_its_heading_inside_article(markup, after):
    page = f"<article><h1>T</h1><p>First.</p>{markup}<p>{''.join(after)}</article>"
    assert extract_single_page(page).split("\n\n") == ["T", "First.", *after]


@pytest.mark.parametrize(
    "layout",
    [
        "<article class='post series-social-media'><h2>{title}</h2><div class=entry-content>{body}</div></article>",
        "<div class=sidebar-right><div><h2>{title}</h2>{body}</div><div class=sidebar><p>{x}</div></div>",
        "<div class=sidebar-right><article>{body}</article><div class=sidebar><p>{x}</div></div>",
        "<header><nav>{links}<article>{h1}{body}</article>",
        "<article><header>{h1}{lead}<p>By Ada</header>{rest}</article>",
    ],
)
def test_extracts_article_inside_boilerplate_like_wrappers(layout):
    page, article = make_page(layout, 1)
    assert extract_single_page(page) == article


@pytest.mark.parametrize(
    "markup",
    [
        "<aside><article><p>Teaser</article></aside>",
        "<article></article><div id=comments><article><p>Nice.</article></div>",
        "<div class=related><article><p>One</article><article><p>Two</article></div>",
    ],
)
def test_missing_article_does_not_fall_back_to_teasers_or_comments(markup):
    assert extract_single_page(markup) == ""


def test_host_template_removes_link_lists_but_preserves_content_lists(spark):
    samples = [
        make_page("<article>{h1}{body}{menu}</article>", seed) for seed in range(8)
    ]
    page, article = make_page(
        "<article>{h1}{body}<ul><li>Eggs<li>Flour</ul></article>", 8
    )
    samples.append((page, article + "\n\nEggs\n\nFlour"))
    pages = create_df(
        spark,
        PAGE_SCHEMA,
        [
            (page_id, "http://a.example/", page)
            for page_id, (page, _) in enumerate(samples)
        ],
    )
    actual = sorted(collect_tuples(extract_articles(pages), "page_id", "text"))
    assert [text for _, text in actual] == [article for _, article in samples]


@pytest.mark.parametrize("broadcast", [True, False])
def test_host_template_corrects_single_page_extraction_errors(
    spark, monkeypatch, configure, broadcast
):
    if not broadcast:
        monkeypatch.setattr(extraction, "BROADCAST_ROWS", 0)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    samples = [
        make_page(OPAQUE_LAYOUT, seed, comments=12 if seed % 4 == 0 else 1)
        for seed in range(40)
    ]
    samples += [make_page(SEMANTIC_LAYOUTS["table"], seed) for seed in range(10)]
    samples += [
        make_page(SEMANTIC_LAYOUTS["classes"], 0),
        make_page(OPAQUE_LAYOUT + "<div>{x}", 0, paragraphs=0),
    ]
    assert samples[0][1] not in extract_single_page(
        samples[0][0]
    ) and extract_single_page(samples[1][0]).endswith("our club.")

    rows = [
        (n, f"https://{'WWW.' * (n % 2)}a.example/{n}", page)
        for n, (page, _) in enumerate(samples)
    ]
    pages = create_df(spark, PAGE_SCHEMA, rows).repartition(5)
    articles = extract_articles(pages)
    assert [
        text for _, text in sorted(collect_tuples(articles, "page_id", "text"))
    ] == [article for _, article in samples]
    assert ("Broadcast" in get_physical_plan(articles)) == broadcast

    [(host, page_count, top_selectors, boilerplate)] = collect_tuples(
        infer_templates(pages)
    )
    assert (host, page_count, len(boilerplate)) == (
        "a.example",
        52,
        len(["plea", "menu", "menu of the table"]),
    )
    assert [(entry["selector"], entry["votes"]) for entry in top_selectors] == [
        ("body > table > tr > td", 10),
        ("body > div#item-*.k2 > div.k3", 30),
        ("body > div#item-*.k2 > div.k4", 10),
    ]


def test_host_templates_extract_unlabelled_layouts_exactly(spark):
    rng, rows, expected = random.Random(0), [], []
    for page_id in range(40 * len(UNLABELLED_LAYOUTS)):
        sizes = (
            rng.choice([1, 2, 4, 9]),
            rng.choice([0, 1, 2, 4, 8]),
            rng.choice([2, 15, 40, 90]),
        )
        page, article = make_page(UNLABELLED_LAYOUTS[page_id // 40], page_id, *sizes)
        rows.append((page_id, f"http://host{page_id // 40}.example/", page))
        expected.append((page_id, article))
    assert (
        sum(
            extract_single_page(row[2]) != article
            for row, (_, article) in zip(rows, expected)
        )
        > 20
    )
    assert (
        sorted(
            collect_tuples(
                extract_articles(create_df(spark, PAGE_SCHEMA, rows)), "page_id", "text"
            )
        )
        == expected
    )


@pytest.mark.parametrize("before, after", [("", ""), ("<p>First.", "<p>Last.")])
def test_numbered_steps_are_not_classified_as_comments(before, after):
    steps = "".join(
        f"<div class=k><div class=n>{number}</div><p>Stir.</div>" for number in (1, 2)
    )
    assert "1\n\nStir.\n\n2\n\nStir." in extract_single_page(
        f"<article><h1>How</h1>{before}{steps}{after}</article>"
    )


def test_duplicate_articles_are_not_classified_as_boilerplate(spark):
    layout = "<article><h1>{0}</h1><p>One body under several headlines.<blockquote>Quote {1}</blockquote></article>"
    rows = [
        (page_id, "http://copies.example/", layout.format("T", 0))
        for page_id in range(9)
    ]
    rows += [
        (page_id, "http://titles.example/", layout.format(page_id, page_id))
        for page_id in range(10, 19)
    ]
    actual = collect_tuples(
        extract_articles(create_df(spark, PAGE_SCHEMA, rows)), "page_id", "text"
    )
    assert sorted(actual) == [
        (page_id, extract_single_page(page)) for page_id, _, page in rows
    ]


def test_preserves_all_edge_case_rows(spark):
    long_page = "<article>" + "<p>word é😀 " * 100_000
    rows = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (None, "no host", "<nav>b</nav>"),
        (2, "http://a/", long_page),
    ]
    rows += [(3, "http://a/", text) for text in EDGE_CASE_TEXTS[:5]]
    result_df = extract_articles(
        with_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows))
    )
    texts = [
        "a",
        "a",
        "",
        "\n\n".join(["word é😀"] * 100_000),
        "",
        "",
        "",
        "x",
        "12345 !!!",
    ]
    assert collect_multiset(result_df, "page_id", "url", "text") == collect_multiset(
        create_df(spark, PAGE_SCHEMA, [(*r[:2], t) for r, t in zip(rows, texts)])
    )
    assert extract_articles(create_df(spark, PAGE_SCHEMA, [])).count() == 0


def test_extracts_normalised_host_from_url(spark):
    urls = [
        " HTTP://ada:pw@WWW.A.example:80/x@y",
        "//b.example?q=//c",
        "mailto:a@b",
        "",
        None,
    ]
    hosts = create_df(spark, "url string", zip(urls)).select(
        extract_host("url").alias("host")
    )
    assert values(hosts, "host") == ["a.example", "b.example", None, None, None]


def test_page_articles_returns_article_element_text(spark, typical):
    expected = []
    for page in read_rows(typical, "pages"):
        inner_html = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        collect_tuples(page_articles(spark, typical).drop("selector"))
    ) == sorted(expected)
