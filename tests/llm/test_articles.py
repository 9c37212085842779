"""All sites, articles and reader comments in these tests are synthetic."""

import html
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from stubatlas.llm import articles
from stubatlas.llm.articles import extract_article_text, extract_articles
from stubatlas.llm.markup import Page
from stubatlas.llm.page_templates import deduce_templates, find_nested_instances
from stubatlas.llm.queries import page_articles
from tests.llm.support import get_executed_plan, read_rows, write_table
from tests.support import NO_BROADCASTS, settings

# Only the first layout identifies its sections with semantic tags and class names.
LAYOUTS = {
    "named": """<header><h1><a href=/>Site</a></h1><nav>{menu}</nav></header><div class="cookie-bar">{notice}</div>
        <div class="page has-sidebar"><main><article><header><h1>{title}</h1><p>By someone</p></header>{first}
        <div class="adSlot">{advert}</div>{rest}</article><section id="comments">{comments}</section></main>
        <aside>{aside}</aside></div><form><label>Mail</label><button>Go</button></form><footer>{notice}</footer>""",
    "nameless": """<div class=a1>{menu}</div><div class=a2><div class=a3><h1>{title}</h1>{first}<div class=a4>{advert}
        </div>{rest}<p>{notice}</p><div class=a5><h3>Readers say</h3>{comments}</div></div><div class=a6><p>{aside}
        </div></div><div class=a7>{notice}</div>""",
    "apart": """<div>{menu}</div><div class=b1><h1>{title}</h1><div class=b2>{first}{rest}</div></div>
        <div class=b3>{comments}</div><div class=b4>{advert}</div>""",
    "chatty": """<div class=c1><div class=post-header><h1>{title}</h1><p>By someone</div>{first}{rest}</div>
        <div class=c2><p>{aside} {aside} {aside} {aside} {aside} {aside}<p>{aside} {aside} {aside} {aside} {aside}""",
    "grid": """<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td><div>{aside}</div><tr><td>{notice}</table>""",
}


def generate_site(layout: str, n_pages: int) -> list[tuple[str, str, str]]:
    """Return a (url, markup, expected article text) tuple for each generated page."""
    rng = random.Random(layout)

    def random_text(n_words: int) -> str:
        return (
            " ".join("".join(rng.choices("aeioulmnrst", k=6)) for _ in range(n_words))
            + "."
        )

    notice = random_text(25)
    adverts = [random_text(12) for _ in range(12)]
    pages = []
    for page_number in range(n_pages):
        title, *paragraphs = random_text(5), *(
            random_text(rng.randint(3, 70)) for _ in range(rng.randint(1, 7))
        )
        comments = (random_text(rng.randint(5, 90)) for _ in range(rng.randint(0, 8)))
        markup = LAYOUTS[layout].format(
            title=title,
            first=f"<p>{paragraphs[0]}</p>",
            rest="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
            menu="".join(
                f"<li><a href=/x>{random_text(1)}</a>" for _ in range(rng.randint(3, 6))
            ).join(["<ul>", "</ul>"]),
            comments="".join(
                f"<div class=r1><div class=r2>{random_text(1)}</div><p>{text}</p></div>"
                for text in comments
            ),
            notice=notice,
            advert=rng.choice(adverts),
            aside=random_text(15),
        )
        pages.append(
            (
                f"https://{layout}.example.org/{page_number}",
                markup,
                "\n\n".join([title, *paragraphs]),
            )
        )
    return pages


def test_extracts_articles_from_sample_pages(spark, sample, tmp_path):
    def expected_text(markup: str | None) -> str:
        match = re.search("<article>(.*)</article>", markup or "", re.DOTALL)
        blocks = re.split("</?(?:p|h1)>", match[1]) if match else []
        texts = (html.unescape(re.sub("<br?>", " ", block)) for block in blocks)
        return "\n\n".join(" ".join(text.split()) for text in texts if text.strip())

    pages = read_rows(sample.folder, "pages", "page_id", "url", "html")
    _, url, markup = pages[0]
    long_page = markup.replace(
        "</article>", "".join(f"<p>line {i}</p>" for i in range(20_000)) + "</article>"
    )
    pages += [
        pages[1],
        (9001, None, markup),
        (9002, url, None),
        (9003, "no host", ""),
        (None, url, long_page),
    ]
    rows = page_articles(spark, write_table(tmp_path, "pages", pages)).collect()
    assert Counter(map(tuple, rows)) == Counter(
        (*page[:2], expected_text(page[2]), len(expected_text(page[2])))
        for page in pages
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_templates_extract_articles_without_semantic_markup(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(articles, "_BROADCAST_TEMPLATE_BYTES", broadcast_bytes)
    pages = [page for layout in LAYOUTS for page in generate_site(layout, 25)]
    pages_df = spark.createDataFrame(
        pages, "url string, html string, text string"
    ).withColumn("page_id", lit(0))
    with settings(spark, NO_BROADCASTS):
        articles_df = extract_articles(pages_df)
        actual = {row.url: row.text for row in articles_df.collect()}
    assert ("Broadcast" in get_executed_plan(articles_df)) == bool(broadcast_bytes)
    assert actual == {url: article for url, _, article in pages}
    assert all(
        extract_article_text(markup, []) != article
        for _, markup, article in generate_site("nameless", 25)
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    markup = "<div>Seen {} times</div><article><h1>Title</h1><p>The same long story.</p><p>Its end.</p></article>"
    pages = [(i, "http://copies.example.org/", markup.format(i)) for i in range(12)]
    articles_df = extract_articles(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )
    assert {row.text for row in articles_df.collect()} == {
        "Title\n\nThe same long story.\n\nIts end."
    }


def make_article_html(name: object, extra_html: str = "") -> str:
    return f"<h1>Title {name}</h1><p>How the long story {name} began.</p>{extra_html}<p>How the long story {name} ended.</p>"


def plain_text(markup: str) -> str:
    return "\n\n".join(filter(None, re.split("<[^>]*>", markup)))


def extract_single_host_texts(spark, html_pages: list[str]) -> list[str]:
    pages = [
        (i, "http://news.example.org/", markup) for i, markup in enumerate(html_pages)
    ]
    articles_df = extract_articles(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )
    return [row.text for row in sorted(articles_df.collect())]


@pytest.mark.parametrize("edited", ["nothing", "Title", "ended"])
def test_preserves_duplicate_articles_with_distinct_structure(spark, edited):
    duplicates = [
        make_article_html("x", "<blockquote>A quote.</blockquote>").replace(
            edited, f"{edited} {i}"
        )
        for i in range(10)
    ]
    bodies = duplicates + [make_article_html(i) for i in range(20)]
    html_pages = [
        f"<div>Seen {i} times</div><article>{body}<p>Follow us.</article>"
        for i, body in enumerate(bodies)
    ]
    assert extract_single_host_texts(spark, html_pages) == list(map(plain_text, bodies))


def test_pages_sharing_a_headline_are_not_treated_as_duplicates(spark):
    bodies = [make_article_html(i).replace(f"Title {i}", "The site") for i in range(12)]
    html_pages = [f"<article>{body}<p>Follow us.</article>" for body in bodies]
    assert extract_single_host_texts(spark, html_pages) == list(map(plain_text, bodies))


def test_preserves_lists_in_duplicate_and_unique_articles(spark):
    bodies_with_lists = [
        make_article_html(
            name, f"<ul><li>Step one of {name}<li>Step two of {name}</ul>"
        )
        for name in "x" * 10 + "abc"
    ]
    bodies = bodies_with_lists + [make_article_html(i) for i in range(17)]
    html_pages = [f"<article>{body}</article>" for body in bodies]
    assert extract_single_host_texts(spark, html_pages) == list(map(plain_text, bodies))


@pytest.mark.parametrize(
    ("wrapper", "tag"), [("article", "div"), ("div", "blockquote")]
)
def test_rotating_slot_drops_only_text_shared_across_articles(spark, wrapper, tag):
    slot_texts = [f"Buy product {i % 9}" for i in range(27)] + [
        f"Own remark {i}" for i in range(3)
    ]
    html_pages = [
        f"<{wrapper}>{make_article_html(i, f'<{tag}>{text}</{tag}>')}</{wrapper}>"
        for i, text in enumerate(slot_texts)
    ]
    assert extract_single_host_texts(spark, html_pages) == [
        plain_text(re.sub(r"Buy product \d", "", markup)) for markup in html_pages
    ]


def test_equivalence_classes_group_by_occurrence_vector_and_nest(spark):
    def make_page_html(n: int) -> str:
        reviews = "".join(
            f"<li><h3>name {n} {i}</h3><p>opinion {n} {i}</li>" for i in range(n)
        )
        return f"<h1>book {n}</h1><h2>Reviews</h2><ol>{reviews}</ol>"

    pages_df = spark.createDataFrame(
        [("shop", make_page_html(n)) for n in range(6)]
        + [("alone", make_page_html(2))],
        ["host", "html"],
    )
    [template] = [
        row.asDict(recursive=True) for row in deduce_templates(pages_df).collect()
    ]
    outer, *inner = find_nested_instances(Page(make_page_html(2)), template["classes"])
    names = [getattr(member, "text", None) or member.tag for member in outer.members]
    assert names == ["", "h1", "h2", "Reviews", "ol"]
    assert [[member.tag for member in instance.members] for instance in inner] == [
        ["li", "h3", "p"]
    ] * 2
    assert all(
        instance.repeats and outer.start < instance.start < instance.end <= outer.end
        for instance in inner
    )
    _, swapped = find_nested_instances(
        Page("<ol><li><p>opinion</p><h3>name</h3></li></ol>"), template["classes"]
    )
    assert [member.tag for member in swapped.members] == ["li", "h3"]


def test_falls_back_to_semantic_markup_without_template():
    assert all(
        extract_article_text(markup, []) == article
        for _, markup, article in generate_site("named", 25)
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain 1 < 2", "plain 1 < 2"),
        (
            "<P> a&amp;b&nbsp;\n&#233;&#x1F600; &amp;lt; <B>in</B>line<br>break",
            "a&b é😀 &lt; inline break",
        ),
        (
            '<p title="a>b">x<script>"</p><p>no"</script><!-- <p>no --><style>p{}</style>y',
            "xy",
        ),
        ("<div>one<br />\n<BR>two</div>", "one\n\ntwo"),
        (
            "<article><h1><a href=/>Linked title</a></h1>text</article>",
            "Linked title\n\ntext",
        ),
        ("<ul><li>one<li>two <a href=/>link</a> more</ul>", "one\n\ntwo link more"),
        (
            "<p>kept<span hidden>no</span><span class=ad>no</span><svg/><p style='display: none'>no",
            "kept",
        ),
        ("<pre><span class=comment># kept</span></pre>", "# kept"),
        (
            "<form><h1>Title</h1><p>A page inside one form.</form>",
            "Title\n\nA page inside one form.",
        ),
        ("<nav><a href=/>Home</a></nav><footer>Only furniture</footer>", ""),
        ("</div></p>stray<script>never closed", "stray"),
        ("&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 30_000 + "deep", "deep"),
        ("x" + "<a b='" * 30_000, "x"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_malformed_and_edge_case_markup(markup, text):
    assert extract_article_text(markup, []) == text
