import html
import re

import pytest

from fixcast.llm.html_page import Page
from fixcast.llm.queries import page_texts
from fixcast.llm.site_templates import extract_main_text, find_templates
from fixcast.session import create_local_df
from tests.llm.corpus import read_parquet_rows, with_clashing_columns
from tests.support import rows

# All pages in this file are synthetic, and many are deliberately malformed.
PAGES = {
    "": "",
    "bare &amp; 1 < 2 &#x41;&#0000000066; &#"
    + "9" * 5000
    + ";": "bare & 1 < 2 AB \ufffd",
    "<title>t</title><script>a='</p>'</script><STYLE>p{}</STYLE ><!-- <p>x --><p>kept<script>open": "kept",
    "<p>one\n  <b>t</b>wo<br>three<p><b>four<br><p title='a>b'>five</b> six</p></i><hr>seven": (
        "one two three\n\nfour\n\nfive six\n\nseven"
    ),
    "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>": "a\n\nb\n\nc\n\nd\n\ne\n\nf",
    "<header>site</header><nav>menu</nav><div><a href=/>home</a></div><p>a <a>link</a> in prose</p><footer>c": (
        "a link in prose"
    ),
    "<p>out</p><main>rest<article>teaser</article><article><header><h1>T</h1></header><p>the body</article></main>": (
        "T\n\nthe body"
    ),
    "<article>a<div class='Top-Ad x'>buy</div>b <span hidden>no</span>c<form>f</form><aside>s</aside></article>": (
        "a\n\nb c"
    ),
    "<article>post</article><div id=comments><article>a much longer comment</article></div>": "post",
    "<form><div class='with-sidebar'><h1>T</h1><p class=shadow>body</p><div class=sidebar>s</div></div></form>": (
        "T\n\nbody"
    ),
    "<p>out</p><div role='main'><p>in</p><p style='display: none'>no</p></div><p": "in",
    "<article class='post tag-social category-advertising has-comments'><h2>T</h2><p>body</article>": "T\n\nbody",
    "<article>post</article><article class='comment has-replies'>a much longer comment</article>": "post",
    "<article><h2 id='related-work'>Related work</h2><p>body<h3 class=related>More</h3></article>": (
        "Related work\n\nbody"
    ),
    "<article><pre>x = 1 <span class='token comment'># why</span></pre><span class=comment>no</span></article>": (
        "x = 1 # why"
    ),
    "<main><h1>T</h1><p>story</main><article>the teaser of another story</article>": "T\n\nstory",
    "<p>out</p><article><h1>T</h1><main>story</main></article>": "T\n\nstory",
    "<main></main><article>story</article>": "story",
    "<main><h1>T</h1><p>long story</p><article>teaser</article></main>": "T\n\nlong story\n\nteaser",
    "<main><h1>T</h1><p>story</p><article>a longer teaser</article></main>": "T\n\nstory\n\na longer teaser",
    "<header>site</header><p>the long story</p><article>teaser</article>": "the long story\n\nteaser",
    "<article><h1>T</h1><p>the long first part</article><nav>n</nav><article><p>the end</article>": (
        "T\n\nthe long first part\n\nthe end"
    ),
    "<article>the first part</article><article>the end</article>": "the first part\n\nthe end",
    "<main><p>the story</p><article>teaser<aside>a long list of other stories</aside></article></main>": (
        "the story\n\nteaser"
    ),
    "<main>the first part</main><p>out</p><main>the end</main>": "the first part\n\nthe end",
    "<p>out</p><article><p>the whole story</article>": "the whole story",
    "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
}


def make_pages(spark, records):
    records_with_ids = [(page_id, *record) for page_id, record in enumerate(records)]
    return create_local_df(
        spark, records_with_ids, "page_id bigint, url string, html string"
    )


def extract_texts(df, *templates):
    return [
        text
        for _, text in rows(extract_main_text(df, *templates).select("page_id", "text"))
    ]


def site_page(number):
    return f"<div><div><p>Welcome to <b>us</b></p></div><p>Story {number} by <b>us</b></p><div>Imprint</div></div>"


@pytest.mark.parametrize("number", range(len(PAGES)))
def test_extracts_main_text_from_single_page(number):
    source = list(PAGES)[number]
    assert Page(source).main_text() == PAGES[source]


def test_removes_unmarked_subtrees_only_when_on_most_pages_of_host(any_spark):
    large_host_pages = [
        (f"http://Big.example/{i}", site_page(i) + "<p>Quote</p>" * (i < 10))
        for i in range(40)
    ]
    other_pages = [
        ("http://small.example/", site_page(40)),
        *[(None, site_page(i)) for i in range(41, 46)],
    ]
    df = with_clashing_columns(
        make_pages(any_spark, large_host_pages + other_pages),
        "host",
        "template",
        "source",
        "text",
    )
    assert extract_texts(df) == [
        *[f"Story {i} by us" + "\n\nQuote" * (i < 10) for i in range(40)],
        *[f"Welcome to us\n\nStory {i} by us\n\nImprint" for i in range(40, 46)],
    ]


def test_removes_rotating_ads_but_keeps_sentences_shared_by_articles(spark):
    articles = [f"<p>Story {i}</p><p>Quote {i % 10}</p>" for i in range(41)]
    ads = [*[f"Advert {i % 10}" for i in range(40)], "A new advert"]
    sources = [
        f"<div class=a>{ad}</div><div class=b>{article}</div>"
        for ad, article in zip(ads, articles)
    ]
    result = extract_texts(
        make_pages(spark, [("http://a.example/", source) for source in sources])
    )
    assert result == [f"Story {i}\n\nQuote {i % 10}" for i in range(41)]


def test_keeps_short_article_at_same_dom_path_as_long_menu(spark):
    sources = [f"<div>{'Menu ' * 200}</div><div>Story {i}</div>" for i in range(10)]
    result = extract_texts(
        make_pages(spark, [("http://a.example/", source) for source in sources])
    )
    assert result == [f"Story {i}" for i in range(10)]


def test_duplicate_article_is_not_treated_as_template(spark):
    duplicates = [
        ("http://a.example/", f"<nav>{i}</nav><p>The same story</p>") for i in range(9)
    ]
    assert extract_texts(
        make_pages(spark, [*duplicates, duplicates[0], ("http://a.example/", None)])
    ) == ["The same story"] * 10 + [""]


@pytest.mark.parametrize("extra", ["<div class=a>Advert {}</div>", "<p>Seen {}</p>"])
def test_keeps_article_when_duplicates_differ_in_unmarked_text(spark, extra):
    article_ids_by_host = {
        "pairs": [i // 2 for i in range(10)],
        "fives": [i // 5 for i in range(30)],
        "mixed": [0] * 40 + [1, 1, 2, 2, 3, 3, 4, 5, 6],
        "hot": [0] * 20 + [1],
    }
    source = (
        "<div>Imprint</div>"
        + extra
        + "<div class=b><h2>Title {story}</h2><p>The story {story}</p></div>"
    )
    pages = [
        (host, i, article_id)
        for host, ids in article_ids_by_host.items()
        for i, article_id in enumerate(ids)
    ]
    records = [
        (f"http://{host}.example/", source.format(i, story=article_id))
        for host, i, article_id in pages
    ]
    assert extract_texts(make_pages(spark, records)) == [
        f"{Page(extra.format(i)).main_text()}\n\nTitle {article_id}\n\nThe story {article_id}"
        for _, i, article_id in pages
    ]


def test_keeps_article_on_single_article_host_with_changing_ads(spark):
    sources = [
        f"<div class=a>Advert {i}</div><div class=b><p>The same story</p></div>"
        for i in range(10)
    ]
    result = extract_texts(
        make_pages(spark, [("http://a.example/", source) for source in sources])
    )
    assert result == [f"Advert {i}\n\nThe same story" for i in range(10)]


def test_detects_separate_template_per_host_layout(any_spark):
    layouts = [
        "<div class=news><div>Menu A</div>{story}</div>",
        "<div class=shop><div>Menu B</div><div class=slot>Offer {offer}</div>{story}</div>",
        "<div class=top>Menu C</div>{story}",
    ]
    quote = "<blockquote class=said><p>Quote</p></blockquote>"
    articles = [f"<p>Story {i}</p>" + quote * (i < 12) for i in range(36)]
    sources = [
        layouts[i % 3].format(story=article, offer=i % 2)
        for i, article in enumerate(articles)
    ]
    result = extract_texts(
        make_pages(
            any_spark,
            [
                ("http://a.example/", source)
                for source in [*sources, "<div>Menu A</div>"]
            ],
        )
    )
    assert result == [
        *[f"Story {i}" + "\n\nQuote" * (i < 12) for i in range(36)],
        "Menu A",
    ]


def test_duplicate_article_with_unique_layout_is_not_treated_as_template(spark):
    duplicates = [
        f"<div class=post-7><p>The copied story</p><p>Seen {i}</p></div>"
        for i in range(5)
    ]
    result = extract_texts(
        make_pages(
            spark,
            [
                ("http://a.example/", source)
                for source in [*duplicates, *map(site_page, range(5))]
            ],
        )
    )
    assert result[:5] == [f"The copied story\n\nSeen {i}" for i in range(5)]


def test_precomputed_templates_apply_to_new_pages(spark):
    templates = find_templates(
        make_pages(spark, [("http://a.example/", site_page(i)) for i in range(4)])
    )
    assert extract_texts(
        make_pages(spark, [("https://a.example/new", site_page(9))]), templates
    ) == ["Story 9 by us"]
    assert extract_texts(make_pages(spark, [])) == []


def test_query_returns_text_blocks_of_each_article(spark, sample_dir):
    def extract_article(source):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", source, re.DOTALL)[1]
        )
        block_texts = [
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, block_texts))

    expected = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in read_parquet_rows(sample_dir, "pages")
    ]
    assert rows(page_texts(spark, sample_dir)) == sorted(
        (*row, len(row[2])) for row in expected
    )
