"""Test HTML parsing, CRF message passing and content extraction. Inline pages are synthetic."""

import html
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import format_string, lit

from assaylens.llm import queries
from assaylens.llm.dom import parse_page
from assaylens.llm.html_extraction import ContentModel
from assaylens.llm.page_composer import generate_synthetic_pages
from assaylens.llm.tree_crf import Forest, TreeCRF
from tests.llm.corpora import prose, read_sample_rows
from tests.llm.layouts import BODY_STYLES, MARKUP_STYLES, generate_page
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d e", "f"]),
        ("v<div>w</div>x<hr>y<br> <br>z", [*"vwxyz"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x41;&nbsp;&copy", ["<b> &amp; éA ©"]),
        (
            '<title>t</title><script>"</p><p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p>a<span hidden>x</span> b<button>c</button><div style="display: none"><p>d',
            ["a b"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            [*"abcdef"],
        ),
        ("<p hidden>x<p>a</div></a> <b><p>b</b>c", ["a", "bc"]),
        ("<![weird]>a < b<![CDATA[x]]> <a href", ["a < b"]),
    ],
)
def test_parsed_blocks_match_browser_rendering(page, blocks):
    assert [node.text for node in parse_page(page) if node.text] == blocks


def test_decodes_numeric_character_references_of_any_length():
    # Synthetic malformed page.
    nines, zeros = "9" * 5000, "0" * 5000
    page = f'<p title="&#{nines};">&#{nines};&#{zeros}65;&#{zeros};&#{zeros}128512;'
    assert [node.text for node in parse_page(page) if node.text] == [
        "\ufffdA\ufffd\U0001f600"
    ]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 0, 1, 1, 3, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0])
    forest = Forest(rng.normal(size=(7, 2)), depths, parents)
    crf = TreeCRF(rng.normal(size=(2, 3)), rng.normal(size=(3, 3)))
    node_totals = np.zeros((7, 3))
    edge_totals = np.zeros((3, 3))
    for states in itertools.product(range(3), repeat=7):
        one_hot = np.eye(3)[list(states)]
        edge_counts = one_hot[parents[depths > 0]].T @ one_hot[depths > 0]
        node_score = (forest.features @ crf.node_weights * one_hot).sum()
        weight = np.exp(node_score + (crf.edge_weights * edge_counts).sum())
        node_totals = node_totals + weight * one_hot
        edge_totals = edge_totals + weight * edge_counts
    for actual, expected in zip(crf.marginals(forest), (node_totals, edge_totals)):
        np.testing.assert_allclose(actual, expected / node_totals[0].sum())


LAYOUTS = {
    "semantic": """<header><p>{a}</p><nav>{menu}</nav></header><main><article>{first}
        <aside><p>{b}</p></aside>{rest}<footer>{a}</footer></article>
        <section><article><p>{b}</p></article></section></main><footer><p>{b}</p></footer>""",
    "named": """<body class="has-sidebar"><div id="topMenu">{menu}</div>
        <div class="cookie-notice"><p>{a}</p></div><div class="page with-sidebar">
        <div class="post-content">{first}<div class="ad-slot">{a}</div>{rest}</div>
        <div class="sidebar"><h3>More</h3><p>{b}</p></div></div>
        <div id="comments">{comments}</div><form><p>{a}</p><input></form>""",
    "comments inside": """<article><header>{first}</header>{rest}{menu}
        <section class="comments">{comments}</section></article>""",
    "no hints": """<div>{menu}</div><div>{a}</div><div><div>{first}{rest}</div>
        <div>{menu}</div></div><div><div><p>{b}</p></div></div><div>&copy; {a}</div>""",
    "table in a form": """<form><table><tr><td>{menu}<td>{first}{rest}
        <tr><td>Copyright {a}</table></form>""",
    "teasers": """<article><h2><a href=x>Teaser</a></h2><p>{b}</p></article><div>{first}{rest}</div>
        <article><h2><a href=x>Teaser</a></h2><p>{b}</p></article>""",
    "sections": """<div><section>{first}</section><section>{rest}</section></div><div>{a}</div>""",
    "lead and body": """<article><div class="lead">{first}</div><div class="rest">{rest}</div>
        </article><div>{comments}</div>""",
    "unclosed box": "<article>{first}<div>{rest}</article><div>{a}</div>",
    "flat": """<div>{menu}</div><div>{a}</div>{first}{rest}<div>{comments}</div><div>{b}</div>""",
    "bare": "{first}{rest}",
}


def made_up_page(rng, layout):
    """Fill a layout template with random text and return the page's HTML and main text."""
    title, *paragraphs = (prose(rng, size) for size in (9, 60, 9, 80, 40))
    parts = {
        "first": f"<h1>{title}</h1><p>{paragraphs[0]}</p>",
        "rest": "<h2>{}</h2><p>{} <a href='x'>More</a></p><ul><li>{}</ul>".format(
            *paragraphs[1:]
        ),
        "menu": f"<ul>{'<li><a href=x>Some link</a>' * 5}</ul>",
        "comments": "".join(f"<div><p>{prose(rng, 70)}</p></div>" for _ in range(6)),
    }
    page = layout.format(a=prose(rng, 9), b=prose(rng, 30), **parts)
    paragraphs[2] += " More"
    return page, "\n\n".join([title, *paragraphs])


def make_pages_df(spark, pages):
    return spark.createDataFrame(pages, "html string, main_text string")


def extract_texts(spark, model, pages):
    return [
        text
        for (text,) in make_pages_df(spark, pages)
        .select(model.extract("html"))
        .collect()
    ]


@pytest.fixture(scope="module")
def sample_model(spark, data_root):
    pages_df = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    return ContentModel.fit(generate_synthetic_pages(pages_df))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(spark, sample_model, layout):
    pages = [made_up_page(random.Random(seed), LAYOUTS[layout]) for seed in range(3)]
    for model in (sample_model, ContentModel()):
        assert extract_texts(spark, model, pages) == [text for _, text in pages]


def test_extracts_articles_for_all_markup_and_body_styles(spark, sample_model):
    rng = random.Random(0)
    pages = [
        generate_page(rng, *styles)
        for styles in itertools.product(MARKUP_STYLES, BODY_STYLES * 20)
    ]
    assert extract_texts(spark, sample_model, pages) == [text for _, text in pages]


def test_preserves_tables_quotes_and_code_in_articles(spark, sample_model):
    body = """<h2>Title</h2><p>Some sentence stands here.</p><table><tr><th>a<td>1</table>
        <blockquote><p>Quote</p></blockquote><pre>x  = 1</pre><ol><li>Item</ol><p>The end.</p>"""
    blocks = "Title|Some sentence stands here.|a|1|Quote|x = 1|Item|The end.".split("|")
    pages = [
        (f"<{tag}>{body}</{tag}><div>Imprint</div>", "") for tag in ("article", "div")
    ]
    assert extract_texts(spark, sample_model, pages) == ["\n\n".join(blocks)] * 2


# Maps markup inside an article to the text blocks expected after extraction.
IN_ARTICLE_CASES = {
    '<section id="social-history"><h2>Then</h2><p>So it was.</p></section>': [
        "Then",
        "So it was.",
    ],
    '<h2 id="related-work">Related work</h2>': ["Related work"],
    '<h2><span id="Navigation">Navigation</span></h2>': ["Navigation"],
    '<h2 class="section-header">Methods</h2>': ["Methods"],
    "<section><header><h2>Aims</h2></header><p>To see.</p></section>": [
        "Aims",
        "To see.",
    ],
    '<table><tr class="header"><th>Year<tr><td>1990</table>': ["Year", "1990"],
    "<p>See <a href=a>the first long report</a> and <a href=b>the second long report</a>.</p>": [
        "See the first long report and the second long report."
    ],
    '<p>Its <em class="market-share">share</em>s <em class="market-share">fell</em>.</p>': [
        "Its shares fell."
    ],
    '<pre>x = 1 <span class="token comment"># one</span></pre>': ["x = 1 # one"],
    '<ins class="ad">Buy our fine goods today.</ins>': [],
    '<span class="advert">Buy our <span>fine</span> goods today.</span>': [],
    '<p>It went <span class="advert">Buy now!</span> on and on.</p>': [
        "It went on and on."
    ],
    '<cookie-banner class="cookie-notice">This site stores small files.</cookie-banner>': [],
    "<consent-box><p>This site stores small files.</p></consent-box>": [],
    '<section id="comments"><p>I have read all of this, and I cannot agree.</p></section>': [],
    '<p id="newsletter">Get the best of our writing in your mail every week.</p>': [],
    "<p>Tags: <a href=a>local history</a>, <a href=b>public reports</a></p>": [],
}


def test_fitted_model_outperforms_prior_on_in_article_markup(spark, sample_model):
    first, last = (prose(random.Random(seed), 60) for seed in range(2))
    template = f"<article><h1>Title</h1><p>{first}</p>{{}}<p>{last}</p></article><div>Imprint</div>"
    pages = [
        (template.format(markup), "\n\n".join(["Title", first, *blocks, last]))
        for markup, blocks in IN_ARTICLE_CASES.items()
    ]
    expected = [text for _, text in pages]
    assert extract_texts(spark, sample_model, pages) == expected
    assert extract_texts(spark, ContentModel(), pages) != expected


def test_fit_ignores_unlabelled_and_duplicate_pages(spark):
    rng = random.Random(0)
    labelled_df = make_pages_df(
        spark, [generate_page(rng, "named", "split") for _ in range(50)]
    )
    unlabelled_df = spark.range(40_000).select(format_string("<p>%d", "id"), lit(None))
    duplicates_df = spark.range(5000).select(*map(lit, labelled_df.first()))
    clean_model, noisy_model = map(
        ContentModel.fit,
        [labelled_df, labelled_df.union(unlabelled_df).union(duplicates_df)],
    )
    np.testing.assert_array_equal(
        noisy_model.crf.node_weights, clean_model.crf.node_weights
    )


def test_training_labels_override_prior(spark):
    rng = random.Random(0)
    generated_pages = [made_up_page(rng, layout) for layout in [*LAYOUTS.values()] * 30]
    pages = [(page, text.partition("\n\n")[2]) for page, text in generated_pages]
    model = ContentModel.fit(make_pages_df(spark, pages[12:]), trust=0.5)
    assert extract_texts(spark, model, pages[:12]) == [text for _, text in pages[:12]]


def test_handles_edge_case_pages(spark, sample_model):
    long_text = prose(random.Random(0), 50_000)
    pages = [
        (None, ""),
        ("", ""),
        (
            "<nav><a href=x>Home</a></nav><article></article><footer>The end</footer>",
            "",
        ),
        ("Only text", "Only text"),
        ("<div>" * 3000 + "<p>Deep down", "Deep down"),
        (f"<article><p>{long_text}", long_text),
        ("<article>" + "<p>Same" * 3000, "\n\n".join(["Same"] * 3000)),
    ]
    assert extract_texts(spark, sample_model, pages) == [text for _, text in pages]
    assert ContentModel.fit(
        make_pages_df(spark, [*pages[:4], ("<p>No label", None)])
    ).crf


def test_extracts_article_text_from_sample_pages(spark, data_root):
    expected = []
    for page in read_sample_rows(f"{data_root}/sf0.1", "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.main_texts(spark, f"{data_root}/sf0.1"), expected)
