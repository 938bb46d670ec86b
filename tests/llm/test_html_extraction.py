"""Test HTML block parsing, LSTM gradients and article extraction on unseen pages."""

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.helpers import collect_by_key
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents
from tests.llm.unseen_pages import UNSEEN_PAGES
from thinfile.llm import html_extraction, lstm, queries
from thinfile.llm.arrays import Ragged
from thinfile.llm.html_blocks import featurize_blocks, join_block_text, parse_blocks

# A synthetic article and synthetic page layouts that embed it.
ARTICLE = [
    "Harbour bridge opens early",
    "The new bridge across the harbour opened on Monday, three months before the date that had been announced.",
    "Engineers said that a mild winter had let them pour concrete on days that are usually lost to frost.",
    "What comes next",
    "The old ferry will run until the end of the year. After that it is to become a floating museum at the north pier.",
]
BODY = "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p>".format(*ARTICLE)
NAV_LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/">{name}</a>'
        for name in ("Home", "Local news", "Sport", "Contact")
    )
    + "</ul>"
)
READER_COMMENT = "<p>I have waited for this bridge for twenty years, and I still think that it stands in the wrong place.</p>"
COOKIE_NOTICE = "<p>We use cookies to count visits. By going on you agree to this.</p>"
PAGES = {
    "semantic": f"""<header><h1>The Gazette</h1><nav>{NAV_LINKS}</nav></header><div id="cookieBanner">{COOKIE_NOTICE}</div><main>
        <article>{BODY}<div class="ad-slot">Buy one boat and get one free.</div></article><section id="comments">
        <article>{READER_COMMENT}</article></section></main><aside><h3>About us</h3>{COOKIE_NOTICE}</aside><footer>&copy; 2020""",
    "named": f"""<body class="has-sidebar"><div id="top-menu">{NAV_LINKS}</div><div class="wrap"><div class="entry">{BODY}
        </div><div class="comment-list"><div class="comment">{READER_COMMENT}</div></div><div id="sidebar">{COOKIE_NOTICE}{NAV_LINKS}</div>
        </div><form><p>Sign up for our letter.</p><input><button>Go</button></form><div class="site-footer">Imprint""",
    "unnamed": f"""<div class="x1">{NAV_LINKS}</div><div class="x2"><div class="x3">{BODY}</div><div class="x4">
        <h3>Read also</h3>{NAV_LINKS}</div></div><div class="x5">All rights reserved <a href="/">Imprint</a></div>""",
    "wrapper": f"""<nav>{NAV_LINKS}</nav><div class="content-sidebar-wrap"><article>{BODY}</article><aside>{COOKIE_NOTICE}{NAV_LINKS}
        </aside></div><footer>Imprint</footer>""",
    "layout": f"""<div class="menu">{NAV_LINKS}</div><div class="layout sidebar-right"><div>{BODY}</div>
        <div class="sidebar">{COOKIE_NOTICE}{NAV_LINKS}</div></div>""",
    "state": f"""<nav>{NAV_LINKS}</nav><article class="post comments-open">{BODY}</article><ol class="comments">
        {f"<li><b>Ann</b>{READER_COMMENT}" * 12}</ol>""",
    "topic": f'<header>{NAV_LINKS}</header><div class="section-social-policy">{BODY}</div><footer>{COOKIE_NOTICE}</footer>',
    "whole page": f"""<div id="page" class="nav-closed"><nav>{NAV_LINKS}</nav><main>{BODY}</main>
        <div class="related-posts"><h2>More</h2>{NAV_LINKS}</div></div>""",
    "inline advert": "<nav>{}</nav><article>{}</article>".format(
        NAV_LINKS,
        BODY.replace(
            "Monday, ",
            'Monday, <span class="ad">Buy <span>one</span> boat, get one free.</span> ',
        ),
    ),
    "unnamed comments": f"""<nav>{NAV_LINKS}</nav><article>{BODY}</article>
        <section><h2>3 Comments</h2>{READER_COMMENT * 3}</section>""",
    "broken": f"<![foo[ x ]]><![ y ]><nav>&#{'9' * 5_000};{NAV_LINKS}</nav><article>{BODY}</article><![",
}
FRAGMENTS = """< > </ <! <![ ]]> <!-- --> <? <!DOCTYPE CDATA[ if &# &#x &amp ; 99999999999 " ' = / <p> </p> <li> <td>
    <a <script> </script> <svg> </div> </body> </span> <span> <form> <article>""".split()
FRAGMENTS += [
    " ",
    " href",
    " hidden",
    '<span class="ad">',
    '<div id="nav">',
    '<a class="share" href=x>',
]


@pytest.fixture(scope="module")
def weights(spark, small):
    return html_extraction.train_labeller(spark.read.parquet(f"{small}/pages.parquet"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            '<title>t</title><script>a="</p><p>x"</script><style>p{}</style><!-- <p>c --><p>kept',
            ["kept"],
        ),
        ("<p><b>un<i>closed<br>next</p></div>tail", ["unclosed", "next", "tail"]),
        ("<p> a \n\t b&nbsp;&amp;lt; &#233;&copy </p>", ["a b &lt; é©"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        (
            '<p>a<span hidden><span>x</span>y</span>b<div style="display: none"><p>z</div>c',
            ["ab", "c"],
        ),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000, ["deep"]),
        (f"<p>a<![foo[ x ]]>b &#{'9' * 5_000}; &#{'0' * 5_000}65;", ["ab \ufffd A"]),
    ],
    ids=[
        "silent",
        "stray tags",
        "references",
        "implied ends",
        "hidden",
        "deep",
        "malformed",
    ],
)
def test_parse_blocks_extracts_visible_text(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map("".join)
)
@settings(deadline=None, database=None, max_examples=1_000)
def test_malformed_html_yields_finite_features(page):
    assert np.isfinite(featurize_blocks([parse_blocks(page)]).values).all()


def test_blocks_split_by_inline_regions_are_rejoined():
    blocks = parse_blocks(
        '<p>un<i class="social">so</i>cial <a class="ad"> </a><b class="ad">x</b> <b class="ad">y<p>z'
    )
    assert [block.text for block in blocks] == ["un", "so", "cial", "x", "y", "z"]
    assert join_block_text(blocks) == "unsocial x y\nz"


def test_logits_match_reference_lstm():
    rng = np.random.default_rng(1)
    weights = lstm.initial_weights(3, 4, 2, rng)
    pages = Ragged.of_sizes(rng.normal(size=(9, 3)), [2, 0, 6, 1])

    def run_lstm(rows, direction):
        hidden = cell = np.zeros(2)
        for row in rows:
            embedded = np.maximum(row @ weights["embed"] + weights["embed_bias"], 0)
            preactivations = (
                embedded @ weights[f"{direction}_input"]
                + hidden @ weights[f"{direction}_state"]
                + weights[f"{direction}_bias"]
            )
            input_gate, forget_gate, output_gate = 1 / (
                1 + np.exp(-preactivations[:6].reshape(3, 2))
            )
            cell = input_gate * np.tanh(preactivations[6:]) + forget_gate * cell
            hidden = output_gate * np.tanh(cell)
            yield hidden @ weights[f"{direction}_output"]

    expected = [
        np.add([*run_lstm(rows, "forward")], [*run_lstm(rows[::-1], "backward")][::-1])
        for rows in pages
    ]
    assert lstm.logits(weights, pages) == pytest.approx(
        np.concatenate(expected), abs=1e-6
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float)
        for name, value in lstm.initial_weights(3, 4, 2, rng).items()
    }
    sequences = Ragged.of_sizes(rng.normal(size=(9, 3)), [2, 0, 6, 1])
    labels = rng.integers(0, 2, 9)

    def compute_loss(name, delta):
        logits = lstm.logits({**weights, name: weights[name] + delta}, sequences)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in lstm.gradients(weights, sequences, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_logits_use_bidirectional_context_from_same_page_only():
    rng = np.random.default_rng(0)
    weights = lstm.initial_weights(3, 8, 4, rng)
    features = rng.normal(size=(8, 3))
    perturbed = features + 5 * (np.arange(8) == 2)[:, None]
    before, after = (
        lstm.logits(weights, Ragged.of_sizes(inputs, [5, 3]))
        for inputs in (features, perturbed)
    )
    assert (~np.isclose(before, after)).tolist() == [True] * 5 + [False] * 3


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_across_layouts(weights, layout):
    assert html_extraction.main_texts(weights, pa.array([PAGES[layout]]))["text"] == [
        "\n".join(ARTICLE)
    ]


def test_block_precision_and_recall_on_unseen_layouts(weights, record_property):
    pages, articles = zip(*UNSEEN_PAGES.values())
    predictions = [
        text.splitlines()
        for text in html_extraction.main_texts(weights, pa.array(pages))["text"]
    ]
    true_positives = sum(
        (Counter(blocks) & Counter(article)).total()
        for blocks, article in zip(predictions, articles)
    )
    num_predicted = sum(map(len, predictions))
    num_expected = sum(map(len, articles))
    record_property(
        "blocks",
        {"right": true_positives, "kept": num_predicted, "wanted": num_expected},
    )
    assert (
        true_positives >= 0.75 * num_predicted and true_positives >= 0.85 * num_expected
    )


def test_extracts_article_from_every_sample_page(spark, medium):
    result = collect_by_key(queries.page_main_texts(spark, medium), "page_id")
    for page in pq.read_table(f"{medium}/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        assert result[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_handles_edge_case_rows_and_very_long_page(spark, weights):
    long_page = (
        f"<nav>{NAV_LINKS}</nav><article>{BODY * 1_000}<p>The end 🙂.</p></article>"
    )
    pages_df = documents(
        spark, [(None, text) for text in [long_page, long_page, "<", *EDGE_CASE_TEXTS]]
    ).withColumn("html", col("text"))
    result = html_extraction.extract_main_text(pages_df, weights).collect()
    assert [row.text for row in result[:2]] == [
        "\n".join([*ARTICLE * 1_000, "The end 🙂."])
    ] * 2
    assert [row.text for row in result[3:7]] == [""] * 4
    assert all(
        row.n_chars == len(row.text)
        and {row[name] for name in CONFLICTING_COLUMNS} == {"extra"}
        for row in result
    )


def test_handles_empty_input(spark):
    pages_df = documents(spark, [], "html")
    weights = html_extraction.train_labeller(
        pages_df, html_extraction.TrainingConfig(layouts=5, steps=2)
    )
    assert html_extraction.extract_main_text(pages_df, weights).collect() == []
