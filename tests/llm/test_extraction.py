"""Tests for HTML parsing, tree CRF message passing and main text extraction on synthetic pages."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, regexp_extract

from tailrace.llm import queries
from tailrace.llm.dom import parse_page
from tailrace.llm.extraction import (
    extract_main_text,
    fit_content_model,
    label_pages_from_markup,
)
from tailrace.llm.layouts import generate_labelled_pages
from tailrace.llm.tree_crf import TreeModel, Forest, compute_marginals
from tests.builders import values
from tests.llm.corpus import documents, make_random_text, with_conflicting_columns

PAGE_SCHEMA = "page_id LONG, html STRING"
FIRST = make_random_text(1, 60)
SECOND = make_random_text(2, 40)
CHATTER = make_random_text(3, 150)
NAV_LINKS_HTML = "<ul><li><a href='/a'>Home</a><li><a href='/b'>News</a><li><a href='/c'>About</a></ul>"
ARTICLE_HTML = f"<h1>Big news</h1><p>{FIRST}<p>Yes.<h2>More</h2><p>{SECOND}</p>"
ARTICLE_TEXT = f"Big news {FIRST} Yes. More {SECOND}"
PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article>
        <section id=comments><article><p>{CHATTER}</article></section></main>
        <aside><p>{make_random_text(4, 50)}</aside><footer>All rights reserved</footer>""",
    "named": f"""<div id=topNav>{NAV_LINKS_HTML}</div><div class=cookie-banner><p>{make_random_text(5, 30)}</div>
        <div class="page has-sidebar"><div class=entry-content>{ARTICLE_HTML}</div>
        <div class=sidebar><h3>About</h3><p>{make_random_text(6, 50)}</div></div>
        <ol class=comment-list><li class=comment-body><p>{CHATTER}<p>{CHATTER}</ol>""",
    "unnamed": f"""<div class=x1>{NAV_LINKS_HTML}</div><div class=x2><div class=x3>{ARTICLE_HTML}</div>
        <div class=x4><h3>See also</h3>{NAV_LINKS_HTML}</div></div><div class=x5>Made in 2020</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</table><div>Made in 2020</div>",
    "cluttered": f"""<article><header><h1>Big news</h1></header><p>{FIRST}</p>
        <div class=ad-slot>{make_random_text(7, 20)}</div><p>Yes.</p><aside>{make_random_text(8, 20)}</aside>
        <h2>More</h2><p>{SECOND}</p><form><p>Sign up for more<input><button>Go</button></form>
        <div class=comments><p>{CHATTER}</p></div><footer>{NAV_LINKS_HTML}</footer></article>""",
    "within a form": f"<form id=page><nav>{NAV_LINKS_HTML}</nav><div id=content>{ARTICLE_HTML}</div></form>",
    "bare": f"<title>Tab</title>{ARTICLE_HTML}",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(generate_labelled_pages(spark))


@pytest.fixture(scope="module")
def site_texts(spark, model):
    pages_df = documents(spark, PAGE_LAYOUTS.items(), "site STRING, html STRING")
    return dict(values(extract_main_text(pages_df, model)))


def extract_text_blocks(html):
    return [node.text for node in parse_page(html) if node.text]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>un<b>bro</b>ken<br>line\n &amp;amp; &#233;&nbsp;x",
            ["unbroken line &amp; é x"],
        ),
        ("<script>a='</p>'</script><style>p{}</style><!-- <p>no -->yes", ["yes"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></div></span>e", ["a", "b", "c", "d", "e"]),
        ("<div><select><option>no<option>no</select>a<svg><g>no</div>b", ["a", "b"]),
        ("<![bogus[ x ]]>a < b <![endif]>", ["a < b"]),
    ],
)
def test_parser_strips_markup(html, expected):
    assert extract_text_blocks(html) == expected


@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;![ -x9", "p", "li", "div", "svg", "script", "<a href>"]
        )
    )
)
def test_malformed_html_parses_to_valid_tree(fragments):
    nodes = parse_page("".join(fragments))
    assert all(0 <= node.parent < index for index, node in enumerate(nodes[1:], 1))


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(7)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    nodes = np.arange(7)
    children = np.flatnonzero(parents >= 0)
    tree_model = TreeModel(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    node_beliefs = np.zeros((7, 3))
    edge_beliefs = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_states = states[parents[children]], states[children]
        potential = np.exp(
            tree_model.node_weights[nodes, states].sum()
            + tree_model.edge_weights[edge_states].sum()
        )
        node_beliefs[nodes, states] += potential
        np.add.at(edge_beliefs, edge_states, potential)
    marginals = compute_marginals(Forest(parents, depths, nodes, nodes), tree_model)
    assert marginals[0] == pytest.approx(node_beliefs / node_beliefs[0].sum())
    assert marginals[1] == pytest.approx(edge_beliefs / node_beliefs[0].sum())


@pytest.mark.parametrize("site", PAGE_LAYOUTS)
def test_extracts_only_article_text(site_texts, site):
    assert site_texts[site] == ARTICLE_TEXT


def test_labels_only_pages_with_single_marked_article(spark):
    html_pages = [
        *PAGE_LAYOUTS.values(),
        None,
        "",
        "<article>a</article><article>b</article>",
    ]
    labelled_df = label_pages_from_markup(
        documents(spark, enumerate(html_pages), PAGE_SCHEMA)
    )
    assert (
        values(labelled_df, "text")
        == ["\n".join(extract_text_blocks(ARTICLE_HTML))] * 2
    )


def test_word_precision_and_recall_on_held_out_layouts(spark, model):
    pages_df = generate_labelled_pages(
        spark, 300, first_seed=10**6
    ).withColumnRenamed("text", "truth")
    true_positives = expected_count = extracted_count = 0
    for expected, extracted in values(extract_main_text(pages_df, model)):
        expected = set(expected.split())
        extracted = set(extracted.split())
        true_positives = true_positives + len(expected & extracted)
        expected_count = expected_count + len(expected)
        extracted_count = extracted_count + len(extracted)
    assert (
        true_positives > 0.98 * expected_count
        and true_positives > 0.98 * extracted_count
    )


def test_returns_text_for_every_edge_case_page(spark, model):
    long_page = (
        f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{FIRST}</p>' * 5000}</article>"
    )
    cases = [
        (None, "<div>" * 3000 + f"<article>{ARTICLE_HTML}</article>", ARTICLE_TEXT),
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        *[(4, FIRST, FIRST)] * 2,
        (5, long_page, " ".join([FIRST] * 5000)),
        (6, f"<article><p>{FIRST} &#{'9' * 5000};</article>", f"{FIRST} \ufffd"),
    ]
    pages_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases], PAGE_SCHEMA)
    )
    result_df = extract_main_text(pages_df.withColumn("text", lit("old")), model)
    assert values(result_df, "page_id", "text") == [
        (page_id, text) for page_id, _, text in cases
    ]


def test_empty_input_returns_empty_result_and_fit_requires_labelled_pages(spark, model):
    assert extract_main_text(documents(spark, [], PAGE_SCHEMA), model).isEmpty()
    with pytest.raises(ValueError, match="no labelled page"):
        fit_content_model(
            documents(spark, [(None, "a"), ("a", None)], "html STRING, text STRING")
        )


def test_extracts_article_text_from_sample_pages(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    pages_df = queries.read_table(spark, sample_dir, "pages")
    articles_df = pages_df.withColumn(
        "article", regexp_extract("html", "(?s)<article>.*</article>", 0)
    )
    actual = values(
        queries.page_texts(spark, sample_dir).join(articles_df, "page_id"),
        "article",
        "text",
    )
    assert [text for _, text in actual] == [
        " ".join(extract_text_blocks(html)) for html, _ in actual
    ]
