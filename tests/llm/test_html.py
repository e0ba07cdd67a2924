import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ambit.llm import queries
from ambit.llm.html import extraction
from ambit.llm.html.boosting import fit_trees
from ambit.llm.html.dom import Forest
from ambit.llm.html.layouts import Layout
from ambit.queries.tables import table
from tests.llm.made_up import LONG_TEXT, prose, with_conflicting_columns
from tests.llm.sample_pages import (
    ARTICLE_TEXT,
    FIRST_PARAGRAPH,
    MENU,
    PAGES,
    ARTICLE_HTML,
)
from tests.support import assert_rows_equal, create_df, collect_tuples

PAGE_SCHEMA = "page_id bigint, html string"


@pytest.fixture(scope="module", params=["crawl", "no_pages"])
def model(request, spark, sample_tables):
    pages = table(spark, sample_tables, "pages")
    pages = with_conflicting_columns(
        pages if request.param == "crawl" else pages.limit(0)
    )
    return extraction.fit_extractor(extraction.build_training_examples(pages))


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;amp; <b>b</b>c&#x21;&nbsp;\n d<p>e<br>f", "a &amp; bc! d\ne f"),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>x --><title>t</title>a',
            "a",
        ),
        ("<p title='x > y'>1 < 2 &lt;b&gt;</p>", "1 < 2 <b>"),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul>", "a\nb\nc\nd"),
        (
            "a<span hidden><span>x</span>y</span>b<div style='display: none'><p>z</div>c",
            "ab\nc",
        ),
        (
            "<p>a<svg/>b<svg><text>x</text></svg><select><option>y</select></b></div>c",
            "abc",
        ),
        ("<p>a <span class='ad'>x</span><span class='comment'>b</span>", "a b"),
        ("a<p>b<a href='never closed", "a\nb"),
    ],
)
def test_parses_text_blocks(page, text):
    forest = Forest([page])
    assert forest.page_texts(forest.has("text")) == [text]


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((6, 4_000)).astype(np.float32)
    labels = (features[0] > 0.5) ^ (features[1] > 0.25)
    trees = fit_trees(features[:, :3_000], labels[:3_000], n_trees=20, depth=3)
    assert np.mean((trees.log_odds(features[:, 3_000:]) > 0) == labels[3_000:]) > 0.95


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_maximizes_score_under_parent_constraint(nodes):
    parents = [min(parent, node) for node, (parent, _) in enumerate(nodes)]
    log_odds = np.array([value for _, value in nodes])
    masks = np.array(list(itertools.product([False, True], repeat=len(nodes))))
    valid_masks = masks[(masks <= masks[:, parents]).all(axis=1)]
    selected = extraction.decode(parents, log_odds.tolist())
    assert (selected <= selected[parents]).all() and selected @ log_odds == (
        valid_masks @ log_odds
    ).max()


@pytest.mark.parametrize("name", PAGES)
def test_hand_written_layouts(model, name):
    assert extraction.extract_articles([PAGES[name]], model) == [ARTICLE_TEXT]


def test_held_out_accuracy(model):
    words = prose(0, 500).split()
    layouts = [Layout(words, seed) for seed in range(10**6, 10**6 + 300)]
    pages = [
        layout.page([f"{layout.phrase(3, 80)}." for _ in layout.several(1, 20)])
        for layout in layouts
    ]
    extracted = extraction.extract_articles([page for page, _ in pages], model)
    pairs = [
        ({*text.split("\n")}, {*article.split("\n")})
        for text, (_, article) in zip(extracted, pages)
    ]
    n_error_chars = sum(
        len(block) for actual, expected in pairs for block in actual ^ expected
    )
    assert n_error_chars < 0.02 * sum(len(article) for _, article in pages)


HTML_FRAGMENTS = "<p> </p> <div> </div> <article> <h1> <a href=x> <li> <br> <!-- < > = ' &# text. <svg>"


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS.split())).map(" ".join),
        min_size=1,
        max_size=4,
    )
)
def test_malformed_pages_are_extracted_independently(model, pages):
    per_page_results = [extraction.extract_articles([page], model)[0] for page in pages]
    assert extraction.extract_articles(pages, model) == per_page_results


def test_main_text_handles_edge_cases(spark, model):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{FIRST_PARAGRAPH}</footer>": "",
        f"<article>{ARTICLE_HTML}<p>{LONG_TEXT}": f"{ARTICLE_TEXT}\n{' '.join(LONG_TEXT.split())}",
        f"<article>{ARTICLE_HTML}{f'<p>{FIRST_PARAGRAPH}' * 20_000}": ARTICLE_TEXT
        + f"\n{FIRST_PARAGRAPH}" * 20_000,
        f"{'<div>' * 50_000}<article>{ARTICLE_HTML}": ARTICLE_TEXT,
    }
    rows = [*enumerate(cases), (None, ARTICLE_HTML), (None, ARTICLE_HTML)]
    result_df = with_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows)).select(
        "page_id", extraction.main_text(model)
    )
    assert_rows_equal(
        result_df,
        [*enumerate(cases.values()), (None, ARTICLE_TEXT), (None, ARTICLE_TEXT)],
    )
    assert (
        create_df(spark, PAGE_SCHEMA, []).select(extraction.main_text(model)).collect()
        == []
    )


def test_query_matches_markup_based_extraction(spark, sample_tables):
    pages = collect_tuples(table(spark, sample_tables, "pages"))
    texts = extraction.extract_articles_from_markup([html for *_, html in pages])
    expected = [(*page[:2], text, len(text)) for page, text in zip(pages, texts)]
    assert all(texts)
    assert_rows_equal(queries.page_articles(spark, sample_tables), expected)
