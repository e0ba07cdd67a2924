"""Main-text extraction: score DOM nodes with boosted trees, then decode a consistent selection."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.llm.batches import text_bytes, slice_by_bytes
from ambit.llm.html.boosting import BoostedTrees, fit_trees
from ambit.llm.html.dom import Forest
from ambit.llm.html.features import BOILERPLATE_FLAGS, node_features
from ambit.llm.html.layouts import Layout

SLICE_BYTES = 1 << 20
LAYOUT_PARAGRAPHS = 12
FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do".split()

# A page's HTML and its main text, with one block per line.
Example = tuple[str, str]


def build_training_examples(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 100_000,
    n_layouts: int = 1_200,
) -> list[Example]:
    """Build training examples from an unlabelled crawl.

    Up to ``max_pages`` pages of at most ``max_page_bytes`` are sampled deterministically by content
    hash. Pages that identify their article with semantic markup are used as is. Their articles are
    also rendered in ``n_layouts`` random layouts, most with less semantic markup. Filler text is
    used if no page identifies an article.
    """
    eligible = pages.select(text_bytes("html")).filter(
        F.length("text").between(1, max_page_bytes)
    )
    hashes = (
        eligible.select(F.xxhash64("text").alias("lot"))
        .distinct()
        .orderBy("lot")
        .limit(max_pages)
    )
    sample_df = eligible.join(
        F.broadcast(hashes), F.xxhash64("text") == F.col("lot")
    ).distinct()
    sample = [row.text.decode(errors="replace") for row in sorted(sample_df.collect())]
    labelled = [
        pair for pair in zip(sample, extract_articles_from_markup(sample)) if pair[1]
    ]
    return labelled + list(
        _synthesize_examples([article for _, article in labelled], n_layouts)
    )


def extract_articles_from_markup(pages: Sequence[str]) -> list[str]:
    """Extract each page's article using only its markup, excluding parts marked as boilerplate."""
    forest = Forest(pages)
    is_boilerplate = forest.has("form", *BOILERPLATE_FLAGS, inherited=True)
    return forest.page_texts(forest.has("article", inherited=True) & ~is_boilerplate)


def _synthesize_examples(articles: list[str], count: int) -> Iterator[Example]:
    words = [
        word for word in " ".join(articles).split() if word.isalnum()
    ] or FILLER_WORDS
    for seed in range(count):
        layout = Layout(words, seed)
        if articles:
            paragraphs = articles[seed % len(articles)].split("\n")
        else:
            paragraphs = [
                f"{layout.phrase(2, 90)}." for _ in layout.several(1, LAYOUT_PARAGRAPHS)
            ]
        yield layout.page(
            layout.random.sample(paragraphs, min(len(paragraphs), LAYOUT_PARAGRAPHS))
        )


def fit_extractor(examples: Sequence[Example]) -> BoostedTrees:
    """Train a model to predict whether a node (text block or element) contains any main text."""
    forest = Forest(page for page, _ in examples)
    main_blocks = [set(article.split("\n")) - {""} for _, article in examples]
    labels = [
        text in main_blocks[page]
        for text, page in zip(forest.texts, forest.page.tolist())
    ]
    for node, parent in reversed(list(enumerate(forest.parent.tolist()))):
        labels[parent] |= labels[node]
    return fit_trees(node_features(forest), np.array(labels))


def decode(parents: Sequence[int], log_odds: Sequence[float]) -> np.ndarray:
    """Return the most likely selection of nodes in which no kept node has a dropped ancestor.

    Nodes must come after their parents, and a root is its own parent. A bottom-up pass adds each
    positive subtree score to its parent's score. A top-down pass then keeps a node if its parent
    is kept and its own score is positive.
    """
    scores = list(log_odds)
    for node in reversed(range(len(scores))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    keep_mask = [score > 0 for score in scores]
    for node, parent in enumerate(parents):
        keep_mask[node] &= keep_mask[parent]
    return np.array(keep_mask, bool)


def extract_articles(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page. ``pages`` must not be empty."""
    forest = Forest(pages)
    log_odds = model.log_odds(node_features(forest))
    return forest.page_texts(decode(forest.parent.tolist(), log_odds.tolist()))


def main_text(model: BoostedTrees, html: str | Column = "html") -> Column:
    """Extract the article from a full page, removing boilerplate, scripts, styles and markup.

    Character entities are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Malformed markup is parsed on a best-effort basis. Null or
    empty pages, and pages without an article, produce an empty string. Rows are processed
    independently, so duplicates are preserved and other columns are ignored.
    """

    @F.arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.string())]
        for row_slice in slice_by_bytes(pages, SLICE_BYTES):
            decoded = [
                page.decode(errors="replace") for page in pages[row_slice].to_pylist()
            ]
            chunks.append(pa.array(extract_articles(decoded, model), pa.string()))
        return pa.concat_arrays(chunks)

    return extract_main_text(text_bytes(html))
