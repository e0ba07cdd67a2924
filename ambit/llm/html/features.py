"""DOM node features for the extraction model, vectorized over a batch of pages."""

import numpy as np

from ambit.llm.html.dom import FLAGS, Forest

# Flags of the boilerplate elements that surround an article.
BOILERPLATE_FLAGS = (
    "furniture",
    "menu",
    "aside",
    "advert",
    "notice",
    "comments",
    "colophon",
)


def node_features(forest: Forest) -> np.ndarray:
    """Return a (n_features, n_nodes) matrix. A node's features depend only on its own page."""
    parent = forest.parent
    root = forest.roots[forest.page]
    node = np.arange(len(parent))
    end = node + _subtree_sizes(parent)
    is_text = forest.has("text")
    # A text block uses its own counts and takes its other features from its parent element.
    element = np.where(is_text, parent, node)

    def range_sum(
        values: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[stop] - prefix_sums[start]

    def subtree_sum(values: np.ndarray) -> np.ndarray:
        return range_sum(values, node, end)

    def path_sum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values - np.bincount(end, values, len(node) + 1)[:-1])

    def page_max(values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, forest.roots)[forest.page]

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    own_prose = forest.chars - forest.link_chars
    chars = subtree_sum(forest.chars)
    prose = subtree_sum(own_prose)
    blocks = subtree_sum(is_text)
    link_density = 1 - ratio(prose, chars)
    titles = subtree_sum(forest.has("title"))
    inputs = subtree_sum(forest.inputs)

    # A wrapper containing the title or main element is not boilerplate, regardless of its flags.
    is_wrapper = (titles + subtree_sum(forest.has("main")) > 0) & (
        2 * prose > prose[root]
    )
    is_form = forest.has("form") & (inputs > 0) & (10 * prose < 9 * prose[root])
    boilerplate_depth = path_sum(
        (forest.has(*BOILERPLATE_FLAGS) | is_form) & ~is_wrapper
    )
    content_chars = own_prose * (boilerplate_depth == 0)

    # The core is the element whose direct paragraphs contain the most prose (non-link text).
    container = np.where(blocks[element] == 1, parent[element], element)
    container_chars = np.bincount(container, content_chars, len(node))
    is_core = (container_chars == page_max(container_chars)) & (container_chars > 0)
    core = np.maximum(page_max(is_core * node), root)
    title_candidate = page_max(forest.has("title") * (node <= end[core]) * node)
    title = np.where(title_candidate > 0, title_candidate, core)

    def relative_position_features(anchor: np.ndarray) -> list[np.ndarray]:
        is_ancestor = (node <= anchor) & (anchor < end)
        common_depth = path_sum(is_ancestor) - 1
        steps_up = forest.depth[anchor] - common_depth
        block_offset = range_sum(is_text, anchor, node)
        return [
            is_ancestor,
            steps_up,
            forest.depth[element] - common_depth,
            block_offset,
        ]

    prev_sibling, next_sibling, position, n_siblings = _siblings(parent, end)
    _, style_group, group_sizes = np.unique(
        parent * (forest.style.max() + 1) + forest.style,
        return_inverse=True,
        return_counts=True,
    )
    is_record = (group_sizes[style_group] > 1) & (blocks > 1)
    subtree_features = [
        chars,
        blocks,
        link_density,
        ratio(chars, end - node),
        ratio(chars, blocks),
        ratio(subtree_sum(forest.stops), blocks),
        ratio(prose, prose[root]),
        ratio(container_chars, page_max(container_chars)),
        inputs,
        titles,
    ]
    sibling_features = [
        n_siblings,
        position,
        n_siblings - position,
        group_sizes[style_group],
        ratio(np.bincount(style_group, prose)[style_group], prose[parent]),
        ratio(prose, prose[parent]),
        *(
            np.where(sibling == node, -1, values[sibling])
            for sibling in (prev_sibling, next_sibling)
            for values in (chars, link_density, forest.has("paragraph"))
        ),
    ]
    features = [
        forest.depth,
        forest.chars,
        ratio(forest.link_chars, forest.chars),
        boilerplate_depth,
        path_sum(is_record),
        path_sum((link_density > 0.5) & (blocks > 1)),
        path_sum((inputs > 0) & (2 * prose < prose[root])),
        path_sum(forest.has("header", "masthead") & (titles == 0)),
        path_sum(forest.has("article")),
        ratio(subtree_sum(content_chars), chars),
        ratio(subtree_sum(content_chars)[root], prose[root]),
        ratio(range_sum(content_chars, root, node), subtree_sum(content_chars)[root]),
        ratio(
            range_sum(content_chars, end, end[root]), subtree_sum(content_chars)[root]
        ),
        titles[root],
        subtree_sum(forest.has("article"))[root],
        subtree_sum(forest.has("main"))[root],
        *relative_position_features(core),
        *relative_position_features(title),
        *(forest.has(name)[element] for name in FLAGS if name != "text"),
        *(forest.has(name, inherited=True) for name in FLAGS),
        *(values[element] for values in subtree_features + sibling_features),
        *(
            values[parent[element]]
            for values in subtree_features + sibling_features[:6]
        ),
    ]
    return np.array(features, np.float32)


def _subtree_sizes(parent: np.ndarray) -> np.ndarray:
    sizes = [1] * len(parent)
    parents = parent.tolist()
    for node in reversed(range(len(parents))):
        if parents[node] != node:
            sizes[parents[node]] += sizes[node]
    return np.array(sizes)


def _siblings(parent: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each node's previous and next sibling (itself if none), position and sibling count."""
    node = np.arange(len(parent))
    group_key = np.where(parent == node, -1 - node, parent)
    next_sibling = np.where(end < end[parent], end, node)
    prev_sibling = node.copy()
    prev_sibling[next_sibling[next_sibling != node]] = node[next_sibling != node]
    order = np.argsort(group_key, kind="stable")
    _, starts, sizes = np.unique(
        group_key[order], return_index=True, return_counts=True
    )
    position = np.empty_like(node)
    n_siblings = np.empty_like(node)
    position[order] = node - np.repeat(starts, sizes)
    n_siblings[order] = np.repeat(sizes, sizes)
    return prev_sibling, next_sibling, position, n_siblings
