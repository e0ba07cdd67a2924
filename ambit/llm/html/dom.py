"""Parse the block structure of HTML pages, tolerating malformed markup as a browser does."""

import html
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np

# Block element categories. All other tags are inline, except custom elements (hyphenated names).
TAG_KINDS = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl dir",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr caption",
    "cell": "td th",
    "inset": "blockquote pre figure figcaption details summary",
    "box": "div section center",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form fieldset legend",
    "furniture": "nav menu aside footer dialog address search",
}
# Keywords in class, id, role and similar attributes that indicate an element's purpose.
ATTRIBUTE_CUES = {
    "content": "article articlebody body content entry hentry main post prose story text",
    "masthead": "header masthead head brand logo topbar",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager"
    " toolbar skip toc tags links",
    "aside": "sidebar side aside rail widget widgets related recommended popular trending teaser"
    " complementary share sharing social",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo"
    " promotion banner",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog newsletter"
    " subscribe signup login search paywall disclaimer",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "colophon": "footer foot copyright legal colophon contentinfo imprint",
}
FLAGS = {
    name: 1 << bit for bit, name in enumerate(["text", *TAG_KINDS, *ATTRIBUTE_CUES])
}
# Fields stored for each node. Only text blocks have nonzero character counts.
NODE_FIELDS = (
    "parent",
    "depth",
    "flags",
    "above",
    "style",
    "chars",
    "link_chars",
    "stops",
    "inputs",
)

_BLOCK_TAG_FLAGS = {
    tag: FLAGS[kind] for kind, tags in TAG_KINDS.items() for tag in tags.split()
}
_CUE_FLAGS = {
    word: FLAGS[cue] for cue, words in ATTRIBUTE_CUES.items() for word in words.split()
}
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_DOCUMENT_TAGS = {"html", "head", "body"}
_FORM_CONTROL_TAGS = {"input", "button", "select", "textarea"}
_IGNORED_TAGS = {
    *"audio button canvas datalist object select svg template video".split()
}
# Open elements that each start tag implicitly closes, in addition to paragraphs.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
    | (script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Forest:
    """DOM nodes of a batch of pages in document order: one root per page, elements and text blocks.

    Each field in ``NODE_FIELDS`` is an array. ``above`` combines the flags of all ancestors,
    ``style`` is an id shared by elements with the same tag and class, and ``stops`` marks blocks
    that end a sentence.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        nodes: list[list[int]] = []
        self.texts: list[str] = []
        styles: dict = {}
        for page in pages:
            _PageParser(nodes, self.texts, styles).read(page)
        table = np.array(nodes, np.int64).reshape(-1, len(NODE_FIELDS)).T.copy()
        self.parent, self.depth, self.flags, self.above, self.style = table[:5]
        self.chars, self.link_chars, self.stops, self.inputs = table[5:]
        self.roots = np.flatnonzero(self.depth == 0)
        self.page = np.cumsum(self.depth == 0) - 1

    def has(self, *names: str, inherited: bool = False) -> np.ndarray:
        """Return a mask of nodes with any named flag, including ancestor flags if ``inherited``."""
        flags = self.flags | self.above if inherited else self.flags
        return flags & sum(FLAGS[name] for name in names) != 0

    def page_texts(self, selected: np.ndarray) -> list[str]:
        """Return each page's ``selected`` text blocks, joined by newlines."""
        blocks: list[list[str]] = [[] for _ in self.roots]
        for node in np.flatnonzero(selected & (self.chars > 0)).tolist():
            blocks[self.page[node]].append(self.texts[node])
        return ["\n".join(lines) for lines in blocks]


def _classify_element(tag: str, attributes: str) -> tuple[int, str, bool]:
    """Return an element's flags, its class and whether its text is excluded.

    Inline elements have no node or flags, so those marked as ads are excluded here.
    """
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    cue_flags = sum(
        {_CUE_FLAGS.get(word.lower(), 0) for word in _ATTRIBUTE_WORD.findall(names)}
    )
    tag_flag = _BLOCK_TAG_FLAGS.get(tag, FLAGS["box"] * ("-" in tag))
    hidden = (
        tag in _IGNORED_TAGS
        or "hidden" in values
        or _HIDING_STYLE.search(values.get("style", ""))
    )
    is_inline_ad = not tag_flag and cue_flags & FLAGS["advert"]
    return (
        tag_flag and tag_flag | cue_flags,
        values.get("class", ""),
        bool(hidden or is_inline_ad),
    )


class _PageParser:
    """Appends the nodes of one page. Inline markup is stripped, and two line breaks end a block."""

    def __init__(self, nodes: list[list[int]], texts: list[str], styles: dict) -> None:
        self.nodes = nodes
        self.texts = texts
        self.styles = styles
        self.open = [("", len(nodes), False)]
        self.open_tags: Counter[str] = Counter()
        self.pending: list[str] = []
        self.link_chars = self.breaks = 0
        self.in_link = False
        nodes.append([len(nodes), 0, 0, 0, 0, 0, 0, 0, 0])
        texts.append("")

    def read(self, page: str) -> None:
        parts = iter(
            [None, None, None, None, *_MARKUP.split(page.removeprefix("\ufeff"))]
        )
        for _, closing, tag, attributes, text in zip(*[parts] * 5):
            if closing:
                self.end_tag(tag.lower())
            elif tag:
                self.start_tag(tag.lower(), attributes)
            if text and not self.open[-1][2]:
                self.pending.append(html.unescape(text))
                self.link_chars += self.in_link and len(text.strip())
                self.breaks *= text.isspace()
        self.end_block()

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self.open[-1][1]][-1] += 1
        if tag in ("br", "hr"):
            self.pending.append(" ")
            self.breaks += 1
            if tag == "hr" or self.breaks > 1:
                self.end_block()
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return
        if tag == "a":
            self.in_link = "href" in attributes.lower()
            return
        if (tag, attributes) not in self.styles:
            flags, classes, hidden = _classify_element(tag, attributes)
            style = self.styles.setdefault(f"{tag} {classes}", len(self.styles) + 1)
            self.styles[tag, attributes] = flags, style, hidden
        flags, style, hidden = self.styles[tag, attributes]
        if flags:
            self.end_block()
            while self.open[-1][0] == "p" or self.open[-1][0] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.open_tags[self.open.pop()[0]] -= 1
        _, node, parent_hidden = self.open[-1]
        if flags and not (hidden or parent_hidden):
            node = self.add_node(flags, style)
        if flags or hidden or parent_hidden:
            self.open.append((tag, node, hidden or parent_hidden))
            self.open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in ("a", "li", "td", "nav"):
            self.in_link = False
        if tag == "p" or (
            self.open_tags[tag] and (tag in _BLOCK_TAG_FLAGS or "-" in tag)
        ):
            self.end_block()
        while self.open_tags[tag]:
            closed_tag = self.open.pop()[0]
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                self.add_node(FLAGS["text"], 0, text)
            self.pending.clear()
        self.link_chars = self.breaks = 0

    def add_node(self, flags: int, style: int, text: str = "") -> int:
        parent = self.open[-1][1]
        _, depth, parent_flags, ancestor_flags = self.nodes[parent][:4]
        ends_sentence = text.rstrip("\"')”»").endswith((".", "!", "?", ":", "…", "。"))
        counts = len(text), min(self.link_chars, len(text)), ends_sentence, 0
        self.nodes.append(
            [parent, depth + 1, flags, parent_flags | ancestor_flags, style, *counts]
        )
        self.texts.append(text)
        return len(self.nodes) - 1
