"""Synthetic training pages with known main text, built from crawled articles and random layouts.

Layouts vary in the signals their markup provides (semantic tags, descriptive class names, or
neither), so that a model cannot overfit to a single kind of signal.
"""

import html
import random
from collections.abc import Sequence

# Maps each page section to its optional semantic tag and commonly used class names.
PAGE_SECTIONS = {
    "masthead": ("header", "header site-header masthead topbar top brand"),
    "menu": ("nav", "nav navbar main-menu menu navigation breadcrumbs pagination tags"),
    "notice": ("div", "cookie-banner consent notice alert popup gdpr cookie-notice"),
    "advert": ("div", "ad ads advert ad-slot sponsored promo banner advertisement"),
    "sidebar": ("aside", "sidebar side rail widget-area secondary"),
    "teasers": ("aside", "related related-posts recommended popular more-stories"),
    "share": ("div", "share social share-buttons post-share"),
    "form": ("form", "newsletter subscribe search login signup"),
    "comments": ("section", "comments comment-list discussion responses post-comments"),
    "comment": ("article", "comment comment-body reply item"),
    "footer": ("footer", "footer site-footer copyright legal bottom"),
    "main": ("main", "main content main-content primary page-content"),
    "article": ("article", "article post entry story content"),
    "heading": ("header", "entry-header post-header title headline"),
    "body": ("div", "article-body entry-content post-content story-text text prose"),
    "wrapper": (
        "div",
        "wrapper container row page inner layout has-sidebar with-nav col",
    ),
}


class Layout:
    """A random site layout. ``words`` is the vocabulary for generated filler text."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self.random = random.Random(seed)
        self.words = words
        self.semantic, self.named = self.random.choices([0.0, 0.6, 1.0], k=2)
        self.classed = self.chance(0.7)
        self.main_blocks: list[str] = []

    def page(self, paragraphs: Sequence[str]) -> tuple[str, str]:
        """Render a page with ``paragraphs`` as its article and return its HTML and main text."""
        trailer = self.some(share=0.2, advert=0.2, teasers=0.3, form=0.15, comments=0.5)
        is_nested = self.chance(0.25)
        column = self.part(
            "article", self.article(paragraphs) + trailer * is_nested, 0.9
        )
        column = self.some(menu=0.2, advert=0.15) + column + trailer * (not is_nested)
        columns = [
            self.part("main", column, 0.6),
            self.some(sidebar=0.5),
            self.some(sidebar=0.1),
        ]
        self.random.shuffle(columns)
        if self.chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        top = self.some(notice=0.3, masthead=0.6, menu=0.7, advert=0.3, form=0.1)
        bottom = (
            self.some(teasers=0.1, advert=0.1)
            + self.some(footer=0.85)
            + self.some(notice=0.2)
        )
        body = top + self.part("wrapper", "".join(columns), 0.5) + bottom
        return self.part("wrapper", body, 0.4), "\n".join(self.main_blocks)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, **probabilities: float) -> str:
        names = [
            name
            for name, probability in probabilities.items()
            if self.chance(probability)
        ]
        if self.chance(0.3):
            self.random.shuffle(names)
        return "".join(self.part(name, getattr(self, name)()) for name in names)

    def tags(self, name: str) -> tuple[str, str]:
        semantic_tag, classes = PAGE_SECTIONS[name]
        tag = semantic_tag if self.chance(self.semantic) or name == "form" else "div"
        class_attr = f' class="x{self.random.randrange(999)}"' * self.classed
        if self.chance(self.named):
            class_attr = f' class="{self.random.choice(classes.split())}"'
        return f"<{tag}{class_attr}>", f"</{tag}>"

    def part(self, name: str, content: str, probability: float = 1.0) -> str:
        return content.join(self.tags(name)) if self.chance(probability) else content

    def phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(self.words, k=self.random.randint(min_words, max_words))
        )

    def prose(self, min_words: int, max_words: int, tags: str = "p p div span") -> str:
        tag = self.random.choice(tags.split())
        return f"<{tag}>{self.phrase(min_words, max_words)}{'.' * (max_words > 6 and self.chance(0.8))}</{tag}>"

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.phrase(1, max_words)}</a> '

    def several(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def caption(self) -> str:
        return self.prose(1, 4, "h2 h3 h4 div") * self.chance(0.6)

    def menu(self, max_words: int = 2) -> str:
        links = [self.link(max_words) for _ in self.several(2, 7)]
        if self.chance(0.4):
            return self.random.choice(["", "| ", "&gt; "]).join(links)
        outer, inner = self.random.choice([("ul", "li"), ("ul", "li"), ("div", "div")])
        return f"<{outer}>{''.join(f'<{inner}>{link}</{inner}>' for link in links)}</{outer}>"

    def masthead(self) -> str:
        tag = self.random.choice(["h1", "h2", "div", "span"])
        site_name = (
            f"<{tag}>{self.link() if self.chance(0.6) else self.phrase(1, 4)}</{tag}>"
        )
        return (
            site_name
            + self.prose(3, 14) * self.chance(0.5)
            + self.some(menu=0.4, form=0.1)
        )

    def notice(self) -> str:
        return self.prose(6, 45) + self.random.choice(
            ["", self.link(), "<button>OK</button>"]
        )

    def advert(self) -> str:
        variants = [self.prose(2, 30), self.link(12), self.prose(2, 20) + self.link()]
        return self.random.choice(variants)

    def share(self) -> str:
        return self.prose(1, 3) * self.chance(0.5) + self.menu()

    def form(self) -> str:
        fields = f"<label>{self.phrase(1, 6)}</label><input><button>Go</button>"
        return self.caption() + self.prose(5, 25) * self.chance(0.5) + fields

    def teasers(self) -> str:
        if self.chance(0.6):
            return self.caption() + self.menu(10)
        tag = "article" if self.chance(self.semantic) else "div"
        cards = (
            f"<h3>{self.link(8)}</h3>{self.prose(8, 30)}" for _ in self.several(2, 4)
        )
        return self.caption() + "".join(f"<{tag}>{card}</{tag}>" for card in cards)

    def sidebar(self) -> str:
        about = self.caption() + self.prose(10, 60)
        widgets = self.some(teasers=0.6, menu=0.3, advert=0.3, form=0.2)
        return about + widgets if self.chance(0.4) else widgets or about

    def comments(self) -> str:
        is_list = self.chance(0.25)
        has_links = self.chance(0.4)
        has_byline = self.chance(0.85)
        tags = ("<li>", "</li>") if is_list else self.tags("comment")
        byline = self.random.choice(["div", "span", "p", "h4"])
        body = self.random.choice("ppd")
        entries = "".join(
            (
                f"<{byline}>{self.link() * has_links}{self.phrase(1, 4)}</{byline}>"
                * has_byline
                + self.prose(4, 90, body.replace("d", "div"))
                + self.link(1) * has_links
            ).join(tags)
            for _ in self.several(1, 6)
        )
        thread = f"<ol>{entries}</ol>" if is_list else entries
        return self.caption() + thread + self.some(form=0.3)

    def footer(self) -> str:
        lines = [self.prose(3, 35) for _ in self.several(1, 2)] + [self.some(menu=0.5)]
        self.random.shuffle(lines)
        return "".join(lines)

    def block(self, tag: str, text: str) -> str:
        """Record and render a block of main text, occasionally wrapping a few words in a link."""
        self.main_blocks.append(text)
        words = html.escape(text).split()
        if len(words) > 3 and self.chance(0.25):
            start = self.random.randrange(len(words))
            link_span = slice(
                start, start + self.random.randint(1, min(len(words) // 2, 12))
            )
            words[link_span] = [f'<a href="/">{" ".join(words[link_span])}</a>']
        return (
            f"<{tag}>{' '.join(words)}</{tag}>" if tag else f"{' '.join(words)}<br><br>"
        )

    def inset(self) -> str:
        tag = self.random.choice(
            ["h2", "h2", "h3", "ul", "ul", "table", "blockquote", "pre"]
        )
        if tag == "ul":
            items = [self.block("li", self.phrase(1, 16)) for _ in self.several(2, 5)]
        elif tag == "table":
            cells = [self.block("td", self.phrase(1, 4)) for _ in range(6)]
            items = [
                f"<tr>{left}{right}</tr>"
                for left, right in zip(cells[::2], cells[1::2])
            ]
        elif tag == "blockquote" and self.chance(0.5):
            items = [self.block("p", self.phrase(5, 40) + ".")]
        else:
            return self.block(tag, self.phrase(1, 8 if tag.startswith("h") else 30))
        return f"<{tag}>{''.join(items)}</{tag}>"

    def article(self, paragraphs: Sequence[str]) -> str:
        title = ""
        if self.chance(0.85):
            title = self.block(
                self.random.choice(["h1"] * 4 + ["h2"]), self.phrase(1, 12)
            )
            title = self.part("heading", title, 0.25)
        tag = self.random.choice(["p"] * 6 + ["div", ""])
        inset_probability = self.random.choice([0, 0.15, 0.4])
        has_sections, blocks = self.chance(0.2), []
        for index, text in enumerate(paragraphs):
            if index and has_sections and self.chance(0.4):
                blocks.append("</section><section>")
            blocks.append(self.block(tag, text))
            if self.chance(inset_probability):
                blocks.append(self.inset())
            blocks.append(
                self.some(advert=0.08 * self.named, teasers=0.03, share=0.02, form=0.02)
            )
        body = "".join(["<section>", *blocks, "</section>"] if has_sections else blocks)
        return title + self.some(share=0.1) + self.part("body", body, 0.45)
