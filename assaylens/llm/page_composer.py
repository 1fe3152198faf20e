"""Generate labelled pages for unlabelled corpora by placing real passages in random layouts.

The main text of a synthetic page is known by construction and is independent of the features later
used to extract it. Article and boilerplate passages are sampled from the same pool, so only markup
and structure distinguish them.
"""

import html
import itertools
import random
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from assaylens.llm.dom import BLOCK_SEPARATOR, parse_page
from assaylens.llm.texts import sanitize_text
from assaylens.llm.training import sample_distinct_by_hash, limit_to_byte_budget

# Maps each page section to its semantic tags and its common class or id names.
_PAGE_SECTIONS = {
    "top": ("header", "header masthead brand-banner page-header"),
    "menu": ("nav", "menu navbar breadcrumbs site-navigation"),
    "notice": ("dialog aside", "cookie-consent gdpr alert-bar newsletter-signup"),
    "main": ("main", "main container wrapper"),
    "article": ("article", "article entry story content"),
    "advert": ("aside", "ad advertisement sponsored promo-box"),
    "extras": ("aside footer", "share-buttons related-posts social-links"),
    "side": ("aside", "sidebar widget-area right-sidebar"),
    "comments": ("section", "comments comment-list replies"),
    "comment": ("article", "comment reply"),
    "bottom": ("footer", "footer legal-footer contentinfo"),
}
# Ids for article sections, most of which happen to contain a boilerplate keyword.
_TOPIC_NAMES = (
    "market-share price-alert related-species social-life cookie-dough origins".split()
)
_INLINE_BOILERPLATE = "advert", "notice"
_MARKUP_STYLES = "element", "class", "id", "opaque", "none"
# Maximum passage length, which keeps a generated page's size independent of its source.
_PASSAGE_WORDS = 120


class _PageGenerator:
    """Builds one synthetic page. `blocks` collects the article's text blocks in document order."""

    def __init__(self, words: Sequence[str], seed: int):
        self._draw = random.Random(seed)
        self._words = itertools.cycle(words)
        self.blocks = []
        self._style = self._draw.choice(_MARKUP_STYLES)
        self._telling = self._style in _MARKUP_STYLES[:3]
        self._names = {
            part: self._draw.choice(_PAGE_SECTIONS[part][1].split())
            for part in _PAGE_SECTIONS
        }

    def _sometimes(self, probability: float) -> bool:
        return self._draw.random() < probability

    def _text(self, max_words: int = _PASSAGE_WORDS, suffix: str = ".") -> str:
        n_words = self._draw.randint(1 + max_words // 12, max_words)
        return html.escape(" ".join(itertools.islice(self._words, n_words))) + suffix

    def _own(self, markup: str) -> str:
        """Record the block's plain text as article content and return the markup unchanged."""
        self.blocks.append(
            html.unescape("".join(p.rpartition(">")[2] for p in markup.split("<")))
        )
        return markup

    def _part(self, part: str, content: str) -> str:
        generic_tags = "div section" if self._telling else "div"
        tag = self._draw.choice(
            (
                _PAGE_SECTIONS[part][0] if self._style == "element" else generic_tags
            ).split()
        )
        opaque_attr = f'class="c{list(_PAGE_SECTIONS).index(part)}"'
        named_attrs = {
            style: f'{style}="{self._names[part]}"' for style in ("class", "id")
        }
        return f"<{tag} {({'opaque': opaque_attr} | named_attrs).get(self._style, '')}>{content}</{tag}>"

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._text(max_words, "")}</a>'

    def _links(self) -> str:
        links = [self._link() for _ in range(self._draw.randint(3, 7))]
        list_html = f"<ul><li>{'<li>'.join(links)}</ul>"
        inline_html = f"<p>{' | '.join(links)}</p>"
        return self._draw.choice([list_html, inline_html])

    def _paragraph(self) -> str:
        if self._sometimes(0.1):
            return f"<p>{self._own(f'{self._text(1, '')} {self._link(9)}, {self._link(9)}.')}</p>"
        text = self._own(self._text())
        if self._telling and self._sometimes(0.08):
            text += f' <span class="{self._names["advert"]}">{self._text(12)}</span>'
        return f"<p>{text}</p>"

    def _heading(self) -> str:
        attr = self._draw.choice(
            ["", f'id="{self._draw.choice(_TOPIC_NAMES)}"', 'class="sub-header"']
        )
        return f"<h2 {attr}>{self._own(self._text(6, ''))}</h2>"

    def _table(self) -> str:
        row_classes = (
            self._draw.choice(["", "header"]),
            "",
            self._draw.choice(["", "table-footer"]),
        )
        rows = (
            "".join(f"<td>{self._own(self._text(3, ''))}" for _ in range(2))
            for _ in row_classes
        )
        return f"<table>{''.join(f'<tr class="{css_class}">{row}' for css_class, row in zip(row_classes, rows))}</table>"

    def _list(self) -> str:
        return (
            f"<ul>{''.join(f'<li>{self._own(self._text(15))}' for _ in range(3))}</ul>"
        )

    def _quote(self) -> str:
        template = self._draw.choice(
            ["<blockquote><p>{}</p></blockquote>", "<pre>{}</pre>"]
        )
        return template.format(self._own(self._text(30)))

    def _advert(self) -> str:
        if self._telling and self._sometimes(0.5):
            tag = self._draw.choice(["ins", "p"])
            name = self._names[self._draw.choice(_INLINE_BOILERPLATE)]
            return f'<{tag} {self._draw.choice(["class", "id"])}="{name}">{self._text(30)}</{tag}>'
        return self._part(
            "advert", f"{self._text(12)} {self._link() * self._sometimes(0.6)}"
        )

    def _running_text(self, max_blocks: int) -> str:
        builders = (
            self._paragraph,
            self._heading,
            self._table,
            self._list,
            self._quote,
            self._advert,
        )
        selected = self._draw.choices(
            builders, (10, 2, 1, 1, 1, 2), k=self._draw.randrange(max_blocks)
        )
        return "".join(build() for build in [self._paragraph, *selected])

    def _section(self) -> str:
        topic = self._draw.choice(_TOPIC_NAMES)
        return (
            f'<section id="{topic}">{self._heading()}{self._running_text(3)}</section>'
        )

    def _comments(self) -> str:
        comments = (
            f"<b>{self._text(2, '')}</b><p>{self._text(60)}</p>" for _ in range(4)
        )
        thread = "".join(
            self._part("comment", text) for text in comments if self._sometimes(0.7)
        )
        return self._part("comments", f"<h3>{self._text(2, '')}</h3>{thread}")

    def _article(self, title: str) -> str:
        parts = [f"<h1>{self._own(title)}</h1>"] if self._sometimes(0.9) else []
        for name in ["intro", "body"][self._sometimes(0.7) :]:
            template = self._draw.choice(
                ["{}", "{}", f'<div class="{name}">{{}}</div>']
            )
            parts.append(template.format(self._running_text(7)))
        if self._telling:
            parts += [self._section() for _ in range(2) if self._sometimes(0.25)]
            extras = self._part("extras", f"<p>{self._text(20)}</p>{self._links()}")
            parts += [
                part for part in (extras, self._comments()) if self._sometimes(0.25)
            ]
        return self._part("article", "".join(parts))

    def page(self) -> str:
        def sample_parts(*parts: str) -> list[str]:
            return [part for part in parts if self._sometimes(0.6)]

        title = self._text(10, "")
        main = self._article(title) + "".join(sample_parts(self._comments()))
        about = f"<h3>{self._text(3, '')}</h3><p>{self._text(40)}</p>"
        sidebar = self._part("side", about + self._links())
        columns = [
            self._part("main", main) if self._sometimes(0.7) else main,
            *sample_parts(sidebar),
        ]
        self._draw.shuffle(columns)
        notice = self._part("notice", f"<p>{self._text(30)}</p>")
        top_parts = sample_parts(
            notice, self._part("top", self._part("menu", self._links())), self._advert()
        )
        footer = self._part(
            "bottom", f"{'&copy; ' * self._sometimes(0.5)}{self._text(20)}"
        )
        bottom_parts = sample_parts(f"<form><p>{self._text(12)}</p></form>", footer)
        return "".join([f"<title>{title}</title>", *top_parts, *columns, *bottom_parts])


def generate_page(words: Sequence[str], seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a page whose passages cycle through `words`."""
    generator = _PageGenerator(words, seed)
    return generator.page(), BLOCK_SEPARATOR.join(generator.blocks)


def generate_synthetic_pages(
    pages: DataFrame,
    n_pages: int = 400,
    max_bytes: int = 8 << 20,
    html_col: str = "html",
) -> DataFrame:
    """Generate about `n_pages` rows of `html` and `main_text` from the words of sampled `pages`.

    The sample is deterministic and capped at `max_bytes`. Pages without text produce no rows.
    """
    sampled_df = sample_distinct_by_hash(
        pages.select(sanitize_text(html_col).alias("html")), "html", n_pages
    )
    sources_df = limit_to_byte_budget(sampled_df, "html", max_bytes)
    pages_per_source = n_pages // max(sources_df.count(), 1)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (source for batch in batches for source in batch.to_pylist()):
            if words := [
                word
                for node in parse_page(source["html"])
                for word in node.text.split()
            ]:
                columns = zip(
                    *(
                        generate_page(words, source["draw"] + n)
                        for n in range(pages_per_source)
                    )
                )
                yield pa.record_batch([*map(pa.array, columns)], ["html", "main_text"])

    return sources_df.mapInArrow(generate_batches, "html string, main_text string")
