"""Splits an HTML page into text blocks, each annotated with structural features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, chain, takewhile
from typing import NamedTuple

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose end tag may be omitted before one of the listed siblings.
_SIBLING_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, and keywords in a class, id or role attribute, that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar".split()
)
# Classes such as "has-sidebar" or "tag-social" describe an element's layout or topic, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S+"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+\d*[a-z\d]*|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Block:
    """The text between two block-level tags, with whitespace normalised.

    ``title_distance`` is the number of DOM levels from the page title up to the first element containing the block.
    """

    text: str
    link_density: float
    is_heading: bool
    in_article: bool = False
    in_furniture: bool = False
    title_distance: int | None = None


def split_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in document order. Malformed markup is parsed leniently, as in a browser."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments; some versions of the standard library parser reject unknown ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.blocks


class _Element(NamedTuple):
    tag: str
    role: str | None
    first_block: int
    titles_before: int


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.fragments: list[str] = []
        self.link_length = 0
        self.open_elements: list[_Element] = []
        self.open_tags = Counter()
        self.open_roles = Counter()
        self.n_titles = 0
        self.articles: list[range] = []
        self.titled: list[tuple[str, range]] = []
        self.furniture: list[tuple[range, bool]] = []

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close("p")
            if self.open_elements and self.open_elements[-1].tag in _SIBLING_TAGS.get(
                tag, ()
            ):
                self._close_innermost()
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            role = self._role(tag, dict(attrs))
            self.open_elements.append(
                _Element(tag, role, len(self.blocks), self.n_titles)
            )
            self.open_tags[tag] += 1
            self.open_roles[role] += 1
            self.n_titles += tag in ("h1", "main")

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data):
        if not self.open_roles["unread"]:
            self.fragments.append(data)
            if self.open_roles["link"]:
                self.link_length += len(" ".join(data.split()))

    def close(self):
        super().close()
        while self.open_elements:
            self._close_innermost()
        self._end_block()
        text_offsets = [0, *accumulate(len(block.text) for block in self.blocks)]
        for block in self._within(self.articles):
            block.in_article = True
        # An element containing the title and most of the text is a page wrapper, even if it is named like boilerplate.
        boilerplate_spans = [
            span
            for span, has_title in self.furniture
            if not (
                has_title
                and text_offsets[span.stop] - text_offsets[span.start]
                > 0.8 * text_offsets[-1]
            )
        ]
        for block in self._within(boilerplate_spans):
            block.in_furniture = True
        self._measure_from_title()

    def _measure_from_title(self) -> None:
        title_spans = (span for tag, span in self.titled if tag == "h1" and span)
        inner = next(
            (span for span in title_spans if not self.blocks[span.start].in_furniture),
            None,
        )
        enclosing_spans = (
            [span for _, span in self.titled if inner.start in span] if inner else []
        )
        for distance, span in enumerate(enclosing_spans):
            for index in (
                chain(range(span.start, inner.start), range(inner.stop, span.stop))
                if distance
                else span
            ):
                self.blocks[index].title_distance = distance
            inner = span

    def _role(self, tag: str, attributes: dict[str, str | None]) -> str | None:
        if tag in _SKIPPED_TAGS:
            return "unread"
        boilerplate_hints = {tag} & _BOILERPLATE_TAGS
        if attributes and tag not in ("html", "body"):
            if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style") or ""
            ):
                return "unread"
            if tag == "a" and "href" in attributes:
                return "link"
            attr_text = _MODIFIER_CLASS_PATTERN.sub(
                "",
                " ".join(
                    attributes.get(name) or "" for name in ("class", "id", "role")
                ),
            )
            boilerplate_hints |= {
                part.lower().rstrip("0123456789")
                for part in _NAME_PART_PATTERN.findall(attr_text)
            } & _BOILERPLATE_NAMES
        if self.open_tags["article"] or tag in _HEADING_TAGS:
            boilerplate_hints -= {"header"}
        if (
            boilerplate_hints
            and tag != "main"
            and not (self.open_tags["pre"] or self.open_tags["code"])
        ):
            return "furniture" if tag in _BLOCK_TAGS else "unread"
        if tag in ("article", "main") or attributes.get("role") in ("article", "main"):
            return "article"
        return "heading" if tag in _HEADING_TAGS else None

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        n_open = self.open_tags[tag]
        if n_open and tag not in _BLOCK_TAGS and tag not in _SKIPPED_TAGS:
            # An inline end tag, such as </a> or </em>, never closes a block element that was opened inside it.
            inline = takewhile(
                lambda element: element.tag not in _BLOCK_TAGS,
                reversed(self.open_elements),
            )
            if all(element.tag != tag for element in inline):
                return
        while n_open and self.open_tags[tag] == n_open:
            self._close_innermost()

    def _close_innermost(self) -> None:
        element = self.open_elements.pop()
        if element.tag in _BLOCK_TAGS:
            self._end_block()
        self.open_tags[element.tag] -= 1
        self.open_roles[element.role] -= 1
        span = range(element.first_block, len(self.blocks))
        has_title = self.n_titles > element.titles_before
        if has_title:
            self.titled.append((element.tag, span))
        if element.role == "article":
            self.articles.append(span)
        elif element.role == "furniture":
            self.furniture.append((span, has_title))

    def _end_block(self) -> None:
        if self.fragments:
            text = " ".join("".join(self.fragments).split())
            if text:
                self.blocks.append(
                    Block(
                        text,
                        self.link_length / len(text),
                        self.open_roles["heading"] > 0,
                    )
                )
            self.fragments, self.link_length = [], 0

    def _within(self, spans: list[range]) -> list[Block]:
        """Return the blocks covered by any of the spans, without duplicates from nested spans."""
        blocks, covered_end = [], 0
        for span in sorted(spans, key=lambda span: span.start):
            blocks += self.blocks[max(span.start, covered_end) : span.stop]
            covered_end = max(covered_end, span.stop)
        return blocks
