"""Parse a page's visible text into blocks, each annotated with the context of its enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser

# Tags grouped by their effect on text extraction. All other tags are treated as inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
EMPTY = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that a sibling closes implicitly, mapped to the ancestors that bound the search for the open tag.
SIBLING_SCOPES = {
    "li": ("ul", "ol"),
    "dt": ("dl",),
    "dd": ("dl",),
    "td": ("table",),
    "tr": ("table",),
}

# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion foot
    footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination
    popup promo promotion recommended related replies reply respond responses search share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
CONTENT_NAME_PATTERN = re.compile(
    r"main|article|(?:article|entry|main|post|story)[-_]*(?:body|content|text)"
)
ARTICLE_WORDS = frozenset("article entry post story".split())
# A name such as "has-sidebar" or "tag-cookies" describes the page, not the element.
DESCRIPTIVE_WORDS = frozenset("category has no tag with without".split())
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass
class BoilerplateCandidate:
    """A form or an element with a boilerplate name, treated as boilerplate unless it wraps the whole article."""

    chars: int = 0
    holds_article: bool = False


@dataclass(frozen=True)
class ElementContext:
    """An open element and the state it inherits from its ancestors.

    ``layout`` is a hash that is equal for blocks nested in the same tags and classes. ``article_depth`` is
    the depth of the outermost enclosing ``<article>``.
    """

    tag: str = ""
    block_tag: str = ""
    block_depth: int = 0
    article_depth: int | None = None
    layout: int = 0
    unseen: bool = False
    in_link: bool = False
    in_content: bool = False
    in_header: bool = False
    in_furniture: bool = False
    suspect: BoilerplateCandidate | None = None


@dataclass(frozen=True)
class Block:
    """A block of visible text. ``kinship`` is the number of ancestors shared with the previous block."""

    text: str
    link_density: float
    place: ElementContext
    kinship: int


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(OVERLONG_CHARREF_PATTERN.sub("�", html))
    # Leftover input that starts with an opening bracket is a truncated tag or comment, so don't flush it.
    if not re.match("<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    parser.close_to(1)
    return parser.blocks


def _build_element_context(
    parent: ElementContext, depth: int, tag: str, attributes: dict[str, str | None]
) -> ElementContext:
    if not attributes and tag not in BLOCK_TAGS and tag not in SKIPPED_TAGS:
        return replace(parent, tag=tag)
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
    ).split()
    name_words = [
        set(map(str.lower, NAME_WORD_PATTERN.findall(name))) for name in names
    ]
    words = set().union(
        *(word_set for word_set in name_words if not word_set & DESCRIPTIVE_WORDS)
    )
    is_root = tag in ("html", "body", "main")
    has_boilerplate_name = (
        bool(words & BOILERPLATE_WORDS) and not is_root and parent.block_tag != "pre"
    )
    is_hidden = (
        "hidden" in attributes
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
    is_content = tag in ("article", "main") or any(
        CONTENT_NAME_PATTERN.fullmatch(name.lower()) for name in names
    )
    is_header = (
        tag == "header" or "header" in words and not is_root and tag not in HEADING_TAGS
    )
    is_page_header = is_header and not parent.in_content and not words & ARTICLE_WORDS
    return ElementContext(
        tag=tag,
        block_tag=tag if tag in BLOCK_TAGS else parent.block_tag,
        block_depth=depth if tag in BLOCK_TAGS else parent.block_depth,
        article_depth=parent.article_depth or (depth if tag == "article" else None),
        layout=(
            hash((parent.layout, tag, attributes.get("class")))
            if tag in BLOCK_TAGS
            else parent.layout
        ),
        unseen=parent.unseen or tag in SKIPPED_TAGS or is_hidden and not is_root,
        in_link=parent.in_link or tag == "a" and "href" in attributes,
        in_content=parent.in_content or is_content,
        in_header=parent.in_header or is_header,
        in_furniture=parent.in_furniture or tag in BOILERPLATE_TAGS or is_page_header,
        suspect=(
            BoilerplateCandidate()
            if tag == "form" or has_boilerplate_name and tag not in HEADING_TAGS
            else parent.suspect
        ),
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.stack = [ElementContext()]
        self.open = Counter()
        self.parts = []
        self.link_chars = 0
        self.place = None
        self.kinship = 0
        self.after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            # A single <br> is whitespace; two in a row separate paragraphs.
            if self.after_break:
                self.end_block()
            self.parts.append(" ")
            self.after_break = True
        elif self._parts_blocks(tag):
            self.end_block()
            self._close_implied(tag)
        if tag not in EMPTY:
            context = _build_element_context(
                self.stack[-1], len(self.stack), tag, dict(attrs)
            )
            if tag in ("h1", "main") and context.suspect:
                context.suspect.holds_article = True
            self.stack.append(context)
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._parts_blocks(tag) and tag not in EMPTY:
            self.end_block()
        if self.open[tag]:
            self.close_to(self._innermost(tag))

    def handle_data(self, data: str) -> None:
        context = self.stack[-1]
        if context.unseen:
            return
        self.parts.append(data)
        if visible_chars := len(" ".join(data.split())):
            self.link_chars += visible_chars * context.in_link
            self.after_break = False
            # An inline boilerplate candidate flags its block only if the block has no other text.
            if self.place is None or self.place.suspect and not context.suspect:
                self.place = context

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class fails on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self.place:
            text = " ".join("".join(self.parts).split())
            self.blocks.append(
                Block(text, self.link_chars / len(text), self.place, self.kinship)
            )
            self.kinship = len(self.stack)
            if self.place.suspect:
                self.place.suspect.chars += len(text)
        self.parts, self.link_chars, self.place, self.after_break = [], 0, None, False

    def close_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            closed = self.stack.pop()
            self.open[closed.tag] -= 1
            outer_candidate = self.stack[-1].suspect
            if outer_candidate and closed.suspect is not outer_candidate:
                outer_candidate.chars += closed.suspect.chars
                outer_candidate.holds_article |= closed.suspect.holds_article
        self.kinship = min(self.kinship, depth)

    def _parts_blocks(self, tag: str) -> bool:
        return tag in BLOCK_TAGS and not (
            self.stack[-1].unseen and any(self.open[name] for name in SKIPPED_TAGS)
        )

    def _innermost(self, *tags: str) -> int:
        return next(
            depth
            for depth in range(len(self.stack) - 1, 0, -1)
            if self.stack[depth].tag in tags
        )

    def _close_implied(self, tag: str) -> None:
        if self.open["p"]:
            self.close_to(self._innermost("p"))
        if tag in SIBLING_SCOPES and self.open[tag]:
            depth = self._innermost(tag, *SIBLING_SCOPES[tag])
            if self.stack[depth].tag == tag:
                self.close_to(depth)
