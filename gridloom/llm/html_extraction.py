"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first pass
classifies each block independently by link density, length and stop-word density. The second
propagates labels to undecided blocks from their nearest decided neighbours.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Collection, Iterator
from itertools import accumulate, groupby, pairwise, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import passthrough_struct, text_or_empty
from gridloom.llm.html_blocks import HEADING_TAGS, Block, parse_blocks
from gridloom.llm.words import STOP_WORDS

GOOD = "good"
BAD = "bad"
NEARLY_GOOD = "nearly good"
DOUBTFUL = "doubtful"

SHORT_CHARS, LONG_CHARS = 70, 200
LOW_LINK_DENSITY, HIGH_LINK_DENSITY = 0.2, 0.5
# These thresholds assume a list of a few dozen stop words per language.
LOW_STOP_DENSITY, HIGH_STOP_DENSITY = 0.10, 0.15
PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
PUNCTUATION = string.punctuation + "«»„“”‘’¿¡…"
# Headings of sections that follow an article, in the supported languages, with an optional count.
TRAILING_SECTION_PATTERN = re.compile(
    r"(\d+ )?(?:(?:readers?'? |user )?comments?|replies|responses|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|(?:leser)?kommentare?|commentaires?|comentarios?)( \(\d+\))?:?",
    re.IGNORECASE,
)


def extract_main_text(
    pages: DataFrame,
    stop_words: Collection[str] = STOP_WORDS,
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in document order, one per line.

    Skips scripts, styles, hidden elements, anything marked up as a menu, header, footer, sidebar,
    notice, advert, form or comment, and prose that follows the headline's container in a different
    layout. Character references are decoded, and whitespace within a block is collapsed. Malformed
    markup is parsed on a best-effort basis, and there is no length limit.

    A page that is null, empty or has no article produces an empty string. Rows are processed
    independently, without a shuffle. An existing ``text`` column is replaced.
    """
    stop_words = frozenset(stop_words)

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), stop_words) for html in html_batch], pa.string()
        )

    extracted = pages.select(
        passthrough_struct(pages, ("text",)),
        extract(text_or_empty(html_column)).alias("text"),
    )
    return extracted.select("row.*", "text")


def main_text(html: str, stop_words: Collection[str] = STOP_WORDS) -> str:
    blocks = list(_drop_boilerplate(parse_blocks(html)))
    labels = [classify_block(block, stop_words) for block in blocks]
    for i in _find_trailing_blocks(blocks, labels):
        labels[i] = BAD
    labels = _add_anchor_labels(blocks, labels)
    return "\n".join(
        block.text
        for block, label in zip(blocks, propagate_labels(blocks, labels))
        if label == GOOD
    )


def classify_block(block: Block, stop_words: Collection[str]) -> str:
    """Classify a block independently of its neighbours (first pass)."""
    length = len(block.text)
    is_prose = block.place.in_content or block.place.block_tag in PROSE_TAGS
    if block.link_density > HIGH_LINK_DENSITY:
        return (
            DOUBTFUL
            if block.place.in_content and block.place.block_tag == "h1"
            else BAD
        )
    if (block.link_density > LOW_LINK_DENSITY or "©" in block.text) and not is_prose:
        return BAD
    if length < SHORT_CHARS:
        return DOUBTFUL
    words = block.text.lower().split()
    stop_density = sum(word.strip(PUNCTUATION) in stop_words for word in words) / len(
        words
    )
    if stop_density < LOW_STOP_DENSITY:
        return DOUBTFUL if is_prose else BAD
    return (
        GOOD
        if stop_density >= HIGH_STOP_DENSITY and length >= LONG_CHARS
        else NEARLY_GOOD
    )


def propagate_labels(blocks: list[Block], labels: list[str]) -> list[str]:
    """Resolve each run of undecided blocks using the decided blocks on either side (second pass)."""
    resolved = list(labels)
    padded = [BAD, *labels, BAD]
    for is_decided, run in groupby(
        range(len(labels)), lambda i: labels[i] in (GOOD, BAD)
    ):
        if is_decided:
            continue
        indices = list(run)
        start, end = indices[0], indices[-1] + 1
        prev_label = padded[start]
        next_label = padded[end + 1]
        if prev_label == next_label:
            resolved[start:end] = [prev_label] * len(indices)
            continue
        good_block = blocks[start - 1 if prev_label == GOOD else end]
        shared_depths = [
            blocks[i].kinship if 0 < i < len(blocks) else None for i in (*indices, end)
        ]
        step = 1 if next_label == GOOD else -1
        resolved[start:end] = list(
            _label_mixed_run(
                good_block, blocks[start:end][::step], shared_depths[::step]
            )
        )[::step]
        # A heading takes the label of the block that follows it.
        if blocks[end - 1].place.block_tag in HEADING_TAGS:
            resolved[end - 1] = next_label
    return resolved


def _label_mixed_run(
    good_block: Block, run: list[Block], shared_depths: list[int | None]
) -> Iterator[str]:
    """Label a run of blocks, ordered from its bad end to its good end.

    ``shared_depths`` holds the number of ancestors shared by consecutive blocks, in the same order.
    Each block takes the label of the end that is closer in the element tree. On a tie, it is good only
    if it is within the good block's parent or a content element, and either has a prose tag or is at or
    past such a block of at least ``SHORT_CHARS`` characters. A first depth of None marks the page
    boundary, which counts as a bad block just outside the good block's parent.
    """
    bad_depths = (
        repeat(good_block.place.block_depth - 1)
        if shared_depths[0] is None
        else accumulate(shared_depths, min)
    )
    seen_long_block = False
    for block, bad_depth, good_depth in zip(
        run, bad_depths, list(accumulate(shared_depths[:0:-1], min))[::-1]
    ):
        is_near_good = (
            good_depth >= good_block.place.block_depth or block.place.in_content
        )
        seen_long_block |= is_near_good and len(block.text) >= SHORT_CHARS
        wins_tie = is_near_good and (
            seen_long_block or block.place.block_tag in PROSE_TAGS
        )
        yield GOOD if good_depth + wins_tie > bad_depth else BAD


def _drop_boilerplate(blocks: list[Block]) -> Iterator[Block]:
    """Drop blocks marked up as boilerplate, so that an embedded advert does not split the article."""
    page_chars = sum(len(block.text) for block in blocks)
    shared_depth = math.inf
    for block in blocks:
        context = block.place
        shared_depth = min(shared_depth, block.kinship)
        is_wrapper = (
            context.suspect
            and context.suspect.holds_article
            and 2 * context.suspect.chars > page_chars
        )
        is_byline = context.in_header and context.block_tag not in HEADING_TAGS
        if not (
            context.in_furniture or is_byline or context.suspect and not is_wrapper
        ):
            yield Block(block.text, block.link_density, context, shared_depth)
            shared_depth = math.inf


def _find_trailing_blocks(blocks: list[Block], labels: list[str]) -> list[int]:
    """Return the indices of comments and teasers that resemble article text and have no boilerplate name.

    The article container is the lowest common ancestor of the headline and the body. Blocks after it are
    kept only where they repeat its layout, as further sections do. Everything from a heading such as
    "Comments" onwards is dropped.
    """
    headline_index = next(
        (i for i, block in enumerate(blocks) if block.place.block_tag == "h1"), None
    )
    prose_indices = [
        i
        for i in range(0 if headline_index is None else headline_index + 1, len(blocks))
        if labels[i] != BAD and len(blocks[i].text) >= SHORT_CHARS
    ]
    if not prose_indices:
        return []
    section_starts = (
        i
        for i in range(prose_indices[0] + 1, len(blocks))
        if _starts_trailing_section(blocks, i)
    )
    end = next(section_starts, len(blocks))
    outliers = (
        []
        if headline_index is None
        else _find_layout_outliers(
            blocks[:end], headline_index, [i for i in prose_indices if i < end]
        )
    )
    return [*outliers, *range(end, len(blocks))]


def _starts_trailing_section(blocks: list[Block], index: int) -> bool:
    """Check for a trailing-section heading. Without a count, a sibling of the previous block is just a subheading."""
    prev_block = blocks[index - 1]
    block = blocks[index]
    match = TRAILING_SECTION_PATTERN.fullmatch(block.text)
    is_sibling = (
        block.kinship == block.place.block_depth == prev_block.place.block_depth
    )
    return (
        bool(match)
        and block.place.block_tag in HEADING_TAGS
        and (any(match.groups()) or not is_sibling)
    )


def _find_layout_outliers(
    blocks: list[Block], headline_index: int, prose_indices: list[int]
) -> list[int]:
    """Return the indices of blocks after the article container whose layout does not occur inside it."""

    def count_shared_ancestors(first: int, last: int) -> int:
        return min(block.kinship for block in blocks[first + 1 : last + 1])

    # The body is the run of sibling paragraphs with the most text. A single paragraph counts only if it is first.
    runs = [[prose_indices[0]]]
    for prev, i in pairwise(prose_indices):
        if count_shared_ancestors(prev, i) < blocks[i].place.block_depth:
            runs.append([])
        runs[-1].append(i)
    runs[1:] = [run for run in runs[1:] if len(run) > 1]
    body = max(runs, key=lambda indices: sum(len(blocks[i].text) for i in indices))

    article_depth = blocks[body[0]].place.article_depth
    depth = min(
        count_shared_ancestors(headline_index, body[-1]),
        article_depth + 1 if article_depth else math.inf,
    )
    end = next(
        (i for i in range(body[-1] + 1, len(blocks)) if blocks[i].kinship < depth),
        len(blocks),
    )
    # Outside an <article>, a container with a single paragraph may hold only the lead.
    if not article_depth and sum(i < end for i in prose_indices) < 2:
        return []
    layouts = {block.place.layout for block in blocks[headline_index:end]}
    if all(blocks[i].place.layout not in layouts for i in prose_indices if i >= end):
        return list(range(end, len(blocks)))
    return [i for i in prose_indices if blocks[i].place.layout not in layouts]


def _add_anchor_labels(blocks: list[Block], labels: list[str]) -> list[str]:
    """Add anchor labels for the second pass where the first pass decided too few blocks.

    If content elements contain the headline or at least a third of the candidate text, everything outside
    them is bad; their first block, last paragraph and nearly good blocks are good. Otherwise the article
    starts at the headline if most of the text follows it, and its longest block is good if no other is.
    """
    candidates = [i for i, label in enumerate(labels) if label != BAD]
    content_indices = [i for i in candidates if blocks[i].place.in_content]

    def count_chars(indices: list[int]) -> int:
        return sum(len(blocks[i].text) for i in indices)

    headlines = [i for i in candidates if blocks[i].place.block_tag == "h1"]
    if content_indices and (
        set(headlines) & set(content_indices)
        or 3 * count_chars(content_indices) >= count_chars(candidates)
    ):
        region, paragraphs = content_indices, [
            i for i in content_indices if blocks[i].place.block_tag == "p"
        ]
        anchors = [
            content_indices[0],
            *paragraphs[-1:],
            *(i for i in content_indices if labels[i] == NEARLY_GOOD),
        ]
    else:
        from_headline = [i for i in candidates if headlines and i >= headlines[0]]
        region, anchors = (
            from_headline
            if 2 * count_chars(from_headline) >= count_chars(candidates)
            else candidates
        ), []
        if all(labels[i] != GOOD for i in region):
            prose_indices = [
                i
                for i in region
                if labels[i] == NEARLY_GOOD or blocks[i].place.block_tag == "p"
            ]
            anchors = sorted(
                prose_indices or region, key=lambda i: len(blocks[i].text)
            )[-1:]
    region_labels = {i: labels[i] for i in region} | dict.fromkeys(anchors, GOOD)
    return [region_labels.get(i, BAD) for i in range(len(blocks))]
