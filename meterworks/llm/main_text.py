"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block independently by length, stop-word density and link density. The second resolves
ambiguous blocks from their nearest good or bad neighbours. Semantic markup is also used: blocks marked as a menu,
advert or comment are bad, and other blocks inside a marked article are rejected only for high link density. If no
article is marked, it is inferred from an element that contains the title, most of the prose and no menu.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.batches import decode_texts, apply_text_udf
from meterworks.llm.html_blocks import Block, split_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a about after all an and are as at be been but by can for from had has have he her his if in into is it its "
    "more not of on or she so than that the their there they this to was we were when which who will with would you "
    "als am auch auf aus bei das dem den der des die ein eine einer er es für hat im ist mit nach nicht sich sie "
    "sind und von war wird zu "
    "à au avec ce dans de du elle en est et il la le les mais ne par pas plus pour que qui se sont sur un une "
    "al como con del el las lo los más no para pero por su una y".split()
)

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds.

    Lengths are in characters. Densities are fractions of a block's words (stop words) or characters (links).
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    max_link_density: float = 0.33
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules | None = None) -> DataFrame:
    """Add the article ``text`` extracted from each full ``html`` page, and its length in code points, ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space in page
    order. Null or empty HTML and pages without an article yield an empty string. The row count is unchanged, and
    existing columns with these two names are overwritten.
    """
    rules = rules or BlockRules()

    def extract_batch(html_batch: pa.LargeBinaryArray) -> pa.Array:
        return pa.array(
            [extract_page_text(html, rules) for html in decode_texts(html_batch)],
            pa.string(),
        )

    extracted = pages.withColumn(
        "text", apply_text_udf(extract_batch, "string", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, rules: BlockRules) -> str:
    """Return the text of a page's good blocks, joined with spaces."""
    blocks = split_blocks(html)
    if not any(block.in_article for block in blocks):
        for block in _infer_article_blocks(blocks, rules):
            block.in_article = True
    labels = [classify_block(block, rules) for block in blocks]
    article_indices = [
        i
        for i, block in enumerate(blocks)
        if block.in_article and not block.in_furniture
    ]
    article_labels = [labels[i] for i in article_indices]
    # Trust the article markup unless the page's only good blocks are outside it.
    if GOOD in article_labels or (GOOD not in labels and set(article_labels) - {BAD}):
        blocks = [blocks[i] for i in article_indices]
        labels = propagate_labels(article_labels, edge=GOOD)
    else:
        if GOOD not in labels:
            labels = [GOOD if label == NEAR_GOOD else label for label in labels]
        labels = propagate_labels(_promote_headings(blocks, labels), edge=BAD)
    return " ".join(
        block.text for block, label in zip(blocks, labels, strict=True) if label == GOOD
    )


def classify_block(block: Block, rules: BlockRules) -> str:
    """Classify a block independently of its neighbours (first pass)."""
    if block.in_furniture:
        return BAD
    if block.in_article and block.is_heading:
        return NEAR_GOOD
    if block.link_density > (
        rules.max_article_link_density if block.in_article else rules.max_link_density
    ):
        return BAD
    if len(block.text) < rules.short_length:
        return NEAR_GOOD if block.in_article else SHORT
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    if stop_density >= rules.low_stop_density or block.in_article:
        return NEAR_GOOD
    return SHORT if len(block.text) < rules.long_length else BAD


def propagate_labels(labels: list[str], edge: str) -> list[str]:
    """Resolve ambiguous labels from their neighbours (second pass). ``edge`` is the label assumed beyond both ends.

    A near-good block needs one good neighbour. A short block needs two, counting near-good blocks promoted to good.
    """
    for ambiguous_label, combine in ((NEAR_GOOD, any), (SHORT, all)):
        prev_labels, next_labels = (
            _forward_fill_labels(labels, edge),
            _forward_fill_labels(labels[::-1], edge)[::-1],
        )
        labels = [
            (
                label
                if label != ambiguous_label
                else GOOD if combine((left == GOOD, right == GOOD)) else BAD
            )
            for label, left, right in zip(labels, prev_labels, next_labels, strict=True)
        ]
    return labels


def _infer_article_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the blocks of the smallest element that contains the title and most of the prose.

    The result is empty if that element also contains a menu or spans the whole page.
    """
    prose_lengths = Counter()
    for block in blocks:
        if classify_block(block, rules) in (GOOD, NEAR_GOOD) and not block.is_heading:
            prose_lengths[block.title_distance] += len(block.text)
    distances = sorted(prose_lengths.keys() - {None})
    cumulative = accumulate(prose_lengths[distance] for distance in distances)
    half = prose_lengths.total() / 2
    cutoff = next(
        (
            distance
            for distance, length in zip(distances, cumulative, strict=True)
            if length > half
        ),
        -1,
    )
    candidates = [
        block
        for block in blocks
        if block.title_distance is not None and block.title_distance <= cutoff
    ]
    has_menu = any(
        block.link_density > rules.max_article_link_density and not block.is_heading
        for block in candidates
    )
    return [] if has_menu or len(candidates) == len(blocks) else candidates


def _forward_fill_labels(labels: list[str], edge: str) -> list[str]:
    """Return the nearest preceding good or bad label for each block, defaulting to ``edge``."""
    return list(
        accumulate(
            labels,
            lambda last, label: label if label in (GOOD, BAD) else last,
            initial=edge,
        )
    )[:-1]


def _promote_headings(blocks: list[Block], labels: list[str]) -> list[str]:
    """Relabel a short heading as good if the text it introduces is good."""
    next_labels = _forward_fill_labels(labels[::-1], BAD)[::-1]
    return [
        GOOD if block.is_heading and label == SHORT and next_label == GOOD else label
        for block, label, next_label in zip(blocks, labels, next_labels, strict=True)
    ]
