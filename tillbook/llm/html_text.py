"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block by length, link density and stop word density. The second pass resolves blocks that
are too short or have too few stop words to classify, using the nearest good or bad block on either side.

Markup is applied first. Blocks in boilerplate regions, such as menus, ads and comments, are always dropped. If the
markup identifies an article, blocks outside it are dropped, and its paragraphs are kept unless they are mostly links.
"""

import re
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.html_blocks import (
    BOILERPLATE_TAGS,
    HEADINGS,
    TEXT_TAGS,
    Block,
    Element,
    ContentMarker,
    Page,
)
from tillbook.llm.tasks import as_bytes, map_texts
from tillbook.llm.words import STOP_WORDS

# Headings that mark the end of an article and the start of a comments or related-content section.
_END_OF_CONTENT_PATTERN = re.compile(
    r"(?:\d+ |readers?'? |user )?(?:comments|replies|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
_LEGAL_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|\buses? cookies\b", re.IGNORECASE
)


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    AMBIGUOUS = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification.

    Lengths are in characters. Link density is a fraction of characters, and stop word density is a fraction of words.
    """

    short: int = 70
    long: int = 200
    min_stop_density: float = 0.15
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.7

    def classify(self, block: Block, in_article: bool) -> BlockLabel:
        length = len(block.text)
        if block.link_chars > length * (
            self.max_link_density_in_article if in_article else self.max_link_density
        ):
            return (
                BlockLabel.AMBIGUOUS
                if in_article and block.element.tag == "h1"
                else BlockLabel.BAD
            )
        is_paragraph = block.element.tag in TEXT_TAGS
        if (
            not (in_article and is_paragraph)
            and length < 2 * self.long
            and _LEGAL_NOTICE_PATTERN.search(block.text)
        ):
            return BlockLabel.BAD
        if length < self.short:
            return BlockLabel.AMBIGUOUS
        words = block.text.lower().split(" ")
        if sum(map(STOP_WORDS.__contains__, words)) >= self.min_stop_density * len(
            words
        ):
            return (
                BlockLabel.GOOD
                if length >= self.long or in_article
                else BlockLabel.NEAR_GOOD
            )
        return BlockLabel.AMBIGUOUS if in_article or is_paragraph else BlockLabel.BAD


def _build_region_mask(regions: list[Element], num_blocks: int) -> list[bool]:
    """Return a mask of the blocks that fall within any of `regions`."""
    depth_deltas = [0] * (num_blocks + 1)
    for region in regions:
        depth_deltas[region.first] += 1
        depth_deltas[region.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:num_blocks])]


def _sum_over_region(prefix_sums: list[int], region: Element) -> int:
    return prefix_sums[region.end] - prefix_sums[region.first]


def _build_boilerplate_mask(page: Page) -> list[bool]:
    """Return a mask of the boilerplate blocks.

    Forms and elements flagged only by attribute keywords are treated as layout wrappers, not boilerplate, if they
    contain the page title. Headings in an article's own header are also exempt.
    """
    blocks = page.blocks
    title_prefix_sums = [0, *accumulate(block.element.tag == "h1" for block in blocks)]
    excluded_regions = [
        region
        for region in page.regions
        if region.furniture and not region.header
        if region.tag in BOILERPLATE_TAGS - {"form"}
        or not _sum_over_region(title_prefix_sums, region)
    ]
    for index, block in enumerate(blocks):
        if block.element.tag in HEADINGS - {"h1"} and _END_OF_CONTENT_PATTERN.fullmatch(
            block.text
        ):
            excluded_regions.append(
                Element(
                    "section", None, 0, index, block.element.parent.end or len(blocks)
                )
            )
    header_mask = _build_region_mask(
        [region for region in page.regions if region.header], len(blocks)
    )
    article_mask = _build_region_mask(
        [region for region in page.regions if region.marker >= ContentMarker.MAIN],
        len(blocks),
    )
    return [
        excluded or in_header and not (in_article and block.element.tag in HEADINGS)
        for block, excluded, in_header, in_article in zip(
            blocks,
            _build_region_mask(excluded_regions, len(blocks)),
            header_mask,
            article_mask,
        )
    ]


def _build_article_mask(page: Page, boilerplate_mask: list[bool]) -> list[bool]:
    """Return a mask of the blocks in the article.

    Selects the regions with the strongest content marker that contain either a title and body text, or at least
    half of the page's body text.
    """
    candidates = [
        None if excluded else block
        for block, excluded in zip(page.blocks, boilerplate_mask)
    ]
    title_prefix_sums = [
        0,
        *accumulate(bool(block) and block.element.tag == "h1" for block in candidates),
    ]
    text_lengths = [
        len(b.text) - b.link_chars if b and b.element.tag not in HEADINGS else 0
        for b in candidates
    ]
    text_prefix_sums = [0, *accumulate(text_lengths)]
    for marker in (
        ContentMarker.ARTICLE,
        ContentMarker.MAIN,
        ContentMarker.NAMED_CONTENT,
        ContentMarker.HOLDS_TITLE,
    ):
        marked_regions = [
            region
            for region in page.regions
            if region.marker == marker and not region.furniture
        ]
        titled_regions = [
            region
            for region in marked_regions
            if _sum_over_region(title_prefix_sums, region)
            and _sum_over_region(text_prefix_sums, region)
        ]
        mask = _build_region_mask(titled_regions or marked_regions, len(text_lengths))
        has_most_text = (
            2
            * sum(length for length, in_region in zip(text_lengths, mask) if in_region)
            >= text_prefix_sums[-1]
        )
        if any(mask) and (
            has_most_text or titled_regions and marker > ContentMarker.HOLDS_TITLE
        ):
            return mask
    return [False] * len(text_lengths)


def _find_nearest_classified(
    labels: list[BlockLabel], indices: range
) -> dict[int, int | None]:
    """Map each block index to the nearest good or bad block that precedes it in `indices`, or to None."""
    nearest, last_classified = {}, None
    for index in indices:
        nearest[index] = last_classified
        if labels[index] in (BlockLabel.GOOD, BlockLabel.BAD):
            last_classified = index
    return nearest


def _filter_blocks_by_context(
    blocks: list[Block], labels: list[BlockLabel], in_article: bool
) -> list[Block]:
    """Run the second pass: keep good blocks, and resolve undecided blocks from their nearest classified neighbours."""
    prev_classified = _find_nearest_classified(labels, range(len(blocks)))
    next_classified = _find_nearest_classified(labels, range(len(blocks) - 1, -1, -1))

    def is_good_in_context(index: int) -> bool:
        element = blocks[index].element
        next_index = next_classified[index]
        neighbours = [i for i in (prev_classified[index], next_index) if i is not None]
        good_neighbours = [i for i in neighbours if labels[i] is BlockLabel.GOOD]
        if len(good_neighbours) == 2 or in_article and element.tag in ("h1", "article"):
            return True
        if element.tag in HEADINGS and (
            next_index == index + 1 or next_index in good_neighbours
        ):
            return next_index in good_neighbours
        if in_article and (element.tag in TEXT_TAGS or not neighbours):
            return True
        siblings = [
            blocks[i].element
            for i in good_neighbours
            if blocks[i].element.parent is element.parent
        ]
        return any(element.tag in (sibling.tag, *TEXT_TAGS) for sibling in siblings)

    return [
        block
        for index, (block, label) in enumerate(zip(blocks, labels))
        if label is BlockLabel.GOOD
        or label is not BlockLabel.BAD
        and is_good_in_context(index)
    ]


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page, one block per line."""
    page = Page(html)
    boilerplate_mask = _build_boilerplate_mask(page)
    article_mask = _build_article_mask(page, boilerplate_mask)
    if has_article := any(article_mask):
        prev_index = article_mask.index(True) - 1
        if (
            prev_index >= 0
            and page.blocks[prev_index].element.tag == "h1"
            and not page.blocks[prev_index].link_chars
        ):
            article_mask[prev_index] = True
        blocks = [
            block
            for block, excluded, in_article in zip(
                page.blocks, boilerplate_mask, article_mask
            )
            if in_article and not excluded
        ]
        labels = [rules.classify(block, True) for block in blocks]
    else:
        blocks = page.blocks
        labels = [
            BlockLabel.BAD if excluded else rules.classify(block, False)
            for block, excluded in zip(blocks, boilerplate_mask)
        ]
        if BlockLabel.GOOD not in labels:
            labels = [
                BlockLabel.GOOD if label is BlockLabel.NEAR_GOOD else label
                for label in labels
            ]
    return "\n".join(
        block.text for block in _filter_blocks_by_context(blocks, labels, has_article)
    )


def _extract_text_batch(rules: BlockRules, pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            extract_page_text(html.decode("utf-8-sig", "replace"), rules)
            for html in as_bytes(pages)
        ],
        pa.string(),
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the `html` column with a `text` column containing each page's main text. Requires no shuffle.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are joined
    with newlines in document order. A single `<br>` counts as whitespace, and two in a row end the block. Long or
    malformed pages are parsed in full. Null, empty and boilerplate-only pages produce an empty string. Other columns,
    including their nulls, and duplicate rows are preserved, except that an existing `text` column is overwritten.
    """
    return pages.withColumn(
        "text", map_texts(F.col("html"), partial(_extract_text_batch, rules), "string")
    ).drop("html")
