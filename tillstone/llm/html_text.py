"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, link density and stop-word density. The second
resolves ambiguous blocks using their nearest ``GOOD`` or ``BAD`` neighbours. The algorithm follows Pomikálek,
"Removing Boilerplate and Duplicate Content from Web Corpora" (2011), extended with hints from the markup.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    ElementRole,
    Region,
    split_blocks,
)
from tillstone.llm.tasks import apply_row_udf

# The most common function words in English, German, French, Spanish and Portuguese, in that order.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he his in is it its not of on or she that the their they
    this to was we were which will with you
    als auch auf aus das dem den der des die ein eine es für im ist mit nicht sich sie sind und von war zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui se sont sur un une
    al como con del el las lo los más no para pero por su sus una y
    ao com da do dos e em foi mais na não o os um uma é""".split()
)

_PROSE_TAGS = frozenset("blockquote dd dt figcaption li p pre td th".split())


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters; densities are ratios from 0 to 1."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.15
    max_link_density: float = 0.25
    max_link_density_in_article: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS


class BlockLocation(Enum):
    """A block's location in the page, inferred from the markup. ``FURNITURE`` means boilerplate."""

    ARTICLE = auto()
    UNMARKED = auto()
    FURNITURE = auto()


class Label(Enum):
    """``GOOD`` and ``BAD`` are final. ``NEAR_GOOD`` (likely prose) and ``UNSURE`` (no signal) depend on context."""

    GOOD = auto()
    NEAR_GOOD = auto()
    UNSURE = auto()
    BAD = auto()


def _coverage_mask(regions: Iterable[Region], num_blocks: int) -> list[bool]:
    deltas = [0] * (num_blocks + 1)
    for region in regions:
        deltas[region.start] += 1
        deltas[region.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


def _make_region_sum(values: Iterable[float]):
    """Return a function that sums per-block values over a region."""
    prefix_sums = [0, *accumulate(values)]
    return lambda region: prefix_sums[region.end] - prefix_sums[region.start]


def _find_innermost_regions(regions: Sequence[Region]) -> list[Region]:
    """Return the regions that contain no other region. The input must be in closing order."""
    previous_starts = [-1, *(region.start for region in regions)]
    return [
        region
        for region, previous_start in zip(regions, previous_starts)
        if previous_start < region.start
    ]


def locate_blocks(
    blocks: Sequence[Block], regions: Sequence[Region]
) -> list[BlockLocation]:
    """Return the location of each block, ignoring implausible markup hints.

    A boilerplate region containing the title and most of the text is treated as a page wrapper, as is a sidebar
    containing most of the text. Articles with neither the title nor a significant fraction of the text are treated
    as teasers. For nested articles, the innermost one with a title and a body is used, and the outer article's
    other sections are boilerplate. All remaining blocks outside the article are unmarked.
    """
    num_blocks = len(blocks)
    sizes = [len(block.text) * (1 - block.link_density) for block in blocks]
    region_size = _make_region_sum(sizes)
    count_titles = _make_region_sum(block.tag == "h1" for block in blocks)
    half_size = sum(sizes) / 2
    regions_by_role = {
        role: [region for region in regions if region.marking is role]
        for role in ElementRole
    }
    boilerplate = [
        region
        for region in regions_by_role[ElementRole.FURNITURE]
        if not (count_titles(region) and region_size(region) > half_size)
    ]
    sidebars = [
        region
        for region in regions_by_role[ElementRole.SIDEBAR]
        if region_size(region) <= half_size
    ]
    in_boilerplate = _coverage_mask(boilerplate + sidebars, num_blocks)
    count_content_titles = _make_region_sum(
        block.tag == "h1" and not is_boilerplate
        for block, is_boilerplate in zip(blocks, in_boilerplate)
    )
    titled_articles = [
        region
        for region in regions_by_role[ElementRole.ARTICLE]
        if 0 < count_content_titles(region) < region.end - region.start
    ]
    in_article = _coverage_mask(
        _find_innermost_regions(titled_articles)
        or regions_by_role[ElementRole.ARTICLE],
        num_blocks,
    )
    in_header = _coverage_mask(regions_by_role[ElementRole.HEADER], num_blocks)
    content_indices = [
        index
        for index, block in enumerate(blocks)
        if not in_boilerplate[index]
        and (not in_header[index] or (in_article[index] and block.tag in HEADING_TAGS))
    ]
    article_indices = [index for index in content_indices if in_article[index]]
    has_title = any(blocks[index].tag == "h1" for index in article_indices)
    if (
        has_title
        or sum(sizes[index] for index in article_indices)
        > sum(sizes[index] for index in content_indices) / 4
    ):
        in_titled_article = _coverage_mask(titled_articles, num_blocks)
        count_article_blocks = _make_region_sum(in_article)
        in_other_section = _coverage_mask(
            (
                region
                for region in regions_by_role[ElementRole.SECTION]
                if not count_article_blocks(region)
            ),
            num_blocks,
        )
        locations = {
            index: BlockLocation.UNMARKED
            for index in content_indices
            if not (in_titled_article[index] and in_other_section[index])
        }
        locations |= dict.fromkeys(article_indices, BlockLocation.ARTICLE)
    else:
        locations = dict.fromkeys(content_indices, BlockLocation.UNMARKED)
    return [
        locations.get(index, BlockLocation.FURNITURE) for index in range(num_blocks)
    ]


def classify_block(block: Block, location: BlockLocation, rules: BlockRules) -> Label:
    """Label a block from its own features, without considering its neighbours (first pass)."""
    in_article = location is BlockLocation.ARTICLE
    max_link_density = (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    )
    if location is BlockLocation.FURNITURE or (
        block.link_density > max_link_density and not (in_article and block.tag == "h1")
    ):
        return Label.BAD
    if len(block.text) < rules.short_length:
        return Label.UNSURE
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return Label.GOOD
    if stop_density >= rules.low_stop_density:
        return Label.NEAR_GOOD
    # Few stop words need not mean boilerplate: code, tables and unsupported languages also lack them.
    return (
        Label.UNSURE
        if in_article or block.tag in _PROSE_TAGS | HEADING_TAGS
        else Label.BAD
    )


def _find_preceding_labels(
    labels: Iterable[Label], depths: Iterable[int], boundary_label: Label
) -> list[tuple[Label, float]]:
    """Return each block's nearest preceding ``GOOD`` or ``BAD`` label and the number of ancestors the two blocks share."""
    preceding = []
    nearest_label = boundary_label
    shared_depth = 0
    for label, depth in zip(labels, depths):
        shared_depth = min(shared_depth, depth)
        preceding.append((nearest_label, shared_depth))
        if label in (Label.GOOD, Label.BAD):
            nearest_label, shared_depth = label, float("inf")
    return preceding


def classify_by_context(
    blocks: Sequence[Block], labels: Sequence[Label], boundary_label: Label
) -> list[bool]:
    """Return whether to keep each block (second pass). ``boundary_label`` is assumed beyond both ends of the sequence.

    When the neighbouring labels differ, a heading takes the following label. Other blocks are kept if they look like
    prose or are inside an article, and otherwise take the label of the closer neighbour in the element tree.
    """
    depths = [block.shared_depth for block in blocks]
    preceding = _find_preceding_labels(labels, depths, boundary_label)
    following = _find_preceding_labels(
        reversed(labels), [0, *reversed(depths)], boundary_label
    )[::-1]

    def should_keep(
        block: Block,
        label: Label,
        before: tuple[Label, float],
        after: tuple[Label, float],
    ) -> bool:
        if label in (Label.GOOD, Label.BAD):
            return label is Label.GOOD
        if block.tag == "h1" and boundary_label is Label.GOOD:
            return True
        if before[0] is after[0] or block.tag in HEADING_TAGS:
            return after[0] is Label.GOOD
        depth_by_label = dict([before, after])
        depth_margin = depth_by_label[Label.GOOD] - depth_by_label[Label.BAD]
        return (
            boundary_label is Label.GOOD
            or depth_margin > 0
            or (
                depth_margin == 0
                and (label is Label.NEAR_GOOD or block.tag in _PROSE_TAGS)
            )
        )

    return list(map(should_keep, blocks, labels, preceding, following))


def main_text(html: str | None, rules: BlockRules = BlockRules()) -> str:
    """Return the main content blocks of a page, separated by blank lines."""
    blocks, regions = split_blocks(html or "")
    locations = locate_blocks(blocks, regions)
    labels = [
        classify_block(block, location, rules)
        for block, location in zip(blocks, locations)
    ]
    article_indices = [
        index
        for index, location in enumerate(locations)
        if location is BlockLocation.ARTICLE
    ]
    # Classify article blocks separately so that an inline advert does not affect adjacent paragraphs.
    article_blocks = [blocks[index] for index in article_indices]
    article_labels = [labels[index] for index in article_indices]
    if Label.GOOD not in article_labels:
        _promote_longest(article_blocks, article_labels)
    # Mask the article so that surrounding blocks can only inherit GOOD from prose outside it.
    labels = [
        Label.BAD if location is BlockLocation.ARTICLE else label
        for label, location in zip(labels, locations)
    ]
    if Label.GOOD not in labels and _count_candidate_chars(
        blocks, labels, rules
    ) >= sum(len(block.text) for block in article_blocks):
        _promote_longest(blocks, labels)
    keep_by_index = dict(enumerate(classify_by_context(blocks, labels, Label.BAD)))
    keep_by_index.update(
        zip(
            article_indices,
            classify_by_context(article_blocks, article_labels, Label.GOOD),
        )
    )
    return "\n\n".join(
        block.text for index, block in enumerate(blocks) if keep_by_index[index]
    )


def _count_candidate_chars(
    blocks: Sequence[Block], labels: Sequence[Label], rules: BlockRules
) -> int:
    """Return the total length of the blocks that are neither short nor labelled ``BAD``."""
    lengths = (
        len(block.text)
        for block, label in zip(blocks, labels)
        if label is not Label.BAD
    )
    return sum(length for length in lengths if length >= rules.short_length)


def _promote_longest(blocks: Sequence[Block], labels: list[Label]) -> None:
    """Relabel the longest candidate paragraph ``GOOD`` in place, to seed the second pass when there is no long prose."""
    candidate_indices = [
        index
        for index, label in enumerate(labels)
        if label is Label.NEAR_GOOD
        or (label is Label.UNSURE and blocks[index].tag == "p")
    ]
    if candidate_indices:
        labels[max(candidate_indices, key=lambda index: len(blocks[index].text))] = (
            Label.GOOD
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main ``text`` from the full ``html`` column and add its length in code points as ``n_chars``.

    Rows are processed independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    Null, empty or boilerplate-only HTML produces an empty string. Existing ``text`` and ``n_chars`` columns are
    overwritten; all other columns pass through unchanged, including nulls.
    """
    text = apply_row_udf(partial(main_text, rules=rules), "string", "html")
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
