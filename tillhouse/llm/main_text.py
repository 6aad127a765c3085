"""Extract the main text of web pages using tag-path ratios.

Article paragraphs share a tag path with a high ratio of text and punctuation per parent element. Navigation menus have
little of either, while comments and teasers spread theirs over many parent elements. Based on Wu, Li, Hu and Wu,
"Web news extraction via path ratios", 2013. Pages are processed independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import make_rowwise_arrow_udf
from tillhouse.llm.html_blocks import (
    ARTICLE_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    REGION_TAGS,
    TextBlock,
    TagPath,
    parse_blocks,
)

PUNCTUATION = re.compile("[,.;:!?、。，；：！？،؟।]")
# A path whose link density exceeds this value is treated as a navigation menu.
MAX_LINK_SHARE = 0.5
# Multiplier applied to a region's score for each article cue.
CUE_BOOST = 4.0


def extract_main_text(pages: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Extract the article from ``html`` into ``text``, with blocks in page order and whitespace collapsed.

    A path counts as content if its fused score is at least ``threshold`` times the page's highest score. Null or empty
    HTML and boilerplate-only pages yield an empty string. Malformed markup and pages of any length are parsed in full.
    All rows are returned, including duplicates. An existing ``text`` column is replaced; other columns are preserved.
    """
    extract_udf = make_rowwise_arrow_udf(
        partial(main_text, threshold=threshold), "string"
    )
    return pages.withColumn(
        "text", extract_udf(F.make_valid_utf8(F.coalesce("html", F.lit(""))))
    )


def main_text(html: str, threshold: float = 0.6) -> str:
    """Extract the article text from a single page."""
    paths, blocks = parse_blocks(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    blocks = _remove_boilerplate_blocks(paths, blocks)
    if not blocks:
        return ""
    regions = _assign_regions(paths, blocks)
    scores = _compute_fused_scores(paths, blocks, regions)
    min_score = threshold * max(scores.values())
    selected_indices = [
        index
        for index, block in enumerate(blocks)
        if scores[regions[block.path]] >= min_score
    ]
    return " ".join(
        block.text
        for block in _remove_inset_blocks(
            _add_title_and_enclosed_blocks(blocks, selected_indices, regions)
        )
    )


def _remove_boilerplate_blocks(
    paths: list[TagPath], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Drop blocks with links on link-heavy paths, and all blocks on paths marked up as boilerplate."""
    chars, link_chars = Counter(), Counter()
    for block in blocks:
        chars[block.path] += len(block.text)
        link_chars[block.path] += block.link_chars
    subtree_chars = _sum_subtrees(paths, chars)
    subtree_titles = _sum_subtrees(
        paths, Counter(path for path in paths if path.tag in ("h1", "main"))
    )

    boilerplate_paths, article_paths = set(), set()
    for path in paths[1:]:
        # A name like ``main-header`` refers to the site, whereas ``post-header`` refers to an article.
        if (
            path.parent in article_paths
            or path.tag in ARTICLE_WORDS
            or path.words & (ARTICLE_WORDS - {"main"})
        ):
            article_paths.add(path)
        markers = {path.tag} & BOILERPLATE_TAGS | path.words & BOILERPLATE_WORDS
        is_article_header = markers == {"header"} and path in article_paths
        is_wrapper_candidate = (
            path.tag in ("div", "form", "main") and subtree_titles[path]
        )
        is_page_wrapper = (
            is_wrapper_candidate and subtree_chars[path] > subtree_chars[paths[0]] / 2
        )
        if path.parent in boilerplate_paths or (
            markers and not (is_article_header or is_page_wrapper)
        ):
            boilerplate_paths.add(path)
    menu_paths = {
        path for path in chars if link_chars[path] > MAX_LINK_SHARE * chars[path]
    }
    menu_paths -= {path for path in article_paths if path.tag == "h1"}
    return [
        block
        for block in blocks
        if block.path not in boilerplate_paths
        and not (block.link_chars and block.path in menu_paths)
    ]


def _assign_regions(
    paths: list[TagPath], blocks: list[TextBlock]
) -> dict[TagPath, TagPath]:
    """Map each path to its enclosing article, falling back to the nearest single element containing all its text."""
    subtree_blocks = _sum_subtrees(paths, Counter(block.path for block in blocks))
    regions = {paths[0]: paths[0]}
    for path in paths[1:]:
        parent_region = regions[path.parent]
        is_standalone = (
            path.tag in REGION_TAGS
            and path.elements == 1
            and parent_region.tag != "article"
        )
        is_paragraph = (
            path.is_numbered
            and subtree_blocks[path] == 1
            and parent_region is not paths[0]
        )
        regions[path] = (
            path
            if path.tag == "article" or (is_standalone and not is_paragraph)
            else parent_region
        )
    return regions


def _compute_fused_scores(
    paths: list[TagPath], blocks: list[TextBlock], regions: dict[TagPath, TagPath]
) -> dict[TagPath, float]:
    """Compute one fused score per region, shared by all of its paths.

    Each path has a text ratio and a punctuation ratio, both decreasing with its number of parent elements. The ratios
    are smoothed by pooling within each region, so headings and lists benefit from the surrounding paragraphs.
    """
    text_ratio = Counter()
    punctuation_ratio = Counter()
    for block in blocks:
        weight = 1 / math.sqrt((block.path.parent or block.path).elements)
        text_ratio[regions[block.path]] += weight * (len(block.text) - block.link_chars)
        punctuation_ratio[regions[block.path]] += weight * len(
            PUNCTUATION.findall(block.text)
        )

    cue_scores = _score_article_cues(paths, blocks, regions)
    fused_scores = {
        region: ratio * math.log(math.e + punctuation_ratio[region])
        for region, ratio in text_ratio.items()
    }
    return {
        region: score * CUE_BOOST ** cue_scores[region]
        for region, score in fused_scores.items()
    }


def _score_article_cues(
    paths: list[TagPath], blocks: list[TextBlock], regions: dict[TagPath, TagPath]
) -> Counter:
    """Score each region: 1 if marked up as an article or 0.5 if nested in one, plus 1 if the title introduces it."""
    cue_scores = Counter()
    for path in paths:
        cue_scores[path] = (
            1
            if {path.tag, *path.words} & ARTICLE_WORDS
            else min(cue_scores[path.parent], 0.5)
        )
    region_pairs = (
        [regions[block.path] for block in blocks[index : index + 2]]
        for index in _find_title_positions(blocks[:-1])
    )
    return cue_scores + Counter(
        {body for heading, body in region_pairs if _is_heading_for(heading, body)}
    )


def _find_title_positions(blocks: list[TextBlock]) -> list[int]:
    """Return the indices of the ``h1`` blocks, falling back to ``h2`` if there are none."""
    tags = [block.path.tag for block in blocks]
    title_tag = "h1" if "h1" in tags else "h2"
    return [index for index, tag in enumerate(tags) if tag == title_tag]


def _add_title_and_enclosed_blocks(
    blocks: list[TextBlock],
    selected_indices: list[int],
    regions: dict[TagPath, TagPath],
) -> list[TextBlock]:
    """Extend the selected blocks with the preceding title and any structured text between them, in page order."""
    first, last = selected_indices[0], selected_indices[-1]
    content_regions = {regions[blocks[index].path] for index in selected_indices}
    title_indices = _find_title_positions(blocks[: first + 1])
    if title_indices and _is_heading_for(
        heading := regions[blocks[title_indices[-1]].path], regions[blocks[first].path]
    ):
        # A heading directly under the page body may be the site title, so include it only if adjacent to the content.
        if heading.parent is not None or title_indices[-1] == first - 1:
            first = title_indices[-1]
            content_regions.add(heading)
    for path, region in regions.items():
        if path.parent is not None and regions[path.parent] in content_regions:
            content_regions.add(region)
    return [
        block
        for block in blocks[first : last + 1]
        if regions[block.path] in content_regions
    ]


def _remove_inset_blocks(blocks: list[TextBlock]) -> list[TextBlock]:
    """Drop standalone ``div`` text as insets when ``p`` text dominates; otherwise treat the divs as paragraphs."""
    paragraphs = [block for block in blocks if block.path.tag == "p"]
    div_paths = {block.path for block in blocks if block.path.tag == "div"} - {
        block.path.parent for block in paragraphs
    }
    div_chars = sum(len(block.text) for block in blocks if block.path in div_paths)
    if 2 * div_chars >= sum(len(block.text) for block in paragraphs):
        return blocks
    return [block for block in blocks if block.path not in div_paths]


def _is_heading_for(heading: TagPath, body: TagPath) -> bool:
    """Check whether the heading region is the body region, its parent, or a sibling under a non-root parent."""
    is_sibling = (
        heading.parent is body.parent
        and body.parent is not None
        and body.parent.parent is not None
    )
    return heading in (body, body.parent) or is_sibling


def _sum_subtrees(paths: list[TagPath], counts: Counter) -> Counter:
    """Sum ``counts`` over each path and its descendants."""
    totals = counts.copy()
    for path in reversed(paths[1:]):
        totals[path.parent] += totals[path]
    return totals
