"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line's text-to-tag ratio is smoothed over adjacent lines, and 2-means clustering finds the threshold for
classifying a line as content. The container where those lines are concentrated is selected as the content region, so
an article's short lines are retained too.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from linkrank.llm.batches import sizes_to_offsets, make_row_udf
from linkrank.llm.frames import text_or_empty
from linkrank.llm.html_lines import PARAGRAPH_TAGS, Line, Region, parse_page

_SIGMA = 1.0
_GAUSSIAN_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / _SIGMA) ** 2)

# Fraction of a container's score that propagates to its parent.
_CHILD_SCORE_WEIGHT = 0.55
_HEADLINE_BONUS = 4.0

# Block tags that do not indicate what kind of text they contain.
_GENERIC_CONTAINER_TAGS = frozenset(["", "body", "center", "div", "main", "section"])


class _Candidate(NamedTuple):
    score: float
    content: int
    region: Region


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column containing the article extracted from ``html``, with one line per block.

    The text is empty if the HTML is null or has no article. Rows are processed independently, so duplicate rows and
    nulls in other columns pass through.
    """
    return pages.withColumn(
        "text",
        make_row_udf(_main_text_from_bytes, "string")(
            text_or_empty("html").cast("binary")
        ),
    )


def main_text(html: str) -> str:
    """Return the main text of a page, with character references decoded and whitespace collapsed within each block."""
    lines, regions = parse_page(html)
    if not lines:
        return ""
    char_counts = np.array([line.n_plain for line in lines])
    ratios = np.log1p(char_counts / np.array([max(line.n_tags, 1) for line in lines]))
    smoothed = np.convolve(
        np.pad(ratios, len(_GAUSSIAN_KERNEL) // 2, "edge"),
        _GAUSSIAN_KERNEL / _GAUSSIAN_KERNEL.sum(),
        "valid",
    )
    # Smoothing may boost a short line among long ones, but must not penalize an isolated paragraph between menus.
    is_dense = np.maximum(smoothed, ratios) >= _otsu_threshold(smoothed)
    is_headline = [_is_headline(line) for line in lines]
    region = _find_content_region(
        regions, char_counts * (is_dense | is_headline), is_headline
    )
    span = slice(region.first, region.stop)
    content_lines = (
        lines[span]
        if region.tag == "article"
        else _trim_boilerplate(lines[span], is_dense[span])
    )
    return "\n".join(
        line.text for line in content_lines if line.text and not _is_menu(line)
    )


def _main_text_from_bytes(html: bytes) -> str:
    return main_text(html.decode("utf-8-sig", "replace"))


def _otsu_threshold(values: np.ndarray) -> float:
    """Return the smallest value of the upper cluster in the two-way split that minimizes within-cluster variance."""
    sorted_values = np.sort(np.append(values, 0))
    n_low = np.arange(1, len(sorted_values))
    prefix_sums = np.cumsum(sorted_values)
    separation = (
        prefix_sums[:-1] * len(sorted_values) - prefix_sums[-1] * n_low
    ) ** 2 / (n_low * (len(sorted_values) - n_low))
    return sorted_values[separation.argmax() + 1]


def _find_content_region(
    regions: list[Region], content_lengths: np.ndarray, is_headline: list[bool]
) -> Region:
    """Return the container with the highest depth-weighted content score, or its enclosing ``<article>``.

    An article's paragraphs are siblings, while comments and teasers are individually nested and therefore score lower.
    The innermost container of each headline is preferred. An ``<article>`` only expands the region selected by score.
    """
    content_offsets = sizes_to_offsets(content_lengths).tolist()
    if not (candidates := _score_candidates(regions, content_offsets)):
        return regions[-1]
    best = _extend_over_siblings(
        max(candidates + _boost_headline_candidates(candidates, is_headline)),
        candidates,
        content_offsets,
    )
    enclosing = [
        best,
        *(
            region
            for region in regions
            if region.first <= best.first and best.stop <= region.stop
        ),
    ]
    return max(
        enclosing, key=lambda region: (region.tag == "article", region.n_lines > 1)
    )


def _score_candidates(
    regions: list[Region], content_offsets: list[int]
) -> list[_Candidate]:
    """Score regions with content, bottom-up. ``content_offsets`` is the cumulative content length before each line."""
    stack, candidates = [], []
    for region in regions:
        reversed_children = []
        while (
            stack
            and stack[-1].region.depth > region.depth
            and stack[-1].region.first >= region.first
        ):
            reversed_children.append(stack.pop())
        if (
            content_length := content_offsets[region.stop]
            - content_offsets[region.first]
        ):
            direct_score = content_length - sum(
                child.content for child in reversed_children
            )
            child_score = _aggregate_child_scores(reversed_children)
            # If the region's direct text outweighs its children, exclude the trailing <div> children.
            end_offset = content_offsets[region.stop]
            for child in (
                reversed_children
                if direct_score > child_score and region.tag != "article"
                else ()
            ):
                if (
                    child.region.tag == "div"
                    and content_offsets[child.region.first] + child.content
                    == end_offset
                ):
                    region = region._replace(stop=child.region.first)
                    end_offset = end_offset - child.content
            stack.append(_Candidate(direct_score + child_score, content_length, region))
            candidates.append(stack[-1])
    return candidates


def _boost_headline_candidates(
    candidates: list[_Candidate], is_headline: list[bool]
) -> list[_Candidate]:
    """Return the innermost multi-line container of each headline, with its score boosted.

    All headlines are considered because the first one may belong to a teaser.
    """
    headline_offsets = sizes_to_offsets(is_headline).tolist()
    boosted = []
    for score, content_length, region in candidates:
        is_innermost = not boosted or boosted[-1].region.stop <= region.first
        if (
            is_innermost
            and region.n_lines > 1
            and headline_offsets[region.stop] > headline_offsets[region.first]
        ):
            boosted.append(_Candidate(score * _HEADLINE_BONUS, content_length, region))
    return boosted


def _aggregate_child_scores(children: list[_Candidate]) -> float:
    """Sum child scores, discounted unless the children form one text (all single lines or all matching sections)."""
    regions = [child.region for child in children]
    all_single_lines = all(region.n_lines == 1 for region in regions)
    all_sections = len(regions) > 1 and all(
        _are_matching_sections(regions[0], region) for region in regions
    )
    return sum(child.score for child in children) * (
        1.0 if all_single_lines or all_sections else _CHILD_SCORE_WEIGHT
    )


def _extend_over_siblings(
    best: _Candidate, candidates: list[_Candidate], content_offsets: list[int]
) -> Region:
    """Extend a region over siblings that continue its text: matching sections, or the body after an introduction."""
    region = best.region
    for score, content_length, other in candidates:
        is_later_sibling = other.depth == region.depth and other.first >= region.stop
        # If the introduction is an <article>, the body must be an <article> too.
        is_body = score >= content_length > best.content and (
            region.tag != "article" or other.tag == "article"
        )
        if (
            is_later_sibling
            and content_offsets[other.first] == content_offsets[region.stop]
            and (is_body or _are_matching_sections(region, other))
        ):
            region = region._replace(stop=other.stop)
    return region


def _are_matching_sections(left: Region, right: Region) -> bool:
    is_class_match = (
        left.classes == right.classes != "" and min(left.n_lines, right.n_lines) > 2
    )
    return left.tag == right.tag and (left.tag == "section" or is_class_match)


def _trim_boilerplate(lines: list[Line], is_dense: np.ndarray) -> list[Line]:
    """Trim surrounding boilerplate: sparse lines, generic container text around paragraphs, and pre-headline lines."""
    char_offsets = sizes_to_offsets([line.n_plain for line in lines])
    is_mostly_generic = (
        2 * sum(line.n_plain for line in lines if line.block in _GENERIC_CONTAINER_TAGS)
        > char_offsets[-1]
    )
    content_indices = [
        i
        for i, line in enumerate(lines)
        if line.n_plain
        and (
            line.block not in _GENERIC_CONTAINER_TAGS
            or (is_mostly_generic and is_dense[i])
        )
    ]
    headline_indices = [
        i
        for i in content_indices
        if _is_headline(lines[i]) and 2 * char_offsets[i] < char_offsets[-1]
    ]
    return (
        lines[(headline_indices or content_indices)[0] : content_indices[-1] + 1]
        if content_indices
        else []
    )


def _is_headline(line: Line) -> bool:
    return line.block == "h1" and line.n_plain > 0


def _is_menu(line: Line) -> bool:
    return line.block not in PARAGRAPH_TAGS and 3 * line.n_plain < len(line.text)
