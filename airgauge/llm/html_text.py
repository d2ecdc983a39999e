"""Extract the main text of web pages using line-block text density.

After markup is stripped, line lengths are summed over a sliding window. The article starts where the sum rises
sharply and ends where it drops to zero. Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import Counter
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgauge.llm.html_lines import Element, Line, extract_content_lines

# Score multiplier, applied once if a region follows a headline and again if it is inside an ``article`` element.
_MARKED_WEIGHT = 8

_COMMENTS_HEADING_RE = re.compile(
    r"(?i)(\d+ )?((reader |user )?comments?|responses|replies|kommentare|commentaires|comentarios"
    r"|leave a (reply|comment))( \(\d+\))?:?"
)
# Distinguishes a comment section heading from a section title within the article.
_COMMENT_COUNT_OR_PROMPT_RE = re.compile(r"(?i)\d|leave")
_SUBHEADING_TAGS = ("h2", "h3", "h4", "h5")


class _TextRegion(NamedTuple):
    """A run of nonzero window sums, with its line indices (``places``) and maximum sum (``peak``)."""

    places: range
    peak: int


def _find_text_regions(lines: list[Line], window: int) -> list[_TextRegion]:
    """Split lines into text regions, ignoring blank lines within a container or ``article``, such as those from ads."""
    steps = [window]
    for prev_line, line in pairwise(lines):
        same_container = (line.element.article or line.element.box) is (
            prev_line.element.article or prev_line.element.box
        )
        steps.append(1 if same_container else 1 + min(line.blanks_before, window))
    positions = np.cumsum(steps)
    lengths = np.zeros(positions[-1] + window + 1, np.int64)
    lengths[positions] = [line.length for line in lines]
    sums = np.convolve(lengths, np.ones(window, np.int64), "valid")
    edges = np.flatnonzero(np.diff(sums > 0)).reshape(-1, 2) + 1
    return [
        _TextRegion(range(*np.searchsorted(positions, edge)), sums[slice(*edge)].max())
        for edge in edges
    ]


def _find_preceding_headline(
    lines: list[Line], line_idx: int, max_distance: int
) -> Line | None:
    """Return the nearest headline before ``line_idx`` if it is fewer than ``max_distance`` characters away."""
    for idx in range(line_idx - 1, -1, -1):
        if lines[idx].element.in_headline:
            return lines[idx]
        if (max_distance := max_distance - lines[idx].length) <= 0:
            break
    return None


def _make_layout_predicate(body: list[Line]) -> Callable[[Element], bool]:
    """Build a predicate that matches elements with the same article, container or layout as most of ``body``."""
    chars_by_container = Counter()
    for line in body:
        chars_by_container[line.element.box] += line.length
    main_container = max(
        chars_by_container,
        key=lambda container: (
            container.article is not None,
            chars_by_container[container],
        ),
    )
    if main_container.article:
        return lambda element: element.article is main_container.article
    match_similar = (
        main_container.names
        or main_container.tag == "section"
        or [line.element.block for line in body] == [main_container]
    )
    return lambda element: element.box is main_container or (
        match_similar
        and main_container.tag != "td"
        and element.kind == main_container.kind
    )


def _is_comments_heading(line: Line) -> bool:
    return line.element.block.tag in (*_SUBHEADING_TAGS, "div") and bool(
        _COMMENTS_HEADING_RE.fullmatch(line.text)
    )


def _layout_key(line: Line) -> tuple[int, bool]:
    """Return a key that groups lines by container layout. Sibling sections share a key regardless of class or id."""
    container = line.element.box
    return (
        (container.parent.kind, True)
        if container.tag == "section"
        else (container.kind, False)
    )


def _drop_comment_section(lines: list[Line], min_chars: int) -> list[Line]:
    """Truncate at a comments heading that follows ``min_chars`` of body text, if the body layout does not resume.

    A final heading with a comment count or reply prompt ends the article regardless of layout. Neither it nor a plain
    ``div`` does so if the preceding text may be only the lead paragraph. If the article continues, comment counts are
    dropped and section titles are kept.
    """
    heading_indices = {
        idx for idx, line in enumerate(lines) if _is_comments_heading(line)
    }
    if not heading_indices:
        return lines
    content_lines = [
        (idx, line) for idx, line in enumerate(lines) if idx not in heading_indices
    ]
    last_idx_by_layout = {_layout_key(line): idx for idx, line in content_lines}
    last_idx_by_layout_tag = {
        (_layout_key(line), line.element.block.tag): idx for idx, line in content_lines
    }
    total_chars = sum(line.length for _, line in content_lines)
    article_lines = []
    body_chars = 0
    long_line_count = 0
    layout_end_idx = 0
    for idx, line in enumerate(lines):
        if idx in heading_indices:
            tag, is_count_or_prompt = line.element.block.tag, bool(
                _COMMENT_COUNT_OR_PROMPT_RE.search(line.text)
            )
            is_heading = tag != "div"
            past_lead = long_line_count > 1 or 2 * body_chars >= total_chars
            peer_indices = (
                last_idx_by_layout_tag.get((_layout_key(line), peer), 0)
                for peer in _SUBHEADING_TAGS
                if peer <= tag
            )
            layout_ends = layout_end_idx < idx and (is_heading or past_lead)
            if body_chars >= min_chars and (
                layout_ends
                or (
                    is_heading
                    and is_count_or_prompt
                    and past_lead
                    and max(peer_indices) < idx
                )
            ):
                break
            if is_count_or_prompt or not is_heading or idx == len(lines) - 1:
                continue
        else:
            layout_end_idx = max(layout_end_idx, last_idx_by_layout[_layout_key(line)])
            if not line.element.in_headline:
                body_chars = body_chars + line.length
                long_line_count = long_line_count + (line.length >= min_chars)
        article_lines.append(line)
    return article_lines


def _restore_link_lines(lines: list[Line], links: list[Line]) -> list[Line]:
    """Restore ``links`` that fall between body lines or are paragraphs in a body container within an ``article``."""
    body = [line for line in lines if not line.element.in_headline]
    if not body:
        return lines
    containers = {line.element.box for line in body if line.element.article}

    def is_article_link(link: Line) -> bool:
        is_paragraph = link.element.block.tag == "p" and link.element.box in containers
        return is_paragraph or body[0].number < link.number < body[-1].number

    return sorted(
        [*lines, *filter(is_article_link, links)], key=lambda line: line.number
    )


def _drop_interstitial_text(lines: list[Line]) -> list[Line]:
    """Drop bare text from ``div`` containers that have no paragraphs, if most of the text is in paragraphs."""
    paragraphs = [line for line in lines if line.element.block.tag == "p"]
    if 2 * sum(line.length for line in paragraphs) <= sum(
        line.length for line in lines
    ):
        return lines
    containers = {line.element.box for line in paragraphs}
    return [
        line
        for line in lines
        if line.element.block.tag != "div" or line.element.box in containers
    ]


def extract_article_text(html: str, window: int = 3, min_chars: int = 80) -> str:
    """Extract the article text from a single page. See :func:`extract_main_text`."""
    all_lines = list(extract_content_lines(html))
    lines = [line for line in all_lines if not line.mostly_links]
    if not lines:
        return ""
    if any(line.element.in_main for line in lines):
        lines = [
            line for line in lines if line.element.in_main or line.element.in_headline
        ]

    def get_body_indices(region: _TextRegion) -> list[int]:
        return [idx for idx in region.places if not lines[idx].element.in_headline] or [
            region.places[0]
        ]

    def score_region(region: _TextRegion) -> tuple[bool, bool, int]:
        body_indices = get_body_indices(region)
        lines_in_articles = [
            lines[idx] for idx in region.places if lines[idx].element.article
        ]
        marker_count = bool(lines_in_articles) + any(
            _find_preceding_headline(lines, idx, min_chars)
            for idx in body_indices[:window]
        )
        weighted_length = (
            sum(lines[idx].length for idx in body_indices)
            * _MARKED_WEIGHT**marker_count
        )
        return (
            any(line.element.in_headline for line in lines_in_articles),
            marker_count > 0 or region.peak >= min_chars,
            weighted_length,
        )

    regions = _find_text_regions(lines, window)
    matches_layout = _make_layout_predicate(
        [lines[idx] for idx in get_body_indices(max(regions, key=score_region))]
    )
    matched_indices = [
        idx for idx, line in enumerate(lines) if matches_layout(line.element)
    ]
    matched_ranges = (
        indices
        for indices, _ in regions
        if any(matches_layout(lines[idx].element) for idx in indices)
    )
    article = [
        lines[idx]
        for indices in matched_ranges
        for idx in indices
        if matched_indices[0] <= idx <= matched_indices[-1]
    ]
    if not any(line.element.in_headline for line in article) and (
        headline := _find_preceding_headline(lines, matched_indices[0], min_chars)
    ):
        article.insert(0, headline)
    links = [
        line for line in all_lines if line.mostly_links and matches_layout(line.element)
    ]
    article = _restore_link_lines(_drop_comment_section(article, min_chars), links)
    return "\n".join(line.text for line in _drop_interstitial_text(article))


def extract_main_text(
    pages: DataFrame, window: int = 3, min_chars: int = 80
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length ``n_chars`` for each row of ``pages``.

    Line lengths are summed over ``window`` lines, and a region is dense if any sum reaches ``min_chars``. The dense
    region with the most text is selected, with extra weight for a headline or ``article`` element. The article
    continues across a gap if a later region has the same layout. If no region is dense, the longest is used.
    Link-heavy blocks are ignored when locating the article, but those among its paragraphs are kept.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null, empty and text-free pages produce an empty string. There is no limit on page length or nesting depth. Null
    ids and duplicate rows are preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """

    @F.pandas_udf("string")
    def extract_article_udf(html: pd.Series) -> pd.Series:
        return pd.Series(
            [extract_article_text(page, window, min_chars) for page in html.fillna("")],
            dtype=object,
        )

    texts = pages.select(
        "page_id",
        "url",
        extract_article_udf(F.col("html").cast("string")).alias("text"),
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
