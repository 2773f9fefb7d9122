"""Select a page's main content lines by text-to-tag ratio.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010): the ratios are
smoothed and clustered into high and low density. Elements are then scored by their high-density
lines to locate the article container, so that its headings and short paragraphs are also kept.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from meterlake.llm.html.lines import ARTICLE_ROLES, Element, ElementKind, Line

_RADIUS = 3
_GAUSSIAN = np.exp(-0.5 * np.arange(-_RADIUS, _RADIUS + 1) ** 2)
_GAUSSIAN /= _GAUSSIAN.sum()

# An element with an article role is trusted if it exceeds this share of the high-density text.
_DECLARED_SHARE = 0.5
# A container adjacent to the main one is included if it has this share of the main one's score.
_NEIGHBOUR_SHARE = 0.6
# Score multiplier for a container with an <h1> and enough paragraphs.
_TITLED_WEIGHT = 2
_MENU_LINK_DENSITY = 0.6
# Require a title and two paragraphs to distinguish an article from a site name and tagline.
_MIN_ARTICLE_PARAGRAPHS = 3


def select_content_lines(lines: list[Line], elements: list[Element]) -> list[Line]:
    """Return the article's lines in page order."""
    eligible = _eligible_line_mask(lines, elements)
    if not eligible.any():
        return []
    char_counts = eligible * [
        len(line.text) * (1 - line.link_share) + 1 for line in lines
    ]
    # Use a log scale so that one huge paragraph does not make all the others look like noise.
    density = smooth(np.log1p(char_counts / [max(line.tags, 1) for line in lines]))
    is_dense = eligible & (
        density >= min(two_means_threshold(density), density[eligible].max())
    )
    line_scores = char_counts * is_dense
    region = _find_declared_region(elements, line_scores) or _find_densest_region(
        lines, elements, line_scores, eligible
    )
    return [lines[index] for index in region if eligible[index]]


def smooth(values: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing with a standard deviation of one line."""
    return np.convolve(values, _GAUSSIAN)[_RADIUS:-_RADIUS]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the 2-means threshold of non-negative values, with the lower centroid fixed at zero.

    Fixing the centroid prevents a page without boilerplate from being split in two.
    """
    threshold = 0.0
    while (new_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = new_threshold
    return threshold


def _eligible_line_mask(lines: list[Line], elements: list[Element]) -> np.ndarray:
    """Return a mask that excludes menu entries and lines inside boilerplate elements."""
    eligible = np.array(
        [line.is_paragraph or line.link_share < _MENU_LINK_DENSITY for line in lines],
        bool,
    )
    main = next((element for element in elements if element.role == "main"), None)
    content = (
        _find_titled_article(elements)
        or main
        or _find_main_text_element(lines, elements)
    )
    seen_content, article = False, None
    for element in elements:
        seen_content |= element is content
        # A form or "page with-sidebar" element that wraps the article is not boilerplate.
        is_wrapper = seen_content and element.holds(content)
        is_page_form = element.tag == "form" and article and element.holds(article)
        if element.role == "article":
            article = element
        if element.kind is ElementKind.FURNITURE and not (is_wrapper or is_page_form):
            eligible[element.first : element.end] = False
    return eligible


def _iter_titled_elements(elements: list[Element]) -> Iterator[Element]:
    """Yield the elements that contain an <h1>, innermost first."""
    title = None
    for element in elements:
        if element.tag == "h1":
            title = element
        elif title and element.holds(title):
            yield element


def _find_titled_article(elements: list[Element]) -> Element | None:
    """Return the first element that has an article role and contains an <h1>."""
    return next(
        (
            element
            for element in _iter_titled_elements(elements)
            if element.role in ARTICLE_ROLES
        ),
        None,
    )


def _find_main_text_element(
    lines: list[Line], elements: list[Element]
) -> Element | None:
    """Return the innermost element with an <h1>, enough paragraphs and most of the page's text."""
    cum_chars = [
        0.0,
        *accumulate(len(line.text) * (1 - line.link_share) for line in lines),
    ]
    cum_paragraphs = [0, *accumulate(int(line.is_paragraph) for line in lines)]
    for element in _iter_titled_elements(elements):
        if (
            2 * (cum_chars[element.end] - cum_chars[element.first]) > cum_chars[-1]
            and cum_paragraphs[element.end] - cum_paragraphs[element.first]
            >= _MIN_ARTICLE_PARAGRAPHS
        ):
            return element
    return None


def _find_declared_region(
    elements: list[Element], line_scores: np.ndarray
) -> range | None:
    """Return the range of the innermost article-role element with most of the score or the title."""
    cum_share = [0.0, *accumulate((line_scores / line_scores.sum()).tolist())]
    articles = (element for element in elements if element.role in ARTICLE_ROLES)
    candidates = (
        e for e in articles if cum_share[e.end] - cum_share[e.first] > _DECLARED_SHARE
    )
    best = next(candidates, None)
    titled = _find_titled_article(elements)
    if titled and (best is None or best.holds(titled)):
        best = titled
    elif titled and titled.holds(best) and best.first - titled.first < _RADIUS:
        return range(titled.first, best.end)
    return best and range(best.first, best.end)


def _find_densest_region(
    lines: list[Line],
    elements: list[Element],
    line_scores: np.ndarray,
    eligible: np.ndarray,
) -> range:
    """Return the range of the top-scoring container, extended to adjacent content and the title.

    A line counts only towards its innermost container, so many short comments do not add up.
    """
    containers = [element for element in elements if element.tag != "h1"]
    container_ids = np.full(len(lines), len(containers))
    for index, container in reversed(list(enumerate(containers))):
        container_ids[container.first : container.end] = index
    scores = np.bincount(container_ids, line_scores, minlength=len(containers) + 1)
    titled_ids = [
        container_ids[e.first] for e in elements if e.tag == "h1" and eligible[e.first]
    ]
    paragraph_counts = np.bincount(
        container_ids, [line.is_paragraph for line in lines], minlength=len(scores)
    )
    is_article = np.isin(range(len(scores)), titled_ids) & (
        paragraph_counts >= _MIN_ARTICLE_PARAGRAPHS
    )
    best_id = np.where(is_article, _TITLED_WEIGHT * scores, scores).argmax()
    if best_id == len(containers):
        return _find_adjacent_paragraphs(
            lines, eligible & (container_ids == len(containers)), line_scores
        )
    best = containers[best_id]
    candidates = [
        container
        for container, score in zip(containers, scores)
        if score >= _NEIGHBOUR_SHARE * scores[best_id]
        or (
            score > 0
            and container.look == best.look
            and lines[container.first].is_paragraph
        )
    ]
    first, end = best.first, best.end
    for candidate in candidates:
        if candidate.first >= end and not eligible[end : candidate.first].any():
            end = candidate.end
    # Content before the title's container is not part of the article.
    for candidate in [] if is_article[best_id] else reversed(candidates):
        if candidate.end <= first and not eligible[candidate.end : first].any():
            first = candidate.first
    wrapper = next(
        (element for element in _iter_titled_elements(elements) if element.holds(best)),
        None,
    )
    if wrapper:
        is_continuation = [
            containers[container_id].look == best.look
            or (containers[container_id] is wrapper and line.is_paragraph)
            for container_id, line in zip(
                container_ids[wrapper.first : wrapper.end],
                lines[wrapper.first : wrapper.end],
            )
        ]
        first, end = _expand_region(
            range(first, end), wrapper, np.array(is_continuation), eligible
        )
    title_starts = (
        e.first for e in elements if e.tag == "h1" and 0 <= first - e.end < _RADIUS
    )
    return range(max(title_starts, default=first), end)


def _expand_region(
    region: range, wrapper: Element, is_continuation: np.ndarray, eligible: np.ndarray
) -> tuple[int, int]:
    """Expand a region in both directions within `wrapper` while eligible lines continue it."""
    boundaries = wrapper.first + np.flatnonzero(
        eligible[wrapper.first : wrapper.end] & ~is_continuation
    )
    first = boundaries[boundaries < region.start].max(initial=wrapper.first - 1) + 1
    end = boundaries[boundaries >= region.stop].min(initial=wrapper.end)
    return min(first, region.start), max(end, region.stop)


def _find_adjacent_paragraphs(
    lines: list[Line], is_top_level: np.ndarray, line_scores: np.ndarray
) -> range:
    """Return the range spanning the dense lines and adjacent paragraphs outside any container."""
    first, last = np.flatnonzero(is_top_level & (line_scores > 0))[[0, -1]]
    while first > 0 and is_top_level[first - 1] and lines[first - 1].is_paragraph:
        first -= 1
    while (
        last + 1 < len(lines)
        and is_top_level[last + 1]
        and lines[last + 1].is_paragraph
    ):
        last += 1
    return range(first, last + 1)
