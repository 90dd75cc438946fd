"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line is scored by its ratio of characters to tags, down-weighted where the markup suggests a
menu, advert or comment. The ratios are smoothed with a Gaussian kernel, and two-means clustering
sets the threshold between content and boilerplate. A dense line's score propagates to its region
(its container and the lines up to the next dense line), so headings and short paragraphs are kept
with their article. Every line whose score reaches the threshold is kept, across any number of
regions.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column

from shelfmate.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    BoilerplateSignal,
    Element,
    LineParser,
)
from shelfmate.llm.workers import map_texts

# Standard deviation of the Gaussian kernel, in lines.
SMOOTHING_SIGMA = 1.0
SMOOTHING_KERNEL = np.exp(-0.5 * np.square(np.arange(-3, 4) / SMOOTHING_SIGMA))
# A line with this many characters per tag is clearly prose, so ratios are capped here.
PROSE_TEXT_TO_TAG_RATIO = 30
# Tag counts are also capped, so that a heavily marked-up paragraph still scores as prose.
MAX_TAGS = 8
# Clamp the threshold, since clustering splits even a page that is all prose or all boilerplate.
MIN_THRESHOLD, MAX_THRESHOLD = 0.1, 10
# Ratio multipliers for each boilerplate signal, and for lines in the page's main article element.
SIGNAL_WEIGHTS = {BoilerplateSignal.DOUBT: 0.85, BoilerplateSignal.FURNITURE: 0.002}
ARTICLE_WEIGHT = 5
# A line with a higher link density is treated as navigation unless it is surrounded by content.
MAX_LINK_DENSITY = 0.8
# A comment's byline must be shorter than this many characters.
BYLINE_CHARS = 60
# Tags that may wrap a whole page, regardless of their boilerplate signal.
WRAPPER_TAGS = {"article", "div", "form", "section"}


def main_text(html: Column | str) -> Column:
    """Return each page's main text, with its blocks in document order separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Null pages, empty pages and pages without an article give an empty string. Pages are never
    truncated and rows are processed independently, so duplicates are preserved and empty input
    gives an empty result. Malformed markup is tolerated; as in a browser, an unterminated tag or
    comment hides the rest of the page.
    """
    return map_texts(extract, "string", html)


def extract(html: str) -> str:
    """Return the main text of one page."""
    page = LineParser(html)
    if not page.lines:
        return ""
    n_chars, n_tags, link_density = np.array(
        [(len(line.text), line.n_tags, line.link_share) for line in page.lines]
    ).T
    is_heading = np.array([line.element.tag in HEADING_TAGS for line in page.lines])
    is_title = np.array([line.element.tag == "h1" for line in page.lines])
    prose_chars = n_chars * np.where(is_heading, 1, 1 - link_density)
    weights, in_article = _compute_markup_weights(
        page, prose_chars, is_title, is_heading
    )

    ratios = (
        prose_chars / n_tags.clip(1, MAX_TAGS) * np.where(in_article, ARTICLE_WEIGHT, 1)
    )
    ratios = np.minimum(ratios, PROSE_TEXT_TO_TAG_RATIO) * weights
    smoothed = gaussian_smooth(ratios)
    density = np.minimum(ratios, smoothed)
    threshold = max(
        min(two_means_threshold(smoothed), density.max(), MAX_THRESHOLD), MIN_THRESHOLD
    )

    prefix_max = np.maximum.accumulate(density)
    suffix_max = np.maximum.accumulate(density[::-1])[::-1]
    filled_density = np.minimum(prefix_max, suffix_max)
    scores = np.maximum(
        np.where(is_title, suffix_max, filled_density),
        _max_per_container(page, density),
    )
    is_link_heavy = (link_density > MAX_LINK_DENSITY) & ~is_heading
    scores[is_link_heavy] = np.minimum(
        filled_density, _min_per_run(smoothed, is_link_heavy)
    )[is_link_heavy]
    # Down-weight the scores propagated to boilerplate lines, as was done for their own ratios.
    scores *= np.minimum(weights / SIGNAL_WEIGHTS[BoilerplateSignal.DOUBT], 1)
    return "\n\n".join(
        page.lines[index].text for index in np.flatnonzero(scores >= threshold)
    )


def gaussian_smooth(values: np.ndarray) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, renormalising the weights at the boundaries."""
    center = slice(len(SMOOTHING_KERNEL) // 2, len(SMOOTHING_KERNEL) // 2 + len(values))
    return (
        np.convolve(values, SMOOTHING_KERNEL)
        / np.convolve(np.ones(len(values)), SMOOTHING_KERNEL)
    )[center]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the smallest value of the upper cluster in the optimal two-means split."""
    sorted_values = np.sort(values)
    if len(sorted_values) < 2:
        return sorted_values[0]
    n_lower = np.arange(1, len(sorted_values))
    centered_cumsum = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        1 + np.argmax(np.square(centered_cumsum) / (n_lower * n_lower[::-1]))
    ]


def _compute_markup_weights(
    page: LineParser,
    prose_chars: np.ndarray,
    is_title: np.ndarray,
    is_heading: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-line weights and a mask of the lines in articles that have a title.

    Each line is weighted by the strongest boilerplate signal among its enclosing blocks.
    """
    in_main = _block_line_mask(
        (block for block in page.blocks if block.tag == "main"), page
    )
    is_title_or_main = is_title | in_main
    body_chars = prose_chars * ~is_heading
    weights = np.where(
        _block_line_mask(_find_user_comments(page), page),
        SIGNAL_WEIGHTS[BoilerplateSignal.FURNITURE],
        1.0,
    )
    for block in (block for block in page.blocks if block.cue):
        lines = block.lines
        if (
            block.tag in WRAPPER_TAGS
            and is_title_or_main[lines].any()
            and 2 * body_chars[lines].sum() > prose_chars.sum()
        ):
            continue
        is_header = block.tag == "header" or "header" in block.names
        is_article_header = is_header and block.container.tag in (
            "article",
            "main",
            "section",
        )
        is_exempt = is_heading[lines] & is_article_header
        weights[lines] = np.minimum(
            weights[lines], np.where(is_exempt, 1, SIGNAL_WEIGHTS[block.cue])
        )

    is_candidate = weights > SIGNAL_WEIGHTS[BoilerplateSignal.FURNITURE]
    articles = (block for block in page.blocks if block.tag == "article")
    is_title = is_title & is_candidate
    in_article = _block_line_mask(
        (block for block in articles if is_title[block.lines].any()), page
    )
    for content_mask in (in_article, in_main):
        if (body_chars * is_candidate)[content_mask].any():
            weights[~content_mask & ~(is_title & ~in_article.any())] = SIGNAL_WEIGHTS[
                BoilerplateSignal.FURNITURE
            ]
            break
    return weights, in_article


def _find_user_comments(page: LineParser) -> list[Element]:
    """Detect user comments: sibling blocks with the same tag that start with a linked byline."""
    threads = defaultdict(list)
    for block in page.blocks:
        first_line = page.lines[block.first]
        in_byline_element = (
            first_line.element.tag in CONTAINER_TAGS or first_line.element is block
        )
        has_byline = (
            in_byline_element
            and 0 < first_line.link_share < 1
            and len(first_line.text) < BYLINE_CHARS
        )
        if has_byline and block.n_parts > 1:
            threads[block.block, block.tag].append(block)
    return [block for thread in threads.values() if len(thread) > 1 for block in thread]


def _max_per_container(page: LineParser, values: np.ndarray) -> np.ndarray:
    """Group lines by their innermost multi-part container and return each line's group maximum."""
    containers: dict[Element, Element] = {}
    for block in reversed(page.blocks):
        is_container = not block.block or (
            block.tag in CONTAINER_TAGS and block.n_parts > 1
        )
        containers[block] = block if is_container else containers[block.block]
    max_values: dict[Element, float] = defaultdict(float)
    for line, value in zip(page.lines, values.tolist()):
        max_values[containers[line.element]] = max(
            max_values[containers[line.element]], value
        )
    return np.array([max_values[containers[line.element]] for line in page.lines])


def _min_per_run(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return, for each line, the minimum over its run of consecutive equal ``mask`` values."""
    is_run_start = np.append(True, mask[1:] != mask[:-1])
    return np.minimum.reduceat(values, np.flatnonzero(is_run_start))[
        is_run_start.cumsum() - 1
    ]


def _block_line_mask(blocks: Iterable[Element], page: LineParser) -> np.ndarray:
    mask = np.zeros(len(page.lines), bool)
    for block in blocks:
        mask[block.lines] = True
    return mask
