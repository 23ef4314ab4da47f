"""Extract the main text of web pages using text-to-tag ratios.

Prose has a high text-to-tag ratio, while navigation has a low one. Per-line ratios are smoothed
across neighbouring lines, then split into high and low clusters by a single threshold. The content
region is where high-ratio lines are concentrated, so headings and short paragraphs between them are
retained. See Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (2010).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tierflow.llm.arrays import Batches, slice_batches
from tierflow.llm.markup import HEADING_TAGS, TEXT_BLOCK_TAGS, Element, Line, parse_page
from tierflow.llm.regions import find_content_region
from tierflow.llm.texts import text_or_empty

SMOOTHING_SIGMA = 1.0
# Weight multiplier for text inside <article> or <main> elements.
DECLARED_WEIGHT = 4
# A line counts as a link if its fraction of anchor text exceeds this.
LINK_DENSITY_THRESHOLD = 0.6


def extract_pages(pages: DataFrame, sigma: float = SMOOTHING_SIGMA) -> DataFrame:
    """Extract each page's main text, returning `page_id`, `url`, `text` and its length `n_chars`.

    Null or empty HTML and pages without an article produce an empty string. Malformed markup is
    parsed on a best-effort basis. Every row is processed independently and without truncation,
    regardless of its id or URL.
    """

    def extract_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = [
                extract_main_text(html, sigma) for html in batch["text"].to_pylist()
            ]
            yield pa.record_batch([*batch.columns[:-1], texts], schema=batch.schema)

    metadata_cols = (col("page_id").cast("long"), col("url").cast("string"))
    raw_pages = pages.select(*metadata_cols, text_or_empty("html").alias("text"))
    return raw_pages.mapInArrow(extract_batches, raw_pages.schema).withColumn(
        "n_chars", length("text").cast("long")
    )


def extract_main_text(html: str, sigma: float = SMOOTHING_SIGMA) -> str:
    """Return the article's text blocks in page order, one per line, with whitespace normalized.

    `sigma` is the standard deviation of the smoothing kernel, in lines. Elements marked up as
    boilerplate (menus, adverts, comments, etc.) are treated as having no text.
    """
    lines, blocks = parse_page(html)
    char_counts = np.array([len(line.text) * (1 - line.link_share) for line in lines])
    in_content_tag = _element_coverage_mask(
        (b for b in blocks if b.tag in ("article", "main")), len(lines)
    )
    is_candidate = ~_boilerplate_mask(lines, blocks, char_counts, in_content_tag)
    char_counts = (
        char_counts * is_candidate * np.where(in_content_tag, DECLARED_WEIGHT, 1)
    )
    if not char_counts.any():
        return ""
    ratios = np.log1p(char_counts / np.maximum([line.tags for line in lines], 1))
    smoothed = gaussian_smooth(ratios, sigma)
    threshold = min(smoothed[high_cluster_mask(smoothed)].min(), ratios.max())
    # Smoothing boosts short lines among long ones, but must not drop a single-paragraph article.
    is_high_ratio = np.maximum(smoothed, ratios) >= threshold
    region = find_content_region(lines, blocks, char_counts * is_high_ratio)
    keep_mask = is_candidate & ~_navigation_mask(lines)
    return "\n".join(lines[i].text for i in region if keep_mask[i])


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of `values`."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    sums = np.convolve(values, kernel)
    weights = np.convolve(np.ones(len(values)), kernel)
    return (sums / weights)[radius:-radius]


def high_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the upper cluster in the minimum-variance two-way split (Otsu's method)."""
    if len(values) < 2:
        return np.ones(len(values), bool)
    sorted_values = np.sort(values)
    low_counts = np.arange(1, len(values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        low_counts * (len(values) - low_counts)
    )
    return values >= sorted_values[np.argmax(between_variance) + 1]


def _boilerplate_mask(
    lines: Sequence[Line],
    blocks: Sequence[Element],
    char_counts: np.ndarray,
    in_content_tag: np.ndarray,
) -> np.ndarray:
    """Return a mask of the lines marked up as boilerplate.

    Article wrappers and the title in an article's header are exempt, because sites also give those
    elements boilerplate-like names.
    """
    in_main = _element_coverage_mask(
        (block for block in blocks if block.tag == "main"), len(lines)
    )
    count_titles = _make_range_sum(np.array([line.block == "h1" for line in lines]))
    count_chars = _make_range_sum(char_counts)
    count_main_lines = _make_range_sum(in_main)
    total_chars = char_counts.sum()
    total_main_lines = in_main.sum()

    def is_wrapper(block: Element) -> bool:
        contains_article = (
            count_titles(block)
            and 2 * count_chars(block) > total_chars
            and not block.is_header
        )
        return block.tag in ("article", "div", "form", "section") and bool(
            contains_article or 0 < total_main_lines == count_main_lines(block)
        )

    boilerplate_blocks = [
        block for block in blocks if block.is_furniture and not is_wrapper(block)
    ]
    is_title = in_content_tag & np.array(
        [line.block in HEADING_TAGS for line in lines], bool
    )
    in_header = _element_coverage_mask(
        (block for block in boilerplate_blocks if block.is_header), len(lines)
    )
    in_other_boilerplate = _element_coverage_mask(
        (block for block in boilerplate_blocks if not block.is_header), len(lines)
    )
    return in_other_boilerplate | (in_header & ~is_title)


def _navigation_mask(lines: Sequence[Line]) -> np.ndarray:
    """Return a mask of link lines that are consecutive or outside text blocks.

    Other links are treated as part of the prose.
    """
    is_link = np.array([line.link_share > LINK_DENSITY_THRESHOLD for line in lines])
    is_link &= [line.block not in HEADING_TAGS for line in lines]
    outside_text_block = [line.block not in TEXT_BLOCK_TAGS for line in lines]
    return is_link & (
        np.append(is_link[1:], False)
        | np.append(False, is_link[:-1])
        | outside_text_block
    )


def _element_coverage_mask(elements: Iterable[Element], num_lines: int) -> np.ndarray:
    """Return a mask of length `num_lines` marking the lines inside any of the elements."""
    deltas = np.zeros(num_lines + 1, int)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return np.cumsum(deltas[:-1]) > 0


def _make_range_sum(line_values: np.ndarray) -> Callable[[Element], float]:
    """Return a function that sums `line_values` over an element's lines in constant time."""
    prefix_sums = np.append(0, np.cumsum(line_values)).tolist()
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]
