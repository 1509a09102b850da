"""Extract a page's main text using tag path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

A page template gives all paragraphs of an article the same tag path, and that path has far more text and punctuation
per block than the paths of menus and captions. Scoring paths rather than individual blocks means that even a one-word
paragraph is kept with the surrounding text.
"""

import math
import re
from collections import Counter
from functools import partial

import pyarrow as pa
from pyspark.sql import Column

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.llm.html_blocks import (
    PROSE_TAGS,
    Block,
    TagPath,
    decode_page,
    is_headline,
    parse_blocks,
)
from tallyhouse.llm.runtime import map_column

PUNCTUATION = re.compile("[.,;:!?،।、。！，？]")

# Fraction of a ratio that smoothing propagates out of and into a container. Prose elements propagate the full ratio.
CONTAINER_EXIT_WEIGHT = 0.6
CONTAINER_ENTRY_WEIGHT = 0.1
WITHIN_ARTICLE_WEIGHT = 0.92
# Weight of text outside the article when the page has a single article landmark.
OUTSIDE_ARTICLE_WEIGHT = 0.01
DEFAULT_SCORE_THRESHOLD = 0.55


def extract_main_text(
    html: ColumnOrName, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> Column:
    """Extract the article from a full `html` page, with its blocks in document order and separated by blank lines.

    Markup, scripts, styles, hidden elements, menus, headers, footers, sidebars, notices, ads, forms and user
    comments are removed; the article's headline is kept. Character references are decoded, and whitespace within
    a block, including line breaks, collapses to one space. Returns "" for a null or empty page, or one with no article.
    `html` may be a string or raw bytes from an archive, in UTF-8 or the page's declared encoding.

    Args:
        threshold: Minimum path score, as a fraction of the page's highest. Tied paths are kept or dropped together.
    """
    return map_column(
        partial(_extract_main_text_batch, threshold),
        "string",
        as_column(html).cast("binary"),
    )


def _extract_main_text_batch(threshold: float, pages: pa.Array) -> pa.Array:
    texts = [
        extract_page_text(decode_page(page or b""), threshold)
        for page in pages.to_pylist()
    ]
    return pa.array(texts, pa.string())


def extract_page_text(html: str, threshold: float = DEFAULT_SCORE_THRESHOLD) -> str:
    paths, blocks = parse_blocks(html)
    blocks = [
        block
        for block in blocks
        if block.path.furniture is None or is_headline(block.path)
    ]
    scores = score_paths(paths, blocks)
    min_score = threshold * max(scores.values(), default=0)
    return "\n\n".join(
        block.text for block in blocks if scores[block.path] >= min_score > 0
    )


def score_paths(paths: list[TagPath], blocks: list[Block]) -> dict[TagPath, float]:
    """Score each path by combining the smoothed text and punctuation ratios of its blocks.

    Each ratio's denominator is the geometric mean of the block count and the parent element count. The ratio is thus
    a per-block mean when each block has its own container, as comments and teasers do, and grows when paragraphs share
    a parent. The score is the geometric mean of both ratios, penalized for link density and outside an article landmark.
    """
    block_counts = Counter()
    text_lengths = Counter()
    link_lengths = Counter()
    punctuation_counts = Counter()
    for path, text, link_length in blocks:
        block_counts[path] += 1
        text_lengths[path] += len(text)
        link_lengths[path] += 0 if is_headline(path) else link_length
        punctuation_counts[path] += len(PUNCTUATION.findall(text))
    has_article = any(
        path.landmark
        and path.landmark.elements == 1
        and text_lengths[path] > link_lengths[path]
        for path in block_counts
    )
    landmark_weights = {
        path: OUTSIDE_ARTICLE_WEIGHT if has_article and not path.landmark else 1
        for path in block_counts
    }
    path_weights = {
        path: landmark_weights[path]
        * (1 - link_lengths[path] / text_lengths[path]) ** 2
        for path in block_counts
    }

    def compute_smoothed_ratios(totals: Counter) -> dict[TagPath, float]:
        ratios = {
            path: (totals[path] + 1)
            / math.sqrt(n * min(n, _count_parent_elements(path)))
            for path, n in block_counts.items()
        }
        return _smooth_ratios(
            paths, {path: path_weights[path] * ratio for path, ratio in ratios.items()}
        )

    text_ratio = compute_smoothed_ratios(text_lengths)
    punctuation_ratio = compute_smoothed_ratios(punctuation_counts)
    return {
        path: path_weights[path] * math.sqrt(text_ratio[path] * punctuation_ratio[path])
        for path in block_counts
    }


def _count_parent_elements(path: TagPath) -> int:
    return max(path.parent.elements, 1) if path.parent else 1


def _smooth_ratios(
    paths: list[TagPath], ratios: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate the maximum weighted ratio up and down the tree, so headings and lists are kept with nearby prose."""
    smoothed = {path: ratios.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        smoothed[path.parent] = max(
            smoothed[path.parent],
            smoothed[path] * _get_propagation_weight(path, CONTAINER_EXIT_WEIGHT),
        )
    for path in paths[1:]:
        smoothed[path] = max(
            smoothed[path],
            smoothed[path.parent]
            * _get_propagation_weight(path, CONTAINER_ENTRY_WEIGHT),
        )
    return smoothed


def _get_propagation_weight(path: TagPath, container_weight: float) -> float:
    if path.tag in PROSE_TAGS:
        return 1.0
    landmark = path.parent.landmark
    return (
        WITHIN_ARTICLE_WEIGHT
        if landmark and (landmark.tag == "article" or path.tag == "section")
        else container_weight
    )
