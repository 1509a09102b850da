"""Small synthetic corpora and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import literal_frame

SYLLABLES = "ba ke li mo nu ré sü ta vo zé".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "size owner digest node row_key document content spans kept start length score ids found locator serial"

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "One"),
    (904, "oNE"),
    (905, "É ö 漢字 🙂\x00"),
    (906, "the same row, twice over and no more"),
    (906, "the same row, twice over and no more"),
    (907, "one id with a first text"),
    (907, "and the same id with another"),
    (None, "a row without an id"),
    (None, None),
]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of `doc_id` and `text`, with extra columns to expose name collisions."""
    df = literal_frame(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS.split()}
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns or df.columns).collect())


def to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


def shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", to_lowercase_bytes(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(
    token_sets: Sequence[set], threshold: float
) -> list[tuple[int, int]]:
    min_jaccard = Fraction(str(threshold))
    pairs = combinations(enumerate(token_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and b and len(a & b) >= min_jaccard * len(a | b)
    ]


def compute_expected_components(
    ids: Sequence[int | None], token_sets: Sequence[set], threshold: float
) -> Counter:
    """Return (id, set size, minimum id in the connected component) for each row by comparing all pairs."""
    labels = list(range(len(token_sets)))
    for i, j in find_similar_pairs(token_sets, threshold):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    min_id_by_component = {
        component: min(
            (
                id_
                for id_, label in zip(ids, labels)
                if label == component and id_ is not None
            ),
            default=None,
        )
        for component in set(labels)
    }
    return Counter(
        (id_, len(tokens), min_id_by_component[label])
        for id_, tokens, label in zip(ids, token_sets, labels)
    )


def compute_expected_repeated_spans(
    texts: Sequence[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by repeated windows, by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows_by_text = [
        [content[i : i + window_size] for i in range(len(content) - window_size + 1)]
        for content in encoded_texts
    ]
    window_counts = Counter(window for windows in windows_by_text for window in windows)
    spans = []
    for content, windows in zip(encoded_texts, windows_by_text):
        coverage_mask = bytearray(len(content))
        for start, window in enumerate(windows):
            if window_counts[window] > 1:
                coverage_mask[start : start + window_size] = b"x" * window_size
        spans.append([match.span() for match in re.finditer(b"x+", coverage_mask)])
    return spans
