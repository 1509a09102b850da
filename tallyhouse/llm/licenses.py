"""Detect licenses by the Dice coefficient of word bigrams, using only built-in Spark functions and no shuffle."""

import json
import math
import re
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyhouse.llm.runtime import select_id_and_text
from tallyhouse.operators.frames import alias_columns

WORD_PATTERN = r"[\p{L}\p{N}]+"
TEMPLATE_TYPE = "array<struct<license string, bigrams array<string>, fewest int, most int, opening string, span int>>"
# Keeps floating-point error in the size bounds from excluding a passage that scores exactly at the threshold.
EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Match each document's lines, paragraphs and full text against `templates`.

    Text is normalized to lowercase alphanumeric tokens, so layout, punctuation and comment markers are ignored,
    and "licence" is replaced with "license". A passage matches the license whose template has the highest Dice
    coefficient, provided it reaches `threshold`. Ties are broken by license name in ascending order.

    A notice may also start mid-line or span several paragraphs of a longer file. To cover these cases, a window of
    the template's length is also scored wherever the template's first two words occur.

    Returns one row per input row, including duplicates: `doc_id`, the best match's `license` and `dice`, and all
    matched `licenses`, best first. With no match, as for null or empty text, the last three are null, 0 and empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    prepared_templates = [
        _prepare_template(template, threshold) for template in templates
    ]
    template_array = F.from_json(F.lit(json.dumps(prepared_templates)), TEMPLATE_TYPE)
    prefilter_bigrams = sorted(
        {
            bigram
            for template in prepared_templates
            for bigram in _select_prefilter_bigrams(template)
        }
    )
    first_bigrams = sorted({template["opening"] for template in prepared_templates})

    text = F.col("text")
    passages = F.array_distinct(
        F.concat(
            F.split(text, r"\R"), F.split(text, r"\n[^\p{L}\p{N}\n]*\n"), F.array(text)
        )
    )
    passage_matches = F.transform(
        passages, lambda passage: _find_best_match(passage, template_array, threshold)
    )

    def find_all_matches(bigrams: Column) -> Column:
        def match_at(bigram: Column, index: Column) -> Column:
            return F.when(
                bigram.isin(first_bigrams),
                _find_best_match_at(bigrams, index, template_array, threshold),
            )

        ranked = F.sort_array(
            F.array_compact(F.concat(passage_matches, F.transform(bigrams, match_at)))
        )
        return F.when(
            F.exists(bigrams, lambda bigram: bigram.isin(prefilter_bigrams)), ranked
        ).otherwise(F.array())

    matches = _evaluate_once(_extract_bigrams(text), find_all_matches)
    best_match = F.get("found", 0)
    output_columns = alias_columns(
        license=best_match["license"],
        dice=F.coalesce(best_match["dice"], F.lit(0.0)),
        licenses=F.array_distinct("found.license"),
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", matches.alias("found"))
        .select("doc_id", *output_columns)
    )


def _prepare_template(template: LicenseTemplate, threshold: float) -> dict:
    """Compute a template's distinct bigrams, first bigram (`opening`) and bigram count including repeats (`span`).

    `fewest` and `most` bound the number of distinct bigrams a passage can have and still reach the threshold.
    """
    words = re.findall(r"[^\W_]+", template.text.lower().replace("licence", "license"))
    bigram_sequence = [" ".join(pair) for pair in pairwise(words)]
    bigrams = sorted(set(bigram_sequence))
    if not bigrams:
        raise ValueError(f"The template of {template.license} needs at least two words")
    min_size_ratio = threshold / (2 - threshold)
    return {
        "license": template.license,
        "bigrams": bigrams,
        "fewest": math.ceil(len(bigrams) * min_size_ratio - EPSILON),
        "most": math.floor(len(bigrams) / min_size_ratio + EPSILON),
        "opening": bigram_sequence[0],
        "span": len(bigram_sequence),
    }


def _select_prefilter_bigrams(template: dict) -> list[str]:
    """Select the template's longest bigrams, which are the rarest in ordinary text.

    A match shares at least `fewest` bigrams with the template, so it must contain one of those selected.
    """
    return sorted(template["bigrams"], key=len)[template["fewest"] - 1 :]


def _extract_bigrams(text: Column) -> Column:
    def build_bigrams(words: Column) -> Column:
        return F.array_compact(
            F.transform(
                words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
            )
        )

    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return _evaluate_once(
        F.regexp_extract_all(normalized, F.lit(WORD_PATTERN), 0), build_bigrams
    )


def _find_best_match(
    passage: Column, template_array: Column, threshold: float
) -> Column:
    def match_templates(bigrams: Column) -> Column:
        return _select_best_match(
            F.transform(
                template_array, lambda template: _score_template(bigrams, template)
            ),
            threshold,
        )

    return _evaluate_once(F.array_distinct(_extract_bigrams(passage)), match_templates)


def _find_best_match_at(
    bigrams: Column, start: Column, template_array: Column, threshold: float
) -> Column:
    """Find the best template that begins with the bigram at `start`, scoring each on a window of its own length."""

    def score_window(template: Column) -> Column:
        window = F.array_distinct(F.slice(bigrams, start + 1, template["span"]))
        return _evaluate_once(
            window, lambda window_bigrams: _score_template(window_bigrams, template)
        )

    candidates = F.filter(
        template_array, lambda template: template["opening"] == F.get(bigrams, start)
    )
    return _select_best_match(F.transform(candidates, score_window), threshold)


def _score_template(bigrams: Column, template: Column) -> Column:
    """Return the `license` and its `dice` coefficient, or skip scoring and return null if the size is out of bounds."""
    overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
    dice = 2 * overlap / (F.size(bigrams) + F.size(template["bigrams"]))
    match = _evaluate_once(
        dice,
        lambda score: F.struct(
            *alias_columns(order=-score, license=template["license"], dice=score)
        ),
    )
    return F.when(F.size(bigrams).between(template["fewest"], template["most"]), match)


def _select_best_match(matches: Column, threshold: float) -> Column:
    return F.array_min(F.filter(matches, lambda match: match["dice"] >= threshold))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per reference and per iteration."""
    return F.get(F.transform(F.array(value), func), 0)
