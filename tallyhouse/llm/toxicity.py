"""Toxicity scoring with a weighted lexicon, matched against normalized text by an Aho-Corasick automaton."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.llm.folding import normalize_words
from tallyhouse.llm.runtime import map_column

TOXICITY_THRESHOLD = 0.3
# Texts of up to this many words are scored without length normalization.
SHORT_TEXT_WORDS = 100

# A starter list of English insults and obscenities. Lower-weighted terms also have benign meanings.
SEED_TERMS = {
    0.95: "asshole*, bastard*, bitch*, cunt*, dickhead*, dumbass*, fuck*, motherfuck*, scumbag*, kill yourself",
    0.9: "bullshit, cretin*, idiot*, imbecile*, jackass*, moron*, shit, shitty, slut*, twat*, wanker*, whore*",
    0.8: "loser, losers, scum, stupid, go to hell, piece of crap, shut up",
    0.6: "clown, clowns, disgusting, dumb, jerk, pathetic, trash, vermin, worthless",
}
# Allowlist of phrases in which those terms are benign.
SEED_EXCEPTIONS = (
    "circus clown*",
    "class clown*",
    "clown fish",
    "clean and jerk",
    "jerk chicken",
    "knee jerk",
    "dumb luck",
    "idiot proof",
    "keep it simple stupid",
    "winners and losers",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collect*",
)


def pattern_of(term: str) -> str:
    """Return the pattern that matches a term in normalized text. A trailing "*" makes the last word a prefix match."""
    return f" {' '.join(normalize_words(term))}{'' if term.endswith('*') else ' '}"


@dataclass(frozen=True)
class Lexicon:
    """Patterns with positive weights (see `pattern_of`), and exception patterns that suppress matches inside them."""

    weights: Mapping[str, float]
    exceptions: frozenset[str] = frozenset()

    @classmethod
    def of_terms(
        cls, weights: Mapping[str, float], exceptions: tuple[str, ...] = ()
    ) -> "Lexicon":
        patterns = {pattern_of(term): weight for term, weight in weights.items()}
        return cls(patterns, frozenset(map(pattern_of, exceptions)))

    def score(self, text: ColumnOrName) -> Column:
        """Return a toxicity score from 0 to 1, computed as 1 - exp(-total_weight) over all matches in the text.

        For texts longer than `SHORT_TEXT_WORDS`, the total weight is divided by sqrt(word count / `SHORT_TEXT_WORDS`).
        An isolated match in a long text therefore has little effect, while repeated matches still accumulate. Null
        and empty texts score 0.
        """
        return map_column(self._scores, "double", as_column(text).cast("binary"))

    def hits(self, words: list[str]) -> list[str]:
        """Return the highest-weighted pattern starting at each normalized word, ignoring those in exception phrases."""
        if not self.weights:
            return []
        best_matches: dict[int, tuple[float, str]] = {}
        excluded_offsets: set[int] = set()
        for end, pattern in self._automaton.iter(f" {' '.join(words)} "):
            start = end + 1 - len(pattern)
            if pattern in self.exceptions:
                excluded_offsets.update(range(start, end))
            else:
                hit = self.weights[pattern], pattern
                best_matches[start] = max(hit, best_matches.get(start, hit))
        return [
            pattern
            for start, (_, pattern) in best_matches.items()
            if start not in excluded_offsets
        ]

    def _scores(self, texts: pa.Array) -> pa.Array:
        scores = []
        for text in texts.to_pylist():
            words = normalize_words((text or b"").decode(errors="replace"))
            total_weight = sum(self.weights[pattern] for pattern in self.hits(words))
            scores.append(
                1
                - math.exp(
                    -total_weight / math.sqrt(max(len(words) / SHORT_TEXT_WORDS, 1))
                )
            )
        return pa.array(scores, pa.float64())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for pattern in (*self.weights, *self.exceptions):
            automaton.add_word(pattern, pattern)
        automaton.make_automaton()
        return automaton


SEED_LEXICON = Lexicon.of_terms(
    {
        term: weight
        for weight, terms in SEED_TERMS.items()
        for term in terms.split(", ")
    },
    SEED_EXCEPTIONS,
)
