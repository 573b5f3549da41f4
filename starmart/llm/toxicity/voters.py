"""Lexicon and regex labelling functions (voters) for toxicity, and the text features they extract.

A term is a lower-case word or phrase, or a word prefix followed by ``*``.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from starmart.llm.batches import text_udf

# Common abusive English terms by category. Other languages and corpus-specific slang are learnt from labels.
LEXICONS = {
    "name_calling": "bastard* buffoon* clown cretin* dimwit* dumbass* fool idiot* imbecile* jerk loser* moron*".split(),
    "contempt": "despicable disgusting dumb filth garbage pathetic scum* stupid* trash vermin vile worthless".split(),
    "profanity": "asshole* bitch* bullshit* crap dickhead* fuck* motherfuck* piss* shit* wanker*".split(),
    "hostility": [
        "drop dead",
        "go to hell",
        "i hate you",
        "kill yourself",
        "nobody likes you",
        "shut up",
    ],
}
# RE2 patterns for abusive phrasing and writing style.
PATTERNS = {
    "accusation": r"(?i)\byou(?:'re| are) (?:such|nothing but|just|a complete|a total|an absolute|the worst)\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will| am going to| are going to) (?:kill|hurt|beat|destroy|find) you\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$#]{2}hole)",
    "shouting": r"(?:\b[A-Z]{3,}\b[ !?,.]+){4}",
    "exclaiming": r"[!?]{3}",
}

_COMBINED_LEXICON = "all_lexicons"
_HIT_THRESHOLDS = (1, 2, 4)
# Thresholds on a lexicon's hits per thousand words. They apply only when there are at least two hits.
_DENSITY_THRESHOLDS = (2, 5, 10, 20)
DENSE_HIT_THRESHOLD = 5


@dataclass(frozen=True)
class Voters:
    """Labelling functions: a match vote per pattern, plus presence and density votes per lexicon and for their union."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def lexicon_votes(self) -> list[str]:
        return [
            f"{name}:{vote}"
            for name in (*self.lexicons, _COMBINED_LEXICON)
            for vote in ("hits>=1", f"per_mille>={DENSE_HIT_THRESHOLD}")
        ]

    @property
    def votes(self) -> list[str]:
        """Names of the features used as votes."""
        return [*self.lexicon_votes, *(f"pattern:{name}" for name in self.patterns)]

    def features(self, text: Column) -> Column:
        """Return sorted feature names for the full text: terms and patterns matched, hit and density thresholds met."""
        return text_udf(self._find_features, "array<string>")(text)

    def _find_features(self, texts: pa.Array) -> pa.Array:
        lexicons_by_term = {}
        matcher = ahocorasick.Automaton()
        for name, terms in self.lexicons.items():
            for term in terms:
                lexicons_by_term.setdefault(term, {_COMBINED_LEXICON}).add(name)
                matcher.add_word(term.removesuffix("*"), term.removesuffix("*"))
        matcher.make_automaton()

        lowercase_texts = pc.utf8_lower(texts).to_pylist()
        feature_sets = [
            (
                set(_extract_lexicon_features(text, matcher, lexicons_by_term))
                if lexicons_by_term
                else set()
            )
            for text in lowercase_texts
        ]
        for name, pattern in self.patterns.items():
            for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
                feature_sets[row].add(f"pattern:{name}")
        return pa.array(map(sorted, feature_sets), pa.list_(pa.string()))


def _extract_lexicon_features(
    text: str, matcher: ahocorasick.Automaton, lexicons_by_term: dict[str, set[str]]
) -> Iterator[str]:
    hits = set()
    for end, matched_text in matcher.iter(text):
        start = end - len(matched_text) + 1
        if start and text[start - 1].isalpha():
            continue
        ends_word = not text[end + 1 : end + 2].isalpha()
        for term in (
            (f"{matched_text}*", matched_text) if ends_word else (f"{matched_text}*",)
        ):
            if term in lexicons_by_term:
                hits.update((name, start) for name in lexicons_by_term[term])
                yield f"term:{term}"

    word_count = len(text.split()) if len(hits) > 1 else 0
    for name, count in Counter(name for name, _ in hits).items():
        yield from (
            f"{name}:hits>={threshold}"
            for threshold in _HIT_THRESHOLDS
            if count >= threshold
        )
        if count > 1:
            yield from (
                f"{name}:per_mille>={threshold}"
                for threshold in _DENSITY_THRESHOLDS
                if 1000 * count >= threshold * word_count
            )
