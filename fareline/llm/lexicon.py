"""Weighted lexicon matching for texts whose spelling may be obfuscated."""

import re
import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import ahocorasick

# Lower-case Cyrillic, Greek and Latin letters, and digits, keyed by the Latin letter they resemble.
# The digit 1 resembles both i and l, so it is omitted here and `readings` tries both.
HOMOGLYPHS = {
    "a": "аαɑ4",
    "b": "вβь8",
    "c": "сϲ",
    "d": "ԁđ",
    "e": "еεє3",
    "g": "ɡ9",
    "h": "һн",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "м",
    "n": "пη",
    "o": "оοø0",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

# Greek capitals that resemble a different Latin letter than their lower-case forms do.
GREEK_CAPITAL_HOMOGLYPHS = {"Η": "h", "Μ": "m", "Ν": "n", "Υ": "y", "Ζ": "z"}

# Symbols that replace a letter inside a word; a dollar sign may also start a word.
SYMBOL_SUBSTITUTIONS = {"@": "a", "!": "i", "$": "s"}
_SYMBOL_IN_WORD = re.compile(r"[@!$](?=\w)(?:(?<=\w.)|(?<=\$)(?!\d))")

# Allowlist of harmless phrases containing a word that is an insult on its own.
ALLOWED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

# Smoothing term added to the word count, so a single match does not dominate a short text's score.
PRIOR_WORDS = 100


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and settings for toxicity scoring.

    Attributes:
        weights: The weight of each word or phrase. A trailing ``*`` matches one or more letters.
        exceptions: Allowlisted phrases within which matches are ignored.
        threshold: The weight per word that scores 0.5.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ALLOWED_PHRASES
    threshold: float = 0.002

    def __post_init__(self) -> None:
        if self.threshold <= 0 or min(self.weights.values(), default=0) < 0:
            raise ValueError("The threshold must be positive and no weight negative")


class _CharFoldingTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's folded form."""

    def __init__(self, keep_accents: bool) -> None:
        self._keep_accents = keep_accents
        self._latin = {
            char: letter for letter, chars in HOMOGLYPHS.items() for char in chars
        }

    def __missing__(self, code: int) -> str:
        char = GREEK_CAPITAL_HOMOGLYPHS.get(chr(code)) or self._latin.get(
            chr(code), chr(code)
        )
        normalized = unicodedata.normalize(
            "NFKC" if self._keep_accents else "NFKD", char
        ).lower()
        self[code] = "".join(map(self._fold, normalized))
        return self[code]

    def _fold(self, char: str) -> str:
        category = unicodedata.category(char)
        if category == "Cf" or category == "Mn" and not self._keep_accents:
            return ""
        return self._latin.get(char, char) if category[0] in "LMN" else " "


class Matcher:
    """Finds all terms of a lexicon in one pass of an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._weights = lexicon.weights
        self._with_accents = _CharFoldingTable(True)
        self._without_accents = _CharFoldingTable(False)
        self._automaton = ahocorasick.Automaton()
        for term in sorted(lexicon.weights, key=lexicon.weights.get):
            self._add(term, term)
        for phrase in lexicon.exceptions:
            self._add(phrase, None)
        self._automaton.make_automaton()

    def readings(self, text: str) -> list[str]:
        """Return a text's normalised variants: lower-case, with a space around each word.

        Homoglyphs, digits and symbols are mapped to the letters they resemble, and invisible
        characters are removed. The first variant keeps accents, which distinguish words in many
        languages.
        """
        text = unicodedata.normalize("NFC", text)
        text = _SYMBOL_IN_WORD.sub(lambda match: SYMBOL_SUBSTITUTIONS[match[0]], text)
        variants = [" ".join(["", *text.translate(self._with_accents).split(), ""])]
        if not variants[0].isascii():
            variants.append(variants[0].translate(self._without_accents))
        return list(
            dict.fromkeys(v.replace("1", letter) for v in variants for letter in "il")
        )

    def hits(self, variants: Iterable[str]) -> set[tuple[int, str]]:
        """Return the start word index and term of each match outside an allowlisted phrase."""
        matches, excluded = set(), set()
        for variant in variants if len(self._automaton) else ():
            num_spaces = prev_end = 0
            for end, (term, num_words) in self._automaton.iter(variant):
                if variant[end] != " " and variant[end + 1] == " ":
                    continue
                num_spaces = num_spaces + variant.count(" ", prev_end, end)
                prev_end = end
                if term is None:
                    excluded.update(range(num_spaces - num_words, num_spaces))
                else:
                    matches.add((num_spaces - num_words, term))
        return {
            (word_index, term)
            for word_index, term in matches
            if word_index not in excluded
        }

    def density(self, text: str) -> float:
        """Return the smoothed weight per word, using only the highest weight at each start word."""
        variants, max_weights = self.readings(text), {}
        for word_index, term in sorted(self.hits(variants)):
            max_weights[word_index] = max(
                max_weights.get(word_index, 0.0), self._weights[term]
            )
        return sum(max_weights.values()) / (variants[0].count(" ") - 1 + PRIOR_WORDS)

    def _add(self, phrase: str, term: str | None) -> None:
        pattern = self.readings(phrase)[0]
        if num_words := pattern.count(" ") - 1:
            is_stem = phrase.endswith("*")
            self._automaton.add_word(
                pattern[:-1] if is_stem else pattern, (term, num_words)
            )
