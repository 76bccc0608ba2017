"""Dense feature extraction for the toxicity classifier."""

import math
import re
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np

# Common English insults and profanity. Words in other languages are learned from labelled documents.
INSULTS = frozenset(
    "clown coward creep cretin degenerate disgusting dumb dumbass filth fool freak garbage idiot idiotic idiots"
    " imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash ugly vermin vile"
    " worthless".split()
)
PROFANITY = frozenset(
    "arsehole asshole bastard bitch bullshit crap damn dickhead fuck fucked fucking shit".split()
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros".split()
)

FEATURES = (
    "abusive_words",
    "abusive_density",
    "insult_density",
    "profanity_density",
    "learned_words",
    "learned_word_density",
    "strongest_learned_word",
    "learned_stems",
    "learned_stem_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)

STEM_LENGTHS = (4, 5, 6)
STEM_MARKER = "-"

# Maps leetspeak characters in obfuscated words to the letters they replace. An asterisk is a wildcard for any letter.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_OBFUSCATION_CHARS = frozenset("013457@$!*")
_ABUSIVE_WORDS = INSULTS | PROFANITY
_SEPARATORS = bytes(
    byte for byte in string.punctuation.encode() if chr(byte) not in _OBFUSCATION_CHARS
)
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_OTHER_SEPARATORS = re.compile("[¡«»¿\u2010-\u2027\u3001\u3002]")


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems (word prefixes), each mapped to its probability of being a toxicity marker."""

    words: Mapping[str, float] = field(default_factory=dict)
    stems: Mapping[str, float] = field(default_factory=dict)


def lexicon_terms(text: bytes) -> list[tuple[str, int]]:
    """Return a text's distinct words and stems, each with the number of distinct words it matches.

    A stem is a proper prefix of a word, followed by ``STEM_MARKER``.
    """
    words = set(_words(text)[0])
    stems = (
        word[:length] + STEM_MARKER
        for length in STEM_LENGTHS
        for word in words
        if len(word) > length
    )
    return list(Counter([*words, *stems]).items())


def dense_features(text: bytes, lexicon: Lexicon) -> list[float]:
    """Compute ``FEATURES`` over the full text. All features are zero for an empty text."""
    words, num_obfuscated = _words(text)
    distinct_words = set(words)
    word_scores = {
        word: lexicon.words[word] for word in lexicon.words.keys() & distinct_words
    }
    stem_scores = _score_words_by_stem(distinct_words, lexicon.stems)
    abuse_scores = {
        word: max(word_scores.get(word, 0), stem_scores.get(word, 0))
        for word in word_scores | stem_scores
    }
    abuse_scores |= dict.fromkeys(distinct_words & _ABUSIVE_WORDS, 1.0)
    hit_positions = _find_positions(words, abuse_scores.keys())
    pronoun_positions = _find_positions(words, distinct_words & SECOND_PERSON)
    hits = [words[pos] for pos in hit_positions]
    per_word = 1 / max(len(words), 1)
    per_byte = 1 / max(len(text), 1)
    return [
        math.fsum(abuse_scores.values()),
        sum(abuse_scores[word] for word in hits) * per_word,
        sum(word in INSULTS for word in hits) * per_word,
        sum(word in PROFANITY for word in hits) * per_word,
        math.fsum(word_scores.values()),
        math.fsum(word_scores.values()) * per_word,
        max(word_scores.values(), default=0),
        math.fsum(stem_scores.values()),
        math.fsum(stem_scores.values()) * per_word,
        len(pronoun_positions) * per_word,
        _proximity(
            [pos for pos in hit_positions if abuse_scores[words[pos]] >= 0.5],
            pronoun_positions,
        ),
        _count_chars(text, string.ascii_uppercase) * per_byte,
        _count_chars(text, string.punctuation) * per_byte,
        _count_chars(text, "!?") * per_byte,
        num_obfuscated * per_word,
        math.log1p(len(words)),
    ]


def _words(text: bytes) -> tuple[list[str], int]:
    """Return the lowercased words and the number that mix letters with obfuscation characters.

    Obfuscated spellings of known abusive words, such as "1d10t", are normalized.
    """
    normalized = text.translate(_SEPARATORS_TO_SPACES).decode(errors="replace").lower()
    words = (
        normalized if normalized.isascii() else _OTHER_SEPARATORS.sub(" ", normalized)
    ).split()
    num_obfuscated = 0
    if any(char in normalized for char in _OBFUSCATION_CHARS):
        for pos in [pos for pos, word in enumerate(words) if not word.isalpha()]:
            word = words[pos] = words[pos].strip("!*")
            if not _OBFUSCATION_CHARS.isdisjoint(word) and any(map(str.isalpha, word)):
                num_obfuscated += 1
                words[pos] = _deobfuscate(word)
        words = list(filter(None, words))
    return words, num_obfuscated


def _deobfuscate(word: str) -> str:
    """Return the known abusive word that ``word`` spells, or else ``word`` without leading and trailing "@" and "$"."""
    decoded = word.translate(_LEETSPEAK_TABLE)
    stripped = word.strip("@$")
    if "*" not in decoded:
        return decoded if decoded in _ABUSIVE_WORDS else stripped
    candidates = (
        candidate for candidate in _ABUSIVE_WORDS if len(candidate) == len(decoded)
    )
    matches = (
        candidate
        for candidate in candidates
        if all(char in ("*", letter) for char, letter in zip(decoded, candidate))
    )
    return min(matches, default=stripped)


def _score_words_by_stem(
    words: set[str], stems: Mapping[str, float]
) -> dict[str, float]:
    """Map each word that starts with a known stem to the highest probability among its matching stems."""
    matches = [
        (word, stems[word[:length]])
        for length in STEM_LENGTHS
        for word in words
        if word[:length] in stems and len(word) > length
    ]
    return dict(sorted(matches))


def _find_positions(words: list[str], target_words) -> list[int]:
    return (
        [pos for pos, word in enumerate(words) if word in target_words]
        if target_words
        else []
    )


def _proximity(positions: list[int], other_positions: list[int]) -> float:
    """Return the reciprocal of the minimum distance between two lists of word positions, or 0 if either is empty."""
    if not positions or not other_positions:
        return 0.0
    insertion_points = np.searchsorted(other_positions, positions)
    nearest = np.take(
        other_positions, [insertion_points - 1, insertion_points], mode="clip"
    )
    return 1 / max(np.abs(nearest - positions).min(), 1)


def _count_chars(text: bytes, characters: str) -> int:
    return len(text) - len(text.translate(None, characters.encode()))
