"""Toxicity voters: lexicon and regex labeling functions that either flag a text or abstain.

A lexicon term is a lowercase word, or a stem ending in ``*`` that prefix-matches longer words.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

STEM_LENGTHS = range(3, 9)

# Common abusive words in English, German, French and Spanish, grouped by category.
SEED_LEXICONS = {
    "insult": """
        abruti* clown connard* cretin* crétin* dimwit* dumbass* dummkopf estúpid* gilipollas idiot
        idiots imbecile* imbécil imbécile* jerk loser losers moron morons pendej* scumbag* stupid
        trottel vollidiot
    """,
    "contempt": """
        abschaum asqueros* degenerate* disgusting escoria filth minable* ordure* pathetic racaille
        scum subhuman trash vermin widerlich worthless
    """,
    "profanity": """
        arschloch asshole assholes bastard bastards bitch bitches bullshit cabrón fuck fuck* merde
        mierda motherfuck* putain salope scheiße shit shitty wichser
    """,
}

# Regex voters: name -> (trigger words, at least one of which must occur; regex on lowercase words).
PATTERNS = {
    "personal_attack": (
        "you",
        r"\byou (?:are|re) (?:\w+ ){0,3}(?:dumb|fool|idiot|joke|liar|loser|stupid|ugly|useless)\b",
    ),
    "threat": (
        "you",
        r"\b(?:will|ll|gonna|going to) (?:beat|destroy|hurt|kill|punch) you\b",
    ),
    "wish_of_harm": (
        "dead die hell yourself",
        r"\b(?:drop dead|go die|hope you die|kill yourself|(?:burn in|go to|rot in) hell)\b",
    ),
    "dismissal": (
        "nobody shut",
        r"\b(?:nobody (?:likes|wants) you|shut (?:up|your mouth))\b",
    ),
}

VOTERS = (
    *SEED_LEXICONS,
    "mined_words",
    "mined_stems",
    *PATTERNS,
    "masked_profanity",
    "repeated_abuse",
    "dense_abuse",
    "shouting",
)
# On their own, these voters do not indicate toxicity unless the data shows otherwise.
WEAK_VOTERS = frozenset({"shouting"})

_MASKED_PROFANITY = "f*ck f**k sh*t sh!t b*tch a**hole a$$hole 1d10t id1ot".split()
_COMPILED = {name: re.compile(pattern) for name, (_, pattern) in PATTERNS.items()}
_DENSE_ABUSE_WORDS_PER_TERM = 300
_WORD = re.compile("[^ ]+")
_ASCII_SEPARATOR_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else ord(" ") for n in range(256)
)
_UNICODE_PUNCTUATION = re.compile(
    "[\x80-\xbf×÷\u2000-\u2bff\u3000-\u303f\U0001f000-\U0001faff]"
)


class Evidence(NamedTuple):
    """Voting result for a text: voter bitmask, abusive terms and words, hit count, word count."""

    votes: int
    terms: list[str]
    hits: int
    words: int


def normalise_separators(text: str) -> str:
    """Replace punctuation, symbols and whitespace in lowercase text with spaces."""
    normalised = text.encode().translate(_ASCII_SEPARATOR_TABLE).decode()
    return (
        normalised
        if normalised.isascii()
        else _UNICODE_PUNCTUATION.sub(" ", normalised)
    )


def extract_terms(text: str) -> list[str]:
    """Return a text's distinct words, plus k - 1 copies of each stem shared by k of them.

    A stem's document frequency is then the sum of its words' frequencies minus its own count.
    """
    words = sorted(set(normalise_separators(text.lower()).split()))
    shared_stems = []
    # Words that share a stem are adjacent in sorted order.
    for word, next_word in pairwise(words):
        for n in STEM_LENGTHS:
            if len(word) <= n or word[:n] != next_word[:n]:
                break
            shared_stems.append(word[:n] + "*")
    return words + shared_stems


@dataclass(frozen=True)
class Lexicon:
    """A set of terms, matched with an Aho-Corasick automaton."""

    terms: frozenset[str]

    def found_in(self, normalised: str) -> Iterator[tuple[int, str]]:
        """Yield the start offset and term of each match in ``normalise_separators`` output."""
        padded = f" {normalised} "
        for end_index, term in self._automaton.iter(padded) if self.terms else ():
            if not term.endswith("*"):
                yield end_index - 1 - len(term), term
            elif padded[end_index + 1] != " ":
                yield end_index + 1 - len(term), term

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in self.terms:
            automaton.add_word(
                f" {term[:-1]}" if term.endswith("*") else f" {term} ", term
            )
        automaton.make_automaton()
        return automaton


class VoterEnsemble:
    """The full set of voters. Mined terms populate ``mined_words`` and ``mined_stems``."""

    def __init__(self, mined_terms: Collection[str] = ()) -> None:
        self._lexicons = {
            name: set(terms.split()) for name, terms in SEED_LEXICONS.items()
        }
        self._lexicons["mined_words"] = {
            term for term in mined_terms if not term.endswith("*")
        }
        self._lexicons["mined_stems"] = {
            term for term in mined_terms if term.endswith("*")
        }
        self._abusive = frozenset().union(*self._lexicons.values())
        self._triggers = {
            name: set(words.split()) for name, (words, _) in PATTERNS.items()
        }
        self._sought = Lexicon(self._abusive.union(*self._triggers.values()))

    def examine(self, text: str) -> Evidence:
        """Run every voter on the full text."""
        lowered = text.lower()
        normalised = normalise_separators(lowered)
        matches = list(self._sought.found_in(normalised))
        words = normalised.split()
        found_terms = {term for _, term in matches}
        offsets = {offset for offset, term in matches if term in self._abusive}
        hits = len(offsets)
        hit_words = {_WORD.match(normalised, offset)[0] for offset in offsets}

        fired = {
            name: not terms.isdisjoint(found_terms)
            for name, terms in self._lexicons.items()
        }
        for name, triggers in self._triggers.items():
            fired[name] = bool(
                triggers & found_terms and _COMPILED[name].search(" ".join(words))
            )
        fired["masked_profanity"] = any(
            spelling in lowered for spelling in _MASKED_PROFANITY
        )
        fired["repeated_abuse"] = hits > 1
        fired["dense_abuse"] = hits * _DENSE_ABUSE_WORDS_PER_TERM > len(words)
        fired["shouting"] = "!!" in text or (len(words) > 3 and text.isupper())
        votes = sum(fired[name] << bit for bit, name in enumerate(VOTERS))
        return Evidence(
            votes, sorted(found_terms & self._abusive | hit_words), hits, len(words)
        )
