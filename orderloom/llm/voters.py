"""Term extraction, and the lexicon and regex labelling functions (voters) used for toxicity detection."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import Ragged, find_sorted_indices
from orderloom.llm.words import STRIP_PUNCTUATION_TABLE, Words

# Abusive words by theme and language. Each entry is one voter.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin dumbass stupid loser losers jerk clown",
    "contempt": "worthless pathetic disgusting despicable repulsive vile",
    "dehumanising": "scum scumbag trash vermin filth subhuman parasites",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch",
    "german": "arschloch dummkopf vollidiot trottel abschaum mistkerl versager",
    "french": "connard connasse salaud abruti crétin imbécile ordure",
    "spanish": "idiota imbécil estúpido gilipollas cabrón pendejo escoria",
}
# Regular expressions for abusive phrases. Each entry is one voter.
PATTERNS = {
    "abuse": r"(?i)\byou(?:'re| are)? (?:such |so |an? |just )*(?:idiot|moron|fool|loser|stupid|dumb|ugly|useless)\b",
    "threats": r"(?i)\b(?:kill your ?self|hope you die|i(?:'ll| will) (?:kill|hurt|destroy) you|deserves? to die)\b",
    "dismissals": r"(?i)\b(?:shut up|go to hell|nobody (?:likes|wants) you|i hate you|screw you)\b",
    "masked_words": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[$*]{2}hole|[1!]d[i1!][o0]t|m0r[o0]n)",
    "shouting": r"[A-Z]{3}!{2}",
}
# Word prefixes of these byte lengths serve as stems, so that inflections and compounds share terms.
_STEM_BYTES = (4, 6)
# UTF-8 byte sequences for no-break space, quotation marks, dashes and other non-ASCII punctuation.
_MULTIBYTE_PUNCTUATION = (
    re.compile(rb"\xc2[\x80-\xbf]"),
    re.compile(rb"\xe2\x80[\x80-\xbf]"),
)


def _split_words(texts: pa.Array) -> Words:
    content, offsets = Ragged.of_bytes(pc.utf8_lower(texts))
    for num_bytes, pattern in enumerate(_MULTIBYTE_PUNCTUATION, 2):
        content = pattern.sub(b" " * num_bytes, content)
    return Words.of(
        Ragged(np.frombuffer(content, np.uint8), offsets).to_binary(),
        STRIP_PUNCTUATION_TABLE,
    )


def extract_term_hashes(texts: pa.Array) -> Ragged:
    """Return the hashes of each text's lowercased words and their stems, including duplicates."""
    words = _split_words(texts)
    word_hashes = words.hashes().values
    stem_hashes = [
        np.where(words.lengths > size, words.beginnings(size), word_hashes)
        for size in _STEM_BYTES
    ]
    return Ragged(
        np.stack([word_hashes, *stem_hashes], axis=1).ravel(),
        words.bounds * (1 + len(stem_hashes)),
    )


def lexicon_of(words: str) -> np.ndarray:
    """Return the term hashes of a space-separated word list, without stems."""
    return _split_words(pa.array([words])).hashes().values


class Vocabulary:
    """A set of unique ``terms``, indexed in sorted order."""

    _SCREEN_BITS = 20

    def __init__(self, *terms: np.ndarray) -> None:
        self.terms = np.unique(np.concatenate([np.empty(0, np.uint64), *terms]))

    def found_in(self, terms: Ragged) -> Ragged:
        """Return the distinct vocabulary indices of the terms in each text."""
        prefilter = np.zeros(1 << self._SCREEN_BITS, bool)
        prefilter[self.terms >> 64 - self._SCREEN_BITS] = True
        candidates = np.flatnonzero(
            prefilter[(terms.values >> 64 - self._SCREEN_BITS).view(np.int64)]
        )
        indices = find_sorted_indices(self.terms, terms.values[candidates])
        in_vocab = indices >= 0
        return Ragged(
            indices[in_vocab].astype(np.int32),
            np.searchsorted(candidates[in_vocab], terms.bounds),
        ).distinct()


class VoterEnsemble:
    """Labelling functions that either flag a text or abstain, ordered as ``lexicons`` followed by ``patterns``."""

    # Counts for every vote combination are collected to the driver, so cap the combinations at about a million.
    MAX_VOTERS = 20

    def __init__(self, lexicons: Sequence[np.ndarray], patterns: Sequence[str]) -> None:
        self.size = len(lexicons) + len(patterns)
        if not 0 < self.size <= self.MAX_VOTERS:
            raise ValueError(f"a panel has 1 to {self.MAX_VOTERS} voters")
        self.vocabulary = Vocabulary(*lexicons)
        self._patterns = dict(enumerate(patterns, len(lexicons)))
        self._term_votes = np.zeros(len(self.vocabulary.terms), np.int64)
        for voter_index, lexicon in enumerate(lexicons):
            self._term_votes[np.isin(self.vocabulary.terms, lexicon)] |= (
                1 << voter_index
            )

    def votes(self, texts: pa.Array, terms: Ragged) -> np.ndarray:
        """Return a bitmask per text, with one bit set for each voter that flags it."""
        matches = self.vocabulary.found_in(terms)
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(votes, matches.owners(), self._term_votes[matches.values])
        for voter_index, pattern in self._patterns.items():
            votes[
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            ] |= (1 << voter_index)
        return votes
