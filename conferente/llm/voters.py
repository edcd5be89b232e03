"""Cheap, noisy labelling functions (voters) for toxicity. Each fires on a text or abstains."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from conferente.llm.lexicons import MinedTerms, TermOccurrences

# Common abusive English terms by category. Other languages are mined from labelled texts.
LEXICONS = {
    "name_calling": "asshole bastard bitch clown creep idiot idiots imbecile jerk loser losers"
    " moron morons scum scumbag".split(),
    "belittling": "brainless dumb idiotic ignorant incompetent pathetic stupid useless"
    " worthless".split(),
    "disgust": "disgusting filth filthy garbage repulsive subhuman trash ugly vermin vile".split(),
    "profanity": "bullshit crap damn fuck fucked fucker fucking piss shit shitty".split(),
}
# RE2 patterns for phrases and writing styles associated with abuse.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a complete|a total)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you|i hate you)\b",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b",
    "masked_word": r"[A-Za-z][*#$]{2,}[A-Za-z]",
    "shouting": r"(?:\b[A-Z]{3,}\b[^A-Za-z]+){4}",
    "exclaiming": r"[!?]{2}",
}
# Number of voters that high-confidence and possibly spurious mined terms are assigned to,
# round-robin.
_SURE_VOTERS, _LIKELY_VOTERS = 4, 2
_SURE_EVIDENCE, _LIKELY_EVIDENCE = 12.0, 8.0


@dataclass(frozen=True)
class Voters:
    """Lexicon voters, which fire on texts containing any of their terms, then regex voters."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @classmethod
    def with_mined(cls, mined: MinedTerms) -> "Voters":
        """Build the standard voters, plus lexicons of the mined terms they don't already cover."""
        standard_terms = TermOccurrences(pa.array(sum(LEXICONS.values(), []))).listed()
        is_new = np.array([term not in standard_terms for term in mined.terms], bool)
        terms = np.array(mined.terms, object)[is_new]
        evidence = mined.evidence()[is_new]
        confident_terms = terms[evidence >= _SURE_EVIDENCE].tolist()
        likely_terms = terms[
            (evidence >= _LIKELY_EVIDENCE) & (evidence < _SURE_EVIDENCE)
        ].tolist()
        lexicons = dict(LEXICONS)
        lexicons |= {
            f"sure_{n}": confident_terms[n::_SURE_VOTERS] for n in range(_SURE_VOTERS)
        }
        lexicons |= {
            f"likely_{n}": likely_terms[n::_LIKELY_VOTERS]
            for n in range(_LIKELY_VOTERS)
        }
        return cls(lexicons, PATTERNS)

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def ballots(self, texts: pa.Array) -> pa.Array:
        """Return each text's votes as a bitmask with one bit per voter."""
        term_masks: dict[str, int] = {}
        for voter_index, lexicon in enumerate(self.lexicons.values()):
            term_masks |= {
                term: term_masks.get(term, 0) | 1 << voter_index for term in lexicon
            }
        rows, terms = TermOccurrences(texts).hits(list(term_masks))
        vote_masks = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            vote_masks, rows, np.fromiter(term_masks.values(), np.int64)[terms]
        )
        for voter_index, pattern in enumerate(
            self.patterns.values(), len(self.lexicons)
        ):
            is_match = pc.match_substring_regex(texts, pattern).fill_null(False)
            vote_masks |= is_match.cast(pa.int64()).to_numpy() << voter_index
        return pa.array(vote_masks)

    def votes(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary matrix with one column per voter."""
        return vote_masks[:, None] >> np.arange(len(self.names)) & 1
