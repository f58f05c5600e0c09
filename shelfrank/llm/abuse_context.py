"""Context weighting for abusive terms, to distinguish direct abuse from quoted or negated uses."""

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

CONTEXT_WORDS = 4

# Symbols inside a word are part of the token, since they may be obfuscated letters.
TOKEN = re.compile(r"\$?\w+(?:[@$*!]\w+)*")
QUOTATION = re.compile(
    r'"[^"\n]{1,300}"|[“„][^“”„\n]{1,300}[”“]|«[^«»\n]{1,300}»|^>.*', re.MULTILINE
)
QUOTED_FACTOR = 0.05

# Cue words in English, German, French and Spanish, and the multiplier each category applies to a term's score.
REPORTING_CUES = frozenset(
    "said says wrote called calling quote quoted word term insult slur "
    "sagte schrieb nannte wort zitat dit écrit traité mot insulte dijo escribió llamó palabra insulto".split()
)
NEGATION_CUES = frozenset(
    "not never nobody isn aren wasn nicht kein keine nie pas jamais nunca nadie".split()
)
SECOND_PERSON_CUES = frozenset(
    "you your yourself du dich dein deine ihr tu toi vous tú eres usted".split()
)
CUE_FACTORS = ((REPORTING_CUES, 0.12), (NEGATION_CUES, 0.5), (SECOND_PERSON_CUES, 1.25))


def fold_case(text: bytes) -> str:
    """Decode UTF-8 bytes and case-fold the result."""
    return text.decode(errors="replace").casefold()


def context_factors(text: str, positions: Iterable[int]) -> Iterator[float]:
    """Yield a multiplier for each token of ``text`` at ``positions``, based on quoting and nearby cue words."""
    tokens = list(TOKEN.finditer(text))
    quotation_bounds = [
        bound for quotation in QUOTATION.finditer(text) for bound in quotation.span()
    ]
    for pos in positions:
        window = {
            token[0]
            for token in tokens[max(0, pos - CONTEXT_WORDS) : pos + CONTEXT_WORDS + 1]
        }
        is_quoted = bisect_right(quotation_bounds, tokens[pos].start()) % 2
        cue_factor = math.prod(
            factor for cues, factor in CUE_FACTORS if not cues.isdisjoint(window)
        )
        yield cue_factor * (QUOTED_FACTOR if is_quoted else 1.0)
