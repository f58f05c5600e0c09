"""Exact BPE encoding by backtracking (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).

A token sequence is the BPE encoding of a text if and only if every adjacent pair is the BPE
encoding of its own concatenated text. That sequence is unique, so it can be found left to right:
take the longest token compatible with its predecessor, and backtrack when there is none.

The search is vectorized across words, each advancing one step per NumPy call, so a corpus of rare
words costs little more than one of common words.
"""

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfrank.llm.piece_model import PieceModel
from shelfrank.llm.tasks import DirectMappedCache, bytes_and_offsets

WORDS_PER_BATCH = 30_000
# With fewer active words than this, a scalar loop is faster than vectorized steps.
MIN_VECTORIZED_WORDS = 48
# The automaton splits a long input into parallel lanes of this many bytes.
LANE_BYTES = 192
PAIR_CACHE_SIZE = 100_000

# This byte never occurs in valid UTF-8, so no match can cross a word boundary.
WORD_END = b"\xff"


class BacktrackingEncoder:
    """A BPE encoder for arrays of words, built once per task.

    Tokens are the model's ids, and ``none`` is the sentinel for no token. An out-of-vocabulary
    character falls back to byte tokens, which never merge.
    """

    def __init__(self, model: PieceModel) -> None:
        self.scores = model.scores
        self.none = len(model.kinds)
        self.texts = {token: piece for piece, token in model.ids.items()}
        vocab = {
            model.surfaces[token]: token
            for token in (*model.byte_ids, *model.ids.values())
        }
        self.matcher = LongestMatchAutomaton(vocab, self.none)
        self.sizes, self.shorter = np.zeros(self.none + 1, np.int64), np.full(
            self.none + 1, self.none
        )
        self.sizes[list(vocab.values())] = list(map(len, vocab))
        self.shorter[list(self.texts)] = [
            self.matcher.at_start(text[:-1].encode()) for text in self.texts.values()
        ]
        self.compatible = lru_cache(PAIR_CACHE_SIZE)(self._survives_merging)
        self.all_compatible = DirectMappedCache(self._survives_merging)

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word. Words must be valid UTF-8."""
        starts = range(0, max(len(words), 1), WORDS_PER_BATCH)
        return pa.concat_arrays(
            [
                _TokenSearch(self, words.slice(start, WORDS_PER_BATCH)).run()
                for start in starts
            ]
        )

    def merged(self, text: str) -> list[str]:
        """Apply BPE merges to a short text, highest score first and leftmost first on ties."""
        get_score, no_merge = self.scores.get, -math.inf
        symbols = list(text)
        scores = [
            get_score(left + right, no_merge)
            for left, right in zip(symbols, symbols[1:])
        ]
        while scores and (best_score := max(scores)) != no_merge:
            pos = scores.index(best_score)
            symbols[pos] += symbols.pop(pos + 1)
            del scores[pos]
            if pos > 0:
                scores[pos - 1] = get_score(symbols[pos - 1] + symbols[pos], no_merge)
            if pos < len(scores):
                scores[pos] = get_score(symbols[pos] + symbols[pos + 1], no_merge)
        return symbols

    def pair(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        """Pack two token ids into a single integer key."""
        return left * (self.none + 1) + right

    def _survives_merging(self, pair_key: int) -> bool:
        pieces = [
            self.texts[token]
            for token in divmod(pair_key, self.none + 1)
            if token in self.texts
        ]
        return self.merged("".join(pieces)) == pieces


class LongestMatchAutomaton:
    """An Aho-Corasick automaton over the reversed tokens, with lazily computed transitions.

    It scans text backwards. Its state is the longest substring from the current position that is a
    token suffix, which determines the longest token starting there.
    """

    def __init__(self, vocab: dict[bytes, int], sentinel_id: int) -> None:
        self.tokens = {**vocab, b"": sentinel_id}
        self.overlap = max(map(len, vocab))
        self.endings = [
            b"",
            *{piece[start:] for piece in vocab for start in range(len(piece))},
        ]
        self.states = {suffix: state for state, suffix in enumerate(self.endings)}
        self.outputs = np.fromiter(map(self.at_start, self.endings), np.int32)
        self.transitions = DirectMappedCache(self._transition)

    def at_start(self, text: bytes) -> int:
        """Return the longest token that is a prefix of ``text``."""
        return _longest_prefix_id(text, self.tokens)

    def everywhere(self, data: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte. Lanes overlap by the maximum token length."""
        padded = np.pad(
            data, (0, LANE_BYTES + self.overlap), constant_values=WORD_END[0]
        )
        columns = sliding_window_view(padded, LANE_BYTES + self.overlap)[
            ::LANE_BYTES, : len(data)
        ].T.copy()
        matches = np.empty(columns.shape, np.int32)
        states = np.zeros(columns.shape[1], np.int64)
        for pos in reversed(range(len(columns))):
            states = self.transitions(states << 8 | columns[pos])
            matches[pos] = self.outputs[states]
        return matches[:LANE_BYTES].T.ravel()[: len(data)]

    def _transition(self, transition_key: int) -> int:
        """Prepend a byte to the state. If the result is not a token suffix, fall back to its longest prefix that is."""
        state, byte = divmod(transition_key, 256)
        return _longest_prefix_id(bytes([byte]) + self.endings[state], self.states)


class _TokenSearch:
    """The backtracking search over a batch of concatenated words.

    Only one valid token sequence ends at any position. So ``arriving``, the token ending at each
    position, serves as the stack, and a position marked in the ``failed`` bitset never needs a retry.
    """

    def __init__(self, encoder: BacktrackingEncoder, words: pa.BinaryArray) -> None:
        data, self.offsets = bytes_and_offsets(
            pc.binary_join_element_wise(words, WORD_END, b"")
        )
        self.encoder = encoder
        self.longest = encoder.matcher.everywhere(data)
        self.arriving = np.full(len(data), encoder.none, np.int32)
        self.failed = np.zeros(len(data) // 8 + 1, np.uint8)

    def run(self) -> pa.ListArray:
        """Run the search and return the token ids of each word."""
        positions = self.offsets[:-1]
        ends = self.offsets[1:] - 1
        tokens = self.longest[positions].astype(np.int64)
        while len(active := np.flatnonzero(positions < ends)) >= MIN_VECTORIZED_WORDS:
            (positions, tokens), ends = (
                self._step(positions[active], tokens[active]),
                ends[active],
            )
        for word_state in zip(
            positions[active].tolist(), tokens[active].tolist(), ends[active].tolist()
        ):
            self._finish(*word_state)
        token_ends = np.flatnonzero(self.arriving != self.encoder.none)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, self.offsets).astype(np.int32),
            self.arriving[token_ends],
        )

    def _step(
        self, positions: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each word one step: accept its candidate token, try a shorter one, or backtrack if none is left."""
        encoder = self.encoder
        prev_tokens = self.arriving[positions].astype(np.int64)
        token_ends = positions + encoder.sizes[tokens]
        is_exhausted = tokens == encoder.none
        is_viable = self.failed[token_ends >> 3] >> (token_ends & 7) & 1 == 0
        is_valid = (
            ~is_exhausted
            & is_viable
            & (encoder.all_compatible(encoder.pair(prev_tokens, tokens)) == 1)
        )
        dead_ends = positions[is_exhausted]
        accepted = np.flatnonzero(is_valid)
        np.bitwise_or.at(
            self.failed, dead_ends >> 3, (1 << (dead_ends & 7)).astype(np.uint8)
        )
        self.arriving[dead_ends], self.arriving[token_ends[accepted]] = (
            encoder.none,
            tokens[accepted],
        )
        tokens = np.where(
            is_valid,
            self.longest[token_ends],
            encoder.shorter[np.where(is_exhausted, prev_tokens, tokens)],
        )
        return (
            np.where(
                is_valid,
                token_ends,
                positions - is_exhausted * encoder.sizes[prev_tokens],
            ),
            tokens,
        )

    def _finish(self, pos: int, token: int, word_end: int) -> None:
        """Finish the search for a single word in a scalar loop."""
        encoder = self.encoder
        tables = (
            self.longest,
            self.arriving,
            self.failed,
            encoder.sizes,
            encoder.shorter,
        )
        longest, token_ending_at, failed, sizes, shorter = map(memoryview, tables)
        while pos < word_end:
            prev_token = token_ending_at[pos]
            token_end = pos + sizes[token]
            if token == encoder.none:
                failed[pos >> 3] |= 1 << (pos & 7)
                token_ending_at[pos] = encoder.none
                pos = pos - sizes[prev_token]
                token = shorter[prev_token]
            elif not failed[token_end >> 3] >> (
                token_end & 7
            ) & 1 and encoder.compatible(encoder.pair(prev_token, token)):
                token_ending_at[token_end] = token
                pos, token = token_end, longest[token_end]
            else:
                token = shorter[token]


def _longest_prefix_id(text: bytes, ids: dict[bytes, int]) -> int:
    while text not in ids:
        text = text[:-1]
    return ids[text]
