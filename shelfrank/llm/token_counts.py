"""Count byte-level BPE tokens without materializing the token sequence."""

import json
import re
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import groupby
from pathlib import Path

from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from shelfrank.llm.corpus import select_utf8_texts
from shelfrank.llm.tasks import WordCache, map_texts

# Byte-level pre-tokenization regex, with placeholders for letters (L), numbers (N) and whitespace (S).
SPLIT_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
MAX_BMP_CODE_POINT = 0xFFFF
NON_BMP_PATTERN = re.compile(rb"[\xf0-\xf4]")

# A symbol pair is packed into one integer lookup key, with the left symbol shifted by this many bits.
PAIR_SHIFT = 24
REMOVED_TOKEN = -1


@dataclass(frozen=True)
class ByteBpe:
    """Tokenizer data needed for counting: byte symbol ids, merge ranks and results, and added tokens."""

    byte_symbols: list[int]
    ranks: dict[int, int]
    results: list[int]
    added_tokens: list[str]

    @classmethod
    def load(cls, path: str | Path) -> "ByteBpe":
        """Load a ``tokenizers`` JSON file, rejecting unsupported features that would change the counts."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type"), config["normalizer"])
            != ("BPE", "ByteLevel", None)
            or (
                pre_tokenizer["add_prefix_space"]
                or not pre_tokenizer.get("use_regex", True)
            )
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return cls(
            byte_symbols=[vocab[character] for character in _byte_characters()],
            ranks={
                vocab[left] << PAIR_SHIFT | vocab[right]: rank
                for rank, (left, right) in enumerate(merges)
            },
            results=[vocab[left + right] for left, right in merges],
            added_tokens=[token["content"] for token in added_tokens],
        )

    def count_piece(self, piece: str) -> int:
        """Count the tokens in a pre-tokenized piece: its byte length minus the number of merges applied.

        Symbols form a linked list, and a heap yields the lowest-ranked adjacent pair, leftmost
        first. Heap entries made stale by an earlier merge are skipped when popped.
        """
        get_rank = self.ranks.get
        merge_results = self.results
        symbols = [self.byte_symbols[byte] for byte in piece.encode()]
        count = len(symbols)
        # One sentinel terminates both ends of the list, since it is also the element at index -1.
        symbols.append(REMOVED_TOKEN)
        prev_pos = list(range(-1, count))
        next_pos = list(range(1, count + 2))
        heap = [
            (rank, pos)
            for pos in range(count - 1)
            if (rank := get_rank(symbols[pos] << PAIR_SHIFT | symbols[pos + 1]))
            is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right = next_pos[pos]
            if get_rank(symbols[pos] << PAIR_SHIFT | symbols[right]) != rank:
                continue
            symbols[pos] = merged = merge_results[rank]
            symbols[right] = REMOVED_TOKEN
            next_pos[pos] = right = next_pos[right]
            prev_pos[right], left = pos, prev_pos[pos]
            count -= 1
            if (rank := get_rank(symbols[left] << PAIR_SHIFT | merged)) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank(merged << PAIR_SHIFT | symbols[right])) is not None:
                heappush(heap, (rank, pos))
        return count


def count_tokens(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` (UTF-8) and ``n_tokens`` of its full text.

    No BOS or EOS token is added, and each added token found in the text counts as one. Null text is
    treated as empty, and an unbroken word of any length takes O(n log n) time. Duplicate rows and null
    ids are counted like any other, other columns are ignored, and empty input gives empty output.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(vars(tokenizer))
    # Matching is several times faster with BMP-only character classes, which cover most texts.
    patterns = _split_pattern(MAX_BMP_CODE_POINT), _split_pattern(sys.maxunicode)
    added_token_pattern = (
        "|".join(map(re.escape, sorted(tokenizer.added_tokens, key=len, reverse=True)))
        or "(?!)"
    )

    def build_counter() -> Callable[[bytes], tuple[int, int]]:
        count_piece = WordCache(
            ByteBpe(**tokenizer_broadcast.value).count_piece
        ).__getitem__
        bmp_regex, unicode_regex, added_token_regex = map(
            re.compile, (*patterns, added_token_pattern)
        )

        def count_bytes_and_tokens(text: bytes) -> tuple[int, int]:
            split_regex = unicode_regex if NON_BMP_PATTERN.search(text) else bmp_regex
            segments = added_token_regex.split(text.decode(errors="replace"))
            bpe_token_count = sum(
                sum(map(count_piece, split_regex.findall(segment)))
                for segment in segments
            )
            return len(text), bpe_token_count + len(segments) - 1

        return count_bytes_and_tokens

    return map_texts(
        select_utf8_texts(docs), "n_bytes long, n_tokens long", build_counter
    )


def _byte_characters() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise the next unused one from U+0100."""
    invisible_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


@cache
def _split_pattern(last: int) -> str:
    """Fill in ``SPLIT_PATTERN`` for code points up to and including ``last``.

    Which characters are letters depends on the Unicode version, so the character classes come
    from the installed ``tokenizers`` library rather than from Python.
    """
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, last + 1))))

    def build_ranges(char_class: str) -> str:
        code_points = map(
            ord,
            normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
                characters
            ),
        )
        runs = (
            list(run)
            for _, run in groupby(
                enumerate(code_points), key=lambda pair: pair[1] - pair[0]
            )
        )
        return "".join(f"{chr(run[0][1])}-{chr(run[-1][1])}" for run in runs)

    return SPLIT_PATTERN.format(
        L=build_ranges(r"\p{L}"), N=build_ranges(r"\p{N}"), S=build_ranges(r"\s")
    )
