"""Test encoding, decoding and token counts against the sentencepiece and tokenizers libraries."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfrank.llm.backtracking import (
    MIN_VECTORIZED_WORDS,
    WORDS_PER_BATCH,
    BacktrackingEncoder,
)
from shelfrank.llm.piece_codec import decode, encode
from shelfrank.llm.piece_model import PieceModel
from shelfrank.llm.queries import BYTE_BPE_FILE, PIECE_MODEL_FILE, tokenizer_file
from shelfrank.llm.tasks import DirectMappedCache
from shelfrank.llm.token_counts import ByteBpe, count_tokens
from tests.llm.support import documents, make_edge_case_rows, random_text
from tests.support import sort_rows, collect_sorted


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(tokenizer_file(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def encoder(model) -> BacktrackingEncoder:
    return BacktrackingEncoder(model)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL_FILE)))


@pytest.fixture(scope="module")
def rows(model) -> list[tuple]:
    rng, pieces = random.Random(1), sorted(model.ids)
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *("".join(rng.choices(pieces, k=30)) for _ in range(300)),
        *("".join(rng.choices(" \n\t\xa0'sd1.aé▁", k=30)) for _ in range(300)),
        *(
            "a".join(characters[start : start + 4096])
            for start in range(0, len(characters), 4096)
        ),
        *(
            f"x{character * size}y"
            for character in " =a\n"
            for size in [*range(70), 20_000]
        ),
        random_text(1, 20_000).replace(" ", ""),
    ]
    return [*enumerate(texts), *make_edge_case_rows(10_000)]


@settings(max_examples=500, deadline=None)
@given(st.text("aeinrst-=.é漢", min_size=1, max_size=40))
def test_backtracking_encoder_matches_sentencepiece(encoder, library, word):
    for copies in (1, MIN_VECTORIZED_WORDS):
        assert (
            encoder.encode(pa.array([f" {word}".encode()] * copies)).to_pylist()
            == [library.encode(word)] * copies
        )


def test_batched_words_are_encoded_independently(model, encoder, library):
    rng = random.Random(2)
    pieces = sorted(piece for piece in model.ids if " " not in piece)
    words = [
        "".join(rng.choices(pieces, k=rng.randint(1, 4)))
        for _ in range(WORDS_PER_BATCH + 1000)
    ]
    assert encoder.encode(
        pa.array([f" {word}".encode() for word in words])
    ).to_pylist() == library.encode(words)


def test_cache_returns_correct_values_on_slot_collisions(monkeypatch):
    monkeypatch.setattr(DirectMappedCache, "SLOT_BITS", 2)
    cache = DirectMappedCache(lambda key: key % 1000)
    for keys in np.random.default_rng(1).choice(
        [0, 1, 2, 3, 999, 1001, 2**40 - 1], (20, 30)
    ):
        assert cache(keys).tolist() == (keys % 1000).tolist()


@pytest.mark.parametrize("texts", [[None, "", None], ["", "a b", None, " ", "c"]])
def test_bos_and_eos_options_apply_to_every_text(spark, model, library, texts):
    docs = documents(spark, enumerate(texts)).coalesce(1)
    for add_bos, add_eos in [(False, False), (True, False), (True, True)]:
        expected = library.encode(
            [text or "" for text in texts], add_bos=add_bos, add_eos=add_eos
        )
        assert collect_sorted(encode(docs, model, add_bos, add_eos)) == sort_rows(
            enumerate(expected)
        )


def test_round_trip_matches_sentencepiece(spark, model, library, rows):
    expected = [
        (doc_id, ids := library.encode(text or "", add_eos=True), library.decode(ids))
        for doc_id, text in rows
    ]
    assert collect_sorted(
        decode(encode(documents(spark, rows), model, add_end=True), model)
    ) == sort_rows(expected)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(1)
    ids = [0, 1, 2, model.ids[" "], model.ids["  "], model.ids[" the"], model.ids["in"]]
    ids += [model.byte_ids[byte] for byte in " é▁🙂".encode()]
    sequences = [rng.choices(ids, k=rng.randrange(6)) for _ in range(3000)]
    expected = [
        (doc_id, sequence, library.decode(sequence) or "")
        for doc_id, sequence in enumerate(sequences)
    ]
    expected += [(-1, None, ""), (-2, [32_000, None], library.decode([0, 0]))]
    encoded_df = spark.createDataFrame(
        [row[:2] for row in expected], "doc_id long, ids array<int>"
    )
    assert collect_sorted(decode(encoded_df, model)) == sort_rows(expected)


def test_token_counts_match_reference(spark, rows):
    path = tokenizer_file(BYTE_BPE_FILE)
    texts = [text or "" for _, text in rows]
    encoded = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    expected = [
        (row[0], len(text.encode()), len(tokens.ids))
        for row, text, tokens in zip(rows, texts, encoded)
    ]
    assert collect_sorted(
        count_tokens(documents(spark, rows), ByteBpe.load(path))
    ) == sort_rows(expected)


def test_rejects_unsupported_tokenizer_formats():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(tokenizer_file("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="SentencePiece"):
        PieceModel.load(tokenizer_file(BYTE_BPE_FILE))
