"""Encode text to token ids and decode it back, matching the output of the SentencePiece library."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.backtracking import BacktrackingEncoder
from shelfrank.llm.corpus import select_utf8_texts
from shelfrank.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, PieceModel
from shelfrank.llm.tasks import Batches, bytes_and_offsets, map_batches
from shelfrank.schemas import require_columns

ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(
    docs: DataFrame, model: PieceModel, add_begin: bool = False, add_end: bool = False
) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id`` and token ``ids``, optionally adding BOS and EOS ids.

    Null and empty texts get only the requested BOS and EOS ids. Time and memory are linear in the text
    length. Duplicate rows and null ids are encoded as usual, other columns are ignored, and empty
    input produces empty output. When two merges have the same score, the leftmost is applied first.
    """
    if (add_begin and model.begin_id is None) or (add_end and model.end_id is None):
        raise ValueError("The model has no such control id")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def encode_batches(batches: Batches) -> Batches:
        encoder = None
        for batch in filter(len, batches):
            encoder = encoder or _Encoder(
                PieceModel(**broadcast_model.value), add_begin, add_end
            )
            yield batch.drop_columns("text").append_column(
                "ids", encoder.sequences(batch["text"])
            )

    return map_batches(
        select_utf8_texts(docs), encode_batches, "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's token ids and return ``doc_id``, ``ids`` and ``text``.

    Null ``ids`` decode to an empty string, control ids produce no text, and each invalid UTF-8 byte
    becomes U+FFFD. A null or out-of-vocabulary id decodes as the unknown piece.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(vars(model))

    def decode_batches(batches: Batches) -> Batches:
        decoder = _Decoder(PieceModel(**broadcast_model.value))
        for batch in batches:
            yield batch.append_column("text", decoder.texts(batch["ids"]))

    require_columns(encoded, "doc_id", "ids")
    df = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return map_batches(df, decode_batches, "doc_id long, ids array<int>, text string")


class _Encoder:
    def __init__(self, model: PieceModel, add_begin: bool, add_end: bool) -> None:
        self.model = model
        self.add_begin = add_begin
        self.add_end = add_end
        self.words = BacktrackingEncoder(model)

    def sequences(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Split a batch before each run of spaces, a boundary no piece crosses, and encode each distinct word once."""
        data, offsets = bytes_and_offsets(
            pa.array(map(self._normalised, texts.to_pylist()), pa.binary())
        )
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        encoded = self.words.encode(words.dictionary).take(words.indices)
        return self._framed(
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _normalised(self, text: bytes) -> bytes:
        normalised = " " * self.model.dummy_prefix + text.decode(
            errors="replace"
        ).replace(SPACE_MARK, " ")
        return normalised.encode() if text else b""

    def _framed(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        if self.add_begin:
            ids = np.insert(ids, offsets[:-1], self.model.begin_id)
            offsets = offsets + np.arange(len(offsets))
        if self.add_end:
            ids = np.insert(ids, offsets[1:], self.model.end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.surfaces = pa.array(model.surfaces, pa.binary())
        self.kinds = np.array(model.kinds, np.int8)

    def texts(self, sequences: pa.ListArray) -> pa.Array:
        """Look up the piece bytes for the whole batch at once, then decode each sequence separately."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.kinds)), ids, self.model.unknown_id)
        lengths = pc.list_value_length(sequences).fill_null(0).to_numpy()
        row_offsets = np.cumulative_sum(lengths, include_initial=True).tolist()
        _, offsets, data = self.surfaces.take(ids).buffers()
        offsets, data, kinds = (
            np.frombuffer(offsets, np.int32),
            memoryview(data),
            self.kinds[ids],
        )
        texts = [
            self._text(kinds[start:end], offsets[start : end + 1], data)
            for start, end in pairwise(row_offsets)
        ]
        return pa.array(texts, pa.string())

    def _text(self, kinds: np.ndarray, offsets: np.ndarray, data: memoryview) -> str:
        is_control = kinds == CONTROL
        # Split at control ids so that bytes on either side cannot combine into one character.
        boundaries = [offsets[0], *offsets[:-1][is_control], offsets[-1]]
        text = "".join(
            _decode_utf8_lossy(data[start:end]) for start, end in pairwise(boundaries)
        )
        starts_with_normal_piece = text and kinds[is_control.argmin()] == NORMAL
        return (
            text.removeprefix(" ")
            if self.model.dummy_prefix and starts_with_normal_piece
            else text
        )


def _decode_utf8_lossy(data: memoryview) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return str(data, "utf-8", "surrogateescape").translate(ESCAPED_BYTES)
