"""Utilities for processing Arrow batches in Python with bounded memory."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with batches limited to ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default batch size suits narrow rows; text takes many times more memory once split into words.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    result_ddl: str,
    mapper_factory: Callable[[], Callable[[bytes], tuple]],
) -> DataFrame:
    """Replace the last column, which holds the text, with the computed columns declared in ``result_ddl``.

    ``mapper_factory`` is called once per task and returns a function that maps a text to the new column values.
    """
    result_schema = StructType.fromDDL(result_ddl)
    schema = StructType([*df.schema.fields[:-1], *result_schema.fields])
    names = schema.names
    arrow_types = to_arrow_schema(result_schema).types

    def process_batches(batches: Batches) -> Batches:
        mapper = mapper_factory()
        for batch in filter(len, batches):
            *passthrough, texts = batch.columns
            values = zip(*map(mapper, texts.to_pylist()))
            yield pa.record_batch(
                [*passthrough, *map(pa.array, values, arrow_types)], names=names
            )

    return map_batches(df, process_batches, schema)


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of each batch as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def bytes_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the offsets that delimit each value."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class WordCache(dict):
    """Memoizes ``compute(word)`` for a bounded number of short words. A cache hit runs no Python code."""

    MAX_WORDS = 300_000
    MAX_WORD_LENGTH = 64

    def __init__(self, compute: Callable[[Hashable], object]) -> None:
        self.compute = compute

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= self.MAX_WORD_LENGTH:
            if len(self) >= self.MAX_WORDS:
                self.clear()
            self[word] = value
        return value


class DirectMappedCache:
    """Memoizes ``compute`` over key arrays in a fixed-size table. Keys must be below 2**40 and results below 2**23.

    Each key maps to one slot, which packs the key and result into one integer until a colliding key evicts it.
    """

    SLOT_BITS, RESULT_BITS = 21, 23
    # Odd multiplier for hashing keys to slots.
    MIXER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, compute: Callable[[int], int]) -> None:
        self.compute, self.entries = compute, np.full(1 << self.SLOT_BITS, -1)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = (
            keys.view(np.uint64) * self.MIXER >> np.uint64(64 - self.SLOT_BITS)
        ).view(np.int64)
        entries = self.entries[slots]
        if len(misses := np.flatnonzero(entries >> self.RESULT_BITS != keys)):
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = np.fromiter(
                map(self.compute, missing_keys.tolist()), np.int64, len(missing_keys)
            )
            entries[misses] = self.entries[slots[misses]] = (
                missing_keys << self.RESULT_BITS | results
            )[inverse]
        return entries & (1 << self.RESULT_BITS) - 1


class UnionFind:
    """Task-local union-find, so that a dense component emits one edge per node instead of all pairs."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        root = self.root
        while not np.array_equal(left_roots := root[left], right_roots := root[right]):
            np.minimum.at(
                root,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while not np.array_equal(root, grandparents := root[root]):
                root[:] = grandparents

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots."""
        nodes = np.flatnonzero(self.root != np.arange(len(self.root)))
        return nodes, self.root[nodes]
