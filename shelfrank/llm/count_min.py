"""A count-min sketch (Cormode and Muthukrishnan, 2005) for detecting possible duplicate keys.

The sketch scales with its input and is never collected on one node. It is a table of blocks, each
with four rows of sixteen counters, and a key hashes to one counter in every row of one block. Counters
saturate at two, so a block is two 64-bit masks: the counters that reached one and those that reached two.
Collisions can only increase a counter, so there are no false negatives.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.bits import single_bit_mask
from shelfrank.llm.tasks import Batches, map_batches
from shelfrank.sources.workspace import materialize

DEPTH, WIDTH = 4, 16
# Gives a false positive rate of about 1% for keys that occur once.
KEYS_PER_BLOCK = 4
# Limit task memory by capping the blocks merged per shard and the keys sketched per batch.
MAX_SHARD_BLOCKS = 1 << 21
KEYS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class RepeatSketch:
    """A merged sketch: its number of ``blocks`` and the materialized ``counters`` that reached two."""

    blocks: int
    counters: DataFrame

    def maybe_repeated(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` may be a duplicate, meaning that all its counters reached two."""
        block, mask = _block_and_mask(F.col(key), self.blocks)
        all_saturated = (block == F.col("block")) & (
            F.col("twice").bitwiseAND(mask) == mask
        )
        return df.join(self.counters, all_saturated, "left_semi")


def build_repeat_sketch(
    df: DataFrame, key: str, keys_per_block: float = KEYS_PER_BLOCK
) -> RepeatSketch:
    """Build partial sketches of the ``key`` column within each partition, then merge them by shard."""
    num_blocks = max(1, math.ceil(df.count() / keys_per_block))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks_per_shard = min(
        MAX_SHARD_BLOCKS, math.ceil(num_blocks / (4 * num_partitions))
    )

    def sketch_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= KEYS_PER_BATCH:
                yield _sparse_sketch(pa.Table.from_batches(buffer), blocks_per_shard)
                buffer = []
        if buffer:
            yield _sparse_sketch(pa.Table.from_batches(buffer), blocks_per_shard)

    def merge_shard(shard_key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        once, twice = np.zeros((2, blocks_per_shard), np.int64)
        for batch in batches:
            for sketch in zip(batch["offsets"], batch["once"], batch["twice"]):
                offsets, partial_once, partial_twice = (
                    values.values.to_numpy() for values in sketch
                )
                twice[offsets] |= partial_twice | (once[offsets] & partial_once)
                once[offsets] |= partial_once
        offsets = np.flatnonzero(twice)
        yield pa.record_batch(
            [shard_key[0].as_py() * blocks_per_shard + offsets, twice[offsets]],
            names=["block", "twice"],
        )

    hashed = df.select(*_block_and_mask(F.col(key), num_blocks)).toDF("block", "mask")
    schema = "shard long, offsets array<int>, once array<long>, twice array<long>"
    partial_sketches = map_batches(hashed, sketch_partition, schema)
    merged = partial_sketches.groupBy("shard").applyInArrow(
        merge_shard, "block long, twice long"
    )
    return RepeatSketch(num_blocks, materialize(merged, "sketch"))


def _block_and_mask(key: Column, num_blocks: int) -> tuple[Column, Column]:
    """Hash a key to its block index and the bitmask of its counters in that block."""
    counter_bits = [
        single_bit_mask(row * WIDTH + F.pmod(F.xxhash64(key, F.lit(row)), F.lit(WIDTH)))
        for row in range(DEPTH)
    ]
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)), reduce(
        lambda left, right: left.bitwiseOR(right), counter_bits
    )


def _sparse_sketch(hashed_keys: pa.Table, blocks_per_shard: int) -> pa.RecordBatch:
    """Build a sketch containing only the non-empty blocks, with one row per shard."""
    block, mask = (column.to_numpy() for column in hashed_keys.sort_by("block").columns)
    # Exclusive prefix OR by doubling: the counters set by preceding keys in the same block.
    prefix_mask = np.zeros_like(mask)
    step = 1
    while (same_block := block[step:] == block[:-step]).any():
        prefix_mask[step:] |= np.where(same_block, (prefix_mask | mask)[:-step], 0)
        step *= 2
    block_ids, block_starts = np.unique(block, return_index=True)
    once = np.bitwise_or.reduceat(mask, block_starts)
    twice = np.bitwise_or.reduceat(mask & prefix_mask, block_starts)

    shards, shard_starts = np.unique(block_ids // blocks_per_shard, return_index=True)
    shard_bounds = np.append(shard_starts, len(block_ids)).astype(np.int32)
    offsets = (block_ids % blocks_per_shard).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(shard_bounds, values)
        for values in (offsets, once, twice)
    ]
    return pa.record_batch(
        [shards, *list_arrays], names=["shard", "offsets", "once", "twice"]
    )
