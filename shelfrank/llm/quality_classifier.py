"""Document quality classifier: logistic regression on hashed word n-grams."""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import select_utf8_texts
from shelfrank.llm.ftrl import FtrlOptimizer, SparseVector, sigmoid
from shelfrank.llm.tasks import Batches, hash_words, map_batches, map_texts, records
from shelfrank.sources.workspace import checkpoint

EPOCHS = 4
# Cap the shard count because each shard sends its optimizer state to the driver every epoch.
EXAMPLES_PER_SHARD, MAX_SHARDS = 2000, 16

# A word shape preserves length, case and punctuation: "Sale!!" becomes "Aaaa!!".
WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
# Odd multipliers that give n-grams, word shapes and repeated-word shapes distinct hashes.
NEXT_WORD, AS_SHAPE, AS_REPEAT = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


@dataclass(frozen=True)
class NgramHasher:
    """Converts text to a sparse vector of ``2**bits`` hashed features plus a bias feature.

    Counts word and word-shape n-grams up to length ``order``. Shape features let a model detect
    low-quality text made of unseen words. Values are the square roots of relative frequencies,
    so the hashed features have unit L2 norm regardless of text length.
    """

    order: int = 2
    bits: int = 18

    @property
    def size(self) -> int:
        """The number of features, including the bias."""
        return (1 << self.bits) + 1

    def __call__(self, text: bytes) -> SparseVector:
        word_hashes = hash_words(text.split())
        shape_hashes = hash_words(text.translate(WORD_SHAPE_TABLE).split()) * AS_SHAPE
        shape_hashes[1:][word_hashes[1:] == word_hashes[:-1]] *= AS_REPEAT
        ngrams = []
        for sequence in (word_hashes, shape_hashes):
            ngrams.append(sequence)
            for offset in range(1, self.order):
                ngrams.append(ngrams[-1][:-1] * NEXT_WORD + sequence[offset:])
        buckets = (np.concatenate(ngrams) >> np.uint64(64 - self.bits)).astype(np.int32)
        indices, counts = np.unique(buckets, return_counts=True)
        return np.append(indices, self.size - 1), np.append(
            np.sqrt(counts / len(buckets)), 1.0
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per ``hasher`` feature."""

    hasher: NgramHasher
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability of label 1 given its full text.

        The score depends only on the text. Null and empty texts are scored on the bias alone.
        Duplicate rows and null ids are scored normally, other columns are ignored, and empty
        input produces empty output.
        """
        hasher = self.hasher
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_probability(text: bytes) -> tuple[float]:
            indices, values = hasher(text)
            return (sigmoid(broadcast_weights.value[indices] @ values),)

        return map_texts(
            select_utf8_texts(docs), "score double", lambda: predict_probability
        )


def fit_quality_model(
    examples: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    epochs: int = EPOCHS,
) -> QualityModel:
    """Fit a model on the output of ``labels.sample_training_examples``. With no examples, every text scores 0.5.

    Uses iterative parameter mixing: in each epoch, every shard trains from the broadcast state and the results
    are averaged (McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron",
    2010). Sharding and row order are derived from the ids, so the fit is deterministic across retries and clusters.
    """
    examples = checkpoint(examples)
    num_shards = min(
        MAX_SHARDS, max(1, math.ceil(examples.count() / EXAMPLES_PER_SHARD))
    )
    shard_id = F.pmod(F.hash("doc_id"), F.lit(num_shards))
    sharded = examples.repartitionById(num_shards, shard_id).sortWithinPartitions(
        F.xxhash64("doc_id")
    )
    sharded = checkpoint(sharded.select("text", "label"))
    state = np.zeros((2, hasher.size))
    for _ in range(epochs):
        state = _train_epoch(sharded, state, hasher, optimizer)
    return QualityModel(hasher, optimizer.weights(state))


def _train_epoch(
    examples: DataFrame,
    state: np.ndarray,
    hasher: NgramHasher,
    optimizer: FtrlOptimizer,
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Batches) -> Batches:
        local_state = broadcast_state.value.copy()
        if count := optimizer.learn(
            local_state, ((hasher(text), label) for text, label in records(batches))
        ):
            yield pa.record_batch(
                {
                    "examples": [count],
                    "state": [local_state.astype(np.float32).tobytes()],
                }
            )

    results = map_batches(
        examples, train_shard, "examples long, state binary"
    ).collect()
    broadcast_state.unpersist()
    if not results:
        return state
    weighted_sum = sum(
        count * np.frombuffer(shard_state, np.float32).astype(np.float64)
        for count, shard_state in results
    )
    return weighted_sum.reshape(state.shape) / sum(count for count, _ in results)
