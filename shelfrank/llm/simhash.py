"""SimHash near-duplicate detection (Charikar, "Similarity estimation techniques from rounding algorithms", 2002)."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from shelfrank.llm.corpus import (
    DOC_KEY,
    with_doc_key,
    doc_key_columns,
    select_utf8_texts,
)
from shelfrank.llm.hamming import find_hamming_edges
from shelfrank.llm.tasks import map_texts
from shelfrank.operators.components import connected_components
from shelfrank.operators.joins import skew_join, sieve
from shelfrank.operators.numbering import first_row_per_group
from shelfrank.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLES_PER_BATCH = 50_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` (64 bits in a long) and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    smallest id in the document's connected component, including its own.

    Null and empty texts have fingerprint zero and are matched normally. Texts are never
    truncated. Duplicate rows each produce an output row. Rows with null ids still connect other
    rows, and ``component_id`` is null only if every member's id is null. Other columns are
    ignored, and empty input produces empty output.
    """
    clustered = _assign_components(docs, shingle_words, max_distance)
    return clustered.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, nulls last. Ties are broken by the text hash and then
    by a hash of the atomic-type columns, so reruns are deterministic.
    """
    duplicates = _assign_components(docs, shingle_words, max_distance).filter(
        F.col("group_size") > 1
    )
    is_canonical = F.col("leader") == F.struct(*DOC_KEY, "doc_id")
    canonical_flags = materialize(
        duplicates.select(*DOC_KEY, is_canonical.alias("leads")).distinct(), "verdicts"
    )

    candidates, unique_docs = sieve(with_doc_key(docs), canonical_flags, DOC_KEY)
    canonical_docs = skew_join(
        candidates, canonical_flags.filter(~F.col("leads")), DOC_KEY, "left_anti"
    )
    atomic_cols = [
        F.col("row")[field.name]
        for field in docs.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return (
        first_row_per_group(canonical_docs, DOC_KEY, [F.xxhash64(*atomic_cols)])
        .unionByName(unique_docs)
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of a text. A bit is set if more than half of the shingle hashes set it.

    ASCII letters are lowercased and duplicate shingles all count. A text shorter than ``shingle_words`` is one shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its component's canonical key (``leader``) and ``group_size``."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "A shingle needs at least one word, and a distance cannot be negative"
        )
    fingerprints = map_texts(
        select_utf8_texts(docs, *doc_key_columns()),
        "fingerprint long",
        lambda: lambda text: (fingerprint(text, shingle_words),),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    # Deduplicate fingerprints so each is compared once, however many documents share it.
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(F.struct(*DOC_KEY, "doc_id")).alias("leader"),
        F.count("*").alias("group_size"),
    )
    distinct = materialize(distinct, "distinct-fingerprints")

    components = connected_components(
        find_hamming_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = distinct.join(components, "fingerprint", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("leader").alias("leader"), F.sum("group_size").alias("group_size")
    )
    fingerprint_groups = skew_join(
        members.select("fingerprint", "component"), groups, ["component"]
    )
    return skew_join(fingerprints, fingerprint_groups, ["fingerprint"])
