"""Connected components by iterative graph contraction.

Each iteration merges every node into a representative it is known to be connected to, then
keeps only the edges between different representatives. Representatives are chosen by a hash
reseeded on each iteration, so the graph shrinks by a constant factor regardless of topology, and
a chain of a million edges takes a few dozen iterations at most (Boegeholz, Brand and Todor,
"In-database connected component analysis", 2020). Each task first finds the components of its
own edges, like a map-side combiner, so in practice only a few iterations are needed.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfrank.operators.joins import skew_join
from shelfrank.schemas import make_schema
from shelfrank.sources.workspace import materialize

# Number of Arrow batches (10,000 edges each by default) a task processes at once, which bounds its memory.
BATCHES_PER_CHUNK = 100


def connected_components(
    edges: DataFrame, batches_at_a_time: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return the ``component`` of every ``node`` in the undirected ``edges`` (``source``, ``target``).

    A component's id is the id of one of its nodes; which one is unspecified.
    """
    mappings = []
    edges = materialize(edges.select("source", "target").distinct(), "edges")
    while not edges.isEmpty():
        mappings.append(
            materialize(
                _representatives(edges, len(mappings), batches_at_a_time), "merges"
            )
        )
        edges = materialize(_contract_edges(edges, mappings[-1]), "edges")

    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = components.toDF("component", "final")
        components = skew_join(mapping, final_mapping, ["component"], "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = skew_join(
            edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
    cross_edges = edges.filter(F.col("source") != F.col("target"))
    ordered_endpoints = [
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    ]
    return cross_edges.select(*ordered_endpoints).distinct()


def _representatives(edges: DataFrame, seed: int, batches_at_a_time: int) -> DataFrame:
    """Map each node to the lowest-hash node that any single task found it connected to."""

    # Nested so that it is serialized with the task and executors don't need this package installed.
    def find_local_components(batches):
        while chunk := list(islice(batches, batches_at_a_time)):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                table["source"].chunks + table["target"].chunks
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
            hashes[codes] = np.concatenate(
                [table["source_hash"].to_numpy(), table["target_hash"].to_numpy()]
            )

            hash_order = np.argsort(hashes)
            source, target = np.split(np.argsort(hash_order)[codes], 2)
            root = np.arange(len(hash_order))
            while not np.array_equal(root[source], root[target]):
                np.minimum.at(
                    root,
                    np.maximum(root[source], root[target]),
                    np.minimum(root[source], root[target]),
                )
                while not np.array_equal(root, root[root]):
                    root = root[root]

            columns = [
                endpoints.dictionary.take(hash_order),
                pa.array(hashes[hash_order[root]]),
                endpoints.dictionary.take(hash_order[root]),
            ]
            yield pa.record_batch(columns, names=["node", "root_hash", "root"])

    node_type = edges.schema["source"].dataType
    hashed = edges.withColumns(
        {
            f"{column}_hash": F.xxhash64(F.lit(seed), column)
            for column in ("source", "target")
        }
    )
    roots = hashed.mapInArrow(
        find_local_components,
        make_schema(node=node_type, root_hash=LongType(), root=node_type),
    )
    return roots.groupBy("node").agg(
        F.min(F.struct("root_hash", "root"))["root"].alias("component")
    )
