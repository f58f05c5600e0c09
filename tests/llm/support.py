"""Small corpora and helpers for the corpus operator tests. All texts are synthetic."""

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "row doc_order text_hash fingerprint component_id line position removed size draw copies target "
    "failures words measured score ids n_tokens label _route _slot _place a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  two  words \t",
    "Tabs\tand\x0bother\x0cgaps\r\nhere\x1cbut\x85not\xa0these ones",
    "ÀÉ İı ß 漢字 🙂 é \x00 ▁marked▁ <s> </s> <unk> <0x41> it's WE'LL 1234567",
    "end<|endoftext|> start <|endoftext|><|endoftext|>\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int) -> str:
    """Generate a single line of random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, source])`` rows, adding the ``CLASHING_NAMES`` columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_NAMES]
    metadata_columns = [
        F.lit(None).cast("string").alias("lang"),
        F.length("text").cast("long").alias("n_chars"),
    ]
    return df.repartition(3).select("*", *metadata_columns, *extra_columns)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build rows covering edge-case texts, a very long text, duplicate rows, a duplicate ID and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(901, 30_000)], first_id))
    duplicate_row = (first_id + 100, random_text(902, 70))
    duplicate_id = first_id + 101
    null_id_rows = [(None, random_text(905, 60)), (None, None)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (duplicate_id, random_text(903, 60)),
        (duplicate_id, random_text(904, 60)),
        *null_id_rows,
    ]


def components_by_predicate(
    nodes: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to its connected component, evaluating ``has_edge`` on all pairs."""
    return components_from_edges(
        nodes, (pair for pair in combinations(set(nodes), 2) if has_edge(*pair))
    )


def components_from_edges(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component in the graph defined by ``edges``."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(
    text: str, num_edits: int, rng: random.Random, alphabet: str = "xyé🙂"
) -> str:
    """Apply random insertions, deletions and substitutions to ``text``."""
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        num_inserted, num_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position]
            + rng.choice(alphabet) * num_inserted
            + text[position + num_deleted :]
        )
    return text
