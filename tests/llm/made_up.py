"""Helpers for building small test corpora. All words, unusual characters and malformed texts are synthetic."""

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n\r\n",
    "x",
    "one two",
    "\t padded \x0b",
    "nul\0byte",
    "12 345",
    "🙂" * 40,
]
EDGE_CASE_TEXTS += [
    "İstanbul ǅ ẞ ΑΣ",
    "é   é  .",
    "日本語のテキスト。",
    "it's  two   spaces. \n ,a",
]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = "row key keys lines node tree text_hash high low task group own item sketch bucket digest _word a.b".split()

# Use a small alphabet so that ties, duplicates and every kind of boundary occur often.
tricky_texts = st.lists(
    st.none() | st.text("aAeéÉ t'sh.,1!\n\t\x1c ▁🙂𓀀", max_size=30),
    min_size=1,
    max_size=8,
)


def words(
    rng: random.Random, count: int, syllables: str = "ba ke di mo lu ran tes vil"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, count: int, **word_options) -> str:
    """Generate ``count`` random words, with nine words per sentence and three sentences per line."""
    tokens = words(rng, count, **word_options)
    sentences = [
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"new{rng.randrange(10**9)}"
    return edited


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    id_column: str = "doc_id",
    column: str = "text",
) -> DataFrame:
    """Create a DataFrame from (id, text) rows, with at most three partitions."""
    rows = list(rows)
    columns = {id_column: pa.array([row[0] for row in rows], pa.int64())}
    columns[column] = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}
