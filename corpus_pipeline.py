"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory, which also contains the labels and the benchmark. Every stage except the last preserves its input columns.

Null text is treated as an empty string. Rows with a null id are scored and encoded but excluded from comparisons. Rows
that share an id are kept or dropped together, unless their texts score differently. Empty input yields empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.llm.data_folder import (
    MIN_QUALITY,
    encode_with_sentencepiece,
    train_quality_model,
    read_table,
)
from gatewright.llm.decontamination import remove_contaminated
from gatewright.llm.frames import run_and_materialize
from gatewright.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from gatewright.llm.quality import remove_low_quality
from gatewright.llm.remains import deduplicate_with_originals

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return remove_low_quality(docs, train_quality_model(docs, sf_dir), MIN_QUALITY)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each frequently repeated line in only one document, and drop documents that become blank as a result.

    An existing integer ``n_chars`` column is updated to the new text length. The column is not added if missing, and
    is left unchanged if it has another type.
    """
    deduped_df = apply_bitmaps(docs, compute_keep_bitmaps(docs), drop_emptied=True)
    if (n_chars_type := dict(docs.dtypes).get("n_chars")) not in ("int", "bigint"):
        return deduped_df
    return deduped_df.withColumn("n_chars", F.char_length("text").cast(n_chars_type))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the most complete document in each near-duplicate group, breaking ties by smallest id.

    Line deduplication strips shared lines from all but one copy, so the affected documents are also compared using
    their original text.
    """
    return deduplicate_with_originals(
        docs, read_table(spark, sf_dir, "documents"), shingle_words=5, threshold=0.8
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that copy a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and verify that they decode back to its text."""
    return encode_with_sentencepiece(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized to the shared directory and deleted once the next stage's output is written.
    """

    def run_stages(stages: list[tuple[str, Stage]]) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, last_stage) = stages
        return run_and_materialize(
            spark, lambda: last_stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
