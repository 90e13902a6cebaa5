"""Input paths, models and thresholds shared by the jobs and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.llm.boosted_trees import Forest
from gatewright.llm.frames import assign_fold
from gatewright.llm.pieces import SentencePieceCodec
from gatewright.llm.quality import fit_quality_model

MIN_QUALITY = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def train_quality_model(documents: DataFrame, data_dir: str) -> Forest:
    """Train the quality model on the labels in ``data_dir``, holding out one of five folds."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(documents, labels.filter(assign_fold("doc_id", 5) != 0))


def encode_with_sentencepiece(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ``ids``, token count, and whether the IDs decode to the original text."""
    codec = SentencePieceCodec(
        documents.sparkSession,
        resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir),
    )
    encoded = codec.encode(documents.select("doc_id", "text"))
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "round_trip"
    )
