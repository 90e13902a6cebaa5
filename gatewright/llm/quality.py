"""Score text quality with boosted trees, using text statistics as features.

The model is trained on a size-limited sample of the labelled documents. Scoring is a single pass without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.llm.arrays import list_array, list_parts
from gatewright.llm.boosted_trees import BoostingParams, Forest, grow_forest
from gatewright.llm.frames import select_id_and_text, text_for_python
from gatewright.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from gatewright.llm.texts import iter_text_slices
from gatewright.plans.staging import materialize
from gatewright.sources.files import scratch_scope

HASH_RANGE = 1 << 40


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier for ``labels.quality`` (0 or 1) on the full texts of up to ``max_training_rows`` documents.

    Documents are sampled by a hash of ``doc_id``, and features are extracted only for the sample. Other label values,
    rows without an id, and unmatched labels or documents are ignored. A duplicate id counts once, with its lowest
    label. With no training examples, the model scores every text 0.5.
    """
    texts = select_id_and_text(documents, "doc_id")
    with scratch_scope(documents.sparkSession):
        valid_labels = materialize(
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
            .agg(F.min("quality").alias("quality"))
            .join(texts, "doc_id", "left_semi")
        )
        sample = materialize(_sample_by_hash(valid_labels, max_training_rows))
        examples = (
            texts.join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id", "quality")
            .agg(
                F.min(
                    F.arrow_udf(_extract_feature_lists, "array<float>")("text")
                ).alias("statistics")
            )
            .toArrow()
            .sort_by("doc_id")
        )
    features, _ = list_parts(examples["statistics"].combine_chunks())
    return grow_forest(
        features.reshape(-1, len(STATISTIC_NAMES)),
        examples["quality"].to_numpy(),
        boosting,
    )


def with_quality_score(documents: DataFrame, forest: Forest) -> DataFrame:
    """Add ``score``, the predicted probability (0 to 1) that the full ``text`` has label 1.

    The score depends only on the text, and a null text is treated as empty. An existing ``score`` column is replaced.
    """
    return documents.withColumn("score", _predict_quality(documents, forest))


def remove_low_quality(
    documents: DataFrame, forest: Forest, min_score: float
) -> DataFrame:
    """Keep the rows that ``with_quality_score`` would score at least ``min_score``, leaving their columns unchanged."""
    return documents.filter(_predict_quality(documents, forest) >= min_score)


def _predict_quality(documents: DataFrame, forest: Forest) -> Column:
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(forest.probability(_extract_features(column)))

    return score(text_for_python(documents))


def _sample_by_hash(rows: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``doc_id`` hashes.

    Pre-filtering with a generous hash threshold avoids having every task send ``size`` rows.
    """
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(HASH_RANGE))
    fraction = (2 * size + 100) / max(rows.count(), 1)
    return (
        rows.filter(id_hash < fraction * HASH_RANGE)
        .orderBy(id_hash, "doc_id")
        .limit(size)
    )


def _extract_features(column: pa.Array) -> np.ndarray:
    return np.concatenate(
        [compute_text_statistics(column[rows]) for rows in iter_text_slices(column)]
    )


def _extract_feature_lists(column: pa.Array) -> pa.Array:
    return list_array(
        _extract_features(column).ravel(),
        np.arange(len(column) + 1) * len(STATISTIC_NAMES),
    )
