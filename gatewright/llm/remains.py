"""Near-duplicate removal for texts that an upstream step has shortened.

Line-level deduplication leaves one copy in a group intact and reduces the others to fragments that no longer match
any document. These fragments are detected by comparing their original texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.llm.frames import (
    run_and_materialize,
    select_id_and_text,
    bloom_semi_join,
)
from gatewright.llm.jaccard_join import jaccard_components
from gatewright.plans.joins import lookup
from gatewright.plans.staging import materialize

# If a document lost more than this fraction of its characters, its original text is compared as well.
NOTABLE_LOSS = 0.1
# XOR mask that derives the original version's id from the document id. The value is arbitrary, so that derived ids
# are unlikely to collide with real ones.
EARLIER_VERSION = 0x6A09E667F3BCC908


def deduplicate_with_originals(
    documents: DataFrame,
    originals: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Remove near duplicates from ``documents``, comparing both their current texts and their ``originals``.

    Clusters come from ``jaccard_components``. Each keeps the document that lost the smallest fraction of its original,
    with ties broken by lowest id. A document whose two versions are in different clusters must rank first in both.

    Originals are joined on ``doc_id``, and unmatched ones are ignored. A document with no original has zero loss.
    Rows with a null id are kept, rows with the same id are kept or dropped together, and all columns are preserved.
    """
    current_df = select_id_and_text(documents, "doc_id")
    original_df = select_id_and_text(originals, "doc_id")
    original_id = F.col("doc_id").bitwiseXOR(EARLIER_VERSION)

    def get_text_lengths(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("doc_id").agg(F.max(F.length("text")).alias(alias))

    def find_duplicate_ids() -> DataFrame:
        loss = F.greatest(1 - F.try_divide("now", "before"), F.lit(0.0)).alias("loss")
        losses = get_text_lengths(current_df, "now").join(
            get_text_lengths(original_df, "before"), "doc_id", "left"
        )
        losses = materialize(losses.select("doc_id", loss))
        shortened = losses.filter(F.col("loss") > NOTABLE_LOSS)
        matched_originals = bloom_semi_join(original_df, shortened, "doc_id").join(
            shortened, "doc_id", "left_semi"
        )
        all_texts = current_df.union(
            materialize(matched_originals.withColumn("doc_id", original_id))
        )
        components = jaccard_components(
            all_texts, shingle_words, threshold
        ).withColumnRenamed("doc_id", "version")

        versions = losses.withColumn("version", F.col("doc_id")).union(
            shortened.withColumn("version", original_id)
        )
        members = materialize(versions.join(components, "version"))
        winners = members.groupBy("component_id").agg(
            F.min_by("doc_id", F.struct("loss", "doc_id")).alias("winner")
        )
        return (
            lookup(members, winners, "component_id", "version", "inner")
            .filter("doc_id != winner")
            .select("doc_id")
        )

    duplicate_ids = run_and_materialize(documents.sparkSession, find_duplicate_ids)
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
