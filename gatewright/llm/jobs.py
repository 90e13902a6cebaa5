"""Jobs that run each corpus operator on a full table in a data directory and return rows of metrics or digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.llm import spelling, warc
from gatewright.llm.collocations import top_collocations
from gatewright.llm.data_folder import (
    MIN_QUALITY,
    encode_with_sentencepiece,
    train_quality_model,
    read_table,
    resolve_vocabulary_path,
)
from gatewright.llm.decontamination import find_benchmark_matches
from gatewright.llm.embedding_dedup import embedding_components
from gatewright.llm.frames import assign_fold
from gatewright.llm.jaccard_join import jaccard_components
from gatewright.llm.language_id import fit_language_model, with_language
from gatewright.llm.license_templates import FAMILY
from gatewright.llm.licenses import with_licenses
from gatewright.llm.line_dedup import remove_duplicate_lines
from gatewright.llm.quality import with_quality_score
from gatewright.llm.sharding import write_shards
from gatewright.llm.token_files import read_tokens, write_tokens


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents. Return line counts and a digest of each remaining text."""
    deduped = remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        with_counts=True,
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduped.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents with the matched benchmark item, score and position. Omit clean documents."""
    return find_benchmark_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.95, and flag one to keep per cluster."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents, and predict the language of every document."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", assign_fold("doc_id", 4) == 2
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels, and score every document."""
    documents = read_table(spark, data_dir, "documents")
    return with_quality_score(
        documents, train_quality_model(documents, data_dir)
    ).select(
        "doc_id",
        (assign_fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, and read back each document's offset, token count and checksum."""
    tokenizer_path = resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    output_path = write_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path,
        end_id=2,
        out_dir=out_dir,
    )
    tokens = read_tokens(spark, output_path, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def warc_revisits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, deduplicating large payloads, and read back each page's record metadata."""
    output_path = warc.write_pages(read_table(spark, data_dir, "pages"), out_dir)
    records = warc.resolve_revisits(warc.read_records(spark, output_path))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 40
) -> DataFrame:
    """Write the documents as shards of nearly equal byte size, and read back each document's location and checksum.

    ``law`` is the balancing criterion. ``grown_shard`` is null because adding a shard would move every boundary.
    """
    return write_shards(
        read_table(spark, data_dir, "documents"), shards, out_dir
    ).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to SentencePiece ids, and decode them to verify a lossless round trip."""
    return encode_with_sentencepiece(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language, ranked by observed versus expected co-occurrence."""
    return top_collocations(
        read_table(spark, data_dir, "documents"), top=2000, min_count=100, max_words=5
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map words of seven or more letters to their likely correction: a far more frequent word at edit distance 1."""
    return spelling.find_spelling_variants(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses detected in its text.

    ``n_base``, ``base_labels``, ``first_word`` and ``last_word`` only cover matches of the four main license families.
    ``labels`` covers all matches, and ``score`` is the highest match score, or 0 if there are no matches.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    scanned = with_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    family_matches = F.filter("licenses", lambda match: match["kind"] == FAMILY)
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["start_word"]).alias("first_word"),
        F.array_max(family_matches["start_word"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )
