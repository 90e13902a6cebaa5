"""End-to-end tests for the corpus pipeline, using synthetic documents that target each stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from gatewright import cli
from gatewright.llm import jobs
from gatewright.llm.data_folder import read_table, resolve_vocabulary_path
from gatewright.plans.staging import materialize
from tests.llm.made_up import apply_random_edits, generate_prose, with_clashing_columns
from tests.support import rows

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}
FOOTER = "This footer is on many pages."


def write_data_dir(data_dir, **tables: list[tuple]) -> str:
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.usefixtures("large_plans")
def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    item = generate_prose(rng, 27)
    clean = {n: generate_prose(rng, 270) for n in range(60)}
    low_quality = {
        n: generate_prose(rng, 270).upper().replace(" ", "!! ") for n in range(100, 130)
    }
    with_footer = {n: f"{generate_prose(rng, 270)}\n{FOOTER}" for n in range(200, 205)}
    duplicates = {
        300: clean[0],
        301: " ".join(apply_random_edits(rng, clean[1].split(" "), 3)),
    }
    contaminated = {
        400: f"{generate_prose(rng, 135)} {item} {generate_prose(rng, 135)}"
    }
    edge_cases = {
        500: None,
        501: "",
        502: generate_prose(rng, 100_000),
        None: generate_prose(rng, 270),
    }
    texts = (
        clean
        | low_quality
        | with_footer
        | duplicates
        | contaminated
        | edge_cases
        | {199: FOOTER}
    )
    labels = [*[(n, 1) for n in clean], *[(n, 0) for n in low_quality]]
    data_dir = write_data_dir(
        tmp_path,
        documents=[*texts.items(), (5, clean[5])],
        labels=labels,
        benchmark=[(1, item)],
    )

    documents_df = with_clashing_columns(read_table(spark, data_dir, "documents"))
    input_dtypes = documents_df.dtypes
    previous_ids = set(texts)
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, data_dir))
        remaining = {
            doc_id: (text, n_chars)
            for doc_id, text, n_chars in rows(documents_df, "doc_id", "text", "n_chars")
        }
        removed_by_stage.append(previous_ids - remaining.keys() - {500, 501})
        previous_ids = set(remaining)
        assert documents_df.dtypes == input_dtypes
    assert removed_by_stage == [
        set(low_quality),
        {199},
        set(duplicates),
        set(contaminated),
    ]
    assert [n for n in with_footer if FOOTER in remaining[n][0]] == [204] and remaining[
        200
    ][1] == len(remaining[200][0])

    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path("piece_bpe_32k.model"))
    )
    encoded = rows(
        corpus_pipeline.STAGES[-1][1](spark, documents_df, data_dir), "doc_id", "ids"
    )
    assert {n: tokenizer.decode(list(ids)) for n, ids in encoded} == {
        n: text or "" for n, (text, _) in remaining.items()
    }


@pytest.mark.parametrize(
    "n_chars", [None, "a word", 0], ids=["absent", "clashing", "integer"]
)
def test_dedup_keeps_one_intact_document_per_group_and_no_fragments(
    spark, tmp_path, n_chars
):
    rng = random.Random(2)
    exact_dup_text, near_dup_text = (
        generate_prose(rng, 540).replace("\n", "\n\n") for _ in range(2)
    )
    texts = [
        *[exact_dup_text] * 5,
        *[
            " ".join(apply_random_edits(rng, near_dup_text.split(" "), 2))
            for _ in range(5)
        ],
        generate_prose(rng, 50),
    ]
    data_dir = write_data_dir(tmp_path, documents=list(enumerate(texts)))
    documents_df = read_table(spark, data_dir, "documents").drop("n_chars")
    documents_df = (
        documents_df
        if n_chars is None
        else documents_df.withColumn("n_chars", F.lit(n_chars))
    )

    line_deduped_df = materialize(
        corpus_pipeline.dedup_lines(spark, documents_df, data_dir)
    )
    assert line_deduped_df.dtypes == documents_df.dtypes and all(
        text.strip() for (text,) in rows(line_deduped_df, "text")
    )
    if n_chars is None:
        deduped_df = corpus_pipeline.dedup_documents(spark, line_deduped_df, data_dir)
        assert set(rows(deduped_df, "doc_id", "text")) == {
            (n, texts[n]) for n in (4, 9, 10)
        }
    else:
        assert all(
            actual == (n_chars or len(text))
            for text, actual in rows(line_deduped_df, "text", "n_chars")
        )


def test_empty_tables_pass_through(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_data_dir(tmp_path))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "round_trip"]
        and result_df.count() == 0
    )


def test_every_job_has_a_cli_command():
    options = cli.build_parser([jobs]).parse_args(
        "balanced_shards --data-dir corpus --shards 8".split()
    )
    assert options.shards == 8 and len(cli.discover_jobs([jobs])) == 13
