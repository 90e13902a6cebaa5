"""Tests for token files and SentencePiece encoding, validated against the reference libraries."""

import random
import string
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from gatewright.llm import chunk_cache, jobs
from gatewright.llm.arrays import lengths_to_offsets
from gatewright.llm.data_folder import (
    encode_with_sentencepiece,
    resolve_vocabulary_path,
)
from gatewright.llm.elias_fano import EliasFano
from gatewright.llm.piece_model import PieceModel
from gatewright.llm.piece_transducer import LATTICE_BYTES, PieceTrie, PieceTransducer
from gatewright.llm.pieces import SentencePieceCodec
from gatewright.llm.token_files import (
    ChunkTokenizer,
    TokenFile,
    read_tokens,
    write_tokens,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    tricky_texts,
    with_clashing_columns,
)
from tests.support import collect_by_key, read_records, rows

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

# Serialized protobuf fields that override a model's settings when appended to its file.
AS_UNIGRAM = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE = b"\x1a\x02\x20\x01"
WITHOUT_PREFIX = b"\x1a\x02\x18\x00"
AS_WORD_MODEL = b"\x12\x02\x18\x03"


def encode_texts(encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module", params=[BYTE_BPE, "word_bpe_49k.json"])
def tokenizers(request) -> tuple[ChunkTokenizer, Tokenizer]:
    return ChunkTokenizer(resolve_vocabulary_path(request.param)), Tokenizer.from_file(
        str(resolve_vocabulary_path(request.param))
    )


@pytest.fixture(
    scope="module",
    params=[b"", REMOVE_EXTRA_WHITESPACE, WITHOUT_PREFIX],
    ids=["plain", "squeezed", "no prefix"],
)
def codecs(request) -> tuple[PieceTransducer, SentencePieceProcessor]:
    model = resolve_vocabulary_path(PIECE_BPE).read_bytes() + request.param
    return PieceTransducer(PieceModel.parse(model)), SentencePieceProcessor(
        model_proto=model
    )


@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), min_size=1),
    st.integers(1, 300),
    st.data(),
)
@settings(deadline=None)
def test_elias_fano_round_trips_any_slice(base_values, repeats, data):
    values = sorted(base_values * repeats)
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start, len(values)))
    sequence = EliasFano.from_bytes(EliasFano.encode(np.array(values)).to_bytes())
    assert (
        sequence.select(start, stop).tolist() == values[start:stop]
        and sequence[start] == values[start]
    )


def test_elias_fano_size_is_near_optimal():
    offsets = lengths_to_offsets(np.random.default_rng(1).integers(1, 2000, 100_000))
    bits_per_offset = 8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
    assert bits_per_offset < np.log2(offsets[-1] / len(offsets)) + 2.2
    with pytest.raises(ValueError):
        EliasFano.encode(offsets[::-1])


@given(tricky_texts)
@settings(deadline=None, max_examples=300)
def test_chunked_encoding_matches_full_text_encoding(tokenizers, texts):
    tokenizer, reference = tokenizers
    texts = [*texts, "<|endoftext|>".join(text or "" for text in texts)]
    assert encode_texts(tokenizer, texts) == [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_encoding_matches_reference_for_every_letter_inside_word():
    vocab_path = resolve_vocabulary_path(BYTE_BPE)
    text = "\n".join(
        f"the{letter}s" for letter in map(chr, range(0x110000)) if letter.isalpha()
    )
    assert encode_texts(ChunkTokenizer(vocab_path), [text]) == [
        Tokenizer.from_file(str(vocab_path)).encode(text).ids
    ]


def test_added_token_is_matched_inside_word(tmp_path):
    reference = Tokenizer.from_file(str(resolve_vocabulary_path(BYTE_BPE)))
    text = "two gatewrights"
    reference.add_tokens(["wright"])
    reference.save(str(tmp_path / "tokenizer.json"))
    assert encode_texts(ChunkTokenizer(tmp_path / "tokenizer.json"), [text]) == [
        reference.encode(text).ids
    ]


def test_full_cache_does_not_change_token_ids(tokenizers, monkeypatch):
    monkeypatch.setattr(chunk_cache, "CACHED_CHUNKS", 20)
    for text in [generate_prose(random.Random(seed), 100) for seed in range(20)]:
        assert encode_texts(tokenizers[0], [text]) == [
            tokenizers[1].encode(text, add_special_tokens=False).ids
        ]


def test_token_files_support_sequential_and_random_access(spark, tmp_path):
    rng = random.Random(1)
    reference = Tokenizer.from_file(str(resolve_vocabulary_path(BYTE_BPE)))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 60_000),
        *[generate_prose(rng, rng.randrange(9)) for _ in range(1500)],
    ]
    documents = list(
        zip([-(2**63), 2**63 - 1, *rng.sample(range(-5000, 5000), len(texts))], texts)
    )
    documents += [documents[20], (documents[21][0], "zz")]
    input_df = with_clashing_columns(table(spark, [*documents, (None, "no id")]))
    output_dir = write_tokens(
        input_df,
        resolve_vocabulary_path(BYTE_BPE),
        70_000,
        str(tmp_path / "token files"),
    )

    documents.sort(key=lambda row: (row[0], row[1] or ""))
    ids = [
        (*reference.encode(text or "", add_special_tokens=False).ids, 70_000)
        for _, text in documents
    ]
    expected = zip(
        [doc_id for doc_id, _ in documents],
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    assert sorted(rows(read_tokens(spark, output_dir)).elements()) == list(expected)

    files = sorted(Path(tmp_path, "token files").glob("*.tokens"))
    with pa.OSFile(str(files[0])) as source:
        assert (
            len(files) > 1
            and tuple(TokenFile(source).document(documents[3][0])) == ids[3]
        )
        with pytest.raises(KeyError):
            TokenFile(source).document(-6000)
    with pytest.raises(FileExistsError):
        write_tokens(input_df, resolve_vocabulary_path(BYTE_BPE), 2, output_dir)


def test_token_files_handle_empty_input(spark):
    assert not rows(
        read_tokens(
            spark, write_tokens(table(spark, []), resolve_vocabulary_path(BYTE_BPE), 2)
        )
    )


def test_token_files_job_returns_offsets_and_checksums(spark, samples):
    reference = Tokenizer.from_file(str(resolve_vocabulary_path(BYTE_BPE)))
    start = 0
    expected = {}
    for row in sorted(
        read_records(samples / "sf0.001", "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(
            [*reference.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected[row["doc_id"]] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert (
        collect_by_key(
            jobs.token_files(spark, samples / "sf0.001"),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


@given(tricky_texts | st.lists(st.text(), min_size=1, max_size=4))
@settings(deadline=None, max_examples=200)
def test_shortest_path_matches_sentencepiece_bpe(codecs, texts):
    transducer, reference = codecs
    assert encode_texts(transducer, texts) == reference.encode(
        [text or "" for text in texts], num_threads=1
    )


def test_concatenated_pieces_and_tied_merges_match_sentencepiece(codecs):
    (transducer, reference), rng = codecs, random.Random(2)
    texts = [
        "".join(reference.id_to_piece(rng.choices(range(259, 32_000), k=6)))
        for _ in range(3000)
    ]
    texts += [
        f"x{unit * count}y"
        for unit in (" ", "-", "ab", "=")
        for count in (*range(40), 700)
    ]
    assert encode_texts(transducer, texts) == reference.encode(texts, num_threads=1)


def test_lattice_size_is_bounded_for_long_uncached_text(codecs, monkeypatch):
    (transducer, reference), original_compose, sizes = codecs, PieceTrie.compose, []

    def spy_compose(trie, inputs):
        sizes.append(len(inputs.data))
        return original_compose(trie, inputs)

    monkeypatch.setattr(PieceTrie, "compose", spy_compose)
    text = "".join(
        random.Random(6).choices(string.ascii_lowercase + "é𓀀   ", k=2 * LATTICE_BYTES)
    )
    assert encode_texts(transducer, [text]) == [reference.encode(text)]
    assert len(sizes) > 1 and max(sizes) <= LATTICE_BYTES


def test_decoding_control_unknown_and_invalid_utf8_ids_matches_sentencepiece(codecs):
    transducer, reference = codecs
    sequences = [
        [],
        [1, 2],
        [1, 264, 261, 2],
        [0, 264],
        [35, 264],
        [264, 243, 262],
        [198, 172],
    ]
    decoded = transducer.decode(
        np.concatenate(sequences).astype(int),
        lengths_to_offsets([len(ids) for ids in sequences]),
    )
    assert decoded.to_pylist() == [reference.decode(ids) for ids in sequences]


@pytest.mark.parametrize("squeeze", [False, True])
def test_character_map_normalization_matches_sentencepiece(squeeze):
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": squeeze,
    }
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf", **options
    ).serialized_model_proto()
    model = resolve_vocabulary_path(PIECE_BPE).read_bytes() + normalizer_proto
    rng = random.Random(5)
    characters = "aE \t\0\x01ﬁ①Ａ㍿ｶﾞ\u0301\u0323\u00a0\u200b\u1100\u1161\u11a8▁🙂"
    texts = ["".join(rng.choices(characters, k=rng.randrange(9))) for _ in range(3000)]
    expected = SentencePieceProcessor(model_proto=model).encode(texts, num_threads=1)
    assert encode_texts(PieceTransducer(PieceModel.parse(model)), texts) == expected


def test_unigram_model_selects_most_likely_segmentation():
    model = resolve_vocabulary_path(PIECE_BPE).read_bytes() + AS_UNIGRAM
    reference = SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    texts = [generate_prose(rng, 3) + "𓀀é" for _ in range(300)]
    assert encode_texts(
        PieceTransducer(PieceModel.parse(model)), texts
    ) == reference.encode(texts, num_threads=1)


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="algorithm"):
        PieceModel.parse(
            resolve_vocabulary_path(PIECE_BPE).read_bytes() + AS_WORD_MODEL
        )


def test_sentencepiece_codec_round_trips_edge_case_rows(spark):
    codec = SentencePieceCodec(spark, resolve_vocabulary_path(PIECE_BPE))
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (5, "x"),
        (None, generate_prose(random.Random(4), 300_000)),
        (99, "a▁b"),
    ]
    encoded_df = codec.encode(with_clashing_columns(table(spark, documents)))
    actual = rows(codec.decode(encoded_df.drop("text")), "doc_id", "text", "round_trip")
    assert actual.total() == len(documents)
    assert set(actual) == {
        (doc_id, (text or "").replace("▁", " "), doc_id != 99)
        for doc_id, text in documents
    }
    assert not rows(codec.decode(codec.encode(table(spark, []))))


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic input containing an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    reference = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(PIECE_BPE))
    )
    assert collect_by_key(encode_with_sentencepiece(malformed_df), "doc_id", "ids") == {
        1: tuple(reference.encode("a�b"))
    }


def test_sentencepiece_job_matches_reference(spark, samples):
    reference = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(PIECE_BPE))
    )
    ids_by_doc = {
        row["doc_id"]: tuple(reference.encode(row["text"]))
        for row in read_records(samples / "sf0.001", "documents")
    }
    actual = collect_by_key(
        jobs.sentencepiece_ids(spark, samples / "sf0.001"),
        "doc_id",
        "ids",
        "n_tokens",
        "round_trip",
    )
    assert actual == {
        doc_id: (ids, len(ids), True) for doc_id, ids in ids_by_doc.items()
    }
