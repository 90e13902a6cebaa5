"""Tokenize a corpus into seekable binary files for a training data loader.

Each file contains the concatenated token IDs of its documents, two Elias-Fano sequences and a footer::

    token IDs (16 or 32 bits, little-endian) | document boundaries | document IDs | footer

Files in a directory are range-partitioned in ascending ``doc_id`` order. The ``manifest`` Parquet table in the same
directory is written last and lists each file with its global token offset.
"""

import json
import struct
from bisect import bisect_left
from codecs import charmap_decode
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gatewright.llm.arrays import bounded_slices, list_array, lengths_to_offsets
from gatewright.llm.chunk_cache import ENCODE_BYTES, ChunkCache
from gatewright.llm.elias_fano import EliasFano
from gatewright.llm.frames import broadcast_object, select_id_and_text
from gatewright.llm.task_files import (
    create_whole,
    prepare_output_dir,
    open_file,
    partition_file_name,
)
from gatewright.llm.texts import (
    DIGIT,
    SPACE,
    Texts,
    classify_bytes,
    is_ascii_space,
    split_batches,
)
from gatewright.plans.ordered import RunningSum, with_running_aggregates
from gatewright.plans.sizes import get_shuffle_partitions
from gatewright.plans.staging import materialize
from gatewright.sources.files import qualify_path

# Footer fields: bytes per token ID, byte length of each Elias-Fano sequence, and magic bytes.
FOOTER_FORMAT = "<BII8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
MAGIC_BYTES = b"EFTOKEN1"
READ_BATCH_DOCUMENTS = 4096
READ_BATCH_TOKENS = 1 << 20
SENTENCE_PUNCTUATION = ".,"
# Byte-level vocabularies map printable bytes to Latin-1 and non-printable bytes to code points starting at U+0100.
NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = "".join(
    chr(
        0x100 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class ChunkTokenizer:
    """A caching wrapper around ``tokenizers.Tokenizer`` that encodes each distinct word only once.

    Texts are chunked where a byte-level tokenizer always splits: before whitespace that follows non-whitespace,
    between a single newline and a word, and between a word and a period or comma. The pre-tokenizer never splits a
    run of letters, so alphabetic chunks go directly to the model, which halves the cost. Other tokenizer types
    receive whole texts.
    """

    def __init__(self, tokenizer_file: str | Path) -> None:
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self._splits_words = _uses_gpt2_pretokenization(
            json.loads(self._tokenizer.to_str())
        )
        self._cache = ChunkCache(self._encode_chunks)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and their per-text offsets."""
        texts = Texts.of(column)
        split_before = np.zeros(len(texts.data), bool)
        if self._splits_words:
            classes = classify_bytes(texts.data)
            prev_class, byte = classes[:-1], texts.data[1:]
            is_punctuation = np.logical_or.reduce(
                [byte == ord(character) for character in SENTENCE_PUNCTUATION]
            )
            split_before[1:] = (is_ascii_space(byte) & (prev_class != SPACE)) | (
                is_punctuation & (prev_class >= DIGIT)
            )
            split_before[1:] |= (
                split_before[:-1]
                & (texts.data[:-1] == ord("\n"))
                & (classes[1:] >= DIGIT)
            )
        return self._cache.encode(texts, split_before)

    def _encode_chunks(
        self, chunks: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        model, token_ids = self._tokenizer.model, []
        for chunk in chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            if self._splits_words and chunk.removeprefix(" ").isalpha():
                byte_level_text, _ = charmap_decode(
                    chunk.encode(), "strict", BYTE_SYMBOLS
                )
                token_ids.append(
                    [token.id for token in model.tokenize(byte_level_text)]
                )
            else:
                token_ids.append(
                    self._tokenizer.encode(chunk, add_special_tokens=False).ids
                )
        return np.fromiter(chain.from_iterable(token_ids), np.int32), np.fromiter(
            map(len, token_ids), np.int64
        )


class TokenFile:
    """Random-access reader for the documents in an open token file."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_start = file.size() - FOOTER_BYTES
        width, boundary_bytes, doc_id_bytes, magic = struct.unpack(
            FOOTER_FORMAT, file.read_at(FOOTER_BYTES, footer_start)
        )
        if magic != MAGIC_BYTES:
            raise ValueError("Not a complete token file.")
        self._file = file
        self._id_type = np.dtype(f"<u{width}")
        self.boundaries = EliasFano.from_bytes(
            file.read_at(boundary_bytes, footer_start - doc_id_bytes - boundary_bytes)
        )
        self.doc_ids = EliasFano.from_bytes(
            file.read_at(doc_id_bytes, footer_start - doc_id_bytes)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token IDs at positions ``[start, stop)``."""
        width = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at((stop - start) * width, start * width), self._id_type
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token IDs of the first document matching ``doc_id``."""
        index = bisect_left(self.doc_ids, doc_id)
        if index == len(self.doc_ids) or self.doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self.ids(*self.boundaries.select(index, index + 2).tolist())


def write_tokens(
    documents: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    out_dir: str | None = None,
) -> str:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write one file per shuffle partition.

    The tokenizer adds no special tokens, but any that appear literally in a text get its default handling.
    Null or empty texts produce only ``end_id``. Rows with a null ``doc_id`` cannot be ordered and are dropped.
    Rows with duplicate IDs are all written, sorted by text. Other columns are ignored. Returns the output directory.
    """
    spark = documents.sparkSession
    tokenizer = ChunkTokenizer(tokenizer_file)
    folder = prepare_output_dir(spark, out_dir)
    write_partition = partial(
        _write_file, broadcast_object(spark, tokenizer), end_id, folder
    )
    file_stats = materialize(
        select_id_and_text(documents, "doc_id")
        .repartitionByRange(get_shuffle_partitions(documents), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_partition,
            "file string, first_doc_id long, n_documents long, n_tokens long",
        )
    )
    with_running_aggregates(
        file_stats, [], ["first_doc_id"], start=RunningSum(F.col("n_tokens"))
    ).write.parquet(f"{folder}/manifest")
    return folder


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array column, or a binary column of little-endian uint32 values if ``packed`` is true.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    files = manifest.select("file", "start").repartitionByRange(
        get_shuffle_partitions(manifest), "file"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return files.mapInArrow(
        partial(_read_files, qualify_path(spark, folder), packed), schema
    )


def _uses_gpt2_pretokenization(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens_allow_chunking = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].isalpha()
        or any(
            character.isspace() or character in SENTENCE_PUNCTUATION
            for character in token["content"]
        )
        for token in config["added_tokens"]
    )
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    return is_byte_level and added_tokens_allow_chunking and not config["normalizer"]


def _write_file(
    tokenizer: Broadcast, end_id: int, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = split_batches(batches, ENCODE_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    token_dtype = np.dtype(
        "<u2" if max(tokenizer.value.size, end_id + 1) <= 1 << 16 else "<u4"
    )
    file_name, doc_ids, lengths = partition_file_name(".tokens"), [], []
    with create_whole(folder, file_name) as file:
        for batch in chain([first_batch], batches):
            token_ids, offsets = tokenizer.value.encode(batch["text"])
            file.write(np.insert(token_ids.astype(token_dtype), offsets[1:], end_id))
            doc_ids.append(batch["doc_id"].to_numpy().copy())
            lengths.append(np.diff(offsets) + 1)
        boundaries, doc_ids = lengths_to_offsets(
            np.concatenate(lengths)
        ), np.concatenate(doc_ids)
        sequences = [
            EliasFano.encode(values).to_bytes() for values in (boundaries, doc_ids)
        ]
        file.write(
            b"".join(
                [
                    *sequences,
                    struct.pack(
                        FOOTER_FORMAT,
                        token_dtype.itemsize,
                        *map(len, sequences),
                        MAGIC_BYTES,
                    ),
                ]
            )
        )
    yield pa.record_batch(
        {
            "file": [file_name],
            "first_doc_id": doc_ids[:1],
            "n_documents": [len(doc_ids)],
            "n_tokens": boundaries[-1:],
        }
    )


def _read_files(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{entry['file']}") as handle:
            token_file = TokenFile(handle)
            for doc_ids, bounds in _iter_document_batches(token_file):
                token_ids, offsets = (
                    token_file.ids(bounds[0], bounds[-1]).astype("<i4"),
                    bounds - bounds[0],
                )
                packed_ids = Texts(token_ids.view(np.uint8), 4 * offsets)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": (
                            packed_ids.to_arrow().cast(pa.binary())
                            if packed
                            else list_array(token_ids, offsets)
                        ),
                    }
                )


def _iter_document_batches(file: TokenFile) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the IDs and boundaries of consecutive documents in batches bounded by token and document count."""
    for start in range(0, len(file.doc_ids), READ_BATCH_DOCUMENTS):
        stop = min(start + READ_BATCH_DOCUMENTS, len(file.doc_ids))
        doc_ids = file.doc_ids.select(start, stop)
        bounds = file.boundaries.select(start, stop + 1)
        for row_slice in bounded_slices(
            bounds, READ_BATCH_TOKENS, READ_BATCH_DOCUMENTS
        ):
            yield doc_ids[row_slice], bounds[row_slice.start : row_slice.stop + 1]
