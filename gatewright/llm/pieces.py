"""Encode texts to SentencePiece ids and decode them, in a single pass without a shuffle.

The model is compiled once to the transducers in ``piece_transducer`` and broadcast. The broadcast size depends on
the vocabulary, not the corpus.
"""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.llm.arrays import list_array, list_parts
from gatewright.llm.frames import (
    limit_arrow_batch_size,
    broadcast_object,
    text_for_python,
    with_struct_fields,
)
from gatewright.llm.piece_model import PieceModel
from gatewright.llm.piece_transducer import PieceTransducer
from gatewright.llm.texts import iter_text_slices


class SentencePieceCodec:
    """Encoder and decoder for a SentencePiece model. ``model_file`` only needs to be readable on the driver."""

    def __init__(self, spark: SparkSession, model_file: str | Path) -> None:
        self._transducer = broadcast_object(
            spark, PieceTransducer(PieceModel.parse(Path(model_file).read_bytes()))
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add ``ids``, the encoding of the full ``text``, and ``round_trip``, whether decoding reproduces the text.

        The ids match those of the SentencePiece library. A null text is treated as empty and has no ids. A text does
        not round-trip if normalisation changes it; for example, a literal U+2581 decodes to a space. Rows are encoded
        independently, including duplicates. Existing ``ids`` and ``round_trip`` columns are replaced.
        """
        transducer = self._transducer

        @F.arrow_udf("struct<ids array<int>, round_trip boolean>")
        def encode_batch(column: pa.Array) -> pa.Array:
            parts = []
            for rows in iter_text_slices(column):
                ids, offsets = transducer.value.encode(column[rows])
                round_trip = pc.equal(
                    transducer.value.decode(ids, offsets), column[rows].fill_null("")
                )
                parts.append(
                    pa.StructArray.from_arrays(
                        [list_array(ids, offsets), round_trip], ["ids", "round_trip"]
                    )
                )
            return pa.concat_arrays(parts)

        return with_struct_fields(
            documents, encode_batch(text_for_python(documents)), "ids", "round_trip"
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Decode the ``ids`` of each row into ``text``. Null ids and control ids decode to the empty string."""
        transducer = self._transducer
        limit_arrow_batch_size(rows.sparkSession)

        @F.arrow_udf("string")
        def decode_batch(ids: pa.Array) -> pa.Array:
            return transducer.value.decode(*list_parts(ids))

        return rows.withColumn("text", decode_batch(F.array_compact("ids")))
