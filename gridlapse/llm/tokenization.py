"""SentencePiece encoding and decoding for DataFrames, using a model compiled once and broadcast."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when

from gridlapse.llm.arrays import make_struct_array
from gridlapse.llm.columns import with_struct_fields
from gridlapse.llm.piece_model import read_piece_model
from gridlapse.llm.tasks import apply_text_udf, prepare_executors, iter_text_slices
from gridlapse.llm.transducer import Transducer

_DECODE_SLICE_BYTES = 1 << 20


class Tokenizer:
    """A SentencePiece tokenizer. The file at `model_path` only needs to exist on the driver."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        prepare_executors(spark)
        self._transducer = spark.sparkContext.broadcast(
            Transducer(read_piece_model(model_path))
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Tokenize `text`, adding `token_ids`, `n_tokens` and a `lossless` round-trip flag.

        A text does not round-trip if the model's normalizer changes it, or if it contains U+2581,
        which SentencePiece treats as a space. No BOS or EOS token is added.

        Each row is encoded independently and without truncation, so duplicate rows are preserved
        and other columns may be null. A null text is treated as empty: it has no tokens and is
        lossless. Existing output columns are overwritten, and empty input produces an empty result.
        """
        transducer = self._transducer

        def encode_batch(texts: pa.Array) -> pa.Array:
            token_ids = transducer.value.encode(texts)
            round_trip_matches = [
                pc.equal(transducer.value.decode(token_ids[chunk]), texts[chunk])
                for chunk in iter_text_slices(texts, _DECODE_SLICE_BYTES)
            ]
            lossless = pa.concat_arrays(round_trip_matches)
            return make_struct_array(
                token_ids=token_ids,
                n_tokens=token_ids.value_lengths(),
                lossless=lossless,
            )

        return_type = "struct<token_ids:array<int>, n_tokens:int, lossless:boolean>"
        return with_struct_fields(
            documents, apply_text_udf(documents.sparkSession, encode_batch, return_type)
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `token_ids` into `text`, adding or overwriting it. A null array decodes to null.

        Control ids produce no output, null and out-of-range ids decode to the model's unknown-token
        text, and byte pieces that are not valid UTF-8 become replacement characters.
        """
        transducer = self._transducer

        def decode_batch(token_ids: pa.Array) -> pa.Array:
            return transducer.value.decode(token_ids)

        decoded_text = arrow_udf(decode_batch, "string")("token_ids")
        return encoded_df.withColumn(
            "text", when(col("token_ids").isNotNull(), decoded_text)
        )
