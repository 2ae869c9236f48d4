"""Row-wise SentencePiece encoding and decoding of whole texts, without a shuffle.

Null text encodes to null and empty text to an empty array. Invalid UTF-8 is replaced with U+FFFD.
"""

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import SLICE_ROWS, iter_text_slices
from tillroll.llm.piece_transducer import PieceTransducer, compile_model
from tillroll.llm.vocabularies import resolve_vocabulary_path


@cache
def load_pieces(model_file: str = "piece_bpe_32k.model") -> PieceTransducer:
    """Load and compile a SentencePiece model file, located with ``resolve_vocabulary_path``."""
    return compile_model(resolve_vocabulary_path(model_file).read_bytes())


def encode_documents(docs: DataFrame, tokenizer: PieceTransducer) -> DataFrame:
    """Tokenize documents, adding or replacing ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false when normalization
    changes the text, for example when it contains a literal SentencePiece space marker (U+2581).
    """

    @F.arrow_udf("token_ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_text_slices(batch):
                ids = tokenizer.encode(batch[rows])
                round_trip = pc.equal(tokenizer.decode(ids), batch[rows]).fill_null(
                    True
                )
                yield pa.StructArray.from_arrays(
                    [ids, round_trip], ["token_ids", "round_trip"]
                )

    encoded = encode(F.make_valid_utf8(F.col("text").cast("string")))
    return docs.withColumns(
        {
            "token_ids": encoded["token_ids"],
            "n_tokens": F.coalesce(F.array_size(encoded["token_ids"]), F.lit(0)).cast(
                "bigint"
            ),
            "round_trip": encoded["round_trip"],
        }
    )


def decode_token_ids(token_ids: Column, tokenizer: PieceTransducer) -> Column:
    """Decode a column of piece ids to text using ``PieceTransducer.decode``."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                yield tokenizer.decode(batch[start : start + SLICE_ROWS])

    return decode(token_ids)
