"""SentencePiece encoding and decoding, with token ids identical to the sentencepiece library's.

The library is only used to load the model file. Both operations are row-wise and need no shuffle.
"""

import re

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwatch.llm.columns import pack_columns, unpack_columns
from haulwatch.llm.kernels import pieces
from haulwatch.llm.kernels.pieces import SPACE, Vocabulary
from haulwatch.llm.tasks import apply_kernel

# Sample text for detecting unsupported models: those that normalise text or do not use BPE.
PROBE_TEXT = (
    "  Uncharacteristically, ﬁve ＷＩＤＥ tokenizers\tre-segmented 1234567 cafés 𝄞\n "
)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load the vocabulary from a SentencePiece model file on the driver.

    Raises:
        ValueError: If the model is not BPE with byte fallback, normalises text, or has a piece
            that spans two words.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    token_ids = range(model.get_piece_size())
    byte_ids = tuple(filter(model.is_byte, token_ids))

    def get_piece_and_surface(token_id: int) -> tuple[str, bytes]:
        if model.is_byte(token_id):
            return "", bytes([byte_ids.index(token_id)])
        if model.is_control(token_id) or model.is_unknown(token_id):
            return "", model.decode([token_id]).encode()
        piece = model.id_to_piece(token_id).replace(SPACE, " ")
        return piece, piece.encode()

    piece_texts, surfaces = zip(*map(get_piece_and_surface, token_ids))
    vocabulary = Vocabulary(
        piece_texts, tuple(map(model.get_score, token_ids)), byte_ids, surfaces
    )
    if (
        len(byte_ids) != 256
        or not set("".join(piece_texts)) <= set(piece_texts)
        or any(re.search("[^ ] ", piece) for piece in piece_texts)
        or pieces.Encoder(vocabulary).encode([PROBE_TEXT]).to_pylist()
        != [model.encode(PROBE_TEXT)]
    ):
        raise ValueError(
            f"{model_file} is not a plain merge-type model with byte fallback"
        )
    return vocabulary


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``token_ids`` by encoding the full ``text``, without BOS or EOS tokens.

    Null and empty texts produce no ids, and invalid UTF-8 bytes are treated as U+FFFD. All rows
    and columns are preserved, including duplicate rows.
    """
    text = F.make_valid_utf8("text")
    ids = apply_kernel(
        documents.sparkSession, pieces.encode_texts, vocabulary, text, "array<int>"
    )
    return documents.withColumn("token_ids", ids)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded_text`` by decoding ``token_ids``.

    Decoding restores the original text exactly, except that ``▁`` becomes a space. A null array
    decodes to an empty string. Null and out-of-vocabulary ids are skipped, and each invalid UTF-8
    byte becomes U+FFFD.
    """
    ids = F.col("token_ids").try_cast("array<int>")
    text = apply_kernel(df.sparkSession, pieces.decode_ids, vocabulary, ids, "string")
    return df.withColumn("decoded_text", text)


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    spark = documents.sparkSession
    text = F.make_valid_utf8("text")
    return_type = "ids array<int>, text string"
    ids_and_text = apply_kernel(
        spark, pieces.round_trip_texts, vocabulary, text, return_type
    )
    output_cols = {"token_ids": F.col("coded.ids"), "decoded_text": F.col("coded.text")}
    return unpack_columns(
        pack_columns(documents, coded=ids_and_text).withColumns(output_cols),
        *output_cols,
    )
