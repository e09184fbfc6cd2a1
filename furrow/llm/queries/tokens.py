"""Tokenization jobs. Outputs include digests so that runs can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, sha2

from furrow.llm.bpe import encode_documents
from furrow.llm.corpus import read_corpus_table
from furrow.llm.packing import pack_pieces, tokenize_into_pieces
from furrow.llm.tokenizing import get_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, each with a CRC32 checksum."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document piece a training sequence and an offset using best-fit packing."""
    pieces = training_pieces(read_corpus_table(spark, tables_dir))
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_LENGTH)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, tables_dir)
    return encode_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
