"""Test the batched BPE codec against the reference `tokenizers` library."""

import hashlib
import json
import struct
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm.batches import get_list_offsets
from furrow.llm.bpe import BpeCodec, MergeTable, decode_documents, encode_documents
from furrow.llm.queries.tokens import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from furrow.llm.tokenizing import make_chunk_encoder, split_chunks, get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    library_tokenizer,
    edge_case_rows,
)
from tests.support import make_df, sample_tables_path

FRAGMENTS = [
    " ",
    "\n",
    "\t",
    " ",
    "'s",
    "'",
    "aa",
    "the",
    "à",
    "7",
    "!",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join), max_size=4
)


def read_tokenizer_json(name):
    return Path(get_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def codec(name):
    return BpeCodec(read_tokenizer_json(name))


@cache
def remembering_encoder():
    return make_chunk_encoder(read_tokenizer_json(BYTE_TOKENIZER))


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_encode_and_decode_match_reference(name, texts):
    expected = [reference_token_ids(name, text) for text in texts]
    encoded = codec(name).encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    decoded = codec(name).decode(
        get_list_offsets(encoded), encoded.flatten().to_numpy()
    )
    assert decoded.to_pylist() == library_tokenizer(name).decode_batch(expected, False)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_chunked_encoding_matches_reference(texts):
    encoded = remembering_encoder()(split_chunks(pa.array(texts, pa.string())))
    assert encoded.to_pylist() == [
        reference_token_ids(BYTE_TOKENIZER, text) for text in texts
    ]


def test_overlapping_pairs_merge_left_to_right_within_words():
    table = MergeTable.of([(0, 0, 2), (2, 0, 3), (0, 1, 4)])
    symbols, word_ids = table.merge(
        np.array([0, 0, 0, 0, 0, 0, 1, 0]), np.array([0] * 5 + [1, 1, 2])
    )
    assert (symbols.tolist(), word_ids.tolist()) == ([2, 3, 4, 0], [0, 0, 1, 2])


@pytest.mark.parametrize(
    "change",
    [
        {"decoder": {"type": "Fuse"}},
        {
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": True,
                "trim_offsets": True,
            }
        },
    ],
)
def test_rejects_unsupported_tokenizer_config(change):
    with pytest.raises(ValueError):
        BpeCodec(json.dumps(json.loads(read_tokenizer_json(BYTE_TOKENIZER)) | change))


def test_byte_level_round_trip_is_lossless(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *edge_case_rows()]
    path = get_tokenizer_path(BYTE_TOKENIZER)
    decoded_df = decode_documents(
        encode_documents(make_documents(spark, rows), path), path
    )
    assert Counter(map(tuple, decoded_df.collect())) == Counter(
        (id_, text or "") for id_, text in rows
    )


def test_edge_case_token_ids_match_reference(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *edge_case_rows()]
    actual = encode_documents(
        make_documents(spark, rows), get_tokenizer_path(WORD_TOKENIZER)
    ).collect()
    expected = [(id_, reference_token_ids(WORD_TOKENIZER, text)) for id_, text in rows]
    assert Counter(map(tuple, actual)) == Counter(
        (id_, len(ids), pack_ids(ids)) for id_, ids in expected
    )


def test_handles_null_and_unknown_ids_and_empty_input(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    encoded_df = make_df(
        spark,
        "doc_id long, token_ids binary",
        [(1, None), (2, pack_ids([64, 2**31, 65]))],
    )
    assert dict(decode_documents(encoded_df, path).collect()) == {1: "", 2: "ab"}
    assert (
        encode_documents(make_documents(spark, []), path, decode=True).collect() == []
    )


def test_job_digests_match_reference(spark):
    data_dir = sample_tables_path("sf0.001")
    expected = []
    for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        ids = reference_token_ids(WORD_TOKENIZER, row.text)
        decoded = library_tokenizer(WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_ids(ids), decoded.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(map(tuple, bpe_round_trip(spark, data_dir).collect())) == sorted(
        expected
    )
