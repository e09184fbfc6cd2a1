"""Test the hash index against reference SQL, covering collisions, hot keys and edge cases."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, pmod, xxhash64

from furrow.llm.exact_dedup import KEY_BITS, HashIndex, IndexSettings
from furrow.llm.queries.duplicates import EXACT_DEDUP_SQL, exact_dedup
from tests.llm.samples import (
    CLASHING_NAMES,
    make_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import (
    arrow_table,
    assert_matches_sql,
    collect_sorted,
    sample_tables_path,
)

ROWS = [
    *enumerate(["Éa", "ÉA", "éa", "K", "K", "k", "k "]),
    *((100 + i, generate_text(i % 70, 5)) for i in range(100)),
    *((300 + i, "HOT text" if i % 2 else "hot TEXT") for i in range(60)),
    *edge_case_rows(),
]


def few_keys(content):
    return xxhash64(pmod(xxhash64(content), lit(5)))


@pytest.mark.parametrize(
    "settings",
    [
        IndexSettings(hash_of=few_keys, bucket_keys=2, lane_copies=1000),
        IndexSettings(hash_of=few_keys, bucket_keys=2, lane_copies=4),
    ],
    ids=["one owner", "lanes"],
)
def test_resolves_hash_collisions_by_comparing_bytes(spark, settings):
    conn = duckdb.connect().register(
        "documents", arrow_table("doc_id long, text string", ROWS)
    )
    groups_df = HashIndex.build(make_documents(spark, ROWS), settings=settings).groups()
    report_df = groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )
    assert assert_matches_sql(report_df, conn, EXACT_DEDUP_SQL) == len(ROWS)


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index"))
    HashIndex.build(
        make_documents(spark, ROWS),
        index_dir,
        IndexSettings(bucket_keys=8, lane_copies=10),
    )
    return HashIndex(spark, index_dir)


def test_only_overfull_buckets_split(index):
    keys = {key for (key,) in collect_sorted(index.table("postings"), "key")}
    directory = collect_sorted(
        index.table("directory"), "slot", "bucket", "local_depth"
    )
    depths = {depth for _, _, depth in directory}
    assert [slot for slot, _, _ in directory] == list(range(2 ** max(depths))) and len(
        depths
    ) > 1

    def count_keys(bucket, depth):
        return sum(
            key >> KEY_BITS - depth == bucket >> KEY_BITS - depth for key in keys
        )

    assert all(
        count_keys(bucket, depth) <= 8 < count_keys(bucket, depth - 1)
        for _, bucket, depth in directory
    )


def test_hot_key_is_salted(index):
    assert (
        max(Counter(collect_sorted(index.table("postings"), "bucket", "lane")).values())
        < 30
    )
    assert (359, 359, 60, True) in collect_sorted(index.groups().drop("digest"))


def test_retained_rows_are_unchanged(index):
    deduped = collect_sorted(index.kept_rows())
    assert {row[2:] for row in deduped} == {CLASHING_NAMES}
    assert [row[:2] for row in deduped[1:6]] == [
        (1, "ÉA"),
        (2, "éa"),
        (4, "K"),
        (5, "k"),
        (6, "k "),
    ]
    assert [row[0] for row in deduped[:1] + deduped[-4:]] == [
        None,
        9002,
        9003,
        9003,
        9004,
    ]


def test_looks_up_new_documents_in_persisted_index(spark, index):
    new_docs_df = make_documents(
        spark, [(1, "Hot Text"), (2, "hot texts"), (3, None), (3, None)]
    )
    assert collect_sorted(index.find(new_docs_df)) == [
        (1, 359, 60),
        (2, None, 0),
        (3, 9002, 3),
        (3, 9002, 3),
    ]


def test_empty_input_builds_empty_index(spark):
    empty_index = HashIndex.build(make_documents(spark, []))
    assert empty_index.groups().collect() == empty_index.kept_rows().collect() == []


def test_job_matches_reference_sql(spark):
    data_dir = sample_tables_path("sf0.01")
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    assert_matches_sql(exact_dedup(spark, data_dir), conn, EXACT_DEDUP_SQL)
