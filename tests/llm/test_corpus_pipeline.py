"""End-to-end pipeline tests with injected cases. The toxic text and credential are synthetic."""

import numpy as np
import pyarrow.parquet as pq
from pyspark import TaskContext

import corpus_pipeline
from furrow.llm.queries.tokens import BYTE_TOKENIZER
from furrow.session import materialise
from tests.llm.samples import reference_token_ids, edge_case_rows, generate_text
from tests.support import arrow_table, collect_sorted

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(data_dir, rows, labels):
    docs = [(id_, text, None, "web", len(text or "")) for id_, text in rows]
    pq.write_table(arrow_table(DOCUMENTS_SCHEMA, docs), data_dir / "documents.parquet")
    pq.write_table(
        arrow_table("doc_id long, toxic int", labels), data_dir / "labels.parquet"
    )
    return str(data_dir)


def fail_first_attempt(df):
    """Pass rows through unchanged, but fail each task at the end of its first attempt."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(inject_failure, df.schema)


def test_stages_chain_correctly_with_task_retries(spark, tmp_path):
    clean = [(i, generate_text(i, 100)) for i in range(60)]
    toxic = [(i, f"{generate_text(i, 100)} vile odious") for i in range(60, 80)]
    injected = [
        (100, f"odious {generate_text(100, 100)} vile"),
        (101, generate_text(1, 100).replace("k", "K")),
        (102, f"{generate_text(2, 100)} more"),
        (103, "my password = hunter2hunter2, thanks"),
    ]
    labels = [(id_, int(id_ >= 60)) for id_, _ in clean + toxic]
    data_dir = write_tables(
        tmp_path, clean + toxic + injected + edge_case_rows(), labels
    )

    docs_df, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialise(stage(spark, fail_first_attempt(docs_df), data_dir))
        assert output_df.schema == docs_df.schema
        dropped_ids.append(
            [
                id_
                for (id_,) in collect_sorted(
                    docs_df[["doc_id"]].exceptAll(output_df[["doc_id"]])
                )
            ]
        )
        docs_df = output_df
    assert dropped_ids == [[*range(60, 80), 100], [None, 1, 9001, 9003], [102], []]
    assert collect_sorted(docs_df.where("doc_id = 103"), "text", "n_chars") == [
        ("my [SECRET], thanks", 19)
    ]

    pieces = corpus_pipeline.STAGES[-1][1](
        spark, fail_first_attempt(docs_df), data_dir
    ).collect()
    texts = [row.text for row in docs_df.collect()]
    expected = [
        id_ for text in texts for id_ in (*reference_token_ids(BYTE_TOKENIZER, text), 2)
    ]
    packed_ids = np.frombuffer(b"".join(piece.token_ids for piece in pieces), "<u4")
    assert sorted(packed_ids.tolist()) == sorted(expected)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_tables(tmp_path, [], [])).collect()
        == []
    )
