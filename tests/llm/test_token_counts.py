"""Tests for incremental token counts, compared with fully re-encoding the edited texts."""

import random
from collections import Counter

from furrow.llm.queries.tokens import BYTE_TOKENIZER
from furrow.llm.token_counts import apply_edits, build_token_trees
from furrow.llm.tokenizing import get_tokenizer_path
from furrow.session import materialise
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    edge_case_rows,
    generate_text,
)
from tests.support import make_df, collect_sorted

EDITS_SCHEMA = "doc_id long, step int, start long, end long, replacement string"


def make_trees(spark, rows):
    return build_token_trees(
        make_documents(spark, rows), get_tokenizer_path(BYTE_TOKENIZER)
    )


def edit_trees(trees, edits, **options):
    return apply_edits(
        trees,
        make_df(trees.sparkSession, EDITS_SCHEMA, edits),
        get_tokenizer_path(BYTE_TOKENIZER),
        **options,
    )


def count(text):
    return len(reference_token_ids(BYTE_TOKENIZER, text))


def test_materialised_trees_match_reference_after_random_edits(spark):
    rng = random.Random(1)
    whitespace_texts = [
        "".join(rng.choices(["a", " ", "\n", "'s", "1"], k=600)) for _ in range(30)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *whitespace_texts,
                *(generate_text(n, 20 * n) for n in range(30)),
            ]
        )
    )
    insertions = [
        "",
        "",
        " ",
        "\n",
        "'",
        "s",
        "<|endoftext|>",
        "🙂",
        generate_text(0, 150),
    ]
    trees = make_trees(spark, texts.items())
    for _ in range(2):
        edits = []
        for step in range(40):
            for doc_id, text in texts.items():
                start = rng.randint(0, len(text))
                replacement = rng.choice(insertions)
                end = start + rng.choice([0, 0, 1, 1, 2, 9, 700])
                edits.append((doc_id, step, start, end, replacement))
                texts[doc_id] = text[:start] + replacement + text[end:]
        trees = materialise(edit_trees(trees, rng.sample(edits, len(edits))))
        expected = [(doc_id, text, count(text)) for doc_id, text in texts.items()]
        assert collect_sorted(trees, "doc_id", "text", "n_tokens") == expected


def test_small_edit_to_long_text_reencodes_few_characters(spark):
    text = generate_text(1, 60_000)
    (row,) = edit_trees(
        make_trees(spark, [(1, text)]), [(1, 0, 150_000, 150_003, "x y")]
    ).collect()
    assert (row.n_tokens_before, row.n_tokens) == (count(text), count(row.text))
    assert row.n_edits == 1 and row.n_chars_encoded < 600


def test_skewed_edits_are_applied_in_batches(spark, many_partitions):
    rng = random.Random(2)
    texts = {
        1: generate_text(1, 400),
        2: generate_text(2, 50),
        None: generate_text(3, 5),
    }
    trees = materialise(make_trees(spark, texts.items()))
    original_texts = dict(texts)
    edits = []
    for step, doc_id in enumerate([1] * 300 + [2] * 4):
        start = rng.randint(0, len(texts[doc_id]))
        replacement = rng.choice(["", " ka", "é\n"])
        edits.append((doc_id, step, start, start + 2, replacement))
        texts[doc_id] = texts[doc_id][:start] + replacement + texts[doc_id][start + 2 :]
    batched_df = materialise(
        edit_trees(trees, edits[::-1] + edits[::3], script_bytes=7000)
    )
    assert collect_sorted(
        batched_df, "doc_id", "text", "n_tokens_before", "n_tokens", "n_edits"
    ) == [
        (
            doc_id,
            texts[doc_id],
            count(original_texts[doc_id]),
            count(texts[doc_id]),
            n_edits,
        )
        for doc_id, n_edits in [(None, 0), (1, 300), (2, 4)]
    ]
    assert collect_sorted(batched_df) == collect_sorted(edit_trees(trees, edits))


def test_handles_edge_case_rows_and_edits(spark):
    edits = [
        (9001, 0, 5, 9, "from nothing"),
        (9001, 0, 5, 9, "from nothing"),
        (9003, None, -3, None, "x"),
        (9004, 0, 0, 10**12, None),
        (9002, 0, None, 4, "ignored"),
        (None, 0, 0, 4, "ignored"),
        (77, 0, 0, 4, "ignored"),
    ]
    transforms = {
        9001: lambda _: "from nothing",
        9003: lambda text: f"x{text}",
        9004: lambda _: "",
    }
    texts = [
        (doc_id, transforms.get(doc_id, str)(text or ""))
        for doc_id, text in edge_case_rows()
    ]
    actual = collect_sorted(
        edit_trees(make_trees(spark, edge_case_rows()), edits),
        "doc_id",
        "text",
        "n_tokens",
    )
    assert Counter(actual) == Counter(
        (doc_id, text, count(text)) for doc_id, text in texts
    )


def test_empty_input_returns_no_rows(spark):
    assert edit_trees(make_trees(spark, []), []).collect() == []
