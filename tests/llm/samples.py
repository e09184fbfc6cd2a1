"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from furrow.llm.tokenizing import get_tokenizer_path
from tests.support import make_df

# Column names that could collide with the operators' internal columns.
CLASHING_NAMES = (
    "key",
    "row",
    "bucket",
    "score",
    "kept",
    "length",
    "node",
    "count",
    "a.b",
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces \n\n and\ttabs \r\n ",
    "It's 2024; they'LL pay $1,000.50!",
    "ΟΔΟΣ İstanbul é ́ straße ǅ",
    "a  b  c　 d\x85 e\x1c f voilà x",
    "日本語のテキスト 🙂🙂 \x00 \U0001fae8",
    "a <|endoftext|>b  <|startoftext|> <|ENDOFTEXT|>",
    "a" * 1001 + " " + "!" * 300,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = (
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "vé",
        "ol",
        "bri",
        "nu",
        "ze",
        "pa",
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicates and conflicting IDs."""
    return [
        (9001, None),
        (9002, ""),
        (None, None),
        (None, generate_text(901, 30)),
        (9003, generate_text(902, 30)),
        (9003, generate_text(902, 30)),
        (9003, generate_text(903, 30)),
        (9004, generate_text(904, 60_000)),
    ]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    docs_df = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs_df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


@cache
def library_tokenizer(name: str) -> Tokenizer:
    """Load the named tokenizer with the reference `tokenizers` library."""
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the reference tokenizer's token IDs for the full text."""
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
