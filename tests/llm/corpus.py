"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starkiln.llm.tokenizing import Vocabulary
from starkiln.sources.scratch import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *(
        "row_key",
        "doc",
        "document",
        "digest",
        "content_digest",
        "set_id",
        "n_shingles",
        "component_id",
        "size",
        "key",
    ),
    *(
        "copies",
        "copy",
        "start",
        "ids",
        "n_tokens",
        "kept",
        "kept_0",
        "host",
        "signals",
        "SCORE",
        "spans",
        "language",
    ),
    *("lang_pred", "trusted", "symbols", "rate", "count", "_place", "_position", "a.b"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, lang, source) rows covering nulls, duplicates, and empty and very long texts."""
    return [
        (1, generate_text(1, 80), "en", "a"),
        (1, generate_text(1, 80), "en", "a"),
        (2, generate_text(2, 60), None, None),
        (2, generate_text(3, 70), "en", "b"),
        (None, generate_text(4, 90), "en", "b"),
        (None, None, None, None),
        (3, None, "en", "a"),
        (4, "", "en", "a"),
        (5, " \t\r\n\x0b\x0c", "en", ""),
        (6, generate_text(5, 40_000), "en", "c"),
        (7, "x" * 20_000, "en", "c"),
        (-8, "Ünḯcode 漢字 😀\x00 İ. <|endoftext|> it's", "en", "é"),
        (2**63 - 1, generate_text(1, 80), "en", "a"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns to test name collisions. Rows may omit lang and source."""
    padded_rows = [(*row, *("en", "a")[len(row) - 2 :]) for row in rows]
    df = create_small_df(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    ).coalesce(partitions)


def reference_token_ids(
    vocabulary: Vocabulary, texts: Sequence[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_buffer(vocabulary.definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
