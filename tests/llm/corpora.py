"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

from pyspark.sql import DataFrame

from classmill.runtime.frames import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00 nul\x00",
    "É é İ ß \U0001f6a7 \u00a0 \u2028\u3000 wide  spaces \u0085",
    "a" * 3000,
    "tick tock " * 400,
    "<|endoftext|> it's <|endoftext|>'ll\n\n  ",
]


def generate_text(seed, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text: str, seed, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def documents(spark, texts, n_partitions: int = 3) -> DataFrame:
    return create_local_dataframe(spark, enumerate(texts), DOCUMENT_SCHEMA).coalesce(
        n_partitions
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0]))
