"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "row text_hash size slot part start position line lines dropped n_lines words docs ids "
    "n_tokens node fingerprint component_id kept score label leaks"
).split()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words from a synthetic vocabulary of a few thousand words."""
    rng = random.Random(seed)
    syllables = "ba be di do fa fu ga ki la lo me mu na ne pi ra so tu ve zo".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def sentence(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\n "),
    (4, "Plain words, twice.  It's 12,345 o'clock!\r\n\nEnd "),
    (4, "Plain words, twice.  It's 12,345 o'clock!\r\n\nEnd "),
    (5, "one id"),
    (5, "with two texts"),
    (None, "no id at all"),
    (-7, "Größe ÉTÉ 漢字 かな 🙂🙂   x   y 　 \x00\x1c \x1f\x85 é ﻿"),
    (8, "spelled <|endoftext|> out  <|endoftext|>"),
    (9, sentence(9, 60_000)),
    (
        2**40,
        "a" * 20_001 + " " + "".join(generate_words(3, 800)) + " " * 300 + "=" * 77,
    ),
]


def generate_fuzz_rows(count: int) -> list[tuple]:
    """Generate short random texts from characters that split patterns often mishandle."""
    rng = random.Random(4)
    fragments = [*"   \n\n\t\r\x0b\x1c\x85  aest1.'é漢🙂—", "'ll", "'s", "the"]
    return [
        (100 + n, "".join(rng.choices(fragments, k=rng.randint(0, 30))))
        for n in range(count)
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    extra_columns = (f"'extra' AS {name}" for name in CLASHING_COLUMNS)
    docs = frame(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", *extra_columns
    )
    return docs.repartition(n_partitions)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
