"""Helpers for building synthetic test documents."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tabsmith.llm.corpus import SCHEMAS
from tabsmith.sources.storage import create_small_dataframe

SYLLABLES = "an er on th re in ou ti ble ment sch ción è ß ñ".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "no break space\x1cand\x85controls \x00 zero\x00",
    "é ́combining İstanbul ΟΔΟΣ it's 1234 <|endoftext|> x<|startoftext|>y",
    "汉字没有空格" * 30,
    "🙂🙃" * 60,
    "a" * 700,
    "ab " * 300,
    "\x00" * 250,
]
# Names of intermediate columns used by the operators.
INTERNAL_COLUMN_NAMES = """
    row computed place copy draw block part turn hand bucket anchor shared node n file cell bands
    epochs cutoff weight hash rank _first _last _key_0""".split()


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random words."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    delimited_words = (
        word + rng.choices([" ", ". ", ".\n"], [12, 1, 0.3])[0] for word in words
    )
    return "".join(delimited_words).strip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace (unoptimized reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark, texts: Iterable[str | None], ids: Iterable[int | None] | None = None
) -> DataFrame:
    """Build a documents DataFrame coalesced to three partitions. IDs default to 0, 1, 2, ..."""
    texts = list(texts)
    rows = [
        (doc_id, text, "en", f"source{index % 3}", len(text or ""))
        for index, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["documents"]).coalesce(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with internal and output names, a map, and one needing quoting."""
    extra_columns = {
        name: lit("mine") for name in [*INTERNAL_COLUMN_NAMES, "a.b c", *output_columns]
    }
    return df.withColumns(extra_columns).withColumn(
        "tags", create_map(lit("k"), lit(1))
    )


def assert_extra_columns_preserved(rows) -> None:
    """Assert that the non-output columns added by ``with_conflicting_columns`` are unchanged."""
    assert rows
    for row in rows:
        assert {row[name] for name in [*INTERNAL_COLUMN_NAMES, "a.b c"]} == {"mine"}
        assert row.tags == {"k": 1}


def read_supplied_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a supplied Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
