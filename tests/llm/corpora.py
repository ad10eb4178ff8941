"""Small synthetic corpora that cover edge cases for the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "shard",
    "row_key",
    "Digest",
    "place",
    "spans",
    "span_key",
    "size",
    "start",
    "ticket",
    "n_tokens",
]

_SYLLABLES = ["ka", "Lo", "mi", "ñu", "ste", "ör", "qua", "ve", "語", "th", "in", "é"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text whose word sequences are very unlikely to repeat across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return a near duplicate of the text with up to `n_edits` words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}.{edit}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def make_edge_case_rows() -> Rows:
    """Return rows with unique ids: null, blank, short, periodic and long texts, exact and near duplicates, and shared passages."""
    original = generate_text(1, 120)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 30_000)
    texts = [
        *(
            None,
            "",
            " \t\r\n",
            None,
            "one",
            "One",
            "a b c d",
            "a b c d e",
            "\x00",
            "no break space\x1c",
        ),
        *(
            original,
            original,
            original.replace(" ", " \n"),
            f" {original}",
            original.upper(),
            replace_random_words(original, 4, 2),
        ),
        *(
            f"{generate_text(10 + n, 20 + n)} {passage} {generate_text(40 + n, n)}"
            for n in range(20)
        ),
        *(
            "x" * 5000,
            "la " * 300,
            f"{generate_text(5, 9)} " * 30,
            f"{generate_text(6, 50)} | {generate_text(6, 50)}",
        ),
        *(
            long_text,
            f"{generate_text(7, 10)} {long_text[-2000:]}",
            "it's <|endoftext|> they'll've 🙂!!  12½\n\n",
        ),
    ]
    ids = [-3, 2**40, *range(len(texts) - 2)]
    return list(zip(reversed(ids), texts, strict=True))


def make_invalid_id_rows() -> Rows:
    """Return rows that violate the unique id constraint: a duplicate row, two texts with the same id, and null ids."""
    return [
        (900, generate_text(8, 70)),
        (900, generate_text(8, 70)),
        (901, generate_text(9, 70)),
        (901, "other"),
        (None, None),
        (None, "x y"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame, coalesced to three partitions, with `CONFLICTING_COLUMNS` as extra columns."""
    table = pa.Table.from_pylist(
        [dict(zip(("doc_id", "text"), row, strict=True)) for row in rows],
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    )
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )


def read_document_rows(data_dir: str) -> Rows:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert {
        value for row in df.select(*CONFLICTING_COLUMNS).collect() for value in row
    } == {"extra"}
