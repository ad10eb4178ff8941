"""Queries that apply the corpus operators to the ``documents``, ``labels`` and ``embeddings`` tables.

When an operator's output is as large as the corpus, the query returns counts and digests instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm.bpe import ByteBpe, decode_documents, encode_documents
from rooftally.llm.class_model import ClassBigramModel
from rooftally.llm.exact_dedup import mark_exact_duplicates
from rooftally.llm.jaccard import near_duplicate_components
from rooftally.llm.neighbours import top_k
from rooftally.llm.packing import pack_documents
from rooftally.llm.substring_dedup import remove_repeated_words
from rooftally.llm.suffix_dedup import remove_repeated_bytes
from rooftally.llm.texts import collapse_whitespace
from rooftally.llm.token_files import (
    LibraryTokenizer,
    read_token_files,
    write_token_files,
)
from rooftally.llm.toxicity import score_toxicity, train_toxicity_model
from rooftally.plans.storage import scratch_path
from rooftally.sources.tables import table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise RuntimeError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(tokenizer_dir, filename)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for whether ``doc_id`` hashes to ``fold``. CRC-32 makes the split portable across engines."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir)
    is_held_out = in_fold(2, 4)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    vocabulary = ByteBpe.from_file(tokenizer_path(RANKS_FILE, tokenizer_dir))
    encoded_df = encode_documents(read_table(spark, data_dir), vocabulary)
    return decode_documents(encoded_df, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical copy and the number of exact copies for each document."""
    return mark_exact_duplicates(read_table(spark, data_dir))


def length_bucketed_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every training sequence in the corpus to a length bucket, batch and slot."""
    return pack_documents(
        read_table(spark, data_dir),
        ByteBpe.from_file(tokenizer_path(RANKS_FILE, tokenizer_dir)),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, quantizing values to steps of 1/256."""
    finite_filter = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    quantize_expr = "transform(embedding, x -> floor(256 * double(x))) AS embedding"
    vectors_df = (
        read_table(spark, data_dir, "embeddings")
        .filter(finite_filter)
        .selectExpr("vec_id", quantize_expr)
    )
    return top_k(vectors_df, vectors_df.filter("vec_id % 50 = 0"), k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and near-duplicate group."""
    return near_duplicate_components(read_table(spark, data_dir))


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages, and hash the remaining text."""
    retained_digest = F.sha2(F.trim(collapse_whitespace(F.col("text"))), 256).alias(
        "kept_sha256"
    )
    return remove_repeated_words(read_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", retained_digest
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated substrings and the spans they form, and hash the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's position, length and checksum."""
    output = output or scratch_path(spark, "tokens")
    tokenizer = LibraryTokenizer(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    write_token_files(read_table(spark, data_dir), output, tokenizer, end_id=0)
    return read_token_files(spark, output, with_ids=False)


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class bigram model, holding out a fifth of the corpus from training."""
    docs = read_table(spark, data_dir)
    is_held_out = in_fold(1, 5)
    model = ClassBigramModel.fit(docs.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
