"""Build training batches from raw documents: filter toxic content, run three deduplication steps, and pack sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves the input columns, regardless of their names or null values. Null text is treated as empty: one such document
is retained and becomes a sequence containing only the end token. Deduplication keeps the smallest id among identical or
connected documents, and one copy of any duplicate row. Long texts are not truncated, and empty input produces empty
output at every stage.

To run as a script, pass the data directory and the output directory:

    spark-submit --py-files rooftally.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm.bpe import ByteBpe
from rooftally.llm.exact_dedup import drop_exact_duplicates
from rooftally.llm.jaccard import drop_near_duplicates
from rooftally.llm.packing import pack_documents
from rooftally.llm.queries import RANKS_FILE, read_table, tokenizer_path
from rooftally.llm.suffix_dedup import strip_repeated_text
from rooftally.llm.tasks import unused_column_name, stage
from rooftally.llm.toxicity import drop_toxic, train_toxicity_model
from rooftally.plans.staging import release_stages, temporary_stages
from rooftally.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the data directory's ``labels`` table."""
    return drop_toxic(
        docs,
        train_toxicity_model(
            read_table(spark, sf_dir), read_table(spark, sf_dir, "labels")
        ),
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text match, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by Jaccard similarity of five-word shingles, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and update ``n_chars`` for the affected rows."""
    if "n_chars" not in docs.columns:
        return strip_repeated_text(docs)
    original_length_col = unused_column_name(docs, "length_before")
    text_length = F.length("text")
    stripped_df = strip_repeated_text(docs.withColumn(original_length_col, text_length))
    n_chars = F.when(text_length < F.col(original_length_col), text_length).otherwise(
        F.col("n_chars")
    )
    return stripped_df.withColumn("n_chars", n_chars).drop(original_length_col)


def in_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each sequence a bucket, batch and slot."""
    return pack_documents(docs, ByteBpe.from_file(tokenizer_path(RANKS_FILE)))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("suffix_array_dedup", without_repeated_passages),
    ("packing", in_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        with temporary_stages() as retain:
            staged_df = retain(stage(stage_fn(spark, docs, sf_dir)))
        release_stages(docs)
        docs = staged_df
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, deduplicate and pack a corpus.")
    parser.add_argument(
        "data", help="folder with the Parquet tables documents and labels"
    )
    parser.add_argument(
        "output", help="new folder for the table of sequences and their batches"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
