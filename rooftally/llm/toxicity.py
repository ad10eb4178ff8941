"""Toxicity scoring and filtering with a subword model trained on a bounded sample of labelled documents.

Training reads the labels and scans the corpus once for the sampled texts. Scoring is map-only: the model has a
bounded size and is broadcast, and texts are scored without truncation.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.subword_model import SubwordModel, TrainingConfig
from rooftally.llm.tasks import apply_in_chunks, stage
from rooftally.llm.texts import text_or_empty
from rooftally.plans.staging import temporary_stages

THRESHOLD = 0.3
EXAMPLES_PER_LABEL = 4000
BYTES_PER_LABEL = 12 << 20


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    bytes_per_label: int = BYTES_PER_LABEL,
    training_config: TrainingConfig | None = None,
) -> SubwordModel:
    """Train a model on the documents that ``labels`` (``doc_id``, ``toxic``) marks as 0 or 1.

    For each label, up to ``examples_per_label`` distinct, untruncated texts totalling at most ``bytes_per_label``
    are sampled by id hash and weighted to preserve the original class proportions. Null labels and labels with no
    matching document are ignored, and duplicate labels count once. If rows share an id, the lexicographically
    greatest text is used. If either class has no examples, the model gives every text the same score, which is
    below the threshold when there are no toxic examples.
    """
    sample_key = F.xxhash64(F.col("doc_id").cast("long")).alias("ticket")
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int"), sample_key
    ).filter("toxic IN (0, 1)")
    with temporary_stages():
        matched_labels = stage(
            valid_labels.distinct().join(docs.select("doc_id").distinct(), "doc_id")
        )
        label_counts = dict(matched_labels.groupBy("toxic").count().collect())
        label_samples = (
            matched_labels.filter(F.col("toxic") == label)
            .orderBy("ticket")
            .limit(examples_per_label)
            for label in (0, 1)
        )
        sampled_docs = docs.select("doc_id", "text").join(
            F.broadcast(reduce(DataFrame.union, label_samples)), "doc_id"
        )
        texts = sampled_docs.groupBy("ticket", "toxic").agg(
            F.make_valid_utf8(F.max(text_or_empty())).alias("text")
        )
        examples = _within_budget(texts, bytes_per_label)

    targets = examples["toxic"].to_numpy()
    class_priors = np.array([label_counts.get(label, 0) for label in (0, 1)]) / max(
        sum(label_counts.values()), 1
    )
    sample_weights = (
        class_priors[targets] * len(targets) / np.bincount(targets)[targets]
    )
    return SubwordModel.fit(
        examples["text"].combine_chunks(),
        targets,
        sample_weights,
        training_config or TrainingConfig(),
    )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the text, so duplicates score the same. Null and empty texts score like a text with no
    informative subwords, and long texts are not truncated. All rows and columns are preserved, except that an
    existing ``score`` or ``predicted`` column is overwritten. Empty input returns no rows.
    """
    scored = docs.withColumn("score", _predict_probability(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the documents that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(_predict_probability(docs, model) < threshold)


def _within_budget(drawn: DataFrame, bytes_per_label: int) -> pa.Table:
    """Collect each label's distinct texts in sampling order, skipping any that exceed the remaining byte budget."""
    drawn = stage(drawn.withColumn("place", F.monotonically_increasing_id()))
    candidates = drawn.select(
        "ticket", "toxic", F.xxhash64("text"), F.octet_length("text"), "place"
    ).collect()
    remaining_bytes = [bytes_per_label, bytes_per_label]
    selected_ids = {}
    for _, label, text_hash, size, row_id in sorted(candidates):
        if size <= remaining_bytes[label] and (label, text_hash) not in selected_ids:
            selected_ids[label, text_hash] = row_id
            remaining_bytes[label] -= size
    examples = drawn.filter(
        f"place IN ({', '.join(map(str, [-1, *selected_ids.values()]))})"
    ).toArrow()
    return examples.sort_by(
        [(name, "ascending") for name in ("toxic", "ticket", "text")]
    )


def _predict_probability(docs: DataFrame, model: SubwordModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(texts))

    return apply_in_chunks(
        docs.sparkSession, predict_batch, "double", F.make_valid_utf8(text_or_empty())
    )
