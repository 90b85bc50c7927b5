"""Classification metrics over scored windows, per split.

Every figure is derived from one small count table, ``(split, label,
prediction) -> n``, built with a partial aggregate, so the scored rows are
scanned once and only a handful of counts cross the network. Per-class
figures with a zero denominator count as 0, and the weighted figures weigh
each class by its true support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.arrays import argmax_first, log_sum_exp


def predict_label(scored: DataFrame) -> DataFrame:
    """Add ``prediction``, the position of the largest logit (first on ties)."""
    return scored.withColumn("prediction", argmax_first(F.col("logits")))


def cross_entropy(scored: DataFrame) -> DataFrame:
    """Mean loss ``logsumexp(logits) - logits[label]`` per split."""
    size = F.size("logits")
    bad = F.col("label").isNull() | (F.col("label") < 0) | (F.col("label") >= size)
    true_logit = F.when(
        bad,
        F.raise_error(F.concat(F.lit("label outside the logits: "), F.col("label").cast("string"))),
    ).otherwise(F.get(F.col("logits"), F.col("label")))
    loss = log_sum_exp(F.col("logits")) - true_logit.cast("double")
    return scored.groupBy("split").agg(F.count("*").alias("n"), F.avg(loss).alias("loss"))


def accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("split").agg(
        F.count("*").alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """``split, label, prediction, n``: the only pass over the scored rows."""
    return predictions.groupBy("split", "label", "prediction").agg(F.count("*").alias("n"))


def per_class_metrics(predictions: DataFrame) -> DataFrame:
    """Support, predictions, hits, precision, recall and F1 per split and class."""
    counts = confusion_counts(predictions)
    as_label = counts.groupBy("split", F.col("label").alias("c")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"),
    )
    as_pred = counts.groupBy("split", F.col("prediction").alias("c")).agg(
        F.sum("n").alias("predicted")
    )
    joined = as_label.join(as_pred, ["split", "c"], "full")
    support = F.coalesce("support", F.lit(0)).cast("long")
    predicted = F.coalesce("predicted", F.lit(0)).cast("long")
    tp = F.coalesce("tp", F.lit(0)).cast("long")
    precision = F.coalesce(F.try_divide(tp, predicted), F.lit(0.0)).cast("double")
    recall = F.coalesce(F.try_divide(tp, support), F.lit(0.0)).cast("double")
    base = joined.select(
        "split",
        F.col("c").cast("int").alias("label"),
        support.alias("support"),
        predicted.alias("predicted"),
        tp.alias("tp"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        F.lit(0.0),
    )
    return base.withColumn("f1", f1)


def _weighted(predictions: DataFrame, measure: str) -> DataFrame:
    per_class = per_class_metrics(predictions)
    return per_class.groupBy("split").agg(
        (F.sum(F.col("support") * F.col(measure)) / F.sum("support")).alias(measure)
    )


def weighted_precision(predictions: DataFrame) -> DataFrame:
    return _weighted(predictions, "precision")


def weighted_recall(predictions: DataFrame) -> DataFrame:
    return _weighted(predictions, "recall")


def weighted_f1(predictions: DataFrame) -> DataFrame:
    return _weighted(predictions, "f1")


def subject_metrics(predictions: DataFrame) -> DataFrame:
    """Accuracy per split and subject."""
    return predictions.groupBy("split", "subject").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("n"))


def summary(predictions: DataFrame) -> DataFrame:
    """Accuracy and the three weighted figures per split, in one row each."""
    acc = accuracy(predictions)
    per_class = per_class_metrics(predictions)
    weighted = per_class.groupBy("split").agg(
        *[
            (F.sum(F.col("support") * F.col(m)) / F.sum("support")).alias(m)
            for m in ("precision", "recall", "f1")
        ]
    )
    return acc.join(weighted, "split")
