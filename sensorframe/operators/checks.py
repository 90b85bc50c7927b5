"""Checks that a model's signature fits the data it scores.

They replace in-process assertions with aggregates over the scored table, so
they hold for any number of windows and every failure is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.schemas import CHANNELS, ROW_KEY


def check_predictions(
    scored: DataFrame,
    test_rows: DataFrame,
    num_classes: int,
    examples: DataFrame,
    window: int,
) -> DataFrame:
    """Four checks, each with its violation count and ``passed``.

    ``model_input``: scored rows whose arrays are not all of length ``window``.
    ``model_output``: scored rows whose logits are not ``num_classes`` wide.
    ``one_score_per_window``: test rows scored zero or several times, plus
    scored rows that match no test row. ``prediction_shape``: example rows
    without exactly one scored row of the right width.
    """
    bad_input = F.lit(False)
    for c in CHANNELS:
        bad_input = bad_input | F.col(c).isNull() | (F.size(c) != window)
    bad_output = F.col("logits").isNull() | (F.size("logits") != num_classes)
    shapes = scored.agg(
        F.count_if(bad_input).alias("model_input"), F.count_if(bad_output).alias("model_output")
    )

    tagged = test_rows.select(*ROW_KEY, F.lit(1).alias("t"), F.lit(0).alias("s")).unionByName(
        scored.select(*ROW_KEY, F.lit(0).alias("t"), F.lit(1).alias("s"))
    )
    per_key = tagged.groupBy(*ROW_KEY).agg(F.sum("t").alias("t"), F.sum("s").alias("s"))
    coverage = per_key.agg(
        F.sum(
            F.when((F.col("t") > 0) & (F.col("s") != 1), F.col("t"))
            .when(F.col("t") == 0, F.col("s"))
            .otherwise(0)
        ).alias("one_score_per_window")
    )

    good = scored.filter(~bad_output).select(*ROW_KEY, F.lit(1).alias("hit"))
    probe = examples.select(*ROW_KEY).join(good, ROW_KEY, "left").groupBy(*ROW_KEY).agg(
        F.count("hit").alias("hits")
    )
    shape = probe.agg(F.count_if(F.col("hits") != 1).alias("prediction_shape"))

    def named(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("check_name"),
            F.coalesce(F.col(name), F.lit(0)).cast("long").alias("violations"),
        )

    checks = (
        named(shapes, "model_input")
        .unionByName(named(shapes, "model_output"))
        .unionByName(named(coverage, "one_score_per_window"))
        .unionByName(named(shape, "prediction_shape"))
    )
    return checks.withColumn("passed", F.col("violations") == 0)
