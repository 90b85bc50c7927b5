"""Activity timelines: what a registered model sees in every recording, as recordings arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators import metrics as met
from sensorframe.operators import model as mdl
from sensorframe.operators import signal as sig
from sensorframe.operators import windows as win
from sensorframe.operators.stretches import stretches
from sensorframe.session import read_if_exists, stored, write_once
from sensorframe.sources.listing import DEFAULT_CLASSES
from sensorframe.sources.models import StoredModel, fitting
from sensorframe.streaming.ingest_stream import IngestStream

TIMELINE = "subject int, activity string, record int, first_idx long, last_idx long, predicted string"


def activity_timeline(
    samples: DataFrame, model: StoredModel, overlap: int = win.DEFAULT_OVERLAP, classes: Sequence[str] = DEFAULT_CLASSES
) -> DataFrame:
    """Longest stretches of samples for which ``model`` sees the same activity, for each recording of ``samples``.

    A window decides the samples up to the next window's start, a recording's last window all of its own.
    ``predicted`` is NULL where the window still holds NaN after cleaning. Samples after the last window, and
    recordings shorter than a window, give no row.
    """
    step = win.stride(model.window, overlap)
    cut = win.sliding_windows(samples, model.window, overlap)
    rows = sig.normalize_windows(sig.clean_windows(cut)).withColumn("copy", F.lit(0))
    scored = met.predict_label(mdl.score_models(fitting(rows, model), {0: model.weights}, model.window))
    names = F.array(*[F.lit(c) for c in classes])
    # A window with NaN has NaN logits.
    predicted = F.when(~F.isnan(F.get("logits", F.lit(0))), F.get(names, F.col("prediction")))
    key = ["subject", "label", "record"]
    # Stored once, because joining reads the scores twice.
    seen = stored(scored.select(*key, "window_idx", predicted.alias("predicted")), "seen")
    last = F.when(F.col("final"), F.col("last") * step + model.window - 1).otherwise((F.col("last") + 1) * step - 1)
    return stretches(seen, key, "window_idx", "predicted").select(
        "subject", F.get(names, F.col("label")).alias("activity"), "record",
        (F.col("first") * step).alias("first_idx"), last.alias("last_idx"), "predicted",
    )


class TimelineStream(IngestStream):
    """A continuous ingest that also appends the timeline of every recording to ``out/timeline`` when it is accepted."""

    def __init__(self, spark: SparkSession, landing: str, state: str, out: str, model: StoredModel,
                 overlap: int = win.DEFAULT_OVERLAP, classes: Sequence[str] = DEFAULT_CLASSES) -> None:
        super().__init__(spark, landing, state, out, classes)
        self.model, self.overlap = model, overlap

    def accepted(self, samples: DataFrame, epoch: int) -> None:
        found = activity_timeline(samples, self.model, self.overlap, self.classes)
        write_once(found, f"{self.out}/timeline/epoch={epoch}")

    def timeline(self) -> DataFrame:
        """Every stretch found so far."""
        columns = ["subject", "activity", "record", "first_idx", "last_idx", "predicted"]
        return read_if_exists(self.spark, f"{self.out}/timeline", f"{TIMELINE}, epoch long").select(*columns)
