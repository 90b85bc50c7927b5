"""Run log and model registry as append-only tables.

``run_log`` holds one long-form row per logged parameter, metric, check or
tag of a training run; ``model_versions`` one row per stage change of a
registered model version, ordered by ``seq``. Nothing is updated in place:
registration and promotion append events, and the current state of a
version is its event with the highest ``seq``. Every operator here is one or
two aggregates over these small tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.schemas import REGISTRY_EVENT_COLUMNS, RUN_LOG

#: The five shape checks a run must pass before its model is released.
CHECK_NAMES = (
    "test_shape_input",
    "test_shape_output",
    "test_model_input",
    "test_model_output",
    "test_prediction_shape",
)

DEFAULT_THRESHOLD = 0.3
DEFAULT_MODEL = "wrist-activity-lstm"
PROMOTING_STAGES = ("Staging", "Production")
RUN_LOG_COLUMNS = ["run_id", "environment", "kind", "key", "text", "number"]


def _latest(kind: str, key: str, value: Column, tie: Column | None = None) -> Column:
    """The value of the run's latest ``kind``/``key`` row; ``tie`` breaks equal times upward."""
    tie = value if tie is None else tie
    hit = (F.col("kind") == kind) & (F.col("key") == key)
    return F.max(F.when(hit, F.struct(F.col("logged_at").alias("t"), tie.alias("b"), value.alias("v"))))["v"]


def _check_passed(name: str) -> Column:
    # At equal times a text other than 'Passed' wins, so a tie never passes.
    not_passed = F.coalesce(F.col("text") != "Passed", F.lit(True))
    latest = _latest("check", name, F.col("text"), not_passed)
    return F.coalesce(latest == "Passed", F.lit(False)).cast("int")


def _checks_passed() -> Column:
    total = _check_passed(CHECK_NAMES[0])
    for name in CHECK_NAMES[1:]:
        total = total + _check_passed(name)
    return total.cast("int")


def _first_environment() -> Column:
    return F.min(F.struct("logged_at", "environment"))["environment"]


def gate_runs(run_log: DataFrame, default_threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per run: accuracy, threshold, passed checks and whether it may be released."""
    log = run_log.distinct()
    thr_text = _latest("param", "accuracy_thresold", F.col("text"))
    g = log.groupBy("run_id").agg(
        _first_environment().alias("environment"),
        F.min("logged_at").alias("first_logged_at"),
        _latest("metric", "accuracy", F.col("number")).alias("accuracy"),
        F.coalesce(thr_text.try_cast("double"), F.lit(default_threshold)).alias("threshold"),
        _checks_passed().alias("checks_passed"),
    )
    passed = (
        (F.col("checks_passed") == len(CHECK_NAMES))
        & F.col("accuracy").isNotNull()
        & ~F.isnan("accuracy")
        & (F.col("accuracy") >= F.col("threshold"))
    )
    return g.select(
        "run_id",
        "environment",
        "first_logged_at",
        "accuracy",
        "threshold",
        "checks_passed",
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def run_summary(run_log: DataFrame) -> DataFrame:
    """One row per run with its main parameters, final metrics and check count."""
    log = run_log.distinct()
    epochs_text = _latest("param", "epochs", F.col("text"))
    metrics = ("accuracy", "precision", "recall", "f1")
    metric_seen = F.max(
        ((F.col("kind") == "metric") & F.col("key").isin(list(metrics))).cast("int")
    )
    return log.groupBy("run_id").agg(
        _first_environment().alias("environment"),
        F.min("logged_at").alias("started_at"),
        F.when(epochs_text.rlike(r"^[+-]?[0-9]+$"), epochs_text.try_cast("int")).alias("epochs"),
        _latest("param", "learning_rate", F.col("text")).alias("learning_rate"),
        _latest("param", "data_version", F.col("text")).alias("data_version"),
        *[_latest("metric", m, F.col("number")).alias(m) for m in metrics],
        _latest("metric", "loss", F.col("number")).alias("final_loss"),
        _checks_passed().alias("checks_passed"),
        (metric_seen == 1).alias("has_metrics"),
    )


def training_history(run_log: DataFrame, data_version: str | None = None) -> DataFrame:
    """``loss`` and ``val_loss`` per run and epoch, each numbered from 1 in the order of logging.

    At equal times NULL comes first and NaN last. Identical repeated rows count once. ``data_version`` keeps the runs
    of one dataset version.
    """
    log = run_log.distinct()
    order = Window.partitionBy("run_id", "key").orderBy("logged_at", F.col("number").asc_nulls_first())
    logged = log.where((F.col("kind") == "metric") & F.col("key").isin("loss", "val_loss"))
    epochs = logged.select("run_id", "key", "number", F.row_number().over(order).alias("epoch"))
    figures = epochs.groupBy("run_id", "epoch").agg(
        *[F.max(F.when(F.col("key") == k, F.col("number"))).alias(k) for k in ("loss", "val_loss")]
    )
    versions = log.groupBy("run_id").agg(_latest("param", "data_version", F.col("text")).alias("data_version"))
    found = figures.join(versions, "run_id").select("run_id", "data_version", "epoch", "loss", "val_loss")
    return found if data_version is None else found.where(F.col("data_version") == str(data_version))


def registry_events(versions: DataFrame) -> DataFrame:
    """Registry events with repeated ones (same ``seq``) counted once."""
    return versions.dropDuplicates(["seq"])


def current_model_stages(versions: DataFrame) -> DataFrame:
    """The current stage, run and time of every registered version."""
    latest = F.max(F.struct("seq", "stage", "run_id", "changed_at"))
    return (
        registry_events(versions)
        .groupBy("name", "version")
        .agg(latest.alias("e"), F.count("*").alias("events"))
        .select(
            "name",
            "version",
            F.col("e.stage").alias("stage"),
            F.col("e.run_id").alias("run_id"),
            F.col("e.changed_at").alias("since"),
            "events",
        )
    )


def _scalar(df: DataFrame, expr: Column) -> object:
    return df.agg(expr.alias("v")).collect()[0].v


def register_models(gate: DataFrame, versions: DataFrame, name: str = DEFAULT_MODEL) -> DataFrame:
    """Registration events for passing runs that have no registry event yet."""
    events = registry_events(versions)
    top_version = _scalar(events.filter(F.col("name") == name), F.max("version")) or 0
    top_seq = _scalar(events, F.max("seq")) or 0
    known = events.select("run_id").distinct()
    fresh = gate.filter(F.col("passed")).join(known, "run_id", "left_anti")
    k = F.row_number().over(Window.orderBy("first_logged_at", "run_id"))
    return fresh.select(
        F.lit(name).alias("name"),
        (F.lit(int(top_version)) + k).cast("long").alias("version"),
        F.lit("None").alias("stage"),
        "run_id",
        (F.lit(int(top_seq)) + k).cast("long").alias("seq"),
    )


def promote_models(versions: DataFrame, stage: str, name: str = DEFAULT_MODEL) -> DataFrame:
    """Archive the versions holding ``stage`` and move the highest version into it."""
    spark = versions.sparkSession
    empty = spark.createDataFrame([], "name string, version long, stage string, run_id string, seq long")
    if stage not in PROMOTING_STAGES:
        return empty
    current = current_model_stages(versions).filter(F.col("name") == name)
    top = _scalar(current, F.max("version"))
    if top is None:
        return empty
    top_seq = _scalar(registry_events(versions), F.max("seq")) or 0
    archive = current.filter((F.col("stage") == stage) & (F.col("version") != top)).select(
        "version", "run_id", F.lit("Archived").alias("stage"), F.lit(0).alias("o")
    )
    move = current.filter((F.col("version") == top) & (F.col("stage") != stage)).select(
        "version", "run_id", F.lit(stage).alias("stage"), F.lit(1).alias("o")
    )
    k = F.row_number().over(Window.orderBy("o", "version"))
    return archive.unionByName(move).select(
        F.lit(name).alias("name"),
        "version",
        "stage",
        "run_id",
        (F.lit(int(top_seq)) + k).cast("long").alias("seq"),
    )


def release_runs(run_log: DataFrame, versions: DataFrame, name: str = DEFAULT_MODEL) -> DataFrame:
    """Registry events for every unregistered run, taken in order of first logging.

    A passing run is registered as the next version; a Staging or Production
    run is then promoted: the versions holding that stage are archived (at the
    first promotion into a stage, every version holding it; afterwards the one
    this batch promoted before) and the new version takes the stage.
    """
    events = registry_events(versions)
    top_version = _scalar(events.filter(F.col("name") == name), F.max("version")) or 0
    top_seq = _scalar(events, F.max("seq")) or 0
    known = events.select("run_id").distinct()
    runs = gate_runs(run_log).join(known, "run_id", "left_anti")
    ordered = runs.withColumn("k", F.row_number().over(Window.orderBy("first_logged_at", "run_id")))
    passing = ordered.filter(F.col("passed")).withColumn(
        "version", (F.lit(int(top_version)) + F.row_number().over(Window.orderBy("k"))).cast("long")
    )
    registrations = passing.select(
        "k", F.lit(0).alias("o"), F.lit(0).cast("long").alias("ov"), "version", F.lit("None").alias("stage"), "run_id"
    )
    promoted = passing.filter(F.col("environment").isin(list(PROMOTING_STAGES))).withColumn(
        "prev", F.lag("version").over(Window.partitionBy("environment").orderBy("k"))
    )
    moves = promoted.select(
        "k", F.lit(2).alias("o"), F.lit(0).cast("long").alias("ov"), "version", F.col("environment").alias("stage"), "run_id"
    )
    again = promoted.filter(F.col("prev").isNotNull()).join(
        passing.select(F.col("version").alias("prev"), F.col("run_id").alias("prev_run")), "prev"
    ).select(
        "k", F.lit(1).alias("o"), F.col("prev").alias("ov"), F.col("prev").alias("version"),
        F.lit("Archived").alias("stage"), F.col("prev_run").alias("run_id"),
    )
    holders = current_model_stages(versions).filter(F.col("name") == name).select(
        F.col("version").alias("hv"), F.col("run_id").alias("h_run"), F.col("stage").alias("environment")
    )
    first = promoted.filter(F.col("prev").isNull()).join(holders, "environment").select(
        "k", F.lit(1).alias("o"), F.col("hv").alias("ov"), F.col("hv").alias("version"),
        F.lit("Archived").alias("stage"), F.col("h_run").alias("run_id"),
    )
    allev = registrations.unionByName(moves).unionByName(again).unionByName(first)
    seq = F.lit(int(top_seq)) + F.row_number().over(Window.orderBy("k", "o", "ov"))
    return allev.select(
        F.lit(name).alias("name"), "version", "stage", "run_id", seq.cast("long").alias("seq")
    )


def model_lineage(versions: DataFrame, run_log: DataFrame) -> DataFrame:
    """Every registered version with its run's environment, data version, accuracy and gate."""
    summary = run_summary(run_log).select("run_id", "environment", "data_version", "accuracy")
    gate = gate_runs(run_log).select("run_id", "passed")
    return (
        current_model_stages(versions)
        .join(summary, "run_id", "left")
        .join(gate, "run_id", "left")
        .select("name", "version", "stage", "run_id", "environment", "data_version", "accuracy", "passed")
    )


# Writing runs --------------------------------------------------------------------


def format_param(value: object) -> str:
    """Parameter text as the run log stores it: tuples as ``(0, 1)``, lists as ``['a']``."""
    if isinstance(value, tuple):
        return repr(tuple(value))
    return str(value) if not isinstance(value, list) else repr(list(value))


def run_rows(
    spark: SparkSession,
    run_id: str,
    environment: str,
    params: Iterable[tuple[str, object]],
    metrics: Iterable[tuple[str, float]],
    checks: Iterable[tuple[str, bool]],
) -> DataFrame:
    """Long-form run-log rows for one run."""
    rows = [(run_id, environment, "param", k, format_param(v), None) for k, v in params]
    rows += [(run_id, environment, "metric", k, None, float(v)) for k, v in metrics]
    rows += [(run_id, environment, "check", k, "Passed" if ok else "Failed", None) for k, ok in checks]
    schema = "run_id string, environment string, kind string, key string, text string, number double"
    return spark.createDataFrame(rows, schema)


def append_run_log(rows: DataFrame, log_dir: str) -> None:
    """Append run-log rows, stamped with the logging time."""
    rows.select(*RUN_LOG_COLUMNS, F.localtimestamp().alias("logged_at")).write.mode("append").parquet(log_dir)


def append_events(events: DataFrame, registry_dir: str, models_dir: str | None = None) -> None:
    """Append registry events, stamped with the change time, in one write.

    ``source`` names where the version's model is stored, if ``models_dir`` has it, else only the version.
    """
    version = F.concat(F.col("name"), F.lit("/v="), F.col("version").cast("string"))
    events.select(
        *REGISTRY_EVENT_COLUMNS[:4],
        F.concat(F.lit("models:/" if models_dir is None else f"{models_dir.rstrip('/')}/"), version).alias("source"),
        "seq",
        F.localtimestamp().alias("changed_at"),
    ).select("name", "version", "stage", "run_id", "source", "seq", "changed_at").coalesce(1).write.mode("append").parquet(registry_dir)


__all__: Sequence[str] = [
    "run_rows",
    "append_run_log",
    "append_events",
    "RUN_LOG",
]
