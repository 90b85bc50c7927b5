"""Toxicity scores from gradient-boosted trees over a few dense features, with isotonic calibration.

Labelled rows have three uses, so that no figure is judged on the rows it came from: one part yields
the lexicon, one grows the trees, one calibrates their output.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.llm import tables

#: Labelled documents learned from at most, on average, for each label.
SAMPLE = 12_000
#: Terms of the learned lexicon at most.
TERMS = 2_000
#: Toxic documents a term must occur in, and how much likelier it must make one (natural logarithm).
MIN_DOCUMENTS, MIN_WEIGHT = 3, 2.0
#: Word beginnings of these lengths are terms, and so are whole words.
STEMS = range(4, 10)
#: Common insults, which count even if no labelled document has them.
INSULTS = frozenset("bastard bitch clown disgusting dumb idiot idiots loser losers moron morons pathetic scum stupid trash worthless".split())
SECOND_PERSON = frozenset("you your yours yourself you're u ur du dich dir dein deine tu te toi ton ta tes vous votre usted ustedes tus vosotros".split())
#: Words within which an insult counts as aimed at somebody.
NEAR = 5
PLAIN = str.maketrans("013457@$", "oieastas")
OBFUSCATED = re.compile(r"[^\W\d_]+[\d@$*#%!]+[^\W\d_]")
FEATURES = ("density", "weight", "top_weight", "aimed", "second_person", "capitals", "shouting", "obfuscated")


def _plain(word: str) -> str:
    """A word in lower case without outer punctuation, and with look-alike signs read as letters."""
    word = word.lower().strip(".,;:!?\"'()[]{}<>*_-«»¿¡…")
    return word.translate(PLAIN) if not word.isalpha() and not word.isdigit() else word


def _terms(word: str) -> list[str]:
    return [word[:k] for k in STEMS if k <= len(word)] + [f"{word}$"]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other documents each term occurs."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = {_plain(w) for w in text.split()} - {""}
            counts[int(toxic)].update({t for w in words for t in _terms(w)})
        terms = list(counts[0] | counts[1])
        yield pd.DataFrame({"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms that mark toxic documents, with the logarithm of how much likelier they make one."""
    n = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    counts = labelled.mapInPandas(_count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    weight = F.log((F.col("toxic") + 0.1) / (n.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (n.get(0, 0) + 1))
    best = counts.where(F.col("toxic") >= MIN_DOCUMENTS).select("term", "toxic", weight.alias("weight"))
    rows = best.where(F.col("weight") >= MIN_WEIGHT).orderBy(F.desc(F.col("toxic") * F.col("weight")), "term").limit(TERMS)
    return {f"{w}$": 4.0 for w in INSULTS} | {r.term: r.weight for r in rows.collect()}


def _kind(word: str, lexicon: dict[str, float]) -> tuple[float, int]:
    """Lexicon weight of a word, and bits for second person, capitals, shouting and obfuscation."""
    plain = _plain(word)
    weight = max((lexicon.get(t, 0.0) for t in _terms(plain)), default=0.0)
    capitals = len(word) > 2 and word.isupper()
    bits = (plain in SECOND_PERSON, capitals, "!!" in word or "?!" in word or "!?" in word, bool(OBFUSCATED.search(word)))
    return weight, sum(b << k for k, b in enumerate(bits))


def _features(text: str | None, known: dict[str, tuple[float, int]], lexicon: dict[str, float]) -> list[float]:
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    for w in set(words).difference(known):
        known[w] = _kind(w, lexicon)
    weights, bits = np.array([known[w] for w in words]).T
    bits = bits.astype(np.int64)
    hits, second = np.flatnonzero(weights), np.flatnonzero(bits & 1)
    aimed = np.searchsorted(second, hits + NEAR, "right") > np.searchsorted(second, hits - NEAR)
    shares = [float((bits >> k & 1).mean()) for k in range(4)]
    return [len(hits) / len(words), float(weights.mean()), float(weights.max()), float(aimed.sum() / len(words)), *shares]


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` without ``text``, but with its dense ``features``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[float, int]] = {}
        for texts in batches:
            rows = []
            for text in texts:
                if len(known) > 500_000:
                    known.clear()
                rows.append(_features(text, known, shared.value))
            yield pd.DataFrame(rows, columns=list(FEATURES), dtype="float64")

    measured = docs.withColumn("measured", measure("text")).drop("text")
    flat = measured.select("*", *[F.col(f"measured.{name}").alias(name) for name in FEATURES]).drop("measured")
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(flat).drop(*FEATURES)


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are left out. At most
    about ``SAMPLE`` documents of each label are learned from. With fewer than three documents of a label all
    scores are 0. Null and empty texts are scored like any text without findings.
    """
    rows = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic IN (0, 1)").distinct()
    n = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1_000_003)) / 1_000_003
    share = F.when(F.col("toxic") == 1, min(1.0, SAMPLE / max(1, n.get(1, 0)))).otherwise(min(1.0, SAMPLE / max(1, n.get(0, 0))))
    # Rows stand for as many as were drawn from, so that calibrated scores fit all labelled documents.
    drawn = rows.where(draw < share).select("*", (1 / share).alias("rows"), F.pmod(F.xxhash64("doc_id"), F.lit(4)).alias("part"))
    # SAMPLE bounds the labels drawn, so every executor can hold them and no text is shuffled.
    sample = tables.stored(
        docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(drawn), "doc_id"), "labelled"
    )

    def complete(df: DataFrame) -> bool:
        """Whether each of the three steps has documents of both labels."""
        step = F.greatest("part", F.lit(1)).alias("step")
        return df.select(step, "toxic").distinct().count() == 6

    if not complete(sample):
        # Too few documents for chance to deal them out: each label's are dealt in turn.
        turn = F.row_number().over(Window.partitionBy("toxic").orderBy("doc_id", F.xxhash64("text")))
        sample = tables.stored(sample.withColumn("part", F.pmod(turn, F.lit(4))), "labelled")
        if not complete(sample):
            return docs.select("doc_id", F.lit(0.0).alias("score"))
    lexicon = learn_lexicon(sample.where("part <= 1").select("text", "toxic"))
    measured = tables.stored(with_features(sample.where("part > 1"), lexicon), "features")
    trees = GBTClassifier(labelCol="toxic", weightCol="rows", maxDepth=3, maxIter=15, stepSize=0.3, seed=0).fit(
        measured.where("part = 2").coalesce(4)
    )

    def raw(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("raw", vector_to_array("probability")[1])

    steps = IsotonicRegression(featuresCol="raw", labelCol="toxic", weightCol="rows", predictionCol="score").fit(
        raw(measured.where("part = 3")).select("raw", "toxic", "rows").coalesce(4)
    )
    return steps.transform(raw(with_features(docs.select("doc_id", "text"), lexicon)).select("doc_id", "raw")).select(
        "doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = tables.read(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    return score(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
