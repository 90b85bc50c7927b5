"""Line-first cleaning: judge every line, drop the failing ones, reject documents that lose too much.

Everything here is a column expression, so the whole job stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm import tables

SPACES = " \t\n\x0b\f\r"
#: Words in a window whose repetition counts as repeated text.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A document is rejected when failing lines hold more than this share of its words.
MAX_LOST = 0.5
#: English phrases of page furniture; a short line that holds one is boilerplate. Other languages' are a parameter.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "privacy policy",
    "terms of service",
    "terms of use",
    "enable javascript",
    "sign up for our newsletter",
    "click here to",
)
BOILERPLATE_MAX_WORDS = 30
#: Marks that stand between the items of a menu, a path of pages or a list of links.
SEPARATORS = "|»›•▸▶→"
#: Beginnings of web addresses. A line that is mostly addresses is navigation.
ADDRESS = "https?://|www[.]"
#: A copyright mark with its year, in any language.
COPYRIGHT = "(?:©|[(][cC][)]) ?(?:19|20)[0-9]{2}"
#: No line fails in a text without any of these marks and phrases, so its lines aren't judged singly.
SUSPECT = f"[!?#*$%&<>]{{2}}|[{SEPARATORS}©]"
SUSPECT_PARTS = ("://", "www.", "(c)")


def line_passes(line: Column, phrases: tuple[str, ...] = BOILERPLATE) -> Column:
    """Whether a line reads like prose.

    It fails on punctuation (repeated exclamation marks or symbols glued to a large part of its
    words), on navigation (separators between short items, or web addresses that make up half of the line) and, if it
    is short, on boilerplate (a copyright mark with its year, or one of the lower-case ``phrases``).
    A line without a word passes: it costs nothing and keeps paragraphs apart.
    """
    words = F.regexp_count(line, F.lit(tables.WORD))
    shouting = F.regexp_count(line, F.lit("[!?]{2,}")) * 4 > words
    symbols = F.regexp_count(line, F.lit(f"[#*$%&<>]{{2,}}|[{SEPARATORS}]")) * 5 > words
    addresses = F.regexp_count(line, F.lit(ADDRESS)) * 2 >= words
    furniture = line.rlike(COPYRIGHT)
    for phrase in phrases:
        furniture |= F.lower(line).contains(phrase)
    return (words == 0) | ~(shouting | symbols | addresses | ((words <= BOILERPLATE_MAX_WORDS) & furniture))


def _repeated_words(sorted_windows: Column) -> Column:
    """Words covered by windows that occur twice, from (hash, position) pairs in order of hash."""

    def again(pair: Column, i: Column) -> Column:
        before, after = F.get(sorted_windows, i - 1), F.get(sorted_windows, i + 1)
        return F.coalesce(pair.h == before.h, F.lit(False)) | F.coalesce(pair.h == after.h, F.lit(False))

    starts = F.sort_array(F.transform(F.filter(sorted_windows, again), lambda p: p.i))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a.n + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a.n,
    )
    return F.coalesce(covered, F.lit(0))


def judge(docs: DataFrame, text: str = "text", phrases: tuple[str, ...] = BOILERPLATE) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with its figures, verdict and cleaned text beside it.

    A null text counts as an empty one, has no words and so fails. Columns of ``docs`` stay inside
    ``row`` and cannot clash with the ones added here.
    """
    whole = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    words, hashes, pairs = F.col("words"), F.col("hashes"), F.col("pairs")
    suspect = whole.rlike(SUSPECT)
    for phrase in (*SUSPECT_PARTS, *phrases):
        suspect |= F.lower(whole).contains(phrase)
    kept_lines = F.array_join(F.filter("lines", lambda line: line_passes(line, phrases)), "\n")
    n_symbols = F.length(F.regexp_replace(whole, "[^#*$%&|<>]+", ""))
    split = docs.select(F.struct("*").alias("row")).select(
        "row",
        F.split(F.btrim(whole, F.lit(SPACES)), r"[\x20\x09-\x0D]+").alias("words"),
        F.split(whole, "\n").alias("lines"),
        F.when(whole.rlike("[#*$%&|<>]"), n_symbols).otherwise(0).cast("long").alias("n_symbols"),
        suspect.alias("suspect"),
    )
    measured = split.select(
        "row",
        "n_symbols",
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.when(words[0] == "", 0).otherwise(F.size(words)).cast("long").alias("n_words"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter("lines", lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("full_lines"),
        F.when(F.col("suspect"), kept_lines).otherwise(whole).alias("clean_text"),
        "suspect",
    )
    # The hash of five words from those of one, two and four.
    two = F.zip_with(hashes, F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    four = F.zip_with(pairs, F.slice(pairs, 3, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    five = F.zip_with(four, F.slice(hashes, WINDOW, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    figures = measured.withColumn("pairs", two).withColumn(
        "windows", F.slice(five, 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    in_order = figures.withColumn(
        "sorted_windows",
        F.when(
            repeats,
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("windows", "hashes", "pairs")
    counted = in_order.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("sorted_windows").isNull(), 0)
        .otherwise(_repeated_words(F.col("sorted_windows")))
        .cast("long")
        .alias("n_repeat_words"),
        "clean_text",
        F.when(F.col("suspect"), F.regexp_count("clean_text", F.lit(tables.WORD)))
        .otherwise(F.col("n_words"))
        .alias("n_clean_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    enough = F.col("n_clean_words") >= (1 - MAX_LOST) * F.col("n_words")
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & enough)


def clean(docs: DataFrame, text: str = "text", phrases: tuple[str, ...] = BOILERPLATE) -> DataFrame:
    """The documents that pass, with their failing lines removed and all other columns as they were."""
    # A filter on ``kept`` alone would be pushed below the steps that compute it, which copies each
    # step into the next. The row number is always positive, and keeps the filter in its place.
    in_place = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    judged = judge(docs, text, phrases).withColumn("passes", in_place).where("passes")
    return judged.select(
        *[F.col("clean_text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns]
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict of the line-first rules for every document."""
    return judge(tables.read(spark, tables_dir, "documents").select("doc_id", "text")).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_clean_words",
    )
