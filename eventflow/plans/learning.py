"""Learning jobs: predicting a pin's category from its text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.generate import explode_computed
from eventflow.plans.log_queries import latest_snapshot

# Pins whose id ends in one of these characters are held out for testing.
TEST_SUFFIXES = ("0", "1", "2")
# Added to every word count of a label.
SMOOTHING = 0.1


def labelled_pins(snap: DataFrame) -> DataFrame:
    """Pins with a usable label (category trimmed and lower-cased, non-empty)
    and the text they are classified by (title, description and tags)."""
    label = F.lower(F.regexp_replace(F.col("category"), r"(?U)^\s+|\s+$", ""))
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")),
                       F.regexp_replace(F.coalesce("tag_list", F.lit("")), ",", " "))
    return snap.select("unique_id", label.alias("label_text"), text.alias("text")).filter(
        F.col("label_text").isNotNull() & (F.col("label_text") != "")
    )


def words_of(pins: DataFrame, *keep: str) -> DataFrame:
    """One row per word (letters and digits, lower-case) of each pin's text."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return explode_computed(pins, words, "word", keep=keep)


def train_and_label(pins: DataFrame, is_test: F.Column) -> DataFrame:
    """Learn from pins where ``is_test`` is false and label the others with a
    training label (``unique_id, predicted_category``).

    A multinomial naive Bayes classifier as joins: the model is a table of
    word counts per label, of any size.  A pin is scored for the labels that
    share a word with it; one without known words gets the most common label.
    Without labelled training pins nothing is predicted."""
    train, test = pins.filter(~is_test), pins.filter(is_test)
    labels = train.groupBy("label_text").agg(F.count("*").alias("pins"))
    common = labels.orderBy(F.desc("pins"), "label_text").first()
    if common is None:
        return test.select("unique_id", F.lit(None).cast("string").alias("predicted_category")).limit(0)
    counts = words_of(train, "label_text").groupBy("label_text", "word").agg(F.count("*").alias("n")).checkpoint()
    vocabulary = counts.select("word").distinct().count()
    sizes = counts.groupBy("label_text").agg(F.sum("n").alias("words"))
    # Log share of a word the label lacks, and log share of the label's pins.
    unseen = F.log(F.lit(SMOOTHING) / (F.col("words") + F.lit(SMOOTHING * vocabulary))).alias("unseen")
    labels = labels.join(sizes, "label_text").select("label_text", F.log("pins").alias("prior"), unseen)
    lengths = words_of(test, "unique_id").groupBy("unique_id").agg(F.count("*").alias("length"))
    gains = words_of(test, "unique_id").join(counts, "word").groupBy("unique_id", "label_text").agg(
        F.sum(F.log1p(F.col("n") / F.lit(SMOOTHING))).alias("gain")
    )
    score = F.col("prior") + F.col("length") * F.col("unseen") + F.col("gain")
    best = gains.join(lengths, "unique_id").join(labels, "label_text").groupBy("unique_id").agg(
        F.max(F.struct(score.alias("score"), "label_text")).alias("best")
    )
    predicted = F.coalesce("best.label_text", F.lit(common["label_text"]))
    return test.select("unique_id").join(best, "unique_id", "left").select("unique_id", predicted.alias("predicted_category"))


def category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn categories from the latest record of each pin and label the
    held-out pins (ids ending in 0, 1 or 2)."""
    pins = labelled_pins(latest_snapshot(spark, tables_dir, "unique_id", "category", "title", "description", "tag_list")).checkpoint()
    held_out = F.substring(F.col("unique_id"), -1, 1).isin(*TEST_SUFFIXES)
    return train_and_label(pins, held_out)
