"""A full-text index of pins, ranked by BM25.

The index has one row per word and pin with the pin's weight for that word; a
search adds up the weights of its words.  It is stored in folders by a hash of the
word, sorted by word, so a search reads only the row groups that hold its words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.generate import explode_computed
from eventflow.plans import common
from eventflow.plans.log_queries import LOG_RECORDS_SQL, latest_snapshot
from eventflow.schemas import DESCRIPTION_PLACEHOLDER, NO_TAGS_TEXT, TITLE_PLACEHOLDER
from eventflow.session import run_folder

SEARCHED = {"title": TITLE_PLACEHOLDER, "description": DESCRIPTION_PLACEHOLDER, "tag_list": NO_TAGS_TEXT}
WORD = r"[\p{L}\p{N}]+"
FOLDERS = 64
# BM25's saturation of repeated words and its correction for long pins.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def pin_words(pins: DataFrame) -> DataFrame:
    """``unique_id`` and ``word`` for every occurrence of a word (letters and
    digits, lower-cased) in a pin's title, description and tags.  Texts that say
    that there is none have no words."""
    texts = [F.when(F.col(field) != none, F.lower(field)) for field, none in SEARCHED.items()]
    return explode_computed(pins, F.regexp_extract_all(F.concat_ws(" ", *texts), F.lit(WORD), F.lit(0)), "word", keep=["unique_id"])


def search_index(pins: DataFrame) -> DataFrame:
    """``word, unique_id, frequency, weight`` of every word of every pin.

    The counts are kept in a checkpoint, as the numbers of pins per word and of
    words per pin are both taken from them."""
    counts = pin_words(pins).groupBy("word", "unique_id").agg(F.count(F.lit(1)).alias("frequency")).checkpoint()
    lengths = counts.groupBy("unique_id").agg(F.sum("frequency").alias("_length"))
    n_pins, mean = lengths.agg(F.count(F.lit(1)), F.avg("_length")).first()
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    rarity = F.log(1 + (n_pins - F.col("_n") + 0.5) / (F.col("_n") + 0.5))
    relative = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("_length") / F.lit(mean or 1.0)
    weight = rarity * (SATURATION + 1) * F.col("frequency") / (F.col("frequency") + SATURATION * relative)
    return counts.join(lengths, "unique_id").join(holders, "word").select("word", "unique_id", "frequency", weight.alias("weight"))


def _folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def write_index(index: DataFrame, path: str) -> None:
    """Store the index by word.  A folder with very common words is split over
    several tasks."""
    placed = index.withColumn("folder", _folder(F.col("word"))).hint("rebalance", "folder")
    placed.sortWithinPartitions("folder", "word").write.partitionBy("folder").parquet(path)


def search(spark: SparkSession, path: str, words: list[str], k: int = 10) -> DataFrame:
    """The ``k`` pins that match the words best, with their ``score``."""
    wanted = sorted({w.lower() for w in words})
    folders = [r[0] for r in spark.createDataFrame([(w,) for w in wanted], "word string").select(_folder(F.col("word"))).collect()]
    hits = spark.read.parquet(path).filter(F.col("folder").isin(folders) & F.col("word").isin(wanted))
    return hits.groupBy("unique_id").agg(F.sum("weight").alias("score")).orderBy(F.desc("score"), "unique_id").limit(k)


def pin_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the index of all pins' latest records and return it."""
    path = f"{run_folder(spark, 'search_index')}/index"
    write_index(search_index(latest_snapshot(spark, tables_dir, "unique_id", *SEARCHED)), path)
    return spark.read.parquet(path).select("word", "unique_id", "frequency", "weight")


# SQL (DuckDB, tables as views under their names) stating the index.
PIN_SEARCH_INDEX_SQL = LOG_RECORDS_SQL + f"""
, texts AS (
  SELECT unique_id, lower(concat_ws(' ', {", ".join(f"nullif({field}, '{none}')" for field, none in SEARCHED.items())})) AS t
  FROM snapshot
), counts AS (
  SELECT word, unique_id, count(*) AS frequency
  FROM (SELECT unique_id, unnest(regexp_extract_all(t, '{WORD}')) AS word FROM texts) GROUP BY 1, 2
), pins AS (SELECT unique_id, sum(frequency) AS length FROM counts GROUP BY 1),
whole AS (SELECT count(*) AS n_pins, avg(length) AS mean FROM pins),
words AS (SELECT word, count(*) AS n FROM counts GROUP BY 1)
SELECT word, unique_id, frequency,
       ln(1 + (n_pins - n + 0.5) / (n + 0.5)) * 2.2 * frequency / (frequency + 1.2 * (0.25 + 0.75 * length / mean)) AS weight
FROM counts JOIN pins USING (unique_id) JOIN words USING (word), whole
"""
