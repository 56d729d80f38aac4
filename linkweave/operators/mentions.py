"""Places where texts name a title, whether or not they link to it.

Texts and titles are cut into words and single other characters. A title is
looked for only where the rarest of its pieces stands, so the work follows
from how often that piece occurs, not from texts times titles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{N}]"
PIECE = WORD + r"+|[^\p{L}\p{M}\p{N}]"
BLANK = r"^[\x00-\x20]$"


def pieces(text: Column | str) -> Column:
    """Runs of letters, marks and digits, and every other character by itself, in order."""
    return F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))


def _places(rows: DataFrame, *keys: str) -> DataFrame:
    """Every piece that isn't blank, with its place ``at`` in the array ``pieces``."""
    return rows.select(*keys, F.posexplode("pieces").alias("at", "piece")).where(~F.col("piece").rlike(BLANK))


def title_mentions(texts: DataFrame, titles: DataFrame) -> DataFrame:
    """How often each text names each title: ``id``, ``title``, ``n_mentions`` where it does.

    ``texts`` has a unique ``id`` and a ``text``. A title is named where it
    stands character for character with no letter, mark or digit directly
    before or after it. Mentions may overlap. Null texts name nothing; titles
    that are null or only blanks and control characters are named nowhere.
    """
    # Dealt out by id, texts are cut once and not for each place where they are compared.
    cut = texts.select("id", pieces("text").alias("pieces")).repartition("id")
    names = titles.select("title", pieces("title").alias("pieces")).distinct()
    places = _places(cut, "id")
    counts = places.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    rarest = (_places(names.withColumn("size", F.size("pieces")), "title", "size").join(counts, "piece")
              .groupBy("title", "size")
              .agg(F.min(F.struct("n", "piece", "at")).alias("r"))
              .select("title", "size", F.col("r.piece").alias("piece"), F.col("r.at").alias("offset")))
    starts = places.join(rarest, "piece").select("id", "title", "size", (F.col("at") - F.col("offset")).alias("start"))
    is_word = lambda place: F.coalesce(F.get("pieces", place).rlike(WORD), F.lit(False))
    met = starts.where("start >= 0").join(cut, "id")
    same = F.array_join(F.slice("pieces", F.col("start") + 1, F.col("size")), "") == F.col("title")
    apart = ~is_word(F.col("start") - 1) & ~is_word(F.col("start") + F.col("size"))
    return met.where(same & apart).groupBy("id", "title").agg(F.count(F.lit(1)).alias("n_mentions"))


def unlinked_mentions(articles: DataFrame, edges: DataFrame) -> DataFrame:
    """Titles of ``articles`` that another one names without a link to it: ``src``, ``dst``, ``n_mentions``.

    ``articles`` has a unique ``id``, ``title`` and ``text``. Of several
    articles with one title the one that names ``dst`` most often counts.
    """
    found = title_mentions(articles, articles.select("title")).withColumnRenamed("title", "dst")
    return (found.join(articles.select("id", F.col("title").alias("src")), "id").where("src <> dst")
            .groupBy("src", "dst").agg(F.max("n_mentions").alias("n_mentions"))
            .join(edges, ["src", "dst"], "left_anti"))
