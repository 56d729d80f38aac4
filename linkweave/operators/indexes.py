"""Indexes over parsed pages: titles and their status, and the words of articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.functions.wikitext import strict_article_flag
from linkweave.operators.topk import top_k_per_group
from linkweave.session import grows

WORD = r"([\p{L}\p{M}\p{N}]+)"


def title_index(parsed: DataFrame) -> DataFrame:
    """Per title: ``n_records``, its ``namespaces`` in order and ``is_strict_article``."""
    return parsed.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_records"), F.sort_array(F.collect_set("ns")).alias("namespaces"),
        F.max(strict_article_flag("ns", "text")).alias("is_strict_article"))


def word_index(articles: DataFrame, ranks: DataFrame, record: tuple[str, ...] = ("file", "end_line")) -> DataFrame:
    """``word``, ``title``, ``n_uses`` and the title's ``rank`` for every word of the articles.

    Words are runs of letters, marks and digits in lower case. A record's words
    are counted where the record is read, so only distinct ones are shuffled; of
    several records with one title the largest count holds. ``record`` names the
    columns that tell records apart.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(1))
    uses = (articles.select(*record, "title", F.explode(words).alias("word"))
            .groupBy(*record, "title", "word").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("word", "title").agg(F.max("n").alias("n_uses")))
    return uses.join(ranks.select(F.col("page").alias("title"), "rank"), "title", "left").select(
        "word", "title", "n_uses", "rank")


def search(index: DataFrame, phrases: DataFrame, k: int) -> DataFrame:
    """The ``k`` best titles of a word index that hold all words of each ``phrase``.

    Returns ``phrase``, ``position``, ``title``, ``rank`` and ``n_answers``, the
    number of all answers. Titles are ordered by rank to nine decimals, those
    without one last, ties by title. Only the titles of a phrase's rarest word
    are looked at, so a common word costs little.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("phrase"), F.lit(WORD), F.lit(1)))
    asked = phrases.select("phrase").distinct().withColumn("word", F.explode(words))
    n_titles = index.join(asked, "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    rarest = (asked.join(n_titles, "word", "left").groupBy("phrase")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("least")).select("phrase", "least.word"))
    candidates = rarest.join(index, "word").select("phrase", "title", "rank")
    others = asked.join(rarest, ["phrase", "word"], "left_anti")
    lacking = candidates.join(others, "phrase").join(index, ["word", "title"], "left_anti")
    answers = candidates.join(lacking, ["phrase", "title"], "left_anti")
    order = [F.round("rank", 9).desc_nulls_last(), F.col("title").asc()]
    n_answers = answers.groupBy("phrase").agg(F.count("*").alias("n_answers"))
    return top_k_per_group(answers, ["phrase"], order, k).join(n_answers, "phrase").select(
        "phrase", "position", "title", "rank", "n_answers")


def _gaps(title: Column) -> Column:
    """``title`` with one character left out, and the place of the gap, for every place."""
    places = F.when(F.length(title) > 0, F.sequence(F.lit(0), F.length(title) - 1))
    return F.transform(places, lambda i: F.struct(
        F.concat(F.substr(title, F.lit(1), i), F.substr(title, i + 2)).alias("text"), i.alias("place")))


def titles_one_edit_apart(wanted: DataFrame, titles: DataFrame) -> DataFrame:
    """Pairs ``page``, ``title`` that differ by one character inserted, deleted or replaced.

    A title without one character equals the other one as it is, or the other
    one without a character at the same place. So titles meet in a join on such
    shortened forms, whose number is that of all characters, and not in pairs.
    """
    def forms(df: DataFrame, name: str, whole: int, shortened: int) -> DataFrame:
        text = F.col(name)
        form = lambda value, place: F.struct(F.xxhash64(value).alias("form"), F.lit(place).cast("int").alias("place"))
        gaps = F.coalesce(_gaps(text), F.array().cast("array<struct<text:string,place:int>>"))
        return df.select(name, F.explode(F.concat(
            F.array(form(text, whole)), F.transform(gaps, lambda g: form(g["text"], shortened)),
            F.transform(gaps, lambda g: F.struct(F.xxhash64(g["text"]).alias("form"), g["place"].alias("place"))))).alias("f")).select(
                name, "f.*").distinct()

    pairs = grows(forms(wanted, "page", -1, -2)).join(grows(forms(titles, "title", -2, -1)), ["form", "place"])
    return pairs.select("page", "title").distinct().where(F.levenshtein("page", "title") == 1)


def write_word_index(index: DataFrame, path: str) -> None:
    """Write a word index sorted by word: a lookup reads only the row groups that can hold it."""
    (index.repartitionByRange("word", "title").sortWithinPartitions("word", "title")
     .write.mode("overwrite").parquet(path))
