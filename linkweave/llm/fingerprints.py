"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's
word shingles. Sketches of parts merge into that of the whole, and estimate
resemblance, containment and the number of distinct shingles. With fewer than
``k`` shingles every estimate is exact. All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linkweave.llm import tables
from linkweave.llm.expressions import bound, words

K = 128
SHINGLE = 5


def sketch(text: Column, k: int = K, size: int = SHINGLE) -> Column:
    """Sketch of a text's shingles of ``size`` words.

    A text of fewer words has its whole sequence as one shingle; one without
    words, or null, has an empty sketch.
    """
    def shingles(hashes: Column) -> Column:
        several = F.transform(F.sequence(F.lit(0), F.size(hashes) - size),
                              lambda i: F.xxhash64(*[hashes[i + j] for j in range(size)]))
        return (F.when(F.size(hashes) >= size, several)
                .when(F.size(hashes) > 0, F.array(F.xxhash64(hashes)))
                .otherwise(F.array().cast("array<bigint>")))

    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    return smallest(bound(hashes, shingles), k)


def smallest(hashes: Column, k: int = K) -> Column:
    """The ``k`` smallest distinct hashes in order."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """Sketch of two parts together."""
    return smallest(F.concat(a, b), k)


def merge_groups(rows: DataFrame, keys: list[str], sketches: str, k: int = K) -> DataFrame:
    """Sketch of each group's rows together, as ``keys`` and the sketch column.

    Hashes are made distinct and ranked in parts before they are shuffled by
    group, so a large group sends at most ``k`` hashes from each task. Groups
    whose sketches are all empty or null get an empty one.
    """
    hashes = (rows.select(*keys, F.explode_outer(sketches).alias("_hash")).distinct()
              .withColumn("_place", F.row_number().over(W.partitionBy(*keys).orderBy(F.col("_hash").asc_nulls_last())))
              .filter(F.col("_place") <= k))
    return hashes.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(sketches))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard likeness of two shingle sets; 1 if both are empty."""
    return bound(F.struct(a.alias("a"), b.alias("b"), merge(a, b, k).alias("both")), lambda s: F.when(
        F.size(s["both"]) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(s["both"], s["a"]), s["b"])) / F.size(s["both"])))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles, from how far the k-th hash lies in their range."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second holds; 1 if it has none."""
    likeness = resemblance(a, b, k)
    union = distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), likeness * union / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as Base64 of its 64-bit hashes."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def in_id_order(docs: DataFrame, doc_id: str = "doc_id") -> tuple[DataFrame, W]:
    """Deal rows into ranges of ids, each followed by a copy of the next range's first rows.

    Gives the rows with ``_guest`` (true for the copies) and the window in
    which the next row is the next document; the last range is followed by the
    first. Rows that share an id follow each other by text. Rows without an id
    have no place in the order and are spread over ranges of their own.
    """
    ranges = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(ranges)]
    found = docs.agg(F.percentile_approx(doc_id, shares)).first()[0]
    firsts = sorted(set(found or [0]))
    starts = F.array(*[F.lit(x) for x in firsts])
    own_range = F.size(F.filter(starts, lambda x: x <= F.col(doc_id)))
    before = F.when(own_range == 1, F.lit(len(firsts))).otherwise(own_range - 1)
    place = lambda number, guest: F.struct(number.alias("range"), F.lit(guest).alias("guest"))
    places = (F.when(F.col(doc_id).isNull(), F.array(place(-1 - F.pmod(F.xxhash64("text"), F.lit(ranges)).cast("int"), False)))
              .when(F.array_contains(starts, F.col(doc_id)), F.array(place(own_range, False), place(before, True)))
              .otherwise(F.array(place(own_range, False))))
    rows = docs.withColumn("_place", F.explode(places)).select(
        "*", F.col("_place.range").alias("_range"), F.col("_place.guest").alias("_guest")).drop("_place")
    return rows, W.partitionBy("_range").orderBy("_guest", doc_id, "text")


def edited_fingerprints(docs: DataFrame, k: int = K) -> DataFrame:
    """Fingerprint every text and a copy whose last quarter is the next document's beginning.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. A null
    text counts as empty. A row without an id has no next document: its copy
    only loses the last quarter, and ``near_next`` is null.
    """
    rows, order = in_id_order(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    kept, has_next = ~F.col("_guest"), F.col("doc_id").isNotNull()
    n_chars = F.length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    next_text = F.when(has_next, F.lead("text").over(order))
    sketched = (rows.withColumn("next_text", next_text)
                .withColumn("sketch", sketch(F.col("text"), k))
                .withColumn("next_sketch", F.when(has_next, F.lead("sketch").over(order)))
                .filter(kept)
                .withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), n_chars - quarter),
                                               F.coalesce(F.substring(F.col("next_text"), F.lit(1), quarter), F.lit("")))))
    return (sketched.select("doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                            "sketch", "next_sketch", sketch(F.col("edited"), k).alias("edited_sketch"))
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("sketch")).alias("fingerprint"),
                    as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                    resemblance(F.col("sketch"), F.col("edited_sketch"), k).alias("near_edited"),
                    resemblance(F.col("sketch"), F.col("next_sketch"), k).alias("near_next"),
                    distinct_shingles(F.col("sketch"), k).alias("n_shingles")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and their edited copies."""
    return edited_fingerprints(tables.documents(spark, folder, "doc_id", "text"))
