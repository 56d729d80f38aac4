"""Secret scans: fixed rules, and character Markov models of random strings.

Assignments, access keys and long hexadecimal runs are found by rule. Other
long tokens are scored under two first-order character models, one of random
strings and one of ordinary identifiers, and count as secrets when the mean
log-likelihood ratio is high. All of it is Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.llm import tables
from linkweave.llm.expressions import bound

ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
#: Kind, pattern, the group whose length counts, and its least length.
RULES = (("assign", ASSIGN, 2, 8), ("access", r"(AKIA[A-Z0-9]+)", 1, 16), ("hex", r"([0-9a-f]{32,})", 1, 32))
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,})"
IDENTIFIER = r"([A-Za-z_][A-Za-z0-9_-]{7,})"
MIN_RATIO = 1.2

#: Character codes of the models: "+" to "z".
FIRST_CODE, N_CODES = 43, 80
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def matches(text: Column, pattern: str, group: int) -> Column:
    """Start, end (code points) and the group's text of each match of ``pattern``.

    A position follows from the lengths of the matches and of what lies between.
    """
    def located(s: Column) -> Column:
        steps = F.zip_with(F.slice(s["between"], F.lit(1), F.size(s["whole"])), s["whole"],
                           lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        starts = F.aggregate(steps, begin, lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["size"]).alias("at"),
            F.concat(acc["starts"], F.array(acc["at"] + x["gap"])).alias("starts")), lambda acc: acc["starts"])
        return F.zip_with(F.arrays_zip(starts.alias("start"), s["whole"].alias("whole")), s["value"],
                          lambda m, value: F.struct(m["start"].alias("start"),
                                                    (m["start"] + F.length(m["whole"])).alias("end"),
                                                    value.alias("value")))

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                     F.split(text, pattern).alias("between"))
    return F.when(text.rlike(pattern), bound(parts, located)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _spans(found: Column, kind: str, rank: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                 m["end"].alias("end"), F.lit(kind).alias("kind")))


def rule_spans(text: Column) -> Column:
    """Spans found by rule, by start and then in the order of :data:`RULES`."""
    found = [_spans(F.filter(matches(text, pattern, group), lambda m: F.length(m["value"]) >= least), kind, rank)
             for rank, (kind, pattern, group, least) in enumerate(RULES)]
    return F.sort_array(F.concat(*found))


def _codes(token: Column) -> Column:
    return F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST_CODE)


def train(samples: DataFrame, text: str = "text", random: str = "random") -> list[float]:
    """Log-ratio of every character pair, from strings labelled random (true) or ordinary (false).

    Pairs are counted by Spark; at most two rows for each pair reach the
    driver. Characters outside the models' range, and rows with nulls, are
    left out. Without samples all ratios are 0.
    """
    codes = F.filter(_codes(F.col(text)), lambda c: (c >= 0) & (c < N_CODES))
    pairs = bound(codes, lambda c: F.zip_with(F.slice(c, F.lit(1), F.greatest(F.size(c) - 1, F.lit(0))),
                                              F.slice(c, F.lit(2), F.size(c)), lambda a, b: a * N_CODES + b))
    counted = (samples.filter(F.length(text) > 1).select(F.col(random).alias("random"), F.explode(pairs).alias("pair"))
               .groupBy("random", "pair").count().collect())
    logs = {}
    for kind in (True, False):
        counts = [0.05] * (N_CODES * N_CODES)
        for row in counted:
            if row.random is kind:
                counts[row.pair] += row["count"]
        sums = [sum(counts[i:i + N_CODES]) for i in range(0, len(counts), N_CODES)]
        logs[kind] = [math.log(n / sums[i // N_CODES]) for i, n in enumerate(counts)]
    return [round(a - b, 3) for a, b in zip(logs[True], logs[False])]


def model_spans(text: Column, base: Column, ratios: list[float], min_ratio: float = MIN_RATIO) -> Column:
    """Long tokens apart from the ``base`` spans whose mean log-ratio reaches ``min_ratio``."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    ratio = lambda token: bound(_codes(token), lambda c: F.aggregate(
        F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c)),
                   lambda a, b: table[a * N_CODES + b]), F.lit(0.0), lambda x, y: x + y) / (F.size(c) - 1))
    apart = lambda m: ~F.exists(base, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
    found = F.filter(matches(text, CANDIDATE, 1), lambda m: apart(m) & (ratio(m["value"]) >= min_ratio))
    return _spans(found, "random", len(RULES))


def find(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Append ``rule_spans`` and ``secret_spans`` (those and the models') to ``docs``.

    A null text counts as empty and has no spans. Columns with the names of
    the results are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return (docs.withColumn("rule_spans", rule_spans(whole))
            .withColumn("secret_spans", F.sort_array(F.concat("rule_spans", model_spans(whole, F.col("rule_spans"), ratios)))))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, placeholder: str = "[secret]") -> Column:
    """The text with each stretch of overlapping or touching spans replaced."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    step = lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when((s["start"] > acc["at"]) | (F.size(acc["kept"]) == 0), F.concat(acc["kept"], F.array(
            F.substring(text, acc["at"] + 1, s["start"] - acc["at"])))).otherwise(acc["kept"]).alias("kept"))
    rest = lambda acc: F.concat(acc["kept"], F.array(F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, F.array_join(F.aggregate(spans, begin, step, rest), placeholder)).otherwise(text)


def labelled_samples(docs: DataFrame, *, texts: int = 5000, digests: int = 3000) -> DataFrame:
    """Strings for :func:`train`: identifiers of the documents, and digests as random ones.

    Identifiers come from about ``texts`` of the documents, chosen by hash.
    Digests of ``digests`` numbers are written in lower- and upper-case
    hexadecimal digits and in Base64.
    """
    every = max(1, docs.count() // texts)
    ordinary = (docs.filter(F.pmod(F.xxhash64("text"), F.lit(every)) == 0)
                .select(F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIER))).alias("text"), F.lit(False).alias("random")))
    digest = F.sha2(F.col("id").cast("string"), 256)
    forms = F.explode(F.array(digest, F.upper(digest), F.base64(F.unhex(digest))))
    return ordinary.union(docs.sparkSession.range(digests).select(forms, F.lit(True)))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by rule, a digest of the rules' spans, and all spans."""
    docs = tables.documents(spark, folder, "doc_id", "text")
    found = find(docs, train(labelled_samples(docs)))
    number = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind, *_ in RULES]
    return found.select("doc_id", *counts, F.sha2(as_text(F.col("rule_spans")), 256).alias("base_sha256"),
                        as_text(F.col("secret_spans")).alias("spans"))
