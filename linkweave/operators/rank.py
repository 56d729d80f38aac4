"""The unnormalized rank recurrence, globally and per topic.

With reset weight ``w`` and reset term ``b``::

    R0(u)   = 0                                for every source u
    Rk+1(v) = b(v) + (1 - w) * sum Rk(u)/deg(u) over edges u->v with u in Rk

``v`` has a row in ``Rk+1`` only if such an edge exists; zero ranks stay.
Globally ``b(v) = w``; for a topic ``b(v) = w`` on its seeds and 0 elsewhere.
Nothing is normalized, and dangling targets pass nothing on.

Execution plan:

- The edge list is prepared once: distinct, with each source's out-degree,
  stored as a table bucketed by (``src``, ``salt``), so no round shuffles
  the edges again. ``salt`` splits the edges of a source into buckets of about
  ``hot_degree`` edges by target hash, so a source holding a large share of
  all links does not land in one task; its
  rank row is replicated to each bucket. Every rank row carries its page's
  bucket count (``n_salts``), so the replication needs no extra join.
- A round joins the rank vector (repartitioned like the edges) with the
  edges and sums shares per target with map-side partial aggregation, which
  also absorbs in-degree skew.
- Each round is written as Parquet under a run folder. Reading it back cuts
  the lineage, and a stopped run resumes after its last finished round.
- Titles are replaced by integer node ids once, so rounds shuffle longs, not
  strings. Ids are assigned after a range sort of the titles, so their order
  is the titles' code point order and rank ties can be broken on ids; titles
  come back only when a round is read.
- Topics are ranked in blocks of up to :data:`BLOCK_TOPICS`. A row of the state
  holds one page's ranks for all topics of a block, a column for each, so a
  round meets every link once per block and not once per topic.
- Which pages have a row after round k does not depend on ``b``. The state
  therefore keeps only pages with a rank above zero for some topic of the
  block; the global run of the same rounds supplies the set of pages alive
  in each round, to place seed resets and to list zero ranks at the end.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators.bounded import numbered, with_each_value
from linkweave.session import (
    delete_own_dir,
    new_work_dir,
    path_exists,
    read_small_text,
    shuffle_partitions,
    write_small_text,
)

DEFAULT_RESET = 0.15
DEFAULT_ROUNDS = 10
# A source's edges are split into buckets of about this many.
HOT_DEGREE = 100_000
# Topics whose ranks share a row; a power of two.
BLOCK_TOPICS = 32
# Topics sorted by one task when they get their ids.
TOPICS_PER_PARTITION = 10_000


def ordered_ids(values: DataFrame, col: str, id_col: str, n_partitions: int) -> DataFrame:
    """Distinct ``col`` values, :func:`numbered`."""
    return numbered(values.select(col).distinct(), col, id_col, n_partitions)


@dataclass
class LinkGraph:
    """Distinct edges prepared for repeated rank rounds.

    ``nodes``: ``page`` (title), ``node`` (id in title order). ``edges``:
    ``src``, ``salt``, ``dst`` (node ids), ``deg``, ``dst_salts``; a table
    bucketed by (``src``, ``salt``) into ``n_partitions`` buckets.
    ``sources``: ``node``, ``n_salts`` for every source.
    """

    spark: SparkSession
    nodes: DataFrame
    edges: DataFrame
    sources: DataFrame
    n_partitions: int
    n_edges: int
    hot_degree: int
    fingerprint: str
    table: str = ""
    own_dir: str | None = None

    def release(self) -> None:
        """Drop the edge table and delete the graph folder, when this graph
        created the folder itself (no ``work_dir`` was given)."""
        if self.table:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")
        if self.own_dir:
            delete_own_dir(self.spark, self.own_dir)

    def expand(self, frame: DataFrame, keys: list[str]) -> DataFrame:
        """Join a node-keyed frame (``node``, ``n_salts``, values) with its out-edges.

        Returns ``keys``, the value columns, ``src``, ``dst``, ``deg`` and
        ``dst_salts``. The frame is replicated over its node's buckets and
        partitioned like the edges, so only it moves.
        """
        x = frame.select(
            *keys, F.col("node").alias("src"),
            *[c for c in frame.columns if c not in keys + ["node", "n_salts"]],
            F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt"))
        x = x.repartition(self.n_partitions, "src", "salt")
        return x.join(self.edges, ["src", "salt"])

    def titles(self, df: DataFrame, node_col: str = "node", page_col: str = "page") -> DataFrame:
        """Replace a node id column by its title."""
        names = self.nodes.select(F.col("node").alias("_node_key"), F.col("page").alias("_title"))
        return df.withColumnRenamed(node_col, "_node_key").join(names, "_node_key").select(
            *[F.col("_title").alias(page_col) if c == node_col else F.col(c)
              for c in df.columns])

    def node_ids(self, df: DataFrame, page_col: str = "page") -> DataFrame:
        """Replace a title column by its node id; titles outside the graph drop out."""
        ids = self.nodes.select(F.col("page").alias(page_col), "node")
        cols = ["node" if c == page_col else c for c in df.columns]
        return df.join(ids, page_col).select(*cols)


def prepare_graph(edges: DataFrame, *, n_partitions: int | None = None,
                  hot_degree: int | None = None, work_dir: str | None = None) -> LinkGraph:
    """Prepare distinct ``src``, ``dst`` edges for rank rounds (see module notes).

    The input is evaluated once: its distinct edges are stored, and the node
    dictionary with the out-degrees and the edge table (as ids, bucketed by
    (``src``, ``salt``)) are derived from that copy under ``work_dir``. An edge
    meets the dictionary once for each of its ends.
    Later rounds shuffle only the rank rows. The one-time joins that attach
    ids and degrees are ordinary shuffle joins, so adaptive execution can
    split a hot title there.
    """
    spark = edges.sparkSession
    n = n_partitions or shuffle_partitions(spark)
    hot = hot_degree or HOT_DEGREE
    own_dir = None if work_dir else new_work_dir(spark, "graph")
    work_dir = work_dir or own_dir
    marker = f"{work_dir}/graph.json"
    found = read_small_text(spark, marker)
    if found and json.loads(found)["edges"] == _edge_digest(edges.select("src", "dst").distinct()):
        return _stored_graph(spark, work_dir, json.loads(found), own_dir)
    edges.select("src", "dst").distinct().write.mode("overwrite").parquet(f"{work_dir}/titles")
    e = spark.read.parquet(f"{work_dir}/titles")
    ends = e.select(F.col("src").alias("page"), F.lit(1).alias("out")).unionByName(
        e.select(F.col("dst").alias("page"), F.lit(0).alias("out")))
    degrees = ends.groupBy("page").agg(F.sum("out").alias("deg")).withColumn(
        "n_salts", F.when(F.col("deg") > 0, F.ceil(F.col("deg") / F.lit(hot)).cast("int")))
    numbered(degrees, "page", "node", n).write.mode("overwrite").parquet(f"{work_dir}/nodes")
    nodes = spark.read.parquet(f"{work_dir}/nodes")
    (nodes.where("deg > 0").select(F.col("node").alias("src"), "deg", "n_salts")
     .write.mode("overwrite").parquet(f"{work_dir}/sources"))
    prepared = (e.join(nodes.select(F.col("page").alias("src"), F.col("node").alias("s"), "deg", "n_salts"), "src")
                .join(nodes.select(F.col("page").alias("dst"), F.col("node").alias("d"),
                                   F.coalesce("n_salts", F.lit(1)).alias("dst_salts")), "dst")
                .select(F.col("s").alias("src"), F.pmod(F.xxhash64("d"), F.col("n_salts")).cast("int").alias("salt"),
                        F.col("d").alias("dst"), "deg", "dst_salts"))
    table = _new_table_name()
    (prepared.repartition(n, "src", "salt").write.mode("overwrite")
     .bucketBy(n, "src", "salt").option("path", f"{work_dir}/edges").saveAsTable(table))
    spark.sql(f"DROP TABLE {table}")
    meta = {"edges": _edge_digest(e), "n_partitions": n, "hot_degree": hot}
    write_small_text(spark, marker, json.dumps(meta))
    return _stored_graph(spark, work_dir, meta, own_dir)


def _new_table_name() -> str:
    return "linkweave_edges_" + uuid.uuid4().hex[:16]


def _edge_digest(edges: DataFrame) -> str:
    """Number of distinct edges and a hash of their titles, the same on every run."""
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("src", "dst")).alias("h")).first()
    return f"{row.n}:{row.h}"


def _stored_graph(spark: SparkSession, work_dir: str, meta: dict, own_dir: str | None) -> LinkGraph:
    """The graph that :func:`prepare_graph` finished in ``work_dir``.

    Node ids come from a sampled sort and differ when they are made anew, so a
    resumed run has to take the stored ones.
    """
    table, n = _new_table_name(), meta["n_partitions"]
    spark.sql(f"CREATE TABLE {table} (src BIGINT, salt INT, dst BIGINT, deg BIGINT, dst_salts INT) USING parquet "
              f"CLUSTERED BY (src, salt) INTO {n} BUCKETS LOCATION '{work_dir}/edges'")
    sources = spark.read.parquet(f"{work_dir}/sources").select(F.col("src").alias("node"), "n_salts")
    return LinkGraph(spark, spark.read.parquet(f"{work_dir}/nodes").select("page", "node"), spark.table(table), sources, n,
                     int(meta["edges"].split(":")[0]), meta["hot_degree"], meta["edges"], table, own_dir)


def _round_path(folder: str, k: int) -> str:
    return f"{folder}/round={k:05d}"


class RankRun:
    """A resumable rank run over one prepared graph and reset weight.

    Round ``k`` of the global ranks is stored at ``state_dir/global/round=k``
    and the ranks of a topic set at ``state_dir/topics-<label>/...``,
    both keyed by node id. Re-running with the same ``state_dir`` picks up
    after the last finished round; the stored parameters must match.
    """

    def __init__(self, graph: LinkGraph, *, reset_weight: float = DEFAULT_RESET,
                 state_dir: str | None = None, alive_from: RankRun | None = None):
        self.graph = graph
        # Which pages hold a rank after round k does not depend on the reset
        # weight, so topic runs may take their alive sets from another run
        # over the same graph and skip a global loop of their own.
        self.alive_run = alive_from or self
        self.spark = graph.spark
        self.w = float(reset_weight)
        self.own_dir = None if state_dir else new_work_dir(self.spark, "rank")
        self.state_dir = state_dir or self.own_dir
        self._check_params("global", {"reset_weight": self.w, "graph": graph.fingerprint})

    def release(self, with_graph: bool = True) -> None:
        """Delete this run's rounds when it created its state folder itself,
        and release the graph too unless ``with_graph`` is false."""
        if self.own_dir:
            delete_own_dir(self.spark, self.own_dir)
        if with_graph:
            self.graph.release()

    # -- bookkeeping ---------------------------------------------------------

    def _check_params(self, part: str, params: dict) -> None:
        path = f"{self.state_dir}/{part}.params.json"
        stored = read_small_text(self.spark, path)
        text = json.dumps(params, sort_keys=True)
        if stored is None:
            write_small_text(self.spark, path, text)
        elif json.loads(stored) != json.loads(text):
            raise ValueError(f"state folder {self.state_dir} holds a different run ({part})")

    def _done(self, folder: str, k: int) -> bool:
        return path_exists(self.spark, _round_path(folder, k) + "/_SUCCESS")

    def _write(self, df: DataFrame, folder: str, k: int) -> None:
        df.write.mode("overwrite").parquet(_round_path(folder, k))

    def _read(self, folder: str, k: int) -> DataFrame:
        return self.spark.read.schema("node long, rank double, n_salts int").parquet(_round_path(folder, k))

    # -- global ranks --------------------------------------------------------

    @property
    def _global_dir(self) -> str:
        return f"{self.state_dir}/global"

    def run_global(self, rounds: int) -> None:
        """Compute (or resume) global rounds 0..``rounds``."""
        folder = self._global_dir
        if not self._done(folder, 0):
            self._write(self.graph.sources.select("node", F.lit(0.0).alias("rank"), "n_salts"),
                        folder, 0)
        for k in range(1, rounds + 1):
            if self._done(folder, k):
                continue
            prev = self._read(folder, k - 1)
            j = self.graph.expand(prev, [])
            mass = j.groupBy(F.col("dst").alias("node")).agg(
                F.sum(F.col("rank") / F.col("deg")).alias("mass"),
                F.max("dst_salts").alias("n_salts"))
            nxt = mass.select(
                "node", (F.lit(self.w) + F.lit(1.0 - self.w) * F.col("mass")).alias("rank"),
                "n_salts")
            self._write(nxt, folder, k)

    def global_round_nodes(self, k: int) -> DataFrame:
        """Global ranks after round ``k`` by node id: ``node``, ``rank``, ``n_salts``."""
        self.run_global(k)
        return self._read(self._global_dir, k)

    def global_rounds_table(self) -> DataFrame:
        """All stored global rounds as one table: ``node``, ``rank``, ``n_salts``, ``round``."""
        return self.spark.read.parquet(self._global_dir).withColumn(
            "round", F.col("round").cast("int"))

    def global_round(self, k: int) -> DataFrame:
        """Global ranks after round ``k``: ``page``, ``rank``."""
        return self.graph.titles(self.global_round_nodes(k).select("node", "rank"))

    def global_ranks(self, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
        """Global ranks after ``rounds`` rounds: ``page``, ``rank``."""
        return self.global_round(rounds)

    # -- topic ranks ---------------------------------------------------------

    def _stored_seeds(self, seeds: DataFrame, folder: str) -> DataFrame:
        """Seeds stored once per topic run: ``block``, ``node`` and 1 or 0 for each topic of the block.

        Topic names get ids in name order (``folder/topics``): the block times
        its number of topics, plus the topic's place. Seeds whose title is not
        in the graph are dropped, as they never hold a rank.
        """
        topics_path, seeds_path = f"{folder}/topics", f"{folder}/seeds"
        if not path_exists(self.spark, seeds_path + "/_SUCCESS"):
            seeds = seeds.select("topic", "page").distinct()
            n_topics = seeds.select("topic").distinct().count()
            n = min(self.graph.n_partitions, 1 + n_topics // TOPICS_PER_PARTITION)
            ordered_ids(seeds, "topic", "topic_id", n).write.mode("overwrite").parquet(topics_path)
            topics = self.spark.read.parquet(topics_path)
            size = min(BLOCK_TOPICS, 1 << max(n_topics - 1, 0).bit_length())
            nodes = self.graph.node_ids(seeds.join(topics, "topic").select("topic_id", "page"))
            own = F.pmod("topic_id", F.lit(size))
            (nodes.groupBy(F.floor(F.col("topic_id") / size).alias("block"), "node")
             .agg(*[F.max(F.when(own == i, 1.0).otherwise(0.0)).alias(f"topic_{i}") for i in range(size)])
             .write.mode("overwrite").parquet(seeds_path))
        return self.spark.read.parquet(seeds_path)

    def forget_topics(self, folder: str) -> None:
        """Delete the rounds of a topic run, unless they lie in a caller's folder."""
        if self.own_dir:
            delete_own_dir(self.spark, folder)

    def topic_names(self, folder: str) -> DataFrame:
        """Topic dictionary of a topic run: ``topic``, ``topic_id``."""
        return self.spark.read.parquet(f"{folder}/topics")

    def run_topics(self, seeds: DataFrame, rounds: int, label: str) -> str:
        """Compute (or resume) topic rounds for ``seeds`` (``topic``, ``page``).

        Returns the folder of the run; a row of round ``k`` holds a page's ranks
        for a block of topics (``block``, ``node``, ``n_salts``, ``topic_0``, ...).
        """
        folder = f"{self.state_dir}/topics-{label}"
        seeds = self._stored_seeds(seeds, folder)
        sig = seeds.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*seeds.columns)).alias("h")).first()
        self._check_params(f"topics-{label}", {"seeds": f"{sig['n']}:{sig['h']}"})
        self.alive_run.run_global(rounds)
        ranks = seeds.columns[2:]
        if not self._done(folder, 0):
            self._write(seeds.limit(0).withColumn("n_salts", F.lit(1)), folder, 0)
        for k in range(1, rounds + 1):
            if self._done(folder, k):
                continue
            alive = self.alive_run.global_round_nodes(k).select("node", "n_salts")
            resets = seeds.join(alive, "node").select(
                "block", "node", "n_salts", *[(F.col(c) * self.w).alias(c) for c in ranks])
            shares = (self.graph.expand(self._read_blocks(folder, k - 1), ["block"])
                      .withColumn("_part", F.lit(1.0 - self.w) / F.col("deg"))
                      .select("block", F.col("dst").alias("node"), F.col("dst_salts").alias("n_salts"),
                              *[(F.col(c) * F.col("_part")).alias(c) for c in ranks]))
            # Contributions and seed resets meet in one aggregate (no join).
            self._write(shares.unionByName(resets).groupBy("block", "node").agg(
                F.max("n_salts").alias("n_salts"), *[F.sum(c).alias(c) for c in ranks]), folder, k)
        return folder

    def _read_blocks(self, folder: str, k: int) -> DataFrame:
        return self.spark.read.parquet(_round_path(folder, k))

    def _topic_ranks(self, blocks: DataFrame) -> DataFrame:
        """One row for each topic of a block row: ``topic_id``, ``node``, ``rank``."""
        ranks = [c for c in blocks.columns if c.startswith("topic_")]
        return blocks.select("block", "node", F.posexplode(F.array(*ranks)).alias("place", "rank")).select(
            (F.col("block") * len(ranks) + F.col("place")).alias("topic_id"), "node", "rank")

    def sparse_topic_nodes(self, folder: str, k: int) -> DataFrame:
        """Topic ranks above zero of round ``k`` by id: ``topic_id``, ``node``, ``rank``."""
        return self._topic_ranks(self._read_blocks(folder, k)).where("rank > 0")

    def sparse_topic_round(self, folder: str, k: int) -> DataFrame:
        """Topic ranks above zero of round ``k``: ``topic``, ``page``, ``rank``."""
        named = self.sparse_topic_nodes(folder, k).join(self.topic_names(folder), "topic_id")
        return self.graph.titles(named.select("topic", "node", "rank"))

    def dense_topic_round(self, folder: str, topics: DataFrame, k: int) -> DataFrame:
        """Ranks of round ``k`` for each of ``topics``, zeros included: ``topic``, ``page``, ``rank``.

        Pages alive in round ``k`` without a stored rank get 0. A topic without
        any seed row gets the global ranks (``b(v) = w`` for every page). One whose
        seeds all lie outside the graph does have seeds: all its ranks are zero.
        """
        topics = topics.select("topic").distinct()
        names = self.topic_names(folder).join(topics, "topic", "left_semi")
        blocks = self._read_blocks(folder, k).drop("n_salts")
        size = len(blocks.columns) - 2
        alive = self.alive_run.global_round_nodes(k).select("node")
        rows = with_each_value(alive, names.select(F.floor(F.col("topic_id") / size).alias("block")), "block")
        ranks = self._topic_ranks(rows.join(blocks, ["block", "node"], "left"))
        out = ranks.join(names, "topic_id").select("topic", "node", F.coalesce("rank", F.lit(0.0)).alias("rank"))
        unseeded = topics.join(names, "topic", "left_anti")
        if not unseeded.isEmpty():
            own = self.global_round_nodes(k).select("node", "rank")
            out = out.unionByName(with_each_value(own, unseeded, "topic").select("topic", "node", "rank"))
        return self.graph.titles(out)

    def dense_topic_ranks(self, seeds: DataFrame, topics: DataFrame, rounds: int, label: str) -> DataFrame:
        """Ranks after ``rounds`` for each ``topic`` of ``topics``, zeros included.

        A listed topic without any seed row gets the global ranks.
        """
        folder = self.run_topics(seeds.join(topics.select("topic"), "topic", "left_semi"), rounds, label)
        return self.dense_topic_round(folder, topics, rounds)


def global_rank(edges: DataFrame, *, reset_weight: float = DEFAULT_RESET,
                rounds: int = DEFAULT_ROUNDS, state_dir: str | None = None,
                hot_degree: int | None = None) -> DataFrame:
    """Global ranks of distinct ``src``, ``dst`` edges: ``page``, ``rank``."""
    run = RankRun(prepare_graph(edges, hot_degree=hot_degree), reset_weight=reset_weight,
                  state_dir=state_dir)
    return keep_result(run.global_ranks(rounds), run)


def keep_result(df: DataFrame, *owners) -> DataFrame:
    """Store a result, then release the runs and graphs it was computed from.

    Only folders the owners created themselves are deleted, so state kept
    under a caller's work folder (for resuming) stays.
    """
    path = new_work_dir(df.sparkSession, "result")
    df.write.mode("overwrite").parquet(path)
    for owner in owners:
        owner.release()
    return df.sparkSession.read.parquet(path)


def contributions(run: RankRun, k: int) -> DataFrame:
    """Share each page ranked in round ``k`` sends along each link: ``src``, ``dst``, ``share``."""
    g = run.graph
    j = g.expand(run.global_round_nodes(k), [])
    shares = j.select("src", "dst", (F.col("rank") / F.col("deg")).alias("share"))
    return g.titles(g.titles(shares, "src", "src"), "dst", "dst")


def inbound_mass(run: RankRun, k: int) -> DataFrame:
    """Sum of shares each target receives from round ``k``: ``page``, ``mass``."""
    g = run.graph
    j = g.expand(run.global_round_nodes(k), [])
    mass = j.groupBy(F.col("dst").alias("node")).agg(
        F.sum(F.col("rank") / F.col("deg")).alias("mass"))
    return g.titles(mass)


def topic_share(run: RankRun, k: int, seeds: DataFrame) -> DataFrame:
    """Per topic and page ranked in round ``k``: the rank split over its links into the topic.

    ``n_topic_links`` counts the page's distinct targets that are seeds of
    the topic; ``share`` is rank / n, or 0 when n is 0. Every (topic, ranked
    page) pair gets a row.
    """
    g = run.graph
    seeds = seeds.select("topic", "page").distinct()
    seed_nodes = g.node_ids(seeds).select("topic", F.col("node").alias("dst"))
    linked = (g.edges.select("src", "dst").join(seed_nodes, "dst")
              .groupBy("topic", F.col("src").alias("node"))
              .agg(F.count(F.lit(1)).alias("n_topic_links")))
    ranks = run.global_round_nodes(k).select("node", "rank")
    grid = with_each_value(ranks, seeds, "topic")
    n = F.coalesce("n_topic_links", F.lit(0))
    out = grid.join(linked, ["topic", "node"], "left").select(
        "topic", "node",
        F.when(n > 0, F.col("rank") / n).otherwise(F.lit(0.0)).alias("share"),
        n.cast("long").alias("n_topic_links"))
    return g.titles(out)
