"""Parquet tables in buckets by the hash of a key, where a new version writes only the buckets that change."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.session import list_children, path_exists, shuffle_partitions


class BucketTable:
    """A table at ``path`` whose rows lie in buckets by the hash of ``key``.

    A version is a list that names the folder of each bucket. It is written
    after the rows, so a stopped write leaves the version before it as it was
    and can be repeated. Nothing is overwritten: all versions stay readable,
    and share the buckets that didn't change between them.

    The first version fixes the number of buckets; it is the session's number
    of shuffle partitions unless given.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, n_buckets: int | None = None):
        self.spark, self.path, self.key, self.schema = spark, path.rstrip("/"), key, schema
        self._first_size = n_buckets or shuffle_partitions(spark)

    def _versions(self) -> dict[int, str]:
        """Folder of each finished version's list."""
        names = list_children(self.spark, f"{self.path}/versions")
        return {int(name.split("-")[0]): f"{self.path}/versions/{name}" for name in names
                if path_exists(self.spark, f"{self.path}/versions/{name}/_SUCCESS")}

    def latest_version(self) -> int:
        """Number of the newest version; 0 is no table yet."""
        return max(self._versions(), default=0)

    def folders(self, version: int | None = None) -> list[str | None]:
        """Where each bucket's rows lie, in the latest version or another one; none for an empty bucket."""
        found = self._versions()
        at = max(found, default=0) if version is None else version
        return self.spark.read.parquet(found[at]).first()["folders"] if at else [None] * self._first_size

    def rewritten(self, version: int) -> list[int]:
        """Buckets that ``version`` doesn't share with the version before it."""
        now, before = self.folders(version), self.folders(version - 1)
        return [b for b, folder in enumerate(now) if version == 1 or folder != before[b]]

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Rows of the latest version or another one, of all buckets or some."""
        folders = self.folders(version)
        chosen = range(len(folders)) if buckets is None else buckets
        paths = [f"{self.path}/rows/{folders[b]}/bucket={b}" for b in chosen if folders[b]]
        return (self.spark.read.schema(self.schema).parquet(*paths) if paths
                else self.spark.createDataFrame([], self.schema))

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(len(self.folders()))).cast("int"))

    def dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``bucket``, each bucket in one partition."""
        return self._with_bucket(rows).repartition("bucket")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Buckets that the keys of ``rows`` belong to."""
        return sorted(r.bucket for r in self._with_bucket(rows.select(self.key)).select("bucket").distinct().collect())

    def replace(self, buckets: list[int], rows: DataFrame) -> int:
        """Write the next version, in which ``buckets`` hold just the :meth:`dealt` ``rows``."""
        folders, version, name = self.folders(), self.latest_version() + 1, uuid.uuid4().hex[:12]
        rows.write.partitionBy("bucket").parquet(f"{self.path}/rows/{name}")
        filled = set(list_children(self.spark, f"{self.path}/rows/{name}"))
        for b in buckets:
            folders[b] = name if f"bucket={b}" in filled else None
        (self.spark.createDataFrame([(folders,)], "folders array<string>").coalesce(1)
         .write.parquet(f"{self.path}/versions/{version:06d}-{name}"))
        return version
