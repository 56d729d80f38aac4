"""Pairing rows with every value of a list, such as the topics of a run, and numbering rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.session import shuffle_partitions

VALUES_PER_GROUP = 1000


def with_value_column(df: DataFrame, name: str, values: list) -> DataFrame:
    """Pair every row with each of ``values``."""
    if not values:
        return df.withColumn(name, F.lit(None).cast("string")).limit(0)
    return df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))


def with_each_value(df: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Pair every row with each distinct ``name`` of ``values``, however many there are.

    The values are gathered into groups of about :data:`VALUES_PER_GROUP`. A
    row meets each group once in a join and is then multiplied in place. Every
    group exists in a copy for each shuffle partition, and rows are spread over
    the copies, so that no task gets all rows where groups aren't broadcast.
    """
    values = values.select(name).distinct()
    n_groups, n_copies = 1 + values.count() // VALUES_PER_GROUP, shuffle_partitions(df.sparkSession)
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_copies - 1).cast("long")))
    groups = (values.groupBy(F.pmod(F.xxhash64(name), F.lit(n_groups)).alias("_group"))
              .agg(F.collect_list(name).alias("_values")).withColumn("_copy", copies))
    rows = df.withColumn("_copy", F.pmod(F.xxhash64(*df.columns), F.lit(n_copies))).withColumn("_group", F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1).cast("long"))))
    return rows.join(groups, ["_group", "_copy"]).withColumn(name, F.explode("_values")).drop("_group", "_copy", "_values")


def numbered(rows: DataFrame, col: str, id_col: str, n_partitions: int) -> DataFrame:
    """``rows`` of distinct ``col`` values with long ids in the values' sort order.

    A range sort followed by ``monotonically_increasing_id`` (partition index
    in the high bits, position in the low bits): no single-partition window.
    """
    return (rows.repartitionByRange(n_partitions, col).sortWithinPartitions(col)
            .withColumn(id_col, F.monotonically_increasing_id()))
