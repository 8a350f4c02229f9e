"""Running totals over an ordered key within groups, without a single-task window.

A window ordered over a whole group would pull every row of that group into
one task. Instead the rows are range-partitioned by group, key and tiebreak, so
that a large group spreads over many partitions that follow each other:

1. the range-partitioned rows are stored once, each with its partition's number;
2. the totals of each (group, partition) become offsets, by a window over that
   small table (one row per partition, and one more per group);
3. a window inside (group, partition) adds the running sum to the offset. The
   join with the offsets needs the same distribution, so rows move once for both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import ensure_checkpoint_dir

PART = "_range_part"


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    key: str,
    values: Sequence[str],
    tiebreak: Sequence[str] = (),
    descending: bool = False,
    partitions: int | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``<prefix><v>``: the sum of `v` over the group's rows up to and including this one.

    Pass only the columns needed; the rows are stored once in the shared
    checkpoint folder. They are ordered by `key` (descending if asked), then by
    `tiebreak` ascending, which together must tell rows of a group apart.
    `groups` must not be null. Without `partitions`, the session's number of
    shuffle partitions holds.
    """
    ensure_checkpoint_dir(df.sparkSession)
    groups = list(groups)
    order = [F.col(key).desc() if descending else F.col(key).asc(), *[F.col(t).asc() for t in tiebreak]]
    count = [] if partitions is None else [partitions]
    rows = df.repartitionByRange(*count, *groups, *order).withColumn(PART, F.spark_partition_id()).checkpoint(eager=True)

    totals = rows.groupBy(*groups, PART).agg(*[F.sum(v).alias(f"_total{i}") for i, v in enumerate(values)])
    before = Window.partitionBy(*groups).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, PART, *[F.coalesce(F.sum(f"_total{i}").over(before), F.lit(0)).alias(f"_offset{i}") for i in range(len(values))]
    )
    inside = Window.partitionBy(*groups, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(offsets, [*groups, PART]).select(
        *df.columns, *[(F.sum(v).over(inside) + F.col(f"_offset{i}")).alias(prefix + v) for i, v in enumerate(values)]
    )


def positions(
    df: DataFrame, groups: Sequence[str], key: str, tiebreak: Sequence[str], name: str = "position", **kw
) -> DataFrame:
    """1-based row position within each group, ordered by `key` then `tiebreak` (which must make rows unique)."""
    out = running_totals(df.withColumn("_one", F.lit(1)), groups, key, ["_one"], tiebreak, **kw)
    return out.withColumnRenamed("cum__one", name).drop("_one")
