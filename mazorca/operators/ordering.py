"""Source order without one big partition.

Two operators need the order of lines in a file: forward fill ("as above" cells)
and gap-free numbering of facts. Both are done in two levels so that no single
task ever holds a whole file or the whole table:

1. rows are cut into buckets of ``bucket_size`` consecutive positions of one file,
   and the work is done inside each bucket with a window partitioned by the bucket;
2. a small table with one row per bucket carries values (or counts) across bucket
   boundaries, with a window over those summaries only;
3. the carried values are joined back on the bucket key.

A file has one summary row per ``bucket_size`` lines, so the summaries stay small even
when one file holds a third of all rows. Numbering goes over all files; their summaries
are range-partitioned in turn, since many small files have many summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from mazorca.session import written

DEFAULT_BUCKET = 8192


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def forward_fill(df: DataFrame, partition_cols: Sequence[str], order_col: str,
                 columns: Sequence[str], bucket_size: int = DEFAULT_BUCKET,
                 suffix: str = "") -> DataFrame:
    """Replace nulls in ``columns`` by the last non-null value at or above the row,
    within each ``partition_cols`` group ordered by the integer ``order_col``.
    Leading nulls stay null. With ``suffix`` the filled values go to new columns."""
    parts = list(partition_cols)
    bcol = "_ff_bucket"
    df = df.withColumn(bcol, F.floor(F.col(order_col) / F.lit(bucket_size)))
    inside = (Window.partitionBy(*parts, bcol).orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = df.select("*", *[F.last(c, ignorenulls=True).over(inside).alias(f"_ff_in_{c}")
                             for c in columns])
    summary = df.groupBy(*parts, bcol).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(f"_ff_last_{c}")
          for c in columns])
    before = (Window.partitionBy(*parts).orderBy(bcol)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*parts, bcol, *[F.last(f"_ff_last_{c}", ignorenulls=True).over(before)
                                           .alias(f"_ff_carry_{c}") for c in columns])
    out = local.join(carry, parts + [bcol], "left")
    for c in columns:
        out = out.withColumn(c + suffix, F.coalesce(F.col(f"_ff_in_{c}"), F.col(f"_ff_carry_{c}")))
    drop = [bcol] + [f"_ff_in_{c}" for c in columns] + [f"_ff_carry_{c}" for c in columns]
    return out.drop(*drop)


def neighbours(df: DataFrame, partition_cols: Sequence[str], order_col: str, column: str,
               bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``anterior`` and ``siguiente``: the value of ``column`` on the row before and after, as
    struct<v>, which is null where there is no such row. Done in buckets like :func:`forward_fill`;
    a bucket's first and last row look at the buckets beside it."""
    parts = [*partition_cols, "_nb_bucket"]
    value = F.struct(F.col(column).alias("v"))
    staged = df.withColumn("_nb_bucket", F.floor(F.col(order_col) / F.lit(bucket_size)))
    inside = Window.partitionBy(*parts).orderBy(order_col)
    ends = staged.groupBy(*parts).agg(F.min_by(value, order_col).alias("_nb_first"), F.max_by(value, order_col).alias("_nb_last"))
    across = Window.partitionBy(*partition_cols).orderBy("_nb_bucket")
    ends = ends.select(*parts, F.lag("_nb_last").over(across).alias("_nb_above"), F.lead("_nb_first").over(across).alias("_nb_below"))
    local = staged.withColumn("_nb_before", F.lag(value).over(inside)).withColumn("_nb_after", F.lead(value).over(inside))
    out = local.join(ends, parts).withColumn("anterior", F.coalesce("_nb_before", "_nb_above")).withColumn(
        "siguiente", F.coalesce("_nb_after", "_nb_below"))
    return out.drop("_nb_bucket", "_nb_before", "_nb_after", "_nb_above", "_nb_below")


def sequence_ids(df: DataFrame, bucket_cols: Sequence, order_cols: Sequence, id_col: str) -> DataFrame:
    """Number rows 1..n without gaps in the total order given by ``order_cols``.

    ``bucket_cols`` must be a coarser version of that order (for example the file and
    ``floor(linea / B)``): rows of one bucket are numbered by a window inside the bucket,
    and each bucket's offset comes from a running sum over the per-bucket counts. The counts
    are range-partitioned and written before they are summed up, so a repeated task cannot
    move a bucket; only one total per partition goes through a single task.
    """
    names = []
    staged = df
    for i, b in enumerate(bucket_cols):
        name = f"_sq_b{i}"
        staged = staged.withColumn(name, _c(b))
        names.append(name)
    counts = staged.groupBy(*names).agg(F.count(F.lit(1)).alias("_sq_n"))
    placed = written(counts.repartitionByRange(*names).withColumn("_sq_part", F.spark_partition_id()), "bucket-counts")
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c, w: F.coalesce(F.sum(c).over(earlier(w)), F.lit(0))
    parts = placed.groupBy("_sq_part").agg(F.sum("_sq_n").alias("_sq_all")).select(
        "_sq_part", before("_sq_all", Window.orderBy("_sq_part")).alias("_sq_base"))
    offsets = placed.join(parts, "_sq_part").select(
        *names, (F.col("_sq_base") + before("_sq_n", Window.partitionBy("_sq_part").orderBy(*names))).alias("_sq_off"))
    inside = Window.partitionBy(*names).orderBy(*[_c(o) for o in order_cols])
    numbered = staged.join(offsets, names).withColumn(
        id_col, (F.col("_sq_off") + F.row_number().over(inside)).cast("long"))
    return numbered.drop(*names, "_sq_off")


def line_buckets(file_col: str = "archivo", line_col: str = "linea",
                 bucket_size: int = DEFAULT_BUCKET) -> list[Column]:
    """Bucket key for rows ordered by (file, line): the file and the line's block."""
    return [F.col(file_col), F.floor(F.col(line_col) / F.lit(bucket_size))]


def running_sum(df: DataFrame, partition_cols: Sequence[str], order_col: str, value_col: str, out_col: str,
                bucket_size: int = DEFAULT_BUCKET, inclusive: bool = False) -> DataFrame:
    """Sum of ``value_col`` over the earlier rows (or up to and including the row when
    ``inclusive``) of each ``partition_cols`` group in ``order_col`` order, nulls ignored
    and 0 when there is none. Computed in buckets like :func:`forward_fill`."""
    parts = list(partition_cols)
    bcol = "_rs_bucket"
    staged = df.withColumn(bcol, F.floor(F.col(order_col) / F.lit(bucket_size)))
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*parts, bcol).orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    local = staged.withColumn("_rs_in", F.sum(value_col).over(inside))
    totals = staged.groupBy(*parts, bcol).agg(F.sum(value_col).alias("_rs_tot"))
    before = Window.partitionBy(*parts).orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*parts, bcol, F.sum("_rs_tot").over(before).alias("_rs_carry"))
    out = local.join(carry, [local[c].eqNullSafe(carry[c]) for c in parts + [bcol]], "left")
    out = out.select(local["*"], carry["_rs_carry"])
    zero = F.lit(0)
    return out.withColumn(out_col, F.coalesce(F.col("_rs_in"), zero) + F.coalesce(F.col("_rs_carry"), zero)).drop(
        bcol, "_rs_in", "_rs_carry")
