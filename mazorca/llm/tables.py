"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mazorca.session import checkpoint_dir

FOLDS = 5


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def texts_of(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text columns alone, so that no other column of the input can clash."""
    return df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def held_out(id_col: str | Column = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are kept for testing. A null id
    counts as held out, so its label is never learned from."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(c.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from those files, so a lost
    executor does not bring back the work before this point."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use, in any letter case."""
    taken, name = {c.lower() for c in df.columns}, base
    while name.lower() in taken:
        name += "_"
    return name


def with_key(df: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with a column ``key`` that tells documents apart, also different texts under one id:
    the id, or where it is null a number above any usual id, and a hash of the text. Keys sort by
    id first. Only rows with the same id and text share a key."""
    mark = F.xxhash64(text_col)
    from_text = mark.bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return df.withColumn(key, F.struct(F.coalesce(F.col(id_col).cast("long"), from_text).alias("id"), mark.alias("mark")))


def broadcast_below(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows; a larger one is left to
    a shuffle join. Counting stops right above the limit."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def rows_of(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A few constant rows, made by Spark itself."""
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(r, names)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def groups_by_size(texts: Iterable[str], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``limit`` characters each, which bound what a
    vectorised step holds at once; a longer text forms a range of its own."""
    first = size = end = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= limit:
            yield first, end
            first, size = end, 0
    if first < end:
        yield first, end
