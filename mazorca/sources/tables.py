"""Loading the delivered Parquet tables, with the load guards every job shares."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from mazorca.session import path_exists


class MissingSourceError(FileNotFoundError):
    """A source table is absent or unreadable; raised before any write happens."""


class MissingColumnError(ValueError):
    """A required column is absent from a source."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, failing early with :class:`MissingSourceError`.

    When ``columns`` is given they are checked and selected, so the scan reads only them.
    """
    path = table_path(base_dir, name)
    if not path_exists(spark, path):
        raise MissingSourceError(f"source table {name!r} not found at {path}")
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise MissingSourceError(f"source table {name!r} unreadable at {path}: {exc}") from exc
    if columns is not None:
        cols = list(columns)
        require_columns(df, cols, name)
        df = df.select(*cols)
    return df


def require_columns(df: DataFrame, columns: Iterable[str], source: str = "source") -> None:
    """Fail on the first required column that the frame lacks."""
    present = set(df.columns)
    for c in columns:
        if c not in present:
            raise MissingColumnError(f"{source} lacks required column {c!r}")
