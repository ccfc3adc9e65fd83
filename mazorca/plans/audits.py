"""Audits of the raw line tables: file encodings and signs of wrong decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from mazorca.plans.common import source
from mazorca.sources.raw_lines import decoded_lines, distinct_lines, file_encodings

LINE_TABLES = ["lineas_precios", "lineas_productos", "lineas_produccion"]

# A decoded line is suspect when it holds U+FFFD, a C1 control (U+0080..U+009F), or
# 'Ã' / 'Â' followed by a character in U+0080..U+00BF (UTF-8 bytes read as Latin-1).
MOJIBAKE_PATTERN = "[\\x{FFFD}\\x{0080}-\\x{009F}]|[ÃÂ][\\x{0080}-\\x{00BF}]"


def _line_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {t: distinct_lines(source(spark, base_dir, t)) for t in LINE_TABLES}


def classify_file_encodings_of(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, lines in tables.items():
        enc = file_encodings(lines).select("archivo", F.lit(name).alias("tabla"), "codificacion",
                                           F.col("lineas").cast("long"))
        out = enc if out is None else out.unionByName(enc)
    return out


def classify_file_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoding label of every raw file across the three line tables."""
    return classify_file_encodings_of(_line_tables(spark, base_dir))


def encoding_mojibake_audit_of(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, lines in tables.items():
        d = decoded_lines(lines)
        bad = d.filter(F.col("texto").rlike(MOJIBAKE_PATTERN))
        agg = bad.groupBy("archivo").agg(F.first("codificacion").alias("codificacion"),
                                         F.count(F.lit(1)).alias("sospechosas"), F.min("linea").alias("primera"))
        agg = agg.select("archivo", F.lit(name).alias("tabla"), "codificacion", F.col("sospechosas").cast("long"),
                         F.col("primera").cast("long"))
        out = agg if out is None else out.unionByName(agg)
    return out


def encoding_mojibake_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files with lines whose decoded text shows signs of a wrong encoding."""
    return encoding_mojibake_audit_of(_line_tables(spark, base_dir))
