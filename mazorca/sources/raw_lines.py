"""Raw delimited files stored line by line: (archivo, linea, contenido BINARY).

A file's encoding is decided once per file from its bytes and joined back to the
lines, so each line is decoded with the right charset inside the JVM:

* line 1 starting ``FF FE``: UTF-16LE;
* line 1 starting ``EF BB BF``: UTF-8 with a byte-order mark;
* otherwise UTF-8 when every line of the file is valid UTF-8, else ISO-8859-1.

The per-file table is an aggregate with one row per file, so a file holding most
of the lines is pre-aggregated map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

UTF16LE = "UTF-16LE"
UTF8_BOM = "UTF-8-BOM"
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (archivo, linea); repeated deliveries of a line are copies."""
    return lines.dropDuplicates(["archivo", "linea"])


def file_encodings(lines: DataFrame) -> DataFrame:
    """Label each file: (archivo, codificacion, lineas)."""
    first = F.when(F.col("linea") == 1, F.hex(F.substring("contenido", 1, 3)))
    agg = lines.groupBy("archivo").agg(
        F.max(first).alias("_head"),
        F.bool_and(F.is_valid_utf8(F.col("contenido").cast("string"))).alias("_valid"),
        F.count(F.lit(1)).alias("lineas"),
    )
    enc = (
        F.when(F.col("_head").startswith("FFFE"), F.lit(UTF16LE))
        .when(F.col("_head") == "EFBBBF", F.lit(UTF8_BOM))
        .when(F.col("_valid"), F.lit(UTF8))
        .otherwise(F.lit(LATIN1))
    )
    return agg.select("archivo", enc.alias("codificacion"), "lineas")


def decode_line(contenido: Column, codificacion: Column) -> Column:
    """Decode a line's bytes by its file's label, dropping a leading BOM and a final CR.

    Decoding never fails a job: invalid UTF-8 bytes become U+FFFD, and a UTF-16 line
    with an odd byte count decodes its even prefix followed by U+FFFD."""
    n = F.octet_length(contenido)
    utf16 = F.when(n % 2 == 0, F.decode(contenido, "UTF-16LE")).otherwise(
        F.concat(F.decode(F.substring(contenido, 1, n - 1), "UTF-16LE"), F.lit("\ufffd")))
    text = (
        F.when(codificacion == UTF16LE, utf16)
        .when(codificacion == LATIN1, F.decode(contenido, "ISO-8859-1"))
        .otherwise(contenido.cast("string"))
    )
    return strip_bom_cr(text)


def strip_bom_cr(text: Column) -> Column:
    """Drop a leading byte-order mark (U+FEFF) and a final carriage return."""
    return F.regexp_replace(F.regexp_replace(text, "^\ufeff", ""), "\r$", "")


def windows_1252(text, codificacion) -> Column:
    """Text that was decoded as ISO-8859-1, read as Windows-1252 instead: bytes 80 to 9F become the
    signs of that code page, and the five unused ones stay as they are."""
    text, label = (F.col(c) if isinstance(c, str) else c for c in (text, codificacion))
    pairs = [(chr(b), bytes([b]).decode("cp1252", "ignore")) for b in range(0x80, 0xA0)]
    read, signs = ("".join(side) for side in zip(*[p for p in pairs if p[1]]))
    return F.when(label == LATIN1, F.translate(text, read, signs)).otherwise(text)


def decoded_lines(lines: DataFrame, encodings: DataFrame | None = None) -> DataFrame:
    """Lines with their file's encoding and decoded text: (archivo, linea, codificacion, texto)."""
    enc = file_encodings(lines) if encodings is None else encodings
    joined = lines.join(enc.select("archivo", "codificacion"), "archivo")
    return joined.select(
        "archivo", "linea", "codificacion",
        decode_line(F.col("contenido"), F.col("codificacion")).alias("texto"),
    )


def utf8_lines(lines: DataFrame) -> DataFrame:
    """Lines of files known to be UTF-8: (archivo, linea, texto) with BOM and final CR dropped.

    Invalid bytes become U+FFFD instead of failing the job.
    """
    text = strip_bom_cr(F.col("contenido").cast("string"))
    return lines.select("archivo", "linea", text.alias("texto"))


def latin1_lines(lines: DataFrame) -> DataFrame:
    """Lines of Latin-1 files: (archivo, linea, texto) with a final CR dropped."""
    text = F.regexp_replace(F.decode(F.col("contenido"), "ISO-8859-1"), "\r$", "")
    return lines.select("archivo", "linea", text.alias("texto"))


def split_cells(text: Column, sep: str) -> Column:
    """Split a decoded line into its cells; a line without separators is one cell."""
    pattern = "\\t" if sep == "\t" else "\\" + sep if sep in ".|;^$*+?()[]{}" else sep
    return F.split(text, pattern, -1)
