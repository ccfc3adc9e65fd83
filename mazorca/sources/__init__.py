"""Readers for the delivered tables and the raw delimited files."""

from mazorca.sources.tables import MissingSourceError, MissingColumnError, read_table, require_columns
from mazorca.sources.raw_lines import (
    decoded_lines, file_encodings, split_cells, UTF16LE, UTF8_BOM, UTF8, LATIN1,
)

__all__ = [
    "MissingSourceError", "MissingColumnError", "read_table", "require_columns",
    "decoded_lines", "file_encodings", "split_cells", "UTF16LE", "UTF8_BOM", "UTF8", "LATIN1",
]
