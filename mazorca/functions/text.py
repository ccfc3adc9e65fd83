"""Text cleaning for labels, header names and generated keys."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, functions as F

_WS_EDGES = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Trim every Unicode white space (tabs and no-break spaces included) from both ends."""
    return F.regexp_replace(_col(c), _WS_EDGES, "")


def normalize_header_name(c) -> Column:
    """Column-name normalization of the price sheets: trimmed, lower-cased, each space to
    '_', and the acute vowels unaccented. Other letters (ñ, ü) stay."""
    t = F.lower(strip_unicode(c))
    t = F.regexp_replace(t, " ", "_")
    return F.translate(t, "áéíóú", "aeiou")


def _accent_table(first: int = 0x00C0, last: int = 0x2FFFF) -> tuple[str, str]:
    """All characters whose canonical decomposition is one base letter plus
    combining marks, with that base letter (built from Unicode data, e.g. é -> e)."""
    src, dst = [], []
    for cp in range(first, last + 1):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def fold_accents(c) -> Column:
    """Remove diacritics: precomposed Latin letters map to their base letter and
    combining marks are dropped (é -> e, ñ -> n)."""
    return F.regexp_replace(F.translate(_col(c), _ACCENTED, _BASE), r"\p{M}+", "")


def normal_form(c) -> Column:
    """Lower-case, accent-free form with runs of Unicode white space collapsed to one space
    and trimmed; names equal up to case, accents and spacing share it."""
    t = fold_accents(F.lower(_col(c)))
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return strip_unicode(t)


def format_key(prefix: str, n) -> Column:
    """Prefix plus a number padded to at least three digits (``P001``, ``PRV1000``)."""
    return F.format_string(prefix + "%03d", _col(n))
