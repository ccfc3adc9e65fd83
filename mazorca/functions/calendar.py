"""Spanish month names to calendar months."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Spanish month names, January to December, as the period tables spell them (lower case).
MONTHS_ES = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto",
             "septiembre", "octubre", "noviembre", "diciembre"]


def month_number(mes, trim: bool = False) -> Column:
    """Position 1-12 of ``lower(mes)`` in the month list, null when it is not a month name."""
    c = F.col(mes) if isinstance(mes, str) else mes
    if trim:
        c = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTHS_ES]), F.lower(c))
    return F.when(pos > 0, pos.cast("int"))


def month_start(anio, mes_num) -> Column:
    """First day of month ``mes_num`` of year ``anio``; null outside years 1-9999."""
    y = F.col(anio) if isinstance(anio, str) else anio
    m = F.col(mes_num) if isinstance(mes_num, str) else mes_num
    ok = y.between(1, 9999) & m.isNotNull()
    return F.when(ok, F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))


def month_index(anio, mes_num) -> Column:
    """Months since year 0, for calendar arithmetic (adjacent months differ by 1)."""
    y = F.col(anio) if isinstance(anio, str) else anio
    m = F.col(mes_num) if isinstance(mes_num, str) else mes_num
    return y.cast("int") * 12 + m.cast("int") - 1


def month_of_index(idx) -> Column:
    """First day of a month given as months since year 0, the inverse of :func:`month_index`."""
    i = F.col(idx) if isinstance(idx, str) else idx
    return month_start(F.floor(i / 12), F.pmod(i, F.lit(12)) + 1)
