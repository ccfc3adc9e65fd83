"""Column-level functions: number parsing, text cleaning, calendars and keys."""

from mazorca.functions.calendar import month_number, month_start, MONTHS_ES
from mazorca.functions.numbers import (
    comma_decimal, comma_decimal_or_zero, dot_decimal, grouped_number, is_valid_measure,
    measure_class, to_double, MONEY,
)
from mazorca.functions.text import (
    fold_accents, format_key, normal_form, normalize_header_name, strip_unicode,
)

__all__ = [
    "month_number", "month_start", "MONTHS_ES",
    "comma_decimal", "comma_decimal_or_zero", "dot_decimal", "grouped_number", "is_valid_measure",
    "measure_class", "to_double", "MONEY",
    "fold_accents", "format_key", "normal_form", "normalize_header_name", "strip_unicode",
    
]
