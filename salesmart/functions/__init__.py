"""Column-level rules: text cleansing, code decoding, date parsing and money repair.

Every helper returns a ``Column`` built from Spark built-ins, so it stays in
whole-stage code generation and can be combined inside one ``select``.
"""

from salesmart.functions.dates import (age_band, months_between_starts, month_start,
                                       parse_compact_date, parse_iso_date, whole_years, zone_less)
from salesmart.functions.money import imputed_price, repaired_amount, safe_ratio
from salesmart.functions.text import (category_id_of, decode, drop_prefix_unless_length,
                                      normalize_aliases, prefer, product_number_of,
                                      remove_char, trim_spaces)

__all__ = [
    "age_band", "months_between_starts", "month_start", "parse_compact_date", "parse_iso_date",
    "whole_years", "zone_less", "imputed_price", "repaired_amount", "safe_ratio", "category_id_of", "decode",
    "drop_prefix_unless_length", "normalize_aliases", "prefer", "product_number_of",
    "remove_char", "trim_spaces",
]
