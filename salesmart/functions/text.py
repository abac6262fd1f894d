"""Text cleansing and code lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing ASCII spaces (other whitespace is kept)."""
    return F.trim(_col(c))


def decode(c: str | Column, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Closed lookup on the trimmed, upper-cased code; unknown and NULL give ``default``."""
    key = F.upper(trim_spaces(c))
    out = None
    for code, label in mapping.items():
        out = (F.when(key == code, F.lit(label)) if out is None
               else out.when(key == code, F.lit(label)))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def normalize_aliases(c: str | Column, aliases: Mapping[str, str],
                      blank: str = NOT_AVAILABLE) -> Column:
    """Open lookup: known aliases map to a label, blank or NULL to ``blank``,
    anything else to its trimmed text with the case kept."""
    trimmed = trim_spaces(c)
    key = F.upper(trimmed)
    out = F.when(trimmed.isNull() | (trimmed == ""), F.lit(blank))
    for alias, label in aliases.items():
        out = out.when(key == alias, F.lit(label))
    return out.otherwise(trimmed)


def drop_prefix_unless_length(c: str | Column, length: int = 10, drop: int = 3) -> Column:
    """Drop the first ``drop`` characters of values whose length is not ``length``."""
    c = _col(c)
    return F.when(F.length(c) != length, F.substr(c, F.lit(drop + 1))).otherwise(c)


def remove_char(c: str | Column, char: str) -> Column:
    """Remove every occurrence of ``char``."""
    return F.replace(_col(c), F.lit(char), F.lit(""))


def category_id_of(prd_key: str | Column) -> Column:
    """Category code of a CRM product key: its first five characters with - as _."""
    return F.replace(F.substring(_col(prd_key), 1, 5), F.lit("-"), F.lit("_"))


def product_number_of(prd_key: str | Column) -> Column:
    """Sales product number of a CRM product key: from the seventh character on."""
    return F.substr(_col(prd_key), F.lit(7))


def prefer(primary: str | Column, fallback: str | Column, missing: str = NOT_AVAILABLE) -> Column:
    """``primary`` unless it is NULL or ``missing``, then ``fallback``, then ``missing``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(missing)), _col(fallback), F.lit(missing))
