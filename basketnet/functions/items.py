"""Column expressions that clean item names and metadata keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 22 item property flags, in file order: five qi (temperature) classes,
# five flavours and twelve meridians.
ATTRIBUTE_COLUMNS = [
    "qi_hot", "qi_warmth", "qi_fair", "qi_coolness", "qi_cold",
    "flavor_pungency", "flavor_sweetness", "flavor_sourness", "flavor_bitterness", "flavor_saltiness",
    "meridian_liver", "meridian_heart", "meridian_spleen", "meridian_lung", "meridian_kidney", "meridian_gb",
    "meridian_si", "meridian_li", "meridian_st", "meridian_ub", "meridian_peri", "meridian_te",
]

NAME_COLUMNS = ["latin", "pinyin", "kampo"]


def strip_spaces(col: str | Column) -> Column:
    """Remove every ASCII space (U+0020); tabs, ideographic spaces and case are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(" "), F.lit(""))


def usable(col: str | Column) -> Column:
    """True when an item is present and not empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))


def trim_blank(col: str | Column) -> Column:
    """Trim spaces and tabs from both ends (Spark's ``trim`` alone leaves tabs)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" \t"))


def alias_form(col: str | Column) -> Column:
    """Trimmed alias with each inner space turned into '-'; null reads as ''."""
    return F.coalesce(F.replace(trim_blank(col), F.lit(" "), F.lit("-")), F.lit(""))


def is_header_key(col: str | Column, word: str) -> Column:
    """True for a header row repeated inside the data: the trimmed key equals ``word`` in any case."""
    return F.upper(trim_blank(col)) == F.lit(word.upper())
