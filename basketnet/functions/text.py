"""Tokens for literature matching.

Text is lower-cased and split into tokens, the maximal runs of Unicode letters
or digits; hyphens and every other character separate tokens.  A term (alias,
keyword, disease word) matches a document when its tokens occur there
consecutively, so matching is whole-word and phrase-aware, and case and
hyphen-versus-space do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_WORD = r"[^\p{L}\p{N}]+"


def tokens(col: str | Column) -> Column:
    """The token array of a text column; null text gives an empty array."""
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), NON_WORD, " "))
    return F.filter(F.split(spaced, " "), lambda t: t != F.lit(""))


def term_key(col: str | Column) -> Column:
    """A term's tokens joined by single spaces: the form documents are matched on."""
    return F.array_join(tokens(col), " ")
