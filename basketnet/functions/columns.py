"""Column-name utilities."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


class ColumnCollision(ValueError):
    """Raised when a rename maps two columns to the same name."""


def rename_columns(df: DataFrame, pattern: str, replacement: str, on_collision: str = "raise") -> DataFrame:
    """Rename columns whose whole name matches a regular expression.

    ``replacement`` may use ``$1``-style groups.  The pivot suffix of
    ``item+Count`` columns is dropped with ``(.+?)\\+.+`` -> ``$1``.  When two
    columns would get one name, ``on_collision='raise'`` fails and ``'keep'``
    leaves the later ones unchanged.
    """
    rx = re.compile(pattern)
    py_repl = re.sub(r"\$(\d+)", r"\\\1", replacement)
    names, seen = [], set()
    for c in df.columns:
        new = rx.sub(py_repl, c) if rx.fullmatch(c) else c
        if new in seen:
            if on_collision == "raise":
                raise ColumnCollision(f"{c!r} -> {new!r} collides with another column")
            new = c
        seen.add(new)
        names.append(new)
    return df.toDF(*names)
