"""Run tags, titles, result-path parsing and node popup text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketnet.functions.items import ATTRIBUTE_COLUMNS

TAG_PATTERN = r"S(\d{4})p_C(\d{2})p"

# Popup section labels and the Chinese label of each flag, in column order:
# qi (temperature), flavour, meridian; mechanisms go in the last section.
QI_LABELS = {"qi_hot": "熱", "qi_warmth": "溫", "qi_fair": "平", "qi_coolness": "涼", "qi_cold": "寒"}
FLAVOR_LABELS = {
    "flavor_pungency": "辛", "flavor_sweetness": "甘", "flavor_sourness": "酸",
    "flavor_bitterness": "苦", "flavor_saltiness": "鹹",
}
MERIDIAN_LABELS = {
    "meridian_liver": "肝", "meridian_heart": "心", "meridian_spleen": "脾", "meridian_lung": "肺",
    "meridian_kidney": "腎", "meridian_gb": "膽", "meridian_si": "小腸", "meridian_li": "大腸",
    "meridian_st": "胃", "meridian_ub": "膀胱", "meridian_peri": "心包", "meridian_te": "三焦",
}
SECTION_TITLES = ("氣", "味", "經絡", "作用")


def short_number(col: Column) -> Column:
    """A double in shortest form with at least one decimal: 0.75 -> '0.75', 30 -> '30.0'."""
    text = col.cast("string")
    return F.when(F.instr(text, ".") > 0, text).otherwise(F.concat(text, F.lit(".0")))


def run_tag(support_pct: Column, confidence_pct: Column) -> Column:
    """'S' + support in basis points (4 digits) + 'p_C' + confidence percent (2 digits) + 'p', rounded."""
    bp = F.round(support_pct.cast("double") * F.lit(100.0)).cast("long")
    pct = F.round(confidence_pct.cast("double")).cast("long")
    return F.format_string("S%04dp_C%02dp", bp, pct)


def run_title(collection: Column, support_pct: Column, confidence_pct: Column) -> Column:
    """e.g. 'PSO_(Support=0.75%, Confidence=30.0%)'."""
    return F.concat(
        collection, F.lit("_(Support="), short_number(support_pct.cast("double")), F.lit("%, Confidence="),
        short_number(confidence_pct.cast("double")), F.lit("%)"),
    )


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def tag_support(name: Column) -> Column:
    """min_support encoded in the last run tag of a file name, or null."""
    return F.when(
        name.rlike(TAG_PATTERN),
        F.regexp_extract(name, rf".*{TAG_PATTERN}", 1).cast("double") / F.lit(10000.0),
    )


def tag_confidence(name: Column) -> Column:
    """min_confidence encoded in the last run tag of a file name, or null."""
    return F.when(
        name.rlike(TAG_PATTERN),
        F.regexp_extract(name, rf".*{TAG_PATTERN}", 2).cast("double") / F.lit(100.0),
    )


def node_description(mechanisms: Column | None = None) -> Column:
    """Popup text: '  氣(…) 味(…) 經絡(…) 作用(…)'; empty sections are left out.

    A flag counts as present when it is > 0; labels follow column order.
    The text starts with a space, plus one space before each section.
    """
    def section(title: str, labels: dict[str, str]) -> Column:
        present = F.array_compact(
            F.array(*[F.when(F.col(c) > 0, F.lit(lab)) for c, lab in labels.items()])
        )
        return F.when(F.size(present) > 0, F.concat(F.lit(f"{title}("), F.array_join(present, ","), F.lit(")")))

    parts = [
        section(SECTION_TITLES[0], QI_LABELS),
        section(SECTION_TITLES[1], FLAVOR_LABELS),
        section(SECTION_TITLES[2], MERIDIAN_LABELS),
    ]
    if mechanisms is not None:
        parts.append(
            F.when(F.coalesce(mechanisms, F.lit("")) != "", F.concat(F.lit(f"{SECTION_TITLES[3]}("), mechanisms, F.lit(")")))
        )
    body = F.concat_ws(" ", *parts)
    return F.concat(F.lit(" "), F.when(body != "", F.concat(F.lit(" "), body)).otherwise(F.lit("")))


assert list(QI_LABELS) + list(FLAVOR_LABELS) + list(MERIDIAN_LABELS) == ATTRIBUTE_COLUMNS
