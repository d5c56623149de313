"""Small made-up documents for the corpus tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, epoch string, length string"


def words(n: int, seed: int, variety: int = 4000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(variety)}" for _ in range(n)]


def sample_texts() -> dict[int, str | None]:
    """Null, empty and blank texts, copies, near copies, shared passages, odd characters and one very long text."""
    base, passage = words(300, 1), words(60, 2)
    near = list(base)
    near[150] = "changed"
    texts = {
        0: None,
        1: "",
        2: " \t\n ",
        3: "one",
        4: "one",
        5: "three short words",
        6: " ".join(base),
        7: " ".join(near),
        8: "\n".join(base),
        9: " ".join(words(100, 3) + passage + words(80, 4)),
        10: " ".join(passage + words(90, 5)),
        11: "same " * 100,
        12: "Ünïcödé text \x00 with <|endoftext|> and \U0001f600 " * 3,
        13: " ".join(words(50_000, 6)),
        14: " ".join(words(40, 7)) + "\x0b\x0c\r\n" + " ".join(passage[:25]),
    }
    texts |= {100 + i: " ".join(words(40 + i, 100 + i)) for i in range(30)}
    return texts


def documents(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", "x", "y", "z") for i, t in sample_texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
