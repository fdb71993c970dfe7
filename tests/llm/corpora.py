"""Small invented corpora.  All texts, labels and personal data here are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id string, copies long, component string"


def words(seed: int, count: int, stock: int = 4000) -> list[str]:
    draw = random.Random(seed)
    return ["".join(chr(97 + (n * k + n // 7) % 26) for k in range(1, 4 + n % 6)) for n in (draw.randrange(stock) for _ in range(count))]


def documents(spark, texts: list[str | None]):
    """Documents with further columns whose names an operator might use itself."""
    return spark.createDataFrame([(i, t, "en", None if i % 7 == 3 else f"s{i % 3}", None if t is None else len(t), "x", 1, "y")
                                  for i, t in enumerate(texts)], SCHEMA)


def odd_texts() -> list[str | None]:
    """Copies, edited copies, shared passages, repeats within a text, and null, empty, blank, short and long texts."""
    base, passage = words(1, 120), " ".join(words(2, 40))
    edited = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (5, 50, 90)]
    own = [" ".join(words(s, 60)) for s in range(10, 16)]
    return [" ".join(base), None, "", " \t\n", "one", "One two", " ".join(base), *edited, *[f"{t} {passage} {t[::-1]}" for t in own],
            "again " * 300, "again " * 280 + "End", "é" * 150 + " ü" * 90, "é" * 149, " ".join(words(3, 9000)),
            passage.upper(), " ".join(base).upper(), passage + " " + passage]
