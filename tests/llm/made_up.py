"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

WORDS = ["the", "of", "and", "river", "stone", "light", "über", "año", "été", "market", "seven", "door", "日本", "x"]


def words(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Rows with shared passages, exact and near copies, nulls, empty texts, repeated rows and ids."""
    rng = random.Random(seed)
    passages = [words(rng, 60) for _ in range(4)]
    rows = []
    for i in range(n):
        kind = rng.randrange(8)
        text = words(rng, rng.choice([0, 3, 12, 80, 300]))
        if kind == 0 and rows:
            text = rng.choice(rows)[1]
        elif kind == 1:
            text = text[:200] + rng.choice(passages) + text[200:]
        elif kind == 2:
            text = rng.choice(passages)[rng.randrange(30):] + text
        elif kind == 3:
            text = "again and " * rng.randrange(60)
        rows.append((i, text, "en", f"src{i % 3}", 1))
    rows += [(n, None, None, None, None), (n + 1, "", "en", "src0", 0), (n + 2, " \n\t ", "en", "src0", 4),
             (None, rows[5][1], "en", "src1", 2), (None, passages[0], None, "src1", 2),
             (n + 3, words(rng, 20_000) + passages[1], "en", "src1", 2), rows[7], rows[7],
             (8, passages[2], "en", "src2", 3)]
    return rows


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    """As a DataFrame with extra columns whose names clash with likely internal ones."""
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return df.selectExpr("*", "'x' AS id", "1 AS tag", "2 AS start", "'y' AS bucket", "0 AS runs", "'z' AS kept")
