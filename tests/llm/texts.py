"""Made-up documents with the odd cases that every operator has to take."""

import random

from pyspark.sql import DataFrame, SparkSession

ODD = [
    None, "", " ", "\n\n", "one", "two words", "a b c a b c a b c", "É é ΣΑΣ ß ﬁ 一二  x", "x" * 5000, "tab\tin\x0bside\x0cand\rmore",
    "same line\nsame line\n\nsame line", "<|endoftext|> is text here", "don't stop. It's 5 o'clock!?", "#$%& <b> | **",
]


def prose(rng: random.Random, n: int) -> str:
    made = ["".join(rng.choices(["ka", "lo", "mi", "ten", "ra", "su", "vor"], k=rng.randint(1, 3))) for _ in range(n)]
    return " ".join(w + rng.choice(["", "", "", "", ".", ",", "\n"]) for w in made)


def texts(n: int = 40, seed: int = 5) -> list[str | None]:
    rng = random.Random(seed)
    return ODD + [prose(rng, rng.randint(5, 400)) for _ in range(n)]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """With further columns whose names operators use themselves."""
    full = [(i, t, "kept", 7.5, None) for i, t in rows]
    return spark.createDataFrame(full, "doc_id long, text string, kept string, score double, shard string")
