"""Repair of misspelt names and layout of two-way clustered tables."""

import random

import duckdb
import pyarrow.parquet as pq

from tests.conftest import lake
from tiervault.operators.conformed import nearest_names
from tiervault.sources.clustered import write_two_way
from tiervault.sources.tables import read_table


def edits(a, b):
    return duckdb.execute("SELECT levenshtein(?, ?)", [a, b]).fetchone()[0]


def test_nearest_names_equal_all_pairs(spark):
    rng, names = random.Random(6), ["Basic", "Premium", "Ultra", "Trial", "Tribal", ""]
    made = {"", " ", "BASIC ", "trail", "Gold", "x" * 5000, " ultra"}
    for name in names:
        for _ in range(60):
            letters = list(name)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(letters) + 1)
                letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "i", "L"])
            made.add("".join(letters))
    want = {}
    for text in made:
        by_edits = sorted((edits(text.strip().lower(), n.lower()), n) for n in names)
        if by_edits[0][0] <= 2 and by_edits[0][0] < by_edits[1][0]:
            want[text] = by_edits[0][1]
    texts = spark.createDataFrame([(t,) for t in made] * 2 + [(None,)], "text string")
    assert {r["text"]: r["name"] for r in nearest_names(texts, names).collect()} == want


def test_lookups_by_either_column_skip_most_files(spark, scratch):
    """For each value that less than 1 % of the rows have, at most half of the files can hold it."""
    dim = read_table(spark, lake("sf0.01"), "user_profiles")
    rows = dim.count()
    write_two_way(dim, f"{scratch}/t", "user_id", "transaction_date", rows_per_file=-(-rows // 70))
    files = [f.split(":", 1)[1] if f.startswith("file:") else f for f in spark.read.parquet(f"{scratch}/t").inputFiles()]
    assert len(files) >= 64
    for column in ("user_id", "transaction_date"):
        ranges = []
        for f in files:
            values = [v for v in pq.read_table(f.replace("///", "/"), columns=[column]).column(0).to_pylist() if v is not None]
            ranges.append((min(values), max(values)) if values else None)
        counts = {r[column]: r["count"] for r in dim.where(f"{column} IS NOT NULL").groupBy(column).count().collect()}
        rare = [v for v, n in counts.items() if n < rows / 100]
        assert rare and all(sum(r is not None and r[0] <= v <= r[1] for r in ranges) <= len(files) / 2 for v in rare)
