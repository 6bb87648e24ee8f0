import random
import re
import time
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.llm.texts import documents, prose, texts
from tiervault.llm import decontamination, near_duplicates, secrets, sharding
from tiervault.llm.components import connected_components
from tiervault.llm.textblock import TextBlock


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    """A large group of near copies, compared in several blocks, among copies and unrelated texts."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 20)
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 30)
    rng, rows = random.Random(8), []
    base = prose(rng, 120).split(" ")
    for _ in range(70):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = "changed" + str(rng.random())
        rows.append(" ".join(words))
    rows += [t for t in texts(40) for _ in range(2)] + [" ".join(base).upper()]
    rng.shuffle(rows)
    rows = [*enumerate(rows), (None, rows[0])]
    docs = documents(spark, rows)
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs, 3, 85).collect()}
    sets = {i: shingles(t, 3) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if g == old else g for k, g in group.items()}
    assert {i: (found[i]["n_shingles"], found[i]["component_id"], found[i]["kept"]) for i in sets} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }
    assert found[None]["component_id"] is None and found[None]["kept"]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_pairs_at_the_threshold_meet_in_nodes_that_branch_to_the_end(spark, monkeypatch):
    """Each pair shares 32 of 40 shingles and has no other link. Every node counts as large."""
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 1)
    rng, pairs, rows = random.Random(12), 3000, []
    for i in range(pairs):
        words = [f"w{rng.getrandbits(40)}" for _ in range(44)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:36]))]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert groups.filter("kept AND doc_id % 2 = 1").count() <= pairs / 1000


def test_every_text_of_a_shared_doc_id_finds_its_copies(spark):
    """Documents 100 to 119 have three texts each, and each text a near copy of its own."""
    rng, rows = random.Random(13), []
    for i in range(20):
        for k in range(3):
            text = prose(rng, 90)
            rows += [(100 + i, text), (1000 + 3 * i + k, text + " end")]
        rows += [(100 + i, ""), (i, text)]
    found = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {(r["doc_id"], r["component_id"]) for r in found} == {
        (d, i) for i in range(20) for d in (i, 100 + i, *range(1000 + 3 * i, 1003 + 3 * i))
    }


def test_one_of_each_group_stays_whole(spark):
    rng = random.Random(9)
    same, other = prose(rng, 60), prose(rng, 60)
    docs = documents(spark, [(4, same), (2, same + " end"), (3, other), (None, same), (5, ""), (6, None)])
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in left.collect()) == ["2", "3", "5", "6", "None"]


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 240)] + [(5, 5), (None, 3), (7, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 100 for k in range(101, 161)} | {k: 7 for k in range(200, 240)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_leaks_survive_reordering_case_and_punctuation(spark):
    rng = random.Random(10)
    items = [prose(rng, 40) for _ in range(30)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "too short here")], "item_id long, text string")
    words = items[3].split()
    rows = [
        (1, prose(rng, 50) + " " + items[3] + " " + prose(rng, 50)), (2, " ".join([*words[20:], "between", *words[:20]])),
        (3, items[4].upper().replace(" ", " - ")), (4, " ".join(words[:15]) + " " + prose(rng, 90)), (5, "too short here"),
        (6, None), (7, ""), (None, items[5]), (8, prose(rng, 900)),
    ]
    docs = documents(spark, rows)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 3), (2, 3), (3, 4), (5, 92), (None, 5)}
    clean = decontamination.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {4, 6, 7, 8}
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == len(rows)
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_tiling_marks_the_longest_first():
    text, item = np.array([1, 2, 3, 4, 5, 6, 7, 0, 4, 5, 6, 7, 8, 9]), np.arange(1, 10)
    assert decontamination.tiled(text.astype(np.uint64), item.astype(np.uint64)) == 7
    assert decontamination.tiled(item.astype(np.uint64), item.astype(np.uint64)) == 9
    assert decontamination.tiled(item[:4].astype(np.uint64), item.astype(np.uint64)) == 0


def greedy(text, item, least):
    """Tiling by its definition: look at every pair of places for the longest match, mark it, start over."""
    used_text, used_item = set(), set()
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] and i + n not in used_text and j + n not in used_item:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best
        if n < least:
            return len(used_item)
        used_text |= set(range(-i, -i + n))
        used_item |= set(range(-j, -j + n))


def test_tiling_equals_its_definition():
    rng = np.random.default_rng(11)
    for k in range(300):
        text, item = (rng.integers(0, 2 + k % 3, rng.integers(1, 30)).astype(np.uint64) for _ in range(2))
        assert decontamination.tiled(text, item, 2 + k % 2) == greedy(text.tolist(), item.tolist(), 2 + k % 2)


def test_a_long_text_of_one_repeated_piece_takes_seconds():
    """Made up: openings of tokens that never end, and a word that text and item both repeat."""
    begin = time.perf_counter()
    text = "eyJ" * 350_000 + " password: hunter22"
    assert secrets.Scanner().spans(pa.array([text]))[0] == [("assign", 1_050_001, len(text))]
    known = decontamination.Benchmark.of([1, 2], ["again " * 1000, "again and again"])
    assert [i for i, _ in known.found_in(TextBlock([b"again " * 170_000]), 0.7)[0]] == [0]
    assert time.perf_counter() - begin < 60


def test_secrets_equal_regular_expressions(spark):
    """The credentials are made up from parts that nearly form one."""
    rng = random.Random(3)
    parts = ["token", "Secret", "api_key", "=", ":", " ", "'", '"', "abc123", "AKIA", "A1B2C3D4", "0123456789abcdef", "f", "é", "\n", "ghp_", "x" * 9]
    given = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)] + texts(20) + ["token=token=abcdef", "secret: 'token' : abcdefg"]
    rules = [
        ("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20), ("hex", "([0-9a-f]+)", 24),
    ]
    for text, found in zip(given, secrets.Scanner().spans(pa.array(given)), strict=True):
        expected = [
            (m.start(), k, kind, m.end()) for k, (kind, pattern, least) in enumerate(rules)
            for m in re.finditer(pattern, text or "", re.ASCII) if len(m[1]) >= least
        ]
        assert [s for s in found if s[0] in secrets.BASE_KINDS] == [(kind, a, b) for a, _, kind, b in sorted(expected)]


def test_redaction(spark):
    """The credential is made up."""
    docs = documents(spark, [(1, "é token = deadbeefdeadbeefdeadbeef00 end"), (2, None), (3, "clean")])
    assert [r[0] for r in docs.select(secrets.redacted(docs["text"])).collect()] == ["é [assign] end", None, "clean"]


def test_shards_keep_rows_and_limit(spark):
    rows = [*enumerate(texts(200)), *[(None, f"no id {k} " * 9) for k in range(300)], *[(7, "exact copy " * 10)] * 200, (8, "long " * 9000)]
    docs, limit = documents(spark, rows).repartition(3), 6000
    placed, n = sharding.with_shards(docs, limit)
    found = placed.select("doc_id", "text", "shard", "shard_bytes_of_row").collect()
    assert sorted(map(str, rows)) == sorted(str((r["doc_id"], r["text"])) for r in found)
    filled = {}
    for r in found:
        assert 0 <= r["shard"] < n and r["shard_bytes_of_row"] == len((r["text"] or "").encode())
        filled.setdefault(r["shard"], []).append(r["shard_bytes_of_row"])
    dealt = 110 * 3  # copies are dealt within each partition
    assert all(sum(sizes) <= limit + dealt or len(sizes) == 1 for sizes in filled.values())
    assert sharding.with_shards(docs.limit(0), limit)[0].count() == 0


def test_a_family_of_near_copies_costs_in_proportion_to_its_size(spark):
    """Signatures that agree in 97 % of their values, as those of near copies do, and a few that join the family late."""

    def compared(n):
        rng = np.random.default_rng(4)
        base = rng.integers(1, 1 << 30, near_duplicates.MINWISE_HASHES)
        own = rng.integers(1, 1 << 30, (n, len(base)))
        minwise = np.where(rng.random(own.shape) < 0.03, own, base).tolist()
        rows = [(i, i, 100, m) for i, m in enumerate(minwise)]
        classes = spark.createDataFrame(rows, "doc_id long, text_hash long, n_shingles long, minwise array<int>").cache()
        first = classes.selectExpr("*", "doc_id AS component")
        families = near_duplicates._nodes_to_compare(first, 0.8, near_duplicates.FAMILY_TREES, near_duplicates.FIRST_LEVELS)
        late = classes.selectExpr("*", "IF(doc_id < 5, doc_id, 5) AS component")
        rest = near_duplicates._nodes_to_compare(late, 0.8, near_duplicates.TREES, near_duplicates.MOST_LEVELS)
        joined = classes.selectExpr("*", "0L AS component")
        assert near_duplicates._nodes_to_compare(joined, 0.8, near_duplicates.TREES, near_duplicates.MOST_LEVELS).count() == 0
        return near_duplicates._family_tasks(families).count(), near_duplicates._remaining_tasks(rest).count()

    few, many = compared(1500), compared(6000)
    assert many[0] <= 4.4 * few[0] and many[1] <= 4.4 * few[1]
