import hashlib
import random

from tiervault.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, members string"


def brute_force(conversations):
    """Every prefix of every conversation, by comparing whole lists."""
    paths = {c: [(role or "", text or "") for _, role, text in turns] for c, turns in conversations.items()}
    nodes = {tuple(p[:d]) for p in paths.values() for d in range(len(p) + 1)}
    members = {n: sorted(c for c, p in paths.items() if tuple(p[: len(n)]) == n) for n in nodes}
    children = {n: [k for k in nodes if len(k) == len(n) + 1 and k[:-1] == n] for n in nodes}
    out = []
    for n in nodes:
        below = [k for k in nodes if k[: len(n)] == n]
        ends = ",".join(str(c) for c in members[n] if len(paths[c]) == len(n))
        saved = sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k)
        leaves = sum(not children[k] for k in below)
        parent = members[n[:-1]][0] if n else None
        out.append((members[n][0], len(n), parent, len(members[n]), len(children[n]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made(seed, n):
    rng, found = random.Random(seed), {}
    for c in rng.sample(range(10_000), n):
        length = rng.choice([0, 1, 2, 3, 6, 12])
        found[c] = [(t, rng.choice(["user", "assistant", None]), rng.choice(["", "hé", "hello", None, "a,b"])) for t in range(length)]
    common = [(t, "user", f"shared {t}") for t in range(5)]
    return found | {20_000 + c: common[: 1 + c % 6] for c in range(n // 2)} | {-7: common}


def test_equals_brute_force_over_several_shards(spark):
    conversations = made(1, 150)
    rows = [(c, None if t == 0 else t, role, text, "clash") for c, turns in conversations.items() for t, role, text in turns]
    rows.append((None, 1, "user", "of no conversation", ""))
    random.Random(2).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(-7,)], "conv_id long")
    turns = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in prefix_trie.prefix_tree(turns, ids, shard_conversations=16).collect()]
    assert sorted(got, key=str) == brute_force(conversations)
    some = {c: t for c, t in conversations.items() if t}
    assert sorted((tuple(r) for r in prefix_trie.prefix_tree(turns).collect()), key=str) == brute_force(some)


def test_small_shards_give_the_same_nodes():
    conversations = made(3, 60)
    shard = prefix_trie._Shard()
    for c in sorted(conversations):
        shard.add(c, None, 0)
        for _, role, text in conversations[c]:
            shard.add(c, f"{role or ''}|{text or ''}".encode(), len(text or ""))
    nodes = list(shard.nodes())
    want = brute_force(conversations)
    assert sorted((n[6], n[3], n[5]) for n in nodes) == sorted((w[0], w[1], w[3]) for w in want)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
