import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import documents, prose, texts
from tiervault.llm import line_quality, quality_rules
from tiervault.llm.crf import LinearChain, fit_chain
from tiervault.llm.labelled import labelled_sample
from tiervault.llm.textblock import TextBlock, text_blocks

WORD = r"[^\x20\x09-\x0D]+"


def counted(text):
    text = text or ""
    words, seen, repeated = re.findall(WORD, text), set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            repeated += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    marked = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(marked)


def test_counts_equal_plain_python():
    given = texts(60)
    found = [row for b in text_blocks(pa.array(given), 3000) for row in zip(*(v.tolist() for v in quality_rules.text_counts(b).values()))]
    assert found == [counted(t) for t in given]


def labelled(spark, n=200):
    """Made-up: good texts are prose, bad ones are rows of symbols."""
    rng = random.Random(1)
    rows = []
    for i in range(n):
        text = prose(rng, 80)
        rows.append((i, text if i % 3 else text.replace(" ", " ### ")))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(n)] + [(None, 1), (10_000, 0), (1, None)], "doc_id long, quality int")
    return documents(spark, rows), labels


def test_learned_rule_separates_and_keeps_columns(spark):
    docs, labels = labelled(spark)
    model = quality_rules.fit_ngram_model(docs, labels.filter("doc_id % 5 != 0"))
    judged = {r["doc_id"]: r for r in quality_rules.judge_quality(docs, model).collect()}
    unseen = [i for i in judged if i % 5 == 0]
    assert np.mean([judged[i]["kept"] == (i % 3 > 0) for i in unseen]) > 0.95
    kept = quality_rules.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in judged.items() if r["kept"]}


def test_a_text_scores_alone_as_among_others():
    weights = np.random.default_rng(7).normal(size=1 << quality_rules._BITS).astype(np.float32)
    model, given = quality_rules.NgramModel(weights, 1.0, 0.0), [(t or "").encode() for t in texts(30)]
    together = model.probability(TextBlock(given))
    assert np.allclose(together, [model.probability(TextBlock([t]))[0] for t in given], atol=1e-9)


def test_rules_without_usable_labels_use_counts_alone(spark):
    docs, labels = labelled(spark, 6)
    assert quality_rules.fit_ngram_model(docs, labels.limit(0)) is None
    judged = quality_rules.judge_quality(documents(spark, [(1, None), (None, "word " * 49), (2, " ".join(map(str, range(60))))]), None)
    assert {(r["doc_id"], r["base_failed"], r["kept"], r["probability"]) for r in judged.collect()} == {
        (1, True, False, None), (None, True, False, None), (2, False, True, None)
    }
    assert quality_rules.judge_quality(docs.limit(0), None).count() == 0


def test_long_texts_do_not_end_the_sample(spark):
    docs = documents(spark, [(i, "x" * 9000 if i % 4 == 0 else f"text {i}") for i in range(40)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    found, marked = labelled_sample(docs, labels, "quality", 100, 6400)
    assert sorted(zip(found, marked)) == sorted((f"text {i}".encode(), i % 2) for i in range(40) if i % 4)
    assert len(labelled_sample(docs, labels, "quality", 25, 6400)[0]) == 25
    with pytest.raises(ValueError):
        labelled_sample(docs, labels.filter("doc_id % 4 != 2"), "quality", 100, 6400)


def test_line_quality_ranks_unseen_texts(spark):
    docs, labels = labelled(spark)
    model = line_quality.fit_line_model(docs, labels.filter("doc_id % 5 != 0"))
    scored = docs.select("doc_id", line_quality.line_quality(docs["text"], model).alias("p")).filter("doc_id % 5 = 0").collect()
    good = [r["p"] for r in scored if r["doc_id"] % 3]
    bad = [r["p"] for r in scored if not r["doc_id"] % 3]
    assert min(good) > max(bad)
    odd = documents(spark, list(enumerate(texts(0))))
    assert all(0 <= r[0] <= 1 for r in odd.select(line_quality.line_quality(odd["text"], model)).collect())


def all_sequences(model, features):
    """Scores of all labellings of one short sequence."""
    n = len(features)
    scores = {}
    for code in range(1 << n):
        labels = [code >> k & 1 for k in range(n)]
        own = sum(x @ model.weights for x, y in zip(features, labels) if y)
        scores[tuple(labels)] = own + sum(model.moves[a, b] for a, b in zip(labels, labels[1:]))
    return scores


def test_chain_equals_enumeration():
    rng = np.random.default_rng(2)
    model = LinearChain(rng.normal(size=3), rng.normal(size=(2, 2)))
    bounds = np.array([0, 4, 4, 5, 11])
    features = rng.normal(size=(11, 3))
    marginals, best = model.marginals(features, bounds), model.best_labels(features, bounds)
    for a, b in zip(bounds, bounds[1:]):
        scores = all_sequences(model, features[a:b])
        total = sum(np.exp(s) for s in scores.values())
        expected = [sum(np.exp(s) for y, s in scores.items() if y[k]) / total for k in range(b - a)]
        assert np.allclose(marginals[a:b], expected)
        assert tuple(best[a:b]) == max(scores, key=scores.get)


def test_chain_learns_from_neighbours():
    """The label of an item is the sign of the first item of its sequence: only moves can carry it."""
    rng = np.random.default_rng(3)
    bounds = np.arange(0, 601, 6)
    labels = np.repeat(rng.integers(0, 2, 100), 6)
    features = np.zeros((600, 2))
    features[:, 1] = 1
    features[bounds[:-1], 0] = 2 * labels[bounds[:-1]] - 1
    model = fit_chain(features, bounds, labels)
    assert (model.best_labels(features, bounds) == labels).mean() > 0.99
