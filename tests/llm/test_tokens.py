import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import documents, texts
from tiervault.llm import packing, token_files
from tiervault.llm.components import stored
from tiervault.llm.textblock import text_blocks
from tiervault.llm.tokens import Encoder, read_tokenizer
from tiervault.sources.storage import scratch_dir


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_tokenizer(name):
    encode = Encoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    given, found = texts(60), []
    for block in text_blocks(pa.array(given), 3000):
        ids, bounds = encode.encode(block)
        found += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert found == [ids_of(encode.tokenizer, t) for t in given]


def test_pieces_cover_every_document_and_sequence(spark):
    rows = [*enumerate(texts(60)), (None, "no id"), (3, "id again"), (99, "word " * 9000)]
    tokenizer = Encoder(read_tokenizer()).tokenizer
    pieces = [r.asDict() for r in packing.pack_documents(documents(spark, rows).coalesce(1), read_tokenizer(), 1).collect()]
    sequences, texts_seen, current = {}, [], b""
    for p in pieces:
        assert sequences.get(p["sequence_id"], 0) == p["offset"] and len(p["ids"]) == 4 * p["length"]
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
        assert p["start"] == len(current) // 4
        current += p["ids"]
        if len(current) == 4 * p["doc_tokens"]:
            texts_seen.append((p["doc_id"], np.frombuffer(current, "<u4").tolist()))
            current = b""
    assert texts_seen == [(i, [*ids_of(tokenizer, t), 1]) for i, t in rows]
    sizes = list(sequences.values())
    padding = sum(2048 - n for n in sizes if n & (n - 1))
    assert max(sizes) <= 2048 and padding < 0.01 * sum(sizes)
    assert packing.pack_documents(documents(spark, []), read_tokenizer(), 1).count() == 0


def test_cuts_are_the_cheapest():
    """Against dynamic programming over all pairs of places."""
    rng = np.random.default_rng(4)
    for _ in range(20):
        places = np.unique(np.concatenate([[0], rng.integers(1, 400, 60), [400], np.arange(0, 400, 30)]))
        costs, length = rng.integers(0, 40, len(places)), 64
        total = [0.0] + [np.inf] * (len(places) - 1)

        def window(i, j):
            size = places[j] - places[i]
            return np.inf if size > length else (length - size if size & (size - 1) else 0) + costs[j] + packing.WINDOW_COST

        for j in range(1, len(places)):
            total[j] = min(total[i] + window(i, j) for i in range(j))
        cuts = np.searchsorted(places, packing.best_cuts(places, costs, length))
        assert sum(window(i, j) for i, j in zip(cuts, cuts[1:])) == total[-1]


def test_elias_fano_round_trip():
    rng = np.random.default_rng(6)
    for values in ([], [0], [5], [0, 0, 0], [7, 7, 1 << 40], np.sort(rng.integers(0, 10**6, 5000)), np.arange(3000), np.zeros(2000, int)):
        values = np.array(values, np.int64)
        coded, end = token_files.EliasFano.from_bytes(raw := token_files.EliasFano.encode(values).to_bytes(), 0)
        assert end == len(raw) and (coded.select(np.arange(len(values))) == values).all()
        assert (coded.select(np.arange(len(values))[::-7]) == values[::-7]).all()
    assert len(token_files.EliasFano.encode(np.arange(0, 10**6, 100)).to_bytes()) < 10**4 * (2 + 7) / 8 + 64


def test_token_files_round_trip(spark):
    rows = [*((i * 7 - 40, t) for i, t in enumerate(texts(30))), (None, "no id"), (None, None), (2, "a"), (2, "b")]
    folder = scratch_dir(spark, "token-files")
    files = stored(token_files.write_token_files(documents(spark, rows[::-1]), folder, read_tokenizer(), 2), "files")
    found = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r["start"])
    tokenizer, start = Encoder(read_tokenizer()).tokenizer, 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    for row, (doc_id, text) in zip(found, ordered, strict=True):
        ids = np.array([*ids_of(tokenizer, text), 2], "<u4").tobytes()
        assert (row["doc_id"], row["start"], row["n_tokens"], zlib.crc32(row["ids"])) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    none = stored(token_files.write_token_files(documents(spark, []), folder, read_tokenizer(), 2), "files")
    assert token_files.read_token_files(none, folder).count() == 0
