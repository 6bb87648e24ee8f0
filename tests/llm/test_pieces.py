import os
import random

import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.texts import documents, texts
from tiervault.llm import pieces

HARD = [
    " ", "  ", "   a  b ", "a▁b ▁ c", "▁", "<s> </s> <unk> <0x0A>", "ｱﾊﾟｰﾄ ① ﬁ  x", "é é 　 wide", "👩‍👩‍👧 family 𝒜",
    "a b​c­", "\x00\x01 nul", "no" * 9000, "x  " * 3000, "１２３ 123", "한글 각", "\r\n\t\n end ",
]


def sample():
    rng = random.Random(4)
    mixed = ["".join(rng.choices(" ▁aeé́ﬁ①\n字ｶﾞ", k=rng.randint(1, 60))) for _ in range(400)]
    return [t for t in texts(60) if t is not None] + HARD + mixed


def test_ids_are_those_of_the_library_and_spans_cover_the_text():
    model = pieces.read_model()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceEncoder(model)
    rows = sample()
    for _ in range(2):  # the second time from known words
        ids, first, last, bounds = own.encode([t.encode() for t in rows])
        for text, want, a, b in zip(rows, library.encode(rows), bounds, bounds[1:]):
            assert ids[a:b].tolist() == want
            data = text.encode()
            assert b"".join(data[i:j] for i, j in zip(first[a:b], last[a:b])) == data


def test_normalisation_by_a_compiled_map_equals_the_library():
    """Maps that compose, widen, fold case and join runs of spaces."""
    for rule in ("nmt_nfkc", "nfkc", "nmt_nfkc_cf"):
        for single in (True, False):
            library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=False, remove_extra_whitespaces=single)
            own = pieces.Normaliser(ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
            for text in sample():
                want, places = library.normalize(text, with_offsets=True)
                got, source = own(text.encode())
                assert got.decode() == want
                chars = [len(text.encode()[:s].decode()) for s in source]
                starts = [i for i, b in enumerate(got) if b & 0xC0 != 0x80]
                assert [chars[i] for i in starts] == places[: len(starts)]


def test_documents_come_back_from_their_ids(spark):
    rows = list(enumerate(texts(30) + HARD))
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    docs = documents(spark, rows).repartition(3)
    made = pieces.encode_documents(docs, model)
    found = made.select("doc_id", "ids", pieces.decoded(made["ids"], model).alias("text"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert {r["doc_id"]: (r["ids"], r["text"]) for r in found.collect()} == {
        i: (library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in rows
    }
    assert made.limit(0).count() == 0
