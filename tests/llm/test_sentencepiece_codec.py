"""Own ids and texts against the sentencepiece library on ordinary and odd texts."""

from __future__ import annotations

import os
import random

import sentencepiece

from ledgerlens.llm import sentencepiece_codec
from ledgerlens.llm.sentencepiece_codec import encode_and_decode, load_codec

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  ", "\n", " \n ", "a\n\n  b", "</s><unk><0x41>", "\x00a", "▁x", "\U0001f600 naïve ", "aaaaaaaaaaaaaaa", "日本語のテキスト", "é", "�", "\t\r\n"]


def random_texts() -> list[str]:
    rng = random.Random(4)
    alphabet = "aetionsrhld  \n.,ÉüñΣя漢▁'0123\U0001f600"
    return ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(300)]


def test_equals_the_library(monkeypatch):
    monkeypatch.setattr(sentencepiece_codec, "REMEMBERED_BYTES", 12_000)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    codec = sentencepiece_codec.PieceCodec(MODEL)
    texts = ODD + random_texts()
    for start in range(0, len(texts), 7):
        batch = texts[start : start + 7]
        assert [ids.tolist() for ids in codec.encode(batch)] == library.encode(batch)


def test_decodes_any_ids():
    codec = load_codec(MODEL)
    rng = random.Random(6)
    lists = [[], [0], [1], [1, 2], [3 + 0xE2, 3 + 0x82], [3 + 0xFF, 3 + 0x41]]
    lists += [rng.choices(range(32_000), k=20) for _ in range(200)] + [rng.choices(range(300), k=20) for _ in range(200)]
    assert codec.decode_checked(lists) == codec.library.decode(lists)


def test_documents(spark):
    texts = [None, *ODD, "a long text " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for row in encode_and_decode(docs, MODEL).collect():
        assert row.ids == library.encode(texts[row.doc_id] or "")
        assert row.decoded == library.decode(row.ids)
    assert encode_and_decode(docs.limit(0), MODEL).count() == 0
