"""Token files against the tokenizers library, and the coded boundaries against plain lists."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tokenizers

from ledgerlens.llm import token_store
from ledgerlens.llm.elias_fano import EliasFano, encode
from ledgerlens.llm.token_store import TokenFile, open_token_store, write_token_store
from ledgerlens.session import scratch_path

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_elias_fano_returns_every_number():
    rng = np.random.default_rng(12)
    cases = [[], [0], [0, 0, 0], [2**64 - 1], [5, 5, 2**63], np.arange(3000), np.cumsum(rng.integers(0, 10_000, 2000))]
    cases.append(np.sort(np.concatenate([rng.integers(0, 9, 600), rng.integers(0, 2**40, 9)])))
    for values in cases:
        code = encode(np.array(values, np.uint64))
        numbers = EliasFano(code)
        assert numbers.all().tolist() == [numbers[i] for i in range(len(numbers))] == list(map(int, values))
    # Close to the least possible space: about 2 + log2(10,000) bits a number.
    assert len(encode(cases[6])) < 2000 * 16.5 / 8


@pytest.mark.parametrize("max_file_ids", [40, token_store.MAX_FILE_IDS])
def test_store_equals_the_library(spark, monkeypatch, max_file_ids):
    monkeypatch.setattr(token_store, "REMEMBERED_BYTES", 5000)
    rng = random.Random(13)
    pieces = ["The", "cat's", "don't", "É", "é", "ΣΑΣ", "<|endoftext|>", "<|ENDOFTEXT|>", "x\N{NO-BREAK SPACE}y", "\x1f", "12", "...", "Word,", "x,'s", "it's!", "İ.", "A<|startoftext|>b", "e.g.,", "a_b", "H\N{COMBINING MACRON BELOW}.", "漢字", "\U0001f600", "x×(y+z)", "a÷(b)", "n×,"]
    texts = [None, "", " \n"] + ["".join(rng.choice(pieces) + rng.choice([" ", "\n", "", "\t"]) for _ in range(rng.randrange(30))) for _ in range(60)]
    texts.append("long text " * 30_000)
    rows = [(1000 - 7 * i, text, i) for i, text in enumerate(texts)] + [(None, "no id", 0), (-(2**62), "far", 0), (1000, None, 0)]
    docs = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string, start int")
    folder = scratch_path(spark, "test-tokens")
    store = write_token_store(docs, folder, FILE, 1, max_file_ids)
    library = tokenizers.Tokenizer.from_file(FILE)
    start, expected = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, ids))
        start += len(ids)
    found = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in store.read(spark).collect()]
    assert sorted(found, key=lambda row: row[1]) == expected
    single = TokenFile(folder, store.files[-1][0])
    assert single.document(len(single.ends) - 1).tolist() == expected[-1][2]
    assert open_token_store(spark, folder) == store


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert write_token_store(docs, scratch_path(spark, "test-tokens"), FILE, 1).read(spark).count() == 0


def test_memory_is_bounded_in_bytes(monkeypatch):
    """Lines of Han letters are words of their own, and all differ."""
    monkeypatch.setattr(token_store, "REMEMBERED_BYTES", 1 << 20)
    rng = random.Random(1)
    library, ids = tokenizers.Tokenizer.from_file(FILE), token_store.WordIds(FILE)
    for _ in range(12):
        texts = ["\n".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(150)) for _ in range(100)) + " long" * 300 + "x" * 5000]
        (code,) = ids.encode(texts, 1)
        assert np.frombuffer(code, f"<u{np.dtype(ids.code).itemsize}").tolist() == [*library.encode(texts[0], add_special_tokens=False).ids, 1]
        held = sum(4 * len(word) + len(own) for word, own in ids.known.items())
        assert held < ids.held < 2 << 20 and "x" * 5000 not in ids.known
