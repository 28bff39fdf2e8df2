"""Token ids of a corpus in binary files, with Elias-Fano coded document boundaries.

Documents are sorted by id over the whole corpus and cut into files.  A file
holds the ids of its documents one after the other, in two or four bytes each
by size of the vocabulary, then the coded ends of the documents, then their
coded ``doc_id`` values, then a fixed-length tail that says where each part begins.  A
manifest lists the files that belong to the store; what a lost task has left
behind is not in it.

White space and marks separate tokens in the vocabularies meant here, and
capitals make no difference, so the tokenizers library encodes each different
word once and the ids are remembered.

Defined cases: a NULL or empty text has the end id only; rows without
``doc_id`` come first; rows with equal ``doc_id`` are ordered by text; no rows
give a store without documents.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, chain, filterfalse
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import elias_fano
from ledgerlens.llm.batches import text_groups
from ledgerlens.llm.files import file_system

WORD = re.compile(r"[^ \t\r\n]+")
# Python splits at these too, but they are no white space to the library.
NOT_SPACE = re.compile("[\x1c-\x1f]")
# A Latin word ends at its first punctuation mark (but for the apostrophe), where a new stretch begins.
# The capital I with a dot is left out: in lower case it has a mark of its own; so are × and ÷, which are marks.
STRETCH = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ɏ]++(?=[!-&(-/:-@\[-`{-~])|.+", re.DOTALL)
# Memory for words and their ids in each Python worker, and what an entry takes besides its letters and ids.
REMEMBERED_BYTES = 384 << 20
ENTRY_BYTES = 240
# Longer runs without white space hardly come again.
LONGEST_REMEMBERED = 1000
BATCH_CHARACTERS = 1_000_000
MAX_FILE_IDS = 64 << 20
MAGIC = b"EFTOKENS"
# Bytes an id, rows without doc_id, smallest doc_id, places of the two codes, magic.
TAIL = struct.Struct("<BQqQQ8s")


class WordIds:
    """Ids of the words met lately, as bytes, and of the stretches that words are made of."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str("a b\nc,d") if self.tokenizer.pre_tokenizer else []
        if [piece for piece, _ in pieces][:3] != ["a", "b", "c"] or self._library(["A"]) != self._library(["a"]):
            raise ValueError(f"{tokenizer_file} has tokens with white space, capitals, or words and marks in one")
        # Unsigned numbers of two or four bytes.
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.marks = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.held, self.passing = 0, []

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [code.ids for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _lower(self, text: str) -> str:
        """The text in lower case, where that cannot change its ids, so that fewer words differ."""
        lowered = text.lower()
        if text.isascii():
            changes = False
        else:
            # The library lowers letter by letter, after it has composed letters and marks.
            changes = "\N{GREEK CAPITAL LETTER SIGMA}" in text or not (is_normalized("NFC", text) and is_normalized("NFC", lowered))
        return text if changes or any(mark in lowered for mark in self.marks) else lowered

    def _learn(self, words: list[str]) -> None:
        known = self.known
        cut = {word: STRETCH.findall(word) for word in words if not word.isalpha()}
        new = set(filter(str.isalpha, words))
        new.update(filterfalse(known.__contains__, chain.from_iterable(cut.values())))
        new = list(new)
        known.update(zip(new, (array(self.code, ids).tobytes() for ids in self._library(new)), strict=True))
        known.update((word, b"".join(map(known.__getitem__, own))) for word, own in cut.items())
        new += cut
        self.held += sum(ENTRY_BYTES + 4 * len(word) + len(known[word]) for word in new)
        self.passing = [word for word in new if len(word) > LONGEST_REMEMBERED]

    def encode(self, texts: list[str], end_id: int) -> list[bytes]:
        """Ids of each text and the end id, as bytes."""
        if self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
        texts = list(map(self._lower, texts))
        words = [WORD.findall(text) if NOT_SPACE.search(text) else text.split() for text in texts]
        self._learn(list(filterfalse(self.known.__contains__, set().union(*words))))
        end = array(self.code, [end_id]).tobytes()
        codes = [b"".join(map(self.known.__getitem__, own)) + end for own in words]
        for word in self.passing:
            if ids := self.known.pop(word, None):
                self.held -= ENTRY_BYTES + 4 * len(word) + len(ids)
        return codes


@cache
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


class _FileWriter:
    """One file of the store; the ids go out at once, the boundaries when it is closed."""

    def __init__(self, folder: str, width: int):
        self.name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.tokens"
        system, path = file_system(folder)
        self.stream = system.open_output_stream(f"{path}/{self.name}")
        self.width, self.lengths, self.ids, self.n_ids = width, [], [], 0

    def add(self, doc_id: int | None, code: bytes) -> None:
        self.stream.write(code)
        self.lengths.append(len(code) // self.width)
        self.ids.append(doc_id)
        self.n_ids += self.lengths[-1]

    def close(self) -> tuple[str, int, int]:
        named = [doc_id for doc_id in self.ids if doc_id is not None]
        first = named[0] if named else 0
        ends = elias_fano.encode(np.cumsum(self.lengths))
        ids = elias_fano.encode(np.array([doc_id - first for doc_id in named], np.uint64))
        ends_at = self.n_ids * self.width
        tail = TAIL.pack(self.width, len(self.ids) - len(named), first, ends_at, ends_at + len(ends), MAGIC)
        self.stream.write(ends + ids + tail)
        self.stream.close()
        return self.name, len(self.ids), self.n_ids


class TokenFile:
    """Reads one file: single documents by number, or all in order."""

    def __init__(self, folder: str, name: str):
        system, path = file_system(folder)
        self.file = system.open_input_file(f"{path}/{name}")
        size = self.file.size()
        self.width, self.unnamed, self.first_id, self.ends_at, ids_at, magic = TAIL.unpack(self._read(size - TAIL.size, TAIL.size))
        if magic != MAGIC:
            raise ValueError(f"{name} is not a token file")
        self.ends = elias_fano.EliasFano(self._read(self.ends_at, ids_at - self.ends_at))
        self.ids = elias_fano.EliasFano(self._read(ids_at, size - TAIL.size - ids_at))

    def _read(self, start: int, length: int) -> bytes:
        return self.file.read_at(length, start)

    def document(self, number: int) -> np.ndarray:
        """The ids of one document, with two look-ups in the coded boundaries."""
        start, end = self.ends[number - 1] if number else 0, self.ends[number]
        return np.frombuffer(self._read(start * self.width, (end - start) * self.width), f"<u{self.width}")

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """``doc_id``, first place and ids of every document."""
        doc_ids = [None] * self.unnamed + [self.first_id + int(gap) for gap in self.ids.all()]
        self.file.seek(0)
        start = 0
        for doc_id, end in zip(doc_ids, self.ends.all().tolist(), strict=True):
            yield doc_id, start, np.frombuffer(self.file.read((end - start) * self.width), f"<u{self.width}")
            start = end


@dataclass(frozen=True)
class TokenStore:
    """A folder of token files, with the number of ids before each file."""

    folder: str
    files: list[tuple[str, int]]

    def read(self, spark: SparkSession) -> DataFrame:
        """``(doc_id, start, ids)`` of every document, ``ids`` as little-endian 32-bit numbers."""
        folder = self.folder

        def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name, before in ((name, before) for batch in batches for name, before in zip(*batch.to_pydict().values(), strict=True)):
                rows: list[tuple] = []
                size = 0
                for doc_id, start, ids in TokenFile(folder, name).documents():
                    rows.append((doc_id, before + start, ids.astype("<u4").tobytes()))
                    size += len(rows[-1][-1])
                    if size > 4 * BATCH_CHARACTERS:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

        files = spark.createDataFrame(self.files, "name string, before long").repartition(max(1, len(self.files)), "name")
        return files.mapInArrow(documents, "doc_id long, start long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def write_token_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, max_file_ids: int = MAX_FILE_IDS) -> TokenStore:
    """Encode all texts and write them in ascending order of ``doc_id`` to a new folder."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, files = _word_ids(tokenizer_file), None, []
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for group in text_groups(batch["text"], BATCH_CHARACTERS):
                for code in encoder.encode(group, end_id):
                    writer = writer or _FileWriter(folder, array(encoder.code).itemsize)
                    writer.add(next(doc_ids), code)
                    if writer.n_ids >= max_file_ids:
                        files.append(writer.close())
                        writer = None
        if writer:
            files.append(writer.close())
        part = TaskContext.get().partitionId()
        rows = [(part, number, *file) for number, file in enumerate(files)]
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), ["part", "number", "name", "documents", "ids"])

    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    manifest = f"{folder}/manifest"
    ordered.mapInArrow(write, "part long, number long, name string, documents long, ids long").write.parquet(manifest)
    return open_token_store(docs.sparkSession, folder)


def open_token_store(spark: SparkSession, folder: str) -> TokenStore:
    """The store written to a folder.  Its list of files, not of documents, is read here."""
    files = spark.read.parquet(f"{folder}/manifest").orderBy("part", "number").select("name", "ids").collect()
    before = accumulate((file.ids for file in files), initial=0)
    return TokenStore(folder, [(file.name, start) for file, start in zip(files, before, strict=False)])
