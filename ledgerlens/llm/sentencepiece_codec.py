"""Encodes and decodes texts with a SentencePiece vocabulary of the merge (BPE) type.

Encoding keeps an agenda of adjacent symbol pairs whose join is a piece.  The
pair with the best score is merged first, the leftmost of equals, until no pair
is left; characters without a piece become their UTF-8 bytes.  No piece reaches
across a line break or from a word into the space or the mark after it, so a
text is cut there and each stretch is merged once and remembered.

The sentencepiece library normalises the texts and checks the results: every
stretch is encoded by it too when it is first met, and every list of ids is
also decoded by it.  A difference ends the job with an error.

Defined cases: a NULL or empty text has no ids and decodes to the empty text;
repeated rows are encoded alike; marks such as ``</s>`` inside a text are plain
characters.  Vocabularies of another type, or without byte pieces, are refused.
"""

from __future__ import annotations

import codecs
import heapq
import re
from array import array
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import text_groups

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# A Latin word with the spaces before it ends at its first punctuation mark, where a new stretch begins.
STRETCH = re.compile(rf"\n|{SPACE}*(?:[A-Za-zÀ-ɏ]++(?=[!-/:-@\[-`{{-~])|[^{SPACE}\n]+)|{SPACE}+")
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "
# Memory for stretches and their ids in each Python worker and each of two generations, and what an entry takes besides its letters and ids.
REMEMBERED_BYTES = 100 << 20
ENTRY_BYTES = 240
BATCH_CHARACTERS = 1_000_000

codecs.register_error("byte-by-byte", lambda error: ("\N{REPLACEMENT CHARACTER}" * (error.end - error.start), error.end))


class Memory(dict):
    """Ids of the stretches met lately, as bytes; ``new`` holds those not yet checked."""

    def __init__(self, merge: Callable[[str], list[int]], older: dict[str, bytes]):
        super().__init__()
        self.merge, self.older, self.new = merge, dict(older), {}
        self.held = 0

    def __missing__(self, stretch: str) -> bytes:
        ids = self.older.get(stretch)
        if ids is None:
            ids = self.new[stretch] = array("i", self.merge(stretch)).tobytes()
        self[stretch] = ids
        self.held += ENTRY_BYTES + 4 * len(stretch) + len(ids)
        return ids


class PieceCodec:
    """The pieces of one vocabulary file, with the merges already worked out."""

    def __init__(self, model_file: str):
        self.library = library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        numbers = range(library.get_piece_size())
        self.pieces = [library.id_to_piece(i) for i in numbers]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in numbers]
        self.numbers = {piece: i for i, piece in enumerate(self.pieces) if not special[i]}
        self.ranks = {piece: -library.get_score(i) for piece, i in self.numbers.items()}
        self.bytes = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(library.is_byte, self.bytes)) or any(map(library.is_unused, numbers)):
            raise ValueError(f"{model_file} is not a merge vocabulary with byte pieces")
        if any(len(STRETCH.findall(piece)) > 1 for piece in self.numbers):
            raise ValueError(f"{model_file} has pieces that span words or lines")
        self.surface = [self._surface(i) for i in numbers]
        self.memory = Memory(self.merge, {})

    def _surface(self, number: int) -> bytes:
        if self.library.is_control(number):
            return b""
        if self.library.is_unknown(number):
            return UNKNOWN_TEXT.encode()
        if self.library.is_byte(number):
            return bytes([int(self.pieces[number][1:-1], 16)])
        return self.pieces[number].replace(SPACE, " ").encode()

    def merge(self, stretch: str) -> list[int]:
        """Ids of one stretch of normalised text."""
        rank_of, symbols, end = self.ranks.get, list(stretch), len(stretch)
        pairs = map(str.__add__, stretch, stretch[1:])
        agenda = [(rank, left, pair) for left, pair in enumerate(pairs) if (rank := rank_of(pair)) is not None]
        heapq.heapify(agenda)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while agenda:
            _, left, joined = heapq.heappop(agenda)
            right = after[left]
            # An entry is out of date once either of its symbols has been merged.
            if right == end or not symbols[left] or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                longer = joined + symbols[following]
                if (rank := rank_of(longer)) is not None:
                    heapq.heappush(agenda, (rank, left, longer))
            if (previous := before[left]) >= 0:
                longer = symbols[previous] + joined
                if (rank := rank_of(longer)) is not None:
                    heapq.heappush(agenda, (rank, previous, longer))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            number = self.numbers.get(symbol)
            ids += [self.bytes[byte] for byte in symbol.encode()] if number is None else [number]
        return ids

    def _check(self, merged: dict[str, bytes]) -> None:
        """Compare the ids of stretches with those of the library."""
        # After a line break the library puts no space of its own in front.
        prefix = len(self.library.encode("\n"))
        by_library = self.library.encode(["\n" + s.replace(SPACE, " ") for s in merged], num_threads=1)
        for (stretch, ids), expected in zip(merged.items(), by_library, strict=True):
            if array("i", expected[prefix:]).tobytes() != ids:
                raise ValueError(f"ids of {stretch!r} differ from the library's {expected[prefix:]}")

    def encode(self, texts: list[str], remembered_bytes: int | None = None) -> list[np.ndarray]:
        """Ids of each text."""
        if self.memory.held > (remembered_bytes or REMEMBERED_BYTES):
            self.memory = Memory(self.merge, self.memory)
        ids_of = self.memory.__getitem__
        stretches = map(STRETCH.findall, self.library.normalize(texts))
        ids = [np.frombuffer(b"".join(map(ids_of, own)), np.int32) for own in stretches]
        self._check(self.memory.new)
        self.memory.new.clear()
        return ids

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids; bytes that are not UTF-8 become replacement characters."""
        shown = next((i for i, number in enumerate(ids) if not self.library.is_control(number)), None)
        if shown is None:
            return ""
        raw = b"".join(map(self.surface.__getitem__, ids))
        # The space that encoding puts in front of a text is taken off again.
        own_space = self.pieces[ids[shown]].startswith(SPACE)
        return raw[own_space:].decode("utf-8", "byte-by-byte")

    def decode_checked(self, lists: list[list[int]]) -> list[str]:
        texts = list(map(self.decode, lists))
        for text, by_library in zip(texts, self.library.decode(lists, num_threads=1), strict=True):
            if text != by_library:
                raise ValueError(f"{text[:80]!r} was decoded, the library has {by_library[:80]!r}")
        return texts


@cache
def load_codec(model_file: str) -> PieceCodec:
    """The codec of a vocabulary file, loaded once per Python process."""
    return PieceCodec(model_file)


def encode_and_decode(docs: DataFrame, model_file: str, remembered_bytes: int | None = None) -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (the text that the ids stand for).

    ``model_file`` must be readable under the same path on every executor.
    Less ``remembered_bytes`` than the usual ``REMEMBERED_BYTES`` save memory and take more time.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def coded(texts: pa.Array) -> pa.Array:
        codec = load_codec(model_file)
        arrays, decoded = [], []
        for group in text_groups(texts, BATCH_CHARACTERS):
            ids = codec.encode(group, remembered_bytes)
            decoded.append(pa.array(codec.decode_checked([own.tolist() for own in ids]), pa.string()))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            arrays.append(pa.ListArray.from_arrays(ends, np.concatenate(ids)))
        all_ids = pa.concat_arrays(arrays) if arrays else pa.array([], pa.list_(pa.int32()))
        all_texts = pa.concat_arrays(decoded) if decoded else pa.array([], pa.string())
        return pa.StructArray.from_arrays([all_ids, all_texts], ["ids", "decoded"])

    with_codes = docs.withColumn("__coded", coded("text"))
    return with_codes.withColumns({"ids": F.col("__coded.ids"), "decoded": F.col("__coded.decoded")}).drop("__coded")
