"""Harmonic packing of tokenized documents into fixed-length training sequences.

Piece lengths fall into reciprocal-capacity classes: class k takes pieces that
fit ``capacity // k`` tokens, and every bin of class k closes with exactly k
pieces.  A document is cut where that lets its parts fill their slots.  Each
task fills its own bins, so no rows are shuffled and tasks need no knowledge
of each other.  What is left in open bins when a task ends is laid end to end
and cut into full sequences, the last ones of a power-of-two length.
"""

from __future__ import annotations

import gc
import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import text_slices

CAPACITY = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 300_000
EXACT_PIECE = 4
TASK_SHIFT = 33


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit bytes, through a memory of words.

    The tokenizer drops white space and merges letters only inside a word, so
    a text's ids are those of its words.  Latin-1 texts are lower-cased and cut
    into words together, one byte a character, and each different word is
    looked up once.  Texts with other characters or special-token strings are
    encoded whole, by a tokenizer that is loaded when the first of them comes.
    A full memory is emptied, so it doesn't follow the number of texts.
    """

    _SPACE, _LETTER, _NUMBER, _OTHER = range(4)
    _KINDS = np.full(256, _OTHER, dtype=np.uint8)
    _KINDS[list(b"\t\n\v\f\r \x85\xa0")] = _SPACE
    _KINDS[[*range(ord("a"), ord("z") + 1), *"ªµº".encode("latin-1"), *range(0xDF, 0xF7), *range(0xF8, 0x100)]] = _LETTER
    _KINDS[list("0123456789²³¹¼½¾".encode("latin-1"))] = _NUMBER

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.path = path
        end = settings["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(max(settings["model"]["vocab"].values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in settings["model"]["vocab"].items() if token.endswith(end)]] = True
        words_only = [{"type": "WhitespaceSplit"},
                      {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
        settings |= {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": words_only}}
        self.word_tokenizer = Tokenizer.from_str(json.dumps(settings))
        self.forget()

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def forget(self) -> None:
        """Empties the memory: each word's number, and the end of its ids among all ids."""
        self.words: dict[bytes, int] = {}
        self.ends, self.ids = np.zeros(1, dtype=np.int64), np.zeros(0, dtype="<u4")

    def _learn(self, words: list[bytes]) -> None:
        """Encodes new words in one call and cuts the ids where a token ends a word."""
        text = b" ".join(words).decode("latin-1")
        ids = np.array(self.word_tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words)), strict=True))
        self.ends = np.concatenate([self.ends, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])

    def _word_starts(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of one kind of character begin, and which characters are no white space."""
        kinds = self._KINDS[data]
        starts = kinds == self._NUMBER
        starts[0] = True
        starts[1:] |= kinds[1:] != kinds[:-1]
        # 's, 't, 'm, 'd, 're, 've and 'll are words if no other mark stands before them.
        marks = np.flatnonzero(data[:-3] == ord("'"))
        marks = marks[starts[marks]]
        after, then = data[marks + 1], data[marks + 2]
        short = np.isin(after, list(b"stmd"))
        long = np.isin(after, list(b"rv")) & (then == ord("e")) | (after == ord("l")) & (then == ord("l"))
        starts[marks[short | long] + 1] = False
        starts[marks[short] + 2] = True
        starts[marks[long] + 3] = True
        return starts, kinds != self._SPACE

    def _encode_latin(self, texts: list[bytes]) -> list[bytes]:
        # Three spaces at the end let a mark look ahead.
        data = np.frombuffer(b" ".join([*texts, b"  "]) + b" ", dtype=np.uint8)
        starts, filled = self._word_starts(data)
        begins = np.flatnonzero(starts & filled)
        offsets = np.append(np.flatnonzero(starts[filled]), np.count_nonzero(filled)).astype(np.int32)
        split = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data[filled])])
        coded = split.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # far faster than to_pylist
        if len(self.words) > CACHED_WORDS:
            self.forget()
        new = [*filterfalse(self.words.__contains__, words)]
        if new:
            self._learn(new)
        number = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        first = self.ends[number]
        count = self.ends[number + 1] - first
        total = np.append(0, np.cumsum(count))
        ids = self.ids[np.repeat(first - total[:-1], count) + np.arange(total[-1])]
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        cuts = total[np.searchsorted(begins, text_ends)].tolist()
        return [ids[i:j].tobytes() for i, j in zip([0, *cuts], cuts)]

    @staticmethod
    def _latin(text: str) -> bytes | None:
        """The text in lower case with one byte a character, if it can be cut into words."""
        if "<|" in text:
            return None
        try:
            return text.encode("latin-1").decode("latin-1").lower().encode("latin-1")
        except UnicodeEncodeError:
            return None

    def encode_all(self, texts: list[str]) -> list[bytes]:
        latin = [self._latin(text) for text in texts]
        known = iter(self._encode_latin([text for text in latin if text is not None]))
        return [next(known) if own is not None else np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes() for text, own in zip(texts, latin)]


@lru_cache(maxsize=1)
def process_encoder(path: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share."""
    return WordEncoder(path)


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> Iterator[tuple[int, int]]:
    """(length, class) of the pieces that a document of ``tokens`` ids is cut into.

    A remainder stays whole when it nearly fills the slot of its class;
    otherwise the largest reciprocal slot that it fills is cut off first.
    """
    for _ in range(tokens // capacity):
        yield capacity, 1
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        slot = capacity // k
        if slot - rest <= max(EXACT_PIECE, slot // 128):
            yield rest, k
            return
        yield capacity // (k + 1), k + 1
        rest -= capacity // (k + 1)


class Packer:
    """Open bins of one task; ``rows`` gathers finished pieces."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.open: dict[int, list] = {}
        self.rows: list[tuple] = []
        self.bytes = 0

    def _close(self, pieces: list) -> None:
        offset = 0
        for key, start, ids, total in pieces:
            length = len(ids) // 4
            self.rows.append((key, start, length, ids, total, self.next_sequence, offset))
            self.bytes += len(ids)
            offset += length
        self.next_sequence += 1

    def add(self, key, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        for length, k in piece_lengths(total, self.capacity):
            piece = (key, start, ids[4 * start:4 * (start + length)], total)
            start += length
            bin_ = self.open.setdefault(k, [])
            bin_.append(piece)
            if len(bin_) == k:
                self._close(self.open.pop(k))

    def finish(self) -> None:
        """Lays the pieces of open bins end to end and cuts them anew."""
        pieces = [piece for k in sorted(self.open) for piece in self.open[k]]
        self.open = {}
        left = sum(len(piece[2]) // 4 for piece in pieces)
        pieces.reverse()
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            taken = []
            while room:
                key, start, ids, total = pieces.pop()
                length = min(room, len(ids) // 4)
                taken.append((key, start, ids[:4 * length], total))
                if 4 * length < len(ids):
                    pieces.append((key, start + length, ids[4 * length:], total))
                room -= length
            self._close(taken)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Packs every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the id column, ``start`` (the document's ids
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit token
    ids), ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.
    Each document's ids end with ``end_id``.  A null or empty text is that one
    id; repeated rows are packed each time; other columns are not read; an
    empty table gives no rows.  Sequence ids are unique but not dense.  ``docs``
    should come from storage, so that a task that is run again packs the same
    rows the same way.
    """
    id_type = docs.schema[id_column].dataType
    schema = T.StructType([
        T.StructField(id_column, id_type), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # the known words hold no cycles, and scanning them takes time
        try:
            yield from pack_task(batches)
        finally:
            gc.enable()
            process_encoder(tokenizer_path).forget()  # the worker may wait long for its next task, or run another job's

    def pack_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, key_type = process_encoder(tokenizer_path), None, None

        def flush() -> pa.RecordBatch:
            columns = list(zip(*packer.rows))
            packer.rows, packer.bytes = [], 0
            kinds = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                              names=schema.names)

        for part in text_slices(batches, "_text", 1 << 20):
            if packer is None:
                packer = Packer(TaskContext.get().partitionId() << TASK_SHIFT, capacity)
                key_type = part.column(0).type
            texts = [text or "" for text in part.column("_text").to_pylist()]
            for key, ids in zip(part.column(0).to_pylist(), encoder.encode_all(texts)):
                packer.add(key, ids + end)
            if packer.bytes > 8 << 20:
                yield flush()
        if packer is not None:
            packer.finish()
            if packer.rows:
                yield flush()

    return docs.select(F.col(id_column), F.col(text_column).alias("_text")).mapInArrow(pack, schema)


def packed_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """The pieces of all documents with a checksum in place of their ids."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(docs, path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs the folder's ``documents`` into 4096-token sequences."""
    return packed_pieces(spark.read.parquet(f"{folder}/documents.parquet"))
