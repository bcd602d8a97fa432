"""Packing tokenised documents into sequences of a fixed length, best fit first."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cohortlab.llm.batches import record_batch, text_slices
from cohortlab.llm.storage import saved

CAPACITY = 2048
SEPARATOR = 0  # the id after each document
GROUP_PIECES = 25_000  # pieces that are packed together; each group leaves one sequence part-filled at most
VOCABULARY = "byte_bpe_50k"
SPECIAL = "<|endoftext|>"
LONGEST_BLANK = 10_000  # characters of white space in a row

# How this vocabulary cuts a text before merging: contractions, words, numbers, marks, and blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BLANKS = re.compile(r"\s+")


@lru_cache(maxsize=2)
def encoder(folder: str):
    """Text to token ids, as the vocabulary's JSON file defines them.

    The same vocabulary stored as ranks is read by a library that encodes several times faster; only texts that spell
    out the special token, or hold runs of blanks that its pattern can't take, need the JSON file's own handling.
    """
    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    exact = Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))

    def encode(text: str) -> list[int]:
        if SPECIAL in text or (len(text) > LONGEST_BLANK and max(map(len, _BLANKS.findall(text)), default=0) > LONGEST_BLANK):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def cut_documents(docs: DataFrame, tokenizer_dir: str, id_column: str = "doc_id", text: str = "text", capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise every whole text and cut it into pieces of at most ``capacity`` ids.

    A document is its ids and one ``SEPARATOR``; a null text has the separator alone. Only documents longer than the
    capacity are cut, and only their first piece may be shorter. One row per piece: id, piece from 0, start, length,
    ids_crc32 over the ids as little-endian 32-bit numbers, and with ``with_ids`` the ids.
    """
    narrow = docs.select(id_column, text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir)
        for part in text_slices(batches, text, 1_000_000):
            rows, owners = [], []
            for row, value in enumerate(part.column(1).to_pylist()):
                ids = np.array([*encode(value or ""), SEPARATOR], "<u4")
                first = len(ids) % capacity or capacity
                for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                    own = ids[start : first + piece * capacity]
                    rows.append((piece, start, len(own), zlib.crc32(own.tobytes()), *([own] if with_ids else [])))
                    owners.append(row)
            schema = pa.schema(
                [(id_column, part.schema[0].type), *((c, pa.int64()) for c in ("piece", "start", "length", "ids_crc32"))]
                + [("ids", pa.list_(pa.int32()))] * with_ids
            )
            yield record_batch(schema, [part.column(0).take(pa.array(owners)), *map(list, zip(*rows, strict=True))])

    columns = "piece long, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return narrow.mapInArrow(cut, f"`{id_column}` {narrow.schema[0].dataType.simpleString()}, {columns}")


class OpenBins:
    """Bins by remaining capacity under a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def _change(self, remaining: int, by: int) -> None:
        node = remaining + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that some bin has."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:  # up while a right child
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.counts[node]
        return node - self.leaves

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece where it leaves least room; returns the bin and the offset in it."""
        remaining = self._tightest(length)
        if remaining is None:
            number, remaining = self.opened, self.capacity
            self.opened += 1
        else:
            number = self.bins[remaining].pop()
            self._change(remaining, -1)
        if remaining > length:
            self.bins[remaining - length].append(number)
            self._change(remaining - length, 1)
        return number, self.capacity - remaining


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Best-fit decreasing: add sequence_id and offset to rows that have a length of 1 to ``capacity``.

    Pieces are dealt into groups by a hash of all they have, Spark sorts each group by falling length, and one pass
    fills it; a task holds its open bins only. ``pieces`` should be stored, as it is counted first.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.repartition(groups, *[c for c in pieces.columns if c != "ids"]).sortWithinPartitions("length", ascending=False)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        bins = OpenBins(capacity)
        for batch in batches:
            placed = np.array([bins.place(length) for length in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            columns = [*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "sequence_id", "offset"])

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return dealt.mapInArrow(pack, f"{columns}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id", text: str = "text", capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids: the pieces of ``cut_documents`` with their places.

    ``tokenizer_dir`` holds the vocabulary files and defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_pieces(saved(cut_documents(docs, folder, id_column, text, capacity, with_ids), "pieces"), capacity)
