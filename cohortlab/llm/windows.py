"""Packing by laying all documents end to end and cutting the line into windows of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.batches import record_batch, text_slices
from cohortlab.llm.packing import SEPARATOR, encoder
from cohortlab.llm.storage import saved

CAPACITY = 1024


def _tokenised(docs: DataFrame, folder: str, id_column: str, text: str) -> DataFrame:
    """First pass: each document's ids, its task, and how many ids of that task come before it."""
    narrow = docs.select(id_column, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, before = encoder(folder), TaskContext.get().partitionId(), 0
        for part in text_slices(batches, text, 1_000_000):
            ids = [np.array([*encode(value or ""), SEPARATOR], "<u4") for value in part.column(1).to_pylist()]
            sizes = np.array([len(own) for own in ids])
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            # two bytes hold most ids; texts with larger ones are stored in four
            stored = [own.astype("<u2").tobytes() if own.max() < 1 << 16 else own.tobytes() for own in ids]
            schema = pa.schema([(id_column, part.schema[0].type), *((c, pa.int64()) for c in ("task", "before", "doc_tokens")), ("stored", pa.binary())])
            yield record_batch(schema, [part.column(0), [task] * len(ids), starts, sizes, stored])

    id_type = narrow.schema[0].dataType.simpleString()
    return narrow.mapInArrow(run, f"`{id_column}` {id_type}, task long, before long, doc_tokens long, stored binary")


def window_ends(total: int, capacity: int) -> np.ndarray:
    """Where the last, incomplete window of a line of ``total`` ids is cut so that every part is a power of two long."""
    rest = total % capacity
    parts = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return total - rest + np.cumsum(parts, dtype=np.int64)


def concatenate_and_cut(docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id", text: str = "text", capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Lay the ids of all documents end to end and cut them every ``capacity`` ids.

    A document is its ids and one separator; a null or empty text has the separator alone. What is left at the end is cut
    into sequences whose lengths are powers of two, so no sequence needs padding. Returns one row per piece: the id, start
    (ids of the document before the piece), length, ids_crc32 over the ids as little-endian 32-bit numbers, doc_tokens,
    sequence_id from 0, offset in it, and with ``with_ids`` the ids. Repeated rows are packed as often as they occur; an
    empty table gives no rows.

    The first pass stores ids with their places within their task. Prefix sums over the tasks' totals then say where each
    task begins, so the second pass cuts every document by itself, without a shuffle. ``tokenizer_dir`` holds the
    vocabulary files and defaults to the environment variable TOKENIZER_DIR.
    """
    line = saved(_tokenised(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], id_column, text), "token-line")
    totals = line.groupBy("task").agg(F.sum("doc_tokens").alias("tokens")).orderBy("task").toArrow()  # a row per task
    tasks, sizes = totals.column("task").to_numpy(), totals.column("tokens").to_numpy()
    total = int(sizes.sum())
    begins = dict(zip(tasks.tolist(), (np.cumsum(sizes) - sizes).tolist(), strict=True))
    whole, ends = total // capacity, window_ends(total, capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "stored", 1_000_000):
            owners, rows = [], []
            columns = [part.column(c).to_pylist() for c in ("task", "before", "doc_tokens", "stored")]
            for row, (task, before, size, stored) in enumerate(zip(*columns, strict=True)):
                ids = np.frombuffer(stored, "<u2" if len(stored) == 2 * size else "<u4").astype("<u4")
                begin = begins[task] + before
                cuts = np.arange(begin // capacity + 1, (begin + size - 1) // capacity + 1) * capacity
                cuts = np.concatenate([[begin], cuts, ends[(ends > begin) & (ends < begin + size)]])
                for start, end in zip(np.unique(cuts).tolist(), [*np.unique(cuts)[1:].tolist(), begin + size], strict=True):
                    number, offset = divmod(start, capacity)
                    if number == whole:
                        last = int(np.searchsorted(ends, start, "right"))
                        number, offset = whole + last, start - (int(ends[last - 1]) if last else whole * capacity)
                    own = ids[start - begin : end - begin]
                    rows.append((start - begin, end - start, zlib.crc32(own.tobytes()), size, number, offset, *([own] if with_ids else [])))
                    owners.append(row)
            names = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
            schema = pa.schema([(id_column, part.schema[0].type), *((c, pa.int64()) for c in names), *([("ids", pa.list_(pa.int32()))] if with_ids else [])])
            yield record_batch(schema, [part.column(0).take(pa.array(owners)), *map(list, zip(*rows, strict=True))])

    columns = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    return line.mapInArrow(run, f"`{id_column}` {line.schema[0].dataType.simpleString()}, {columns}")


def joined_windows(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Whole sequences from pieces with ids: sequence_id and ids, in order.

    Nearly all windows have their pieces in one task, which joins them on the spot. Those that go on in another task stay
    in pieces, as boundary records; only these few are shuffled.
    """
    schema = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started: dict[int, list[tuple[int, list[int]]]] = {}
        for batch in batches:
            full = []
            for number, offset, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                started.setdefault(number, []).append((offset, ids))
                if sum(len(own) for _, own in started[number]) == capacity:
                    full.append((number, 0, [token for _, own in sorted(started.pop(number)) for token in own]))
            yield record_batch(schema, list(map(list, zip(*full, strict=True))) or [[]] * 3)
        left = [(number, offset, ids) for number, parts in started.items() for offset, ids in parts]
        yield record_batch(schema, list(map(list, zip(*left, strict=True))) or [[]] * 3)

    parts = saved(pieces.select("sequence_id", "offset", "ids").mapInArrow(run, "sequence_id long, offset long, ids array<int>"), "windows")
    whole = F.size("ids") == capacity
    boundary = parts.where(~whole).groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.where(whole).select("sequence_id", "ids").union(boundary.select("sequence_id", F.flatten("parts.ids")))
