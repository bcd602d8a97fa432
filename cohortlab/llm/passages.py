"""Removing passages that occur elsewhere, located by automata of the recurring ones.

Documents are dealt into shards. Three passes run over the same shuffled shards:

1. Every window of words picks the phrase in it with the smallest hash. Equal windows pick equal phrases, so a repeated
   window always holds a phrase that was picked twice.
2. Windows around such phrases are counted over all shards. Those found twice or more confirm a recurring passage.
3. Each shard compiles its confirmed passages into an Aho-Corasick automaton, word for word, and streams its documents
   through it. What the automaton finds is removed.

What shards tell each other are distinct 64-bit hashes, so a passage that a third of all documents share is one number
per shard. Nothing but hashes meets outside the shards, and texts are shuffled once.
"""

from __future__ import annotations

import re
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cohortlab.llm.batches import optional

WINDOW = 35
PHRASE = 8
SHARD_BYTES = 4_000_000
_KEYS = "shard int, bucket int, keys binary, often binary"
_KEYS_SCHEMA = pa.schema([("shard", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("often", pa.binary())])
_FACTOR = 0x9E3779B97F4A7C15
_SPACED_WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


class _Shard:
    """The words of some documents, laid end to end."""

    def __init__(self, texts: pa.ChunkedArray, window: int):
        self.window = window
        self.texts = [(text or "").encode() for text in texts.to_pylist()]
        split = [text.split() for text in self.texts]  # on bytes: blank, tab, and line and page ends
        self.words = list(chain.from_iterable(split))
        self.ends = np.cumsum([len(words) for words in split], dtype=np.int64)
        self.hashes = np.fromiter(map(xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        # windows that begin in one document and end in the next are none
        left = np.repeat(self.ends, np.diff(self.ends, prepend=0)) - np.arange(len(self.words))
        self.starts = np.flatnonzero(left >= window)

    def runs(self, size: int) -> np.ndarray:
        """A hash for each run of ``size`` words: differences of one running sum of weighted word hashes."""
        n = len(self.hashes)
        up = np.cumprod(np.full(n, _FACTOR, np.uint64))
        down = np.cumprod(np.full(n, pow(_FACTOR, -1, 1 << 64), np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * up)])
        runs = (sums[size:] - sums[:-size]) * down[: n - size + 1]
        runs ^= runs >> np.uint64(32)
        runs *= np.uint64(0xD6E8FEB86659FD93)
        return runs ^ (runs >> np.uint64(32))

    def picks(self, phrases: np.ndarray) -> np.ndarray:
        """For each window the place of its phrase with the smallest hash, the first of equals."""
        choices = np.lib.stride_tricks.sliding_window_view(phrases, self.window - PHRASE + 1)
        return self.starts + choices.argmin(axis=1)[self.starts]

    def locate(self, repeated: np.ndarray) -> np.ndarray:
        """Which words lie in a recurring passage, given where recurring windows begin.

        The windows only tell which passages to look for. An automaton over the shard's passages, word for word, then
        reads all documents, and its matches decide. Overlapping windows form one passage, so the passages of a
        document never touch, and the longest match at each place is a whole one.
        """
        edges = np.zeros(len(self.words) + 1, np.int64)
        edges[repeated] += 1
        np.subtract.at(edges, repeated + self.window, 1)
        confirmed = (np.cumsum(edges[:-1]) > 0).astype(np.int8)
        numbers: dict[bytes, int] = {}
        line = [numbers.setdefault(word, len(numbers) + 1) for word in self.words]
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
        spans = list(pairwise([0, *self.ends.tolist()]))
        for start, end in spans:
            turns = np.flatnonzero(np.diff(confirmed[start:end], prepend=0, append=0)) + start
            for first, stop in turns.reshape(-1, 2).tolist():
                automaton.add_word(tuple(line[first:stop]))
        automaton.make_automaton()
        found = np.zeros(len(line), bool)
        for start, end in spans:
            for last, length in automaton.iter_long(tuple(line[start:end])) if len(automaton) else ():
                found[start + last + 1 - length : start + last + 1] = True
        return found


def _held(keys: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(keys["keys"].to_pylist()), np.uint64))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _tell(shard: int, hashes: np.ndarray, buckets: int) -> pa.Table:
    """The shard's distinct hashes by bucket, each with whether the shard has it more than once."""
    keys, counts = np.unique(hashes, return_counts=True)
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    keys, often, bucket = keys[order], counts[order] > 1, bucket[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(keys)], strict=False))
    return pa.table(
        [[shard] * len(spans), bucket[starts], [keys[a:b].tobytes() for a, b in spans], [often[a:b].tobytes() for a, b in spans]],
        schema=_KEYS_SCHEMA,
    )


def _recurring(told: DataFrame) -> DataFrame:
    """Tell each shard which of its hashes occur twice or more in the whole corpus."""

    def count(rows: pa.Table) -> pa.Table:
        held = [np.frombuffer(keys, np.uint64) for keys in rows["keys"].to_pylist()]
        often = np.frombuffer(b"".join(rows["often"].to_pylist()), bool)
        every = np.concatenate(held)
        keys, counts = np.unique(np.concatenate([every, every[often]]), return_counts=True)
        keys = keys[counts > 1]
        kept = [own[_among(own, keys)].tobytes() for own in held]
        return pa.table([rows["shard"], kept], schema=pa.schema([("shard", pa.int32()), ("keys", pa.binary())]))

    return told.groupBy("bucket").applyInArrow(count, "shard int, keys binary").where("length(keys) > 0")


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", carry: tuple[str, ...] = (), window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in ``window`` consecutive words which also start anywhere else.

    Elsewhere is any other place of any document, the same one included; all windows are judged on the input, so no
    copy of a repeated passage stays. Words are runs of other characters than blank, tab, and line and page ends.
    Returns one row per input row: the id, ``carry``, the text without the removed words (the white space between the
    others stays as it was; null stays null), n_words and n_removed.
    """
    if window <= PHRASE:
        raise ValueError(f"a window needs more than {PHRASE} words")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = -(-size // SHARD_BYTES) or 1
    named = [id_column, *carry, text]
    dealt = docs.select(*named, F.pmod(F.xxhash64(id_column, text), F.lit(shards)).cast("int").alias("_shard"))
    grouped = dealt.groupBy("_shard")

    def pick_phrases(rows: pa.Table) -> pa.Table:
        shard = _Shard(rows[text], window)
        if not len(shard.starts):
            return _KEYS_SCHEMA.empty_table()
        phrases = shard.runs(PHRASE)
        return _tell(rows["_shard"][0].as_py(), phrases[np.unique(shard.picks(phrases))], shards)

    def count_windows(rows: pa.Table, recurring: pa.Table) -> pa.Table:
        if not len(rows) or not len(recurring):
            return _KEYS_SCHEMA.empty_table()
        shard = _Shard(rows[text], window)
        phrases = shard.runs(PHRASE)
        picks = shard.picks(phrases)
        places = np.unique(picks)
        places = places[_among(phrases[places], _held(recurring))]
        return _tell(rows["_shard"][0].as_py(), shard.runs(window)[shard.starts[np.isin(picks, places)]], shards)

    fields = {field.name: field.dataType.simpleString() for field in dealt.schema}
    columns = ", ".join(f"`{name}` {fields[name]}" for name in named) + ", n_words long, n_removed long"

    def remove(rows: pa.Table, recurring: pa.Table) -> pa.Table:
        shard = _Shard(rows[text], window)
        covered = np.zeros(len(shard.words), bool)
        if len(recurring) and len(shard.starts):
            covered = shard.locate(shard.starts[_among(shard.runs(window)[shard.starts], _held(recurring))])
        kept, removed, start = rows[text].to_pylist(), [], 0
        for row, end in enumerate(shard.ends.tolist()):
            gone = covered[start:end]
            removed.append(int(gone.sum()))
            if removed[-1]:
                words = _SPACED_WORD.findall(shard.texts[row])
                kept[row] = b"".join(word for word, out in zip(words, gone.tolist(), strict=True) if not out).decode()
            start = end
        own = rows.select(named).set_column(len(named) - 1, text, pa.array(kept, rows.schema.field(text).type))
        own = own.cast(pa.schema([(field.name, optional(field.type)) for field in own.schema]))
        return own.append_column("n_words", pa.array(np.diff(shard.ends, prepend=0))).append_column("n_removed", pa.array(removed, pa.int64()))

    phrases = _recurring(grouped.applyInArrow(pick_phrases, _KEYS))
    windows = _recurring(grouped.cogroup(phrases.groupBy("shard")).applyInArrow(count_windows, _KEYS))
    return grouped.cogroup(windows.groupBy("shard")).applyInArrow(remove, columns)
