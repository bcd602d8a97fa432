"""Phrases whose words belong together, from exact counts of all word sequences of a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.batches import record_batch
from cohortlab.llm.quotient import Layout, counted, read_filter, write_filter
from cohortlab.llm.storage import saved
from cohortlab.llm.words import translation, word_codes

LONGEST = 4
BLOCK_BYTES = 16_000_000
PART_WORDS = 1_000_000  # words of the largest language whose phrases one task merges, in expectation
ID_BUCKETS = 256
STRETCHES = (4096, 64, 1)  # groups of a language that are ranked on their own, round by round
UNKNOWN_LANGUAGE = "und"
_TABLE = translation(b"\t", b".,;:!?\n\x0b\x0c\r")


def _code_type(words: int) -> str:
    return "<u2" if words < 1 << 16 else "<i4"


def _blocks(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """The corpus as blocks of one language: codes of words, and what the codes stand for with their counts.

    Blocks end between pieces of text, so only a piece without any mark can make one longer than ``BLOCK_BYTES``.
    """
    schema = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("codes", pa.binary()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: dict[str, list[bytes]] = {}
        size = 0

        def blocks() -> Iterator[pa.RecordBatch]:
            nonlocal number
            for name, texts in waiting.items():
                joined = b"\n".join(texts).translate(_TABLE)
                start = 0
                while start < len(joined):
                    end = start + BLOCK_BYTES
                    end = max(joined.rfind(b"\n", start, end), start) if end < len(joined) else len(joined)
                    if end == start:
                        end = joined.find(b"\n", start + 1)
                        end = len(joined) if end < 0 else end
                    codes, words = word_codes(joined[start:end])
                    if len(words):
                        counts = np.bincount(codes, minlength=len(words) + 1)[1:]
                        yield record_batch(schema, [[number], [name], [codes.astype(_code_type(len(words))).tobytes()], [words.to_pylist()], [counts]])
                        number += 1
                    start = end

        for batch in batches:
            for name, value in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
                if value.is_valid:
                    waiting.setdefault(name, []).append(value.as_py())
                    size += len(waiting[name][-1])
                if size >= BLOCK_BYTES:
                    yield from blocks()
                    waiting, size = {}, 0
        yield from blocks()

    narrow = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, "block long, lang string, codes binary, words array<string>, counts array<long>")


def _phrase_filters(id_bits: int, part_bits: int):
    """Counts of a block's phrases of frequent words, as one quotient filter per length and leading bits."""
    schema = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("part", pa.int64()), ("filter", pa.binary())])

    def run(block: pa.Table, dictionary: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        for lang, codes, distinct in zip(*(block.column(c).to_pylist() for c in ("lang", "codes", "distinct")), strict=True):
            ids = np.zeros(distinct + 1, np.uint32)
            ids[dictionary.column("code").to_numpy()] = dictionary.column("id").to_numpy()
            ids = ids[np.frombuffer(codes, _code_type(distinct))]
            whole = ids > 0
            for size in range(2, LONGEST + 1):
                whole = whole[:-1] & (ids[size - 1 :] > 0)
                if not whole.any():
                    break
                layout = Layout(size, id_bits)
                high, low = layout.permuted([ids[place : len(ids) - size + 1 + place][whole] for place in range(size)])
                high, low, counts = counted(high, low, None, layout.low, layout.high)
                bits = min(part_bits, layout.high)
                parts = (high >> np.uint64(layout.high - bits)).astype(np.int64)
                starts = np.flatnonzero(np.diff(parts, prepend=-1))
                for start, end in zip(starts, [*starts[1:], len(parts)], strict=True):
                    own = slice(start, end)
                    rows.append((lang, size, int(parts[start]), write_filter(high[own], low[own], counts[own], layout, bits)))
        return pa.Table.from_batches([record_batch(schema, list(map(list, zip(*rows, strict=True))) or [[]] * len(schema))])

    return run


def _merged(min_count: int, id_bits: int, part_bits: int):
    """Merge the filters of one part over all blocks, and return its frequent phrases as word ids."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.list_(pa.int64())), ("a", pa.int64())])

    def run(group: pa.Table) -> pa.Table:
        lang, size, part = (group.column(c)[0].as_py() for c in ("lang", "size", "part"))
        layout = Layout(size, id_bits)
        filters = [read_filter(data.as_py(), layout, part, min(part_bits, layout.high)) for data in group.column("filter")]
        high, low, counts = counted(*map(np.concatenate, zip(*filters, strict=True)), layout.low, layout.high)
        often = counts >= min_count
        phrases = layout.phrases(high[often], low[often])
        return pa.Table.from_batches([record_batch(schema, [[lang] * len(phrases), list(phrases), counts[often]])])

    return run


def count_phrases(docs: DataFrame, min_count: int = 30, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts per language of all phrases of up to four words that occur ``min_count`` times or more.

    Returns three tables: ``lang, n`` with the number of words; ``lang, id, word, a`` with the frequent words; and
    ``lang, phrase, a``, where a phrase is an array of word ids. Phrases lie within pieces of text between marks and line
    ends. Counts cover all rows, repeated ones included; null texts count as empty and null languages as ``und``.

    Only frequent words can be part of a frequent phrase. So each block of text gets the ids of its own frequent words,
    counts its phrases by itself, and sends counts on, never phrases one by one.
    """
    blocks = saved(_blocks(docs, text, lang), "word-blocks").withColumn("distinct", F.size("words"))
    words = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts"))).select(
        "block", "lang", (F.col("pos") + 1).alias("code"), F.col("col.words").alias("word"), F.col("col.counts").alias("n")
    )
    totals = saved(words.groupBy("lang", "word").agg(F.sum("n").alias("a"), F.sum("n").alias("n")), "word-counts")
    bucket = F.pmod(F.xxhash64("word"), F.lit(ID_BUCKETS))
    place = F.row_number().over(Window.partitionBy("lang", "bucket").orderBy("word")).cast("long")
    frequent = totals.where(F.col("a") >= min_count).withColumn("bucket", bucket)
    frequent = saved(frequent.select("lang", ((place - 1) * ID_BUCKETS + F.col("bucket") + 1).alias("id"), "word", "a"), "frequent-words")

    spans = frequent.groupBy("lang").agg(F.max("id").alias("last"), F.sum("a").alias("words")).agg(F.max("last"), F.max("words"))
    last, most_words = spans.first()
    id_bits, part_bits = int(last or 1).bit_length(), int((most_words or 0) // PART_WORDS).bit_length()
    coded = words.join(frequent.select("lang", "word", "id"), ["lang", "word"]).select(F.col("block").alias("owner"), "code", "id")
    texts = blocks.select("block", "lang", "codes", "distinct")
    filters = texts.groupBy("block").cogroup(coded.groupBy("owner")).applyInArrow(
        _phrase_filters(id_bits, part_bits), "lang string, size int, part long, filter binary"
    )
    phrases = filters.groupBy("lang", "size", "part").applyInArrow(_merged(min_count, id_bits, part_bits), "lang string, phrase array<long>, a long")
    return totals.groupBy("lang").agg(F.sum("n").alias("n")), frequent, saved(phrases, "frequent-phrases")


def _inner_phrases(phrase: str) -> Column:
    """All shorter phrases of two words or more within a phrase."""
    size = F.size(phrase)
    starts = F.sequence(F.lit(1), F.lit(LONGEST - 1))
    lengths = F.sequence(F.lit(2), F.lit(LONGEST - 1))
    inner = F.flatten(F.transform(lengths, lambda n: F.transform(starts, lambda start: F.when((n < size) & (start + n - 1 <= size), F.slice(phrase, start, n)))))
    return F.array_distinct(F.filter(inner, lambda part: part.isNotNull()))


def find_collocations(docs: DataFrame, min_count: int = 30, covered: float = 0.8, most: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``most`` phrases whose words hold together best: lang, rank, phrase, a, l, r, n and score.

    A phrase of two to four words that occurs ``a`` times is cut in two wherever that is possible. Its score is a million
    times 2a / (l + r), rounded down, at the cut where this is lowest (of equal ones, the first), where the parts occur
    ``l`` and ``r`` times. Phrases are dropped if a longer one holds them and occurs ``covered`` times as often or more.
    Equal scores are ordered by ``a``, then by the phrase. An empty table gives an empty result.
    """
    totals, words, phrases = count_phrases(docs, min_count, text, lang)
    longer = phrases.where(F.size("phrase") > 2).select("lang", F.explode(_inner_phrases("phrase")).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("outer"))
    exact = "decimal(20,0)"
    hidden = F.col("outer").cast(exact) * 100 >= F.col("a").cast(exact) * round(100 * covered)
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(hidden, F.lit(False))).drop("outer")

    parts = phrases.union(words.select("lang", F.array("id").alias("phrase"), "a"))
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
    cuts = cuts.withColumn("first", F.slice("phrase", F.lit(1), F.col("k"))).withColumn("rest", F.slice("phrase", F.col("k") + 1, F.size("phrase")))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
    cuts = cuts.withColumn("score", F.expr(f"CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS {exact}) DIV (CAST(l AS {exact}) + CAST(r AS {exact}))"))
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spelled = scored.select("lang", "phrase", "a", "cut", F.posexplode("phrase").alias("place", "id")).join(words.select("lang", "id", "word"), ["lang", "id"])
    spelled = spelled.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.first("cut").alias("cut"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words")
    )
    found = spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for stretches in STRETCHES:
        groups = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(stretches))).orderBy(*order)
        found = found.withColumn("rank", F.row_number().over(groups)).where(F.col("rank") <= most)
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
