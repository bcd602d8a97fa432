"""How far the word use of sources differs, through a K-squared tree over the table of groups and terms.

Most sources use a term not at all. The tree halves groups and terms again and again and keeps a bit for each quarter that
holds a count. Two groups go down it together: where both have an empty quarter, all its terms differ by the same amount and
are priced at once; only terms that one of them uses are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.batches import record_batch
from cohortlab.llm.storage import saved
from cohortlab.llm.words import translation, word_codes

MIN_DOCS = 10
SCALE = 1_000_000_000  # a probability of 1
FLUSH_BYTES = 8_000_000
TILE_GROUPS = 64  # groups of a language whose pairs one task looks at
TILE_TERMS = 1024  # terms in a task, in expectation
_LETTERS = {*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)}
_TABLE = translation(bytes(sorted(set(range(0x80)) - _LETTERS)))


def _term_counts(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """Partial counts of occurrences (n) and of documents (docs) per lang, source and term."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[tuple[str, str], list[bytes]] = {}
        size = 0

        def counts() -> Iterator[pa.RecordBatch]:
            for (own_lang, own_source), texts in waiting.items():
                codes, terms = word_codes(b"\n".join(text.translate(_TABLE) for text in texts))
                n = np.bincount(codes, minlength=len(terms) + 1)[1:]
                used = np.unique(np.cumsum(codes == 0) * (len(terms) + 1) + codes) % (len(terms) + 1)
                in_docs = np.bincount(used, minlength=len(terms) + 1)[1:]
                yield record_batch(schema, [[own_lang] * len(terms), [own_source] * len(terms), terms.cast(pa.string()), n, in_docs])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("lang", "source")]
            for own_lang, own_source, value in zip(*columns, batch.column("text").cast(pa.binary()), strict=True):
                waiting.setdefault((own_lang, own_source), []).append(value.as_py())
                size += len(waiting[own_lang, own_source][-1])
                if size >= FLUSH_BYTES:
                    yield from counts()
                    waiting, size = {}, 0
        yield from counts()

    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in (("lang", lang), ("source", source), ("text", text))])
    return filled.mapInArrow(run, "lang string, source string, term string, n long, docs long")


class KSquaredTree:
    """The cells of a square bit matrix, level by level: which quarters, quarters of quarters and so on hold any."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, depth: int):
        self.depth = depth
        self.levels = []
        for level in range(depth + 1):
            held = np.zeros((1 << level, 1 << level), bool)
            held[rows >> (depth - level), columns >> (depth - level)] = True
            self.levels.append(held)

    def pairs(self, one: range, other: range) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Walk the tree with all pairs of a row in ``one`` and a later row in ``other`` at once.

        Returns how many columns of each pair are empty in both rows, taken from whole empty quarters, and the places
        (row, row, column) of all others. Ranges are cut to the matrix.
        """
        empty = np.zeros((1, 1), np.int64)
        left = right = column = np.zeros(1, np.int64)
        for level in range(1, self.depth + 1):
            halves = np.arange(8)
            left, right, column = ((2 * place[:, None] + (halves >> bit & 1)).reshape(-1) for place, bit in ((left, 2), (right, 1), (column, 0)))
            span = self.depth - level
            wanted = (left <= right) & (left << span < one.stop) & (left + 1 << span > one.start) & (right << span < other.stop) & (right + 1 << span > other.start)
            left, right, column = left[wanted], right[wanted], column[wanted]
            held = self.levels[level][left, column] | self.levels[level][right, column]
            empty = empty.repeat(2, 0).repeat(2, 1)
            np.add.at(empty, (left[~held], right[~held]), 1 << span)
            left, right, column = left[held], right[held], column[held]
        apart = left < right
        return empty, (left[apart], right[apart], column[apart])


def difference(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """(p - q)² / (p + q), rounded down, for whole numbers up to ``SCALE`` + 1."""
    return (one - other) ** 2 // (one + other)


def _tile_divergence(tile_groups: int):
    """Sums of differences between the groups of a tile over its terms.

    ``place`` numbers groups, and ``size`` is the number of terms. Cells without a term hold what a group gives to each term
    that it does not use.
    """
    schema = pa.schema([("lang", pa.string()), ("one", pa.int64()), ("other", pa.int64()), ("value", pa.int64())])

    def run(cells: pa.Table) -> pa.Table:
        terms = cells.column("term").combine_chunks().dictionary_encode()
        place, p = cells.column("place").to_numpy(), cells.column("p").to_numpy()
        column = terms.indices.fill_null(-1).to_numpy(zero_copy_only=False)
        first, second = cells.column("first")[0].as_py(), cells.column("second")[0].as_py()
        names = np.unique(place)
        split = np.searchsorted(names, (first + 1) * tile_groups)
        row = np.searchsorted(names, place)
        unused = np.zeros(len(names), np.int64)
        unused[row[column < 0]] = p[column < 0]
        width = len(terms.dictionary)
        depth = (max(len(names), width) - 1).bit_length()
        values = np.repeat(unused[:, None], width, axis=1)
        row, column, p = row[column >= 0], column[column >= 0], p[column >= 0]
        values[row, column] = p
        one, other = (range(len(names)), range(len(names))) if first == second else (range(split), range(split, len(names)))
        empty, (left, right, column) = KSquaredTree(row, column, depth).pairs(one, other)
        # the tree lacks terms that no group of the tile uses, and has columns that only fill the square up
        missing = cells.column("size")[0].as_py() - (1 << depth)
        lefts, rights = np.meshgrid(*(np.arange(part.start, part.stop) for part in (one, other)), indexing="ij")
        apart = lefts < rights
        lefts, rights = lefts[apart], rights[apart]
        total = np.zeros((len(names), len(names)), np.int64)
        total[lefts, rights] = (empty[lefts, rights] + missing) * difference(unused[lefts], unused[rights])
        inside = (left < one.stop) & (right >= other.start) & (right < other.stop)
        left, right, column = left[inside], right[inside], column[inside]
        np.add.at(total, (left, right), difference(values[left, column], values[right, column]))
        lang = cells.column("lang")[0].as_py()
        return pa.Table.from_batches([record_batch(schema, [[lang] * len(lefts), names[lefts], names[rights], total[lefts, rights]])])

    return run


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = 10, text: str = "text", lang: str = "lang", source: str = "source", tile_groups: int = TILE_GROUPS, tile_terms: int = TILE_TERMS) -> DataFrame:
    """Compare each source's use of terms with that of the other sources of its language, and with the language's.

    Terms are runs of letters, or of characters beyond ASCII, with A-Z in lower case. A language keeps the terms that
    ``min_docs`` of its documents hold. Smoothed shares of terms are scaled to whole numbers, and a difference is
    (p - q)² / (p + q), rounded down. All arithmetic is exact.

    Returns lang, source, part, item, value and rank. In part ``pair``, the items are all other sources of the language,
    and values are sums over all kept terms. In part ``term``, they are the ``top_terms`` terms that the source uses most
    beyond the language. Nulls count as empty strings; sources without a kept term are compared too. An empty table gives
    an empty result.
    """
    counted = _term_counts(docs, text, lang, source).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counted = saved(counted, "term-counts")
    kept = saved(counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    used = saved(counted.drop("docs").join(kept, ["lang", "term"]), "used-terms")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = docs.select(F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.coalesce(F.col(source), F.lit("")).alias("source")).distinct()
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0).withColumn("place", place)
    groups = saved(groups.withColumn("tiles", F.max("place").over(Window.partitionBy("lang")) / tile_groups).withColumn("tiles", F.col("tiles").cast("long")), "groups")

    def share(n: str, total: str) -> str:
        exact = "DECIMAL(20,0)"
        return f"1 + CAST({SCALE} AS DECIMAL(10,0)) * (CAST({n} AS {exact}) + 2) DIV (CAST({total} AS {exact}) + 2 * CAST(terms AS {exact}))"

    cells = used.join(groups, ["lang", "source"]).withColumn("p", F.expr(share("n", "total"))).withColumn("q", F.expr(share("lang_n", "lang_total")))
    blocks = F.ceil(F.col("terms") / tile_terms)
    block = F.pmod(F.xxhash64("term"), blocks)
    sizes = kept.join(langs, "lang").groupBy("lang", block.alias("block")).agg(F.count("*").alias("size"))
    unused = groups.where("terms > 0").withColumn("p", F.expr(share("0", "total"))).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    columns = ["lang", "block", "place", "term", "p", "tiles"]
    table = cells.withColumn("block", block).select(columns).union(unused.withColumn("term", F.lit(None).cast("string")).select(columns))
    tile = F.floor(F.col("place") / tile_groups)
    table = table.withColumn("tile", tile).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), "tiles")))
    table = table.join(sizes, ["lang", "block"]).select("lang", "block", "size", F.least("tile", "with").alias("first"), F.greatest("tile", "with").alias("second"), "place", "term", "p")
    sums = table.groupBy("lang", "block", "first", "second").applyInArrow(_tile_divergence(tile_groups), "lang string, one long, other long, value long")
    sums = saved(sums.groupBy("lang", "one", "other").agg(F.sum("value").alias("value")), "pair-sums")

    both = sums.union(sums.select("lang", F.col("other").alias("one"), F.col("one").alias("other"), "value"))
    own, others = groups.select("lang", "source", F.col("place").alias("one")), groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = own.join(others, "lang").where("one != other").join(both, ["lang", "one", "other"], "left")
    terms = cells.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")).withColumn("rank", F.row_number().over(ranked))
    return pairs.union(terms.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))
