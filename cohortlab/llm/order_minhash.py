"""Near-duplicate documents by order MinHash: sketches that keep the order of sampled phrases, then alignment.

A phrase is five consecutive words, labelled with how often it has occurred before, so that every phrase of a text is
distinct. Each sketch value takes the phrases with the smallest hashes and puts them back into text order. Texts agree
on a value only if they share all these phrases in the same order, so the sketches answer to edits, not to shared words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cohortlab.llm.batches import record_batch, text_slices
from cohortlab.llm.storage import saved

PHRASE_WORDS = 5
SIMILARITY = 0.8
# Phrases per sketch value, by the fewest phrases of the shorter text of a pair. Two texts with fewer than 4 are equal or
# less alike than 0.8.
SAMPLED = {4: 4, 19: 7, 118: 8}
VALUES = 40  # sketch values per number of phrases: two texts of similarity 0.8 agree on none with a chance below 0.001
FIRST_VALUES = 5  # sketch values by which texts meet before there are classes
BLOCK = 256  # texts of a crowded bucket that are compared with as many others at once
OUTLINE_BITS = 1 << 15
FILTER_BITS = 1 << 26  # 8 MB when packed
_WORD = re.compile(r"\w+")
_SEEDS = np.random.default_rng(2).integers(0, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
_STRIDE = 1 << 16


def labelled_phrases(text: str | None) -> np.ndarray:
    """Hashes of a text's phrases in text order, all distinct. Words are lower-cased runs of letters and digits.

    A text of fewer than five words is one phrase; one without words has none.
    """
    words = _WORD.findall((text or "").lower())
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(PHRASE_WORDS, len(words))
    phrases = np.zeros(len(words) - size + 1, np.uint64)
    for step in range(size):
        phrases = (phrases ^ hashes[step : step + len(phrases)]) * np.uint64(0x9E3779B97F4A7C15)
        phrases ^= phrases >> np.uint64(31)
    order = np.argsort(phrases, kind="stable")
    ordered = phrases[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    if not first.all():
        place = np.arange(len(ordered))
        earlier = place - np.maximum.accumulate(np.where(first, place, 0))
        phrases[order] = (ordered + earlier.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) * np.uint64(0x9E3779B97F4A7C15)
    return phrases


def sketch(phrases: np.ndarray) -> np.ndarray:
    """The sketch values of a text; none if it has too few phrases to be like any other text.

    A text near a limit of ``SAMPLED`` has values of both kinds, as the texts like it may lie on either side.
    """
    shortest = int(SIMILARITY * len(phrases))
    sizes = {max((size for least, size in SAMPLED.items() if least <= count), default=0) for count in (shortest, len(phrases))} - {0}
    return np.concatenate([np.zeros(0, np.int64), *[_sketch_values(phrases, size) for size in sorted(sizes)]])


def _sketch_values(phrases: np.ndarray, sampled: int) -> np.ndarray:
    best = np.arange(len(phrases))[None, :].repeat(VALUES, 0) if len(phrases) <= sampled else None
    for start in range(0, len(phrases), _STRIDE) if best is None else ():
        # long texts go in stretches, each with the best of those before
        places = np.arange(start, min(start + _STRIDE, len(phrases)))
        ranks = phrases[places] * _SEEDS[:, None]
        places = np.broadcast_to(places, ranks.shape)
        if start:
            ranks, places = np.hstack([ranks, phrases[best] * _SEEDS[:, None]]), np.hstack([places, best])
        if ranks.shape[1] > sampled:
            places = np.take_along_axis(places, np.argpartition(ranks, sampled, axis=1)[:, :sampled], axis=1)
        best = places
    values = np.arange(VALUES, dtype=np.uint64)
    for column in np.sort(best, axis=1).T:
        values = (values ^ phrases[column]) * np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
    return values.view(np.int64)


def similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Share of phrases that a banded alignment of two texts matches, of all their phrases.

    As phrases are distinct within a text, the best alignment is the longest rising run of matched places. Texts of
    similarity 0.8 can't be shifted against each other by more than a fifth of their joint phrases, which is the band.
    """
    order = np.argsort(other)
    at = order[np.minimum(np.searchsorted(other, one, sorter=order), len(other) - 1)]
    here = np.flatnonzero(other[at] == one)
    there = at[here]
    there = there[np.abs(there - here) <= (1 - SIMILARITY) * (len(one) + len(other))]
    matched = len(there)
    total = len(one) + len(other)
    if matched >= SIMILARITY * (total - matched) and (np.diff(there) < 0).any():
        ends: list[int] = []
        for place in there.tolist():
            spot = bisect_left(ends, place)
            ends[spot : spot + 1] = [place]
        matched = len(ends)
    return matched / (total - matched)


def outline(phrases: np.ndarray) -> np.ndarray:
    """Whether an odd or an even number of a text's phrases falls on each bit, with about a bit per phrase.

    Each phrase that only one of two texts has changes one bit, so outlines differ in no more bits than texts in phrases.
    """
    bits = min(max(64, 1 << (len(phrases) - 1).bit_length()), OUTLINE_BITS)
    places = (phrases & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(bool), bitorder="little").view(np.uint64)


def _halved(own: np.ndarray) -> np.ndarray:
    """An outline with half as many bits."""
    if len(own) > 1:
        return own[: len(own) // 2] ^ own[len(own) // 2 :]
    return own


def possible_pairs(sizes: np.ndarray, outlines: list[np.ndarray], classes: np.ndarray, sides: np.ndarray, nearest: bool) -> Iterator[tuple[int, int]]:
    """Places of the pairs from different classes that may be similar enough, by their numbers of phrases and outlines.

    No pair of similarity 0.8 is left out, except that ``nearest`` takes only the closest pair of any two classes. If
    there are two ``sides``, pairs have a text of each.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, classes, sides = sizes[order], classes[order], sides[order]
    outlines = [outlines[place] for place in order]
    lengths = np.array([len(own) for own in outlines])
    across = len(np.unique(sides)) > 1
    apart = (1 - SIMILARITY) / (1 + SIMILARITY)
    closest: dict[tuple[int, int], tuple[int, int, int]] = {}
    for length in np.unique(lengths):
        start, stop = np.searchsorted(lengths, length), np.searchsorted(lengths, 2 * length, "right")
        table = np.stack([own if len(own) == length else _halved(own) for own in outlines[start:stop]])
        for one in range(start, np.searchsorted(lengths, length, "right")):
            end = min(stop, np.searchsorted(sizes, sizes[one] / SIMILARITY + 1, "right"))
            others = one + 1 + np.flatnonzero((classes[one + 1 : end] != classes[one]) & ((sides[one + 1 : end] != sides[one]) | (not across)))
            differ = np.bitwise_count(table[others - start] ^ table[one - start]).sum(axis=1, dtype=np.int64)
            near = differ <= apart * (sizes[one] + sizes[others]) + 1e-6
            for other, bits in zip(others[near].tolist(), differ[near].tolist(), strict=True):
                if not nearest:
                    yield int(order[one]), int(order[other])
                    continue
                both = (min(classes[one], classes[other]), max(classes[one], classes[other]))
                closest[both] = min(closest.get(both, (bits, one, other)), (bits, one, other))
    for _, one, other in closest.values():
        yield int(order[one]), int(order[other])


def _sketch_texts(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Each row's id, a key that copies share (null without words), and its sketch values."""
    schema = pa.schema([("id", pa.int64()), ("key", pa.binary()), ("sketch", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            phrases = [labelled_phrases(value) for value in part.column("text").to_pylist()]
            keys = [xxh3_128_digest(own.tobytes()) if len(own) else None for own in phrases]
            yield record_batch(schema, [part.column("id"), keys, [sketch(own) if len(own) else [] for own in phrases]])

    narrow = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, "id long, key binary, sketch array<long>")


def _phrases_of(docs: DataFrame, ids: DataFrame, id_column: str, text: str) -> DataFrame:
    """The phrase hashes of the documents in ``ids``, their number and their outline.

    A bitmap of hashed ids, of a fixed size, goes to all tasks. What it lets through is joined with ``ids``, so texts
    themselves are never shuffled.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    number, position = F.bitmap_bucket_number(slot + 1), F.bitmap_bit_position(slot + 1)
    maps = ids.select(number.alias("number"), position.alias("position")).groupBy("number").agg(F.bitmap_construct_agg("position").alias("map"))
    wanted = np.zeros(FILTER_BITS, bool)
    for number, bits in maps.collect():
        part = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        wanted[(number - 1) * len(part) : number * len(part)] = part
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))
    schema = pa.schema([("id", pa.int64()), ("phrases", pa.binary()), ("size", pa.int64()), ("outline", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_through = np.unpackbits(shared.value).astype(bool)
        for part in text_slices(batches, "text"):
            part = part.filter(pa.array(let_through[part.column("slot").to_numpy()]))
            phrases = [labelled_phrases(value) for value in part.column("text").to_pylist()]
            yield record_batch(schema, [part.column("id"), [own.tobytes() for own in phrases], [len(own) for own in phrases], [outline(own).tobytes() for own in phrases]])

    narrow = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).withColumn("slot", slot)
    return narrow.mapInArrow(run, "id long, phrases binary, size long, outline binary").join(ids, "id", "left_semi")


def _aligned(pairs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The pairs (id, pivot) whose texts are similar enough."""
    schema = pa.schema([("id", pa.int64()), ("pivot", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (batch.column(name).to_pylist() for name in ("phrases", "pivot_phrases"))
            alike = [similarity(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) >= SIMILARITY for a, b in zip(one, other, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("pivot")], schema=schema).filter(pa.array(alike, pa.bool_()))

    both = pairs.join(phrases.select("id", "phrases"), "id").join(phrases.select(F.col("id").alias("pivot"), F.col("phrases").alias("pivot_phrases")), "pivot")
    return both.select("id", "pivot", "phrases", "pivot_phrases").mapInArrow(run, "id long, pivot long")


def meeting_groups(members: DataFrame) -> DataFrame:
    """Groups in which any two texts of a bucket meet that are in different classes and close enough in length.

    ``members`` has bucket, id, class and size (number of phrases). A crowded bucket is dealt into cells of about ``BLOCK``
    texts, by length and by whether they are of its largest class. Each group, named by bucket, ``one`` and ``other``, has
    one cell or the two ``side``s of a pair of cells. Cells that can't have a similar pair do not meet: those two steps of
    length apart, and those of the largest class among themselves.
    """
    classes = members.groupBy("bucket", "class").agg(F.count("*").alias("n"))
    mixed = classes.groupBy("bucket").agg(F.sum("n").alias("texts"), F.count("*").alias("classes"), F.max_by("class", F.struct("n", "class")).alias("largest"))
    members = members.join(mixed.where("classes > 1").drop("classes"), "bucket")
    crowded = F.col("texts") > BLOCK
    # a step is slightly more than the ratio of lengths that similar texts can have
    step = F.when(crowded, F.floor(F.log("size") / float(np.log(1.01 / SIMILARITY)))).otherwise(0)
    placed = members.select("bucket", "id", "class", step.alias("step"), (crowded & (F.col("class") == F.col("largest"))).alias("main"))
    placed = saved(placed, "placed")
    cells = placed.groupBy("bucket", "step", "main").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    placed = placed.join(cells, ["bucket", "step", "main"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    cells = cells.select("bucket", "step", "main", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    cell = F.struct("step", "main", "part")
    pairs = cells.select("bucket", cell.alias("one")).join(cells.select("bucket", cell.alias("other")), "bucket")
    pairs = pairs.where("one <= other AND other.step - one.step <= 1 AND NOT (one.main AND other.main)")
    sides = F.array(F.struct(F.col("one").alias("cell"), F.lit(0).alias("side")), F.struct(F.col("other").alias("cell"), F.lit(1).alias("side")))
    groups = pairs.select("bucket", "one", "other", F.inline(F.slice(sides, 1, F.when(F.col("one") == F.col("other"), 1).otherwise(2))))
    return placed.select("bucket", "id", "class", cell.alias("cell")).join(groups, ["bucket", "cell"]).drop("cell")


def merged_buckets(members: DataFrame) -> DataFrame:
    """The members (bucket, id, class) with buckets around the same class made one, where this saves comparisons.

    Texts that agree on one sketch value mostly agree on others too, so a large class and what surrounds it fill many
    buckets with the same texts. Merged, any two of them meet once. Texts that shared a bucket still share one, unless all
    texts of that bucket are of one class.
    """
    classes = members.groupBy("bucket", "class").agg(F.count("*").alias("n"))
    buckets = classes.groupBy("bucket").agg(F.sum("n").alias("texts"), F.max("n").alias("inside"), F.max_by("class", F.struct("n", "class")).alias("around"))
    buckets = saved(buckets.where("inside < texts"), "buckets-around")
    apart = buckets.groupBy("around").agg(F.sum(F.col("texts") * (F.col("texts") - F.col("inside"))).alias("apart"), F.min("bucket").alias("joint"))
    placed = saved(members.join(buckets.select("bucket", "around"), "bucket"), "members-around")
    joined = saved(placed.select("around", "id", "class").distinct(), "joined")
    counts = joined.groupBy("around").agg(F.count("*").alias("texts"), F.count_if(F.col("class") != F.col("around")).alias("outside"))
    merged = saved(counts.join(apart, "around").where("texts * outside < apart").select("around", "joint"), "merged")
    alone = placed.join(merged, "around", "left_anti").select("bucket", "id", "class")
    return alone.union(joined.join(merged, "around").select(F.col("joint").alias("bucket"), "id", "class"))


def _pairs_left(groups: DataFrame, phrases: DataFrame, nearest: bool) -> DataFrame:
    """Pairs (id, pivot) of texts that meet in a group, are in different classes and may be similar enough."""
    schema = pa.schema([("id", pa.int64()), ("pivot", pa.int64())])

    def run(group: pa.Table) -> pa.Table:
        sizes, classes, sides, ids = (group.column(name).to_numpy() for name in ("size", "class", "side", "id"))
        outlines = [np.frombuffer(own, np.uint64) for own in group.column("outline").to_pylist()]
        pairs = [sorted((ids[one], ids[other])) for one, other in possible_pairs(sizes, outlines, classes, sides, nearest)]
        return pa.table([[pair[1] for pair in pairs], [pair[0] for pair in pairs]], schema=schema)

    outlined = groups.join(phrases.select("id", "size", "outline"), "id")
    return outlined.groupBy("bucket", "one", "other").applyInArrow(run, "id long, pivot long").distinct()


def join_classes(classes: DataFrame | None, links: DataFrame) -> DataFrame | None:
    """Classes (id, class) after those that ``links`` connect have become one, named after the smallest id.

    Ids that are not listed are classes of their own. Whole classes move at once, so links from earlier calls need not
    be looked at again. In each round every class joins the smallest one that it is linked to. All steps are joins and
    aggregates on narrow rows.
    """
    while True:
        ends = links
        for end in ("id", "pivot"):
            if classes:
                ends = ends.join(classes.select(F.col("id").alias(end), F.col("class").alias(f"{end}_class")), end, "left")
            else:
                ends = ends.withColumn(f"{end}_class", F.col(end))
        one, other = (F.coalesce(f"{end}_class", end) for end in ("id", "pivot"))
        moves = ends.where(one != other).groupBy(F.greatest(one, other).alias("class")).agg(F.min(F.least(one, other)).alias("to"))
        moves = saved(moves, "moves")
        if moves.isEmpty():
            return classes
        above = moves.select(F.col("class").alias("to"), F.col("to").alias("above"))
        moves = moves.join(above, "to", "left").select("class", F.coalesce("above", "to").alias("to"))
        if classes:
            moved = classes.join(moves, "class", "left").select("id", F.coalesce("to", "class").alias("class"))
            fresh = moves.join(classes.select(F.col("id").alias("class")), "class", "left_anti")
            classes = moved.union(fresh.select("class", "to"))
        else:
            classes = moves.select(F.col("class").alias("id"), F.col("to").alias("class"))
        classes = saved(classes, "classes")


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Group near-duplicate documents: the id and ``class_id``, the smallest id of its class, one row per input row.

    Documents are alike when an alignment matches at least ``SIMILARITY`` of their five-word phrases; a class holds all
    that are linked through alike documents. Texts that differ in case or punctuation only are copies. Texts without a
    word, null ones included, are classes of their own. Ids must be whole numbers; rows without an id are left out.

    Copies are merged first, so sketches are compared between different texts only. Texts that agree on a sketch value
    form a bucket. First, each text is aligned with the most central one that it meets by a few of its values, which agrees
    with most other texts; this joins most of what belongs together. In buckets that still have several classes, all texts of
    different classes are then held against each other by their outlines, and aligned if these allow it: first the closest
    texts of any two classes, then all that are left. Buckets that hold much the same texts are merged for this.
    """
    rows = saved(_sketch_texts(docs.where(F.col(id_column).isNotNull()), id_column, text), "sketches")
    texts = saved(rows.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("first"), F.first("sketch").alias("sketch")), "texts")
    sketched = texts.where(F.size("sketch") > 0).select(F.col("first").alias("id"), "sketch")
    classes = None

    def with_classes(frame: DataFrame) -> DataFrame:
        if not classes:
            return frame.withColumn("class", F.col("id"))
        return frame.join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))

    few = sketched.select("id", F.posexplode("sketch").alias("place", "bucket")).where(F.col("place") % VALUES < FIRST_VALUES)
    shared = few.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    few = saved(few.join(shared, "bucket").select("id", "bucket", "size"), "first-buckets")
    few = few.join(few.groupBy("id").agg(F.sum("size").alias("agreed")), "id")
    central = few.groupBy("bucket").agg(F.max(F.struct("agreed", -F.col("id"))).alias("central")).select("bucket", "central.agreed", (-F.col("central.col2")).alias("pivot"))
    met = few.drop("agreed").join(central, "bucket").groupBy("id").agg(F.max_by("pivot", F.struct("agreed", -F.col("pivot"))).alias("pivot")).where("id != pivot")
    met = saved(met, "pairs")
    classes = join_classes(classes, saved(_aligned(met, _phrases_of(docs, met.select("id").union(met.select("pivot")).distinct(), id_column, text)), "links"))

    held = saved(with_classes(sketched).select("id", "class", F.explode("sketch").alias("bucket")), "buckets")
    mixed = held.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("bucket")
    # a text can be in dozens of buckets, so these are merged before anything is looked up for their members
    members = saved(merged_buckets(saved(held.join(mixed, "bucket"), "mixed-buckets")), "members")
    phrases = saved(_phrases_of(docs, members.select("id").distinct(), id_column, text), "phrases")
    for nearest in (True, False):
        groups = meeting_groups(members.join(phrases.select("id", "size"), "id"))
        classes = join_classes(classes, saved(_aligned(_pairs_left(groups, phrases, nearest), phrases), "links"))
        if nearest:
            members = saved(merged_buckets(with_classes(members.drop("class"))), "members")
    named = rows.select("id", "key").join(texts.select("key", "first"), "key", "left")
    if classes:
        named = named.join(classes.select(F.col("id").alias("first"), "class"), "first", "left")
    else:
        named = named.withColumn("class", F.col("first"))
    return named.select(F.col("id").alias(id_column), F.coalesce("class", "first", "id").alias("class_id"))
