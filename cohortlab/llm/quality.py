"""Quality rules for texts: repetition counts, and compression ratios held to bands by length."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cohortlab.llm.batches import record_batch, text_slices

LEVEL = 3
CHUNK_BYTES = 4096
PHRASE_WORDS = 5
_SYMBOLS = re.compile(r"[#*$%&|<>]")


@dataclass(frozen=True)
class Band:
    """Texts of up to ``up_to`` bytes keep a ratio of original to compressed size in [low, high]."""

    up_to: float
    low: float
    high: float


# Ordinary prose compresses better the longer it is, so each length has its own limits. Below the low limit a text is
# close to random characters; above the high one it repeats itself.
BANDS = (
    Band(200, 0.0, 2.2),
    Band(500, 0.95, 2.3),
    Band(1_000, 1.1, 2.3),
    Band(2_000, 1.2, 2.35),
    Band(4_096, 1.3, 2.5),
    Band(10_000, 1.3, 2.6),
    Band(40_000, 1.3, 2.9),
    Band(float("inf"), 1.3, 3.5),
)
CHUNK_BAND = Band(CHUNK_BYTES, 1.2, 2.8)
# Scripts of two or three bytes a letter repeat their lead bytes, so their prose compresses better, or worse where each
# character is a word. Both limits move apart by this share for every further byte that a text's characters take on average.
WIDER_PER_BYTE = 0.25
BAD_CHUNK_SHARE = 0.3  # a text goes when more than this share of its chunks is out of the chunk band


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word phrase found twice or more, first finds included."""
    phrases = list(zip(*(words[i:] for i in range(PHRASE_WORDS)), strict=False))
    if len(set(phrases)) == len(phrases):
        return 0
    counts = Counter(phrases)
    total, covered = 0, 0
    for start, phrase in enumerate(phrases):
        if counts[phrase] > 1:
            total += start + PHRASE_WORDS - max(start, covered)
            covered = start + PHRASE_WORDS
    return total


def repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines))


class Ratios:
    """Compression ratios of a whole text and of its fixed chunks."""

    def __init__(self):
        self.squeeze = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_checksum=False).compress

    def ratio(self, data: bytes) -> float:
        return len(data) / len(self.squeeze(data)) if data else 0.0

    def verdict(self, data: bytes, n_chars: int) -> tuple[float, float, bool]:
        """Ratio of the whole, share of chunks out of their band, and whether the text keeps to its limits.

        A last chunk of less than half the size counts with the whole text only.
        """
        whole = self.ratio(data)
        wider = 1 + WIDER_PER_BYTE * (len(data) / max(1, n_chars) - 1)
        band = next(band for band in BANDS if len(data) <= band.up_to)
        chunks = [data[i : i + CHUNK_BYTES] for i in range(0, max(1, len(data) - CHUNK_BYTES // 2), CHUNK_BYTES)] if len(data) > CHUNK_BYTES else []
        bad = sum(not CHUNK_BAND.low / wider <= self.ratio(chunk) <= CHUNK_BAND.high * wider for chunk in chunks) / max(1, len(chunks))
        return whole, bad, band.low / wider <= whole <= band.high * wider and bad <= BAD_CHUNK_SHARE


MEASURES = [
    ("n_words", pa.int64()),
    ("word_chars", pa.int64()),
    ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()),
    ("base_failed", pa.bool_()),
    ("kept", pa.bool_()),
    ("ratio", pa.float64()),
    ("bad_chunk_share", pa.float64()),
]
_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, ratio double, bad_chunk_share double"


def measure(text: str, ratios: Ratios) -> tuple:
    """The measures of one text. Words are runs of other characters than blank, tab, and line and page ends."""
    data = text.encode()
    words = data.split()  # on bytes, exactly these six characters separate words
    n_words = len(words)
    repeats = repeated_words(words)
    failed = n_words < 10 or 100 * repeats > 20 * n_words
    whole, bad, fits = ratios.verdict(data, len(text))
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    symbols = len(_SYMBOLS.findall(text))
    return n_words, len(text) - blanks, symbols, repeated_lines(data), repeats, failed, fits and not failed, whole, bad


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Measure every whole text: id and measures, one row per input row, with the verdict in ``kept``.

    Texts of under ten words, or with over a fifth of their words in repeated phrases, fail at once. The others are
    kept when their compression ratio lies in the band of their length and script and few of their chunks leave the chunk band.
    A null or empty text has no words and is not kept. ``carry`` names further columns to hand through.
    """
    narrow = docs.select(id_column, text, *(c for c in carry or [] if c not in (id_column, text)))
    held = [field for field in narrow.schema if field.name != text or text in (carry or [])]
    if clash := {field.name for field in held} & {name for name, _ in MEASURES}:
        raise ValueError(f"carried columns have the names of measures: {sorted(clash)}")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = Ratios()
        for part in text_slices(batches, text):
            rows = [measure(x or "", ratios) for x in part.column(text).to_pylist()]
            kept = [part.schema.field(field.name) for field in held]
            schema = pa.schema([*kept, *MEASURES])
            yield record_batch(schema, [*(part.column(field.name) for field in kept), *map(list, zip(*rows, strict=True))])

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in held)
    return narrow.mapInArrow(judge, f"{columns}, {_COLUMNS}")
