"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.batches import record_batch, text_slices

UNDETERMINED = "und"
ORDERS = (1, 2, 3)  # lengths of the character n-grams
BUCKETS = 1 << 15
TRAIN_ROWS = 20_000  # labelled texts per language that the model is fitted on, in expectation
MAX_LANGUAGES = 1_000

_LETTER = regex.compile(r"\p{L}")
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities, one row per hashed n-gram and one column per language."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray


def hashed_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of all texts, and where each text's begin.

    Case is folded and every run of other characters than letters counts as
    one blank. The texts are laid end to end, so one numpy pass hashes them
    all; each begins with blanks, so that no n-gram mixes letters of two texts.
    """
    margin = " " * (max(ORDERS) - 1)
    cleaned = [margin + _NOT_LETTERS.sub(" ", text.lower()).strip() for text in texts]
    points = np.frombuffer(("".join(cleaned) + margin).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    size = len(points) - len(margin)
    grams = np.empty((size, len(ORDERS)), np.int32)
    for column, order in enumerate(ORDERS):
        value = np.zeros(size, np.uint64)
        for step in range(order):
            value += points[step : step + size] * _MIX[step]
        value ^= value >> np.uint64(29)
        value *= _MIX[column]
        grams[:, column] = (value >> np.uint64(40)) % np.uint64(BUCKETS)
    starts = np.cumsum([0, *(len(text) for text in cleaned[:-1])])
    return grams.reshape(-1), starts * len(ORDERS)


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", train_rows: int = TRAIN_ROWS) -> LanguageModel:
    """Learn one class per non-null value of ``lang``.

    The fit reads a seeded sample of about ``train_rows`` texts per language, or all where there are fewer. Texts
    without a letter teach nothing. Without any labelled text the model knows no language. Raises ValueError beyond
    ``MAX_LANGUAGES`` classes.
    """
    usable = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row.lang: row["count"] for row in usable.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages are labelled")
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0), np.float32))
    shares = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, train_rows / n))])
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    languages = sorted(sizes)
    place = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BUCKETS), np.int64)
        for part in text_slices(batches, "text"):
            grams, starts = hashed_ngrams(part.column("text").to_pylist())
            classes = np.array([place[name] for name in part.column("lang").to_pylist()])
            owners = np.repeat(classes, np.diff(np.append(starts, len(grams))))
            totals += np.bincount(owners * BUCKETS + grams, minlength=totals.size).reshape(totals.shape)
        rows, buckets = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (rows, buckets, totals[rows, buckets])], names=["class", "bucket", "n"]
        )

    counted = sample.mapInArrow(count, "class long, bucket long, n long").groupBy("class", "bucket").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    counts = np.zeros((BUCKETS, len(languages)))
    counts[found["bucket"].to_numpy(), found["class"].to_numpy()] = found["n"].to_numpy()
    counts += 0.5
    prior = np.array([sizes[name] for name in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every whole text: id, lang_pred and score, one row per input row.

    ``score`` is the posterior probability of the chosen language. A null text or one without a letter is ``und`` with
    score 0, and so is every text if the model knows no language. Ties go to the alphabetically first language. Other
    columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    narrow = docs.select(id_column, text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for part in text_slices(batches, text, 1_000_000):
            texts = [x or "" for x in part.column(1).to_pylist()]
            known = [i for i, x in enumerate(texts) if _LETTER.search(x)]
            names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            if known and fitted.languages:
                grams, starts = hashed_ngrams([texts[i] for i in known])
                # one language at a time keeps the gathered values at one number per n-gram
                logs = np.stack(
                    [np.add.reduceat(column[grams], starts, dtype=np.float64) for column in np.ascontiguousarray(fitted.log_likelihood.T)],
                    axis=1,
                )
                logs += fitted.log_prior
                best = logs.argmax(axis=1)
                chances = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                for i, language, chance in zip(known, best, chances, strict=True):
                    names[i], scores[i] = fitted.languages[language], float(chance)
            schema = pa.schema([(id_column, part.schema[0].type), ("lang_pred", pa.string()), ("score", pa.float64())])
            yield record_batch(schema, [part.column(0), names, scores])

    id_type = narrow.schema[0].dataType.simpleString()
    return narrow.mapInArrow(score, f"`{id_column}` {id_type}, lang_pred string, score double")
