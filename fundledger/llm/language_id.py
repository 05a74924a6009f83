"""Language of each text, from a kernel classifier over the short byte sequences it holds.

Two pieces of text are alike if they hold the same sequences of one, two and
three bytes (a blended spectrum kernel on presence). A text is compared window
by window and its windows are averaged, so that a long text says no more than a
short one. Similarities with a few landmark texts of each language stand for
the whole kernel (the Nystroem method), and one ridge regression per language
is fitted on them against all others. The kernel is a product of presence
vectors, so landmarks and regressions fold into one weight for each sequence
and language: scoring a batch of windows is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.llm.corpus import held_out, read_table, staged
from fundledger.llm.source_mixing import uniform
from fundledger.llm.word_arrays import joined_with, runs

#: About so many texts of each language are used for fitting, at most.
TEXTS_PER_LANGUAGE = 2000
LANDMARKS = 256
#: Languages are learned in the order of their numbers of texts, at most so many.
LANGUAGES = 1000
#: The kernel compares the sequences found in most landmarks, at most so many.
SEQUENCES = 8192
RIDGE = 1e-4
WINDOW_BYTES = 1024
UNKNOWN = "und"

_WINDOWS_AT_ONCE = 512
#: Partial sums of the normal equations that reach the driver.
_PARTIAL_SUMS = 16

# Small letters and bytes beyond ASCII are told apart; everything else counts as one space.
_SYMBOL = np.zeros(256, dtype=np.int32)
_SYMBOL[ord("a") : ord("z") + 1] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)
_SYMBOLS = 155
_LONGEST = 3
#: Sequences of one byte are numbered first, then those of two, then those of three.
_FIRST = np.cumsum([0, *(_SYMBOLS**length for length in range(1, _LONGEST + 1))])


def sequences(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """For runs of ``texts``: the first row, where each text begins, and the sequence numbers at each byte.

    There is an array for each length; places whose sequence would reach into
    the next text have -1.
    """
    for first, run in runs(texts):
        joined = joined_with(pc.utf8_lower(run), pa.scalar("", pa.large_string()), "\n" * _LONGEST)
        offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
        symbols = _SYMBOL[np.frombuffer(joined.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]]
        offsets = offsets - offsets[0]
        numbers, found = np.zeros(len(symbols), dtype=np.int32), []
        for length in range(1, _LONGEST + 1):
            numbers = numbers * _SYMBOLS + np.roll(symbols, 1 - length)
            found.append(numbers + np.int32(_FIRST[length - 1]))
        for numbers in found:
            for back in range(1, _LONGEST + 1):
                numbers[offsets[1:] - back] = -1
        yield first, offsets, found


@dataclass
class Spectrum:
    """The sequences that the kernel compares, by number."""

    numbers: np.ndarray

    def __getstate__(self) -> dict:
        return {"numbers": self.numbers}

    def averages(self, texts: pa.Array, weights: np.ndarray | None = None) -> np.ndarray:
        """Mean presence vector of each text's windows, each of length one, or its product with ``weights``."""
        if "places" not in self.__dict__:
            self.places = np.full(_FIRST[-1] + 1, -1, dtype=np.int32)  # the last one is for -1
            self.places[self.numbers] = np.arange(len(self.numbers))
        result = np.zeros((len(texts), len(self.numbers) if weights is None else weights.shape[1]), dtype=np.float32)
        for first, offsets, found in sequences(texts):
            sizes = -(-np.diff(offsets) // WINDOW_BYTES)
            owners = np.repeat(np.arange(len(sizes)), sizes)
            ends = np.cumsum(sizes)
            starts = offsets[owners] + (np.arange(len(owners)) - (ends - sizes)[owners]) * WINDOW_BYTES
            bounds = np.append(starts, offsets[-1])
            for window in range(0, len(owners), _WINDOWS_AT_ONCE):
                edges = bounds[window : window + _WINDOWS_AT_ONCE + 1]
                rows = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
                present = np.zeros((len(edges) - 1, len(self.numbers)), dtype=np.float32)
                for numbers in found:
                    places = self.places[numbers[edges[0] : edges[-1]]]
                    known = places >= 0
                    present[rows[known], places[known]] = 1
                length = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
                values = (present if weights is None else present @ weights) / length
                owner = owners[window : window + len(values)]
                texts_here, begin = np.unique(owner, return_index=True)
                result[first + texts_here] += np.add.reduceat(values, begin) / sizes[texts_here, None]
        return result


@dataclass
class LanguageModel:
    """Known languages and the weight of each sequence for each of them."""

    languages: list[str]
    spectrum: Spectrum
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.spectrum.averages(texts, self.weights)


def training_texts(documents: DataFrame, bound: int) -> DataFrame:
    """``lang``, ``text`` and a random ``place`` from one on of about ``bound`` texts of each language at most.

    Only documents that are not held out and have a language are drawn, by a hash of their id.
    """
    known = documents.select("doc_id", "lang", "text").filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("doc_id"))
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES)
    drawn = known.join(F.broadcast(sizes), "lang").filter(uniform(31, "doc_id") < bound / F.col("count"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(uniform(37, "doc_id"), "doc_id", "text"))
    return drawn.select("lang", "text", place.alias("place"))


def frequent_sequences(texts: DataFrame, bound: int) -> np.ndarray:
    """Numbers of the sequences that the most ``texts`` hold."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, found in sequences(batch["text"]):
                for start, end in zip(offsets[:-1], offsets[1:]):
                    numbers = np.unique(np.concatenate([part[start:end] for part in found]))
                    yield pa.RecordBatch.from_arrays([pa.array(numbers[numbers >= 0])], ["number"])

    counted = texts.select("text").mapInArrow(distinct, "number int").groupBy("number").count()
    rows = counted.orderBy(F.desc("count"), "number").limit(bound).collect()
    return np.array([row["number"] for row in rows], dtype=np.int32)


def fit_languages(documents: DataFrame, bound: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages of ``documents`` (``doc_id``, ``text``, ``lang``) from those that are not held out."""
    texts = staged(training_texts(documents, bound), "language-texts")
    languages = sorted(row["lang"] for row in texts.select("lang").distinct().collect())
    landmarks = texts.filter(F.col("place") <= max(LANDMARKS // max(len(languages), 1), 1))
    spectrum = Spectrum(frequent_sequences(landmarks, SEQUENCES))
    if not len(spectrum.numbers):
        return LanguageModel([], spectrum, np.zeros((0, 0), dtype=np.float32))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in spectrum.averages(batch["text"])]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["vector"])

    vectors = landmarks.select("text").mapInArrow(describe, "vector binary").collect()
    marks = np.stack([np.frombuffer(row["vector"], dtype=np.float32) for row in vectors]).T
    order = {lang: place for place, lang in enumerate(languages)}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((marks.shape[1], marks.shape[1] + len(languages)))
        for batch in batches:
            kernel = spectrum.averages(batch["text"], marks).astype(float)
            target = np.eye(len(languages))[[order[lang] for lang in batch["lang"].to_pylist()]]
            total += kernel.T @ np.hstack([kernel, target])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    # Each task adds up its texts; the driver sees a fixed number of small matrices.
    parts = texts.select("lang", "text").repartition(_PARTIAL_SUMS).mapInArrow(add_up, "sums binary").collect()
    total = sum(np.frombuffer(part["sums"]).reshape(marks.shape[1], -1) for part in parts)
    squares, targets = total[:, : marks.shape[1]], total[:, marks.shape[1] :]
    penalty = RIDGE * np.trace(squares) * (marks.T.astype(float) @ marks + 1e-6 * np.eye(marks.shape[1]))
    return LanguageModel(languages, spectrum, (marks @ np.linalg.solve(squares + penalty, targets)).astype(np.float32))


def predicted_languages(documents: DataFrame, bound: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1) for each row of ``documents``.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``; other columns are
    ignored. Null texts and texts without a letter get ``und`` and a score of
    0, and so does everything if no text with a language may teach. Repeated
    rows are predicted alike; a row without an id is not held out.
    """
    model = fit_languages(documents, bound)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if model.languages:
                scores = model.scores(batch["text"])
                best = scores.argmax(axis=1)
                names = pa.array(model.languages).take(pa.array(best))
                score = np.clip(scores[np.arange(len(best)), best], 0, 1).astype(float)
            else:
                names, score = pa.repeat(UNKNOWN, len(batch)), np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["readable"], names, pa.array(score)], ["doc_id", "readable", "best", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable")
    scored = documents.select("doc_id", "text", readable).mapInArrow(
        predict, f"doc_id {kind}, readable boolean, best string, score double"
    )
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.when(F.col("readable"), F.col("best")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("readable"), F.col("score")).otherwise(0.0).alias("score"),
    )


def predicted_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predicted_languages(read_table(spark, tables_dir, "documents"))
