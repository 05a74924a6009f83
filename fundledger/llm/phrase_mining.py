"""Phrases whose words stand together more often than chance would have it, per language.

Phrases grow one word at a time, as in the relational miner SETM. The relation
of a length holds every occurrence that may still grow, sorted by piece and
position: one row per text, a line per piece, words in order. Joining it with
itself by piece and adjacent position gives the occurrences of the next length,
which are counted by group. Groups below the least count then leave the
relation before it is written and extended.

The semi-join with the frequent groups uses a bitmap of their checksums. It has
a fixed largest size and may let a rare group through, never lose a frequent
one; the counts decide, so results are exact at every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.llm.corpus import read_table, staged
from fundledger.llm.word_arrays import byte_class, joined_with, runs, split_words

MIN_COUNT = 10
#: A phrase leaves if one longer phrase around it has at least this percentage of its count.
CONTAINED_PERCENT = 50
TOP = 2000
UNKNOWN = "und"

#: The bitmap has at least this many bits for each frequent group, up to its largest size.
BITS_PER_GROUP, LARGEST_BITMAP = 16, 1 << 27
_SEGMENT = 32_768  # bits in one value of bitmap_construct_agg

_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_GAPS = byte_class(b" \t")
_BREAKS = byte_class(b".,;:!?\n\v\f\r")


def _phrases(words: pa.Array, pieces: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray]:
    """Occurrences of ``length`` words at adjacent positions of one piece, and where they start."""
    last = max(len(words) - length + 1, 0)
    starts = np.flatnonzero(pieces[:last] == pieces[length - 1 :]) if last else np.zeros(0, dtype=np.int64)
    parts = [words.take(pa.array(starts + shift)) for shift in range(length)]
    return (parts[0] if length == 1 else joined_with(*parts, " ")), starts


def phrase_counts(texts: DataFrame, length: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` for all phrases of ``length`` words in ``texts`` (``lang``, ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"]
            for lang in languages.unique():
                for _, run in runs(batch["text"].filter(pc.equal(languages, lang))):
                    words, _, pieces = split_words(run, _GAPS, _BREAKS)
                    found = _phrases(words, pieces, length)[0].value_counts()
                    phrases = found.field("values").cast(pa.string())
                    columns = [pa.repeat(lang.cast(pa.string()), len(found)), phrases, found.field("counts")]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "part"])

    parts = texts.select("lang", "text").mapInArrow(count, "lang string, phrase string, part long")
    return parts.groupBy("lang", "phrase").agg(F.sum("part").alias("f"))


def checksums(phrases: pa.Array) -> np.ndarray:
    """A 32-bit number for each string, worked out from all of its bytes at once."""
    phrases = phrases.cast(pa.large_string())
    offsets = np.frombuffer(phrases.buffers()[1], dtype=np.int64)[phrases.offset : phrases.offset + len(phrases) + 1]
    if not len(phrases):
        return np.zeros(0, dtype=np.int64)
    data = np.frombuffer(phrases.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    starts, lengths = offsets[:-1] - offsets[0], np.diff(offsets)
    factors = np.full(lengths.max(), _FACTOR, dtype=np.uint64)
    weights = np.multiply.accumulate(factors)[np.arange(len(data)) - np.repeat(starts, lengths)]
    weights *= data
    return (np.add.reduceat(weights, starts) * _FACTOR >> np.uint64(32)).astype(np.int64)


def frequent_bitmap(groups: DataFrame) -> np.ndarray:
    """Bits at the checksums of all phrases in ``groups``; 16 MB at most, whatever their number."""
    size = _SEGMENT
    wanted = min(groups.count() * BITS_PER_GROUP, LARGEST_BITMAP)
    while size < wanted:
        size *= 2

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The bitmap functions count from one.
            yield pa.RecordBatch.from_arrays([pa.array(checksums(batch["phrase"]) % size + 1)], ["place"])

    segments = (
        groups.select("phrase")
        .mapInArrow(places, "place long")
        .groupBy(F.bitmap_bucket_number("place").alias("segment"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    )
    bitmap = np.zeros((size // _SEGMENT, _SEGMENT // 8), dtype=np.uint8)
    for row in segments.collect():
        bitmap[row["segment"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap.ravel()


def _among(phrases: pa.Array, bitmap: np.ndarray) -> np.ndarray:
    """Whether each phrase may be one of those that ``bitmap`` was made of."""
    places = checksums(phrases) % (len(bitmap) * 8)
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def frequent_occurrences(texts: DataFrame, bitmap: np.ndarray, length: int) -> DataFrame:
    """The relation without rare groups: pieces end wherever no frequent phrase of ``length`` words can grow.

    Lengths one and two are supported. Words that stand alone afterwards
    cannot grow and leave, too.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in runs(batch["text"]):
                words, rows, pieces = split_words(run, _GAPS, _BREAKS)
                phrases, starts = _phrases(words, pieces, length)
                frequent = np.zeros(len(words) + 1, dtype=bool)
                frequent[starts] = _among(phrases, shared.value)
                # linked[i]: the words i and i + 1 may be part of one longer frequent phrase.
                linked = frequent[:-1].copy()
                if length == 1 and len(words):
                    linked &= frequent[1:] & (np.append(pieces[1:], -1) == pieces)
                stays = linked | np.append(False, linked[:-1])[: len(linked)]
                after = pa.array(np.where(linked[stays], " ", "\n"), pa.large_string())
                kept = joined_with(words.filter(pa.array(stays)), after, "")
                sizes = np.bincount(rows[stays], minlength=len(run))
                lists = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes))), kept)
                text = pc.binary_join(lists, pa.scalar("", pa.large_string())).cast(pa.string())
                grown = pa.RecordBatch.from_arrays([batch["lang"].slice(first, len(run)), text], ["lang", "text"])
                yield grown.filter(pa.array(sizes > 0))

    return texts.select("lang", "text").mapInArrow(prune, "lang string, text string")


def _cuts(pairs: DataFrame, triples: DataFrame, words: DataFrame) -> DataFrame:
    """Every way to cut a phrase in two: ``lang``, ``phrase``, ``a``, ``k``, ``l`` and ``r``."""

    def part(first: int, last: int) -> F.Column:
        return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")

    phrases = pairs.withColumn("size", F.lit(2)).unionByName(triples.withColumn("size", F.lit(3)))
    cuts = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    halves = phrases.select("lang", "phrase", F.col("f").alias("a"), "size", cuts).select(
        "*", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size")).alias("right")
    )
    known = words.unionByName(pairs)
    left = known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    return halves.join(left, ["lang", "left"]).join(right, ["lang", "right"]).select("lang", "phrase", "a", "k", "l", "r")


def ranked_phrases(words: DataFrame, pairs: DataFrame, triples: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Score, thin out and rank the phrases whose counts are given."""
    score = F.expr("(cast(a as decimal(19,0)) * a * 1000000) div (cast(l as decimal(19,0)) * r)")
    weakest = F.min_by(F.struct("a", "l", "r", "score"), F.struct("score", "k")).alias("cut")
    scored = _cuts(pairs, triples, words).withColumn("score", score).groupBy("lang", "phrase").agg(weakest)
    ends = F.split("phrase", " ")
    inner = F.explode(F.array(F.array_join(F.slice(ends, 1, 2), " "), F.array_join(F.slice(ends, 2, 2), " ")))
    around = triples.select("lang", inner.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    alone = F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.select("lang", "phrase", "cut.*")
        .join(around, ["lang", "phrase"], "left")
        .filter(alone)
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )


def common_phrases(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two and three words of each language, best first.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l``
    and ``r`` of the two parts it falls into most easily, the number ``n`` of
    all words of the language, and ``score``: a million times a * a / (l * r).

    ``documents`` needs ``lang`` and ``text``; other columns are ignored. Texts
    without a language count as ``und``, null texts as empty ones, and repeated
    rows each time. Words are divided by spaces and tabs, pieces by stops and
    line ends; only A-Z are taken as their small letters. Phrases of equal
    score follow by count and then by their bytes. Without text the result is empty.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    words = staged(phrase_counts(texts, 1), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = words.filter(F.col("f") >= min_count)
    texts = staged(frequent_occurrences(texts, frequent_bitmap(words), 1), "word-occurrences")
    pairs = staged(phrase_counts(texts, 2).filter(F.col("f") >= min_count), "pair-counts")
    texts = staged(frequent_occurrences(texts, frequent_bitmap(pairs), 2), "pair-occurrences")
    triples = staged(phrase_counts(texts, 3).filter(F.col("f") >= min_count), "triple-counts")
    return ranked_phrases(words, pairs, triples, totals, top)


def common_phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common_phrases(read_table(spark, tables_dir, "documents"))
