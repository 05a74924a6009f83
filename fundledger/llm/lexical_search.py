"""Ranked search: the best documents for each item of a query table, by shared terms.

The documents are read once for their term counts. What is kept of a document
is only its length and how often it holds each term that some item asks for.

Ranking looks at one batch of documents at a time. For each item a bitmap per
document says which of the item's terms it holds. Documents with equal bitmaps
form a group, and no document of a group can score more than the sum of the
highest scores of its terms. Groups are evaluated from the highest such limit
down, until the limit falls below the worst of the results found so far; all
documents left out are then certain to rank lower. Each task passes on its best
documents per item, and a window over those few picks the final ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundledger.llm.corpus import read_table, staged
from fundledger.llm.word_arrays import byte_class, runs, split_words

RESULTS = 10
#: Items are searched in blocks of about this many terms, so that a block fits in the memory of every task.
BLOCK_TERMS = 500_000

#: At least so many documents are scored at first before the limits are looked at again.
PORTION = 64

#: ASCII characters that end a term: all but digits and letters.
_GAPS = byte_class(bytes(code for code in range(128) if not chr(code).isalnum()))
_NOBODY = np.iinfo(np.int64).max


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and ``term``, once each; rows with the same id add up to one item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in runs(batch["text"]):
                terms, rows, _ = split_words(run, _GAPS)
                yield pa.RecordBatch.from_arrays(
                    [batch["item_id"].take(pa.array(rows + first)), terms.cast(pa.string())], ["item_id", "term"]
                )

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(split, f"item_id {kind}, term string").distinct()


def term_counts(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``doc_id``, number of terms ``n``, and for terms of ``vocabulary`` their places in it and frequencies.

    Documents without any term are left out; those without a term of the
    vocabulary stay, since they count for the statistics.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            for first, run in runs(batch["text"]):
                words, rows, _ = split_words(run, _GAPS)
                places = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy()
                asked = places >= 0
                pairs, frequencies = np.unique(rows[asked] * len(vocabulary) + places[asked], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(run) + 1) * len(vocabulary)).astype(np.int32)
                columns = {
                    "doc_id": batch["doc_id"].slice(first, len(run)),
                    "n": pa.array(np.bincount(rows, minlength=len(run)), pa.int64()),
                    "terms": pa.ListArray.from_arrays(ends, (pairs % max(len(vocabulary), 1)).astype(np.int32)),
                    "frequencies": pa.ListArray.from_arrays(ends, frequencies.astype(np.int32)),
                }
                yield pa.RecordBatch.from_pydict(columns).filter(pc.greater(columns["n"], 0))

    schema = "doc_id long, n long, terms array<int>, frequencies array<int>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)


class ItemSearch:
    """The best documents found so far for one item, over any number of batches."""

    def __init__(self, terms: np.ndarray, results: int):
        self.terms, self.results = terms, results
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def search(self, batch: TermScores) -> None:
        """Take in the documents of ``batch`` that rank among the best."""
        postings = [posting for posting in map(batch.postings, self.terms) if len(posting[0])]
        if not postings:
            return
        # One bit per matched term and document; groups are the documents with equal bits.
        masks = np.zeros((batch.size, (len(postings) + 63) // 64), dtype=np.uint64)
        limits = np.zeros(batch.size, dtype=np.int64)
        for bit, (documents, scores) in enumerate(postings):
            masks[documents, bit // 64] |= np.uint64(1 << bit % 64)
            limits[documents] += scores.max()
        found = np.flatnonzero(limits)
        if len(self.scores) == self.results:
            found = found[limits[found] >= self.scores[-1]]
        found = found[np.lexsort((*masks[found].T, -limits[found]))]
        edges = np.flatnonzero((masks[found[1:]] != masks[found[:-1]]).any(axis=1)) + 1
        edges = np.append(edges, len(found))
        start, portion = 0, PORTION
        while start < len(found) and not (len(self.scores) == self.results and limits[found[start]] < self.scores[-1]):
            # Whole groups together, twice as many documents each time.
            end = edges[min(np.searchsorted(edges, start + portion), len(edges) - 1)]
            group = np.sort(found[start:end])
            totals = np.zeros(len(group), dtype=np.int64)
            for bit, (documents, scores) in enumerate(postings):
                holds = masks[group, bit // 64] >> np.uint64(bit % 64) & np.uint64(1) > 0
                totals[holds] += scores[np.searchsorted(documents, group[holds])]
            self._keep(totals, batch.ids[group])
            start, portion = end, 2 * portion

    def _keep(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        best = np.lexsort((ids, -scores))[: self.results]
        best = best[scores[best] > 0]
        self.scores, self.ids = scores[best], ids[best]


class TermScores:
    """What each term adds to the score of each document of a batch that holds it."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray):
        self.size = len(batch)
        self.ids = pc.fill_null(batch["doc_id"], _NOBODY).to_numpy()
        terms, frequencies = batch["terms"].flatten().to_numpy(), batch["frequencies"].flatten().to_numpy().astype(np.int64)
        documents = np.repeat(np.arange(self.size), pc.list_value_length(batch["terms"]).to_numpy())
        length = batch["m"].to_numpy()[documents]
        scores = weights[terms] * (1_000_000_000 * frequencies // (1000 * frequencies + 8 * length))
        order = np.argsort(terms, kind="stable")
        self._documents, self._scores = documents[order], scores[order]
        self._terms, self._starts = np.unique(terms[order], return_index=True)
        self._ends = np.append(self._starts[1:], len(terms))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold ``term``, ascending, and what it adds to the score of each."""
        place = np.searchsorted(self._terms, term)
        if place == len(self._terms) or self._terms[place] != term:
            return self._documents[:0], self._scores[:0]
        part = slice(self._starts[place], self._ends[place])
        return self._documents[part], self._scores[part]


def _search_block(documents: DataFrame, asked: DataFrame, results: int) -> DataFrame:
    """Best documents of each task for the items of one block (``item_id``, ``term``)."""
    known = asked.toArrow()  # a block is bounded
    coded = known["term"].combine_chunks().dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.chunk(0)
    vocabulary, places = coded.dictionary.cast(pa.large_string()), coded.indices.to_numpy()
    counts = staged(term_counts(documents, vocabulary), "term-counts")
    size = counts.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * held + 1))) for held in holders.tolist()], np.int64)
    items = known["item_id"].to_numpy()
    order = np.argsort(items, kind="stable")
    names, starts = np.unique(items[order], return_index=True)
    terms = np.split(places[order], starts[1:])
    shared = documents.sparkSession.sparkContext.broadcast((weights, names, terms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, names, terms = shared.value
        searches = [ItemSearch(item, results) for item in terms]
        for batch in batches:
            scores = TermScores(batch, weights)
            for item in searches:
                item.search(scores)
        for name, item in zip(names.tolist(), searches):
            ids = pa.array(item.ids, mask=item.ids == _NOBODY)
            yield pa.RecordBatch.from_arrays([pa.repeat(name, len(ids)), ids, pa.array(item.scores)], ["item_id", "doc_id", "score"])

    length = F.expr(f"10 + (cast(90 * n as decimal(20,0)) * {size['documents']}) div {max(size['terms'] or 0, 1)}")
    weighed = counts.select("doc_id", length.alias("m"), "terms", "frequencies").filter(F.size("terms") > 0)
    return weighed.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_documents(items: DataFrame, documents: DataFrame, results: int = RESULTS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best documents for each item.

    ``items`` needs ``item_id`` and ``text``, ``documents`` needs ``doc_id``
    and ``text``; other columns are ignored. Terms are runs of digits, letters
    and characters beyond ASCII; A-Z count as their small letters. Rows with
    the same ``item_id`` are one item, rows without one are ignored. Repeated
    rows of ``documents`` rank each on their own. Equal scores rank by id, a
    document without one last. Null and empty texts are never found, and items
    that no document shares a term with have no rows.
    """
    spark = documents.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(F.col("item_id").isNotNull())
    asked = staged(item_terms(items), "item-terms")
    blocks = asked.count() // BLOCK_TERMS + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    best = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(blocks):
        best = best.unionByName(_search_block(documents, asked.filter(block == number), results))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= results)
    return ranked.select("item_id", "rank", "doc_id", "score")


def ranked_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranked_documents(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents"))
