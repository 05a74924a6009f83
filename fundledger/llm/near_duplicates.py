"""Exact groups of documents whose word shingles overlap by at least 80 %.

The Jaccard distance of shingle sets is a metric, so pivots can divide the
work. Most pairs of documents share nothing, though, and lie at distance 1 from
each other and from any pivot; distances alone would compare all with all.
Pivots are therefore nominated where documents do meet:

1. Documents with equal sets are one from here on.
2. Every set gets BANDS keys of ROWS minimum hashes each. Two linked documents
   miss each other in all keys with a chance below 1 in 5 million. The first
   document of a key, in an order that all keys share, becomes its pivot.
3. A pivot's region holds the documents that share a key it leads; documents
   on a boundary are in several regions. Very large regions are cut into blocks,
   and each pair of blocks is a region of its own.
4. A region with many documents is divided again: new pivots create Voronoi
   cells, and a document also joins each cell whose pivot is at most two link
   distances farther than its nearest one. By the triangle inequality no link
   is lost. Small cells are compared exactly, set against set.
5. Links of all regions form the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm.components import connected_components
from fundledger.llm.corpus import chosen_rows, map_with_ids, read_table, staged, with_row_numbers
from fundledger.llm.word_hashes import chunks, mix, window_hashes, word_hashes

SHINGLE = 5
#: Documents link when the intersection is at least this percentage of the union.
SIMILARITY = 80
BANDS, ROWS = 40, 5
#: A region with more shingles than this is cut into blocks.
REGION_SHINGLES = 4_000_000
#: A cell with more documents than this is divided by pivots.
CELL_DOCUMENTS, CELL_PIVOTS = 500, 8

_FACTORS = np.random.default_rng(31).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pd.Series) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each text, for runs of texts with their first row.

    Words are compared without regard to the case of A-Z. A text of fewer than
    SHINGLE words is one shingle, a text without words has none.
    """
    for first, run in chunks(texts):
        words, at = word_hashes(run, fold_case=True)
        shingles = window_hashes(words, SHINGLE)
        sets = []
        for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if end - start >= SHINGLE:
                sets.append(np.unique(shingles[start : end - SHINGLE + 1]))
            else:
                sets.append(window_hashes(words[start:end], end - start) if end > start else words[:0])
        yield first, sets


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """BANDS keys for each non-empty set; sets share a key when ROWS minimum hashes agree."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), BANDS), dtype=np.uint64)
    for number, factor in enumerate(_FACTORS):
        smallest = np.minimum.reduceat(values * factor, starts)
        band = number // ROWS
        keys[:, band] = mix(keys[:, band] + smallest + np.uint64(band))
    return keys


def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size, two order-free hashes and band keys of each document's set."""
    for batch in batches:
        sizes = np.zeros(len(batch), dtype=np.int64)
        digests = np.zeros((len(batch), 2), dtype=np.uint64)
        keys: list[np.ndarray] = [np.empty(0, dtype=np.int64)] * len(batch)
        for first, sets in shingle_sets(batch["text"]):
            filled = [row for row, found in enumerate(sets) if len(found)]
            if not filled:
                continue
            found = [sets[row] for row in filled]
            for row, shingles, bands in zip(filled, found, band_keys(found).view(np.int64), strict=True):
                sizes[first + row] = len(shingles)
                digests[first + row] = mix(shingles).sum(), mix(shingles + np.uint64(1)).sum()
                keys[first + row] = bands
        yield pd.DataFrame(
            {
                "row": batch["row"],
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": digests[:, 0].view(np.int64),
                "digest2": digests[:, 1].view(np.int64),
                "keys": keys,
            }
        )


class Sets:
    """Shingle sets of one region, with shingles renumbered so that overlaps are counted by look-up."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(found) for found in sets])
        numbers = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
        self.sets = np.split(numbers, np.cumsum(self.sizes)[:-1])
        self.marks = np.zeros(numbers.max() + 1, dtype=np.int32)

    def gathered(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate([self.sets[m] for m in members]), np.cumsum([0, *self.sizes[members[:-1]]])

    def shared(self, one: int, gathered: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Size of the intersection of one set with each gathered one."""
        self.marks[self.sets[one]] = 1
        counts = np.add.reduceat(self.marks[gathered[0]], gathered[1])
        self.marks[self.sets[one]] = 0
        return counts

    def distances(self, one: int, members: np.ndarray, gathered: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        shared = self.shared(one, gathered)
        return 1 - shared / (self.sizes[members] + self.sizes[one] - shared)

    def compare(self, members: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links that connect the members as all their links would.

        Each document is compared with those that no link has reached yet.
        """
        waiting = members
        while len(waiting) > 1:
            reached, waiting = [int(waiting[0])], waiting[1:]
            gathered, open_ = self.gathered(waiting), np.ones(len(waiting), dtype=bool)
            while reached and open_.any():
                one = reached.pop()
                if open_.sum() * 2 < len(waiting):
                    waiting = waiting[open_]
                    gathered, open_ = self.gathered(waiting), np.ones(len(waiting), dtype=bool)
                shared = self.shared(one, gathered)
                union = self.sizes[waiting] + self.sizes[one] - shared
                linked = np.flatnonzero(open_ & (100 * shared >= SIMILARITY * union))
                open_[linked] = False
                for other in waiting[linked].tolist():
                    reached.append(other)
                    yield one, other
            waiting = waiting[open_]

    def join(self, members: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links among the members, found by dividing them into Voronoi cells again and again."""
        if len(members) <= CELL_DOCUMENTS:
            yield from self.compare(members)
            return
        gathered = self.gathered(members)
        pivots = members[:: len(members) // CELL_PIVOTS][:CELL_PIVOTS]
        away = np.stack([self.distances(int(pivot), members, gathered) for pivot in pivots])
        reach = away.min(axis=0) + 2 * (1 - SIMILARITY / 100) + 1e-9
        cells = [members[distance <= reach] for distance in away]
        if max(map(len, cells)) > 0.7 * len(members):  # too close together to be divided
            yield from self.compare(members)
            return
        for cell in cells:
            yield from self.join(cell)


def region_links(region: pd.DataFrame) -> pd.DataFrame:
    """Links between the documents of one region."""
    region = region.drop_duplicates("row")
    rows = region["row"].to_numpy()
    links = []
    if len(rows) > 1:
        sets = Sets([np.frombuffer(data, dtype=np.uint64) for data in region["shingles"]])
        links = [(rows[one], rows[other]) for one, other in sets.join(np.arange(len(rows)))]
    return pd.DataFrame(links, columns=["one", "other"], dtype="int64")


def _placed_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The set of each document, once for every region it belongs to."""
    for batch in batches:
        for first, sets in shingle_sets(batch["text"]):
            places = [
                (place["pivot"], place["low"], place["high"], batch["row"].iloc[first + row], found.tobytes())
                for row, found in enumerate(sets)
                for place in batch["places"].iloc[first + row]
            ]
            yield pd.DataFrame(places, columns=["pivot", "low", "high", "row", "shingles"])


def linked_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``first`` for each row of ``documents``.

    ``documents`` needs ``doc_id`` and ``text``; others are ignored.
    ``component_id`` is the smallest id that links reach from the document,
    and ``first`` is true for one row of each group, the one with the smallest
    id, missing ids last. Texts without words, null ones too, are groups of
    their own.
    """
    return _linked(with_row_numbers(documents.select("doc_id", "text"))).drop("row")


def _linked(numbered: DataFrame) -> DataFrame:
    """``linked_documents`` of a stored table with the row number ``row``, which the result keeps."""
    numbered = numbered.select(F.col("doc_id").cast("long"), "text", "row")
    schema = "row long, doc_id long, n_shingles long, digest long, digest2 long, keys array<long>"
    found = staged(map_with_ids(numbered, sketches, schema), "sketches")

    filled = found.filter("n_shingles > 0")
    equal = filled.groupBy("digest", "digest2", "n_shingles").agg(F.min("row").alias("same"))
    keys = filled.join(equal.select(F.col("same").alias("row")), "row", "left_semi").select("row", F.explode("keys").alias("key"))
    order = F.struct(F.xxhash64("row"), "row")
    pivots = keys.groupBy("key").agg(F.min(order)["row"].alias("pivot"), F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    regions = staged(keys.join(pivots, "key").select("row", "pivot").distinct(), "regions")

    sizes = regions.join(found.select("row", "n_shingles"), "row").groupBy("pivot")
    blocks = F.ceil(F.sum("n_shingles") / REGION_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda block: F.struct("pivot", F.least(own, block).alias("low"), F.greatest(own, block).alias("high")),
    )
    places = regions.join(sizes.agg(blocks.alias("blocks")), "pivot").select("row", pairs.alias("places"))
    places = places.groupBy("row").agg(F.flatten(F.collect_list("places")).alias("places"))
    placed = numbered.join(places, "row").select("row", "text", "places")
    sets = placed.mapInPandas(_placed_sets, "pivot long, low int, high int, row long, shingles binary")
    links = sets.groupBy("pivot", "low", "high").applyInPandas(region_links, "one long, other long")
    roots = connected_components(links)

    copies = filled.select("row", "digest", "digest2", "n_shingles").join(equal, ["digest", "digest2", "n_shingles"])
    grouped = found.select("row", "doc_id", "n_shingles").join(copies.select("row", "same"), "row", "left")
    roots = roots.withColumnRenamed("node", "same")
    grouped = staged(
        grouped.join(roots, "same", "left").select("row", "doc_id", "n_shingles", F.coalesce("root", "same", "row").alias("root")), "groups"
    )
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("smallest")
    return grouped.join(grouped.groupBy("root").agg(smallest), "root").select(
        "doc_id",
        "n_shingles",
        F.col("smallest.doc_id").alias("component_id"),
        (F.col("row") == F.col("smallest.row")).alias("first"),
        "row",
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of linked documents, all columns unchanged."""
    return chosen_rows(documents, lambda numbered: _linked(numbered).filter("first"))


def linked_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linked_documents(read_table(spark, tables_dir, "documents")).drop("first")
