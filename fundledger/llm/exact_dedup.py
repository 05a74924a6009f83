"""Exact deduplication with an index of live text digests behind cuckoo filters.

Texts are equal when they are identical after every run of white space has
become one space. Each index partition owns a range of digests. A cuckoo
filter of 16-bit fingerprints answers most look-ups of new texts without
touching the stored keys; a hit is verified against the full digest. Filters
support deletion, so retired texts can leave a live index, and a filter that
overflows is doubled and filled again from the stored keys.

Every batch of rows is combined before the shuffle, so a text that a third of
all documents share costs one row per batch, not one per document.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm.corpus import chosen_rows, map_with_ids, read_table, staged

SLOTS = 4
KICKS = 200
LIVE, RETIRED, ADDED = 0, 1, 2
INDEX_SCHEMA = "digest binary, keep_id long, keep_row long, group_size long"


class CuckooFilter:
    """Approximate set of digests: no false negatives, about 1 in 8,000 false positives."""

    def __init__(self, buckets: int = 1024):
        self.mask = buckets - 1
        self.slots = array("H", bytes(2 * SLOTS * buckets))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:8], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _find(self, digest: bytes) -> int:
        mark, *places = self._places(digest)
        for bucket in places:
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.slots[slot] == mark:
                    return slot
        return -1

    def __contains__(self, digest: bytes) -> bool:
        return self._find(digest) >= 0

    def add(self, digest: bytes) -> bool:
        """False when the filter is too full; it must then be rebuilt larger."""
        mark, bucket, other = self._places(digest)
        for place in (bucket, other):
            for slot in range(place * SLOTS, place * SLOTS + SLOTS):
                if not self.slots[slot]:
                    self.slots[slot] = mark
                    return True
        for kick in range(KICKS):
            slot = other * SLOTS + kick % SLOTS
            self.slots[slot], mark = mark, self.slots[slot]
            other = self._other(other, mark)
            for slot in range(other * SLOTS, other * SLOTS + SLOTS):
                if not self.slots[slot]:
                    self.slots[slot] = mark
                    return True
        return False

    def remove(self, digest: bytes) -> None:
        """Forget a digest that was added before."""
        slot = self._find(digest)
        if slot >= 0:
            self.slots[slot] = 0


class DigestIndex:
    """Live digests of one partition: a cuckoo filter in front of the stored keys."""

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self.keys: dict[bytes, tuple[tuple, int]] = {}

    def add(self, digest: bytes, keeper: tuple, size: int) -> None:
        if digest in self.filter and digest in self.keys:
            first, count = self.keys[digest]
            self.keys[digest] = (min(first, keeper), count + size)
            return
        self.keys[digest] = (keeper, size)
        if not self.filter.add(digest):
            self._grow()

    def retire(self, digest: bytes) -> None:
        if digest in self.filter and self.keys.pop(digest, None):
            self.filter.remove(digest)

    def _grow(self) -> None:
        buckets = self.filter.mask + 1
        full = True
        while full:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            full = not all(self.filter.add(digest) for digest in self.keys)


def text_digest(text: Column | str) -> Column:
    """SHA-256 of the text with each run of white space as one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def _combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per digest and batch: its smallest (id, row) and the number of rows."""
    for rows in batches:
        rows = rows.sort_values(["keep_id", "keep_row"], na_position="last")
        groups = rows.groupby("digest", sort=False)
        first = groups.head(1).set_index("digest")
        yield first.assign(group_size=groups["group_size"].sum()).reset_index()[list(rows.columns)]


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply a partition's changes in order and return its live digests."""
    index = DigestIndex()
    for rows in batches:
        for digest, keep_id, keep_row, size, step in zip(
            rows["digest"], rows["keep_id"], rows["keep_row"], rows["group_size"], rows["step"], strict=True
        ):
            if step == RETIRED:
                index.retire(digest)
            else:
                missing = pd.isna(keep_id)
                index.add(digest, (missing, 0 if missing else int(keep_id), int(keep_row)), int(size))
    live = list(index.keys.items())
    for start in range(0, len(live), 10_000):
        part = live[start : start + 10_000]
        yield pd.DataFrame(
            {
                "digest": [digest for digest, _ in part],
                "keep_id": pd.array([None if k[0] else k[1] for _, (k, _) in part], dtype="Int64"),
                "keep_row": [k[2] for _, (k, _) in part],
                "group_size": [size for _, (_, size) in part],
            }
        )


def update_index(index: DataFrame | None, added: DataFrame | None = None, retired: DataFrame | None = None) -> DataFrame:
    """Live digests after retiring and then adding texts.

    ``index`` is an earlier result or None; ``added`` has the columns
    ``digest``, ``doc_id`` and ``row``, ``retired`` has ``digest``. A retired
    text leaves with its whole group, so the next text like it is new again.
    The result has one row per live text: ``digest``, ``keep_id`` (smallest id,
    null only if no copy has one), ``keep_row`` and ``group_size``.
    """
    changes = []
    if index is not None:
        changes.append(index.withColumn("step", F.lit(LIVE)))
    if retired is not None:
        empty = F.lit(None).cast("long")
        changes.append(
            retired.select("digest", empty.alias("keep_id"), F.lit(0).cast("long").alias("keep_row"), F.lit(0).cast("long").alias("group_size"))
            .distinct()
            .withColumn("step", F.lit(RETIRED))
        )
    if added is not None:
        one = F.lit(1).cast("long").alias("group_size")
        rows = added.select("digest", F.col("doc_id").cast("long").alias("keep_id"), F.col("row").alias("keep_row"), one)
        changes.append(map_with_ids(rows, _combined, INDEX_SCHEMA, "keep_id").withColumn("step", F.lit(ADDED)))
    merged = changes[0]
    for more in changes[1:]:
        merged = merged.unionByName(more)
    return map_with_ids(merged.repartition("digest").sortWithinPartitions("step"), _apply, INDEX_SCHEMA, "keep_id")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group and decision for each row of ``documents`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, ``keep_id`` (of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256``. Null and empty texts are equal. Of equal
    texts the smallest id stays; a missing id comes last, and of repeated rows
    one stays. An empty table gives an empty result.
    """
    return _decided(documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))).drop("row")


def _decided(numbered: DataFrame) -> DataFrame:
    """``exact_duplicates`` of rows with the number ``row``, which the result keeps."""
    keys = staged(numbered.select("doc_id", text_digest("text").alias("digest"), "row"), "digests")
    return keys.join(update_index(None, keys), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns unchanged."""
    return chosen_rows(documents, lambda numbered: _decided(numbered).filter("kept"))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
