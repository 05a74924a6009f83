"""Removal of passages that documents with smaller ids already hold.

Every word position starts a suffix of its document, and in a suffix tree over
all suffixes, a passage of WINDOW words that occurs twice is an inner node of
that depth. The tree is never built as a whole. Suffixes are split into groups
by a prefix: the run of PREFIX words that every window picks from its own words
alone, so equal windows always meet in one group. A group is then split by the
rest of its windows, and the nodes that hold several documents are the repeats.

Before suffixes are shuffled, each run of texts settles the repeats among its
own documents and sends on only the first document of every window. A passage
that a third of all documents share therefore costs its group a few rows per
task. Groups are read as a stream, and only one group's windows are remembered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm.corpus import map_with_ids, read_table
from fundledger.llm.word_hashes import chunks, mix, window_hashes, word_hashes

WINDOW = 50
PREFIX = 10
#: Bytes of a window's hash. All of them travel, since fewer would make different windows of a large group equal.
HASH_BYTES = 8
NO_ID = 2**63 - 1

_SUFFIXES = pa.schema(
    [("prefix", pa.int64()), ("id", pa.int64()), ("row", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("windows", pa.binary())]
)
SUFFIXES_SCHEMA = "prefix long, id long, row long, start long, end long, windows binary"
_COVERED = pa.schema([("id", pa.int64()), ("row", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
_SPACES = str.maketrans("\t\n\v\f\r", " " * 5)


def _stretches(*columns: np.ndarray) -> np.ndarray:
    """Where a new stretch begins: a value changes, or the last column does not go up by one."""
    *same, counted = columns
    if not len(counted):
        return np.empty(0, dtype=np.int64)
    new = np.diff(counted) != 1
    for column in same:
        new |= column[1:] != column[:-1]
    return np.flatnonzero(np.concatenate([[True], new]))


def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows by the prefix they pick, without those that an earlier text of the same run repeats.

    The repeats found here are passed on as covered words, from ``start`` to
    ``end``, with no windows.
    """
    for batch in batches:
        ids, rows = batch.column("id").to_numpy(), batch.column("row").to_numpy()
        order = np.argsort(ids, kind="stable")
        texts = batch.column("text").take(pa.array(order)).to_pylist()
        for first, run in chunks(texts):
            words, at = word_hashes(run)
            counts = np.maximum(np.diff(at) - WINDOW + 1, 0)
            if not counts.sum():
                continue
            text = np.repeat(np.arange(len(run)), counts)
            starts = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
            place = starts + at[text]
            windows = window_hashes(words, WINDOW)[place]
            prefixes = window_hashes(words, PREFIX)
            picked = place + sliding_window_view(prefixes, WINDOW - PREFIX + 1).argmin(axis=1)[place]

            _, earliest, same = np.unique(windows, return_index=True, return_inverse=True)
            id_of, row_of = ids[order[first + text]], rows[order[first + text]]
            repeated = id_of > id_of[earliest[same]]

            at_once = np.flatnonzero(repeated)
            begin = _stretches(row_of[at_once], starts[at_once])
            last = np.append(begin, len(at_once))[1:] - 1
            yield pa.record_batch(
                [
                    pa.array(mix(row_of[at_once[begin]].view(np.uint64)).view(np.int64)),
                    pa.array(id_of[at_once[begin]]),
                    pa.array(row_of[at_once[begin]]),
                    pa.array(starts[at_once[begin]]),
                    pa.array(starts[at_once[last]] + WINDOW),
                    pa.nulls(len(begin), pa.binary()),
                ],
                schema=_SUFFIXES,
            )

            sent = np.flatnonzero(~repeated)
            begin = _stretches(row_of[sent], picked[sent], starts[sent])
            data = windows[sent].astype("<u8")
            offsets = (np.append(begin, len(sent)) * HASH_BYTES).astype(np.int32)
            payload = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            begin = sent[begin]
            yield pa.record_batch(
                [
                    pa.array(prefixes[picked[begin]].view(np.int64)),
                    pa.array(id_of[begin]),
                    pa.array(row_of[begin]),
                    pa.array(starts[begin]),
                    pa.array(np.zeros(len(begin), dtype=np.int64)),
                    payload,
                ],
                schema=_SUFFIXES,
            )


def repeated_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered words of each row, from suffixes sorted by prefix and id."""
    seen_prefix, seen_keys, seen_ids = 0, np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    for batch in batches:
        settled = batch.filter(pc.is_null(batch.column("windows")))
        yield settled.select(["id", "row", "start", "end"])
        batch = batch.filter(pc.is_valid(batch.column("windows")))
        if not batch.num_rows:
            continue
        prefix, ids, rows, starts = (batch.column(name).to_numpy() for name in ("prefix", "id", "row", "start"))
        counts = pc.binary_length(batch.column("windows")).to_numpy() // HASH_BYTES
        windows = np.frombuffer(b"".join(batch.column("windows").to_pylist()), dtype="<u8")
        of = np.repeat(np.arange(len(counts)), counts)
        keys = mix(windows + mix(prefix.view(np.uint64))[of])
        start = starts[of] + np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)

        all_keys, all_ids = np.concatenate([seen_keys, keys]), np.concatenate([seen_ids, ids[of]])
        unique, earliest, same = np.unique(all_keys, return_index=True, return_inverse=True)
        repeated = np.flatnonzero((all_ids > all_ids[earliest[same]])[len(seen_keys) :])

        goes_on = np.concatenate([np.full(len(seen_keys), seen_prefix == prefix[-1]), prefix[of] == prefix[-1]])[earliest]
        seen_prefix, seen_keys, seen_ids = prefix[-1], unique[goes_on], all_ids[earliest[goes_on]]

        begin = _stretches(of[repeated], start[repeated])
        last = np.append(begin, len(repeated))[1:] - 1
        columns = ids[of[repeated[begin]]], rows[of[repeated[begin]]], start[repeated[begin]], start[repeated[last]] + WINDOW
        yield pa.record_batch([pa.array(column) for column in columns], schema=_COVERED)


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text without its covered words."""
    for batch in batches:
        found = []
        for text, covered in zip(batch["text"], batch["covered"], strict=True):
            words = [word for word in text.translate(_SPACES).split(" ") if word] if isinstance(text, str) else []
            kept = words
            if covered is not None and len(covered):
                gone = np.zeros(len(words), dtype=bool)
                for stretch in covered:
                    gone[stretch["start"] : stretch["end"]] = True
                kept = [words[place] for place in np.flatnonzero(~gone)]
            found.append((len(words), len(words) - len(kept), " ".join(kept)))
        rows = pd.DataFrame(found, columns=["n_words", "n_removed", "kept_text"])
        rows.insert(0, "doc_id", batch["doc_id"].array)
        yield rows


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for each row of ``documents``.

    ``documents`` needs ``doc_id`` and ``text``. A word goes if it lies in
    WINDOW consecutive words that also start in a document with a smaller id; all windows are judged on the texts as given.
    Rows with equal ids leave each other alone, and a row without an id counts
    as the largest. ``kept_text`` joins the other words by single spaces. Null
    and empty texts have no words; an empty table gives an empty result.
    """
    id_ = F.col("doc_id").cast("long")
    # Rows with equal ids and texts lose the same words, so a hash of both names a row alike on every reading.
    keyed = documents.select(id_.alias("doc_id"), "text", F.coalesce(id_, F.lit(NO_ID)).alias("id"), F.xxhash64("doc_id", "text").alias("row"))
    by_id = keyed.select("id", "row", "text")
    groups = by_id.mapInArrow(suffixes, SUFFIXES_SCHEMA).repartition("prefix").sortWithinPartitions("prefix", "id")
    stretches = groups.mapInArrow(repeated_suffixes, "id long, row long, start long, end long")
    covered = stretches.groupBy("id", "row").agg(F.collect_set(F.struct("start", "end")).alias("covered"))
    found = keyed.join(covered, ["id", "row"], "left").select("doc_id", "text", "covered")
    return map_with_ids(found, _without, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and the SHA-256 of the text that is left, for each document."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")
