"""Packing tokenised documents into sequences of fixed length.

Every document becomes its token ids and an end token; only documents longer
than a sequence are cut. The pieces are packed hierarchically: each partition
packs its own pieces by best fit, longest first. Nearly full sequences are
final. The others travel on as single items to a round with fewer partitions,
which packs them by best fit again, and so on until one partition has seen the
last few, or until hardly any two items still fit together. A round therefore
moves only what the rounds before left open.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundledger.llm.corpus import map_with_ids, read_table, staged

SEQUENCE = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
#: A sequence with less free space than this is final.
NEARLY_FULL = 64
#: Each round has so many times fewer partitions than the last.
MERGED_PARTITIONS = 8
#: Items that one best-fit pass holds at a time.
ITEMS_AT_ONCE = 200_000
CACHED_WORDS = 800_000
#: Rounds end once one leaves more than this share of its items as they were.
UNCHANGED = 0.999

#: The last of the Latin letters that are encoded without normalisation; the dotted capital I is the exception.
PLAIN, DOTTED_I = "\u024f", "\u0130"
#: Byte-level vocabularies write bytes that print as themselves and give the others letters from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {byte: 0x100 + place for place, byte in enumerate(byte for byte in range(256) if byte not in _PRINTED)}

_MEMBER = ["has_id", "doc_id", "piece", "start", "length", "ids_crc32", "offset"]
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _is_plain(word: str) -> bool:
    return word.isascii() or (max(word) <= PLAIN and DOTTED_I not in word)


class WordIds(dict):
    """Token ids of white-space separated words as little-endian 32-bit bytes.

    The vocabulary never joins tokens across white space, so a text's ids are
    those of its words in a row. Words seen lately are looked up instead of
    tokenised again: a full half of the cache becomes the older half, from
    which words come back when they are used.

    Latin letters up to PLAIN have one form and one small letter, so their
    UTF-8 bytes go straight to the vocabulary, and a stop or comma after them
    is a token of its own. Other letters may be split into a letter and a mark,
    which joins the stop; such words take the tokenizer's whole way.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._tokenised(word)
        if len(self) > CACHED_WORDS // 2:
            self.older = dict(self)
            self.clear()
            self[""] = b""
        self[word] = ids
        return ids

    def _tokenised(self, word: str) -> bytes:
        if word.isalpha() and _is_plain(word):
            spelled = word.lower() if word.isascii() else word.lower().encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = [token.id for token in self.tokenizer.model.tokenize(spelled)]
        elif word[-1] in ".," and word[:-1].isalpha() and _is_plain(word):
            return self[word[:-1]] + self[word[-1]]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def tokenised_pieces(documents: DataFrame, vocabulary: str, length: int = SEQUENCE) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    Null and empty texts are one piece that holds only the end token.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = word_ids(vocabulary)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            pieces = []
            for row, text in enumerate(batch["text"]):
                ids = (ids_of.encode(text) if isinstance(text, str) else b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    pieces.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            found = pd.DataFrame(pieces, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield found.assign(doc_id=batch["doc_id"].array[found["doc_id"]])

    return map_with_ids(documents.select("doc_id", "text"), cut, PIECES_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Items by bin: longest first, each into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit n is set when some bin has n free
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            target = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
            bins[target].append(item)
        else:
            space, target = capacity, len(bins)
            bins.append([item])
        by_space[space - length].append(target)
        spaces |= 1 << (space - length)
    return bins


def _merged(members: list[np.ndarray]) -> bytes:
    """The members of several items as those of one bin, one item after the other."""
    start, shifted = 0, []
    for part in members:
        part = part.copy()
        part[:, -1] += start
        start = part[-1, -1] + part[-1, -3]
        shifted.append(part)
    return np.concatenate(shifted).tobytes()


def _pack(capacity: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []

        def flush() -> pd.DataFrame:
            items = pd.concat(waiting)
            waiting.clear()
            parts = [np.frombuffer(data, dtype=np.int64).reshape(-1, len(_MEMBER)) for data in items["members"]]
            lengths = items["used"].to_numpy()
            bins = best_fit(lengths, capacity)
            return pd.DataFrame(
                {
                    "used": [int(lengths[items_of].sum()) for items_of in bins],
                    "members": [_merged([parts[item] for item in items_of]) for items_of in bins],
                }
            )

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= ITEMS_AT_ONCE:
                yield flush()
        if waiting:
            yield flush()

    return pack


def _as_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        members = batch.assign(offset=0)[_MEMBER].to_numpy(dtype=np.int64)
        yield pd.DataFrame({"used": batch["length"], "members": [row.tobytes() for row in members]})


def _placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = [np.frombuffer(data, dtype=np.int64).reshape(-1, len(_MEMBER)) for data in batch["members"]]
        if not parts:
            continue
        rows = pd.DataFrame(np.concatenate(parts), columns=_MEMBER)
        rows["doc_id"] = rows["doc_id"].astype("Int64").where(rows["has_id"] == 1)
        rows["sequence_id"] = np.repeat(batch["sequence_id"].to_numpy(), [len(part) for part in parts])
        yield rows.drop(columns="has_id")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` is a result of ``tokenised_pieces``; none may be longer than
    ``capacity``. Sequences are filled from 0 without gaps.
    """
    schema = "used long, members binary"
    marked = pieces.withColumns({"has_id": F.col("doc_id").isNotNull(), "doc_id": F.coalesce("doc_id", F.lit(0))})
    items = staged(marked.mapInPandas(_as_items, schema), "pieces")
    partitions, waiting = items.rdd.getNumPartitions(), items.count()
    final = []
    while True:
        packed = staged(items.mapInPandas(_pack(capacity), schema), "sequences")
        before, waiting = waiting, packed.filter(F.col("used") <= capacity - NEARLY_FULL).count()
        if partitions <= 1 or packed.count() > UNCHANGED * before:
            final.append(packed)
            break
        final.append(packed.filter(F.col("used") > capacity - NEARLY_FULL))
        partitions = -(-partitions // MERGED_PARTITIONS)
        items = packed.filter(F.col("used") <= capacity - NEARLY_FULL).repartition(partitions)
    sequences = final[0]
    for more in final[1:]:
        sequences = sequences.unionByName(more)
    numbered = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    return numbered.mapInPandas(_placed, PIECES_SCHEMA + ", sequence_id long, offset long")


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    ``documents`` needs ``doc_id`` and ``text``. ``vocabulary`` is the path of
    a tokenizer file that every executor can open; by default it lies in the
    folder TOKENIZER_DIR names. Returns ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Repeated rows
    are packed as often as they occur; an empty table gives an empty result.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_pieces(tokenised_pieces(documents, vocabulary, capacity), capacity)


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pack_documents(read_table(spark, tables_dir, "documents"))
