"""Language prediction by held-out accuracy, and its kernel against plain sets."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fundledger.llm.language_id import WINDOW_BYTES, Spectrum, predicted_languages, sequences

SCHEMA = "doc_id long, text string, lang string, score string, readable string, place string"


def test_kernel_counts_shared_sequences():
    """Product of two presence vectors against sets of byte sequences."""
    texts = ["Das ist gut. Gut!", "das war gut", "été à la plage", "", "ñ" * WINDOW_BYTES + "das ist"]
    numbers = np.unique(np.concatenate([part for _, _, found in sequences(pa.array(texts)) for part in found]))
    vectors = Spectrum(numbers[numbers >= 0]).averages(pa.array([*texts, None]))

    def held(text):
        data = "".join(c if c.isalpha() else " " for c in text.lower()).encode() + b"   "
        return [
            {data[place : place + length] for place in range(start, min(start + WINDOW_BYTES, len(data) - 3)) for length in (1, 2, 3)}
            for start in range(0, len(data), WINDOW_BYTES)
        ]

    def alike(one, other):
        pairs = [(a, b) for a in held(one) for b in held(other)]
        return sum(len(a & b) / max(len(a) * len(b), 1) ** 0.5 for a, b in pairs) / len(pairs)

    for i, one in enumerate(texts):
        for j, other in enumerate(texts):
            assert abs(vectors[i] @ vectors[j] - alike(one, other)) < 1e-3, (one[:20], other[:20])
    assert not vectors[-1].any()


def test_held_out_documents_get_their_language(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = predicted_languages(documents).join(documents.select("doc_id", "lang"), "doc_id").filter("held_out")
    right, size = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert size > 100 and right >= 0.97 * size


def test_odd_rows(spark):
    words = {"de": "der hund und die katze schlafen über", "fr": "le chien et les chats été où"}
    rows = [(number, words[lang], lang, "x", "x", "x") for number in range(40) for lang in words]
    odd = [(2**60 + 1, None), (2**60 + 3, ""), (None, "12 .. 34"), (None, "der hund"), (7, "les chats " * 30_000)]
    rows += [(doc_id, text, None, "x", "x", "x") for doc_id, text in odd]
    found = predicted_languages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert all(0 <= row["score"] <= 1 for row in found)
    found = {(row["doc_id"], row["lang_pred"]) for row in found}
    assert {(2**60 + 1, "und"), (2**60 + 3, "und"), (None, "und"), (None, "de"), (7, "fr")} <= found


def test_nothing_to_learn_from(spark):
    rows = [(1, "some text", None, "x", "x", "x")]
    assert [tuple(row) for row in predicted_languages(spark.createDataFrame(rows, SCHEMA)).collect()] == [(1, False, "und", 0.0)]
    assert predicted_languages(spark.createDataFrame([], SCHEMA)).collect() == []
