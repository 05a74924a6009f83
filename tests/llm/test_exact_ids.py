"""Ids beyond the exact range of floats beside missing ones, regular letter patterns and high repetition rates."""

import os

import pytest

from fundledger.llm.chat_format import digest_conversations, format_conversations
from fundledger.llm.exact_dedup import exact_duplicates, text_digest, update_index
from fundledger.llm.near_duplicates import linked_documents
from fundledger.llm.repeated_passages import remove_repeated_passages
from fundledger.llm.sequence_packing import pack_documents
from fundledger.llm.source_mixing import mix_sources, poisson_steps

LARGE = 2**60 + 1, 2**60 + 3
PASSAGE = " ".join(f"word{n}" for n in range(60))


@pytest.fixture(scope="module")
def large_ids(spark):
    rows = [(LARGE[1], PASSAGE), (None, PASSAGE), (LARGE[0], PASSAGE), (None, "other")]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)


def test_document_ids_stay_exact(large_ids):
    ids = [None, None, *LARGE]

    def found(result, column="doc_id"):
        return sorted((row[column] for row in result.collect()), key=lambda id_: id_ or 0)

    exact, near = exact_duplicates(large_ids), linked_documents(large_ids)
    assert found(exact) == found(near) == ids
    assert found(exact, "keep_id") == found(near, "component_id") == [None, *LARGE[:1] * 3]
    removed = {(row["doc_id"], row["n_removed"]) for row in remove_repeated_passages(large_ids).collect()}
    assert removed == {(LARGE[0], 0), (LARGE[1], 60), (None, 60), (None, 0)}
    vocabulary = os.environ.get("TOKENIZER_DIR")
    if vocabulary:
        assert found(pack_documents(large_ids)) == ids


def test_kept_ids_stay_exact_when_texts_are_retired(spark):
    texts = spark.createDataFrame([(LARGE[0], "a", 0), (LARGE[1], "b", 1)], "doc_id long, text string, row long")
    added = texts.select(text_digest("text").alias("digest"), "doc_id", "row").coalesce(1)
    index = update_index(update_index(None, added), retired=added.filter("row = 0").select("digest"))
    assert [row["keep_id"] for row in index.collect()] == [LARGE[1]]


def test_conversation_ids_stay_exact(spark):
    # Turns made up for the test.
    turns = [(LARGE[0], 0, "user", "a"), (LARGE[1], 0, "user", "b"), (None, 0, "user", "c")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").coalesce(1)
    digests = digest_conversations(format_conversations(table)).collect()
    assert {(row["conv_id"], row["n_turns"]) for row in digests} == {(LARGE[0], 1), (LARGE[1], 1), (None, 1)}


def test_regular_letter_patterns_are_different_words(spark):
    pattern = "".join("ab"[place.bit_count() % 2] for place in range(4096))
    swapped = pattern.translate(str.maketrans("ab", "ba"))
    rows = [(1, pattern), (2, swapped), (3, f"{pattern} {PASSAGE}"), (4, f"{swapped} {PASSAGE}"), (5, "a"), (6, "a\0")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {row["doc_id"]: row["component_id"] for row in linked_documents(table).collect()}
    assert groups == {1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6}
    removed = {row["doc_id"]: row["n_removed"] for row in remove_repeated_passages(table).collect()}
    assert removed == {1: 0, 2: 0, 3: 0, 4: 60, 5: 0, 6: 0}


def test_cumulative_poisson_probabilities(spark):
    rates = spark.createDataFrame([("none", 0.0), ("low", 0.5), ("high", 1_000_000.0), (None, 2.0)], "source string, rate double")
    steps = {row["source"]: row["steps"] for row in poisson_steps(rates).collect()}
    assert steps["none"] == [1.0]
    assert steps["low"][:3] == pytest.approx([0.60653066, 0.90979599, 0.98561232])
    assert steps[None][:3] == pytest.approx([0.13533528, 0.40600585, 0.67667642])
    assert steps["high"][1_000_000] == pytest.approx(0.5 + 2 / 3 / (2 * 3.14159265 * 1e6) ** 0.5, abs=1e-6)
    assert steps["high"][-1] == pytest.approx(1)


def test_a_rare_document_is_repeated_to_half_the_mixture(spark):
    table = spark.range(40_000).selectExpr("id AS doc_id", "'text' AS text", "if(id = 0, 'rare', 'common') AS source")
    mixed = mix_sources(table, {"rare": 0.5, "common": 0.5})
    assert mixed.filter("source = 'rare'").count() == pytest.approx(20_000, rel=0.05)
