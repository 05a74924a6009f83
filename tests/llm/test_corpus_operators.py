"""The corpus operators against brute force and exact round trips, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundledger.llm import chat_format, corpus, near_duplicates, repeated_passages
from fundledger.llm.corpus import read_table, staged
from fundledger.llm.exact_dedup import CuckooFilter, drop_exact_duplicates, exact_duplicates, text_digest, update_index
from fundledger.llm.license_scan import scan_licenses, scan_text
from fundledger.llm.quality_classifier import keep_good_quality, quality_scores
from fundledger.llm.quality_rules import apply_quality_rules
from fundledger.llm.sequence_packing import WordIds, pack_documents
from fundledger.llm.source_mixing import mix_sources
from fundledger.llm.toxicity import toxicity_scores

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row string, kept string"


def made_up(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefg", k=rng.randint(1, 6))) for _ in range(words))


def rows() -> list[tuple]:
    """Copies, near copies, shared passages, nulls, repeated rows, junk and a very long text."""
    base, passage = made_up(1, 200), made_up(2, 60)
    near = base.split()
    near[100] = "changed"
    texts = [
        (1, base),
        (2, base.replace(" ", "\n ", 5)),
        (3, " ".join(near)),
        (4, f"{made_up(3, 90)} {passage} {made_up(4, 40)}"),
        (5, f"{made_up(5, 30)}\t{passage}"),
        (5, f"{made_up(5, 30)}\t{passage}"),
        (6, None),
        (7, ""),
        (8, " \n\t "),
        (9, "one two three"),
        (10, "One TWO three"),
        (None, base),
        (None, None),
        (11, "line of words\nline of words\n$$$ &&& !!"),
        (12, "Released under the MIT License. Apache License, Version 2.0; GNU Lesser General Public License v3"),
        (13, made_up(6, 30_000)),
        (14, "été ÀB   x\x1fy <|endoftext|> don't 'S 12,5"),
    ]
    return [(doc_id, text, "en", "a" if i % 3 else None, None, "s", "r", "k") for i, (doc_id, text) in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return staged(spark.createDataFrame(rows(), SCHEMA).repartition(3), "test-documents")


@pytest.fixture(scope="module")
def empty(spark):
    return staged(spark.createDataFrame([], SCHEMA), "test-empty")


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")


def test_every_operator_takes_an_empty_table(empty, no_labels):
    results = [
        apply_quality_rules(empty, no_labels),
        mix_sources(empty),
        chat_format.digest_conversations(chat_format.format_conversations(empty.selectExpr("doc_id conv_id", "1 turn", "lang role", "text"))),
        scan_licenses(empty),
        exact_duplicates(empty),
        near_duplicates.linked_documents(empty),
        quality_scores(empty, no_labels),
        pack_documents(empty),
        repeated_passages.remove_repeated_passages(empty),
        toxicity_scores(empty, no_labels),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_exact_duplicates_keep_the_smallest_id(documents):
    def normal(text):
        return hashlib.sha256(re.sub(SPACE, " ", text or "").encode()).hexdigest()

    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows():
        groups.setdefault(normal(text), []).append(doc_id)
    found = exact_duplicates(documents).collect()
    assert len(found) == len(rows())
    for row in found:
        members = groups[row["text_sha256"]]
        assert row["group_size"] == len(members)
        assert row["keep_id"] == min((m for m in members if m is not None), default=None)
    assert sum(row["kept"] for row in found) == len(groups)
    left = drop_exact_duplicates(documents)
    assert left.columns == documents.columns and left.count() == len(groups)


def test_decisions_stay_with_their_rows_when_each_reading_has_another_order(spark):
    def reordered(batches):
        table = pd.concat(batches)
        yield table.sample(frac=1, random_state=random.SystemRandom().randrange(2**32))

    texts = [(i, made_up(100 + i % 30, 60 + i % 30)) for i in range(60)]
    table = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1).mapInPandas(reordered, "doc_id long, text string")
    for drop in (drop_exact_duplicates, near_duplicates.drop_near_duplicates):
        assert sorted(map(tuple, drop(table).collect())) == texts[:30]
    left = repeated_passages.remove_repeated_passages(table).collect()
    assert sorted((row["doc_id"], row["kept_text"]) for row in left) == texts[:30] + [(i, "") for i in range(30, 60)]


def test_index_forgets_retired_texts_and_survives_growth(spark):
    texts = staged(spark.range(6000).selectExpr("id doc_id", "concat('text ', id % 5000) text", "id row"), "test-texts")
    digests = texts.select("doc_id", "row", text_digest("text").alias("digest"))
    index = staged(update_index(None, digests), "test-index")
    assert index.count() == 5000 and index.filter("group_size = 2").count() == 1000
    again = update_index(index, added=digests.filter("doc_id = 5003"), retired=digests.filter("doc_id < 10")).collect()
    assert len(again) == 4991
    assert [row["keep_id"] for row in again if row["group_size"] == 1 and row["keep_id"] >= 5000] == [5003]


def test_cuckoo_filter_has_no_false_negatives():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    index = CuckooFilter(1024)
    assert all(index.add(digest) for digest in digests)
    for digest in digests[:1000]:
        index.remove(digest)
    assert all(digest in index for digest in digests[1000:])
    assert sum(digest in index for digest in digests[:1000]) < 20


def test_near_duplicates_match_brute_force(documents):
    def shingles(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [(doc_id, shingles(text)) for doc_id, text, *_ in rows()]
    found = near_duplicates.linked_documents(documents).collect()
    assert sorted(row["n_shingles"] for row in found) == sorted(len(found) for _, found in sets)
    component = {row["doc_id"]: row["component_id"] for row in found if row["doc_id"] is not None}
    assert component == {**{i: i for i in range(1, 15)}, 2: 1, 3: 1, 10: 9}
    assert sum(row["first"] for row in found) == len(rows()) - 5


def test_divided_regions_lose_no_link(monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_DOCUMENTS", 10)
    rng = np.random.default_rng(3)
    sets = []
    for centre in range(40):
        core = rng.integers(0, 2**63, 100, dtype=np.uint64)
        sets += [np.unique(np.concatenate([core[rng.random(100) > 0.08], rng.integers(0, 2**63, 4, dtype=np.uint64)])) for _ in range(6)]

    def groups(links):
        root = list(range(len(sets)))
        for one, other in links:
            old, new = root[one], root[other]
            root = [new if r == old else r for r in root]
        return [root.index(r) for r in root]

    every = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))
    ]
    assert groups(near_duplicates.Sets(sets).join(np.arange(len(sets)))) == groups(every)


def test_large_regions_are_joined_block_by_block(documents, monkeypatch):
    whole = sorted(map(tuple, near_duplicates.linked_documents(documents).collect()), key=str)
    monkeypatch.setattr(near_duplicates, "REGION_SHINGLES", 100)
    assert sorted(map(tuple, near_duplicates.linked_documents(documents).collect()), key=str) == whole


def test_chains_through_a_large_group_of_near_copies(spark, monkeypatch):
    """Neighbours of a chain link, its ends do not; links cross the blocks of one large region."""
    monkeypatch.setattr(near_duplicates, "REGION_SHINGLES", 2_000)
    base, texts = made_up(40, 200).split(), []
    for copy in range(60):
        texts.append([*base[:copy], f"copy{copy}", *base[copy + 1 :]])
    for start in (made_up(41, 200).split(), base):
        for changed in range(0, 120, 3):
            texts.append([f"new{at}" if at * 7 % 200 < changed else word for at, word in enumerate(start)])
    sets = [{tuple(text[at : at + 5]) for at in range(len(text) - 4)} for text in texts]
    smallest = list(range(len(texts)))
    for one in range(len(texts)):
        for other in range(one):
            if 100 * len(sets[one] & sets[other]) >= 80 * len(sets[one] | sets[other]) and smallest[one] != smallest[other]:
                low, high = sorted((smallest[one], smallest[other]))
                smallest = [low if root == high else root for root in smallest]
    table = staged(spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string"), "chains")
    found = {row["doc_id"]: row["component_id"] for row in near_duplicates.linked_documents(table).collect()}
    assert found == dict(enumerate(smallest))
    assert 1 < len(set(smallest)) < len(texts) / 2


def test_repeated_passages_match_brute_force(documents):
    texts = [(doc_id, re.findall(WORD, text or "")) for doc_id, text, *_ in rows()]
    places: dict[tuple, int] = {}
    for doc_id, words in texts:
        for i in range(len(words) - 49):
            window = tuple(words[i : i + 50])
            places[window] = min(places.get(window, 99), 99 if doc_id is None else doc_id)
    expected = []
    for doc_id, words in texts:
        covered = {
            j for i in range(len(words) - 49) if places[tuple(words[i : i + 50])] < (99 if doc_id is None else doc_id) for j in range(i, i + 50)
        }
        expected.append((doc_id, len(words), len(covered), " ".join(w for j, w in enumerate(words) if j not in covered)))
    found = repeated_passages.remove_repeated_passages(documents).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert sum(row["n_removed"] > 0 for row in found) >= 4


def test_windows_that_differ_in_the_last_bytes_of_their_hash_are_not_repeats(monkeypatch):
    hashes = repeated_passages.window_hashes
    last_bytes = np.uint64(0xFFFF << 48)
    monkeypatch.setattr(repeated_passages, "window_hashes", lambda words, n: hashes(words, n) & last_bytes if n == 50 else hashes(words, n) * np.uint64(0))
    found = []
    for i in (1, 2):
        batch = pa.record_batch({"id": [i], "row": [i], "text": [made_up(50 + i, 60)]})
        found += repeated_passages.suffixes(iter([batch]))
    assert sum(batch.num_rows for batch in found)
    assert sum(batch.num_rows for batch in repeated_passages.repeated_suffixes(iter(found))) == 0


def test_packing_is_gapless_and_keeps_every_token(documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    placed = pack_documents(documents).toPandas().sort_values(["sequence_id", "offset"])
    ends = placed["offset"] + placed["length"]
    assert ((placed["offset"] == 0) | (placed["offset"] == ends.shift())).all() and ends.max() <= 4096
    expected = []
    for doc_id, text, *_ in rows():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected += [(doc_id or 0, at, zlib.crc32(ids[at : at + 4096].tobytes())) for at in range(0, len(ids), 4096)]
    assert sorted(zip(placed["doc_id"].fillna(0), placed["start"], placed["ids_crc32"], strict=True)) == sorted(expected)
    assert placed["sequence_id"].nunique() == -(-placed["length"].sum() // 4096)


def test_words_before_a_stop_have_the_ids_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, ids = Tokenizer.from_file(path), WordIds(path)
    for word in ("AL\u0130.", "\u0915\u0958,", "\u09a1\u09dc.", "caf\u00e9.", "plain.", "plain,"):
        assert np.frombuffer(ids.encode(word), dtype="<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids


def test_license_phrases_and_rules(documents):
    found = {row["doc_id"]: row for row in scan_licenses(documents).collect()}
    row = found[12]
    assert (row["n_base"], row["first_word"], row["last_word"]) == (2, 1, 5)
    assert row["base_labels"] == "apache-2,mit" and row["labels"] == "apache-2,lgpl-3,mit"
    assert 0.9 < row["score"] <= 1
    assert (found[6]["n_words"], found[6]["labels"], found[6]["score"], found[6]["first_word"]) == (0, "", 0.0, None)


def test_versions_attached_to_a_license_name():
    for text, label in {
        "licensed under GPLv3": "gpl-3",
        "License: GPLv2+": "gpl-2",
        "released under the LGPLv2.1.": "lgpl-2",
        "the AGPLv3 license": "agpl-3",
        "GPL v3 license": "gpl-3",
    }.items():
        assert scan_text(text)[5] == label, text


def test_licenses_named_side_by_side():
    for text, labels in {
        "License: ISC, License: MIT": "isc,mit",
        "License: ISC\nLicense: MIT\nLicense: Zlib": "isc,mit,zlib",
        "license ISC, license MIT": "isc,mit",
        "MIT license, 2-clause BSD license": "bsd-2-clause,mit",
        "The MIT License. Python is needed": "mit",
        "License: Apache License 2.0": "apache-2",
        "License: GNU Lesser General Public License v3": "lgpl-3",
    }.items():
        assert scan_text(text)[5] == labels, text


def test_quality_rule_counts_match_brute_force(documents, no_labels):
    expected = []
    for doc_id, text, *_ in rows():
        text = text or ""
        words = re.findall(WORD, text)
        seen: dict[tuple, list[int]] = {}
        for i in range(len(words) - 7):
            seen.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)))
    found = apply_quality_rules(documents, no_labels)
    counts = found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(expected, key=str)
    assert found.filter("kept = base_failed").count() == 0


def test_chat_turns_come_back_from_the_output(spark):
    # Made-up turns that imitate the control strings of chat formats.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]"), ("assistant", "a\\<|end|>\\"), (None, None)]
    table = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)] + [(None, 0, "assistant", "x")], "conv_id long, turn long, role string, text string")
    found = {row["conv_id"]: row for row in chat_format.digest_conversations(chat_format.format_conversations(table)).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    learnt = "".join(text for role, text in turns if role == "assistant")
    assert found[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert (found[1]["n_turns"], found[1]["loss_chars"]) == (4, len(learnt))
    assert found[1]["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
    assert found[None]["n_turns"] == 1


def test_template_that_rewrites_history_is_detected():
    def last_only(turns):
        return "".join(f"[{role}]{text if i == len(turns) - 1 else ''}" for i, (role, text) in enumerate(turns))

    spans = list(chat_format.locate_spans([("user", "hello"), ("assistant", "there")], last_only))
    assert [span.withdrawn for span in spans] == [0, 5]


def test_long_conversations_are_rendered_by_their_true_prefixes():
    def alternating(turns):
        assert all(role == ("user", "assistant")[i % 2] for i, (role, _) in enumerate(turns))
        return "".join(f"[{i} {role}]{text}" for i, (role, text) in enumerate(turns))

    # Made-up turns.
    turns = [(("user", "assistant")[i % 2], f"text {i}") for i in range(600)]
    spans = list(chat_format.locate_spans(turns, alternating))
    assert "".join(span.output for span in spans) == alternating(turns)
    assert [span.output[span.text_start : span.text_end] for span in spans] == [text for _, text in turns]


def test_mixture_reaches_its_weights_and_is_repeatable(spark):
    table = staged(spark.range(30_000).selectExpr("id doc_id", "'t' text", "if(id % 10 < 7, 'a', if(id % 10 < 9, 'b', 'c')) source"), "test-mix")
    mixed = mix_sources(table, {"a": 0.2, "b": 0.5, "c": 0.3}, size=1.5)
    counts = {row["source"]: row["count"] for row in mixed.groupBy("source").count().collect()}
    assert {name: pytest.approx(share * 45_000, rel=0.05) for name, share in (("a", 0.2), ("b", 0.5), ("c", 0.3))} == counts
    assert mixed.columns == table.columns
    assert mix_sources(table, {"a": 0.2, "b": 0.5, "c": 0.3}, size=1.5).exceptAll(mixed).isEmpty()


def test_classifiers_on_held_out_documents(spark, data_dir):
    documents, labels = (read_table(spark, f"{data_dir}/sf0.1", name) for name in ("documents", "labels"))
    quality = quality_scores(documents, labels).filter("held_out").join(labels, "doc_id").toPandas()
    assert (quality["predicted"] == quality["quality"]).mean() > 0.95
    toxic = toxicity_scores(documents, labels).filter("held_out").join(labels, "doc_id").toPandas()
    assert toxic.loc[toxic["toxic"] == 1, "predicted"].mean() > 0.7
    assert toxic.loc[toxic["toxic"] == 0, "predicted"].mean() < 0.03


def test_quality_stage_keeps_all_columns(documents, no_labels):
    kept = keep_good_quality(documents, no_labels)
    assert kept.columns == documents.columns and kept.count() == len(rows())


def test_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"bytes": [int(batch["text"].str.len().sum())]})

    def whole(group):
        return pd.DataFrame({"rows": [len(group)]})

    before = spark.conf.get(corpus.BATCH_SETTING)
    texts = spark.range(0, 3000, 1, 1).select(F.lit(1).alias("key"), F.expr("repeat('word ', 1000)").alias("text"))
    batches = corpus.staged(texts.mapInPandas(sizes, "bytes long"), "sizes").collect()
    assert sum(row["bytes"] for row in batches) == 3000 * 5000
    assert max(row["bytes"] for row in batches) <= corpus.BATCH_BYTES + 5000
    groups = corpus.staged(texts.groupBy("key").applyInPandas(whole, "rows long"), "groups").collect()
    assert [row["rows"] for row in groups] == [3000]
    assert spark.conf.get(corpus.BATCH_SETTING) == before
