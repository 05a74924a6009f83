"""Ranked search against plain scoring of every document in Python."""

import math
import re
from collections import Counter, defaultdict

from fundledger.llm import lexical_search
from fundledger.llm.lexical_search import ranked_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plainly(items, documents, results=10):
    asked = defaultdict(set)
    for item, text in items:
        asked[item].update(terms_of(text))
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    counted = [(doc_id, terms) for doc_id, terms in counted if terms]
    size, length = len(counted), sum(sum(terms.values()) for _, terms in counted)
    held = Counter(term for _, terms in counted for term in terms)
    expected = []
    for item, wanted in asked.items():
        found = []
        for doc_id, terms in counted:
            m = 10 + 90 * sum(terms.values()) * size // length
            score = 0
            for term in wanted & terms.keys():
                weight = math.floor(1000 * math.log((2 * size + 2) / (2 * held[term] + 1)))
                score += weight * (1_000_000_000 * terms[term] // (1000 * terms[term] + 8 * m))
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        expected += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(found)[:results], 1)]
    return sorted(expected, key=lambda row: row[:2])


def result(spark, items, documents):
    items = spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, doc_id long")
    documents = spark.createDataFrame([(*row, 1) for row in documents], "doc_id long, text string, item_id long")
    rows = ranked_documents(items, documents.repartition(3)).collect()
    return sorted((tuple(row) for row in rows), key=lambda row: row[:2])


LARGE = 2**60
DOCUMENTS = [
    (LARGE + 1, "The cat sat."),
    (LARGE + 3, "The cat sat."),
    (None, "The cat sat."),
    (4, None),
    (5, ""),
    (6, "?! ..."),
    (7, "Ärger im Café; CAFé, café"),
    (8, "dog " * 5000 + "cat"),
    (9, "a1 b2\x00c3 the the the"),
    (9, "a1 b2\x00c3 the the the"),
    *((100 + number, f"the cat number {number}") for number in range(30)),
]
ITEMS = [(1, "The CAT"), (2, None), (3, "café dog"), (3, "b2"), (4, "unheard"), (5, " ".join(map(str, range(200))) + " cat c3")]


def test_odd_rows_rank_like_plain_python(spark):
    assert result(spark, ITEMS, DOCUMENTS) == plainly(ITEMS, DOCUMENTS)


def test_blocks_of_items_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 70)
    assert result(spark, ITEMS, DOCUMENTS) == plainly(ITEMS, DOCUMENTS)


def test_empty_tables(spark):
    assert result(spark, [], DOCUMENTS) == []
    assert result(spark, ITEMS, []) == []


def test_tables_rank_like_plain_python(spark, data_dir):
    read = [spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet") for name in ("benchmark", "documents")]
    items, documents = ([tuple(row) for row in table.select(key, "text").collect()] for table, key in zip(read, ("item_id", "doc_id")))
    assert result(spark, items, documents) == plainly(items, documents)
