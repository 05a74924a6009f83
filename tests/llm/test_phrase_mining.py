"""The phrase miner against plain counting in Python."""

import re
from collections import Counter, defaultdict

import pytest

from fundledger.llm.phrase_mining import common_phrases


def plainly(rows, min_count, top):
    """Expected result for ``rows`` of (lang, text)."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[shift:] for shift in range(size))))
    expected = []
    for lang, found in counts.items():
        total = sum(count for phrase, count in found.items() if len(phrase) == 1)
        longer = defaultdict(int)
        for phrase, count in found.items():
            if len(phrase) == 3 and count >= min_count:
                for pair in (phrase[:2], phrase[1:]):
                    longer[pair] = max(longer[pair], count)
        ranked = []
        for phrase, a in found.items():
            if len(phrase) == 1 or a < min_count or 100 * longer.get(phrase, -1) >= 50 * a:
                continue
            cuts = [(1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(expected)


ROWS = [
    ("en", "New York, new york; NEW\tYORK city. The city of New York"),
    ("en", "new york city hall! new york city hall\nnew york\x0bcity"),
    ("en", None),
    ("en", ""),
    ("en", " ..,, \t "),
    ("en", "a a a a a a"),
    ("de", "grüße aus köln. Grüße aus Köln, GRÜßE AUS KÖLN"),
    (None, "no language here, no language there, no language"),
    ("en", "new york city hall! new york city hall\nnew york\x0bcity"),
    ("fr", "x"),
]


def result(spark, rows, **parameters):
    documents = spark.createDataFrame([(*row, "other") for row in rows], "lang string, text string, phrase string")
    return sorted(tuple(row) for row in common_phrases(documents, **parameters).collect())


@pytest.mark.parametrize("top", [3, 100])
def test_odd_rows_count_like_plain_python(spark, top):
    assert result(spark, ROWS, min_count=2, top=top) == plainly(ROWS, 2, top)


def test_table_without_text(spark):
    assert result(spark, []) == []
    assert result(spark, [("en", None)]) == []


def test_documents_count_like_plain_python(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = [tuple(row) for row in documents.select("lang", "text").collect()]
    assert result(spark, rows) == plainly(rows, 10, 2000)
