"""License texts, lists of licenses, long notice files and ids beside null ids; the texts are made up for the test."""

import re
import time

from fundledger.llm.license_scan import Cover, scan_licenses, scan_text


def test_license_texts_and_lists():
    for text, labels in {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this": "mit",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2,mit",
        "License: GPL-2.0-or-later AND MIT": "gpl-2,mit",
        "The driver must have a license. Ruby was there": "",
        "My license and the python": "",
    }.items():
        assert scan_text(text)[5] == labels, text


def test_time_grows_with_the_text():
    for text in ("License: MIT\n" * 80_000, "cc by nc " * 110_000, "MIT license, BSD license, " * 40_000):
        started = time.process_time()
        found = scan_text(text)
        assert found[5] and time.process_time() - started < 10
    assert scan_text("cc by nc " * 1000)[:4] == (3000, 1000, 0, 2997)


def test_cover_knows_contained_intervals():
    cover, added = Cover(), []
    for step in range(400):
        start, size = step * 37 % 101, step * 13 % 17 + 1
        inside = any(low <= start and start + size <= high for low, high in added)
        assert cover.contains(start, start + size) == inside
        if step % 3 == 0:
            cover.add(start, start + size)
            added.append((start, start + size))


def test_base_columns_match_plain_search(spark):
    texts = ["Under the MIT License, cc-by-nc CC BY NC", "apache license version 2 version 2", None, "", "x" * 10, "cc by nc by nc"]
    rows = [(2**60 + 2 * number + 1, text, "x") for number, text in enumerate(texts)] + [(None, "cc by nc", "x")]
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    expected = []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = sorted((i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        places = [place for place, _ in at] or [None]
        expected.append((doc_id, len(words), len(at), places[0], places[-1], ",".join(sorted({label for _, label in at}))))
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string"))
    columns = found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert sorted(map(tuple, columns.collect()), key=str) == sorted(expected, key=str)
