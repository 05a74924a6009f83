"""License mentions in documents, found by ordered signature rules.

A text is reduced to its lower-case words, joined by single spaces, so that
punctuation and line breaks cannot hide a mention. Three fixed phrases are
always reported. Beyond them, every license of LICENSES is combined with every
way to state a license in STATEMENTS, which gives several hundred regular
expressions, and the opening words of well-known license texts stand for the
whole text. A rule runs only on texts that contain its keyword, alone or with
a version attached as in "GPLv3". The statement that ranks higher wins, then
the longer one, and a license named inside it is dropped: the general public
license inside "lesser general public license" is not reported. Licenses named
side by side are all reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm.corpus import read_table

#: Phrases that are labels by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Keyword, name and label of each license. One word of every match is the keyword, alone or with a version attached.
LICENSES = [
    ("mit", r"mit", "mit"),
    ("expat", r"expat", "mit"),
    ("x11", r"x11", "x11"),
    ("isc", r"isc", "isc"),
    ("zlib", r"zlib(?: libpng)?", "zlib"),
    ("boost", r"boost(?: software)?", "boost"),
    ("unlicense", r"unlicense", "unlicense"),
    ("wtfpl", r"wtfpl", "wtfpl"),
    ("apache", r"apache(?: software)?", "apache"),
    ("artistic", r"artistic", "artistic"),
    ("bsd", r"(?:2 clause|simplified) bsd|bsd 2 clause", "bsd-2-clause"),
    ("bsd", r"(?:3 clause|new|modified) bsd|bsd 3 clause", "bsd-3-clause"),
    ("bsd", r"bsd(?: style)?", "bsd"),
    ("gpl", r"(?:gnu )?gpl", "gpl"),
    ("lgpl", r"(?:gnu )?lgpl", "lgpl"),
    ("agpl", r"(?:gnu )?agpl", "agpl"),
    ("general", r"(?:gnu )?general public", "gpl"),
    ("lesser", r"(?:gnu )?lesser general public", "lgpl"),
    ("library", r"(?:gnu )?library general public", "lgpl"),
    ("affero", r"(?:gnu )?affero general public", "agpl"),
    ("documentation", r"(?:gnu )?free documentation", "gfdl"),
    ("mozilla", r"mozilla public", "mpl"),
    ("mpl", r"mpl", "mpl"),
    ("eclipse", r"eclipse public", "epl"),
    ("common", r"common (?:public|development and distribution)", "cddl"),
    ("european", r"european union public", "eupl"),
    ("microsoft", r"microsoft (?:public|reciprocal)", "ms-pl"),
    ("python", r"python(?: software foundation)?", "psf"),
    ("php", r"php", "php"),
    ("ruby", r"ruby", "ruby"),
    ("openssl", r"openssl", "openssl"),
    ("font", r"(?:sil )?open font", "ofl"),
    ("database", r"open (?:data commons )?(?:open )?database", "odbl"),
    ("government", r"open government", "ogl"),
    ("cc0", r"(?:creative commons )?cc0", "cc0"),
    ("by", r"(?:cc|creative commons) by", "cc-by"),
    ("sa", r"(?:cc|creative commons) by sa", "cc-by-sa"),
    ("nd", r"(?:cc|creative commons) by nd", "cc-by-nd"),
    ("nc", r"(?:cc|creative commons) by nc", "cc-by-nc"),
    ("nc", r"(?:cc|creative commons) by nc sa", "cc-by-nc-sa"),
    ("nc", r"(?:cc|creative commons) by nc nd", "cc-by-nc-nd"),
    ("attribution", r"creative commons attribution", "cc-by"),
    ("sharealike", r"creative commons attribution sharealike", "cc-by-sa"),
    ("noncommercial", r"creative commons attribution noncommercial", "cc-by-nc"),
]

#: Keyword, words and label of licenses that are given by their own text.
LICENSE_TEXTS = [
    ("hereby", r"permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("hereby", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("redistribution", r"redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("unencumbered", r"this is free and unencumbered software released into the public domain", "unlicense"),
]
TEXT_CONFIDENCE = 0.95

#: Other words between the licenses of a list such as "MIT OR Apache-2.0".
_LISTED = "|".join(sorted({keyword for keyword, *_ in LICENSES} | {"gnu", "public", "clause", "only", "or", "later", "licen[cs]e", "v?[0-9]"}))
#: Ways to state a license, most reliable first, with the confidence in each.
STATEMENTS = [
    (r"spdx license identifier {name}(?: only| or later)?", 0.99),
    (r"(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?{name}(?: licen[cs]e)?", 0.95),
    (r"(?:subject to|governed by|covered by|terms of) (?:the )?{name} licen[cs]e", 0.9),
    (r"{name} licen[cs]e", 0.7),
    (r"licen[cs]e\xff {name}", 0.6),
    (rf"(?:licen[cs]e|identifier|under)(?: (?:{_LISTED})){{{{1,8}}}} (?:or|and) {{name}}", 0.6),
]
#: A version that belongs to the name, as in "GPLv3 license", and one at the end.
_OWN_VERSION = r"(?: ?v?(?P<own>[1-9])(?: [0-9])?(?! clause)(?= ))?"
_VERSION = r"(?:(?: international| version| v)* v?(?P<version>[1-9])(?: [0-9])?(?! clause)(?= ))?"
#: The word license where it opens a statement: after a comma or the like, or before a colon as in "License: MIT".
_OPENING = re.compile(
    rb"(?:^|[,;.(\[{])[\s\"'*-]*licen[cs]e(?![a-z0-9\x80-\xff])|(?<![a-z0-9\x80-\xff])licen[cs]e(?=[\"'\])*]*\s*[:=])", re.IGNORECASE
)
#: Put after the word license where it opens a statement; UTF-8 has no such byte.
_OPENS = b"\xff"
#: Byte map that lower-cases A-Z and makes a space of every ASCII byte but letters and digits.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

RESULT_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)

_NAMES = [column.split()[0] for column in RESULT_SCHEMA.split(", ")]
_KINDS = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]


@cache
def rules() -> dict[bytes, list[tuple[int, float, str, re.Pattern]]]:
    """Rank, confidence, label and expression of the rules of each keyword."""
    found: dict[bytes, list] = {}
    for keyword, name, label in LICENSES:
        for rank, (statement, confidence) in enumerate(STATEMENTS):
            statement = re.sub(r"licen\[cs\]e\b", lambda word: rf"{word[0]}\xff?", statement)
            pattern = f"(?<= ){statement.format(name=f'(?P<name>(?:{name}){_OWN_VERSION})')}{_VERSION}(?= )"
            found.setdefault(keyword.encode(), []).append((rank, confidence, label, re.compile(pattern.encode("latin-1"))))
    for keyword, text, label in LICENSE_TEXTS:
        pattern = f"(?<= )(?P<name>{text})(?P<own>)(?P<version>)(?= )"
        found.setdefault(keyword.encode(), []).append((0, TEXT_CONFIDENCE, label, re.compile(pattern.encode())))
    return found


class Cover:
    """Intervals that tell whether one of them contains a given one.

    Only those that no other contains are kept, so starts and ends both grow.
    """

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def contains(self, start: int, end: int) -> bool:
        place = bisect_right(self.starts, start) - 1
        return place >= 0 and self.ends[place] >= end

    def add(self, start: int, end: int) -> None:
        if not self.contains(start, end):
            first, last = bisect_left(self.starts, start), bisect_right(self.ends, end)
            self.starts[first : max(first, last)] = [start]
            self.ends[first : max(first, last)] = [end]


@cache
def keywords() -> dict[bytes, bytes]:
    """The keyword for each word that makes its rules run."""
    attached = [b"%s%d" % (sign, number) for sign in (b"", b"v") for number in range(1, 10)]
    return {keyword + version: keyword for version in (*attached, b"") for keyword in rules()}


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of characters beyond ASCII, with A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if isinstance(text, str) else []


def detections(text: str | None, words: list[bytes], joined: bytes) -> list[tuple[int, int, str, float]]:
    """Start, end, label and confidence of the rule matches whose license no better match names.

    In "MIT License. Python" the word license belongs to the first name and
    does not state the second; in "License: ISC, License: MIT" it opens both.
    """
    if b" licen" in joined:
        marked = _OPENING.sub(rb"\g<0>" + _OPENS, text.encode("utf-8", "surrogatepass"))
        joined = b" %s " % b" ".join(marked.translate(_WORD_BYTES).split())
    matches = []
    for keyword in {keywords()[word] for word in keywords().keys() & set(words)}:
        for rank, confidence, label, pattern in rules()[keyword]:
            for match in pattern.finditer(joined):
                version = match["own"] or match["version"]
                name = f"{label}-{version.decode()}" if version and not label.startswith("cc") else label
                own = [match.span("name")]
                if match[0].startswith((b"license ", b"licence ")):
                    own.append((match.start(), match.start() + len(b"license")))
                matches.append((rank, match.start() - match.end(), match.start(), match.end(), name, confidence, own))
    kept: list[tuple[int, int, str, float]] = []
    cover = Cover()
    for _, _, start, end, name, confidence, own in sorted(matches):
        if not any(cover.contains(*part) for part in own):
            kept.append((start, end, name, confidence))
            cover.add(start, end)
    return kept


def scan_text(text: str | None) -> tuple:
    """The result columns after ``doc_id`` for one text."""
    words = words_of(text)
    joined = b" %s " % b" ".join(words)
    places, base = [], set()
    for phrase, label in PHRASES.items():
        before, word, at = 0, 0, joined.find(f" {phrase} ".encode())
        while at >= 0:
            word += joined.count(b" ", before, at)
            places.append(word)
            base.add(label)
            before, at = at, joined.find(f" {phrase} ".encode(), at + 1)
    found = detections(text, words, joined)
    doubt = 0.0 if base else 1.0
    for *_, confidence in found:
        doubt *= 1 - confidence
    labels = base | {name for _, _, name, _ in found}
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), 1 - doubt


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License findings for each row of ``documents`` (``doc_id``, ``text``; others are ignored).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places of the fixed phrases, in words from 0; ``labels`` adds what the
    rules find, and ``score`` is the confidence that the text states a license.
    Null texts count as empty: no words, no labels and a score of 0.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_text(text) for text in batch["text"].to_pylist()]
            columns = zip(*found) if found else [()] * len(_KINDS)
            arrays = [pa.array(column, kind) for column, kind in zip(columns, _KINDS, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], _NAMES)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, RESULT_SCHEMA)


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_licenses(read_table(spark, tables_dir, "documents"))
