"""Donor-name normal forms and variant detection on built rows (names made up for the test)."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from fundledger.plans import quality


def test_normal_form_matches_python_casefold(spark):
    names = ["Anna  Strauß", " ANNA STRAUSS ", "Jo Smith", "jo smith", "ΟΔΥΣΣΕΥΣ", "Café  Noir", "ﬁona ﬂett"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(quality.normal_name(F.col("name"))).collect()]
    assert got == [" ".join(n.split()).casefold() for n in names]


def test_case_folding_of_all_characters(spark):
    # Spark may know later characters than Python, which takes those for unassigned.
    codes = [code for code in range(0x20, 0x20000) if unicodedata.category(chr(code)) not in ("Cs", "Cn")]
    rows = spark.createDataFrame([(chr(code),) for code in codes], "c string").select("c", quality.case_folded(F.col("c")))
    assert [row for row in rows.collect() if row[1] != row[0].casefold()] == []


def test_variants_group_names_by_normal_form(spark):
    rows = [
        ("t1", "c1", "Ann Lee"),
        ("t2", "c1", "Ann Lee"),
        ("t3", "c2", "ann lee"),
        ("t4", "c3", "Ann  Lee "),
        ("t5", "c4", "Bo Cy"),
        ("t6", "c5", "Bø Cy"),  # an accent keeps names apart
        ("t7", "c6", None),
    ]
    ledger = spark.createDataFrame(
        [(t, c, n, dt.datetime(2024, 1, 1)) for t, c, n in rows],
        "bank_transaction_id string, contact_id string, name string, date timestamp_ntz",
    )
    got = {r["name"]: tuple(r) for r in quality.donor_name_variants(ledger).collect()}
    assert got == {
        "Ann Lee": ("ann lee", "Ann Lee", 1, 2),
        "ann lee": ("ann lee", "ann lee", 1, 1),
        "Ann  Lee ": ("ann lee", "Ann  Lee ", 1, 1),
    }
