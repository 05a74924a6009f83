"""Landing the accounting API's own responses."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from fundledger.plans.ledger import land_api_pages, refresh_from_exports
from fundledger.schema import BANK_TXNS
from fundledger.sinks.storage import read_published
from fundledger.sources.tables import TASKS_PER_CORE, read_api_pages, read_bundled_pages
from tests.test_plans import plan_text

# Made-up transaction in the form the API sends.
GIFT = {
    "BankTransactionID": "t1",
    "Type": "RECEIVE",
    "Status": "AUTHORISED",
    "Contact": {"ContactID": "c1", "Name": "Ann Example ", "IsSupplier": False},
    "DateString": "2023-05-01T00:00:00",
    "SubTotal": 12.10,
    "Total": 12.10,
    "BankAccount": {"AccountID": "b1", "Name": "Current"},
    "LineItems": [{"AccountCode": " 120", "LineAmount": 12.1, "Tracking": [{"Name": "Congregation", "Option": "Riverside"}]}],
    "UpdatedDateUTC": "/Date(1682942400123+0000)/",
}


def _write(folder, page: int, response: dict) -> None:
    target = folder / f"page={page}"
    target.mkdir(parents=True)
    (target / "response.json").write_text(json.dumps(response), encoding="utf-8")


def test_api_fields_become_landed_columns(spark, tmp_path):
    _write(tmp_path / "pages", 1, {"Id": "x", "BankTransactions": [GIFT, {"BankTransactionID": "t2", "LineItems": []}]})
    _write(tmp_path / "pages", 2, {"BankTransactions": []})
    _write(tmp_path / "pages", 3, {"BankTransactions": [GIFT]})
    landed = land_api_pages(spark, str(tmp_path / "pages"), str(tmp_path / "table"))
    assert [(f.name, f.dataType) for f in landed.schema] == [(f.name, f.dataType) for f in BANK_TXNS]
    first, bare, copy = landed.orderBy("page", "bank_transaction_id").collect()
    assert (first["page"], bare["page"], copy["page"]) == (1, 1, 3)
    assert first["sub_total"] == Decimal("12.10")
    assert first["contact"]["name"] == "Ann Example "
    assert first["line_items"][0]["account_code"] == " 120"
    assert first["line_items"][0]["tracking"][0]["option"] == "Riverside"
    assert first["updated_utc"] == dt.datetime(2023, 5, 1, 12, 0, 0, 123000)
    assert bare["line_items"] == [] and bare["contact"] is None and bare["updated_utc"] is None


def test_layout_of_a_response_does_not_matter(spark, tmp_path):
    other = GIFT | {"BankTransactionID": "t2", "Contact": {"Name": "two\nlines {", "ContactID": "c2"}}
    texts = {
        1: json.dumps({"BankTransactions": [GIFT, other]}, indent=4),
        2: f'{json.dumps({"BankTransactions": [GIFT]})}\r\n\n{json.dumps({"BankTransactions": [other]})}\n',
        3: '\ufeff{"BankTransactions":\n[]}',
    }
    for page, text in texts.items():
        (tmp_path / "pages" / f"page={page}").mkdir(parents=True)
        (tmp_path / "pages" / f"page={page}" / "response.json").write_text(text, encoding="utf-8")
    landed = land_api_pages(spark, str(tmp_path / "pages"), str(tmp_path / "table"))
    rows = landed.select("page", "bank_transaction_id", "contact.name").orderBy("page", "bank_transaction_id").collect()
    names = {"t1": "Ann Example ", "t2": "two\nlines {"}
    assert [tuple(row) for row in rows] == [(page, id, names[id]) for page in (1, 2) for id in ("t1", "t2")]


def test_many_responses_in_one_file(spark, tmp_path):
    other = GIFT | {"BankTransactionID": "t2", "Contact": {"Name": "a\ttab, two\nlines", "ContactID": "c2"}}
    responses = {1: [GIFT, other], 12: [], 13: [GIFT]}
    lines = [f"{page}\t{json.dumps({'BankTransactions': objects})}\n" for page, objects in responses.items()]
    (tmp_path / "pages.txt").write_text("".join(lines), encoding="utf-8")
    for page, objects in responses.items():
        _write(tmp_path / "pages", page, {"BankTransactions": objects})
    landed = land_api_pages(spark, str(tmp_path / "pages.txt"), str(tmp_path / "bundled"), read_bundled_pages)
    single = land_api_pages(spark, str(tmp_path / "pages"), str(tmp_path / "single"))
    order = "page", "bank_transaction_id"
    assert landed.orderBy(*order).collect() == single.orderBy(*order).collect()
    assert [row["page"] for row in landed.orderBy(*order).collect()] == [1, 1, 13]
    (tmp_path / "bad.txt").write_text('1\t{"Message": "not authorised"}\n', encoding="utf-8")
    with pytest.raises(Exception, match="API page"):
        land_api_pages(spark, str(tmp_path / "bad.txt"), str(tmp_path / "refused"), read_bundled_pages)


def test_ledger_from_exported_files(spark, tmp_path):
    _write(tmp_path / "pages", 1, {"BankTransactions": [GIFT, GIFT | {"BankTransactionID": "t2", "DateString": "soon"}]})
    # Made-up accounts; the first has no code and the second a description with a comma, quotes and a line break.
    chart = '*Code,*Name,*Type,*Tax Code,Description,Dashboard,Expense Claims,Enable Payments,Balance\r\n'
    chart += ',Current,Bank,No VAT,,No,No,No,\r\n 120,Regular,Revenue,No VAT,"Gifts, ""regular""\nones",No,No,No,\r\n'
    (tmp_path / "chart.csv").write_bytes(chart.encode())
    assert refresh_from_exports(spark, str(tmp_path / "pages"), str(tmp_path / "chart.csv"), str(tmp_path / "ledger")).count() == 0
    refused = read_published(spark, f"{tmp_path}/ledger_quarantine").select("bank_transaction_id", "reason").collect()
    assert {tuple(row) for row in refused} == {("t1", "non_numeric_account_code"), ("t2", "bad_date")}
    (tmp_path / "chart.csv").write_bytes(chart.replace(" 120", "120").encode())
    gift = GIFT | {"LineItems": [{"AccountCode": "120"}]}
    _write(tmp_path / "more", 1, {"BankTransactions": [gift]})
    rows = refresh_from_exports(spark, str(tmp_path / "more"), str(tmp_path / "chart.csv"), str(tmp_path / "ledger")).collect()
    assert [(row["account_code"], row["account_description"], row["year"]) for row in rows] == [(120, 'Gifts, "regular"\nones', 2023)]


@pytest.mark.parametrize("response", [{"BankTransactions": [{"Type": "RECEIVE"}]}, {"Message": "not authorised"}])
def test_a_page_without_transactions_or_ids_stops_the_landing(spark, tmp_path, response):
    _write(tmp_path / "pages", 1, response)
    with pytest.raises(Exception, match="API page"):
        land_api_pages(spark, str(tmp_path / "pages"), str(tmp_path / "table"))
    assert not (tmp_path / "table" / "_commits").exists()


def test_a_response_is_parsed_once(spark, tmp_path):
    _write(tmp_path / "pages", 1, {"BankTransactions": [GIFT]})
    assert plan_text(read_api_pages(spark, str(tmp_path / "pages"))).count("from_json(") == 1


def test_many_small_files_are_read_in_few_tasks(spark, tmp_path):
    most = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    for page in range(most + 6):
        _write(tmp_path / "pages", page, {"BankTransactions": [GIFT]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")
    try:
        landed = read_api_pages(spark, str(tmp_path / "pages"))
        assert landed.rdd.getNumPartitions() == most
        assert landed.select("page").distinct().count() == most + 6
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
