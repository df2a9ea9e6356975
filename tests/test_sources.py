"""Readers of raw lines and files. All records are made up."""

import os

from quarry.plans.accounts import ACCOUNT_SCHEMA, read_account_files
from quarry.sources import records
from quarry.sources.tables import read_csv, write_csv


def test_lines_that_are_not_one_object_are_quarantined(spark):
    lines = ['{"asin": "a", "price": 12.5}', "{'asin': 'b', 'price': '7'}", '{"asin": "c", "price": "dear"}', "\t", " 　 ", "",
             '{"asin": "d"} and more', '{"asin": "e"}, {"asin": "f"}', '{"asin": "g"}]', "{'asin': 'h', 'brand': None}",
             '{"title": "no code"}', '{"asin": "i", "title": "br', '  {"asin": "j", "brand": "x } y"}  ']
    good, bad = records.parse_records(spark.createDataFrame([("f", line) for line in lines], "file string, line string"))
    assert {r.asin: r.price for r in good.collect()} == {"a": 12.5, "b": 7.0, "c": None, "j": None}
    assert {r.line: r.reason for r in bad.collect()} == {
        line: "no asin" if "no code" in line else "not lenient JSON object" for line in lines[6:12]}


def test_csv_texts_return_unchanged(spark, scratch):
    texts = ["plain", " padded ", 'a "quoted", word', "two\nlines", "cr\r\nlf", "back\\slash", "\\", '"', "NA", "-unknown-", "é 漢", "", None]
    rows = spark.createDataFrame([(n, t, float(n)) for n, t in enumerate(texts)], "id int, text string, size double")
    folder = os.path.join(scratch, "csv")
    write_csv(rows.repartition(3), folder, rows_in_file=2)
    got = {r.id: (r.text, r.size) for r in read_csv(spark, folder, "size double, id int, text string").collect()}
    assert got == {n: (t or None, float(n)) for n, t in enumerate(texts)}


def test_account_columns_are_found_by_their_header(spark, scratch):
    path = os.path.join(scratch, "accounts.csv")
    names = [part.split()[0] for part in ACCOUNT_SCHEMA.split(",")]
    values = {"id": "x1", "age": "about 30", "signup_flow": "3", "date_account_created": "2014-01-02", "gender": "-unknown-"}
    with open(path, "w") as out:
        out.write(",".join(reversed(names)) + "\n" + ",".join(values.get(n, "") for n in reversed(names)) + "\n")
    row = read_account_files(spark, path).first()
    assert (row.id, row.age, row.signup_flow, str(row.date_account_created), row.gender, row.language) == (
        "x1", None, 3, "2014-01-02", "-unknown-", None)
