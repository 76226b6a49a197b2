"""Badly formed input fails, nothing is passed over in silence, and repeated loads count once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.casts import to_day, valid_json
from shelfwise.operators import  reconcile
from shelfwise.sources import files, storage


@pytest.mark.parametrize("text", ["2024-07-1 ", "2024-07-1T", "24-007-01", "2024-02-30", "2024/07/01"])
def test_other_date_spellings_fail(spark, text):
    with pytest.raises(Exception):
        spark.createDataFrame([(text,)], "d string").select(to_day("d")).collect()


@pytest.mark.parametrize("text", ['{"a":1} {"b":2}', '{"a":1}, {"b":2}', '{"a":1} x', '{"a":', "1], [2", '1}, {"v":2', ""])
def test_text_beside_one_json_document_fails(spark, text):
    with pytest.raises(Exception):
        spark.createDataFrame([(text,)], "j string").select(valid_json(F.col("j"))).collect()


def test_one_json_document_passes(spark):
    texts = ['{"a": [1, 2]}', " [] ", "[1, 2]", None, '"x"']
    rows = spark.createDataFrame([(t,) for t in texts], "j string").select(valid_json(F.col("j")).alias("j")).collect()
    assert [r.j for r in rows] == texts


def test_listing_spells_names_as_stored_and_scans_refuse_hidden_ones(spark, scratch):
    for name in ["_x.csv", ".y.csv", "a%20b.csv"]:
        with open(os.path.join(scratch, name), "w") as file:
            file.write("k\n1\n")
    assert {r.path for r in files.list_files(spark, scratch).collect()} == {"_x.csv", ".y.csv", "a%20b.csv"}
    with pytest.raises(ValueError, match="_x.csv"):
        storage.readable(["sales/_x.csv"])


def test_only_the_first_load_of_a_file_counts(spark):
    early, late = dt.datetime(2024, 8, 1), dt.datetime(2024, 9, 1)
    rows = [(1, "a", early), (1, "a", late), (2, "b", late), (3, None, late)]
    staged = spark.createDataFrame(rows, "v int, source_file string, loaded_at timestamp")
    assert sorted(r.v for r in reconcile.first_loads(staged).collect()) == [1, 2, 3]
