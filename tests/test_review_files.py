"""Text files bring every value back unchanged and keep broken lines."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storelens.plans.review_files import load_review_files
from storelens.sources.schemas import PRODUCT_REVIEWS
from storelens.sources.tables import read_records, write_records

ODD = [None, "", " ", "\t", " a ", 'say "hi"', '"', '""', "a,b", "back\\slash\\", '\\"', "line\nbreak", "line\r\nbreak", "\rx", "null", "\\N", "#no comment", "😀 é", "'", "x" * 40_000]


def rows():
    at = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    return [(f"REV{i}", "p", "c", a, b, None, "", "2024-01-01", " x", at if i % 3 else None) for i, (a, b) in enumerate((a, b) for a in ODD for b in (ODD[0], ODD[5], a))] * 2


@pytest.mark.parametrize("kind", ["csv", "jsonl"])
def test_records_come_back_unchanged(spark, tmp_path, kind):
    path, made = str(tmp_path / f"reviews.{kind}"), rows()
    write_records(spark.createDataFrame(made, PRODUCT_REVIEWS), path)
    # Made-up lines that are no records; the first one of a CSV file is its header.
    (tmp_path / f"reviews.{kind}" / "late.txt").write_text(("header\n" if kind == "csv" else "") + "broken 1\nbroken 2\n")
    got = load_review_files(spark, {"a": path}, str(tmp_path / "loaded")).collect()
    assert sorted(r.broken_line for r in got if r.broken_line) == ["broken 1", "broken 2"]
    assert all(r[1:-1] == (None,) * 10 for r in got if r.broken_line)
    assert sorted(map(repr, (tuple(r[1:-1]) for r in got if not r.broken_line))) == sorted(map(repr, made))


def test_missing_files_and_other_types_are_errors(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_records(spark, os.path.join(tmp_path, "none.csv"), PRODUCT_REVIEWS)
    with pytest.raises(ValueError, match="neither"):
        read_records(spark, "reviews.xlsx", PRODUCT_REVIEWS)


@pytest.mark.parametrize("kind", ["csv", "jsonl"])
def test_written_text_takes_little_room(spark, tmp_path, kind):
    path = tmp_path / f"reviews.{kind}"
    write_records(spark.range(5000).select(F.concat(F.lit("a review like many others, number "), "id").alias("review_text")), str(path))
    assert sum(f.stat().st_size for f in path.glob("part-*")) < 5000 * 38 / 3
