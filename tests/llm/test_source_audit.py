"""The source audit against the same report in SQL, on small rows built here."""

import random

import duckdb
import pytest

from storelens.llm.source_audit import AUDIT_SQL, audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string, value string"


def made_up_rows():
    """Skewed words, separators of many kinds, null columns, repeated rows, a source without terms and one rare language."""
    pick = random.Random(5)
    words = ["Été", "ÀB", "the", "THE", "straße", "漢字", "don't", "x_y", "a1b", " ", "😀", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = []
    for i in range(400):
        text = pick.choice([" ", "\n", "-", "\x1c", "\t\t"]).join(pick.choice(words[: 3 + i % 28]) for _ in range(pick.randint(0, 60)))
        rows.append((i, text, pick.choice(["en", "en", "fr", None]), pick.choice(["a", "a", "b", "é", None, ""]), "x", "y"))
    return rows + rows[:9] + [(900, None, "en", "silent", "", ""), (901, "42 !", "de", "s1", "", ""), (902, "few words", "de", "s2", "", ""), (903, "w " * 50_000, "en", "long", "", "")]


@pytest.mark.parametrize("rows", [made_up_rows(), []])
def test_audit_matches_sql(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = audit_sources(docs)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    documents = docs.toPandas().astype(object).where(lambda t: t.notna(), None)
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR)")
    if rows:
        con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", documents[["doc_id", "text", "lang", "source"]].values.tolist())
    want = con.execute(AUDIT_SQL).fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(want)
