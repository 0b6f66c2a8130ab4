"""How far the wording of each source lies from the other sources of its language.

A translate table lowers A-Z and blanks every ASCII character that is no letter, so one
``translate`` and one ``split`` cut a text into terms, and a Counter per document gives
its frequencies. Workers add those up per source before anything is shuffled.

A term's share in a group is one billion times its smoothed frequency there, as a whole
number. Two groups differ by the sum over all terms of (p - q)^2 / (p + q), each rounded
down, which is symmetric and exact at any size.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.slices import even_batches
from storelens.session import checkpoint_root

LOWER_LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Distinct terms that a worker gathers before it hands them on.
GATHERED_TERMS = 600_000
#: Shares compared at once, in numbers of eight bytes.
COMPARED_SHARES = 1 << 21

AUDIT_SQL = """
WITH docs AS (
  SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (
  SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY lang, term HAVING count(DISTINCT row_no) >= 10),
langs AS (SELECT lang, count(*)::HUGEINT AS v, sum(n)::HUGEINT AS n FROM kept GROUP BY lang),
uses AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY lang, source, term),
sizes AS (SELECT lang, source, sum(n)::HUGEINT AS n FROM uses GROUP BY lang, source),
groups AS (SELECT DISTINCT lang, source FROM docs),
shares AS (
  SELECT g.lang, g.source, k.term, coalesce(u.n, 0) AS n,
         1 + 1000000000::HUGEINT * (coalesce(u.n, 0) + 2) // (coalesce(s.n, 0) + 2 * l.v) AS p,
         1 + 1000000000::HUGEINT * (k.n + 2) // (l.n + 2 * l.v) AS q
  FROM groups g JOIN kept k USING (lang) JOIN langs l USING (lang)
  LEFT JOIN uses u ON u.lang = g.lang AND u.source = g.source AND u.term = k.term
  LEFT JOIN sizes s ON s.lang = g.lang AND s.source = g.source),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM found)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""


def term_counts(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """Rows of lang, source, term, docs (that hold it) and uses; a term can have several rows, one per batch of work."""

    def rows(gathered: dict) -> pa.RecordBatch:
        every = [(lang, source, term, held, uses[term]) for (lang, source), (docs_of, uses) in gathered.items() for term, held in docs_of.items()]
        columns = [list(c) for c in zip(*every)] or [[]] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary()).cast(pa.string()) for c in columns[:3]] + [pa.array(c, pa.int64()) for c in columns[3:]],
            ["lang", "source", "term", "docs", "uses"])

    def count(batches):
        gathered, known = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in even_batches(batches):
            for lang, source, text in zip(*(c.cast(pa.binary()).to_pylist() for c in batch.columns)):
                docs_of, uses = gathered[lang, source]
                known -= len(uses)
                frequencies = Counter(text.translate(LOWER_LETTERS).split())
                docs_of.update(frequencies.keys())
                uses.update(frequencies)
                known += len(uses)
                if known > GATHERED_TERMS:
                    yield rows(gathered)
                    gathered.clear()
                    known = 0
        yield rows(gathered)

    filled = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))]
    return docs.select(*filled).mapInArrow(count, "lang string, source string, term string, docs long, uses long")


def share(uses: Column, size: Column) -> Column:
    """One more than a billion times (uses + 2) / size, rounded down without loss."""
    return 1 + F.call_function("div", (uses + 2).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)"), size.cast("decimal(20,0)"))


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_differences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source) and value, for pairs of sources that share a language with terms.

    ``shares`` has a row per term with the places and shares of the sources that use it. Each
    task adds up its own terms, so what it hands on depends on the number of sources alone.
    Reading the groups to the driver is safe, as the result has a row for each pair of them.
    """
    places = defaultdict(list)
    for row in groups.where("terms > 0").orderBy("lang", "place").collect():
        places[row.lang].append((row.source, row.unused))

    def add_up(batches):
        sums = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                own = batch.filter(pa.array(langs == lang)).column(1)
                unused = np.array([z for _, z in places[lang]], np.int64)
                total = sums.setdefault(lang, np.zeros((len(unused), len(unused)), np.int64))
                step = max(1, COMPARED_SHARES // len(unused))
                for start in range(0, len(own), step):
                    part = own.slice(start, step)
                    term = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy(zero_copy_only=False))
                    used = part.flatten()
                    p = np.repeat(unused[:, None], len(part), axis=1)
                    p[used.field(0).to_numpy(), term] = used.field(1).to_numpy()
                    for i in range(len(unused) - 1):
                        total[i, i + 1:] += ((p[i] - p[i + 1:]) ** 2 // (p[i] + p[i + 1:])).sum(axis=1)
        for lang, total in sums.items():
            names, (i, j) = [s for s, _ in places[lang]], np.triu_indices(len(total), 1)
            for a, b in ((i, j), (j, i)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(i), pa.string()), pa.array([names[k] for k in a], pa.string()),
                     pa.array([names[k] for k in b], pa.string()), pa.array(total[i, j], pa.int64())], ["lang", "source", "item", "value"])

    parts = shares.select("lang", "shares").mapInArrow(add_up, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language, and name the terms that set each one apart.

    Columns: lang, source, part, item, value, rank. Part ``pair`` has a row for every other
    source of the language, the farthest first. Part ``term`` has the ``top_terms`` terms that
    the source uses more than its language does. Only terms in at least ``min_docs`` documents
    of a language count there. Null languages, sources and texts count as empty. A source
    without terms is compared like any other; without any kept term all values are 0. Ties
    are ranked by item. Repeated rows each count; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    # Workers have added up their terms already, so one shuffle by language and term serves both aggregates.
    cells = (term_counts(docs, text_col, lang_col, source_col).repartition("lang", "term")
             .groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses")))
    terms = (cells.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("all_uses"), F.collect_list(F.struct("source", "uses")).alias("by_source"))
             .where(F.col("docs") >= min_docs).select("lang", "term", "all_uses", "by_source").checkpoint())
    uses = terms.select("lang", "term", "all_uses", F.inline("by_source"))
    named = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"))]
    groups = (docs.select(*named).distinct()
              .join(uses.groupBy("lang", "source").agg(F.sum("uses").alias("size")), ["lang", "source"], "left")
              .join(terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_uses").alias("lang_size")), "lang", "left")
              .na.fill(0, ["size", "terms", "lang_size"])
              .select("lang", "source", "terms", (F.col("size") + 2 * F.col("terms")).alias("size"), (F.col("lang_size") + 2 * F.col("terms")).alias("lang_size"),
                      (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place"))
              .withColumn("unused", F.when(F.col("terms") > 0, share(F.lit(0), F.col("size")))).checkpoint())
    shares = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "place", share(F.col("uses"), F.col("size")).alias("p"), share(F.col("all_uses"), F.col("lang_size")).alias("q"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = (shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))
               .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))
    apart = source_differences(shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("shares")), groups)
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = (others.join(apart, ["lang", "source", "item"], "left").na.fill(0, ["value"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(by_value)))
    return pairs.unionByName(telling)
