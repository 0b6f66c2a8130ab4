"""Personal data in texts: exact formats, plus further candidates that boosted trees accept.

Four formats with checks of their own (e-mail, IP address, card and phone number) always
count. Beside them, wide generators propose every other run that might identify somebody or
open something: numbers with separators, mixed letters and digits, values after an equals
sign. Those that strict rules confirm count. Gradient-boosted trees score the others by their
shape and the words before them, and a threshold per kind, calibrated on all candidates,
decides. All of it runs as Spark SQL expressions and MLlib, each text being read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import checkpoint_root

KINDS = ["email", "ip", "card", "phone", "secret", "number"]
BASE_KINDS = KINDS[:4]


def _run(before: str, pattern: str) -> str:
    """A match that starts where its first run of characters starts, or right after the last match."""
    return rf"(?:\G|(?<![{before}])){pattern}"


#: A quick test that a text may hold the format, and the format itself. Possessive repeats
#: keep the time linear on long runs of one kind of character.
FORMATS = {
    "email": (r"@", _run("A-Za-z0-9._%+-", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")),
    "ip": (r"[0-9]\.[0-9]", _run("0-9", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")),
    "card": (r"[0-9][ -]?+[0-9][ -]?+[0-9][ -]?+[0-9][ -]?+[0-9][ -]?+[0-9]", r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
    "secret": (r"[0-9]", r"(?<![\p{L}0-9])(?=[A-Za-z0-9_/+-]{12})(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]++"),
    "value": (r"=", r"(?<=[=][ ]?[\"']?)(?<![=][=])(?:[.:?]*+[^\s\"'&;,<>()=.:?]++)++"),
    "number": (r"[0-9]", r"(?<![\p{L}0-9])\(?[0-9]++(?:[() ./-]++[0-9]++)*+"),
}
#: Words that announce a secret or a number, in front of it.
ANNOUNCE = r"(?i)(pass(word|phrase)?|pwd|token|secret|api.?key|access.?key|auth)\W*$"
#: Settings that are no secrets, whatever stands before them.
PLACEHOLDER = r"(?i)^(true|false|null|none|nil|undefined|yes|no|on|off|required|optional|\W*)$"
ANNOUNCE_NUMBER = r"(?i)(tel|phone|fax|mobile|call|iban|account|ssn|passport|id)\W*$"
FEATURES = ["length", "digits", "upper", "lower", "separators", "hex", "announced", "number_announced", "assigned", "quoted", "all_upper"]
SPAN = "array<struct<start:int,kind_no:int,end:int,match:string,before:string>>"


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    value = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(value, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def spans(text: Column, kind: str, form: str | None = None) -> Column:
    """Leftmost, non-overlapping matches of a format with their places in code points and the text before."""
    hint, pattern = FORMATS[form or kind]
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)({pattern})"), F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)({pattern})"), F.lit(2)).alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(state, pair):
        gap, match = pair["gap"], pair["match"]
        begin = state["at"] + F.length(gap)
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), (begin + F.length(match)).alias("end"),
                        match.alias("match"), F.right(gap, F.lit(24)).alias("before"))
        return F.struct((begin + F.length(match)).alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    return F.when(text.rlike(hint), F.aggregate(pairs, start, step)["found"]).otherwise(F.array().cast(SPAN))


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {"email": F.lit(True),
            "ip": F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255),
            "card": F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False),
            "phone": F.length(digits).between(10, 15)}[kind]


def valid_spans(text: Column, kind: str) -> Column:
    return F.filter(spans(text, kind), lambda s: _valid(kind, s["match"]))


def find_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """row, doc_id, the valid spans of the four formats and the candidates that touch none of them."""
    text = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    base = F.concat(*[valid_spans(F.col("text"), kind) for kind in BASE_KINDS])
    wide = F.concat(spans(F.col("text"), "secret"), spans(F.col("text"), "secret", "value"), spans(F.col("text"), "number"))
    return text.select("row", "doc_id", F.array_sort(base).alias("base"), wide.alias("wide")).select(
        "row", "doc_id", "base", F.filter("wide", lambda c: ~F.exists(
            "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))).alias("wide"))


def describe(candidates: DataFrame) -> DataFrame:
    """Add the features of each candidate (columns match and before)."""
    def count(pattern):
        return F.regexp_count("match", F.lit(pattern)).cast("double")

    return (candidates.withColumn("length", F.length("match").cast("double")).withColumn("digits", count("[0-9]"))
            .withColumn("upper", count("[A-Z]")).withColumn("lower", count("[a-z]")).withColumn("separators", count("[^A-Za-z0-9]"))
            .withColumn("hex", F.col("match").rlike("^[0-9a-f]+$").cast("double"))
            .withColumn("announced", F.col("before").rlike(ANNOUNCE).cast("double"))
            .withColumn("number_announced", F.col("before").rlike(ANNOUNCE_NUMBER).cast("double"))
            .withColumn("assigned", F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"))
            .withColumn("quoted", F.col("before").rlike("[\"']$").cast("double"))
            .withColumn("all_upper", F.col("match").rlike("^[A-Z0-9]+$").cast("double")))


def weak_label(match: Column, before: Column) -> Column:
    """1 for candidates that strict formats confirm: published key prefixes, announced values, valid numbers."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    secret = match.rlike(r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$") | before.rlike(ANNOUNCE) & (
        (F.length(match) >= 12) | before.rlike(r"=\s*[\"']?$") & (F.length(match) >= 4) & ~match.rlike(PLACEHOLDER))
    number = F.length(digits).between(9, 19) & (before.rlike(ANNOUNCE_NUMBER) | match.rlike(r"[0-9]\)?[ .-][0-9]{3}[ .-][0-9]{4}\D*$"))
    return (secret | number).cast("double")


@dataclass
class SpanModel:
    """Boosted trees and the score from which an unconfirmed candidate of each kind counts; without trees none does."""

    trees: PipelineModel | None
    thresholds: dict[int, float]


def train(candidates: DataFrame, sample: int = 20_000, trees: int = 10, precision: float = 0.95) -> SpanModel:
    """Fit on about ``sample`` candidates, drawn evenly from each kind and label, so seldom ones take part.

    The threshold of a kind is the lowest score at which the share of confirmed ones among all
    its candidates is still ``precision``.
    """
    labelled = describe(candidates).withColumn("label", weak_label(F.col("match"), F.col("before")))
    sizes = {(r.kind_no, r.label): r["count"] for r in labelled.groupBy("kind_no", "label").count().collect()}
    if len({label for _, label in sizes}) < 2:
        return SpanModel(None, {})
    share = F.coalesce(*[F.when((F.col("kind_no") == kind) & (F.col("label") == label), sample / len(sizes) / n) for (kind, label), n in sizes.items()])
    fit_on = labelled.where(F.pmod(F.xxhash64("doc_id", "start", "match"), F.lit(1 << 30)) < share * (1 << 30)).select("label", *FEATURES).checkpoint()
    if fit_on.select("label").distinct().count() < 2:
        return SpanModel(None, {})
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=7)]).fit(fit_on)
    # Scores have four places, so the counts stay small whatever the number of candidates.
    counts = scores(model, labelled).groupBy("kind_no", "score").agg(F.count("*").alias("n"), F.sum("label").alias("confirmed"))
    best_first = Window.partitionBy("kind_no").orderBy(F.desc("score"))
    reached = counts.withColumn("share", F.sum("confirmed").over(best_first) / F.sum("n").over(best_first)).where(F.col("share") >= precision)
    return SpanModel(model, {r.kind_no: r.low for r in reached.groupBy("kind_no").agg(F.min("score").alias("low")).collect()})


def scores(trees: PipelineModel, candidates: DataFrame) -> DataFrame:
    return trees.transform(candidates).withColumn("score", F.floor(vector_to_array("probability")[1] * 10_000) / 10_000)


def accept(model: SpanModel, candidates: DataFrame) -> DataFrame:
    """The candidates that count, with a score: 1 for confirmed ones, that of the trees for others."""
    confirmed = weak_label(F.col("match"), F.col("before")) == 1
    if not model.thresholds:
        return candidates.where(confirmed).withColumn("score", F.lit(1.0))
    limit = F.coalesce(*[F.when(F.col("kind_no") == kind, low) for kind, low in model.thresholds.items()], F.lit(1.0))
    return scores(model.trees, describe(candidates)).withColumn("score", F.when(confirmed, 1.0).otherwise(F.col("score"))).where(F.col("score") >= limit)


def _listed(found: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with all personal data in its whole text.

    Columns: doc_id, n_email, n_ip, n_card, n_phone (the four exact formats), base_sha256
    (digest of their spans), spans (all spans, ``kind:start:end`` in code points, joined by
    commas in order of start and kind) and found (the same as structs with the matched text).
    Null and empty texts have no spans. Repeated rows are each searched. Where accepted
    candidates overlap, the one with the higher score stays, then the earlier, then the longer
    one. Where all candidates or none are confirmed, there is nothing to learn and the
    confirmed ones count.
    """
    checkpoint_root(docs.sparkSession)
    rows = find_spans(docs, id_col, text_col).checkpoint()
    candidates = rows.select("row", "doc_id", F.explode("wide").alias("c")).select("row", "doc_id", "c.*")
    model = train(candidates)
    accepted = accept(model, candidates).groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("rank"), "start", (-F.col("end")).alias("longest"), "kind_no", "end", "match", "before"))).alias("more"))
    apart = F.aggregate("more", F.array().cast(SPAN), lambda kept, c: F.when(
        F.exists(kept, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])), kept).otherwise(
            F.concat(kept, F.array(c.dropFields("rank", "longest")))))
    rows = rows.join(accepted.select("row", apart.alias("more")), "row", "left")
    every = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(SPAN))))

    def total(kind):
        return F.size(F.filter("base", lambda s: s["kind_no"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", *map(total, BASE_KINDS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                       _listed(every).alias("spans"), F.transform(every, lambda s: s.dropFields("before")).alias("found"))
