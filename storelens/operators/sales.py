"""Sales reporting operators over current sales rows (see ``cleaning.current_sales``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import calendar
from storelens.operators.cleaning import SALES_DIMENSIONS, SALES_MEASURES, canonical, nan_to_null


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0))


def kpis(sales: DataFrame) -> DataFrame:
    """Total sales, total customers, mean transaction and online percent, as one row."""
    return sales.agg(
        _sum0("total_sales").alias("total_sales"),
        _sum0("num_customers").alias("total_customers"),
        F.avg("avg_transaction").alias("avg_transaction"),
        F.sum("online_sales").alias("_on"), F.sum("total_sales").alias("_tot"),
    ).select(
        "total_sales", "total_customers", "avg_transaction",
        F.when(F.col("_tot") > 0, F.lit(100.0) * F.coalesce(F.col("_on"), F.lit(0.0)) / F.col("_tot"))
        .otherwise(F.lit(0.0)).alias("online_pct"),
    )


def by_category_store(sales: DataFrame) -> DataFrame:
    return sales.groupBy("category", "store_id").agg(
        _sum0("total_sales").alias("total_sales"), F.count(F.lit(1)).alias("rows"))


def mean_by_condition(sales: DataFrame, dims=("weather", "promotion", "dominant_age_group")) -> DataFrame:
    """Mean daily sales per value of each dimension, in one long table.

    Each row is fanned out to one (dimension, value) pair per dimension and a
    single aggregate runs over all of them; partial aggregation collapses the
    fan-out before the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
    return (sales.select(F.inline(pairs), "total_sales")
            .where(F.col("value").isNotNull())
            .groupBy("dimension", "value")
            .agg(F.avg("total_sales").alias("mean_sales"), F.count(F.lit(1)).alias("rows")))


def by_weekday(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(calendar.weekday0("date").alias("weekday_order"))
            .agg(F.sum("total_sales").alias("total_sales"))
            .select(calendar.weekday_name_from_order("weekday_order").alias("weekday"),
                    "weekday_order", "total_sales"))


def by_month(sales: DataFrame) -> DataFrame:
    """Monthly totals per category and the change from the previous calendar month."""
    monthly = sales.groupBy(calendar.month_start("date").alias("month"), "category").agg(
        F.sum("total_sales").alias("total_sales"))
    w = Window.partitionBy("category").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_sum = F.lag("total_sales").over(w)
    return monthly.select(
        "month", "category", "total_sales",
        F.when(prev_month == F.add_months("month", -1), F.col("total_sales") - prev_sum).alias("change"))


def channel_mix(sales: DataFrame, by: str = "category") -> DataFrame:
    """Online and in-store sums per group in long form with each channel's share."""
    sums = sales.groupBy(by).agg(_sum0("online_sales").alias("_on"), _sum0("in_store_sales").alias("_in"))
    both = F.col("_on") + F.col("_in")
    return sums.select(
        by, F.inline(F.array(
            F.struct(F.lit("Online").alias("channel"), F.col("_on").alias("sales")),
            F.struct(F.lit("In-Store").alias("channel"), F.col("_in").alias("sales")))),
        both.alias("_both"),
    ).select(by, "channel", "sales",
             F.when(F.col("_both") != 0, F.col("sales") / F.col("_both")).alias("share"))


def _top_name(df: DataFrame, name: str, metric, out: str) -> DataFrame:
    """One-row frame with the name that has the largest metric (ties by name)."""
    best = df.agg(F.min(F.struct((-metric).alias("m"), F.col(name).alias("n"))).alias("_b"))
    return best.select(F.col("_b.n").alias(out))


def highlights(sales: DataFrame) -> DataFrame:
    """Largest single row, leading channel, top categories and top weather as one row."""
    top_row = (sales.where(F.col("total_sales").isNotNull())
               .agg(F.min(F.struct(-F.col("total_sales"), F.col("date"), F.col("store_id"),
                                   F.col("category"))).alias("_m"))
               .select((-F.col("_m.col1")).alias("max_row_sales"), F.col("_m.date").alias("max_date"),
                       F.col("_m.store_id").alias("max_store_id"), F.col("_m.category").alias("max_category")))
    channel = sales.agg(F.sum("online_sales").alias("_on"), F.sum("total_sales").alias("_tot")).select(
        F.when(F.coalesce(F.col("_on"), F.lit(0.0)) > F.lit(0.5) * F.col("_tot"), "Online")
        .otherwise("In-Store").alias("leading_channel"))
    per_cat = sales.groupBy("category").agg(F.sum("total_sales").alias("s"), F.avg("avg_transaction").alias("t"))
    per_weather = (sales.where(F.col("weather").isNotNull()).groupBy("weather")
                   .agg(F.sum("total_sales").alias("s")))
    top_sales = _top_name(per_cat.where(F.col("s").isNotNull()), "category", F.col("s"), "top_category_by_sales")
    top_txn = _top_name(per_cat.where(F.col("t").isNotNull()), "category", F.col("t"),
                        "top_category_by_transaction")
    top_weather = _top_name(per_weather.where(F.col("s").isNotNull()), "weather", F.col("s"), "top_weather")
    return (top_row.crossJoin(channel).crossJoin(top_sales).crossJoin(top_txn).crossJoin(top_weather))


def promotion_effect(sales: DataFrame, treated: str = "Discount", control: str = "None") -> DataFrame:
    """Summed sales under a treated promotion against the control promotion value."""
    agg = sales.agg(
        F.sum(F.when(F.col("promotion") == treated, F.col("total_sales"))).alias("treated_sales"),
        F.sum(F.when(F.col("promotion") == control, F.col("total_sales"))).alias("control_sales"))
    diff = F.col("treated_sales") - F.col("control_sales")
    return agg.select(
        "treated_sales", "control_sales", diff.alias("difference"),
        F.when(diff > 0, "higher").when(diff < 0, "lower").when(diff == 0, "equal").alias("direction"))


def rollup(sales: DataFrame) -> DataFrame:
    """Totals by (category, store, month) with subtotals and a grand total in one aggregate."""
    month = calendar.month_start("date").alias("month")
    return (sales.select("category", "store_id", month, "total_sales")
            .rollup("category", "store_id", "month")
            .agg(F.sum("total_sales").alias("total_sales"), F.count(F.lit(1)).alias("rows"),
                 (F.lit(3) - F.grouping("category") - F.grouping("store_id") - F.grouping("month"))
                 .cast("int").alias("level"))
            .select("category", "store_id", "month", "level", "total_sales", "rows"))


def column_domains(raw: DataFrame) -> DataFrame:
    """Distinct values of each dimension and the range of each measure (NaN ignored)."""
    pairs = F.array(*[F.struct(F.lit(d).alias("column_name"), F.col(d).alias("value"))
                      for d in SALES_DIMENSIONS])
    dims = (raw.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
            .select("column_name", "value", F.lit(None).cast("double").alias("min_value"),
                    F.lit(None).cast("double").alias("max_value")))
    clean = [F.nanvl(F.col(m), F.lit(None).cast("double")).alias(m) for m in SALES_MEASURES]
    ranges = raw.select(*clean).agg(*[F.struct(F.lit(m).alias("column_name"),
                                               F.min(m).alias("min_value"), F.max(m).alias("max_value"))
                                      .alias(m) for m in SALES_MEASURES])
    measures = ranges.select(F.inline(F.array(*[F.col(m) for m in SALES_MEASURES]))).select(
        "column_name", F.lit(None).cast("string").alias("value"), "min_value", "max_value")
    return dims.unionByName(measures)


def store_features(sales: DataFrame) -> DataFrame:
    """Per-store average profile: measure means, weekend share, price per customer, channel ratio."""
    ppc = F.when((F.col("num_customers") > 0) & F.col("total_sales").isNotNull(),
                 F.col("total_sales") / F.col("num_customers")).otherwise(F.lit(0.0))
    agg = sales.groupBy("store_id").agg(
        *[F.avg(m).alias(m) for m in ["total_sales", "online_sales", "in_store_sales", "num_customers",
                                       "avg_transaction", "return_rate"]],
        F.avg(F.when(calendar.is_weekend("date"), 1.0).otherwise(0.0)).alias("is_weekend"),
        F.avg(ppc).alias("price_per_customer"),
    )
    return agg.withColumn(
        "online_to_instore_ratio",
        F.when(F.col("in_store_sales") != 0, F.col("online_sales") / F.col("in_store_sales")))


def analysis_requests(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Grand total, per-category and per-day totals of the slice each request selects.

    Sales are first reduced to daily cells per (store or all stores, category);
    each request joins only the cells of its store key, and the three levels come
    from a single aggregate over the joined cells. A request whose end precedes
    its start gets one ``error`` row; a request matching nothing gets a zero total.
    """
    day_cells = sales.groupBy("date", "store_id", "category").agg(
        _sum0("total_sales").alias("t"), _sum0("online_sales").alias("o"),
        _sum0("in_store_sales").alias("i"), F.count(F.lit(1)).alias("n"))
    all_stores = day_cells.groupBy("date", "category").agg(
        F.sum("t").alias("t"), F.sum("o").alias("o"), F.sum("i").alias("i"), F.sum("n").alias("n"))
    cells = (day_cells.withColumnRenamed("store_id", "store_key")
             .unionByName(all_stores.withColumn("store_key", F.lit("*"))))
    req = requests.select(
        "request_id", "start_date", "end_date",
        F.when(F.col("store_id").isNull() | (F.col("store_id") == "all"), F.lit("*"))
        .otherwise(F.col("store_id")).alias("store_key"),
        F.when(F.col("category").isNull() | (F.col("category") == "all"), F.lit(None))
        .otherwise(F.lower(F.col("category"))).alias("cat_key"),
        (F.col("end_date") < F.col("start_date")).alias("rejected"))
    ok = req.where(~F.col("rejected"))
    hits = cells.join(ok, on=[cells["store_key"] == ok["store_key"],
                              cells["date"].between(ok["start_date"], ok["end_date"]),
                              ok["cat_key"].isNull() | (F.lower(cells["category"]) == ok["cat_key"])])
    levels = F.array(
        F.struct(F.lit("total").alias("level"), F.lit(None).cast("string").alias("grp")),
        F.struct(F.lit("category").alias("level"), cells["category"].alias("grp")),
        F.struct(F.lit("day").alias("level"), F.date_format(cells["date"], "yyyy-MM-dd").alias("grp")))
    seeds = ok.select("request_id", F.lit("total").alias("level"), F.lit(None).cast("string").alias("grp"),
                      F.lit(0.0).alias("t"), F.lit(0.0).alias("o"), F.lit(0.0).alias("i"),
                      F.lit(0).cast("bigint").alias("n"))
    # One zero-valued total row per accepted request joins the aggregate, so a
    # request matching nothing still gets its total row from the same pass.
    sums = (hits.select("request_id", F.inline(levels), "t", "o", "i", "n").unionByName(seeds)
            .groupBy("request_id", "level", "grp")
            .agg(F.sum("t").alias("total_sales"), F.sum("o").alias("online_sales"),
                 F.sum("i").alias("in_store_sales"), F.sum("n").alias("rows")))
    errors = req.where(F.col("rejected")).select(
        "request_id", F.lit("error").alias("level"), F.lit(None).cast("string").alias("grp"),
        F.lit(None).cast("double").alias("total_sales"), F.lit(None).cast("double").alias("online_sales"),
        F.lit(None).cast("double").alias("in_store_sales"), F.lit(None).cast("bigint").alias("rows"))
    return sums.unionByName(errors)


def sales_matrix(sales: DataFrame, row: str = "date", col: str = "category",
                 values: list[str] | None = None) -> DataFrame:
    """Pivot of summed sales, one column per value of ``col``; absent cells are null.

    Passing ``values`` (for example the five canonical categories) skips the
    extra pass Spark otherwise needs to find the pivot values.
    """
    grouped = sales.groupBy(row)
    pivoted = grouped.pivot(col, values) if values else grouped.pivot(col)
    return pivoted.agg(F.sum("total_sales"))


def breakdowns(sales: DataFrame) -> DataFrame:
    """Totals per day, per month name (years pooled), per category and weather, and per category and promotion."""
    def part(name, category, value):
        return F.struct(F.lit(name).alias("breakdown"), category.alias("category"), value.alias("value"))

    none = F.lit(None).cast("string")
    parts = F.array(part("day", none, F.date_format("date", "yyyy-MM-dd")), part("month", none, F.date_format("date", "MMMM")),
                    part("weather", F.col("category"), F.col("weather")), part("promotion", F.col("category"), F.col("promotion")))
    return (sales.select(F.inline(parts), "total_sales").where(F.col("value").isNotNull())
            .groupBy("breakdown", "category", "value").agg(_sum0("total_sales").alias("total_sales"), F.count(F.lit(1)).alias("rows")))


def growth(sales: DataFrame, days: int = 90) -> DataFrame:
    """Sales of the last ``days`` days against the same span before, for all trade, stores, categories and channels."""
    age = F.datediff(F.col("_last"), F.col("date"))
    recent = (sales.crossJoin(F.broadcast(sales.agg(F.max("date").alias("_last")))).where(age < 2 * days)
              .withColumn("_current", age < days))
    levels = F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name"), F.col(measure).alias("sales")) for level, name, measure in [
        ("total", F.lit("all"), "total_sales"), ("store", F.col("store_id"), "total_sales"), ("category", F.col("category"), "total_sales"),
        ("channel", F.lit("Online"), "online_sales"), ("channel", F.lit("In-Store"), "in_store_sales")]])
    sums = recent.select("_current", F.inline(levels)).groupBy("level", "name").agg(
        _sum0(F.when(F.col("_current"), F.col("sales"))).alias("current_sales"),
        _sum0(F.when(~F.col("_current"), F.col("sales"))).alias("previous_sales"))
    rated = sums.withColumn("growth", F.when(F.col("previous_sales") > 0, F.col("current_sales") / F.col("previous_sales") - 1))
    best_first = Window.partitionBy("level").orderBy(F.col("growth").desc_nulls_last(), "name")
    return rated.withColumn("growth_rank", F.row_number().over(best_first).cast("int"))


def history_of_requests(sales: DataFrame, requests: DataFrame, categories: list[str], longest: int = 90) -> DataFrame:
    """How much history each forecast request selects, and whether it can be forecast.

    A null or empty list of stores or categories selects all. Sales are reduced to one row per
    series first. Requests for all stores that want the same categories share one summary.
    """
    series = sales.groupBy("store_id", "category").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))

    def listed(name, values):
        return F.when(F.coalesce(F.size(name), F.lit(0)) > 0, F.array_sort(F.array_distinct(F.filter(values, lambda v: v.isNotNull()))))

    wanted = requests.select(
        "request_id", "horizon", listed("store_ids", F.col("store_ids")).alias("stores"),
        F.coalesce(listed("categories", F.transform("categories", lambda c: canonical(c, categories))),
                   F.array_sort(F.array(*map(F.lit, categories)))).alias("wanted"))
    found = [F.count(F.lit(1)).alias("series"), F.countDistinct("store_id").alias("stores"), F.countDistinct("category").alias("categories"),
             F.sum("n").alias("rows"), F.min("first").alias("first_date"), F.max("last").alias("last_date")]
    everywhere = wanted.where("stores is null")
    shared = (everywhere.select("wanted").distinct().withColumn("category", F.explode("wanted")).join(series, "category")
              .groupBy("wanted").agg(*found))
    chosen = (wanted.where("stores is not null").select("request_id", "wanted", F.explode("stores").alias("store_id"))
              .withColumn("category", F.explode("wanted")).join(series, ["store_id", "category"]).groupBy("request_id").agg(*found))
    history = everywhere.select("request_id", "wanted").join(shared, "wanted").drop("wanted").unionByName(chosen)
    rows = F.coalesce("rows", F.lit(0))
    return requests.select("request_id", "horizon").join(history, "request_id", "left").select(
        "request_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("series", "stores", "categories", "rows")], "first_date", "last_date",
        F.when(~F.col("horizon").between(1, longest), "bad_horizon").when(rows == 0, "no_history").otherwise("ok").alias("status"))


def purchase_features(purchases: DataFrame) -> DataFrame:
    """Per customer: spend, mean purchase, number of purchases, days since the last one and online share.

    Repeated rows count once. Days run to the latest purchase of anybody, guests included.
    """
    rows = purchases.distinct().select("customer_id", F.to_date("purchased_at").alias("day"), nan_to_null("amount"),
                                       F.lower(F.trim("channel")).alias("channel"))
    latest = purchases.agg(F.max(F.to_date("purchased_at")).alias("_latest"))
    per_customer = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        _sum0("amount").alias("total_spend"), F.avg("amount").alias("avg_transaction"), F.count(F.lit(1)).alias("purchase_frequency"),
        F.max("day").alias("_day"), F.avg((F.col("channel") == "online").cast("double")).alias("online_ratio"))
    return per_customer.crossJoin(F.broadcast(latest)).select(
        "customer_id", "total_spend", "avg_transaction", "purchase_frequency",
        F.datediff("_latest", "_day").alias("days_since_last_purchase"), "online_ratio")


def customer_features(sales: DataFrame, as_of, key: str = "customer_id") -> DataFrame:
    """Per customer (or any entity key): total spend, mean transaction, purchase rows, days since the
    last purchase as of ``as_of``, and the mean online share (0 where total sales are not positive)."""
    share = F.when(F.col("total_sales") > 0, F.col("online_sales") / F.col("total_sales")).otherwise(F.lit(0.0))
    return sales.groupBy(key).agg(
        F.coalesce(F.sum("total_sales"), F.lit(0.0)).alias("total_spend"),
        F.avg("avg_transaction").alias("avg_transaction"),
        F.count(F.lit(1)).alias("purchase_frequency"),
        F.datediff(F.lit(as_of).cast("date"), F.max("date")).alias("days_since_last_purchase"),
        F.avg(share).alias("online_ratio"))
