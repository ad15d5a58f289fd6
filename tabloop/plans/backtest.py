"""Rolling backtest of purchase propensity.

For each past month a model is trained on what was known on the month's first day and judged on who bought in the
90 days from then on. Both logs are summed up per client and month first. Cutoffs are first days of months, so running
sums over a client's months give the features of all cutoffs at once, and a client with very many messages weighs no
more than others.
"""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloop.ml.models import positive_probability
from tabloop.operators.metrics import auc_by_group
from tabloop.plans.marketing import normalize_events
from tabloop.session import ensure_checkpoint_dir, shared_path
from tabloop.sources.store import input_fingerprint, materialize
from tabloop.sources.tables import read_table, table_path

HORIZON = 90  # days from the cutoff on in which a purchase counts, the cutoff included
SUMS = ["lines", "items", "spend", "sends", "opens", "clicks"]
SPANS = {"_1m": 1, "_3m": 3, "_12m": 12, "_all": None}  # months before the cutoff
RESULT = "cutoff date, train_rows bigint, clients bigint, buyers bigint, roc_auc double"
MODELS_AT_ONCE = 4


def month_starts(purchases: DataFrame) -> list[datetime.date]:
    """First days of months that come after the earliest purchase and have a whole horizon up to the latest one."""
    first, last = purchases.agg(F.min("date"), F.max("date")).first()
    found, day = [], first and first.replace(day=1)
    while day and day + datetime.timedelta(HORIZON - 1) <= last:
        if day > first:
            found.append(day)
        day = (day + datetime.timedelta(31)).replace(day=1)
    return found


def monthly_activity(purchases: DataFrame, messages: DataFrame) -> DataFrame:
    """(client_id, cutoff, sums, last_purchase): what a client did in the month before each cutoff."""
    after = F.add_months(F.trunc("date", "month"), 1).alias("cutoff")
    bought = purchases.groupBy("client_id", after).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("items"), F.sum(F.col("quantity") * F.col("price")).alias("spend"),
        F.max("date").alias("last_purchase"), F.min("date").alias("first_purchase"))
    events = {"sends": "send", "opens": "open", "clicks": "click"}
    reached = normalize_events(messages).groupBy("client_id", after).agg(*(F.count_if(F.col("event") == event).alias(name) for name, event in events.items()))
    return bought.unionByName(reached, allowMissingColumns=True)


def features_by_cutoff(purchases: DataFrame, messages: DataFrame, cutoffs: list[datetime.date]) -> DataFrame:
    """(client_id, cutoff, buyer, features...): one row per cutoff and client with a purchase before it.

    Rows without a client or a date take no part.
    """
    purchases, messages = (log.dropna(subset=["client_id", "date"]) for log in (purchases, messages))
    all_cutoffs = F.array(*map(F.lit, cutoffs))
    clients = purchases.groupBy("client_id").agg(F.min("date").alias("_first"))
    wanted = clients.select("client_id", F.explode(F.filter(all_cutoffs, lambda day: day > F.col("_first"))).alias("cutoff"), F.lit(True).alias("wanted"))
    cells = monthly_activity(purchases, messages).unionByName(wanted, allowMissingColumns=True).groupBy("client_id", "cutoff").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).cast("double").alias(name) for name in SUMS),
        F.max("last_purchase").alias("last_purchase"), F.min("first_purchase").alias("first_purchase"), F.max("wanted").alias("wanted"))

    month = F.year("cutoff") * 12 + F.month("cutoff")
    by_month = Window.partitionBy("client_id").orderBy(month)
    so_far = by_month.rangeBetween(Window.unboundedPreceding, 0)

    def summed(name: str, months: int | None) -> Column:
        return F.log1p(F.greatest(F.sum(name).over(so_far if months is None else by_month.rangeBetween(1 - months, 0)), F.lit(0.0)))

    known = cells.select(
        "client_id", "cutoff", "wanted", *(summed(name, months).alias(name + span) for name in SUMS for span, months in SPANS.items()),
        F.log1p(F.datediff("cutoff", F.max("last_purchase").over(so_far))).alias("days_since_last"),
        F.log1p(F.datediff("cutoff", F.min("first_purchase").over(so_far))).alias("days_since_first")).where("wanted").drop("wanted")

    in_horizon = F.filter(all_cutoffs, lambda day: F.datediff("date", day).between(0, HORIZON - 1))
    buyers = purchases.select("client_id", F.explode(in_horizon).alias("cutoff")).distinct().withColumn("_bought", F.lit(1.0))
    return known.join(buyers, ["client_id", "cutoff"], "left").withColumn("buyer", F.coalesce("_bought", F.lit(0.0))).drop("_bought")


def backtest(purchases: DataFrame, messages: DataFrame) -> DataFrame:
    """(cutoff, train_rows, clients, buyers, roc_auc) of every cutoff with earlier ones whose horizon had ended by then.

    Each model trains on all clients of all those earlier cutoffs. roc_auc is null if all clients bought or none did.
    """
    spark = purchases.sparkSession
    cutoffs = month_starts(purchases)
    known_by = {day: [earlier for earlier in cutoffs if (day - earlier).days >= HORIZON] for day in cutoffs}
    tested = [day for day in cutoffs if known_by[day]]
    if not tested:
        return spark.createDataFrame([], RESULT)
    ensure_checkpoint_dir(spark)
    rows = features_by_cutoff(purchases, messages, cutoffs)
    names = [name for name in rows.columns if name not in ("client_id", "cutoff", "buyer")]
    rows = rows.checkpoint()

    def scores(day: datetime.date) -> DataFrame:
        train = rows.where(F.col("cutoff").isin(known_by[day]))
        model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep"),
                                 LogisticRegression(labelCol="buyer", regParam=0.01, maxIter=30)]).fit(train)
        return positive_probability(model.transform(rows.where(F.col("cutoff") == day))).select("cutoff", "buyer", "probability")

    with ThreadPoolExecutor(MODELS_AT_ONCE) as pool:
        found = list(pool.map(inheritable_thread_target(spark)(scores), tested))
    scored = found[0]
    for more in found[1:]:
        scored = scored.union(more)
    sizes = rows.groupBy("cutoff").agg(F.count(F.lit(1)).alias("clients"), F.sum("buyer").cast("bigint").alias("buyers"))
    pairs = spark.createDataFrame([(day, earlier) for day in tested for earlier in known_by[day]], "tested date, cutoff date")
    trained = pairs.join(sizes, "cutoff").groupBy(F.col("tested").alias("cutoff")).agg(F.sum("clients").alias("train_rows"))
    return trained.join(sizes, "cutoff").join(auc_by_group(scored, "buyer", "probability", ["cutoff"]), "cutoff") \
        .select("cutoff", "train_rows", "clients", "buyers", F.col("auc").alias("roc_auc"))


def propensity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores per cutoff, stored as a table once per set of input files."""
    names = ["purchases", "messages"]
    fingerprint = input_fingerprint(spark, [table_path(data_dir, name) for name in names])
    purchases, messages = (read_table(spark, data_dir, name) for name in names)
    return materialize(spark, lambda: backtest(purchases, messages), shared_path(spark, "propensity_backtest", fingerprint))
