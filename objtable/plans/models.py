"""Predictive jobs: which objects will be read soon, and how much storage accounts will hold.

``read_probability_model`` learns from the access log which current objects
will be read in the next two weeks, to guide tiering. Features and labels
are built from reads aggregated per (object, day) first, so the hot public
object is one row per day before any join; the model is Spark ML logistic
regression, trained on a past cutoff and checked on a later, held-out one.

``capacity_forecast`` projects each account's stored bytes 30 days past
the observed window from the daily net growth in the change feed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from objtable.functions.timefn import instant, utc_date
from objtable.plans.access_log import is_named_read
from objtable.sources import read_current_objects, read_events, read_requests, read_table
from objtable.sources.sinks import materialize
from objtable.sources.tables import LISTING_IDENTITY, distinct_listings

WINDOW_END = "2026-04-01T00:00:00Z"
FEATURES = ["reads_7d", "reads_8_14d", "reads_30d", "reads_all", "read_days_30d", "days_since_read",
            "never_read", "age_days", "log_size", "tier_hot", "tier_cool", "tier_archive", "is_block",
            "container_reads_7d", "container_objects_read_30d", "public"]


def daily_reads(spark: SparkSession, root: str) -> DataFrame:
    """Successful reads per (container_id, name, UTC day), at the account itself and at its read-only replica.

    The access log lacks the replica's reads; they come from its daily reports, repeated ones once.
    """
    lines = read_requests(spark, root, "container_id", "name", "request_time", where=is_named_read())
    logged = lines.groupBy("container_id", "name", utc_date("request_time").alias("day")).agg(F.count(F.lit(1)).alias("reads"))
    replica = read_table(spark, root, "replica_reads").dropDuplicates(["container_id", "name", "day"]) \
        .select("container_id", "name", "day", F.col("n_reads").alias("reads"))
    return logged.unionByName(replica).groupBy("container_id", "name", "day").agg(F.sum("reads").alias("reads"))


def _features(objects: DataFrame, reads: DataFrame, cutoff: str, horizon_days: int) -> DataFrame:
    """Per object: access features before ``cutoff`` and the label 'read in the next horizon'.

    Object features come from its own daily reads; container features (reads
    of any object of the container in the last week, objects read in the
    last month, public access) carry popularity to objects never read yet.
    """
    c = F.to_date(F.lit(cutoff[:10]))
    before = F.col("day") < c
    ago = F.datediff(c, F.col("day"))
    per = reads.groupBy("container_id", "name").agg(
        F.sum(F.when(before & (ago <= 7), F.col("reads"))).alias("reads_7d"),
        F.sum(F.when(before & (ago > 7) & (ago <= 14), F.col("reads"))).alias("reads_8_14d"),
        F.sum(F.when(before & (ago <= 30), F.col("reads"))).alias("reads_30d"),
        F.sum(F.when(before, F.col("reads"))).alias("reads_all"),
        F.count(F.when(before & (ago <= 30), 1)).alias("read_days_30d"),
        F.min(F.when(before, ago)).alias("days_since_read"),
        F.max(F.when((F.col("day") >= c) & (F.col("day") < F.date_add(c, horizon_days)), 1)).alias("label"))
    per_container = per.groupBy("container_id").agg(
        F.sum("reads_7d").alias("container_reads_7d"),
        F.count(F.when(F.col("reads_30d") > 0, 1)).alias("container_objects_read_30d"))
    cutoff_ts = instant(cutoff)
    base = objects.select(
        "container_id", "name",
        F.greatest(F.datediff(utc_date(cutoff_ts), utc_date("last_modified")), F.lit(0)).cast("double")
        .alias("age_days"),
        F.log1p(F.col("size").cast("double")).alias("log_size"),
        (F.col("access_tier") == "Hot").cast("double").alias("tier_hot"),
        F.col("access_tier").isin("Cool", "Cold").cast("double").alias("tier_cool"),
        (F.col("access_tier") == "Archive").cast("double").alias("tier_archive"),
        (F.col("blob_type") == "BlockBlob").cast("double").alias("is_block"),
        F.col("public_access").isNotNull().cast("double").alias("public"),
        F.col("last_modified"))
    out = base.join(per, ["container_id", "name"], "left").join(per_container, "container_id", "left") \
        .where(F.col("last_modified") < cutoff_ts)
    counts = ["reads_7d", "reads_8_14d", "reads_30d", "reads_all", "read_days_30d"]
    return out.select(
        "container_id", "name",
        *[F.log1p(F.coalesce(F.col(n).cast("double"), F.lit(0.0))).alias(n) for n in counts],
        F.coalesce(F.col("days_since_read").cast("double"), F.lit(365.0)).alias("days_since_read"),
        F.col("days_since_read").isNull().cast("double").alias("never_read"),
        *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in
          ["age_days", "log_size", "tier_hot", "tier_cool", "tier_archive", "is_block", "public"]],
        *[F.log1p(F.coalesce(F.col(n).cast("double"), F.lit(0.0))).alias(n)
          for n in ["container_reads_7d", "container_objects_read_30d"]],
        F.coalesce(F.col("label"), F.lit(0)).cast("double").alias("label"))


def _shift(ts: str, days: int) -> str:
    import datetime as dt
    t = dt.datetime.fromisoformat(ts.replace("Z", "+00:00")) + dt.timedelta(days=days)
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def train_read_model(spark: SparkSession, root: str, horizon_days: int = 14,
                     window_end: str = WINDOW_END):
    """Fit on the cutoff two horizons before the window end; score the held-out last horizon.

    Returns (fitted pipeline, held-out area under ROC, objects, daily reads).
    """
    containers = read_table(spark, root, "containers").select("container_id", "public_access")
    objects = read_current_objects(spark, root, "size", "access_tier", "blob_type", "last_modified") \
        .join(containers, "container_id", "left")
    objects = materialize(spark, objects, "model_objects")
    reads = materialize(spark, daily_reads(spark, root), "model_daily_reads")
    train = _features(objects, reads, _shift(window_end, -2 * horizon_days), horizon_days)
    held_out = _features(objects, reads, _shift(window_end, -horizon_days), horizon_days)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, lr]).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC") \
        .evaluate(model.transform(held_out))
    return model, auc, objects, reads


def read_probability_model(spark: SparkSession, root: str, horizon_days: int = 14) -> DataFrame:
    """Per current object: the probability it is read in the two weeks after the window.

    Columns: container_id, name, p_read, reads_30d (recent reads, for
    context) and holdout_auc, the model's area under ROC on the held-out
    last two weeks of the log.
    """
    model, auc, objects, reads = train_read_model(spark, root, horizon_days)
    now = _features(objects, reads, WINDOW_END, horizon_days)
    scored = model.transform(now)
    return scored.select("container_id", "name",
                         vector_to_array("probability")[1].alias("p_read"),
                         F.round(F.expm1("reads_30d")).cast("long").alias("reads_30d"),
                         F.lit(float(auc)).alias("holdout_auc"))


# --- capacity -------------------------------------------------------------------------


def daily_net_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per account and UTC day: the change in stored bytes according to the feed.

    Every create adds its bytes that day. What it replaces, or a delete removes, still takes
    space: for good in containers that keep versions, else until the soft-delete days of
    its container are over. Events are first summed per object and active day, and the window
    runs over those days. Before its first event an object holds what the inventory lists for
    it if that event is a delete, else nothing.
    """
    events = read_events(spark, root, "event_type", "event_time", "container_id", "name", "sequencer", "size",
                         where=F.col("event_type").isin("BlobCreated", "BlobDeleted"))
    created, size = F.col("event_type") == "BlobCreated", F.coalesce("size", F.lit(0))
    per_day = events.groupBy("container_id", "name", utc_date("event_time").alias("day")).agg(
        F.max(F.struct("sequencer", F.when(created, size).otherwise(F.lit(0)).alias("size"))).alias("last"),
        F.min(F.struct("sequencer", created.alias("created"))).alias("first"),
        F.sum(F.when(created, size).otherwise(F.lit(0))).alias("written"))
    w = Window.partitionBy("container_id", "name").orderBy("day")
    listed = read_table(spark, root, "listings").groupBy("container_id", "name").agg(
        F.max(F.struct("last_modified", "size")).alias("l")).select("container_id", "name",
                                                                  F.col("l.size").alias("listed_size"))
    before = F.when(F.col("first.created"), F.lit(0)).otherwise(F.coalesce(F.col("listed_size"), F.lit(0)))
    replaced = F.coalesce(F.lag("last.size").over(w), before) + F.col("written") - F.col("last.size")
    days = per_day.join(listed, ["container_id", "name"], "left").withColumn("replaced", replaced) \
        .groupBy("container_id", "day").agg(F.sum("written").alias("written"), F.sum("replaced").alias("replaced"))
    containers = read_table(spark, root, "containers").select("container_id", "account_id", "versioning_enabled", "soft_delete_days")
    days = days.join(containers, "container_id")
    freed = days.where(~F.col("versioning_enabled")).select(
        "account_id", F.date_add("day", F.coalesce("soft_delete_days", F.lit(0))).alias("day"), (-F.col("replaced")).alias("d"))
    return days.select("account_id", "day", F.col("written").alias("d")).unionByName(freed) \
        .groupBy("account_id", "day").agg(F.sum("d").alias("net_bytes"))


def capacity_forecast(spark: SparkSession, root: str, days_ahead: int = 30,
                      window_end: str = WINDOW_END) -> DataFrame:
    """Each account's stored bytes now and forecast ``days_ahead`` days past the window.

    Older versions and soft-deleted objects count, as they take up space too.
    The trend is the least-squares slope of the account's cumulative net
    bytes over the observed days (missing days count as zero growth),
    computed from five sums per account, so no account's series is ever
    collected. Columns: account_id, current_bytes, daily_growth_bytes,
    forecast_bytes, n_days.
    """
    net = daily_net_bytes(spark, root)
    span = net.groupBy("account_id").agg(F.min("day").alias("lo"))
    end_day = F.to_date(F.lit(window_end[:10]))
    days = span.select("account_id", F.explode(F.sequence("lo", F.date_sub(end_day, 1))).alias("day"))
    series = days.join(net, ["account_id", "day"], "left") \
        .withColumn("net_bytes", F.coalesce("net_bytes", F.lit(0)))
    w = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    series = series.withColumn("y", F.sum("net_bytes").over(w).cast("double")) \
        .withColumn("x", F.datediff("day", F.to_date(F.lit("2026-01-01"))).cast("double"))
    fit = series.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"))
    slope = F.when((F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")) != 0,
                   (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"))
                   / (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx"))).otherwise(F.lit(0.0))
    current = distinct_listings(read_table(spark, root, "listings").select(*LISTING_IDENTITY, "size")).groupBy("container_id").agg(F.sum("size").alias("b")) \
        .join(read_table(spark, root, "containers").select("container_id", "account_id"), "container_id") \
        .groupBy("account_id").agg(F.sum("b").alias("current_bytes"))
    accounts = read_table(spark, root, "accounts").select("account_id")
    out = accounts.join(current, "account_id", "left").join(fit.select("account_id", slope.alias("g"), "n"),
                                                            "account_id", "left")
    cur = F.coalesce(F.col("current_bytes"), F.lit(0)).cast("long")
    g = F.coalesce(F.col("g"), F.lit(0.0))
    return out.select("account_id", cur.alias("current_bytes"), g.alias("daily_growth_bytes"),
                      F.greatest(cur + g * days_ahead, F.lit(0.0)).cast("long").alias("forecast_bytes"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_days"))


def suggested_tier(average: float, cool_below: float = 0.7, hot_above: float = 2.0) -> Column:
    """``Cool`` for Hot objects much less likely to be read than ``average``, ``Hot`` for Cool and Cold ones much likelier; else null."""
    return F.when((F.col("access_tier") == "Hot") & (F.col("p_read") < cool_below * average), "Cool") \
        .when(F.col("access_tier").isin("Cool", "Cold") & (F.col("p_read") > hot_above * average), "Hot")


def tiering_recommendations(spark: SparkSession, root: str, cool_below: float = 0.7,
                            hot_above: float = 2.0, horizon_days: int = 14) -> DataFrame:
    """Tier moves suggested by the read model: what to cool and what to warm.

    How many objects are read in two weeks differs between stores, so the limits are multiples
    of the average probability of a read: current block objects in Hot below ``cool_below``
    times the average are suggested for Cool, those in Cool or Cold above ``hot_above`` times
    the average for Hot (Archive needs a rehydration and is left alone). Columns:
    container_id, name, access_tier, size, p_read, recommended_tier.
    """
    scored = read_probability_model(spark, root, horizon_days).select("container_id", "name", "p_read")
    objects = read_current_objects(spark, root, "size", "access_tier", "blob_type") \
        .where(F.col("blob_type") == "BlockBlob").select("container_id", "name", "access_tier", "size")
    joined = materialize(spark, objects.join(scored, ["container_id", "name"]), "read_probabilities")
    average = joined.agg(F.avg("p_read")).first()[0] or 0.0
    return joined.select("container_id", "name", "access_tier", "size", "p_read",
                         suggested_tier(average, cool_below, hot_above).alias("recommended_tier")).where(F.col("recommended_tier").isNotNull())
