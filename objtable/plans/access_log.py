"""Access-log jobs: loading, traffic, errors, latency, clients and object reads.

Lines logged twice share a ``request_id`` and are counted once
(:func:`objtable.sources.read_requests`, one shuffle on the id, which is
evenly spread). About a tenth of all lines read one single public object,
so every job that relates reads to objects first aggregates the reads per
``(container_id, name)`` with map-side combining and only then joins the
inventory: the hot object becomes one row before any join sees it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from objtable.functions.timefn import instant, plus_days, utc_date, utc_trunc
from objtable.operators.runs import consecutive_runs, sessions
from objtable.operators.sketches import frequent_items
from objtable.sources import read_current_objects, read_requests, read_table
from objtable.sources.sinks import materialize
from objtable.sources.tables import distinct_listings

READ_STATUSES = (200, 206, 304)
DEFAULT_INSTANT = "2026-04-01T00:00:00Z"

# DuckDB: log lines counted once per request_id.
REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests)
"""
_CUR_SQL = """
, cur AS (
  SELECT DISTINCT ON (container_id, name, version_id) *
  FROM listings WHERE NOT deleted AND COALESCE(is_current_version, TRUE)
)
"""


def _sum0(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


def is_read() -> F.Column:
    """A successful object read: GetBlob answered 200, 206 or 304."""
    return (F.col("operation") == "GetBlob") & F.col("status_code").isin(*READ_STATUSES)


def is_named_read() -> Column:
    """A successful read of one object."""
    return is_read() & F.col("container_id").isNotNull() & F.col("name").isNotNull()


def reads_per_object(requests: DataFrame) -> DataFrame:
    """Successful reads per (container_id, name): count, bytes, first and last time."""
    return requests.where(is_named_read()) \
        .groupBy("container_id", "name").agg(
            F.count(F.lit(1)).alias("n_reads"), _sum0("response_bytes").alias("bytes_served"),
            F.max("request_time").alias("last_read"))


# --- loading --------------------------------------------------------------------------

LOAD_COLUMNS = ["request_id", "request_time", "request_date", "account_id", "container_id", "name",
                "operation", "status_code", "response_bytes", "e2e_latency_ms", "server_latency_ms",
                "valid", "reason"]


def line_problem() -> F.Column:
    """The first failed check of a log line, null when the line is valid."""
    return (
        F.when((F.col("status_code") < 100) | (F.col("status_code") > 599), "bad_status")
        .when((F.col("request_bytes") < 0) | (F.col("response_bytes") < 0), "negative_bytes")
        .when((F.col("e2e_latency_ms") < 0)
              | (F.col("server_latency_ms").isNotNull()
                 & (F.col("server_latency_ms") > F.col("e2e_latency_ms"))), "bad_latency")
        .when(~F.col("operation").isin("ListBlobs", "ListContainers") & F.col("name").isNull(),
              "missing_object")
    )


def request_log_load(spark: SparkSession, root: str, log_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Load the raw access log: one row per request id, validated.

    Valid lines are written partitioned by ``request_date`` (so day-bounded
    reads prune whole folders); invalid lines go with their reason to a
    quarantine table. Returns every line, read back from both tables.
    """
    lines = read_requests(spark, root)
    checked = lines.withColumn("request_date", utc_date("request_time")) \
        .withColumn("reason", line_problem()).withColumn("valid", F.col("reason").isNull()) \
        .select(*LOAD_COLUMNS)
    # Rebalance (not repartition) by day: small days share a task, a hot day is split.
    good = materialize(spark, checked.where(F.col("valid")).hint("rebalance", "request_date"),
                       "request_log", log_path, partition_by=["request_date"])
    bad = materialize(spark, checked.where(~F.col("valid")), "request_quarantine", quarantine_path)
    return good.select(*LOAD_COLUMNS).unionByName(bad.select(*LOAD_COLUMNS))


REQUEST_LOG_LOAD_SQL = REQUESTS_SQL + """
SELECT request_id, request_time, CAST(timezone('UTC', request_time) AS DATE) AS request_date, account_id,
  container_id, name, operation, status_code, response_bytes, e2e_latency_ms, server_latency_ms,
  reason IS NULL AS valid, reason
FROM (
  SELECT *, CASE
    WHEN status_code < 100 OR status_code > 599 THEN 'bad_status'
    WHEN request_bytes < 0 OR response_bytes < 0 THEN 'negative_bytes'
    WHEN e2e_latency_ms < 0 OR (server_latency_ms IS NOT NULL AND server_latency_ms > e2e_latency_ms) THEN 'bad_latency'
    WHEN operation NOT IN ('ListBlobs', 'ListContainers') AND name IS NULL THEN 'missing_object'
  END AS reason FROM r
)
"""


# --- traffic and errors ---------------------------------------------------------------


def hot_objects_top_k(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most read objects by successful reads (ties by container, then name)."""
    reads = reads_per_object(read_requests(
        spark, root, "operation", "status_code", "container_id", "name", "response_bytes", "request_time", where=is_named_read()))
    top = reads.orderBy(F.col("n_reads").desc(), "container_id", "name").limit(k)
    w = Window.orderBy(F.col("n_reads").desc(), "container_id", "name")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "container_id", "name",
                      F.col("n_reads").alias("reads"), "bytes_served")


HOT_OBJECTS_TOP_K_SQL = REQUESTS_SQL + """
, g AS (
  SELECT container_id, name, COUNT(*) AS reads, CAST(SUM(response_bytes) AS BIGINT) AS bytes_served
  FROM r WHERE operation = 'GetBlob' AND status_code IN (200, 206, 304) AND container_id IS NOT NULL AND name IS NOT NULL
  GROUP BY 1, 2
), k AS (SELECT *, row_number() OVER (ORDER BY reads DESC, container_id, name) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, container_id, name, reads, bytes_served FROM k WHERE rank <= 100
"""


def error_rates_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour and operation: requests and client and server error rates."""
    lines = read_requests(spark, root, "request_time", "operation", "status_code")
    s = F.col("status_code")
    return lines.groupBy(utc_trunc("request_time", "hour").alias("hour"), "operation").agg(
        F.count(F.lit(1)).alias("n_requests"),
        _count_if((s >= 400) & (s <= 499)).alias("n_client_errors"),
        _count_if((s >= 500) & (s <= 599)).alias("n_server_errors"),
    ).withColumn("error_rate", (F.col("n_client_errors") + F.col("n_server_errors")) / F.col("n_requests"))


ERROR_RATES_HOURLY_SQL = REQUESTS_SQL + """
SELECT date_trunc('hour', request_time) AS hour, operation, COUNT(*) AS n_requests,
  COUNT(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS n_client_errors,
  COUNT(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS n_server_errors,
  (COUNT(*) FILTER (WHERE status_code BETWEEN 400 AND 599)) / COUNT(*)::DOUBLE AS error_rate
FROM r GROUP BY 1, 2
"""


def egress_ingress_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per account and UTC day: bytes read out and written in by successful object calls."""
    lines = read_requests(spark, root, "request_time", "account_id", "operation", "status_code",
                          "request_bytes", "response_bytes")
    egress = (F.col("operation") == "GetBlob") & F.col("status_code").isin(200, 206)
    ingress = F.col("operation").isin("PutBlob", "PutBlock") & (F.col("status_code") == 201)
    return lines.groupBy("account_id", utc_date("request_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        _sum0(F.when(egress, F.col("response_bytes"))).alias("egress_bytes"),
        _sum0(F.when(ingress, F.col("request_bytes"))).alias("ingress_bytes"))


EGRESS_INGRESS_DAILY_SQL = REQUESTS_SQL + """
SELECT account_id, CAST(timezone('UTC', request_time) AS DATE) AS day, COUNT(*) AS n_requests,
  CAST(COALESCE(SUM(response_bytes) FILTER (WHERE operation = 'GetBlob' AND status_code IN (200, 206)), 0) AS BIGINT) AS egress_bytes,
  CAST(COALESCE(SUM(request_bytes) FILTER (WHERE operation IN ('PutBlob', 'PutBlock') AND status_code = 201), 0) AS BIGINT) AS ingress_bytes
FROM r GROUP BY 1, 2
"""


def throttling_bursts(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """Runs of consecutive UTC minutes in which an account had at least ``threshold`` 503s."""
    lines = read_requests(spark, root, "request_time", "account_id", "status_code",
                          where=F.col("status_code") == 503)
    minute_no = F.floor(F.unix_micros("request_time") / F.lit(60_000_000)).cast("long")
    minutes = lines.groupBy("account_id", minute_no.alias("minute_no")).agg(
        F.count(F.lit(1)).alias("n503")).where(F.col("n503") >= threshold)
    runs = consecutive_runs(minutes, ["account_id"], "minute_no")
    return runs.groupBy("account_id", "_run").agg(
        F.min("minute_no").alias("first"), F.max("minute_no").alias("last"),
        F.count(F.lit(1)).alias("n_minutes"), F.sum("n503").cast("long").alias("n_throttled"),
    ).select("account_id",
             F.timestamp_micros(F.col("first") * 60_000_000).alias("burst_start"),
             F.timestamp_micros((F.col("last") + 1) * 60_000_000).alias("burst_end"),
             "n_minutes", "n_throttled")


THROTTLING_BURSTS_SQL = REQUESTS_SQL + """
, m AS (
  SELECT account_id, CAST(floor(epoch_us(request_time) / 60000000) AS BIGINT) AS mn, COUNT(*) AS n503
  FROM r WHERE status_code = 503 GROUP BY 1, 2 HAVING COUNT(*) >= 5
), g AS (SELECT *, mn - row_number() OVER (PARTITION BY account_id ORDER BY mn) AS grp FROM m)
SELECT account_id, make_timestamptz(MIN(mn) * 60000000) AS burst_start,
       make_timestamptz((MAX(mn) + 1) * 60000000) AS burst_end,
       COUNT(*) AS n_minutes, CAST(SUM(n503) AS BIGINT) AS n_throttled
FROM g GROUP BY account_id, grp
"""


# --- latency --------------------------------------------------------------------------


def latency_percentiles(spark: SparkSession, root: str, ps: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Exact nearest-rank median, 95th and 99th percentile of end-to-end latency per operation.

    Exact without sorting raw lines: lines are first counted per
    (operation, latency value) with map-side combining, then a running
    count over each operation's distinct values finds the value at rank
    ceil(p/100 * n). The window sees one row per distinct latency value.
    """
    lines = read_requests(spark, root, "operation", "e2e_latency_ms")
    hist = lines.groupBy("operation", "e2e_latency_ms").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("operation").orderBy("e2e_latency_ms")
    hist = hist.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("n", F.sum("c").over(Window.partitionBy("operation")))
    picks = [F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * p / 100.0), F.col("e2e_latency_ms")))
             .cast("int").alias(f"p{p}") for p in ps]
    return hist.groupBy("operation").agg(
        F.max("n").cast("long").alias("n_requests"), *picks,
        F.max("e2e_latency_ms").cast("int").alias("max_latency"))


LATENCY_PERCENTILES_SQL = REQUESTS_SQL + """
, o AS (
  SELECT operation, e2e_latency_ms AS v, row_number() OVER (PARTITION BY operation ORDER BY e2e_latency_ms) AS rn,
         COUNT(*) OVER (PARTITION BY operation) AS n
  FROM r
)
SELECT operation, MAX(n) AS n_requests,
  CAST(MIN(v) FILTER (WHERE rn = CAST(ceil(n * 50 / 100.0) AS BIGINT)) AS INTEGER) AS p50,
  CAST(MIN(v) FILTER (WHERE rn = CAST(ceil(n * 95 / 100.0) AS BIGINT)) AS INTEGER) AS p95,
  CAST(MIN(v) FILTER (WHERE rn = CAST(ceil(n * 99 / 100.0) AS BIGINT)) AS INTEGER) AS p99,
  CAST(MAX(v) AS INTEGER) AS max_latency
FROM o GROUP BY 1
"""


def latency_percentiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 of end-to-end latency per operation and UTC day.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most n / ``accuracy``; the group count is exact.
    """
    lines = read_requests(spark, root, "operation", "request_time", "e2e_latency_ms")
    q = F.percentile_approx("e2e_latency_ms", [0.5, 0.95, 0.99], accuracy)
    return lines.groupBy("operation", utc_date("request_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"), q.alias("q")
    ).select("operation", "day", "n_requests",
             *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


# --- clients --------------------------------------------------------------------------


def distinct_clients_approx(spark: SparkSession, root: str, lg_nominal_entries: int = 12) -> DataFrame:
    """Approximate distinct client addresses per container and UTC day.

    A theta sketch per group: exact up to 2**lg_nominal_entries distinct
    addresses, about 1.6% relative standard error beyond; sketches merge on
    the map side.
    """
    lines = read_requests(spark, root, "container_id", "request_time", "client_ip",
                          where=F.col("container_id").isNotNull())
    return lines.groupBy("container_id", utc_date("request_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.theta_sketch_estimate(F.theta_sketch_agg("client_ip", lg_nominal_entries))
        .cast("long").alias("approx_clients"))


def client_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each client address's requests split into sessions at more than 30 minutes of silence."""
    lines = read_requests(spark, root, "client_ip", "request_time", "container_id", "name",
                          "response_bytes")
    s = sessions(lines, "client_ip", "request_time", gap_minutes * 60,
                 sums={"bytes_out": "response_bytes"}, distinct=["container_id", "name"],
                 distinct_name="n_objects")
    return s.select("client_ip", "session_start", "session_end",
                    F.col("n_events").alias("n_requests"), "n_objects", "bytes_out")


CLIENT_SESSIONS_SQL = REQUESTS_SQL + """
, g AS (
  SELECT *, CASE WHEN lag(request_time) OVER w IS NULL OR request_time - lag(request_time) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS s
  FROM r WINDOW w AS (PARTITION BY client_ip ORDER BY request_time)
), n AS (SELECT *, SUM(s) OVER (PARTITION BY client_ip ORDER BY request_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT client_ip, MIN(request_time) AS session_start, MAX(request_time) AS session_end, COUNT(*) AS n_requests,
  COUNT(DISTINCT CASE WHEN container_id IS NOT NULL AND name IS NOT NULL THEN (container_id, name) END) AS n_objects,
  CAST(COALESCE(SUM(response_bytes), 0) AS BIGINT) AS bytes_out
FROM n GROUP BY client_ip, sid
"""


def anonymous_access_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per container: anonymous requests and successes; flags private containers serving them."""
    lines = read_requests(spark, root, "auth_type", "container_id", "status_code", "client_ip",
                          where=(F.col("auth_type") == "Anonymous") & F.col("container_id").isNotNull())
    ok = ((F.col("status_code") >= 200) & (F.col("status_code") <= 299)) | (F.col("status_code") == 304)
    per = lines.groupBy("container_id").agg(
        F.count(F.lit(1)).alias("n_anonymous"), _count_if(ok).alias("n_anonymous_ok"),
        F.count_distinct(F.when(ok, F.col("client_ip"))).alias("n_clients"))
    containers = read_table(spark, root, "containers").select("container_id", "public_access")
    return per.join(containers, "container_id", "left").select(
        "container_id", "public_access", "n_anonymous", "n_anonymous_ok", "n_clients",
        ((F.col("n_anonymous_ok") > 0) & F.col("public_access").isNull()).alias("flagged"))


ANONYMOUS_ACCESS_AUDIT_SQL = REQUESTS_SQL + """
, a AS (
  SELECT container_id, COUNT(*) AS n_anonymous,
    COUNT(*) FILTER (WHERE status_code BETWEEN 200 AND 299 OR status_code = 304) AS n_anonymous_ok,
    COUNT(DISTINCT client_ip) FILTER (WHERE status_code BETWEEN 200 AND 299 OR status_code = 304) AS n_clients
  FROM r WHERE auth_type = 'Anonymous' AND container_id IS NOT NULL GROUP BY 1
)
SELECT a.container_id, c.public_access, n_anonymous, n_anonymous_ok, n_clients,
       n_anonymous_ok > 0 AND c.public_access IS NULL AS flagged
FROM a LEFT JOIN containers c USING (container_id)
"""


# --- reads against the inventory ------------------------------------------------------


def last_access_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Per current object: successful reads in the log and the last one, beside the listed time."""
    objects = read_current_objects(spark, root, "last_accessed")
    reads = reads_per_object(read_requests(
        spark, root, "operation", "status_code", "container_id", "name", "response_bytes", "request_time", where=is_named_read()))
    return objects.join(reads, ["container_id", "name"], "left").select(
        "container_id", "name", F.coalesce("n_reads", F.lit(0)).cast("long").alias("n_reads"),
        "last_read", F.col("last_accessed").alias("listed_last_accessed"))


LAST_ACCESS_FROM_LOG_SQL = REQUESTS_SQL + _CUR_SQL + """
, g AS (
  SELECT container_id, name, COUNT(*) AS n, MAX(request_time) AS last_read FROM r
  WHERE operation = 'GetBlob' AND status_code IN (200, 206, 304) GROUP BY 1, 2
)
SELECT cur.container_id, cur.name, COALESCE(g.n, 0) AS n_reads, g.last_read, cur.last_accessed AS listed_last_accessed
FROM cur LEFT JOIN g ON g.container_id = cur.container_id AND g.name = cur.name
"""


def cold_hot_tier_objects(spark: SparkSession, root: str, at: str = DEFAULT_INSTANT,
                          days: int = 30) -> DataFrame:
    """Current Hot block objects untouched and unread for ``days`` days before ``at``."""
    cutoff = plus_days(instant(at), -days)
    objects = read_current_objects(spark, root, "size", "blob_type", "access_tier", "last_modified",
                                   "last_accessed") \
        .where((F.col("blob_type") == "BlockBlob") & (F.col("access_tier") == "Hot")
               & (F.col("last_modified") < cutoff)
               & (F.col("last_accessed").isNull() | (F.col("last_accessed") < cutoff)))
    reads = reads_per_object(read_requests(
        spark, root, "operation", "status_code", "container_id", "name", "response_bytes", "request_time", where=is_named_read()))
    return objects.join(reads, ["container_id", "name"], "left") \
        .where(F.col("last_read").isNull() | (F.col("last_read") < cutoff)) \
        .select("container_id", "name", "size", "last_read")


COLD_HOT_TIER_OBJECTS_SQL = REQUESTS_SQL + _CUR_SQL + """
, g AS (
  SELECT container_id, name, MAX(request_time) AS last_read FROM r
  WHERE operation = 'GetBlob' AND status_code IN (200, 206, 304) GROUP BY 1, 2
)
SELECT cur.container_id, cur.name, cur.size, g.last_read
FROM cur LEFT JOIN g ON g.container_id = cur.container_id AND g.name = cur.name
WHERE blob_type = 'BlockBlob' AND access_tier = 'Hot'
  AND last_modified < TIMESTAMPTZ '2026-03-02 00:00:00+00'
  AND (last_accessed IS NULL OR last_accessed < TIMESTAMPTZ '2026-03-02 00:00:00+00')
  AND (g.last_read IS NULL OR g.last_read < TIMESTAMPTZ '2026-03-02 00:00:00+00')
"""


def unused_containers(spark: SparkSession, root: str) -> DataFrame:
    """Containers with no successful request in the log, with what they still hold."""
    lines = read_requests(spark, root, "container_id", "status_code",
                          where=F.col("container_id").isNotNull())
    s = F.col("status_code")
    per = lines.groupBy("container_id").agg(
        F.max(((s >= 200) & (s <= 299)) | (s == 304)).alias("used"),
        _count_if(s >= 400).alias("n_failed"))
    held = read_current_objects(spark, root, "size").groupBy("container_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("b"))
    containers = read_table(spark, root, "containers").select("container_id", "account_id")
    return containers.join(per, "container_id", "left") \
        .where(~F.coalesce(F.col("used"), F.lit(False))) \
        .join(held, "container_id", "left").select(
            "container_id", "account_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_objects"),
            F.coalesce("b", F.lit(0)).cast("long").alias("total_bytes"),
            F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed_requests"))


UNUSED_CONTAINERS_SQL = REQUESTS_SQL + _CUR_SQL + """
, u AS (SELECT DISTINCT container_id FROM r WHERE container_id IS NOT NULL AND (status_code BETWEEN 200 AND 299 OR status_code = 304))
, h AS (SELECT container_id, COUNT(*) AS n, SUM(size) AS b FROM cur GROUP BY 1)
, f AS (SELECT container_id, COUNT(*) AS n FROM r WHERE status_code >= 400 GROUP BY 1)
SELECT c.container_id, c.account_id, COALESCE(h.n, 0) AS n_objects, CAST(COALESCE(h.b, 0) AS BIGINT) AS total_bytes,
       COALESCE(f.n, 0) AS n_failed_requests
FROM containers c LEFT JOIN h USING (container_id) LEFT JOIN f USING (container_id)
WHERE c.container_id NOT IN (SELECT container_id FROM u)
"""


def not_found_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Requested names answered 404, and whether the inventory holds them in another case.

    Current names are folded once per (container, lower-cased name) to their
    smallest and largest spelling; a miss has a case variant when either
    differs from its own name. No name-by-name comparison is needed.
    """
    lines = read_requests(spark, root, "operation", "status_code", "container_id", "name", "client_ip",
                          where=F.col("operation").isin("GetBlob", "GetBlobProperties") & (F.col("status_code") == 404) & F.col("container_id").isNotNull() & F.col("name").isNotNull())
    misses = lines.groupBy("container_id", "name").agg(
        F.count(F.lit(1)).alias("n_misses"), F.count_distinct("client_ip").alias("n_clients"))
    objects = read_current_objects(spark, root)
    exact = objects.select("container_id", "name").distinct().withColumn("exists_exact", F.lit(True))
    folded = objects.groupBy("container_id", F.lower("name").alias("folded")).agg(
        F.min("name").alias("lo"), F.max("name").alias("hi"))
    return misses.join(exact, ["container_id", "name"], "left") \
        .withColumn("folded", F.lower("name")) \
        .join(folded, ["container_id", "folded"], "left").select(
            "container_id", "name", "n_misses", "n_clients",
            F.coalesce("exists_exact", F.lit(False)).alias("exists_exact"),
            F.coalesce((F.col("lo") != F.col("name")) | (F.col("hi") != F.col("name")), F.lit(False))
            .alias("case_variant"))


NOT_FOUND_HOTSPOTS_SQL = REQUESTS_SQL + _CUR_SQL + """
, m AS (
  SELECT container_id, name, COUNT(*) AS n_misses, COUNT(DISTINCT client_ip) AS n_clients FROM r
  WHERE operation IN ('GetBlob', 'GetBlobProperties') AND status_code = 404 AND container_id IS NOT NULL AND name IS NOT NULL
  GROUP BY 1, 2
)
SELECT m.container_id, m.name, n_misses, n_clients,
  EXISTS (SELECT 1 FROM cur WHERE cur.container_id = m.container_id AND cur.name = m.name) AS exists_exact,
  EXISTS (SELECT 1 FROM cur WHERE cur.container_id = m.container_id AND lower(cur.name) = lower(m.name) AND cur.name <> m.name) AS case_variant
FROM m
"""


def reads_after_delete(spark: SparkSession, root: str) -> DataFrame:
    """Successful reads logged after an object was soft-deleted.

    A deleted object may be the hot one, so raw reads never join on the
    object alone: reads are first counted per (object, UTC minute); minutes
    after the deletion minute join whole, and only the deletion minute
    itself is compared read by read, joined on (object, minute).
    """
    deleted = distinct_listings(read_table(spark, root, "listings").where(F.col("deleted"))
                                .select("container_id", "name", "version_id", "deleted_at")) \
        .groupBy("container_id", "name").agg(F.min("deleted_at").alias("deleted_at")) \
        .withColumn("minute", utc_trunc("deleted_at", "minute"))
    reads = read_requests(spark, root, "operation", "status_code", "container_id", "name", "request_time",
                          where=is_read()).select("container_id", "name", "request_time",
                                 utc_trunc("request_time", "minute").alias("minute"))
    per_minute = reads.groupBy("container_id", "name", "minute").agg(
        F.count(F.lit(1)).alias("n"), F.max("request_time").alias("last"))
    later = per_minute.join(deleted.select("container_id", "name", "deleted_at",
                                           F.col("minute").alias("del_minute")), ["container_id", "name"]) \
        .where(F.col("minute") > F.col("del_minute")).select("container_id", "name", "deleted_at", "n", "last")
    edge = reads.join(deleted, ["container_id", "name", "minute"]) \
        .where(F.col("request_time") > F.col("deleted_at")) \
        .select("container_id", "name", "deleted_at", F.lit(1).cast("long").alias("n"),
                F.col("request_time").alias("last"))
    return later.unionByName(edge).groupBy("container_id", "name", "deleted_at").agg(
        F.sum("n").cast("long").alias("n_late_reads"), F.max("last").alias("last_late_read"))


READS_AFTER_DELETE_SQL = REQUESTS_SQL + """
, d AS (
  SELECT container_id, name, MIN(deleted_at) AS deleted_at
  FROM (SELECT DISTINCT ON (container_id, name, version_id) * FROM listings WHERE deleted) GROUP BY 1, 2
)
SELECT d.container_id, d.name, d.deleted_at, COUNT(*) AS n_late_reads, MAX(r.request_time) AS last_late_read
FROM d JOIN r ON r.container_id = d.container_id AND r.name = d.name
WHERE r.operation = 'GetBlob' AND r.status_code IN (200, 206, 304) AND r.request_time > d.deleted_at
GROUP BY 1, 2, 3
"""


def heavy_hitter_objects_approx(spark: SparkSession, root: str, share: float = 0.01,
                                error: float = 0.00025) -> DataFrame:
    """Objects drawing at least ``share`` of all GetBlob lines, with estimated counts.

    Uses mergeable frequent-item summaries (see
    :func:`objtable.operators.sketches.frequent_items`): estimates undercount
    by at most ``error * N``, so every object at ``share * N`` is reported and
    nothing below ``(share - error) * N`` is.
    """
    reads = read_requests(spark, root, "operation", "container_id", "name",
                          where=(F.col("operation") == "GetBlob") & F.col("container_id").isNotNull() & F.col("name").isNotNull())
    counted = frequent_items(reads, ["container_id", "name"], error)
    return counted.where(F.col("est") >= (share - error) * F.col("total")) \
        .select("container_id", "name", F.col("est").alias("est_reads"))


def request_rate_anomalies(spark: SparkSession, root: str, window_hours: int = 168,
                           min_requests: int = 100, sigmas: float = 4.0) -> DataFrame:
    """Container-hours whose request count spikes above the trailing week's mean + 4 sd.

    Hourly counts are aggregated first; hours without lines are filled in
    per container from its first to its last logged hour, so the trailing
    window sees one row per hour (at most a few thousand per container).
    """
    lines = read_requests(spark, root, "container_id", "request_time",
                          where=F.col("container_id").isNotNull())
    hour_no = F.floor(F.unix_micros("request_time") / F.lit(3_600_000_000)).cast("long")
    counts = lines.groupBy("container_id", hour_no.alias("h")).agg(F.count(F.lit(1)).alias("c"))
    span = counts.groupBy("container_id").agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    hours = span.select("container_id", F.explode(F.sequence("lo", "hi")).alias("h"))
    filled = hours.join(counts, ["container_id", "h"], "left") \
        .withColumn("c", F.coalesce("c", F.lit(0)).cast("long"))
    # Trailing sums from running sums: O(1) per hour instead of a frame of window_hours rows.
    # The variance n*sum(x^2) - sum(x)^2 is exact in integers; one square root at the end.
    w = Window.partitionBy("container_id").orderBy("h")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = filled.withColumn("cs", F.sum("c").over(upto)) \
        .withColumn("cq", F.sum(F.col("c") * F.col("c")).over(upto)) \
        .withColumn("i", F.row_number().over(w))
    prior_sum = F.lag("cs", 1).over(w) - F.coalesce(F.lag("cs", window_hours + 1).over(w), F.lit(0))
    prior_sq = F.lag("cq", 1).over(w) - F.coalesce(F.lag("cq", window_hours + 1).over(w), F.lit(0))
    judged = filled.withColumn("ps", prior_sum).withColumn("pq", prior_sq) \
        .where(F.col("i") > window_hours) \
        .withColumn("m", F.col("ps") / F.lit(float(window_hours))) \
        .withColumn("s", F.sqrt((F.lit(window_hours) * F.col("pq") - F.col("ps") * F.col("ps"))
                                .cast("double")) / F.lit(float(window_hours)))
    return judged.where((F.col("c") >= min_requests) & (F.col("c") > F.col("m") + sigmas * F.col("s"))) \
        .select("container_id", F.timestamp_micros(F.col("h") * 3_600_000_000).alias("hour"),
                F.col("c").alias("n_requests"), F.col("m").alias("baseline_mean"),
                F.col("s").alias("baseline_std"))


REQUEST_RATE_ANOMALIES_SQL = REQUESTS_SQL + """
, c AS (
  SELECT container_id, CAST(floor(epoch_us(request_time) / 3600000000) AS BIGINT) AS h, COUNT(*) AS c
  FROM r WHERE container_id IS NOT NULL GROUP BY 1, 2
), s AS (SELECT container_id, MIN(h) AS lo, MAX(h) AS hi FROM c GROUP BY 1)
, f AS (
  SELECT s.container_id, g.h, COALESCE(c.c, 0) AS c
  FROM s, LATERAL (SELECT unnest(range(s.lo, s.hi + 1)) AS h) g
  LEFT JOIN c ON c.container_id = s.container_id AND c.h = g.h
), j AS (
  SELECT *, COUNT(*) OVER w AS prior, AVG(c) OVER w AS m, stddev_pop(c) OVER w AS sd
  FROM f WINDOW w AS (PARTITION BY container_id ORDER BY h ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
)
SELECT container_id, make_timestamptz(h * 3600000000) AS hour, c AS n_requests, m AS baseline_mean, sd AS baseline_std
FROM j WHERE prior >= 168 AND c >= 100 AND c > m + 4 * sd
"""


# --- exposure and overview ------------------------------------------------------------


def public_object_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per public container: what it exposes and how much anonymous clients read."""
    containers = read_table(spark, root, "containers") \
        .where(F.col("public_access").isin("blob", "container") & F.col("deleted_at").isNull()) \
        .select("container_id", "public_access")
    held = read_current_objects(spark, root, "size").groupBy("container_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("b"))
    reads = read_requests(spark, root, "operation", "status_code", "auth_type", "container_id", "name",
                          "response_bytes",
                          where=is_read() & (F.col("auth_type") == "Anonymous") & F.col("container_id").isNotNull())
    per_name = reads.groupBy("container_id", "name").agg(
        F.count(F.lit(1)).alias("r"), F.sum("response_bytes").alias("rb"))
    per_container = per_name.groupBy("container_id").agg(
        F.sum("r").alias("reads"), F.count("name").alias("names"), F.sum("rb").alias("bytes"))
    return containers.join(held, "container_id", "left").join(per_container, "container_id", "left") \
        .select("container_id", "public_access",
                F.coalesce("n", F.lit(0)).cast("long").alias("n_objects"),
                F.coalesce("b", F.lit(0)).cast("long").alias("total_bytes"),
                F.coalesce("reads", F.lit(0)).cast("long").alias("n_anonymous_reads"),
                F.coalesce("names", F.lit(0)).cast("long").alias("n_objects_read"),
                F.coalesce("bytes", F.lit(0)).cast("long").alias("anonymous_bytes"))


PUBLIC_OBJECT_EXPOSURE_SQL = REQUESTS_SQL + _CUR_SQL + """
, h AS (SELECT container_id, COUNT(*) AS n, SUM(size) AS b FROM cur GROUP BY 1)
, a AS (
  SELECT container_id, COUNT(*) AS reads, COUNT(DISTINCT name) AS names, SUM(response_bytes) AS bytes FROM r
  WHERE operation = 'GetBlob' AND status_code IN (200, 206, 304) AND auth_type = 'Anonymous' AND container_id IS NOT NULL
  GROUP BY 1
)
SELECT c.container_id, c.public_access, COALESCE(h.n, 0) AS n_objects, CAST(COALESCE(h.b, 0) AS BIGINT) AS total_bytes,
  COALESCE(a.reads, 0) AS n_anonymous_reads, COALESCE(a.names, 0) AS n_objects_read,
  CAST(COALESCE(a.bytes, 0) AS BIGINT) AS anonymous_bytes
FROM containers c LEFT JOIN h USING (container_id) LEFT JOIN a USING (container_id)
WHERE c.public_access IN ('blob', 'container') AND c.deleted_at IS NULL
"""


def account_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per storage account: containers, stored volume, traffic and error share."""
    accounts = read_table(spark, root, "accounts").select("account_id")
    containers = read_table(spark, root, "containers").select("container_id", "account_id")
    n_containers = containers.groupBy("account_id").agg(F.count(F.lit(1)).alias("nc"))
    held = read_current_objects(spark, root, "size").groupBy("container_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("b")) \
        .join(containers, "container_id").groupBy("account_id").agg(
            F.sum("n").alias("n"), F.sum("b").alias("b"))
    lines = read_requests(spark, root, "account_id", "operation", "status_code", "response_bytes")
    traffic = lines.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("nr"),
        F.sum(F.when((F.col("operation") == "GetBlob") & F.col("status_code").isin(200, 206),
                     F.col("response_bytes"))).alias("eg"),
        _count_if(F.col("status_code") >= 400).alias("ne"))
    nr = F.coalesce("nr", F.lit(0)).cast("long")
    return accounts.join(n_containers, "account_id", "left").join(held, "account_id", "left") \
        .join(traffic, "account_id", "left").select(
            "account_id", F.coalesce("nc", F.lit(0)).cast("long").alias("n_containers"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n_objects"),
            F.coalesce("b", F.lit(0)).cast("long").alias("total_bytes"),
            nr.alias("n_requests"), F.coalesce("eg", F.lit(0)).cast("long").alias("egress_bytes"),
            F.when(nr > 0, F.col("ne") / nr).alias("error_share"))


ACCOUNT_OVERVIEW_SQL = REQUESTS_SQL + _CUR_SQL + """
, nc AS (SELECT account_id, COUNT(*) AS nc FROM containers GROUP BY 1)
, h AS (SELECT c.account_id, COUNT(*) AS n, SUM(size) AS b FROM cur JOIN containers c USING (container_id) GROUP BY 1)
, t AS (
  SELECT account_id, COUNT(*) AS nr,
    SUM(response_bytes) FILTER (WHERE operation = 'GetBlob' AND status_code IN (200, 206)) AS eg,
    COUNT(*) FILTER (WHERE status_code >= 400) AS ne
  FROM r GROUP BY 1
)
SELECT a.account_id, COALESCE(nc.nc, 0) AS n_containers, COALESCE(h.n, 0) AS n_objects,
  CAST(COALESCE(h.b, 0) AS BIGINT) AS total_bytes, COALESCE(t.nr, 0) AS n_requests,
  CAST(COALESCE(t.eg, 0) AS BIGINT) AS egress_bytes,
  CASE WHEN COALESCE(t.nr, 0) > 0 THEN t.ne / t.nr::DOUBLE END AS error_share
FROM accounts a LEFT JOIN nc USING (account_id) LEFT JOIN h USING (account_id) LEFT JOIN t USING (account_id)
"""



def unfinished_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Objects with uploaded blocks that were never committed: bytes stored that no listing shows.

    A commit (PutBlob or PutBlockList) discards all blocks sent up to its time, so the blocks
    after an object's latest commit are pending. Each object's latest commit is one row; no
    part of the log is sorted.
    """
    named = F.col("container_id").isNotNull() & F.col("name").isNotNull() & F.col("status_code").between(200, 299)
    sent = read_requests(spark, root, "container_id", "name", "operation", "request_time", "request_bytes",
                         where=named & F.col("operation").isin("PutBlock", "PutBlob", "PutBlockList"))
    blocks = sent.where(F.col("operation") == "PutBlock").groupBy("container_id", "name", "request_time").agg(
        F.count(F.lit(1)).alias("n"), _sum0("request_bytes").alias("bytes"))
    commits = sent.where(F.col("operation") != "PutBlock").groupBy("container_id", "name").agg(F.max("request_time").alias("committed"))
    pending = blocks.join(commits, ["container_id", "name"], "left").where("committed is null or request_time > committed")
    return pending.groupBy("container_id", "name").agg(
        F.sum("n").alias("n_blocks"), F.sum("bytes").alias("pending_bytes"), F.min("request_time").alias("first_block"), F.max("request_time").alias("last_block"),
        F.max(F.col("committed").isNotNull()).alias("ever_committed"))


UNFINISHED_UPLOADS_SQL = REQUESTS_SQL + """
, s AS (SELECT * FROM r WHERE status_code BETWEEN 200 AND 299 AND container_id IS NOT NULL AND name IS NOT NULL)
, c AS (SELECT container_id, name, MAX(request_time) AS committed FROM s WHERE operation IN ('PutBlob', 'PutBlockList') GROUP BY 1, 2)
SELECT container_id, name, COUNT(*) AS n_blocks, CAST(COALESCE(SUM(request_bytes), 0) AS BIGINT) AS pending_bytes,
  MIN(request_time) AS first_block, MAX(request_time) AS last_block, BOOL_OR(committed IS NOT NULL) AS ever_committed
FROM s LEFT JOIN c USING (container_id, name)
WHERE operation = 'PutBlock' AND (committed IS NULL OR request_time > committed) GROUP BY 1, 2
"""
