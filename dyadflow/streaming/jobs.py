"""Streaming jobs.  Each ``run_*`` function starts a query over the given
streaming DataFrame(s), processes everything available, and returns the
job's current result read back from its sink folder ``out``.

Running a job again with the same ``out`` resumes from the checkpoint in
``out/_checkpoint`` and only processes new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.functions.columns import clean_country, default_country, event_root, month_start, utc_date, utc_midnight
from dyadflow.functions.distributions import t_pvalue
from dyadflow.functions.logs import parsed_log_fields
from dyadflow.operators import feed
from dyadflow.operators.dimensions import broadcast_if_small
from dyadflow.streaming.io import (
    batch_log_writer,
    latest_per_key,
    newest_snapshot,
    read_batches,
    run_available,
    summed_per_key,
)

DAY = "1 day"
LATE_AFTER_DAYS = 30
MICROS_PER_DAY = 86_400_000_000


def _ckpt(out: str) -> str:
    return f"{out}/_checkpoint"


def _log(out: str) -> str:
    return f"{out}/log"


def run_running_dyad_totals(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Running total of delivered rows per directed (cleaned) country pair."""
    agg = events.groupBy(
        clean_country("source_country").alias("source"), clean_country("target_country").alias("target")
    ).agg(F.count(F.lit(1)).alias("total"))
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_log_writer(_log(out), ["source", "target"])), _ckpt(out))
    return latest_per_key(spark, _log(out), ["source", "target"])


def run_daily_root_counts(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Arrival-day tumbling counts per root; no watermark, so nothing is dropped."""
    agg = events.groupBy(F.window("ingested_at", DAY).alias("w"), event_root("cameo_code").alias("root")).agg(
        F.count(F.lit(1)).alias("event_count")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "root", "event_count")
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_log_writer(_log(out), ["window_start", "root"])), _ckpt(out))
    return latest_per_key(spark, _log(out), ["window_start", "root"]).select("window_start", "window_end", "root", "event_count")


def run_sliding_conflict(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Seven-day windows advancing daily: negative-intensity rows per source."""
    neg = events.where(F.col("intensity") < 0)
    agg = neg.groupBy(F.window("ingested_at", "7 days", DAY).alias("w"), default_country("source_country").alias("source")).agg(
        F.count(F.lit(1)).alias("conflict_count")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "source", "conflict_count")
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_log_writer(_log(out), ["window_start", "source"])), _ckpt(out))
    return latest_per_key(spark, _log(out), ["window_start", "source"]).select(
        "window_start", "window_end", "source", "conflict_count"
    )


def run_dyad_first_last(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """First and last event day, distinct events and latest arrival per directed pair.

    The stream keeps one row per (pair, event) so distinct events are exact;
    the per-pair summary is an aggregate of that table.
    """
    agg = events.groupBy(
        clean_country("source_country").alias("source"), clean_country("target_country").alias("target"), "event_id"
    ).agg(F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"), F.max("ingested_at").alias("last_arrival"))
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_log_writer(_log(out), ["source", "target", "event_id"])), _ckpt(out))
    per_event = latest_per_key(spark, _log(out), ["source", "target", "event_id"])
    return per_event.groupBy("source", "target").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count(F.lit(1)).alias("events"),
        F.max("last_arrival").alias("last_arrival"),
    )


def run_actor_sessions(spark: SparkSession, events: DataFrame, out: str, gap_days: int = 3) -> DataFrame:
    """Sessions of each source actor's events with gaps under ``gap_days``.

    The stream appends (actor, event, event time) rows exactly once to a
    file sink, holding no state.  Sessions are then found over distinct
    event days per actor (a run breaks where the next day is ``gap_days`` or
    more later), so even an actor with a third of all events only sorts its
    distinct days; events per session are a distributed distinct count.
    A redelivery has the same event time, so it never changes a session.
    """
    rows = events.where(F.col("source_actor_id").isNotNull()).select(
        "source_actor_id", "event_id", utc_midnight("event_date").alias("t")
    )
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", f"{out}/rows")
    run_available(writer, _ckpt(out))
    seen = spark.read.parquet(f"{out}/rows")
    days = seen.select("source_actor_id", "t").distinct()
    w = Window.partitionBy("source_actor_id").orderBy("t")
    gap_us = gap_days * MICROS_PER_DAY
    brk = F.coalesce((F.unix_micros("t") - F.unix_micros(F.lag("t").over(w))) >= gap_us, F.lit(True)).cast("int")
    sessions = days.withColumn("brk", brk).withColumn("sid", F.sum("brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    bounds = sessions.groupBy("source_actor_id", "sid").agg(F.min("t").alias("session_start"), F.max("t").alias("last"))
    day_to_session = sessions.select("source_actor_id", "t", "sid")
    counts = seen.join(day_to_session, ["source_actor_id", "t"]).groupBy("source_actor_id", "sid").agg(
        F.count_distinct("event_id").alias("events")
    )
    return bounds.join(counts, ["source_actor_id", "sid"]).select(
        "source_actor_id",
        "session_start",
        F.timestamp_micros(F.unix_micros("last") + gap_us).alias("session_end"),
        "events",
    )


def run_late_arrivals(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Per arrival month: rows, rows later than 30 days, and the largest delay in days."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros(utc_midnight("event_date"))
    agg = events.groupBy(month_start(utc_date("ingested_at")).alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us > LATE_AFTER_DAYS * MICROS_PER_DAY).cast("long").alias("late_rows"),
        F.max(F.floor(delay_us / MICROS_PER_DAY)).cast("long").alias("max_delay_days"),
    )
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_log_writer(_log(out), ["arrival_month"])), _ckpt(out))
    return latest_per_key(spark, _log(out), ["arrival_month"])


def run_watermark_daily_counts(spark: SparkSession, events: DataFrame, out: str, delay: str = "30 days") -> DataFrame:
    """Daily event-date counts in append mode; rows older than the watermark are dropped.

    A day's count is emitted once the watermark (latest event time seen
    minus ``delay``) passes the end of that day; later rows for it are late.
    """
    timed = events.select(utc_midnight("event_date").alias("t")).withWatermark("t", delay)
    agg = timed.groupBy(F.window("t", DAY).alias("w")).agg(F.count(F.lit(1)).alias("event_count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_count"
    )
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", f"{out}/days")
    run_available(writer, _ckpt(out))
    return spark.read.parquet(f"{out}/days")


def run_publisher_blocklist(spark: SparkSession, events: DataFrame, out: str, blocked: list[str]) -> DataFrame:
    """Pass rows of unlisted publishers to a sink and count kept/dropped rows per UTC day."""

    def write(batch: DataFrame, batch_id: int) -> None:
        listed = F.col("publisher").isin(blocked)
        batch = batch.withColumn("_blocked", F.coalesce(listed, F.lit(False)))
        batch.where(~F.col("_blocked")).drop("_blocked").write.mode("overwrite").parquet(f"{out}/kept/batch_id={batch_id}")
        day_counts = batch.groupBy(utc_date("ingested_at").alias("day")).agg(
            F.count_if(~F.col("_blocked")).cast("long").alias("kept"), F.count_if("_blocked").cast("long").alias("dropped")
        )
        batch_log_writer(f"{out}/counts", ["day"], ["kept", "dropped"])(day_counts, batch_id)

    run_available(events.writeStream.foreachBatch(write), _ckpt(out))
    return summed_per_key(spark, f"{out}/counts", ["day"], ["kept", "dropped"])


def run_score_rank(spark: SparkSession, events: DataFrame, scores: DataFrame, out: str) -> DataFrame:
    """Stream-static join of rows to code scores (own code, else root); counts per code; rank by score × count."""
    table = broadcast_if_small(scores)
    exact = table.select(F.col("code").alias("_c1"), F.col("score").alias("_s1"))
    root = table.select(F.col("code").alias("_c2"), F.col("score").alias("_s2"))
    scored = (
        events.select("cameo_code")
        .join(exact, F.col("cameo_code") == F.col("_c1"), "left")
        .join(root, event_root("cameo_code") == F.col("_c2"), "left")
        .select("cameo_code", F.coalesce("_s1", "_s2").alias("score"))
        .where(F.col("score").isNotNull())
    )
    agg = scored.groupBy("cameo_code", "score").agg(F.count(F.lit(1)).alias("event_count"))
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_log_writer(_log(out), ["cameo_code", "score"])), _ckpt(out))
    counts = latest_per_key(spark, _log(out), ["cameo_code", "score"])
    weighted = counts.select("cameo_code", "event_count", "score", (F.col("score") * F.col("event_count")).alias("weight"))
    # One row per scored code: the ranking window sees the code vocabulary only.
    return weighted.withColumn("rank", F.rank().over(Window.orderBy(F.col("weight").desc())).cast("int"))


def run_query_metrics(spark: SparkSession, log_lines: DataFrame, out: str) -> DataFrame:
    """Per path: requests, non-200 errors, error rate with a 5% flag, active named users.

    State is kept per (path, user), so distinct users are exact and no
    single path's user list is gathered into one row.
    """
    parsed = log_lines.select(*parsed_log_fields("line")).where(F.col("parsed"))
    agg = parsed.groupBy("path", "user").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") != 200).cast("long").alias("errors")
    )
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_log_writer(_log(out), ["path", "user"])), _ckpt(out))
    cur = latest_per_key(spark, _log(out), ["path", "user"]).groupBy("path").agg(
        F.sum("requests").cast("long").alias("requests"),
        F.sum("errors").cast("long").alias("errors"),
        F.count_if(F.col("user") != "-").cast("long").alias("active_users"),
    )
    rate = F.col("errors") / F.col("requests")
    return cur.select("path", "requests", "errors", rate.alias("error_rate"), (rate > 0.05).alias("flagged"), "active_users")


def run_event_story_join(spark: SparkSession, events: DataFrame, stories: DataFrame, out: str, bound_days: int = 30) -> DataFrame:
    """Stream-stream join of event rows to their story within ``bound_days`` after publication."""
    ev = events.select("event_id", "ingested_at", F.col("story_id").alias("ev_story"))
    st = stories.select("story_id", "publisher", "published_at")
    cond = (
        (F.col("ev_story") == F.col("story_id"))
        & (F.col("ingested_at") >= F.col("published_at"))
        & (F.unix_micros("ingested_at") < F.unix_micros("published_at") + bound_days * MICROS_PER_DAY)
    )
    joined = ev.join(st, cond).select(
        "event_id",
        "ingested_at",
        "story_id",
        "publisher",
        ((F.unix_micros("ingested_at") - F.unix_micros("published_at")) / 3_600_000_000.0).alias("lag_hours"),
    )
    writer = joined.writeStream.outputMode("append").format("parquet").option("path", f"{out}/pairs")
    run_available(writer, _ckpt(out))
    return spark.read.parquet(f"{out}/pairs")


def run_feed_union(spark: SparkSession, feed_lines: DataFrame, events: DataFrame, out: str) -> DataFrame:
    """Monthly rows per root from the raw feed stream and the archive stream together."""
    fl = feed.classify_lines(feed_lines).where(F.col("kind") == feed.DATA).select(
        "month", event_root("cameo").alias("root"), F.lit(1).alias("f"), F.lit(0).alias("a")
    )
    ar = events.select(month_start("event_date").alias("month"), event_root("cameo_code").alias("root"), F.lit(0).alias("f"), F.lit(1).alias("a"))
    agg = fl.unionByName(ar).groupBy("month", "root").agg(
        F.sum("f").cast("long").alias("feed_events"), F.sum("a").cast("long").alias("archive_events")
    )
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_log_writer(_log(out), ["month", "root"])), _ckpt(out))
    cur = latest_per_key(spark, _log(out), ["month", "root"])
    return cur.withColumn("total", F.col("feed_events") + F.col("archive_events"))


def run_welch(spark: SparkSession, events: DataFrame, group_a: str, group_b: str, out: str) -> DataFrame:
    """Running Welch two-sample t-test of intensity between two publishers."""
    x = F.col("intensity")
    rows = events.where(x.isNotNull() & F.col("publisher").isin(group_a, group_b))
    agg = rows.groupBy("publisher").agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("s"), F.sum(x * x).alias("ss"))
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_log_writer(_log(out), ["publisher"])), _ckpt(out))
    cur = latest_per_key(spark, _log(out), ["publisher"])
    stats = cur.select(
        "publisher", "n", (F.col("s") / F.col("n")).alias("mean"),
        ((F.col("ss") - F.col("s") * F.col("s") / F.col("n")) / (F.col("n") - 1)).alias("var"),
    )
    def pick(c: str, group: str) -> F.Column:
        return F.max(F.when(F.col("publisher") == group, F.col(c)))

    both = stats.agg(
        pick("n", group_a).alias("n_a"), pick("n", group_b).alias("n_b"),
        pick("mean", group_a).alias("mean_a"), pick("mean", group_b).alias("mean_b"),
        pick("var", group_a).alias("var_a"), pick("var", group_b).alias("var_b"),
    )
    va, vb = F.col("var_a") / F.col("n_a"), F.col("var_b") / F.col("n_b")
    t = (F.col("mean_a") - F.col("mean_b")) / F.sqrt(va + vb)
    dof = F.pow(va + vb, 2) / (F.pow(va, 2) / (F.col("n_a") - 1) + F.pow(vb, 2) / (F.col("n_b") - 1))
    res = both.select("n_a", "n_b", "mean_a", "mean_b", t.alias("t"), dof.alias("dof"))
    return res.select("*", t_pvalue(F.col("t"), F.col("dof")).alias("p_value"))


GROUP_COLUMNS = ["month", "source", "target", "cameo"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def run_latest_counts(spark: SparkSession, events: DataFrame, out: str, snapshot_every: int = 20) -> DataFrame:
    """Monthly dyad counts of the latest delivery of each event, kept current as revisions arrive.

    Each micro-batch is merged like a keyed upsert, entirely in the JVM:
    the batch's latest row per event is compared with the event's stored
    version (looked up with a semi-join on the batch's event ids in the
    latest snapshot plus the state-log batches written after it); a newer
    delivery writes its row to the state log and a -1 for the old group and
    +1 for the new group to the delta log.  Every ``snapshot_every`` batches
    the current versions are written as a snapshot, so lookups never scan
    the whole history.  Logs and snapshots are keyed by batch id and a
    replayed batch reads only earlier ones, so a restart never double
    counts.  Counts are the sum of deltas; groups that fall to zero vanish.
    """
    rows = events.select(
        "event_id",
        F.unix_micros("ingested_at").alias("ts"),
        month_start("event_date").alias("month"),
        clean_country("source_country").alias("source"),
        clean_country("target_country").alias("target"),
        F.col("cameo_code").alias("cameo"),
    )
    state_dir, snap_dir, delta_dir = f"{out}/state", f"{out}/snapshot", _log(out)
    payload = ["ts", *GROUP_COLUMNS]

    def latest(df: DataFrame) -> DataFrame:
        return df.groupBy("event_id").agg(F.max_by(F.struct(*payload), "ts").alias("v")).select("event_id", "v.*")

    def stored_before(batch_id: int, snapshots_before: int | None = None) -> DataFrame | None:
        """Current versions as of the end of batch ``batch_id - 1`` (None when empty)."""
        upto, snap = newest_snapshot(spark, snap_dir, batch_id if snapshots_before is None else snapshots_before)
        parts = [] if snap is None else [snap.select("event_id", *payload)]
        log = _read_or_none(spark, state_dir)
        if log is not None:
            parts.append(log.where((F.col("batch_id") > upto) & (F.col("batch_id") < batch_id)).select("event_id", *payload))
        if not parts:
            return None
        out_df = parts[0]
        for part in parts[1:]:
            out_df = out_df.unionByName(part)
        return out_df

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = latest(batch)
        stored = stored_before(batch_id)
        if stored is None:
            prior = new.select("event_id", *[F.lit(None).cast(new.schema[c].dataType).alias(c) for c in payload]).limit(0)
        else:
            prior = latest(stored.join(new.select("event_id"), "event_id", "left_semi"))
        n, o = new.alias("n"), prior.alias("o")
        changed = n.join(o, "event_id", "left").where(F.col("o.ts").isNull() | (F.col("n.ts") > F.col("o.ts")))
        changed = changed.persist()
        plus = changed.select(*[F.col(f"n.{c}").alias(c) for c in GROUP_COLUMNS], F.lit(1).alias("delta"))
        minus = changed.where(F.col("o.ts").isNotNull()).select(*[F.col(f"o.{c}").alias(c) for c in GROUP_COLUMNS], F.lit(-1).alias("delta"))
        deltas = plus.unionByName(minus).groupBy(*GROUP_COLUMNS).agg(F.sum("delta").cast("long").alias("delta"))
        batch_log_writer(delta_dir, GROUP_COLUMNS, ["delta"], snapshot_every)(deltas, batch_id)
        changed.select("event_id", *[F.col(f"n.{c}").alias(c) for c in payload]).write.mode("overwrite").parquet(
            f"{state_dir}/batch_id={batch_id}"
        )
        changed.unpersist()
        if (batch_id + 1) % snapshot_every == 0:
            latest(stored_before(batch_id + 1, batch_id)).write.mode("overwrite").parquet(f"{snap_dir}/upto={batch_id}")

    run_available(rows.writeStream.foreachBatch(merge), _ckpt(out))
    total = summed_per_key(spark, delta_dir, GROUP_COLUMNS, ["delta"])
    return total.where(F.col("delta") > 0).select(*GROUP_COLUMNS, F.col("delta").cast("long").alias("event_count"))


def run_code_regression(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Least-squares model of intensity on event-code indicators, updated per batch.

    With one indicator per code the least-squares coefficient of a code is
    the mean intensity of its events, so the model is exactly its running
    count and sum per code: each batch warm-starts from the stored sums.
    """
    x = F.col("intensity")
    agg = events.where(x.isNotNull()).groupBy("cameo_code").agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("s"))
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_log_writer(_log(out), ["cameo_code"])), _ckpt(out))
    cur = latest_per_key(spark, _log(out), ["cameo_code"])
    return cur.select("cameo_code", F.col("n").cast("long").alias("n"), (F.col("s") / F.col("n")).alias("coefficient"))


def run_location_kmeans(spark: SparkSession, events: DataFrame, out: str, k: int = 6, decay: float = 0.9, seed: int = 20240) -> DataFrame:
    """Streaming k-means of event locations with exponential forgetting.

    The first batch seeds the centres with k-means||; every later batch
    assigns its points to the nearest centre and moves each centre to the
    weighted mean of its decayed past mass and the batch's points.  The
    centres after each batch are written under ``centres/batch_id=<id>``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = events.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("latitude", "longitude")
    path = f"{out}/centres"

    def update(batch: DataFrame, batch_id: int) -> None:
        previous = _read_or_none(spark, path)
        if previous is not None:
            previous = previous.where(F.col("batch_id") < batch_id)
            last = previous.agg(F.max("batch_id")).first()[0]
        if previous is None or last is None:
            if batch.isEmpty():
                return
            vec = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="f").transform(batch)
            model = KMeans(k=k, seed=seed, featuresCol="f").fit(vec)
            sizes = model.summary.clusterSizes
            rows = [(i, float(c[0]), float(c[1]), float(sizes[i])) for i, c in enumerate(model.clusterCenters())]
            spark.createDataFrame(rows, "cluster int, lat double, lon double, weight double").write.mode("overwrite").parquet(
                f"{path}/batch_id={batch_id}"
            )
            return
        centres = previous.where(F.col("batch_id") == last).drop("batch_id").orderBy("cluster").collect()
        table = F.array(*[F.struct(F.lit(c["cluster"]).alias("cluster"), F.lit(c["lat"]).alias("lat"), F.lit(c["lon"]).alias("lon")) for c in centres])
        nearest = F.array_min(
            F.transform(
                table,
                lambda c: F.struct(
                    (F.pow(F.col("latitude") - c["lat"], 2) + F.pow(F.col("longitude") - c["lon"], 2)).alias("d"),
                    c["cluster"].alias("cluster"),
                ),
            )
        )["cluster"]
        stats = batch.groupBy(nearest.alias("cluster")).agg(
            F.count(F.lit(1)).cast("double").alias("m"), F.sum("latitude").alias("slat"), F.sum("longitude").alias("slon")
        )
        old = spark.createDataFrame([(c["cluster"], c["lat"], c["lon"], c["weight"]) for c in centres], "cluster int, lat double, lon double, weight double")
        merged = old.join(stats, "cluster", "left").select(
            "cluster",
            F.col("weight") * decay + F.coalesce("m", F.lit(0.0)),
            ((F.col("lat") * F.col("weight") * decay + F.coalesce("slat", F.lit(0.0))) / (F.col("weight") * decay + F.coalesce("m", F.lit(0.0)))).alias("lat"),
            ((F.col("lon") * F.col("weight") * decay + F.coalesce("slon", F.lit(0.0))) / (F.col("weight") * decay + F.coalesce("m", F.lit(0.0)))).alias("lon"),
        ).toDF("cluster", "weight", "lat", "lon")
        merged.select("cluster", "lat", "lon", "weight").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    run_available(points.writeStream.foreachBatch(update), _ckpt(out))
    log = read_batches(spark, path)
    last = log.agg(F.max("batch_id")).scalar()
    return log.where(F.col("batch_id") == last).select("cluster", "lat", "lon", "weight")
