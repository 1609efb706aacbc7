"""Streaming ingest and incremental outcomes agree with the batch jobs."""

import os
from collections import Counter

from pyspark.sql import functions as F

from careflow import jobs
from careflow.plans.feed_jobs import FeedVisitTable
from careflow.plans.measure import Measure, external_visits
from careflow.sources.feed import clean_feed
from careflow.sources.warehouse import Warehouse, read_table
from careflow.streaming.feed_ingest import read_feed_visits, start_feed_ingest
from careflow.streaming.outcomes import STREAMED_TABLES, OutcomeTable, maintain_outcomes
from careflow.config import MeasureConfig


def _land_in_parts(df, folder, column, parts):
    """Writes ``df`` as several files, earliest ``column`` values first."""
    bounds = df.select(F.percentile_approx(column, [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        part = df
        if lo is not None:
            part = part.filter(F.col(column) > F.lit(lo))
        if hi is not None:
            part = part.filter(F.col(column) <= F.lit(hi))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def test_feed_ingest_restarts_and_replays(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    raw = read_table(spark, root, "external_visit")
    landing = os.path.join(scratch, "landing")
    _land_in_parts(raw.filter(F.col("loaded_at") < F.lit("2026-03-01")), landing, "line_no", 2)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    q = start_feed_ingest(spark, landing + "/*", sink, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    # More files land, one of them a replay of rows already taken.
    late = raw.filter(F.col("loaded_at") >= F.lit("2026-03-01"))
    late.write.mode("overwrite").parquet(os.path.join(landing, "later"))
    raw.limit(500).write.mode("overwrite").parquet(os.path.join(landing, "replay"))
    q = start_feed_ingest(spark, landing + "/*", sink, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = read_feed_visits(spark, sink).collect()
    want = (
        clean_feed(raw).filter(F.col("visit_date") >= F.lit("2026-01-01"))
        .groupBy("mrn", "practice_name", "visit_date")
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )
    assert Counter(got) == Counter(want.collect())
    keys = {(r.mrn, r.practice_name, r.visit_date) for r in got}
    batch = external_visits(clean_feed(raw), MeasureConfig()).collect()
    assert keys == {(r.mrn, r.practice_name, r.visit_date) for r in batch}


def test_outcomes_follow_each_arrival(spark, data_root, scratch):
    """New files recompute only what they touch, and late rows change earlier outcomes."""
    root = os.path.join(data_root, "sf0.01")
    static, folder = Warehouse.from_dir(spark, root), os.path.join(scratch, "in")
    tables = {t: read_table(spark, root, t) for t in STREAMED_TABLES}
    late = {
        "encounter": F.col("patient_id") % 50 == 7,
        "diagnosis_event": F.col("encounter_key") % 200 == 3,
        "external_visit": (F.col("loaded_at") >= F.lit("2026-07-05")) & F.col("mrn").isNotNull(),
    }
    sources = {t: f"{folder}/{t}/*" for t in STREAMED_TABLES}
    work = os.path.join(scratch, "work")

    def land(name, part):
        for t, rows in tables.items():
            rows.filter(part(t)).coalesce(1).write.parquet(f"{folder}/{t}/{name}")
        return maintain_outcomes(spark, static, sources, work, max_files_per_trigger=1)

    def batch(part):
        wh = static.replace(**{t: tables[t].filter(part(t)) for t in ("encounter", "diagnosis_event")})
        return Counter(Measure(wh, tables["external_visit"].filter(part("external_visit"))).follow_up_outcomes.collect())

    early = lambda t: ~F.coalesce(late[t], F.lit(False))
    first = Counter(land("early", early).collect())
    assert first == batch(early)
    whole = Counter(jobs.follow_up_outcomes(spark, root).collect())
    assert Counter(land("late", lambda t: ~early(t)).collect()) == whole != first
    visits = spark.read.parquet(f"{work}/outcomes/visits").groupBy("refresh").count().collect()
    recomputed = {r["refresh"]: r["count"] for r in visits}
    assert set(recomputed) == {0, 1} and recomputed[1] < recomputed[0] / 2
    # Without new files nothing is recomputed; a refresh that was stopped is done again.
    assert Counter(maintain_outcomes(spark, static, sources, work).collect()) == whole
    assert spark.read.parquet(f"{work}/outcomes/visits").select("refresh").distinct().count() == 2
    again = OutcomeTable(spark, f"{work}/stopped", static)
    spark.read.parquet(f"{work}/outcomes/outcomes/refresh=0").limit(3).write.parquet(f"{work}/stopped/outcomes/refresh=0")
    again.refresh(f"{work}/landed")
    assert Counter(again.outcomes().collect()) == whole


def test_feed_upsert_is_idempotent_and_order_free(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    feed = clean_feed(read_table(spark, root, "external_visit"))
    early = feed.filter(F.col("loaded_at") < F.lit("2026-02-01"))
    late = feed.filter(F.col("loaded_at") >= F.lit("2026-02-01"))
    a = FeedVisitTable(spark, os.path.join(scratch, "a"))
    a.merge(early)
    a.merge(late)
    first = Counter(a.visits().collect())
    a.merge(early)
    assert Counter(a.visits().collect()) == first
    b = FeedVisitTable(spark, os.path.join(scratch, "b"))
    b.merge(late)
    b.merge(early)
    b.merge(late)
    assert Counter(b.visits().collect()) == first
    assert sum(first.values()) == feed.filter("visit_date is not null").select(
        "mrn", "practice_name", "visit_date").distinct().count()
