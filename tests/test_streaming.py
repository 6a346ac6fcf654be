"""Streaming jobs: final tables equal batch answers, across restarts and any batching."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cinemetry.plans import streams
from cinemetry.streaming import jobs
from tests.conftest import assert_same_rows, duck_query


def split_into_files(df, folder, key, parts):
    """Write ``df`` as ``parts`` files in key order, one write per file."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        piece = df
        if edges[i] is not None:
            piece = piece.where(F.col(key) > edges[i])
        if edges[i + 1] is not None:
            piece = piece.where(F.col(key) <= edges[i + 1])
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(parts)]


@pytest.mark.parametrize("job,sql", [
    (streams.stream_user_watch_counts, streams.USER_WATCH_COUNTS_SQL),
    (streams.stream_comment_ingest, streams.INGESTED_COMMENTS_SQL),
    (streams.stream_ratings_upsert, streams.LATEST_RATINGS_SQL),
], ids=["watch_counts", "comments", "ratings"])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_final_tables_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_query(folder, sql))


def test_watch_counts_survive_restart_and_redelivery(spark, sf_dir):
    wh = spark.read.parquet(f"{sf_dir}/watch_history.parquet")
    staging = tempfile.mkdtemp()
    split_into_files(wh, staging, "watch_id", 4)
    # A redelivery of old rows arrives in a later file.
    wh.where("watch_id % 7 = 0").coalesce(1).write.parquet(f"{staging}/part999")
    source = tempfile.mkdtemp() + "/in"
    base = tempfile.mkdtemp()
    # First run sees two files, the second run resumes from the same checkpoint.
    for name in ("part000", "part001"):
        spark.read.parquet(f"{staging}/{name}").write.mode("append").parquet(source)
    jobs.run_user_watch_counts(spark, source, f"{base}/ck", f"{base}/out", files_per_trigger=1)
    for name in ("part002", "part003", "part999"):
        spark.read.parquet(f"{staging}/{name}").write.mode("append").parquet(source)
    jobs.run_user_watch_counts(spark, source, f"{base}/ck", f"{base}/out", files_per_trigger=1)
    got = jobs.current_watch_counts(spark, f"{base}/out")
    assert_same_rows(got, duck_query(sf_dir, streams.USER_WATCH_COUNTS_SQL))


def test_ratings_do_not_depend_on_arrival_order(spark, sf_dir):
    ratings = spark.read.parquet(f"{sf_dir}/ratings.parquet")
    results = []
    for key in ("movie_id", "user_id"):
        staging = tempfile.mkdtemp()
        split_into_files(ratings, staging, key, 3)
        base = tempfile.mkdtemp()
        jobs.run_ratings_upsert(spark, f"{staging}/*", f"{base}/ck", f"{base}/log", files_per_trigger=1)
        results.append(sorted(tuple(r) for r in jobs.merged_ratings(spark, f"{base}/log").collect()))
    assert results[0] == results[1]
    assert len(results[0]) == len(duck_query(sf_dir, streams.LATEST_RATINGS_SQL))


def test_hourly_counts_without_late_rows(spark, sf_dir):
    got = streams.stream_hourly_viewings(spark, sf_dir)
    # One micro-batch: nothing is behind the watermark yet, so every distinct viewing counts.
    exact = duck_query(sf_dir, "SELECT date_trunc('hour', watched_at) AS hour, count(DISTINCT watch_id) AS viewings "
                               "FROM watch_history WHERE watched_at IS NOT NULL GROUP BY 1")
    assert_same_rows(got, exact, ["hour", "viewings"])


def test_hourly_drops_rows_beyond_lateness(spark):
    import datetime as dt
    base = tempfile.mkdtemp()
    schema = "watch_id long, user_id long, movie_id long, watched_at timestamp_ntz, seconds_watched long"
    t0 = dt.datetime(2026, 3, 1, 12, 30)
    files = [
        [(1, 1, 1, t0, 10), (2, 1, 1, t0 + dt.timedelta(days=3), 10)],
        [(4, 1, 1, t0 + dt.timedelta(days=2, hours=23), 10)],        # an hour late: counted
        [(5, 1, 1, t0 + dt.timedelta(days=3, minutes=10), 10)],
        # Two days late once the watermark has moved past it: dropped.
        [(3, 1, 1, t0 + dt.timedelta(minutes=5), 10)],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/in/f{i}")
    jobs.run_hourly_viewings(spark, f"{base}/in/*", f"{base}/ck", f"{base}/out", files_per_trigger=1)
    got = {r.hour: r.viewings for r in jobs.current_hourly_viewings(spark, f"{base}/out").collect()}
    assert got[dt.datetime(2026, 3, 1, 12)] == 1
    assert got[dt.datetime(2026, 3, 4, 11)] == 1 and got[dt.datetime(2026, 3, 4, 12)] == 2


def test_hourly_counts_ignore_session_zone(spark):
    import datetime as dt
    base = tempfile.mkdtemp()
    schema = "watch_id long, user_id long, movie_id long, watched_at timestamp_ntz, seconds_watched long"
    rows = [(1, 1, 1, dt.datetime(2026, 3, 1, 12, 40), 5), (2, 1, 1, dt.datetime(2026, 3, 1, 12, 10), 5),
            (3, 1, 1, dt.datetime(2026, 3, 1, 13, 5), 5)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/in/a")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        jobs.run_hourly_viewings(spark, f"{base}/in/*", f"{base}/ck", f"{base}/out")
        got = {r.hour: r.viewings for r in jobs.current_hourly_viewings(spark, f"{base}/out").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {dt.datetime(2026, 3, 1, 12): 2, dt.datetime(2026, 3, 1, 13): 1}


def test_compacted_ratings_equal_the_full_merge(spark, sf_dir):
    ratings = spark.read.parquet(f"{sf_dir}/ratings.parquet")
    staging = tempfile.mkdtemp()
    parts = split_into_files(ratings, staging, "movie_id", 4)
    source = tempfile.mkdtemp() + "/in"
    base = tempfile.mkdtemp()
    for p in parts[:2]:
        spark.read.parquet(p).write.mode("append").parquet(source)
    jobs.run_ratings_upsert(spark, source, f"{base}/ck", f"{base}/log", files_per_trigger=1)
    assert jobs.compact_ratings(spark, f"{base}/log", f"{base}/base") >= 0
    for p in parts[2:]:
        spark.read.parquet(p).write.mode("append").parquet(source)
    jobs.run_ratings_upsert(spark, source, f"{base}/ck", f"{base}/log", files_per_trigger=1)
    with_base = jobs.merged_ratings(spark, f"{base}/log", f"{base}/base")
    assert_same_rows(with_base, duck_query(sf_dir, streams.LATEST_RATINGS_SQL))
    jobs.compact_ratings(spark, f"{base}/log", f"{base}/base")
    assert_same_rows(jobs.merged_ratings(spark, f"{base}/log", f"{base}/base"),
                     duck_query(sf_dir, streams.LATEST_RATINGS_SQL))


def test_ratings_job_goes_on_where_it_stopped(spark, tmp_path):
    # Made up for the test: a second delivery rates one movie again and adds another.
    folder, target = tmp_path / "tables", str(tmp_path / "job")
    folder.mkdir()
    for number, rows in enumerate([[(1, 1, 5, 1), (2, 1, 7, 1)], [(1, 1, 9, 2), (1, 2, 3, 2)]]):
        part = (spark.createDataFrame(rows, "user_id long, movie_id long, score int, day int").coalesce(1)
                .selectExpr("user_id", "movie_id", "score", "timestamp_ntz'2026-01-01' + make_dt_interval(day) AS rated_at"))
        part.write.mode("append").parquet(str(folder / "ratings.parquet"))
        got = streams.stream_ratings_upsert(spark, str(folder), target=target)
        assert sorted((r.user_id, r.movie_id, r.score) for r in got.collect()) == (
            [(1, 1, 5), (2, 1, 7)] if number == 0 else [(1, 1, 9), (1, 2, 3), (2, 1, 7)])
