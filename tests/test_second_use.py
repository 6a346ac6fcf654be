"""Jobs used a second time: later versions, later deliveries, larger sizes; and hand-made odd values."""

import pytest

from cinemetry.operators import changes, generate, snapshots
from cinemetry.operators.graph import connected_components
from cinemetry.plans import catalogue, learning, load
from cinemetry.plans import changes as change_jobs
from cinemetry.sources.feeds import read_feed


def test_versions_follow_publishing_time_and_keep_other_tables(spark, tmp_path):
    root = str(tmp_path)
    one, two = spark.range(1), spark.range(2)
    snapshots.publish(spark, root, {"movies": one, "genres": one}, version="load-zzz")
    snapshots.publish(spark, root, {"movies": two})
    assert snapshots.read_snapshot_table(spark, root, "movies").count() == 2
    assert snapshots.read_snapshot_table(spark, root, "genres").count() == 1


def test_later_delivery_with_the_same_count_and_highest_key(spark, tmp_path):
    target = str(tmp_path / "viewings")
    for ids in ([1, 3, 9], [2, 4, 9]):
        rows = spark.createDataFrame([(i,) for i in ids], "watch_id long")
        changes.append_new_rows(spark, rows, target, "watch_id", span=100)
    assert sorted(r.watch_id for r in spark.read.parquet(target).collect()) == [1, 2, 3, 4, 9]


def test_fewer_friendships_are_a_subset_of_more(spark):
    users = spark.range(1, 41).withColumnRenamed("id", "user_id")
    pairs = [{tuple(r)[:2] for r in generate.friendships(users, n, seed=3).collect()} for n in (100, 779, 781, 5000)]
    assert [len(p) for p in pairs] == [100, 779, 781, 1560]
    assert pairs[0] < pairs[1] < pairs[2] < pairs[3] and all(a != b for a, b in pairs[3])


def test_titles_with_letters_that_have_no_single_upper_case(spark):
    movies = spark.createDataFrame([(1, "Straße"), (2, "Strasse")], "movie_id long, title string")
    assert [r.movie_id for r in catalogue.movies_by_title_ci(movies, "STRASSE").collect()] == [2]
    assert [r.movie_id for r in catalogue.movies_by_title_ci(movies, "STRAßE").collect()] == [1]


def test_years_beyond_the_column_type_are_left_out(spark):
    basics = spark.createDataFrame([("tt1", "movie", "A", "20190000000", "90", "Drama"), ("tt2", "movie", "B", "2019", "90", "Drama")],
                                   "tconst string, titleType string, primaryTitle string, startYear string, runtimeMinutes string, genres string")
    ratings = spark.createDataFrame([("tt1", "5000"), ("tt2", "5000")], "tconst string, numVotes string")
    assert [r.tconst for r in load.pick_movies(basics, ratings).collect()] == ["tt2"]


def test_overview_and_watch_counts_of_hand_made_rows(spark, tmp_path):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    table("users", [(1,), (2,)], "user_id long")
    table("watch_history", [(1, 1, 7), (2, 1, 7), (2, 1, 7)], "watch_id long, user_id long, movie_id long")
    got = {r.user_id: r.watch_count for r in catalogue.agg_user_watch_counts(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 2} and got[2] == 0 and got[1] == 3


def test_long_path_in_shuffled_order(spark):
    n = 10_000
    edges = spark.range(n - 1).selectExpr("(id * 7919) % 10000 AS src", "((id + 1) * 7919) % 10000 AS dst")
    found = connected_components(edges)
    assert found.count() == n and found.where("component <> 0").count() == 0


def test_changes_build_on_each_other_and_keep_their_counts(spark, small_dir, tmp_path):
    root = str(tmp_path)
    titles = [r.title for r in spark.read.parquet(f"{small_dir}/movies.parquet").where("title IS NOT NULL")
              .select("title").distinct().orderBy("title").limit(2).collect()]
    for title in titles:
        change_jobs.archive_movies_by_title(spark, small_dir, title, target=root)
    movies = snapshots.read_snapshot_table(spark, root, "movies")
    changed = movies.where(movies.title.isin(titles))
    assert changed.where("status <> 'archived' OR status IS NULL").count() == 0
    assert spark.read.parquet(f"{root}/reports").selectExpr("sum(rows)").first()[0] == changed.count()


def test_feed_without_a_needed_column_is_refused(spark, tmp_path):
    spark.createDataFrame([("tt1", "7.0")], "tconst string, averageRating string").write.parquet(
        str(tmp_path / "title_ratings.parquet"))
    with pytest.raises(ValueError, match="numVotes"):
        read_feed(spark, str(tmp_path), "title_ratings")


def test_every_user_gets_ten_suggestions(spark, sf_dir):
    rows = learning.recommend_movies(spark, sf_dir)
    per_user = rows.groupBy("user_id").agg({"movie_id": "count", "rank": "max"}).toDF("user_id", "n", "last")
    assert per_user.where("n <> 10 OR last <> 10").count() == 0
    assert rows.select("user_id", "movie_id").distinct().count() == rows.count()
