"""Merged duplicates and erased accounts: SQL of the same results, and second runs."""

import pytest

from cinemetry.operators import snapshots
from cinemetry.plans import upkeep
from tests.conftest import assert_same_rows, duck_query


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_merged_movies(spark, request, which, tmp_path):
    folder, root = request.getfixturevalue(which), str(tmp_path / "versions")
    got = upkeep.merge_duplicates(spark, folder, target=root)
    want = duck_query(folder, upkeep.MERGED_MOVIES_SQL)
    assert_same_rows(got, want)
    upkeep.merge_duplicates(spark, folder, target=root)
    last = snapshots.latest_version(spark, root)
    assert spark.read.parquet(f"{root}/reports").where(f"version = '{last}' AND rows <> 0").count() == 0


def test_ids_follow_the_row_that_stays(spark):
    # Made up for the test: three rows of one movie, two without a code.
    movies = spark.createDataFrame([(5, "tt1"), (2, "tt1"), (9, "tt1"), (3, ""), (4, ""), (6, None), (7, None)], "movie_id long, imdb_id string")
    ids = upkeep.replaced_ids(movies, "movie_id")
    assert sorted(map(tuple, ids.collect())) == [(5, 2), (9, 2)]
    links = spark.createDataFrame([(5, 1), (2, 1), (99, 1), (3, 1)], "movie_id long, genre_id long")
    new, changed = upkeep.redirect(links, {"movie_id": ids})
    assert sorted(r.movie_id for r in new.collect()) == [2, 2, 3, 99] and changed == 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_erased_accounts(spark, request, which, tmp_path):
    folder, root = request.getfixturevalue(which), str(tmp_path / "versions")
    got = upkeep.erase_accounts(spark, folder, target=root)
    want = duck_query(folder, upkeep.ERASED_KEYS_SQL)
    assert want.table_name.nunique() == 5
    assert_same_rows(got, want)
    users = [int(k) for k in want[want.table_name == "users"].row_key]
    assert upkeep.erase_accounts(spark, folder, users, target=root).count() == 0


def test_replies_go_with_their_thread(spark):
    # Made up for the test: a long thread below a removed comment, a cycle that holds one, a reply to a missing comment.
    thread = [(i, i - 1 if i > 1 else None, 1 if i == 3 else 2) for i in range(1, 41)]
    rows = thread + [(50, 52, 2), (51, 50, 1), (52, 51, 2), (60, 61, 2), (61, 60, 2), (70, 999, 2)]
    comments = spark.createDataFrame(rows + rows[:5], "comment_id long, parent_comment_id long, user_id long")
    gone = spark.createDataFrame([(1,)], "user_id long")
    assert sorted(r.comment_id for r in upkeep.doomed_comments(comments, gone).collect()) == [*range(3, 41), 50, 51, 52]
