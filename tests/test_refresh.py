"""A delivery merged into the stored catalogue."""

from cinemetry.operators import snapshots
from cinemetry.plans import refresh
from tests.conftest import assert_same_rows, duck_query

LINKS_SQL = """
WITH m AS ({movies}), p AS ({people}), f AS ({picked}), c AS ({credits})
SELECT DISTINCT movie_id, cast_role AS link, person_id AS target_id FROM '{folder}/movie_cast.parquet'
WHERE movie_id NOT IN (SELECT movie_id FROM m WHERE imdb_id IN (SELECT tconst FROM f))
UNION
SELECT m.movie_id, c.cast_role, p.person_id FROM m JOIN c ON c.tconst = m.imdb_id
JOIN (SELECT imdb_id, min(person_id) AS person_id FROM p GROUP BY imdb_id) p ON p.imdb_id = c.nconst
"""


def test_second_run_changes_nothing(spark, small_dir, tmp_path):
    root = str(tmp_path / "versions")
    first = refresh.refresh_catalogue(spark, small_dir, target=root)
    links = first.toPandas()
    assert not links.duplicated(["movie_id", "link", "target_id"]).any()
    tables = snapshots.read_version(spark, root)
    assert len(tables) == 10
    # Activity is referred to where it lies.
    assert snapshots.table_paths(spark, root)["ratings"][0].startswith(small_dir)
    before = spark.read.parquet(f"{small_dir}/movies.parquet")
    assert tables["movies"].join(before, ["movie_id", "imdb_id"], "left_semi").count() == before.count()

    assert_same_rows(refresh.refresh_catalogue(spark, small_dir, target=root), links)
    last = snapshots.latest_version(spark, root)
    assert spark.read.parquet(root + "/refreshed").where(f"version = '{last}'").count() == 0


def test_credits_equal_sql(spark, small_dir, tmp_path):
    from cinemetry.plans.load import ETL_CAST_SQL, PICKED_MOVIES_SQL

    root = str(tmp_path / "versions")
    got = refresh.refresh_catalogue(spark, small_dir, target=root).where("link IS NULL OR link <> 'genre'").drop("name")
    tables = snapshots.read_version(spark, root)
    for name in ("movies", "people"):
        tables[name].toPandas().to_parquet(tmp_path / f"{name}.parquet")
    sql = LINKS_SQL.format(movies=f"SELECT * FROM '{tmp_path}/movies.parquet'", people=f"SELECT * FROM '{tmp_path}/people.parquet'",
                           picked=PICKED_MOVIES_SQL, credits=ETL_CAST_SQL, folder=small_dir)
    want = duck_query(small_dir, sql)
    assert len(want) > 20
    assert_same_rows(got, want)
