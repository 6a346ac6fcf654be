"""The load from raw feeds: SQL cross-checks and hand-made feed rows."""

import gzip
import os
import tempfile

import pytest

from cinemetry.plans import load
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (load.etl_movies, load.ETL_MOVIES_SQL),
    (load.etl_cast, load.ETL_CAST_SQL),
    (load.etl_people, load.ETL_PEOPLE_SQL),
    (load.build_genres, load.BUILD_GENRES_SQL),
    (load.build_movie_genres, load.BUILD_MOVIE_GENRES_SQL),
    (load.build_people, load.BUILD_PEOPLE_SQL),
    (load.build_movie_cast, load.BUILD_MOVIE_CAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_query(folder, sql))


def test_movie_ids_follow_votes(spark, sf_dir):
    movies = load.build_movie_ids(spark, sf_dir).toPandas()
    picked = duck_query(sf_dir, load.PICKED_MOVIES_SQL)
    assert sorted(movies.movie_id) == list(range(1, len(picked) + 1))
    merged = movies.merge(picked, left_on="movie_id", right_on="rank")
    assert (merged.imdb_id == merged.tconst).all()
    assert set(movies.quality) <= {"SD", "HD", "4K"} and set(movies.status) <= {"available", "archived"}


def _write_gz(path, header, rows):
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\t".join(header) + "\n")
        for r in rows:
            f.write("\t".join(r) + "\n")


def test_hand_made_feeds(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    long_title = "Ж" * 301
    _write_gz(os.path.join(folder, "title.basics.tsv.gz"),
              ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
               "endYear", "runtimeMinutes", "genres"],
              [["tt01", "movie", long_title, "x", "0", "1889", "\\N", "90", "Drama,Comedy,Drama"],
               ["tt02", "movie", '"Quoted', "x", "0", "1888", "\\N", "90", "Drama"],
               ["tt03", "tvSeries", "Series", "x", "0", "1990", "\\N", "90", "Drama"],
               ["tt04", "movie", "Zero runtime", "x", "0", "1990", "\\N", "0", "Drama"],
               ["tt05", "movie", "Unknown runtime", "x", "0", "1990", "\\N", "\\N", "Drama"],
               ["tt06", "movie", "No genres", "x", "0", " 1990 ", "\\N", "100", "\\N"],
               ["tt07", "movie", "Few votes", "x", "0", "1990", "\\N", "100", "Drama"]])
    _write_gz(os.path.join(folder, "title.ratings.tsv.gz"), ["tconst", "averageRating", "numVotes"],
              [["tt01", "7", "1000"], ["tt02", "7", "5000"], ["tt03", "7", "5000"], ["tt04", "7", "5000"],
               ["tt05", "7", "5000"], ["tt06", "7", "1e3"], ["tt06", "7", "2000"], ["tt07", "7", "999"]])
    _write_gz(os.path.join(folder, "title.principals.tsv.gz"),
              ["tconst", "ordering", "nconst", "category", "job", "characters"],
              [["tt01", "1", "nm1", "actor", "\\N", "\\N"], ["tt01", "2", "nm1", "self", "\\N", "\\N"],
               ["tt01", "3", "nm2", "producer", "\\N", "\\N"], ["tt01", "4", "nm3", "director", "\\N", "\\N"],
               ["tt06", "1", "nm9", "writer", "\\N", "\\N"]])
    _write_gz(os.path.join(folder, "name.basics.tsv.gz"),
              ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"],
              [["nm1", "  Spaced  Name ", "1849", "\\N", "", "\\N"], ["nm3", "Director", "2027", "\\N", "", "\\N"]])
    movies = {r.tconst: r for r in load.etl_movies(spark, folder).collect()}
    assert set(movies) == {"tt01", "tt06"}
    assert len(movies["tt01"].title) == 300 and movies["tt01"].genres == ["Drama", "Comedy"]
    assert movies["tt06"].genres == [] and movies["tt06"].votes == 2000 and movies["tt06"].year == 1990
    cast = sorted(tuple(r) for r in load.etl_cast(spark, folder).collect())
    assert cast == [("tt01", "nm1", "actor"), ("tt01", "nm3", "director"), ("tt06", "nm9", "writer")]
    people = {r.nconst: r for r in load.etl_people(spark, folder).collect()}
    assert set(people) == {"nm1", "nm3"}
    assert people["nm1"].birth_year is None and people["nm1"].full_name == "  Spaced  Name "
    assert people["nm3"].birth_year == 2027
    links = load.build_movie_cast(spark, folder).collect()
    assert len(links) == 2  # nm9 is missing from the name feed


def test_full_load_publishes_once(spark, small_dir):
    import tempfile

    from cinemetry.operators import snapshots
    from cinemetry.operators.quality import violations
    root = tempfile.mkdtemp(prefix="catalogue-")
    sizes = {"users": 50, "friendships": 200, "comments": 300, "ratings": 2000, "watch_history": 3000}
    result = load.full_load(spark, small_dir, root, sizes=sizes)
    assert result.published
    manifest = {r.table_name: r for r in snapshots.manifest_rows(spark, root).collect()}
    assert len(manifest) == 10
    assert manifest["users"].row_count == 50 and manifest["watch_history"].row_count == 3000
    assert manifest["movies"].next_id == manifest["movies"].row_count + 1
    picked = duck_query(small_dir, load.PICKED_MOVIES_SQL)
    assert manifest["movies"].row_count == len(picked)
    tables = {n: snapshots.read_snapshot_table(spark, root, n) for n in manifest}
    assert violations(tables).count() == 0
    # A rerun finds the published version and writes nothing new.
    again = load.full_load(spark, small_dir, root, sizes=sizes)
    assert again.version == result.version and again.published
    assert {n: c for n, _, c in again.tables} == {n: r.row_count for n, r in manifest.items()}
    assert snapshots.manifest_rows(spark, root).select("version").distinct().count() == 1


def test_etl_catalogue_counts(spark, small_dir):
    got = {r.table_name: r.row_count for r in load.etl_catalogue(spark, small_dir).collect()}
    expected = {
        "genres": load.BUILD_GENRES_SQL, "movie_genres": load.BUILD_MOVIE_GENRES_SQL,
        "people": load.BUILD_PEOPLE_SQL, "movie_cast": load.BUILD_MOVIE_CAST_SQL,
        "movies": load.PICKED_MOVIES_SQL}
    for name, sql in expected.items():
        assert got[name] == len(duck_query(small_dir, sql)), name


@pytest.mark.parametrize("first_id,published", [("tt01", True), ("tt01234567890123", False)])
def test_wide_numbers_become_null_and_broken_rules_refuse_the_load(spark, first_id, published):
    from cinemetry.operators import snapshots
    folder = tempfile.mkdtemp(prefix="feeds-")
    _write_gz(os.path.join(folder, "title.basics.tsv.gz"),
              ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
               "endYear", "runtimeMinutes", "genres"],
              [[first_id, "movie", "Long", "x", "0", "1990", "\\N", "12000", "Drama"],
               ["tt02", "movie", "Short", "x", "0", "1991", "\\N", "90", "Drama"]])
    _write_gz(os.path.join(folder, "title.ratings.tsv.gz"), ["tconst", "averageRating", "numVotes"],
              [[first_id, "7", "5000"], ["tt02", "7", "4000"]])
    _write_gz(os.path.join(folder, "title.principals.tsv.gz"),
              ["tconst", "ordering", "nconst", "category", "job", "characters"], [])
    _write_gz(os.path.join(folder, "name.basics.tsv.gz"),
              ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"], [])
    root = tempfile.mkdtemp(prefix="catalogue-")
    sizes = {"users": 5, "friendships": 5, "comments": 5, "ratings": 5, "watch_history": 5}
    result = load.full_load(spark, folder, root, sizes=sizes)
    assert result.published == published
    wide = spark.read.parquet(f"{root}/reports/*-wide-numbers").collect()
    assert [tuple(r) for r in wide] == [(1, "runtime_min", 12000)]
    if published:
        movies = snapshots.read_snapshot_table(spark, root, "movies").orderBy("movie_id").collect()
        assert [r.runtime_min for r in movies] == [None, 90]
    else:
        assert snapshots.latest_version(spark, root) is None
        report = spark.read.parquet(result.report_path).collect()
        assert [(r.rule, r.row_key) for r in report] == [("len_movies_imdb_id", "1")]


def test_land_feed_keeps_every_row(spark):
    from cinemetry.sources.feeds import land_feed, read_feed
    folder = tempfile.mkdtemp(prefix="feeds-")
    rows = [[f"tt{i:02d}", "7.0", str(i * 100)] for i in range(50)]
    _write_gz(os.path.join(folder, "title.ratings.tsv.gz"), ["tconst", "averageRating", "numVotes"], rows)
    landed = os.path.join(tempfile.mkdtemp(prefix="landed-"), "title_ratings.parquet")
    assert land_feed(spark, os.path.join(folder, "title.ratings.tsv.gz"), landed, 4) == 50
    back = read_feed(spark, os.path.dirname(landed), "title_ratings")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows)
