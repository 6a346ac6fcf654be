"""The search index against SQL, on odd names, and its layout."""

import glob

import pyarrow.parquet as pq
import pytest

from cinemetry.plans import search
from tests.conftest import assert_same_rows, duck_query


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_equals_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(search.build_search_index(spark, folder), duck_query(folder, search.SEARCH_INDEX_SQL))


def test_words_of_odd_names(spark):
    # Made up for the test: accents, other scripts, digits, repeated links, unknown movies and people.
    movies = spark.createDataFrame([(1, "L'Été, l'été 2!"), (2, "Война_и мир"), (3, "...")], "movie_id long, title string")
    genres = spark.createDataFrame([(1, "Sci-Fi")], "genre_id long, name string")
    links = spark.createDataFrame([(3, 1), (3, 1), (3, 99), (77, 1)], "movie_id long, genre_id long")
    people = spark.createDataFrame([(1, "Ann Ann"), (2, "ann B")], "person_id long, full_name string")
    cast = spark.createDataFrame([(3, 1, "actor"), (3, 1, "writer"), (3, 2, "actor"), (3, 9, "actor")], "movie_id long, person_id long, cast_role string")
    got = sorted(map(tuple, search.search_index(movies, genres, links, people, cast).collect()))
    assert got == sorted([("l", 1, "title", 2), ("été", 1, "title", 2), ("2", 1, "title", 1), ("война", 2, "title", 1), ("и", 2, "title", 1),
                          ("мир", 2, "title", 1), ("sci", 3, "genre", 1), ("fi", 3, "genre", 1), ("ann", 3, "person", 3), ("b", 3, "person", 1)])


def test_lookup_reads_few_files(spark, tmp_path):
    path = str(tmp_path / "index")
    rows = spark.range(40000).selectExpr("concat('w', id % 4000) AS word", "id AS movie_id", "'title' AS field", "1L AS hits")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        search.write_index(rows, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    found = search.find_word(spark, path, "W77")
    assert found.count() == 10 and "EqualTo(word,w77)" in found._jdf.queryExecution().toString()
    ranges = [pq.read_metadata(f).row_group(0).column(0).statistics for f in glob.glob(path + "/*.parquet")]
    assert len(ranges) >= 4 and sum(r.min <= "w77" <= r.max for r in ranges) <= 2
