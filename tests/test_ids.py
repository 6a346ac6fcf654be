"""Dense numbering on skewed input, and next free ids."""

from pyspark.sql import functions as F

from cinemetry.operators.ids import next_ids, number_rows


def test_dense_on_skewed_keys(spark):
    # A third of the rows share one user, as in the viewing log.
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500).alias("user_id"),
        (F.col("id") * 7 % 1000).alias("movie_id"), F.col("id").alias("row"))
    numbered = number_rows(df, ["user_id", "movie_id", "row"], "n", partitions=16)
    stats = numbered.agg(F.count(F.lit(1)), F.countDistinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(stats) == (30_000, 30_000, 1, 30_000)
    # The numbering follows the order.
    bad = numbered.alias("a").join(numbered.alias("b"), F.col("a.n") + 1 == F.col("b.n")).where(
        F.struct("a.user_id", "a.movie_id", "a.row") > F.struct("b.user_id", "b.movie_id", "b.row"))
    assert bad.count() == 0


def test_descending_order_and_start(spark):
    df = spark.createDataFrame([(5,), (9,), (1,)], "v long")
    got = {r.v: r.n for r in number_rows(df, [F.desc("v")], "n", start=11).collect()}
    assert got == {9: 11, 5: 12, 1: 13}


def test_next_ids(spark):
    empty = spark.createDataFrame([], "genre_id long")
    full = spark.createDataFrame([(3,), (7,)], "movie_id long")
    got = {r.table_name: r.next_id for r in next_ids({"genres": (empty, "genre_id"),
                                                      "movies": (full, "movie_id")}).collect()}
    assert got == {"genres": 1, "movies": 8}
