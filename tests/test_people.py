"""Pages of people, on hand-made rows."""

from cinemetry.plans.engagement import people_pages


def test_roles_movies_and_scores(spark):
    # Made up for the test: several roles in a movie, repeated and unknown links, a redelivered viewing, no score.
    people = spark.createDataFrame([(1, " Ann"), (2, "Bo"), (3, "Cy"), (4, "Di")], "person_id long, full_name string")
    cast = spark.createDataFrame([(1, 1, "writer"), (1, 1, "actor"), (1, 1, "actor"), (2, 1, "Actor"), (99, 1, "director"), (2, 2, None),
                                  (99, 3, "actor"), (3, 4, "actor")], "movie_id long, person_id long, cast_role string")
    movies = spark.createDataFrame([(1,), (2,), (3,)], "movie_id long")
    views = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (3, 2), (4, 99)], "watch_id long, movie_id long")
    ratings = spark.createDataFrame([(1, 5), (1, 5), (2, 6), (1, None), (3, None), (99, 1)], "movie_id long, score int")
    got = sorted(map(tuple, people_pages(people, cast, movies, views, ratings).collect()))
    assert got == [(1, " Ann", "Actor, actor, writer", 2, 3, 5.33), (2, "Bo", None, 1, 1, 6.0), (3, "Cy", None, 0, 0, None),
                   (4, "Di", "actor", 1, 0, None)]
