"""Credit and person cleaning shared by the load and the detail queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetry.functions.numbers import parse_int

# Feed categories that map to a catalogue role; every other category is dropped.
CAST_ROLE = {
    "actor": "actor",
    "actress": "actor",
    "self": "actor",
    "director": "director",
    "writer": "writer",
}

BIRTH_YEAR_MIN, BIRTH_YEAR_MAX = 1850, 2027
NAME_CHARS = 120


def cast_role(category: Column) -> Column:
    """Catalogue role of a feed category (exact, case-sensitive); null when dropped."""
    expr = None
    for feed_value, role in CAST_ROLE.items():
        expr = (F.when(category == feed_value, F.lit(role)) if expr is None
                else expr.when(category == feed_value, F.lit(role)))
    return expr


def mapped_credits(principals: DataFrame) -> DataFrame:
    """(tconst, nconst, cast_role), one row per distinct credit with a catalogue role."""
    return (principals
            .select("tconst", "nconst", cast_role(F.col("category")).alias("cast_role"))
            .where(F.col("cast_role").isNotNull())
            .distinct())


def clean_people(names: DataFrame) -> DataFrame:
    """(nconst, full_name, birth_year) once per person code.

    Names are cut to 120 characters with their spacing kept; a birth year
    outside 1850..2027 becomes unknown while the person is kept. Rows repeated
    in the feed are copies, so one per code is taken.
    """
    year = parse_int(F.col("birthYear"))
    return (names.dropDuplicates(["nconst"])
            .select("nconst",
                    F.substring("primaryName", 1, NAME_CHARS).alias("full_name"),
                    F.when(year.between(BIRTH_YEAR_MIN, BIRTH_YEAR_MAX), year.cast("int"))
                    .alias("birth_year")))
