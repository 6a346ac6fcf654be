"""Change scripts: several steps applied to the stored catalogue, each as a version of its own.

A step works on a :class:`Draft` of the latest version. Only the rows it adds,
removes or changes are checked, against the tables that they refer to or that refer
to them, so faults the catalogue had before neither stop a step nor cost a scan. A
step that breaks a rule is refused whole; a kept one is published with all ten
tables readable, unchanged ones by reference.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.operators import changes, quality, snapshots
from cinemetry.schema import FOREIGN_KEYS, KEYED_TABLES, LOAD_ORDER, TABLES, row_key_expr
from cinemetry.session import work_dir
from cinemetry.sources.tables import table_path


@dataclass
class Draft:
    """The tables as a step leaves them, with the rows it added and removed; an updated row counts as both."""

    tables: dict[str, DataFrame]
    added: dict[str, DataFrame] = field(default_factory=dict)
    removed: dict[str, DataFrame] = field(default_factory=dict)

    def _note(self, rows: dict[str, DataFrame], name: str, more: DataFrame) -> None:
        rows[name] = rows[name].unionByName(more) if name in rows else more

    def next_id(self, name: str) -> int:
        """The largest id of a table plus one."""
        return int(self.tables[name].agg(F.coalesce(F.max(KEYED_TABLES[name]), F.lit(0)) + 1).first()[0])

    def insert(self, name: str, /, **values: object) -> None:
        """Add one row; omitted columns take their defaults."""
        row = self.tables[name].sparkSession.range(1).select(*[F.lit(v).alias(c) for c, v in values.items()])
        row = changes.fill_defaults(row, name)
        self._note(self.added, name, row)
        self.tables[name] = self.tables[name].unionByName(row)

    def delete(self, name: str, condition: Column) -> None:
        self._note(self.removed, name, self.tables[name].where(condition))
        self.tables[name] = changes.delete_where(self.tables[name], condition)

    def delete_links(self, name: str, column: str, parents: DataFrame) -> None:
        """Remove the rows whose ``column`` is among the single column of ``parents``."""
        keys = parents.toDF("gone").distinct()
        self._note(self.removed, name, self.tables[name].join(keys, F.col(column) == F.col("gone"), "left_semi"))
        self.tables[name] = changes.delete_referencing(self.tables[name], column, keys, "gone")

    def update(self, name: str, condition: Column, /, **values: object) -> None:
        old = self.tables[name].where(condition)
        self._note(self.removed, name, old)
        self._note(self.added, name, old.withColumns({c: F.lit(v) for c, v in values.items()}))
        self.tables[name] = changes.update_where(self.tables[name], condition, {c: F.lit(v) for c, v in values.items()})


@dataclass(frozen=True)
class Step:
    name: str
    change: Callable[[Draft], None]
    keep: bool = True       # a step that is not kept is checked and then discarded


def _union(parts: list[DataFrame]) -> DataFrame | None:
    return reduce(lambda a, b: a.unionByName(b), parts) if parts else None


def new_violations(before: dict[str, DataFrame], draft: Draft) -> DataFrame | None:
    """(table_name, rule, row_key) of rules that the draft's rows break and that held before."""
    found, known = [], []
    for name, rows in draft.added.items():
        for out, part, parents in ((found, rows, draft.tables), (known, draft.removed.get(name), before)):
            if part is not None:
                out.append(quality.row_violations({name: part}))
                for fk in (fk for fk in FOREIGN_KEYS if fk.table == name):
                    dangling = quality.dangling_rows(part, fk.column, parents[fk.parent], fk.parent_column)
                    out.append(dangling.select(F.lit(name).alias("table_name"), F.lit(fk.rule).alias("rule"),
                                               F.expr(row_key_expr(TABLES[name])).alias("row_key")))
        for rule, columns in {TABLES[name].primary_key_rule: TABLES[name].primary_key, **TABLES[name].unique_keys}.items():
            keys = rows.select(*columns).distinct()
            now, then = (state[name].join(keys, list(columns), "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias(n))
                         for state, n in ((draft.tables, "now"), (before, "then")))
            more = now.where("now > 1").join(then, list(columns), "left").where("now > coalesce(then, 0)")
            found.append(more.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                                     F.concat_ws(":", *[F.col(c).cast("string") for c in columns]).alias("row_key")))
    for name, rows in draft.removed.items():
        for fk in (fk for fk in FOREIGN_KEYS if fk.parent == name):
            keys = rows.select(F.col(fk.parent_column).alias("gone")).distinct()
            gone = keys.join(draft.tables[name], F.col("gone") == F.col(fk.parent_column), "left_anti")
            children = draft.tables[fk.table].join(gone, F.col(fk.column) == F.col("gone"), "left_semi")
            found.append(children.select(F.lit(fk.table).alias("table_name"), F.lit(fk.rule).alias("rule"),
                                         F.expr(row_key_expr(TABLES[fk.table])).alias("row_key")))
    broken = _union(found)
    if broken is not None and known:
        broken = broken.join(_union(known), ["table_name", "rule", "row_key"], "left_anti")
    return broken


def adopt_tables(spark: SparkSession, folder: str, root: str) -> str:
    """Publish the tables of a folder as the first version under ``root``, by reference; return the version."""
    version = snapshots.new_version()
    paths = [(name, table_path(folder, name)) for name in LOAD_ORDER]
    snapshots.write_manifest(spark, root, version, [(n, p, spark.read.parquet(p).count()) for n, p in paths])
    return version


def apply_step(spark: SparkSession, root: str, step: Step) -> list[tuple[str, str, str | None, int, int]]:
    """Publish one step; (step, outcome, table, rows added, rows removed), the outcome 'kept', 'refused' or 'discarded'."""
    before = snapshots.read_version(spark, root)
    draft = Draft(dict(before))
    step.change(draft)
    # Steps change few rows; what matches nothing is neither checked nor written.
    counts = {kind: {name: rows.count() for name, rows in part.items()}
              for kind, part in (("added", draft.added), ("removed", draft.removed))}
    draft.added = {n: rows for n, rows in draft.added.items() if counts["added"][n]}
    draft.removed = {n: rows for n, rows in draft.removed.items() if counts["removed"][n]}
    broken = new_violations(before, draft)
    if broken is not None and broken.limit(1).count():
        return [(step.name, "refused", None, 0, 0)]
    touched = sorted(draft.added.keys() | draft.removed.keys())
    if touched and step.keep:
        snapshots.publish(spark, root, {n: draft.tables[n] for n in draft.removed},
                          appended={n: rows for n, rows in draft.added.items() if n not in draft.removed})
    outcome = "kept" if step.keep else "discarded"
    return [(step.name, outcome, n, counts["added"].get(n, 0), counts["removed"].get(n, 0)) for n in touched] or [
        (step.name, outcome, None, 0, 0)]


def version_differences(spark: SparkSession, root: str, first: str, last: str) -> DataFrame:
    """(table_name, row_key, change) between two versions, one row per key that differs.

    Tables with the same files in both are not read.
    """
    old, new = (snapshots.table_paths(spark, root, v) for v in (first, last))
    parts = []
    for name in (n for n in LOAD_ORDER if old[n] != new[n]):
        key, content = F.expr(row_key_expr(TABLES[name])), F.xxhash64(*TABLES[name].column_names).cast("decimal(38,0)")
        sides = [spark.read.parquet(*paths[name]).select(key.alias("row_key"), content.alias("content"), F.lit(side).alias("side"))
                 for side, paths in ((0, old), (1, new))]
        rows = sides[0].unionByName(sides[1]).groupBy("row_key").agg(
            *[F.count_if(F.col("side") == s).alias(f"n{s}") for s in (0, 1)],
            F.sum(F.when(F.col("side") == 1, F.col("content")).otherwise(-F.col("content"))).alias("moved"))
        change = F.when(F.col("n0") == 0, "added").when(F.col("n1") == 0, "removed").when(
            (F.col("moved") != 0) | (F.col("n0") != F.col("n1")), "updated")
        parts.append(rows.select(F.lit(name).alias("table_name"), "row_key", change.alias("change")).where("change IS NOT NULL"))
    return _union(parts) if parts else spark.createDataFrame([], "table_name string, row_key string, change string")


def run_script(spark: SparkSession, steps: list[Step], root: str) -> DataFrame:
    """Apply the steps to the latest version under ``root``; (step, outcome, table_name, added, removed).

    The same report is kept under ``<root>/steps``.
    """
    report = [row for step in steps for row in apply_step(spark, root, step)]
    out = spark.createDataFrame(report, "step string, outcome string, table_name string, added long, removed long")
    out.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/steps")
    return out


def remove_movie(imdb_id: str) -> Callable[[Draft], None]:
    """Removes the movies with a code, their links, and people with that code."""

    def change(draft: Draft) -> None:
        movies = draft.tables["movies"].where(F.col("imdb_id") == imdb_id).select("movie_id")
        draft.delete_links("movie_genres", "movie_id", movies)
        draft.delete_links("movie_cast", "movie_id", movies)
        draft.delete("movies", F.col("imdb_id") == imdb_id)
        draft.delete("people", F.col("imdb_id") == imdb_id)

    return change


def add_movie(imdb_id: str, title: str, genre_id: int, actor: str | None = None) -> Callable[[Draft], None]:
    """Adds a movie in a genre and, if named, an actor with the same code."""

    def change(draft: Draft) -> None:
        movie_id = draft.next_id("movies")
        draft.insert("movies", movie_id=movie_id, imdb_id=imdb_id, title=title)
        draft.insert("movie_genres", movie_id=movie_id, genre_id=genre_id)
        if actor:
            person_id = draft.next_id("people")
            draft.insert("people", person_id=person_id, full_name=actor, imdb_id=imdb_id)
            draft.insert("movie_cast", movie_id=movie_id, person_id=person_id, cast_role="actor")

    return change


EXAMPLE_SCRIPT = [
    Step("remove old test movie", remove_movie("tt12030303")),
    Step("add test movie", add_movie("tt12030303", "test_film", 2, "Test Person")),
    Step("archive test movie", lambda draft: draft.update("movies", F.col("title") == "test_film", status="archived")),
    Step("delete first comment", lambda draft: draft.delete("comments", F.col("comment_id") == 1)),
    Step("add second movie", add_movie("tt12030333", "TCL_FILM", 2)),
    Step("add genre", lambda draft: draft.insert("genres", genre_id=draft.next_id("genres"), name="oeps"), keep=False),
]


def change_live_catalogue(spark: SparkSession, folder: str, steps: list[Step] | None = None,
                          target: str | None = None) -> DataFrame:
    """Run a change script; returns what the last version has other than the first.

    With ``target``, a folder of published versions, the script changes the latest
    one there; without it, it starts from the tables of ``folder``.
    """
    root = target or work_dir(spark, "script")
    first = snapshots.latest_version(spark, root) or adopt_tables(spark, folder, root)
    run_script(spark, EXAMPLE_SCRIPT if steps is None else steps, root)
    return version_differences(spark, root, first, snapshots.latest_version(spark, root))
