"""Repairing small catalogues, against insertion row by row."""

import datetime as dt
import random

from cinemetry.operators import quality, snapshots
from cinemetry.plans import repair
from cinemetry.schema import LOAD_ORDER, TABLES

T = [dt.datetime(2025, 1, d) for d in range(1, 29)]


def made_up_tables(rng):
    """Tables full of faults: shared keys, unknown references, values out of range."""
    ids, pick = range(1, 9), rng.choice
    return {
        "genres": [(pick([*ids, None]), pick(["a", "b", "c", "d", "", None])) for _ in range(9)],
        "people": [(pick(ids), pick(["p1", "p2", "p3", None, "x" * 13]), pick(["Ann", "", "n" * 130]), pick([None, 1900, 1700])) for _ in range(12)],
        "users": [(pick(ids), pick("abcdef") + "x" * pick([0, 40]), pick("abcdefgh"), "h", pick(["", "d"]), pick(["Y", "y"]), T[0]) for _ in range(14)],
        "movies": [(pick(ids), "tt" + pick("abcdefg"), pick(["t", None, "t" * 400]), pick([1800, 2000]), pick([0, 90]), pick(["UHD", "HD"]),
                    pick(["Archived", None]), T[1]) for _ in range(14)],
        "movie_genres": [(pick(ids), pick(ids)) for _ in range(20)],
        "movie_cast": [(pick(ids), pick(ids), pick(["actor", "Actor", None, "writer"])) for _ in range(20)],
        "friendships": [(pick(ids), pick(ids), pick(["accepted", "Accepted"]), pick(T)) for _ in range(20)],
        "comments": [(i, pick(ids), pick(ids), pick([None, i - 1, i - 2, i + 1, i]), pick(["b", "b", "b", ""]), T[2]) for i in range(1, 30)],
        "ratings": [(pick(ids), pick(ids), pick([0, 5, 7, None]), pick(T)) for _ in range(30)],
        "watch_history": [(pick(range(20)), pick(ids), pick(ids), pick([*T, None]), pick([-1, 5])) for _ in range(25)],
    }


def one_by_one(tables):
    """{(table, key)} of which no row is accepted when rows are inserted in order."""
    done, lost = {}, set()
    limits = {"birth_year": (1850, 2027), "release_year": (1889, 9999), "runtime_min": (1, 9999), "seconds_watched": (0, 10 ** 18)}
    words = {"quality": ("SD", "HD", "4K"), "status": ("available", "archived", "pending", "accepted", "blocked"), "is_active": ("Y", "N")}
    parents = {"movie_id": "movies", "genre_id": "genres", "person_id": "people", "user_id": "users", "friend_id": "users"}
    for name in LOAD_ORDER:
        table = TABLES[name]
        rows = []
        for values in tables[name]:
            row = dict(zip(table.column_names, values))
            for c in table.columns:
                v = row[c.name]
                v = v[:c.max_chars] if isinstance(v, str) and c.name in repair.CUT else v
                v = None if v == "" else v
                v = None if v is not None and c.name in limits and not limits[c.name][0] <= v <= limits[c.name][1] else v
                row[c.name] = None if v is not None and c.name in words and v not in words[c.name] else v
            rows.append(row)
        order = [*table.primary_key, *table.column_names]
        rows.sort(key=lambda r: [(r[c] is not None, r[c] if r[c] is not None else 0) for c in order])
        if name in repair.LATEST:
            rows.sort(key=lambda r: r[repair.LATEST[name]], reverse=True)
        taken, keys = set(), set()
        for row in rows:
            key = tuple(row[c] for c in table.primary_key)
            text = ":".join("" if v is None else str(v) for v in key)
            claims = {(k, tuple(row[c] for c in k)) for k in [table.primary_key, *table.unique_keys.values()] if all(row[c] is not None for c in k)}
            own = {c: p for c, p in parents.items() if c in row and c not in ((table.primary_key) if len(table.primary_key) == 1 else ())}
            good = (all(row[c.name] is not None for c in table.columns if c.required)
                    and all(len(row[c.name] or "") <= c.max_chars for c in table.columns if c.max_chars)
                    and all(row[c] in done[p] for c, p in own.items())
                    and not claims & taken and row.get("user_id", 0) != row.get("friend_id", -1)
                    and row.get("cast_role", "actor") in ("actor", "director", "writer") and 1 <= row.get("score", 1) <= 10
                    and (row.get("parent_comment_id") is None or (row["parent_comment_id"],) in keys))
            lost.add((name, text))
            if good:
                taken |= claims
                keys.add(key)
        done[name] = {k[0] for k in keys}
        lost -= {(name, ":".join(map(str, k))) for k in keys}
    return lost


def test_repair_equals_insertion_row_by_row(spark, tmp_path):
    tables = made_up_tables(random.Random(3))
    frames = {n: spark.createDataFrame(tables[n], TABLES[n].struct).coalesce(2) for n in LOAD_ORDER}
    root = str(tmp_path / "out")
    got = repair.repair_tables(spark, frames, root).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == one_by_one(tables)
    clean = snapshots.read_version(spark, root + "/catalogue")
    assert len(clean) == 10 and quality.violations(clean).count() == 0
    mended = {(r.table_name, r.column): (r.cut, r.emptied) for r in spark.read.parquet(root + "/mended").collect()}
    assert mended["movies", "quality"][1] == sum(r[5] == "UHD" for r in tables["movies"])
    assert mended["movies", "title"][0] == sum(len(r[2] or "") > 300 for r in tables["movies"])
    assert {r.rule for r in spark.read.parquet(root + "/refused/comments").collect()} >= {"fk_comments_parent"}
