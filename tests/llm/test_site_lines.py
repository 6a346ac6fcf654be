"""Boilerplate lines of hand-made sites."""

import math
import random
from collections import Counter

from cinemetry.llm.site_lines import drop_site_lines

SCHEMA = "doc_id long, source string, text string, _note string, lines string"


def test_lines_above_the_ratio_go(spark):
    # Made up for the test.
    rows = [(i, "a", f"Menu\nown text {i}\n\n  Menu ", "n", None) for i in range(8)]
    rows += [(20 + i, "b", f"own text {i}" + ("\nMenu" if i < 2 else ""), "n", None) for i in range(8)]
    rows += [(40, "a", "copied page\nwith lines", "n", None)] * 9          # copies are one page
    rows += [(50, None, None, None, None), (51, None, "", None, None), (52, "a", "Menu", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    cleaned = drop_site_lines(docs, ratio=0.5)
    assert cleaned.columns == docs.columns
    got = cleaned.collect()
    assert len(got) == len(rows)
    texts = {r.doc_id: r.text for r in got}
    assert texts[3] == "own text 3\n" and texts[20] == "own text 0\nMenu" and texts[40] == "copied page\nwith lines"
    assert texts[50] is None and texts[51] == "" and texts[52] == ""


def test_small_sites_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x\ny", "", ""), (2, "a", "x\nz", "", "")], SCHEMA)
    assert sorted(r.text for r in drop_site_lines(docs).collect()) == ["x\ny", "x\nz"]
    assert drop_site_lines(docs.limit(0)).collect() == []


def test_edited_copies_are_one_page(spark):
    # Made up for the test: an article in eight versions, each with another word changed.
    article = [[f"word{line}x{i}" for i in range(12)] for line in range(10)]
    versions = []
    for i in range(8):
        lines = [list(line) for line in article]
        lines[i][5] = f"edited{i}"
        versions.append("\n".join(" ".join(line) for line in lines))
    rows = [(i, "a", "Menu\n" + text, "", "") for i, text in enumerate(versions)]
    rows += [(100 + i, "a", "Menu\n" + " ".join(f"own{i}x{j}" for j in range(20)), "", "") for i in range(60)]
    texts = {r.doc_id: r.text for r in drop_site_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [texts[i] for i in range(8)] == versions
    assert texts[100].startswith("own0x0 ")


def test_menu_of_a_four_page_site(spark):
    # Made up for the test.
    rows = [(i, "a", f"Menu\nown words of page {i} here" + ("\nquoted twice" if i < 2 else ""), "", "") for i in range(4)]
    texts = {r.doc_id: r.text for r in drop_site_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts[0] == "own words of page 0 here\nquoted twice" and texts[3] == "own words of page 3 here"


def test_columns_named_like_helpers_and_long_texts(spark, monkeypatch):
    # Made up for the test; the keys are also joined without a broadcast.
    monkeypatch.setattr("cinemetry.llm.site_lines.BROADCAST_LINES", 0)
    rows = [(i, "a", f"own text {i}\n\tMenu", "s", "l", "k") for i in range(12)] + [(20, "a", "long line\n" * 50_000 + "Menu", "s", "l", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, site string, lines string, row string")
    cleaned = drop_site_lines(docs)
    assert cleaned.columns == docs.columns
    got = {r.doc_id: r for r in cleaned.collect()}
    assert got[3] == (3, "a", "own text 3", "s", "l", "k") and got[20].text == "\n".join(["long line"] * 50_000)


def test_counts_equal_brute_force(spark):
    # Made up for the test: pages of random lines, no two of them near copies.
    rng = random.Random(4)
    rows = [(i, rng.choice("abc"), "\n".join([f"page {i} " + " ".join(str(rng.random()) for _ in range(30))]
                                             + [f"line {int(rng.random() ** 3 * 40)}" for _ in range(4)]), "", "") for i in range(300)]
    held, total = Counter(), Counter(source for _, source, *_ in rows)
    for _, source, text, *_ in rows:
        held.update((source, line) for line in set(text.split("\n")))
    menu = {k for k, n in held.items() if n - 1.7 * math.sqrt(n * (1 - n / total[k[0]]) + 2) > 0.05 * total[k[0]]}
    got = {r.doc_id: r.text for r in drop_site_lines(spark.createDataFrame(rows, SCHEMA), ratio=0.05).collect()}
    assert menu and got == {i: "\n".join(x for x in text.split("\n") if (source, x) not in menu) for i, source, text, *_ in rows}
