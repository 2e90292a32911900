"""Boilerplate lines of a host."""

from __future__ import annotations

from hashvault.llm.line_dedup import drop_boilerplate_lines


def test_lines_above_the_ratio_go_from_their_host_only(spark):
    rows = [(i, "a.com", f"  menu \nstory {i}\n\nshared by two" if i < 2 else f"menu\nstory {i}", "x") for i in range(10)]
    rows += [(20 + i, "b.com", "menu" if i == 0 else f"other {i}", None) for i in range(10)]
    rows += [(40, None, "menu", "x"), (41, "a.com", None, "x"), (42, "a.com", "", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string, line string")
    out = {r.row.doc_id: (r.clean, r.n_dropped)
           for r in drop_boilerplate_lines(docs, max_ratio=0.5, min_pages=3).collect()}
    assert len(out) == len(rows)
    assert out[0] == ("story 0\n\nshared by two", 1) and out[5] == ("story 5", 1)
    assert out[20] == ("menu", 0) and out[40] == ("menu", 0) and out[41] == (None, 0) and out[42] == ("", 0)


def test_copies_count_as_one_page(spark):
    rows = [(i, "a", "x\ny") for i in range(9)] + [(10 + i, "a", f"x\nstory {i}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string")
    assert [r.clean for r in drop_boilerplate_lines(docs, min_pages=4).orderBy("row.doc_id").collect()] == [
        *["y"] * 9, "story 0", "story 1", "story 2"]
    assert [r.clean for r in drop_boilerplate_lines(docs, min_pages=5, few_pages=5).orderBy("row.doc_id").collect()] == [
        r[2] for r in rows]
    # With the copies in the total, a line on 3 of 4 pages would stand on 3 of 12.
    shared = spark.createDataFrame([(i, "a", "x\ny") for i in range(9)] + [(10 + i, "a", f"z\nstory {i}") for i in range(3)],
                                   docs.schema)
    assert {r.clean for r in drop_boilerplate_lines(shared, max_ratio=0.5, min_pages=3).collect()} == {
        "x\ny", "story 0", "story 1", "story 2"}


def test_small_hosts_lose_the_lines_of_most_pages(spark):
    rows = [(i, "a", f"menu\nstory {i}") for i in range(3)] + [(10 + i, "b", f"menu\nstory {i}") for i in range(2)]
    rows += [(20 + i, "c", f"menu\nstory {i}" if i < 3 else f"story {i}") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string")
    out = {r.row.doc_id: r.clean for r in drop_boilerplate_lines(docs).collect()}
    assert out == {i: t.removeprefix("menu\n") if s == "a" else t for i, s, t in rows}


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, source string, text string")
    assert drop_boilerplate_lines(docs).count() == 0
