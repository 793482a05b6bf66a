"""Department lookups by three join strategies, export constraints and range-split imports."""

import datetime as dt
import random

from tributary.operators import relational as J
from tributary.plans import staff, staff_tables
from tributary.sources import jdbc
from tributary.sources.parquet import EMPLOYEES


def frames(spark):
    emps = spark.createDataFrame([(1, "Ann", "F", "d1"), (1, "Ann", "F", "d1"), (2, "Bo", "M", "d9"),
                                  (3, "Cy", "M", None)],
                                 "emp_no long, first_name string, gender string, dept_no string")
    depts = spark.createDataFrame([("d1", "X"), ("d2", "Y"), ("d1", "X (renamed)")], "dept_no string, dept_name string")
    return emps, depts


def test_lookup_join_keeps_rows_and_broadcasts(spark):
    emps, depts = frames(spark)
    joined = J.lookup_join(emps, depts, "dept_no", "dept_name")
    got = sorted((r.emp_no, r.dept_name) for r in joined.collect())
    assert got == [(1, "X (renamed)"), (1, "X (renamed)"), (2, "Not Found"), (3, "Not Found")]
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    shuffled = J.lookup_join(emps, depts, "dept_no", "dept_name", max_broadcast_rows=1)
    assert sorted((r.emp_no, r.dept_name) for r in shuffled.collect()) == got


def test_dedup_join_collapses_repeats(spark):
    emps, depts = frames(spark)
    got = sorted((r.dept_no or "", r.emp_no, r.dept_name)
                 for r in J.dedup_join(emps, depts, "dept_no", "emp_no", ["first_name", "gender"], "dept_name").collect())
    assert got == [("", 3, ""), ("d1", 1, "X (renamed)"), ("d9", 2, "")]


def test_merge_join_is_sort_merge_and_multiplies(spark):
    emps, depts = frames(spark)
    joined = J.merge_join(emps, depts, "dept_no")
    assert sorted((r.emp_no, r.dept_name) for r in joined.collect()) == [
        (1, "X"), (1, "X"), (1, "X (renamed)"), (1, "X (renamed)")]
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan


def test_export_validation(spark):
    d = dt.date(1960, 1, 1)
    rows = [(1, d, "Ann", "Lee", "F", d, "d1"), (1, d, "Ann", "Lee", "F", d, "d2"),   # same projected row twice
            (2, d, "Bo", "Ng", "X", d, "d1"),                                       # gender not M or F
            (3, d, "Averyveryverylongname", "Ng", "M", d, "d1"),                    # first name too long
            (4, d, "Cy", "Ro", "M", None, "d1"),                                     # hire date missing
            (5, d, "Di", "Sa", "F", d, "d1"), (5, d, "Di ", "Sa", "F", d, "d3")]    # conflicting rows
    accepted, rejected = staff_tables.validate_export(spark.createDataFrame(rows, EMPLOYEES))
    assert [r.emp_no for r in accepted.collect()] == [1]
    reasons = sorted((r.emp_no, r.reason) for r in rejected.collect())
    assert reasons == [(2, "bad_gender"), (3, "first_name_too_long"), (4, "null_value"),
                       (5, "conflicting_rows"), (5, "conflicting_rows")]


def test_export_rerun_leaves_table_unchanged(spark, tmp_path):
    d = dt.date(1960, 1, 1)
    staff_rows = spark.createDataFrame([(1, d, "Ann", "Lee", "F", d, "d1"), (2, d, "Bo", "Ng", "M", d, "d1")], EMPLOYEES)
    first = sorted(map(tuple, staff_tables.export_employees(spark, staff_rows, str(tmp_path)).collect()))
    second = sorted(map(tuple, staff_tables.export_employees(spark, staff_rows, str(tmp_path)).collect()))
    assert first == second and len(first) == 2


def test_range_predicates_cover_every_key_once(spark):
    keys = [None, -5, 0, 1, 2, 3, 10, 11, 99, 100, 100, 1000]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    df.createOrReplaceTempView("split_source")
    for n in (1, 3, 4, 7):
        got = jdbc.import_split(spark, "SELECT k FROM split_source", "k", n)
        assert sorted((r.k is None, r.k or 0) for r in got.collect()) == sorted((k is None, k or 0) for k in keys)


def test_ranges_are_even_where_keys_cluster(spark):
    # most keys lie close together, a few far away
    spark.range(4000).selectExpr("if(id % 100 = 0, id * 1000000, id) AS k").createOrReplaceTempView("clustered_source")
    starts = jdbc.range_starts(spark, "SELECT k FROM clustered_source", "k", 8)
    sizes = [spark.table("clustered_source").filter(p).count() for p in jdbc.range_predicates("k", starts)]
    assert len(sizes) == 8 and sum(sizes) == 4000 and max(sizes) <= 1.5 * 4000 / 8


def staff_file(spark, seed):
    """A made-up staff file: copies, missing departments and values, other people and values for every seed."""
    rng = random.Random(seed)
    rows = [(n, dt.date(1960, 1, 1), "Ann", f"L{rng.randrange(3)}", rng.choice(["M", "F", None]), rng.choice([None, dt.date(1990, 1, 1)]), dept)
            for n in range(60) for dept in ("d1", None) if rng.random() < 0.6]
    return spark.createDataFrame(rows + rng.sample(rows, 9), EMPLOYEES)


def test_merge_statement_dialects():
    ansi = jdbc.merge_statement("t", "s", ["id"], ["id", "v"])
    assert ansi.startswith("MERGE INTO t t USING s s ON t.id = s.id") and "UPDATE SET v = s.v" in ansi
    assert jdbc.merge_statement("t", "s", ["id"], ["id", "v"], "mysql") == "REPLACE INTO t (id, v) SELECT id, v FROM s"
    assert [jdbc.dialect_of(f"jdbc:{d}://db/x") for d in ("mysql", "mariadb", "postgresql")] == ["mysql", "mysql", "ansi"]


def test_statistics_reach_mysql_by_the_statement_of_the_script(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(jdbc, "_retried", lambda spark, url, properties, statements, retries: sent.append(statements))
    stats = spark.range(5).selectExpr("timestamp_seconds(id) AS ts", "id AS a", "2 * id AS b")
    jdbc.run_statements(stats.select(jdbc.replace_statement("stats", "ts", ["a", "b"])), "jdbc:mysql://db/x", batch_size=2)
    assert [len(batch) - 1 for batch in sent] == [2, 2, 1] and {batch[0] for batch in sent} == {"SET time_zone = '+00:00'"}
    assert sorted(s for batch in sent for s in batch[1:])[3] == "REPLACE INTO stats (ts, a, b) values ('1970-01-01 00:00:03', 3, 6)"


def test_delimited_export_keeps_nulls_and_spaces(spark, tmp_path):
    d = dt.date(1960, 1, 1)
    rows = [(1, d, " Ann", "Lee ", None, None, None), (2, d, "", "Ng", "M", d, "d1")]
    df = spark.createDataFrame(rows, EMPLOYEES)
    staff.write_staff_text(df, str(tmp_path / "tsv"), single_file=True)
    assert len([p for p in (tmp_path / "tsv").iterdir() if p.name.startswith("part-")]) == 1
    back = staff.read_staff_text(spark, str(tmp_path / "tsv"))
    assert sorted(map(tuple, back.collect())) == rows
