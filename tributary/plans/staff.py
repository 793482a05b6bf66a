"""Staff-directory jobs over ``employees`` and ``departments``: department
lookups by three join strategies, counts, previews and delimited exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import relational as J
from tributary.session import scratch_path
from tributary.sources import files
from tributary.sources.parquet import EMPLOYEES, read_table



def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


def employee_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staff row with its department name, 'Not Found' when the code is unknown."""
    joined = J.lookup_join(_employees(spark, data_dir), _departments(spark, data_dir), "dept_no", "dept_name")
    return joined.select("emp_no", "first_name", "gender", "dept_name")


def employee_dedup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (department, employee) with the department name, '' when unknown."""
    joined = J.dedup_join(_employees(spark, data_dir), _departments(spark, data_dir), "dept_no", "emp_no",
                          ["first_name", "gender"], "dept_name")
    return joined.select("dept_no", "emp_no", "first_name", "gender", "dept_name")


def employee_merge_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows paired with every department row of the same code, by sort-merge join."""
    joined = J.merge_join(_employees(spark, data_dir), _departments(spark, data_dir), "dept_no")
    return joined.select("emp_no", "first_name", "gender", "dept_no", "dept_name")


def birth_date_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten birth dates shared by the most staff rows, ranked."""
    return J.top_groups(_employees(spark, data_dir), "birth_date", 10)


def employee_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rows with a department code, and distinct employee numbers."""
    return _employees(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("dept_no").alias("with_dept"),
        F.count_distinct("emp_no").alias("employees"))


def employee_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten staff rows by employee number, then department code."""
    staff = _employees(spark, data_dir)
    head = J.first_rows(staff, 10, [F.col("emp_no").asc(), F.col("dept_no").asc_nulls_first()])
    return head.select(F.col("position").cast("int"), *staff.columns)


def write_staff_text(staff: DataFrame, path: str, single_file: bool = False) -> None:
    """Tab-separated lines of the seven columns, a null as nothing and an empty string as two quotes."""
    files.write_delimited(staff, path, "\t", single_file)


def read_staff_text(spark: SparkSession, path: str) -> DataFrame:
    """Staff rows from tab-separated files written by :func:`write_staff_text`."""
    return files.read_delimited(spark, path, EMPLOYEES, "\t")


def employees_delimited_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff file as tab-separated text, read back."""
    staff = _employees(spark, data_dir)
    path = scratch_path(spark, "employees-tsv")
    write_staff_text(staff, path)
    return read_staff_text(spark, path)


# Reference SQL (DuckDB) for the staff jobs.
EMPLOYEE_LOOKUP_JOIN_SQL = """
SELECT e.emp_no, e.first_name, e.gender, coalesce(d.dept_name, 'Not Found') AS dept_name
FROM employees e LEFT JOIN (SELECT dept_no, max(dept_name COLLATE "C") AS dept_name FROM departments GROUP BY dept_no) d
ON e.dept_no = d.dept_no"""

EMPLOYEE_DEDUP_JOIN_SQL = """
SELECT e.dept_no, e.emp_no, e.first_name, e.gender, coalesce(d.dept_name, '') AS dept_name
FROM (SELECT DISTINCT ON (dept_no, emp_no) dept_no, emp_no, first_name, gender FROM employees) e
LEFT JOIN (SELECT dept_no, max(dept_name COLLATE "C") AS dept_name FROM departments GROUP BY dept_no) d
ON e.dept_no = d.dept_no"""

EMPLOYEE_MERGE_JOIN_SQL = """
SELECT e.emp_no, e.first_name, e.gender, d.dept_no, d.dept_name
FROM employees e JOIN departments d ON e.dept_no = d.dept_no"""

BIRTH_DATE_TOP10_SQL = """
SELECT row_number() OVER (ORDER BY count(birth_date) DESC, birth_date ASC)::INTEGER AS rank, birth_date,
       count(birth_date) AS count
FROM employees WHERE birth_date IS NOT NULL GROUP BY birth_date ORDER BY rank LIMIT 10"""

EMPLOYEE_ROW_COUNTS_SQL = """
SELECT count(*) AS rows, count(dept_no) AS with_dept, count(DISTINCT emp_no) AS employees FROM employees"""

EMPLOYEE_FIRST_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY emp_no ASC, dept_no ASC NULLS FIRST)::INTEGER AS position, *
FROM employees ORDER BY position LIMIT 10"""

EMPLOYEES_BAG_SQL = "SELECT * FROM employees"
