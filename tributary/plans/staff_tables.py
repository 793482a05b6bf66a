"""Staff jobs that move data between files, catalog tables and databases:
imports into delimited files, the constrained export, SQL over tables
defined on delimited files, managed and external tables, and appends.

Database-facing jobs take a JDBC ``url``; without one, the source or target
is a Spark catalog table standing for the database table, and the same
steps run on Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import snapshots
from tributary.session import scratch_path
from tributary.sources import catalog, files, jdbc, paths, tables, versions
from tributary.sources.parquet import DEPARTMENTS, EMPLOYEES, read_table

STAFF_KEY = ["emp_no", "dept_no"]
EXPORT_COLUMNS = ["emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date"]
# Constraints of the export target table: allowed genders and maximum name lengths.
GENDERS = ("M", "F")
FIRST_NAME_MAX, LAST_NAME_MAX = 14, 16
SPLIT_TASKS = 4
# Options of catalog tables over comma-delimited staff files.
STAFF_CSV_OPTIONS = {"sep": ","} | files.READ_OPTIONS

IMPORT_QUERY = "SELECT emp_no, birth_date, first_name, last_name, gender, hire_date FROM {table}"

DEPARTMENT_NAMES_STATEMENT = """
SELECT e.emp_no, e.first_name, e.last_name, d.dept_name
FROM {employees} e JOIN {departments} d ON e.dept_no = d.dept_no
"""


def new_database(spark: SparkSession, home: str) -> str:
    """A fresh catalog database stored under ``home``."""
    name = f"tributary_{uuid.uuid4().hex[:12]}"
    catalog.create_database(spark, name, f"{home}/warehouse")
    return name


def _as_database_table(spark: SparkSession, data_dir: str) -> str:
    """Registers the staff table under a name, standing for the database table."""
    view = f"employees_{uuid.uuid4().hex[:8]}"
    read_table(spark, data_dir, "employees").createOrReplaceTempView(view)
    return view


def land_delimited(df: DataFrame, path: str) -> DataFrame:
    """Writes comma-delimited files to a new folder and reads them back with the frame's schema."""
    spark = df.sparkSession
    files.write_delimited(df, path, ",")
    return files.read_delimited(spark, path, df.schema, ",")


def employee_import_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff table imported into comma-delimited files and read back."""
    source = jdbc.import_table(spark, _as_database_table(spark, data_dir))
    return land_delimited(source, scratch_path(spark, "import-table"))


def employee_import_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff projection without department, evaluated at the source, landed as delimited files."""
    sql = IMPORT_QUERY.format(table=_as_database_table(spark, data_dir))
    return land_delimited(jdbc.import_query(spark, sql), scratch_path(spark, "import-query"))


def employee_import_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same import split into parallel ranges of employee number."""
    sql = IMPORT_QUERY.format(table=_as_database_table(spark, data_dir))
    imported = jdbc.import_split(spark, sql, "emp_no", SPLIT_TASKS)
    return land_delimited(imported, scratch_path(spark, "import-split"))


def validate_export(staff: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits projected staff rows into (accepted, one per emp_no) and (rejected, with reason).

    A row breaking a column rule is rejected; an emp_no whose accepted rows
    differ is rejected entirely, since the key allows one row.
    """
    projected = staff.select(*EXPORT_COLUMNS)
    reason = (F.when(F.greatest(*(F.col(c).isNull() for c in EXPORT_COLUMNS)), F.lit("null_value"))
              .when(~F.col("gender").isin(*GENDERS), F.lit("bad_gender"))
              .when(F.char_length("first_name") > FIRST_NAME_MAX, F.lit("first_name_too_long"))
              .when(F.char_length("last_name") > LAST_NAME_MAX, F.lit("last_name_too_long")))
    checked = projected.withColumn("reason", reason)
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    row = F.struct(*EXPORT_COLUMNS)
    per_key = valid.groupBy("emp_no").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    accepted = per_key.filter(F.col("_lo") == F.col("_hi")).select("_lo.*")
    conflicts = per_key.filter(F.col("_lo") != F.col("_hi")).select("emp_no")
    rejected = checked.filter(F.col("reason").isNotNull()).unionByName(
        valid.join(conflicts, "emp_no", "left_semi").withColumn("reason", F.lit("conflicting_rows")))
    return accepted, rejected


def export_employees(spark: SparkSession, staff: DataFrame, home: str, url: str | None = None,
                     table: str = "export_employees") -> DataFrame:
    """Validates, quarantines rejects, and writes the rest keyed by emp_no.

    With ``url`` the target is a database table (upsert through a staging
    table); otherwise a Parquet table under ``home``. Re-running leaves the
    target unchanged.
    """
    accepted, rejected = validate_export(staff)
    rejected.write.mode("overwrite").parquet(f"{home}/quarantine")
    if url is not None:
        jdbc.upsert(accepted, url, table, ["emp_no"])
        return jdbc.import_table(spark, table, url)
    path = f"{home}/{table}"
    kept = tables.upsert(spark, path, accepted, key=["emp_no"], order=EXPORT_COLUMNS[1:],
                         partition_by="emp_block", partition_expr=F.floor(F.col("emp_no") / 1_000_000))
    return kept.select(*EXPORT_COLUMNS)


def employee_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows checked against the export table's constraints, rejects quarantined, the rest stored by key."""
    return export_employees(spark, read_table(spark, data_dir, "employees"), scratch_path(spark, "export"))


def sync_staff(staff: DataFrame, path: str) -> DataFrame:
    """Brings the staff table at ``path`` in step with ``staff`` and returns what had to change: inserts, updates and deletions.

    Only differing rows are sent. The table, created when absent, is replaced as a whole, so readers never see half of the changes.
    """
    spark = staff.sparkSession
    stored = versions.newest(spark, path)
    target = spark.read.schema(EMPLOYEES).parquet(stored) if stored else spark.createDataFrame([], EMPLOYEES)
    changed = snapshots.changes(target, staff, STAFF_KEY).checkpoint()
    if not stored or not changed.isEmpty():
        versions.write_next(spark, path, snapshots.apply_changes(target, changed, STAFF_KEY))
    return changed


def department_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the departments twice to a table created by the first append."""
    database = new_database(spark, scratch_path(spark, "department-append"))
    table = f"{database}.departments"
    departments = read_table(spark, data_dir, "departments")
    for _ in range(2):
        catalog.append_rows(departments, table)
    return spark.table(table)


def department_names_sql(spark: SparkSession, employees_path: str, departments_path: str,
                         home: str) -> DataFrame:
    """Inner join, in SQL, of staff and departments over tables defined on comma-delimited files."""
    database = new_database(spark, home)
    catalog.external_table(spark, f"{database}.employees", EMPLOYEES, employees_path, options=STAFF_CSV_OPTIONS)
    catalog.external_table(spark, f"{database}.departments", DEPARTMENTS, departments_path,
                           options=STAFF_CSV_OPTIONS)
    return spark.sql(DEPARTMENT_NAMES_STATEMENT.format(employees=f"{database}.employees",
                                                       departments=f"{database}.departments"))


def external_staff_table(spark: SparkSession, folder: str, home: str) -> DataFrame:
    """Defines an external table over the staff files, drops it, defines it again, reads it.

    Dropping an external table keeps its files, so the second definition
    returns the same rows; the rows are returned from that second table.
    """
    database = new_database(spark, home)
    table = f"{database}.employees"
    catalog.external_table(spark, table, EMPLOYEES, folder, options=STAFF_CSV_OPTIONS)
    catalog.drop_table(spark, table)
    if not paths.list_files(spark, folder):
        raise RuntimeError(f"dropping external table {table} removed its files")
    catalog.external_table(spark, table, EMPLOYEES, folder, options=STAFF_CSV_OPTIONS)
    return spark.table(table)


def managed_staff_table(spark: SparkSession, csv_folder: str, home: str) -> DataFrame:
    """Creates a managed table, loads it from the files by overwrite twice, keeps a copy
    of its content, then drops it together with its files."""
    database = new_database(spark, home)
    table = f"{database}.employees"
    catalog.managed_table(spark, table, EMPLOYEES, "csv", STAFF_CSV_OPTIONS)
    for _ in range(2):
        catalog.load_overwrite(files.read_delimited(spark, csv_folder, EMPLOYEES, ","), table)
    location = catalog.table_location(spark, table)
    snapshot = f"{home}/content"
    spark.table(table).write.parquet(snapshot)
    catalog.drop_table(spark, table)
    if paths.exists(spark, location) and paths.list_files(spark, location):
        raise RuntimeError(f"dropping managed table {table} left files in {location}")
    return spark.read.parquet(snapshot)


# Reference SQL (DuckDB) for the staff table jobs.
EMPLOYEE_IMPORT_TABLE_SQL = "SELECT * FROM employees"
EMPLOYEE_IMPORT_QUERY_SQL = "SELECT emp_no, birth_date, first_name, last_name, gender, hire_date FROM employees"

EMPLOYEE_EXPORT_SQL = """
WITH v AS (
  SELECT emp_no, birth_date, first_name, last_name, gender, hire_date FROM employees
  WHERE emp_no IS NOT NULL AND birth_date IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND gender IN ('M', 'F') AND hire_date IS NOT NULL AND length(first_name) <= 14 AND length(last_name) <= 16
)
SELECT DISTINCT * FROM v WHERE emp_no IN (
  SELECT emp_no FROM (SELECT DISTINCT * FROM v) GROUP BY emp_no HAVING count(*) = 1)"""

DEPARTMENT_APPEND_SQL = "SELECT * FROM departments UNION ALL SELECT * FROM departments"
