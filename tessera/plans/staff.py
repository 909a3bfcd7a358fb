"""Staff reports: filters and joins to the department categories, rankings, running salary
statistics, de-duplication and validated ingestion.

Departments are a small dimension, which Spark copies to every executor. Rankings that
keep the top rows per department let Spark cut each department to its top rows before the shuffle.
Running totals per department use the two-level ordered scan, so a department holding most of the
staff never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.sources import files
from tessera.operators import aggregates, joins, scans
from tessera.operators.constraints import unique_violations
from tessera.sources.tables import read_table

EMPLOYEE_COLUMNS = [
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "department",
    "city",
    "salary",
    "hire_date",
    "status",
    "years_experience",
]


# --------------------------------------------------------------------------------------------
# Transforms
# --------------------------------------------------------------------------------------------


def high_earners(employees: DataFrame, departments: DataFrame, department: str = "Engineering", floor: float = 100000.0) -> DataFrame:
    """Active staff of one department earning over ``floor``, with the department category."""
    picked = employees.filter(
        (F.col("status") == "active") & (F.col("department") == department) & (F.col("salary") > floor)
    )
    joined = joins.join_small_side(picked, departments, "department")
    return joined.select("employee_id", "first_name", "last_name", "salary", "category")


def salary_by_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Mean salary and head count of active staff per (category, department), highest mean first."""
    active = employees.filter(F.col("status") == "active")
    joined = joins.join_small_side(active, departments, "department")
    return (
        joined.groupBy("category", "department")
        .agg(F.avg("salary").alias("avg_salary"), F.count(F.lit(1)).alias("employee_count"))
        .orderBy(F.col("avg_salary").desc())
    )


def senior_tech(employees: DataFrame, departments: DataFrame, years: int = 10, category: str = "Tech") -> DataFrame:
    """Staff with at least ``years`` of experience in a department of ``category``."""
    seniors = employees.filter(F.col("years_experience") >= years)
    tech = departments.filter(F.col("category") == category).select("department")
    joined = joins.join_small_side(seniors, tech, "department")
    return joined.select("employee_id", "first_name", "department", "years_experience", "salary")


def running_salary(employees: DataFrame) -> DataFrame:
    """Per department, by ascending salary (NULL first): running total and mean including ties,
    competition rank, dense rank, and a row number that breaks ties by employee id.

    Tied salaries share their running values, so the totals are computed over one row per
    (department, salary) and joined back; the row number is a running count over the rows.
    """
    rows = employees.select("employee_id", "department", "salary")
    values = rows.groupBy("department", "salary").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("salary").alias("_s"),
        F.count("salary").alias("_nn"),
    )
    cumulative = scans.running_scan(
        values,
        keys=["department"],
        order=["salary"],
        measures={
            "_cum_n": (scans.SUM, F.col("_n")),
            "_cum_s": (scans.SUM, F.col("_s")),
            "_cum_nn": (scans.SUM, F.col("_nn")),
            "dense_rank": (scans.COUNT, F.lit(1)),
        },
    )
    per_value = cumulative.select(
        F.col("department").alias("_dept"),
        F.col("salary").alias("_sal"),
        F.col("_cum_s").alias("running_total"),
        F.when(F.col("_cum_nn") > 0, F.col("_cum_s") / F.col("_cum_nn")).alias("running_avg"),
        (F.col("_cum_n") - F.col("_n") + 1).cast("int").alias("rank"),
        F.col("dense_rank").cast("int").alias("dense_rank"),
    )
    numbered = scans.running_scan(
        rows,
        keys=["department"],
        order=["salary", "employee_id"],
        measures={"row_number": (scans.COUNT, F.lit(1))},
    )
    cond = numbered["department"].eqNullSafe(per_value["_dept"]) & numbered["salary"].eqNullSafe(per_value["_sal"])
    return numbered.join(per_value, cond, "inner").select(
        "employee_id",
        "department",
        "salary",
        "running_total",
        "running_avg",
        "rank",
        "dense_rank",
        F.col("row_number").cast("int").alias("row_number"),
    )


def top_salaries(employees: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-paid per department (competition rank, NULL salaries last, ties kept)."""
    ranked = aggregates.top_k_per_group(
        employees.select("department", "employee_id", "salary"),
        ["department"],
        [F.col("salary").desc_nulls_last()],
        k,
    )
    return ranked.select("department", "employee_id", "salary", "rank")


def email_duplicates(employees: DataFrame) -> DataFrame:
    """Non-NULL emails found in more than one row, with row and distinct-employee counts."""
    found = unique_violations(employees, ["email"], "row_count", distinct_of="employee_id")
    return found.withColumnRenamed("distinct_employee_id", "employees")


# --------------------------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------------------------


def _employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees")


def _departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "departments")


def staff_high_earners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active Engineering staff earning over 100000, with their department category."""
    return high_earners(_employees(spark, tables_dir), _departments(spark, tables_dir))


def staff_salary_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary and head count of active staff per category and department."""
    return salary_by_department(_employees(spark, tables_dir), _departments(spark, tables_dir))


def staff_senior_tech(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff with ten or more years of experience in a Tech department."""
    return senior_tech(_employees(spark, tables_dir), _departments(spark, tables_dir))


def staff_running_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running salary total and mean, rank, dense rank and row number within each department."""
    return running_salary(_employees(spark, tables_dir))


def staff_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows kept once (NULLs compare equal); aggregated map-side before the shuffle."""
    return _employees(spark, tables_dir).distinct()


def staff_top_salaries_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-paid employees of each department, ties kept."""
    return top_salaries(_employees(spark, tables_dir))


def staff_email_unique_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email addresses found in more than one row, with row and employee counts."""
    return email_duplicates(_employees(spark, tables_dir))


def staff_lookup_by_id(spark: SparkSession, tables_dir: str, employee_id: int = 572) -> DataFrame:
    """Rows of one employee id; the predicate reaches the Parquet scan."""
    return _employees(spark, tables_dir).filter(F.col("employee_id") == employee_id)


def staff_ingest_validated(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land employees under the declared schema in one pass: rows with a NULL years of experience
    go to ``quarantine``, the rest to ``accepted``; returns the accepted rows."""
    out_dir = out_dir or workspace.run_dir(spark, "staff_ingest")
    rows = _employees(spark, tables_dir).withColumn(
        "_zone", F.when(F.col("years_experience").isNull(), "quarantine").otherwise("accepted")
    )
    rows.write.mode("overwrite").partitionBy("_zone").parquet(out_dir)
    stored = spark.read.schema(rows.schema).parquet(out_dir)
    return stored.filter(F.col("_zone") == "accepted").select(*EMPLOYEE_COLUMNS)


def staff_csv_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export employees as CSV and load them back with column types inferred from the text.

    Inference costs an extra pass over the files; declared schemas are the default elsewhere.
    """
    out_dir = workspace.run_dir(spark, "staff_csv")
    files.write_csv(_employees(spark, tables_dir), out_dir)
    return files.read_csv_inferred(spark, out_dir)


def staff_text_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export employees as CSV and read the files as raw lines: every line equal to the header is
    dropped and the rest are split on commas, with no quote handling (``fields`` array)."""
    out_dir = workspace.run_dir(spark, "staff_lines")
    files.write_csv(_employees(spark, tables_dir), out_dir)
    return files.read_text_split(spark, out_dir, ",", header=",".join(EMPLOYEE_COLUMNS))


# --------------------------------------------------------------------------------------------
# Expected results stated as DuckDB SQL over the raw tables; the tests compare each job with its query
# --------------------------------------------------------------------------------------------

HIGH_EARNERS_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, e.salary, d.category
FROM employees e JOIN departments d ON e.department = d.department
WHERE e.status = 'active' AND e.department = 'Engineering' AND e.salary > 100000
"""

SALARY_BY_DEPARTMENT_SQL = """
SELECT d.category, e.department, avg(e.salary) AS avg_salary, count(*) AS employee_count
FROM employees e JOIN departments d ON e.department = d.department
WHERE e.status = 'active'
GROUP BY d.category, e.department ORDER BY avg_salary DESC
"""

SENIOR_TECH_SQL = """
SELECT e.employee_id, e.first_name, e.department, e.years_experience, e.salary
FROM employees e JOIN departments d ON e.department = d.department
WHERE e.years_experience >= 10 AND d.category = 'Tech'
"""

RUNNING_SALARY_SQL = """
SELECT employee_id, department, salary,
    sum(salary) OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
    avg(salary) OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg,
    CAST(rank() OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST) AS INTEGER) AS rank,
    CAST(dense_rank() OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST) AS INTEGER) AS dense_rank,
    CAST(row_number() OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST, employee_id) AS INTEGER) AS row_number
FROM employees
"""

DEDUP_SQL = "SELECT DISTINCT * FROM employees"

TOP_SALARIES_SQL = """
SELECT department, employee_id, salary, rank FROM (
    SELECT department, employee_id, salary,
           CAST(rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS INTEGER) AS rank
    FROM employees
) WHERE rank <= 3
"""

EMAIL_UNIQUE_SQL = """
SELECT email, count(*) AS row_count, count(DISTINCT employee_id) AS employees
FROM employees WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

LOOKUP_BY_ID_SQL = "SELECT * FROM employees WHERE employee_id = 572"

INGEST_VALIDATED_SQL = "SELECT * FROM employees WHERE years_experience IS NOT NULL"
