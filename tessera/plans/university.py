"""Loading students, courses and enrollments under the rules that their database declares.

A rejected row can cause others to be rejected: an enrollment needs a student and a course that loaded. The
tables are therefore loaded in that order, each against what was stored before it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators.caching import kept
from tessera.operators.constraints import mark_later_holders
from tessera.sources.tables import read_table

STUDENT_LIMITS = {"first_name": 50, "last_name": 50, "email": 100}
COURSE_LIMITS = {"course_name": 100}
ENROLLMENT_LIMITS = {"grade": 2}


def broken_rule(rules: Mapping[str, Column]) -> Column:
    """The name of the first rule that a row breaks (its condition is true), or NULL."""
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])


def too_long(limits: Mapping[str, int]) -> dict[str, Column]:
    """A rule for each column with a limit, in characters."""
    return {f"{column}_too_long": F.char_length(column) > limit for column, limit in limits.items()}


def judge_students(students: DataFrame) -> DataFrame:
    """Distinct students with the rule they break; of those sharing an email, the lowest id is kept."""
    rows = students.distinct().withColumn("rule", broken_rule(too_long(STUDENT_LIMITS)))
    rows = mark_later_holders(rows, ["email"], "student_id", F.col("rule").isNull(), "_taken")
    return rows.withColumn("rule", F.coalesce("rule", broken_rule({"email_taken": F.col("_taken")}))).drop("_taken")


def judge_courses(courses: DataFrame) -> DataFrame:
    """Distinct courses with the rule they break."""
    return courses.distinct().withColumn("rule", broken_rule(too_long(COURSE_LIMITS)))


def judge_enrollments(enrollments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Distinct enrollments with the rule they break, given the students and courses that loaded.

    Of those that enroll a student in the same course, the lowest id is kept.
    """
    rows, unknown = enrollments.distinct(), {}
    for key, parents in (("student_id", students), ("course_id", courses)):
        known = parents.select(key).where(F.col(key).isNotNull()).distinct().withColumn(f"_has_{key}", F.lit(True))
        rows = rows.join(known, key, "left")
        unknown[f"unknown_{key}"] = F.col(key).isNotNull() & F.col(f"_has_{key}").isNull()
    rows = rows.select(*enrollments.columns, broken_rule(too_long(ENROLLMENT_LIMITS) | unknown).alias("rule"))
    rows = mark_later_holders(rows, ["student_id", "course_id"], "enrollment_id", F.col("rule").isNull(), "_taken")
    return rows.withColumn("rule", F.coalesce("rule", broken_rule({"enrolled_twice": F.col("_taken")}))).drop("_taken")


def load(judged: DataFrame, folder: str, name: str) -> DataFrame:
    """Store the rows that break no rule under ``loaded`` and the others, with their rule, under ``rejected``.

    Returns the loaded rows as stored.
    """
    with kept(judged) as rows:
        rows.where("rule is not null").write.mode("overwrite").parquet(f"{folder}/rejected/{name}")
        return workspace.write_and_reload(rows.where("rule is null").drop("rule"), f"{folder}/loaded/{name}")


def enrollment_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store students, courses and enrollments that keep the database's rules, and set the others aside with the rule they break."""
    folder = out_dir or workspace.run_dir(spark, "enrollment_load")
    students = load(judge_students(read_table(spark, tables_dir, "students")), folder, "students")
    courses = load(judge_courses(read_table(spark, tables_dir, "courses")), folder, "courses")
    enrollments = read_table(spark, tables_dir, "enrollments")
    return load(judge_enrollments(enrollments, students, courses), folder, "enrollments")


LOADED_ENROLLMENTS_SQL = """
WITH fitting AS (
    SELECT DISTINCT * FROM students
    WHERE coalesce(length(first_name), 0) <= 50 AND coalesce(length(last_name), 0) <= 50 AND coalesce(length(email), 0) <= 100
),
loaded_students AS (
    SELECT student_id FROM fitting WHERE email IS NULL
    UNION ALL
    SELECT min(student_id) FROM fitting WHERE email IS NOT NULL GROUP BY email
),
valid AS (
    SELECT DISTINCT * FROM enrollments
    WHERE coalesce(length(grade), 0) <= 2
      AND (student_id IS NULL OR student_id IN (SELECT student_id FROM loaded_students))
      AND (course_id IS NULL OR course_id IN (SELECT course_id FROM courses WHERE coalesce(length(course_name), 0) <= 100))
)
SELECT enrollment_id, student_id, course_id, grade FROM valid v
WHERE student_id IS NULL OR course_id IS NULL OR enrollment_id = (
    SELECT min(enrollment_id) FROM valid w WHERE w.student_id = v.student_id AND w.course_id = v.course_id)
"""
