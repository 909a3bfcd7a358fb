"""Loading under declared rules, on rows made up to break each of them."""

from __future__ import annotations

from tessera.plans import university
from tessera.sources.schemas import COURSES, ENROLLMENTS, STUDENTS
from tessera.workspace import run_dir


def write(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_rejected_rows_cause_rejections_in_the_next_table(spark):
    tables, out = run_dir(spark, "feeds"), run_dir(spark, "loaded-feeds")
    students = [
        (1, "Ana", "Ruiz", "a@x.org", 2020), (1, "Ana", "Ruiz", "a@x.org", 2020),  # an exact copy
        (2, "Ann", "Ruis", "a@x.org", 2021), (3, "ä" * 50, None, None, None), (4, "b" * 51, "Z", "A@x.org", 2020),
        (5, "Bo", "Z", "A@x.org", 2020), (6, "", "Z", None, 2020), (7, "C", "Z", "c" * 101, 2020), (8, "b" * 51, "Z", "d@x.org", 2019), (9, "D", "Z", "d@x.org", 2019),
    ]
    courses = [(1, "Logic", 3), (2, "c" * 101, 3), (3, None, None), (4, "Logic", 2)]
    enrollments = [
        (1, 1, 1, "A"), (2, 1, 1, "B"), (2, 1, 1, "B"), (3, 2, 1, "A"), (4, 1, 2, "A"), (5, None, 1, "A"), (6, None, 1, None), (7, 5, None, "A+"),
        (8, 5, 3, "INC"), (9, 5, 3, "C "), (10, 77, 1, None), (11, 5, 3, "A"), (12, 4, 1, "A"), (13, 9, 4, ""),
    ]
    for rows, schema, name in ((students, STUDENTS, "students"), (courses, COURSES, "courses"), (enrollments, ENROLLMENTS, "enrollments")):
        write(spark, rows, schema, tables, name)

    loaded = university.enrollment_load(spark, tables, out)
    assert loaded.columns == ENROLLMENTS.fieldNames()
    assert sorted(r[0] for r in loaded.collect()) == [1, 5, 6, 7, 9, 13]
    rejected = {name: {r[0]: r["rule"] for r in spark.read.parquet(f"{out}/rejected/{name}").collect()} for name in ("students", "courses", "enrollments")}
    assert rejected["students"] == {2: "email_taken", 4: "first_name_too_long", 7: "email_too_long", 8: "first_name_too_long"}
    assert rejected["courses"] == {2: "course_name_too_long"}
    assert rejected["enrollments"] == {
        2: "enrolled_twice", 3: "unknown_student_id", 4: "unknown_course_id", 8: "grade_too_long", 10: "unknown_student_id", 11: "enrolled_twice", 12: "unknown_student_id",
    }
    for name, rows in (("students", students), ("courses", courses), ("enrollments", enrollments)):
        stored = spark.read.parquet(f"{out}/loaded/{name}").collect()
        assert len(stored) + len(rejected[name]) == len(set(rows))


def test_every_distinct_row_is_loaded_or_rejected(spark, odd_dir):
    out = run_dir(spark, "odd-load")
    university.enrollment_load(spark, odd_dir, out)
    for name in ("students", "courses", "enrollments"):
        parts = [spark.read.parquet(f"{out}/{part}/{name}") for part in ("loaded", "rejected")]
        assert parts[1].where("rule is null").count() == 0
        both = parts[0].unionByName(parts[1].drop("rule"))
        given = spark.read.parquet(f"{odd_dir}/{name}.parquet").distinct()
        assert both.count() == given.count() and both.exceptAll(given).count() == 0
