"""People table reports and file-format jobs: CSV, JSON and Parquet copies, partitioned and sorted
layouts, appends, named views and whole-file previews.

Every write is a parallel write of part files (no single-file output), every read uses the declared
schema, and the layout jobs read back through partition pruning (one sub-folder) or Parquet min/max
statistics (files sorted by age).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators import aggregates
from tessera.sources import files, layout
from tessera.sources.schemas import PEOPLE
from tessera.sources.tables import read_table

PEOPLE_COLUMNS = ["id", "first_name", "last_name", "age", "city"]
FORMATS = ("csv", "json", "parquet")


# --------------------------------------------------------------------------------------------
# Transforms
# --------------------------------------------------------------------------------------------


def city_age_stats(people: DataFrame) -> DataFrame:
    """Head count and mean / min / max age per city (NULL city one group), largest first."""
    return (
        people.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.avg("age").alias("avg_age"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
        )
        .orderBy(F.col("total").desc())
    )


def largest_cities(people: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with most people; ties at the cut go to the smaller name, NULL last."""
    counts = people.groupBy("city").count()
    return aggregates.top_k(counts, [F.col("count").desc(), F.col("city").asc_nulls_last()], k)


def age_doubled(people: DataFrame, older_than: int = 26) -> DataFrame:
    """People older than ``older_than`` with their age and double their age."""
    return people.filter(F.col("age") > older_than).select(
        "id", "first_name", "age", (F.col("age") * 2).alias("age_doubled")
    )


def young_adults(people: DataFrame, low: int = 18, high: int = 25) -> DataFrame:
    """People aged ``low``-``high`` inclusive (NULL age fails)."""
    return people.filter(F.col("age").between(low, high))


def largest_city(people: DataFrame) -> str | None:
    """Name of the city with most people (ties: smaller name). One row reaches the driver."""
    row = (
        people.filter(F.col("city").isNotNull())
        .groupBy("city")
        .count()
        .orderBy(F.col("count").desc(), F.col("city"))
        .first()
    )
    return None if row is None else row["city"]


def store_formats(people: DataFrame, out_dir: str) -> dict[str, str]:
    """Store the table as CSV (with header), JSON lines and Parquet; returns the folder per format."""
    paths = {fmt: f"{out_dir}/{fmt}" for fmt in FORMATS}
    files.write_csv(people, paths["csv"])
    files.write_json_lines(people, paths["json"])
    files.write_parquet(people, paths["parquet"])
    return paths


def read_formats(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Read each stored copy back under the declared schema."""
    return {
        "csv": files.read_csv(spark, paths["csv"], PEOPLE),
        "json": files.read_json(spark, paths["json"], PEOPLE),
        "parquet": files.read_parquet(spark, paths["parquet"], PEOPLE),
    }


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --------------------------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------------------------


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people")


def people_city_age_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count and mean, minimum and maximum age per city, largest city first."""
    return city_age_stats(_people(spark, tables_dir))


def people_largest_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five cities with the most people."""
    return largest_cities(_people(spark, tables_dir))


def people_age_doubled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For people older than 26, their age and double their age."""
    return age_doubled(_people(spark, tables_dir))


def older_than_by_sql(people: DataFrame, older_than: int = 28) -> DataFrame:
    """Register ``people`` as a named view and select id, first name and age of those older than
    ``older_than`` with SQL text (the plan is the same as the DataFrame form)."""
    view = f"people_{uuid.uuid4().hex[:8]}"
    people.createOrReplaceTempView(view)
    return people.sparkSession.sql(f"SELECT id, first_name, age FROM {view} WHERE age > {int(older_than)}")


def people_sql_view(spark: SparkSession, tables_dir: str, older_than: int = 28) -> DataFrame:
    """People registered as a named view and filtered by SQL text."""
    return older_than_by_sql(_people(spark, tables_dir), older_than)


def people_young_adults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People aged 18-25 counted from each of the CSV, JSON and Parquet copies."""
    paths = store_formats(_people(spark, tables_dir), workspace.run_dir(spark, "people_formats"))
    counts = [
        young_adults(df).agg(F.lit(fmt).alias("format"), F.count(F.lit(1)).alias("young_adults"))
        for fmt, df in read_formats(spark, paths).items()
    ]
    return _stack(counts)


def people_format_conversion(spark: SparkSession, tables_dir: str, city: str | None = None) -> DataFrame:
    """Per stored format: rows read back, and rows of one city (default: the largest)."""
    people = _people(spark, tables_dir)
    city = city if city is not None else largest_city(people)
    paths = store_formats(people, workspace.run_dir(spark, "people_formats"))
    counts = [
        df.agg(
            F.lit(fmt).alias("format"),
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("city") == F.lit(city)).alias("city_rows"),
        )
        for fmt, df in read_formats(spark, paths).items()
    ]
    return _stack(counts)


def people_surname_export(spark: SparkSession, tables_dir: str, prefix: str = "S") -> DataFrame:
    """Write people whose last name starts with ``prefix`` (case-sensitive) to Parquet; raises if the
    stored count differs from the match count."""
    out_dir = workspace.run_dir(spark, "people_surname")
    matches = _people(spark, tables_dir).filter(F.col("last_name").startswith(prefix))
    files.write_parquet(matches, out_dir)
    stored = files.read_parquet(spark, out_dir, PEOPLE)
    expected, found = matches.count(), stored.count()
    if expected != found:
        raise AssertionError(f"stored {found} rows, expected {expected}")
    return stored


def people_city_export(spark: SparkSession, tables_dir: str, city: str | None = None) -> DataFrame:
    """Write people with one sub-folder per city (NULL has its own) and read one city back."""
    out_dir = workspace.run_dir(spark, "people_by_city")
    people = _people(spark, tables_dir)
    city = city if city is not None else largest_city(people)
    layout.write_by_text(people, out_dir, "city")
    return layout.read_by_text(spark, out_dir, "city", city, PEOPLE)


def people_sorted_age_export(spark: SparkSession, tables_dir: str, older_than: int = 22) -> DataFrame:
    """Store people sorted by age across files, then read those older than ``older_than``."""
    out_dir = workspace.run_dir(spark, "people_by_age")
    layout.write_sorted(_people(spark, tables_dir), out_dir, "age", tiebreak=["id"])
    return files.read_parquet(spark, out_dir, PEOPLE).filter(F.col("age") > older_than)


def people_age_filter_layouts(
    spark: SparkSession, tables_dir: str, older_than: int = 22, file_count: int = 8
) -> DataFrame:
    """How sorting narrows the age range of each data file: people stored twice in the same number of files,
    in no order (``unsorted``) and by age (``sorted``). Per layout and file: ``rows``, lowest and highest age,
    and the rows older than ``older_than``."""
    out_dir = workspace.run_dir(spark, "people_layouts")
    people = _people(spark, tables_dir)
    layout.write_compacted(people, f"{out_dir}/unsorted", file_count)
    layout.write_sorted(people, f"{out_dir}/sorted", "age", tiebreak=["id"], files=file_count)

    def by_file(name: str) -> DataFrame:
        stored = files.read_parquet(spark, f"{out_dir}/{name}", PEOPLE)
        return stored.groupBy(F.lit(name).alias("layout"), F.col("_metadata.file_path").alias("file_path")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            F.count_if(F.col("age") > older_than).alias("older_rows"),
        )

    return by_file("unsorted").unionByName(by_file("sorted"))


def people_append_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append odd-id then even-id people, as new files each time, to a CSV and a JSON dataset;
    read both back whole."""
    out_dir = workspace.run_dir(spark, "people_appends")
    people = _people(spark, tables_dir)
    even = F.coalesce(F.col("id") % 2 == 0, F.lit(False))  # the remainder of a negative odd id is -1
    batches = [people.filter(~even), people.filter(even)]
    for batch in batches:
        files.write_csv(batch, f"{out_dir}/csv", mode="append")
        files.write_json_lines(batch, f"{out_dir}/json", mode="append")
    csv_back = files.read_csv(spark, f"{out_dir}/csv", PEOPLE).select(F.lit("csv").alias("format"), *PEOPLE_COLUMNS)
    json_back = files.read_json(spark, f"{out_dir}/json", PEOPLE).select(F.lit("json").alias("format"), *PEOPLE_COLUMNS)
    return csv_back.unionByName(json_back)


def people_csv_file_preview(spark: SparkSession, tables_dir: str, chars: int = 100) -> DataFrame:
    """Write people as CSV, then read each file whole: its path, length and first ``chars`` characters."""
    out_dir = workspace.run_dir(spark, "people_csv")
    files.write_csv(_people(spark, tables_dir), out_dir)
    return files.read_whole_files(spark, f"{out_dir}/*.csv", chars)


def people_csv_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export people as CSV and read every field back as text (quotes honoured, missing fields '')."""
    out_dir = workspace.run_dir(spark, "people_csv_text")
    files.write_csv(_people(spark, tables_dir), out_dir)
    return files.read_csv_strings(spark, out_dir)


# --------------------------------------------------------------------------------------------
# Expected results stated as DuckDB SQL over the raw tables; the tests compare each job with its query
# --------------------------------------------------------------------------------------------

CITY_AGE_STATS_SQL = """
SELECT city, count(*) AS total, avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age
FROM people GROUP BY city ORDER BY total DESC
"""

LARGEST_CITIES_SQL = """
SELECT city, count(*) AS count FROM people GROUP BY city ORDER BY count DESC, city ASC NULLS LAST LIMIT 5
"""

AGE_DOUBLED_SQL = "SELECT id, first_name, age, age * 2 AS age_doubled FROM people WHERE age > 26"

SQL_VIEW_SQL = "SELECT id, first_name, age FROM people WHERE age > 28"

YOUNG_ADULTS_SQL = """
SELECT f.format, (SELECT count(*) FROM people WHERE age BETWEEN 18 AND 25) AS young_adults
FROM (VALUES ('csv'), ('json'), ('parquet')) f(format)
"""

FORMAT_CONVERSION_SQL = """
WITH largest AS (
    SELECT city FROM people WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1
)
SELECT f.format, (SELECT count(*) FROM people) AS total_rows,
       (SELECT count(*) FROM people WHERE city = (SELECT city FROM largest)) AS city_rows
FROM (VALUES ('csv'), ('json'), ('parquet')) f(format)
"""

SURNAME_EXPORT_SQL = "SELECT * FROM people WHERE starts_with(last_name, 'S')"

CITY_EXPORT_SQL = """
SELECT * FROM people WHERE city = (
    SELECT city FROM people WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1
)
"""

SORTED_AGE_EXPORT_SQL = "SELECT * FROM people WHERE age > 22"

APPEND_BATCHES_SQL = """
SELECT 'csv' AS format, * FROM people UNION ALL SELECT 'json' AS format, * FROM people
"""

CSV_STRINGS_SQL = """
SELECT CAST(id AS VARCHAR) AS id, first_name, last_name, coalesce(CAST(age AS VARCHAR), '') AS age,
       coalesce(city, '') AS city
FROM people
"""
