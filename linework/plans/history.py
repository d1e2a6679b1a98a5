"""Staff and departments over time: who belonged where, when and for what pay.

Files carry the time that their data stands for.  A file that lands late takes its
place by that time, so these histories don't depend on the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.operators.history import as_of_join, split_periods, value_periods
from linework.operators.latest import latest_by
from linework.plans.departments import DEPARTMENT_ORDER
from linework.plans.inputs import DEPARTMENT_RECORDS_SQL, EMPLOYEE_RECORDS_SQL, departments, employees
from linework.plans.staff import RESTATEMENT_ORDER, current_employees, valid_employee_rows
from linework.session import scratch_path

EMPLOYEE_VALUES = ["employee_name", "age", "salary", "department_id"]


def _department_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return departments(spark, data_dir, "drop", (
        "department_id", "department_name", "source_file", "byte_offset", "file_time"))


def staff_periods(rows: DataFrame, value_cols: list[str] | None = None) -> DataFrame:
    """Periods over which an employee's values stay the same, from valid lines."""
    return value_periods(rows, ["employee_id"], "file_time", RESTATEMENT_ORDER[1:],
                         value_cols or EMPLOYEE_VALUES)


def write_staff_history(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write every employee's periods as a Parquet table to a new folder."""
    staff_periods(valid_employee_rows(spark, data_dir)).write.mode("errorifexists").parquet(path)


def staff_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Which values held for each employee from when to when, as a stored table."""
    path = folder or scratch_path(spark, "staff_history")
    write_staff_history(spark, data_dir, path)
    return spark.read.parquet(path)


def staff_lines_with_name_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee line with the name its department had at the line's data time."""
    lines = employees(spark, data_dir, "keep", (
        "department_id", "file_time", "source_file", "byte_offset", "line"))
    named = latest_by(_department_lines(spark, data_dir), ["department_id", "file_time"],
                      DEPARTMENT_ORDER[1:], ["department_name"])
    return as_of_join(lines, named.withColumnRenamed("file_time", "named_at"), "department_id",
                      "file_time", "named_at", ["department_name"]).select(
        "department_id", "department_name", "named_at", "source_file", "byte_offset", "line")


def staff_periods_by_department_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service records: an employee's periods, cut where the department is renamed."""
    names = value_periods(_department_lines(spark, data_dir), ["department_id"], "file_time",
                          DEPARTMENT_ORDER[1:], ["department_name"])
    periods = staff_periods(valid_employee_rows(spark, data_dir))
    return split_periods(periods, names, "department_id", "department_name").select(
        "employee_id", *EMPLOYEE_VALUES, "department_name", "valid_from", "valid_to")


def monthly_department_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count, payroll and movements of each department at every month's end.

    An employee's last line of a month adds them to one department and takes them
    from the one before.  Summed up per department and month, these changes run on
    from month to month, so no table of all employees in all months is needed.
    """
    month = F.trunc("file_time", "month")
    states = latest_by(valid_employee_rows(spark, data_dir).withColumn("month", month),
                       ["employee_id", "month"], RESTATEMENT_ORDER, ["department_id", "salary"])
    in_time = Window.partitionBy("employee_id").orderBy("month")
    moves = states.select(
        "month", "department_id", F.col("salary").cast("long").alias("salary"),
        F.lag("department_id").over(in_time).alias("left"),
        F.lag("salary").over(in_time).cast("long").alias("left_salary"),
    ).withColumn("moved", (~F.col("left").eqNullSafe(F.col("department_id"))).cast("long"))
    changes = moves.select("month", F.expr("""inline(array(
        struct(department_id, 1L AS employees, salary, moved AS arrived, 0L AS departed),
        struct(left AS department_id, -1L AS employees, -left_salary AS salary, 0L AS arrived,
               moved AS departed)))""")).where("employees > 0 OR salary IS NOT NULL")
    sums = changes.groupBy("department_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("employees", "salary", "arrived", "departed")])
    so_far = Window.partitionBy("department_id").orderBy("month")
    last = F.broadcast(sums.agg(F.max("month").alias("last")).withColumn("_one", F.lit(1)))
    running = sums.select(
        "department_id", "month", "arrived", "departed", F.lit(1).alias("_one"),
        F.sum("employees").over(so_far).alias("employees"),
        F.sum("salary").over(so_far).alias("total_salary"),
        F.lead("month").over(so_far).alias("next")).join(last, "_one")
    until = F.coalesce(F.add_months("next", -1), "last")
    months = running.select("*", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH")))
                            .alias("_month"))
    now = F.col("_month") == F.col("month")
    report = months.select(
        F.col("_month").alias("month"), "department_id", "employees", "total_salary",
        *[F.when(now, F.col(c)).otherwise(0).alias(c) for c in ("arrived", "departed")],
    ).where("employees > 0 OR departed > arrived")
    names = latest_by(_department_lines(spark, data_dir).withColumn("named", month),
                      ["department_id", "named"], DEPARTMENT_ORDER, ["department_name"])
    return as_of_join(report, names, "department_id", "month", "named", ["department_name"]).select(
        "month", "department_id", "department_name", "employees", "total_salary", "arrived",
        "departed")


def pay_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each current salary stands in its department, and since when it holds.

    Ranks and medians come from the number of employees at each salary, so no
    department's employees are gathered in one place.
    """
    rows = valid_employee_rows(spark, data_dir)
    current = current_employees(rows).select("employee_id", "department_id", "salary")
    by_pay = Window.partitionBy("department_id").orderBy(F.desc("salary"))
    all_of = Window.partitionBy("department_id")
    steps = current.groupBy("department_id", "salary").agg(F.count(F.lit(1)).alias("n")).select(
        "department_id", "salary", F.sum("n").over(by_pay).alias("down_to"), "n",
        F.sum("n").over(all_of).alias("employees"))

    def at_place(place):
        """The salary at this place of the department, counted from the highest."""
        here = (F.col("down_to") >= place) & (F.col("down_to") - F.col("n") < place)
        return F.max(F.when(here, F.col("salary"))).over(all_of)

    middle = F.expr("(employees + 1) div 2"), F.expr("employees div 2 + 1")
    ranked = steps.select(
        "department_id", "salary", "employees",
        (F.col("down_to") - F.col("n") + 1).alias("salary_rank"),
        ((at_place(middle[0]).cast("double") + at_place(middle[1])) / 2).alias("median_salary"))
    paid = Window.partitionBy("employee_id").orderBy("valid_from")
    since = staff_periods(rows, ["salary"]).select(
        "employee_id", F.col("valid_from").alias("salary_since"), "valid_to",
        F.lag("salary").over(paid).alias("previous_salary")).where("valid_to IS NULL")
    return current.join(ranked, ["department_id", "salary"]).join(since, "employee_id").select(
        "employee_id", "department_id", "salary", "employees", "salary_rank", "median_salary",
        F.try_divide(F.col("salary"), F.col("median_salary")).alias("ratio"),
        "salary_since", "previous_salary")


# --- DuckDB statements of the same results --------------------------------

STAFF_HISTORY_SQL = f"""
WITH stated AS (
  SELECT employee_id, file_time, struct_pack(employee_name, age, salary, department_id) AS v
  FROM ({EMPLOYEE_RECORDS_SQL}) WHERE is_valid
  QUALIFY row_number() OVER (PARTITION BY employee_id, file_time
                             ORDER BY landed_at DESC, source_file DESC, byte_offset DESC) = 1),
changes AS (
  SELECT * FROM stated
  QUALIFY lag(v) OVER (PARTITION BY employee_id ORDER BY file_time) IS DISTINCT FROM v)
SELECT employee_id, v.employee_name, v.age, v.salary, v.department_id, file_time AS valid_from,
       lead(file_time) OVER (PARTITION BY employee_id ORDER BY file_time) AS valid_to
FROM changes
"""

STAFF_LINES_WITH_NAME_THEN_SQL = f"""
SELECT s.department_id, d.department_name, d.file_time AS named_at, s.source_file, s.byte_offset,
       s.line
FROM ({EMPLOYEE_RECORDS_SQL}) s LEFT JOIN ({DEPARTMENT_RECORDS_SQL}) d
  ON d.is_valid AND d.department_id = s.department_id AND d.file_time <= s.file_time
QUALIFY row_number() OVER (PARTITION BY s.source_file, s.byte_offset
  ORDER BY d.file_time DESC NULLS LAST, d.byte_offset DESC, d.source_file DESC) = 1
"""

# Every start of a period or of a name is a possible cut; equal neighbours merge.
STAFF_PERIODS_BY_DEPARTMENT_NAME_SQL = f"""
WITH h AS ({STAFF_HISTORY_SQL}),
d AS (SELECT * FROM ({DEPARTMENT_RECORDS_SQL}) WHERE is_valid),
cuts AS (
  SELECT h.*, valid_from AS cut FROM h
  UNION
  SELECT h.*, d.file_time FROM h JOIN d ON d.department_id = h.department_id
    AND d.file_time > valid_from AND (valid_to IS NULL OR d.file_time < valid_to)),
named AS (
  SELECT cuts.employee_id, cuts.cut, struct_pack(employee_name, age, salary,
         department_id := cuts.department_id, department_name) AS v
  FROM cuts LEFT JOIN d ON d.department_id = cuts.department_id AND d.file_time <= cuts.cut
  QUALIFY row_number() OVER (PARTITION BY cuts.employee_id, cuts.cut
    ORDER BY d.file_time DESC NULLS LAST, d.byte_offset DESC, d.source_file DESC) = 1),
changes AS (SELECT * FROM named
            QUALIFY lag(v) OVER (PARTITION BY employee_id ORDER BY cut) IS DISTINCT FROM v)
SELECT employee_id, v.employee_name, v.age, v.salary, v.department_id, v.department_name,
       cut AS valid_from, lead(cut) OVER (PARTITION BY employee_id ORDER BY cut) AS valid_to
FROM changes
"""

# States the report directly, from a table of all employees in all months.
MONTHLY_DEPARTMENT_REPORT_SQL = f"""
WITH e AS (SELECT * FROM ({EMPLOYEE_RECORDS_SQL}) WHERE is_valid),
d AS (SELECT * FROM ({DEPARTMENT_RECORDS_SQL}) WHERE is_valid),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(file_time)),
             date_trunc('month', max(file_time)), INTERVAL 1 MONTH)) AS DATE) AS month FROM e),
states AS (
  SELECT month, employee_id, department_id, salary
  FROM months JOIN e ON e.file_time < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, employee_id
    ORDER BY file_time DESC, landed_at DESC, source_file DESC, byte_offset DESC) = 1),
both_ends AS (
  SELECT month, department_id, employee_id, salary, true AS now, false AS before FROM states
  UNION ALL
  SELECT CAST(month + INTERVAL 1 MONTH AS DATE), department_id, employee_id, NULL, false, true
  FROM states),
people AS (SELECT month, department_id, employee_id, max(salary) AS salary, bool_or(now) AS now,
                  bool_or(before) AS before FROM both_ends GROUP BY ALL),
report AS (SELECT month, department_id, count(*) FILTER (now) AS employees,
                  CAST(coalesce(sum(salary) FILTER (now), 0) AS BIGINT) AS total_salary,
                  count(*) FILTER (now AND NOT before) AS arrived,
                  count(*) FILTER (before AND NOT now) AS departed
           FROM people WHERE month IN (SELECT month FROM months) GROUP BY month, department_id)
SELECT month, r.department_id, department_name, employees, total_salary, arrived, departed
FROM report r LEFT JOIN d ON d.department_id = r.department_id
  AND d.file_time < month + INTERVAL 1 MONTH
QUALIFY row_number() OVER (PARTITION BY month, r.department_id
  ORDER BY d.file_time DESC NULLS LAST, d.byte_offset DESC, d.source_file DESC) = 1
"""

PAY_REVIEW_SQL = f"""
WITH h AS ({STAFF_HISTORY_SQL}),
c AS (SELECT * FROM h WHERE valid_to IS NULL),
raises AS (
  SELECT employee_id, salary, valid_from,
         lag(salary) OVER (PARTITION BY employee_id ORDER BY valid_from) AS previous_salary
  FROM h QUALIFY previous_salary IS DISTINCT FROM salary),
last_raise AS (SELECT * FROM raises QUALIFY row_number() OVER (
  PARTITION BY employee_id ORDER BY valid_from DESC) = 1),
medians AS (SELECT department_id, count(*) AS employees,
                   CAST(quantile_cont(CAST(salary AS DOUBLE), 0.5) AS DOUBLE) AS median_salary
            FROM c GROUP BY department_id)
SELECT c.employee_id, c.department_id, c.salary, employees,
       rank() OVER (PARTITION BY c.department_id ORDER BY c.salary DESC) AS salary_rank,
       median_salary, CASE WHEN median_salary != 0 THEN c.salary / median_salary END AS ratio,
       l.valid_from AS salary_since, l.previous_salary
FROM c JOIN medians m ON m.department_id = c.department_id
       JOIN last_raise l ON l.employee_id = c.employee_id
"""
