"""Run Spark SQL queries against a store snapshot."""

from pyspark.sql import DataFrame

from termhouse.model.table import Table
from termhouse.sources.store import Snapshot

# Teaching load and user activity by enrollment year and weekday.
# A lesson is counted once for each enrollment year that attends it.
LOAD_BY_YEAR_AND_WEEKDAY = """
WITH attended AS (
    SELECT DISTINCT enrollment_year, lesson_key
    FROM bridge_group_lesson JOIN dim_group USING (group_key)
), teaching AS (
    SELECT enrollment_year, day_of_week, count(*) AS lessons,
           sum(bigint(CAST(end_time AS INTERVAL HOUR TO SECOND)
                      - CAST(start_time AS INTERVAL HOUR TO SECOND))) AS teaching_seconds,
           0 AS active_users, 0 AS actions
    FROM attended
    JOIN fact_lessons USING (lesson_key)
    JOIN dim_lesson_time USING (lesson_time_key)
    JOIN dim_date USING (date_key)
    GROUP BY enrollment_year, day_of_week
), user_weekdays AS (
    SELECT user_key, group_key, day_of_week, sum(total_actions) AS actions
    FROM fact_user_actions JOIN dim_date USING (date_key)
    GROUP BY user_key, group_key, day_of_week
), activity AS (
    SELECT enrollment_year, day_of_week, 0, 0, count(*), sum(actions)
    FROM user_weekdays LEFT JOIN dim_group USING (group_key)
    GROUP BY enrollment_year, day_of_week
)
SELECT enrollment_year, day_of_week, sum(lessons) AS lessons,
       sum(teaching_seconds) AS teaching_seconds, sum(active_users) AS active_users,
       sum(actions) AS actions
FROM (FROM teaching UNION ALL FROM activity)
GROUP BY enrollment_year, day_of_week
"""


def register_views(snapshot: Snapshot) -> list[str]:
    """Register each table in the snapshot as a temporary view and return the view names.

    Views are named after their tables, with reports named ``reports_<name>``. Commits made after
    the snapshot are not visible.
    """
    views = {name.replace("/", "_"): Table(name) for name in snapshot.table_names()}
    for name, table in views.items():
        snapshot.read(table).createOrReplaceTempView(name)
    return sorted(views)


def run_sql(snapshot: Snapshot, query: str) -> DataFrame:
    """Run a SQL query against the snapshot's tables."""
    register_views(snapshot)
    return snapshot.spark.sql(query)
