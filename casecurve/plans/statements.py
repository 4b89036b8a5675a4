"""The two steps of the main job as Spark SQL statements, for teams that keep their logic in SQL.

Table placeholders use ``{name}`` and named parameters use ``:name``. Parameters are bound as values rather than
interpolated, which prevents SQL injection.
"""

from pyspark.sql import DataFrame, SparkSession

from casecurve.plans.counts import HOME_COUNTRY
from casecurve.scratch import materialize
from casecurve.sources.tables import Tables

# Explode names into substrings of the same lengths as their state's fragments, so "contains" becomes an equi-join.
AREA_POPULATIONS_SQL = """
WITH names AS (
    SELECT stname, ctyname, lower(ctyname) AS folded, sum(popestimate2019) AS population
    FROM {county_population} GROUP BY stname, ctyname
), pieces AS (
    SELECT stname, ctyname, population, substr(folded, start, size) AS fragment
    FROM names JOIN (SELECT DISTINCT stname, length(fragment) AS size FROM {area_rules}) USING (stname)
    LATERAL VIEW explode(sequence(1, greatest(length(folded) - size + 1, 1))) AS start
), taken AS (
    SELECT DISTINCT area, stname, ctyname, population
    FROM pieces JOIN (SELECT DISTINCT area, stname, fragment FROM {area_rules}) USING (stname, fragment)
)
SELECT area, stname AS province_state, admin2, sum(population) AS population
FROM taken JOIN (SELECT DISTINCT stname, ctyname, admin2 FROM {county_labels}) USING (stname, ctyname)
GROUP BY area, stname, admin2
"""

# Pre-aggregate reports before the join. Number rows within each day, so that no task has to sort an entire area.
ORDERED_DAILY_SUMS_SQL = """
WITH dated AS (
    SELECT *, try_cast(concat_ws('-', year, month, day) AS date) AS report_date
    FROM {daily_reports}
    WHERE country_region = :country AND year = lpad(string(:year), 4, '0') AND try_cast(month AS int) > :after_month
        AND concat_ws('-', month, day) RLIKE r'^[0-9][0-9]?-[0-9][0-9]?\\z'
), sums AS (
    SELECT province_state, admin2, report_date,
        sum(confirmed) AS numConfirmed, sum(deaths) AS numDeaths, sum(recovered) AS numRecovered
    FROM dated WHERE year(report_date) = :year
    GROUP BY province_state, admin2, report_date
), area_sums AS (
    SELECT * FROM sums JOIN {area_populations} USING (province_state, admin2)
), days AS (
    SELECT area, report_date, sum(count(*)) OVER (PARTITION BY area ORDER BY report_date) - count(*) AS earlier_rows
    FROM area_sums GROUP BY area, report_date
)
SELECT area,
    int(earlier_rows + row_number() OVER (
        PARTITION BY area, report_date ORDER BY numConfirmed DESC NULLS LAST, province_state, admin2)) AS row_order,
    concat(string(report_date), ' 00:00:00') AS date, numConfirmed, numDeaths, numRecovered, admin2, province_state,
    concat(admin2, ' - ', province_state) AS county, population
FROM area_sums JOIN days USING (area, report_date)
"""


def sql_area_counts(
    spark: SparkSession,
    location: str,
    country: str = HOME_COUNTRY,
    year: int = 2020,
    after_month: int = 3,
) -> DataFrame:
    """Compute each area's daily county sums, with row order and populations, using two parameterized SQL statements."""
    tables = Tables(spark, location)
    populations = materialize(tables.sql(AREA_POPULATIONS_SQL))
    parameters = {"country": country, "year": year, "after_month": after_month}
    return tables.sql(
        ORDERED_DAILY_SUMS_SQL, area_populations=populations, **parameters
    )
