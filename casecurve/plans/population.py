"""Aggregate census rows into county, state and metro area populations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import CENSUS_KEY, AREA_RULE_COLUMNS
from casecurve.operators.matching import join_on_substring
from casecurve.operators.ranking import add_row_numbers
from casecurve.sources.tables import Tables


@dataclass(frozen=True)
class CountyRule:
    """A rule mapping census names in ``state`` to the county ``admin2`` if the lowercased name contains ``fragment``."""

    state: str
    fragment: str
    admin2: str


# The Washington metro area (District, Maryland, Virginia), which the main job publishes.
# "fairfax" also matches Fairfax city, whose population is included even though its cases are reported separately.
METRO_AREA = "dmv"
METRO_COUNTIES = (
    CountyRule("Virginia", "fairfax", "Fairfax"),
    CountyRule("Virginia", "loudoun", "Loudoun"),
    CountyRule("Virginia", "alexandria", "Alexandria"),
    CountyRule("Virginia", "arlington", "Arlington"),
    CountyRule("District of Columbia", "district", "District of Columbia"),
    CountyRule("Maryland", "montgomery", "Montgomery"),
)


def aggregate_census_by_name(census: DataFrame) -> DataFrame:
    """Return one row per census name, with its total ``population`` and its ``census_rows`` count.

    All rows for a name are summed, including duplicates and mixed summary levels; ``audit_census`` flags those.
    """
    return census.groupBy(*CENSUS_KEY).agg(
        F.sum("popestimate2019").alias("population"), F.count("*").alias("census_rows")
    )


def join_labels(census_names: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``admin2`` label used in reports to each census name. Unlabelled names are dropped."""
    return census_names.join(
        labels.select(*CENSUS_KEY, "admin2").distinct(), list(CENSUS_KEY)
    )


def aggregate_census_by_label(census: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per labelled county. A city that shares its county's label is included in the county's totals."""
    return (
        join_labels(aggregate_census_by_name(census), labels)
        .groupBy("stname", "admin2")
        .agg(
            F.sum("population").alias("population"),
            F.sum("census_rows").alias("census_rows"),
            F.count("*").alias("census_names"),
        )
    )


def find_unlabelled_names(census: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the census names with no label, which ``aggregate_census_by_label`` drops."""
    return aggregate_census_by_name(census).join(
        labels.select(*CENSUS_KEY).distinct(), list(CENSUS_KEY), "left_anti"
    )


def compute_county_populations(census: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``province_state``, ``admin2`` and ``population`` for each labelled county."""
    return _sum_population_by(
        join_labels(aggregate_census_by_name(census), labels), "admin2"
    )


def compute_state_populations(census: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the total ``population`` of the labelled counties in each ``province_state``."""
    return _sum_population_by(join_labels(aggregate_census_by_name(census), labels))


def compute_populations_for_rules(
    census: DataFrame, county_rules: Sequence[CountyRule] = METRO_COUNTIES
) -> DataFrame:
    """Like ``compute_county_populations``, but for a short list of county rules. The first matching rule applies."""
    lowercase_name = F.lower("ctyname")
    label_exprs = (
        F.when(
            (F.col("stname") == rule.state) & lowercase_name.contains(rule.fragment),
            rule.admin2,
        )
        for rule in county_rules
    )
    matched = census.filter(
        F.col("stname").isin([rule.state for rule in county_rules])
    ).select(
        "stname",
        F.coalesce(*label_exprs).alias("admin2"),
        F.col("popestimate2019").alias("population"),
    )
    return _sum_population_by(matched.filter(F.col("admin2").isNotNull()), "admin2")


def match_rules_to_census(rules: DataFrame, census: DataFrame) -> DataFrame:
    """Join each distinct rule to its matching census names and their ``population``, one row per substring match."""
    census_names = aggregate_census_by_name(census).select(*CENSUS_KEY, "population")
    return join_on_substring(
        census_names,
        F.lower("ctyname"),
        rules.select(*AREA_RULE_COLUMNS).distinct(),
        "fragment",
        ["stname"],
    )


def select_area_census_names(rules: DataFrame, census: DataFrame) -> DataFrame:
    """Return the distinct census names matched by each area's rules, with their ``population``."""
    return (
        match_rules_to_census(rules, census)
        .select("area", *CENSUS_KEY, "population")
        .distinct()
    )


def compute_area_populations(
    rules: DataFrame, census: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute county populations per ``area``, using only the census names matched by that area's rules."""
    return _sum_population_by(
        join_labels(select_area_census_names(rules, census), labels), "admin2", "area"
    )


def filter_positive_population(populations: DataFrame) -> DataFrame:
    """Keep the rows whose ``population`` is positive and therefore safe to use as a denominator."""
    return populations.filter(F.col("population") > 0)


def summarize_names_containing(census: DataFrame, text: str) -> DataFrame:
    """Return the count and total population of census rows whose name contains ``text`` (case-sensitive), as one row."""
    return census.filter(F.col("ctyname").contains(text)).agg(
        F.count("*").alias("census_rows"), F.sum("popestimate2019").alias("population")
    )


def _sum_population_by(df: DataFrame, *keys: str) -> DataFrame:
    state = F.col("stname").alias("province_state")
    return df.groupBy(state, *keys).agg(F.sum("population").alias("population"))


def metro_population(spark: SparkSession, location: str) -> DataFrame:
    """Compute the populations of the six metro counties, which the main job uses as rate denominators."""
    return compute_populations_for_rules(Tables(spark, location).census)


def area_population(spark: SparkSession, location: str) -> DataFrame:
    """List each area's census names with their populations, numbered in name order."""
    tables = Tables(spark, location)
    numbered = add_row_numbers(
        select_area_census_names(tables.rules, tables.census),
        ["area"],
        ["ctyname", "stname"],
        "name_order",
    )
    return numbered.withColumn("name_order", F.col("name_order").cast("int"))


def name_contains_total(
    spark: SparkSession, location: str, text: str = "Fairfax"
) -> DataFrame:
    """Sum the population of all census names containing a substring, such as a county and its city."""
    return summarize_names_containing(Tables(spark, location).census, text)
