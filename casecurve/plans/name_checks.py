"""Data quality checks on the place names used as join keys between reports, census rows and labels.

Joins match on exact names, so a misspelling silently drops a county from the results.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casecurve.columns import CENSUS_KEY, COUNTY_KEY, AREA_RULE_COLUMNS
from casecurve.functions.rates import safe_ratio
from casecurve.operators.joins import join_hot_keys
from casecurve.operators.matching import join_within_two_edits
from casecurve.plans.counts import filter_home_country, filter_not_null
from casecurve.plans.population import compute_county_populations, match_rules_to_census
from casecurve.scratch import materialize
from casecurve.sources.tables import Tables

# Census summary level codes. State-level rows do not need a label.
STATE_LEVEL = 40
COUNTY_LEVEL = 50


def audit_census(census: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the census names that would distort a rate, with a boolean column for each type of issue."""
    name_stats = census.groupBy(*CENSUS_KEY).agg(
        F.count("*").alias("census_rows"),
        F.sum("popestimate2019").alias("population"),
        (F.min("sumlev") != F.max("sumlev")).alias("mixed_levels"),
        F.bool_or(F.col("sumlev") == COUNTY_LEVEL).alias("is_county"),
    )
    flagged = _with_labelled_flag(name_stats, labels).select(
        *CENSUS_KEY,
        "census_rows",
        "population",
        (F.col("census_rows") > 1).alias("several_rows"),
        "mixed_levels",
        (F.zeroifnull("population") <= 0).alias("no_population"),
        (F.col("is_county") & ~F.col("labelled")).alias("unlabelled"),
    )
    return flagged.filter("several_rows OR mixed_levels OR no_population OR unlabelled")


def audit_rules(rules: DataFrame, census: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the number of matched census names and their total population for each distinct rule.

    ``unlabelled_names`` counts the matches that never reach the published table, and ``shared_names`` counts those
    also matched by another rule in the same area.
    """
    matches = match_rules_to_census(rules, census).distinct()
    # Window partitions stay small: a name cannot match more fragments than it has substrings.
    is_shared = F.count("*").over(Window.partitionBy("area", *CENSUS_KEY)) > 1
    # Union in the rules themselves, with null census names, so that rules with no matches still appear.
    rule_matches = _with_labelled_flag(
        matches.withColumn("shared", is_shared), labels
    ).unionByName(rules, allowMissingColumns=True)
    return rule_matches.groupBy(*AREA_RULE_COLUMNS).agg(
        F.count("ctyname").alias("matched_names"),
        F.count_if(~F.col("labelled")).alias("unlabelled_names"),
        F.count_if("shared").alias("shared_names"),
        F.sum("population").alias("population"),
    )


def reconcile_states(census: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare each state's census estimate with the population used as the denominator of its rates.

    A ``coverage`` well below 1 indicates missing or unlabelled counties; above 1 indicates double counting.
    """
    summary_level = F.col("sumlev")
    is_labelled = F.col("labelled")
    conditions = {
        "state_estimate": summary_level == STATE_LEVEL,
        "labelled_population": is_labelled,
        "unlabelled_population": (summary_level == COUNTY_LEVEL) & ~is_labelled,
    }
    name_populations = census.groupBy(*CENSUS_KEY, "sumlev").agg(
        F.sum("popestimate2019").alias("population")
    )
    state_totals = (
        _with_labelled_flag(name_populations, labels)
        .groupBy("stname")
        .agg(
            *(
                F.sum(F.when(condition, F.col("population"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return state_totals.withColumn(
        "coverage", safe_ratio("labelled_population", "state_estimate")
    )


def count_reports_by_county(reports: DataFrame) -> DataFrame:
    """Count the ``report_rows`` of each county across all dates."""
    return (
        filter_not_null(filter_home_country(reports), *COUNTY_KEY)
        .groupBy(*COUNTY_KEY)
        .agg(F.count("*").alias("report_rows"))
    )


def find_unmatched_counties(reports: DataFrame, populations: DataFrame) -> DataFrame:
    """Return the counties that appear only in the reports or only in the census."""
    joined = count_reports_by_county(reports).join(
        populations.withColumn("in_census", F.lit(True)), list(COUNTY_KEY), "full"
    )
    side = F.when(F.col("in_census").isNull(), "reports_only").when(
        F.col("report_rows").isNull(), "census_only"
    )
    return joined.filter(side.isNotNull()).select(
        *COUNTY_KEY,
        side.alias("side"),
        F.zeroifnull("report_rows").alias("report_rows"),
        "population",
    )


def suggest_names(reports: DataFrame, labels: DataFrame) -> DataFrame:
    """For each reported county with no matching label, suggest the closest label in its state within edit distance 2.

    Matching ignores case and leading or trailing spaces. Ties are broken by code point order. The suggestion is null
    if no label is close enough.
    """
    labelled_counties = labels.select(
        F.col("stname").alias("province_state"), "admin2"
    ).distinct()
    unmatched = materialize(
        count_reports_by_county(reports)
        .join(labelled_counties, list(COUNTY_KEY), "left_anti")
        .withColumn("spelling", _normalize_name("admin2"))
    )
    candidates = labelled_counties.groupBy(
        "province_state", _normalize_name("admin2").alias("label_spelling")
    ).agg(F.min("admin2").alias("suggestion"))
    best_matches = (
        join_within_two_edits(
            unmatched, "spelling", candidates, "label_spelling", ["province_state"]
        )
        .join(candidates, ["province_state", "label_spelling"])
        .groupBy("province_state", "spelling")
        .agg(F.min(F.struct("distance", "suggestion")).alias("nearest"))
    )
    return unmatched.join(best_matches, ["province_state", "spelling"], "left").select(
        *COUNTY_KEY, "nearest.suggestion", "nearest.distance", "report_rows"
    )


def _with_labelled_flag(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``labelled`` column indicating whether the row's census name has a label."""
    labelled_keys = (
        labels.select(*CENSUS_KEY).distinct().withColumn("labelled", F.lit(True))
    )
    return join_hot_keys(df, labelled_keys, CENSUS_KEY, "left").fillna(
        {"labelled": False}
    )


def _normalize_name(column: str) -> Column:
    return F.lower(F.trim(column))


def census_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find census names that are duplicated, have no population or have no label."""
    tables = Tables(spark, location)
    return audit_census(tables.census, tables.labels)


def area_rule_audit(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each area rule's matches to find fragments that match nothing, match too broadly or overlap."""
    tables = Tables(spark, location)
    return audit_rules(tables.rules, tables.census, tables.labels)


def state_census_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Compute the share of each state's population estimate covered by its labelled counties."""
    tables = Tables(spark, location)
    return reconcile_states(tables.census, tables.labels)


def unmatched_counties(spark: SparkSession, location: str) -> DataFrame:
    """Find counties dropped by the name join: those with reports but no census rows, and vice versa."""
    tables = Tables(spark, location)
    return find_unmatched_counties(
        tables.reports, compute_county_populations(tables.census, tables.labels)
    )


def county_name_suggestions(spark: SparkSession, location: str) -> DataFrame:
    """Suggest the most likely label for each misspelt county name in the reports."""
    tables = Tables(spark, location)
    return suggest_names(tables.reports, tables.labels)
