"""Graph analyses of the relationships between counties: shared borders and merges."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import COUNTY_KEY, COUNTY_DAY_KEY
from casecurve.functions.rates import per_million, reaches_rate
from casecurve.operators.day_blocks import BLOCK_DAY_OFFSETS, pack_days
from casecurve.operators.graphs import (
    connected_components,
    compute_hop_distances,
    resolve_chains,
    to_undirected,
)
from casecurve.operators.joins import Lookup, join_dimension, salted_join
from casecurve.plans.counts import filter_county_reports, compute_non_null_county_totals
from casecurve.plans.metrics import compute_county_changes
from casecurve.plans.population import (
    compute_county_populations,
    filter_positive_population,
)
from casecurve.plans.rollups import aggregate_monthly_cases
from casecurve.scratch import materialize
from casecurve.sources.tables import Tables

# Minimum monthly new cases per million for a county to be a hotspot (1% of its population).
HOT_RATE = 10_000

# An outbreak counts as early if it reached OUTBREAK_CASES cases before EARLY_BEFORE.
OUTBREAK_CASES = 1_000
EARLY_BEFORE = date(2020, 5, 1)


def build_border_edges(borders: DataFrame) -> DataFrame:
    """Convert borders to directed edges: ``node`` and ``neighbor`` structs of ``province_state`` and ``admin2``."""
    return borders.select(
        _county_struct("stname", "admin2").alias("node"),
        _county_struct("neighbor_stname", "neighbor_admin2").alias("neighbor"),
    )


def compare_with_neighbors(
    reports: DataFrame, populations: DataFrame, borders: DataFrame
) -> DataFrame:
    """Compute each county's daily rate and the pooled rate of the neighboring counties that reported that day.

    Totals are packed into day blocks and joined to the border edges plus self-loops, so a single aggregation
    produces both rates.
    """
    population_lookup = Lookup.store(
        filter_positive_population(populations).select(
            _county_struct().alias("neighbor"), "population"
        )
    )
    edges = to_undirected(build_border_edges(borders)).union(
        population_lookup.rows.select("neighbor", "neighbor")
    )
    edges_with_population = population_lookup.join(
        edges, ["neighbor"], "inner", spread_by=["node"]
    ).select(
        "neighbor.*",
        "population",
        "node",
        (F.col("node") == F.col("neighbor")).alias("own"),
    )
    is_self_loop = F.col("own")
    population = F.col("population")

    def aggregate_day(day_offset: int) -> Column:
        total = F.col("confirmed")[day_offset]
        is_reporting_neighbor = ~is_self_loop & total.isNotNull()
        return F.struct(
            F.date_add("block_start", day_offset).alias("report_date"),
            F.sum(F.when(is_self_loop, total)).alias("total"),
            F.count_if(is_reporting_neighbor).alias("neighbors"),
            F.sum(F.when(is_reporting_neighbor, total)).alias("neighbor_total"),
            F.sum(F.when(is_reporting_neighbor, population)).alias(
                "neighbor_population"
            ),
        )

    aggregated = (
        salted_join(
            pack_days(filter_county_reports(reports), COUNTY_KEY, ["confirmed"]),
            edges_with_population,
            COUNTY_KEY,
        )
        .select("node.*", "block_start", "own", "confirmed", "population")
        .groupBy(*COUNTY_KEY, "block_start")
        .agg(
            F.max(F.when(is_self_loop, population)).alias("population"),
            F.array(*map(aggregate_day, BLOCK_DAY_OFFSETS)).alias("days"),
        )
        .select(*COUNTY_KEY, "population", F.inline("days"))
    )
    return aggregated.filter(F.col("total").isNotNull()).select(
        *COUNTY_DAY_KEY,
        "neighbors",
        per_million("total").alias("per_million"),
        per_million("neighbor_total", "neighbor_population").alias(
            "neighbor_per_million"
        ),
    )


def resolve_merges(merges: DataFrame) -> DataFrame:
    """Resolve each merged county to its root county and the number of ``hops``, flagging cycles with ``in_loop``."""
    edges = merges.select(
        _county_struct("stname", "admin2").alias("node"),
        _county_struct("stname", "merged_into").alias("target"),
    ).distinct()
    return resolve_chains(edges).select(
        F.col("node.province_state").alias("stname"),
        "node.admin2",
        F.col("root.admin2").alias("root_admin2"),
        F.col("hops").cast("int"),
        F.col("root").isNull().alias("in_loop"),
    )


def compute_merged_rates(
    totals: DataFrame, populations: DataFrame, merges: DataFrame
) -> DataFrame:
    """Compute daily rates with cases and population rolled up to each root county. Cyclic merges are ignored."""
    roots = resolve_merges(merges).select(
        F.col("stname").alias("province_state"), "admin2", "root_admin2"
    )
    root_keys = ["province_state", "root_admin2"]

    def with_root_county(df: DataFrame) -> DataFrame:
        return df.join(roots, list(COUNTY_KEY), "left").withColumn(
            "root_admin2", F.coalesce("root_admin2", "admin2")
        )

    root_populations = (
        with_root_county(populations)
        .groupBy(*root_keys)
        .agg(F.sum("population").alias("population"))
    )
    return (
        with_root_county(totals)
        .groupBy(*root_keys, "report_date")
        .agg(F.count("*").alias("counties"), F.sum("total").alias("total"))
        .join(root_populations, root_keys, "left")
        .withColumn("per_million", per_million("total"))
    )


def cluster_hotspots(
    changes: DataFrame,
    populations: DataFrame,
    borders: DataFrame,
    min_rate: int = HOT_RATE,
) -> DataFrame:
    """Cluster adjacent counties with at least ``min_rate`` new cases per million, separately for each month.

    Each node is a (month, county) pair, so a single connected components run covers all months.
    """
    hotspots = materialize(
        join_dimension(
            aggregate_monthly_cases(changes),
            filter_positive_population(populations),
            COUNTY_KEY,
        )
        .filter(reaches_rate("new_confirmed", F.lit(min_rate)))
        .select("month_start", _county_struct().alias("node"), "new_confirmed")
    )

    def to_monthly_node(endpoint: str) -> Column:
        return F.struct(
            "month_start", *(F.col(endpoint)[name].alias(name) for name in COUNTY_KEY)
        ).alias(endpoint)

    hotspot_lookup = Lookup.measure(hotspots.select("month_start", "node"))
    outgoing_edges = hotspot_lookup.join(
        to_undirected(build_border_edges(borders)),
        ["node"],
        "inner",
        spread_by=["neighbor"],
    )
    neighbor_keys = ["month_start", "neighbor"]
    hotspot_edges = hotspot_lookup.renamed(*neighbor_keys).join(
        outgoing_edges, neighbor_keys, "semi", spread_by=["node"]
    )
    monthly_edges = hotspot_edges.select(
        to_monthly_node("node"), to_monthly_node("neighbor")
    )
    return connected_components(
        hotspots.select(to_monthly_node("node"), "new_confirmed"), monthly_edges
    ).select(
        "node.*",
        "new_confirmed",
        F.col("component.province_state").alias("cluster_state"),
        F.col("component.admin2").alias("cluster_admin2"),
        F.col("component_size").alias("cluster_size"),
    )


def measure_spread(
    totals: DataFrame,
    borders: DataFrame,
    min_cases: int = OUTBREAK_CASES,
    early_before: date = EARLY_BEFORE,
) -> DataFrame:
    """Return when each county in ``borders`` reached ``min_cases``, and its hop count to the nearest early outbreak."""
    outbreak_dates = materialize(
        totals.filter(F.col("total") >= min_cases)
        .groupBy(_county_struct().alias("node"))
        .agg(F.min("report_date").alias("reached_date"))
    )
    edges = build_border_edges(borders)
    distances = compute_hop_distances(
        outbreak_dates.filter(F.col("reached_date") < early_before),
        to_undirected(edges),
    )
    counties = edges.select(
        F.explode(F.array("node", "neighbor")).alias("node")
    ).distinct()
    joined = counties.join(outbreak_dates, "node", "left").join(
        distances, "node", "left"
    )
    return joined.select("node.*", "reached_date", "hops")


def _county_struct(
    state_column: str = "province_state", county_column: str = "admin2"
) -> Column:
    return F.struct(
        F.col(state_column).alias("province_state"),
        F.col(county_column).alias("admin2"),
    )


def neighbor_rates(spark: SparkSession, location: str) -> DataFrame:
    """Return each county's daily rate alongside the pooled rate of its neighboring counties."""
    tables = Tables(spark, location)
    populations = compute_county_populations(tables.census, tables.labels)
    return compare_with_neighbors(tables.reports, populations, tables.borders)


def county_merge_resolution(spark: SparkSession, location: str) -> DataFrame:
    """Return the root county of each merged county, with cycles flagged."""
    return resolve_merges(Tables(spark, location).merges)


def merged_county_rates(spark: SparkSession, location: str) -> DataFrame:
    """Return daily rates with county merges applied to both cases and population."""
    tables = Tables(spark, location)
    populations = compute_county_populations(tables.census, tables.labels)
    return compute_merged_rates(
        compute_non_null_county_totals(tables.reports), populations, tables.merges
    )


def hotspot_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly clusters of adjacent high-incidence counties."""
    tables = Tables(spark, location)
    populations = compute_county_populations(tables.census, tables.labels)
    return cluster_hotspots(
        compute_county_changes(tables.reports), populations, tables.borders
    )


def spread_distance(spark: SparkSession, location: str) -> DataFrame:
    """Return each county's hop count to the nearest early outbreak and the date it reached the outbreak threshold."""
    tables = Tables(spark, location)
    return measure_spread(
        compute_non_null_county_totals(tables.reports), tables.borders
    )
