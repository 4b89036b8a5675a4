"""Incrementally refresh stored metrics for late-arriving reports, without a full recompute."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casecurve.columns import COUNTY_KEY, COUNTY_DAY_KEY
from casecurve.functions.dates import Period, arrived_between, is_late, month_start
from casecurve.operators.joins import (
    Lookup,
    join_dimension,
    filter_raw_rows_by_keys,
    find_new_distinct_rows,
)
from casecurve.operators.key_filter import KeyFilter, key_digest
from casecurve.operators.series import MOVING_AVERAGE_ROWS
from casecurve.plans.counts import (
    filter_county_reports,
    compute_county_totals,
    aggregate_daily_counts,
    filter_dated_reports,
)
from casecurve.plans.metrics import (
    COUNTY_SERIES,
    compute_case_trend,
    compute_rate_trend,
)
from casecurve.plans.population import compute_county_populations
from casecurve.scratch import materialize, new_scratch_path, staged
from casecurve.sinks.dated_table import DatedTable
from casecurve.sizing import repartition_by_size
from casecurve.sources.schemas import COUNTY_DAY_FIELDS
from casecurve.sources.tables import Tables

RATE_TREND_FIELDS = f"{COUNTY_DAY_FIELDS}, total bigint, rate decimal(10,0), change decimal(11,0), moving_average decimal(15,4)"
CASE_TREND_FIELDS = (
    f"{COUNTY_DAY_FIELDS}, total bigint, change bigint, moving_average decimal(24,4)"
)

WEEKLY_LOAD_CUTOFFS = (datetime(2021, 4, 1), datetime(2021, 4, 8))
BACKFILL_MONTH = date(2020, 7, 1)

# Covers the moving-average window for all counties except new ones and those with long reporting gaps.
LOOKBACK_DAYS = 12

# The equivalent lookback for counties that report weekly.
WEEKLY_LOOKBACK_DAYS = 7 * (MOVING_AVERAGE_ROWS + 1)


def open_rate_trend_table(spark: SparkSession, path: str) -> DatedTable:
    """Open the rate trend table at ``path``, which does not have to exist yet."""
    return DatedTable(spark, path, RATE_TREND_FIELDS, key=COUNTY_DAY_KEY)


def refresh_rate_trend(
    table: DatedTable, reports: DataFrame, populations: DataFrame, load_id: str
) -> None:
    """Merge new ``reports`` into the rate trend table. Load IDs must increase; an already applied load is skipped.

    Totals are additive, so earlier reports are never reread. If ``populations`` changes, build a new table.
    """
    if table.has_applied(load_id):
        return
    if not table.partitions():
        table.append(
            compute_rate_trend(compute_county_totals(reports), populations),
            load_id,
            regroup=False,
        )
        return
    with (
        staged(
            compute_county_totals(reports).join(populations, list(COUNTY_KEY), "semi")
        ) as incoming,
        staged(
            table.read_matching(incoming, COUNTY_DAY_KEY).select(*incoming.columns)
        ) as stored,
    ):
        updates, inserts = Lookup.measure(stored.select(*COUNTY_DAY_KEY)).split(
            incoming, COUNTY_DAY_KEY
        )
        totals = inserts.unionByName(
            aggregate_daily_counts(stored.union(updates), ["total"])
        )
        _upsert_changed_totals(
            table, totals, get_first_changed_dates(incoming), populations, load_id
        )


def refresh_until(
    table: DatedTable, reports: DataFrame, populations: DataFrame, until: datetime
) -> None:
    """Refresh the rate trend table up to ``until`` from the full ``reports`` table.

    Each load uses its cutoff as its ID, which becomes the watermark for the next load. A load re-aggregates every
    county-day with a report that arrived after the watermark, or that has no arrival time and so may be new. Only
    totals that differ from the stored ones are applied, so loads are idempotent.
    """
    watermark = datetime.fromisoformat(
        table.last_change_id() or datetime.min.isoformat()
    )
    # A load that does not advance the watermark gets no ID, but may still contain reports with a null timestamp.
    load_id = until.isoformat() if until > watermark else None
    reports = reports.filter(arrived_between(None, max(watermark, until)))
    if not table.partitions():
        table.append(
            compute_rate_trend(compute_county_totals(reports), populations),
            load_id,
            regroup=False,
        )
        return
    county_reports = filter_county_reports(reports).withColumnRenamed(
        "confirmed", "total"
    )
    candidate_keys = (
        county_reports.filter(
            F.isnull("last_update") | arrived_between(watermark, None)
        )
        .select(*COUNTY_DAY_KEY)
        .distinct()
    )
    with staged(
        candidate_keys.join(populations, list(COUNTY_KEY), "semi")
    ) as refresh_keys:
        totals = aggregate_daily_counts(
            filter_raw_rows_by_keys(
                county_reports, refresh_keys, COUNTY_DAY_KEY, "semi"
            ),
            ["total"],
        )
        stored = table.read_matching(refresh_keys, COUNTY_DAY_KEY).select(
            *totals.columns
        )
        with staged(find_new_distinct_rows(totals, stored)) as changed:
            _upsert_changed_totals(
                table, changed, get_first_changed_dates(changed), populations, load_id
            )


def get_first_changed_dates(changed: DataFrame) -> DataFrame:
    """Return each county's earliest report date in ``changed`` as ``first_date``."""
    return changed.groupBy(*COUNTY_KEY).agg(F.min("report_date").alias("first_date"))


def read_county_rows_since(
    table: DatedTable,
    first_dates: DataFrame,
    lookback_days: int = 0,
    *,
    or_more: bool = False,
) -> DataFrame:
    """Read the rows of each county in the materialized ``first_dates``, from ``lookback_days`` before its first date.

    With very many counties, ``or_more`` avoids a shuffle by returning a superset: the full months containing those
    rows, plus a few false positives from the key filter.
    """
    (earliest,) = first_dates.agg(F.min("first_date")).first()
    start = date.fromordinal(max((earliest or date.max).toordinal() - lookback_days, 1))
    partitions = table.partitions_in(Period(start, date.max))
    counties = Lookup.measure(first_dates)
    within_lookback = F.datediff("first_date", "report_date") <= lookback_days
    if counties.is_small or not partitions:
        return _read_county_rows(table, partitions, counties, within_lookback)
    keys = [*COUNTY_KEY, "_month"]
    county_months = first_dates.withColumn(
        "_month", F.explode(F.lit(sorted(set(map(table.month_of, partitions)))))
    )
    key_digests = county_months.filter(
        F.col("_month") >= _lookback_start_month(lookback_days)
    ).select(key_digest(keys))
    candidates, _ = KeyFilter.of(key_digests, key_digests.count()).split(
        table.read(partitions).withColumn("_month", month_start()), keys
    )
    result = (
        candidates
        if or_more
        else join_dimension(candidates, first_dates, COUNTY_KEY).filter(within_lookback)
    )
    return result.select(*table.schema.names)


def _lookback_start_month(lookback_days: int) -> Column:
    return month_start(F.date_sub("first_date", lookback_days))


def _read_county_rows(
    table: DatedTable, partitions: Sequence[str], counties: Lookup, condition: Column
) -> DataFrame:
    if not counties.is_small:
        # The result stays partitioned by county, so downstream joins and aggregations need no extra shuffle.
        return (
            join_dimension(table.read(partitions), counties.rows, COUNTY_KEY)
            .filter(condition)
            .select(*table.schema.names)
        )
    partitions_to_read = partitions if counties.count else []
    return table.read(
        partitions_to_read,
        lambda df: counties.join(df, COUNTY_KEY, "inner").filter(condition),
    )


def _upsert_changed_totals(
    table: DatedTable,
    changed: DataFrame,
    first_dates: DataFrame,
    populations: DataFrame,
    load_id: str | None,
) -> None:
    """Upsert the ``changed`` totals and their dependent metrics, given each county's first change in ``first_dates``.

    A row's moving average depends on its own total and the previous eight. A new total therefore affects its own row
    and the next eight, and only those are upserted. Each county is read only as far back as its changes require.
    """
    with ExitStack() as stack:
        first_dates, history_dfs = stack.enter_context(staged(first_dates)), []
        for lookback_days in (LOOKBACK_DAYS, WEEKLY_LOOKBACK_DAYS):
            recent = read_county_rows_since(
                table, first_dates, lookback_days, or_more=True
            ).select(*changed.columns)
            history_dfs.append(stack.enter_context(staged(recent)))
            first_dates = stack.enter_context(
                staged(
                    _find_insufficient_lookback(
                        first_dates, history_dfs[-1], lookback_days
                    )
                )
            )
            # Once few counties remain, they can be joined to the full history without shuffling it.
            if (sparse_counties := Lookup.measure(first_dates)).is_small:
                break
        older = _read_county_rows(
            table,
            table.partitions(),
            sparse_counties,
            F.datediff("first_date", "report_date") > lookback_days,
        )
        stored = reduce(
            DataFrame.union,
            history_dfs,
            _get_trailing_rows(older.select(*changed.columns)),
        )
        table.upsert(
            _recompute_affected_rows(stored, changed, populations),
            load_id,
            regroup=False,
        )


def _find_insufficient_lookback(
    first_dates: DataFrame, recent: DataFrame, lookback_days: int
) -> DataFrame:
    """Filter ``first_dates`` to counties with too few ``recent`` lookback rows for their first moving average."""
    # Ignore rows from earlier months: they may be key filter false positives that are followed by a gap.
    in_lookback = F.col("report_date").between(
        _lookback_start_month(lookback_days), F.date_sub("first_date", 1)
    )
    lookback_counts = (
        recent.join(first_dates, list(COUNTY_KEY))
        .filter(in_lookback)
        .groupBy(*COUNTY_KEY)
        .count()
    )
    return first_dates.join(
        lookback_counts.filter(F.col("count") >= MOVING_AVERAGE_ROWS),
        list(COUNTY_KEY),
        "anti",
    )


def _get_trailing_rows(df: DataFrame) -> DataFrame:
    """Return each county's latest ``MOVING_AVERAGE_ROWS`` rows, the most that a later moving average can need."""
    recency_rank = F.row_number().over(
        Window.partitionBy(*COUNTY_KEY).orderBy(F.desc("report_date"))
    )
    return (
        df.withColumn("_age", recency_rank)
        .filter(F.col("_age") <= MOVING_AVERAGE_ROWS)
        .drop("_age")
    )


def _recompute_affected_rows(
    stored: DataFrame, changed: DataFrame, populations: DataFrame
) -> DataFrame:
    """Return the rate trend rows that are new or may differ after the ``changed`` totals replace the stored ones."""
    combined = stored.withColumn("changed", F.lit(False)).unionByName(
        changed.withColumn("changed", F.lit(True))
    )
    # A county has only a few rows per day, so one shuffle by county serves both the deduplication and the windows.
    totals = (
        repartition_by_size(combined, COUNTY_KEY)
        .groupBy(*COUNTY_DAY_KEY)
        .agg(
            F.max_by("total", "changed").alias("total"),
            F.max("changed").alias("changed"),
        )
    )
    is_affected = F.bool_or("changed").over(
        COUNTY_SERIES.trailing(MOVING_AVERAGE_ROWS + 1)
    )
    return compute_rate_trend(
        totals.withColumn("affected", is_affected), populations
    ).filter("affected")


def backfill_month(table: DatedTable, reports: DataFrame, month: date) -> None:
    """Recompute one month of the case trend table from ``reports``, leaving the other partitions untouched.

    Earlier reports are needed for the month's first changes and moving averages; later ones are not read.
    """
    first_day = month.replace(day=1)
    trend = compute_case_trend(
        filter_dated_reports(reports).filter(month_start() <= first_day)
    )
    table.replace([table.partition_of(month)], trend.filter(month_start() == first_day))


def metrics_incremental_refresh(
    spark: SparkSession,
    location: str,
    load_times: Sequence[datetime] = WEEKLY_LOAD_CUTOFFS,
) -> DataFrame:
    """Build the county metrics incrementally, loading reports in arrival order, and return the final table."""
    tables = Tables(spark, location)
    populations = materialize(compute_county_populations(tables.census, tables.labels))
    table = open_rate_trend_table(spark, new_scratch_path(spark, "rate_trend"))
    for until in (*load_times, datetime.max):
        refresh_until(table, tables.reports, populations, until)
    return table.read()


def metrics_month_backfill(
    spark: SparkSession, location: str, month: date = BACKFILL_MONTH
) -> DataFrame:
    """Write metrics for the on-time reports, then backfill one month to include late-arriving ones."""
    reports = Tables(spark, location).reports
    table = DatedTable(spark, new_scratch_path(spark, "case_trend"), CASE_TREND_FIELDS)
    table.append(compute_case_trend(filter_dated_reports(reports).filter(~is_late())))
    backfill_month(table, reports, month)
    return table.read()
