"""Estimate daily incidence by correcting case counts for reporting artefacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecurve.columns import COUNTY_KEY, COUNTY_DAY_KEY
from casecurve.operators.day_blocks import build_daily_series
from casecurve.plans.counts import filter_not_null, compute_site_totals
from casecurve.plans.metrics import SITE_SERIES

# An increase counts as a backlog catch-up if it exceeds the daily rate of subsequent reports by this factor and margin.
CATCH_UP_FACTOR = 1.5
CATCH_UP_MARGIN = 5
BASELINE_WINDOW_ROWS = 7


def compute_clean_new_cases(reports: DataFrame) -> DataFrame:
    """Compute new ``cases`` per county and day, with reporting artefacts removed.

    Sites are cleaned individually, so that a missing site report does not appear as a drop in the county total.
    A five-point rolling median removes one- and two-day spikes. The increase after a gap is spread evenly across
    the gap, and stale totals followed by a backlog catch-up are treated as a gap.
    """
    window_values = F.array(
        *(
            F.lag("confirmed", offset).over(SITE_SERIES.window)
            for offset in (-2, -1, 1, 2)
        ),
        "confirmed",
    )
    window_count = F.count("*").over(SITE_SERIES.window.rowsBetween(-2, 2))
    site_daily_df = (
        compute_site_totals(filter_not_null(reports, "confirmed"))
        # Near either end of a series, some of the five values are null. They sort last.
        .withColumn(
            "total",
            F.get(
                F.sort_array(window_values, asc=False),
                F.shiftright(window_count - 1, 1).cast("int"),
            ),
        )
        .transform(_drop_stale_days)
        .transform(_with_increments)
        .select(*COUNTY_DAY_KEY, "span", (F.col("rise") / F.col("span")).alias("cases"))
        .withColumn("back", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .withColumn("report_date", F.date_sub("report_date", "back"))
        # Scale to whole ten-thousandths so that the sum across sites does not depend on summation order.
        .withColumn("cases", F.rint(F.col("cases") * 10_000))
    )
    return build_daily_series(site_daily_df, COUNTY_KEY, ["cases"]).withColumn(
        "cases", F.col("cases") / 10_000
    )


def _with_increments(totals: DataFrame) -> DataFrame:
    """Add the change (``rise``) and the number of days (``span``) since the previous total."""
    days_elapsed = F.coalesce(
        F.datediff("report_date", SITE_SERIES.previous("report_date")), F.lit(1)
    )
    return totals.withColumns(
        {"rise": SITE_SERIES.change("total"), "span": days_elapsed}
    )


def _drop_stale_days(totals: DataFrame) -> DataFrame:
    """Drop days with an unchanged total that precede a backlog catch-up. Plateaus that end at a normal rate are kept."""
    daily_rate = F.col("rise") / F.col("span")
    baseline_rate = F.greatest(
        F.avg(daily_rate).over(SITE_SERIES.window.rowsBetween(1, BASELINE_WINDOW_ROWS)),
        F.lit(0),
    )
    is_catch_up = F.when(
        F.col("rise") != 0,
        daily_rate > CATCH_UP_FACTOR * baseline_rate + CATCH_UP_MARGIN,
    )
    return (
        _with_increments(totals)
        .withColumns(
            {
                "standing": F.col("total") == SITE_SERIES.previous("total"),
                "catches_up": is_catch_up,
            }
        )
        .withColumn("frozen", F.col("standing") & SITE_SERIES.next_known("catches_up"))
        .filter("frozen IS NOT TRUE")
    )
