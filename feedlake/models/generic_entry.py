"""Forecast first generic entry for brands without a generic, using a life table built from all markets' history.

For each year of a brand's age, the *hazard* is the share of markets still without a generic that got one in that
year. It is estimated over progressively finer strata: age, then patent status, then exclusivity status, then route
of administration. Each estimate is shrunk towards that of its parent stratum, more strongly where data is sparse.
Entry rates vary between periods, so all hazards are scaled by the recent ratio of observed to expected entries.

The listing drops patents some time after they expire, so old markets look less protected than they were.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expm1,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    min_by,
    months_between,
    sequence,
    substring_index,
    upper,
    when,
)

from feedlake.analytics.markets import MARKET_KEY, summarize_brand_markets
from feedlake.analytics.protection import ends_on_or_after
from feedlake.layout import BRAND, CURRENT_RELEASE, Listing
from feedlake.sinks.scratch import stage
from feedlake.sources.current import read_current_listing

DAYS_PER_YEAR = 365.25

# Brands of this age or older share one age bucket, as do those without an approval date.
OLDEST_AGE = 25

# Prior weight of the parent stratum's estimate, in market-years.
PRIOR_MARKET_YEARS = 50

# Lookback window for the recent hazard ratio, and the pseudocount of entries that shrinks it towards 1.
RECENT_YEARS = 5
PRIOR_ENTRIES = 20

# Columns that stratify market-years, in the order in which the estimates are refined.
STRATA_COLUMNS = ["age", "is_under_patent", "is_under_exclusivity", "route"]

FORECAST_HORIZONS = {
    "chance_in_1_year": 1,
    "chance_in_5_years": 5,
    "chance_in_20_years": 20,
}


def _years_since_approval(end_date: Column) -> Column:
    return months_between(end_date, "brand_approval") / 12


def _build_market_year_strata(age: Column, year_start: Column) -> dict[str, Column]:
    """Build the column expressions that assign a market-year to its stratum."""
    return {
        "age": least(age, lit(OLDEST_AGE)).cast("int"),
        "is_under_patent": ends_on_or_after(
            "last_patent_expiry", add_months(year_start, 12)
        ),
        "is_under_exclusivity": ends_on_or_after(
            "last_exclusivity_end", add_months(year_start, 12)
        ),
        "route": substring_index("df_route", ";", -1),
    }


def build_life_table(markets: DataFrame, as_of: date) -> DataFrame:
    """Aggregate exposure (market-years without a generic) and first generic entries per stratum before ``as_of``.

    Markets are excluded if the brand or all generics lack an approval date, or if a generic predates the brand.
    """
    has_entry = col("first_generic_approval") < as_of
    years_at_risk = _years_since_approval(least("first_generic_approval", lit(as_of)))
    year = col("year")
    year_start = add_months("brand_approval", year * 12)
    is_entry = has_entry & (year == floor("waited"))
    return (
        markets.withColumn("waited", years_at_risk)
        .filter(
            (col("waited") >= 0)
            & (~col("has_generic") | isnotnull("first_generic_approval"))
        )
        .withColumn("year", explode(sequence(lit(0), floor("waited").cast("int"))))
        .withColumns(_build_market_year_strata(year, year_start))
        .groupBy(
            *STRATA_COLUMNS,
            (add_months(year_start, 12 * RECENT_YEARS) >= as_of).alias("is_recent")
        )
        .agg(
            F.sum(
                when(is_entry, 1.0).otherwise(least(col("waited") - year, lit(1.0)))
            ).alias("market_years"),
            count_if(is_entry).alias("entries"),
        )
    )


def _with_hazard(market_years: DataFrame, life_table: DataFrame) -> DataFrame:
    entries, exposure = life_table.agg(F.sum("entries"), F.sum("market_years")).first()
    estimates = market_years.withColumn(
        "hazard", lit(((entries or 0) + 1) / ((exposure or 0) + 2))
    )
    smoothed = (col("entries") + PRIOR_MARKET_YEARS * col("hazard")) / (
        col("market_years") + PRIOR_MARKET_YEARS
    )
    for keys in (STRATA_COLUMNS[:depth] for depth in range(1, len(STRATA_COLUMNS) + 1)):
        totals = life_table.groupBy(keys).agg(
            *(F.sum(name).alias(name) for name in ("entries", "market_years"))
        )
        estimates = estimates.join(totals, keys, "left").withColumn(
            "hazard", coalesce(smoothed, "hazard")
        )
        estimates = estimates.drop("entries", "market_years")
    return estimates


def _estimate_recent_hazard_ratio(life_table: DataFrame) -> float:
    """Return the smoothed ratio of recent observed entries to those expected from the full-history hazards."""
    recent = life_table.filter("is_recent").withColumnsRenamed(
        {"entries": "seen", "market_years": "waited"}
    )
    observed, expected = (
        _with_hazard(recent, life_table)
        .agg(F.sum("seen"), F.sum(col("waited") * col("hazard")))
        .first()
    )
    return ((observed or 0) + PRIOR_ENTRIES) / ((expected or 0) + PRIOR_ENTRIES)


def forecast_generic_entry(
    markets: DataFrame, as_of: date = CURRENT_RELEASE
) -> DataFrame:
    """Forecast entry for each ``summarize_brand_markets`` row with a brand on sale and no generic before ``as_of``.

    ``expected_entry`` is the median of the full survival curve: the date on which the cumulative probability of entry
    reaches 50%. It is null if that date is after ``date.max``.
    """
    is_at_risk = ~col("has_generic") | (col("first_generic_approval") >= as_of)
    year = col("year")
    # From this year on a market is in the oldest age bucket and unprotected, so its hazard is constant.
    steady_state_year = greatest(
        lit(OLDEST_AGE), F.year("protected_until") - as_of.year + 1
    )
    forecast_years = (
        markets.filter(
            col("brand_is_on_sale")
            & is_at_risk
            & ~ends_on_or_after("brand_approval", as_of)
        )
        .withColumn("year", explode(sequence(lit(0), steady_state_year)))
        .withColumns(
            _build_market_year_strata(
                F.round(_years_since_approval(lit(as_of))) + year,
                add_months(lit(as_of), year * 12),
            )
        )
    )
    life_table = stage(build_life_table(markets, as_of))
    # Survival probability is exp(-cumulative hazard), so the median is where the cumulative hazard reaches log(2).
    rate = -log1p(-col("hazard")) * _estimate_recent_hazard_ratio(life_table)
    cumulative_hazard = col("by_end")
    hazard_to_median = math.log(2) - (cumulative_hazard - rate)
    reaches_median = (cumulative_hazard >= math.log(2)) | (year == steady_state_year)
    median_days = (
        min_by(year + hazard_to_median / rate, when(reaches_median, year))
        * DAYS_PER_YEAR
    )
    entry_date = date_add(
        lit(as_of),
        when(median_days <= (date.max - as_of).days, median_days.cast("int")),
    )
    probabilities = (
        (-expm1(-F.sum(when(year < years, rate)))).alias(name)
        for name, years in FORECAST_HORIZONS.items()
    )
    return (
        _with_hazard(forecast_years, life_table)
        .withColumn(
            "by_end", F.sum(rate).over(Window.partitionBy(MARKET_KEY).orderBy(year))
        )
        .groupBy(*MARKET_KEY, "brand_approval", "protected_until")
        .agg(*probabilities, entry_date.alias("expected_entry"))
    )


def get_snapshot_before(listing: Listing, cutoff: date) -> Listing:
    """Roll back a cleaned listing's brand data to before ``cutoff``. Generics are kept with their dates.

    Brand products and patents dated on or after the cutoff are dropped. Delistings and marketing statuses are undated,
    so they are reset. Exclusivities have no start date and are assumed to have been granted with their product.
    """
    is_later_brand = (upper("appl_type") == BRAND) & ends_on_or_after(
        "approval_date", cutoff
    )
    return listing._replace(
        products=listing.products.filter(~is_later_brand).withColumn(
            "marketing_status", lit("RX")
        ),
        patents=listing.patents.filter(
            ~ends_on_or_after("submission_date", cutoff)
        ).withColumn("is_delisted", lit(False)),
    )


def run_backtest(listing: Listing, as_of: date = CURRENT_RELEASE) -> DataFrame:
    """Forecast from a snapshot five years before ``as_of`` and compare with actual entries per probability bucket."""
    cutoff = as_of - timedelta(days=round(5 * DAYS_PER_YEAR))
    markets = stage(summarize_brand_markets(get_snapshot_before(listing, cutoff)))
    probability = col("chance_in_5_years")
    actual = coalesce(col("first_generic_approval") < as_of, lit(False)).cast("int")
    return (
        forecast_generic_entry(markets, cutoff)
        .join(markets.select(*MARKET_KEY, "first_generic_approval"), MARKET_KEY)
        .groupBy(
            (floor(probability * 10) * 10).cast("int").alias("chance_from_percent")
        )
        .agg(
            count("*").alias("market_count"),
            F.sum(probability).alias("expected_entries"),
            F.sum(actual).alias("actual_entries"),
            avg((probability - actual) ** 2).alias("mean_squared_error"),
        )
    )


def generic_entry_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the probability and date of first generic approval for each current brand without a generic."""
    return forecast_generic_entry(
        stage(
            summarize_brand_markets(
                read_current_listing(spark, data_dir, described=True)
            )
        )
    )


def generic_entry_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the generic entry forecast by comparing its predictions as of five years ago with actual outcomes."""
    return run_backtest(read_current_listing(spark, data_dir, described=True))
