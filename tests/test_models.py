"""Tests that the models outperform simple baselines on held-out data and handle edge-case and empty input."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, lit, unix_date, when

from feedlake.layout import CURRENT_RELEASE
from feedlake.models import discontinuation, segments
from feedlake.models.discontinuation import (
    discontinuation_model,
    score_discontinuation_risk,
)
from feedlake.models.generic_entry import (
    run_backtest,
    generic_entry_backtest,
    generic_entry_forecast,
)
from feedlake.models.segments import (
    PROFILE_COLUMNS,
    applicant_segments,
    assign_segments,
)
from feedlake.sources.current import read_current_listing
from tests.support.compare import assert_same_rows, collect_dicts, select, tuples
from tests.support.inputs import patent, product, write_tables

LABELLED_PRODUCTS_SQL = """
    SELECT line_id, application_number, product_number, marketing_status = 'DISCN' AS is_discontinued,
        application_number[-1] IN ('0', '5') AS is_held_out
    FROM products
    WHERE marketing_status IN ('RX', 'OTC', 'DISCN')
"""
APPLICANT_PROFILES_SQL = """
    SELECT applicant, log10(count(*)) AS log_size, avg(is_generic::INT) AS generic_share,
        avg(is_discontinued::INT) AS discontinued_share, avg(is_patented::INT) AS patented_share
    FROM (
        SELECT upper(applicant_short) AS applicant, coalesce(bool_or(upper(appl_type) = 'A'), false) AS is_generic,
            bool_or(marketing_status = 'DISCN') AS is_discontinued, count(patent_number) > 0 AS is_patented
        FROM products LEFT JOIN patents USING (application_number, product_number)
        WHERE applicant_short <> ''
        GROUP BY applicant, application_number, product_number
    )
    GROUP BY applicant
"""


def _area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_every_labelled_product_gets_a_probability(spark, data_dir):
    scores = discontinuation_model(spark, data_dir)
    assert_same_rows(
        scores.drop("probability"), select(data_dir, LABELLED_PRODUCTS_SQL)
    )
    assert all(0 <= probability <= 1 for probability, in tuples(scores, "probability"))


def test_discontinuation_scores_beat_age_baseline_without_label_leakage(
    spark, sample_dir
):
    listing = read_current_listing(spark, sample_dir, described=True)
    scores = score_discontinuation_risk(listing)
    age = coalesce(-unix_date("approval_date"), lit(10**6)).alias("age")
    held_out = (
        scores.where("is_held_out")
        .join(listing.products.select("line_id", age), "line_id")
        .toPandas()
    )
    labels = held_out.is_discontinued
    assert min(labels.sum(), (~labels).sum()) >= 100
    assert _area_under_curve(held_out.probability, labels) >= _area_under_curve(
        held_out.age, labels
    )
    assert held_out.probability.mean() == pytest.approx(labels.mean(), abs=0.1)

    is_flipped = col("application_number").rlike("[05]$") & (
        col("marketing_status") == "RX"
    )
    status = when(is_flipped, "DISCN").otherwise(col("marketing_status"))
    flipped = listing.products.withColumns(
        {"marketing_status": status, "te_code": lit("")}
    ).repartition(3)
    rescored = score_discontinuation_risk(listing._replace(products=flipped))
    assert tuples(rescored, "line_id", "probability") == tuples(
        scores, "line_id", "probability"
    )


def _distances_to_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            ((points - points[labels == label].mean(0)) ** 2).sum(1)
            for label in range(5)
        ],
        axis=1,
    )


def test_segment_inertia_is_competitive_with_size_band_baseline(spark, data_dir):
    segmented = applicant_segments(spark, data_dir)
    assert_same_rows(
        segmented.drop("segment"), select(data_dir, APPLICANT_PROFILES_SQL)
    )
    pdf = segmented.toPandas().sort_values(["log_size", "applicant"])
    if len(pdf):
        points = pdf[PROFILE_COLUMNS].to_numpy()
        labels = pdf.segment.to_numpy()
        indices = np.arange(len(pdf))
        assert set(labels) == set(range(5))
        distances = _distances_to_centroids(points, labels)
        bands = indices * 5 // len(pdf)
        assert (distances.argmin(1) == labels).mean() >= 0.95
        assert (
            distances[indices, labels].sum()
            <= 1.1 * _distances_to_centroids(points, bands)[indices, bands].sum()
        )


@pytest.mark.parametrize("sizes", [[1, 1], [2, 0, 2, 1], [4, 3, 2, 1, 0, 0]])
def test_up_to_five_distinct_profiles_get_separate_segments_ordered_by_size(
    spark, sizes
):
    profiles = spark.createDataFrame(
        [(float(size), 0.5, 0.5, 0.5) for size in sizes], PROFILE_COLUMNS
    )
    expected = sorted((size, sorted(set(sizes)).index(size)) for size in sizes)
    assert tuples(assign_segments(profiles), "log_size", "segment") == expected


def test_forecast_covers_marketed_brands_without_prior_generic_entry(spark, data_dir):
    eligible_markets_sql = """
        SELECT ingredient, df_route
        FROM market_products
        WHERE appl_type IN ('N', 'A')
        GROUP BY ALL
        HAVING bool_or(appl_type = 'N' AND marketing_status <> 'DISCN')
            AND coalesce(min(approval_date) FILTER (appl_type = 'N') < DATE '2026-01-01', true)
            AND (bool_and(appl_type = 'N') OR min(approval_date) FILTER (appl_type = 'A') >= DATE '2026-01-01')
    """
    forecasts = generic_entry_forecast(spark, data_dir)
    assert_same_rows(
        forecasts.select("ingredient", "df_route"),
        select(data_dir, eligible_markets_sql),
    )
    for row in collect_dicts(forecasts):
        assert (
            0
            < row["chance_in_1_year"]
            <= row["chance_in_5_years"]
            <= row["chance_in_20_years"]
            <= 1
        )
        median = row["expected_entry"] or date.max
        assert CURRENT_RELEASE <= median
        assert (median <= date(2031, 1, 1)) == (row["chance_in_5_years"] >= 0.5)
        assert (median <= date(2046, 1, 1)) == (row["chance_in_20_years"] >= 0.5)


def _simulate_markets(hazard: float) -> dict[str, list[dict]]:
    """Generate synthetic markets with no generic entry before patent expiry and a constant annual hazard after it."""
    rng = random.Random(6)
    tables = {"raw_products": [], "raw_patents": []}
    for number in map(str, range(3000)):
        approved = CURRENT_RELEASE - timedelta(days=rng.randint(1, 11_000))
        expiry = approved + timedelta(days=rng.randint(1500, 7000))
        entry = expiry + timedelta(days=365.25 * rng.expovariate(-np.log1p(-hazard)))
        for appl_type, day in (("N", approved), ("A", entry)):
            if day < CURRENT_RELEASE:
                fields = {
                    "ingredient": f"DRUG {number}",
                    "df_route": "TABLET;ORAL",
                    "appl_type": appl_type,
                }
                tables["raw_products"].append(
                    product(
                        appl_type + number, approval_date=f"{day:%b %d, %Y}", **fields
                    )
                )
        tables["raw_patents"].append(
            patent(f"N{number}", patent_expire_date_text=f"{expiry:%b %d, %Y}")
        )
    return tables


def test_forecast_recovers_known_hazard_and_passes_backtest(spark, tmp_path):
    input_dir = write_tables(tmp_path, **_simulate_markets(0.25))
    forecasts = generic_entry_forecast(spark, input_dir).toPandas()
    is_expired = forecasts.protected_until < CURRENT_RELEASE
    is_protected = forecasts.protected_until > date(2032, 1, 1)
    assert forecasts[is_expired].chance_in_1_year.mean() == pytest.approx(
        0.25, abs=0.06
    )
    assert forecasts[is_protected].chance_in_5_years.mean() < 0.05
    assert (
        forecasts[is_protected].expected_entry > forecasts[is_protected].protected_until
    ).mean() > 0.95

    bands = generic_entry_backtest(spark, input_dir).toPandas()
    base_rate = bands.actual_entries.sum() / bands.market_count.sum()
    assert bands.expected_entries.sum() == pytest.approx(
        bands.actual_entries.sum(), rel=0.15
    )
    assert np.average(
        bands.mean_squared_error, weights=bands.market_count
    ) < 0.7 * base_rate * (1 - base_rate)


def test_backtest_is_calibrated_on_sample_and_ignores_future_patents_and_statuses(
    spark, sample_dir
):
    listing = read_current_listing(
        spark, sample_dir.replace("sf0.01", "sf0.1"), described=True
    )
    bands = collect_dicts(run_backtest(listing))
    expected, actual = (
        sum(band[name] for band in bands)
        for name in ("expected_entries", "actual_entries")
    )
    assert expected == pytest.approx(actual, rel=0.1)
    for band in bands:
        assert (
            abs(band["expected_entries"] - band["actual_entries"])
            <= 2 * band["expected_entries"] ** 0.5
        )

    future_patents = listing.products.select(
        "line_id", "application_number", "product_number"
    ).withColumns(
        {
            "submission_date": lit(date(2021, 1, 1)),
            "patent_expiry_date": lit(date(2050, 1, 1)),
            "is_delisted": lit(False),
        }
    )
    modified_listing = listing._replace(
        products=listing.products.withColumn("marketing_status", lit("DISCN")),
        patents=listing.patents.unionByName(future_patents, allowMissingColumns=True),
    )
    assert_same_rows(run_backtest(modified_listing), bands)


@pytest.mark.parametrize(
    ("module", "limit", "query"),
    [
        (discontinuation, "MAX_ITERATIONS", discontinuation_model),
        (segments, "MAX_PASSES", applicant_segments),
    ],
)
def test_fit_raises_on_non_convergence(
    spark, sample_dir, monkeypatch, module, limit, query
):
    monkeypatch.setattr(module, limit, 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        query(spark, sample_dir)
