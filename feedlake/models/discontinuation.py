"""Predict product discontinuation with logistic regression on age, manufacturer, dosage form and protection.

Labels are correlated within an application, so whole applications are held out. The equivalence code is excluded to
avoid target leakage: the publisher removes it from discontinued products.
"""

import json
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    datediff,
    exp,
    from_json,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    right,
    substring_index,
    unwrap_udt,
    upper,
    zip_with,
)

from feedlake.analytics.protection import ends_on_or_after, compute_protection_end_dates
from feedlake.layout import (
    CURRENT_RELEASE,
    DISCONTINUED,
    MARKETING_STATUSES,
    PRODUCT_KEY,
    Listing,
)
from feedlake.operators.joins import join_aggregate
from feedlake.sinks.scratch import stage
from feedlake.sources.current import read_current_listing

# Feature hashing fixes the model size regardless of the number of manufacturers and dosage forms.
HASHED_FEATURES = 1 << 14

# Total L2 penalty over the training set, so it shrinks weights of rare manufacturers but barely affects common ones.
REGULARIZATION_STRENGTH = 8.0
WEIGHT_DECIMALS = 4

# Training takes about a hundred iterations. Failing to converge within this limit raises an error.
MAX_ITERATIONS = 10_000

# Missing approval dates mostly predate the publisher's records, so they are imputed with this date.
EARLIEST_RECORD = date(1981, 7, 1)
DAYS_PER_DECADE = 3652.5


def _build_features(as_of: date) -> dict[str, Column]:
    approval_date = least(greatest("approval_date", lit(EARLIEST_RECORD)), lit(as_of))
    manufacturer = upper("applicant_short")
    form_and_route = upper("df_route")
    return {
        "decades_on_sale": datediff(lit(as_of), approval_date) / DAYS_PER_DECADE,
        "is_undated": isnull("approval_date"),
        "maker": manufacturer,
        "maker_stem": substring_index(manufacturer, " ", 1),
        "form": substring_index(form_and_route, ";", 1),
        "route": substring_index(form_and_route, ";", -1),
        "application_type": upper("appl_type"),
        "has_patent": isnotnull("last_patent_expiry"),
        "has_exclusivity": isnotnull("last_exclusivity_end"),
        "is_protected": ends_on_or_after("protected_until", as_of),
    }


def score_discontinuation_risk(
    listing: Listing, as_of: date = CURRENT_RELEASE
) -> DataFrame:
    """Train on the applications not held out and predict a probability for every product row with a known status."""
    features = _build_features(as_of)
    labelled = listing.products.filter(
        col("marketing_status").isin(*MARKETING_STATUSES)
    )
    examples = join_aggregate(
        labelled,
        compute_protection_end_dates(listing).dropna(subset="protected_until"),
        PRODUCT_KEY,
        "left",
    ).select(
        "line_id",
        *PRODUCT_KEY,
        (col("marketing_status") == DISCONTINUED).alias("is_discontinued"),
        right("application_number", lit(1)).isin("0", "5").alias("is_held_out"),
        *(column.alias(name) for name, column in features.items()),
    )
    output_columns = examples.drop(*features).columns
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
    hashed = stage(hasher.transform(examples).drop(*features))
    training = hashed.filter(~col("is_held_out")).withColumn(
        "label", col("is_discontinued").cast("double")
    )
    n_rows, n_discontinued = training.agg(
        count("*"), count_if("is_discontinued")
    ).first()
    if n_discontinued in (0, n_rows):
        # A classifier needs both classes, so fall back to Laplace's rule of succession.
        return hashed.select(
            *output_columns,
            lit((n_discontinued + 1) / (n_rows + 2)).alias("probability"),
        )

    model = LogisticRegression(
        regParam=REGULARIZATION_STRENGTH / n_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    ).fit(training)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the discontinuation model did not converge in {MAX_ITERATIONS} iterations"
        )
    return hashed.select(
        *output_columns, _predict_probability(model).alias("probability")
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Return the model's predicted probability for the sparse ``features`` column.

    The low-order bits of fitted weights depend on task completion order. Rounding makes the scores reproducible.
    """
    intercept, *weights = np.round(
        [model.intercept, *model.coefficients.toArray()], WEIGHT_DECIMALS
    ).tolist()
    weight_array = from_json(lit(json.dumps(weights)), "array<double>")
    sparse = unwrap_udt("features")
    terms = zip_with(
        sparse["indices"],
        sparse["values"],
        lambda index, value: weight_array[index] * value,
    )
    return 1 / (
        1 + exp(-aggregate(terms, lit(intercept), lambda acc, term: acc + term))
    )


def discontinuation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each current product's discontinuation probability. A high score marks an active product as at risk."""
    return score_discontinuation_risk(
        read_current_listing(spark, data_dir, described=True)
    )
