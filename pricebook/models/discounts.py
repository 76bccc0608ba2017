"""Predict the expected discount on a quote, as a baseline for evaluating new quotes."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.sql import literal
from pricebook.operators.joins import skew_aware_join
from pricebook.sources.tables import scratch_table

# Higher discounts are treated as data entry errors.
MAX_DISCOUNT = 60

_FACTORS = ["quote_type", "quantity", "line"]

# Regularization strength: a factor level with this many rows has its effect shrunk by about half.
_PRIOR_ROWS = 3.0

_NUM_ITERATIONS = 2


def predict_discounts(
    quotes: DataFrame, line_members: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return actual and predicted discounts for quotes updated at or after ``cutoff``, training on earlier quotes.

    The model is a ridge regression on three factors: quote type, minimum quantity bucket and product line.
    Unseen levels have no effect. It is trained on the weighted mean of each factor combination, which is
    equivalent to training on individual rows. Backfitting fits each factor in turn to the residuals of the
    others. Effects are stored as tables, so the model scales to any number of product lines.
    """
    first_lines = line_members.groupBy("sku").agg(F.expr("min(ppl) AS first_line"))
    valid_quotes = quotes.filter(f"discount > 0 AND discount <= {MAX_DISCOUNT}")
    examples = skew_aware_join(valid_quotes, first_lines, ["sku"], "left").selectExpr(
        "quote_price_id",
        "discount",
        "concat('type ', quote_type) AS quote_type",
        "string(floor(2 * log2(greatest(min_order_quantity, 0) + 1D))) AS quantity",
        "concat('line ', coalesce(ppl, first_line, '')) AS line",
        f"e1_updated_date < {literal(cutoff)} AS earlier",
    )
    by_factors = examples.filter("earlier").groupBy(*_FACTORS)
    training = scratch_table(
        by_factors.agg(
            F.expr("double(avg(discount)) AS label"), F.expr("count(*) AS weight")
        )
    )
    intercept = training.selectExpr("sum(label * weight) / sum(weight)").first()[0]
    holdout = examples.filter("NOT earlier")
    if intercept is None:
        return holdout.selectExpr(
            "quote_price_id", "discount", "double(NULL) AS predicted_discount"
        )
    effects: dict[str, DataFrame] = {}
    for factor in _FACTORS * _NUM_ITERATIONS:
        effects.pop(factor, None)
        effect_expr = f"sum(weight * (label - prediction)) / (sum(weight) + {_PRIOR_ROWS}D) AS {factor}_effect"
        effects[factor] = scratch_table(
            _with_prediction(training, intercept, effects)
            .groupBy(factor)
            .agg(F.expr(effect_expr))
        )
    return _with_prediction(holdout, intercept, effects).selectExpr(
        "quote_price_id",
        "discount",
        f"least(greatest(prediction, 0D), {MAX_DISCOUNT}D) AS predicted_discount",
    )


def _with_prediction(
    df: DataFrame, intercept: float, effects: Mapping[str, DataFrame]
) -> DataFrame:
    for factor, factor_effects in effects.items():
        df = skew_aware_join(df, factor_effects, [factor], "left")
    terms = [
        f"{intercept!r}D",
        *[f"coalesce({factor}_effect, 0)" for factor in effects],
    ]
    return df.selectExpr("*", f"{' + '.join(terms)} AS prediction")
