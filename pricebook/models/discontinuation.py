"""Discontinuation risk: score how closely a SKU's history resembles that of discontinued SKUs."""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.erp_values import encode_julian_date, decode_julian_date
from pricebook.functions.sql import literal
from pricebook.operators.catalog import is_sellable
from pricebook.rules import DEFAULT_RULES, Rules
from pricebook.runtime import checkpoint, run_in_parallel
from pricebook.sources.erp import Erp

DELETE_ACTION = "D"

_MAX_AGE_YEARS = 5


def predict_discontinuation(
    erp: Erp,
    actions: DataFrame,
    today: date,
    num_folds: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each ERP SKU with an ``unsellable`` flag and its predicted ``risk`` of being unsellable, from 0 to 1.

    Features come only from the SKU's prices, quote lines and actions. Predictions are out-of-fold: SKUs are hashed
    into folds, and each fold is scored by a logistic regression trained on the others.
    """
    branches_by_sku = erp.branches.filter("sku IS NOT NULL").groupBy("sku")
    examples = branches_by_sku.agg(
        F.expr(f"bool_or({is_sellable(rules)}) IS NOT TRUE AS unsellable")
    )
    features = []
    for source, aggregates in _feature_sources(erp, actions, today):
        sku_features = source.groupBy("sku").agg(
            *[F.expr(f"double({expr}) AS {name}") for name, expr in aggregates.items()]
        )
        examples = examples.join(sku_features, "sku", "left")
        features += aggregates
    examples = checkpoint(
        examples.fillna(0.0).selectExpr(
            "*", f"pmod(xxhash64(sku), {num_folds}) AS fold"
        )
    )
    fit_tasks = [
        partial(_fit_log_odds_expr, examples.filter(f"fold != {fold}"), features)
        for fold in range(num_folds)
    ]
    when_clauses = " ".join(
        f"WHEN {fold} THEN {log_odds}"
        for fold, log_odds in enumerate(
            run_in_parallel(examples.sparkSession, *fit_tasks)
        )
    )
    return examples.selectExpr(
        "sku", "unsellable", f"1 / (1 + exp(-CASE fold {when_clauses} END)) AS risk"
    )


def _feature_sources(
    erp: Erp, actions: DataFrame, today: date
) -> list[tuple[DataFrame, dict[str, str]]]:
    def years_since(date_expr: str) -> str:
        return f"least(greatest(datediff({literal(today)}, {date_expr}) / 365, -1), {_MAX_AGE_YEARS})"

    unexpired_ratio = f"avg(int(raw_expiry >= {encode_julian_date(today)}))"
    last_update_age = years_since(f"max({decode_julian_date('raw_update_day')})")
    price_features = {
        "price_rows": "log1p(count(*))",
        "open_prices": unexpired_ratio,
        "first_price_age": years_since(f"min({decode_julian_date('raw_effective')})"),
        "last_price_age": years_since(f"max({decode_julian_date('raw_effective')})"),
        "price_update_age": last_update_age,
    }
    quote_features = {
        "quote_rows": "log1p(count(*))",
        "open_quotes": unexpired_ratio,
        "quote_update_age": last_update_age,
    }
    action_features = {
        "action_rows": "log1p(count(*))",
        "deletions": f"avg(int(action = {literal(DELETE_ACTION)}))",
        "action_age": years_since("CAST(max(updated_date) AS DATE)"),
    }
    return [
        (erp.prices, price_features),
        (erp.lines, quote_features),
        (actions, action_features),
    ]


def _fit_log_odds_expr(training: DataFrame, features: list[str]) -> str:
    """Fit a model and return its log-odds as a SQL expression, so that all folds are scored in one pass."""
    num_rows, num_unsellable = training.selectExpr(
        "count(*)", "count_if(unsellable)"
    ).first()
    if num_unsellable in (0, num_rows):
        return f"ln({num_unsellable + 1} / {num_rows - num_unsellable + 1})"
    labelled = training.selectExpr(*features, "double(unsellable) AS label")
    model = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4).fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(labelled)
    )
    terms = [
        f"{float(weight)!r}D * {feature}"
        for weight, feature in zip(model.coefficients, features)
    ]
    return " + ".join([f"{model.intercept!r}D", *terms])
