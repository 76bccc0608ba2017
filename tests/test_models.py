"""Tests for model accuracy on held-out data and handling of small or empty training sets."""

import random
from decimal import Decimal

import numpy as np
import pytest

from pricebook.models.recommendations import (
    get_quoted_product_lines,
    recommend_product_lines,
)
from pricebook.operators.catalog import sku_line_map
from pricebook.queries import predictions
from pricebook.queries.delivery import QueryContext
from pricebook.queries.sql import load_statement
from pricebook.sources.tables import read_snapshot_table
from tests.made_up import LONG_AGO, NOW, generate_edge_case_tables, write_input_tables
from tests.support import assert_same_table, to_multiset, make_df, run_sql

MODELS = [
    predictions.predict_quote_discount,
    predictions.predict_discontinuation,
    predictions.segment_ship_tos,
    predictions.recommend_product_lines,
    predictions.recommend_lines_from_sales_log,
]


def test_discount_model_beats_mean_baseline_on_later_quotes(spark, medium_dir):
    train_mean_sql = """
        SELECT avg(discount) FROM quote_price
        WHERE NOT is_dummy AND discount > 0 AND discount <= 60 AND e1_updated_date < '2021-04-01'
    """
    train_mean = run_sql(medium_dir, train_mean_sql)[0][0].as_py()
    rmse_df = predictions.predict_quote_discount(spark, medium_dir).selectExpr(
        "sqrt(avg(pow(discount - predicted_discount, 2)))",
        f"sqrt(avg(pow(discount - {train_mean}, 2)))",
    )
    model_rmse, baseline_rmse = rmse_df.first()
    assert model_rmse <= 0.6 * baseline_rmse


@pytest.mark.parametrize(
    ("earlier", "expected"), [([], None), ([10], 10), ([10, 20], 15)]
)
def test_predicts_training_mean_for_unseen_features_regardless_of_actual_discount(
    spark, tmp_path, earlier, expected
):
    quotes = [
        {
            "discount": Decimal(discount),
            "e1_updated_date": LONG_AGO,
            "ppl": str(discount),
        }
        for discount in earlier
    ]
    quotes.append(
        {
            "discount": Decimal(55),
            "e1_updated_date": NOW,
            "quote_type": "",
            "min_order_quantity": -7,
        }
    )
    (row,) = predictions.predict_quote_discount(
        spark, write_input_tables(tmp_path, quote_price=quotes)
    ).collect()
    assert row.predicted_discount == (expected and pytest.approx(expected, rel=1e-3))


def test_unsellable_skus_have_higher_risk_scores(spark, medium_dir):
    scores_pdf = (
        predictions.predict_discontinuation(spark, medium_dir).toArrow().to_pandas()
    )
    unsellable_risk, sellable_risk = (
        scores_pdf.risk[scores_pdf.unsellable == label].to_numpy()
        for label in (True, False)
    )
    assert scores_pdf.sku.is_unique and scores_pdf.risk.between(0, 1).all()
    assert (unsellable_risk[:, None] > sellable_risk).mean() >= 0.8


def test_sku_risk_score_has_no_label_leakage(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    scores = []
    for stocking_type in "SD":
        branches = [
            *tables["item_branch"],
            {"sku": "new", "stocking_type": stocking_type},
        ]
        input_dir = write_input_tables(
            tmp_path / stocking_type, **tables | {"item_branch": branches}
        )
        scores.append(
            predictions.predict_discontinuation(spark, input_dir)
            .where("sku = 'new'")
            .first()
        )
    assert [score.unsellable for score in scores] == [False, True]
    assert scores[0].risk == pytest.approx(scores[1].risk)


def test_segments_are_compact_and_ship_tos_are_assigned_to_nearest_centroid(
    spark, medium_dir
):
    result = predictions.segment_ship_tos(spark, medium_dir).toArrow()
    assert_same_table(
        result.drop_columns("segment"),
        run_sql(medium_dir, load_statement("ship_to_measures")),
    )
    pdf = result.to_pandas()
    features = np.column_stack(
        [
            np.log(pdf.row_count),
            np.log(pdf.quote_count),
            pdf.fixed_share,
            pdf.parent_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.45 * (features**2).sum()
    )


def test_identical_ship_tos_share_a_segment(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, quote_price=[{"st": st} for st in range(3)]
    )
    assert (
        predictions.segment_ship_tos(spark, input_dir)
        .select("segment")
        .distinct()
        .count()
        == 1
    )


def test_recommendations_recover_held_out_product_line(spark):
    rng = random.Random(5)
    baskets = {
        st: rng.sample([f"trade{st % 4}-{line}" for line in range(6)], 5)
        for st in range(800)
    }
    held_out = {st: basket.pop() for st, basket in baskets.items()}
    quote_rows = [(line, st, None) for st, basket in baskets.items() for line in basket]
    quotes_df = make_df(
        spark,
        "sku string, st long, ppl string",
        [*quote_rows, *[("gone", st, "withdrawn") for st in baskets]],
    )
    sku_lines_df = make_df(
        spark, "sku string, ppl string", {(line, line) for line, _, _ in quote_rows}
    )
    ship_tos_df = make_df(
        spark,
        "st long, status string",
        [(0, "X"), *[(st, "S") for st in range(1, 801)]],
    )

    rows = recommend_product_lines(
        get_quoted_product_lines(quotes_df, sku_lines_df),
        sku_lines_df,
        ship_tos_df,
        top=2,
    ).collect()
    assert to_multiset((row.st, row.rank) for row in rows) == to_multiset(
        (st, rank) for st in range(1, 801) for rank in (1, 2)
    )
    assert not any(row.ppl in ("withdrawn", *baskets.get(row.st, [])) for row in rows)
    assert all(0 < row.score <= 1 for row in rows)
    # A popularity baseline would have a hit rate of about 10%.
    assert sum(row.ppl == held_out.get(row.st) for row in rows) >= 0.75 * len(held_out)


@pytest.mark.parametrize(
    ("source", "least_gain"), [("quote_price", 0.95), ("negotiation", 1.05)]
)
def test_recommendations_match_popularity_baseline_and_beat_it_when_industries_differ(
    spark, medium_dir, source, least_gain
):
    ctx = QueryContext(spark, medium_dir)
    terms_df = read_snapshot_table(spark, medium_dir, source).where("st IS NOT NULL")
    sku_lines_df = sku_line_map(ctx.erp.branches)
    quoted_pdf = (
        get_quoted_product_lines(terms_df, sku_lines_df)
        .toArrow()
        .to_pandas()
        .sort_values(["st", "ppl"])
    )
    held_out_pdf = (
        quoted_pdf[quoted_pdf.groupby("st").ppl.transform("size") >= 3]
        .groupby("st")
        .sample(1, random_state=0)
    )
    train_pdf = quoted_pdf.drop(held_out_pdf.index)

    train_df = make_df(
        spark, "st long, ppl string, skus long", train_pdf.itertuples(index=False)
    )
    recommendations_pdf = (
        recommend_product_lines(train_df, sku_lines_df, ctx.table("ship_to"))
        .toArrow()
        .to_pandas()
    )
    held_out_pdf = held_out_pdf[held_out_pdf.st.isin(recommendations_pdf.st)]
    popular_lines = train_pdf.ppl.value_counts().index
    lines_by_ship_to = train_pdf.groupby("st").ppl.agg(list)
    baseline_hits = sum(
        line in popular_lines.drop(lines_by_ship_to[st])[:5]
        for st, line in zip(held_out_pdf.st, held_out_pdf.ppl)
    )
    assert (
        len(held_out_pdf.merge(recommendations_pdf)) >= least_gain * baseline_hits > 0
    )


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []
