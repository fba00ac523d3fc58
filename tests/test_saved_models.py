"""Test saving models in one run and loading them for scoring in another."""

from datetime import datetime

import pytest

from shelfrank.errors import SavedModelError, TrainingError
from shelfrank.plans import product_models
from shelfrank.plans.saved_models import (
    saved_model_scoring_job,
    score_with_saved_models,
    train_product_models,
)
from tests.shops import (
    make_wishlist_driven_counts,
    make_wishlist_driven_shop,
    make_shop_from_counts,
    write_shop,
)

SIGNAL_COLUMNS = [
    "clicks",
    "adds_to_cart_from_wishlist",
    "no_of_adds_to_cart",
    "no_of_purchases",
]
WEIGHT_COLUMNS = ["w_clicks", "w_wishlist", "w_cart", "w_purchase"]
LATER_COUNTS = {1: (400, 1, 1, 1), 777: (5, 60, 5, 5)}
CUTOFF = datetime(2023, 6, 26)


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """Return the model directory and scores for the wishlist-driven shop, with two products' events added at the cutoff."""
    base_dir = tmp_path_factory.mktemp("saved")
    shop = make_wishlist_driven_shop()
    for feed, rows in make_shop_from_counts(LATER_COUNTS).items():
        shop[feed] = shop[feed] + [
            {**row, "timestamp": "2023-06-26 00:00:00"} for row in rows
        ]
    settings = {
        "model_dir": f"{base_dir}/models",
        "arrived_before": CUTOFF,
        "trees": 5,
        "rounds": 3,
    }
    scores_df = saved_model_scoring_job(
        spark, write_shop(base_dir / "data", shop), **settings
    )
    return (
        base_dir / "models",
        scores_df.toPandas().set_index(["model", "product_id"]).sort_index(),
    )


def test_signals_are_scaled_by_training_min_max_without_clipping(saved):
    _, scores = saved
    assert scores.index[scores.is_new].tolist() == [
        ("boosting", 777),
        ("forest", 777),
        ("huber", 777),
    ]
    clicks = [counts[0] for counts in make_wishlist_driven_counts().values()]
    assert scores.clicks["forest", 1] == pytest.approx(
        (clicks[0] + 400 - min(clicks)) / (max(clicks) - min(clicks))
    )
    assert scores[WEIGHT_COLUMNS].sum(axis=1).to_numpy() == pytest.approx(1)
    weighted_signals = scores[SIGNAL_COLUMNS] * scores[WEIGHT_COLUMNS].to_numpy()
    assert scores.popularity_score.to_numpy() == pytest.approx(
        weighted_signals.sum(axis=1)
    )


def test_post_cutoff_events_do_not_affect_other_products(spark, saved, planted_dir):
    model_dir, scores = saved
    baseline = score_with_saved_models(
        spark, planted_dir, model_dir=str(model_dir)
    ).toPandas()
    baseline = baseline[baseline.product_id != 1].set_index(["model", "product_id"])
    assert baseline.equals(scores.loc[baseline.index, baseline.columns])


@pytest.mark.parametrize(
    ("model", "job", "size"),
    [
        ("forest", product_models.forest_purchase_predictions, {"trees": 5}),
        ("boosting", product_models.boosted_purchase_predictions, {"rounds": 3}),
        ("huber", product_models.huber_purchase_predictions, {}),
    ],
)
def test_loaded_model_predictions_match_freshly_trained_model(
    spark, saved, planted_dir, model, job, size
):
    expected = (
        job(spark, planted_dir, **size)
        .toPandas()
        .set_index("product_id")
        .prediction.drop(1)
    )
    assert saved[1].prediction[model][expected.index].to_numpy() == pytest.approx(
        expected.to_numpy()
    )


def test_rejects_missing_or_partially_saved_model(spark, planted_dir, tmp_path):
    with pytest.raises(SavedModelError):
        score_with_saved_models(spark, planted_dir, model_dir=str(tmp_path))
    # Create a fake version manifest that references model files that were never written.
    (tmp_path / "forest/versions").mkdir(parents=True)
    (tmp_path / "forest/versions/0000000001.json").write_text(
        '{"number": 1, "writes": ["lost"]}'
    )
    with pytest.raises(SavedModelError, match="forest"):
        score_with_saved_models(spark, planted_dir, model_dir=str(tmp_path))


def test_saves_nothing_when_training_data_is_insufficient(spark, planted_dir, tmp_path):
    with pytest.raises(TrainingError, match="only 0 occur"):
        train_product_models(
            spark,
            planted_dir,
            model_dir=str(tmp_path),
            arrived_before=datetime(2023, 6, 25, 10),
        )
    assert not any(tmp_path.iterdir())
