"""Tests that a release promotes only a better model and that an interrupted release keeps the served model."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pricegrove.jobs.release import run_release
from pricegrove.learning.boosting import BoostingParams
from pricegrove.operators.training_data import build_listing_training_set
from pricegrove.schema import VEHICLE_COLUMNS
from pricegrove.sources.commits import CommitLog
from pricegrove.sources.model_store import load_model, promote_model
from tests.support import collect_as_dict


def test_release_is_safe_to_interrupt_and_promotes_only_better_models(
    spark, odd, tmp_path, stopping
):
    serving_dir = str(tmp_path / "service")
    weak_model = replace(odd.model("previous"), bias=500.0)
    promote_model(weak_model, serving_dir)
    new_ads = (
        odd.listings()
        .where("price_m between 1 and 100")
        .limit(4)
        .withColumn("model", F.lit("New"))
    )
    new_ads = new_ads.withColumn("brand", F.lit("Brand"))

    def release(run_name: str):
        return run_release(
            odd.listings(),
            new_ads,
            serving_dir,
            str(tmp_path / run_name),
            BoostingParams(trees=3, depth=2),
        )

    with stopping():
        release("stopped")
    assert load_model(spark, serving_dir).features == weak_model.features

    report_df = release("first")
    split_sizes = collect_as_dict(
        build_listing_training_set(odd.listings()).groupBy("split").count(),
        "split",
        "count",
    )
    assert collect_as_dict(report_df, "split", "row_count") == split_sizes | {
        "train": split_sizes["train"] + 4
    }
    assert all(
        row.promoted and row.served_rmse == pytest.approx(row.candidate_rmse)
        for row in report_df.collect()
    )
    assert load_model(spark, serving_dir).features == VEHICLE_COLUMNS

    # Retraining on the same data ties with the served model, and promotion requires a strict improvement.
    assert all(
        not row.promoted and row.served_rmse == pytest.approx(row.old_rmse)
        for row in release("tie").collect()
    )
    previous_commit, _ = CommitLog(spark, serving_dir).commits()
    assert load_model(spark, previous_commit).bias == weak_model.bias
