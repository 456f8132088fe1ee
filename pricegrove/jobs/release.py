"""Release job: retrain, and promote the new model only if it has a lower validation error than the served one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.learning.boosting import BoostingParams
from pricegrove.learning.fitting import fit_boosted
from pricegrove.models.model import PriceModel
from pricegrove.models.scoring import predict
from pricegrove.operators.evaluation import compute_regression_metrics
from pricegrove.operators.splitting import TRAIN, VALIDATION, filter_splits
from pricegrove.operators.staging import checkpoint
from pricegrove.operators.training_data import build_listing_training_set
from pricegrove.schema import LISTING_ID, LISTING_PRICE, VEHICLE_COLUMNS
from pricegrove.sources.files import write_table
from pricegrove.sources.model_store import load_model, save_model, promote_model


def run_release(
    listings: DataFrame,
    new_ads: DataFrame,
    service: str,
    output: str,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Fit a candidate on the listings' train split and all new ads, and compare it with the model in ``service``.

    New ads are used only for training, so both models are evaluated on listings whose split is stable across runs.
    Writes ``candidate`` and ``comparison`` under ``output`` and returns the latter: the per-split RMSE of the old
    model, the candidate and the model served afterwards, and whether the candidate was promoted.
    """
    spark = listings.sparkSession
    old_model = load_model(spark, service)
    all_listings = listings.unionByName(
        new_ads.select(*VEHICLE_COLUMNS, LISTING_PRICE), allowMissingColumns=True
    )
    split = F.when(F.isnull(LISTING_ID), TRAIN).otherwise(F.col("split"))
    dataset = checkpoint(
        build_listing_training_set(all_listings).withColumn("split", split)
    )
    candidate = fit_boosted(
        filter_splits(dataset, TRAIN), VEHICLE_COLUMNS, LISTING_PRICE, params
    )
    save_model(candidate, f"{output}/candidate")

    def compute_rmse(model: PriceModel, alias: str) -> DataFrame:
        return compute_regression_metrics(
            predict(dataset, model), LISTING_PRICE
        ).select("split", "row_count", F.col("rmse").alias(alias))

    join_keys = ["split", "row_count"]
    comparison = checkpoint(
        compute_rmse(old_model, "old_rmse").join(
            compute_rmse(candidate, "candidate_rmse"), join_keys
        )
    )
    promoted = (
        not filter_splits(comparison, VALIDATION)
        .where("candidate_rmse < old_rmse")
        .isEmpty()
    )
    if promoted:
        promote_model(candidate, service)
    served_rmse = compute_rmse(load_model(spark, service), "served_rmse")
    return write_table(
        comparison.join(served_rmse, join_keys).withColumn("promoted", F.lit(promoted)),
        f"{output}/comparison",
    )
