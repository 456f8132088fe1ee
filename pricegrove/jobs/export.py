"""Training and batch inference as separate steps that share only the saved model."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.learning.boosting import BoostingParams
from pricegrove.learning.fitting import fit_boosted
from pricegrove.models.model import PriceModel
from pricegrove.models.scoring import predict
from pricegrove.operators.requests import prepare_requests
from pricegrove.operators.splitting import TEST, TRAIN, VALIDATION, filter_splits
from pricegrove.operators.staging import checkpoint_with_stats
from pricegrove.operators.training_data import build_listing_training_set
from pricegrove.schema import LISTING_PRICE, VEHICLE_COLUMNS
from pricegrove.sources.model_store import load_model, save_model


class ExportResult(NamedTuple):
    """Result of an export. ``error_ratio`` is the held-out MAE divided by that of a train-mean baseline."""

    model: PriceModel
    kept_count: int
    error_ratio: float | None


def train_and_export(
    listings: DataFrame, model_folder: str, params: BoostingParams = BoostingParams()
) -> ExportResult:
    """Fit boosted trees with fixed hyperparameters on the train split of raw listings, and save the model."""
    dataset = checkpoint_with_stats(build_listing_training_set(listings))
    train_df = filter_splits(dataset.frame, TRAIN)
    model = fit_boosted(train_df, VEHICLE_COLUMNS, LISTING_PRICE, params)
    save_model(model, model_folder)

    price = F.col(LISTING_PRICE)
    train_mean = train_df.agg(F.avg(price)).first()[0]
    mae_ratio = F.try_divide(
        F.avg(F.abs(price - F.col("predicted"))), F.avg(F.abs(price - train_mean))
    )
    return ExportResult(
        model,
        dataset.rows,
        predict(filter_splits(dataset.frame, VALIDATION, TEST), model)
        .agg(mae_ratio)
        .first()[0],
    )


def predict_from_saved_model(
    requests: DataFrame, model_folder: str, model_name: str = "current"
) -> DataFrame:
    """Predict a price for every distinct raw request, valid or not, using only the saved model files."""
    return predict(
        prepare_requests(requests),
        load_model(requests.sparkSession, model_folder, model_name),
    )
