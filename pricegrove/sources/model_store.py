"""Save and load models as a directory of plain Parquet tables that any Spark job can read.

``saved_models.parquet`` has one row per model with its ordered feature list, ``model_nodes.parquet`` one
row per tree node and, for models with target encoding, ``model_categories.parquet`` one row per category.
A *service* directory holds versioned model directories; loading from it uses the latest version.
"""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricegrove.models.model import BOOSTED, FOREST, NODE_SCHEMA, PriceModel
from pricegrove.operators.encoding import TargetEncoding
from pricegrove.operators.staging import checkpoint_with_stats
from pricegrove.sources.commits import CommitLog
from pricegrove.sources.files import exists, write_table

MODELS = "saved_models.parquet"
NODES = "model_nodes.parquet"
CATEGORIES = "model_categories.parquet"

# The last four columns are optional. They let the loader detect missing files.
_MODEL_COLUMN_TYPES = {
    "model_name": "string",
    "model_family": "string",
    "target_column": "string",
    "bias": "double",
    "learning_rate": "double",
    "features": "array<string>",
    "encoded_features": "array<string>",
    "category_prior": "double",
    "category_count": "bigint",
    "node_count": "bigint",
}
_CATEGORY_SCHEMA = "feature string, category string, mean double"


class ModelLoadError(RuntimeError):
    """Raised when a saved model or its feature list is missing, incomplete or unreadable."""


def read_models(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the metadata of all models in a directory."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _MODEL_COLUMN_TYPES.items()
    )
    return spark.read.schema(schema).parquet(f"{model_dir}/{MODELS}")


def read_nodes(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the tree nodes of all models in a directory."""
    return spark.read.schema(f"model_name string, {NODE_SCHEMA}").parquet(
        f"{model_dir}/{NODES}"
    )


def save_model(model: PriceModel, model_dir: str, name: str = "current") -> None:
    """Save a model to a directory that has none yet. Metadata is written last, so a partial export never loads."""
    name_col = F.lit(name).alias("model_name")
    write_table(model.nodes.select(name_col, "*"), f"{model_dir}/{NODES}")
    metadata = {
        "model_name": name,
        "model_family": model.family,
        "target_column": model.target,
        "bias": model.bias,
        "learning_rate": model.learning_rate,
        "features": list(model.features),
        "node_count": model.node_count,
    }
    if encoding := model.encoding:
        write_table(
            encoding.table.frame.select(name_col, "*"), f"{model_dir}/{CATEGORIES}"
        )
        metadata |= {
            "encoded_features": list(encoding.features),
            "category_prior": encoding.prior,
            "category_count": encoding.table.rows,
        }
    values = (
        F.lit(metadata.get(column)).cast(data_type).alias(column)
        for column, data_type in _MODEL_COLUMN_TYPES.items()
    )
    write_table(
        model.nodes.sparkSession.range(1, numPartitions=1).select(*values),
        f"{model_dir}/{MODELS}",
    )


def promote_model(model: PriceModel, service_dir: str) -> None:
    """Atomically publish a model as the latest version in ``service_dir``. Earlier versions are retained."""
    with CommitLog(model.nodes.sparkSession, service_dir).commit("model") as commit_dir:
        save_model(model, commit_dir)


def load_features(
    spark: SparkSession, model_dir: str, name: str = "current"
) -> list[str]:
    """Load a saved model's ordered feature list."""
    model_dir = CommitLog(spark, model_dir).newest() or model_dir
    try:
        return _read_model_row(spark, model_dir, name).features
    except (ValueError, PySparkException, Py4JJavaError) as error:
        raise ModelLoadError(
            f"Cannot load the feature list of model {name!r} from {model_dir}: {error}"
        ) from error


def load_model(
    spark: SparkSession, model_dir: str, name: str = "current"
) -> PriceModel:
    """Load and validate a model, so that no job scores with an incomplete one."""
    model_dir = CommitLog(spark, model_dir).newest() or model_dir
    try:
        metadata = _read_model_row(spark, model_dir, name)
        model = PriceModel(
            family=metadata.model_family,
            target=metadata.target_column,
            features=tuple(metadata.features),
            bias=metadata.bias,
            learning_rate=metadata.learning_rate,
            nodes=_filter_by_model_name(read_nodes(spark, model_dir), name),
            encoding=_load_target_encoding(spark, model_dir, metadata),
        )
        _validate_trees(model, metadata.node_count)
    except (ValueError, PySparkException, Py4JJavaError) as error:
        raise ModelLoadError(
            f"Cannot load model {name!r} from {model_dir}: {error}"
        ) from error
    return model


def _filter_by_model_name(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("model_name") == name).drop("model_name")


def _read_model_row(spark: SparkSession, model_dir: str, name: str) -> Row:
    if not exists(spark, f"{model_dir}/{MODELS}"):
        raise ValueError(f"there is no {MODELS}")
    rows = read_models(spark, model_dir).where(F.col("model_name") == name).head(2)
    if len(rows) != 1:
        raise ValueError(f"{MODELS} must list it exactly once")
    if not rows[0].features:
        raise ValueError("its feature list is missing")
    if rows[0].model_family not in (BOOSTED, FOREST):
        raise ValueError(f"its family {rows[0].model_family!r} is unknown")
    return rows[0]


def _load_target_encoding(
    spark: SparkSession, model_dir: str, metadata: Row
) -> TargetEncoding | None:
    if not metadata.encoded_features:
        return None
    categories = spark.read.schema(f"model_name string, {_CATEGORY_SCHEMA}").parquet(
        f"{model_dir}/{CATEGORIES}"
    )
    table = checkpoint_with_stats(
        _filter_by_model_name(categories, metadata.model_name)
    )
    if table.rows != metadata.category_count:
        raise ValueError(
            f"{CATEGORIES} holds {table.rows} of its {metadata.category_count} categories"
        )
    return TargetEncoding(
        tuple(metadata.encoded_features), metadata.category_prior, table
    )


def _validate_trees(model: PriceModel, expected_node_count: int | None) -> None:
    if not model.tree_sizes or expected_node_count not in (None, model.node_count):
        raise ValueError(f"{NODES} lacks some or all of its nodes")
    for tree in model.tree_sizes:
        if tree.nodes != 2 * tree.leaves - 1:
            raise ValueError(f"tree {tree.tree_no} is incomplete")
        if tree.strays:
            raise ValueError(
                f"tree {tree.tree_no} tests a column that its feature list lacks"
            )
