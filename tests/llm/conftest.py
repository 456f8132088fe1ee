import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(small_dir):
    """Return the texts of the smallest sample corpus, keyed by document ID."""
    return dict(
        zip(
            *pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture
def nothing_is_small(spark):
    """Disable broadcasting and lower the slice size so that tiny tables exercise the large-table code paths."""
    overrides = {
        "spark.pricegrove.broadcastBytes": "0",
        "spark.pricegrove.sliceRows": "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
