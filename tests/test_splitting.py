import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricegrove.operators.encoding import (
    fit_target_encoding,
    with_category_codes,
    with_ordered_target_encoding,
)
from pricegrove.operators.splitting import (
    TRAIN,
    filter_splits,
    with_exact_split,
    with_folds,
    with_split,
)
from pricegrove.operators.training_data import build_listing_training_set
from pricegrove.plans import preparation
from pricegrove.session import SLICE_ROWS
from tests.support import collect_as_dict, assert_same_rows, limits


def test_split_depends_only_on_key(spark):
    def expected_split(key: int) -> str:
        bucket = int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 100
        return "train" if bucket < 70 else "validation" if bucket < 85 else "test"

    assert collect_as_dict(with_split(spark.range(-50, 500), "id"), "id", "split") == {
        k: expected_split(k) for k in range(-50, 500)
    }


@pytest.mark.parametrize(
    "size, expected",
    [(0, [0, 0, 0]), (1, [0, 0, 1]), (10, [7, 1, 2]), (101, [70, 15, 16])],
)
def test_exact_split_sizes(spark, size, expected):
    counts = Counter(
        collect_as_dict(
            with_exact_split(spark.range(size), "id"), "id", "split"
        ).values()
    )
    assert [counts[split] for split in ("train", "validation", "test")] == expected


@pytest.mark.parametrize(
    "size, expected", [(2, [1, 1, 0, 0]), (50_003, [12_501, 12_501, 12_501, 12_500])]
)
def test_remainder_rows_are_assigned_to_first_folds(spark, size, expected):
    counts = dict(
        with_folds(spark.range(size), "id", {"fold": 4})
        .groupBy("fold")
        .count()
        .collect()
    )
    assert [counts.get(fold, 0) for fold in range(4)] == expected


def test_fold_assignment_is_random_and_independent_of_row_order(spark):
    def assign_folds(df, seed=42):
        return collect_as_dict(with_folds(df, "id", {"fold": 5}, seed), "id", "fold")

    folds = assign_folds(spark.range(5000))
    assert folds == assign_folds(spark.range(5000).orderBy(F.desc("id")).repartition(3))
    assert folds != assign_folds(spark.range(5000), seed=1)
    assert abs(np.corrcoef(list(folds), list(folds.values()))[0, 1]) < 0.05


def test_splits_and_folds_cover_expected_listings(spark, odd):
    hash_splits = collect_as_dict(
        build_listing_training_set(odd.listings()), "listing_id", "split"
    )
    exact_splits = collect_as_dict(
        preparation.split_exact_sizes(spark, odd.folder), "listing_id", "split"
    )
    assert (
        exact_splits.keys() == hash_splits.keys()
        and Counter(exact_splits.values())["train"] == 7 * len(hash_splits) // 10
    )

    fold_rows = preparation.kfold_assign(spark, odd.folder).collect()
    assert sorted(row.listing_id for row in fold_rows) == sorted(
        key for key in hash_splits if hash_splits[key] == "train"
    )
    for num_folds in (4, 5):
        fold_sizes = np.bincount([row[f"fold_of_{num_folds}"] for row in fold_rows])
        assert fold_sizes.tolist() == [
            len(fold) for fold in np.array_split(range(len(fold_rows)), num_folds)
        ]


@pytest.fixture
def coloured(spark):
    rows = [
        (1, "test", "red", 1000.0),
        (2, "train", "red", 10.0),
        (3, "train", "blue", 20.0),
        (4, "train", "red", 30.0),
        (5, "validation", "green", 1000.0),
    ]
    return spark.createDataFrame(
        rows, "id bigint, split string, colour string, price double"
    )


def test_ordered_target_encoding_uses_only_preceding_train_rows(coloured):
    encoded_df = with_ordered_target_encoding(coloured, "id", ["colour"], "price")
    assert collect_as_dict(encoded_df, "id", "colour_stat") == {
        1: 20.0,
        2: 20.0,
        3: 20.0,
        4: 15.0,
        5: 20.0,
    }


def test_unseen_categories_share_reserved_code(coloured):
    encoded_df = with_category_codes(coloured, ["colour"]).select(
        "id", "colour_code", "unseen_count"
    )
    assert_same_rows(
        encoded_df, [(1, 1, 0), (2, 1, 0), (3, 0, 0), (4, 1, 0), (5, 2, 1)]
    )


def test_encodings_without_train_rows(coloured):
    holdout_df = coloured.where("split <> 'train'")
    assert collect_as_dict(
        with_ordered_target_encoding(holdout_df, "id", ["colour"], "price"),
        "id",
        "colour_stat",
    ) == {1: None, 5: None}
    assert collect_as_dict(
        with_category_codes(holdout_df, ["colour"]), "id", "colour_code"
    ) == {1: 0, 5: 0}
    assert (
        with_ordered_target_encoding(
            holdout_df.limit(0), "id", ["colour"], "price"
        ).count()
        == 0
    )


def test_unseen_categories_fall_back_to_prior(coloured):
    encoding = fit_target_encoding(
        filter_splits(coloured, TRAIN).where("id > 2"), ["colour"], "price"
    )
    assert collect_as_dict(encoding.apply(coloured), "id", "colour") == {
        1: 27.5,
        2: 27.5,
        3: 22.5,
        4: 27.5,
        5: 25.0,
    }


def test_ordered_target_encoding_bounds_rows_sorted_per_task_across_features(spark):
    split_expr = "if(id % 4 = 3, 'test', 'train') AS split"
    df = spark.range(8000).selectExpr(
        "id",
        "'red' AS colour",
        "string(id % 3) AS trim",
        "double(id) AS price",
        split_expr,
    )
    with limits(spark, {SLICE_ROWS: 400}):
        encoded_df = with_ordered_target_encoding(df, "id", ["colour", "trim"], "price")
    partition_sizes = encoded_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 8000 and 2 * max(partition_sizes) <= 1.5 * 400
