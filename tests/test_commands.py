"""End-to-end tests for the CLI jobs and their outputs."""

import csv
import json

import pandas as pd
import pytest

from pricegrove import cli
from pricegrove.jobs.ingest import ListingStore
from pricegrove.jobs.pair_counts import PairCountStore
from pricegrove.jobs.requoting import QuoteStore
from pricegrove.models.scoring import predict
from pricegrove.plans import explaining, scoring
from pricegrove.schema import CSV_HEADERS, VEHICLE_COLUMNS
from pricegrove.sources.model_store import load_model
from pricegrove.streaming.quotes import QuoteStream
from tests.support import collect_as_dict, assert_same_rows


def run(command: str, **options) -> None:
    argv = command.split()
    for name, value in options.items():
        argv += [
            f"--{name.replace('_', '-')}",
            *map(str, value if isinstance(value, list) else [value]),
        ]
    cli.main(argv)


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.fixture(scope="module")
def listing_files(small, tmp_path_factory):
    """Write the sample listings to two CSV files with opposite column orders and return their directory."""
    csv_dir = tmp_path_factory.mktemp("listing-files")
    listings_pdf = pd.read_parquet(small.path("car_listings"))[
        list(CSV_HEADERS)
    ].rename(columns=CSV_HEADERS)
    listings_pdf[::2].to_csv(csv_dir / "even.csv", index=False)
    listings_pdf.iloc[1::2, ::-1].to_csv(csv_dir / "odd.csv", index=False)
    return csv_dir


def test_train_boosted_writes_all_reports_and_matching_model(
    spark, listing_files, tmp_path, read
):
    grid = {"trees": [2, 30], "depth": 4, "learning_rate": 0.3, "folds": 2}
    run("train-boosted", listings=listing_files, format="csv", output=tmp_path, **grid)

    assert {(row.trees, row.r2 > 0.7) for row in read("metrics").collect()} == {
        (30, True)
    }
    assert read("grid_scores").count() == 2 and read("shapley_summary").count() == 7
    assert (
        read("profile/shape").first().row_count
        == collect_as_dict(read("filtering"), "stage", "row_count")["before"]
        == 3000
    )
    for name in (
        "missing_values",
        "category_counts",
        "categories",
        "distributions",
        "rare_pairs",
        "rare_pair_counts",
    ):
        assert read(f"profile/{name}").count() > 0
    split_sizes = collect_as_dict(read("split_sizes"), "split", "row_count")
    assert split_sizes == {
        split: read(f"training_set/split={split}").count()
        for split in ("train", "validation", "test")
    }
    assert read("extreme_errors").count() == sum(
        collect_as_dict(read("extreme_rates"), "split", "extreme_count").values()
    )
    assert read("worst_predictions").count() == 30

    for split, rmse in collect_as_dict(read("metrics"), "split", "rmse").items():
        (log_path,) = tmp_path.glob(f"learning_curve/tsv/split={split}/*.csv")
        header, *lines = csv.reader(log_path.read_text().splitlines(), delimiter="\t")
        assert header == ["iter", "RMSE"] and [int(line[0]) for line in lines] == list(
            range(30)
        )
        assert float(lines[-1][1]) == pytest.approx(rmse)
    json_log = "".join(
        path.read_text() for path in tmp_path.glob("learning_curve/train_json/*.json")
    )
    assert [json.loads(line)["iter"] for line in json_log.splitlines()] == list(
        range(30)
    )

    model = load_model(spark, str(tmp_path / "model"))
    assert model.features == VEHICLE_COLUMNS
    assert (
        predict(read("residuals"), model, "again").where("again <> predicted").count()
        == 0
    )


def test_train_forest_writes_all_reports_and_model(spark, small, tmp_path, read):
    ads_pdf = pd.read_parquet(small.path("numeric_ads")).drop(columns="ad_id")
    ads_pdf.to_csv(tmp_path / "ads.csv", index=False)
    grid = {
        "trees": 20,
        "depth": [1, 8],
        "min_split": 5,
        "min_leaf": 2,
        "max_features": "sqrt",
        "folds": 2,
    }
    run("train-forest", ads=tmp_path / "ads.csv", format="csv", output=tmp_path, **grid)

    assert {(row.depth, row.r2 > 0.5) for row in read("metrics").collect()} == {
        (8, True)
    }
    assert (
        read("shape").first()[:2] == (len(ads_pdf), 28)
        and read("top_features").count() == 20
    )
    assert (
        read("test_predictions").count()
        == collect_as_dict(read("split_sizes"), "split", "row_count")["test"]
    )
    assert list(load_model(spark, str(tmp_path / "model")).features) == list(
        ads_pdf.columns[:-1]
    )


def test_exported_model_supports_pricing_and_monitoring(
    small, listing_files, tmp_path, read, capsys
):
    run(
        "export",
        listings=listing_files,
        format="csv",
        output=tmp_path / "model",
        trees=10,
        depth=3,
        learning_rate=0.3,
    )
    run("serve", model=tmp_path / "model", service=tmp_path / "live")
    run(
        "price",
        model=tmp_path / "live",
        requests=small.path("quote_requests"),
        output=tmp_path / "prices",
    )
    assert read("prices").where("predicted between -100 and 1000").count() == 600
    run(
        "watch-errors",
        model=tmp_path / "model",
        listings=small.path("car_listings"),
        store=tmp_path / "errors",
    )
    assert (
        "extreme_count" in capsys.readouterr().out
        and read("errors/*/updated").count() > 10
    )


def test_quote_writes_quotes_rejections_and_explanations(spark, odd, tmp_path, read):
    inputs = {
        "requests": odd.path("quote_requests"),
        "listings": odd.path("car_listings"),
    }
    run("quote", model=odd.folder, output=tmp_path, **inputs)
    assert (
        read("quotes").count() + read("rejected").where("size(reasons) > 0").count()
        == 120
    )
    assert read("top_features").count() == 7
    expected_df = explaining.top_drivers(spark, odd.folder).join(
        read("quotes"), "request_id", "left_semi"
    )
    assert_same_rows(
        read("drivers").where("base_value is not null").drop("base_value"), expected_df
    )


def test_quote_tolerates_missing_listings_but_requires_model(odd, tmp_path, read):
    options = {
        "requests": odd.path("quote_requests"),
        "listings": tmp_path / "absent",
        "output": tmp_path,
    }
    with pytest.raises(SystemExit, match="Cannot load model 'current'"):
        run("quote", model=tmp_path / "absent", **options)
    with pytest.raises(ValueError, match="seat_count"):
        run("quote --strict", model=odd.folder, model_name="previous", **options)
    assert not list(tmp_path.iterdir())
    run("quote", model=odd.folder, **options)
    assert {row.warning_count for row in read("quotes").collect()} == {0}


def test_error_analysis_matches_standalone_reports(spark, odd, tmp_path, read):
    run("errors", model=odd.folder, listings=odd.path("car_listings"), output=tmp_path)
    for report in (
        scoring.residuals,
        scoring.extreme_errors,
        scoring.worst_predictions,
    ):
        run(
            f"report {report.__name__}",
            tables=odd.folder,
            output=tmp_path / "reports" / report.__name__,
        )
        expected_df = read(f"reports/{report.__name__}")
        assert_same_rows(
            read(report.__name__).select(*expected_df.columns), expected_df
        )


def test_refitted_model_supports_requoting_and_streaming(spark, odd, tmp_path):
    run(
        "refit",
        model=odd.folder,
        listings=odd.path("car_listings"),
        output=tmp_path / "model",
    )
    options = {"model": tmp_path / "model", "requests": odd.path("quote_requests")}
    run("requote", store=tmp_path / "quotes", since="2026-02-01", **options)
    assert {
        row.request_day.month
        for row in QuoteStore(spark, str(tmp_path / "quotes")).quotes().collect()
    } == {2}
    run("stream-quotes", store=tmp_path / "stream", **options)
    stream = QuoteStream(spark, str(tmp_path / "stream"))
    assert stream.quotes().count() + stream.rejected().count() == 120


def test_ingest_and_merge_counts_are_idempotent(spark, listing_files, tmp_path):
    for _ in range(2):
        run("ingest", lines=listing_files, format="csv", store=tmp_path / "listings")
        run(
            "merge-counts", lines=listing_files, format="csv", store=tmp_path / "counts"
        )
    assert ListingStore(spark, str(tmp_path / "listings")).listings().count() == 3000
    assert (
        PairCountStore(spark, str(tmp_path / "counts"))
        .counts()
        .groupBy()
        .sum("listing_count")
        .first()[0]
        == 3000
    )


def test_stream_ingest_and_watch_requests_process_all_input(odd, tmp_path, read):
    run("stream-ingest", lines=odd.path("listing_lines"), store=tmp_path / "listings")
    assert read("listings/*/files").count() == 9
    inputs = {
        "requests": odd.path("quote_requests"),
        "listings": odd.path("car_listings"),
    }
    run("watch-requests", store=tmp_path / "days", **inputs)
    assert sum(row.request_count for row in read("days/*/added").collect()) == 120
