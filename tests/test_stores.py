"""Tests for stored tables: loads are idempotent and interrupted writes leave the tables usable."""

import csv
import random
from datetime import date

import pytest

from pricegrove.jobs.ingest import ListingStore
from pricegrove.jobs.pair_counts import PairCountStore
from pricegrove.jobs.requoting import QuoteStore, price_requests_in_period
from pricegrove.operators import records
from pricegrove.operators.pairs import count_pairs
from pricegrove.operators.staging import checkpoint
from pricegrove.plans import loading
from pricegrove.schema import LINE_SCHEMA
from pricegrove.sources.csv_files import read_lines, read_records
from pricegrove.sources.tables import (
    read_ads,
    read_csv_with_inferred_schema,
    read_csv_with_schema,
    read_listings,
    read_optional_listings,
)
from tests.odd_tables import CSV_HEADER
from tests.support import assert_same_rows, shuffled_rows


def test_read_lines_preserves_line_numbers_across_partitions(spark, tmp_path):
    lines = [
        CSV_HEADER,
        *(f"Alba,model {number}" if number % 50 else "" for number in range(1, 2000)),
    ]
    (tmp_path / "large.csv").write_bytes("\r\n".join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        lines_df = read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines_df.rdd.getNumPartitions() > 5
    assert_same_rows(lines_df.drop("file_id"), enumerate(lines))


def test_quoted_line_breaks_are_preserved_across_partitions(spark, tmp_path):
    rng = random.Random(1)
    tokens = ["\n", "\n", "\r\n", "\r", '"', ",", "\\", " ", "é"]
    notes = ["".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(400)] + [
        "long\n" * 500
    ]
    rows = [
        (2**60 + index, note, rng.choice(notes[:400]))
        for index, note in enumerate(notes + notes[:9])
    ]
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("id", "first", "second"), *rows])
    (tmp_path / "plain.csv").write_text('second,id,other\n5" wheels,1.9\n"n/a",x\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    try:
        assert read_records(spark, str(tmp_path)).count() == len(rows) + 4
        df = read_csv_with_schema(
            spark, str(tmp_path), "id bigint, first string, second string"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(df, [*rows, (1, None, '5" wheels'), (None, None, None)])


def test_files_are_identified_by_name_and_contents_not_directory(spark, tmp_path):
    store = ListingStore(spark, str(tmp_path / "store"))
    first_csv = "Brand,Model,Price (M)\nA,a,1\nB,b,2\n"
    second_csv = "Price (M),Brand,Model\n3,C,c\n4,D,d\n5,E,e\n"
    for folder, text in (
        ("inbox", first_csv),
        ("inbox", second_csv),
        ("elsewhere", first_csv),
    ):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / "ads.csv").write_text(text)
        store.load(read_lines(spark, str(tmp_path / folder)))
    expected = zip("ABCDE", "abcde", [1.0, 2.0, 3.0, 4.0, 5.0])
    assert_same_rows(store.listings().select("brand", "model", "price_m"), expected)
    assert store.quarantine().count() == 0


def test_lines_with_conflicting_header_are_quarantined(spark, tmp_path):
    store = ListingStore(spark, str(tmp_path))
    for lines in (
        [(1, 0, "Brand,Model"), (1, 1, "A,a")],
        [(1, 0, "Model,Brand"), (1, 2, "b,B")],
    ):
        store.load(spark.createDataFrame(lines, LINE_SCHEMA).coalesce(1))
    assert_same_rows(store.listings().select("brand"), [("A",)])
    reason = records.CONFLICTING_HEADER
    assert_same_rows(
        store.quarantine(), [(1, 0, reason, "Model,Brand"), (1, 2, reason, "b,B")]
    )


@pytest.mark.parametrize(
    "first", ["line_no < 3", "line_no >= 3"], ids=["header first", "header last"]
)
def test_disjoint_batches_match_single_batch_counts(spark, odd, tmp_path, first):
    store = PairCountStore(spark, str(tmp_path))
    for condition in (first, f"NOT ({first})"):
        store.merge(odd.lines().where(condition))
    parsed_df = checkpoint(records.parse_records(odd.lines()))
    expected_df = count_pairs(records.to_typed_listings(parsed_df))
    assert_same_rows(store.counts().select(*expected_df.columns), expected_df)
    assert_same_rows(store.quarantine(), records.rejected(parsed_df))


def test_files_with_different_headers_are_unioned_and_assigned_ids(
    spark, odd, tmp_path
):
    (tmp_path / "a.csv").write_text(
        f"{CSV_HEADER}\nalba,one,2018.0,1e3,N/A,1500cc,manual,10\nalba,two\n",
        "utf-8-sig",
    )
    (tmp_path / "b.csv").write_text(
        'Price (M),Notes,Brand\n7,"new, unused",borun\n1,2,3,4\n'
    )
    listings_df = read_listings(spark, str(tmp_path), "csv")
    assert listings_df.dtypes == odd.listings().dtypes
    expected = [
        (1, "alba", "one", 2018, 1000.0, None, None, "manual", 10.0),
        (2, "alba", "two", *[None] * 6),
    ]
    assert_same_rows(listings_df, [*expected, (3, "borun", *[None] * 6, 7.0)])
    assert read_optional_listings(spark, str(tmp_path / "b.csv"), "csv").collect()[
        0
    ].asDict() == {"brand": "Borun"}


def test_read_ads_matches_columns_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("seats,price_lkr\n5,1e6\nNA,2000000\n")
    (tmp_path / "b.csv").write_text("ad_id,price_lkr,seats\n1,3,many\n1,4,True\n")
    ads_df = read_ads(spark, str(tmp_path), "csv")
    assert ads_df.columns == ["ad_id", "seats", "price_lkr"]
    assert_same_rows(
        ads_df.drop("ad_id"), [(5.0, 1e6), (None, 2e6), (None, 3.0), (1.0, 4.0)]
    )


def test_schema_is_inferred_across_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Whole,Gap,No. (km),Junk\n1,2, 3.5 ,4\n")
    (tmp_path / "b.csv").write_text("Junk,Whole,whole,Gap\n4cc, +7 ,x,N/A\n")
    df = read_csv_with_inferred_schema(spark, str(tmp_path))
    expected_types = {
        "Junk": "string",
        "Whole": "bigint",
        "Gap": "double",
        "No_ (km)": "double",
        "whole_": "string",
    }
    assert df.dtypes == [("row_id", "bigint"), *expected_types.items()]
    assert_same_rows(df, [(1, "4", 1, 2.0, 3.5, None), (2, "4cc", 7, None, None, "x")])


def test_optional_listings_allow_missing_files_but_raise_on_corrupt_files(
    spark, tmp_path
):
    assert read_optional_listings(spark, None) is None
    assert read_optional_listings(spark, str(tmp_path / "nothing"), "csv") is None
    assert loading.csv_reference_table(spark, str(tmp_path)).count() == 0
    # Simulate a corrupt Parquet file.
    (tmp_path / "broken.parquet").write_text("not Parquet at all")
    with pytest.raises(Exception, match="footer"):
        read_optional_listings(spark, str(tmp_path / "broken.parquet"))


def test_load_handles_overlapping_batches_late_headers_and_interruptions(
    spark, odd, tmp_path, stopping
):
    store = ListingStore(spark, str(tmp_path))
    lines_df = odd.lines()
    store.load(lines_df.where("line_no % 2 = 1"))
    with stopping():
        store.load(lines_df)
    assert store.listings().count() == 0
    assert {row.reason for row in store.quarantine().collect()} == {records.NO_HEADER}

    parsed_df = checkpoint(records.parse_records(lines_df))
    expected_report = loading.stream_csv_ingest(spark, odd.folder).collect()
    for _ in range(2):
        store.load(lines_df)
        assert_same_rows(store.listings(), records.to_typed_listings(parsed_df))
        assert_same_rows(store.quarantine(), records.rejected(parsed_df))
        assert_same_rows(store.report(), expected_report)


def test_merge_counts_each_record_exactly_once(spark, odd, tmp_path, stopping):
    store = PairCountStore(spark, str(tmp_path))
    store.initialize(odd.listings())
    initial_counts = store.counts().collect()
    with stopping():
        store.merge(odd.lines())
    assert_same_rows(store.counts(), initial_counts)

    store.merge(odd.lines().where("line_no < 3"))
    store.merge(odd.lines())
    merged_counts = store.counts().collect()
    columns = "brand", "model", "listing_count"
    assert_same_rows(
        store.counts().select(*columns),
        loading.merge_pair_counts(spark, odd.folder).select(*columns),
    )

    store.initialize(odd.listings())
    store.merge(odd.lines())
    assert_same_rows(store.counts(), merged_counts)


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, odd, tmp_path, stopping
):
    store = QuoteStore(spark, str(tmp_path))
    store.upsert(
        price_requests_in_period(
            odd.requests(), odd.model("previous"), "previous", before=date(2026, 2, 1)
        )
    )
    initial_quotes = store.quotes().collect()
    updates_df = price_requests_in_period(
        odd.requests(), odd.model(), "current", since=date(2026, 1, 1)
    )
    with stopping():
        store.upsert(updates_df)
    assert_same_rows(store.quotes(), initial_quotes)

    store.upsert(updates_df)
    upserted_quotes = store.quotes().collect()
    assert {row.outcome for row in upserted_quotes} == {"kept", "updated", "inserted"}
    rewritten_partitions = max(tmp_path.glob("0*")).glob("quotes/*=*")
    assert sorted(path.name for path in rewritten_partitions) == [
        "month=2026-01-01",
        "month=2026-02-01",
    ]

    store.upsert(updates_df)
    assert_same_rows(store.quotes(), upserted_quotes)
    assert len(store.folder.commits()) == 2


def test_records_within_a_block_are_not_shuffled_and_keep_their_line_numbers(
    spark, tmp_path
):
    csv_records = [
        f'{number},"first\n\n""third"", still\nfourth"' for number in range(6000)
    ]
    (tmp_path / "notes.csv").write_text("\n".join(["id,notes", *csv_records]))
    with shuffled_rows(spark) as shuffle_write_counts:
        rows = read_records(spark, str(tmp_path)).collect()
    assert_same_rows(
        rows,
        [
            (1, 0, "id,notes"),
            *((1, 1 + 4 * index, text) for index, text in enumerate(csv_records)),
        ],
    )
    assert sum(shuffle_write_counts) < 100
