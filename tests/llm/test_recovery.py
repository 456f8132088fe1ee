"""Check that results are unchanged after simulated task failures and executor data loss."""

from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from pricegrove.llm import queries, task_files, warc
from pricegrove.llm.near_duplicates import find_near_duplicates
from tests.llm.support import (
    collect_by_id,
    mutate_text,
    expected_near_duplicate_groups,
    generate_text,
    table,
)

ROWS = [(i, mutate_text(generate_text(i % 5, 200), i, 1)) for i in range(30)]


def fail_first_attempts(monkeypatch):
    """Fail the first attempt of every task that writes a file, leaving an orphaned file behind."""
    original_create = task_files.create

    @contextmanager
    def failing_create(uri):
        with original_create(uri) as sink:
            yield sink
        if not TaskContext.get().attemptNumber():
            raise OSError("lost for the test")

    monkeypatch.setattr(task_files, "create", failing_create)


def test_token_files_ignore_shards_from_failed_attempts(spark, tmp_path, monkeypatch):
    expected = sorted(
        queries.token_round_trip(table(spark, ROWS), str(tmp_path / "calm")).collect()
    )
    fail_first_attempts(monkeypatch)
    assert (
        sorted(
            queries.token_round_trip(
                table(spark, ROWS), str(tmp_path / "rough")
            ).collect()
        )
        == expected
    )
    assert len(list(tmp_path.glob("rough/shards/*.ids"))) == 2 * len(
        list(tmp_path.glob("rough/shards/*.idx"))
    )


def test_warc_index_ignores_archives_from_failed_attempts(spark, tmp_path, monkeypatch):
    fail_first_attempts(monkeypatch)
    output_dir = str(tmp_path / "crawl")
    index_df = warc.write_archives(
        table(spark, ROWS),
        output_dir,
        id_column="doc_id",
        url_column="key",
        html_column="text",
    )
    assert collect_by_id(warc.read_pages(index_df, output_dir), "html") == dict(ROWS)
    assert (
        len(list(tmp_path.glob("crawl/archives/*")))
        == 2 * index_df.select("archive").distinct().count()
    )


def test_near_duplicates_survive_loss_of_shuffle_files_and_cached_blocks(spark):
    groups_df = find_near_duplicates(table(spark, ROWS))
    expected = expected_near_duplicate_groups(dict(ROWS), 5, 0.8)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_by_id(groups_df, "n_shingles", "component_id") == expected
