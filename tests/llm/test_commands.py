import pytest

from pricegrove.llm import cli, queries
from pricegrove.llm.pretokens import resolve_tokenizer_path
from pricegrove.llm.token_files import read_token_files
from tests.llm.support import collect_by_id


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, *options):
        cli.main([command, *options, "--output", str(tmp_path / command)])
        return str(tmp_path / command)

    return run_command


def test_pipeline_from_raw_documents_to_upsampled_token_file(spark, small_dir, run):
    raw_path = docs_path = f"{small_dir}/documents.parquet"
    for step in (
        ["quality"],
        ["near-dedup"],
        ["decontaminate", "--benchmark", f"{small_dir}/benchmark.parquet"],
    ):
        output_dir = run(*step, "--documents", docs_path)
        input_count = spark.read.parquet(docs_path).count()
        docs_path = f"{output_dir}/documents"
        assert (
            0
            < spark.read.parquet(docs_path).count()
            < input_count
            == spark.read.parquet(f"{output_dir}/report").count()
        )

    mix_dir = run(
        "mix",
        "--documents",
        docs_path,
        "--labelled",
        raw_path,
        "--domain-column",
        "lang",
        "--weights",
        "en=1",
        "es=1",
    )
    tokenizer_path = resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    tokens_dir = run(
        "encode",
        "--documents",
        f"{mix_dir}/documents",
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        "0",
    )
    copies = collect_by_id(
        spark.read.parquet(f"{mix_dir}/report").where("copies > 0"), "copies"
    )
    assert max(copies.values()) > 1
    assert (
        collect_by_id(
            read_token_files(spark, tokens_dir).groupBy("doc_id").count(), "count"
        )
        == copies
    )


def test_reports_have_one_row_per_document(spark, tmp_path, run):
    docs_path = str(tmp_path / "documents")
    rows = [
        (1, "the first line", "en", "a/b.txt"),
        (2, "die erste Zeile", "de", "a/c.txt"),
        (3, None, None, None),
    ]
    spark.createDataFrame(
        rows, "doc_id long, text string, lang string, path string"
    ).coalesce(1).write.parquet(docs_path)
    tokenizer_path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    for step in (
        ["line-dedup"],
        ["licenses"],
        ["languages", "--labelled", docs_path],
        ["count", "--tokenizer", tokenizer_path],
    ):
        assert sorted(
            row.doc_id
            for row in spark.read.parquet(
                run(*step, "--documents", docs_path)
            ).collect()
        ) == [1, 2, 3]


def test_pages_are_archived_indexed_and_fetched(spark, small_dir, run):
    pages_path = f"{small_dir}/pages.parquet"
    crawl_dir = run(
        "index-archives",
        "--archives",
        run("archive", "--pages", pages_path) + "/archives/*",
    )
    fetched = spark.read.parquet(
        run("fetch", "--crawl", crawl_dir, "--where", "page_id > 5")
    )
    assert (
        collect_by_id(fetched, "html")
        == collect_by_id(
            spark.read.parquet(pages_path).where("page_id > 5").fillna(""), "html"
        )
        != {}
    )
    with pytest.raises(SystemExit):
        run("archive", "--pages", pages_path)
