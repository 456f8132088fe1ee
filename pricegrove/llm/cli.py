"""Prepare a text corpus for language models with Spark.

Inputs are Parquet tables. A command that filters or mixes writes ``documents``, which the next command can read,
beside a ``report`` with its verdict on every document.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricegrove.llm import warc
from pricegrove.llm.corpus import exclude_rejected
from pricegrove.llm.decontamination import find_contamination
from pricegrove.llm.language import fit_language_model, identify_languages
from pricegrove.llm.licenses import scan_licenses
from pricegrove.llm.line_dedup import remove_repeated_lines
from pricegrove.llm.mixing import sample_mixture, fit_domain_mixture
from pricegrove.llm.near_duplicates import find_near_duplicates
from pricegrove.llm.quality import score_quality
from pricegrove.llm.token_counts import count_tokens
from pricegrove.llm.token_files import write_token_files
from pricegrove.session import build_session, get_shared_folder
from pricegrove.sources.files import exists, write_table

Args = argparse.Namespace


def domain_weight(text: str) -> tuple[str, float]:
    name, weight = text.rsplit("=", 1)
    return name, float(weight)


_CLI_OPTIONS = {
    "documents": {"help": "a table with doc_id and text"},
    "benchmark": {"help": "a table with item_id and text"},
    "labelled": {"help": "a table with doc_id, text and the label to learn"},
    "pages": {"help": "a table with page_id, url and html"},
    "archives": {"help": "a path or glob of .warc.gz files"},
    "crawl": {"help": "a folder that archive or index-archives wrote"},
    "where": {"default": "true", "help": "a SQL condition on the index"},
    "tokenizer": {"help": "the JSON file of a tokenizer"},
    "end-id": {"type": int, "help": "the id appended to every document"},
    "min-probability": {
        "type": float,
        "default": 0.5,
        "help": "of being good, for a document to be kept",
    },
    "threshold": {
        "type": float,
        "default": 0.8,
        "help": "the Jaccard similarity from which texts match",
    },
    "shingle-words": {"type": int, "default": 5, "help": "the words in a shingle"},
    "window": {
        "type": int,
        "default": 13,
        "help": "the shared words in a row that count as a hit",
    },
    "domain-column": {"default": "domain", "help": "the label of the labelled table"},
    "weights": {
        "type": domain_weight,
        "nargs": "+",
        "default": (),
        "metavar": "DOMAIN=WEIGHT",
    },
    "budget": {
        "type": float,
        "default": 1.0,
        "help": "the mixture's tokens over those of the input",
    },
    "output": {"help": "a new folder for the results"},
}


def quality(spark: SparkSession, args: Args) -> None:
    """Drop documents that are probably junk."""
    docs = spark.read.parquet(args.documents)
    _write_filtered_documents(
        docs,
        score_quality(docs, min_probability=args.min_probability)[0],
        "NOT kept",
        args.output,
    )


def near_dedup(spark: SparkSession, args: Args) -> None:
    """Keep one document of each group of near copies."""
    docs = spark.read.parquet(args.documents)
    _write_filtered_documents(
        docs,
        find_near_duplicates(docs, args.shingle_words, args.threshold),
        "NOT kept",
        args.output,
    )


def decontaminate(spark: SparkSession, args: Args) -> None:
    """Drop documents that repeat a benchmark."""
    docs = spark.read.parquet(args.documents)
    benchmark = spark.read.parquet(args.benchmark)
    _write_filtered_documents(
        docs,
        find_contamination(docs, benchmark, args.window),
        "contaminated",
        args.output,
    )


def mix(spark: SparkSession, args: Args) -> None:
    """Drop and repeat documents until their domains have the target weights."""
    docs = spark.read.parquet(args.documents)
    labelled = spark.read.parquet(args.labelled)
    mixture = fit_domain_mixture(
        docs,
        labelled,
        args.domain_column,
        dict(args.weights) or None,
        budget=args.budget,
    )
    write_table(
        sample_mixture(docs, write_table(mixture.rates, f"{args.output}/report")),
        f"{args.output}/documents",
    )
    for domain, target in mixture.targets.items():
        print(
            f"{domain}: {mixture.expected[domain]:,.0f} tokens expected, {target:,.0f} aimed at"
        )


def line_dedup(spark: SparkSession, args: Args) -> None:
    """Write each text without the lines that repeat an earlier line of the corpus."""
    write_table(
        remove_repeated_lines(spark.read.parquet(args.documents), args.threshold),
        args.output,
    )


def languages(spark: SparkSession, args: Args) -> None:
    """Learn the column lang of the labelled table, and write each document's language."""
    model = fit_language_model(spark.read.parquet(args.labelled))
    write_table(
        identify_languages(spark.read.parquet(args.documents), model), args.output
    )


def licenses(spark: SparkSession, args: Args) -> None:
    """Write the licence of each document, which also needs a path."""
    write_table(scan_licenses(spark.read.parquet(args.documents)), args.output)


def count(spark: SparkSession, args: Args) -> None:
    """Write each document's size in bytes and tokens."""
    write_table(
        count_tokens(spark.read.parquet(args.documents), args.tokenizer), args.output
    )


def encode(spark: SparkSession, args: Args) -> None:
    """Write the documents as token files."""
    write_token_files(
        spark.read.parquet(args.documents), args.output, args.tokenizer, args.end_id
    )


def archive(spark: SparkSession, args: Args) -> None:
    """Write pages as indexed web archives."""
    warc.write_archives(spark.read.parquet(args.pages), args.output)


def index_archives(spark: SparkSession, args: Args) -> None:
    """Index existing web archives where they are."""
    warc.index_archives(spark, args.archives, args.output)


def fetch(spark: SparkSession, args: Args) -> None:
    """Write the pages of some indexed records as a table."""
    write_table(
        warc.read_pages(
            warc.read_index(spark, args.crawl).where(args.where), args.crawl
        ),
        args.output,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricegrove.llm", description=__doc__)
    parser.add_argument(
        "--work-folder",
        help="where intermediate results go if spark.checkpoint.dir is unset",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, options: str) -> None:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in (*options.split(), "output"):
            command.add_argument(
                f"--{name}",
                required="default" not in _CLI_OPTIONS[name],
                **_CLI_OPTIONS[name],
            )

    add(quality, "documents min-probability")
    add(near_dedup, "documents shingle-words threshold")
    add(decontaminate, "documents benchmark window")
    add(mix, "documents labelled domain-column weights budget")
    add(line_dedup, "documents threshold")
    add(languages, "documents labelled")
    add(licenses, "documents")
    add(count, "documents tokenizer")
    add(encode, "documents tokenizer end-id")
    add(archive, "pages")
    add(index_archives, "archives")
    add(fetch, "crawl where")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = build_session()
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already.")
    get_shared_folder(spark, args.work_folder)
    args.run(spark, args)


def _write_filtered_documents(
    docs: DataFrame, report: DataFrame, rejected: str, output: str
) -> None:
    stored = write_table(report, f"{output}/report")
    write_table(exclude_rejected(docs, stored.where(rejected)), f"{output}/documents")
