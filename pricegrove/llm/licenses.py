"""Detect the license of every file in a directory tree, using only DataFrame operations.

Notices and license files are compared with templates by the cosine similarity of their sparse TF-IDF vectors. A file
that declares no license inherits one from the license file in its nearest ancestor directory.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricegrove.llm.corpus import broadcast_if_small, documents, materialize_table
from pricegrove.llm.license_templates import PROPRIETARY, TEMPLATES
from pricegrove.operators.joins import skew_aware_join
from pricegrove.operators.staging import Staged, checkpoint, checkpoint_with_stats

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-.][\w-]+)?(\.(txt|md|rst))?$"
)

_LINE_END = r"\r\n?|\n"
_COMMENT_MARKER = r"^(//|--|\.\.|[#*;%!>]|(?i:rem|dnl)\b)?"
_COMMENT_BRACKETS = {
    "/*": "*/",
    "<!--": "-->",
    "(*": "*)",
    "{-": "-}",
    "=begin": "=end",
    '"""': '"""',
    "'''": "'''",
}

# Upper bound on (1 + ln(n))^2 / n, the squared sublinear term frequency per occurrence.
_MAX_SQUARED_TF_PER_OCCURRENCE = 4 / math.e
_ROUNDING_DIGITS = 9


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.5,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``similarity``, ``origin`` and ``declared_in`` for every file.

    ``templates`` are (license name, template text) pairs. ``origin`` is ``notice`` or ``license_file`` if the file's
    own text reaches ``min_similarity``, ``inherited`` if a license file in an ancestor directory does, and otherwise
    ``none``, with null in the other columns. ``declared_in`` is the id of the file that declares the license.

    If a file or directory has several matches, a license grant takes precedence over a bare reservation of rights.
    Among overlapping passages only the longest is kept, so an excerpt never outranks the text that contains it.
    Remaining ties are broken by highest similarity, then license name, then smallest id.

    Paths are slash-separated. A file with a null path takes no part in inheritance, and a null text declares no
    license. Rows with a null id are dropped, and rows that share an id are deduplicated by keeping the maximum
    text.
    """
    docs = documents(files, id_column, text_column, path=path_column).withColumns(
        {
            "is_license_file": F.coalesce(
                F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
            ),
            "directory": F.expr(
                "array_remove(split(regexp_replace(path, '(^|/)[^/]*$', ''), '/'), '')"
            ),
        }
    )
    declared_licenses = _find_declared_licenses(docs, templates, min_similarity)
    file_tree = checkpoint(
        docs.drop("text").join(broadcast_if_small(declared_licenses), "doc_id", "left")
    )

    resolved_match = F.coalesce("own", "inherited")
    origin = (
        F.when(
            F.col("own").isNotNull(),
            F.when(F.col("is_license_file"), "license_file").otherwise("notice"),
        )
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return skew_aware_join(
        file_tree, _resolve_inherited_licenses(file_tree), ["directory"]
    ).select(
        "doc_id",
        "path",
        resolved_match.license.alias("license"),
        (1 - resolved_match.distance).alias("similarity"),
        origin.alias("origin"),
        resolved_match.doc_id.alias("declared_in"),
    )


def _find_declared_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best template match, in column ``own``, for each file that has one.

    License files are first matched on their full text. No passage can outrank a grant found that way, so only the
    remaining files are split into passages.
    """
    num_licenses = len(dict(templates))
    template_terms = _build_template_terms(docs.sparkSession, templates, num_licenses)
    max_idf = math.log(1 + num_licenses)
    license_files = docs.where("is_license_file")
    full_matches = _match_passages(
        license_files.selectExpr("doc_id", "text AS passage"),
        template_terms,
        max_idf,
        min_similarity,
    )
    grants = checkpoint_with_stats(full_matches.where("NOT match.reserved"))
    remaining_docs = docs.where("NOT is_license_file").union(
        license_files.join(broadcast_if_small(grants), "doc_id", "anti")
    )
    passage_matches = _match_passages(
        _extract_candidate_passages(
            remaining_docs, template_terms, max_idf, min_similarity
        ),
        template_terms,
        max_idf,
        min_similarity,
    )
    matches = grants.frame.unionByName(_keep_longest_matches(passage_matches))
    return matches.groupBy("doc_id").agg(
        F.min(F.struct("match.*", "doc_id")).alias("own")
    )


def _extract_candidate_passages(
    docs: DataFrame, template_terms: Staged, max_idf: float, min_similarity: float
) -> DataFrame:
    """Return each ``passage`` that could reach ``min_similarity``, with its ``first`` line and ``length`` in lines."""

    def extract_passages(lines: Column) -> Column:
        def build_candidate(span: Column) -> Column:
            start = F.shiftright(span, 32).cast("int")
            length = span.bitwiseAND((1 << 32) - 1).cast("int")
            span_lines = F.slice(lines, start + 1, length)
            # Any remaining "mit" refers to the license. Uppercase it so that it survives being tokenized again.
            passage = F.replace(
                F.array_join(F.flatten(span_lines["words"]), " "),
                F.lit("mit"),
                F.lit("MIT"),
            )
            candidate = F.struct(
                start.alias("first"), length.alias("length"), passage.alias("passage")
            )
            return F.when(_can_reach_similarity(span_lines, min_similarity), candidate)

        return F.filter(
            F.transform(_candidate_spans(lines), build_candidate),
            lambda candidate: candidate.isNotNull(),
        )

    tokenized = docs.withColumn(
        "words", F.transform(F.split("text", _LINE_END), _tokenize)
    )
    return tokenized.select(
        "doc_id",
        F.inline(_let(_line_weights(template_terms, max_idf), extract_passages)),
    )


def _candidate_spans(lines: Column) -> Column:
    """Return the line spans to compare, each encoded as its start line and length packed into one long.

    The spans are: each line, alone and with the next; each comment block and paragraph; each run of lines mostly in
    the template vocabulary, which separates an unmarked notice from the surrounding text; and the full text.
    """
    num_lines = F.size(lines)
    indices = F.sequence(F.lit(0), num_lines - 1)

    def pack_span(start: Column, end: Column) -> Column:
        return F.shiftleft(start.cast("long"), 32) + F.least(end, num_lines) - start

    def split_blocks(is_block_start: Callable[[Column], Column]) -> Column:
        block_starts = F.filter(
            indices, lambda i: F.when(i > 0, is_block_start(i)).otherwise(True)
        )
        return _let(
            block_starts,
            lambda starts: F.transform(
                starts, lambda start, i: pack_span(start, F.get(starts, i + 1))
            ),
        )

    def split_runs(line_labels: Column) -> Column:
        return _let(
            line_labels,
            lambda labels: split_blocks(lambda i: labels[i] != labels[i - 1]),
        )

    def split_by_layout(trimmed_lines: Column) -> Column:
        def is_comment_boundary(i: Column) -> Column:
            opens_comment = F.exists(
                F.lit(list(_COMMENT_BRACKETS)),
                lambda delimiter: trimmed_lines[i].startswith(delimiter),
            )
            follows_comment = F.exists(
                F.lit(list(_COMMENT_BRACKETS.values())),
                lambda delimiter: trimmed_lines[i - 1].endswith(delimiter),
            )
            return opens_comment | follows_comment

        markers = F.transform(
            trimmed_lines, lambda line: F.regexp_extract(line, _COMMENT_MARKER, 0)
        )
        paragraph_labels = F.zip_with(
            markers,
            lines,
            lambda marker, line: F.struct(marker, F.size(line["words"]) > 0),
        )
        return F.concat(
            split_blocks(is_comment_boundary),
            split_runs(markers),
            split_runs(paragraph_labels),
        )

    return F.array_distinct(
        F.concat(
            F.transform(indices, lambda i: pack_span(i, i + 1)),
            F.transform(indices, lambda i: pack_span(i, i + 2)),
            _let(
                F.transform(
                    F.split("text", _LINE_END), lambda line: F.btrim(line, F.lit(" \t"))
                ),
                split_by_layout,
            ),
            split_runs(
                F.transform(
                    lines,
                    lambda line: 2 * F.size(line["foreign"]) <= F.size(line["words"]),
                )
            ),
            F.array(pack_span(F.lit(0), num_lines)),
        )
    )


def _line_weights(template_terms: Staged, max_idf: float) -> Column:
    """Map each line in column ``words`` to its ``words``, its out-of-vocabulary words (``foreign``) and a ``mass``.

    ``mass`` sums the squared IDF, normalized by ``max_idf``, over all occurrences of terms that may be in a template.
    Every bigram of vocabulary words is weighted at ``max_idf``, as is a bigram that may continue on the next line.
    """
    vocabulary = (
        template_terms.frame.where(~F.col("term").contains(" "))
        .groupBy("idf")
        .agg(F.collect_set("term"))
        .collect()
    )
    # Words contain only letters and digits, so they need no SQL escaping.
    words_by_weight = {
        (idf / max_idf) ** 2: ", ".join(f"'{word}'" for word in words)
        for idf, words in sorted(vocabulary)
    }
    when_clauses = " ".join(
        f"WHEN word IN ({words}) THEN {weight}D"
        for weight, words in words_by_weight.items()
    )
    weight_sql = (
        f"CASE WHEN word NOT IN ({', '.join(words_by_weight.values())}) THEN 0D {when_clauses} END"
        if words_by_weight
        else "0D"
    )

    def summarize_line(line: Column) -> Column:
        words, weights = line["words"], line["squares"]
        bigram_starts = F.filter(
            weights,
            lambda weight, i: (weight > 0) & ~F.get(weights, i + 1).eqNullSafe(0.0),
        )
        mass = F.aggregate(
            weights,
            F.size(bigram_starts).cast("double"),
            lambda acc, weight: acc + weight,
        )
        oov_words = F.filter(words, lambda _, i: weights[i] == 0)
        return F.struct(
            words.alias("words"), oov_words.alias("foreign"), mass.alias("mass")
        )

    lines = F.expr(
        f"transform(words, line -> struct(line AS words, transform(line, word -> {weight_sql}) AS squares))"
    )
    return F.transform(lines, summarize_line)


def _can_reach_similarity(lines: Column, min_similarity: float) -> Column:
    """Return false only if the combined lines have a cosine similarity below ``min_similarity`` with every template.

    The squared cosine is at most the fraction of the vector's squared norm that comes from template terms. Outside
    those terms, n distinct out-of-vocabulary words contribute n unigrams and at least n - 1 bigrams at maximum IDF.
    """
    max_vocab_mass = _MAX_SQUARED_TF_PER_OCCURRENCE * F.aggregate(
        lines["mass"], F.lit(0.0), lambda acc, mass: acc + mass
    )
    min_oov_mass = 2 * F.size(F.array_distinct(F.flatten(lines["foreign"]))) - 1
    min_fraction = max(min_similarity - 10**-_ROUNDING_DIGITS, 0.0) ** 2
    return (max_vocab_mass > 0) & (
        max_vocab_mass * (1 - min_fraction) >= min_oov_mass * min_fraction
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often the lambdas in ``body`` reference it."""
    return F.transform(F.array(value), body)[0]


def _tokenize(text: Column) -> Column:
    """Split into lowercase words. "Mit" and "mit" are read as German for "with" unless the text mentions a license."""
    disambiguated = F.when(F.lower(text).contains("licen"), text).otherwise(
        F.regexp_replace(text, r"\b[Mm]it\b", "with")
    )
    normalized = F.replace(F.lower(disambiguated), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _term_frequencies(passages: DataFrame) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram, per passage ``key``.

    Terms are counted within their passage's row to avoid a shuffle.
    """

    def add_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.filter(bigrams, lambda bigram: bigram.isNotNull()))

    def count_sorted_terms(terms: Column) -> Column:
        def compute_tf(end: Column, prev_end: Column) -> Column:
            return F.struct(
                terms[end].alias("term"),
                (1 + F.log(end - F.coalesce(prev_end, F.lit(-1)))).alias("tf"),
            )

        run_ends = F.transform(
            terms,
            lambda term, i: F.when(
                term != F.coalesce(F.get(terms, i + 1), F.lit("")), i
            ),
        )
        return _let(
            F.filter(run_ends, lambda i: i.isNotNull()),
            lambda ends: F.transform(
                ends, lambda end, i: compute_tf(end, F.get(ends, i - 1))
            ),
        )

    return passages.select(
        "key",
        F.inline(
            _let(
                F.sort_array(_let(_tokenize(F.col("passage")), add_bigrams)),
                count_sorted_terms,
            )
        ),
    )


def _build_template_terms(
    spark: SparkSession, templates: Sequence[tuple[str, str]], num_licenses: int
) -> Staged:
    """Return each template's terms with ``idf``, L2-normalized weight (``unit``) and template count (``holders``).

    IDF is computed over the licenses rather than the corpus, so it measures how well a term distinguishes licenses
    and a file's match never depends on other files.
    """
    rows = (
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("passage"))
        for name, text in templates
    )
    templates_df = spark.range(0, 1, 1, 1).select(
        F.posexplode(F.array(*rows)).alias("key", "row")
    )
    templates_df = checkpoint(templates_df.select("key", "row.*"))
    terms = _term_frequencies(templates_df).join(
        F.broadcast(templates_df.select("key", "license")), "key"
    )
    with_idf = terms.withColumns(
        {
            "idf": F.log(
                1
                + num_licenses
                / F.size(F.collect_set("license").over(Window.partitionBy("term")))
            ),
            "holders": F.count("*").over(Window.partitionBy("term")),
        }
    )
    norms = with_idf.groupBy("key").agg(F.expr("sqrt(sum(pow(tf * idf, 2))) AS norm"))
    with_norms = with_idf.join(F.broadcast(norms), "key")
    return checkpoint_with_stats(
        with_norms.selectExpr(
            "term",
            "key AS template",
            "license",
            "idf",
            "holders",
            "tf * idf / norm AS unit",
        )
    )


def _match_passages(
    candidates: DataFrame, template_terms: Staged, max_idf: float, min_similarity: float
) -> DataFrame:
    """Return the rows whose ``passage`` matches a template, replacing that column with the best ``match``."""
    passages = materialize_table(
        candidates.withColumn("key", F.unhex(F.md5("passage"))), "license-passages"
    )
    matches = _find_best_templates(
        passages.select("key", "passage").dropDuplicates(["key"]),
        template_terms,
        max_idf,
        min_similarity,
    )
    return skew_aware_join(passages.drop("passage"), matches, ["key"], "inner").drop(
        "key"
    )


def _find_best_templates(
    passages: DataFrame, template_terms: Staged, max_idf: float, min_similarity: float
) -> DataFrame:
    """Return the best ``match`` of each distinct passage that has one, as a struct that sorts better matches first.

    Out-of-vocabulary terms are weighted at ``max_idf``.
    """
    weight = F.col("tf") * F.coalesce("idf", F.lit(max_idf))
    # The join yields one row per template containing the term, so divide its squared weight among those rows.
    norm_contribution = weight * weight / F.coalesce("holders", F.lit(1))
    by_template = skew_aware_join(
        _term_frequencies(passages), template_terms, ["term"]
    ).groupBy("key", "template", "license")
    dot_products = by_template.agg(
        F.sum(weight * F.col("unit")).alias("product"),
        F.sum(norm_contribution).alias("part"),
    )
    norm = F.sqrt(F.sum("part").over(Window.partitionBy("key")))
    similarity = F.col("similarity")
    cosines = dot_products.withColumn(
        "similarity", F.round(F.col("product") / norm, _ROUNDING_DIGITS)
    )
    match = F.struct(
        (F.col("license") == PROPRIETARY).alias("reserved"),
        (1 - similarity).alias("distance"),
        "license",
    )
    return (
        cosines.where(similarity >= min_similarity)
        .groupBy("key")
        .agg(F.min(match).alias("match"))
    )


def _keep_longest_matches(matches: DataFrame) -> DataFrame:
    """Keep the longest of a file's overlapping matches, treating grants and reservations of rights separately."""
    matches = matches.withColumn("reserved", F.col("match.reserved"))
    partition_cols = ["doc_id", "reserved"]
    span_window = Window.partitionBy(*partition_cols).orderBy("first", "length")
    max_prev_end = F.max(F.col("first") + F.col("length")).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_group_starts = matches.withColumn("apart", F.col("first") >= max_prev_end)
    with_group_ids = with_group_starts.withColumn(
        "notice", F.count_if("apart").over(span_window)
    )
    max_length = F.max("length").over(Window.partitionBy(*partition_cols, "notice"))
    return (
        with_group_ids.withColumn("longest", max_length)
        .where("length = longest")
        .select("doc_id", "match")
    )


def _resolve_inherited_licenses(file_tree: DataFrame) -> DataFrame:
    """Return each directory's license match from its nearest ancestor (or itself) with a matched license file."""
    licenses_by_dir = file_tree.where("is_license_file AND own IS NOT NULL").groupBy(
        F.col("directory").alias("ancestor")
    )
    ancestors = F.expr(
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    dir_ancestors = (
        file_tree.select("directory")
        .dropna()
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    candidates = skew_aware_join(
        dir_ancestors,
        licenses_by_dir.agg(F.min("own").alias("granted")),
        ["ancestor"],
        "inner",
    )
    return candidates.groupBy("directory").agg(
        F.max_by("granted", F.size("ancestor")).alias("inherited")
    )
