"""Small test corpora and brute-force reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id row rank count n a b token digest words lines keys votes kept quality component component_id original node "
    "n_words n_tokens p rate copies domain draw start variant origin key line_no position offset window"
).split()


def generate_text(seed, length, vocab_size=5000):
    """Generate sentences of synthetic words mixed with English stop words."""
    rng = random.Random(seed)
    stop_words = "the of and to a in is that".split()

    def generate_word():
        return "".join(
            "aeiou"[int(digit) % 5] + "bdfgklmnrs"[int(digit)]
            for digit in str(rng.randrange(vocab_size))
        )

    words = (
        rng.choice(stop_words) if rng.random() < 0.3 else generate_word()
        for _ in range(length)
    )
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "ONE"),
    (6, "Één\u00a0twee \u2003drie İ ΣΑΣ 中文 😀 \x00 e\u0301"),
    (7, "it's <|endoftext|> 3.5,  x!\r\n\r\n"),
    (8, "x" * 30_000),
    (9, generate_text(9, 40_000)),
    (10, generate_text(10, 80)),
    (10, generate_text(10, 80)),
    (11, "a lesser text"),
    (11, "z " + generate_text(11, 70)),
    (None, generate_text(12, 60)),
    (-(2**63), "again again again again again\nagain\nagain"),
    (2**63 - 1, generate_text(10, 80)),
]


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with up to three partitions and extra columns that collide with internal column names."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def texts_by_id(rows):
    """Normalize rows as the operators do: drop null IDs, treat null text as empty and keep the max text per ID."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return texts


def collect_by_id(df, *columns):
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def split_words(text):
    return text.encode().lower().split()


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def expected_near_duplicate_groups(texts, shingle_size, threshold):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    edges = [
        pair
        for pair in combinations(shingles, 2)
        if meets_jaccard_threshold(*map(shingles.get, pair), threshold)
    ]
    return {
        doc_id: (len(shingles[doc_id]), root)
        for doc_id, root in find_connected_components(shingles, edges).items()
    }


def expected_contamination(texts, items, window=13):
    """Return each document's word count, matched word positions and matching benchmark item IDs."""

    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index.setdefault(words[i : i + window], set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    report = {}
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in texts.items()):
        matches = [
            (i, n)
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        matched_ids = {
            str(item_id)
            for i, n in matches
            for item_id in ngram_index[words[i : i + n]]
            if item_id is not None
        }
        report[doc_id] = (
            len(words),
            {position for i, n in matches for position in range(i, i + n)},
            sorted(matched_ids),
        )
    return report


def expected_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
