"""The document schema, and the join and materialization helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegrove.operators.joins import skew_aware_join
from pricegrove.operators.staging import Staged, checkpoint, checkpoint_with_stats
from pricegrove.session import BROADCAST_BYTES, new_work_folder
from pricegrove.sources.files import write_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **extra_columns: str
) -> DataFrame:
    """Return one row per ``doc_id`` with a non-null ``text`` and ``extra_columns`` (alias=source) cast to strings."""
    selected = df.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
        *(
            F.col(source).cast("string").alias(alias)
            for alias, source in extra_columns.items()
        ),
    )
    return deduplicate_by_id(selected, "doc_id", ["text", *extra_columns])


def deduplicate_by_id(df: DataFrame, id_column: str, order_by: list[str]) -> DataFrame:
    """Drop rows with a null id and keep, for each id, the row with the greatest ``order_by`` values.

    Only the ids are shuffled to detect duplicates, so a table without duplicates avoids a full shuffle.
    """
    non_null_df = df.where(F.col(id_column).isNotNull())
    counts = non_null_df.groupBy(F.col(id_column).alias("id")).count()
    duplicates = checkpoint_with_stats(
        counts.where("count > 1").select(F.col("id").alias(id_column))
    )
    if not duplicates.rows:
        return non_null_df
    packed = non_null_df.select(
        F.col(id_column).alias("id"),
        F.struct("*").alias("row"),
        F.struct(*order_by).alias("rank"),
    )
    duplicate_ids = broadcast_if_small(duplicates.select(F.col(id_column).alias("id")))
    deduplicated = (
        packed.join(duplicate_ids, "id", "semi")
        .groupBy("id")
        .agg(F.max_by("row", "rank").alias("row"))
    )
    return (
        packed.join(duplicate_ids, "id", "anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def broadcast_if_small(table: DataFrame | Staged) -> DataFrame:
    """Add a broadcast hint to one side of a join on unique ids if it fits the size limit; otherwise it is shuffled."""
    staged = table if isinstance(table, Staged) else checkpoint_with_stats(table)
    can_broadcast = staged.size <= BROADCAST_BYTES.of(staged.frame.sparkSession)
    return F.broadcast(staged.frame) if can_broadcast else staged.frame


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write a wide intermediate result to the shared folder, so that later steps read only the columns they need."""
    return write_table(df, new_work_folder(df.sparkSession, name))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def exclude_rejected(
    df: DataFrame,
    rejected: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Anti-join the documents against the ``doc_id`` values of ``rejected``, preserving all columns.

    Rows with a null id are also dropped, and duplicate ids keep the row with the greatest text.
    """
    rejected_ids = broadcast_if_small(rejected.select(F.col("doc_id").alias(id_column)))
    deduplicated = deduplicate_by_id(df, id_column, [text_column])
    return deduplicated.join(
        rejected_ids, deduplicated[id_column] == rejected_ids[id_column], "anti"
    )


def sample_per_label(docs: DataFrame, label_column: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` documents per non-null label by id hash, with the rank within the label in ``draw``.

    Each label is first downsampled to about twice the limit, so no task has to rank all documents of a large label.
    """
    labels = checkpoint(docs.select("doc_id", label_column).dropna())
    with_counts = skew_aware_join(
        labels, labels.groupBy(label_column).count(), [label_column], "inner"
    )
    downsampled = with_counts.where(
        (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("count") <= 2 * limit + 50
    )
    rank = F.row_number().over(
        Window.partitionBy(label_column).orderBy(F.xxhash64("doc_id"))
    )
    sampled_ids = downsampled.select("doc_id", rank.alias("draw")).where(
        F.col("draw") <= limit
    )
    return docs.join(broadcast_if_small(sampled_ids), "doc_id")
