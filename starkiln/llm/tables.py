"""Source tables of a text corpus, with helpers for row keys, fold assignment and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.sources.tables import SourceTable

DOCUMENTS = SourceTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = SourceTable("labels", "doc_id bigint, quality int")
EMBEDDINGS = SourceTable("embeddings", "vec_id bigint, embedding array<double>")
PAGES = SourceTable("pages", "page_id bigint, url string, html string")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def row_key(*content_cols: str) -> Column:
    """Build a short, non-null key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64(*content_cols))


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows of a materialized table, regardless of its partitioning.

    A pre-filter passes only about ``2 * max_rows`` rows in total, whereas a plain top-k would emit ``max_rows`` rows
    from every task.
    """
    candidates = df.filter(uniform(*keys) * df.count() < 2 * max_rows + 50)
    return candidates.orderBy(uniform(*keys)).limit(max_rows)
