"""Filter, exclude or sample documents by id. Id matching is null-safe, and no columns are added or renamed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`."""
    return _join_on_doc_id(documents, ids, "left_semi")


def exclude_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids`."""
    return _join_on_doc_id(documents, ids, "left_anti")


def sample_by_id(df: DataFrame, size: int) -> DataFrame:
    """Return the `size` rows with the smallest `doc_id` hashes, or all rows if there are fewer. Scans `df` twice."""
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    # Prefilter with a loose threshold. Otherwise every task would send `size` rows to the final top-k task.
    candidates = df.filter(id_hash <= 2.0**63 * (2 * size + 100) / max(df.count(), 1))
    return candidates.orderBy(id_hash, "doc_id").limit(size)


def _join_on_doc_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_condition = F.col("document.doc_id").eqNullSafe(F.col("listed.doc_id"))
    return documents.alias("document").join(
        ids.select("doc_id").alias("listed"), join_condition, how
    )
