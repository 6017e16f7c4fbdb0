"""Null-safe lookup joins, salted joins and wildcard substring joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemark.session import shuffle_partitions

_ANCHOR_LENGTH = 3


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup `table` that has one row per key, using null-safe equality.

    Use this to join group aggregates back to their rows. A plain join would reuse the aggregate's partitioning,
    which stops adaptive query execution (AQE) from splitting skewed partitions. A null-safe join reshuffles both
    sides, so Spark broadcasts `table` if its runtime size is small, and splits skewed partitions otherwise.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on `keys`, salting `rows` with a hash of `spread_by` to spread hot keys across partitions.

    Each row of `table` is replicated only for the salt values that occur with its key, so a rare key costs one
    copy. Null keys never match. `rows` is read twice.
    """
    salted_df = rows.withColumn(
        "_salt",
        F.pmod(F.xxhash64(spread_by), F.lit(shuffle_partitions(rows.sparkSession))),
    )
    replicated_df = table.join(salted_df.select(*keys, "_salt").distinct(), list(keys))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salt(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join `table` if it is within ``spark.sql.autoBroadcastJoinThreshold``, otherwise use `salted_join`.

    Suits tables that are usually small but grow with the data, such as cities. Materialize `table` first so its size
    is measured rather than estimated. Neither strategy sends a whole hot key to one task, regardless of AQE settings.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold:
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, spread_by, how)


def contains_fragment(text: Column, fragment: Column) -> Column:
    """Check whether `text` contains `fragment`, treating '%' and '_' as SQL LIKE wildcards."""
    escaped_fragment = F.replace(fragment, F.lit("\\"), F.lit("\\\\"))
    return F.like(text, F.concat(F.lit("%"), escaped_fragment, F.lit("%")))


def match_fragments(texts: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return the distinct (text, fragment) pairs that satisfy `contains_fragment`.

    Each input has a single column. To avoid a cross join, each fragment gets a blocking key (its anchor): a short
    n-gram that every match must contain. It is then compared only with the texts that contain that n-gram.
    """
    (text,), (fragment,) = texts.columns, fragments.columns
    fragment_anchors = fragments.distinct().withColumn(
        "_anchor", _anchor(F.col(fragment))
    )
    text_ngrams = texts.distinct().withColumn(
        "_anchor", F.explode(_short_substrings(F.col(text)))
    )
    candidates = text_ngrams.join(fragment_anchors, "_anchor")
    return candidates.filter(contains_fragment(F.col(text), F.col(fragment))).select(
        text, fragment
    )


def _anchor(fragment: Column) -> Column:
    """Return the prefix of the fragment's longest literal segment, or an empty string if it is all wildcards."""
    segments = F.transform(
        F.split(fragment, "[%_]"),
        lambda text: F.struct(F.length(text), text.alias("text")),
    )
    return F.substring(F.array_max(segments)["text"], 1, _ANCHOR_LENGTH)


def _short_substrings(text: Column) -> Column:
    def extract_ngrams(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(starts, lambda start: F.substring(text, start, length))

    # The last start position is past the end of the string, which produces the empty anchor.
    return F.array_distinct(
        F.concat(*map(extract_ngrams, range(1, _ANCHOR_LENGTH + 1)))
    )
