"""Pack tokenized documents into training sequences with little padding.

Only the histogram of piece lengths is collected to the driver. The resulting packing plan maps the n-th piece of each
length to a sequence and offset, so pieces only need to be ranked within their length::

    pieces = split_into_pieces(tokenize(documents, tokenizer_file, end_id), window)
    sequences = assemble_sequences(assign_pieces_to_sequences(pieces, window), window, pad_id)
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gablemark.llm.packing_plan import PackingPattern, plan_patterns
from gablemark.llm.tokens import ID_BYTES, pack_ids
from gablemark.session import shuffle_partitions
from gablemark.sources.tables import create_small_dataframe
from gablemark.storage.scratch import materialize

CONTEXT_WINDOW = 4096

_SHARDS_PER_TASK = 16


def split_into_pieces(tokenized: DataFrame, window: int = CONTEXT_WINDOW) -> DataFrame:
    """Split each document's `token_ids` into full windows and a remainder. Documents that fit a window are not split.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and its own `token_ids`.
    Null or empty `token_ids` produce no pieces, and duplicate rows produce duplicate pieces. Other columns are ignored.
    """
    start = F.col("start")
    doc_tokens = F.col("doc_tokens")
    return (
        tokenized.select(
            "doc_id",
            "token_ids",
            F.floor(F.length("token_ids") / ID_BYTES).alias("doc_tokens"),
        )
        .filter(doc_tokens > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), doc_tokens - 1, F.lit(window)))
        )
        .select(
            "doc_id",
            "start",
            F.least(doc_tokens - start, F.lit(window)).alias("length"),
            "doc_tokens",
            F.substring(
                "token_ids", (start * ID_BYTES + 1).cast("int"), window * ID_BYTES
            ).alias("token_ids"),
        )
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length`) a `sequence_id` and an `offset` in it, both contiguous from 0.

    Every row is assigned exactly once, including duplicates and null ids. Pieces of equal length are distributed by a
    hash of their id and start. Existing `sequence_id` and `offset` columns are replaced; all others are preserved.
    Empty input produces empty output. Raises ValueError if a length is not between 1 and `window`.
    """
    spark = pieces.sparkSession
    # The row id breaks ties between duplicates. Materialize it so that task retries rank them in the same order.
    wrapped = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    indexed = materialize(
        wrapped.select(
            "piece", "piece.length", F.monotonically_increasing_id().alias("row")
        )
    )
    histogram = dict(
        indexed.groupBy("length").count().orderBy("length").limit(window + 1).collect()
    )
    schema = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"
    slots = create_small_dataframe(
        spark, _iter_pattern_slots(plan_patterns(histogram, window)), schema
    )

    # Plan size is bounded by the window: each pattern exhausts a length, halves its count or completes a combination.
    return (
        _rank_within_length(indexed, histogram)
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(
    assigned_pieces: DataFrame, window: int = CONTEXT_WINDOW, pad_id: int = 0
) -> DataFrame:
    """Aggregate assigned pieces into one row per sequence: `sequence_id`, unpadded `length`, `token_ids` and `pieces`.

    Token ids are padded to `window` unless the length is a power of two. `pieces` holds each piece's `offset`, `length`,
    `doc_id` and `start`, used to build the attention mask during training. Each group has at most `window` tokens.
    """
    metadata = ("offset", "length", "doc_id", "start")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct(*metadata, "token_ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        F.col("pieces.token_ids"), F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        window
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.rpad(
            token_ids, (padded_length * ID_BYTES).cast("int"), F.lit(pack_ids([pad_id]))
        ).alias("token_ids"),
        F.transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def _iter_pattern_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple]:
    """Yield each length in each pattern with its rank range, pieces per sequence, first sequence id and first offset."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.pieces.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * pattern.repeats, count, sequence_id, offset
            next_rank[length] += count * pattern.repeats
            offset += count * length
        sequence_id += pattern.repeats


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` among pieces of equal length. Frequent lengths are sharded and ranked in parallel."""
    spark = pieces.sparkSession
    tokens = sum(length * count for length, count in histogram.items())
    shards = _SHARDS_PER_TASK * shuffle_partitions(spark)
    total = sum(histogram.values())
    shard_counts = [
        (n, 1 + max(count * shards // total, n * count * shards // tokens))
        for n, count in histogram.items()
    ]
    piece_hash = F.xxhash64("piece.doc_id", "piece.start")
    sharded = pieces.join(
        F.broadcast(
            create_small_dataframe(spark, shard_counts, "length long, shares long")
        ),
        "length",
    )
    sharded = sharded.withColumn("share", F.pmod(piece_hash, F.col("shares")))

    # The total shard count is at most the number of distinct lengths plus 2 * `shards`, regardless of the piece count.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy("length", "share")
        .count()
        .select("length", "share", rank_offset.alias("earlier"))
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "share").orderBy(piece_hash, "row")
    )
    ranked = sharded.withColumn("place", rank_in_shard).join(
        F.broadcast(shard_offsets), ["length", "share"]
    )
    return ranked.select(
        "piece", "length", (F.col("earlier") + F.col("place") - 1).alias("rank")
    )
