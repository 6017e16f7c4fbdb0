"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from collections.abc import Sequence
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gablemark.llm.batches import map_texts
from gablemark.llm.hamming_trie import build_hamming_edges
from gablemark.llm.selection import filter_by_ids, exclude_by_ids
from gablemark.operators.components import connected_components
from gablemark.operators.joins import salted_join
from gablemark.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint as a long. A bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts. A text
    with fewer than `shingle_words` words is a single shingle. Null texts and texts without words have fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the integer `doc_id`, the `fingerprint` of the full `text` and a `component_id` for each input row.

    Documents share an edge if their fingerprints are within Hamming distance `max_distance`. `component_id` is the
    smallest id in the connected component. Texts without words form a regular group. Duplicate rows get identical
    results; ids must otherwise be unique, or their groups may merge. Rows with a null id have no edges and a null
    component. Other columns are ignored, and empty input produces empty output.

    Texts are read once and never shuffled. Fingerprints are deduplicated before edges are built.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(F.col("doc_id").cast("long"), fingerprint)
    )
    rows_with_id = fingerprints.dropna(subset="doc_id")
    nodes = materialize(
        rows_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(build_hamming_edges(nodes, max_distance))
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("least")
    )
    return salted_join(
        fingerprints, components, ["fingerprint"], "doc_id", "left"
    ).select(
        "doc_id",
        "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("least")).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group from `near_duplicate_groups`, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance).dropna(
        subset="doc_id"
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("component_id") == F.col("doc_id")).alias("leads"),
        F.count("*").alias("rows"),
    )
    # Join only the ids that need deduplication. If they can be broadcast, the texts are not shuffled.
    affected_ids = materialize(
        id_stats.filter(~F.col("leads") | (F.col("rows") > 1))
        .drop("rows")
        .hint("rebalance")
    )
    unaffected = exclude_by_ids(documents, affected_ids)
    tied_ids = affected_ids.filter("leads")
    if tied_ids.isEmpty():
        return unaffected
    first_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("first")
    return unaffected.unionByName(
        filter_by_ids(documents, tied_ids)
        .groupBy("doc_id")
        .agg(first_row)
        .select("first.*")
    )


def _compute_fingerprints(texts: Sequence[bytes], shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shifted = [
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        fingerprint_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view("<i8"))
