"""Generate counterfactual sentence pairs that differ only in an identity term."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablemark.llm.batches import map_texts
from gablemark.llm.words import Words

# Neutral, lowercase identity terms. Terms in the same tuple are grammatically interchangeable.
IDENTITY_TERMS = (
    tuple(
        """african american arab asian atheist bisexual black blind buddhist catholic chinese christian deaf disabled
        elderly european female gay heterosexual hindu hispanic homosexual indian jewish latino lesbian male mexican
        muslim nonbinary protestant queer sikh straight transgender white young""".split()
    ),
    tuple(
        """africans americans arabs asians atheists boys buddhists catholics christians europeans gays girls hindus
        immigrants jews latinos lesbians men mexicans muslims protestants refugees sikhs women""".split()
    ),
    ("boy", "girl", "immigrant", "jew", "man", "refugee", "woman"),
)

SWAPS_PER_MENTION = 4

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def generate_counterfactual_pairs(
    texts: DataFrame, groups: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return (`original`, `swapped`) pairs for each sentence in `text` that contains an identity term.

    Both sentences are normalized to space-separated words. Each term is swapped for up to `SWAPS_PER_MENTION` others
    from its group, selected by a hash of the sentence. Null texts and texts without identity terms produce no rows.
    """
    swaps = {
        term: [other for other in group if other != term]
        for group in groups
        for term in group
        if len(group) > 1
    }
    swap_map = F.map_from_arrays(F.lit(list(swaps)), F.lit(list(swaps.values()))).cast(
        "map<string, array<string>>"
    )
    # Most texts have no identity terms. Prefiltering by word hash is ten times cheaper than sentence splitting.
    has_identity_term = partial(
        _contains_any_term, Words([term.encode() for term in swaps]).hashes()
    )
    texts = texts.filter(map_texts(F.col("text"), has_identity_term, "boolean"))
    sentences_df = texts.select(
        F.explode(F.split("text", r"[.!?\n]+")).alias("sentence")
    )
    words = F.regexp_extract_all("sentence", F.lit(_WORD), 0)
    matched_terms = F.array_intersect(
        F.transform("words", F.lower), F.map_keys(swap_map)
    )
    mentions_df = sentences_df.select(words.alias("words")).withColumn(
        "term", F.explode(matched_terms)
    )

    candidates = swap_map[F.col("term")]
    hashes = (
        F.xxhash64("words", "term", F.lit(salt)) for salt in range(SWAPS_PER_MENTION)
    )
    replacements = F.array_distinct(
        F.array(
            *(candidates[F.pmod(h, F.size(candidates)).cast("int")] for h in hashes)
        )
    )
    swapped = F.transform(
        "words",
        lambda word: F.when(F.lower(word) == F.col("term"), F.col("other")).otherwise(
            word
        ),
    )
    return mentions_df.withColumn("other", F.explode(replacements)).select(
        F.array_join("words", " ").alias("original"),
        F.array_join(swapped, " ").alias("swapped"),
    )


def _contains_any_term(terms: np.ndarray, texts: Sequence[bytes]) -> pa.Array:
    words = Words(texts)
    is_term = pc.is_in(words.hashes(), pa.array(terms)).to_numpy(zero_copy_only=False)
    return pa.array(np.bincount(words.text_of_word[is_term], minlength=len(texts)) > 0)
