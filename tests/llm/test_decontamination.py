import random
import re

import pytest
from gablemark.llm.decontamination import drop_contaminated, find_contamination, winnow
from gablemark.llm.words import SpanHasher, Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
    write_table,
)
from tests.support import values


def benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


def words_of(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_overlap(text: str | None, items: list, window: int) -> tuple:
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words)):
            if size and tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_positions),
        sorted(matched_item_ids),
    )


@pytest.mark.parametrize(("window", "shortest"), [(10, 10), (10, 5), (10, 0), (3, 2)])
def test_contamination_matches_brute_force_search(spark, window, shortest):
    rng = random.Random(shortest)

    def make_random_text(word_count: int) -> str:
        return "".join(
            rng.choice(["a", "A", "bé"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(word_count)
        )

    items = [
        None,
        "...",
        "a " * 12,
        *(make_random_text(size) for size in range(shortest, 25)),
    ]
    texts = EDGE_CASE_TEXTS + [make_random_text(rng.randint(0, 40)) for _ in range(150)]
    actual = values(
        find_contamination(
            documents(spark, texts), benchmark(spark, enumerate(items)), window
        )
    )
    assert [
        (
            n_words,
            n_hit,
            [position for span in spans for position in range(*span)],
            item_ids,
        )
        for _, n_words, n_hit, spans, item_ids in actual
    ] == [brute_force_overlap(text, items, window) for text in texts]


def test_winnowing_selects_a_third_of_positions_and_covers_every_window():
    words = Words([generate_text(1, 5000).encode()])
    starts, _ = winnow(words, SpanHasher(words.hashes()), 10)
    assert len(starts) == pytest.approx(5000 / 3, rel=0.1)
    assert max(starts[1:] - starts[:-1]) <= 5


def test_detects_ten_word_overlap_but_not_nine_at_end_of_long_text(spark):
    item_words = generate_text(1, 30).split()
    filler = "filler " * 400_000
    texts = [
        filler + " ".join(item_words[7:17]).upper(),
        filler + " ".join(item_words[7:16]),
    ]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, [(5, " ".join(item_words))])
    )
    assert values(result_df) == [
        (0, 400_010, 10, [(400_000, 400_010)], [5]),
        (1, 400_009, 0, [], []),
    ]


def test_handles_null_and_duplicate_ids(spark):
    input_df = with_clashing_columns(
        documents(
            spark,
            ["leak", "leak", "leak", "clean", "other", None],
            [None, 1, 1, 1, 2, 3],
        )
    )
    benchmark_df = with_clashing_columns(
        benchmark(spark, [(4, "leak"), (4, "leak"), (None, "other")])
    )
    actual = values(
        find_contamination(input_df, benchmark_df), "doc_id", "n_hit", "item_ids"
    )
    assert actual == [
        (None, 1, [4]),
        (1, 0, []),
        (1, 1, [4]),
        (1, 1, [4]),
        (2, 1, []),
        (3, 0, []),
    ]
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert clean_df.columns == input_df.columns and values(clean_df, "doc_id") == [3]


def test_handles_empty_tables(spark):
    assert values(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    ) == [(0, 2, 0, [], [])]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
