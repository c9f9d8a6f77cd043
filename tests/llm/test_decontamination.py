from __future__ import annotations

import math
import random
from itertools import combinations, product

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    replace_words,
    words_of,
)
from tremorlake.llm.corpus import digest
from tremorlake.llm.decontamination import (
    AGREEING,
    MASKS,
    WINDOW,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows, "item_id long, text string")


def overlaps_by_brute_force(text: str, item: str) -> bool:
    doc_words = words_of(text)
    item_words = words_of(item)
    min_matches = math.ceil(min(len(item_words), WINDOW) * AGREEING / WINDOW)
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= pos + shift < len(doc_words) and doc_words[pos + shift] == word
            for pos, word in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + WINDOW]) >= min_matches
            for start in range(len(item_words))
        ):
            return True
    return False


def test_masks_cover_all_mismatch_patterns():
    mask_offsets = [
        {pos for pos, bit in enumerate(mask) if bit == "1"} for mask in MASKS
    ]
    shifted_masks = [
        {start + pos for pos in mask}
        for mask in mask_offsets
        for start in range(WINDOW - max(mask))
    ]
    assert all(
        any(mask.isdisjoint(mismatches) for mask in shifted_masks)
        for mismatches in combinations(range(WINDOW), WINDOW - AGREEING)
    )


def test_overlaps_match_brute_force(spark, any_limits):
    rng, texts = random.Random(2), []
    items = [generate_text(100 + size, size) for size in (6, 7, 12, 13, 16, 24, 40)]
    for seed in range(160):
        words = rng.choice(items).split(" ")[rng.choice([0, 0, 3]) :]
        passage = replace_words(
            " ".join(words),
            rng.sample(range(len(words)), int(len(words) * rng.random() * 0.4)),
        )
        texts.append(
            f"{generate_text(seed, rng.choice([0, 9]))} {passage.upper()}\n{generate_text(-seed, rng.choice([0, 20]))}"
        )
    docs = create_documents_df(spark, enumerate(texts))
    overlaps_df = find_overlaps(docs, create_benchmark_df(spark, enumerate(items)))
    actual_df = overlaps_df.join(docs.withColumn("digest", digest()), "digest")
    pairs = product(range(len(texts)), range(len(items)))
    expected = [
        (doc_id, item_id)
        for doc_id, item_id in pairs
        if overlaps_by_brute_force(texts[doc_id], items[item_id])
    ]
    assert 30 < len(expected) < 130
    assert_same_rows(actual_df.select("doc_id", "item_id"), expected)


def test_short_items_tolerate_proportional_mismatches_at_any_position(spark):
    items = {
        size: " ".join(f"item{size}word{pos}" for pos in range(size))
        for size in range(1, WINDOW)
    }
    texts, expected = [], []
    for size, item in items.items():
        max_mismatches = (size >= 6) + (size >= 11)
        for num_mismatches in range(max_mismatches + 2):
            for positions, template in product(
                combinations(range(size), num_mismatches), ["{}", "One two {} three."]
            ):
                texts.append(template.format(replace_words(item, positions)))
                expected.append(size if num_mismatches <= max_mismatches else None)
    actual_df = flag_contaminated(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, items.items()),
    )
    assert_same_rows(actual_df.select("doc_id", "item_id"), enumerate(expected))


def test_detects_passage_without_long_exact_match(spark):
    item = generate_text(1, 30)
    fragments = " ".join(item.split()[:10]), " ".join(item.split()[10:20])
    docs = create_documents_df(
        spark,
        enumerate(
            [f"One two {item}", replace_words(item, range(4, 30, 5)), *fragments]
        ),
    ).coalesce(1)
    rows = (
        flag_contaminated(
            docs, create_benchmark_df(spark, [(8, item), (7, item), (7, item)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0] == (0, True, 2, 7, 2, 31) and rows[1].contaminated
    assert rows[2:] == [
        (2, False, 0, None, None, None),
        (3, False, 0, None, None, None),
    ]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    benchmark_df = create_benchmark_df(
        spark,
        [
            (None, generate_text(2)),
            (1, None),
            (2, ""),
            (3, EDGE_CASE_ROWS[-2][1][-200:]),
            (4, generate_text(1)),
        ],
    )
    contaminated_texts = [generate_text(1), generate_text(2), EDGE_CASE_ROWS[-2][1]]
    flags_df = flag_contaminated(odd_docs, benchmark_df).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(
        flags_df,
        [(doc_id, text in contaminated_texts) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert_same_rows(
        drop_contaminated(odd_docs, benchmark_df),
        [
            row
            for row in collect_sorted_rows(odd_docs)
            if row[1] not in contaminated_texts
        ],
    )
    assert drop_contaminated(odd_docs, benchmark_df.limit(0)).count() == len(
        EDGE_CASE_ROWS
    )
    assert flag_contaminated(no_docs, benchmark_df).collect() == []
