from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwake.llm.jaccard import (
    TilingConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from starwake.llm.queries import similar_document_groups
from starwake.llm.shingles import SimilarityThreshold, parity_bitmaps
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    edited,
    random_text,
    table,
    with_extra_columns,
)
from tests.support.frames import assert_same_rows


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def links(shingle_sets: dict[int, set], threshold_pct: int) -> list[tuple[int, int]]:
    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    return [
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[left], shingle_sets[right])
    ]


def brute_force_groups(
    texts: dict[int, str | None], similarity: SimilarityThreshold
) -> list[tuple[int, int, int]]:
    shingle_sets = {
        doc_id: shingles(text, similarity.words) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in links(shingle_sets, similarity.percent):
        merged = groups[left] | groups[right]
        groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    ]


def make_near_duplicates(seed: int) -> list[str]:
    """Generate duplicates, variants above and below any threshold, chained edits, and texts with a shared prefix."""
    rng = random.Random(seed)
    prefix, chain, texts = random_text(rng, 70), random_text(rng, 140), []
    for length, group_size in ((6, 5), (30, 12), (66, 15), (130, 60), (600, 8)):
        original = random_text(rng, length)
        texts += [
            edited(rng, original, rng.randint(0, 1 + length // 30))
            for _ in range(group_size)
        ]
    texts += [chain := edited(rng, chain, 1) for _ in range(25)]
    texts += [f"{prefix} {random_text(rng, rng.randint(1, 30))}" for _ in range(40)]
    rng.shuffle(texts)
    return texts


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.randoms(use_true_random=True),
    st.integers(1, 5),
    st.integers(50, 100),
    st.integers(6, 140),
)
def test_similar_sets_share_blocking_key_and_bitmap_distance_is_lower_bound(
    rng, shingle_size, threshold_pct, length
):
    similarity = SimilarityThreshold(shingle_size, threshold_pct)
    original = random_text(rng, length)
    texts = [edited(rng, original, rng.randint(0, 5)) for _ in range(8)]
    expected = {row: shingles(text, shingle_size) for row, text in enumerate(texts)}
    shingle_sets = similarity.sets(pa.array(texts))
    assert shingle_sets.sizes.tolist() == list(map(len, expected.values()))

    rows, keys = similarity.meeting_keys(
        shingle_sets,
        np.unique(similarity.parts(shingle_sets).keys)[:: rng.randint(1, 4)],
    )
    assert all(
        set(keys[rows == left]) & set(keys[rows == right])
        for left, right in links(expected, threshold_pct)
    )
    bitmaps = parity_bitmaps(shingle_sets)
    for left, right in combinations(expected, 2):
        assert np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum() <= len(
            expected[left] ^ expected[right]
        )


@pytest.mark.parametrize(
    ("similarity", "tiling"),
    [
        (SimilarityThreshold(4, 85), TilingConfig()),
        (
            SimilarityThreshold(),
            TilingConfig(block_docs=4, block_shingles=500, frequent_keys=6),
        ),
    ],
)
def test_groups_match_brute_force(spark, any_scale, similarity, tiling):
    texts = make_near_duplicates(similarity.percent)
    groups = near_duplicate_groups(make_documents(spark, texts), similarity, tiling)
    assert_same_rows(groups, brute_force_groups(dict(enumerate(texts)), similarity))


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(block_docs=9, frequent_keys=0)]
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, tiling):
    texts = make_near_duplicates(1)
    shingle_sets = [shingles(text, 5) for text in texts]
    pairs, membership = similar_pairs(
        make_documents(spark, texts), SimilarityThreshold(), tiling
    )
    assert_same_rows(
        membership,
        [
            (doc_id, len(shingle_set), shingle_sets.index(shingle_set))
            for doc_id, shingle_set in enumerate(shingle_sets)
        ],
    )
    expected = links(
        {shingle_sets.index(shingle_set): shingle_set for shingle_set in shingle_sets},
        80,
    )
    assert_same_rows(
        pairs,
        [
            (
                a,
                b,
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            )
            for a, b in expected
        ],
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", (20, 17, 20, 16))
    ]
    groups = near_duplicate_groups(
        make_documents(spark, texts), SimilarityThreshold(1, 85)
    )
    assert_same_rows(groups, [(0, 20, 0), (1, 17, 0), (2, 20, 2), (3, 16, 3)])


def test_handles_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "Two  WORDS",
        "two\vwords\n",
        "two\xa0words",
        "É",
        "é",
        random_text(random.Random(1), 90_000),
    ]
    docs = with_extra_columns(
        make_documents(spark, texts), "size", "leader", "component_id", "shingles"
    )
    assert_same_rows(
        near_duplicate_groups(docs),
        brute_force_groups(dict(enumerate(texts)), SimilarityThreshold()),
    )


def test_treats_rows_with_same_id_as_one_document(spark):
    short, long = "a b", "c d e f g h"
    rows = [
        (1, short),
        (1, short),
        (2, long),
        (7, short),
        (7, long),
        (7, None),
        (None, "z"),
        (9, "z"),
    ]
    assert_same_rows(
        near_duplicate_groups(table(spark, DOCS_SCHEMA, rows)),
        [(1, 1, 1), (2, 2, 1), (7, 2, 1), (9, 1, 9)],
    )


def test_deduplication_keeps_one_document_per_group(spark):
    rows = [(5, "a b"), (-3, "A b"), (4, "c"), (6, None), (7, None), (None, "c")]
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(table(spark, DOCS_SCHEMA, rows), "component_id")
    )
    assert_same_rows(deduplicated_df, [(*row, "extra") for row in rows[1:]])


def test_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert all(
        result.isEmpty()
        for result in (near_duplicate_groups(empty_df), *similar_pairs(empty_df))
    )


def test_corpus_groups_match_brute_force(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = brute_force_groups(
        dict(zip(docs["doc_id"], docs["text"])), SimilarityThreshold(4, 85)
    )
    assert_same_rows(similar_document_groups(spark, data_dir), expected)
