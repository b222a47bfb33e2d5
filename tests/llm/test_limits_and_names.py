"""Pairs at the limit of similarity, columns with names that operators use, and tables without training rows.

All texts and sets are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest

from courtline.llm import context_mixing, decontaminate, line_dedup, near_dedup, similar_sets


@pytest.mark.parametrize("shared, own, bands, rows", [(85, (8, 7), near_dedup.BANDS, near_dedup.ROWS), (80, (10, 10), line_dedup.BANDS, line_dedup.ROWS)])
def test_pairs_at_the_limit_pass_bands_and_sketch(shared, own, bands, rows):
    """Of 20,000 pairs that share exactly the wanted part, bands and sketch together lose hardly any."""
    rng, pairs = np.random.default_rng(4), 20_000
    size_a, size_b = shared + own[0], shared + own[1]
    values = rng.integers(0, 2**64, (pairs, shared + sum(own)), dtype=np.uint64)
    first, second = values[:, :size_a], np.concatenate([values[:, :shared], values[:, size_a:]], axis=1)
    keys_a, sketch_a = similar_sets.signatures(first.ravel(), np.arange(pairs) * size_a, bands, rows)
    keys_b, sketch_b = similar_sets.signatures(second.ravel(), np.arange(pairs) * size_b, bands, rows)
    limit = similar_sets.bits_limit(shared / 100, bands * rows)
    differ = np.bitwise_count(sketch_a ^ sketch_b).sum(axis=1)
    assert (differ > limit).sum() == 0
    found = (keys_a == keys_b).any(axis=1) & (differ <= limit)
    assert (~found).sum() <= 12


def test_columns_that_differ_in_case_only_are_kept(spark):
    lines = "this line is long enough to be compared with others\nanother line that only one of them has "
    rows = [(1, lines + "one", 5, 6, 7, 8), (2, lines + "two", 5, 6, 7, 8), (3, "short", 5, 6, 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ROW_KEY int, Row_Of_Text int, REMOVED_lines int, OverLap int")
    benchmark = spark.createDataFrame([("a", "nothing of it")], "item_id string, text string")
    for kept in (line_dedup.keep_new_lines(docs), near_dedup.keep_one_of_each(docs), decontaminate.drop_contaminated(docs, benchmark)):
        assert kept.columns == docs.columns
        assert {tuple(row)[2:] for row in kept.collect()} == {(5, 6, 7, 8)}
    assert line_dedup.without_repeated_lines(docs).count() == 3


def test_scores_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    from pyspark.sql import functions as F

    rows = {row["doc_id"]: row for row in context_mixing.score_texts(docs, F.lit(False)).collect()}
    assert (rows[1]["n_tokens"], rows[1]["n_known"], rows[1]["train_tokens"]) == (3, 0, 0) and rows[1]["score"] < 0
