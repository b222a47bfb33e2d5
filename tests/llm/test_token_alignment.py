"""Token alignment against a plain version.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import os
import random

import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.llm import token_alignment
from courtline.llm.tables import written

PARTS = ["a", "B", "word", " ", " ", "  ", "\n", "\t", "\r\n", " ", "　", "é", "中", "🙂", "\x1c", "\x85", " ", "'s", "'", "12",
         "<|endoftext|>", "<s>", "</s>", "<0x41>", "▁", "<unk>", ".", "!", "​", "́", "\x00", "ſ", "ǅ", "﻿", " the", " of"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain(texts, files):
    """(n_a, n_b, n_links, n_best, count_sum, groups) of each text, with whole texts encoded by the libraries."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens, letters = True, token_alignment._byte_letters()
    found = []
    for text in texts:
        own = a.encode(" " + (text or ""), add_special_tokens=False)
        ids_a, ids_b = own.ids, b.encode(text or "")
        parts_a = [bytes(letters[c] for c in token) for token in own.tokens]
        parts_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        groups, group_a, group_b, left = [], [], [], b""
        if text and b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            ends, at = {}, 0
            for i, part in enumerate(parts_a):
                at += len(part)
                ends[at] = i + 1
            from_a = at = 0
            for i, part in zip(ids_b, parts_b):
                group_b, at = [*group_b, i], at + len(part)
                if at in ends:
                    groups.append((ids_a[from_a : ends[at]], group_b))
                    from_a, group_b = ends[at], []
        found.append(groups)
    counts = collections.Counter((a[-1], b[-1]) for groups in found for a, b in groups)
    most = collections.defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(counts[a[-1], b[-1]] == most[b[-1]] for a, b in g),
             sum(counts[a[-1], b[-1]] for a, b in g), ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g))
            for g in found]


@pytest.mark.parametrize("block_links", [1 << 21, 50])
def test_alignment_equals_whole_texts(spark, files, monkeypatch, block_links):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block_links)
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 40))) for _ in range(1500)]
    texts += [None, "", " ", "one", "one", "the end " * 3000, "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {row["doc_id"]: tuple(row)[1:7] for row in token_alignment.align_tokens(docs, *files).collect()}
    assert [found[i] for i in range(len(texts))] == _plain(texts, files)


def test_common_ends_of_rising_lists():
    rng = random.Random(3)
    for _ in range(2000):
        a, b = (sorted(rng.sample(range(40), rng.randrange(20))) for _ in range(2))
        both = sorted(set(a) & set(b))
        assert token_alignment.common_ends(a, b) == [(a.index(x), b.index(x)) for x in both]


def test_repeated_and_missing_ids_and_an_empty_table(spark, files):
    rows = [(None, "no id", 1), (1, "same", 1), (1, "same", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int")
    found = token_alignment.align_tokens(docs, *files)
    assert sorted((row["doc_id"] or 0, row["n_links"]) for row in found.collect()) == [(0, 2), (1, 1), (1, 1)]
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0


def test_document_query(spark, tmp_path):
    spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {row["doc_id"]: row for row in token_alignment.document_alignment(spark, str(tmp_path)).collect()}
    assert rows[1]["n_groups"] == 2 and rows[1]["n_best"] == 2 and len(rows[1]["groups_sha256"]) == 64
    assert tuple(rows[2]) == (2, 0, 0, 0, 0, 0, 0, "")


def test_rows_of_several_megabytes_are_stored_in_small_row_groups(spark):
    rows = spark.range(0, 40, 1, 1).select("id", F.expr("transform(sequence(1, 250000), i -> xxhash64(id, i))").alias("numbers"))
    files = written(rows, "large-rows").inputFiles()
    groups = [meta.row_group(i) for meta in (pq.ParquetFile(name.removeprefix("file:")).metadata for name in files) for i in range(meta.num_row_groups)]
    assert sum(group.num_rows for group in groups) == 40 and max(group.total_byte_size for group in groups) < 48 << 20


def test_a_worker_forgets_long_stretches_by_their_size(spark, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "MEMORY", 20_000)
    rng = random.Random(7)
    texts = ["".join(rng.choices("中文字年月日", k=2000)) for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert token_alignment.align_blocks(docs, *files).count() > 5
    found = {row["doc_id"]: tuple(row)[1:7] for row in token_alignment.align_tokens(docs, *files).collect()}
    assert [found[i] for i in range(len(texts))] == _plain(texts, files)
