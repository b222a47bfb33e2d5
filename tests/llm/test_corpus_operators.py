"""Corpus operators against plain versions on small rows.  All texts, addresses and numbers are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.llm import (context_mixing, decontaminate, language_id, line_dedup, near_dedup, pii, sentence_pieces, token_files,
                           vector_search, web_archive, words)

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, spans string, row_key int"  # with columns whose names the operators use themselves


def _docs(spark, texts):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in texts], DOCS)


def _words(rng, n, pool=("the", "Of", "and", "réd", "blue", "x1", "so")):
    return " ".join(rng.choice(pool) for _ in range(n))


ODD = [(None, "no id at all"), (1, None), (2, ""), (3, " \n "), (4, "one"), (4, "one"), (5, "a b")]


# --- vector search

def test_vector_search_equals_brute_force_with_ties_and_copies(spark):
    rng = np.random.default_rng(2)
    rows = rng.integers(-30, 30, (900, 6))
    rows[100:400] = rows[100]  # a third of all rows are one vector
    data = [(i, [int(x) for x in row]) for i, row in enumerate(rows)] + [(None, [1] * 6), (901, None), (902, [1, None] * 3), (903, [1, 2])]
    vectors = spark.createDataFrame(data, "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=7, shard_rows=200, query_rows=16)
    scores = rows @ rows.T
    want = {(q, rank + 1, i, int(scores[q, i])) for q in range(0, 900, 20)
            for rank, i in enumerate(sorted((i for i in range(900) if i != q), key=lambda i: (-scores[q, i], i))[:7])}
    assert {tuple(r) for r in found.collect()} == want


def test_vector_search_of_nothing_and_of_few(spark):
    assert vector_search.top_inner_products(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True)).count() == 0
    few = spark.createDataFrame([(0, [2]), (1, [3])], "vec_id long, vector array<long>")
    assert {tuple(r) for r in vector_search.top_inner_products(few, F.lit(True)).collect()} == {(0, 1, 1, 6), (1, 1, 0, 6)}


# --- personal data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain_spans(text):
    out = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and _luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), place, m.end()))
    return sorted(out)


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(4)
    parts = ["a.b@c.de", "x@y", "@", ".", "_z@q.io", "10.0.0.255", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111", "+1 (269) 555-0100",
             "+49", "-", " ", "é𐍈", "7", "\n", "5500005555555559", "w", "%", "+"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += ["a@b.cc " * 700, "9" * 30000, "a" * 30000, "+1" + "(" * 20000, *(text for _, text in ODD)]
    found = pii.find_personal_data(_docs(spark, enumerate(texts))).collect()
    for row in found:
        assert [(s["start"], s["place"], s["end"]) for s in row["spans"] if s["place"] < pii.BASE] == _plain_spans(texts[row["doc_id"]])


def test_checksums_and_context_confirm_more(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00.", "IBAN DE88 3704 0044 0532 0130 00.", "call me: 269-555-0100", "part 269-555-0100"]
    found = {r["doc_id"]: [(s["kind"], round(s["score"], 1)) for s in r["spans"]] for r in pii.find_personal_data(_docs(spark, enumerate(texts))).collect()}
    assert found == {0: [("iban", 0.9)], 1: [], 2: [("local_phone", 0.9)], 3: []}


# --- near-duplicates

def _near(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and root[a] > root[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root, changed = {i: root[b] if r == root[a] else r for i, r in root.items()}, True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    rows, text = [], [f"w{rng.randrange(500)}" for _ in range(120)]
    for i in range(60):  # each copy differs a little from the one before, so only a chain links the ends
        text = list(text)
        text[rng.randrange(120)] = f"n{i}"
        rows.append((i, " ".join(text)))
    rows += [(100 + i, rows[7][1].upper()) for i in range(30)] + [(200, None), (201, ""), (202, "one two"), (203, "One Two"), (204, "one")]
    found = near_dedup.near_duplicates(_docs(spark, rows), size=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == _near(rows, 3, 85)


def test_one_of_each_stays_with_all_columns(spark):
    left = near_dedup.keep_one_of_each(_docs(spark, [*ODD, (9, "a b")]))
    assert left.columns == ["doc_id", "text", "spans", "row_key"]
    assert sorted((r[:2] for r in left.collect()), key=str) == sorted([ODD[0], *ODD[1:5], ODD[6]], key=str)
    assert near_dedup.keep_one_of_each(spark.createDataFrame([], DOCS)).count() == 0


# --- lines

def test_repeated_and_nearly_repeated_lines_go(spark):
    line = "The quick brown fox jumps over the lazy dog while seventeen more foxes are watching it from the hill."
    rows = [(1, f"own words of the first document, long enough\n{line}\nshort"), (2, f"{line}\n  {line.upper()} \nshort\n"),
            (3, line.replace("hill.", "hills")), (4, None), (5, ""), (None, "a line of a document that has no id at all")]
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.without_repeated_lines(_docs(spark, rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("", 3), 3: ("", 1), 4: (None, 0), 5: ("", 0), None: (rows[5][1], 0)}
    kept = line_dedup.keep_new_lines(_docs(spark, rows))
    assert {r["doc_id"] for r in kept.collect()} == {1, 4, 5, None} and kept.columns == ["doc_id", "text", "spans", "row_key"]
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_short_lines_go_only_when_equal(spark):
    rows = [(1, "All rights kept.\n\none\nOne more"), (2, " all rights KEPT. \n\nAll rights kept!\none"), (3, "one\n\n"), (4, "é")]
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.without_repeated_lines(_docs(spark, rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("\nAll rights kept!", 2), 3: ("\n", 1), 4: ("é", 0)}


def test_bands_find_nearly_all_lines_at_the_limit():
    sets = np.random.default_rng(7).integers(0, 1 << 63, (4000, 100), dtype=np.uint64)
    one, other = (np.ascontiguousarray(np.delete(sets, part, axis=1)) for part in (np.s_[:10], np.s_[-10:]))  # 80 of 100 are shared
    first = np.arange(len(sets)) * 90
    keys = [line_dedup.signatures(rows.ravel(), first, line_dedup.BANDS, line_dedup.ROWS)[0] for rows in (one, other)]
    assert (~(keys[0] == keys[1]).any(axis=1)).sum() <= 2


# --- benchmark passages

def _overlap(text, items):
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    own, hit, found = pattern.findall((text or "").translate(LOWER)), set(), set()
    for name, item in items:
        w = pattern.findall((item or "").translate(LOWER))
        size = min(13, len(w))
        for window in (w[i : i + size] for i in range(len(w) - size + 1) if w):
            for i in range(len(own) - size + 1):
                if own[i : i + size] == window:
                    hit |= set(range(i, i + size))
                    found |= {str(name)} - {"None"}
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block", [decontaminate.BLOCK_CHARS, 200])
def test_benchmark_overlap_equals_brute_force_also_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
    rng = random.Random(6)
    items = [(i, _words(rng, rng.choice([0, 2, 5, 18]))) for i in range(12)] + [(None, "so so blue"), (50, None)]
    texts = [_words(rng, rng.randrange(80)) for _ in range(60)] + [text for _, text in ODD]
    docs = _docs(spark, enumerate(texts))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_overlap(docs, benchmark, "overlap", docs.columns).collect()
    for row in found:
        o = row["overlap"]
        assert (o["n_words"], o["n_hit"], o["items"]) == _overlap(texts[row["doc_id"]], items)
        own = (row["text"] or "").encode()
        inside = " ".join(own[s["start"] : s["end"]].decode() for s in o["spans"])
        assert len(re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", inside.translate(LOWER))) == o["n_hit"]
    assert decontaminate.drop_contaminated(docs, benchmark).columns == docs.columns


# --- tokenizers

def test_token_files_round_trip(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(8)
    rows = ODD + [(10 + i, "".join(rng.choice(["Don't ", "É", "a", "　", "\t", "\n", " ", "42", "<|endoftext|>", "ﬁ", "é"]) for _ in range(50))) for i in range(40)]
    token_files.write_token_files(_docs(spark, rows), path, f"file://{scratch}/ids", end_id=2)
    found = token_files.read_token_files(spark, f"file://{scratch}/ids").orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    assert len(found) == len(rows)
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_words_encoded_together_equal_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        own, library, rng = token_files.WordTokenizer(file.read()), Tokenizer.from_file(path), random.Random(12)
    signs = ["ab", "Thé", "ﬁ", "日本", "ΑΣ", "İ", "\u0958", "ª", "e\u0301", "'s", "'", "...", "<|", "|>", "endoftext", "7", "\x00", " ", " ", "\x1c", "\u200b"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(2000)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, own.kind).tolist() == library.encode(text, add_special_tokens=False).ids


def test_pieces_equal_the_library_and_cover_the_source():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    own, library, rng = sentence_pieces.PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model), random.Random(9)
    texts = ["".join(rng.choice(" ab▁é\n𐍈<s>x日\x00") for _ in range(rng.randrange(40))) for _ in range(500)] + ["", " ", "a  b "]
    for text, (ids, offsets) in zip(texts, own.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text) and own.decode(ids) == library.decode(ids.tolist())
        assert offsets[0] == 0 and (np.diff(offsets) >= 0).all() and (not len(ids) or offsets[-1] == len(text.encode()))


def test_pieces_of_a_model_with_a_character_map():
    form = sentence_pieces.model_format.ModelProto
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        spec = form.FromString(file.read())
    rules = form.FromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()).normalizer_spec
    spec.normalizer_spec.CopyFrom(rules)
    spec.normalizer_spec.add_dummy_prefix = spec.normalizer_spec.remove_extra_whitespaces = True
    model = spec.SerializeToString()
    texts = ["ﬁne  ½ Ｈello ①", " a ", "é x　y", ""]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = sentence_pieces.PieceEncoder(model).encode(texts)
    assert [ids.tolist() for ids, _ in found] == [library.encode(text) for text in texts]
    assert found[0][1][-1] == len(texts[0].encode())


# --- language and probability

def test_languages_of_small_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    profiles = language_id.fit_profiles(docs.filter(~language_id.held_out(5)))
    found = language_id.identify_languages(docs.filter(language_id.held_out(5)), profiles).join(docs, "doc_id")
    right = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.93
    odd = language_id.identify_languages(_docs(spark, [(1, None), (2, ""), (3, "42 !?")]), profiles).collect()
    assert {(r["language"], r["margin"]) for r in odd} == {("und", 0.0)}
    none = language_id.fit_profiles(docs.filter("false"))
    assert language_id.identify_languages(_docs(spark, [(1, "words")]), none).first()["language"] == "und"


def test_mixed_and_unlearned_languages_are_not_clear(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    learned, aside = docs.filter(~language_id.held_out(5)), docs.filter(language_id.held_out(5) & (F.length("text") > 500))
    profiles = language_id.fit_profiles(learned)

    def kept(rows, known=profiles):
        return language_id.keep_identified(rows, known).count() / rows.count()

    assert kept(aside) > 0.95
    texts = {lang: [r[0] for r in aside.filter(F.col("lang") == lang).select("text").collect()] for lang in ("en", "fr")}
    mixed = [(i, f"{a[:n]} {b[:n]}") for i, (a, b) in enumerate(zip(texts["en"], texts["fr"])) for n in [min(len(a), len(b))]]
    assert kept(_docs(spark, mixed)) < 0.4
    unlearned = language_id.fit_profiles(learned.filter("lang != 'fr'"))
    assert kept(aside.filter("lang = 'fr'"), unlearned) < 0.2 and kept(aside.filter("lang = 'en'"), unlearned) > 0.95


def test_scores_follow_the_counts_and_do_not_depend_on_neighbours(spark):
    rng = random.Random(3)
    rows = [(i, _words(rng, rng.randrange(1, 200))) for i in range(60)] + [(100, None), (101, ""), (102, "qqqq zzzz")]
    docs = _docs(spark, rows)
    found = {r["doc_id"]: r for r in context_mixing.score_texts(docs, F.col("doc_id") < 50).collect()}
    tokens = {i: [*(text or "").translate(LOWER).split(), None] for i, text in rows}
    counts: dict = {}
    for i in range(50):
        for token in tokens[i]:
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(np.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in own)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["train_tokens"] == total
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own), sum(t in counts for t in own))
    assert found[100]["score"] == found[101]["score"] < 0
    known, strange = (found[55]["score"] / len(rows[55][1]), found[102]["score"] / len(rows[62][1]))
    assert known > 3 * strange
    start = np.full((8, context_mixing.CONTEXTS), 0.04, np.float32)

    def cost(texts):
        data, ends = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *(len(t.encode()) for t in texts)])
        pairs = context_mixing.distinct_pairs(data, ends, np.ones(len(texts), bool))[0]
        return context_mixing.costs(data, ends, pairs, words.mix(pairs).view(np.int64), start)[0]

    texts = [t for _, t in rows[:8]]
    assert np.allclose(cost(texts), [cost([t])[0] for t in texts])


def test_pairs_are_looked_up_once_for_all_places():
    texts = [b"the cat and the hat", b"", b"The cat"]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    pairs, known = context_mixing.pairs_at(data, ends)
    assert (np.diff(pairs.astype(object)) > 0).all() and set(known.ravel()) == set(range(len(pairs)))
    assert (pairs[known] & np.uint64(255)).T.tolist() == [list(b"".join(t + b"\0" for t in texts))] * context_mixing.CONTEXTS
    odds, start = words.mix(pairs).view(np.int64), np.full((8, context_mixing.CONTEXTS), 0.04, np.float32)
    found = context_mixing.costs(data, ends, pairs, odds, start, known)
    assert all(np.array_equal(*both) for both in zip(found, context_mixing.costs(data, ends, pairs, odds, start), strict=True))


def _plain_cost(text, counts, weights):
    """Nats of a text, bit by bit, with weights that follow it to its end."""
    data, nats = text.encode() + b"\0", 0.0
    weights = weights.copy()
    for i, byte in enumerate(data):
        for bit in range(7, -1, -1):
            odds = []
            for context in _plain_contexts(data, i):
                follow = [(b, n) for b, n in counts.get(context, {}).items() if b >> bit + 1 == byte >> bit + 1]
                same = sum(n for b, n in follow if b >> bit == byte >> bit)
                odds.append(np.clip(np.rint(context_mixing.PARTS * np.log((same + 0.4) / (sum(n for _, n in follow) - same + 0.4))), -127, 127))
            wrong = 1 / (1 + np.exp(weights[bit] @ odds))
            nats -= np.log(1 - wrong)
            weights[bit] += context_mixing.RATE * wrong * np.array(odds)
    return nats


def _plain_contexts(data, i):
    before = b"\0" * 5 + data[:i]
    return [(2, before[-2:]), (3, before[-3:]), (5, before[-5:]), ("word", re.split(rb"[\s\0]", before)[-1].lower())]


def test_scores_equal_a_plain_model_with_all_counts(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "BLOCK_BYTES", 3000)  # several blocks and shares
    rng = random.Random(5)
    texts = [_words(rng, n) for n in (1, 5, 30, 80, 250, 300, 400, 20, 20, 260)] + ["".join(rng.choice("abcdefgh ") for _ in range(900))]
    found = {r["doc_id"]: r for r in context_mixing.score_texts(_docs(spark, enumerate(texts)), F.col("doc_id") != 4).collect()}
    counts: dict = {}
    learned = [t for i, t in enumerate(texts) if i != 4]
    for data in (t.encode() + b"\0" for t in learned):
        for i, byte in enumerate(data):
            for context in _plain_contexts(data, i):
                own = counts.setdefault(context, {})
                own[byte] = own.get(byte, 0) + 1
    start = context_mixing.first_weights(*_answered(_docs(spark, enumerate(texts))))
    for i, text in enumerate(texts):
        nats = _plain_cost(text, counts, start.astype(float))
        assert found[i]["score"] == pytest.approx(-nats / np.log(10), rel=1e-4)
        assert found[i]["bits_per_byte"] == pytest.approx(nats / np.log(2) / (len(text.encode()) + 1), rel=1e-4)


def _answered(docs):
    texts, blocks = context_mixing.in_blocks(docs.select("doc_id", "text", (F.col("doc_id") != 4).alias("learned")))
    return texts, context_mixing.learn(texts, blocks).withColumn("shares", F.lit(-(-blocks // context_mixing.BLOCKS_A_SHARE)))


# --- web archives

def test_derived_records_are_linked_and_complete(spark, scratch):
    html = "<html><head><title>A &amp; B</title><script>x<1</script></head><body><p>One<br>two &eacute;<a href='/c'>see</a></p></body></html>"
    rows = [("<urn:uuid:1>", "http://a.example/b", "2024-01-01T00:00:00Z", "sha1:X", "HTTP/1.1 200 OK\r\nServer: s", html), (None, None, None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, payload_digest string, http_headers string, payload string")
    records = web_archive.derive_records(responses)
    found = {(r["warc_type"], r["refers_to"]): r for r in records.collect()}
    text, about = found["conversion", "<urn:uuid:1>"], found["metadata", "<urn:uuid:1>"]
    assert text["block"] == "One\ntwo ésee" and "title: A & B" in about["block"] and "outlink: http://a.example/c" in about["block"]
    assert text["concurrent_to"] == about["record_id"] and about["concurrent_to"] == text["record_id"]
    assert text["source_digest"] == "sha1:X" and about["source_headers"].endswith("Server: s")
    assert text["block_digest"] == web_archive.digest(text["block"].encode()) and found["conversion", None]["block"] == ""
    assert web_archive.write_archive(records, f"file://{scratch}/w").selectExpr("sum(n_records)").first()[0] == 4
