"""Tokenization, packing, token files, languages and archives on small rows."""

import base64
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from featureprep.llm import (
    byte_tokens,
    fixity,
    id_coder,
    language_id,
    packing,
    token_counts,
    token_files,
)
from featureprep.llm.byte_pair import PIECE_PATTERN, read_rank_file
from featureprep.session import work_dir

PARTS = [" ", "  ", "\n", "\t", "\x85", "\xa0", "　", "don't", "The", "é", "漢字", "'s", "12",
         "½", "<|endoftext|>", "́", "🙂", "x" * 70, "İ,", "end.", "Σ", "\x1c", "\x1d", "\x1e", "\x1f"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_docs(spark, n=300):
    rng = random.Random(7)
    texts = [None, "", " "] + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(15)))
                               for _ in range(n)] + ["word " * 5000, "é" * 20_000]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return {i: t or "" for i, t, *_ in rows}, spark.createDataFrame(
        rows, "doc_id bigint, text string, length int, ids string").repartition(3)


def library_ids(name, texts):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer(name))
    return [e.ids for e in encoder.encode_batch(list(texts), add_special_tokens=False)]


def test_counts_match_the_tokenizer_library(spark):
    texts, docs = odd_docs(spark)
    found = token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), budgets=[0, 3, 10**6])
    got = {r["doc_id"]: r for r in found.collect()}
    for (i, text), ids in zip(texts.items(), library_ids("byte_bpe_50k.json", texts.values())):
        assert (got[i]["n_bytes"], got[i]["n_tokens"]) == (len(text.encode()), len(ids))
        none, three, all_ = got[i]["budget_bytes"]
        assert (none, all_) == (0, len(text.encode())) and three <= all_
        head = text.encode()[:three]
        if len(ids) >= 3 and "<" not in text and head.decode(errors="ignore").encode() == head:
            assert three > 0


def test_round_trip_matches_the_rank_file_library(spark):
    import tiktoken

    texts, docs = odd_docs(spark)
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=PIECE_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    found = byte_tokens.decode_ids(byte_tokens.encode_texts(docs, path), path).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]]
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r["decoded"]).decode() == text


def test_decoding_a_large_batch_holds_few_rows_as_objects():
    row = np.arange(1000, dtype="<u4") % 256
    values = pa.array([row.tobytes(), None] * 5000, pa.binary())
    token_bytes = {i: bytes([i]) for i in range(256)}
    tracemalloc.start()
    try:
        decoded = byte_tokens._decoded(values, token_bytes)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert decoded.to_pylist() == [row.astype(np.uint8).tobytes(), None] * 5000
    assert peak < values.nbytes // 10


def test_edits_keep_the_encoding_exact():
    with open(tokenizer("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        pairs = read_rank_file(f.read())
    grown = byte_tokens.GrowingEncoding(pairs, b"internation")
    grown.append(b"alisation")
    assert grown.ids() == pairs.encode_piece(b"internationalisation")
    grown.replace_from(12, b"l")
    assert grown.ids() == pairs.encode_piece(b"international")


def fewest_sequences(lengths, capacity):
    best = len(lengths)

    def place(at, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(lengths):
            best = len(bins)
            return
        for i, used in enumerate(bins):
            if used + lengths[at] <= capacity and used not in bins[:i]:
                place(at + 1, [*bins[:i], used + lengths[at], *bins[i + 1:]])
        place(at + 1, [*bins, lengths[at]])

    place(0, [])
    return best


def test_plans_are_complete_and_as_small_as_possible():
    rng = random.Random(8)
    for _ in range(150):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randrange(10))), reverse=True)
        plan = packing.plan_packing(dict(Counter(lengths)), 20)
        assert all(sum(f) <= 20 for f, _ in plan)
        assert sorted((n for f, k in plan for n in f * k), reverse=True) == lengths
        assert sum(k for _, k in plan) == fewest_sequences(lengths, 20)


def test_thousands_of_very_short_pieces_are_planned():
    counts = {690: 4, 3: 3, 2: 1687}
    placed = Counter()
    for filling, times in packing.plan_packing(counts, 2048):
        assert sum(filling) <= 2048
        for length in filling:
            placed[length] += times
    assert placed == counts


def test_packed_documents_can_be_put_together_again(spark):
    texts, docs = odd_docs(spark)
    pieces = packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), 64, 0, keep_ids=True)
    rows = packing.pack_pieces(pieces, 64).collect()
    ids = library_ids("word_bpe_49k.json", texts.values())
    for i, expected in zip(texts, ids):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        joined = np.frombuffer(b"".join(bytes(r["ids"]) for r in own), "<u4").tolist()
        assert joined == [*expected, 0]
        assert all(r["length"] == 64 for r in own[:-1])
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64


def test_coded_ids_come_back_and_damage_is_noticed():
    import io

    rng = np.random.default_rng(9)
    for n in (1, 8191, 8193, 20_000):
        for top in (1, 300, 400_000):
            ids = rng.integers(0, top, n)
            assert (id_coder.decode_group(io.BytesIO(id_coder.encode_group(ids)).read) == ids).all()
    data = bytearray(id_coder.encode_group(rng.integers(0, 300, 9000)))
    data[-5000] ^= 1  # damage made for the test
    with pytest.raises(id_coder.DamagedBlock):
        id_coder.decode_group(io.BytesIO(bytes(data)).read)


def test_token_files(spark):
    texts, docs = odd_docs(spark)
    path = work_dir(spark, "test-ids") + "/ids"
    token_files.write_token_files(docs, path, tokenizer("word_bpe_49k.json"), 1)
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i, ids in zip(texts, library_ids("word_bpe_49k.json", texts.values())):
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == [*ids, 1]
        assert got[i]["start"] == start
        start += len(ids) + 1


def test_word_probability_sums_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba"]
    weights = np.array([.3, .2, .1, .15, .05, .01])[:, None]
    lattice = language_id.Lattice(["aba", "bxa"], language_id._finder(pieces), len(pieces))
    found = lattice.forward(weights[lattice.pieces])[lattice.lasts, 0]
    assert np.allclose(found, [.3 * .2 * .3 + .1 * .3 + .3 * .15 + .05, .2 * .01 * .3])
    assert np.allclose(lattice.backward(weights[lattice.pieces])[lattice.firsts, 0], found)


def test_held_out_languages(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    pieces = language_id.read_pieces(tokenizer("piece_bpe_32k.model"))
    model = language_id.train(docs.where("doc_id % 4 != 2"), pieces)
    rest = docs.where("doc_id % 4 = 2 and lang is not null").withColumn("score", docs["n_chars"])
    rows = language_id.identify(rest, model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows) > 0
    odd = spark.createDataFrame([(None,), ("",), ("12 .",)], "text string")
    assert [r["lang_pred"] for r in language_id.identify(odd, model).collect()] == ["und"] * 3
    untrained = language_id.train(docs.where("false"), pieces)
    assert language_id.identify(rest.limit(1), untrained).first()["lang_pred"] == "und"


def test_damage_is_located(spark):
    # Pages and their damage are made up for the test.
    pages = [(i, f"http://example.org/{i}", "<p>" + "text " * i) for i in range(60)]
    pages[5] = (5, None, None)
    schema, base = "page_id bigint, url string, html string", work_dir(spark, "test-archive")
    hurt = [(i, u, h.replace("<p>", "<q>") if i in (17, 40) else h) for i, u, h in pages]
    hashed = []
    for name, rows in (("one", pages), ("two", hurt), ("none", [])):
        frame = spark.createDataFrame(rows, schema).coalesce(1)
        fixity.write_archive(frame, f"{base}/{name}")
        hashed.append(fixity.hash_archive(spark, f"{base}/{name}").cache())
    one, two, none = hashed
    assert [tuple(r) for r in fixity.find_damage(one, two).orderBy("record").collect()] == [
        (0, 17, "changed"), (0, 40, "changed")]
    assert fixity.find_damage(one, one).count() == 0
    assert fixity.find_damage(none, none).count() == 0
    lost = fixity.find_damage(one, one.where("record < 58"))
    assert {(r["record"], r["damage"]) for r in lost.collect()} == {(58, "missing"), (59, "missing")}


def test_sound_records_are_found_around_damaged_bytes():
    import gzip
    import io

    class Stream(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    # Records and their damage are made up for the test; two records are equal.
    records = [fixity.record_bytes(str(i % 19), "", random.Random(i % 19).randbytes(300 + i % 19))
               for i in range(20)]
    packed = [gzip.compress(r, 1, mtime=0) for r in records]
    index = [[len(p), len(r), fixity._tail(p)] for p, r in zip(packed, records)]
    begins = np.cumsum([0, *map(len, records)]).tolist()
    flipped = bytearray(b"".join(packed))
    flipped[100] ^= 1
    cut = b"".join([*packed[:7], packed[7][:50], packed[7][90:], *packed[8:]])
    grown = b"".join([*packed[:4], b"more bytes", *packed[4:]])
    for data, lost in ((flipped, {0}), (cut, {7}), (grown, set()), (b"".join(packed[:15]), {*range(15, 20)})):
        found = list(fixity.read_members(Stream(bytes(data)), index))
        assert found == [(i, begins[i], r) for i, r in enumerate(records) if i not in lost]
        unlisted = [r for _, _, r in fixity.read_members(Stream(bytes(data)), None)]
        assert unlisted == [r for i, r in enumerate(records) if i not in lost]


def test_moved_records_are_told_from_changed_ones(spark):
    # Pages are made up for the test.
    pages = [(i, "", "text " * i) for i in range(40)]
    other = [(i, u, h + "longer" * (i == 17)) for i, u, h in pages if i != 30] + [(99, "", "new")]
    base, hashed = work_dir(spark, "test-moved"), []
    for name, rows in (("one", pages), ("two", other)):
        frame = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1)
        fixity.write_archive(frame, f"{base}/{name}")
        hashed.append(fixity.hash_archive(spark, f"{base}/{name}").cache())
    found = {(r["record"], r["damage"]) for r in fixity.find_damage(*hashed).collect()}
    assert found == {(17, "changed"), (30, "missing"), (39, "added")} | {
        (i, "moved") for i in range(18, 40) if i != 30}
