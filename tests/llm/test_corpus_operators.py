"""Operators that compare documents, or write and read files, against brute force."""

import json
import os
import re
import time
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tejado.llm import bpe, contamination, near_dup, pieces, shared, sharding, token_files, warc
from tejado.llm.shared import run_folder

from .rows import LOWER, odd_rows, ordered, prose, table

LETTERS = str.maketrans("0123456789", "ghijklmnop")
PAGES = "page_id long, url string, html string, shard string"


def test_contamination_counts_words_inside_benchmark_windows(spark):
    passage = prose(9, 25)
    items = [(1, passage), (2, "Éa éA"), (3, None), (None, "lonely item"), (4, passage), (5, "...")]
    rows = odd_rows() + [(30, f"x {' '.join(passage.split()[3:16])} y {passage.upper()}"), (31, " ".join(passage.split()[:9])), (32, "LONELY, item!")]
    words = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    expected = []
    for i, text in rows:
        held, hit, named = words(text), set(), set()
        for item, other in items:
            other = words(other)
            n = min(10, len(other))
            windows = {tuple(other[k : k + n]) for k in range(len(other) - n + 1)} if n else set()
            for k in range(len(held) - n + 1):
                if tuple(held[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    named |= {str(item)} - {"None"}
        expected.append((i, len(held), len(hit), sorted(named)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contamination(table(spark, rows), benchmark).collect()
    assert ordered((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in found) == ordered(expected)
    assert all(r.n_hit == 0 for r in contamination.contamination(table(spark, rows), benchmark.limit(0)).collect())


def test_proximity_finds_reordered_terms(spark):
    docs = table(spark, [(1, "red x green y blue"), (2, "blue green red"), (3, "red green " + "z " * 40 + "blue")])
    phrases = spark.createDataFrame([("red green blue", 3)], "phrase string, n int")
    index = contamination.build_index(docs, phrases.selectExpr("explode(split(phrase, ' ')) AS term"))
    assert {r.doc_id for r in contamination.proximity_matches(phrases, index).collect()} == {1, 2}


def test_contamination_reports_reordered_passages_apart_from_exact_ones(spark):
    passage = prose(9, 25).split()
    swapped = [word for k in range(0, 24, 2) for word in (passage[k + 1], passage[k])]
    rows = odd_rows() + [(30, " ".join(passage)), (31, " ".join(swapped)), (32, " ".join(passage[:9])), (33, f" {'x ' * 40}".join(passage))]
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, "One word")], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r.n_near > 0, r.near_items) for r in contamination.contamination(table(spark, rows), benchmark).where("doc_id >= 30").collect()}
    assert found == {30: (25, False, []), 31: (0, True, ["1"]), 32: (0, False, []), 33: (0, False, [])}


def groups(rows):
    """Component and set size of each row, from all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(rows)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            parent[root(a)] = root(b)
    least = {}
    for k, (i, _) in enumerate(rows):
        least[root(k)] = min((x for x in (least.get(root(k)), i) if x is not None), default=None)
    return ordered((i, len(sets[k]), least[root(k)]) for k, (i, _) in enumerate(rows))


def edited(seed, places):
    words = prose(seed, 120).split()
    for at in places:
        words[at] = f"edit{at}"
    return " ".join(words)


@pytest.mark.parametrize("texts", [1000, 5])
def test_near_duplicates_follow_chains_and_keep_every_link(spark, monkeypatch, texts):
    monkeypatch.setattr(near_dup, "BLOCK_TEXTS", texts)
    rows = odd_rows() + [(200 + k, edited(77, range(0, 3 * k, 3))) for k in range(12)]
    # copies of a text that is missing: each differs from it at its own two places, some at more
    rows += [(300 + k, edited(78, [2 * k, 2 * k + 60, *range(5, 5 * (k % 4), 9)])) for k in range(25)]
    found = near_dup.near_duplicates(table(spark, rows)).collect()
    assert ordered((r.doc_id, r.n_shingles, r.component_id) for r in found) == groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_row_of_each_group_stays_even_if_ids_repeat(spark):
    first, second = edited(77, []), edited(77, [0])
    rows = [(1, first), (1, first), (1, second), (2, second), (3, prose(5, 50)), (3, prose(6, 50)), (None, prose(7, 50)), (None, prose(7, 50)), (4, "")]
    left = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each(spark, table(spark, rows), "").collect()]
    assert len([row for row in left if row in rows[:4]]) == 1 and (2, second) not in left
    assert ordered(row for row in left if row not in rows[:4]) == ordered([*rows[4:7], rows[8]])


def test_short_texts_have_one_shingle_each_alone_in_a_partition(spark):
    rows = [(k, prose(k, k)) for k in range(1, 6)]
    alone = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    found = {r.doc_id: (r.n, r.node) for r in near_dup.signatures(alone).collect()}
    together = {r.doc_id: (r.n, r.node) for r in near_dup.signatures(alone.coalesce(1)).collect()}
    assert found == together and all(n == 1 for n, _ in found.values())


def test_empty_table_gives_empty_results(spark):
    none = table(spark, odd_rows()).limit(0)
    assert near_dup.near_duplicates(none).count() == 0
    assert sharding.shard_by_size(none).count() == 0
    assert bpe.token_digests(none).count() == 0
    folder = run_folder(spark, "none")
    assert token_files.read_token_files(token_files.write_token_files(none, folder), folder).count() == 0
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], PAGES), folder), folder).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


ODD_TEXTS = [
    "", "'", "don't 'tis we'll''s", " \n  x \n\n", "aaaaaaa zzz", "<|endoftext|>a<|endoftext|>", "日本 ½Ⅷ 1́\x1c\x85　!", "\U0001f600" * 9,
]


def test_tokens_equal_those_of_the_tokenizers_library(tokenizer, monkeypatch):
    texts = ODD_TEXTS + [text or "" for _, text in odd_rows()] + [prose(5, 4000)]
    expected = [found.ids for found in tokenizer.encode_batch(texts, add_special_tokens=False)]
    encoder = bpe._worker(pieces.tokenizer_file())[0]
    assert [ids.tolist() for ids in encoder(texts)] == expected
    monkeypatch.setattr(pieces, "BATCH_CHARS", 2000)
    monkeypatch.setattr(pieces, "REMEMBERED", 500)
    assert [ids.tolist() for ids in encoder(texts)] == expected


def test_a_long_text_may_be_cut_after_a_contraction(tokenizer, monkeypatch):
    monkeypatch.setattr(pieces, "BATCH_CHARS", 2000)
    texts = [f"{word} " * 1500 for word in ("don't", "we're", "it's")]
    encoder = bpe._worker(pieces.tokenizer_file())[0]
    assert [ids.tolist() for ids in encoder(texts)] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_remembered_pieces_take_little_memory():
    encoder = pieces.Encoder(lambda texts: [[1]] * len(texts), ("<|endoftext|>", 0), [])
    for _ in encoder(["warm up"]):
        pass
    tracemalloc.start()
    for ids in encoder([" ".join(f"{k:x}".translate(LETTERS) for k in range(100_000))]):
        assert len(ids) == 100_000
    del ids
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 60 * 100_000


def test_workers_unpack_few_texts_at_once(monkeypatch):
    monkeypatch.setattr(shared, "UNPACKED_BYTES", 100)
    texts = ["é" * 20, None, "", "a" * 350, "b", *["c" * 30] * 9]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    found = list(shared.small_batches(iter([batch, batch.slice(0, 0)]), 1))
    assert pa.Table.from_batches(found).equals(pa.Table.from_batches([batch]))
    assert all(sum(len((text or "").encode()) for text in part["text"].to_pylist()[1:]) <= 100 for part in found)


def test_decoding_gives_the_text_back(spark):
    docs = table(spark, list(enumerate(ODD_TEXTS)) + odd_rows())
    back = bpe.decode(bpe.encode(docs))
    assert back.columns == docs.columns
    assert ordered((r.doc_id, r.text) for r in back.collect()) == ordered((r.doc_id, r.text or "") for r in docs.collect())


def test_new_pieces_take_less_time_than_the_whole_tokenizer(tokenizer):
    letters = np.random.default_rng(3).integers(97, 123, (60_000, 9)).astype(np.uint8)
    words = [" " + row.tobytes().decode() for row in letters] + ["\n\n", "ÿþ", "'s", " ½", "\x00"]
    start = time.process_time()
    expected = [found.ids for found in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
    middle = time.process_time()
    found = token_files._encoder(pieces.tokenizer_file(), 0).encode(words)
    assert found == expected
    assert time.process_time() - middle < 0.9 * (middle - start)


@pytest.mark.parametrize("normalizer", [None, {"type": "NFC"}])
def test_token_files_encode_as_the_tokenizers_library_does(normalizer):
    from tokenizers import Tokenizer

    spec = json.dumps(json.loads(pieces.tokenizer_file()) | {"normalizer": normalizer})
    texts = ODD_TEXTS + [text or "" for _, text in odd_rows()] + [prose(5, 4000), "ÿ þ \u212bngstrom"]
    expected = [[*found.ids, 7] for found in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]
    encoder = token_files._encoder(spec, 7)
    assert [ids.tolist() for ids in encoder(texts)] == expected


def test_token_files_hold_every_document_in_order(spark, tokenizer):
    rows = odd_rows() + [(k, prose(k, k % 7)) for k in range(400, 900)]
    folder = run_folder(spark, "tokens")
    found = token_files.read_token_files(token_files.write_token_files(table(spark, rows), folder), folder).collect()
    sums = lambda text: (np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"),)
    expected = [(i, len(ids), zlib.crc32(ids.tobytes())) for i, text in rows for ids in sums(text)]
    assert ordered((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == ordered(expected)
    at = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    ids = [r.doc_id for r in sorted(found, key=lambda r: r.start) if r.doc_id is not None]
    assert ids == sorted(ids)


@pytest.mark.parametrize("n", [1, 2, 5, 3000])
def test_perfect_hash_has_a_slot_for_each_key_and_knows_strangers(n):
    keys = token_files.document_keys(np.arange(n) * 7)
    levels = token_files.perfect_hash(keys)
    assert sorted(token_files.slots_of(keys, levels)) == list(range(n))
    prints = np.empty(n, np.uint32)
    prints[token_files.slots_of(keys, levels)] = token_files.fingerprints(keys)
    strangers = token_files.document_keys(np.arange(n) * 7 + 1)
    assert not (prints[token_files.slots_of(strangers, levels)] == token_files.fingerprints(strangers)).any()


def test_archives_round_trip_with_revisits_and_fixed_bytes(spark, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 3000)
    same, pages = "ß" * 80, [(k, f"http://e.example/{k}", f"<p>{k}</p>" * 20, "x") for k in range(40)]
    pages += [(50, None, same, "x"), (41, "http://e.example/ a\r\nb", same, "x"), (60, "u", same, "x"), (61, "u", "short", "x"), (62, "u", "short", "x"), (63, "u", None, "x"), (None, "u", "no id\r\n\r\n", "x")]
    frame, files = spark.createDataFrame(pages, PAGES), []
    for _ in range(2):
        folder = run_folder(spark, "pages")
        found = warc.read_archives(warc.write_archives(frame, folder, file_bytes=900), folder).collect()
        root = folder.removeprefix("file:")
        files.append({name: open(os.path.join(root, name), "rb").read() for name in os.listdir(root) if name.endswith(".gz")})
    assert files[0] == files[1] and len(files[0]) > 3
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in found}
    assert len(found) == len(pages) and got[41] == (160, "response", None) and got[50] == got[60] == (160, "revisit", 41)
    assert got[61] == got[62] == (5, "response", None) and got[63][0] == 0 and got[None][0] == 9


def test_one_far_page_id_leaves_the_other_pages_in_many_shards(spark, monkeypatch):
    sizes = spark.createDataFrame([(k, 100) for k in [None, *range(1000), 10**15]], "page_id long, bytes long")
    low, width, cuts = warc.range_cuts(sizes, 1000)
    # 100,200 bytes in shards of less than twice the size
    assert low == 0 and len({shard for _, shards in cuts for _, shard in shards}) > 50
    pages = spark.createDataFrame([(k, "u", f"{k} " * 99, "x") for k in [None, *range(200), 10**15]], PAGES)
    folder = run_folder(spark, "far-pages")
    monkeypatch.setattr(warc.range_cuts, "__defaults__", (5000,))
    manifest = warc.write_archives(pages, folder)
    assert manifest.count() > 10
    assert ordered(r.page_id for r in warc.read_archives(manifest, folder).collect()) == ordered([None, *range(200), 10**15])


def test_100_terabytes_of_pages_give_a_bounded_number_of_ranges(spark):
    sizes = spark.range(200_000).selectExpr("id * 997 page_id", "500000000L bytes")
    _, _, cuts = warc.range_cuts(sizes)
    shards = {shard for _, shards in cuts for _, shard in shards}
    assert warc.SHARDS // 2 < len(shards) <= warc.SHARDS and len(cuts) <= 4 * warc.SHARDS


def test_shards_do_not_depend_on_the_bits_of_a_pass(spark, monkeypatch):
    docs = table(spark, odd_rows() + [(k, "x" * (k % 50)) for k in range(1000, 2000)])
    whole = ordered(sharding.shard_by_size(docs, 2000).collect())
    monkeypatch.setattr(sharding, "FIRST_STEP", 2)
    monkeypatch.setattr(sharding, "STEP", 3)
    assert ordered(sharding.shard_by_size(docs, 2000).collect()) == whole


def test_shards_are_written_as_one_folder_each(spark):
    rows = odd_rows() + [(k, "x" * (k % 50)) for k in range(1000, 1200)]
    folder = run_folder(spark, "shards")
    sharding.write_shards(table(spark, rows), folder, 2000)
    back = spark.read.parquet(folder)
    assert ordered((r.doc_id, r.text) for r in back.collect()) == ordered(rows)
    assert back.select("shard").distinct().count() > 1


def test_shards_fit_the_limit_and_split_only_where_needed(spark):
    rows = odd_rows() + [(k, "x" * (k % 50)) for k in range(1000, 2000)]
    found = sharding.shard_by_size(table(spark, rows), 2000).collect()
    assert len(found) == len(rows)
    names = sorted({r.shard for r in found})
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert all(r.shard_bytes <= 2000 or r.oversized for r in found)
    size = lambda prefix: sum({r.shard: r.shard_bytes for r in found if r.shard.startswith(prefix)}.values())
    assert all(size(name[:-1]) > 2000 for name in names)
