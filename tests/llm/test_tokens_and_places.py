"""Token ids, packing, shards and URL rules on small invented rows."""

import hashlib
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pedalflow.llm import bpe, packing, shards, url_rules

PARTS = [" ", "  ", "\n", "\t", "a", "Word", "'s", "é", "²", "12", "<|endoftext|>", "　", "\x1c", "\x85", "😀", "中文", "$$", "ſ"]


@pytest.fixture(scope="module")
def definition():
    return bpe.tokenizer_definition()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return [None, "", " ", "x" * 20_000, "of the " * 3_000] + ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(400)]


def test_ids_equal_the_tokenizer_and_decode_to_the_text(spark, definition, texts):
    tokenizer = Tokenizer.from_str(definition)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("taken"))
    got = bpe.decode_ids(bpe.encode_texts(rows, definition), definition).collect()
    digests = {r.doc_id: r for r in bpe.round_trip_digests(rows, definition).collect()}
    assert len(got) == len(digests) == len(texts)
    for row in got:
        assert digests[row.doc_id].decoded_sha256 == hashlib.sha256(row.decoded.encode()).hexdigest()
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert digests[row.doc_id].n_tokens == len(expected) and digests[row.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, expected)).encode()).hexdigest()
        assert row.decoded == tokenizer.decode(expected, skip_special_tokens=False) == (row.text or "")


def test_packing_keeps_every_token_once(spark, definition, texts):
    tokenizer = Tokenizer.from_str(definition)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = packing.pack_documents(documents, definition, size=64, end_id=2).collect()
    by_document, by_sequence = {}, {}
    for r in sorted(got, key=lambda r: (r.piece, r.offset)):
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], 0
        for n, r in enumerate(by_document[i]):
            assert (r.piece, r.start) == (n, at) and (r.length == 64 or n == 0)
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    full = -(-sum(r.length for r in got) // 64)
    assert full <= len(by_sequence) <= 1.01 * full


@pytest.mark.parametrize("counts, best", [({6: 2, 5: 2, 4: 2, 3: 2, 2: 1}, 4), ({10: 3}, 3), ({7: 1, 3: 1, 5: 2}, 2), ({}, 0), ({1: 25}, 3)])
def test_plans_take_the_fewest_sequences(counts, best):
    plan = packing.plan_sequences(counts, 10)
    assert sum(times for times, _ in plan) == best
    assert all(sum(filling) <= 10 for _, filling in plan)
    assert {n: sum(t * f.count(n) for t, f in plan) for n in counts} == counts


def test_plans_go_back_on_their_first_choice():
    lengths = [646, 573, 412, 390, 330, 307, 205, 129]
    plan = packing.plan_sequences(dict.fromkeys(lengths, 1), 1024)
    assert sum(times for times, _ in plan) == 3 and sorted(n for _, f in plan for n in f) == sorted(lengths)
    assert all(sum(filling) <= 1024 for _, filling in plan)


def test_shards_are_even_and_keep_groups_together(spark):
    rows = [(i, f"text {i // 4}" if i < 400 else "copied everywhere" if i < 700 else f"alone {i}") for i in range(1_000)]
    rows += [(None, None), (None, None), (1_001, "")]
    got = shards.even_shards(spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("x")), 8).collect()
    places, groups, text = {}, {}, dict(rows)
    for r in got:
        places.setdefault(r.shard, []).append(r.slot)
        groups.setdefault(text[r.doc_id], set()).add(r.shard)
        content = (text[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(content) + 8, zlib.crc32(content))
    assert len(got) == len(rows) and len(places) == 8
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert sum(len(groups[f"text {i}"]) == 1 for i in range(100)) >= 90 and len(groups["copied everywhere"]) <= 5


def test_groups_come_together_without_free_room(spark):
    rows = [(i, f"text {i // 3}") for i in range(6_000)]
    got = shards.even_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.doc_id // 3, set()).add(r.shard)
    assert sorted((r.shard, r.slot) for r in got) == [(shard, slot) for shard in range(8) for slot in range(750)]
    assert sum(len(places) > 1 for places in groups.values()) <= 40


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("x.org", "block"), ("x.org", "allow"), (None, "block")],
                                  "rule string, verdict string")
    cases = {"http://a.EXAMPLE.net/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "http://a.example.net/EN/1": ("a.example.net", "/EN/1", "net/", "block"), "ftp://net/": ("net", "/", "net/", "block"),
             "http://example.net": ("example.net", "", None, "allow"), "http://notnet.com/": ("notnet.com", "/", None, "allow"),
             "http://y.x.org?a=://b/": ("y.x.org", "", "x.org", "block"), "net/": ("", "", None, "allow"), "": ("", "", None, "allow"),
             "http://planet/": ("planet", "/", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "x", "y") for u in [*cases, "ftp://net/"]], "url string, rule string, labels string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == len(cases) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in got)
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(got)


def test_empty_tables(spark, definition):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(none, definition).count() == 0
    assert packing.pack_documents(none, definition).count() == shards.even_shards(none, 4).count() == 0
