"""The training-data operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import base64
import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logvane.llm import (exact_dedup, licenses, maxent_lm, mixing, packing, simhash, site_lines, toxicity,
                         vector_dedup, warc)
from logvane.llm.components import components

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty kelp lagoon marsh north ocean pine quay reef".split()
SCHEMA = "doc_id long, text string, lang string, source string, row int, digest string"


def _text(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", ",", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and long texts, copies, near copies, repeated rows, clashing column names."""
    base = [(i, _text(i, 20 + 7 * i), "en", f"s{i % 4}") for i in range(40)]
    long = _text(99, 3000)
    odd = [(50, None, None, None), (51, "", "en", None), (52, " \t ", "en", "s0"), (53, base[3][1].upper(), "en", "s1"),
           (54, base[3][1], "en", "s2"), (55, long, "en", "s3"), (56, long + " tail", "en", "s3"), (56, "x", "en", "s0"),
           (None, "no id", "en", "s1"), (57, "again", "en", "s1"), (57, "again", "en", "s1")]
    return spark.createDataFrame([(*r, 7, "own") for r in base + odd], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs, empty):
    groups = {}
    for r in docs.collect():
        groups.setdefault(_lower(r.text), []).append(r.doc_id)
    got = exact_dedup.mark_document_copies(docs, "doc_id").collect()
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(got) == docs.count() and sum(r.kept for r in got) == len(groups)
    for r in got:
        ids = by_digest[r.digest]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
    left = exact_dedup.drop_document_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.drop_document_copies(empty).count() == 0


def test_fingerprints_and_groups(docs, empty, spark):
    plain = {r.doc_id: r.text for r in docs.where("doc_id < 56").collect()}
    rows = docs.where("doc_id < 56").select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"),
                                           "text")
    got = {r.id: r for r in simhash.link_near_copies(rows).collect()}
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in plain.items()}
    parent = {i: i for i in plain}
    for _ in plain:
        for i in plain:
            parent[i] = min(parent[j] for j in plain if bin(prints[i] ^ prints[j]).count("1") <= 3)
    assert all(got[i].component == parent[i] and got[i].print & (2**64 - 1) == prints[i] for i in plain)
    assert prints[50] == prints[51] == prints[52] == 0
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns and left.count() < docs.count()
    assert simhash.drop_near_copies(empty).count() == 0


def test_links_survive_tiles(spark):
    rng = random.Random(4)
    seeds = [rng.getrandbits(64) for _ in range(30)]
    prints = sorted({s ^ sum(1 << b for b in rng.sample(range(64), k)) for s in seeds for k in (0, 1, 2, 3)})
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "print long"), group_size=1)
    roots = {r.node: r.root for r in components(links).collect()}
    for i, (a,) in enumerate(signed):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 3:
                assert roots[a] == roots[signed[j][0]]


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in components(edges).collect()}
    assert len({roots[i] for i in range(61)}) == 1 and roots[100] == roots[101] != roots[0]


def test_mix_meets_targets(docs, empty):
    got = mixing.mix_sources(docs).collect()
    total = sum(r.size for r in got)
    assert len(got) == docs.count() and all(r.taken in (0, r.size, 2 * r.size) for r in got)
    sources = {r.source: (r.source_size, r.target) for r in got}
    assert math.isclose(sum(t for _, t in sources.values()), 1.5 * total)
    for source, (size, target) in sources.items():
        mine = [r for r in got if r.source == source]
        assert target <= 2 * size + 1e-6
        assert abs(sum(r.taken for r in mine) - target) <= max(r.size for r in mine)
    again = {(r.id, r.size): r.taken for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {(r.id, r.size): r.taken for r in got}
    assert mixing.take_mix(docs).count() == sum(r.copies for r in got)
    assert mixing.take_mix(empty).count() == 0


def test_pieces_fill_sequences(docs, empty):
    from tokenizers import Tokenizer

    path = packing.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack_documents(docs.where("doc_id < 56"), path, capacity=256).collect()
    for r in docs.where("doc_id < 56").collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = sorted((p for p in got if p.id == r.doc_id), key=lambda p: p.piece)
        assert [p.ids_crc32 for p in mine] == [zlib.crc32(ids[i:i + 256].tobytes()) for i in range(0, len(ids), 256)]
    sequences = {}
    for p in got:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-sum(p.length for p in got) // 256) + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_word_ids_equal_the_tokenizer():
    from tokenizers import Tokenizer

    path = packing.tokenizer_path()
    tokenizer, words = Tokenizer.from_file(path), packing.WordIds(path)
    for text in ["Don't <|endoftext|>x ÿÞß É́ ΑΣ İx 123abc a1b ?!é\xa0b", "", "\x1cd\x85e 日本語 😀, it's ÑANDÚ!"]:
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == tokenizer.encode(
            text, add_special_tokens=False).ids


def test_archives_round_trip(spark):
    pages = [(3, "http://a.example/x y", "<p>same</p>"), (1, "http://a.example/é", "<p>same</p>"), (2, None, None),
             (4, "http://b.example/", "ä" * 5000), (5, "http://b.example/2", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    files, folder = warc.archive_pages(df)
    rows = warc.read_archives(files, folder, chunk=1000).orderBy("record_id", "chunk").collect()
    for page, _, html in pages:
        mine = [r for r in rows if r.record_id == str(page)]
        payload = (html or "").encode()
        assert mine[-1].last and mine[-1].payload_bytes == len(payload)
        assert mine[-1].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if mine[0].record_type == "response":
            assert b"".join(bytes(r.data) for r in mine) == payload
    assert {r.record_id: r.refers_to for r in rows if r.record_type == "revisit"} == {"3": "1", "5": "2"}
    assert len([r for r in rows if r.record_id == "4"]) == 10


def test_model_scores(spark, docs):
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("doc_id").alias("fold"),
                       (F.coalesce("doc_id", F.lit(1)) % 5 == 1).alias("held_out"), "text")
    got = maxent_lm.score_texts(rows).collect()
    counts = Counter()
    for r in rows.where("NOT held_out").collect():
        counts.update([*_lower(r.text).split(), None])
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    bases = sorted(sum(math.log10((counts[w] + 0.5) / total) for w in [*_lower(r.text).split(), None])
                   for r in rows.collect())
    assert np.allclose(sorted(r.base_score for r in got), bases)
    assert all(r.train_tokens == sum(counts.values()) and r.score < 0 for r in got)


def test_context_features_tell_words_with_one_ending_apart():
    def features(text):
        hashes, _, sizes = maxent_lm._Words().tokens([text.encode()])
        return maxent_lm.context_features(hashes, sizes)[:, -2]

    for one, other in (("nation", "station"), ("東京駅", "西京駅")):
        a, b = features(f"the {one} grew"), features(f"the {other} grew")
        assert a[0] != b[0] and a[3] != b[3] and a[1] == b[1]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    data = np.concatenate([base, base[:20] + 0.05 * rng.normal(size=(20, 16)), base[:5], 3 * base[5:8]])
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [None] * 16), (204, [1.0, 2.0]), (205, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r.id: r for r in vector_dedup.link_vectors(df, codewords=4, recall=1.0, tile=7).collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(len(data))] == (near.sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].component == i and got[i].kept for i, _ in odd)
    assert vector_dedup.link_vectors(df.limit(0)).count() == 0


def test_close_vectors_meet_in_bounded_tiles(spark, monkeypatch):
    compare, tile = vector_dedup._compare, 50

    def bounded(min_cosine):
        links = compare(min_cosine)

        def checked(table):
            if table.num_rows > 4 * tile:
                raise ValueError(f"{table.num_rows} vectors in one task")
            return links(table)
        return checked

    monkeypatch.setattr(vector_dedup, "_compare", bounded)
    rng = np.random.default_rng(6)
    data = np.concatenate([np.ones((400, 8)) + 0.12 * rng.normal(size=(400, 8)), rng.normal(size=(200, 8))])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    got = {r.id: r for r in vector_dedup.link_vectors(df, codewords=2, recall=1.0, tile=tile).collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(len(data))] == (near.sum(1) - 1).tolist()
    parent = np.arange(len(data))
    for _ in data:
        parent = np.array([parent[row].min() for row in near])
    assert [got[i].component for i in range(len(data))] == parent.tolist()


def test_toxicity_on_held_out_rows(spark):
    rude = ["idiot", "moron", "pathetic", "scum"]  # made-up abuse for the test
    rng = random.Random(1)
    rows = []
    for i in range(240):
        words = _text(i, 60).split()
        for _ in range(4 if i % 3 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(rude))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    df = spark.createDataFrame(rows + [(999, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df, df.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in model.add_scores(df).collect()}
    assert len(got) == 241 and 0 <= got[999].score < 0.7
    assert np.mean([(got[i].score >= 0.7) == bool(t) for i, _, t in rows if i % 2]) > 0.97
    flat = toxicity.fit_toxicity(df, df.where("toxic = 0").select("doc_id", "toxic")).add_scores(df)
    assert flat.agg(F.max("score")).first()[0] == 0


def test_toxicity_learns_words_outside_the_lexicon(spark):
    """Half of the toxic texts use made-up abuse that only the labels reveal."""
    rng = random.Random(2)
    rows = []
    for i in range(300):
        words = _text(i, 60).split()
        for _ in range(4 if i % 3 == 0 else 0):
            rude = "zorblak" + rng.choice(["", "en", "ig", "um"]) if i % 2 else "idiot"
            words.insert(rng.randrange(len(words)), rude)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df, df.where("doc_id % 5 <> 0").select("doc_id", "toxic"))
    assert "zorblak" in model.beginnings and {b[:4] for b in model.beginnings} == {"zorb", "idio"}
    got = {r.doc_id: r.score for r in model.add_scores(df).collect()}
    assert np.mean([(got[i] >= 0.7) == bool(t) for i, _, t in rows if i % 5 == 0]) > 0.97


def test_license_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = [(1, _text(1, 300) + "\n" + notice), (2, notice), (3, _text(3, 50)), (4, None), (5, "MIT"),
            (6, "released  under THE\nMIT license - " + _text(6, 9))]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: [(x.license, x.share) for x in r.licenses] for r in licenses.add_licenses(df).collect()}
    assert got == {1: [("Apache-2.0", 1.0)], 2: [("Apache-2.0", 1.0)], 3: [], 4: [], 5: [], 6: [("MIT", 1.0)]}


def test_short_notices_are_found_in_any_text(spark):
    notices = [(name, text) for name, text in licenses.TEMPLATES if len(text.split()) <= 12]
    rows = []
    for i in range(20 * len(notices)):
        before, after = _text(i, 30), _text(1000 + i, 30)
        rows.append((i, f"{before}\n{notices[i % len(notices)][1]}\n{after}"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: {x.license: (x.share, x.word) for x in r.licenses} for r in licenses.add_licenses(df).collect()}
    assert [i for i, _ in rows if got[i].get(notices[i % len(notices)][0], (0,))[0] < 1] == []
    assert all(got[i]["MIT"] == (1.0, 30) for i, _ in rows if i % len(notices) == 0)


def test_site_boilerplate_goes(spark):
    page = "<html><nav>Menu</nav><p>own {0}<br>of <b>page</b> {0}</p><script>x<p>y</script><footer>Imprint</footer>"
    rows = [(i, f"http://Big.example/{i}", page.format(i)) for i in range(20)]
    rows += [(90, "http://small.example/", page.format(90)), (91, None, page.format(91)), (92, "http://big.example/", None)]
    got = {r.page_id: r for r in site_lines.clean_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[4].text == "own 4\nof page 4" and (got[4].n_lines, got[4].n_dropped) == (4, 2)
    assert got[90].n_dropped == got[91].n_dropped == got[92].n_lines == 0 and got[90].text.startswith("Menu")


def test_remembered_words_are_bounded():
    """Workers outlive a job, and so do the words that they remember."""
    encoder = packing.WordIds(packing.tokenizer_path())
    words = map("".join, itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=4))
    for _ in range(25):
        encoder.encode(" ".join(itertools.islice(words, 10_000)).encode())
    assert max(len(encoder._words), len(encoder._parts)) <= 200_000
