"""Token files against the tokenizer itself, on small made-up rows."""

import zlib

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from logvane.llm import packing, token_files

TEXTS = ["Plain words, and more words.", None, "", "  two  spaces\n \n  then\ttabs  ", "Größe über Café's naïveté!",
         "日本語 のテキスト 😀 end", "<|endoftext|> in <|endoftext|>text", "!\x1cb \x85 　  x\xa0 y", "don't they'll 3.14 a1b2",
         "long " * 5000, "same", "same"]


def _rows(spark, keep=lambda i: True):
    rows = [(i * 7 % 12, t, 5, "own") for i, t in enumerate(TEXTS)] + [(None, "no id", 5, "own"), (3, "again 3", 5, "own")]
    return spark.createDataFrame(rows, "doc_id long, text string, start int, file string").repartition(3)


@pytest.mark.parametrize("name,width", [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 2)])
def test_files_hold_the_tokenizers_ids_in_document_order(spark, name, width):
    path = packing.tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    docs = _rows(spark)
    files, folder = token_files.write_token_files(docs, path, files=4)
    listed = files.orderBy("part").collect()
    assert [f.base for f in listed] == [sum(g.tokens for g in listed[:i]) for i in range(len(listed))]
    assert len(listed) > 1 and {f.width for f in listed} == {width}
    got = sorted(token_files.read_token_files(files, folder, tokens=True).collect(), key=lambda r: r.start)
    assert [r.id for r in got] == sorted([r.doc_id for r in docs.collect() if r.doc_id is not None]) + [None]
    expected = {}
    for r in docs.collect():
        expected.setdefault(r.doc_id, []).append(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0])
    place = 0
    for r in got:
        assert r.tokens in expected[r.id] and r.start == place and r.n_tokens == len(r.tokens)
        assert r.ids_crc32 == zlib.crc32(np.array(r.tokens, "<u4").tobytes())
        expected[r.id].remove(r.tokens)
        place += r.n_tokens
    assert not any(expected.values())


def test_one_document_is_read_from_its_place(spark):
    path = packing.tokenizer_path("byte_bpe_50k.json")
    files, folder = token_files.write_token_files(_rows(spark).where("doc_id = 0"), path, files=1)
    row = files.first()
    source = token_files.TokenFile(fs.LocalFileSystem(), row.file, row.width)
    raw = np.memmap(f"{row.file}.ids", "<u2")
    assert len(source) == 1 and source[0].tolist() == raw.tolist()
    assert raw.tolist() == Tokenizer.from_file(path).encode(TEXTS[0]).ids + [0]


def test_no_documents_give_no_files(spark):
    files, folder = token_files.write_token_files(_rows(spark).limit(0), packing.tokenizer_path("byte_bpe_50k.json"))
    assert files.count() == 0 and token_files.read_token_files(files, folder).count() == 0


def test_remembered_pieces_equal_whole_texts():
    path = packing.tokenizer_path("byte_bpe_50k.json")
    tokenizer, ids = Tokenizer.from_file(path), token_files.TokenIds(path)
    rng = np.random.default_rng(1)
    signs = list("ab  \n\t.,'s1é日\x1c\x85\xa0 !") + ["<|endoftext|>", "word"]
    for _ in range(2000):
        text = "".join(rng.choice(signs, rng.integers(1, 12)))
        assert np.frombuffer(ids.encode(text), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_known_words_need_no_tokenizer_on_new_lines():
    path = packing.tokenizer_path("byte_bpe_50k.json")
    ids = token_files.TokenIds(path)
    ids.encode("known words\nwords; more")
    tokenizer, ids._tokenizer = ids._tokenizer, None
    text = "words\nknown\nwords words; more"
    assert np.frombuffer(ids.encode(text), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
