"""Token files: exact round trips and the same ids as encoding whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from billrun.llm import token_files
from billrun.llm.token_files import pack, read_token_files, unpack, word_ids, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Hello  world's end", None, "", " \n", "don't stop ́a ΑΣ Σ. 12345", "<|endoftext|>x <|startoftext|>", "naïve café 日本語 😀 \x1c y\x0bz", "word " * 60_000, "Was,&&& it's' Straße... WORT!? a'S' -- x_y_ don't'", "Hello  world's end"]


@pytest.mark.parametrize("bits", [1, 3, 8, 11, 16, 17, 24, 31, 32])
def test_pack_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint64).astype(np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == (1001 * bits + 7) // 8
    for first, count in ((0, 1001), (1, 1000), (500, 7), (1000, 1), (9, 0)):
        assert (unpack(packed, bits, first, count) == ids[first : first + count]).all()


def test_words_give_the_ids_of_whole_texts():
    words = word_ids(TOKENIZER)
    for text in TEXTS:
        whole = words.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(words.texts(pa.array([(text or "").encode()]))[0], "<u4").tolist() == whole


def test_words_still_in_use_are_kept(monkeypatch):
    monkeypatch.setattr(token_files, "MEMO_WORDS", 30)
    words = token_files.WordIds(TOKENIZER)
    learned, learn = [], words._learn
    monkeypatch.setattr(words, "_learn", lambda new: learned.extend(new) or learn(new))
    for n in range(40):
        text = f"often here w{n}a w{n}b w{n}c"
        assert np.frombuffer(words.texts(pa.array([text.encode()]))[0], "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(words) + len(words.earlier) < 80
    assert learned.count(b"often") == learned.count(b"here") == 1 and len(learned) == 122


@pytest.mark.parametrize("block_ids", [1 << 18, 10])
def test_files_hold_every_document(spark, scratch, block_ids):
    rows = [(7 * i % 100, t, "s") for i, t in enumerate(TEXTS * 3)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    write_token_files(docs, f"{scratch}/t", TOKENIZER, block_ids=block_ids)
    got = sorted(read_token_files(spark, f"{scratch}/t").collect(), key=lambda r: r.start)
    encode, start = word_ids(TOKENIZER).tokenizer.encode, 0
    expected = []
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == expected


def test_no_documents(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/t", TOKENIZER)
    assert read_token_files(spark, f"{scratch}/t").count() == 0
