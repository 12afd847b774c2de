"""Token ids of a corpus as bit-packed blocks with random access.

Every id takes as many bits as the largest id of the vocabulary needs.  A block holds
the ids of whole documents one after another, packed without gaps, beside their
doc_ids and lengths.  Blocks are rows of a Parquet table, numbered in corpus order,
so any store that Spark reaches can hold them, and one block can be read alone.
"""

from __future__ import annotations

import functools
import os
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billrun.llm.common import read, utf8
from billrun.session import new_work_folder

#: Ids after which a block ends; a longer document has a block of its own.
BLOCK_IDS = 1 << 18
BLOCKS = "part int, block int, start long, doc_ids array<long>, lengths array<int>, bits int, ids binary"
#: Words after which a Python worker forgets those that it has not met since the last time.
MEMO_WORDS = 400_000
#: Bytes of text, about, whose words are looked up together.
TOGETHER = 1 << 22
#: Words encoded in one call; their encodings take far more room than their ids.
ENCODED_TOGETHER = 4096
#: End of the Latin letters, before the first marks that combine with letters.
LATIN = 0x250


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits, ``bits`` bits each, lowest bit first."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from the ``first`` on, reading only the bytes that hold them."""
    at = first * bits
    octets = np.frombuffer(packed, np.uint8)[at // 8 : (at + count * bits + 7) // 8]
    ids = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        ids[:, : bits // 8] = octets.reshape(count, bits // 8)
    else:
        ones = np.unpackbits(octets, bitorder="little")[at % 8 :][: count * bits].reshape(count, bits)
        ids[:, : (bits + 7) // 8] = np.packbits(ones, axis=1, bitorder="little")
    return ids.view("<u4").ravel()


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, for tokenizers that never join words.

    A tokenizer that drops white space gives a text the ids of its words in turn.
    Each word is then encoded once and remembered.  Words of Latin letters, with or
    without marks at the end, go straight to the tokenizer's model, as far as the steps
    before it treat each of their letters alone.
    """

    def __init__(self, path: str):
        # Every core has a task of its own; more threads only take turns and memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.path, self.tokenizer, self.earlier = path, Tokenizer.from_file(path), {}
        self.model = self.tokenizer.model
        # What the model gets for each letter; none of these letters combine with each other.
        pieces = {c: self._pieces(f"a{c}a") for c in map(chr, range(LATIN)) if c.isalpha()}
        self.letters = {ord(c): p[0][1:-1] for c, p in pieces.items() if len(p) == 1 and p[0][:1] == p[0][-1:] == "a"}
        if any(token.content.isalpha() for token in self.tokenizer.get_added_tokens_decoder().values()):
            self.letters = {}
        self.plain = frozenset(map(chr, self.letters))
        self.tail = functools.lru_cache(10_000)(self._tail)

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer hands to its model."""
        before, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = before.normalize_str(text) if before else text
        return [piece for piece, _ in split.pre_tokenize_str(text)] if split else [text]

    def _encode(self, words: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _tail(self, tail: str) -> bytes | None:
        """The ids of marks at the end of a word, if the tokenizer treats them apart from it."""
        return self._encode([tail])[0] if self._pieces(f"a{tail}") == ["a", tail] else None

    def _learn(self, new: list[bytes]) -> None:
        rest = []
        for word in new:
            text = word.decode("utf-8", "replace")
            letters = text.rstrip(string.punctuation)
            end = self.tail(text[len(letters) :]) if len(letters) < len(text) else b""
            if letters and end is not None and self.plain.issuperset(letters):
                letters = letters.translate(self.letters)
                ids = self.get(letters.encode()) or array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
                self[word] = ids + end
            else:
                rest.append(word)
        for i in range(0, len(rest), ENCODED_TOGETHER):
            some = rest[i : i + ENCODED_TOGETHER]
            self.update(zip(some, self._encode([word.decode("utf-8", "replace") for word in some])))

    def texts(self, texts: pa.Array) -> list[bytes]:
        """The ids of whole texts, given as UTF-8.

        Arrow splits the texts and numbers their different words, so that Python only
        handles each of those once.
        """
        split = pc.ascii_split_whitespace(texts.cast(pa.large_binary()).view(pa.large_string()))
        words = split.flatten().dictionary_encode()
        at, distinct = words.indices.to_numpy(), words.dictionary
        # One string that Python splits again is much faster than one value after another.
        joined = pc.binary_join(pa.LargeListArray.from_arrays([0, len(distinct)], distinct), pa.scalar("\n", distinct.type))
        distinct = joined.view(pa.large_binary())[0].as_py().split(b"\n") if len(distinct) else []
        if len(self) > MEMO_WORDS:
            self.earlier = dict(self)
            self.clear()
        found = list(map(self.get, distinct))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i in missing:
            known = self.earlier.get(distinct[i])
            if known is not None:
                self[distinct[i]] = known
        self._learn([distinct[i] for i in missing if distinct[i] not in self])
        for i in missing:
            found[i] = self[distinct[i]]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, lengths = np.cumsum(sizes) - sizes, sizes[at]
        ends = np.append(0, np.cumsum(lengths))
        places = np.repeat(starts[at] - ends[:-1], lengths) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[places].tobytes()
        bounds = ends[split.offsets.to_numpy()] * 4
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


_words: WordIds | None = None


def word_ids(path: str) -> WordIds:
    """This process's memory of the tokenizer at ``path``, kept from task to task."""
    global _words
    if _words is None or _words.path != path:
        _words = WordIds(path)
    return _words


def vocabulary_bits(path: str) -> int:
    from tokenizers import Tokenizer

    return max(1, (Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True) - 1).bit_length())


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, block_ids: int = BLOCK_IDS) -> None:
    """Encode all documents in ascending doc_id order and write their ids as blocks to ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer`` is
    a file of the tokenizers library for a tokenizer that drops white space.  It is sent
    to the executors.  ``end_id`` follows every document; a null or empty text has only
    that.  A null doc_id comes first; rows that repeat a doc_id each have their ids.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name, bits, end = os.path.basename(tokenizer), vocabulary_bits(tokenizer), np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = word_ids(SparkFiles.get(name)), TaskContext.get().partitionId()
        block = start = held = 0
        doc_ids, texts = [], []

        def row():
            columns = [part, block, start, doc_ids, [len(x) // 4 for x in texts], bits, pack(np.frombuffer(b"".join(texts), "<u4"), bits)]
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(columns, kinds)], names)

        names = ["part", "block", "start", "doc_ids", "lengths", "bits", "ids"]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.binary()]
        for batch in batches:
            # Rows by the bytes of text before them.
            before = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) // TOGETHER
            starts = np.flatnonzero(np.diff(before, prepend=-1))
            for some in (batch.slice(i, end - i) for i, end in zip(starts, [*starts[1:], batch.num_rows])):
                for doc_id, ids in zip(some.column(0).to_pylist(), words.texts(some.column(1))):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    held += len(texts[-1]) // 4
                    if held >= block_ids:
                        yield row()
                        block, start, held, doc_ids, texts = block + 1, start + held, 0, [], []
        if texts:
            yield row()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), utf8()).repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` in the whole corpus, ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit numbers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    ends = blocks.groupBy("part").agg(F.max(F.col("start") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    # One row for each part file.
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = ends.select("part", earlier.alias("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, bits, ids in zip(*(c.to_pylist() for c in batch.columns)):
                ends = np.cumsum(lengths, dtype=np.int64)
                sums = [zlib.crc32(unpack(ids, bits, int(e) - n, n).tobytes()) for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    placed = blocks.join(F.broadcast(offsets), "part").select(F.col("start") + F.col("offset"), "doc_ids", "lengths", "bits", "ids")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token files to the shared folder and read them back, checksums included."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_work_folder(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer)
    return read_token_files(docs.sparkSession, path)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, read back."""
    return tokenize(read(spark, folder, "documents"))
