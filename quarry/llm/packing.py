"""Pack whole documents into training sequences of a fixed number of tokens.

Only the lengths decide how sequences are filled, and there are no more different
lengths than tokens in a sequence. So the plan is made from the count of pieces of each
length, however many documents there are: a pattern of lengths is filled greedily, the
longest that fits first; then the smallest document of the pattern gives way to two
unpacked ones if these fill the widened gap more tightly; the pattern is used for as
many sequences as the counts allow. Each piece then finds its sequence from its rank
among the pieces of its length.

A document is its token ids followed by one separator, so a NULL or empty text is one
separator. Only a document longer than a sequence is cut.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.words import slices
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import table_path

#: Texts of these characters fall into parts that are encoded alone, whatever stands beside them.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ \t\n\r]*")
_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[!-/:-`{-~]+")
#: Characters that are worked on at a time.
_SLICE = 1 << 20


def _parts(text: str) -> list[str]:
    """The lower-case parts of a text. A word with other characters or a special token is left whole."""
    if _PLAIN.fullmatch(text) and "<|" not in text:
        return _PARTS.findall(text.lower())
    words = text.replace("\n", " ").split(" ")
    return [part for word in words for part in _parts(word)] if len(words) > 1 else words


def _spans(text: str) -> Iterator[str]:
    """The text in slices that end before a space, so that memory does not follow the longest text."""
    at = 0
    while (cut := text.find(" ", at + _SLICE)) > 0:
        yield text[at:cut]
        at = cut
    yield text[at:]


class _PartIds(dict):
    """Token ids of each part as little-endian 32-bit numbers, encoded when first asked for.

    The tokenizer drops white space and never joins tokens across it, so a text's ids are those of
    its parts in a row. Emptied when ``most`` parts are held."""

    def __init__(self, path: str, most: int = 400_000):
        super().__init__()
        self.most = most
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.encode("a b\nc", add_special_tokens=False).ids != [
                i for w in "abc" for i in self.tokenizer.encode(w, add_special_tokens=False).ids]:
            raise ValueError(f"{path} does not encode words one by one")
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def __missing__(self, part: str) -> bytes:
        ids = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(part) <= 64:  # long parts hardly come again
            self[part] = ids
        return ids

    def learn(self, parts: set[str]) -> None:
        """Encode new parts, many at a time; the last token of a part is known by its mark."""
        if len(self) >= self.most:
            self.clear()
        new = [p for p in parts - self.keys() if len(p) <= 64 and _PARTS.fullmatch(p)]
        for at in range(0, len(new), 200):
            some = new[at:at + 200]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(ends) == len(some):
                self.update(zip(some, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text."""
        parts = [_parts(t) for t in texts]
        self.learn(set().union(*parts))
        return [b"".join(map(self.__getitem__, p)) for p in parts]

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """Token ids of each text, a few megabytes of text at a time."""
        for some in slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), 2 * _SLICE):
            some = [t or "" for t in texts[some].to_pylist()]
            if len(some) > 1:
                yield from self.encode(some)
            else:
                yield b"".join(self.encode([span])[0] for span in _spans(some[0]))


_encoders: dict[str, _PartIds] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, separator: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document as pieces of at most ``capacity`` tokens: ``key``, ``piece``, ``start``, ``length``,
    ``ids_crc32``. ``tokenizer_file`` is a path that every executor can open."""
    end = np.array([separator], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _encoders:  # once for each Python worker
            _encoders[tokenizer_file] = _PartIds(tokenizer_file)
        encoder = _encoders[tokenizer_file]
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for i, ids in enumerate(encoder.encode_column(batch.column(1))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((i, piece, at // 4, len(part) // 4, crc32(part)))
            which, *columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(which)), *map(pa.array, columns)],
                names=[key, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, piece bigint, start bigint, length bigint, ids_crc32 bigint")


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """[(lengths of the pieces of a sequence, number of such sequences)] that use up ``counts`` (pieces by length)."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        # fits[x]: the longest length up to x of which pieces are left, 0 if none
        fits = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))
        pattern, gap = [], capacity

        def take(length: int) -> None:
            nonlocal fits
            left[length] -= 1
            if not left[length]:
                fits = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))

        while length := int(fits[gap]):
            pattern.append(length)
            gap -= length
            take(length)
        smallest = pattern[-1]
        room = gap + smallest
        first = np.arange(1, room // 2 + 1)
        first = first[left[first] > 0]
        if gap and len(first):
            second = fits[room - first]
            second = np.where((second == first) & (left[first] < 2), fits[first - 1], second)
            both = np.where(second > 0, first + second, 0)
            best = int(both.argmax())
            if both[best] > smallest:
                pattern.pop()
                left[smallest] += 1
                for length in (int(second[best]), int(first[best])):
                    pattern.append(length)
                    left[length] -= 1
        used = Counter(pattern)
        more = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= more * n
        plan.append((pattern, more + 1))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int, key: str = "doc_id", slice_rows: int = 200_000) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is packed. ``pieces`` is read more than once,
    so it should be stored. Pieces of one length are ranked in slices of about ``slice_rows`` rows at most, so that
    a common length is not one task's work."""
    shares = max(8, -(-pieces.count() // slice_rows))
    ranked = pieces.withColumn("_slice", F.pmod(F.xxhash64(key, "piece"), F.lit(shares)))
    sizes = ranked.groupBy("length", "_slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    own = Window.partitionBy("length", "_slice").orderBy(key, "piece", "start", "ids_crc32")
    ranked = ranked.withColumn("_own", F.row_number().over(own) - 1).join(sizes, ["length", "_slice"])
    ranked = ranked.withColumn("_rank", F.col("_own") + F.col("_before"))

    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    taken, sequence, runs = Counter(), 0, []
    for pattern, times in plan_sequences(counts, capacity):
        offset = 0
        for length in pattern:
            runs.append((length, taken[length], sequence - taken[length], offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    where = (table[:, 0] << 48) + table[:, 1]

    @F.arrow_udf("struct<sequence_id bigint, offset bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        rank = np.asarray(rank)
        run = table[np.searchsorted(where, (np.asarray(length) << 48) + rank, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 2] + rank), pa.array(run[:, 3])], names=["sequence_id", "offset"])

    return ranked.withColumn("_place", place("length", "_rank")).select(
        *pieces.columns, F.col("_place.sequence_id").alias("sequence_id"), F.col("_place.offset").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text) with their places in sequences of ``capacity`` tokens."""
    ensure_checkpoint_dir(docs.sparkSession)
    return pack_pieces(token_pieces(docs, tokenizer_file, capacity).checkpoint(), capacity)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return pack_documents(docs, os.path.join(folder, "word_bpe_49k.json"))
