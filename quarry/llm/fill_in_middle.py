"""Rearrange texts for fill-in-the-middle training.

A text is cut at two drawn places into prefix, middle and suffix, and the middle moves
to the end, behind marks. Places lie between units: a run of ASCII letters is one unit,
so no word is cut, and every other character is one.

Units are never listed. A batch of texts is viewed as 64-bit words of eight UTF-8 bytes;
arithmetic on a word marks its bytes that end a unit, and population counts give the
number of units up to each word. The byte of the k-th unit's end is then found by binary
search for its word and a table for its place there.

The places depend on a seed and the row's key alone, so a repeated run, a lost task or
another partitioning gives the same output; repeated rows give equal outputs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_HIGH = np.uint64(0x8080808080808080)  # the top bit of each byte
_LOW = _HIGH - np.uint64(0x0101010101010101)
_GATHER = np.uint64(0x0102040810204080)  # as a factor, moves the lowest bits of all bytes into the top byte
#: Place of the k-th set bit (from 0) of every byte value.
_NTH_BIT = np.array([([i for i in range(8) if v >> i & 1] + [0] * 8)[:8] for v in range(256)], dtype=np.int64)


def _every(byte: int) -> np.uint64:
    return np.uint64(byte * 0x0101010101010101)


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """Each byte's mark moved to the byte before it."""
    moved = marks >> np.uint64(8)
    moved[:-1] |= marks[1:] << np.uint64(56)
    return moved


class Units:
    """Ends of the units in texts that lie end to end in ``data``; text i covers bytes bounds[i] to bounds[i + 1]."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        words = np.zeros(len(data) // 8 + 1, dtype=np.uint64)
        words.view(np.uint8)[:len(data)] = data
        lower = (words | _every(0x20)) & _LOW
        letter = (lower + _every(0x80 - ord("a"))) & ~(lower + _every(0x7F - ord("z"))) & ~words & _HIGH
        inside = words & ~(words << np.uint64(1)) & _HIGH  # second and later bytes of a character
        self.ends = ~((letter & _next_byte(letter)) | _next_byte(inside)) & _HIGH
        last = bounds[1:][bounds[1:] > bounds[:-1]] - 1  # a text ends its last unit, whatever the next one starts with
        np.bitwise_or.at(self.ends, last >> 3, np.uint64(0x80) << ((last & 7) * 8).astype(np.uint64))
        self.upto = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])
        self.bounds = bounds
        before = self.ends[bounds >> 3] & ((np.uint64(1) << ((bounds & 7) * 8).astype(np.uint64)) - np.uint64(1))
        self.first = self.upto[bounds >> 3] + np.bitwise_count(before)

    def counts(self) -> np.ndarray:
        """Number of units of each text."""
        return np.diff(self.first)

    def after(self, k: np.ndarray) -> np.ndarray:
        """For each text, the byte after its first ``k`` units."""
        wanted = self.first[:-1] + k
        word = np.maximum(np.searchsorted(self.upto, wanted) - 1, 0)
        marked = ((self.ends[word] >> np.uint64(7)) * _GATHER) >> np.uint64(56)
        found = word * 8 + _NTH_BIT[marked.astype(np.int64), np.maximum(wanted - self.upto[word] - 1, 0)] + 1
        return np.where(k == 0, self.bounds[:-1], found)


def _draws(seed: int, keys: list) -> np.ndarray:
    """Four 32-bit numbers for each key; a NULL key counts as empty."""
    digests = [hashlib.sha256(f"{seed}:{'' if k is None else k}".encode()).digest()[:16] for k in keys]
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``units`` (units of the text), ``form``, ``prefix_chars`` and ``middle_chars``
    (characters; NULL for plain texts) and ``output``.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these as ``spm`` (suffix, prefix, middle), the
    others as ``psm`` (prefix, suffix, middle). The rest is ``plain`` and unchanged, as are empty texts and texts that
    hold a mark. NULL counts as empty."""
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), b"").cast(pa.large_binary())
            bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
            held = texts.buffers()[2] if bounds[-1] > bounds[0] else b""
            data = memoryview(held)[bounds[0]:bounds[-1]]
            units = Units(np.frombuffer(data, np.uint8), bounds - bounds[0])
            n, h = units.counts(), _draws(seed, batch.column(0).to_pylist())
            places = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
            rows = []
            for raw, low, high, (_, _, whether, which) in zip(
                    texts, units.after(places[:, 0]) - units.bounds[:-1], units.after(places[:, 1]) - units.bounds[:-1], h.tolist()):
                raw = raw.as_py()
                if not raw or whether % 100 >= percent or any(m in raw for m in marks):
                    rows.append(("plain", None, None, raw))
                    continue
                prefix, middle, suffix = raw[:low], raw[low:high], raw[high:]
                parts = [marks[0], prefix, marks[1], suffix] if which % 100 >= suffix_first else [marks[1], suffix, marks[0], prefix]
                rows.append(("psm" if which % 100 >= suffix_first else "spm", len(prefix.decode()), len(middle.decode()),
                             b"".join([*parts, marks[2], middle])))
            form, before, moved, output = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(form, pa.string()), pa.array(before, pa.int64()),
                 pa.array(moved, pa.int64()), pa.array(output, pa.string())],
                names=[key, "units", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("binary")).mapInArrow(
        rearrange, f"`{key}` {kind}, units bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def original_text(output: str | Column, form: str | Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1]))
            .otherwise(output))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of its output and of the text restored from it."""
    found = fill_in_middle(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text("output", "form"), 256).alias("restored_sha256"))
