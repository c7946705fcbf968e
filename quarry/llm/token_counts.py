"""Exact token counts of whole texts for a byte-level BPE tokenizer, mostly by table lookup.

A byte-level BPE splits a text into pre-tokens and encodes each alone. Many vocabulary
strings encode alone as exactly one token; ``whole_tokens`` proves which, by encoding
every one of them once. A pre-token found among them counts as one without running a
merge; only the rest is merged. Counts of recently seen words are kept, up to a fixed
number of entries.

NULL and empty texts have no tokens. Special strings inside a text count as the library
counts them by default.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.sources.tables import table_path

#: White space of the pre-token pattern, as Unicode defines it.
_S = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A text falls into words with at most one leading space, and white space between them. Every pre-token lies within one.
_PIECES = re.compile(rf" ?[^{_S}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
_PRETOKENS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that are a single pre-token and encode alone as a single token."""
    letters = _byte_letters()
    strings = []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        try:
            strings.append(bytes(letters[c] for c in token).decode())
        except (KeyError, UnicodeDecodeError):
            continue  # part of a character: never a pre-token of its own
    found = (s for s, e in zip(strings, tokenizer.encode_batch(strings, add_special_tokens=False)) if len(e.ids) == 1)
    return frozenset(s for s in found if _PRETOKENS.fullmatch(s))


class _Counts(dict):
    """Tokens of each word, worked out when first asked for; emptied when ``most`` words are held."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str], most: int):
        super().__init__()
        self.tokenizer, self.whole, self.most = tokenizer, whole, most

    def __missing__(self, piece: str) -> int:
        parts = _PRETOKENS.findall(piece)
        if len(parts) > 1:
            n = sum(map(self.__getitem__, parts))
        else:
            n = 1 if piece in self.whole else len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= 64:  # long words hardly come again
            if len(self) >= self.most:
                self.clear()
            self[piece] = n
        return n


class TokenCounter:
    """Counts tokens as ``tokenizers`` does for the byte-level BPE file at ``path``."""

    def __init__(self, path: str, remembered: int = 400_000, whole: frozenset[str] | None = None):
        with open(path, encoding="utf-8") as f:
            model = f.read()
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(model)
        pre = parts["pre_tokenizer"] or {}
        plain = not any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in parts["added_tokens"])
        if parts["normalizer"] or pre.get("type") != "ByteLevel" or pre["add_prefix_space"] or not pre["use_regex"] or not plain:
            raise ValueError(f"{path} is not a plain byte-level BPE")
        self.whole = whole_tokens(self.tokenizer) if whole is None else whole
        self.specials = regex.compile("|".join(regex.escape(x["content"]) for x in parts["added_tokens"]) or "(?!)")
        self.counts = _Counts(self.tokenizer, self.whole, remembered)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if (parts := self.specials.split(text)) != [text]:
            return len(parts) - 1 + sum(map(self.count, parts))
        return sum(map(self.counts.__getitem__, _PIECES.findall(text)))


_counters: dict[str, TokenCounter] = {}


def token_counts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``. ``tokenizer_file`` is a path that every
    executor can open."""
    whole = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_file).whole)  # at most the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _counters:  # once for each Python worker
            _counters[tokenizer_file] = TokenCounter(tokenizer_file, whole=whole.value)
        counter = _counters[tokenizer_file]
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([counter.count(t.as_py()) for t in batch.column(2)], pa.int64())],
                names=[key, "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    return docs.select(key, size, text).mapInArrow(count, f"`{key}` {kind}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens of every document, and whether there are more than ``limit``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return token_counts(docs, os.path.join(folder, "byte_bpe_50k.json")).withColumn("over_limit", F.col("n_tokens") > limit)
