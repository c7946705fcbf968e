"""Find secrets in whole texts with one automaton for all rules.

All rules are compiled into a single deterministic automaton (see ``automaton``). It
reads each text once, from the last byte to the first, so its accepting states mark
where a match of some rule begins; the end of a match comes from walking that rule's
own automaton over the matched bytes alone. Matches are leftmost, longest and do not
overlap within a kind.

NULL and empty texts have no secrets. Offsets count code points, the end is exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.automaton import compile_rules
from quarry.sources.tables import table_path


class Rule(NamedTuple):
    """A kind of secret. A match whose ``group`` is shorter than ``least`` is dropped, but still
    uses up its characters. What ``rest`` matches right after the pattern belongs to the secret too."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    ignore_case: bool = False
    rest: str = ""


GENERAL_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),  # a run is matched whole, so the length can be part of the rule
)
# Line ends may be escaped, and lines indented, quoted or commented out.
_GAP = r"""([\x20\x09\x0a\x0d"',>#*|]|\\[nrt])"""
_LINE_END = r"(\x0d?\x0a|(\\r)?\\n)[\x20\x09]*"
#: A key up to its END line, or without one, its header fields, full lines and the line after them.
PEM_BODY = (r"""((-?[A-Za-z0-9+/=\x20\x09\x0a\x0d\\"',:;<>#&*|])*-----+END [A-Z ]*PRIVATE KEY-----"""
            rf"|({_GAP}+(Proc-Type|DEK-Info): [A-Za-z0-9,-]+)*({_GAP}+[A-Za-z0-9+/=]{{40,}})+({_LINE_END}[A-Za-z0-9+/=]+)?)?")
#: Published credential formats with a fixed prefix.
VENDOR_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=PEM_BODY),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 0, 39),
)
RULES = GENERAL_RULES + VENDOR_RULES


class Scanner:
    """The compiled rules, as arrays that travel to the executors."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = tuple(rules)
        plain = [(r.pattern, r.ignore_case) for r in rules]
        self.starts = compile_rules(plain, backwards=True, anywhere=True)
        self.ends = [compile_rules([(r.pattern + r.rest, r.ignore_case)], backwards=False, anywhere=False) for r in rules]
        self.rows: list | None = None

    def _open(self) -> None:
        """Turn the arrays into lists: a state is a list of the states it leads to, then its rules."""
        table, accepts = self.starts
        states: list[list] = [[] for _ in table]
        for state, row, mask in zip(states, table.tolist(), accepts.tolist()):
            state.extend([states[x] for x in row])
            state.append(mask)
        self.rows = states
        # with each rule's own automaton goes the state that no byte leads out of
        self.walks = [(t.tolist(), a.tolist(), int(np.flatnonzero((t == np.arange(len(t))[:, None]).all(axis=1) & (a == 0))[0]))
                      for t, a in self.ends]
        self.checks = [re.compile((r.pattern + r.rest).encode(), re.IGNORECASE if r.ignore_case else 0) for r in self.rules]

    def __getstate__(self):
        return {"rules": self.rules, "starts": self.starts, "ends": self.ends, "rows": None}

    def scan(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of every secret in UTF-8 ``text``, sorted, in code points."""
        if self.rows is None:
            self._open()
        begins: list[tuple[int, int]] = []
        row, left = self.rows[0], reversed(text)
        for byte in left:
            row = row[byte]
            if row[256]:
                begins.append((left.__length_hint__(), row[256]))
        if not begins:
            return []
        found, free = [], [0] * len(self.rules)
        for at, mask in reversed(begins):
            for r, rule in enumerate(self.rules):
                if mask >> r & 1 and at >= free[r]:
                    free[r] = end = self._end(text, at, r)
                    if rule.least <= 1 or len(self.checks[r].fullmatch(text, at, end).group(rule.group)) >= rule.least:
                        found.append((at, r, end))
        if found and not text.isascii():
            points = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
            found = [(int(points[a]), r, int(points[b])) for a, r, b in found]
        return sorted(found)

    def _end(self, text: bytes, at: int, r: int) -> int:
        """Where the longest match of rule ``r`` that begins at ``at`` ends."""
        table, accepts, dead = self.walks[r]
        state, end = 0, at
        for i in range(at, len(text)):
            state = table[state][text[i]]
            if state == dead:
                break
            if accepts[state]:
                end = i + 1
        return end

    def label(self, spans: list[tuple[int, int, int]], rules: int | None = None) -> str:
        """``kind:start:end`` of the spans, comma-joined; only of the first ``rules`` kinds if given."""
        return ",".join(f"{self.rules[r].kind}:{a}:{b}" for a, r, b in spans if rules is None or r < rules)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``counts`` (secrets per rule, in the order of ``rules``), ``spans`` (all
    secrets by start, then rule) and ``general_sha256`` (digest of the spans of the general rules)."""
    scanner = Scanner(rules)
    general = len([r for r in rules if r in GENERAL_RULES])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scanner.scan(t.as_py() or b"") for t in batch.column(1)]
            counts = [np.bincount([r for _, r, _ in s], minlength=len(rules)).tolist() for s in found]
            digests = [hashlib.sha256(scanner.label(s, general).encode()).hexdigest() for s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.list_(pa.int64())), pa.array([scanner.label(s) for s in found], pa.string()),
                 pa.array(digests, pa.string())], names=[key, "counts", "spans", "general_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("binary")).mapInArrow(
        scan, f"`{key}` {kind}, counts array<bigint>, spans string, general_sha256 string")


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mark``; overlapping secrets become
    one mark. NULL stays NULL."""
    scanner = Scanner(rules)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for item in texts:
            t = item.as_py()
            spans = scanner.scan(t.encode()) if t else []
            parts, done = [], 0
            for a, _, b in spans:
                if a >= done:
                    parts += [t[done:a], mark]
                done = max(done, b)
            out.append("".join(parts) + t[done:] if spans else t)
        return pa.array(out, pa.string())

    return docs.withColumn(text, clean(F.col(text)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the general kinds, the digest of their spans, and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    counts = [F.get("counts", F.lit(i)).alias(f"n_{r.kind}") for i, r in enumerate(GENERAL_RULES)]
    return find_secrets(docs).select("doc_id", *counts, F.col("general_sha256").alias("base_sha256"), "spans")
