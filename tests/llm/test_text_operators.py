"""Operators on single texts against the libraries or plain Python. All texts, secrets included, are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from quarry.llm.fingerprints import compare_with_next, fingerprints, near_fingerprints
from quarry.llm.language_id import codewords, fit_languages, predict_languages
from quarry.llm.licenses import NAMES, OPENINGS, PHRASES, LicenseModel, find_licenses
from quarry.llm.secret_scan import Scanner, find_secrets, redact_secrets
from quarry.llm.token_counts import TokenCounter, token_counts
from quarry.llm.words import shingle_sets, word_hashes

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
DOCS = "doc_id long, text string, lang string, n_tokens long"  # the last name clashes with a result


def spans(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_secrets_equal_leftmost_regex_matches():
    scanner, rng = Scanner(), random.Random(1)
    bits = ["token", "secret", "=", " ", ":", '"', "'", "api_key", "AKIA", "A1B2C3D4", "abcdef01", "é", "PASSWORD", "\n", "𝔘", "x" * 30]
    for _ in range(5000):
        text = "".join(rng.choices(bits, k=rng.randrange(14)))
        assert [s for s in scanner.scan(text.encode()) if s[1] < 3] == spans(text), text


def test_secrets_in_odd_rows(spark):
    key = "AKIA" + "B" * 16
    docs = spark.createDataFrame([(1, f"é {key}.", None, 1), (1, f"é {key}.", None, 1), (2, None, "en", None), (3, "", "en", 1)], DOCS)
    got = sorted((r["doc_id"], r["spans"]) for r in find_secrets(docs).collect())
    assert got == [(1, "access:2:22"), (1, "access:2:22"), (2, ""), (3, "")]
    assert {r["text"] for r in redact_secrets(docs).collect()} == {"é [secret].", None, ""}
    assert find_secrets(docs.limit(0)).count() == 0


def test_private_keys_are_blanked_to_their_end(spark):
    # made up for the test: no such keys exist
    head, foot, lines = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", ["MIIE" + "aB3/" * 15, "x+Z9" * 16, "Qk0="]
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123ABCD\n\n"
    keys = ["\n".join([head, *lines, foot]), "\\n".join([head, *lines, foot]), "\r\n  ".join([head, *lines, foot]),
            f"{head}\n{fields}" + "\n".join([*lines, foot]), "\n-".join([head, *lines, foot]), f"{head}\n{foot}", head,
            "\n".join([head, *lines]), f"{head}\n{fields}" + "\n".join(lines)]
    docs = spark.createDataFrame([(i, f"é {k}\n\nThe end. {k} (more)", None, 1) for i, k in enumerate(keys)], DOCS)
    assert {r["doc_id"]: r["text"] for r in redact_secrets(docs).collect()} == {
        i: "é [secret]\n\nThe end. [secret] (more)" for i in range(len(keys))}
    assert Scanner().scan(f"{head} is a first line (see above), {foot} a last one".encode()) == [(0, 3, len(head))]


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counter, library, rng = TokenCounter(path), Tokenizer.from_file(path), random.Random(2)
    bits = ["the", " ", "  ", "\n", "\r\n", "\x1c", "\x85", " ", "'s", "é", "12", "½", "中文", "<|endoftext|>", "!!", "İ", "́", "😀", "\x00"]
    for _ in range(5000):
        text = "".join(rng.choices(bits, k=rng.randrange(10)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)
    docs = spark.createDataFrame([(1, "é a", None, 7), (2, None, None, None)], DOCS)
    assert sorted(map(tuple, token_counts(docs, path).collect())) == [(1, 4, 2), (2, 0, 0)]


def test_words_are_cut_anywhere_but_inside(monkeypatch):
    texts = [b"One two  three\n", None, b"", b"ONE two three " * 50, b"x" * 300, b" \t "]
    whole, counts = word_hashes(texts)
    monkeypatch.setattr("quarry.llm.words.SLICE", 64)
    small, again = word_hashes(texts)
    assert counts.tolist() == [3, 0, 0, 150, 1, 0] == again.tolist() and (whole == small).all() and (whole[:3] == whole[3:6]).all()
    assert [len(s) for s in shingle_sets([b"a b c d a b c", b"a b", b""], 3)] == [4, 1, 0]


def test_fingerprint_comparison_and_search(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["ab", "cd", "éf", "gh", "ij", "kl"], k=60)) for _ in range(30)]
    rows = [(i * 7, t, None, 0) for i, t in enumerate(texts)] + [(1000, None, None, 0), (1001, "", None, 0)]
    got = {r["doc_id"]: r for r in compare_with_next(spark.createDataFrame(rows, DOCS)).collect()}
    order = sorted(rows, reverse=True)
    import hashlib
    for (i, t, *_), (j, after, *_) in zip(order, order[1:] + order[:1]):
        t, after = t or "", after or ""
        edited = t[:len(t) - len(t) // 3] + after[:len(t) // 3]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and got[i]["n_chars"] == len(t)
    prints = fingerprints(texts)
    names = [f"{a:016x}{b:016x}" for a, b in prints.tolist()]
    apart = {tuple(sorted((names[i], names[j]))) for i in range(30) for j in range(i) if np.bitwise_count(prints[i] ^ prints[j]).sum() <= 30}
    found = near_fingerprints(spark.createDataFrame([(n,) for n in names + names[:3]], "fingerprint string"), 30)
    assert {(r["a"], r["b"]) for r in found.collect()} == apart


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = fit_languages(docs.where("doc_id % 4 != 0"))
    got = predict_languages(docs.where("doc_id % 4 = 0"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) > 0.97 * len(got)
    odd = predict_languages(spark.createDataFrame([(1, None, "en", 0), (2, "12 !", None, 0), (3, "", None, 0)], DOCS), model).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}
    codes = codewords(4)
    assert min((codes[i] != codes[j]).sum() for i in range(4) for j in range(i)) == 4


def test_no_labelled_text_to_learn_languages_from(spark):
    docs = spark.createDataFrame([(1, "Some words", None, 0), (2, "12 !", None, 0), (3, None, None, 0)], DOCS)
    got = predict_languages(docs, fit_languages(docs)).collect()
    assert {r["doc_id"]: (r["lang_pred"], r["score"], r["ambiguous"]) for r in got} == {
        1: ("und", 0.0, True), 2: ("und", 0.0, False), 3: ("und", 0.0, False)}
    assert [(r["doc_id"], r["lang"]) for r in keep_known_languages(spark, docs, "").collect()] == [(1, None)]
    assert keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_languages_are_learnt_from_whole_texts(spark):
    words = {"aa": "la li lu ", "bb": "ko ke ki "}
    docs = spark.createDataFrame([(i, "12 " * 1500 + w * (1000 + i), lang, 0) for i in range(15) for lang, w in words.items()], DOCS)
    said = predict_languages(spark.createDataFrame([(0, w * 9, lang, 0) for lang, w in words.items()], DOCS), fit_languages(docs))
    assert all(r["lang"] == r["lang_pred"] and not r["ambiguous"] for r in said.collect())


def test_unclear_languages_are_dropped_unless_stated(spark, monkeypatch):
    said = lambda spark, text, model: F.struct(F.when(F.col(text) == "12", "und").otherwise("en").alias("lang"), (F.col(text) == "mm").alias("ambiguous"))
    monkeypatch.setattr("corpus_pipeline.language_of", said)
    rows = [(1, "mm", None, 0), (2, "mm", "de", 0), (3, "stone", None, 0), (4, "12", "en", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("lang_pred", F.lit("own")).withColumn("said", F.lit(1))
    got = keep_known_languages(spark, docs, "")
    assert got.columns == docs.columns and {r["doc_id"]: (r["lang"], r["lang_pred"]) for r in got.collect()} == {2: ("de", "own"), 3: ("en", "own")}


def test_numbers_are_no_letters(spark):
    words = {"en": "the stone and the river ", "de": "der Stein und der Fluss "}
    model = fit_languages(spark.createDataFrame([(i, w * 9, lang, 0) for i in range(9) for lang, w in words.items()], DOCS))
    odd = spark.createDataFrame([(0, "² ½ ① Ⅷ 7", None, 0), (1, "² é", None, 0)], DOCS).withColumn("score", F.lit("x"))
    assert [r["lang_pred"] == "und" for r in predict_languages(odd, model).orderBy("doc_id").collect()] == [True, False]


def test_licence_notices_and_look_alikes(spark):
    model = LicenseModel([f"word{i} and text{i} about nothing in particular".encode() for i in range(400)])
    text = "Intro.\nReleased under the MIT License.\nThe license of a driver.\nlicensed under the apache license, version 2.0"
    docs = spark.createDataFrame([(1, text, None, 0), (2, None, None, 0), (3, "", None, 0)], DOCS)
    got = find_licenses(docs, model).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in got) == [(1, 1, "MIT"), (1, 3, "Apache-2.0")]


def test_licence_notices_in_phrases_never_seen():
    corpus = [f"word{i} and text{i} about nothing in particular".encode() for i in range(400)]
    right = every = 0
    for phrase in PHRASES[::4]:
        model = LicenseModel(corpus, phrases=[p for p in PHRASES if p != phrase])
        for family, names in NAMES.items():
            for name in names:
                every += 1
                right += [f.family for f in model.find([phrase.format(name).lower().encode()])] == [family]
    assert right >= 0.9 * every


def test_wrapped_licence_notices_count_once():
    model = LicenseModel([f"word{i} and text{i} about nothing in particular".encode() for i in range(400)])
    isc, mit = OPENINGS["ISC"][0].lower(), "spdx-license-identifier: mit"
    for width in (50, 70, 90):
        text = "\n".join(["some words", *textwrap.wrap(isc, width), "other words", mit, "more words", mit])
        assert [f.family for f in model.find([text.encode()])] == ["ISC", "MIT", "MIT"]


@pytest.mark.parametrize("pattern", ["a(b", "a\\d", "^a"])
def test_unsupported_patterns_are_refused(pattern):
    from quarry.llm.automaton import compile_rules
    with pytest.raises(ValueError):
        compile_rules([(pattern, False)], False, False)
