"""The columns that the queries give for whole tables, against plain versions."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from riskloom.llm import byte_bpe, queries


@pytest.fixture(scope="module")
def texts(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return {i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in texts.items()}


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_archived_tokens(spark, sf001, ids):
    start = 0
    for row in queries.archived_tokens(spark, sf001).orderBy("doc_id").collect():
        own = [*ids[row.doc_id], 0]
        assert tuple(row) == (row.doc_id, start, len(own), crc(own))
        start += len(own)
    assert start == sum(map(len, ids.values())) + len(ids)


def test_packed_sequences(spark, sf001, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.packed_sequences(spark, sf001).collect():
        pieces[row.doc_id].append((row.piece, row.start, row.length, row.ids_crc32))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.keys() == ids.keys()
    for i, found in pieces.items():
        own, end = [*ids[i], 2], 0
        for k, (piece, start, length, digest) in enumerate(sorted(found)):
            assert (piece, start, digest) == (k, end, crc(own[start : start + length]))
            end += length
        assert end == len(own) and len(found) == -(-len(own) // 1024)
    for found in sequences.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 1024


def test_round_trip_tokens(spark, sf001, texts):
    ranks = byte_bpe.Vocabulary.parse(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb").read()).ranks
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    sha = lambda data: hashlib.sha256(data).hexdigest()
    got = {tuple(r) for r in queries.round_trip_tokens(spark, sf001).collect()}
    want = set()
    for i, text in texts.items():
        own = library.encode_ordinary(text)
        want.add((i, len(own), sha(",".join(map(str, own)).encode()), sha(text.encode())))
    assert got == want


def test_judged_quality(spark, sf001, texts):
    split = re.compile(r"[^\x20\x09-\x0D]+").findall
    got = {r.doc_id: r for r in queries.judged_quality(spark, sf001).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words = split(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(3)}
        lines = Counter(line for line in text.split("\n") if split(line))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words, row.base_failed) == (sum(lines.values()) - len(lines), len(repeated), failed)
        assert not (failed and row.kept)


def test_found_secrets(spark, sf001, texts):
    """The known forms, found by plain patterns; an assigned value must have eight characters at least."""
    forms = {
        "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 8),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
        "hex": (re.compile("[0-9a-f]+"), 0, 32),
    }
    got = {r.doc_id: r for r in queries.found_secrets(spark, sf001).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (form, group, least)) in enumerate(forms.items()) for m in form.finditer(text) if len(m[group]) >= least]
        written = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        counts = Counter(s[3] for s in spans)
        row = got[i]
        assert (row.n_assign, row.n_access, row.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(filter(None, written.split(","))) <= set(row.spans.split(","))


def test_secrets_are_counted_wherever_they_stand(spark, tmp_path):
    """Any number of secrets in any order; all of them are made up for this test."""
    texts = ["f" * 32, "token=abcdefgh token=abcdefgh", f"{'0' * 40} AKIA{'B' * 12} password: hunter2hunter2", "AKIA" + "C" * 12, None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.found_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in got] == [(0, 0, 1), (2, 0, 0), (1, 1, 1), (0, 1, 0), (0, 0, 0)]


def test_identified_languages(spark, sf001, texts):
    """Nearly all labels that the model has not seen are predicted."""
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    got = queries.identified_languages(spark, sf001).collect()
    assert {r.doc_id for r in got} == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in got)
    unseen = [r.lang_pred == labels[r.doc_id] for r in got if r.held_out and labels[r.doc_id] and r.lang_pred != "und"]
    assert sum(unseen) >= 0.95 * len(unseen) > 0
