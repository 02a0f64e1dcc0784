"""Operators on texts, against plain versions of what they compute. All texts and secrets are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import byte_bpe, language, licenses, near_texts, packing, quality, secrets, token_archive
from riskloom.llm.tokenize import token_ids

ODD = [None, "", " ", "\n\n", "a", "A b", "a  b\t\tc \n", "naïve 日本語 🙂🙂", "x" * 3000, "don't   stop!! 12345", "<|endoftext|>"]
WORDS = "the river ran over old stones while seven birds sang in tall green trees near our quiet little town".split()


def prose(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [prose(i, 40 * i) for i in range(1, 40)] + [prose(3)] * 5
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n long").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_archive_returns_all_ids_in_order(spark, docs, empty, tmp_path):
    token_archive.write_archive(token_ids(docs, vocabulary("byte_bpe_50k.json"), 0), f"{tmp_path}/a")
    got = token_archive.read_archive(spark, f"{tmp_path}/a").orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    start = 0
    for row, doc in zip(got, docs.orderBy("doc_id").collect(), strict=True):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc.doc_id, start, ids)
        start += len(ids)
    token_archive.write_archive(token_ids(empty, vocabulary("byte_bpe_50k.json"), 0), f"{tmp_path}/b")
    assert token_archive.read_archive(spark, f"{tmp_path}/b").count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *(2**k for k in range(40)), 0])
    lengths = token_archive.code_lengths(counts, 10)
    assert lengths.max() == 10 and lengths[0] == lengths[-1] == 0
    assert (0.5 ** lengths[lengths > 0]).sum() == 1
    assert token_archive.code_lengths(np.array([1, 1, 2, 4]), 10).tolist() == [3, 3, 2, 1]


def test_byte_pairs_match_the_library_and_decode(docs):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.Vocabulary.parse(open(path, "rb").read()).ranks
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id]


def test_edited_piece_is_encoded_like_a_new_one():
    vocabulary_ = byte_bpe.Vocabulary.parse(open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb").read())
    choose = random.Random(1)
    for _ in range(60):
        piece, new = prose(choose.randrange(99), 12).encode(), prose(choose.randrange(99), 2).encode()
        i, j = sorted(choose.choices(range(len(piece)), k=2))
        table = byte_bpe.PrefixTable(vocabulary_, piece)
        table.replace(i, j, new)
        assert table.ids() == byte_bpe.PrefixTable(vocabulary_, piece[:i] + new + piece[j:]).ids()


def test_sequences_are_full_and_hold_every_piece_once(docs, empty):
    tokens = token_ids(docs, vocabulary("byte_bpe_50k.json"), 2)
    placed = packing.pack(packing.cut_pieces(tokens, 100), 100)
    rows = sorted(placed.collect(), key=lambda r: (r.sequence_id, r.offset))
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100 and len(ends) <= 1.03 * sum(ends.values()) / 100 + 1
    whole = {r.doc_id: bytes(r.ids) for r in tokens.collect()}
    for doc_id, ids in whole.items():
        assert b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == doc_id) == ids
    assert packing.join_sequences(placed).count() == len(ends)
    assert packing.pack(packing.cut_pieces(token_ids(empty, vocabulary("byte_bpe_50k.json"), 2), 100), 100).count() == 0


def test_near_copies_match_brute_force(spark, empty):
    choose = random.Random(4)
    texts = [None, "", " \n", "One two", "one TWO", "one two three"]
    for base in range(6):
        words = prose(base, 150).split()
        for k in range(12):
            copy = list(words)
            for _ in range(k):
                copy[choose.randrange(150)] = f"new{choose.randrange(10**6)}"
            texts.append(" ".join(copy))
    rows = [(i * 3, t) for i, t in enumerate(texts)]

    def shingle_set(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingle_set(t) for i, t in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and component[j] < component[i]:
                    component[i], changed = component[j], True
    got = near_texts.near_text_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), component[i]) for i in sets}
    assert near_texts.near_text_groups(empty).count() == 0


def test_quality_figures_and_verdicts(docs):
    for r in quality.judge_quality(docs).join(docs, "doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else None
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert repeated is None or r.n_repeat_words == len(repeated)
    assert quality.cleaned_lines(f"{prose(1)}\nHome | News | About | Help\nBUY!! NOW!! CHEAP!!\nEnd.") == f"{prose(1)}\nEnd."


def test_secrets_by_form_and_by_model(spark):
    ordinary = spark.createDataFrame([(i, prose(i), "x") for i in range(50)], "doc_id long, text string, known string")
    ratios = secrets.likelihood_ratios(secrets.model_samples(ordinary))
    texts = ["é password: hunter2hunter2 x", "token=abc token: \"abcdefgh\"", "AKIA" + "A1" * 8, "f" * 31, "ab12" * 8, "key x9Qz7LkP2vBn8RtY4mWc6JdF end", "internationalisation_of_software", None, ""]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ratios).orderBy("doc_id").collect()
    assert [[(s.start, s.end, s.kind) for s in r.known] for r in rows] == [[(2, 26, 0)], [(10, 26, 0)], [(0, 20, 1)], [], [(0, 32, 2)], [], [], [], []]
    assert [(s.start, s.end) for s in rows[5].random] == [(4, 28)] and not rows[6].random
    masked = secrets.find_secrets(spark.createDataFrame([(1, texts[0])], "doc_id long, text string"), ratios).select(secrets.masked(F.col("text"), F.col("known")).alias("t"))
    assert masked.first().t == "é [SECRET] x"


def test_ordinary_long_strings_are_no_secrets(spark):
    """Dates, numbers, paths, names and rules stay; random strings with the same characters are found."""
    ratios = secrets.likelihood_ratios(secrets.model_samples(spark.createDataFrame([(i, prose(i)) for i in range(50)], "doc_id long, text string")))
    ordinary = ["2024-01-15-10-30-00-000", "12345678901234567890", "/2024/01/15/some-article-about-rivers", "-" * 20, "_" * 40, "+-------+--------+-----", "covid-19-cases-in-2020-by-country", "IMG_20240115_103000_large"]
    random_ = ["x9Qz7-LkP2vBn8RtY4_mWc6JdF", "q7/Zk2+Vt9LmXw4RbN8sHc3Y", "7f3a9c04e1b85d26fa90c3b7"]  # made up for the test
    rows = [(i, f"see {t} there") for i, t in enumerate(ordinary + random_)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), ratios)
    got = {r.doc_id: r.t for r in found.select("doc_id", secrets.masked(F.col("text"), F.col("random")).alias("t")).collect()}
    assert got == {i: t if i < len(ordinary) else "see [SECRET] there" for i, t in rows}


def test_language_of_held_out_texts(spark, docs, empty):
    german = "der fluss lief über alte steine und sieben vögel sangen in hohen grünen bäumen nahe unserer stillen stadt".split()
    rows = [(i, " ".join(random.Random(i).choices(german if i % 2 else WORDS, k=20)), "de" if i % 2 else "en") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 120"))
    found = language.identify(table.where("doc_id >= 120"), model).join(table, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) > 0.95 * len(found)
    assert {r.lang_pred for r in language.identify(docs.where("doc_id < 4"), model).collect()} == {"und"}
    assert language.train(empty.withColumn("lang", F.lit("en"))) is None


def test_license_notices(spark):
    model = licenses.train([prose(i, 12) for i in range(300)])
    texts = [f"{prose(1)}\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", "He lost his driving license under the bridge in the general area.", None, ""]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(0, 1, "MIT"), (1, 0, "Apache")]


MIT_GRANT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"""
GPL_HEADER = """/*
 * This {} is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
BSD_CONDITIONS = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are
# met:
#
# 1. Redistributions of source code must retain the above notice."""


def test_wrapped_license_notices(spark):
    model = licenses.train([prose(i, 12) for i in range(300)])
    texts = [MIT_GRANT, GPL_HEADER.format("program", ""), GPL_HEADER.format("library", "Lesser "), BSD_CONDITIONS, "\n".join(prose(i, 12) for i in range(50)), f"{prose(1, 9)}\nReleased under the\nMIT License.\n{prose(2, 9)}"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(0, 2, "MIT"), (1, 1, "GPL"), (2, 1, "LGPL"), (3, 0, "BSD"), (5, 1, "MIT")]
    assert next(r.notice for r in found if r.doc_id == 3) == "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"


def test_long_strings_and_many_secrets_take_time_in_proportion(spark):
    samples = spark.createDataFrame([(i, prose(i)) for i in range(50)], "doc_id long, text string")
    ratios = secrets.likelihood_ratios(secrets.model_samples(samples))
    rng = random.Random(8)
    image = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=400_000))
    digests = [f"{rng.getrandbits(256):064x}" for _ in range(6000)]
    texts = [image, " é ".join(digests), "kept 123e4567-e89b-12d3-a456-426614174000 kubernetes-dashboard-7d8b9c AbstractSingletonProxyFactoryBean"]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ratios)
    spans = F.array_sort(F.concat("known", "random"))
    rows = {r.doc_id: r for r in found.select("doc_id", "known", "random", secrets.masked(F.col("text"), spans).alias("masked")).collect()}
    assert rows[0].masked == "[SECRET]" and rows[2].masked == texts[2]
    assert [(s.start, s.end) for s in rows[1].known] == [(67 * i, 67 * i + 64) for i in range(6000)] and not rows[1].random
    assert rows[1].masked == " é ".join(["[SECRET]"] * 6000)


def test_ordinary_lines_stay_and_page_furniture_goes():
    ordinary = ["The minister said on Monday that the new privacy policy would be debated in spring.", "CHAPTER ONE THE RIVER", "Is it true? Yes! Really?"]
    furniture = ["Home | News | Sport | Weather", "We use cookies to improve your experience on this site.", "Privacy Policy", "© 2020 Example Ltd. All rights reserved.", "### $$$ *** !!!", "Click here to subscribe"]
    assert [quality.failing_rule(x) for x in ordinary] == [None] * 3
    assert all(quality.failing_rule(x) for x in furniture), [x for x in furniture if not quality.failing_rule(x)]
