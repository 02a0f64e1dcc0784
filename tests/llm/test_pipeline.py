"""Stages from raw documents to training sequences. All texts are made up for the tests."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the river ran over old stones while seven birds sang in tall green trees near our quiet little town".split()
GERMAN = "der fluss lief über alte steine und sieben vögel sangen in hohen grünen bäumen nahe unserer stillen stadt".split()


def prose(seed: int, words: list[str] = ENGLISH, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(words, k=n))


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", len(text)) for i, text, lang in rows], SCHEMA).repartition(3)


def test_sequences_hold_the_documents_tokens(spark):
    texts = {i: prose(i, n=30 * i) for i in range(1, 60)}
    placed = corpus_pipeline.pack(spark, table(spark, [(i, t, "en") for i, t in texts.items()]), "")
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.join_sequences(placed).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {i: [] for i in texts}
    for r in placed.orderBy("doc_id", "piece").collect():
        got[r.doc_id] += sequences[r.sequence_id][r.offset : r.offset + r.length].tolist()
    assert got == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}


def test_documents_without_any_label_stay(spark):
    docs = table(spark, [(1, prose(1), None), (2, "川は流れる", None), (3, "12 - 34", None), (4, "", None)])
    assert sorted((r.doc_id, r.lang) for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [(1, None), (2, None)]


def test_only_learned_languages_are_given_as_labels(spark):
    labelled = [(i, prose(i, GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en") for i in range(200)]
    others = ["川は古い石の上を流れ、七羽の鳥が高い緑の木で歌っていた。", "река текла по старым камням а семь птиц пели на высоких деревьях"]
    new = [(1000 + i, prose(1000 + i, GERMAN if i % 2 else ENGLISH), None) for i in range(40)] + [(2000 + i, t, None) for i, t in enumerate(others)]
    got = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, table(spark, labelled + new), "").collect()}
    assert got == {i: lang for i, _, lang in labelled} | {1000 + i: "de" if i % 2 else "en" for i in range(40)} | {2000: None, 2001: None}


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c, d = (prose(i) for i in range(4))
    rows = [(1, a), (1, a), (2, f"{a} end"), (None, b), (None, b), (None, c), (5, c), (7, d), (7, f"{a} end"), (None, prose(9))]
    got = corpus_pipeline.one_of_each(spark, table(spark, [(i, t, "en") for i, t in rows]), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted([(1, a), (0, b), (5, c), (7, d), (0, prose(9))])


def test_labels_are_learned_from_documents_without_ids(spark):
    docs = table(spark, [(None, prose(i, GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en") for i in range(40)])
    assert corpus_pipeline.known_language(spark, docs, "").count() == 40
