"""Sharding, importance resampling and phrases, against plain versions. All texts are made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import importance, phrases, queries, sharding

ODD = [None, "", " ", "\n.,\n", "a", "A b", "a  b\t\tc \n", "naïve 日本語 🙂🙂 Äb", "x" * 3000 + " y", "a\0b c", "one\x0btwo\rthree", "a\xa0b c"]
WORDS = "the River ran over old stones, while seven birds sang. in tall green trees near our quiet little town".split(" ")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    made = [" ".join(random.Random(i).choices(WORDS, k=17 * i)) for i in range(1, 40)]
    texts = ODD + made + [made[9]] * 30  # a third of the rows are copies
    return [(i, t, [None, "en", "fr"][i % 3], "kept", -1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns named as those that the operators add."""
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, shard string, rank long").repartition(5)


@pytest.mark.parametrize("n", [1, 2, 3, 7, 50, 997, 4096])
def test_shuffle_is_a_permutation_and_can_be_undone(spark, n):
    places = spark.range(n).select("id", sharding.shuffled(F.col("id"), n).alias("p")).select("*", sharding.unshuffled(F.col("p"), n).alias("back"))
    found = places.collect()
    assert sorted(r.p for r in found) == list(range(n)) and all(r.back == r.id for r in found)
    if n > 100:
        assert sum(r.p == r.id for r in found) < n / 20


def test_shards_are_even_whole_and_do_not_depend_on_partitions(docs, rows, tmp_path):
    dealt = sharding.deal_rows(docs, 4, carry=("text", "shard"))
    found = dealt.collect()
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        text = rows[r.doc_id][1] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode())) and r.carried.shard == "kept"
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = {r.doc_id: (r.shard, r.slot) for r in sharding.deal_rows(docs.repartition(2, "text"), 4).collect()}
    assert again == {r.doc_id: (r.shard, r.slot) for r in found}
    n = len(found)
    numbers = dealt.select("row", sharding.row_at(F.col("shard"), F.col("slot"), n, 4).alias("back"), sharding.shard_and_slot(F.col("row"), n, 4).alias("place"), "shard", "slot")
    assert all(r.row == r.back and tuple(r.place) == (r.shard, r.slot) for r in numbers.collect())
    sharding.write_shards(dealt.drop("carried"), str(tmp_path / "shards"))
    assert docs.sparkSession.read.parquet(str(tmp_path / "shards")).count() == n


def test_shards_of_repeated_and_null_ids(spark):
    same = spark.createDataFrame([(None, "a"), (None, None), (3, "b"), (3, "b"), (3, "c")], "doc_id long, text string")
    assert sorted((r.shard, r.slot) for r in sharding.deal_rows(same, 2).collect()) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return len(words), [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_feature_buckets_equal_plain_hashes(rows):
    texts = [r[1] for r in rows]
    of, buckets, n_words = importance.feature_buckets([(t or "").encode() for t in texts])
    found = collections.Counter(zip(of.tolist(), buckets.tolist()))
    assert found == collections.Counter((i, zlib.crc32(f.encode()) % 10_000) for i, t in enumerate(texts) for f in features(t)[1])
    assert n_words.tolist() == [features(t)[0] for t in texts]


def test_resampling_equals_plain_version(spark, docs, rows):
    target = ["old stones and tall green trees", None, "Seven birds"]
    count = lambda texts: np.bincount([zlib.crc32(f.encode()) % 10_000 for t in texts for f in features(t)[1]], minlength=10_000).tolist()
    s, t = count([r[1] for r in rows]), count(target)
    gains = [math.floor(1000 * math.log((y + 1) * (sum(s) + 10_000) / ((x + 1) * (sum(t) + 10_000)))) for x, y in zip(s, t)]
    expected = {}
    for i, text, *_ in rows:
        n_words, found = features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[zlib.crc32(f.encode()) % 10_000] for f in found)
        expected[i] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i in expected if expected[i][0] >= 20), key=lambda i: (-expected[i][3], i))
    for k, i in enumerate(order[: 30 * len(order) // 100]):
        expected[i][4] = k + 1
    drawn = importance.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=30)
    assert {r.doc_id: list(r[1:]) for r in drawn.collect()} == expected


def plain_phrases(rows, least, most):
    counts, n, out = collections.defaultdict(collections.Counter), collections.Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        longer = collections.Counter()
        for p, a in common.items():
            for part in (p[i : i + m] for m in range(2, len(p)) for i in range(len(p) - m + 1)):
                longer[part] = max(longer[part], a)
        found = []
        for p, a in common.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:most])]
    return sorted(out)


@pytest.mark.parametrize("least,most", [(3, 2000), (8, 12)])
def test_phrases_equal_plain_counts(docs, rows, least, most):
    expected = plain_phrases(rows, least, most)
    assert len(expected) > 20 and sorted(map(tuple, phrases.mine_phrases(docs, least, most).collect())) == expected


def test_copies_give_the_same_chunks(rows):
    passage = rows[40][1].replace(",", "").replace(".", "").encode()
    chunks = [set(phrases.chunk_texts([before + b" " + passage])[1]) for before in (b"some words before", b"other ones")]
    assert len(chunks[0]) > 10 and len(chunks[0] & chunks[1]) >= len(chunks[0]) - 2


def test_empty_tables(docs):
    none = docs.limit(0)
    assert sharding.deal_rows(none, 4).count() == 0
    assert importance.resample(none, none).count() == 0
    assert importance.resample(docs, none).count() == docs.count()
    assert phrases.mine_phrases(none).count() == 0


def test_queries_return_every_document(spark, sf001):
    ids = [r[0] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").orderBy("doc_id").collect()]
    shards, drawn = queries.dealt_shards(spark, sf001), queries.resampled_documents(spark, sf001)
    assert shards.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    for df in (shards, drawn):
        assert sorted(r.doc_id for r in df.select("doc_id").collect()) == ids
    assert queries.mined_phrases(spark, sf001).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
