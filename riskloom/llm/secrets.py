"""Find secrets in texts: known forms by pattern, and other random strings by two character models.

Each model gives the probability of a character after another one, counted on
labelled strings: random and ordinary ones. A long string that is far
likelier under the first model than under the second is taken for a secret.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import carried


class Form(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``shortest`` characters at least."""

    kind: str
    pattern: str
    group: int
    shortest: int


FORMS = [
    Form("assign", r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Form("access", r"AKIA[A-Z0-9]{12,}+", 0, 16),
    Form("hex", r"[0-9a-f]{32,}+", 0, 32),
]
#: Strings that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}+"
#: Words of prose, identifiers and paths, for texts in which few different words occur.
COMMON_WORDS = """
    about abstract adapter available background bean binary builder category cluster community configuration container
    content controller customer dashboard default deployment development different directory download element environment example exception factory government handler history home http https img index information
    international javascript keyboard knowledge kubernetes language library linux local management maximum minimum network number
    object organisation package performance picture product project proxy python question quickly release request response section service singleton site
    software source system technology thumbnail university upload user usr var version windows www yesterday
""".split()
#: An identifier without a secret in it.
UUID = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
#: Steps over the matches of a text are taken in runs of this many, since each step copies what its run has so far.
RUN = 256
SPANS = "array<struct<start: int, end: int, kind: int>>"


def model_samples(docs: DataFrame, most: int = 2000, forms: list[Form] = FORMS, text_col: str = "text") -> DataFrame:
    """Labelled strings (``value``, ``random``) from about ``most`` documents, chosen by hash.

    Ordinary strings are the texts' tokens, in the characters of ``CANDIDATE`` and
    without known forms, then common words, and names, paths, dates, numbers and
    rules made for each text, as few texts have enough of those. Random ones are digests of the texts in
    base 64, with both alphabets, and in hexadecimal.
    """
    texts = docs.where(F.length(text_col) > 0)
    chosen = F.pmod(F.xxhash64(text_col), F.lit(max(1, texts.count()))) < most
    plain = F.col(text_col)
    for form in forms:
        plain = F.regexp_replace(plain, form.pattern, " ")
    rows = texts.where(chosen).select(plain.alias("text"), F.sha2(F.col(text_col).cast("binary"), 512).alias("key"), F.xxhash64(text_col).alias("hash"))
    tokens = F.expr("regexp_extract_all(text, '[A-Za-z0-9+/_-]{3,}', 0)")
    ordinary = rows.select(F.explode(F.concat(tokens, F.array(*map(F.lit, COMMON_WORDS)), _compounds())).alias("value"), F.lit(False).alias("random"))
    base64 = F.expr("base64(unhex(key))")
    digest = F.array(base64, F.translate(base64, "+/", "-_"), F.col("key"), F.upper("key"))
    return ordinary.union(rows.select(F.explode(digest), F.lit(True)))


def _compounds() -> Column:
    """Ordinary long strings with each separator, from the first words of ``text`` and numbers taken from ``hash``."""
    words = F.slice(F.expr("regexp_extract_all(text, '[A-Za-z]{2,15}', 0)"), 1, 30)
    part = lambda k, least, most: F.lpad((F.pmod(F.shiftright("hash", k), F.lit(most - least + 1)) + least).cast("string"), 2 if most < 100 else 4, "0")
    date = F.array(part(0, 1970, 2069), part(8, 1, 12), part(16, 1, 31), part(24, 0, 23), part(32, 0, 59), part(40, 0, 59))
    number = F.concat(F.abs(F.col("hash") % 10**10).cast("string"), F.lit("0123456789"))
    made = [number, F.array_join(F.transform(words, F.initcap), "")]
    for mark in "-_/+":
        name = F.array_join(words, mark)
        made += [name, F.array_join(date, mark), F.concat_ws(mark, name, number), F.repeat(F.lit(mark), 20)]
    made += [F.concat(F.lit("/"), F.array_join(F.slice(date, 1, 3), "/"), F.lit("/"), F.array_join(words, mark)) for mark in "-_"]
    return F.array(*made)


def likelihood_ratios(samples: DataFrame) -> list[float]:
    """log(P(b after a | random) / P(b after a | ordinary)) at position 128 a + b, each character as its ASCII code.

    Strings are read in both cases, as identifiers come in both. What follows a
    rare character is estimated from how common each character is at all.
    """
    pairs = F.expr("transform(sequence(1, length(value) - 1), i -> ascii(substr(value, i, 1)) * 128 + ascii(substr(value, i + 1, 1)))")
    both = samples.where(~F.col("random")).withColumn("value", F.upper("value")).union(samples)
    both = both.where("length(value) > 1 and value rlike '^[\\\\x00-\\\\x7F]*$'")
    seen = both.select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count().collect()  # at most 2 x 128 x 128 rows
    counts = {True: np.zeros((128, 128)), False: np.zeros((128, 128))}
    for r in seen:
        counts[r["random"]][divmod(r["pair"], 128)] = r["count"]

    def log_after(n: np.ndarray) -> np.ndarray:
        common = (n.sum(axis=0) + 1) / (n.sum() + 128)
        return np.log((n + common) / (n.sum(axis=1, keepdims=True) + 1))

    return (log_after(counts[True]) - log_after(counts[False])).ravel().tolist()


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_runs(items: Column) -> Column:
    return _once(items, lambda x: F.transform(F.sequence(F.lit(1), F.size(x), F.lit(RUN)), lambda i: F.slice(x, i, RUN)))


def _spans(text: Column, found: Column, pattern: str, kind: int, keep) -> Column:
    """Where the ``found`` matches of ``pattern`` lie, in characters, of those that ``keep`` accepts."""
    between = F.split(text, pattern, -1)

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["between"])
        end = start + F.length(x["found"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(keep(x["found"]), F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    parts = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"))
    size = lambda run: F.aggregate(run, F.lit(0), lambda n, x: n + F.length(x["between"]) + F.length(x["found"]))
    starts = lambda runs: F.aggregate(runs, F.array(F.lit(0)), lambda s, run: F.concat(s, F.array(F.element_at(s, -1) + size(run))))
    of_run = lambda run, at: F.aggregate(run, F.struct(at.alias("at"), none.alias("spans")), add, lambda x: x["spans"])
    spans = _once(_in_runs(parts), lambda runs: F.flatten(F.zip_with(runs, F.slice(starts(runs), 1, F.size(runs)), of_run)))
    return F.when(F.exists(found, keep), spans).otherwise(none)


def find_secrets(docs: DataFrame, ratios: list[float], forms: list[Form] = FORMS, threshold: float = 1.0, carry: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``text`` and the sorted spans ``known`` (by form) and ``random`` (by model), for every row.

    A span has ``start`` and ``end`` in characters and ``kind``, the place of its
    form in ``forms``, or the next number for the models' spans. A string counts
    as random if its mean log-likelihood ratio per pair exceeds ``threshold`` and
    it doesn't touch a known span. Texts that are null or empty have no spans.
    The columns in ``carry`` come back as the struct ``carried``.
    """
    table = F.expr(f"cast(split('{','.join(f'{x:.4f}' for x in ratios)}', ',') as array<double>)")
    text = F.coalesce(F.col("text"), F.lit(""))
    all_of = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), carried(carry))
    docs = docs.select("doc_id", "text", "carried", *(all_of(f.pattern).alias(f"f{k}") for k, f in enumerate(forms)), all_of(CANDIDATE).alias("candidates"))

    def long_enough(form: Form):
        return lambda found: F.length(F.regexp_extract(found, form.pattern, form.group)) >= form.shortest

    def random(found: Column) -> Column:
        start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("sum"))

        def add(s: Column, character: Column) -> Column:
            code = F.ascii(character)
            return F.struct(code.alias("last"), (s["sum"] + F.coalesce(F.get(table, s["last"] * 128 + code), F.lit(0.0))).alias("sum"))

        total = F.aggregate(F.split(found, ""), start, add, lambda s: s["sum"])
        return (total > threshold * (F.length(found) - 1)) & ~found.rlike(UUID)

    known = F.array_sort(F.concat(*(_spans(text, F.col(f"f{k}"), f.pattern, k, long_enough(f)) for k, f in enumerate(forms))))
    docs = docs.select("doc_id", "text", "carried", known.alias("known"), _spans(text, F.col("candidates"), CANDIDATE, len(forms), random).alias("random"))
    meets = lambda k, x: (k["start"] < x["end"]) & (x["start"] < k["end"])
    # Known spans are sorted, so a string meets few of their runs and only looks into those.
    bounded = lambda run: F.struct(run[0]["start"].alias("start"), F.array_max(F.transform(run, lambda k: k["end"])).alias("end"), run.alias("run"))
    apart = lambda runs: F.filter("random", lambda x: ~F.exists(runs, lambda r: meets(r, x) & F.exists(r["run"], lambda k: meets(k, x))))
    some = (F.size("known") > 0) & (F.size("random") > 0)
    return docs.withColumn("random", F.when(some, _once(F.transform(_in_runs(F.col("known")), bounded), apart)).otherwise(F.col("random")))


def described(spans: Column, kinds: list[str]) -> Column:
    """Spans as text, ``kind:start:end`` by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    order = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])
    return F.array_join(F.transform(F.array_sort(spans, order), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each span, sorted by start, replaced by ``mask``; of overlapping spans the first counts.

    The text is cut before every run of spans, so that each span only copies its run's part.
    """
    # A run's part reaches from the end of all earlier spans to its own last end.
    ends_of = lambda runs: F.aggregate(runs, F.array(F.lit(0)), lambda e, run: F.concat(e, F.array(F.greatest(F.element_at(e, -1), F.array_max(F.transform(run, lambda s: s["end"]))))))

    def of_run(run: Column, bounds: Column) -> Column:
        part = F.substr(text, bounds["low"] + 1, bounds["high"] - bounds["low"])

        def cut(done: Column, s: Column) -> Column:
            before = F.substr(done["part"], done["at"] - bounds["low"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
            free = s["start"] >= done["at"]
            return F.struct(F.when(free, F.concat(done["text"], before, F.lit(mask))).otherwise(done["text"]).alias("text"),
                            F.greatest(s["end"], done["at"]).alias("at"), done["part"].alias("part"))

        start = F.struct(F.lit("").alias("text"), bounds["low"].alias("at"), part.alias("part"))
        return F.aggregate(run, start, cut, lambda x: x["text"])

    def joined(runs: Column, ends: Column) -> Column:
        bounds = F.zip_with(F.slice(ends, 1, F.size(runs)), F.slice(ends, 2, F.size(runs)), lambda a, b: F.struct(a.alias("low"), b.alias("high")))
        return F.concat(F.array_join(F.zip_with(runs, bounds, of_run), ""), F.substr(text, F.element_at(ends, -1) + 1, F.length(text)))

    cut = lambda found: _once(_in_runs(found), lambda runs: _once(ends_of(runs), lambda ends: joined(runs, ends)))
    return _once(spans, lambda found: F.when(F.size(found) > 0, cut(found)).otherwise(text))
