"""Find licence notices in texts and name their families.

A sparse logistic regression on words and word pairs names a paragraph's family
or says that it has none. A found family must be confirmed by a template of that
family that shares enough of its word pairs with the paragraph.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices by which works declare their licences, with the family that each belongs to.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license. See the LICENSE file in the project root for license information."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("Apache", "Licensed under the Apache License, Version 2.0."),
    ("Apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "This library is licensed under the GNU Lesser General Public License, version 2.1 or later."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("AGPL", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("BSD", "Licensed under the BSD 3-Clause License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC", "Licensed under CC BY 4.0."),
    ("CC", "Licensed under CC BY-NC 4.0."),
    ("CC", "Licensed under CC BY-SA 4.0."),
    ("CC", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("public domain", "This is free and unencumbered software released into the public domain."),
]
#: Sentences with words of licences that grant none.
OTHERS = [
    "The driver lost his license after the accident.", "All rights reserved.", "The software version was released in May.",
    "You need permission to use this room.", "The general public was free to attend.", "The apache helicopter landed near the source of the river.",
    "She works at a public university under a new contract.", "The terms of the agreement were published yesterday.", "Creative work is hard.",
]
WORD = re.compile(r"[^\W_]+")
#: What starts or ends a line of a comment, in common programming languages.
COMMENT = re.compile(r"^\s*(?:(?:REM|dnl)\b|[^\w\s(\"'\[]+(?=\s|$)|//+|#+|;+|%+|--+|/\*+|<!--)?\s*|\s*(?:\*+/|-->|\*+|#+)?\s*$")


def terms(paragraph: str) -> set[str]:
    """The words and word pairs of a paragraph, in lower case."""
    words = WORD.findall(paragraph.lower())
    return {*words, *map(" ".join, zip(words, words[1:]))}


class Model(NamedTuple):
    families: list[str]
    weights: dict[str, np.ndarray]
    bias: np.ndarray
    temperature: float


def sample_paragraphs(docs: DataFrame, most: int = 2000, text_col: str = "text") -> list[str]:
    """About ``most`` distinct paragraphs, or all if there are fewer, chosen by hash as examples of ordinary text."""
    found = docs.select(F.explode(F.split(text_col, "\n")).alias("p")).where("length(p) between 1 and 2000").withColumn("h", F.xxhash64("p"))
    n = found.agg(F.approx_count_distinct("h")).first()[0]
    chosen = found.where(F.pmod("h", F.lit(max(1, n))) < most).select("p").distinct()
    return sorted(r.p for r in chosen.collect())


def train(ordinary: list[str], templates: list[tuple[str, str]] = TEMPLATES, steps: int = 400, l1: float = 2e-4) -> Model:
    """Fit the classifier on templates, their cut and mixed forms, and ordinary paragraphs.

    Ordinary paragraphs that are close to a template are left out, as they may be
    notices. A third of all examples only serves the temperature.
    """
    families = ["", *dict.fromkeys(family for family, _ in templates)]
    pairs = [(family, terms(text)) for family, text in templates]
    plain = [p for p in [*ordinary, *OTHERS, *OTHERS, *OTHERS] if max(len(terms(p) & t) / len(t) for _, t in pairs) < 0.5]
    rng = np.random.default_rng(0)
    examples = [(0, p) for p in plain]
    for family, text in templates:
        words = text.split()
        for k in range(30):
            cut = words[: max(4, int(len(words) * rng.uniform(0.6, 1)))] if k else words
            around = (plain[int(rng.integers(len(plain)))].split()[: int(rng.integers(0, 12))]) if k % 3 == 1 else []
            examples.append((families.index(family), " ".join([*around, *cut])))
    known = {t: k for k, t in enumerate(sorted(set().union(*(t for _, t in pairs), *map(terms, OTHERS))))}
    x = np.zeros((len(examples), len(known)))
    for i, (_, text) in enumerate(examples):
        x[i, [known[t] for t in terms(text) if t in known]] = 1
    y = np.eye(len(families))[[label for label, _ in examples]]
    fit = np.array([zlib.crc32(text.encode()) % 3 > 0 for _, text in examples])
    w, bias = np.zeros((len(known), len(families))), np.zeros(len(families))
    soft = lambda s: (e := np.exp(s - s.max(axis=1, keepdims=True))) / e.sum(axis=1, keepdims=True)
    share = np.where(fit, 1 / (y * y[fit].sum(axis=0)).sum(axis=1).clip(1), 0)[:, None] / len(families)
    for _ in range(steps):
        gradient = (soft(x @ w + bias) - y) * share
        w -= 2 * (x.T @ gradient)
        w = np.sign(w) * np.maximum(np.abs(w) - 2 * l1, 0)
        bias -= 2 * gradient.sum(axis=0)
    scores, truth = (x @ w + bias)[~fit], y[~fit].argmax(axis=1)
    loss = lambda t: -np.log(soft(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.1, 5, 40), key=loss)) if len(truth) else 1.0
    return Model(families, {t: w[k] for t, k in known.items() if w[k].any()}, bias, temperature)


def classify(paragraph: str, model: Model) -> tuple[str, float]:
    """The likeliest family, or an empty string, and its probability."""
    score = model.bias.copy()
    for t in terms(paragraph):
        if t in model.weights:
            score += model.weights[t]
    p = np.exp((score - score.max()) / model.temperature)
    best = int(p.argmax())
    return model.families[best], float(p[best] / p.sum())


def _wrapped(lines: list[str], templates: list[set[str]], least_shared: float) -> Iterator[tuple[float, int, int]]:
    """Runs of two lines or more that share enough of a template: the share, the first line and the one after the last.

    A run has few enough words for the template to reach from its first line to
    its last, with half as many words again for names and remarks in between.
    """
    words = [WORD.findall(line.lower()) for line in lines]
    for template in templates:
        longest = 1.5 * sum(" " not in t for t in template)
        own = [template.intersection(w) for w in words]
        for i in range(len(lines) - 1):
            if not own[i]:
                continue
            found, between, last = template & terms(lines[i]), 0, words[i][-1]
            for j in range(i + 1, len(lines)):
                if between > longest:
                    break
                found |= template.intersection([f"{last} {words[j][0]}"] if words[j] else []) | (template & terms(lines[j]))
                between += len(words[j])
                last = words[j][-1] if words[j] else last
                if own[j] and len(found) >= least_shared * len(template):
                    yield len(found) / len(template), i, j + 1


def notices(text: str, model: Model, by_family: dict[str, list[set[str]]], least_probability: float, least_shared: float) -> Iterator[tuple[int, str, float, float, str]]:
    """The notices of a text: line number, family, probability, shared terms and the notice itself.

    Each line is judged alone. Then the remaining lines of each paragraph are
    joined where a notice may be wrapped, those that fit a template best first.
    """

    def judged(notice: str) -> tuple[str, float, float] | None:
        family, probability = classify(notice, model)
        if not family or probability < least_probability:
            return None
        own = terms(notice)
        shared = max(len(own & t) / len(t) for t in by_family[family])
        return (family, probability, shared) if shared >= least_shared else None

    lines = text.split("\n")
    bare = [COMMENT.sub("", line) for line in lines]
    start = 0
    for filled, group in itertools.groupby(bare, bool):
        end = start + len(list(group))
        own = terms(" ".join(bare[start:end])) if filled else set()
        near = [t for family in by_family.values() for t in family if len(own & t) >= least_shared * len(t)]
        if near:  # else neither a line nor a run of lines can share enough
            taken = set()
            for k in range(start, end):
                if found := judged(lines[k]):
                    taken.add(k)
                    yield k, *found, lines[k]
            runs = sorted(_wrapped(bare[start:end], near, least_shared), key=lambda r: (-r[0], r[2] - r[1], r[1]))
            for _, i, j in runs:
                own_lines = range(start + i, start + j)
                if taken.isdisjoint(own_lines) and (found := judged(notice := " ".join(bare[start + i : start + j]))):
                    taken.update(own_lines)
                    yield start + i, *found, notice
        start = end


def find_licenses(docs: DataFrame, model: Model, templates: list[tuple[str, str]] = TEMPLATES, least_probability: float = 0.5, least_shared: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return a row per licence notice: ``doc_id``, ``paragraph`` (number of its first line, from 0), ``family``, ``probability``, ``shared`` and ``notice``.

    ``shared`` is the share of the best template's terms that the notice has. A
    notice wrapped over several lines comes back as one line without comment
    marks. Texts that are null or empty have no notices.
    """
    by_family: dict[str, list[set[str]]] = {}
    for family, text in templates:
        by_family.setdefault(family, []).append(terms(text))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for found in notices(text.as_py() or "", model, by_family, least_probability, least_shared):
                    rows.append(dict(zip(schema.names, (doc_id, *found), strict=True)))
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("shared", pa.float64()), ("notice", pa.string())])
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(scan, "doc_id long, paragraph int, family string, probability double, shared double, notice string")
