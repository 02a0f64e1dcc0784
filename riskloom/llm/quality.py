"""Quality rules that clean a text line by line before they judge it as a whole."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.storage import carried

SYMBOLS = "#*$%&|<>"
SPACE = "".join(map(chr, [32, *range(9, 14)]))
#: Phrases of page furniture, in lower case.
BOILERPLATE = re.compile(
    r"(we|this (web)?site) uses? cookies.*|accept (all )?cookies.*|cookie (policy|settings)|privacy policy|terms of (use|service)|((©|copyright).*)?all rights reserved.*|(please )?enable javascript.*|skip to (main )?content"
    r"|sign up for our newsletter.*|share on (facebook|twitter)|^click here to.*|log ?in to (read|continue).*|lorem ipsum.*"
)
LONGEST_MENU_ITEM = 40
#: Capitals up to this many words are taken for a heading.
LONGEST_HEADING = 8


def failing_rule(line: str) -> str | None:
    """The first rule that a line with words breaks: punctuation, navigation, boilerplate or repetition."""
    words = line.split()
    letters = sum(map(str.isalpha, line))
    marks = sum(line.count(c) for c in SYMBOLS) + sum(map(len, re.findall(r"[!?]{2,}", line)))  # one mark ends a sentence
    if marks > len(words) / 2 and marks > 0.1 * letters or len(words) > LONGEST_HEADING and line.upper() == line != line.lower():
        return "punctuation"
    if line.count("|") + line.count("»") + line.count(" > ") >= 2 and all(len(x) <= LONGEST_MENU_ITEM for x in re.split(r"\||»| > ", line)):
        return "navigation"
    if len(line) < 300 and sum(len(m[0]) for m in BOILERPLATE.finditer(line.lower())) > len(line.strip()) / 2:
        return "boilerplate"
    if len(words) >= 10 and sum(a == b for a, b in zip(words, words[1:])) > len(words) / 2:
        return "repetition"
    return None


def base_figures(text: str) -> tuple[int, int, int, int, int]:
    """Number of words, their characters, symbols, repeated lines, and words in three-word windows that occur twice or more."""
    coded = text.encode()
    words = coded.split()  # of bytes, so only at ASCII white space
    spaces = sum(text.count(c) for c in SPACE)
    seen, again = set(), 0
    for line in coded.split(b"\n"):
        if line in seen:
            again += 1
        elif line and not line.isspace():
            seen.add(line)
    first: dict[tuple[bytes, bytes, bytes], int] = {}
    repeated = set()
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        j = first.setdefault(window, i)
        if j != i:
            repeated.update((j, j + 1, j + 2, i, i + 1, i + 2))
    return len(words), len(text) - spaces, sum(text.count(c) for c in SYMBOLS), again, len(repeated)


def cleaned_lines(text: str) -> str:
    """The text without the lines that fail a rule."""
    verdicts: dict[str, bool] = {}
    lines = text.split("\n")
    for line in lines:
        if line not in verdicts:
            verdicts[line] = not line.strip() or failing_rule(line) is None
    return text if all(verdicts.values()) else "\n".join(line for line in lines if verdicts[line])


def judge_quality(docs: DataFrame, fewest_words: int = 50, most_repeated: float = 0.5, most_lost: float = 0.5, carry: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Clean every whole text by line and judge it.

    Returns per row ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few words, or too
    many in repeated windows), ``lost`` (share of characters in removed lines),
    ``kept`` and ``cleaned`` (the text without failing lines). A null text has no
    words, so it fails; its ``cleaned`` is null. The columns in ``carry`` come back
    as the struct ``carried``.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                rows = []
                for doc_id, text in zip(batch.column(0)[part : part + 1000].to_pylist(), batch.column(1)[part : part + 1000].to_pylist(), strict=True):
                    figures = base_figures(text or "")
                    failed = figures[0] < fewest_words or figures[4] > most_repeated * figures[0]
                    clean = cleaned_lines(text) if text else text
                    lost = 1 - len(clean) / len(text) if text else 0.0
                    rows.append((doc_id, *figures, failed, lost, not failed and lost <= most_lost, clean))
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)] + [batch.column(2)[part : part + 1000]], names=[*names, "carried"])

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost", "kept", "cleaned"]
    kinds = [pa.int64()] * 6 + [pa.bool_(), pa.float64(), pa.bool_(), pa.string()]
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, lost double, kept boolean, cleaned string"
    docs = docs.select(F.col(id_col).cast("long"), F.col(text_col), carried(carry))
    return docs.mapInArrow(judge, StructType.fromDDL(schema).add(docs.schema["carried"]))
