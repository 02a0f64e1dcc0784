"""Token ids of whole documents, made with the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The space before a word. Byte-level pre-tokenizers always start a new part there, whatever comes before, so the
#: pieces of a text that is cut at these places have the same ids alone as in the whole text.
WORD_START = re.compile(r" (?=\S)")
#: A space with white space or nothing after it, before which no cut is allowed.
OPEN_SPACE = re.compile(r" (?!\S)")
#: Characters of the texts that are encoded together, which bounds the memory of one step.
STEP = 1_000_000


class WordCache:
    """Encodes texts word by word and remembers the ids of words that come again.

    ``encode_words`` gives the ids of each of a list of words, as little-endian
    unsigned 32-bit integers. Once the cache holds ``most`` words it starts anew,
    and words over ``longest`` characters are never kept, which bounds a worker's
    memory.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], most: int = 1_200_000, longest: int = 64):
        self.encode_words, self.most, self.longest = encode_words, most, longest
        self.ids: dict[str, bytes] = {}  # by word, without the space before it

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's ids; the new words of many texts are encoded in one call."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= STEP:
                yield from self._encode_together(waiting)
                waiting, size = [], 0
        yield from self._encode_together(waiting)

    def _encode_together(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.ids) > self.most:
            self.ids.clear()
        ids = self.ids
        split = [WORD_START.split(text) if OPEN_SPACE.search(text) else text.split(" ") for text in texts]
        firsts = [self.encode_words([words.pop(0)])[0] for words in split]  # alone, as no space sets them apart
        found = [list(map(ids.get, words)) for words in split]
        missing = [[k for k, coded in enumerate(row) if coded is None] for row in found]
        new = list({words[k]: None for words, places in zip(split, missing, strict=True) for k in places})
        coded = dict(zip(new, self.encode_words([" " + word for word in new]), strict=True))
        for first, words, row, places in zip(firsts, split, found, missing, strict=True):
            for k in places:
                row[k] = coded[words[k]]
            yield first + b"".join(row)
        ids.update((word, of) for word, of in coded.items() if len(word) < self.longest)


@functools.lru_cache(maxsize=2)
def _library_cache(tokenizer_json: bytes) -> WordCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.encode_special_tokens = True
    n_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        n_bytes[i] = len(token)  # byte-level vocabularies write each byte as one character

    def encode_words(words: list[str]) -> list[bytes]:
        """Encode the words in one call; their numbers of bytes tell whose the ids are."""
        ids = np.array(tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.searchsorted(np.cumsum(n_bytes[ids]), np.cumsum([len(w.encode()) for w in words]), "right")
        ends, data = (4 * ends).tolist(), ids.tobytes()
        return [data[i:j] for i, j in zip([0, *ends], ends)]

    return WordCache(encode_words)


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with a byte-level tokenizer and append ``end_id``.

    Returns ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers), one
    row per input row. A null text counts as empty. Strings of special tokens in
    a text are encoded as ordinary text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())  # a few MB for any corpus
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _library_cache(vocabulary.value)
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(1))
            ids = [coded + end for coded in cache.encode(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(encode, "doc_id long, ids binary")
