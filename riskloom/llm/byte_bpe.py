"""Byte-pair encoding by the best last token of every prefix.

In a byte-pair encoding, the tokens of a prefix of a piece are unique, and a token
can follow another one only if no merge would have joined parts of the two. So it
is enough to store, for each prefix, its one valid last token: it follows from
those of shorter prefixes. Appending bytes keeps all entries so far, and after an
edit only entries behind it are worked out again.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tokenize import WordCache

#: Splits a text into pieces that are encoded separately: contractions, words, numbers, marks and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: In longer pieces, all prefixes are worked out in order; in shorter ones only those that the last token leads to.
LONG_PIECE = 200

#: Rows that are decoded at a time; what they decode to takes several times the memory of their ids.
DECODED_ROWS = 200


class Vocabulary:
    """Tokens with their ranks, and what follows from them: which tokens can stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.parts = functools.cache(self._parts)
        self.fit = functools.lru_cache(1 << 18)(self._fit)

    @classmethod
    def parse(cls, data: bytes) -> Vocabulary:
        """Read lines of a token in base 64 and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token})

    def _parts(self, rank: int) -> tuple[int, int] | None:
        """The two tokens that merge into this one; None for single bytes and for tokens no merge makes."""
        token = self.tokens[rank]
        table = PrefixTable(self, token, below=rank)
        ids = table.ids() if len(token) > 1 else []
        return (ids[0], ids[1]) if len(ids) == 2 else None

    def _fit(self, left: int, right: int, below: int) -> bool:
        """Whether merges of ranks under ``below`` leave a boundary between the two tokens.

        Both are taken apart at the boundary, latest merge first. A pair of parts
        that lay side by side must not merge before one of them grew.
        """
        grown_left = grown_right = below
        while True:
            merged = self.ranks.get(self.tokens[left] + self.tokens[right])
            if merged is not None and merged < grown_left and merged <= grown_right:
                return False
            parts_left, parts_right = self.parts(left), self.parts(right)
            if parts_left and (not parts_right or left > right):
                grown_left, left = left, parts_left[1]
            elif parts_right:
                grown_right, right = right, parts_right[0]
            else:
                return True


class PrefixTable:
    """The last token of every prefix of a piece, worked out when it is first needed."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"", below: int = 1 << 62):
        self.vocabulary, self.below = vocabulary, below
        self.data, self.last = data, [-1, *[None] * len(data)]

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is stored for the earlier ones stays."""
        self.data += data
        self.last += [None] * len(data)

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Put ``data`` in the place of the bytes from ``start`` to ``stop``.

        Entries up to ``start`` stay. Behind the edit, once as many entries in a row
        as the longest token has bytes are what they were, so are all others.
        """
        self._fill()
        rest, old = self.data[stop:], self.last[stop + 1 :]
        self.data, self.last = self.data[:start] + data + rest, self.last[: start + 1] + [None] * (len(data) + len(rest))
        first, same = start + len(data) + 1, 0
        for k in range(len(rest)):
            if same > self.vocabulary.longest:
                self.last[first + k :] = old[k:]
                break
            same = same + 1 if self._last(first + k) == old[k] else 0

    def _fill(self) -> None:
        """Work out all entries, the shorter prefixes first, so that none has to wait for a long chain of others."""
        for end in range(1, len(self.last)):
            self._last(end)

    def _last(self, end: int) -> int:
        """The last token of the first ``end`` bytes; -1 if merges under ``below`` cannot make such a prefix."""
        known, data = self.last, self.data
        if known[end] is not None:
            return known[end]
        ranks, below, fit = self.vocabulary.ranks, self.below, self.vocabulary.fit
        found = -1
        for start in range(max(0, end - self.vocabulary.longest), end):
            rank = ranks.get(data[start:end])
            if rank is not None and (rank < below or end - start == 1):
                if start == 0 or (before := self._last(start)) >= 0 and fit(before, rank, below):
                    found = rank
                    break
        known[end] = found
        return found

    def ids(self) -> list[int]:
        """The encoding of the whole piece."""
        out, end = [], len(self.data)
        if end > LONG_PIECE:
            self._fill()
        while end:
            out.append(self._last(end))
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


def encode_piece(vocabulary: Vocabulary, piece: bytes) -> list[int]:
    """The tokens of one piece; a piece that is a token stays whole."""
    rank = vocabulary.ranks.get(piece)
    return [rank] if rank is not None else PrefixTable(vocabulary, piece).ids()


@functools.lru_cache(maxsize=2)
def _word_cache(ranks: bytes, pattern: str) -> tuple[WordCache, Vocabulary]:
    vocabulary, split = Vocabulary.parse(ranks), regex.compile(pattern)
    encode = lambda word: [i for piece in split.findall(word) for i in encode_piece(vocabulary, piece.encode())]
    encode_words = lambda words: [np.array(encode(word), "<u4").tobytes() for word in words]
    return WordCache(encode_words, most=400_000), vocabulary  # about 130 MB when full


def encode_texts(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every whole text; null counts as empty."""
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())  # as large as the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, _ = _word_cache(ranks.value, pattern)
        for batch in batches:
            ids = list(cache.encode(text.as_py() or "" for text in batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for, and ``id_list``, the ids in decimal with commas."""
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Vocabulary.parse(ranks.value).tokens
        decimal = {rank: str(rank) for rank in tokens}
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                decoded, written = [], []
                for row in part.column(1):
                    ids = np.frombuffer(row.as_py() or b"", "<u4").tolist()
                    decoded.append(b"".join(map(tokens.__getitem__, ids)))
                    written.append(",".join(map(decimal.__getitem__, ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary()), pa.array(written, pa.string())], names=["doc_id", "ids", "decoded", "id_list"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary, id_list string")
