"""Tokenize texts and pack them into training sequences of a fixed length.

Packing is minimum bin slack: the longest piece left opens a sequence, and a
subset-sum over the lengths left, as a bitset, finds the fullest way to fill
it.  Only the number of pieces of each length matters for that, so the plan
comes from a histogram with one entry per length, and a filling repeats as
often as its pieces last.  Pieces then take their places by their rank among
the pieces of their length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.llm.hashing import text_blocks
from riskbook.session import cut_lineage

CACHED_WORDS = 200_000  # twice as many at most, about 80 MB
ROWS = 256  # texts that are taken out of a batch at a time
# Characters that lower-casing and composition leave to themselves; other texts go to the tokenizer whole.
_OTHER = re.compile("[^\t\n\r -~¡-¬®-įı-ſ]")
# The vocabulary's words in lower-case Latin text: endings, letters, single digits, signs.
_WORD = re.compile(
    "'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ſ]+|[0-9²³¹¼-¾]"
    "|[^\\sa-zªµºß-öø-ſ0-9²³¹¼-¾]+")


class WordTokenizer:
    """The ids of whole texts, as little-endian 32-bit numbers, with a bounded
    memory of words: a tokenizer that works word by word gives the same ids for
    a word anywhere."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True

    def _learn(self, words: list[str]) -> None:
        """Encode new words together; each one's last id marks a word's end."""
        for first in range(0, len(words), 4096):
            some = words[first : first + 4096]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            data = ids.tobytes()
            self.known.update(zip(some, (data[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def __call__(self, texts: list[str]) -> list[bytes]:
        out: list[bytes | None] = [None] * len(texts)
        for part in text_blocks(texts):
            words = [None if _OTHER.search(t) or "<|" in t else _WORD.findall(t.lower()) for t in texts[part]]
            if len(self.known) > CACHED_WORDS:  # frequent words come back from the older ones, rare ones are forgotten
                self.older, self.known = self.known, {}
            new = set().union(*(w for w in words if w)).difference(self.known)
            again = {w: self.older[w] for w in new if w in self.older}
            self.known.update(again)
            self._learn(list(new.difference(again)))
            get = self.known.__getitem__
            for i, own in enumerate(words, part.start):
                out[i] = b"".join(map(get, own)) if own is not None else self._encode([texts[i]])[0]
        return out


@lru_cache(2)
def _tokenizer(path: str) -> WordTokenizer:
    """One per Python worker, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Each text's ids and ``end_id``, cut into pieces of at most ``length``
    tokens: the id, piece (from 0), start, length and ids_crc32, and with
    ``keep_ids`` the ids themselves.  A null text counts as empty and has one
    piece with the end token.  ``tokenizer`` is a path that every task can read."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            # Few texts are Python strings at a time, and their ids leave the task before the next ones come.
            for few in (batch.slice(first, ROWS) for first in range(0, len(batch), ROWS)):
                texts = few.column(1).fill_null("").to_pylist()
                for part in text_blocks(texts):
                    rows, tokens = [], []
                    for at, ids in enumerate(encode(texts[part]), part.start):
                        ids += end
                        for piece, start in enumerate(range(0, len(ids), 4 * length)):
                            own = ids[start : start + 4 * length]
                            rows.append((at, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                        if keep_ids:
                            tokens.append(ids)
                    at, piece, start, size, crc = np.array(rows, np.int64).T
                    columns = [few.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, size, crc))]
                    if keep_ids:
                        borders = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                        values = np.frombuffer(b"".join(tokens), "<u4").astype(np.int32)
                        columns.append(pa.ListArray.from_arrays(pa.array(borders), pa.array(values)))
                    yield pa.RecordBatch.from_arrays(columns, names)

    names = [id_col, "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    schema = f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """The plan for ``counts`` pieces of each length, as runs (length, first rank,
    ranks, first sequence, pieces of this length in a sequence, offset of the first)."""
    left = {n: c for n, c in sorted(counts.items(), reverse=True) if c}
    used = dict.fromkeys(left, 0)
    runs, sequence = [], 0
    while left:
        longest = next(iter(left))
        room = capacity - longest
        reach, steps = 1, []  # bit i: i tokens can be filled
        within = (1 << (room + 1)) - 1
        for n, count in left.items():
            if n > room:
                continue
            spare = min(count - (n == longest), room // n)
            take = 1
            while spare > 0 and not reach >> room:
                take = min(take, spare)  # 1, 2, 4, ... pieces: every number up to spare
                steps.append((n, take, reach))
                reach |= (reach << (n * take)) & within
                spare -= take
                take *= 2
            if reach >> room:
                break
        filled, chosen = reach.bit_length() - 1, {longest: 1}
        for n, take, before in reversed(steps):
            if not before >> filled & 1:
                filled -= n * take
                chosen[n] = chosen.get(n, 0) + take
        times = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for n, k in chosen.items():
            runs.append((n, used[n], times * k, sequence, k, offset))
            used[n] += times * k
            left[n] -= times * k
            offset += n * k
            if not left[n]:
                del left[n]
        sequence += times
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset: their place in sequences of at
    most ``capacity`` tokens, without gaps.

    Pieces of one length are numbered in parts that spread over tasks: 64, and
    for full pieces, which long texts have most, as many as there are input
    partitions.  Only lengths and ranks are sent to Python; ids stay where they
    are.  A column named sequence_id or offset is replaced."""
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = cut_lineage(pieces.select(*columns).withColumn("_row", F.monotonically_increasing_id()))
    parts = F.when(F.col("length") == capacity, max(64, pieces.rdd.getNumPartitions())).otherwise(64)
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64("_row"), parts).cast("int"))
    # 64 x capacity rows at most, and one for each input partition.
    counted = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n")).collect()
    counts: dict[int, int] = {}
    first: list[tuple[int, int]] = []
    for n, part, count in sorted(map(tuple, counted)):
        first.append((n << 32 | part, counts.get(n, 0)))
        counts[n] = counts.get(n, 0) + count
    runs = np.array(sorted(fill_sequences(counts, capacity)), np.int64).reshape(-1, 6)
    bound = np.int64(1) << 44  # more than the pieces of any length
    shared = pieces.sparkSession.sparkContext.broadcast((runs, np.array(first, np.int64).reshape(-1, 2)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, part: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs, first = shared.value
        n, part, rank = (column.to_numpy(np.int64) for column in (length, part, rank))
        rank = rank - 1 + first[np.searchsorted(first[:, 0], n << 32 | part), 1]
        at = np.searchsorted(runs[:, 0] * bound + runs[:, 1], n * bound + rank, "right") - 1
        _, begin, _, sequence, k, offset = runs[at].T
        return pd.DataFrame({"sequence_id": sequence + (rank - begin) // k, "offset": offset + (rank - begin) % k * n})

    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row"))
    return pieces.withColumn("_rank", rank).withColumn("_place", place("length", "_part", "_rank")).select(*columns, "_place.*")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, **options) -> DataFrame:
    """Tokenize ``docs`` and pack all pieces; see token_pieces and pack_pieces."""
    return pack_pieces(token_pieces(docs, tokenizer, length, **options), length)
