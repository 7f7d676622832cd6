"""Sampled subword segmentation with a SentencePiece vocabulary.

Every way to cut a word into known pieces is a path through its lattice.
Forward filtering sums the weights of all paths to each character; sampling
then walks back from the word's end and draws each piece with its share of that
sum.  A row's key seeds its draws, so a rerun gives the same pieces.  Decoding
restores the text exactly, whichever path was drawn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.llm.hashing import mix, uniform

SPACE = "▁"
BLOCK = 1 << 19  # characters that share one lattice, which takes about 128 bytes for each
_BYTES = 0xF0000  # stand-ins for the bytes of characters without a piece
_FACTOR = np.uint64(0x100000001B3)
_SLOTS = np.uint64((1 << 22) - 1)


class PieceSampler:
    """Pieces and their weights.  A vocabulary without probabilities lists its
    pieces by rank; weights then fall with the rank, as word frequencies do."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        names, self.bytes = {}, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                names[chr(_BYTES + value)] = i
                self.bytes.append(bytes([value]))
            else:
                self.bytes.append(b"" if model.is_control(i) else piece.replace(SPACE, " ").encode())
                if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                    names[piece] = i
        ranks = {i: r for r, i in enumerate(sorted(names.values(), key=lambda i: (-model.get_score(i), i)))}
        self.longest = max(map(len, names))
        self.weights = np.full(len(self.bytes) + 1, -np.inf, np.float32)  # the last one: no piece
        self.weights[list(ranks)] = [-np.log((r + 10) * np.log(len(ranks))) for r in ranks.values()]
        singles = "".join(re.escape(p) for p in names if len(p) == 1 and p != SPACE and ord(p) < _BYTES)
        self.unknown = re.compile(f"[^ {singles}]")
        self.segments = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        hashes = np.array([self._hash(p) for p in names], np.uint64)
        ids = np.fromiter(names.values(), np.int64)
        # Two tables: pieces that meet another in the first one go to the second.
        self.tables = []
        for shift in (0, 32):
            slots = ((hashes >> np.uint64(shift)) & _SLOTS).astype(np.int64)
            _, first = np.unique(slots, return_index=True)
            table, keys = np.full(int(_SLOTS) + 1, -1, np.int32), np.zeros(len(self.bytes), np.uint64)
            table[slots[first]] = ids[first]
            keys[ids[first]] = hashes[first]
            self.tables.append((np.uint64(shift), table, keys))
            rest = np.ones(len(ids), bool)
            rest[first] = False
            hashes, ids = hashes[rest], ids[rest]
        if len(ids):
            raise ValueError("the vocabulary does not fit the lookup tables")

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value * int(_FACTOR) + ord(c)) % 2**64
        return int(mix(np.array([value], np.uint64))[0])

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(len(hashes), -1, np.int32)
        for shift, table, keys in self.tables:
            ids = table[((hashes >> shift) & _SLOTS).astype(np.int64)]
            found = np.where((ids >= 0) & (keys[ids] == hashes), ids, found)
        return found

    def _lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each place in the joined words and each piece length: the piece
        that ends there, and the chance of it or a shorter one.  And where each
        word begins."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        depth = np.arange(1, len(codes) + 1) - np.repeat(starts[:-1], sizes)  # characters up to and with this one
        longest = int(min(self.longest, sizes.max(initial=1)))
        pieces = np.full((len(codes), longest), -1, np.int32)
        gram = np.zeros(len(codes), np.uint64)
        for n in range(1, longest + 1):
            # The hash of the n characters up to each place grows on its left.
            power = np.uint64(pow(int(_FACTOR), n - 1, 2**64))
            gram[n - 1 :] += codes[: len(codes) - n + 1] * power
            inside = np.flatnonzero(depth >= n)
            pieces[inside, n - 1] = self._find(mix(gram[inside]))
        order = np.argsort(depth, kind="stable")
        level = np.searchsorted(depth[order], np.arange(1, int(depth.max(initial=0)) + 2))
        total = np.zeros(len(codes), np.float32)  # log weight of all paths to a place
        chances = np.zeros(pieces.shape, np.float32)
        for d in range(1, len(level)):
            here = order[level[d - 1] : level[d]]
            reach = min(d, longest)
            back = here[:, None] - np.arange(1, reach + 1)
            log = total[back]
            if reach == d:
                log[:, -1] = 0  # the piece that begins the word
            log += self.weights[pieces[here, :reach]]
            top = log.max(axis=1)
            log -= top[:, None]
            share = np.exp(log, out=log).cumsum(axis=1)
            total[here] = top + np.log(share[:, -1])
            chances[here, :reach] = share / share[:, -1:]
            chances[here, reach:] = 2
        return pieces, chances, starts

    def encode(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Piece ids of each text, drawn by its key."""
        known: dict[str, int] = {}
        words = []
        for text in texts:
            text = self.unknown.sub(lambda m: "".join(chr(_BYTES + b) for b in m[0].encode()), text)
            own = self.segments.findall(SPACE + text.replace(" ", SPACE)) if text else []
            words.append([known.setdefault(w, len(known)) for w in own])
        counts = np.fromiter(map(len, words), np.int64, len(texts))
        word = np.fromiter((w for own in words for w in own), np.int64, counts.sum())
        if not len(word):
            return [np.empty(0, np.int32) for _ in texts]
        pieces, chances, starts = self._lattice(list(known))
        text = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        state = mix(keys[text] + mix(place.astype(np.uint64)))
        at, begin = starts[word + 1] - 1, starts[word] - 1
        walking, steps = np.arange(len(word)), []
        while len(walking):
            state = mix(state + _FACTOR)
            length = (chances[at] < uniform(state)[:, None]).sum(axis=1)
            length = np.minimum(length, pieces.shape[1] - 1)
            steps.append((walking, pieces[at, length]))
            at = at - length - 1
            on = at > begin
            walking, state, at, begin = walking[on], state[on], at[on], begin[on]
        taken = np.zeros(len(word), np.int64)
        for walked, _ in steps:
            taken[walked] += 1
        ends = np.cumsum(taken)
        out = np.empty(ends[-1], np.int32)
        for k, (walked, ids) in enumerate(steps):  # pieces were drawn from the end
            out[ends[walked] - 1 - k] = ids
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return [out[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def decode(self, ids: np.ndarray) -> str:
        """The text; the first piece's added space goes."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(2)
def _sampler(path: str) -> PieceSampler:
    return PieceSampler(path)


def encode_sampled(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """``docs`` with ``pieces``, the sampled piece ids of each whole text.

    The id column seeds the draws (null ids share one seed), so equal rows get
    equal pieces.  Null and empty texts have no pieces; a column named pieces is
    replaced; all rows stay.  ``model`` is a path that every task can read.
    """
    columns = [c for c in docs.columns if c != "pieces"]
    rows = docs.select(*columns, F.xxhash64(F.lit(seed), F.col(id_col)).alias("_key"),
                       F.coalesce(text_col, F.lit("")).alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(len(columns)).to_numpy().view(np.uint64)
            texts = batch.column(len(columns) + 1)
            for part in _parts(pc.utf8_length(texts).to_numpy()):
                pieces = _sampler(model).encode(texts[part].to_pylist(), keys[part])
                yield _extended(batch, columns, part, pa.array(pieces, pa.list_(pa.int32())), "pieces")

    return rows.mapInArrow(encode, docs.select(*columns).schema.add("pieces", T.ArrayType(T.IntegerType())))


def decode_pieces(rows: DataFrame, model: str, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """``rows`` with the text that the pieces spell (none: empty) in ``text_col``."""
    columns = [c for c in rows.columns if c != text_col]
    pieces = F.coalesce(pieces_col, F.array().cast("array<int>")).alias("_pieces")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(len(columns))
            for part in _parts(pc.list_value_length(ids).to_numpy()):
                texts = [_sampler(model).decode(own.values.to_numpy()) for own in ids[part]]
                yield _extended(batch, columns, part, pa.array(texts, pa.string()), text_col)

    return rows.select(*columns, pieces).mapInArrow(decode, rows.select(*columns).schema.add(text_col, "string"))


def _parts(sizes: np.ndarray) -> Iterator[slice]:
    """Slices of neighbouring rows with about BLOCK characters or pieces each; a
    larger row has its own.  Results leave a task slice by slice."""
    block = np.cumsum(sizes) // BLOCK
    borders = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
    return (slice(a, b) for a, b in zip(borders, borders[1:]) if b > a)


def _extended(batch: pa.RecordBatch, columns: list[str], part: slice, added: pa.Array, name: str) -> pa.RecordBatch:
    kept = [batch.column(i)[part] for i in range(len(columns))]
    return pa.RecordBatch.from_arrays([*kept, added], [*columns, name])
