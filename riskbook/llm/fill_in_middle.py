"""Fill-in-the-middle training texts, cut from seekable compressed frames.

A text is stored as independent zstandard frames with running counts of its
units (a run of ASCII letters, or any other single character).  To cut it at a
unit, only the frames that hold a cut are unpacked; all others move to their
new place as they are.  The output is again a list of frames, so digests and
the way back read it frame by frame and never hold the whole text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAME_CHARS = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BATCH_BYTES = 8 << 20  # of frames returned to Spark at once
_LETTERS = re.compile("[A-Za-z]*")

OUTPUT = T.StructType([
    T.StructField("n_units", T.LongType()),
    T.StructField("form", T.StringType()),
    T.StructField("prefix_chars", T.LongType()),
    T.StructField("middle_chars", T.LongType()),
    T.StructField("frames", T.ArrayType(T.BinaryType())),
])


@cache
def _codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def _pack(text: bytes) -> bytes:
    return _codec()[0].compress(text)


def _unpack(frame: bytes) -> bytes:
    return _codec()[1].decompress(frame)


def unit_ends(text: str) -> np.ndarray:
    """Where each unit of the text ends, in code points."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    letter = ((codes | 32) - np.uint32(97)) < 26  # smaller codes wrap around to large numbers
    inner_ends = np.flatnonzero(~(letter[:-1] & letter[1:])) + 1
    return np.append(inner_ends, len(codes)) if len(codes) else inner_ends


class FramedText:
    """A text in frames that each hold whole units."""

    def __init__(self, text: str, frame_chars: int = FRAME_CHARS) -> None:
        self.frames: list[bytes] = []
        units, chars, start = [], [], 0
        while start < len(text):
            end = start + frame_chars
            if text[end - 1 : end].isalpha():
                end = _LETTERS.match(text, end).end()
            part = text[start:end]
            self.frames.append(_pack(part.encode("utf-8", "surrogatepass")))
            units.append(len(unit_ends(part)))
            chars.append(len(part))
            start = end
        self.units, self.chars = list(accumulate(units, initial=0)), list(accumulate(chars, initial=0))

    def seek(self, unit: int) -> tuple[int, int]:
        """The frame in which the unit begins, and the code points before it there."""
        at = bisect_right(self.units, unit) - 1
        if unit == self.units[at]:
            return at, 0
        return at, int(unit_ends(self.read(at))[unit - self.units[at] - 1])

    def read(self, frame: int) -> str:
        return _unpack(self.frames[frame]).decode("utf-8", "surrogatepass")

    def cut(self, start: tuple[int, int], end: tuple[int, int]) -> list[bytes]:
        """Frames of the text between two places given by ``seek``."""
        (first, skip), (last, stop) = start, end
        if first == last:
            return [_pack(self.read(first)[skip:stop].encode("utf-8", "surrogatepass"))] if stop > skip else []
        head = [_pack(self.read(first)[skip:].encode("utf-8", "surrogatepass"))] if skip else self.frames[first : first + 1]
        tail = [_pack(self.read(last)[:stop].encode("utf-8", "surrogatepass"))] if stop else []
        return head + self.frames[first + 1 : last] + tail


def rearrange(key: str, text: str, seed: int = 1, plain_share: int = 10, suffix_first_share: int = 20,
              frame_chars: int = FRAME_CHARS) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """Units, form, code points of prefix and middle, and the frames of one
    training text.  The key alone decides the form and the cuts."""
    framed = FramedText(text, frame_chars)
    n = framed.units[-1]
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, two, plain, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or plain % 100 >= 100 - plain_share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, framed.frames
    low, high = (framed.seek(unit) for unit in sorted((one % (n + 1), two % (n + 1))))
    begin, end = (0, 0), (len(framed.frames), 0)
    prefix = [_pack(PREFIX.encode()), *framed.cut(begin, low)]
    middle = [_pack(MIDDLE.encode()), *framed.cut(low, high)]
    suffix = [_pack(SUFFIX.encode()), *framed.cut(high, end)]
    prefix_chars = framed.chars[low[0]] + low[1]
    middle_chars = framed.chars[high[0]] + high[1] - prefix_chars
    if order % 100 < suffix_first_share:
        return n, "spm", prefix_chars, middle_chars, suffix + prefix + middle
    return n, "psm", prefix_chars, middle_chars, prefix + suffix + middle


def restore(frames: Iterable[bytes], form: str) -> list[bytes]:
    """The frames of the original text, from those of a training text."""
    if form == "plain":
        return list(frames)
    parts: dict[str, list[bytes]] = {PREFIX: [], MIDDLE: [], SUFFIX: []}
    mark = None
    for frame in frames:
        short = zstandard.frame_content_size(frame) == len(PREFIX)
        if short and (text := _unpack(frame).decode("utf-8", "surrogatepass")) in parts:
            mark = text
        else:
            parts[mark].append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def _sha256(frames: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for frame in frames:
        digest.update(_unpack(frame))
    return digest.hexdigest()


@F.pandas_udf(T.StringType())
def frames_sha256(frames: pd.Series) -> pd.Series:
    """The SHA-256 of the text that frames hold."""
    return frames.map(_sha256)


@F.pandas_udf(T.StringType())
def frames_text(frames: pd.Series) -> pd.Series:
    """The text that frames hold."""
    return frames.map(lambda own: b"".join(map(_unpack, own)).decode("utf-8", "replace"))


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def restored_frames(frames: pd.Series, form: pd.Series) -> pd.Series:
    """The frames of the original text, from a training text and its form."""
    return pd.Series([restore(own, how) for own, how in zip(frames, form)])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_share: int = 10, suffix_first_share: int = 20, frame_chars: int = FRAME_CHARS) -> DataFrame:
    """``docs`` with their training texts instead of the text.

    ``form`` is psm (prefix, suffix, middle), spm (suffix first) or plain: the
    text as it is, for ``plain_share`` percent of the rows, empty texts and
    texts that hold a marker.  ``frames`` is the output in order; each marker is
    a frame of its own.  ``n_units`` counts the text's units; ``prefix_chars``
    and ``middle_chars`` are null for plain texts.

    A null text is empty.  Rows with equal ids are cut by the same draws; a null
    id counts as an empty one.  Other columns stay; those named like an added
    one are replaced.
    """
    kept = [c for c in docs.columns if c != text_col and c not in OUTPUT.names]
    rows = docs.select(*kept, F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("_key"),
                       F.coalesce(text_col, F.lit("")).alias("_text"))
    schema = T.StructType([*docs.select(*kept).schema.fields, *OUTPUT.fields])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
        for batch in batches:
            keys, texts = batch.column(len(kept)), batch.column(len(kept) + 1)
            start, held, done = 0, 0, []
            for i in range(len(batch)):
                done.append(rearrange(keys[i].as_py(), texts[i].as_py(), seed, plain_share, suffix_first_share, frame_chars))
                held += sum(map(len, done[-1][-1]))
                if held > BATCH_BYTES or i + 1 == len(batch):
                    own = [column.slice(start, len(done)) for column in batch.columns[: len(kept)]]
                    added = [pa.array(values, kind) for values, kind in zip(zip(*done), types)]
                    yield pa.RecordBatch.from_arrays([*own, *added], schema.names)
                    start, held, done = i + 1, 0, []

    return rows.mapInArrow(convert, schema)
