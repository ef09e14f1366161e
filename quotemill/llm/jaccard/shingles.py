"""Texts as sets of hashed word shingles."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType

SLICE_BYTES = 2 << 20
SLICE_ROWS = 65_535


@dataclass(frozen=True)
class SimilarityConfig:
    """Two sets of ``width``-word shingles link if their intersection is at least ``percent`` of their union.

    Words are parted by ASCII white space, with A to Z in lower case. A shorter text is one shingle.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and the similarity must be from 1 to 100 percent"
            )

    def links(self, overlap, size, other_size):
        """The test in whole numbers, for columns and NumPy arrays alike."""
        return overlap * (100 + self.percent) >= (size + other_size) * self.percent


def build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Each ``key`` with its ``set_id`` and ``size``. At least one row of each set has its sorted ``shingles``."""
    schema = texts.select("key").schema.toNullable()
    schema = (
        schema.add("set_id", LongType())
        .add("size", LongType())
        .add("shingles", ArrayType(LongType()))
    )

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(batches):
            sets = hash_shingles(rows["text"], similarity.width)
            ids = pd.Series([shingles.sum() for shingles in sets], dtype=np.int64)
            firsts = [
                None if is_copy else shingles
                for shingles, is_copy in zip(sets, ids.duplicated(), strict=True)
            ]
            columns = (
                rows["key"],
                pa.array(ids),
                pa.array(map(len, sets)),
                pa.array(firsts, pa.list_(pa.int64())),
            )
            yield pa.record_batch(list(columns), names=schema.names)

    return texts.mapInArrow(shingle, schema)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``SLICE_BYTES`` of text, and at most ``SLICE_ROWS`` rows."""
    least_bytes = SLICE_BYTES // SLICE_ROWS + 1
    for batch in batches:
        weights = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + least_bytes
        )
        _, starts, lengths = np.unique(
            np.cumsum(weights) // SLICE_BYTES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, lengths)


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    split = pc.ascii_split_whitespace(pc.ascii_lower(trimmed))
    words = _hash_words(split.flatten())
    shingles = _rolling_hash(words, min(width, len(words)))
    bounds = split.offsets.to_pylist()

    def of_text(start: int, end: int, n_bytes: int) -> np.ndarray:
        if not n_bytes:
            return shingles[:0]
        if end - start < width:
            return _rolling_hash(words[start:end], end - start)
        ordered = np.sort(shingles[start : end - width + 1])
        return ordered[run_starts(ordered)]

    return list(map(of_text, bounds, bounds[1:], pc.binary_length(trimmed).to_pylist()))


def _hash_words(words: pa.Array) -> np.ndarray:
    """The sum, over each word's pieces of eight bytes, of a hash of the piece and of how many bytes are left."""
    words = words.cast(pa.large_string())
    _, offsets, content = words.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(words) + 1, 8 * words.offset)
    data = np.concatenate(
        [np.frombuffer(content or b"", np.uint8), np.zeros(8, np.uint8)]
    )
    at_every_byte = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_pieces(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        left = (ends - starts).view(np.uint64)
        own_bytes = at_every_byte[starts] << (
            np.uint64(64) - 8 * np.minimum(left, np.uint64(8))
        )
        return _splitmix64_finalize(own_bytes ^ _splitmix64_finalize(left))

    hashes = hash_pieces(bounds[:-1], bounds[1:])
    long = np.flatnonzero(np.diff(bounds) > 8)
    n_more = (bounds[long + 1] - bounds[long] - 1) // 8
    word = np.repeat(long, n_more)
    piece = np.arange(1, len(word) + 1) - np.repeat(np.cumsum(n_more) - n_more, n_more)
    np.add.at(hashes, word, hash_pieces(bounds[word] + 8 * piece, bounds[word + 1]))
    return hashes


def _rolling_hash(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive word hashes."""
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        hashes = _splitmix64_finalize(hashes ^ words[offset : offset + len(hashes)])
    return hashes.view(np.int64)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64, in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def run_starts(ordered: np.ndarray) -> np.ndarray:
    starts = np.ones(len(ordered), bool)
    starts[1:] = ordered[1:] != ordered[:-1]
    return starts
