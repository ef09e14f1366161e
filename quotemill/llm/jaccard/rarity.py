"""Compute exact shingle frequencies without shuffling one row per shingle.

Each *slice* (batch) of texts or sets shuffles one packed record per hash bucket and gets a packed result from each.
Within a bucket, shingles are identified by 32 bits of their hash. A collision only overestimates the frequency of two
shingles, which can cost time but never loses a link.

The numbers of slices and buckets both grow with the corpus. To limit overhead, text slices are as large as a task can
safely hold and hashes are range-partitioned: each bucket's payload is a contiguous segment of one sorted array, so it
needs no per-bucket processing.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from quotemill.llm.jaccard.shingles import (
    SLICE_ROWS,
    SimilarityConfig,
    run_starts,
    hash_shingles,
    slice_batches,
)
from quotemill.workspace import get_parallelism

TEXT_BYTES_PER_BUCKET = 16 << 20
SHINGLES_PER_SLICE = 500_000
PROBES_PER_SLICE = 2_000_000

_PLACE = np.uint16
_PLACE_BITS = np.iinfo(_PLACE).bits
_ORDERED = """set_id BIGINT, size BIGINT, shingles ARRAY<BIGINT>, n_lonely BIGINT, prefix ARRAY<BIGINT>,
    anchors ARRAY<BIGINT>, centrality DOUBLE"""


def find_isolated_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``key`` and ``n_shingles`` for texts that contain words and are guaranteed to have no link.

    A linked set shares at least the threshold fraction of its shingles, so a text is isolated if more than the
    remaining fraction are *singletons*, found in no other row. Singletons are counted exactly within one hash range,
    the same for all rows. This shuffles only six bytes per sampled shingle, never the texts or sets.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        4 * get_parallelism(texts.sparkSession), total_bytes // TEXT_BYTES_PER_BUCKET
    )
    sample_percent = min(100, 3 * (100 - similarity.percent) + 1)
    key_type = texts.schema["key"].dataType.toNullable()
    result_schema = StructType().add("slice", LongType()).add("places", BinaryType())
    result_schema = result_schema.add("keys", ArrayType(key_type)).add(
        "sizes", ArrayType(LongType())
    )
    packed_schema = (
        StructType([*result_schema])
        .add("bucket", LongType())
        .add("probes", BinaryType())
        .add("shared", BinaryType())
    )
    output_schema = StructType().add("key", key_type).add("n_shingles", LongType())
    result_arrow_schema = to_arrow_schema(result_schema)
    packed_arrow_schema = to_arrow_schema(packed_schema)

    def pack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, (keys, sizes, entries) in enumerate(
            _iter_sampled_slices(batches, similarity.width, sample_percent)
        ):
            # A retried task may slice its rows differently. Content-based ids keep those slices distinct.
            id_prefix = f"{TaskContext.get().partitionId()}:{index}:".encode()
            content = np.array([key["content"] for key in keys]).tobytes()
            slice_id = int.from_bytes(
                hashlib.blake2b(id_prefix + content, digest_size=8).digest(),
                signed=True,
            )
            metadata = {
                "slice": slice_id,
                "bucket": slice_id % n_buckets,
                "keys": keys,
                "sizes": sizes,
            }
            yield pa.RecordBatch.from_pylist([metadata], packed_arrow_schema)
            yield from _pad_to_schema(
                _pack_buckets(slice_id, entries, n_buckets), packed_arrow_schema
            ).to_batches()

    def find_singletons(bucket: pa.Table) -> pa.Table:
        metadata = (
            bucket.filter(bucket["keys"].is_valid())
            .select(result_schema.names)
            .cast(result_arrow_schema)
        )
        singletons = _find_singleton_positions(bucket.filter(bucket["keys"].is_null()))
        return pa.concat_tables(
            [metadata, _pad_to_schema(singletons, result_arrow_schema)]
        )

    def filter_isolated(results: pa.Table) -> pa.Table:
        keys = pc.list_flatten(results["keys"])
        sizes = pc.list_flatten(results["sizes"]).to_numpy()
        singleton_counts = np.bincount(
            _unpack_array(results["places"], _PLACE), minlength=len(sizes)
        )[: len(sizes)]
        isolated = 100 * (sizes - singleton_counts) < similarity.percent * sizes
        return pa.table({"key": keys, "n_shingles": sizes}).filter(isolated)

    bucket_results = (
        texts.mapInArrow(pack_slices, packed_schema)
        .groupBy("bucket")
        .applyInArrow(find_singletons, result_schema)
    )
    return (
        bucket_results.groupBy("slice")
        .applyInArrow(filter_isolated, output_schema)
        .distinct()
    )


def order_by_rarity(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Deduplicate the materialized ``sets`` and compute a frequency-ordered prefix for each that may have a link.

    Two linked sets must share a shingle in their prefixes, which consist of their rarest shingles. The ``prefix``
    column omits the leading ``n_lonely`` singletons. ``anchors`` holds up to three shingles that near-duplicates are
    likely to share, and ``centrality`` is highest for the near-duplicate that deviates least from the others.
    """
    total_shingles = sets.agg(F.sum("size")).first()[0] or 0
    n_slices = max(
        2 * get_parallelism(sets.sparkSession), total_shingles // SHINGLES_PER_SLICE
    )
    n_buckets = max(
        get_parallelism(sets.sparkSession), total_shingles // PROBES_PER_SLICE
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_ORDERED))

    def count_shingles(rows: pa.Table) -> pa.Table:
        distinct, counts = np.unique(
            np.concatenate([*_sets_by_id(rows).values()]), return_counts=True
        )
        buckets, ends = _bucket_boundaries(distinct, n_buckets)
        payloads = {
            "probes": _cut(distinct.astype(np.uint32), ends),
            "counts": _cut(counts.astype(np.uint32), ends),
        }
        return pa.table(
            {
                "slice": pa.repeat(rows["slice"][0], len(buckets)),
                "bucket": buckets,
                **payloads,
            }
        )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        _, inverse = np.unique(
            _unpack_array(bucket["probes"], np.uint32), return_inverse=True
        )
        totals = np.bincount(
            inverse, _unpack_array(bucket["counts"], np.uint32)
        ).astype(np.float32)[inverse]
        ends = np.cumsum(
            pc.binary_length(bucket["probes"]).to_numpy() // totals.itemsize
        )
        return bucket.select(["slice", "bucket"]).append_column(
            "totals", _cut(totals, ends)
        )

    def build_prefixes(rows: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        slice_sets = _sets_by_id(rows)
        distinct, inverse = np.unique(
            np.concatenate([*slice_sets.values()]), return_inverse=True
        )
        totals = _unpack_array(
            bucket_totals.sort_by("bucket")["totals"], np.float32
        ).astype(float)
        frequencies = np.split(
            totals[inverse], np.cumsum(list(map(len, slice_sets.values())))
        )
        records = (
            _build_prefix_record(*args, similarity)
            for args in zip(slice_sets, slice_sets.values(), frequencies, strict=False)
        )
        return pa.Table.from_pylist(list(filter(None, records)), arrow_schema)

    distinct_sets = sets.select("set_id", "shingles").dropDuplicates(["set_id"])
    # Without an explicit repartition, Spark would shuffle the sets once for each of their two uses.
    sliced = (
        distinct_sets.withColumn("slice", pmod("set_id", lit(n_slices)))
        .repartition("slice")
        .groupBy("slice")
    )
    partial_counts = sliced.applyInArrow(
        count_shingles, "slice BIGINT, bucket BIGINT, probes BINARY, counts BINARY"
    )
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "slice BIGINT, bucket BIGINT, totals BINARY"
    )
    return sliced.cogroup(global_counts.groupBy("slice")).applyInArrow(
        build_prefixes, _ORDERED
    )


def _sets_by_id(rows: pa.Table) -> dict[int, np.ndarray]:
    sets = (shingles.values.to_numpy() for shingles in rows["shingles"])
    return dict(zip(rows["set_id"].to_pylist(), sets, strict=True))


def _build_prefix_record(
    set_id: int,
    shingles: np.ndarray,
    frequencies: np.ndarray,
    similarity: SimilarityConfig,
) -> dict | None:
    n_singletons = int((frequencies == 1).sum())
    prefix_len = len(shingles) * (100 - similarity.percent) // 100 + 1
    if n_singletons >= prefix_len:
        return None
    ranked = shingles[np.argsort(frequencies, kind="stable")]
    shared = ranked[n_singletons:]
    after_prefix = ranked[prefix_len - 1 : 2 * prefix_len]
    return {
        "set_id": set_id,
        "size": len(shingles),
        "shingles": shingles,
        "n_lonely": n_singletons,
        "prefix": ranked[n_singletons:prefix_len],
        "anchors": np.unique([shared.min(), shared.max(), after_prefix.min()]),
        "centrality": np.log(frequencies).mean(),
    }


def _iter_sampled_slices(
    batches: Iterator[pa.RecordBatch], width: int, sample_percent: int
) -> Iterator[tuple[list[dict], list[int], np.ndarray]]:
    """Yield each slice's keys, set sizes and sampled shingles. An entry packs 48 hash bits, then the row index."""
    max_hash = np.uint64(np.iinfo(np.uint64).max * sample_percent // 100)
    keys, sizes, entries, n_entries = [], [], [], 0
    for rows in slice_batches(batches):
        if len(keys) + len(rows) > SLICE_ROWS or n_entries >= PROBES_PER_SLICE:
            yield keys, sizes, np.concatenate(entries)
            keys, sizes, entries, n_entries = [], [], [], 0
        sets = hash_shingles(rows["text"], width)
        hashes = np.concatenate(sets).view(np.uint64)
        lengths = list(map(len, sets))
        row_indices = np.repeat(
            np.arange(len(keys), len(keys) + len(rows), dtype=np.uint64), lengths
        )
        entries.append((hashes << _PLACE_BITS | row_indices)[hashes <= max_hash])
        keys += rows["key"].to_pylist()
        sizes += lengths
        n_entries += len(entries[-1])
    if keys:
        yield keys, sizes, np.concatenate(entries)


def _bucket_boundaries(
    sorted_hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty buckets in order, with their end offsets in ``sorted_hashes``."""
    buckets = ((sorted_hashes >> 32) * n_buckets) >> 32
    last_indices = np.flatnonzero(np.roll(run_starts(buckets), -1))
    return buckets[last_indices].astype(np.int64), last_indices + 1


def _singleton_mask(sorted_values: np.ndarray) -> np.ndarray:
    starts = run_starts(sorted_values)
    return starts & np.roll(starts, -1)


def _pack_buckets(name: int, entries: np.ndarray, n_buckets: int) -> dict:
    """Pack a slice into one record per bucket, deduplicating shared shingles so hot keys cannot skew a bucket."""
    entries.sort()
    buckets, ends = _bucket_boundaries(entries, n_buckets)
    hashes = entries >> _PLACE_BITS
    is_singleton = _singleton_mask(hashes)
    fingerprints = hashes.astype(np.uint32)
    singleton_indices = np.flatnonzero(is_singleton)
    shared_indices = np.flatnonzero(run_starts(hashes) & ~is_singleton)
    return {
        "slice": np.full(len(buckets), name, np.int64),
        "bucket": buckets,
        "probes": _cut(
            fingerprints[singleton_indices], singleton_indices.searchsorted(ends)
        ),
        "places": _cut(
            entries.astype(_PLACE)[singleton_indices],
            singleton_indices.searchsorted(ends),
        ),
        "shared": _cut(fingerprints[shared_indices], shared_indices.searchsorted(ends)),
    }


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Split ``values`` into a binary array with one element per end offset in ``ends``."""
    offsets = np.append(0, ends * values.itemsize).astype(np.int64)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(ends),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
    return segments.cast(pa.binary())


def _unpack_array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), dtype)


def _pad_to_schema(columns: dict, layout: pa.Schema) -> pa.Table:
    """Build a table with the given schema, filling missing columns with nulls."""
    nulls = {
        field.name: pa.nulls(len(columns["slice"]), field.type) for field in layout
    }
    return pa.table(nulls | columns, schema=layout)


def _find_singleton_positions(bucket: pa.Table) -> dict:
    row_indices = _unpack_array(bucket["places"], _PLACE)
    probes = np.concatenate(
        [_unpack_array(bucket[name], np.uint32) for name in ("probes", "shared")],
        dtype=np.uint64,
    )
    indexed_probes = np.sort(probes << 32 | np.arange(len(probes), dtype=np.uint64))
    is_singleton = np.empty(len(probes), bool)
    is_singleton[indexed_probes.astype(np.uint32)] = _singleton_mask(
        indexed_probes >> 32
    )
    singletons = np.flatnonzero(is_singleton[: len(row_indices)])
    ends = np.cumsum(
        pc.binary_length(bucket["places"]).to_numpy() // row_indices.itemsize
    )
    return {
        "slice": bucket["slice"],
        "places": _cut(row_indices[singletons], singletons.searchsorted(ends)),
    }
