"""Which documents share a key with others: an equality join on hashes that leaves out unique keys.

Documents give many 64-bit keys (hashes of shingles, anchors or windows), of
which few occur twice.  Keys travel packed in arrays, one partition compares
the keys of its hash range, and only shared keys come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carelens.llm.frames import partitions
from carelens.llm.text_arrays import binaries, by_text_group, from_binaries, mix

PACKED = "part int, keys binary, owners binary, settled boolean"
#: Stands for several owners whose hits are already known.
SETTLED = np.iinfo(np.int64).min


def settle(keys: np.ndarray, owners: np.ndarray, later: bool = False, within: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hits among these keys, and one (key, owner) pair per key that stands for them elsewhere.

    With ``later``, an owner is hit by a key that a smaller owner also has;
    otherwise by a key that any other owner has or, with ``within``, that it
    has itself a second time.
    """
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new_key = np.ones(len(keys), bool)
    new_key[1:] = keys[1:] != keys[:-1]
    distinct = new_key.copy()
    distinct[1:] |= (owners[1:] != owners[:-1]) | within
    keys, owners, new_key = keys[distinct], owners[distinct], new_key[distinct]
    first = np.flatnonzero(new_key)
    if later:
        return keys[~new_key], owners[~new_key], keys[first], owners[first]
    several = np.diff(np.append(first, len(keys))) > 1
    settled = owners[first] == SETTLED
    hit = np.repeat(several | settled, np.diff(np.append(first, len(keys)))) & (owners != SETTLED)
    return keys[hit], owners[hit], keys[first], np.where(several | settled, SETTLED, owners[first])


def shared_keys(texts: DataFrame, keys_of: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], later: bool = False, within: bool = False, alone: bool = False) -> DataFrame:
    """``row, hits``: for each owner the keys it shares, packed in one array.

    With ``alone``, for each owner the keys that occur nowhere else instead.

    ``keys_of(rows, data, offsets)`` gives the keys of a group of texts and
    their owners (64-bit integers).  Each group is settled by itself first, so
    a key that a third of all documents have costs every group one entry.
    """
    parts = partitions(texts)

    def dealt(keys: np.ndarray, owners: np.ndarray, settled: bool) -> pa.RecordBatch:
        """Rows of packed arrays: open keys by their own hash, settled ones by their owner's."""
        ranges = mix(owners.view(np.uint64)) if settled else keys
        part = ((ranges >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((owners, part))
        counts = np.bincount(part, minlength=parts)
        used = np.flatnonzero(counts)
        columns = [pa.array(used, pa.int32()), binaries(keys[order], counts[used]), binaries(owners[order], counts[used]), pa.array(np.full(len(used), settled))]
        return pa.RecordBatch.from_arrays(columns, ["part", "keys", "owners", "settled"])

    def pack(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        hit_keys, hit_owners, keys, owners = settle(*keys_of(rows, data, offsets), later, within)
        if alone:
            hit_keys, hit_owners = hit_keys[:0], hit_owners[:0]
        both = pa.Table.from_batches([dealt(keys, owners, False), dealt(hit_keys, hit_owners, True)]).combine_chunks()
        return both.to_batches()[0] if len(both) else dealt(keys, owners, False)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for batch in batches:
            yield batch.filter(batch.column("settled"))
            found.append(unpacked(batch.filter(pc.invert(batch.column("settled")))))
        hit_keys, hit_owners, keys, owners = settle(*map(np.concatenate, zip(*found)), later, within)
        if alone:
            hit_keys, hit_owners = keys[owners != SETTLED], owners[owners != SETTLED]
        yield dealt(hit_keys, hit_owners, True)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners = map(np.concatenate, zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *map(unpacked, batches)))
        order = np.argsort(owners, kind="stable")
        distinct, first = np.unique(owners[order], return_index=True)
        ends = np.append(first[1:], len(keys))
        for at in range(0, len(distinct), 1_000):
            to = min(at + 1_000, len(distinct))
            hits = binaries(keys[order[first[at] : ends[to - 1]]], (ends - first)[at:to])
            yield pa.RecordBatch.from_arrays([pa.array(distinct[at:to], pa.int64()), hits], ["row", "hits"])

    packed = texts.mapInArrow(by_text_group(pack), PACKED).repartitionById(parts, "part")
    return packed.mapInArrow(compare, PACKED).repartitionById(parts, "part").mapInArrow(gather, "row long, hits binary")


def unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Copies of all keys and owners in a batch of packed rows."""
    return from_binaries(batch.column("keys"), np.uint64)[0].copy(), from_binaries(batch.column("owners"), np.int64)[0].copy()


def hit_lists(hits: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a column of ``hits``, and the row of the batch that each belongs to."""
    keys, counts = from_binaries(hits, np.uint64)
    return keys, np.repeat(np.arange(len(counts)), counts)


def among(keys: np.ndarray, rows: np.ndarray, hits: np.ndarray, hit_rows: np.ndarray) -> np.ndarray:
    """True where a key is one of the hits of its own row."""
    if not len(hits):
        return np.zeros(len(keys), bool)
    own = lambda k, r: k ^ ((r.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    known = np.sort(own(hits, hit_rows))
    wanted = own(keys, rows)
    at = np.searchsorted(known, wanted)
    return known[np.minimum(at, len(known) - 1)] == wanted
