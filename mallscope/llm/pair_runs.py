"""Count token id pairs across a corpus with an external merge, using memory bounded by the vocabulary sizes.

A *spill* holds the links from a few megabytes of documents. Its records, one per pair and document, are sorted by a
code prefixed with a radix digit of the B id, and each digit's records form one zstd-compressed *run*. Heap merges
with bounded fan-in sum the pair counts, level by level, until one run of totals remains per digit. Codes are
B-major, so each B id's pairs are contiguous and their maximum count is easy to compute. The original runs are then
looked up against these totals, and each record's contribution is aggregated back to its document.

Runs are partitioned by digit and *lane* (a hash bucket of the spill), so even a hot pair that occurs in every
document is spread across many tasks.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter
from struct import iter_unpack

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.llm.arrays import run_start_mask, group_minimum
from mallscope.llm.slabs import to_list_array

DIGITS = 32
ID_BITS, PLACE_BITS = 24, 32
# Number of entries buffered per input run during a merge.
BLOCK_ENTRIES = 1024
_ENTRY_BYTES = 16


def encode_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    """Encode pairs as integers that sort by radix digit, B id and A id."""
    return ((b_ids % DIGITS) << ID_BITS | b_ids) << ID_BITS | a_ids


def build_spill_runs(codes: np.ndarray, links: np.ndarray) -> dict[str, list]:
    """Build a spill's ``digit, counts, records`` columns: link counts per pair, and per pair and document.

    Each link packs its pair's index in the sorted ``codes`` with a document index in the low ``PLACE_BITS`` bits.
    ``links`` is sorted in place and then processed one digit at a time.
    """
    links.sort()
    digit_starts = np.flatnonzero(run_start_mask(codes >> 2 * ID_BITS)) << PLACE_BITS
    runs: dict[str, list] = {"digit": [], "counts": [], "records": []}
    for digit_links in filter(len, np.split(links, links.searchsorted(digit_starts))):
        record_starts = np.flatnonzero(run_start_mask(digit_links))
        (pair_indices, doc_indices), link_counts = divmod(
            digit_links[record_starts], 2**PLACE_BITS
        ), np.diff(record_starts, append=len(digit_links))
        is_pair_start = run_start_mask(pair_indices)
        entries = np.stack(
            [
                codes[pair_indices[is_pair_start]],
                np.add.reduceat(link_counts, np.flatnonzero(is_pair_start)),
            ],
            axis=1,
        )
        # Delta-encode document indices, since gaps within a pair are small. The low bit flags a new pair.
        deltas = (
            np.where(is_pair_start, doc_indices, np.diff(doc_indices, prepend=0)) << 1
            | is_pair_start
        )
        byte_planes = (
            np.concatenate([deltas, link_counts])
            .astype("<u4")
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        runs["digit"].append(int(entries[0, 0] >> 2 * ID_BITS))
        runs["counts"].append(zstandard.compress(entries.tobytes(), 1))
        runs["records"].append(zstandard.compress(byte_planes.tobytes(), 1))
    return runs


def merge_counts(runs: Iterable[bytes]) -> bytes:
    """Sum runs of pair counts into one run with a k-way heap merge, decompressing block by block."""
    totals = array("q")
    for pair, entries in groupby(
        heapq.merge(*map(_iter_run_entries, runs)), key=itemgetter(0)
    ):
        totals.extend((pair, sum(map(itemgetter(1), entries))))
    return zstandard.compress(totals.tobytes(), 1)


def compute_link_statistics(runs: DataFrame, fan_in: int) -> DataFrame:
    """Return ``spill, place, n_best, count_sum`` for each document with links.

    ``runs`` is the stored output of ``build_spill_runs`` plus a ``spill`` column.
    """
    runs, totals, num_lanes = _merge_runs_by_lane(runs, fan_in)
    all_lanes = F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(num_lanes - 1))
    ).alias("lane")
    cogrouped = runs.groupBy("digit", "lane").cogroup(
        totals.select("digit", all_lanes, "counts").groupBy("digit", "lane")
    )
    partial_sums = cogrouped.applyInArrow(
        _distribute_totals_to_spills,
        "spill long, parts array<struct<place: long, best: long, total: long>>",
    )
    # Repartition before exploding: packed arrays are much cheaper to shuffle than one row per partial sum.
    by_document = (
        partial_sums.repartition("spill")
        .select("spill", F.inline("parts"))
        .groupBy("spill", "place")
    )
    return by_document.agg(
        F.sum("best").alias("n_best"), F.sum("total").alias("count_sum")
    )


def compute_pair_totals(runs: DataFrame, fan_in: int) -> DataFrame:
    """Return ``b_id, a_id, n_links, share, best`` for each linked pair.

    ``runs`` is the stored output of ``build_spill_runs`` plus a ``spill`` column.
    """
    _, totals, _ = _merge_runs_by_lane(runs, fan_in)
    return totals.select("counts").mapInArrow(
        _unpack_pair_counts,
        "b_id long, a_id long, n_links long, share double, best boolean",
    )


def _merge_runs_by_lane(
    runs: DataFrame, fan_in: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the runs with a ``lane`` column, one merged run of totals per digit, and the number of lanes."""
    num_lanes = max(ceil(runs.select("spill").distinct().count() / fan_in), 1)
    runs = runs.withColumn("lane", F.pmod(F.xxhash64("spill"), num_lanes))
    totals, remaining_lanes = _merged(runs), num_lanes
    while remaining_lanes > 1:
        totals = _merged(totals.withColumn("lane", F.expr(f"lane div {fan_in}")))
        remaining_lanes = ceil(remaining_lanes / fan_in)
    return runs, totals, num_lanes


def _unpack_pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in (run.as_py() for batch in batches for run in batch["counts"]):
        pairs, counts = _decompress_run(run)
        b_ids, a_ids = divmod(pairs % 2 ** (2 * ID_BITS), 2**ID_BITS)
        is_group_start = run_start_mask(b_ids)
        share = (
            counts
            / np.add.reduceat(counts, np.flatnonzero(is_group_start))[
                np.cumsum(is_group_start) - 1
            ]
        )
        is_best = counts == -group_minimum(-counts, is_group_start)
        yield pa.record_batch(
            {
                "b_id": b_ids,
                "a_id": a_ids,
                "n_links": counts,
                "share": share,
                "best": is_best,
            }
        )


def _merged(runs: DataFrame) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        return group.slice(0, 1).set_column(
            2, "counts", pa.array([merge_counts(group["counts"].to_pylist())])
        )

    groups = runs.select("digit", "lane", "counts").groupBy("digit", "lane")
    return groups.applyInArrow(merge_group, "digit long, lane long, counts binary")


def _iter_run_entries(run: bytes) -> Iterator[tuple[int, int]]:
    with zstandard.ZstdDecompressor().stream_reader(run) as reader:
        while block := reader.read(BLOCK_ENTRIES * _ENTRY_BYTES):
            yield from iter_unpack("qq", block)


def _decompress_run(run: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(run), np.int64).reshape(-1, 2).T.copy()


def _records(run: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode each record's pair index within the run, document index and link count."""
    byte_planes = np.frombuffer(zstandard.decompress(run), np.uint8).reshape(4, -1)
    deltas, link_counts = (
        byte_planes.T.copy().view("<u4").reshape(2, -1).astype(np.int64)
    )
    is_pair_start = (deltas & 1).astype(bool)
    running_sum = np.cumsum(deltas >> 1)
    pair_indices = np.cumsum(is_pair_start) - 1
    return (
        pair_indices,
        running_sum - (running_sum - (deltas >> 1))[is_pair_start][pair_indices],
        link_counts,
    )


def _distribute_totals_to_spills(runs: pa.Table, totals: pa.Table) -> pa.Table:
    pairs, counts = _decompress_run(totals["counts"][0].as_py())
    is_best = counts == -group_minimum(-counts, run_start_mask(pairs >> ID_BITS))
    partial_sums = [np.zeros((3, 0), np.int64)]
    for spill_counts, records in zip(runs["counts"], runs["records"]):
        pair_indices, doc_indices, link_counts = _records(records.as_py())
        total_indices = pairs.searchsorted(_decompress_run(spill_counts.as_py())[0])[
            pair_indices
        ]
        sums = np.zeros((2, doc_indices.max() + 1), np.int64)
        np.add.at(sums[0], doc_indices, link_counts * is_best[total_indices])
        np.add.at(sums[1], doc_indices, link_counts * counts[total_indices])
        linked_docs = np.flatnonzero(sums[1])
        partial_sums.append(np.vstack([linked_docs, sums[:, linked_docs]]))
    entries = pa.StructArray.from_arrays(
        list(np.hstack(partial_sums)), ["place", "best", "total"]
    )
    return pa.table(
        {
            "spill": runs["spill"],
            "parts": to_list_array(
                entries, [part.shape[1] for part in partial_sums[1:]]
            ),
        }
    )
