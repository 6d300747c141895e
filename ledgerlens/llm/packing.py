"""Packing token pieces into fixed windows with the least slack."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.positions import number_rows
from ..session import store
from .encoding import id_lists, ranks_of_tokenizer, shared_encoder

END_ID = 1
DOCUMENTS_AT_ONCE = 500  # whose ids a task holds together


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Tokenise whole texts and cut them every ``capacity`` ids.

    A document is its ids and then id 1.  Returns per piece: doc_id, start (ids
    before it), length, ids and doc_tokens.  NULL and empty texts are the end id
    alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks_of_tokenizer(tokenizer))
    end = np.array([END_ID], "<i4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared)
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part, rows, pieces = batch.slice(first, DOCUMENTS_AT_ONCE), [], []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                    ids = encoder.encode(text.as_py() or "") + end
                    size = len(ids) // 4
                    for start in range(0, size, capacity):
                        rows.append((doc_id, start, min(capacity, size - start), size))
                        pieces.append(ids[4 * start:4 * (start + capacity)])
                doc_ids, starts, lengths, sizes = (pa.array(column, pa.int64()) for column in zip(*rows))
                yield pa.record_batch([doc_ids, starts, lengths, id_lists(pieces), sizes],
                                      ["doc_id", "start", "length", "ids", "doc_tokens"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids array<int>, doc_tokens long")


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, the longest one included, that leaves the least slack.

    A bitset holds the reachable sums.  Lengths join from long to short, each in
    lots of 1, 2, 4, ... copies; ``steps`` keeps the bitset before each lot, and
    walking it backwards tells which lots made the best sum.
    """
    first = max(counts)
    reach, steps, full = 1 << first, [], 1 << capacity
    for length in sorted(counts, reverse=True):
        copies = min(counts[length] - (length == first), (capacity - first) // length)
        lot = 1
        while copies > 0 and not reach & full:
            lot = min(lot, copies)
            steps.append((reach, length, lot))
            reach |= reach << length * lot & (full << 1) - 1
            copies, lot = copies - lot, 2 * lot
        if reach & full:
            break
    total = reach.bit_length() - 1
    taken = {first: 1}
    for before, length, lot in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + lot
            total -= length * lot
    return taken


def plan_windows(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Windows for a histogram of lengths, as (repetitions, copies by length)."""
    counts = {length: count for length, count in histogram.items() if count}
    plan = []
    while counts:
        taken = fullest_window(counts, capacity)
        times = min(counts[length] // copies for length, copies in taken.items())
        plan.append((times, taken))
        for length, copies in taken.items():
            counts[length] -= times * copies
            if not counts[length]:
                del counts[length]
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Append ``sequence_id`` and ``offset``: windows of ``capacity`` ids with little slack.

    ``length`` (1 to ``capacity``) is a piece's size.  Only the histogram of
    lengths, at most ``capacity`` rows, comes to the driver, where the window
    with minimum slack is found over and over; a window repeats while its
    lengths last, so the plan is small however many pieces there are.  Pieces
    are numbered by length with a range sort, and a piece's number tells its
    window.  Their ``ids`` stay out of the sort and join the places at the end.
    Repeated rows are packed each on its own; an empty table gives none.
    """
    names = pieces.columns
    # Parquet, so that planning reads the other columns without the ids.
    pieces = store(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    place = {}  # number of the first unplaced piece of each length
    number = 0
    for length in sorted(histogram, reverse=True):
        place[length], number = number, number + histogram[length]
    runs, window = [], 0
    for times, taken in plan_windows(histogram, capacity):
        offset = 0
        for length, copies in taken.items():
            runs.append((place[length], window, copies, offset, length))
            place[length] += times * copies
            offset += copies * length
        window += times
    runs = np.array(sorted(runs), np.int64).reshape(-1, 5)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch["position"].to_numpy() - 1
            first, window, copies, offset, length = runs[np.searchsorted(runs[:, 0], position, "right") - 1].T
            nth = position - first
            yield pa.record_batch([batch["_piece"], pa.array(window + nth // copies),
                                   pa.array(offset + nth % copies * length)], ["_piece", "sequence_id", "offset"])

    others = [name for name in names if name not in ("length", "ids")]
    numbered = number_rows(pieces.select("length", *others, "_piece"), [F.desc("length"), *others, "_piece"], "position")
    places = numbered.select("_piece", "position").mapInArrow(assign, "_piece long, sequence_id long, offset long")
    return pieces.join(places, "_piece").select(*names, "sequence_id", "offset")
