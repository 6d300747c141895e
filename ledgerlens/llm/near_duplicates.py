"""Near-duplicate documents by MinHash signatures, bands and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .blocks import BLOCK_BYTES
from .components import connected_components
from .texts import FOLDED_CODES, Texts, chunks, mixed, span_hashes, text_bytes, windows

SHINGLE_WORDS = 5
SIMILAR = 75  # per cent of the union
# Two sets of the least similarity share none of the bands once in 50,000 times.
BANDS, BAND_ROWS = 40, 5
# Signatures estimate a similarity with a deviation of 0.03; estimates this low are no links.
LEAST_ESTIMATE = 0.6
# Members of one cluster that a task compares with each other, or with as many others.
CLUSTER_BLOCK = 2048

_FACTORS = np.random.default_rng(7).integers(0, 2**63, (2, BANDS * BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """Each document's distinct shingles as sorted keys.

    A shingle is five consecutive words with A-Z in lower case; a document with
    fewer words has them all as its one shingle, and one without words has none.
    """
    starts, ends, first = texts.words()
    words = span_hashes(FOLDED_CODES[texts.data], starts, ends)
    begin = windows(first, SHINGLE_WORDS)
    keys = span_hashes(words, begin, begin + SHINGLE_WORDS)
    whole = span_hashes(words, first[:-1], first[1:])
    n_words = np.diff(first)
    at = np.cumsum(np.concatenate([[0], np.maximum(n_words - SHINGLE_WORDS + 1, 0)]))
    return [np.unique(keys[a:b]) if b > a else whole[i:i + (n > 0)]
            for i, (a, b, n) in enumerate(zip(at, at[1:], n_words))]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over the set."""
    least = np.full(BANDS * BAND_ROWS, np.iinfo(np.uint64).max, np.uint64)
    for part in range(0, len(shingles), 512):
        values = _FACTORS[0][:, None] * shingles[None, part:part + 512]
        values += _FACTORS[1][:, None]
        np.minimum(least, values.min(1), out=least)
    return least


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One key for the values of each band."""
    rows = minima.reshape(BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return keys.view(np.int64)


def set_key(shingles: np.ndarray) -> bytes | None:
    return blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def sketch(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands) of every document; equal sets have equal keys."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles for _, texts in chunks(batch["text"]) for shingles in shingle_sets(texts)]
            bands = [band_keys(signature(shingles)) if len(shingles) else None for shingles in sets]
            yield pa.record_batch([batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array(map(set_key, sets), pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                  ["doc_id", "n_shingles", "set_key", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def links_within(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join whatever is joined by pairs of similar sets.

    A search visits one set after the other and compares it with those not
    reached yet: first by signature, then exactly.  So a group of n similar sets
    costs about n comparisons and gives n - 1 links.
    """
    signatures = np.array([signature(s).astype(np.uint16) for s in sets])
    left, found = np.arange(len(sets)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            near = (signatures[left] == signatures[i]).mean(1) >= LEAST_ESTIMATE
            reached = np.zeros(len(left), bool)
            for k in np.flatnonzero(near):
                a, b = sets[i], sets[left[k]]
                common = len(a) + len(b) - len(np.union1d(a, b))
                reached[k] = 100 * common >= SIMILAR * (len(a) + len(b) - common)
            found += [(i, j) for j in left[reached]]
            queue += list(left[reached])
            left = left[~reached]
    return found


def confirmed_links(documents: DataFrame, members: DataFrame, n_tasks: int) -> DataFrame:
    """Links (a, b) between sets of one cluster that are similar indeed.

    ``members`` has (set_key, first_doc, root).  Small clusters share tasks.  A
    large one is cut into blocks, and each task takes two of them, so that all
    its pairs are looked at and no task holds more than two blocks.
    """
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / CLUSTER_BLOCK).cast("int").alias("n"))
    block = F.pmod(F.xxhash64("set_key"), F.col("n")).cast("int")
    placed = (members.join(sizes, "root").withColumn("i", block)
              .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
              .select("first_doc", "set_key", "root", F.when(F.col("n") == 1, F.pmod(F.xxhash64("root"), F.lit(n_tasks)))
                      .otherwise(F.xxhash64("root", F.least("i", "j"), F.greatest("i", "j"))).alias("task")))

    def confirm(table: pa.Table) -> pa.Table:
        sets = [shingles for _, texts in chunks(table["text"]) for shingles in shingle_sets(texts)]
        clusters: dict[bytes, dict[bytes, np.ndarray]] = {}
        for root, key, shingles in zip(table["root"].to_pylist(), table["set_key"].to_pylist(), sets):
            if set_key(shingles) == key:  # else another text with the same doc_id
                clusters.setdefault(root, {})[key] = shingles
        links = [(keys[i], keys[j]) for cluster in clusters.values() if (keys := list(cluster))
                 for i, j in links_within(list(cluster.values()))]
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    return (documents.select(F.col("doc_id").alias("first_doc"), "text").join(placed, "first_doc")
            .groupBy("task").applyInArrow(confirm, "a binary, b binary"))


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document its component of near-duplicates: (doc_id, n_shingles, component_id, kept).

    Documents are linked if their shingle sets share at least 75 % of their
    union.  ``component_id`` is the smallest doc_id that links lead to, and
    ``kept`` says whether it is the document's own.

    Equal sets are one from the start.  Sets that share a band with the same hub
    fall into one cluster; within clusters, links are confirmed on full sets.

    NULL texts and texts without words have no shingles and stay alone.  Rows
    with the same doc_id are judged each by its text.  A NULL doc_id is never the
    smallest; a component of such rows only has a NULL component_id.
    """
    n_tasks = max(1, -(-text_bytes(documents) // BLOCK_BYTES))
    sketches = stage(sketch(documents))
    sets = (sketches.where("n_shingles > 0").groupBy("set_key")
            .agg(F.min("doc_id").alias("first_doc"), F.first("bands").alias("bands")))
    banded = sets.select("set_key", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("set_key").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    clusters = connected_components(banded.join(hubs, "band").select(F.col("set_key").alias("a"), F.col("hub").alias("b")))
    members = clusters.withColumnRenamed("node", "set_key").join(sets.select("set_key", "first_doc"), "set_key")
    components = connected_components(confirmed_links(documents, members, n_tasks))
    firsts = sets.select("set_key", "first_doc").join(components, F.col("set_key") == F.col("node"))
    lowest = firsts.groupBy("root").agg(F.min("first_doc").alias("lowest"))
    joined = firsts.join(lowest, "root").select("set_key", "lowest")
    alone = sets.select("set_key", "first_doc")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("lowest", "first_doc")).otherwise(F.col("doc_id"))
    return (sketches.drop("bands").join(alone.join(joined, "set_key", "left"), "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
