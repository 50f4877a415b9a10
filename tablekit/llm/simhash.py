"""Near-duplicate groups of SimHash fingerprints, found with vantage-point trees.

A 64-bit fingerprint has four quarters of 16 bits. Two fingerprints that differ
in at most ``4 * r + 3`` bits agree in some quarter up to ``r`` bits, so each
quarter gets a vantage-point tree that looks for pairs within ``r``.

An inner node of a tree holds a vantage point and a radius: quarters within the
radius go to one branch, the others to the other. By the triangle inequality,
the two quarters of a pair have distances to the vantage point that differ by at
most ``r``. Fingerprints that lie that close inside the boundary are therefore
sent to both branches, and every pair meets in some leaf. All other pairs of
branches are pruned.

A tree of one quarter can only be so deep before its leaves hold single quarters.
Larger tables use pairs of quarters: in at most ``3 * r + 2`` bits, at least two of
the four quarters differ in at most ``r``, so each pair of quarters gets leaves
that are split by one tree and then by the other. The leaves are the shards that Spark distributes, and in a
leaf whole fingerprints are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.checkpoints import checkpointed
from tablekit.operators.components import component_roots
from tablekit.operators.custom import ship_library
from tablekit.sources.tables import load_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

QUARTERS = 4
# Fingerprints that shape the trees. More of them would only even out the leaves.
SAMPLE_ROWS = 20_000
# Mean number of fingerprints aimed at in a leaf.
LEAF_ROWS = 2_000
# Leaves above this size are cut into blocks that are compared two by two.
BLOCK_ROWS = 16_000
MAX_DEPTH = 12
# Part of a branch's parent that a branch keeps, copies at the boundary included.
BRANCH_SHARE = 0.6


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``, repeats included; 0 without words.

    A-Z count as a-z. Words are runs without ASCII white space.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1 :]
    first = np.concatenate(([0], ends + 1))[: len(last)]
    shingles = map(line.__getitem__, map(slice, first.tolist(), last.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(last))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Runs of up to 255 rows are added in single bytes.
    ones = sum(bits[i : i + 255].sum(axis=0, dtype=np.uint8).astype(np.int64) for i in range(0, len(bits), 255))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fp long) for every row; a null text counts as empty."""
    ship_library()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [fingerprint(t, shingle_words) for t in batch["_text"]]
            yield pd.DataFrame({key: batch[key], "fp": np.array(values, np.uint64).view(np.int64)})

    source = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return source.mapInPandas(run, f"`{key}` {source.schema[key].dataType.simpleString()}, fp long")


@dataclass
class Branching:
    """An inner node: a vantage point, its radius and the two branches (None: a leaf)."""

    point: np.uint16
    radius: int
    inner: Branching | None = None
    outer: Branching | None = None


def quarter(fps: np.ndarray, which: int) -> np.ndarray:
    return (fps.view(np.uint64) >> np.uint64(16 * which)).astype(np.uint16)


def grow(values: np.ndarray, depth: int, rng: np.random.Generator) -> Branching | None:
    """A tree of at most ``depth`` levels that halves the sampled quarters at each node."""
    if depth == 0 or len(values) < 2:
        return None
    point = values[rng.integers(len(values))]
    distance = np.bitwise_count(values ^ point)
    radius = int(np.median(distance))
    if distance.max() <= radius:
        radius -= 1
    if radius < 0:
        return None  # all are equal
    inside = distance <= radius
    return Branching(
        point, radius, grow(values[inside], depth - 1, rng), grow(values[~inside], depth - 1, rng)
    )


def leaves(tree: Branching | None, values: np.ndarray, margin: int, name: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, quarters that it must see), where pairs within ``margin`` always share a leaf."""
    if tree is None:
        yield name, values
        return
    distance = np.bitwise_count(values ^ tree.point).astype(np.int64)
    yield from leaves(tree.inner, values[distance <= tree.radius], margin, 2 * name)
    yield from leaves(tree.outer, values[distance > tree.radius - margin], margin, 2 * name + 1)


def leaf_table(tree: Branching | None, margin: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaves of every possible quarter: those of quarter v are ``found[ends[v - 1] : ends[v]]``."""
    parts = list(leaves(tree, np.arange(1 << 16, dtype=np.uint16), margin))
    values = np.concatenate([seen for _, seen in parts])
    names = np.repeat([name for name, _ in parts], [len(seen) for _, seen in parts])
    return np.cumsum(np.bincount(values, minlength=1 << 16)), names[np.argsort(values, kind="stable")].astype(np.int32)


def linked(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between and within two sets of fingerprints.

    Returns (fingerprint, root) without the roots, so the output is no longer
    than the input however many pairs are linked.
    """
    alone = left is right
    everything = np.unique(np.concatenate((left, right)))
    left, right = np.searchsorted(everything, left), np.searchsorted(everything, right)
    group = np.arange(len(everything))
    values = everything.view(np.uint64)
    step = max(1, 4_000_000 // max(1, len(right)))
    for i in range(0, len(left), step):
        rows = left[i : i + step]
        near = np.bitwise_count(values[rows, None] ^ values[right]) <= max_bits
        for at in np.flatnonzero(near.sum(axis=1) > 1 if alone else near.any(axis=1)):
            groups = group[right[near[at]]]
            mine = group[rows[at]]
            if (groups != mine).any():
                met = np.unique(np.append(groups, mine))
                group[np.isin(group, met)] = met[0]
    others = group != np.arange(len(group))
    return everything[others], everything[group[others]]


def near_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (node, parent) that connect all fingerprints within ``max_bits`` of each other.

    ``fps`` has one row per different ``fp``. Only the sample that shapes the
    trees reaches the Spark driver.
    """
    ship_library()
    rows = fps.count()
    depth = max(0, math.ceil(math.log(max(1, rows) / LEAF_ROWS) / -math.log(BRANCH_SHARE)))
    # So many quarters shape a leaf, and that many of each close pair's quarters surely lie within the margin.
    together = 1 if depth <= MAX_DEPTH else 2
    ways = list(combinations(range(QUARTERS), together))
    margin = max_bits // (QUARTERS + 1 - together)
    depth = min(MAX_DEPTH, math.ceil(depth / together))
    sample = fps.orderBy(F.xxhash64("fp"), "fp").limit(SAMPLE_ROWS).toPandas()["fp"].to_numpy(np.int64)
    rng = np.random.default_rng(SEED)
    tables = [leaf_table(grow(quarter(sample, q), depth, rng), margin) for q in range(QUARTERS)]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fp"].to_numpy(np.int64)
            for way, quarters in enumerate(ways):
                leaf, fp = np.zeros(len(values), np.int64), values
                for q in quarters:
                    ends, found = tables[q]
                    own = quarter(fp, q).astype(np.int64)
                    starts = np.where(own > 0, ends[own - 1], 0)
                    copies = ends[own] - starts
                    place = np.arange(copies.sum()) + np.repeat(starts - (np.cumsum(copies) - copies), copies)
                    leaf, fp = np.repeat(leaf << (MAX_DEPTH + 1), copies) + found[place], np.repeat(fp, copies)
                yield pd.DataFrame({"leaf": leaf * len(ways) + way, "fp": fp})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["block"] == rows["i"]
        left, right = (rows["fp"][side].to_numpy(np.int64) for side in (first, ~first))
        one, root = linked(left, right if rows["i"].iat[0] < rows["j"].iat[0] else left, max_bits)
        return pd.DataFrame({"node": np.maximum(one, root), "parent": np.minimum(one, root)})

    routed = checkpointed(fps.select("fp").mapInPandas(route, "leaf long, fp long"))
    blocks = routed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = routed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("fp", F.lit(1)), "blocks").cast("int"))
    # Each block meets itself and every other block of its leaf once.
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = met.select("leaf", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "fp")
    return pairs.groupBy("leaf", "i", "j").applyInPandas(compare, "node long, parent long")


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(key, fp, component_id): every row with the smallest key of its near-duplicate group.

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits,
    and a group is everything that links connect. Texts without words share
    fingerprint zero and are linked like any other; a null text counts as empty.
    Null keys are never the smallest unless the group has no other. Repeated rows
    are kept; other columns are ignored; an empty table gives an empty result.
    """
    marked = checkpointed(fingerprints(docs, key, text, shingle_words))
    distinct = checkpointed(marked.groupBy("fp").agg(F.min(key).alias("least")))
    roots = component_roots(near_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    grouped = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("parent", "fp"))
    names = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(key, "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row per near-duplicate group: the one with the smallest key.

    All columns stay as they are. Keys may repeat or be null: rows are told apart
    by their texts, since equal texts are always in one group.
    """
    marked = docs.withColumn("_digest", F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))
    groups = near_duplicate_groups(marked, "_digest", text).select("_digest", "component_id").distinct()
    least = marked.groupBy("_digest").agg(F.min(F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"))).alias("least"))
    first = least.join(groups, "_digest").groupBy("component_id").agg(F.min(F.struct("least", "_digest")).alias("first"))
    kept = first.select(F.col("first._digest").alias("_kept"), F.col("first.least.key").alias("_key"))
    same = (F.col("_digest") == F.col("_kept")) & F.col(key).eqNullSafe(F.col("_key"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["_digest"]).drop("_digest")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(load_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
