"""Near-duplicate vectors by exact cosine, with most of the work on 8-bit integers.

Vectors of one label are compared in tiles (see ``tiles``).  Each vector is
scaled to unit length and rounded to 8-bit integers; the length of what rounding
took away bounds how far any product of rounded vectors can lie from the true
cosine.  Only pairs whose product plus bound reaches the threshold are computed
again in double precision, so no link is missed and none is invented.

Equal vectors of one label are compared once and counted as often as they occur.

Defined cases: a vector that is null, empty, zero or holds a null or non-finite
component, and any vector without a label, links with nothing; so do vectors of
different lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.components import connected_components, roots
from fundlens.llm.tiles import tiles_of
from fundlens.session import checkpoint_root

TILE = 1500
_EXACT_DIMENSIONS = 1024  # products of 8-bit integers this long are exact in single precision


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scale and the length of the rounding error of each unit vector."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    return whole, scale[:, 0], np.linalg.norm(unit - whole * scale, axis=1)


def close_pairs(vectors: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows from ``left`` and ``right`` with a cosine of at least ``least``."""
    length = np.linalg.norm(vectors, axis=1)
    peak = np.abs(vectors).max(axis=1, keepdims=True)
    unit = vectors / peak
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    whole, scale, error = quantise(unit)
    product = np.zeros((len(left), len(right)))
    for at in range(0, vectors.shape[1], _EXACT_DIMENSIONS):
        part = whole[:, at:at + _EXACT_DIMENSIONS].astype(np.float32)
        product += part[left] @ part[right].T
    product *= scale[left][:, None] * scale[right]
    product += error[left][:, None] * (1 + error[right]) + error[right] + 1e-9
    a, b = np.nonzero(product >= least)
    a, b = left[a], right[b]
    near = np.zeros(len(a), dtype=bool)
    for at in range(0, len(a), 1 << 16):
        x, y = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
        plain = (vectors[x] * vectors[y]).sum(axis=1) / (length[x] * length[y])
        sound = np.isfinite(plain) & (length[x] > 1e-150) & (length[y] > 1e-150)
        near[at:at + (1 << 16)] = np.where(sound, plain, (unit[x] * unit[y]).sum(axis=1)) >= least
    return a[near], b[near]


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        ids, copies, side = (table.column(c).to_numpy() for c in ("vec_id", "copies", "side"))
        vectors = np.asarray(table.column("embedding").combine_chunks().flatten(), dtype=np.float64).reshape(len(ids), -1)
        left, right = (np.arange(len(ids)),) * 2 if side[0] == 2 else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if len(left) and len(right):
            with np.errstate(all="ignore"):
                a, b = close_pairs(vectors, left, right, least)
            if side[0] == 2:
                a, b = a[a < b], b[a < b]
            links = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
            order = np.argsort(ids, kind="stable")
            place = np.argsort(order, kind="stable")
            root = order[roots(len(ids), place[a], place[b])][place]
        own = np.flatnonzero(links)
        return pa.table({"vec_id": ids[own], "links": links[own], "root": ids[root[own]]})
    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept (whether it represents its component).

    Needs ``vec_id`` (long), ``embedding`` (array of numbers) and ``label``.
    """
    checkpoint_root(vectors.sparkSession)
    value = F.col("embedding").cast("array<double>")
    sound = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists(value, lambda x: x != 0)
                       & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), "label", value.alias("embedding"), sound.alias("sound"))
    known = rows.filter("sound")
    distinct = known.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).withColumn(
        "family", F.xxhash64("label", F.size("embedding"))).checkpoint()
    sizes = distinct.groupBy("family").agg(F.count("*").alias("members"))
    tiles = (distinct.join(sizes, "family").select(F.explode(tiles_of("family", "vec_id", "members", TILE)).alias("at"), "vec_id", "copies", "embedding")
             .select("at.tile", "at.side", "vec_id", "copies", "embedding"))
    found = tiles.groupBy("tile").applyInArrow(_compare(least), "vec_id long, links long, root long").checkpoint()
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (distinct.join(linked, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    alone = rows.filter("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id").union(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
