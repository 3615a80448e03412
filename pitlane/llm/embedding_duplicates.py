"""Near-duplicate vectors found by hashing to cells of the E8 lattice.

A random rotation gives each table eight coordinates of its own. E8 packs
eight dimensions more densely than any other lattice, so its cells are
nearly round: close vectors mostly share one, and far ones seldom do. Each vector is at home
in the cell of its nearest lattice point and visits the next nearest ones. Vectors
that meet in a cell, one of them at home, are compared by their cosine.

Equal vectors are compared once, whatever their number. A pair may meet in several
cells; it counts only in the first of them, so pairs are never written out to
remove repeats.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from pitlane.llm.tables import read_table, saved
from pitlane.operators.graph import connected_components

MIN_COSINE = 0.98
TABLES = 4
VISITS = 2
# Cell width over the mean distance of two vectors at MIN_COSINE, in eight coordinates.
CELL_WIDTH = 2.1
# Members of a cell that a task compares at a time; fuller cells are dealt out over pairs of slices.
SLICE = 512


def shortest_points() -> np.ndarray:
    """The 240 lattice points next to the origin."""
    whole = np.zeros((112, 8))
    for row, ((i, j), signs) in zip(whole, product(combinations(range(8), 2), product((1, -1), repeat=2))):
        row[[i, j]] = signs
    halves = np.array([s for s in product((0.5, -0.5), repeat=8) if np.prod(s) > 0])
    return np.concatenate([whole, halves])


def nearest_point(places: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each place (rows of eight coordinates)."""

    def even(x: np.ndarray) -> np.ndarray:
        """The nearest whole numbers with an even sum: the one rounded worst gives way."""
        rounded = np.rint(x)
        rest = x - rounded
        odd = np.flatnonzero(rounded.sum(axis=1) % 2)
        worst = np.abs(rest[odd]).argmax(axis=1)
        rounded[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
        return rounded

    whole, halves = even(places), even(places - 0.5) + 0.5
    near = ((places - whole) ** 2).sum(axis=1) <= ((places - halves) ** 2).sum(axis=1)
    return np.where(near[:, None], whole, halves)


def rotation(size: int, tables: int) -> np.ndarray:
    """For vectors of ``size`` components, eight random orthogonal directions for each table."""
    most = max(size, 8 * tables)
    axes, _ = np.linalg.qr(np.random.default_rng(size).normal(size=(most, most)))
    return axes[:size, :8 * tables]


def cells(vectors: np.ndarray, min_cosine: float, tables: int, visits: int) -> np.ndarray:
    """Numbers of the cells of unit vectors, by vector, table and nearness (home first)."""
    count, size = vectors.shape
    apart = math.sqrt(2 * (1 - min_cosine)) * math.sqrt(8 / max(size, 8 * tables))
    places = vectors @ rotation(size, tables) / (CELL_WIDTH * apart)
    steps = shortest_points()
    factors = np.random.default_rng(8).integers(1, 1 << 62, 8, np.int64) | 1
    numbers = np.empty((count, tables, 1 + visits), np.int64)
    for table in range(tables):
        here = places[:, 8 * table:8 * table + 8]
        home = nearest_point(here)
        # The lattice point next to home that lies most in the direction of the vector is next nearest.
        toward = np.argsort(-((here - home) @ steps.T), axis=1, kind="stable")[:, :visits]
        points = np.concatenate([home[:, None], home[:, None] + steps[toward]], axis=1)
        doubled = np.rint(2 * points).astype(np.int64)
        numbers[:, table] = (doubled * factors).sum(axis=2) * tables + table
    return numbers


def unit_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``vectors`` (of one length) have a direction, and their unit vectors."""
    # Missing components become NaN.
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    with np.errstate(all="ignore"):
        # The largest component goes first, or squares could overflow or vanish.
        values = values / np.abs(values).max(axis=1, keepdims=True)
        values = values / np.sqrt((values * values).sum(axis=1, keepdims=True))
    good = np.isfinite(values).all(axis=1)
    return good, values[good]


def _encode(min_cosine: float, tables: int, visits: int):
    """Adds the cells to each row whose vector has a direction; other rows go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes[sizes > 0]):
                part = batch.take(np.flatnonzero(sizes == size))
                good, vectors = unit_vectors(part.column("vector"))
                numbers = cells(vectors, min_cosine, tables, visits).reshape(len(vectors), -1)
                part = part.filter(pa.array(good))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(numbers), pa.list_(pa.int64()))],
                    [*part.schema.names, "cells"],
                )

    return run


def first_meeting(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The number of the first cell where two vectors meet, from their cells, pair by pair."""
    none = np.iinfo(np.int64).max
    first = np.full(len(one), none)
    for table in reversed(range(one.shape[1])):
        homes = one[:, table, :1], other[:, table, :1]
        met = np.concatenate([
            np.where(homes[0] == other[:, table], homes[0], none),
            np.where(homes[1] == one[:, table], homes[1], none),
        ], axis=1).min(axis=1)
        first = np.where(met != none, met, first)
    return first


def _compare(min_cosine: float, tables: int, visits: int):
    """For each group (slices of one cell): every linked vector, its new links, and one that it is joined to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, alone, members in zip(*(batch.column(name) for name in ("cell", "alone", "members"))):
                members = members.values
                ids, copies, side = (members.field(name).to_numpy() for name in ("vec", "copies", "slice"))
                numbers = members.field("cells").flatten().to_numpy().reshape(len(ids), tables, 1 + visits)
                _, vectors = unit_vectors(members.field("vector"))
                home = (numbers[:, :, 0] == cell.as_py()).any(axis=1)
                linked = vectors @ vectors.T >= min_cosine
                linked &= home[:, None] | home
                np.fill_diagonal(linked, False)
                if not alone.as_py():
                    # Links inside a slice are found where the slice is alone.
                    linked &= side[:, None] != side
                one, other = np.nonzero(linked)
                new = first_meeting(numbers[one], numbers[other]) == cell.as_py()
                links = np.bincount(one[new], copies[other[new]], len(ids)).astype(np.int64)
                joined = _joined(linked)
                some = np.flatnonzero(linked.any(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(ids[joined[some]]), pa.array(links[some])],
                    ["src", "dst", "links"],
                )

    return run


def _joined(linked: np.ndarray) -> np.ndarray:
    """For each member the first one that links lead to."""
    group = np.full(len(linked), -1)
    for first in range(len(linked)):
        front = np.array([first]) if group[first] < 0 else np.zeros(0, np.int64)
        while len(front):
            group[front] = first
            front = np.flatnonzero(linked[front].any(axis=0) & (group < 0))
    return group


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
    tables: int = TABLES,
    visits: int = VISITS,
) -> DataFrame:
    """(``id_col``, n_links, component_id) for each row of ``vectors``.

    Vectors link if they have one label and length, and a cosine of at least ``min_cosine``.
    ``n_links`` counts a row's links and ``component_id`` is the smallest id that links
    lead to. No link is wrong; few are missed, all of them between vectors that barely link (the
    tests measure the share). A row without a label links with none, nor does a
    vector that is null, empty, zero or holds a null or infinite component.
    Repeated rows link with each other.
    """
    label, vector = F.col(label_col), F.col(vector_col)
    digest = F.struct(F.xxhash64(label, vector).alias("a"), F.xxhash64(F.lit(1), vector, label).alias("b"))
    rows = vectors.select(F.col(id_col).alias("id"), digest.alias("digest"))
    distinct = (
        vectors.where(label.isNotNull() & (F.size(vector) > 0))
        .groupBy(label.alias("label"), vector.alias("vector"), digest.alias("digest"))
        .agg(F.min(id_col).alias("first"), F.count("*").alias("copies"))
        .withColumn("vec", F.monotonically_increasing_id())
    )
    schema = StructType([*distinct.schema, StructField("cells", ArrayType(LongType()))])
    coded = saved(distinct.mapInArrow(_encode(min_cosine, tables, visits), schema), "lattice-cells")
    found = saved(_meetings(coded, min_cosine, tables, visits), "vector-links")
    edges = found.where("src != dst").select("src", "dst")
    edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    groups = connected_components(edges.select(F.col("src").alias("id")).distinct(), edges)
    links = found.groupBy(F.col("src").alias("vec")).agg(F.sum("links").alias("links"))
    known = (
        coded.select("vec", "digest", "first", "copies")
        .join(links, "vec", "left")
        .join(groups.withColumnRenamed("id", "vec"), "vec", "left")
        .withColumn("component", F.coalesce("component", "vec"))
    )
    known = saved(known, "vector-groups")
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    known = saved(known.join(smallest, "component"), "vector-groups-named")
    return rows.join(known, "digest", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _meetings(coded: DataFrame, min_cosine: float, tables: int, visits: int) -> DataFrame:
    """(src, dst, links) of all cells in which vectors meet."""
    size = F.size("vector").alias("size")
    keys = ["label", "size", "cell"]
    places = coded.select("*", size, F.posexplode("cells").alias("place", "cell"))
    shared = (
        places.groupBy(*keys)
        .agg(F.count("*").alias("members"), F.min(F.col("place") % (1 + visits)).alias("nearest"))
        .where("members > 1 and nearest = 0")
        .select(*keys, F.ceil(F.col("members") / SLICE).cast("int").alias("slices"))
    )
    own = F.pmod(F.xxhash64("vec"), F.col("slices")).cast("int")
    groups = (
        places.join(saved(shared, "shared-cells"), keys)
        .withColumn("slice", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .groupBy(*keys, F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"))
        .agg(F.collect_list(F.struct("vec", "copies", "slice", "cells", "vector")).alias("members"))
        .select("cell", (F.col("low") == F.col("high")).alias("alone"), "members")
    )
    return groups.mapInArrow(_compare(min_cosine, tables, visits), "src long, dst long, links long")


def near_duplicate_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; one of each group is to be kept."""
    groups = near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
