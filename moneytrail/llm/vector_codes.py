"""Product codes for vectors, learned with metric trees.

A vector is cut into equal consecutive parts, and each part is replaced by the
number of its nearest entry in that position's codebook.  Codebooks are
learned by rounds of assigning all parts and averaging them, on integers, so
results do not depend on how the rows are dealt.

Every block of vectors gets one tree of balls per part position, built middle
out: anchors take the points nearest to them from each other, the anchors'
balls are merged pairwise up to one root, and large anchors are divided again.
A ball keeps the sum and number of its points.  It inherits its parent's list
of candidate entries and strikes those that another entry beats for all of its
points; once a single entry is left, that entry takes the whole ball by its
cached sums.  Trees are stored once in the shared folder and read in each round.

Vectors that are null, empty or hold null or non-finite components take no
part, nor do those whose length differs from that of the first start vector or
is no multiple of the number of parts, or whose components reach 131,072.
Repeated rows and ids count as rows of their own.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from moneytrail.sources.catalog import store_rows

#: Steps per unit to which components are rounded down.
SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Vectors that share their trees, and points that a ball needs to be divided.
BLOCK, LEAF = 8192, 128
LARGEST = 131_072


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each anchor: about as many anchors as each has points, every point with its nearest."""
    owner, n_anchors = np.zeros(len(points), dtype=np.int64), 1
    places = [points[0]]
    far = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while n_anchors < np.sqrt(len(points)) and far.max() > 0:
        # The next anchor is the point farthest from its own; it cannot win points nearer to theirs than half way.
        new = points[far.argmax()]
        half = np.sqrt(((np.array(places) - new) ** 2).sum(axis=1)) / 2
        contested = np.flatnonzero(far > half[owner])
        near = np.sqrt(((points[contested] - new) ** 2).sum(axis=1))
        won = near < far[contested]
        far[contested[won]], owner[contested[won]] = near[won], n_anchors
        places.append(new)
        n_anchors += 1
    return [rows for n in range(n_anchors) if len(rows := np.flatnonzero(owner == n))]


def _divide(points: np.ndarray, rows: np.ndarray) -> tuple:
    """Nested balls (rows, None, None) or (None, left, right) over the given rows."""
    groups = _anchors(points[rows]) if len(rows) > LEAF else []
    if len(groups) < 2:
        return rows, None, None
    balls = [_divide(points, rows[own]) for own in groups]
    centres = np.array([points[rows[own]].mean(axis=0) for own in groups])
    radii = np.array([np.sqrt(((points[rows[own]] - c) ** 2).sum(axis=1)).max() for own, c in zip(groups, centres, strict=True)])
    sizes = np.array([len(own) for own in groups], dtype=float)

    def joint(i: int) -> np.ndarray:
        """Radius of the ball around ball `i` and each other one."""
        apart = np.sqrt(((centres - centres[i]) ** 2).sum(axis=1))
        wide = np.maximum((apart + radii + radii[i]) / 2, np.maximum(radii, radii[i]))
        wide[i] = np.inf
        return np.where(sizes > 0, wide, np.inf)

    pairs = np.array([joint(i) for i in range(len(balls))])
    for _ in range(len(balls) - 1):
        i, j = np.unravel_index(pairs.argmin(), pairs.shape)
        balls[i], radii[i] = (None, balls[i], balls[j]), pairs[i, j]
        centres[i] = (centres[i] * sizes[i] + centres[j] * sizes[j]) / (sizes[i] + sizes[j])
        sizes[i], sizes[j] = sizes[i] + sizes[j], 0
        pairs[j, :] = pairs[:, j] = np.inf
        pairs[i, :] = pairs[:, i] = joint(i)
        last = balls[i]
    return last


class BallTree:
    """Nested balls over one part position of a block.

    `balls` lists them with parents first: first point, place behind the last
    point, left and right ball (0 in a leaf).  Points are stored in that order.
    """

    FIELDS = ["points", "order", "balls", "centres", "radii", "sums"]

    def __init__(self, **fields: np.ndarray):
        self.__dict__.update(fields)

    @classmethod
    def grow(cls, points: np.ndarray) -> BallTree:
        balls, order, n_placed = [], [], 0
        waiting = [(_divide(points.astype(np.float64), np.arange(len(points))), None)]
        while waiting:
            (rows, left, right), parent = waiting.pop()
            if parent is not None:
                balls[parent][3 if balls[parent][2] else 2] = len(balls)
            balls.append([n_placed, 0, 0, 0])
            if left is None:
                order.append(rows)
                n_placed += len(rows)
            else:
                waiting += [(right, len(balls) - 1), (left, len(balls) - 1)]
            balls[-1][1] = n_placed
        for ball in reversed(balls):
            ball[1] = balls[ball[3]][1] if ball[3] else ball[1]
        placed = np.concatenate(order)
        points = points[placed]
        sums = np.array([points[a:b].sum(axis=0) for a, b, _, _ in balls])
        centres = sums / np.array([b - a for a, b, _, _ in balls])[:, None]
        radii = np.sqrt([((points[a:b] - c) ** 2).sum(axis=1).max() for (a, b, _, _), c in zip(balls, centres, strict=True)])
        return cls(points=points, order=placed, balls=np.array(balls), centres=centres, radii=radii, sums=sums)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry of every stored point (the lower number in a tie), and count and sum of each entry's points."""
        # Squares of these integers are exact in double precision unless components are very large.
        largest = max(np.abs(self.points).max(), np.abs(entries).max(), 1)
        exact = np.float64 if 4 * entries.shape[1] * float(largest) ** 2 < 2**53 else np.longdouble
        points, wanted = self.points.astype(exact), entries.astype(exact)
        lengths, places = (wanted**2).sum(axis=1), entries.astype(np.float64)
        codes = np.empty(len(points), dtype=np.int64)
        counts, sums = np.zeros(len(entries), dtype=np.int64), np.zeros(entries.shape, dtype=np.int64)
        single = np.ones(len(points), dtype=bool)
        waiting = [(0, np.sort(np.unique(entries, axis=0, return_index=True)[1]))]
        while waiting:
            ball, candidates = waiting.pop()
            start, stop, left, right = self.balls[ball]
            away = ((places[candidates] - self.centres[ball]) ** 2).sum(axis=1)
            best = away.argmin()
            reach = 2 * self.radii[ball] * np.sqrt(((places[candidates] - places[candidates[best]]) ** 2).sum(axis=1))
            candidates = candidates[away - away[best] <= reach + 1e-6 + 1e-9 * away]
            if len(candidates) == 1:
                codes[start:stop], single[start:stop] = candidates[0], False
                counts[candidates[0]] += stop - start
                sums[candidates[0]] += self.sums[ball]
            elif left:
                waiting += [(left, candidates), (right, candidates)]
            else:
                codes[start:stop] = candidates[(lengths[candidates] - 2 * points[start:stop] @ wanted[candidates].T).argmin(axis=1)]
        counts += np.bincount(codes[single], minlength=len(entries))
        np.add.at(sums, codes[single], self.points[single])
        return codes, counts, sums


def _pack(trees: list[BallTree]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **{f"{name}{n}": getattr(tree, name) for n, tree in enumerate(trees) for name in BallTree.FIELDS})
    return out.getvalue()


def _unpack(stored: bytes) -> list[BallTree]:
    with np.load(io.BytesIO(stored)) as fields:
        return [BallTree(**{name: fields[f"{name}{n}"] for name in BallTree.FIELDS}) for n in range(PARTS)]


def _grow_blocks(schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its rows' other columns as lists, and its trees."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            block = batch.slice(at, BLOCK)
            points = np.stack(block.column("vector").to_numpy(zero_copy_only=False))
            trees = pa.array([_pack([BallTree.grow(part) for part in np.split(points, PARTS, axis=1)])], pa.binary())
            kept = [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), pa.concat_arrays([c])) for c in block.columns[:-1]]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip([*kept, trees], schema, strict=True)], schema=schema)


def _sum_parts(codebooks: list[np.ndarray], schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and sum of the parts nearest to each entry, over all blocks of a task."""
    counts, sums = [np.zeros(len(c), dtype=np.int64) for c in codebooks], [np.zeros_like(c) for c in codebooks]
    for batch in batches:
        for stored in batch.column("trees"):
            for n, tree in enumerate(_unpack(stored.as_py())):
                _, count, total = tree.assign(codebooks[n])
                counts[n] += count
                sums[n] += total
    rows = [(n, entry, count, sums[n][entry].tolist()) for n, own in enumerate(counts) for entry, count in enumerate(own.tolist()) if count]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def _encode_blocks(codebooks: list[np.ndarray], schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            trees = _unpack(batch.column("trees")[row].as_py())
            codes = np.empty((len(trees[0].points), PARTS), dtype=np.uint8)
            errors = np.zeros(len(codes), dtype=np.int64)
            for n, tree in enumerate(trees):
                own = tree.assign(codebooks[n])[0]
                codes[tree.order, n] = own
                errors[tree.order] += ((tree.points - codebooks[n][own]) ** 2).sum(axis=1)
            kept = [column[row].values for column in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)], schema=schema)


def _usable(vector: Column) -> Column:
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return F.coalesce(sound & (F.size(vector) > 0) & (F.size(vector) % PARTS == 0), F.lit(False))


def learn_codes(vectors: DataFrame, order_by: str) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable rows of `vectors`, and the codebooks behind them.

    The codebooks start from the `ENTRIES` first vectors by `order_by` (null
    last); fewer vectors give smaller codebooks.  The codes come with all columns but
    `vector`, and with `code` (two hexadecimal digits a part) and `error` (the
    squared distance between the scaled vector and its entries), which replace
    columns of these names.  Without usable vectors, both results are empty.
    """
    spark = vectors.sparkSession
    others = [f for f in vectors.schema if f.name not in {"vector", "code", "error"}]
    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE))
    usable = vectors.where(_usable(F.col("vector"))).select(*(f.name for f in others), scaled.alias("vector"))
    ordered = usable.orderBy(F.col(order_by).asc_nulls_last(), "vector")
    first = ordered.select(F.size("vector")).first()
    coded = StructType([*others, StructField("code", StringType()), StructField("error", LongType())])
    if first is None:
        return spark.createDataFrame([], coded), []
    starts = np.array([r[0] for r in ordered.where(F.size("vector") == first[0]).select("vector").limit(ENTRIES).collect()], dtype=np.int64)
    codebooks = np.split(starts, PARTS, axis=1)

    blocks = StructType([*(StructField(f"kept{i}", ArrayType(f.dataType)) for i, f in enumerate(others)), StructField("trees", BinaryType())])
    trees = store_rows(usable.where(F.size("vector") == first[0]).mapInArrow(partial(_grow_blocks, to_arrow_schema(blocks)), blocks))
    totals = StructType.fromDDL("part int, entry int, n long, sums array<long>")
    for _ in range(ROUNDS):
        parts = trees.select("trees").mapInArrow(partial(_sum_parts, codebooks, to_arrow_schema(totals)), totals)
        width = codebooks[0].shape[1]
        sums = F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(width)))
        codebooks = [c.copy() for c in codebooks]
        for part, entry, n, total in parts.groupBy("part", "entry").agg(F.sum("n"), sums).collect():
            codebooks[part][entry] = np.array(total, dtype=np.int64) // n
    return trees.mapInArrow(partial(_encode_blocks, codebooks, to_arrow_schema(coded)), coded), codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()
