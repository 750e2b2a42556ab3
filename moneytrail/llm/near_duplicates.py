"""Near-duplicate documents by DartMinHash.

A document is a weighted set: its runs of five words, each with weight one or,
if asked for, with its number of occurrences.  Every element throws hashed
darts into its region, as wide as its weight.  Each dart has a coordinate and a
rank; the signature keeps the dart of the lowest rank per coordinate.  Only as many darts
are thrown as fill the signature, so its cost does not multiply with the
length of the text, and two signatures agree in a coordinate with a chance
equal to the weighted Jaccard similarity.

Documents with equal signatures are one class from the start, and one of each
goes on.  Bands of the signature put similar documents into common buckets,
where each meets a pivot.  In small buckets that still hold several classes,
all members of different classes meet; large ones get new pivots.  Signatures tell how similar a pair is; where they
leave it open whether it reaches 80 percent, the texts themselves are compared.
Similar pairs are linked, and links join documents into classes.

Pivots only save work: in large buckets that hold several classes even then,
all members of different classes meet, in blocks inside tasks.  Signatures sort
out who may be similar to whom, the texts decide, and only links that join
something leave a task, so their number does not grow with that of the pairs.

Texts of fewer than five words count as one run, texts without words as their
characters; null and empty texts have no copies.  `doc_id` identifies a
document: rows without one are left out, rows that share one get one class.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.graph import connected_components
from moneytrail.llm.words import words_of
from moneytrail.sources.catalog import cut_lineage

#: Words of a run, least similarity of near duplicates.
RUN, SIMILAR = 5, 0.8
#: Coordinates of a signature; bands and their rows: 99.9 % of the pairs at 0.8 share a band.
COORDINATES, BANDS, ROWS = 512, 36, 7
#: How far a signature's estimate can be from the true similarity: four standard deviations at 0.8.
MARGIN = 4 * math.sqrt(SIMILAR * (1 - SIMILAR) / COORDINATES)
#: Different orders in which buckets choose their pivots, and the members of a bucket that all meet.
PIVOTS, SMALL = 5, 4
#: Most members, and bytes of text, in one of the two parts of a group that meet in a task.
PART, PART_BYTES = 4000, 8_000_000

SIGNATURE = "struct<marks: binary, bands: array<bigint>>"
_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


def runs_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of five words, and how often each occurs."""
    words = words_of(text) or [text.encode()]
    numbers = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    size = min(RUN, len(words))
    hashed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        hashed = _mix(hashed * _A + numbers[i : len(numbers) - size + 1 + i])
    return np.unique(hashed, return_counts=True)


def _throw(elements: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Every dart up to rank `limit` that the elements throw, and some beyond: one row of darts and of ranks each."""
    n = math.ceil(limit + 5 * math.sqrt(limit) + 5)
    while True:
        darts = _mix(elements[:, None] + np.arange(1, n + 1, dtype=np.uint64) * _A)
        # Ranks arrive at random, at rate one in every region.
        ranks = np.cumsum(-np.log(_share(darts)), axis=1)
        if ranks[:, -1].min() > limit:
            return darts, ranks
        n *= 2


def _share(hashes: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0, up to 1."""
    return ((hashes >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def dart_signature(elements: np.ndarray, weights: np.ndarray, k: int = COORDINATES) -> np.ndarray:
    """The dart of the lowest rank in each of `k` coordinates, for a set of hashed elements with positive weights."""
    # Each unit of weight is a region of its own; the last may be narrower.
    layers = np.ceil(weights).astype(np.int64)
    number = np.arange(layers.sum()) - np.repeat(np.cumsum(layers) - layers, layers)
    width = np.minimum(1.0, np.repeat(weights, layers) - number)
    regions = _mix(np.repeat(elements, layers) + number.astype(np.uint64) * _B)
    limit = k * (math.log(k) + 4) / weights.sum()
    while True:
        darts, ranks = _throw(regions, limit)
        region, throw = np.nonzero(ranks <= limit)
        marks, ranks = _mix(darts[region, throw] ^ _C), ranks[region, throw]
        if (width < 1).any():
            inside = _share(_mix(marks ^ _A)) <= width[region]
            marks, ranks = marks[inside], ranks[inside]
        places = (marks % np.uint64(k)).astype(np.int64)
        signature, filled = np.zeros(k, np.uint64), np.zeros(k, bool)
        order = np.argsort(-ranks, kind="stable")
        signature[places[order]] = marks[order]
        filled[places] = True
        if filled.all():
            return signature
        limit *= 1.5


def _signed(text: str, counted: bool) -> tuple[bytes, np.ndarray]:
    """One byte of each coordinate, to compare; the hashed bands, to meet."""
    elements, counts = runs_of(text)
    signature = dart_signature(elements, counts.astype(float) if counted else np.ones(len(elements)))
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in signature[: BANDS * ROWS].reshape(BANDS, ROWS).T:
        bands = _mix(bands * _A + row)
    return (signature >> np.uint64(56)).astype(np.uint8).tobytes(), bands.astype(np.int64)


def _agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated similarity of pairs of signatures; one byte in 256 agrees by chance."""
    a, b = (np.frombuffer(b"".join(side), np.uint8).reshape(len(side), -1) for side in (left, right))
    return pd.Series(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256))


def _similarity(left: str, right: str, counted: bool) -> float:
    """Weighted Jaccard similarity of two texts."""
    (a, n), (b, m) = runs_of(left), runs_of(right)
    if not counted:
        n, m = np.ones(len(a)), np.ones(len(b))
    _, at, other = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.minimum(n[at], m[other]).sum()
    return float(shared / (n.sum() + m.sum() - shared))


def _pivot(turn: int) -> Column:
    """A bucket's first member in a random order of ids; the order depends on the band and the turn."""
    mask = F.xxhash64(F.pmod("band", F.lit(PIVOTS)), F.lit(turn))
    return F.min(F.col("id").bitwiseXOR(mask)).bitwiseXOR(F.first(mask)).alias("pivot")


def _with_classes(members: DataFrame, links: DataFrame) -> DataFrame:
    """Bucket members with `class`, the root of what `links` tie them to."""
    roots = connected_components(links)
    return members.join(roots, "id", "left").withColumn("class", F.coalesce("root", "id")).drop("root")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of members of common buckets whose classes differ: all in small buckets, those with a new pivot in others."""
    small = members.where(F.col("size") <= SMALL).select("band", "id", "class")
    pairs = small.toDF("band", "a", "class_a").join(small.toDF("band", "b", "class_b"), "band").where("a < b and class_a != class_b")
    large = members.where(F.col("size") > SMALL)
    pivots = large.groupBy("band").agg(_pivot(1), F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    met = large.join(pivots, "band").select(F.col("id").alias("a"), F.col("pivot").alias("b")).where("a != b")
    return pairs.select("a", "b").union(met).distinct()


def _joining(classes: np.ndarray, similar_to: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Similar pairs of places, enough to join all that similar pairs connect; those of one class are joined already.

    similar_to: which of the other places are similar to a place.
    """
    rest, links = np.arange(len(classes)), []
    while len(rest):
        joined = classes[rest] == classes[rest[0]]
        reached, rest = rest[joined].tolist(), rest[~joined]
        # Whoever is reached meets all that are not; nobody needs to be reached twice.
        while reached and len(rest):
            at = reached.pop()
            found = rest[similar_to(at, rest)]
            if len(found):
                links += [(at, other) for other in found.tolist()]
                joined = np.isin(classes[rest], classes[found])
                reached += rest[joined].tolist()
                rest = rest[~joined]
    return links


def _link_rows(ids: pd.Series, links: list[tuple[int, int]]) -> pd.DataFrame:
    places = np.array(links, np.int64).reshape(-1, 2)
    return pd.DataFrame(ids.to_numpy()[places], columns=["a", "b"])


def _maybe_similar(block: pd.DataFrame, similar: float) -> pd.DataFrame:
    """Links between all members of a block that, by their signatures, may be similar to one of another class."""
    marks, classes = np.frombuffer(b"".join(block["marks"]), np.uint8).reshape(len(block), -1), block["class"].to_numpy()
    least = ((similar - MARGIN) * (1 - 1 / 256) + 1 / 256) * marks.shape[1]

    def similar_to(at: int, others: np.ndarray) -> np.ndarray:
        return (np.count_nonzero(marks[others] == marks[at], axis=1) >= least) & (classes[others] != classes[at])

    return _link_rows(block["id"], _joining(np.arange(len(block)), similar_to))


def _surely_similar(block: pd.DataFrame, similar: float, counted: bool) -> pd.DataFrame:
    """Links between the classes of a block, by the runs of words themselves."""
    runs, counts = zip(*map(runs_of, block["text"]), strict=True)
    sizes = np.array([len(r) for r in runs])
    known, numbers = np.unique(np.concatenate(runs), return_inverse=True)
    numbers = np.split(numbers, np.cumsum(sizes)[:-1])
    weights = [c.astype(float) if counted else np.ones(len(c)) for c in counts]
    total, own = np.array([w.sum() for w in weights]), np.zeros(len(known))

    def similar_to(at: int, others: np.ndarray) -> np.ndarray:
        own[numbers[at]] = weights[at]
        common = np.minimum(own[np.concatenate([numbers[i] for i in others])], np.concatenate([weights[i] for i in others]))
        own[numbers[at]] = 0
        shared = np.add.reduceat(common, np.cumsum(sizes[others]) - sizes[others])
        return shared / (total[at] + total[others] - shared) >= similar

    return _link_rows(block["id"], _joining(block["class"].to_numpy(), similar_to))


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Deal out groups of `parts` parts so that every two members of a group meet in a block (`group`, low, high) of two parts."""
    dealt = members.withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = dealt.where("part != other or parts = 1")
    return dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("part", "other", "parts").repartition(group, "low", "high")


def _remaining_links(members: DataFrame, marks: DataFrame, texts: DataFrame, similar: float, counted: bool) -> DataFrame | None:
    """Links (a, b) between classes that still share a large bucket; None if no classes do.

    members: band, size, id and class of bucket members.
    """
    large = members.where(F.col("size") > SMALL)
    several = large.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least != most").select("band")
    large = cut_lineage(large.join(several, "band").select("band", "id", "class", F.ceil(F.col("size") / PART).alias("parts")))
    if large.isEmpty():
        return None
    blocks = _in_blocks(large, "band").join(marks, "id")
    maybe = blocks.groupBy("band", "low", "high").applyInPandas(lambda block: _maybe_similar(block, similar), "a long, b long")
    roots = connected_components(cut_lineage(maybe.distinct()))
    groups = roots.union(roots.select(F.col("root").alias("id"), "root").distinct()).join(large.select("id", "class").distinct(), "id")
    read = cut_lineage(groups.join(texts, "id"))
    parts = F.ceil(F.greatest(F.count("*") / PART, F.sum(F.octet_length("text")) / PART_BYTES)).alias("parts")
    blocks = _in_blocks(read.join(read.groupBy("root").agg(parts), "root"), "root")
    return cut_lineage(blocks.groupBy("root", "low", "high").applyInPandas(lambda block: _surely_similar(block, similar, counted), "a long, b long"))


def classify_copies(docs: DataFrame, similar: float = SIMILAR, counted: bool = False) -> DataFrame:
    """`doc_id` and `class_id`, the smallest id among its near duplicates, for every document that has a text.

    counted: weigh runs of words by their number of occurrences.
    """

    @F.pandas_udf(SIGNATURE)
    def signed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_signed(t, counted) for t in texts], columns=["marks", "bands"])

    @F.pandas_udf("double")
    def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_similarity(a, b, counted) for a, b in zip(left, right, strict=True)], dtype=float)

    # Declared so, the filter by agreement does not make Spark compare twice.
    agreement: Callable[..., Column] = F.pandas_udf(_agreement, "double").asNondeterministic()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null and text != ''")
    signatures = cut_lineage(texts.select("id", signed("text").alias("s")).select("id", "s.*"))
    # Equal signatures meet by two hashes: one document goes on for all.
    same = signatures.select("id", F.xxhash64("marks", "bands").alias("whole"), F.col("bands")[0].alias("part"))
    copies = cut_lineage(same.join(same.groupBy("whole", "part").agg(F.min("id").alias("first")), ["whole", "part"]).select("id", "first"))
    firsts = signatures.join(copies.where("id = first").select("id").distinct(), "id", "left_semi")

    banded = firsts.select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(_pivot(0), F.count("*").alias("size")).where("size > 1")
    members = cut_lineage(banded.join(buckets, "band"))
    marks = cut_lineage(signatures.select("id", "marks").join(members.select("id").distinct(), "id", "left_semi"))

    def compare(pairs: DataFrame) -> DataFrame:
        compared = pairs.join(marks.toDF("a", "left"), "a").join(marks.toDF("b", "right"), "b")
        return cut_lineage(compared.select("a", "b", agreement("left", "right").alias("near")).where(F.col("near") >= similar - MARGIN))

    near = compare(members.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct())
    members, sure = members.drop("pivot"), F.col("near") >= similar + MARGIN
    near = near.union(compare(_candidates(_with_classes(members, near.where(sure)))))

    # Pairs that the signatures leave open and no other links decide.
    classes = connected_components(near.where(sure))
    undecided = near.where(~sure).select("a", "b").distinct().join(classes.toDF("a", "root_a"), "a", "left").join(classes.toDF("b", "root_b"), "b", "left")
    undecided = cut_lineage(undecided.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"))
    needed = cut_lineage(texts.join(undecided.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi"))
    read = undecided.join(needed.toDF("a", "left"), "a").join(needed.toDF("b", "right"), "b")
    links = near.where(sure).select("a", "b").union(read.where(similarity("left", "right") >= similar).select("a", "b"))
    roots = connected_components(links)
    more = _remaining_links(members.join(roots, "id", "left").withColumn("class", F.coalesce("root", "id")), marks, texts, similar, counted)
    if more is not None:
        roots = connected_components(roots.toDF("a", "b").union(more))
    joined = copies.join(roots.toDF("first", "root"), "first", "left")
    return joined.groupBy(F.col("id").alias("doc_id")).agg(F.min(F.coalesce("root", "first")).alias("class_id"))


def _with_keys(docs: DataFrame) -> DataFrame:
    """Add `_key`, unique for each document: its id or, if that is missing or repeated, a hash beyond usual ids.

    Rows with equal id and text are one document; without an id, those without a text stay apart.
    """
    shared = cut_lineage(docs.groupBy(F.col("doc_id").alias("_shared")).count().where("count > 1 or _shared is null").drop("count"))
    if shared.isEmpty():
        return docs.withColumn("_key", F.col("doc_id").cast("long"))
    marked = docs.join(shared.where("_shared is not null"), F.col("doc_id") == F.col("_shared"), "left")
    odd = F.col("_shared").isNotNull() | (F.col("doc_id").isNull() & (F.coalesce("text", F.lit("")) != ""))
    hashed = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    once = marked.where(odd).dropDuplicates(["doc_id", "text"]).withColumn("_key", hashed)
    return marked.where(~odd).withColumn("_key", F.col("doc_id").cast("long")).union(once).drop("_shared")


def keep_one_of_each(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Documents without their near duplicates: the one with the smallest id of each class stays, texts without copies too.

    Rows without an id are compared as well, and rows loaded twice stay once.
    """
    keyed = _with_keys(docs)
    classes = classify_copies(keyed.select(F.col("_key").alias("doc_id"), "text"), similar)
    others = classes.where("doc_id != class_id").select(F.col("doc_id").alias("_copy"))
    return keyed.join(others, F.col("_key") == F.col("_copy"), "left_anti").select(*docs.columns)
