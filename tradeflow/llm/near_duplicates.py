"""Near-duplicate documents by DartMinHash signatures, banded joining and an exact check.

A document is the weighted set of its runs of five words, each weighing its occurrences.
Darts are thrown at the plane of weight and rank by hashes of the element and the region, so
equal regions of two documents get equal darts. A dart counts if it falls below its element's
weight; the earliest dart of each coordinate is the signature. Two signatures agree in a
coordinate with the probability of the documents' weighted Jaccard similarity.

Texts with the same words are one class from the start. Of the other texts, those that agree
in a whole band meet the smallest one of the band's group, and the runs of words of both
decide. That settles all groups but those whose texts share a passage and little else, and
those of long chains of edited copies.

The texts of such groups are grouped anew, by their rarest runs of words: two texts can only
be similar if they share one of the rarest fifth of either, and what very many texts share is
not among these. While a group has more than one class, texts outside its largest class meet all texts
of the other classes: first a few, as most classes join then, then more, then all that are left.
In the end any two texts of a group have met or are in one class.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.shared import forget, free_name, stored, table
from tradeflow.llm.word_hashes import mixed, sequences, word_hashes

WORDS = 5
SIMILARITY = 0.8
BANDS = 20
ROWS = 5
HUBS = 128
MORE_HUBS = 8
COORDINATES = BANDS * ROWS
PLACES = 1 << 18
BITS = 1 << 25
SKETCH = 16
POISSON = np.cumsum([np.exp(-1) / np.prod(np.arange(1, n + 1)) for n in range(12)])


def darts(keys: np.ndarray, weights: np.ndarray, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Rank and hash of the darts that hit elements at ranks from ``first`` to ``end``.

    Each unit of weight and rank is a region, with one dart on average.
    """
    owner = np.repeat(np.arange(len(keys)), weights)
    unit = np.arange(len(owner)) - np.repeat(np.cumsum(weights) - weights, weights)
    height = end - first
    region = np.repeat(mixed(keys[owner] + mixed(unit.astype(np.uint64) + np.uint64(1))), height)
    rank = np.tile(np.arange(first, end), len(owner))
    region = mixed(region + mixed(rank.astype(np.uint64) + np.uint64(1 << 40)))
    thrown = np.searchsorted(POISSON, (region >> np.uint64(11)) / float(1 << 53))
    region, rank = np.repeat(region, thrown), np.repeat(rank, thrown)
    number = np.arange(len(region)) - np.repeat(np.cumsum(thrown) - thrown, thrown)
    dart = mixed(region + number.astype(np.uint64) + np.uint64(1))
    return rank + (mixed(dart) >> np.uint64(11)) / float(1 << 53), dart


def signature(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The earliest dart of each coordinate; more ranks are searched until none is empty."""
    best_rank, best = np.full(COORDINATES, np.inf), np.zeros(COORDINATES, np.uint64)
    first, end = 0, 1 + int(COORDINATES * (np.log(COORDINATES) + 2) / weights.sum())
    while True:
        rank, dart = darts(keys, weights, first, end)
        order = np.argsort(-rank, kind="stable")
        coordinate = (dart[order] >> np.uint64(20)) % np.uint64(COORDINATES)
        earliest, found = np.full(COORDINATES, np.inf), np.zeros(COORDINATES, np.uint64)
        earliest[coordinate], found[coordinate] = rank[order], dart[order]
        better = earliest < best_rank
        best_rank[better], best[better] = earliest[better], found[better]
        if np.isfinite(best_rank).all():
            return best
        first, end = end, 2 * end


@F.arrow_udf(T.StructType([T.StructField("words", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))]))
def signed(texts: pa.Array) -> pa.Array:
    """A digest of a text's words in order, and the hash of each band of its signature; null without words."""
    digests, bands = [], []
    for text in texts:
        words = word_hashes(text.as_py() or "")[0]
        if not len(words):
            digests.append(None)
            bands.append(None)
            continue
        places = mixed(np.arange(len(words), dtype=np.uint64) + np.uint64(7))
        digests.append(np.array([mixed(words + places).sum(), mixed(words ^ places).sum()]).tobytes())
        made = signature(*np.unique(sequences(words, WORDS), return_counts=True)).reshape(BANDS, ROWS)
        hashed = np.arange(BANDS, dtype=np.uint64)
        for column in made.T:
            hashed = mixed(hashed * np.uint64(3) + column)
        bands.append(hashed.view(np.int64))
    kinds = [pa.binary(), pa.list_(pa.int64())]
    return pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip((digests, bands), kinds, strict=True)], ["words", "bands"])


@F.arrow_udf(T.BinaryType())
def word_runs(texts: pa.Array) -> pa.Array:
    """The runs of five words of each text, hashed and sorted; each further occurrence of a run counts as another one."""
    found = []
    for text in texts:
        keys, times = np.unique(sequences(word_hashes(text.as_py())[0], WORDS), return_counts=True)
        number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        found.append(np.sort(mixed(np.repeat(keys, times) + number.astype(np.uint64))).tobytes())
    return pa.array(found, pa.binary())


@F.arrow_udf(T.ArrayType(T.LongType()))
def sketched(runs: pa.Array) -> pa.Array:
    """A bit for each of a text's :func:`word_runs`; some share one."""
    found = []
    for one in runs:
        bits = np.zeros(64 * SKETCH, np.uint8)
        bits[(np.frombuffer(one.as_buffer(), np.uint64) >> np.uint64(40)) % np.uint64(len(bits))] = 1
        found.append(np.packbits(bits).view(np.int64))
    return pa.array(found, pa.list_(pa.int64()))


def alike(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two texts' :func:`word_runs` reach :data:`SIMILARITY` (weighted Jaccard)."""
    small, large = sorted((one, other), key=len)
    if len(small) < SIMILARITY * len(large):
        return False
    common = np.count_nonzero(large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small)
    return common >= SIMILARITY * (len(one) + len(other) - common)


@F.arrow_udf(T.BooleanType())
def similar(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Whether the texts with these :func:`word_runs` are similar."""
    pairs = zip(ones, others, strict=True)
    return pa.array([alike(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)) for a, b in pairs], pa.bool_())


def rarest_groups(runs: DataFrame) -> DataFrame:
    """A group (``band``) for each run of words that is among the rarest of several texts (``node``).

    ``at`` is the run's place in the text's order of rarity, and ``size`` the text's number of runs.
    A similar text shares at least :data:`SIMILARITY` of a text's runs, so it has one of any
    selection of more than the rest. The order by rarity is the same for all texts; it comes
    from counts of hashed runs, a table of fixed size.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PLACES, np.int64)
        for batch in batches:
            for found in batch.column(0):
                total += np.bincount((np.frombuffer(found.as_buffer(), np.uint64) % np.uint64(PLACES)).astype(np.int64), minlength=PLACES)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": place, "times": total[place]})

    sums = runs.select("runs").mapInArrow(counted, "place long, times long").groupBy("place").agg(F.sum("times").alias("times")).toPandas()
    times = np.zeros(PLACES, np.int64)
    times[sums["place"]] = sums["times"]

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def rarest(column: pa.Array) -> pa.Array:
        found = []
        for one in column:
            keys = np.frombuffer(one.as_buffer(), np.uint64)
            order = np.lexsort((keys, times[(keys % np.uint64(PLACES)).astype(np.int64)]))
            found.append(keys[order[: len(keys) - int(np.ceil(SIMILARITY * len(keys) - 1e-9)) + 1]].view(np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    size = (F.length("runs") / 8).cast("int")
    listed = stored(runs.select("node", size.alias("size"), F.posexplode(rarest("runs")).alias("at", "band")), "rarest")
    several = listed.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1").select("band")
    return listed.join(several, "band")


def probably_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``wanted``, and few others.

    One bit stands for all keys with the same remainder, so the bits fit every executor, and
    most rows that a join with ``wanted`` would drop needn't be shuffled for it.
    """
    place = F.pmod("key", F.lit(BITS))
    bits = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "bucket")
    return marked.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(rows.columns)


def verified(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """The ``pairs`` whose texts, ``node`` and ``hub``, are similar.

    A text's runs take far more room than a pair. So the pairs are complete, and what it took to
    find them is freed, before the runs move, and only those of texts in a pair do.
    """
    pairs, keyed = stored(pairs, "pairs"), runs.withColumn("key", F.xxhash64("node"))

    def paired(name: str) -> DataFrame:
        return probably_in(keyed, pairs.select(F.xxhash64(name).alias("key"))).select(F.col("node").alias(name), "runs")

    joined = pairs.join(paired("node"), "node").join(paired("hub").withColumnRenamed("runs", "hub_runs"), "hub")
    return stored(joined.where(similar("runs", "hub_runs")).select(pairs.columns), "similar")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node that links (node, hub) lead to; only nodes that have links.

    Each round gives every node the smallest label next to it and then that label's own label,
    so the rounds grow with the logarithm of the longest chain.
    """
    both = links.select("node", "hub").union(links.select(F.col("hub").alias("node"), F.col("node").alias("hub")))
    edges = stored(both.distinct(), "links")
    labels = stored(edges.groupBy("node").agg(F.min("hub").alias("hub")).select("node", F.least("node", "hub").alias("label")), "labels")
    while True:
        around = edges.join(labels.toDF("hub", "label"), "hub").groupBy("node").agg(F.min("label").alias("near"))
        nearer = labels.join(around, "node").select("node", F.least("label", "near").alias("near"), F.col("label").alias("old"))
        own = labels.select(F.col("node").alias("near"), F.col("label").alias("next"))
        step = stored(nearer.join(own, "near").select("node", F.least("near", "next").alias("label"), "old"), "labels")
        labels = step.select("node", "label")
        if step.where("label < old").isEmpty():
            return labels


def merged(labels: DataFrame, found: DataFrame) -> DataFrame:
    """``labels`` after the classes ``label`` and ``hub_label`` of each row of ``found`` have joined.

    Only one link between two classes is followed, however many of their texts are similar.
    """
    joined = components(found.select(F.col("label").alias("node"), F.col("hub_label").alias("hub")).distinct())
    renamed = labels.join(joined.toDF("label", "newer"), "label", "left").select("node", F.coalesce("newer", "label").alias("label"))
    return stored(renamed.union(joined).distinct(), "labels")


def undecided(sides: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of groups with more than one class, with their ``label`` and the group's ``largest`` class and ``total``."""
    named = sides.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    sizes = named.groupBy("band", "label").agg(F.count("*").alias("texts"))
    most = F.max(F.struct("texts", "label")).alias("most")
    groups = sizes.groupBy("band").agg(most, F.count("*").alias("classes"), F.sum("texts").alias("total"))
    return stored(named.join(groups.where("classes > 1").select("band", F.col("most.label").alias("largest"), "total"), "band"), "sides")


def next_hubs(left: DataFrame, most: int | None) -> DataFrame:
    """``node`` of up to ``most`` texts outside the largest class of each group; of all such texts, if it is None.

    With a limit, a text only counts in its largest group, so that a text of a large group
    isn't chosen for each small one that it is in as well.
    """
    if most is None:
        return stored(left.where("label != largest").select("node").distinct(), "hubs")
    home = F.max(F.struct("total", "band")).over(Window.partitionBy("node"))
    place = F.row_number().over(Window.partitionBy("band").orderBy("node"))
    outside = left.withColumn("home", home).where("home.band = band and label != largest")
    return stored(outside.withColumn("place", place).where(F.col("place") <= most).select("node"), "hubs")


def promising(left: DataFrame, chosen: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (node, hub) of each chosen text and those of other classes in its groups, if they can be similar.

    Each has the two texts' classes, ``label`` and ``hub_label``.

    Both texts list their runs in the same order, so what they share begins with the first
    group they have in common; at most the shorter rest from there on can be shared. A later
    group of the same pair leaves less, so a group whose rest isn't enough can be passed over.

    Each bit that only one sketch has is a run that the other text lacks, and a similar text
    lacks few.
    """
    left = left.join(sketches, "node")
    names = "node", "label", "at", "size", "sketch"
    hubs = left.join(chosen, "node").select("band", *(F.col(name).alias(f"hub_{name}") for name in names))
    common = F.least(F.col("size") - F.col("at"), F.col("hub_size") - F.col("hub_at"))
    needed = (F.col("size") + F.col("hub_size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6

    def lacking(one: str, other: str) -> Column:
        return reduce(Column.__add__, (F.bit_count(F.col(one)[i].bitwiseAND(F.bitwise_not(F.col(other)[i]))) for i in range(SKETCH)))

    close = (lacking("sketch", "hub_sketch") <= F.col("size") - needed) & (lacking("hub_sketch", "sketch") <= F.col("hub_size") - needed)
    apart = (F.col("group") == F.col("band")) & (F.col("label") != F.col("hub_label"))
    met = left.withColumnRenamed("band", "group").join(hubs, apart & (common >= needed) & close)
    ends = F.struct("node", "label"), F.struct(F.col("hub_node").alias("node"), F.col("hub_label").alias("label"))
    pairs = met.select(F.greatest(*ends).alias("one"), F.least(*ends).alias("other")).distinct()
    return pairs.select("one.node", F.col("other.node").alias("hub"), "one.label", F.col("other.label").alias("hub_label"))


def classes(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """``node`` and ``label`` of the nodes (distinct word sequences) that are similar to another one."""
    nodes = rows.where("node is not null").groupBy("node").agg(F.min_by("bands", "key").alias("bands"), F.min("key").alias("key"))
    nodes = stored(nodes, "nodes")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size"), F.min("node").alias("hub")).where("size > 1")
    open_groups = stored(banded.join(shared.select("band", "hub"), "band"), "bands")

    candidates = nodes.join(open_groups.select("node").distinct(), "node", "left_semi").select("key", "node")
    keyed = probably_in(documents.select(row_key().alias("key"), "text"), candidates)
    runs = stored(keyed.join(candidates, "key").dropDuplicates(["key"]).select("node", word_runs("text").alias("runs")), "runs")
    forget(nodes)

    # First each text meets the smallest hub of its groups, which settles nearly all of them.
    links = verified(open_groups.groupBy("node").agg(F.min("hub").alias("hub")).where("node != hub"), runs)
    labels = components(links)
    left = undecided(open_groups.select("band", "node"), labels)
    if left.isEmpty():
        return labels
    open_runs = stored(runs.join(left.select("node").distinct(), "node"), "open-runs")
    forget(runs)
    sides, sketches = rarest_groups(open_runs), stored(open_runs.select("node", sketched("runs").alias("sketch")), "sketches")
    for most in (HUBS, MORE_HUBS * HUBS, None):
        left = undecided(sides, labels)
        if left.isEmpty():
            break
        chosen = next_hubs(left, most)
        found = verified(promising(left, chosen, sketches), open_runs)
        # These texts have met all others that they could be similar to, so the next round goes on without them.
        sides = left.select(*sides.columns).join(chosen, "node", "left_anti")
        if not found.isEmpty():
            labels = merged(labels, found)
    return labels


def row_key() -> Column:
    """A number for a row of documents; rows equal in doc_id and text share it."""
    return F.xxhash64("doc_id", "text")


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """Per document its ``key`` (see :func:`row_key`), ``doc_id``, ``class_id`` and ``class_key``.

    They name the class by its smallest doc_id, and the row with it that stands for the class.
    A document without words is alone in its class.
    """
    made = documents.select("doc_id", row_key().alias("key"), signed("text").alias("made"))
    rows = stored(made.select("doc_id", "key", F.col("made.words").alias("node"), "made.bands"), "signatures")
    least = F.coalesce(F.min_by("key", "doc_id"), F.min("key")).alias("class_key")
    own = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), least)
    own = own.join(classes(rows, documents), "node", "left").withColumn("label", F.coalesce("label", "node"))
    whole = F.coalesce(F.min_by("class_key", "doc_id"), F.min("class_key")).alias("class_key")
    each = own.groupBy("label").agg(F.min("doc_id").alias("class_id"), whole)
    named = stored(own.select("node", "label").join(each, "label").drop("label"), "classes")
    alone = F.col("node").isNull()
    return rows.join(named, "node", "left").select(
        "key",
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, F.col("key")).otherwise(F.col("class_key")).alias("class_key"),
    )


def one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each class of near copies."""
    key = free_name(documents, "key")
    chosen = duplicate_classes(documents).where("key = class_key").select(F.col("key").alias(key)).distinct()
    return documents.withColumn(key, row_key()).join(chosen, key).dropDuplicates([key]).select(documents.columns)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return duplicate_classes(table(spark, folder, "documents")).select("doc_id", "class_id")
