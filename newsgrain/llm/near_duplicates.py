"""Near-duplicate groups by SetSketch registers.

Each text becomes the set of its five-word shingles, and each set a SetSketch: for
every register the smallest of many exponential draws, kept only as its truncated
logarithm. Sketches of parts merge by taking the larger register, and equal registers
are likely where sets are alike. Texts that agree on a band of registers are
candidates; the joint likelihood of two sketches estimates their similarity and drops
the hopeless ones; the rest are confirmed on their full shingle sets.

Groups stay linear in size. Texts with one shingle set are handled once. In each band
bucket every text first meets only the bucket's first text; what that already joins
needs no more comparison, and only texts of a bucket still in different groups are
compared with each other, in blocks of bounded size. Large buckets come from templates,
whose pages share much but not enough; pages that share none of their rarest shingles
with another group leave them first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrain.llm.words import blocks, split_words
from newsgrain.operators.components import connected_components
from newsgrain.session import ship_package
from newsgrain.sources.tables import bounded_broadcast, load, new_run_folder

SHINGLE = 5
# Texts are linked from this share of common shingles on.
SIMILARITY_PERCENT = 75
# 54 bands of 6 registers miss a pair at the threshold with probability 3e-5.
BANDS, ROWS = 54, 6
REGISTERS = BANDS * ROWS
# Register values are 1 - log(draw) to this base, cut to a whole number from 0 to LIMIT.
BASE, RATE, LIMIT = 1.02, 20.0, 65_534
# A likelihood estimate this far (over four standard errors) under the threshold is final.
MARGIN = 0.1
BLOCK = 256
# A shingle with more than one in HOT of all occurrences is handled apart.
HOT = 1000

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_BAND_CODES = _RANDOM.integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; fewer than five words are one shingle."""
    words = split_words(column, lower=True)
    counts = np.diff(words.first)
    windows = {n: words.windows(n)[0] for n in {SHINGLE, *np.unique(counts[counts < SHINGLE]).tolist()} if n}
    for first, count in zip(words.first.tolist(), counts.tolist(), strict=False):
        length = min(SHINGLE, count)
        yield np.unique(windows[length][first:first + count - length + 1]) if count else np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of one set."""
    least = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 512):
        part = values[start:start + 512, None] * _FACTORS
        part += _SHIFTS
        np.minimum(least, part.min(axis=0), out=least)
    draws = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(draws) / np.log(BASE)), 0, LIMIT).astype(np.uint16)


def merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Likeliest Jaccard similarity of each pair of sketches, given the set sizes.

    A register is larger on one side, on the other, or equal; the similarity that
    makes the three counts likeliest is found by interval search, for all pairs at once.
    """
    above = (left > right).sum(axis=1)
    below = (left < right).sum(axis=1)
    equal = left.shape[1] - above - below
    u = n_left / (n_left + n_right)
    v = 1 - u

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    def likelihood(j: np.ndarray) -> np.ndarray:
        p, q = chance(u - v * j), chance(v - u * j)
        return above * np.log(p) + below * np.log(q) + equal * np.log(np.maximum(1 - p - q, 1e-12))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(24):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        left_better = likelihood(a) > likelihood(b)
        low, high = np.where(left_better, low, a), np.where(left_better, b, high)
    return (low + high) / 2


def sketches(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, registers): set_a and set_b name the shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sizes, names, registers = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                names.append((np.add.reduce(shingles), np.bitwise_xor.reduce(shingles * (shingles >> np.uint64(7)))))
                registers.append(sketch(shingles).tobytes() if len(shingles) else None)
            name = np.array(names, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                "set_a": name[:, 0], "set_b": name[:, 1], "registers": pa.array(registers, pa.binary()),
            })

    schema = "doc_id long, n_shingles long, set_a long, set_b long, registers binary"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def register_matrix(column: pa.Array) -> np.ndarray:
    """One row of registers per sketch."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def bands(sets: DataFrame) -> DataFrame:
    """(band, node, n_shingles): one row for each band of each sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                values = register_matrix(part.column("registers")).reshape(-1, BANDS, ROWS)
                keys = (values.astype(np.uint64) * _BAND_CODES).sum(axis=2, dtype=np.uint64)
                keys = (keys ^ (keys >> np.uint64(29))) * _BAND_CODES[:, 0]
                yield pa.record_batch({
                    "band": keys.ravel().view(np.int64),
                    "node": np.repeat(part.column("node").to_numpy(), BANDS),
                    "n_shingles": np.repeat(part.column("n_shingles").to_numpy(), BANDS),
                })

    return sets.select("node", "n_shingles", "registers").mapInArrow(run, "band long, node long, n_shingles long")


def _sizes_allow(a: str, b: str):
    """Sets whose sizes differ too much cannot reach the threshold."""
    return 100 * F.least(a, b) >= SIMILARITY_PERCENT * F.greatest(a, b)


def _likely(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches leave the threshold within reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                similarity = estimate(
                    register_matrix(part.column("registers_a")), register_matrix(part.column("registers_b")),
                    part.column("n_a").to_numpy(), part.column("n_b").to_numpy(),
                )
                near = pa.array(similarity >= SIMILARITY_PERCENT / 100 - MARGIN)
                yield part.select(["a", "b"]).filter(near)

    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("registers").alias(f"registers_{name}"),
                           F.col("n_shingles").alias(f"n_{name}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def _full_sets(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles): the full shingle sets of the documents named in `nodes`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = [x.view(np.int64) for x in shingle_sets(batch.column("text"))]
            yield pa.record_batch({"node": batch.column("doc_id"), "shingles": pa.array(found, pa.list_(pa.int64()))})

    wanted = bounded_broadcast(nodes.select(F.col("node").alias("doc_id")).distinct().checkpoint())
    return documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(run, "node long, shingles array<long>")


def _confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents that reach the threshold on their full shingle sets."""
    pairs = pairs.checkpoint()
    sets = _full_sets(documents, pairs.select(F.col("a").alias("node")).union(pairs.select("b")))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("shingles_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("shingles_b")), "b")
        .where(100 * common >= SIMILARITY_PERCENT * union)
        .select("a", "b")
    )


def _links_between_groups(members: DataFrame, groups: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (a, b) among texts that share a bucket but not yet a group.

    Buckets that one group fills are done, and of buckets with the same texts one is
    enough. The others are cut into blocks of about BLOCK texts, and every two blocks
    meet in one place, so a bucket of any size is compared whole with bounded memory.
    Only shingle sets travel there; sketches are made again for texts that meet another.
    Pairs are compared where they meet; only links that join two groups are written.
    """
    placed = (
        members.join(groups, "node", "left")
        .select("band", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    )
    open_buckets = _open_buckets(placed).checkpoint()
    large = open_buckets.where("cuts > 1").select("band")
    crowded = placed.join(large, "band").checkpoint()
    if not crowded.isEmpty():
        able = _able_to_link(crowded.select("node", "n_shingles", "component").distinct(), documents)
        rest = placed.join(open_buckets.where("cuts = 1"), "band", "left_semi")
        placed = rest.unionByName(crowded.join(able, "node", "left_semi").select(rest.columns))
        open_buckets = _open_buckets(placed)
    met = placed.join(open_buckets, "band").checkpoint()
    full = _full_sets(documents, met.select("node")).withColumn("n_shingles", F.size("shingles").cast("long"))
    blocked = (
        met.withColumn("own", F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
        .join(full, ["node", "n_shingles"])
        .select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own",
                "node", "component", "n_shingles", "shingles")
    )
    return (
        blocked.withColumn("run", F.xxhash64("band", "low", "high"))
        .repartition("run").sortWithinPartitions("run", "node")
        .mapInArrow(_compare_runs, "a long, b long").distinct()
    )


def _open_buckets(placed: DataFrame) -> DataFrame:
    """(band, cuts): buckets with several groups, and into how many blocks their texts go."""
    return (
        placed.groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"),
            F.bit_xor(F.xxhash64("node")).alias("texts_a"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("texts_b"),
        )
        .where(F.col("low") != F.col("high"))
        .groupBy("size", "texts_a", "texts_b").agg(F.min("band").alias("band"))
        .select("band", F.ceil(F.col("size") / BLOCK).cast("int").alias("cuts"))
    )


def _able_to_link(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """(node): those of the texts (node, n_shingles, component) that another group of them may link to.

    Put every set's shingles in one order, the rarest first. If two sets share 75 of 100
    shingles, one of the first seventh (and one more) of the smaller set is among the
    first quarter (and one more) of the larger. Shingles that only one group has come
    first of all, since they link it to no other. So pages of one template that differ
    in too much never meet, however many they are.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "large-buckets")
    full = _full_sets(documents, texts.select("node")).withColumn("n_shingles", F.size("shingles").cast("long"))
    full.join(texts, ["node", "n_shingles"]).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    full = spark.read.parquet(f"{folder}/texts")

    held = full.select("row", "component", F.explode("shingles").alias("shingle"))
    between = held.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("times"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low != high").select("shingle", "times")
    between.write.parquet(f"{folder}/shared")
    between = spark.read.parquet(f"{folder}/shared")
    # At most HOT shingles can each be one in HOT of all; they are broadcast, so none fills a task.
    often = (between.agg(F.sum("times")).first()[0] or 0) // HOT
    known = held.join(F.broadcast(between.where(F.col("times") > often)), "shingle", "left")
    rare = known.where("times IS NULL").drop("times").join(between.where(F.col("times") <= often), "shingle", "left")
    places = known.where("times IS NOT NULL").unionByName(rare).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle"))).alias("order")
    )
    size = F.size("order")

    def beginning(least_share: float):
        return size - F.ceil(size * least_share).cast("int") + 1

    quarter, seventh = beginning(SIMILARITY_PERCENT / 100), beginning(2 * SIMILARITY_PERCENT / (100 + SIMILARITY_PERCENT) - 1e-12)
    keys = places.select("row", seventh.alias("early"), F.posexplode(F.slice("order", F.lit(1), quarter)).alias("at", "key"))
    keys = keys.where("key.times > 0").select("row", "key.shingle", (F.col("at") < F.col("early")).alias("early"))
    keys = keys.join(full.select("row", "node", "component"), "row")
    shared = keys.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.max("early").alias("early")
    ).where("low != high AND early")
    keys.join(shared.select("shingle"), "shingle").select("node").write.parquet(f"{folder}/able")
    return spark.read.parquet(f"{folder}/able").distinct()


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each run with each other; a run may cross batches."""
    held: pa.Table | None = None
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            table = pa.Table.from_batches([batch.slice(start, BLOCK)])
            table = table if held is None else pa.concat_tables([held, table])
            run = table.column("run").to_numpy()
            done = int(np.searchsorted(run, run[-1]))
            yield _links(table.slice(0, done))
            held = table.slice(done)
    if held is not None:
        yield _links(held)


def _links(table: pa.Table) -> pa.RecordBatch:
    """Confirmed links between the groups in whole runs, none that earlier ones imply."""
    column = {name: table.column(name).to_numpy() for name in ("run", "low", "high", "own", "node", "component", "n_shingles")}
    longest = int(np.unique(column["run"], return_counts=True)[1].max(initial=0))
    shingles = table.column("shingles").combine_chunks()
    joined: dict[int, int] = {}
    links: list[tuple[int, int]] = []

    def group(component: int) -> int:
        while component in joined:
            component = joined[component]
        return component

    pairs = [np.zeros((2, 0), dtype=np.int64)]
    for step in range(1, longest):
        a = np.flatnonzero(column["run"][:-step] == column["run"][step:])
        pairs.append(np.stack([a, a + step]))
    a, b = np.concatenate(pairs, axis=1)
    n_a, n_b = column["n_shingles"][a], column["n_shingles"][b]
    meet = (column["component"][a] != column["component"][b]) & (
        100 * np.minimum(n_a, n_b) >= SIMILARITY_PERCENT * np.maximum(n_a, n_b)
    )
    # Where two blocks meet, each block's own pairs are left to where it meets itself.
    meet &= (column["low"][a] == column["high"][a]) | (column["own"][a] != column["own"][b])
    a, b = a[meet], b[meet]
    registers = np.zeros((len(table), REGISTERS), dtype=np.uint16)
    for row in np.unique(np.concatenate([a, b])).tolist():
        registers[row] = sketch(shingles[row].values.to_numpy().view(np.uint64))
    for start in range(0, len(a), 2000):
        i, j = a[start:start + 2000], b[start:start + 2000]
        similarity = estimate(registers[i], registers[j], column["n_shingles"][i], column["n_shingles"][j])
        near = similarity >= SIMILARITY_PERCENT / 100 - MARGIN
        for x, y in zip(i[near].tolist(), j[near].tolist(), strict=True):
            left, right = group(int(column["component"][x])), group(int(column["component"][y]))
            if left == right:
                continue
            one, two = shingles[x].values.to_numpy(), shingles[y].values.to_numpy()
            common = len(np.intersect1d(one, two, assume_unique=True))
            if 100 * common >= SIMILARITY_PERCENT * (len(one) + len(two) - common):
                joined[max(left, right)] = min(left, right)
                links.append((int(column["node"][x]), int(column["node"][y])))
    found = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.record_batch({"a": found[:, 0], "b": found[:, 1]})


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document row.

    documents: (doc_id, text); other columns are ignored. Two documents are linked
    when their sets of five-word shingles (A-Z in lower case, white space between
    words) share at least 75 of 100 of all their shingles. component_id is the
    smallest doc_id that links reach, the document itself included; kept marks that
    one. A text without words has no shingles and no links. Rows that repeat a
    doc_id count as one document with the links of all its texts, and each row is
    returned. A row without doc_id joins nothing and is kept.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = new_run_folder(spark, "near-duplicates")
    sketches(documents).write.parquet(f"{folder}/sketches")
    rows = spark.read.parquet(f"{folder}/sketches")
    name = ["n_shingles", "set_a", "set_b"]
    copies = rows.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy(*name).agg(F.min("doc_id").alias("node"))
    copies.write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    sets = (
        rows.withColumnRenamed("doc_id", "node").join(copies, [*name, "node"], "left_semi")
        .dropDuplicates(["node", *name])
    )
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    keyed = bands(sets)
    shared = keyed.groupBy("band").agg(
        F.count(F.lit(1)).alias("size"), F.min(F.struct("node", "n_shingles")).alias("first")
    ).where("size > 1").select("band", "first")
    keyed.join(shared, "band").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    met = members.where(F.col("node") != F.col("first.node")).where(_sizes_allow("n_shingles", "first.n_shingles"))
    pairs = met.select(F.col("first.node").alias("a"), F.col("node").alias("b")).distinct()
    links = _confirmed(_likely(pairs, sets), documents).checkpoint()
    more = _links_between_groups(members, connected_components(links), documents)
    placed = rows.select("doc_id", *name).join(copies, name, "left")
    several = placed.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("high")).where("a < high")
    same_id = placed.join(several, "doc_id").select("a", F.col("node").alias("b"))
    groups = connected_components(links.unionByName(more).unionByName(same_id))

    own_set = placed.join(groups, "node", "left")
    reached = F.coalesce("component", "node", "doc_id")
    return own_set.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), reached).alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == reached)).alias("kept"),
    )


def first_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents, all columns unchanged, with one row for each near-duplicate group.

    Rows without doc_id are all kept. Only rows whose doc_id is repeated are shuffled.
    """
    groups = near_duplicate_groups(documents).checkpoint()
    dropped = groups.where(~F.col("kept")).select("doc_id").distinct()
    left = documents.join(bounded_broadcast(dropped), "doc_id", "left_anti")
    repeated = bounded_broadcast(
        groups.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(documents.columns)


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_duplicate_groups(load(spark, data_dir, "documents"))
