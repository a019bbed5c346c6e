"""The prefix trie of conversations, and what sharing each prefix saves.

A node is a distinct sequence of first turns. What a subtree holds comes from its
Euler tour, the walk that enters and leaves every node once: arcs are linked to their
successors, the linked list is ranked, and running sums over the ranked arcs give every
subtree's sums as a difference of two places.

Nothing is gathered by conversation or by node. Rows are numbered in sorted order across
all tasks, a node is known by a hash of its prefix, and long lists are cut into strides
whose sums are added up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.sources.store import new_folder

#: Rows over which one task keeps a running sum.
STRIDE = 1 << 14
#: Arcs that are ranked in one task, once all others hang on them.
FEW = 1 << 15
#: Ids that are joined to one text before they are hashed.
CHUNK = 10_000


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(rows: DataFrame, group: str, order: list[Column], path: str) -> DataFrame:
    """``rows`` with their ``place`` in ``group`` (from 1), however many rows that has.

    ``group`` is a column of integers without nulls. The rows are sorted across tasks and
    stored at ``path``. Each task numbers its own; a group that goes on in
    the next task carries its number of rows over.
    """
    names = [*rows.columns, "place"]
    at = names.index(group)

    def number(batches):
        last, n = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            groups, row = batch.column(at).to_numpy(), np.arange(batch.num_rows)
            begins = np.concatenate([[groups[0] != last], groups[1:] != groups[:-1]])
            # Rows before the first beginning go on from the batch before.
            start = np.maximum.accumulate(np.where(begins, row, -n))
            place = row - start + 1
            last, n = groups[-1], int(place[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], names=names)

    schema = T.StructType([*rows.schema.fields, T.StructField("place", T.LongType())])
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).mapInArrow(number, schema)
    ordered = _stored(ordered.withColumn("_part", F.spark_partition_id()), path)
    ends = ordered.groupBy("_part").agg(F.min(group), F.max(group), F.max_by("place", F.struct(group, "place")))
    carried, before, n = [], None, 0
    for part, first, last, rows_of_last in sorted(ends.collect()):  # a row for each task that wrote
        more = n if first == before else 0
        if more:
            carried.append((part, first, more))
        before, n = last, rows_of_last + (more if first == last else 0)
    more = F.broadcast(rows.sparkSession.createDataFrame(carried, f"_part int, {group} long, _more long"))
    return ordered.join(more, ["_part", group], "left") \
        .withColumn("place", F.col("place") + F.coalesce("_more", F.lit(0))).select(*rows.columns, "place")


def list_places(links: DataFrame, folder: str, few: int = FEW) -> DataFrame:
    """The place (from 0) of every ``arc`` in the linked list that ``next`` makes.

    In each round every arc tosses a coin, and one with heads takes in its successor if
    that has tails: about a quarter of the arcs go. The ``few`` that are left are walked,
    and the others take their places from those that took them in.
    """
    left, rounds = _stored(links.select("arc", "next", F.lit(1).cast("long").alias("span")), f"{folder}/round-0"), []
    while left.count() > few:
        def heads(arc: str) -> Column:
            return F.xxhash64(arc, F.lit(len(rounds))).bitwiseAND(F.lit(1)) == 1
        takes = heads("arc") & F.col("next").isNotNull() & ~heads("next")
        takers = left.where(takes).select(F.col("arc").alias("into"), F.col("next").alias("arc"), F.col("span").alias("offset"))
        taken = left.where(~takes).join(takers, "arc", "left").select(
            F.coalesce("into", "arc").alias("arc"), "next", (F.col("span") + F.coalesce("offset", F.lit(0))).alias("span"),
            F.when(F.col("into").isNotNull(), F.col("arc")).alias("gone"), "offset")
        rounds.append(_stored(taken, f"{folder}/round-{len(rounds) + 1}"))
        left = rounds[-1].select("arc", "next", "span")

    def walk(batches):
        after = {arc: (following, span) for rows in batches
                 for arc, following, span in zip(rows["arc"], rows["next"].fillna(-1).astype("int64"), rows["span"])}
        arc, place, found = next(iter(after.keys() - {following for following, _ in after.values()}), -1), 0, []
        while arc in after:
            found.append((arc, place))
            arc, span = after[arc]
            place += span
        yield pd.DataFrame(found, columns=["arc", "place"])

    places = _stored(left.repartition(1).mapInPandas(walk, "arc long, place long"), f"{folder}/places-{len(rounds)}")
    for i, taken in reversed(list(enumerate(rounds))):
        both = F.array(F.struct("arc", "place"), F.struct(F.col("gone").alias("arc"), (F.col("place") + F.col("offset")).alias("place")))
        places = _stored(taken.join(places, "arc").select(F.inline(both)).where("arc is not null"), f"{folder}/places-{i}")
    return places


def _running(rows: DataFrame, group: list[str], place: str, add, columns: list[str], path: str) -> DataFrame:
    """``columns`` replaced by their running ``add`` along ``place``, which counts each group's rows from 0."""
    stride, within = F.floor(F.col(place) / STRIDE), [*group, "_stride"]
    inside = Window.partitionBy(*within).orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_stride", stride)
    rows = _stored(rows.withColumns({c: add(c).over(inside) for c in columns}), path)
    # The last row of a full stride has its sum.
    sums, along = rows.where(F.col(place) % STRIDE == STRIDE - 1), Window.partitionBy(*group).orderBy("_stride")
    before = sums.select(*group, (F.col("_stride") + 1).alias("_stride"), *[add(c).over(along).alias(f"_{c}") for c in columns])
    joined = rows.join(before, within, "left")
    both = {c: F.when(F.col(f"_{c}").isNull(), F.col(c)).otherwise(
        F.col(c).bitwiseXOR(F.col(f"_{c}")) if add is F.bit_xor else F.col(c) + F.col(f"_{c}")) for c in columns}
    return joined.withColumns(both).drop("_stride", *[f"_{c}" for c in columns])


def _digests(members: DataFrame, path: str) -> DataFrame:
    """Of each ``node``, the SHA-256 of its ``conv_id`` in ascending order, comma-joined."""
    chunk = F.floor((F.col("place") - 1) / CHUNK).alias("chunk")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    texts = numbered(members, "node", [F.col("conv_id")], path).groupBy("node", chunk).agg(ids.alias("ids"))

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for n, ids in zip(batch["node"], batch["ids"]):
                if n == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = n, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    return texts.repartition("node").sortWithinPartitions("node", "chunk").mapInPandas(digest, "node long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, few: int = FEW) -> DataFrame:
    """One row for each distinct sequence of first turns that ``turns`` has.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are equal if role and
    text are, null being empty. They are ordered by ``turn``, null first, and ties by
    content. Rows without a ``conv_id`` are left out. ``conversations`` may name
    further ``conv_id``, which have no turns. Without any conversation there is no row.

    Returns ``conv_id`` (the smallest that begins this way), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    ``saved_tokens`` (bytes of text that need no second reading in the subtree) and
    ``ends_sha256`` (of the ids of conversations that end here).
    """
    folder = new_folder(turns.sparkSession, "trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, F.lit(1), role).alias("b"), F.octet_length(text).cast("long").alias("n_bytes"))
    rows = numbered(rows, "conv_id", [F.col("turn"), F.col("a"), F.col("b")], f"{folder}/turns").drop("turn")

    # The hash of a prefix is that of all its turns, each with its place; without the last turn it is the parent's.
    own = rows.withColumns({"own_a": F.xxhash64("place", "a"), "own_b": F.xxhash64("b", "place"), "depth": F.col("place"),
                            "place": F.col("place") - 1}).withColumns({"a": F.col("own_a"), "b": F.col("own_b")})
    steps = _running(own, ["conv_id"], "place", F.bit_xor, ["a", "b"], f"{folder}/prefixes")
    steps = steps.withColumns({"parent_a": F.col("a").bitwiseXOR(F.col("own_a")), "parent_b": F.col("b").bitwiseXOR(F.col("own_b"))})
    lasts = steps.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("last"))
    if conversations is not None:
        lasts = lasts.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null"), True) \
            .groupBy("conv_id").agg(F.max("last").alias("last"))
    none = F.lit(0).cast("long")
    lasts = _stored(lasts.select("conv_id", F.coalesce("last.a", none).alias("a"), F.coalesce("last.b", none).alias("b")), f"{folder}/lasts")

    nodes = steps.groupBy("a", "b").agg(*[F.min(c).alias(c) for c in ("conv_id", "depth", "parent_a", "parent_b", "n_bytes")], F.count("*").alias("n_convs"))
    root = lasts.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0") \
        .withColumns({c: none for c in ("a", "b", "depth", "n_bytes")})
    nodes = nodes.unionByName(root, True).withColumn("all", none)
    # Siblings get consecutive numbers, so the next one needs no search.
    nodes = numbered(nodes, "all", [F.col("parent_a"), F.col("parent_b"), F.col("conv_id")], f"{folder}/nodes").drop("all") \
        .withColumnRenamed("place", "node")
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")) \
        .agg(F.min("node").alias("first_child"), F.count("*").alias("n_children"))
    nodes = _stored(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]), f"{folder}/families")
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                           (F.col("first_child") + F.col("n_children") - 1).alias("last_sibling"))
    nodes = _stored(nodes.join(parents, ["parent_a", "parent_b"], "left"), f"{folder}/linked")

    # Arc 2n enters node n, arc 2n + 1 leaves it.
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    arcs = F.array(
        F.struct(enter.alias("arc"), F.coalesce(F.col("first_child") * 2, leave).alias("next")),
        F.struct(leave.alias("arc"), F.when(F.col("node") < F.col("last_sibling"), enter + 2).otherwise(F.col("parent") * 2 + 1).alias("next")))
    places = list_places(nodes.select(F.inline(arcs)), f"{folder}/tour", few)
    entered = F.col("arc") % 2 == 0
    worth = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                         ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"))
    sums = ["n_leaves", "saved_tokens"]
    tour = places.withColumn("node", F.floor(F.col("arc") / 2)).join(worth, "node") \
        .withColumns({c: F.when(entered, F.col(c)).otherwise(0) for c in sums})
    tour = _running(tour, [], "place", F.sum, sums, f"{folder}/sums")
    # From entering to leaving a node; what it is worth itself comes before it is entered.
    within = tour.groupBy("node").agg(*[F.sum(F.when(entered, -F.col(c)).otherwise(F.col(c))).alias(f"below_{c}") for c in sums])

    ends = _digests(lasts.join(nodes.select("a", "b", "node"), ["a", "b"]).select("node", "conv_id"), f"{folder}/ends")
    return nodes.join(worth, "node").join(within, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *[(F.col(c) + F.col(f"below_{c}")).alias(c) for c in sums],
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
