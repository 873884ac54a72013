"""Similarity join on sets of word n-grams, and the near-duplicate classes it links.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. No link between different texts is lost, and no
list of all pairs is ever made:

1. Shingles are sent to owners by hash range in packed messages. Owners keep the
   shingles of two or more different sets. As linked documents share most of
   their shingles, documents with few shared ones are done. With many owners,
   messages go to wide ranges first and are combined before they are split
   further, so that their number grows with the text and not with its square.
2. Under any global order of the shingles, two linked sets have one of their
   first few shingles in common. Candidates must pass this filter under several
   orders: first from rare to frequent, then by hashes. Sets joined by common
   first shingles form blocks; each further order splits the blocks of the last.
3. Inside a block similarities are counted exactly. Once a set is known to be in
   the block's largest class, only its similarities to sets outside matter, so
   most are never computed. A block too large for one task is split into parts,
   each compared within itself and with a few sets that all parts receive. Only
   sets outside the block's largest class then meet the other parts.

Equal sets are one node throughout, so exact copies cost nothing.

Cases: a text of fewer than five words is one shingle. A text without words is
linked with nothing. Rows with the same id and text are in one class; a row
without an id belongs to its class but never names it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.shingles import shingle_sets
from sightline.llm.tables import read_table, slices, store, total_bytes
from sightline.operators.components import lowest_labels
from sightline.sources.workspace import broadcast_if_small

#: Token hashes have 48 bits; the rank class of a token's frequency stands above them.
_TOKEN_BITS = np.uint64(48)
_TOKEN = np.uint64((1 << 48) - 1)
#: Sets of a large block that each of its parts receives, to join the parts' classes.
_PIVOTS = 8


def _pack(values: np.ndarray) -> tuple[int, bytes]:
    """Sorted integers as the lowest bytes of their gaps."""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(1, -(-int(gaps.max(initial=0)).bit_length() // 8))
    return width, gaps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(width: int, packed: bytes) -> np.ndarray:
    short = np.frombuffer(packed, np.uint8).reshape(-1, width)
    gaps = np.zeros((len(short), 8), np.uint8)
    gaps[:, :width] = short
    return np.cumsum(gaps.view("<u8").ravel(), dtype=np.uint64)


def _node(tokens: np.ndarray) -> int:
    """Signed 64-bit id of a set."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def set_nodes(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """(doc_id, n_shingles, node) for every row; a text without words has no node."""
    kind = docs.schema[id_col].dataType.simpleString()

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            nodes = [_node(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(nodes, pa.int64())],
                names=["doc_id", "n_shingles", "node"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(name, f"doc_id {kind}, n_shingles long, node long")


def _range_start(owner: int, owners: int) -> int:
    return (owner << 48) // owners


_MESSAGE = pa.schema(
    {"owner": pa.int64(), "width": pa.int32(), "tokens": pa.binary(), "places": pa.binary(), "nodes": pa.binary(), "sizes": pa.binary()}
)


def _messages(tokens: np.ndarray, places: np.ndarray, keys: np.ndarray, lengths: np.ndarray, addressed: range, owners: int) -> list[tuple]:
    """One message to each of the ``addressed`` owners with tokens in its range; ``tokens`` are sorted."""
    starts = np.array([_range_start(k, owners) for k in addressed[1:]], np.uint64)
    cuts = [0, *np.searchsorted(tokens, starts), len(tokens)]
    rows = []
    for owner, a, b in zip(addressed, cuts, cuts[1:]):
        if a < b:
            named, local = np.unique(places[a:b], return_inverse=True)
            small = np.uint16 if len(named) <= 1 << 16 else np.uint32
            packed = _pack(tokens[a:b] - np.uint64(_range_start(owner, owners)))
            rows.append((owner, *packed, local.astype(small).tobytes(), keys[named].tobytes(), lengths[named].tobytes()))
    return rows


def packed_shingles(docs: DataFrame, owners: int, text_col: str, size: int) -> DataFrame:
    """Messages to owners: the shingles of many sets within the owner's range, with their nodes."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own = {_node(s): s for s in shingle_sets(batch.column("text"), size) if len(s)}
            if not own:
                continue
            keys = np.array(list(own), np.int64)
            lengths = np.array([len(s) for s in own.values()])
            tokens = np.concatenate(list(own.values()))
            order = np.argsort(tokens, kind="stable")
            tokens, places = tokens[order], np.repeat(np.arange(len(own)), lengths)[order]
            rows = _messages(tokens, places, keys, lengths, range(owners), owners)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _MESSAGE.types)], schema=_MESSAGE)

    return docs.select(F.col(text_col).alias("text")).mapInArrow(
        send, "owner long, width int, tokens binary, places binary, nodes binary, sizes binary"
    )


def _split_messages(owners: int, fan: int):
    """Messages to one of ``owners`` ranges, combined and split for ``fan`` times as many."""

    def split(key: tuple, table: pa.Table) -> pa.Table:
        owner, part = (k.as_py() for k in key)
        token, node, size = _received(table, np.uint64(_range_start(owner, owners)))
        keys, first, places = np.unique(node, return_index=True, return_inverse=True)
        order = np.lexsort((places, token))
        token, places = token[order], places[order]
        once = np.append(True, (token[1:] != token[:-1]) | (places[1:] != places[:-1]))  # copies are sent on as one
        addressed = range(owner * fan, (owner + 1) * fan)
        rows = _messages(token[once], places[once], keys, size[first], addressed, owners * fan)
        found = pa.table([pa.array(c, t) for c, t in zip(zip(*rows), _MESSAGE.types)], schema=_MESSAGE)
        return found.append_column("origin", pa.array([part] * len(rows), pa.int64()))

    return split


def _split_answers(owners: int, fan: int):
    """Answers to one of ``owners`` buckets of nodes, combined and split for ``fan`` times as many."""

    def split(key: tuple, table: pa.Table) -> pa.Table:
        found = _answers(*_joined(table), owners * fan)
        return found.append_column("origin", pa.array([key[1].as_py()] * found.num_rows, pa.int64()))

    return split


def _passed_on(rows: DataFrame, split, fan: int, owners: int) -> DataFrame:
    """``rows`` to ``fan`` wide ranges, passed on until they are addressed to ``owners``.

    ``origin`` tells apart the rows that one range receives. It deals them into
    groups as large as what one owner receives in the end.
    """
    reached = fan
    while reached < owners:
        part = F.pmod(F.xxhash64("origin"), F.lit(owners // reached))
        grouped = rows.withColumn("part", part).groupBy("owner", "part")
        rows = grouped.applyInArrow(split(reached, fan), rows.schema)
        reached *= fan
    return rows


def _shared_tokens(owners: int, buckets: int):
    """Of one owner's range: the tokens of two or more nodes, ranked by frequency, packed per bucket of nodes."""

    def answer(table: pa.Table) -> pa.Table:
        owner = table["owner"][0].as_py()
        found = _answers(*_shared_in_range(table, np.uint64(_range_start(owner, owners))), buckets)
        return found.append_column("origin", pa.array([owner] * found.num_rows, pa.int64()))

    return answer


def _answers(ranked: np.ndarray, node: np.ndarray, size: np.ndarray, buckets: int) -> pa.Table:
    bucket = node % buckets
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    pieces = [np.split(x[order], starts[1:]) if len(starts) else [] for x in (ranked, node, size)]
    packed = [pa.array([p.tobytes() for p in column], pa.binary()) for column in pieces]
    return pa.table({"owner": found, "ranked": packed[0], "nodes": packed[1], "sizes": packed[2]})


def _joined(table: pa.Table) -> list[np.ndarray]:
    """The tokens, nodes and sizes of packed answers."""
    kinds = {"ranked": np.uint64, "nodes": np.int64, "sizes": np.int64}
    return [np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist()]) for name, kind in kinds.items()]


def _received(table: pa.Table, start: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of packed messages to a range from ``start`` on, each with its node and the node's size."""
    tokens, nodes, sizes = [], [], []
    for width, packed, places, keys, lengths in zip(
        *(table[c].to_pylist() for c in ("width", "tokens", "places", "nodes", "sizes"))
    ):
        found, keys = _unpack(width, packed) + start, np.frombuffer(keys, np.int64)
        local = np.frombuffer(places, np.uint16 if 2 * len(found) == len(places) else np.uint32)
        tokens.append(found)
        nodes.append(keys[local])
        sizes.append(np.frombuffer(lengths, np.int64)[local])
    return np.concatenate(tokens), np.concatenate(nodes), np.concatenate(sizes)


def _shared_in_range(table: pa.Table, start: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    token, node, size = _received(table, start)
    order = np.argsort(token, kind="stable")
    token, node, size = token[order], node[order], size[order]
    same = token[1:] == token[:-1]
    repeated = np.append(same, False) | np.append(False, same)
    token, node, size = token[repeated], node[repeated], size[repeated]
    order = np.lexsort((token, node))
    token, node, size = token[order], node[order], size[order]
    first = np.append(True, (token[1:] != token[:-1]) | (node[1:] != node[:-1]))[: len(token)]
    token, node, size = token[first], node[first], size[first]  # each set once, however many copies it has
    _, at, counts = np.unique(token, return_inverse=True, return_counts=True)
    often = counts[at] > 1
    token, node, size, counts = token[often], node[often], size[often], counts[at][often]
    ranked = (np.frexp(counts.astype(float))[1].astype(np.uint64) << _TOKEN_BITS) | token
    return ranked, node, size


def _required(n: int, percent: int) -> int:
    """The fewest shingles that a set of ``n`` shares with any set it is linked to."""
    return -(-percent * n // 100)


def _likely(orders: int, percent: int):
    """Nodes with enough shared tokens to be linked, with their first tokens under each order.

    Tokens of a single set come first in every order. They match nothing, so only
    the rest of a prefix is kept.
    """

    def build(table: pa.Table) -> pa.Table:
        ranked, node, size = _joined(table)
        order = np.lexsort((ranked, node))
        ranked, node, size = ranked[order], node[order], size[order]
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        rows = []
        for a, b in zip(starts, [*starts[1:], len(node)]):
            if (length := b - a - _required(int(size[a]), percent) + 1) < 1:
                continue
            token = ranked[a:b] & _TOKEN
            firsts = [token[:length]]
            for k in range(1, orders):
                mixed = (token ^ np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15 + 2 * k)
                firsts.append(token[np.argsort(mixed, kind="stable")[:length]])
            rows.append((node[a], size[a], np.sort(token).tobytes(), [f.astype(np.int64) for f in firsts]))
        types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.list_(pa.int64()))]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["node", "n", "tokens", "firsts"])

    return build


def _both_ways(pairs: DataFrame, a: str, b: str) -> DataFrame:
    ends = [F.struct(F.col(x).alias("src"), F.col(y).alias("dst")) for x, y in ((a, b), (b, a))]
    return pairs.select(F.inline(F.array(*ends)))


def _blocks(nodes: DataFrame, orders: int) -> DataFrame:
    """(node, block): sets that common first tokens join under every order."""
    blocks = nodes.select("node", F.lit(0).cast("long").alias("block"))
    for k in range(orders):
        firsts = store(
            nodes.join(blocks, "node").select("node", F.hash("block").alias("block"), F.explode(F.col("firsts")[k]).alias("token")),
            "first-shingles",
        )
        hubs = (
            firsts.groupBy("block", "token")
            .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
            .where("hub < last")
            .drop("last")
        )
        pairs = firsts.join(hubs, ["block", "token"]).where("node != hub").select("node", "hub").distinct()
        edges = store(_both_ways(pairs, "node", "hub"), "block-links")
        labels = lowest_labels(edges, edges.select(F.col("src").alias("id")).distinct())
        blocks = labels.select(F.col("id").alias("node"), F.col("label").alias("block"))
    return blocks


def linked_sets(sizes: np.ndarray, sets: list[np.ndarray], percent: int, known: np.ndarray) -> np.ndarray:
    """For each set of a block, the first set of its class; ``known`` holds the classes found before.

    Similarities of one set to all others are counted at once through an inverted
    index. Sets are taken until all that are left belong to one class.
    """
    count = len(sets)
    label = known.copy()
    token = np.concatenate(sets)
    holder = np.repeat(np.arange(count), [len(s) for s in sets])
    order = np.argsort(token, kind="stable")
    holder = holder[order]
    _, starts, inverse, lengths = np.unique(token[order], return_index=True, return_inverse=True, return_counts=True)
    own = np.empty(len(token), np.int64)
    own[order] = inverse
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    left = np.ones(count, bool)
    turn = 0
    while True:
        open_ = np.flatnonzero(left)
        if not len(open_) or (label[open_] == label[open_[0]]).all():
            return label
        # A few sets first, to grow the classes; then those outside the largest one.
        if turn >= 8:
            classes, members = np.unique(label[open_], return_counts=True)
            open_ = open_[label[open_] != classes[members.argmax()]]
        x = open_[(turn * 7919) % len(open_)]
        turn += 1
        left[x] = False
        mine = own[bounds[x] : bounds[x + 1]]
        where = np.repeat(starts[mine] - np.cumsum(lengths[mine]) + lengths[mine], lengths[mine]) + np.arange(lengths[mine].sum())
        common = np.bincount(holder[where], minlength=count)
        near = 100 * common >= percent * (sizes[x] + sizes - common)
        near[x] = True
        joined = np.unique(label[near])
        label[np.isin(label, joined)] = joined.min()


def _classes(percent: int):
    """Links that join the classes of one task's sets; ``label`` names the class a set is known to be in."""

    def link(table: pa.Table) -> pa.Table:
        nodes, rows = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(rows)
        _, first, own = np.unique(table["label"].to_numpy(), return_index=True, return_inverse=True)
        sets = [np.frombuffer(t, np.uint64) for t in table["tokens"].to_pylist()]
        label = linked_sets(table["n"].to_numpy(), sets, percent, first[own])
        moved = first[label[first] != first]
        return pa.table({"src": nodes[moved], "dst": nodes[label[moved]]})

    return link


def _tasks_needed(tokens_bytes: Column, task_tokens: int) -> Column:
    return F.ceil(tokens_bytes / (8 * task_tokens))


def _each(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _one_of(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count))


def _links_within_parts(blocks: DataFrame, large: DataFrame, percent: int) -> DataFrame:
    """Links within small blocks and within the parts of large ones, whose pivots are in every part."""
    parts = F.when(F.array_contains("pivots", F.col("node")), _each("parts")).otherwise(F.array(_one_of("parts")))
    tasks = (
        blocks.join(broadcast_if_small(large), "block", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
        .select("block", "node", "n", "tokens", F.col("node").alias("label"), F.explode(parts).alias("part"))
        .repartition("block", "part")
    )
    return tasks.groupBy("block", "part").applyInArrow(_classes(percent), "src long, dst long")


def _links_between_parts(
    blocks: DataFrame, large: DataFrame, labels: DataFrame, percent: int, task_tokens: int
) -> DataFrame:
    """Links of large blocks that cross parts: each set outside the largest class meets every part."""
    known = store(
        blocks.join(broadcast_if_small(large), "block")
        .join(labels.withColumnRenamed("id", "node"), "node", "left")
        .select("block", "parts", "node", "n", "tokens", F.coalesce("label", "node").alias("label")),
        "split-blocks",
    )
    classes = known.groupBy("block", "label").agg(F.sum(F.octet_length("tokens")).alias("bytes"))
    largest = store(
        classes.groupBy("block")
        .agg(
            F.max(F.struct("bytes", "label"))["label"].alias("largest"),
            _tasks_needed(F.sum("bytes") - F.max("bytes"), task_tokens).alias("groups"),
        )
        .where("groups > 0"),
        "largest-classes",
    )
    rows = known.join(broadcast_if_small(largest), "block")
    columns = ["block", "node", "n", "tokens", "label"]
    others = rows.where("label != largest").select(*columns, _one_of("groups").alias("group"), F.explode(_each("parts")).alias("part"))
    tasks = rows.select(*columns, F.explode(_each("groups")).alias("group"), _one_of("parts").alias("part")).unionByName(others)
    return (
        tasks.repartition("block", "group", "part")
        .groupBy("block", "group", "part")
        .applyInArrow(_classes(percent), "src long, dst long")
    )


def near_duplicate_classes(
    docs: DataFrame,
    *,
    percent: int = 75,
    shingle: int = 5,
    orders: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_bytes: int = 8 << 20,
    task_tokens: int = 1_000_000,
    max_fan: int = 4096,
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to. ``percent`` is the
    least similarity; ``owner_bytes`` of text go to one owner of shingles, and
    ``task_tokens`` is the size from which a block is split. A task addresses up
    to ``max_fan`` owners at once; more are reached in several steps.
    """
    fan = owners = -(-total_bytes(docs, text_col) // owner_bytes) or 1
    steps = 1
    while fan > max_fan:
        steps += 1
        fan = math.ceil(owners ** (1 / steps))
    owners = fan**steps
    members = store(set_nodes(docs, id_col, text_col, shingle), "document-sets")
    messages = packed_shingles(docs, fan, text_col, shingle).withColumn("origin", F.monotonically_increasing_id())
    shared = (
        _passed_on(messages, _split_messages, fan, owners)
        .groupBy("owner")
        .applyInArrow(_shared_tokens(owners, fan), "owner long, ranked binary, nodes binary, sizes binary, origin long")
    )
    nodes = store(
        _passed_on(shared, _split_answers, fan, owners)
        .groupBy("owner")
        .applyInArrow(_likely(orders, percent), "node long, n long, tokens binary, firsts array<array<long>>"),
        "likely-duplicates",
    )

    blocks = nodes.drop("firsts").join(_blocks(nodes, orders), "node")
    # Only blocks to split are listed. Joined with all blocks, their rows would be dealt by block
    # alone, and every part of a large block would still meet in one task.
    pivots = F.array(*(F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(_PIVOTS)))
    parts = _tasks_needed(F.sum(F.octet_length("tokens")), task_tokens)
    large = store(blocks.groupBy("block").agg(parts.alias("parts"), pivots.alias("pivots")).where("parts > 1"), "large-blocks")
    edges = store(_both_ways(_links_within_parts(blocks, large, percent), "src", "dst"), "duplicate-links")
    labels = lowest_labels(edges, edges.select(F.col("src").alias("id")).distinct())
    if not large.isEmpty():
        crossing = _links_between_parts(blocks, large, labels, percent, task_tokens)
        edges = edges.unionByName(store(_both_ways(crossing, "src", "dst"), "crossing-links"))
        labels = lowest_labels(edges, edges.select(F.col("src").alias("id")).distinct())

    # Ids are brought together per set first, then per class of sets.
    per_node = members.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    classed = per_node.join(labels.withColumnRenamed("id", "node"), "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = classed.groupBy("label").agg(F.min("least").alias("component_id"), F.sum("copies").alias("members")).where("members > 1")
    named = store(classed.join(least, "label").select("node", "component_id"), "duplicate-classes")
    return members.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_class(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: that with the smallest id.

    Rows repeated with their id stay once. Rows without an id all stay.
    """
    classes = store(near_duplicate_classes(docs, id_col=id_col, text_col=text_col, **settings), "document-classes")
    dropped = store(classes.where("doc_id != component_id").select(F.col("doc_id").alias(id_col)).distinct(), "near-copies")
    kept = docs.join(dropped, id_col, "left_anti").select(docs.columns)
    repeated = (
        classes.where("doc_id = component_id").groupBy(F.col("doc_id").alias(id_col)).count().where("count > 1").drop("count")
    )
    repeated = store(repeated, "repeated-ids")
    if not repeated.limit(1).count():
        return kept
    once = kept.join(repeated, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col])
    return kept.join(repeated, id_col, "left_anti").select(docs.columns).unionByName(once)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
