"""A trie of conversations that begin alike, built as a burst trie.

Conversations that share their first turns can share the work on them. Each
turn gets a code of fixed width, a digest of role and text with the text's
length, and a conversation becomes the string of its turns' codes.

A container holds conversations that share all turns down to its trie head. It
starts with all of them under the root. A container that is too large for one
task bursts: the turns that all of them share are skipped, and the next turn
deals them to new containers. The others are sorted, and one sweep over the
sorted codes gives the nodes below each head with all their figures. Only one
row per container then goes up to the nodes above the heads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlogs.llm.rows import join_groups
from hostlogs.runtime import write_and_reload

#: Bytes of a turn's code: 16 of its digest, then 4 for the text's length in code points.
CODE = 20
NO_ENDS = hashlib.sha256(b"").hexdigest()
#: Ids of conversations that are alike are joined to pieces of about this many bytes before one task hashes them.
PIECE_BYTES = 1_000_000


def turn_code(role: Column, text: Column) -> Column:
    """The code of a turn in hexadecimal digits; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    named = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(named, F.lpad(F.hex(F.char_length(text)), 8, "0"))


def first_turns(codes: Column | str, n: Column) -> Column:
    """The codes of the first n turns."""
    return F.substring(codes, F.lit(1), (n * CODE).cast("int"))


def coded_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv, codes) per conversation, for turns given as (conv, turn, role, text)."""
    coded = turns.select("conv", "turn", "role", turn_code(F.col("role"), F.col("text")).alias("code"))
    if conversations is not None:
        known = conversations.toDF("conv").distinct()
        coded = coded.unionByName(known, allowMissingColumns=True)
    in_order = F.array_sort(F.collect_list(F.struct("turn", "role", "code")))
    codes = F.array_join(F.transform(in_order, lambda x: x["code"]), "")
    return coded.filter("conv IS NOT NULL").groupBy("conv").agg(F.unhex(codes).alias("codes"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (codes, conv), sorted, to (codes, conv, n_convs, ids): the ids of equal codes joined by commas."""
    codes, ids, size = None, [], 0

    def piece() -> pa.RecordBatch:
        joined = ",".join(map(str, ids)).encode()
        columns = {"codes": pa.array([codes], pa.binary()), "conv": pa.array(ids[:1], kind), "n_convs": pa.array([len(ids)], pa.int64())}
        return pa.record_batch({**columns, "ids": pa.array([joined], pa.binary())})

    for batch in batches:
        kind, ready = batch["conv"].type, []
        for own, conv in zip(batch["codes"].to_pylist(), batch["conv"].to_pylist(), strict=True):
            if ids and (own != codes or size >= PIECE_BYTES):
                ready.append(piece())
                ids, size = [], 0
            codes = own
            ids.append(conv)
            size += len(str(conv)) + 1
        if ready:
            yield from pa.Table.from_batches(ready).combine_chunks().to_batches()
    if ids:
        yield piece()


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of ids in order to one row per codes: (codes, conv, n_convs, ends_sha256)."""
    codes, first, n, state, kind = None, None, 0, None, None

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        kinds = (pa.binary(), kind, pa.int64(), pa.string())
        names = ("codes", "conv", "n_convs", "ends_sha256")
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        kind, ready = batch["conv"].type, []
        for own, conv, more, ids in zip(*(batch[c].to_pylist() for c in ("codes", "conv", "n_convs", "ids")), strict=True):
            if own != codes:
                if state:
                    ready.append((codes, first, n, state.hexdigest()))
                codes, first, n, state = own, conv, 0, hashlib.sha256()
            elif n:
                state.update(b",")
            state.update(ids)
            n += more
        if ready:
            yield finished(ready)
    if state:
        yield finished([(codes, first, n, state.hexdigest())])


def distinct_conversations(rows: DataFrame) -> DataFrame:
    """(codes, conv, n_convs, ends_sha256) per distinct conversation: its smallest id, and all its ids, sorted, as a digest.

    A digest of many ids needs them in order, so they are sorted over all tasks
    and joined to large pieces there; one task hashes the pieces of a conversation.
    """
    kind = rows.schema["conv"].dataType.simpleString()
    pieces = rows.repartitionByRange("codes", "conv").sortWithinPartitions("codes", "conv")
    pieces = pieces.mapInArrow(_join_ids, f"codes binary, conv {kind}, n_convs long, ids binary")
    pieces = pieces.repartition("codes").sortWithinPartitions("codes", "conv")
    return pieces.mapInArrow(_hash_ids, f"codes binary, conv {kind}, n_convs long, ends_sha256 string")


def shared_turns(a: Column, b: Column) -> Column:
    """How many first turns two strings of codes share."""
    turn = lambda codes, i: F.substring(codes, (i * CODE - CODE + 1).cast("int"), F.lit(CODE))
    shorter = F.floor(F.least(F.length(a), F.length(b)) / CODE).cast("int")
    same = lambda n, i: F.when((i > 0) & (n == i - 1) & (turn(a, i) == turn(b, i)), i).otherwise(n)
    return F.aggregate(F.sequence(F.lit(0), shorter), F.lit(0), same)


def burst(rows: DataFrame, container_bytes: int) -> DataFrame:
    """Deal distinct conversations to containers: adds cut, the depth of the trie head, and ended.

    A conversation that ends where its container bursts belongs to no other
    container; it is marked as ended. Containers of one conversation do not burst.
    """
    done, left = [], rows.withColumns({"cut": F.lit(0), "ended": F.lit(False)})
    while True:
        left = left.withColumn("head", F.md5(first_turns("codes", F.col("cut"))))
        below = F.sum(F.length("codes") - F.col("cut") * CODE + CODE).alias("bytes")
        sizes = left.groupBy("head").agg(F.count("*").alias("n"), below, F.min("codes").alias("low"), F.max("codes").alias("high"))
        large = sizes.filter((F.col("n") > 1) & (F.col("bytes") > container_bytes))
        large = write_and_reload(large.select("head", "n", shared_turns(F.col("low"), F.col("high")).alias("shared")), "trie-bursts")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done, left.drop("head"))
        dealt = join_groups(left, large, "head", "n", how="left")
        ended = F.col("shared").isNotNull() & (F.length("codes") == F.col("shared") * CODE)
        cut = F.coalesce(F.when(ended, F.col("shared")), F.col("shared") + 1, F.col("cut"))
        settled = (ended | F.col("shared").isNull()).alias("settled")
        dealt = write_and_reload(dealt.select(*rows.columns, cut.alias("cut"), ended.alias("ended"), settled), "trie-containers")
        done.append(dealt.filter("settled").drop("settled"))
        left = dealt.filter("NOT settled").drop("settled")


def sweep(rows: list[tuple], cut: int) -> dict[str, list]:
    """The nodes of a container, as columns; the first node is the one at depth ``cut``.

    ``rows`` holds (codes, conv, n_convs, ends_sha256) in the order of codes.
    """
    out: dict[str, list] = {c: [] for c in ("depth", "conv", "parent", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256")}
    depths, convs, parents, counts, children, leaves, saved, ends = out.values()
    sizes: list[int] = []
    path: list[int] = []
    last = b""
    for codes, conv, n, sha in rows:
        shared, at = cut - 1, 0
        if path:
            while at < len(last) and last[at : at + CODE] == codes[at : at + CODE]:
                at += CODE
            shared = at // CODE
        del path[shared - cut + 1 :]
        for depth in range(shared + 1, len(codes) // CODE + 1):
            for column, value in zip(out.values(), (depth, None, path[-1] if path else -1, 0, 0, 0, 0, NO_ENDS), strict=True):
                column.append(value)
            sizes.append(int.from_bytes(codes[depth * CODE - 4 : depth * CODE], "big") if depth else 0)
            path.append(len(depths) - 1)
        node = path[-1]
        convs[node], counts[node], ends[node] = conv, n, sha
        last = codes
    # A node comes before those below it, so going backwards finishes it before its parent.
    for node in range(len(depths) - 1, -1, -1):
        saved[node] += (counts[node] - 1) * sizes[node]
        leaves[node] = leaves[node] or 1
        up = parents[node]
        if up >= 0:
            convs[up] = convs[node] if convs[up] is None else min(convs[up], convs[node])
            counts[up] += counts[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    out["parent"] = [None if up < 0 else convs[up] for up in parents]
    return out


def container_nodes(rows: DataFrame) -> DataFrame:
    """The nodes of all containers; those at a trie head have the codes that lead to it as ``path``."""
    kind = rows.schema["conv"].dataType.simpleString()
    names = "codes", "conv", "n_convs", "ends_sha256"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        head, cut, id_type = None, 0, None

        def nodes() -> pa.RecordBatch:
            found = sweep(waiting, cut)
            path = [waiting[0][0][: cut * CODE]] + [None] * (len(found["depth"]) - 1)
            kinds = {"conv": id_type, "parent": id_type, "ends_sha256": pa.string()}
            return pa.record_batch({**{c: pa.array(v, kinds.get(c, pa.int64())) for c, v in found.items()}, "path": pa.array(path, pa.binary())})

        for batch in batches:
            id_type, ready = batch["conv"].type, []
            for own, depth, *row in zip(*(batch[c].to_pylist() for c in ("head", "cut", *names)), strict=True):
                if waiting and own != head:
                    ready.append(nodes())
                    waiting = []
                head, cut = own, depth
                waiting.append(tuple(row))
            if ready:
                yield from pa.Table.from_batches(ready).combine_chunks().to_batches()
        if waiting:
            yield nodes()

    heads = rows.select(F.md5(first_turns("codes", F.col("cut"))).alias("head"), "cut", *names)
    figures = "n_convs long, n_children long, n_leaves long, saved long, ends_sha256 string, path binary"
    return heads.repartition("head").sortWithinPartitions("head", "codes").mapInArrow(run, f"depth long, conv {kind}, parent {kind}, {figures}")


def _above(below: DataFrame, *more: str) -> DataFrame:
    """A row for each node above a container: ``key`` names it, ``up`` its parent, and ``size`` is its last text's length."""
    rows = below.select("path", "conv", *more, F.explode(F.sequence(F.lit(0).cast("long"), F.col("reach") - 1)).alias("depth"))
    size = F.conv(F.hex(F.substring("path", (F.col("depth") * CODE - 3).cast("int"), F.lit(4))), 16, 10).cast("long")
    return rows.select(
        "conv",
        "depth",
        *more,
        F.md5(first_turns("path", F.col("depth"))).alias("key"),
        F.when(F.col("depth") > 0, F.md5(first_turns("path", F.col("depth") - 1))).alias("up"),
        F.when(F.col("depth") > 0, size).otherwise(0).alias("size"),
    )


def upper_nodes(tops: DataFrame, ended: DataFrame) -> DataFrame:
    """The nodes above the containers, from one row per container and per conversation that ended at a burst.

    What a node saves counts for all nodes above it. It is handed up with the
    smallest conversation of the node: these are the nodes at the end of that
    conversation's path, so a node above gets all of them but those above itself.
    """
    below = tops.select("path", "conv", "n_convs", "n_leaves", "saved", F.col("depth").alias("reach"), F.lit(None).cast("string").alias("ends"))
    finished = ended.select(
        F.col("codes").alias("path"), "conv", "n_convs", F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved"),
        (F.col("cut") + 1).cast("long").alias("reach"), F.col("ends_sha256").alias("ends"),
    )
    below = write_and_reload(below.unionByName(finished), "trie-heads")
    upper = _above(below, "n_convs", "n_leaves", "ends", "reach").groupBy("key").agg(
        F.min("depth").alias("depth"), F.min("up").alias("up"), F.min("conv").alias("conv"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_leaves").alias("n_leaves"), F.min("size").alias("size"),
        F.max(F.when(F.col("depth") == F.col("reach") - 1, F.col("ends"))).alias("ends"),
    )
    own = (F.col("n_convs") - 1) * F.col("size")
    earlier = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    upper = write_and_reload(upper.withColumn("own", own).withColumn("earlier", F.coalesce(F.sum("own").over(earlier), F.lit(0))), "trie-upper")
    handed = below.join(upper.groupBy("conv").agg(F.sum("own").alias("handed")), "conv", "left")
    handed = handed.withColumn("saved", F.col("saved") + F.coalesce("handed", F.lit(0)))
    saved = _above(handed, "saved").groupBy("key").agg(F.sum("saved").alias("total"))
    up = tops.select(F.md5(first_turns("path", F.col("depth") - 1)).alias("key")).unionByName(upper.select(F.col("up").alias("key")))
    children = up.filter("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("n_children"))
    return upper.join(saved, "key").join(children, "key").select(
        "key", "up", "depth", "conv", "n_convs", "n_children", "n_leaves", (F.col("total") - F.col("earlier")).alias("saved"),
        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    container_bytes: int = 1 << 16,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The trie of all conversations' turns (role and text).

    ``turns`` has a row per turn; a conversation's turns are in the order of
    their numbers, null first, and turns of one number in a fixed order.
    ``conversations``, if given, lists further ids in its only column, so that
    conversations without turns count too. Rows without an id are ignored, and
    so are other columns. Null roles and texts are empty ones.

    Returns one row per node, that is per distinct beginning of a conversation,
    the empty one included: conv_id (the smallest one that begins so), depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_chars (code points of
    texts that need no second reading in and below the node) and ends_sha256, a
    digest of the ids, ascending and joined by commas, of the conversations that
    end here. Without conversations there are no nodes. A task holds the codes
    of one container or of one conversation, 20 bytes a turn.
    """
    named = zip((id_col, turn_col, role_col, text_col), ("conv", "turn", "role", "text"), strict=True)
    coded = write_and_reload(coded_conversations(turns.select(*(F.col(c).alias(n) for c, n in named)), conversations), "trie-turns")
    rows = burst(write_and_reload(distinct_conversations(coded), "trie-conversations"), container_bytes)
    nodes = write_and_reload(container_nodes(rows.filter("NOT ended")), "trie-nodes")
    columns = "depth", "conv", "parent", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"
    tops = nodes.filter("path IS NOT NULL AND depth > 0")
    found = nodes.filter("path IS NULL OR depth = 0").select(*columns)
    if not tops.isEmpty():
        upper = write_and_reload(upper_nodes(tops, rows.filter("ended")), "trie-upper-nodes")
        named_up = tops.withColumn("up", F.md5(first_turns("path", F.col("depth") - 1))).drop("parent")
        lower = named_up.unionByName(upper.filter("depth > 0").drop("key"), allowMissingColumns=True)
        parents = upper.select(F.col("key").alias("up"), F.col("conv").alias("parent"), F.col("n_children").alias("n_below"))
        root = upper.filter("depth = 0").withColumn("parent", F.lit(None).cast(upper.schema["conv"].dataType))
        found = found.unionByName(join_groups(lower, parents, "up", "n_below").select(*columns)).unionByName(root.select(*columns))
    return found.select(
        F.col("conv").alias(id_col), "depth", F.col("parent").alias(f"parent_{id_col}"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_chars"), "ends_sha256",
    )
