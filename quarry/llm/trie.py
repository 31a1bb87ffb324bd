"""Finds what conversations have in common from their start, with a z-fast trie.

Each turn prefix is known by a hash. Stretches of the trie where nothing branches
or ends are one edge: a row with the hashes along it. An edge is found by its
handle, the hash at the depth within it that is divisible by the highest power of
two. That lets a conversation find where it leaves the trie in as many joins as its
length has binary digits, rather than one for each turn.

Conversations enter the trie in batches. In each, all that still wait look for
their exit; of those that leave at the same place with the same next turn, one is
inserted, and the others go on from there in the next batch. Since it is picked at
random, few batches are needed. At the end, edges are expanded to one row for each
prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored, text_of

#: The hash that stands for no turns at all.
ROOT = b""
#: Bits of an id that one piece of a list of ids spans.
PIECE = 16


def _kept(df: DataFrame) -> DataFrame:
    """``df``, written and read again. Unlike a checkpoint, a file tells Spark its size, on which the next joins depend."""
    return stored(df, "trie")[0]


def turn_sequences(turns: DataFrame) -> DataFrame:
    """Each conversation's turns as hashes: conv_id, turns (array of hash and size).

    ``turns`` has columns conv_id, turn, role and text, others are ignored. Turns are
    ordered by ``turn``, null first, equal ones by role. A null role or text is an
    empty one; size is the text's number of characters. Rows without a conv_id
    belong to no conversation and are left out.
    """
    role, text = text_of("role"), text_of("text")
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, 32))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").isNotNull().alias("known"), "turn", role.alias("role"), digest.alias("hash"), F.length(text).cast("long").alias("size")).alias("t"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t["hash"].alias("hash"), t["size"].alias("size"))).alias("turns"))


_PATH = "path array<struct<hash: binary, size: long, upto: long>>"
_PATH_ARROW = pa.list_(pa.struct([("hash", pa.binary()), ("size", pa.int64()), ("upto", pa.int64())]))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all prefixes of each sequence, and their sizes added up."""
    for batch in batches:
        paths = []
        for turns in batch["turns"].to_pylist():
            before, upto, path = ROOT, 0, []
            for t in turns:
                before, upto = hashlib.blake2b(before + t["hash"], digest_size=16).digest(), upto + t["size"]
                path.append({"hash": before, "size": t["size"], "upto": upto})
            paths.append(path)
        yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(paths, _PATH_ARROW)], ["conv_id", "path"])


def _hash_at(depth: Column, path: str = "path", start: Column | int = 0) -> Column:
    """The hash of the prefix of ``depth`` turns, in a path that starts after ``start`` turns; null outside it."""
    return F.get(F.col(path), (depth - start - 1).cast("int"))["hash"]


def _fattest(low: Column, high: Column) -> Column:
    """The number above ``low`` and up to ``high`` that is divisible by the highest power of two."""
    bits = F.length(F.bin(low.bitwiseXOR(high).cast("long"))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, bits), bits)


def _edges(rows: DataFrame) -> DataFrame:
    """Edges from columns above (the hash where they start), low (how many turns that is) and path."""
    high = (F.col("low") + F.size("path")).cast("int")
    return rows.select(
        "above", F.col("low").cast("int").alias("low"), "path", high.alias("high"), F.element_at("path", -1)["hash"].alias("end"),
        F.get("path", F.lit(0))["hash"].alias("first"), _hash_at(_fattest(F.col("low").cast("int"), high), start=F.col("low")).alias("handle"))


def _find_exits(waiting: DataFrame, edges: DataFrame, longest: int) -> DataFrame:
    """Adds where each path leaves the trie: ``exit`` (turns in common) and ``edge``, the first hash of the edge that it leaves or ends in."""
    handles = edges.select(F.col("handle").alias("key"), F.col("low").alias("from"), F.col("high").alias("to"), F.col("end").alias("whole"))
    # Up to depth a, the path is known to follow the trie to a node; the last such node is no deeper than b.
    found = waiting.withColumn("b", F.size("path").cast("int")).withColumn("a", F.col("low").cast("int"))
    for _ in range(longest.bit_length()):
        a, b = F.col("a"), F.col("b")
        probe = F.when(a < b, _hash_at(_fattest(a, b))).otherwise(F.element_at("path", -1)["hash"])
        met = found.withColumn("probe", probe).join(handles, F.col("probe") == F.col("key"), "left")
        follows = F.coalesce(_hash_at(F.col("to")) == F.col("whole"), F.lit(False))
        found = met.select(
            "low", "path",
            F.when((a >= b) | F.col("key").isNull(), a).when(follows, F.col("to")).otherwise(F.col("from")).alias("a"),
            F.when(a >= b, b).when(F.col("key").isNull(), _fattest(a, b) - 1).when(follows, b).otherwise(F.col("from")).alias("b"))
    next_edges = edges.select("first", "low", F.col("path.hash").alias("along"))
    left = found.withColumn("next", F.coalesce(_hash_at(F.col("a") + 1), F.element_at("path", -1)["hash"])).drop("low")
    left = left.join(next_edges, (F.col("next") == F.col("first")) & (F.col("a") == F.col("low")), "left")
    own = F.slice(F.col("path.hash"), F.col("a") + 1, F.greatest(F.size("along"), F.lit(0)))
    shared = F.size(F.filter(F.zip_with(own, "along", lambda x, y: x == y), lambda same: same))
    return left.select("path", F.col("first").alias("edge"), (F.col("a") + F.when(F.col("first").isNull(), 0).otherwise(shared)).cast("int").alias("exit"))


def _split(edges: DataFrame, exits: DataFrame) -> DataFrame:
    """The edges, cut wherever a path leaves them or ends in them."""
    cuts = exits.where("edge is not null").select("edge", "exit").distinct().groupBy("edge").agg(F.sort_array(F.collect_list("exit")).alias("cuts"))
    met = edges.join(cuts, F.col("first") == F.col("edge"), "left")
    inside = F.filter(F.coalesce("cuts", F.array().cast("array<int>")), lambda c: (c > F.col("low")) & (c < F.col("high")))
    bounds = met.withColumn("bounds", F.concat(F.array("low"), inside, F.array("high")))
    pieces = bounds.select(
        "above", "low", "path", F.posexplode(F.slice("bounds", 2, F.size("bounds") - 1)).alias("k", "to"), "bounds"
    ).withColumn("from", F.get("bounds", F.col("k")))
    return _edges(pieces.select(
        F.when(F.col("k") == 0, F.col("above")).otherwise(_hash_at(F.col("from"), start=F.col("low"))).alias("above"),
        F.slice("path", F.col("from") - F.col("low") + 1, F.col("to") - F.col("from")).alias("path"), F.col("from").alias("low")))


def build_edges(paths: DataFrame) -> DataFrame:
    """The trie of distinct, non-empty ``paths``: edges that start and end where paths branch or end."""
    waiting = _kept(paths.select("path", F.lit(0).alias("low")))
    longest = waiting.agg(F.max(F.size("path"))).first()[0] or 0
    edges = _kept(_edges(waiting.where("false").select(F.lit(ROOT).alias("above"), "low", "path")))
    while not waiting.isEmpty():
        exits = _kept(_find_exits(waiting, edges, longest))
        last, leaving = F.element_at("path", -1)["hash"], exits.where(F.col("exit") < F.size("path"))
        # One path for each next turn; the order of hashes is as good as random.
        picked = leaving.groupBy(_hash_at(F.col("exit") + 1).alias("next")).agg(F.min(last).alias("last"))
        entering = leaving.join(picked.select("last"), last == F.col("last"), "left_semi")
        new = entering.select(F.when(F.col("exit") == 0, F.lit(ROOT)).otherwise(_hash_at(F.col("exit"))).alias("above"),
                              F.slice("path", F.col("exit") + 1, F.size("path")).alias("path"), F.col("exit").alias("low"))
        edges = _kept(_split(edges, exits).unionByName(_edges(new)))
        waiting = _kept(leaving.join(picked.select("last"), last == F.col("last"), "left_anti").select("path", F.col("exit").alias("low")))
    return edges


def _ancestors(edges: DataFrame) -> DataFrame:
    """For each edge's end: itself and all ends above it, the root included (``line``)."""
    lines = _kept(edges.select("end", F.col("above").alias("up"), F.array("end").alias("line")))
    # Each join doubles how far up the lines reach.
    while not lines.where(F.col("up") != F.lit(ROOT)).isEmpty():
        upper = lines.select(F.col("end").alias("at"), F.col("up").alias("further"), F.col("line").alias("rest"))
        met = lines.join(upper, F.col("up") == F.col("at"), "left")
        lines = _kept(met.select("end", F.coalesce("further", "up").alias("up"),
                                        F.concat("line", F.coalesce("rest", F.array().cast("array<binary>"))).alias("line")))
    return lines.select("end", F.concat("line", F.array(F.lit(ROOT))).alias("line"))


def _id_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each end's ids, whose pieces follow one another in order."""
    end, digest = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for at, piece in zip(batch["end"].to_pylist(), batch["ids"].to_pylist()):
            if at == end:
                digest.update(b",")
            else:
                if end is not None:
                    done.append((end, digest.hexdigest()))
                end, digest = at, hashlib.sha256()
            digest.update(piece.encode())
        yield _checksum_batch(done)
    if end is not None:
        yield _checksum_batch([(end, digest.hexdigest())])


def _checksum_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["end", "ends_sha256"])


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row for each distinct start that the sequences have, from the one without turns.

    ``sequences`` has columns conv_id (long, distinct) and turns, as from
    ``turn_sequences``; a sequence may be empty. All that begin with a start are its
    members. Returns conv_id (the smallest member), depth (number of turns),
    parent_conv_id (conv_id of the start with a turn less), n_convs (members),
    n_children (starts with a turn more), n_leaves (starts below it, or itself, that
    nothing continues), saved_tokens (characters that members need not store again,
    over all starts below it and itself), ends_sha256 (of the ids of members that
    have no more turns, in order and joined by commas).

    Equal sequences are handled once, however many there are. An empty table gives
    no rows. A sequence's hashes must fit a task's memory; texts are not needed.
    """
    paths = _kept(sequences.select("conv_id", "turns").mapInArrow(_prefixes, f"conv_id long, {_PATH}"))
    end = F.coalesce(F.element_at(F.when(F.size("path") > 0, F.col("path")), -1)["hash"], F.lit(ROOT))
    ids = paths.select(end.alias("end"), "conv_id")
    distinct = paths.where(F.size("path") > 0).groupBy(end.alias("end")).agg(F.any_value("path").alias("path"))
    edges = build_edges(distinct.select("path"))

    # What ends where, and how much each end counts for all that lie above it.
    ended = _kept(ids.groupBy("end").agg(F.count("*").alias("n"), F.min("conv_id").alias("least")))
    lines = _kept(_ancestors(edges))
    root = ended.where(F.col("end") == F.lit(ROOT)).select(F.array("end").alias("line"), "n", "least")
    members = lines.join(ended, "end").select("line", "n", "least").unionByName(root)
    members = members.select(F.explode("line").alias("end"), "n", "least").groupBy("end").agg(F.sum("n").alias("n_convs"), F.min("least").alias("conv_id"))
    children = edges.groupBy(F.col("above").alias("end")).agg(F.count("*").alias("n_children"))
    counted = _kept(members.join(children, "end", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))

    size = F.element_at("path", -1)["upto"] - F.get("path", F.lit(0))["upto"] + F.get("path", F.lit(0))["size"]
    own = edges.select("end", size.alias("size")).join(counted, "end").select(
        "end", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    below = lines.join(own, "end").select(F.explode("line").alias("end"), "saved", "leaf")
    below = below.groupBy("end").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("n_leaves"))

    pieces = ids.groupBy("end", F.shiftright("conv_id", PIECE).alias("piece")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    sums = pieces.repartition("end").sortWithinPartitions("end", "piece").select("end", "ids").mapInArrow(_id_checksums, "end binary, ends_sha256 string")
    facts = _kept(counted.join(below, "end", "left").join(sums, "end", "left"))

    nothing = F.sha2(F.lit(""), 256)
    upper = facts.select(F.col("end").alias("above"), F.col("conv_id").alias("upper"))
    expanded = edges.select("above", "low", "end", F.size("path").alias("steps"), F.get("path", F.lit(0)).alias("top"), F.posexplode("path").alias("k", "turn"))
    last, top = F.col("k") == F.col("steps") - 1, F.col("k") == 0
    rows = expanded.join(facts, "end").join(upper, "above").select(
        "conv_id", (F.col("low") + F.col("k") + 1).cast("long").alias("depth"),
        F.when(top, F.col("upper")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        # Turns of the edge that lie above this one are not below it.
        (F.col("saved") - (F.col("n_convs") - 1) * (F.col("turn.upto") - F.col("turn.size") - F.col("top.upto") + F.col("top.size"))).alias("saved_tokens"),
        F.when(last, F.coalesce("ends_sha256", nothing)).otherwise(nothing).alias("ends_sha256"))
    start = facts.where(F.col("end") == F.lit(ROOT)).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1).cast("long")).alias("n_leaves"), F.coalesce("saved", F.lit(0).cast("long")).alias("saved_tokens"),
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
    return start.unionByName(rows)
