"""The trie of conversations against one made of plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import trie


def _brute_force(conversations):
    """{start: row} for all starts of the conversations, {conv_id: ((role, text), ...)}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    starts = sorted(members, key=len, reverse=True)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for s in starts:
        leaves[s] += not children[s]
        saved[s] += (len(members[s]) - 1) * len(s[-1][1]) if s else 0
        if s:
            children[s[:-1]] += 1
            leaves[s[:-1]] += leaves[s]
            saved[s[:-1]] += saved[s]
    ends = lambda s: ",".join(map(str, sorted(c for c in members[s] if len(conversations[c]) == len(s))))
    return sorted(
        (min(members[s]), len(s), min(members[s[:-1]]) if s else -1, len(members[s]), children[s], leaves[s], saved[s], hashlib.sha256(ends(s).encode()).hexdigest())
        for s in starts)


def _rows(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def _sequences(spark, conversations):
    """Made-up chats as rows, in any order; those without turns are added as such."""
    turns = [(c, k if k else None, role or None, text or None, "x", 3) for c, said in conversations.items() for k, (role, text) in enumerate(said)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, path string, low int").orderBy(F.rand(1))
    found = trie.turn_sequences(rows)
    silent = [(c,) for c, said in conversations.items() if not said]
    return found.unionByName(spark.createDataFrame(silent, "conv_id long").select("conv_id", F.array().cast(found.schema["turns"].dataType).alias("turns")))


def _chats(kind):
    rng = random.Random(kind)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["hi", "né", "", "what is it?"]))
    if kind == "random":
        return {rng.randrange(-1000, 100_000): tuple(say() for _ in range(rng.randint(0, 7))) for _ in range(400)}
    if kind == "comb":  # many leave or end along one long chat
        spine = tuple(say() for _ in range(70))
        return {i: spine[: rng.randint(0, 70)] + tuple(say() for _ in range(rng.randint(0, 2))) for i in range(150)}
    if kind == "copies":  # more ids than one piece of the list holds
        return {i * 1000: (("user", "hello"),) * (3 if i % 7 else 1) for i in range(300)}
    return {"one": {5: (("user", "a"), ("user", "a"))}, "silent": {9: (), 4: ()}, "none": {}}[kind]


@pytest.mark.parametrize("kind", ["random", "comb", "copies", "one", "silent", "none"])
def test_trie_equals_brute_force(spark, kind):
    chats = _chats(kind)
    assert _rows(trie.prefix_trie(_sequences(spark, chats))) == _brute_force(chats)


def test_rows_without_conversation_and_repeated_turns(spark):
    rows = spark.createDataFrame([(None, 1, "user", "a"), (1, 2, "b", "y"), (1, 2, "a", "x"), (1, None, "c", "z"), (1, 2, "a", "x")],
                                 "conv_id long, turn long, role string, text string")
    want = {1: (("c", "z"), ("a", "x"), ("a", "x"), ("b", "y"))}
    assert _rows(trie.prefix_trie(trie.turn_sequences(rows))) == _brute_force(want)
