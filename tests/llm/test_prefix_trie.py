from __future__ import annotations

import hashlib
import random

from farebox.llm.prefix_trie import prefix_trie


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def check(spark, conversations: dict[int, list[tuple[str, str]]]) -> None:
    # Made-up turns.
    rows = [(c, i if i else None, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_trie(turns, ids).collect()), key=repr) == expected(conversations)


def test_equals_brute_force(spark):
    draw = random.Random(5)
    words = [("user", "a"), ("user", "é"), ("assistant", "long answer"), ("", ""), ("user", "")]
    random_ones = {c: [draw.choice(words[:draw.randint(1, 5)]) for _ in range(draw.randint(0, 5))] for c in range(-3, 120)}
    copies = {1000 + c: [("user", "same"), ("assistant", "reply")] for c in range(150)}
    check(spark, random_ones | copies | {5000: [("user", "x" * 50_000)] * 40, 5001: []})


def test_one_conversation_and_none(spark):
    check(spark, {7: [("user", "only")]})
    check(spark, {7: []})
    check(spark, {})


def test_turns_without_an_id_and_other_columns(spark):
    turns = spark.createDataFrame([(None, 1, "user", "lost", 1), (2, 1, "user", "kept", 1)], "conv_id long, turn int, role string, text string, depth int")
    assert sorted(tuple(r)[:4] for r in prefix_trie(turns).collect()) == [(2, 0, None, 1), (2, 1, 2, 1)]


def test_more_ids_than_one_row_of_an_end_list_holds(spark, monkeypatch):
    monkeypatch.setattr("farebox.llm.prefix_trie._IDS", 7)
    check(spark, {c: [("user", "hi")] for c in range(100)})
