"""The prefix tree against a plain version. All chat turns are made up for these tests."""

import collections
import hashlib
import random

import numpy as np
import pytest

from trueup.llm import conversation_trie


def _expected(conversations):
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below, out = {}, set()
    for node in sorted(members, key=len, reverse=True):
        repeats = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        below[node] = (sum(below[c][0] for c in children[node]) or 1, repeats + sum(below[c][1] for c in children[node]))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                 *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _turns(spark, conversations):
    rows = [(c, d if d else None, r, t, 0) for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    random.Random(2).shuffle(rows)  # `depth` is also a column that the operator returns
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")


@pytest.mark.parametrize("shard_turns", [30, 1 << 17])
def test_nodes_match_a_plain_version(spark, shard_turns):
    rng = random.Random(1)
    made = {c: [(rng.choice("ua"), rng.choice(["hi", "é", "", "ok"])) for _ in range(rng.randint(0, 6))] for c in range(0, 300, 2)}
    made |= {1000 + c: [("u", "hello"), ("a", "hello to you")] for c in range(150)}  # one very common conversation
    made |= {2000: [("u", "again")] * 300, 2001: [("u", "again")] * 299, 2002: []}
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = conversation_trie.prefix_trie(_turns(spark, made), ids, shard_turns)
    assert {tuple(r) for r in got.collect()} == _expected(made) and got.count() == len(_expected(made))


def test_null_contents_are_empty_and_rows_without_conversation_are_left_out(spark):
    turns = spark.createDataFrame([(1, 0, None, "x"), (1, 1, "u", None), (2, 0, "", "x"), (2, 1, "u", ""), (2, 1, "u", ""), (None, 0, "u", "x")],
                                  "conv_id long, turn int, role string, text string")
    same = {1: [("", "x"), ("u", "")], 2: [("", "x"), ("u", ""), ("u", "")]}
    assert {tuple(r) for r in conversation_trie.prefix_trie(turns).collect()} == _expected(same)


def test_equal_turn_numbers_have_a_fixed_order(spark):
    rows = [(c, 0, "u", t) for c in (1, 2) for t in ("a", "b", "c")[::3 - 2 * c]]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert conversation_trie.prefix_trie(turns).count() == 4


def test_no_conversations(spark):
    assert conversation_trie.prefix_trie(_turns(spark, {1: [("u", "x")]}).limit(0)).count() == 0


def test_pairs_close_where_a_stack_says():
    rng = random.Random(3)
    signs, depth = [1], 1
    while depth:
        sign = 1 if rng.random() < (0.5 if len(signs) < 3000 else 0.1) or depth == 1 and len(signs) < 3000 else -1
        signs.append(sign)
        depth += sign
    stack, expected = [], {}
    for i, sign in enumerate(signs):
        if sign > 0:
            stack.append(i)
        else:
            expected[stack.pop()] = i
    opens = np.array(sorted(expected))
    assert conversation_trie.Parentheses(np.array(signs)).find_close(opens).tolist() == [expected[i] for i in opens.tolist()]
