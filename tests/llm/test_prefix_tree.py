"""The tree of shared conversation beginnings against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from pitlane.llm.prefix_tree import digest_of_ends, prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth int, node string"


def turns(seed=0):
    """Conversations made up for the test: most branch off others, some are copies."""
    rng = random.Random(seed)
    talks = [[]]
    for _ in range(120):
        talk = list(rng.choice(talks))
        talk = talk[:rng.randint(0, len(talk))]
        talk += [(rng.choice(["user", "assistant", None]), rng.choice(["hé", "a longer turn", "", None, "no"]))
                 for _ in range(rng.choice([0, 0, 1, 3, 9]))]
        talks.append(talk)
    talks += [[("user", "hi")] * 40] * 3
    rows = [(i, t, role, text, 0, "x") for i, talk in enumerate(talks, 5) for t, (role, text) in enumerate(talk)]
    rows += [(None, 0, "user", "no id", 0, "x"), (7, None, "user", "a turn without number", 0, "x")] + rows[-1:]
    rng.shuffle(rows)
    return rows


def expected(rows, ids):
    talks = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1])):
        if conv is not None:
            talks[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        return [path, *(x for child in children[path] for x in below(child))]

    for path, convs in members.items():
        tree = below(path)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(path))
        yield (
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children[path]),
            sum(not children[x] for x in tree), sum((len(members[x]) - 1) * len(x[-1][1]) for x in tree if x),
            hashlib.sha256(ends.encode()).hexdigest() if ends else None,
        )


@pytest.mark.parametrize("block_turns", [1, 4])
def test_tree(spark, block_turns):
    rows, more = turns(), [1, 2, 900]
    ids = spark.createDataFrame([(i,) for i in more], "conv_id long")
    tree, ends = prefix_tree(spark.createDataFrame(rows, SCHEMA), ids, block_turns=block_turns)
    got = tree.join(digest_of_ends(ends), "node", "left").drop("node").collect()
    want = list(expected(rows, more))
    assert len(want) > 150 and max(w[1] for w in want) == 41
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_tree_of_no_turns(spark):
    tree, ends = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert tree.count() == 0 and digest_of_ends(ends).count() == 0
