"""The trie of conversations against a dictionary of all beginnings."""

import hashlib
import random

import pytest

from vacancy_analytics.llm import prefix_trie


def brute_force(conversations):
    """``conversations``: id -> tuple of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    own = {k: (len(m) - 1) * len(k[-1][1].encode().split()) if k else 0 for k, m in members.items()}
    rows = []
    for k, m in members.items():
        below = [o for o in members if o[: len(k)] == k]
        ends = sorted(c for c in m if conversations[c] == k)
        children = {o: [x for x in below if len(x) == len(o) + 1 and x[: len(o)] == o] for o in below}
        rows.append((
            min(m), len(k), min(members[k[:-1]]) if k else None, len(m), len(children[k]), sum(not c for c in children.values()),
            sum(own[o] for o in below), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def made_up(rng, n=120):
    """Invented chats over few different turns, so that many begin alike."""
    turns = [(r, t) for r in ("user", "assistant", "") for t in ("", "yes", "no more words\n please", "é \t x")]
    return {c: tuple(rng.choice(turns[: 2 + d * 3]) for d in range(rng.choice([0, 1, 2, 3, 5]))) for c in rng.sample(range(5000), n)}


@pytest.mark.parametrize("tree_bytes", [1, 2000, 8 << 20])
def test_nodes_equal_all_beginnings(spark, tree_bytes):
    chats = made_up(random.Random(tree_bytes)) | {9000 + i: (("user", "hi"),) for i in range(60)} | {c: (("user", "hi"),) * 40 for c in (1, 7000)}
    rows = [(c, None if d == 0 else d, r or None, t or None, "extra") for c, turns in chats.items() for d, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "no id", "")], "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in chats] + [(None,)], "conv_id long")
    got = prefix_trie.conversation_trie(table.repartition(5), ids, tree_bytes)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(chats)
    assert prefix_trie.conversation_trie(table.limit(0)).count() == 0


def test_repeated_rows_are_repeated_turns(spark):
    table = spark.createDataFrame([(1, 0, "user", "a b")] * 2, "conv_id long, turn long, role string, text string")
    got = sorted(tuple(r)[:7] for r in prefix_trie.conversation_trie(table).collect())
    assert got == [(1, 0, None, 1, 1, 1, 0), (1, 1, 1, 1, 1, 1, 0), (1, 2, 1, 1, 0, 1, 0)]


@pytest.mark.parametrize("fan_out", [3, 16, 17, 48, 49, 256])
def test_tree_finds_every_path_at_any_number_of_children(fan_out):
    rng = random.Random(fan_out)
    paths = {bytes([b, rng.randrange(4), *rng.randbytes(rng.randrange(3))]) for b in rng.sample(range(256), fan_out) for _ in range(5)}
    root = prefix_trie.RadixNode(b"")
    for p in rng.sample(sorted(paths), len(paths)):
        prefix_trie.insert(root, p, p)
    found, ahead = [], [(root, b"")]
    while ahead:
        node, so_far = ahead.pop()
        so_far += node.stretch
        if node.end:
            found.append(so_far)
            assert node.end == so_far
        ahead += [(c, so_far) for c in node.children if c]
        assert all(node.child(c.stretch[0]) is c for c in node.children if c)
    assert sorted(found) == sorted(paths)
