"""The prefix trie against one built from plain sequences. All turns here are made up for the tests."""

import collections
import hashlib

import pytest

from tessera.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, key string, depth string"


def plain_trie(sequences: dict[int, list[tuple[str, str]]]) -> collections.Counter:
    """Rows of the trie, counted straight from its definition."""
    members, ends = collections.defaultdict(set), collections.defaultdict(list)
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
        ends[tuple(turns)].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    return collections.Counter(
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, convs in members.items())


@pytest.fixture()
def many_ranges(spark):
    """Keeps small shuffles apart, so that the trie is built in several ranges."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("tree_depth", [512, 3])
def test_trie_of_copies_branches_and_long_conversations(spark, monkeypatch, many_ranges, tree_depth):
    monkeypatch.setattr(conversation_trie, "TREE_DEPTH", tree_depth)
    hello = ("user", "Grüezi")
    sequences = {conv: [hello] * (conv % 4) + [("bot", f"answer {conv % 7}")] * (conv % 3) for conv in range(60)}
    sequences |= {conv: [hello, ("user", "same")] * 6 for conv in range(100, 130)}  # many copies
    sequences |= {200: [hello, ("user", "same")] * 6 + [("", "")], 201: [("us", "erGrüezi")] * 40, 202: []}
    rows = [(conv, place, role or None, text or None, "k", "d") for conv, turns in sequences.items() for place, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "belongs nowhere", "k", "d"))
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5),
                                          spark.createDataFrame([(c,) for c in [*sequences, None]], "conv_id long"))
    assert collections.Counter(map(tuple, found.collect())) == plain_trie(sequences)


def test_odd_turns(spark):
    # NULL places come first, repeated rows are turns of their own.
    rows = [(1, 1, "a", "x", "", ""), (1, None, "a", "y", "", ""), (1, 1, "a", "x", "", ""), (2, 5, "a", "y", "", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    want = plain_trie({1: [("a", "y"), ("a", "x"), ("a", "x")], 2: [("a", "y")]})
    assert collections.Counter(map(tuple, conversation_trie.prefix_trie(turns).collect())) == want
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0
