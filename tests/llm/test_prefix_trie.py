import hashlib
import random

from pyspark.sql import functions as F

from lendscope.llm.prefix_trie import medians, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, node string"


def plain_trie(conversations):
    """Every beginning of every conversation, counted one by one."""
    whole = [(c, tuple((r or "", t or "") for r, t in turns or [])) for c, turns, *_ in conversations]
    nodes = {}
    for c, turns in whole:
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(c)
    children = {n: [m for m in nodes if len(m) == len(n) + 1 and m[:-1] == n] for n in nodes}
    saved, leaves = {}, {}
    for n in sorted(nodes, key=len, reverse=True):
        own = (len(nodes[n]) - 1) * len(n[-1][1].encode()) if n else 0
        saved[n] = own + sum(saved[m] for m in children[n])
        leaves[n] = sum(leaves[m] for m in children[n]) or 1
    ends = {n: ",".join(map(str, sorted(c for c, turns in whole if turns == n))) for n in nodes}
    return sorted((min(nodes[n]), len(n), min(nodes[n[:-1]]) if n else -1, len(nodes[n]), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n in nodes)


def found(spark, rows):
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    return sorted(tuple(r) for r in trie.withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(-1))).collect())


def test_equals_counting_every_beginning(spark):
    # Made-up turns from a small set, so that many conversations begin alike.
    draw = random.Random(5)
    turn = lambda: (draw.choice(["user", "assistant", None]), draw.choice(["yes", "no", "é" * 7, "", None, "x" * 256]))
    rows = [(i * 997, [turn() for _ in range(draw.choice([0, 1, 2, 3, 5]))], "n") for i in range(400)]
    rows += [(500_000 + i, [("user", "hello"), ("assistant", "hello")], None) for i in range(300)]
    rows += [(-4, None, None), (3, [("user", "long")] * 300, None), (3, [("user", "long")] * 300, None)]
    assert found(spark, rows) == plain_trie(rows)


def test_empty_table_and_missing_ids(spark):
    assert found(spark, []) == []
    assert found(spark, [(None, [("user", "a")], None)]) == []
    nothing_said = found(spark, [(7, [], None)])
    assert nothing_said == plain_trie([(7, [], None)]) and len(nothing_said) == 1


def test_medians_visit_every_number_once():
    for count in (0, 1, 2, 10, 33):
        assert sorted(medians(count)) == list(range(count))
    assert next(medians(11)) == 5
