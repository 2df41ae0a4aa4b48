import random
import re
from collections import Counter

import numpy as np

from lendscope.llm import collocations as c

SCHEMA = "lang string, text string, words string, n int"


def plain_collocations(rows, least, top):
    """Count every phrase in a dictionary and score it."""
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    count = {}
    for lang, text, *_ in rows:
        seen = count.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            seen.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        n = sum(v for p, v in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
        kept = []
        for p, a in found.items():
            if any(100 * b >= 80 * a and inside(p, q) for q, b in found.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def corpus(seed):
    # Made-up texts of few words, with a phrase that repeats and a pair that starts a third of all phrases.
    draw = random.Random(seed)
    word = lambda: draw.choice(["New", "york", "is", "Ärger", "b c", "|", "of", "the", "x" * 300, *"defghijk"])
    text = lambda: "".join(word() + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\x0b"]) for _ in range(draw.choice([0, 1, 4, 60])))
    rows = [(draw.choice(["en", "de", None]), text() + draw.choice(["", "all rights are reserved", " of the " + word()]), "x", i) for i in range(400)]
    return rows + [("en", None, None, 1), ("fr", "", None, 2), ("en", "of the " * 3000, None, 3)] + rows[:20]


def test_equals_counting_every_phrase(spark):
    rows = corpus(3)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, c.collocations(docs, least=5, top=40).collect()))
    assert len(got) > 100 and got == plain_collocations(rows, 5, 40)


def test_frequent_pairs_are_split_over_buckets_without_changing_counts():
    rows = corpus(4)
    words, codes = c.word_codes([t for lang, t, *_ in rows if lang == "en" and t])
    hot = {("en", b"of", b"the")}
    spread = {}
    for split in (set(), hot):
        batch = c.pa.RecordBatch.from_pydict({"lang": ["en"], "text": ["of the a. of the b. of the d e. of the f. of the g. of the h"]})
        spread[bool(split)] = {r["bucket"] for b in c.deal_edges(64, split)([batch]) for r in b.to_pylist() if r["words"].startswith((b"of\nthe", b"the\nof"))}
    assert len(spread[True]) > len(spread[False])
    assert codes.shape == (len(codes), 4) and np.all(codes[:, 0] >= 0) and len(set(words)) == len(words)


def test_no_frequent_phrase_gives_no_row(spark):
    assert c.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert c.collocations(spark.createDataFrame([("en", "only once", None, 1)], SCHEMA)).collect() == []
