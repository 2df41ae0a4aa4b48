"""Each corpus operator against a plain version of its rule, on small rows with odd cases among them."""

import gzip
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm import bpe, chat_format, decontaminate, line_dedup, metric_tree, near_duplicates, personal_data, token_index, toxicity, warc
from lendscope.llm.common import new_folder

random.seed(3)
WORDS = ["".join(random.choice("aeiourstln") for _ in range(random.randint(2, 8))) for _ in range(400)]


def prose(count: int) -> str:
    return " ".join(random.choice(WORDS) for _ in range(count))


BASE = prose(60)
#: Made-up rows: a null, empty and blank texts, a repeated row and key, a long text, copies and near copies.
TEXTS = [(1, BASE), (2, BASE.upper()), (3, BASE + " tail"), (4, None), (5, ""), (6, " \n\t"), (7, prose(30_000)), (8, BASE), (8, BASE),
         (None, BASE), (9, "one two"), (10, "One  two"), (11, "Hello é🙂 <|endoftext|> it's x\x1c\n\n  y"), (3, prose(50)), (12, "a" * 5000)]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in TEXTS], SCHEMA + ", n_dropped string")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_backtracking_gives_the_ids_and_texts_of_the_library(name):
    from tokenizers import Tokenizer

    tool, (encode, decoder) = Tokenizer.from_file(vocabulary(name)), bpe.load_coder(vocabulary(name))
    texts = [t or "" for _, t in TEXTS] + ["".join(random.choice("ab th<|>'s\n é12!ñ漢") for _ in range(80)) for _ in range(200)]
    for text, ids in zip(texts, encode(texts)):
        wanted = tool.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == wanted
        assert decoder.decode(np.frombuffer(ids, "<u4")) == tool.decode(wanted, skip_special_tokens=False)


def test_token_shards_return_the_ids_by_key(spark, docs, no_docs):
    from tokenizers import Tokenizer

    path, out = vocabulary("byte_bpe_50k.json"), new_folder(spark, "shards")
    token_index.write_token_shards(docs, out, path, 2)
    got = token_index.read_tokens(spark, out, docs.select("doc_id").union(spark.range(100, 110).toDF("doc_id"))).orderBy("start").collect()
    rows = sorted(TEXTS, key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, x[1] or ""))
    ids = [[*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 2] for _, t in rows]
    assert [(r.key, np.frombuffer(r.token_ids, "<u4").tolist()) for r in got] == [(i, x) for (i, _), x in zip(rows, ids)]
    assert [r.start for r in got] == np.cumsum([0, *map(len, ids[:-1])]).tolist()
    empty = new_folder(spark, "shards")
    token_index.write_token_shards(no_docs, empty, path, 2)
    assert not token_index.read_tokens(spark, empty, docs.select("doc_id")).collect()


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(-1 << 62, 1 << 62, 5000))
    assert sorted(token_index.PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_warc_round_trip_and_salvage(spark, tmp_path):
    pages = spark.createDataFrame([(3, "http://a b", "same"), (1, None, "same"), (2, "u", None), (4, "u", "")], "page_id long, url string, html string")
    paths = warc.write_archives(pages, new_folder(spark, "warc"))
    got = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(paths).collect()}
    assert got == {"urn:page:1": ("response", None, 4), "urn:page:3": ("revisit", "urn:page:1", 4),
                   "urn:page:2": ("response", None, 0), "urn:page:4": ("revisit", "urn:page:2", 0)}
    records = [warc.record_bytes("response", f"urn:page:{i}", "u", "1970-01-01T00:00:00Z", 5, warc.base32_sha1(b"hello"), b"hello") for i in range(4)]
    # Deliberately damaged: the second record has wrong bytes, the last one is cut off.
    second = records[1][:40] + b"\0\0\0\0" + records[1][44:]
    (tmp_path / "x.warc.gz").write_bytes(records[0] + second + records[2] + records[3][:-5])
    found = list(warc.salvage(str(tmp_path / "x.warc.gz")))
    assert [x.get("record_id") for x in found] == ["urn:page:0", None, "urn:page:2", None]
    assert (found[1]["offset"], found[1]["length"]) == (len(records[0]), len(records[1]))


def test_salvage_after_a_long_gap_and_beside_compressed_payloads(tmp_path):
    def record(i: int, payload: bytes) -> bytes:
        return warc.record_bytes("response", f"urn:page:{i}", "u", "1970-01-01T00:00:00Z", len(payload), warc.base32_sha1(payload), payload)

    # Deliberately damaged: more than a block of wrong bytes stands before the intact records.
    lost = b"\xff" * (warc.BLOCK + 10)
    (tmp_path / "x.warc.gz").write_bytes(lost + record(0, b"a") + record(1, b"b"))
    found = list(warc.salvage(str(tmp_path / "x.warc.gz")))
    assert [(x.get("record_id"), x["offset"]) for x in found[:2]] == [(None, 0), ("urn:page:0", len(lost))]
    assert found[0]["length"] == len(lost) and found[2]["record_id"] == "urn:page:1"
    # An uncompressed archive of gzip-encoded pages; the second record is deliberately damaged.
    plain = [gzip.decompress(record(i, gzip.compress(b"page %d" % i))) for i in range(3)]
    (tmp_path / "x.warc").write_bytes(plain[0] + plain[1][:-9] + b"\0" * 9 + plain[2])
    found = list(warc.salvage(str(tmp_path / "x.warc")))
    assert [x.get("record_id") for x in found] == ["urn:page:0", None, "urn:page:2"]
    assert gzip.decompress(found[2]["payload"]) == b"page 2" and found[1]["length"] == len(plain[1])


def test_toxicity_finds_unseen_and_disguised_insults(spark, no_docs):
    # Made-up sentences; "blorgnak" stands for an insult.
    rows = [(prose(12) + (" blorgnak " if i % 2 else " ") + prose(3), i % 2) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    clean = np.sort([model.score(prose(15)) for _ in range(50)])
    assert clean[45] < 0.7 and model.score(f"{prose(9)} blorgnak {prose(5)}") > clean[45]
    value = lambda word: float(toxicity.word_values(word, model.table).max())
    assert min(map(value, ("blorgnak", "BLORGNAK!", "blor-gnak", "blorggnak"))) > 0.5 > 0 > np.median([value(w) for w in WORDS])
    assert 0 <= model.score("") < 0.7
    nothing = toxicity.fit_toxicity(no_docs.withColumn("toxic", F.lit(1)))
    assert nothing.score("any text") < 0.01


def test_spelled_out_insults_score_like_plain_ones(spark):
    # Made-up sentences; "blorgnak" stands for an insult.
    draw = random.Random(6)
    words = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    rows = [(words(12) + (" blorgnak " if i % 2 else "\u00a0") + words(3), i % 2) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    around = words(9), words(5)
    score = lambda insult: model.score(f"{around[0]} {insult} {around[1]}")
    assert score("blorgnak") >= 0.7 > score("other")
    assert score("b l o r g n a k") == score("B.L.O.R.G.N.A.K") == score("b - l - o - r - g - n - a - k") == score("blor*gnak") == score("blorgnak")
    assert np.mean([score("blorgnak"[:i] + c + "blorgnak"[i:]) >= 0.7 for i in range(1, 8) for c in "aekxz"]) > 0.9


def test_decontamination_finds_planted_items(spark, docs, no_docs):
    items = [(i, prose(n)) for i, n in enumerate((15, 31, 59))] + [(9, "too short"), (10, None)]
    rows = [(i, f"{prose(40)} ({items[i][1].title()}), {prose(20 + i)}") for i in range(3)] + [(7, prose(300)), (None, items[1][1])]
    one_changed = items[2][1].split()
    one_changed[30] = "other"
    rows.append((8, f"{prose(11)} {' '.join(one_changed)} {prose(13)}"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.benchmark_matches(spark.createDataFrame(rows, SCHEMA), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 0), (1, 1), (2, 2), (None, 1), (8, 2)}
    assert not decontaminate.benchmark_matches(docs, bench.limit(0)).collect() and not decontaminate.benchmark_matches(no_docs, bench).collect()


def test_short_items_are_found_word_for_word():
    """Made-up items of one to four words and in scripts without blanks, against a plain search in the list of words."""
    items = {1: "alpha", 2: "beta Gamma", 3: "one two three", 4: "a b a b", 5: "今天天气", 6: "...", 7: "beta gamma"}
    index = decontaminate.ItemIndex(list(items.items()), 5, 0.8)
    texts = [" ".join(random.choice(["alpha", "beta", "gamma,", "one", "two", "three", "a", "b"]) for _ in range(n)) for n in range(60)]
    texts += ["beta", "gamma", "one a b a b a b", "alpha one two three. beta gamma", "说今天天气好", "今天 天气", "今天的天气"]
    plain = lambda text: [w.strip(".,").lower() for w in (text if text.isascii() else " ".join(text)).split() if w.strip(".,")]
    want = set()
    for i, text in enumerate(texts):
        for key, item in items.items():
            words, own = plain(text), plain(item)
            at = [j for j in range(len(words) - len(own) + 1) if own and words[j:j + len(own)] == own]
            if at:
                want.add((i, key, 1.0, at[0], len(own)))
    got = list(index.matches(texts))
    assert len(got) == len(want) and set(got) == want and {k for _, k, *_ in want} == {1, 2, 3, 4, 5, 7}
    assert not list(index.matches([])) and not list(index.matches([""]))


def test_decontamination_finds_edited_and_cut_copies():
    draw = random.Random(5)
    words = lambda n: [draw.choice(WORDS) for _ in range(n)]
    item, around = words(59), words(40)
    index = decontaminate.ItemIndex([(1, " ".join(item))], 5, 0.8)
    found = lambda *texts: [(i, round(x, 2), at) for i, _, x, at, _ in index.matches([" ".join(t) for t in texts])]
    assert found(around + item[:28] + item[31:] + around) == [(0, 0.81, 40)]
    assert found(around + item[:28] + words(3) + item[28:] + around) == [(0, 0.82, 40)]
    assert found(item[:54]) == found(item[5:]) == [(0, 0.91, 0)]
    assert found(around, item[5:], [], item[:54]) == [(1, 0.91, 0), (3, 0.91, 0)]


def shingle_set(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def test_near_duplicates_equal_brute_force(spark, docs, no_docs):
    rows = list(TEXTS)
    for i in range(60):  # a family of near copies, each with some words changed
        words = BASE.split() * 2
        for at in random.sample(range(len(words)), i % 4):
            words[at] = "changed"
        rows.append((100 + i, " ".join(words)))
    sets = [shingle_set(t, 5) for _, t in rows]
    ids = [float("inf") if i is None else i for i, _ in rows]
    low = list(ids)
    links = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    wanted = [(i, len(s), None if c == float("inf") else int(c), k == c) for (i, _), s, c, k in zip(rows, sets, low, ids)]
    assert sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got), key=str) == sorted(wanted, key=str)
    assert not near_duplicates.group_near_duplicates(no_docs).collect()


def test_personal_data_in_odd_texts(spark, no_docs):
    # Made-up addresses and numbers.
    texts = ["a@b.com_x@y.z 1.2.3.4.5.6.7.8 256.1.1.1", "é🙂 4111 1111-1111 1111 +1 (555) 010-2020", None, "9" * 20_000 + " x@y.co"]
    frame = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("personal_data", F.lit(1))
    got = {r.doc_id: [tuple(x) for x in r.personal_data] for r in personal_data.find_personal_data(frame).collect()}
    assert got == {0: [("email", 0, 7), ("email", 7, 13), ("ip", 14, 21), ("ip", 22, 29)], 1: [("card", 3, 22), ("phone", 23, 40)], 2: [],
                   3: [("email", 20_001, 20_007)]}
    assert not personal_data.find_personal_data(no_docs).collect()


def test_access_keys_of_any_length_are_found(spark):
    # Made-up keys.
    keys = ["sk_" + ("".join(map(chr, range(97, 123))) * 40)[:n] + "0123456789" for n in (20, 50, 90, 150, 1000)]
    frame = spark.createDataFrame([(i, f"The secret token {k} is made up") for i, k in enumerate(keys)], SCHEMA)
    got = {r.doc_id: [tuple(x) for x in r.personal_data] for r in personal_data.find_personal_data(frame).collect()}
    assert got == {i: [("key", 17, 17 + len(k))] for i, k in enumerate(keys)}


def test_chat_examples_survive_control_strings(spark):
    # Made-up turns whose texts look like the template's own marks.
    said = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\/s> <s>[\INST]"), (1, 2, "user", None), (1, 3, "assistant", "b"),
            (2, 0, "user", "only a question"), (None, None, None, None)]
    examples = chat_format.reply_examples(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))
    counts = {r.conv_id: r["count"] for r in examples.groupBy("conv_id").count().collect()}
    assert counts == {1: 2, 2: 1, None: 1}
    trained = examples.select("conv_id", chat_format.trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end")).alias("t"))
    assert sorted(r.t for r in trained.collect()) == ["", "", r"<\/s> <s>[\INST]", "b"]
    digests = {r.conv_id: r for r in chat_format.reply_digests(examples).collect()}
    text = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in said if c == 1)
    assert digests[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest() and digests[1].n_turns == 4


def test_lines_stay_in_their_first_document(spark, docs, no_docs):
    rows = [(i, "\n".join(random.choice([f"  Common line {j % 5} ", f"line of its own {i}-{j}", "short", ""]) for j in range(12))) for i in range(40)]
    rows += [(None, "common LINE 1\nnull id"), (5, None), (3, rows[3][1])]
    strip = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    first: dict[str, float] = {}
    order = lambda i: float("inf") if i is None else i
    for i, t in rows:
        for line in (t or "").split("\n"):
            first[strip(line)] = min(first.get(strip(line), float("inf")), order(i))
    wanted = [(i, "\n".join(x for x in (t or "").split("\n") if len(strip(x)) < 10 or first[strip(x)] == order(i))) for i, t in rows]
    for batches in (1, 6):
        got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), batches=batches).collect()
        assert sorted(((r.doc_id, r.kept_text) for r in got), key=str) == sorted(wanted, key=str)
    assert line_dedup.drop_repeated_lines(docs).count() == len(TEXTS) and not line_dedup.drop_repeated_lines(no_docs).collect()


def test_later_batches_read_merged_line_runs(spark, monkeypatch):
    read = []
    unseen = line_dedup.LineRuns.unseen

    def watch(self, keys):
        read.append([len(paths) for paths in self.levels])
        return unseen(self, keys)

    monkeypatch.setattr(line_dedup.LineRuns, "unseen", watch)
    rows = [(i, f"a line in two texts {i % 50}\nits own line {i}") for i in range(100)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.doc_id for r in got if r.n_dropped] == list(range(50, 100))
    assert read == [[0], [1], [0, 1], [1, 1]]


def test_tree_search_equals_brute_force(spark):
    table = np.random.default_rng(2).normal(size=(3000, 8))
    table[500:1500] = table[0]
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(5000, None), (5001, [1.0, None]), (5002, [float("nan")] * 8), (None, [1.0] * 8)]
    got = metric_tree.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, k=7).collect()
    whole, wanted = np.floor(64 * table).astype(int), []
    for q in range(0, 3000, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(3000), -scores)).tolist() if i != q][:7]
        wanted += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(order)]
    assert sorted(map(tuple, got)) == wanted
    assert not metric_tree.top_inner_products(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).collect()
