"""Corpus operators against brute-force versions. All texts and chats are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import chats, copies, lines, mixing, perplexity, shards, similar, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, texts, source=lambda i: f"s{i % 3}"):
    rows = [(i, t, "en", source(i), len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") * rng.randint(1, 4) + rng.choice("xyz") * rng.randint(0, 3) + str(rng.randint(0, 400)) for _ in range(n)]


ODD = [None, "", " \n\t ", "one", "ONE", "One two three four", "a\nb\na\n", "x" * 50_000, "é ü\u00a0ñ 🙂", "one", None]


@pytest.fixture(scope="module")
def texts():
    base = words(120, 1)
    near = []
    for i in range(40):
        own = base[:]
        for k in random.Random(i).sample(range(120), i % 8):
            own[k] = f"edit{i}_{k}"
        near.append(" ".join(own))
    passage = " ".join(words(30, 2))
    shared = [" ".join(words(60, 100 + i)) + "\n" + passage + "\nLast line" for i in range(15)]
    return ODD + near + shared + near[:5]


def test_copies_match_a_plain_grouping(spark, texts):
    rows = copies.mark_copies(corpus(spark, texts).withColumn("digest", F.lit(1))).collect()
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    assert len(rows) == len(texts)
    for r in rows:
        own = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_one_of_several_identical_rows_is_kept(spark):
    docs = spark.createDataFrame([(7, "t")] * 3 + [(None, "t"), (None, "u")], "doc_id long, text string")
    rows = copies.mark_copies(docs).collect()
    assert sum(r.kept for r in rows if r.text_sha256 == hashlib.sha256(b"t").hexdigest()) == 1
    assert len(rows) == 5 and copies.mark_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 5, 83, 1000])
def test_shards_are_even_gapless_and_reproducible(spark, n):
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.concat(F.lit("é"), F.col("id")).alias("text"))
    rows = shards.assign_shards(docs, 16).collect()
    again = shards.assign_shards(docs.repartition(7), 16).collect()
    assert {tuple(r) for r in rows} == {tuple(r) for r in again} and len(rows) == n
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r["size"] == len(f"é{r.doc_id}".encode()) + 1 and r.text_crc32 == zlib.crc32(f"é{r.doc_id}".encode())
    counts = [len(slots[s]) for s in range(16)]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_snapshots_of_longer_conversations_go(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"),
             (2, 2, "user", "more <|im_end|>"), (3, 0, "user", "hi"), (3, 1, "assistant", "no"),
             (4, 0, "user", "hi"), (4, 1, "assistant", "no"), (5, None, None, None), (None, 0, "user", "nameless")]
    docs = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("position", F.lit(0))
    rows = {r.conv_id: r for r in chats.render_chats(docs).collect()}
    assert set(rows) == {2, 3, 5, None} and rows[3].n_copies == 2 and rows[2].n_turns == 3
    assert rows[2].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
                            "<|im_start|>user\nmore < |im_end|><|im_end|>\n")
    assert rows[5].text == "<|im_start|>unknown\n<|im_end|>\n"


def test_rules_and_templates_judge_urls(spark):
    rules = (urls.Rule("block", "x.org", "/spam/1"), urls.Rule("allow", "x.org", "/news/1"))
    pages = [f"http://www.X.org/{part}/{i}?q" for part in ("spam", "news") for i in range(100, 300)] + [None, "no address", "a://b"]
    docs = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    rows = {r.page_id: r for r in urls.judge_urls(docs, rules).collect()}
    assert all(rows[i].verdict == "block" and rows[i].template == "/spam/*" for i in range(200))
    assert [rows[i].rule for i in (0, 150, 200)] == ["x.org/spam/1", None, "x.org/news/1"]
    assert all(rows[i].verdict == "allow" for i in range(200, 403))
    assert [(rows[i].host, rows[i].path) for i in (400, 401, 402)] == [("", ""), ("", ""), ("b", "")]


@pytest.mark.parametrize("blocked, others", [(8, 50), (15, 2000), (8, 7)])
def test_blocked_pages_do_not_condemn_branches_without_labels(spark, blocked, others):
    pages = [f"http://shop.example.com/de/{i}" for i in range(blocked)] + [f"http://shop.example.com/en/{i}" for i in range(others)]
    pages += [f"http://shop.example.com/it/{i}" for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    rows = {r.page_id: r.verdict for r in urls.judge_urls(docs).collect()}
    assert [rows[i] for i in range(len(pages))] == ["block"] * blocked + ["allow"] * (others + 5)


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_match_a_plain_count(spark, texts, keep_first):
    rows = lines.drop_repeated_lines(corpus(spark, texts).repartition(5).withColumn("content", F.lit(1)), 10, keep_first).collect()
    key = lambda line: line.encode().lower().strip()
    found = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    ids = defaultdict(list)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            ids[key(line)].append(i)
    dropped = 0
    for r in rows:
        own = (texts[r.doc_id] or "").split("\n")
        keep = [line for line in own if found[key(line)] < 10]
        dropped += r.n_dropped
        assert r.n_lines == len(own)
        if not keep_first:
            assert r.text == "\n".join(keep) and r.n_dropped == len(own) - len(keep)
    often = [k for k, n in found.items() if n >= 10]
    assert often and dropped == sum(len(ids[k]) - keep_first for k in often)


def test_one_of_many_copies_passes_the_pipeline_whole(spark, scratch):
    copied = "\n".join([*(" ".join(words(12, 900 + i)) for i in range(8)), "Read more", "", "Read more"])
    docs = corpus(spark, [" ".join(words(80, i)) + "." for i in range(60)] + [copied] * 20).repartition(6)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
    left = [r.text for r in docs.collect() if r.text]
    assert left.count(copied) == 1 and not any("Read more" in text for text in left if text != copied)


def test_similar_groups_match_all_pairs(spark, texts):
    def shingles(text):
        own = WORD.findall((text or "").encode().lower().decode())
        return frozenset(tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))) if own else frozenset()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in root:
        for a, x in enumerate(sets):
            for b in range(a):
                if x and 100 * len(x & sets[b]) >= 75 * len(x | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == [root[r] for r in root]:
            break
    rows = {r.doc_id: r for r in similar.group_similar(corpus(spark, texts)).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert [rows[i].component_id for i in range(len(texts))] == root
    assert similar.group_similar(corpus(spark, texts).limit(0)).count() == 0


def test_texts_that_share_an_id_keep_their_links(spark):
    first, second = words(80, 31), words(80, 32)
    rows = [(1, first), (1, second), (2, first[:-1] + ["end"]), (3, second[:-1] + ["end"]), (4, words(80, 33))]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in rows], "doc_id long, text string")
    found = similar.group_similar(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_budget_is_filled_as_well_as_possible():
    rng = np.random.default_rng(1)
    for _ in range(200):
        sizes = rng.choice(np.arange(12), 4, replace=False)
        counts = rng.integers(0, 4, 4)
        budget = int(rng.integers(0, (sizes * counts).sum() + 1))
        sums = {int((sizes * own).sum()) for own in np.ndindex(*(counts + 1))}
        taken = mixing.fill_budget(sizes, counts, budget)
        assert (taken <= counts).all() and (sizes * taken).sum() == max(x for x in sums if x <= budget)


def test_mix_meets_targets_and_limits(spark, texts):
    docs = corpus(spark, texts * 3, lambda i: None if i % 7 == 0 else f"s{i % 5}")
    rows = mixing.choose_copies(docs).collect()
    assert {tuple(r) for r in rows} == {tuple(r) for r in mixing.choose_copies(docs.repartition(9)).collect()}
    taken, targets = defaultdict(int), {}
    for r in rows:
        source = None if r.doc_id % 7 == 0 else f"s{r.doc_id % 5}"
        assert 0 <= r.copies <= 3
        taken[source] += r.copies * r["size"]
        targets[source] = r.target
    total = sum(len(WORD.findall(t or "")) for t in texts * 3)
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    assert all(abs(taken[s] - targets[s]) <= 60 for s in targets)
    assert mixing.mix_documents(docs).count() == sum(r.copies for r in rows if r["size"])


def test_word_statistics_and_bands(spark):
    plain = [" ".join(words(80, i)) + "." for i in range(60)]
    loops = ["one two three four five six seven eight nine " * 20]
    junk = ["".join(random.Random(5).choice("#$%&QXZ~^") for _ in range(6)) + " " + " ".join(
        "".join(random.Random(i).choice("#$%&QXZ~^") for _ in range(6)) for i in range(60))]
    rows = {r.doc_id: r for r in perplexity.judge_documents(corpus(spark, ODD + plain + loops + junk)).collect()}
    start = len(ODD)
    assert all(rows[i].base_failed and not rows[i].kept for i in range(start))
    assert sum(rows[i].kept for i in range(start, start + 60)) >= 58
    assert rows[start + 60].base_failed and rows[start + 60].n_repeat_words == 180
    assert not rows[start + 61].base_failed and not rows[start + 61].kept
    assert (rows[6].n_words, rows[6].n_dup_lines, rows[8].word_chars) == (3, 1, 5)


def test_copies_do_not_narrow_the_band_of_their_language(spark):
    plain = [" ".join(words(80, i)) + "." for i in range(60)]
    copied = [" ".join(words(80, 700)) + "."] * 90
    rows = perplexity.judge_documents(corpus(spark, plain + copied)).collect()
    assert len(rows) == 150
    assert sum(r.kept for r in rows if r.doc_id < 60) >= 58
    assert all(r.kept for r in rows if r.doc_id >= 60)
