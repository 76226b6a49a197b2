"""Search, phrases and toxicity against plain versions over small texts that are made up for the tests."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import perplexity, phrases, search, toxicity, wordmodel

ODD = [None, "", " .;\n\t ", "one", "ONE two", "Straße, straße! É é", "a\tb  c\x0bd", "x" * 30_000, "one", "12 a12 A12-b"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def invented(n, size, seed):
    rng = random.Random(seed)
    common = ["the", "of", "and", "Is", "to"]
    return [" ".join(rng.choice(common) if rng.random() < 0.6 else f"w{int(rng.paretovariate(0.7)) % 500}"
                     for _ in range(rng.randint(1, size))) + rng.choice(["", ".", ", new york city\n"]) for _ in range(n)]


def corpus(spark, texts, langs=("en", "de", None)):
    rows = [(i, t, langs[i % len(langs)], f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_search_ranks_as_a_full_scan_does(spark):
    texts = ODD + invented(900, 60, 1)
    texts += texts[300:320]
    asked = [("a", "the of w1 w2 w3 new york"), ("b", "the and of is to"), ("c", "STRASSE straße é 12"), ("d", None), ("e", "nowhere"), ("a", "w7"), (None, "one")]
    items = spark.createDataFrame(asked, "item_id string, text string")
    found = {tuple(r) for r in search.search_documents(corpus(spark, texts), items, items_per_pass=3).collect()}
    split = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [Counter(split.findall(lower(t))) for t in texts]
    docs, total = sum(map(bool, held)), sum(c.total() for c in held)
    holders = Counter(w for c in held for w in c)
    queries = defaultdict(set)
    for item, text in asked:
        queries[item] |= set(split.findall(lower(text)))
    want = set()
    for item, terms in queries.items():
        scores = []
        for i, c in enumerate(held):
            norm = 8 * (10 + 90 * c.total() * docs // total)
            score = sum(math.floor(1000 * math.log((2 * docs + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + norm)) for w in terms if c[w])
            if score > 0:
                scores.append((-score, i))
        want |= {(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10])}
    assert found == want


def test_search_of_empty_tables_is_empty(spark):
    none = spark.createDataFrame([], "item_id string, text string")
    some = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert search.search_documents(corpus(spark, ODD), none).count() == 0
    assert search.search_documents(corpus(spark, []), some).count() == 0


@pytest.mark.parametrize("absorbed", [100, 60])
def test_phrases_match_a_plain_count(spark, absorbed):
    texts = ODD + invented(400, 50, 2) + ["ice  cream\tvan stops here"] * 7
    least, top = 5, 40
    counts, total = Counter(), Counter()
    rows = corpus(spark, texts)
    for r in rows.collect():
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(r.text)):
            words = re.findall("[^\x20\x09]+", piece)
            total[r.lang or "und"] += len(words)
            counts.update((r.lang or "und", *words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    often = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    inside = {(lang, *p[i:i + n]) for (lang, *p), a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
              if 100 * a >= absorbed * counts[(lang, *p[i:i + n])]}
    ranked = defaultdict(list)
    for (lang, *p), a in often.items():
        if (lang, *p) not in inside:
            parts = [(counts[(lang, *p[:k])], counts[(lang, *p[k:])]) for k in range(1, len(p))]
            score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(parts))
            ranked[lang].append((-score, -a, " ".join(p).encode(), *parts[k]))
    want = {(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
            for lang, own in ranked.items() for i, (score, a, p, left, right) in enumerate(sorted(own)[:top])}
    found = phrases.mine_phrases(rows, least=least, top=top, absorbed=absorbed, bits=12)
    assert {tuple(r) for r in found.collect()} == want


def test_phrases_of_an_empty_table(spark):
    assert phrases.mine_phrases(corpus(spark, [])).count() == 0


def test_nearest_examples_match_all_cosines():
    rng = np.random.default_rng(3)
    counts = (rng.random((700, 40)) < 0.08) * rng.integers(1, 5, (700, 40))
    rarity = rng.random(40) + 0.5
    table = pa.table({"doc_id": range(700), "toxic": (rng.random(700) < 0.2).astype(int), "terms": [np.flatnonzero(c).astype(np.int32) for c in counts],
                      "counts": [c[c > 0].astype(np.int32) for c in counts]})
    index = toxicity.ExampleIndex(table, rarity)
    weight = np.where(counts > 0, rarity * (1 + np.log(np.maximum(counts, 1))), 0)
    unit = weight / np.maximum(np.sqrt((weight ** 2).sum(axis=1, keepdims=True)), 1e-12)
    for row in range(0, 700, 7):
        terms = np.flatnonzero(counts[row])
        found = index.nearest(terms, counts[row][terms], 10)
        if not len(terms):
            assert set(index.ids[found.examples]) == set(np.flatnonzero(counts.sum(axis=1) == 0))
            continue
        cosine = unit @ unit[row]
        least = max(np.sort(cosine)[-10], 1e-9)
        assert set(index.ids[found.examples]) == set(np.flatnonzero(cosine >= least - 1e-9))
        assert np.allclose(found.likeness, cosine[index.ids[found.examples]])


def test_toxicity_finds_held_out_insults_and_shows_examples(spark):
    rng = random.Random(5)
    texts = invented(600, 60, 4)
    toxic = [int(i % 6 == 0) for i in range(600)]
    for i in range(0, 600, 6):
        texts[i] += " " + " ".join(rng.sample(["grumblor", "snorkwit", "blatherling", "mopshaken"], 3))
    docs = corpus(spark, texts + ODD).withColumnRenamed("n_chars", "toxic")
    known = [(i, toxic[i]) for i in range(600) if i % 4] + [(1, None), (5000, 1), (None, 0), (2, 0)]
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, spark.createDataFrame(known, "doc_id long, toxic int")).collect()}
    assert len(rows) == len(texts) + len(ODD)
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert all((rows[i].score >= 0.3) == bool(toxic[i]) for i in range(600))
    assert all(toxic[n] for n in rows[0].neighbours) and rows[6].doc_id not in rows[6].neighbours


def test_toxicity_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(corpus(spark, ODD), labels).collect()} == {0.0}
    some = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(corpus(spark, []), some).count() == 0


def test_languages_without_any_text_are_judged(spark):
    docs = spark.createDataFrame([(1, None, "pt"), (2, "", "pt"), (3, "some words", "en-US"), (4, None, None)], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in perplexity.judge_documents(docs).collect()}
    assert len(rows) == 4 and all(r.base_failed and not r.kept for r in rows.values())


def test_stages_pass_on_extra_columns_and_empty_tables(spark):
    extra = ["id", "content", "copies", "turn", "own", "row", "key", "n_words", "component_id"]
    texts = [None, ""] + [t + " " + t.upper() for t in invented(40, 80, 6)]
    docs = corpus(spark, texts)
    for number, name in enumerate(extra):
        docs = docs.withColumn(name, docs.doc_id * 100 + number)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        for r in kept.collect():
            assert [r[name] for name in extra] == [r.doc_id * 100 + number for number in range(len(extra))]
        assert stage(spark, docs.limit(0), "").count() == 0


def test_pair_counts_and_scores_equal_a_plain_count(spark):
    """Every text's surprisal from the fragments equals the one from plain counts of the other texts."""
    rng = random.Random(5)
    lines = [" ".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 40))) for _ in range(60)] + ["", "zz a b", "zz"]
    docs = spark.createDataFrame([(text, "en", text) for text in lines + lines[:1] * 5], "id string, lang string, text string")
    texts = docs.select(F.xxhash64("text").alias("content"), "lang", "text")
    model, table = wordmodel.fit_words(texts, wordmodel.copied_texts(texts))
    pairs = Counter()
    known = {word for word in "abcdefghij"} | {"zz"}
    for text in set(lines):
        own = [word if word in known else None for word in text.split()]
        pairs.update(zip([None, *own], own))
    total = Counter()
    for (before, _), n in pairs.items():
        total[before] += n
    assert len(model.vocabulary) == len(known) and model.total.sum() == sum(pairs.values())
    assert sorted(model.total) == sorted([total[word] for word in known] + [total[None]])
    assert sorted(model.counts) == sorted(n for n in pairs.values() if n > 1)
    # Without frequent pairs at hand, a task must get the same scores from the fragments.
    bare = model._replace(pairs=model.pairs[:0], counts=model.counts[:0])
    sent = spark.sparkContext.broadcast(bare)
    gains = {r.content: r.gain for r in wordmodel.fragment_gains(texts, table, sent, bare.fragments).collect()}
    rows = Counter(r.content for r in texts.collect())
    for r in texts.distinct().collect():
        data = np.frombuffer(r.text.encode(), dtype=np.uint8)
        assert bare.score(data, "en")[0] - gains.get(r.content, 0.0) / rows[r.content] == pytest.approx(model.score(data, "en")[0])


def test_two_copies_count_once_in_a_large_corpus(spark):
    blank = spark.range(1 << 21).select(F.lit("en").alias("lang"), F.lit(None).cast("string").alias("text"))
    few = spark.createDataFrame([("en", text) for text in ["a b", "a b", "b a c", "c a"]], "lang string, text string")
    texts = blank.union(few).select(F.xxhash64("text").alias("content"), "lang", "text")
    model, _ = wordmodel.fit_words(texts, wordmodel.copied_texts(texts))
    assert model.total.sum() == 7


def test_languages_share_a_copied_text(spark):
    rows = [("en", "a b"), ("en", "a b"), ("de", "a b"), ("en", "b c"), ("de", "b c")]
    texts = spark.createDataFrame(rows, "lang string, text string").select(F.xxhash64("text").alias("content"), "lang", "text")
    shares = {(r.lang, r.text): r.share for r in wordmodel.copied_texts(texts).texts.collect()}
    assert shares == pytest.approx({("en", "a b"): 2 / 3, ("de", "a b"): 1 / 3, ("en", "b c"): 0.5, ("de", "b c"): 0.5})


def test_a_fragment_answers_all_texts_that_ask_together_in_one_row(spark):
    lines = [f"a b c d {i % 7} {i % 11}" for i in range(70)]
    texts = spark.createDataFrame([(i, "en", text) for i, text in enumerate(lines)], "content long, lang string, text string")
    model, table = wordmodel.fit_words(texts, wordmodel.copied_texts(texts))
    bare = model._replace(pairs=model.pairs[:0], counts=model.counts[:0])
    asked = list(wordmodel.ask_fragments(texts.toArrow().to_batches(), bare))
    order = [("fragment", "ascending"), ("asks", "ascending")]
    rows = pa.concat_tables([table.toArrow().cast(asked[0].schema), pa.Table.from_batches(asked)]).sort_by(order)
    answers = list(wordmodel.answer(rows.to_batches(), bare))
    assert sum(map(len, answers)) == sum(map(len, asked)) <= bare.fragments
    found = pa.Table.from_batches(list(wordmodel.add_answers(answers)))
    assert sorted(found.column("content").to_pylist()) == list(range(70))


def test_counting_phrases_takes_little_memory():
    texts = [" ".join(f"w{i * k % 977}" for k in range(20_000)) for i in range(1, 101)]
    batch = pa.record_batch([pa.array(["en"] * len(texts)), pa.array(texts)], names=["lang", "text"])
    tracemalloc.start()
    counted = sum(pa.compute.sum(out.column("n")).as_py() for out in phrases.count_hashes([batch], None, 1 << 20))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 100 * (20_000 + 19_999) and peak < 100 << 20


def test_holders_of_terms_are_summed_before_they_are_shuffled():
    terms = pa.array([[0, 2], [2], [], [2, 3]], pa.list_(pa.int32()))
    batches = [pa.record_batch([terms], names=["terms"])] * 5
    found = pa.Table.from_batches(list(toxicity.count_holders(batches, 5))).to_pydict()
    assert found == {"term": [0, 2, 3], "n": [5, 15, 5]}
