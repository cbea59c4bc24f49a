"""Corpus operators against brute force, exact round trips and held-out texts.

All texts, urls and labels below are made up for the tests.
"""

import hashlib
import os
import random
import re
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from cinelake.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality_knn, quality_rules, toxicity
from cinelake.llm import token_counts, url_rules
from cinelake.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "One", "É two\nÉ two\none\n\n", "a b c d e " * 4000, "x" * 50_000, "same line here\nSAME line here"]


def lowered(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def prose(rng, n):
    return " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Odd texts, copies, chains of near copies and unrelated texts."""
    rng = random.Random(4)
    texts = ODD_TEXTS + ODD_TEXTS + [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    for _ in range(4):
        words = prose(rng, 200).split()
        for _ in range(12):
            words[rng.randrange(200)] = f"n{rng.randint(0, 5000)}"
            texts.append(" ".join(words))
    return [(3 * i, t, [None, "en", "de"][i % 3], [None, "a", "b", "c"][i % 4], None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_exact_dedup_keeps_the_largest_id(spark, docs, corpus):
    index = exact_dedup.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", buckets=4)
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs, index).collect()}
    same = {}
    for i, text, *_ in corpus:
        same.setdefault(lowered(text), []).append(i)
    for i, text, *_ in corpus:
        group = same[lowered(text)]
        digest = hashlib.sha256(lowered(text).encode()).hexdigest()
        assert tuple(got[i]) == (i, max(group), len(group), i == max(group), digest)
    assert index.add(docs).count() == 0
    assert index.rows().count() == len(same)


def test_near_duplicates_match_brute_force(docs, no_docs, corpus):
    sets = {}
    for i, text, *_ in corpus:
        w = WORD.findall(lowered(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r[0]: tuple(r[1:]) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_dedup.near_duplicates(no_docs).count() == 0


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_longest_url_rule_wins(spark):
    urls = ["http://a.NET/x", "https://w.example.net/en/1?q", "http://example.com/de/", "ftp://x.org/fr/#a", "http://net", None, "plain", "http://a.net/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "host string, path string, verdict string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules, spread=3).collect()}
    nothing = (None, "allow")
    assert got == {
        0: ("net/", "block"), 1: ("example.net/en/", "allow"), 2: ("example.com/de/", "block"), 3: ("org/fr/", "allow"),
        4: nothing, 5: nothing, 6: nothing, 7: ("net/", "block"),
    }


def test_text_measures_and_binomial_bounds(spark, docs, corpus):
    got = {r["doc_id"]: r for r in quality_rules.text_measures(docs).collect()}
    for i, text, *_ in corpus:
        w = WORD.findall(text or "")
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        seen = {}
        for k, window in enumerate(windows):
            seen.setdefault(window, []).append(k)
        covered = {k + j for places in seen.values() if len(places) > 1 for k in places for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == want
    tail = spark.createDataFrame([(0, 100), (3, 100)], "k long, n long").select(quality_rules.binomial_tail("k", "n", 0.05))
    assert [r[0] for r in tail.collect()] == pytest.approx([0.95**100, 0.2578386], rel=1e-5)


def test_bad_texts_are_rejected_where_labels_prove_the_cutoffs(spark):
    rng = random.Random(11)
    rows = []
    for lang, n_good in (("en", 1000), ("de", 100)):
        rows += [(lang, prose(rng, 20), 1) for _ in range(n_good)]
        # Symbols strewn into texts, made up for the test.
        rows += [(lang, prose(rng, 20).replace(" w", " #*w"), 0) for _ in range(40)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string, good int")
    judged = quality_rules.judge_quality(table.drop("good"), table.select("doc_id", "good")).select("doc_id", "kept")
    kept = judged.join(table, "doc_id").where("kept").groupBy("lang", "good").count().collect()
    assert {tuple(r) for r in kept} == {("en", 1, 1000), ("de", 1, 100), ("de", 0, 40)}


def test_mixture_meets_its_targets(docs, no_docs):
    rows = mixing.mixture_report(docs, block_words=64, shards=3).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    for source in (None, "a", "b", "c"):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in own) == int(own[0]["target"])
    mixed = mixing.mix_documents(docs, block_words=64, shards=3)
    assert mixed.columns == [*docs.columns, "shard"]
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == sum(r["taken"] for r in rows)
    assert mixing.mixture_report(no_docs).count() == 0


def test_bpe_round_trip_and_offsets(spark, docs, corpus):
    ranks = byte_bpe.SharedRanks(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "text"), ranks, offsets=True)
    got = {r["doc_id"]: r for r in byte_bpe.decode_ids(encoded, ranks).collect()}
    for i, text, *_ in corpus:
        assert bytes(got[i]["decoded"]).decode() == (text or "")
        starts = np.frombuffer(got[i]["starts"], "<i8")
        assert len(starts) == got[i]["n_tokens"] and (np.diff(starts) >= 0).all()


def test_token_files_are_counted_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(3)
    want = {}
    for k, closed in enumerate((True, False)):
        sizes = rng.integers(0, 40, 50)
        sizes[-1] = 7
        ids = np.concatenate([np.append(rng.integers(0, 9, n), 9) for n in sizes])
        ids[: len(ids) if closed else -1].astype("<u2").tofile(tmp_path / f"{k}.bin")
        want |= {(f"{k}.bin", i): int(n) for i, n in enumerate(sizes)}
    (tmp_path / "empty.bin").write_bytes(b"")
    rows = token_counts.count_tokens(spark, str(tmp_path), separator=9, block_ids=16).collect()
    assert {(r["file"].rsplit("/", 1)[1], r["document"]): r["n_tokens"] for r in rows} == want


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        bad = i % 3 == 0
        words = prose(rng, 60).split()
        if bad:
            words = [w + "***" for w in words]
            words[30] = "vilething" + str(rng.randint(0, 9))
        rows.append((i, " ".join(words), int(bad)))
    table = spark.createDataFrame([*rows, (1000, None, None)], "doc_id long, text string, label int")
    docs, labels = table.drop("label"), table.drop("text")
    for scored in (
        toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels)),
        quality_knn.quality_scores(docs, quality_knn.fit(quality_knn.training_sample(docs, labels, "doc_id", "text", 200))),
    ):
        held = scored.join(labels, "doc_id").where(toxicity.held_out("doc_id") & F.col("label").isNotNull()).collect()
        assert np.mean([(r["score"] >= 0.6) == r["label"] for r in held]) > 0.97
        assert 0 <= scored.where("doc_id = 1000").first()["score"] <= 1
