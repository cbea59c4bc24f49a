"""Source and filter audits and sequence packing against brute force.

All texts and labels below are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from cinelake.llm import filter_audit, packing, source_divergence

DOCS = "doc_id long, text string, lang string, source string, item string, value int, part string"
ODD_TEXTS = [None, "", " \n\t ", "One", "É two\nÉ two", "a b c d e " * 400, "x" * 5000, "Same é $", "same é $", "<|endoftext|> it's"]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    letters = "abcdefgh"
    texts = ODD_TEXTS * 2
    for i in range(260):
        words = ["".join(rng.choices(letters[: 3 + i % 4], k=rng.randint(1, 2))) for _ in range(rng.randint(1, 130))]
        words += [f"É{i % 7}ß-Ab", "UPPER CASE"][: rng.randint(0, 2)] * rng.randint(1, 9)
        texts.append(" ".join(words))
    langs, sources = [None, "", "en", "en", "en", "de"], [None, "a", "b", "b", "b", "ç", ""]
    return [(i * 7 % 1009, t, rng.choice(langs), rng.choice(sources), "x", 1, "y") for i, t in enumerate(texts)] + [(2000, "lone", "fr", "a", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, DOCS).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def small(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def expected_sources(rows, least, top):
    counts, found, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source, terms = lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [small(t) for t in terms]
        groups[lang].add(source)
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        found[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in found[lang].items() if n >= least]

        def shares(key, kept=kept):
            total = sum(counts[key][t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[key][t] + 5) // total for t in kept}

        whole = shares(lang)
        for source in sources:
            own = shares((lang, source))
            pairs = [(-sum(abs(own[t] - q) for t, q in shares((lang, other)).items()), other.encode()) for other in sources - {source}]
            terms = [(whole[t] - own[t], t.encode()) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
            for part, found_items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found_items, 1)}
    return out


@pytest.mark.parametrize(("least", "top", "block"), [(30, 50, 500_000), (2, 5, 40), (10_000, 3, 40)])
def test_sources_match_brute_force(docs, corpus, monkeypatch, least, top, block):
    monkeypatch.setattr(source_divergence, "BLOCK_SHARES", block)
    rows = [tuple(r) for r in source_divergence.audit_sources(docs, least, top).collect()]
    assert len(set(rows)) == len(rows)
    assert set(rows) == expected_sources(corpus, least, top)


def test_no_documents_give_no_audits(spark, no_docs):
    assert source_divergence.audit_sources(no_docs).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interactions(filter_audit.failure_counts(no_docs, labels)).count() == 0


def test_skyband_keeps_what_few_rows_beat():
    rng = np.random.default_rng(2)
    high, low = rng.integers(0, 30, 700), rng.integers(0, 30, 700)
    beaten = np.array([((high[:i] >= high[i]) & (low[:i] <= low[i])).sum() for i in range(700)])
    assert (source_divergence.skyband(high, low, 4, rows=64) == (beaten < 4)).all()


def test_filter_steps_match_every_order(spark, docs, corpus):
    rng = random.Random(1)
    labels = [(r[0], rng.choice([0, 1, None]), rng.choice([0, 1, None])) for r in corpus if rng.random() < 0.7] + [(None, 1, 1)]
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    first = {}
    for i, text, *_ in sorted(corpus, key=lambda r: r[0]):
        first.setdefault(text or "", i)

    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        capitals = len(re.findall("[A-Z]", text))
        tests = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text), re.search(r"[#$%&*|]", text), first[text] < i)
        return {f for f, bad in zip("ABCDE", tests, strict=True) if bad}

    parts = defaultdict(list)
    for i, text, lang, *_ in corpus:
        parts[lang or ""].append((fails(i, text or ""), *marks.get(i, (False, False))))
    want, shapley = {}, Counter()
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            for k, f in enumerate(order):
                gone = [r for r in rows if f in r[0] and not r[0] & set(order[:k])]
                shapley[part, f] += len(gone)
                fail = sum(f in r[0] for r in rows)
                alone = sum(r[0] == {f} for r in rows)
                kept = sum(not r[0] & set(order[: k + 1]) for r in rows)
                want[part, "".join(order), k + 1] = (kept, len(gone), fail - len(gone), alone, sum(r[1] for r in gone), sum(r[2] for r in gone))
    table = filter_audit.interactions(filter_audit.failure_counts(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    got = {tuple(r[:3]): tuple(r[3:]) for r in table.collect()}
    assert got == {(p, o, s): (*row, shapley[p, o[s - 1]]) for (p, o, s), row in want.items()}
    assert table.count() == len(got)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_packed_sequences_hold_every_document(docs, no_docs, corpus, tokenizer_file, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "NUMBERED", 40)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    packed = packing.pack(packing.document_pieces(docs, tokenizer_file, 128), 128).cache()
    rows, sequences = packed.collect(), defaultdict(list)
    texts = defaultdict(list)
    for r in rows:
        texts[r["doc_id"]].append((r["piece"], r["start"], r["length"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"], bytes(r["ids"])))
    for i, text, *_ in corpus:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(texts[i])
        assert sum((p[3] for p in pieces), []) == ids
        assert [p[0] for p in pieces] == list(range(-(-len(ids) // 128)))
        assert all(length == 128 for _, _, length, _ in pieces[1:])
        assert [p[1] for p in pieces] == [sum(q[2] for q in pieces[:k]) for k in range(len(pieces))]
    assert len(texts) == len(corpus)
    joined = {r["sequence_id"]: bytes(r["ids"]) for r in packing.joined_sequences(packed).collect()}
    for number, parts in sequences.items():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128 and joined[number] == b"".join(p[2] for p in sorted(parts))
    assert packing.pack(packing.document_pieces(no_docs, tokenizer_file)).count() == 0


def best_fit_decreasing(counts):
    gaps, n = [0] * len(counts), 0
    for length in range(len(counts) - 1, 0, -1):
        for _ in range(counts[length]):
            gap = next((g for g in range(length, len(gaps)) if gaps[g]), 0)
            n += not gap
            gaps[gap] -= bool(gap)
            gaps[(gap or len(gaps) - 1) - length] += 1
    return n


def test_plan_needs_no_more_sequences_than_best_fit():
    rng = np.random.default_rng(5)
    for low, high, n in ((1, 1025, 3000), (1, 90, 3000), (300, 900, 900), (10, 11, 500), (340, 350, 700)):
        counts = np.bincount(rng.integers(low, high, n), minlength=1025)
        plan = packing.packing_plan(counts)
        assert -(-int(counts @ np.arange(1025)) // 1024) <= plan.sequences <= best_fit_decreasing(counts.tolist())


def test_lengths_out_of_range_are_an_error(spark):
    with pytest.raises(ValueError, match="tokens"):
        packing.pack(spark.createDataFrame([(9,)], "length long"), 8)
