"""Near-duplicates, fingerprints, quality models and language-model scores against brute force."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm import ngram_trie, quality_rules, simhash, unlabelled_learning
from farebox.llm.components import connected_components
from farebox.llm.weighted_sampling import add_fingerprints, signatures


def groups(pairs, nodes):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (500, 400), (400, 500)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == groups([p for p in links if p[0] != p[1]], {n for p in links for n in p})


@pytest.mark.parametrize("spread", [3, 12])
def test_links_connect_what_all_pairs_would(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(0, 2 ** 63, 4).tolist()
    values = {c ^ sum(1 << int(b) for b in rng.choice(60, rng.integers(0, spread), replace=False)) for c in centres for _ in range(150)}
    want = groups([p for p in combinations(sorted(values), 2) if (p[0] ^ p[1]).bit_count() <= 3], values)
    found = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert all(((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3 for a, b in found)
    assert groups(found, values) == want


def test_a_long_list_is_split_without_losing_links():
    # So many values of 16 bits that steps of up to three bits lead from each to every other.
    values = np.unique(np.random.default_rng(1).integers(0, 2 ** 16, 9000).astype(np.uint64))
    links = np.concatenate(list(simhash._long_list(values, list(range(16)), 3)), axis=1)
    assert (np.bitwise_count(links[0] ^ links[1]) <= 3).all()
    parent = {int(v): int(v) for v in values}

    def root(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in links.T.tolist():
        parent[root(a)] = root(b)
    assert len({root(int(v)) for v in values}) == 1


def test_near_duplicates_of_odd_rows(spark, documents):
    got = simhash.near_duplicates(documents).collect()
    by = {r.doc_id: r for r in got if r.doc_id not in (None, 3)}
    assert len(got) == documents.count() and by[8].component_id == 0
    assert by[1].fingerprint == by[2].fingerprint == 0 and by[2].component_id == 1
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_signatures_estimate_the_generalised_jaccard_similarity():
    a, b = "x x x y z " * 3 + "only here", "x y z " * 4 + "but there"
    one, two = Counter(a.split()), Counter(b.split())
    want = sum((one & two).values()) / sum((one | two).values())
    first = signatures(pa.array([a, b, None, "", a]), 4000)
    assert abs((first[0] == first[1]).mean() - want) < 0.04
    assert (first[0] == first[4]).all() and (first[2] == first[3]).all() and (first[0] == first[2]).mean() < 0.01
    # The outcome doesn't depend on what else is in the batch.
    assert (signatures(pa.array(["z only", b]), 4000)[1] == first[1]).all()


def corpus(spark):
    """Made-up documents: sentences of a small vocabulary, and rows of upper-case shouting."""
    rng = np.random.default_rng(5)
    words = ["river", "stone", "light", "under", "again", "never", "house", "green", "paper", "cloud", "sings", "walks"]
    texts = [" ".join(rng.choice(words, 60)) + "." for _ in range(300)] + [
        " ".join(w.upper() + "!!" for w in rng.choice(words, 60)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs, spark.createDataFrame([(i, int(i < 300)) for i in range(0, 360, 2)], "doc_id long, quality int")


def test_quality_rules_learn_from_labels(spark, documents):
    docs, labels = corpus(spark)
    model = quality_rules.fit(docs, labels)
    kept = {r.doc_id for r in quality_rules.apply_rules(docs, model).where("kept").collect()}
    assert len(kept ^ set(range(300))) <= 3
    odd = quality_rules.apply_rules(documents, model)
    assert odd.count() == documents.count() and odd.columns.count("kept") == 1
    long = odd.where("doc_id = 9").collect()[0]
    assert (long.n_words, long.word_chars, long.n_repeat_words, long.base_failed, long.kept) == (3000, 12000, 3000, True, False)
    assert quality_rules.apply_rules(documents, quality_rules.fit(documents, labels.limit(0))).count() == documents.count()


def test_a_small_sample_of_a_common_class_is_mixed_with_the_rare_one(spark):
    docs, labels = corpus(spark)
    _, good, share = quality_rules.labelled_sample(docs, labels, per_class=30)
    assert good.sum() == 30 and (~good).sum() == 30 and share == pytest.approx(150 / 180)
    assert 0 < good[:45].sum() < 45 and 0 < good[45:].sum() < 15


def test_classifier_needs_only_positive_labels_and_a_prior(spark, documents):
    docs, labels = corpus(spark)
    good = {r.doc_id for r in unlabelled_learning.classify(docs, labels).where("predicted = 1").collect()}
    assert len(good ^ set(range(300))) <= 3
    assert unlabelled_learning.classify(documents, labels).count() >= documents.count()
    assert unlabelled_learning.classify(documents.limit(0), labels).count() == 0


@pytest.mark.parametrize("common", [1, 1000])
def test_language_model_matches_counts(spark, documents, tmp_dir, monkeypatch, common):
    # No word makes up all tokens, and every word of these short texts makes up a thousandth.
    monkeypatch.setattr(ngram_trie, "COMMON", common)
    texts = {0: "a b a b c", 1: "A b", 2: "c  c", 3: "new words a b", 4: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    model = ngram_trie.train(docs.where("doc_id < 3"), tmp_dir)
    tokens = {k: (t or "").lower().split() + [""] for k, t in texts.items()}
    words = Counter(w for k in range(3) for w in tokens[k])
    pairs = Counter(p for k in range(3) for p in zip(["", *tokens[k]], tokens[k]))
    n, v = sum(words.values()), len(words)

    triples = Counter(p for k in range(3) for p in zip(["", *tokens[k]], tokens[k], tokens[k][1:]))

    def p(h, w):
        alone, kinds = (words[w] + 1) / (n + v + 1), sum(a == h for a, _ in pairs)
        return max(pairs[h, w] - 0.75, 0) / words[h] + 0.75 * kinds / words[h] * alone if words[h] else alone

    def p2(g, h, w):
        after = {c: k for (a, b, c), k in triples.items() if (a, b) == (g, h)}
        total = sum(after.values())
        return max(after.get(w, 0) - 0.75, 0) / total + 0.75 * len(after) / total * p(h, w) if total else p(h, w)

    for r in ngram_trie.score(docs, *model).collect():
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in words for w in t), n)
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (n + v + 1)) for w in t))
        want = [p("", t[0]), *(p2(*three) for three in zip(["", *t], t, t[1:]))]
        assert r.score == pytest.approx(sum(map(math.log10, want)), abs=1e-3 * len(t))
    assert ngram_trie.score(documents, *ngram_trie.train(documents.limit(0), f"{tmp_dir}/none")).count() == documents.count()


def test_learning_stops_where_the_loss_on_negatives_reaches_zero(spark):
    docs, labels = corpus(spark)
    rows, weights = unlabelled_learning.train(docs, labels)
    sums = unlabelled_learning._sums(rows, weights)
    good, every = sums[True] / sums[True][0], sums[False] / sums[False][0]
    prior = labels.where("quality = 1").count() / labels.count()
    assert len(weights) > 1 and every[2] - prior * good[2] >= 0


def test_fingerprints_replace_a_column_of_their_name(spark):
    rows = spark.createDataFrame([(1, "a b", "old")], "doc_id long, text string, print string")
    (row,) = add_fingerprints(rows, {"text": "print"}, 4).collect()
    assert row.doc_id == 1 and len(row.print) == 16 and len(row) == 2
