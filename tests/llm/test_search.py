"""Exact search, phrase mining and ranked text search against brute force, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadrank.llm import lexical, neighbours, phrases, pivots

RANDOM = random.Random(8)
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def products_by_hand(vectors, every, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors}
    out = []
    for q in whole:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_largest_products_match_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(pivots, "BLOCK", 100)  # several parts of queries and many blocks
    monkeypatch.setattr(pivots, "ANNULUS", 16)
    random_ = np.random.default_rng(3)
    vectors = [(i, (scale * random_.normal(size=6)).tolist()) for i in range(700)]
    vectors += [(700 + i, vectors[5][1]) for i in range(60)] + [(900, [0.0] * 6), (950, [0.0] * 6)]
    odd = [(1000, None), (1050, []), (1100, [1.0] * 5 + [None]), (1150, [float("inf")] * 6), (1200, [1.0]), (None, [1.0] * 6)]
    rows = spark.createDataFrame(vectors + vectors[:3] + odd, "vec_id long, embedding array<double>").withColumn("entry", F.lit(1))
    got = sorted(tuple(r) for r in pivots.largest_products(rows, F.col("vec_id") % 5 == 0).collect())
    assert got == products_by_hand(vectors, 5, 5)


def test_far_annuli_stay_closed(monkeypatch):
    """Two tight groups of vectors: a query of one, whose answers are known, compares nothing of the other."""
    random_ = np.random.default_rng(1)
    groups = [np.round(1000 * np.eye(4)[i] + random_.normal(size=(200, 4))) for i in (0, 1)]
    space = pivots.Space(1100.0, np.zeros((0, 5)))
    space.pivots = np.stack([space.lift(g).mean(0) for g in groups])
    lifted = space.lift(np.concatenate(groups))
    distances = space.distances(lifted)
    nearest = distances.argmin(1)
    members = pd.DataFrame({"pivot": nearest, "distance": distances.min(1), "entry": np.arange(400), "embedding": list(np.concatenate(groups))})
    bar = np.sort(groups[0] @ groups[0][0])[-3]
    asking = pd.DataFrame({"entry": [0], "embedding": [groups[0][0]], "bar": [bar]})
    seen = []
    reach = pivots.Space.reach
    monkeypatch.setattr(pivots.Space, "reach", lambda self, q, b: seen.append(reach(self, q, b)) or seen[-1])
    found = pivots.expand_annuli(space, members, asking, 2)
    assert sorted(found.entry) == sorted(np.argsort(-(groups[0] @ groups[0][0]), kind="stable")[:3])
    other = members.loc[members["pivot"] == nearest[200], "distance"]
    edge = pivots.edge_distance(space.distances(space.stretch(groups[0][:1])[0])[:, nearest[200], None], other.min(), other.max())
    assert (edge > seen[0]).all()


def phrases_by_hand(docs, least, inside, best):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            counts[lang].update(tuple(w[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= inside * f[p[i : i + k]]}
        rows = []
        for p, a in candidates.items():
            if p not in inner:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("chunk", [50, 1_000_000])
def test_phrases_match_a_plain_count(spark, monkeypatch, chunk):
    monkeypatch.setattr(phrases, "CHUNK", chunk)
    said = ["New York", "of the", "été à  la\tmode", "Ha ha ha ha ha", "in New York City", "x. y", "end\nline", "a", "b", "c", "\x00", ";"]
    docs = [(" ".join(RANDOM.choice(said) for _ in range(RANDOM.randint(0, 60))), RANDOM.choice(["en", "de", None, "und"])) for _ in range(300)]
    docs += [(None, "en"), ("", "fr"), ("...", "fr"), ("word " * 20_000, "long")]
    frame = spark.createDataFrame(docs, "text string, lang string").withColumn("phrase", F.lit("p"))
    got = sorted(tuple(r) for r in phrases.collocations(frame, least=12, best=40).collect())
    assert got == phrases_by_hand(docs, 12, 80, 40)
    assert max(r[1] for r in got) == 40


def ranked_by_hand(docs, items, k):
    terms = [(i, Counter(TERM.findall(lower(t)))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in terms if c), sum(sum(c.values()) for _, c in terms)
    df = Counter(w for _, c in terms for w in c)
    out = []
    for item, text in items:
        asked, scores = Counter(TERM.findall(lower(text))), []
        for i, c in terms:
            m = 75 + 25 * sum(c.values()) * n_docs // max(n_terms, 1)
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
            score = sum(r * weight(w) * (1000000000 * c[w] // (1000 * c[w] + 12 * m)) for w, r in asked.items() if w in c)
            scores += [(-score, i)] if score > 0 and i is not None else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranked_documents_match_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(lexical, "GRID", 64)  # many grids, and several blocks of items
    monkeypatch.setattr(lexical, "RANGES", 8)
    monkeypatch.setattr(lexical, "ITEM_BYTES", 300)
    vocabulary = [f"w{int(RANDOM.paretovariate(0.7))}" for _ in range(400)] + ["Été", "THE", "the", "a-b", "x_y"]
    text = lambda most: " ".join(RANDOM.choice(vocabulary) for _ in range(RANDOM.randint(0, most)))
    docs = [(i, text(80)) for i in range(500)]
    docs += [(500 + i, docs[7][1]) for i in range(90)] + [(700, None), (701, ""), (702, "!?"), (703, text(30_000) + " w1"), (None, docs[7][1])]
    items = [(f"i{i}", text(30)) for i in range(12)] + [("copy", docs[7][1]), ("none", "?"), ("empty", None), ("unknown", "zzz"), ("one", "the")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("s"))
    asked = spark.createDataFrame(items + items[:2] + [(None, "the")], "item_id string, text string")
    assert sorted(tuple(r) for r in lexical.ranked_documents(frame, asked, k=7).collect()) == ranked_by_hand(docs, items, 7)


def test_searches_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([("i", "the")], "item_id string, text string")
    assert phrases.collocations(none).count() == 0
    assert lexical.ranked_documents(none, items).count() == 0
    assert lexical.ranked_documents(none.union(spark.createDataFrame([(1, "the", None)], none.schema)), items.limit(0)).count() == 0
    assert pivots.largest_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_neighbour_searches_go_through_the_trees(spark, monkeypatch):
    """Only the few vectors that measure the index are compared with all others."""
    compared = []
    plain = neighbours.compare_all
    monkeypatch.setattr(neighbours, "compare_all", lambda entries, asked, k: compared.append(asked.count()) or plain(entries, asked, k))
    monkeypatch.setattr(neighbours, "PROBES", 10)
    vectors = np.random.default_rng(6).normal(size=(2000, 8)).tolist()
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert neighbours.nearest(frame, F.col("vec_id") % 20 == 0).count() == 2000
    assert compared == [10]
