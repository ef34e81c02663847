"""Vector and text joins against brute force, on small made-up rows with odd ones among them."""

import random
from itertools import combinations

import numpy as np
import pytest

from corpus_pipeline import drop_near_duplicates
from consultlake.llm import ngram_join
from consultlake.llm.frames import WorkTables, connected_components
from consultlake.llm.grid_order_join import near_vectors
from consultlake.llm.ngram_join import join_similar_texts


def components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def expected(ids, links):
    root = components(ids, links)
    return {i: (sum(i in pair for pair in links), root[i], root[i] == i) for i in ids}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = connected_components(WorkTables(spark, "test"), spark.createDataFrame(edges, "u long, v long"))
    want = {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}
    assert {r.node: r.component for r in got.collect()} == want


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, [float(x) for x in centres[i % 12] + rng.normal(size=16) * 0.06], i % 3) for i in range(150)]
    rows += [(150, None, 0), (151, [0.0] * 16, 0), (152, [float("nan")] * 16, 0), (153, [1.0, None], 0), (154, [], 1),
             (155, rows[0][1], None), (156, rows[0][1], 0), (157, rows[0][1][:8], 0), (158, [2.0, 1.0], 0), (159, [4.0, 2.0], 0)]
    usable = [(i, np.array(v), g) for i, v, g in rows if g is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = [(i, j) for (i, a, g), (j, b, h) in combinations(usable, 2)
             if g == h and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, id string")
    got = {r[0]: tuple(r)[1:] for r in near_vectors(frame, block_rows=7).collect()}
    assert links and got == expected([r[0] for r in rows], links)
    assert near_vectors(frame.limit(0)).count() == 0


def test_texts_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=60)
    texts = [None, "", " \n", "one two", "ONE two", "one two three"]
    for group in range(12):
        base = rng.choices(words, k=120) + (passage if group % 2 else [])
        for copy in range(12 if group else 40):
            own = list(base)
            for _ in range(copy % 5):
                own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
    ids = list(range(len(texts)))
    split = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in split]
    links = [(i, j) for i, j in combinations(ids, 2) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    rows = join_similar_texts(frame, bucket_rows=8).collect()
    assert {r.doc_id: (r.n_links, r.component_id, r.kept) for r in rows} == expected(ids, links)
    assert join_similar_texts(frame.limit(0)).count() == 0


@pytest.mark.parametrize("shared, own, copies, bucket_rows, links, levels", [
    (300, 20, 1, 16, 399, 1),  # near copies of one text: large buckets are compared as a whole
    (100, 45, 2, 8, 1, 4),  # pairs with a long passage in common: buckets stay large down to the last level
])
def test_pairs_in_crowded_buckets_are_found_too(spark, monkeypatch, shared, own, copies, bucket_rows, links, levels):
    shared = " ".join(f"s{i}" for i in range(shared))
    texts = [f"{shared} " + " ".join(f"t{i // copies}x{k}" for k in range(own)) + f" end{i}" * (copies > 1) for i in range(400)]
    runs, depths = [], set()
    paths, write = ngram_join._paths, WorkTables.write
    monkeypatch.setattr(ngram_join, "_paths", lambda run: runs.append(run) or paths(run))
    monkeypatch.setattr(WorkTables, "write", lambda self, name, df: depths.add(name) or write(self, name, df))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.n_links for r in join_similar_texts(frame, bucket_rows=bucket_rows).collect()} == {links}
    assert sum(name.startswith("run-0-level-") for name in depths) == levels
    agree = np.random.default_rng(4).random((200_000, ngram_join.DRAWS)) < 0.8
    found = np.zeros(len(agree), bool)
    for run in set(runs):
        found |= agree[:, paths(run)[:levels]].all(axis=1)
    found &= agree.sum(axis=1) >= (0.8 - ngram_join.MARGIN) * ngram_join.DRAWS
    assert 1 - found.mean() < 2e-4  # 1e-4 and room for chance


def test_texts_that_met_all_others_leave_later_runs(spark, monkeypatch):
    # The first 40 texts share most words, so their buckets are large, but compared as a whole; the others come in pairs.
    shared = " ".join(f"s{i}" for i in range(100))
    texts = [f"{shared} " + " ".join(f"t{i}x{k}" for k in range(5)) for i in range(40)]
    texts += [" ".join(f"p{i // 2}x{k}" for k in range(60)) + f" end{i}" for i in range(60)]
    split, write = {}, WorkTables.write

    def record(self, name, df):
        stored = write(self, name, df)
        if "-level-" in name:
            split[name] = {r.id for r in stored.select("id").collect()}
        return stored

    monkeypatch.setattr(WorkTables, "write", record)
    rows = join_similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bucket_rows=16).collect()
    assert {r.doc_id: r.n_links for r in rows} == {i: 39 if i < 40 else 1 for i in range(100)}
    assert split == {"run-0-level-0": set(range(100))}


def test_later_runs_skip_the_level_that_is_done(spark, monkeypatch):
    shared = " ".join(f"s{i}" for i in range(60))
    texts = [f"{shared} " + " ".join(f"t{i // 2}x{k}" for k in range(40)) for i in range(80)]
    texts = [f"{text} end{i}" for i, text in enumerate(texts)]
    done, write = [], WorkTables.write

    def record(self, name, df):
        stored = write(self, name, df)
        if name == "run-8-level-0":
            done.append(stored.where("key = keys[0]").count())
        return stored

    monkeypatch.setattr(WorkTables, "write", record)
    rows = join_similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bucket_rows=16).collect()
    assert {r.n_links for r in rows} == {1} and done == [0]


def test_rows_of_a_crowded_bucket_are_not_copied_for_each_of_its_blocks(spark):
    rows = [(1, i, 0) for i in range(300)] + [(1, i, -1) for i in range(300, 303)] + [(2, i, 1) for i in range(100)]
    dealt = ngram_join._deal_crowded(spark.createDataFrame(rows, "key long, id long, place int"), 16).collect()
    groups = {}
    for r in dealt:
        groups.setdefault((r.key, r.block_a, r.block_b), set()).add(r.id)
    met = {(a, b) for ids in groups.values() for a in ids if a >= 300 for b in ids if a != b}
    assert met == {(a, b) for a in range(300, 303) for b in range(303) if a != b}
    assert len(dealt) < 400 and {r.key for r in dealt} == {1}  # all of the second bucket are connected


def test_one_text_of_a_group_stays_whatever_its_id(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(50))
    rows = [(None, text("a")), (None, text("b")), (3, text("c")), (3, text("c")), (3, text("d")), (9, text("e")),
            (None, text("e")), (4, text("e") + " more"), (None, None)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    want = [rows[i] for i in (0, 1, 2, 4, 7, 8)]
    assert sorted(map(tuple, kept), key=str) == sorted(want, key=str)
