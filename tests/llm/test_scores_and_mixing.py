"""Quality, toxicity and mixing: accuracy on unseen rows and totals near their targets."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from riskloom.llm.mixing import capped_shares, mix_sources, route
from riskloom.llm.quality import RIDGE, fit_quality, middle_above, score_quality, shape_features
from riskloom.llm.toxicity import index_examples, known_counts, score_toxicity, without_toxic


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: poor ones repeat a word, toxic ones hold made-up insults."""
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefghijklm", k=draw.randint(2, 9))) for _ in range(900)]
    rows = []
    for i in range(400):
        quality, toxic = int(i % 4 > 0), int(i % 5 == 0)
        text = draw.choices(words, k=60) if quality else [draw.choice(words)] * 60
        text += draw.choices(["zorgface", "zorgling", "quibbler"], k=4) if toxic else []
        rows.append((i, " ".join(text), quality, toxic))
    rows += [(900, None, None, None), (901, "", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_scores_hold_on_unseen_rows(labelled):
    docs, labels = labelled.select("doc_id", "text"), labelled.drop("text")
    truth = labelled.toPandas().set_index("doc_id")
    seen = labels.where("doc_id % 3 != 1")
    quality = score_quality(docs, fit_quality(docs, seen)).toPandas().set_index("doc_id")["score"]
    terms, index = index_examples(docs, seen)
    toxic = score_toxicity(docs, terms, index).toPandas().set_index("doc_id")["score"]
    unseen = [i for i in truth.index if i % 3 == 1 and i < 400]
    for scores, column in ((quality, "quality"), (toxic, "toxic")):
        assert scores.between(0, 1).all() and len(scores) == len(truth)
        assert ((scores[unseen] >= 0.5) == (truth.loc[unseen, column] == 1)).mean() > 0.97
    assert without_toxic(labelled, terms, index).columns == labelled.columns


def test_ranking_is_learned_from_all_pairs(labelled):
    """The slope of the loss, summed over every pair of a good and a poor text, is 0 at the weights found."""
    rows = labelled.where("quality IS NOT NULL").toPandas()
    ranking = fit_quality(labelled.select("doc_id", "text"), labelled.drop("text"))
    features, good = np.array([shape_features(text) for text in rows["text"]]), rows["quality"].to_numpy() == 1
    scale = features.std(axis=0) + 1e-6
    gaps = (features[good][:, None] - features[~good][None]).reshape(-1, features.shape[1]) / scale
    weights = ranking.weights * scale
    slope = gaps.T @ (1 / (1 + np.exp(gaps @ weights))) / len(gaps) - RIDGE * weights
    assert np.abs(slope).max() < 1e-4 and np.abs(weights).max() > 0.1
    assert (features @ ranking.weights < ranking.threshold).sum() == (~good).sum()


def test_middle_of_sorted_values(spark):
    draw = random.Random(3)
    values = sorted([draw.gauss(0, 1) for _ in range(300)] + [0.5] * 40 + [1e9, -1e6])
    table = spark.createDataFrame([(v,) for v in values], "value double")
    for rank in (1, 100, 225, 340, 341):
        assert middle_above(table, rank) == (values[rank - 1] + values[rank]) / 2
    assert middle_above(table.where("value = 0.5"), 7) == 0.5


def test_labels_of_one_kind_and_no_labels(labelled):
    docs, labels = labelled.select("doc_id", "text"), labelled.drop("text")
    for some in (labels.where("quality = 1 AND toxic = 0"), labels.limit(0)):
        assert score_quality(docs, fit_quality(docs, some)).count() == 402
        assert score_toxicity(docs, *index_examples(docs, some)).where("score >= 0.5").count() == 0


def test_nearest_examples_are_exact(labelled):
    """The index finds what a plain cosine over all whole words finds."""
    docs, labels = labelled.select("doc_id", "text"), labelled.drop("text")
    known, index = index_examples(docs, labels)
    truth = labelled.where("toxic IS NOT NULL").toPandas().set_index("doc_id")
    texts = {i: Counter(re.findall(r"\w+", text)) for i, text in truth["text"].items()}
    toxic, everyone = [i for i in texts if truth["toxic"][i]], len(texts)
    share, weight = len(toxic) / everyone, {}
    for word in set().union(*texts.values()):
        held, bad = sum(word in t for t in texts.values()), sum(word in texts[i] for i in toxic)
        odds = math.log((bad + 4 * share) / (len(toxic) + 4)) - math.log(
            (held - bad + 4 * (1 - share)) / (everyone - len(toxic) + 4)
        )
        weight[word] = (math.log((402 + 1) / (held + 1)) + 1) * odds**2
    places = {word: n for n, word in enumerate(weight)}
    vectors = np.zeros((everyone, len(weight)))
    for row, words in enumerate(texts.values()):
        for word, n in words.items():
            vectors[row, places[word]] = (1 + math.log(n)) * weight[word]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row, i in enumerate(texts):
        expected = np.sort(vectors @ vectors[row])[::-1][:15]
        found, _ = index.nearest(*known_counts(truth["text"][i], known))
        assert np.allclose(found, expected[expected > 0], atol=1e-5)


def test_toxicity_of_odd_rows(spark, labelled):
    """Repeated rows are scored alike, null ids and unknown words get a score, extra columns and no rows are fine."""
    docs, labels = labelled.select("doc_id", "text"), labelled.drop("text")
    known, index = index_examples(docs, labels)
    insult = "Zorgface, ZORGLING; quibbler! " * 20_000
    rows = [(None, insult, 1.0), (5, insult, 2.0), (5, insult, 2.0), (6, "\u4f60\u597d", 3.0), (7, " .,; ", 4.0), (8, None, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, score double")
    scores = [(r.doc_id, r.score) for r in score_toxicity(odd, known, index).collect()]
    assert [i for i, _ in scores] == [None, 5, 5, 6, 7, 8]
    assert len({s for _, s in scores[:3]}) == 1 and scores[0][1] > 0.5
    assert [s for _, s in scores[3:]] == pytest.approx([0.2] * 3)
    assert without_toxic(odd, known, index).collect() == odd.where("doc_id > 5").collect()
    assert score_toxicity(odd.limit(0), *index_examples(docs.limit(0), labels)).count() == 0


def test_toxic_rows_are_dropped_from_every_part_of_a_batch(spark, labelled):
    docs = labelled.crossJoin(spark.range(3).withColumnRenamed("id", "copy")).coalesce(1)
    known, index = index_examples(labelled, labelled.drop("text"))
    clean = score_toxicity(labelled, known, index).where("score < 0.5").select("doc_id").collect()
    kept = without_toxic(docs, known, index).select("doc_id", "copy").collect()
    assert sorted(map(tuple, kept)) == sorted((row.doc_id, copy) for row in clean for copy in range(3))


def test_targets_stop_at_the_cap():
    assert capped_shares([10, 100, 100], [3, 1, 2], 300, 2) == pytest.approx([20, 280 / 3, 560 / 3])
    # The first group has to leave the first source to the second group, which serves no other.
    assert route([[0, 1], [0]], [100, 90], [90.0, 100.0], 2) == pytest.approx([100, 90])


def test_flow_equals_an_exhaustive_search():
    """The most words, then the least repetition, that any whole-number flow reaches."""
    draw = random.Random(12)
    for _ in range(60):
        groups = [sorted(draw.sample(range(2), draw.randint(1, 2))) for _ in range(3)]
        sizes, quotas = [draw.randint(0, 2) for _ in groups], [draw.randint(0, 5) for _ in range(2)]

        def value(taken: tuple[float, ...]) -> tuple[float, float]:
            return sum(taken), -sum(max(0, t - size) for t, size in zip(taken, sizes))

        edges = [(g, source) for g, sources in enumerate(groups) for source in sources]
        best = (0.0, 0.0)
        for flow in product(*(range(2 * sizes[g] + 1) for g, _ in edges)):
            into = [sum(f for f, (_, s) in zip(flow, edges) if s == source) for source in range(2)]
            taken = tuple(sum(f for f, (g, _) in zip(flow, edges) if g == group) for group in range(3))
            if all(t <= 2 * size for t, size in zip(taken, sizes)) and all(i <= q for i, q in zip(into, quotas)):
                best = max(best, value(taken))
        assert value(route(groups, sizes, quotas, 2)) == pytest.approx(best)


def test_mix_keeps_other_columns(spark):
    rows = [(1, "a b c", ["x"], 7, "kept", "c1", 0.5), (2, "a b", None, 8, None, "c2", 0.5), (None, None, [None], 9, "n", "c3", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>, size int, bucket string, cut string, `a.b` double")
    mixed = {r["input_size"]: r for r in mix_sources(docs).collect()}
    assert [mixed[n]["bucket"] for n in (7, 8, 9)] == ["kept", None, "n"] and mixed[7]["cut"] == "c1" and mixed[7]["a.b"] == 0.5
    assert [mixed[n]["size"] for n in (7, 8, 9)] == [3, 2, 0] and mixed[8]["taken"] == 0


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randint(0, 90), [draw.choice(["a", "b", None])], "x") for i in range(600)] + [(600, None, ["a"], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>, bucket string")
    mixed = mix_sources(docs).toPandas()
    assert len(mixed) == 601 and (mixed["taken"] <= 2 * mixed["size"]).all()
    for _, own in mixed.groupby(mixed["sources"].map(str)):
        assert own["taken"].sum() == pytest.approx(own["target"].iloc[0], rel=0.01)
    assert mix_sources(docs.limit(0)).count() == 0
