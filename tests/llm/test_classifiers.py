"""Test the quality and toxicity models on held-out documents. The toxic words are made up."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from casetrail.llm.batches import aggregate_counts
from casetrail.llm.quality import Network, train_quality_model
from casetrail.llm.toxicity import Features, Ngrams, train_toxicity_model
from casetrail.llm.training import labelled_texts
from casetrail.llm.word_vectors import RandomIndex
from tests.llm.support import EDGE_CASE_ROWS, make_documents, make_labels, prose
from tests.support import assert_same_rows, collect_sorted_rows

TRAINERS = [train_quality_model, train_toxicity_model]


def junk(seed: int) -> str:
    words = prose(seed).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        f"{words[1]} " * 80,
    ]
    return random.Random(seed).choice(variants)


def insult(seed: int) -> str:
    word = random.Random(seed).choice(["grobwick", "Snarfled", "grobwicks", "ZUGNUT"])
    return f"{prose(seed, 40)} You {word}! {prose(-seed, 40)}"


def collect_scores(model, docs) -> list[tuple]:
    return collect_sorted_rows(docs.select("doc_id", model.score("text")))


@pytest.mark.parametrize(
    ("train", "makers", "threshold"),
    [
        (train_quality_model, (junk, prose), 0.7),
        (train_toxicity_model, (prose, insult), 0.3),
    ],
)
def test_scores_held_out_and_edge_case_documents_by_text(
    spark, train, makers, threshold
):
    true_labels = {doc_id: doc_id % 2 for doc_id in range(100, 500)}
    rows = [(doc_id, makers[label](doc_id)) for doc_id, label in true_labels.items()]
    docs = make_documents(spark, [*rows, *EDGE_CASE_ROWS, (50, rows[-1][1])])
    model = train(docs, make_labels(spark, list(true_labels.items())[:300]))
    scored_rows = collect_scores(model, docs)
    scores = dict(scored_rows)
    assert (
        np.mean([(scores[n] >= threshold) == true_labels[n] for n in range(400, 500)])
        >= 0.98
    )
    assert len(scored_rows) == docs.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[50] == scores[499] and scores[0] == scores[1]
    assert collect_scores(model, docs.repartition(2)) == scored_rows


def test_detects_toxicity_at_end_of_long_text(spark):
    rows = [(n, (prose, insult)[n % 2](n)) for n in range(200)]
    labels = make_labels(spark, [(n, n % 2) for n, _ in rows])
    model = train_toxicity_model(make_documents(spark, rows), labels)
    long_text = prose(7, 400_000)
    (_, clean_score), (_, toxic_score) = collect_scores(
        model, make_documents(spark, enumerate([long_text, long_text + insult(1)]))
    )
    assert clean_score < 0.3 < toxic_score


def test_isolated_benign_words_do_not_accumulate_toxicity_in_long_text(spark):
    words = [f"{a}{b}x{b}{a}" for a in "bdfg" for b in "qwz"]

    def embed_in_prose(seed: int, inserted_words: list[str]) -> str:
        return f"{prose(seed, 100)} {' '.join(inserted_words)} {prose(-seed, 100)}"

    def make_text(n: int) -> str:
        return embed_in_prose(n, random.Random(n).choices(words, k=10 if n % 2 else 1))

    labels = make_labels(spark, [(n, n % 2) for n in range(300)])
    model = train_toxicity_model(
        make_documents(spark, [(n, make_text(n)) for n in range(300)]), labels
    )
    sparse_text = " ".join(
        embed_in_prose(1000 + n, [word]) for n, word in enumerate(words * 3)
    )
    (_, clean_score), (_, toxic_score) = collect_scores(
        model, make_documents(spark, enumerate([sparse_text, make_text(1001)]))
    )
    assert clean_score < 0.3 < toxic_score


def test_passage_ngram_counts_match_brute_force():
    ngrams, target_ngrams = Ngrams([4]), ["kalo", " the", "ürée"]
    texts = ["", prose(1, 700).replace(".", ""), "kalo", "x" * 509 + "Kalo"]
    ((_, positions, buckets),) = ngrams.find(pa.array(target_ngrams))
    buckets, target_ngrams = zip(*sorted(zip(buckets[positions == 1], target_ngrams)))
    passages = Features(ngrams, np.array(buckets), np.ones(3)).passages(pa.array(texts))
    expected = Counter(
        (first_passage + position // 512 + shift, feature)
        for first_passage, text in zip(passages.offsets, texts)
        for feature, ngram in enumerate(target_ngrams)
        for position in range(len(text))
        for shift in (0, 1)
        if f" {text.lower()} ".startswith(ngram, position)
    )
    actual = dict(zip(zip(passages.rows, passages.features), passages.counts))
    assert actual == {cell: min(count, 3) for cell, count in expected.items()}


@pytest.mark.parametrize("train", TRAINERS)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, train):
    docs = make_documents(spark, [(1, prose(1)), (2, None)])
    single_class_model = train(docs, make_labels(spark, [(1, 1), (2, 1)]))
    assert_same_rows(collect_scores(single_class_model, docs), [(1, 0.75), (2, 0.75)])
    empty_model = train(make_documents(spark, []), make_labels(spark, []))
    assert_same_rows(collect_scores(empty_model, docs), [(1, 0.5), (2, 0.5)])
    assert collect_scores(empty_model, make_documents(spark, [])) == []


def test_training_sample_ignores_invalid_labels_and_is_bounded_and_deterministic(spark):
    docs = make_documents(
        spark, [(None, "a"), (1, "b"), (1, "c"), (2, "d"), (3, "e"), (4, None)]
    )
    edge_case_labels = make_labels(
        spark, [(None, 1), (1, 0), (1, 1), (2, None), (3, 7), (4, 0), (9, 1)]
    )
    assert collect_sorted_rows(labelled_texts(docs, edge_case_labels, 10)) == [
        (1, 1, "c"),
        (4, 0, ""),
    ]
    large_df = spark.range(3000).selectExpr("id AS doc_id", "'' AS text", "1 AS label")
    sample = collect_sorted_rows(labelled_texts(large_df, large_df, 20))
    assert len(sample) == 20 and sample == collect_sorted_rows(
        labelled_texts(large_df.repartition(3), large_df, 20)
    )


def test_context_vectors_sum_neighbour_index_vectors(spark, scattered):
    index = RandomIndex(buckets=512, dimensions=8)
    texts = [prose(n, 20) for n in range(30)]
    expected = np.zeros((512, 8))
    vectors = index.index_vectors()
    for words, _ in (index.look_up(pa.array([text])) for text in texts):
        for left_word, right_word in zip(words, words[1:]):
            expected[right_word] += vectors[left_word]
            expected[left_word] += vectors[right_word][::-1]
    sums = aggregate_counts(
        make_documents(spark, enumerate(texts)), index.add_contexts, expected.size
    )
    assert (sums == expected.reshape(-1)).all()


def test_temperature_scaling_calibrates_overfitted_network():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(3000, 20))
    sizes = np.full(3000, 1000)
    labels = (rng.random(3000) < np.where(inputs[:, 0] > 0, 0.8, 0.2)).astype(int)
    network = Network(inputs[:1000], sizes[:1000], labels[:1000], hidden=32)

    def compute_held_out_error() -> float:
        return np.mean(
            (network.probabilities(inputs[1000:], sizes[1000:]) - labels[1000:]) ** 2
        )

    calibrated_error = compute_held_out_error()
    network.temperature = 1.0
    assert calibrated_error < 0.85 * compute_held_out_error()
