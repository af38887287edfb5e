import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxloom.llm import jobs, toxicity
from rxloom.llm.toxicity import train_toxicity_model
from rxloom.llm.words import ALPHANUMERIC, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    with_edge_case_rows,
)
from tests.support import create_df, to_sorted_tuples

# Made-up words that stand in for insults.
INSULTS = ("grumbleworth", "snarkle", "blightful", "zorbic")


def random_toxic_text(rng: random.Random, length: int = 60, ending: str = "") -> str:
    return " ".join(
        [random_text(rng, length), *(rng.choice(INSULTS) + ending for _ in range(3))]
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on 600 texts, with only a third of the 90 toxic ones labelled positive."""
    rng = random.Random(1)
    texts = [
        random_toxic_text(rng) if i < 90 else random_text(rng, 60) for i in range(600)
    ]
    positives_df = create_df(
        spark, "doc_id long", [(n,) for n in [*range(30), 0, None, 10**9]]
    )
    return train_toxicity_model(
        create_documents_df(spark, with_edge_case_rows(texts)), positives_df, prior=0.15
    )


def score_texts(spark, model, texts) -> np.ndarray:
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    return np.array(to_sorted_tuples(docs_df.select("doc_id", model.score("text"))))[
        :, 1
    ]


def test_classifies_unseen_texts_despite_mostly_unlabelled_positives(spark, model):
    rng = random.Random(2)
    assert (
        score_texts(spark, model, [random_toxic_text(rng) for _ in range(50)]).min()
        > 0.5
    )
    assert (
        score_texts(spark, model, [random_text(rng, 60) for _ in range(200)]).max()
        < 0.3
    )


def test_recognizes_unseen_inflections(spark, model):
    assert (
        score_texts(spark, model, [random_toxic_text(random.Random(3), ending="ISH")])[
            0
        ]
        > 0.5
    )


def test_detects_toxicity_at_end_of_very_long_text(spark, model):
    clean_text = random_text(random.Random(4), 300_000, vocabulary=10**6)
    clean_score, toxic_score = score_texts(
        spark, model, [clean_text, " ".join([clean_text, *INSULTS * 200])]
    )
    assert clean_score < 0.3 < toxic_score


def test_padding_does_not_change_score(spark, model):
    text = random_toxic_text(random.Random(9))
    padding = " the" * 20_000
    scores = score_texts(
        spark, model, [text, text + padding, f"{padding} {text}{padding}"]
    )
    assert scores[0] > 0.5 and len(set(scores)) == 1


def test_risks_and_gradients_match_reference(spark):
    rng, prior = random.Random(10), 0.7
    texts = [
        rng.choices("abcx", [1, 1, 1, 20 + 9 * n], k=n * 37 % 700) for n in range(40)
    ]
    hashes = split_words(pa.array(["a b c"]), ALPHANUMERIC).vocabulary_hashes()
    slots, masks = toxicity._compute_slots_and_masks(hashes)
    cues = np.zeros(toxicity.NUM_SLOTS, np.int64)
    param_indices = [*slots, toxicity.NUM_SLOTS]
    cues[slots] = masks

    def compute_reference_risks(params: np.ndarray) -> np.ndarray:
        word_weights = dict(zip("abc", params))
        window = np.ones(toxicity.PASSAGE_WORDS)
        max_scores = [
            np.convolve([0, *(word_weights.get(w, 0) for w in t)], window).max()
            for t in texts
        ]
        toxic_probs = 1 / (1 + np.exp(-np.array(max_scores) - params[-1]))
        clean_loss = np.log(1.02 / (1.02 - toxic_probs))
        toxic_loss = np.log(1.02 / (0.02 + toxic_probs))
        clean_risk = clean_loss.mean() - prior * clean_loss[:8].mean()
        return np.array([clean_risk, prior * toxic_loss[:8].mean()])

    docs_df = create_documents_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    risk = toxicity.PositiveUnlabelledRisk(
        docs_df.filter("doc_id < 8"), docs_df, cues, prior
    )
    signs = set()
    for params in np.array(
        [[0.0113, 0.0271, 0.0719, -2], [0.6131, 0.7713, 0.9177, -9]]
    ):
        expected, steps = compute_reference_risks(params), 1e-6 * np.eye(4)
        finite_diffs = (
            np.array(
                [
                    compute_reference_risks(params + h)
                    - compute_reference_risks(params - h)
                    for h in steps
                ]
            )
            / 2e-6
        )
        values, gradients = zip(*risk(np.bincount(param_indices, params)))
        assert values == pytest.approx(expected, rel=1e-4)
        assert np.array(gradients)[:, param_indices] == pytest.approx(
            finite_diffs.T, rel=1e-4
        )
        signs.add(np.sign(values[0]))
    assert signs == {1, -1}


@pytest.mark.parametrize(("clean_risk", "direction"), [(0.1, [1, -1]), (-0.1, [1, 1])])
def test_negative_clean_risk_triggers_gradient_ascent_and_ignores_toxic_risk(
    clean_risk, direction
):
    def stub_risk(_):
        return (clean_risk, np.array([1.0, 1.0])), (0.0, np.array([-3.0, 1.0]))

    stub_risk.prior, stub_risk.n_positives = 0.5, 10**6
    assert (
        np.sign(toxicity._fit(stub_risk, np.array([1.0])) - [0.1, 0]).tolist()
        == direction
    )


def test_counts_features_once_per_distinct_text(spark):
    rng = random.Random(11)
    texts = [
        " ".join(rng.choices(["ab", "c", "d"], k=rng.randrange(9))) for _ in range(80)
    ]
    docs_df = create_df(spark, "doc_id long, text string", list(enumerate(texts * 2)))
    deduplicated_df = toxicity.deduplicate_labelled_texts(
        docs_df, spark.range(50).selectExpr("id doc_id", "1 toxic")
    )
    expected = [
        tuple(
            sum(t.split().count(word) >= min_count for t in set(corpus))
            for corpus in (texts, texts[:50])
        )
        for word in ("ab", "c", "d")
        for min_count in (1, toxicity.HIGH_TERM_FREQUENCY)
    ]
    assert to_sorted_tuples(
        toxicity._count_features(docs_df, deduplicated_df), "texts", "hits"
    ) == sorted(expected)


def test_job_scores_rows_with_null_and_duplicate_ids(spark, tmp_path):
    docs_df = create_documents_df(spark, [(None, "a"), (1, "b"), (1, None)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scored_df = jobs.toxicity_scores(spark, str(tmp_path))
    assert to_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (None, 0),
        (1, 0),
        (1, 0),
    ]


def test_edge_case_texts_score_low_and_null_is_treated_as_empty(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert scores[0] == scores[1] and scores.min() >= 0 and scores.max() < 0.3


@pytest.mark.parametrize("rows", [[], [(1, "nothing is confirmed")]])
def test_scores_equal_prior_without_labelled_positives(spark, rows):
    prior_only_model = train_toxicity_model(
        create_documents_df(spark, rows), spark.range(5, 6).toDF("doc_id"), 0.1
    )
    assert score_texts(spark, prior_only_model, ["", "any text"]) == pytest.approx(0.1)


def test_empty_positive_texts_select_no_features(spark):
    docs_df = create_documents_df(
        spark, [(0, None), (1, ""), (2, "some words"), (3, "more words")]
    )
    assert not train_toxicity_model(
        docs_df, spark.range(1).toDF("doc_id"), 0.25
    ).cues.any()


def train_model(spark, texts, n_positives: int, prior: float):
    """Train a model on ``texts``, labelling the first ``n_positives`` as toxic."""
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    return train_toxicity_model(docs_df, spark.range(n_positives).toDF("doc_id"), prior)


def test_thousands_of_stronger_features_do_not_displace_an_insult(spark):
    rng = random.Random(5)
    long_text = random_text(rng, 6_000, vocabulary=10**9)
    toxic_texts = [f"{long_text} {n}" for n in range(30)] + [
        random_toxic_text(rng) for _ in range(30)
    ]
    model = train_model(
        spark, toxic_texts + [random_text(rng, 60) for _ in range(540)], 60, prior=0.1
    )
    assert (
        np.count_nonzero(model.cues) > 6_000 and len(model.cues) == toxicity.NUM_SLOTS
    )
    assert (
        score_texts(spark, model, [random_toxic_text(rng) for _ in range(50)]).min()
        > 0.5
    )


def test_duplicate_texts_and_labels_do_not_change_model(spark):
    rng = random.Random(6)
    texts = [
        random_toxic_text(rng) if i < 90 else random_text(rng, 60) for i in range(600)
    ]
    labels = [(doc_id, int(doc_id < 90)) for doc_id in range(1, 600, 2)]

    def fit_model(texts, labels):
        docs_df = create_documents_df(spark, list(enumerate(texts)))
        return jobs.fit_toxicity_model_from_labels(
            docs_df, create_df(spark, "doc_id long, toxic int", labels)
        )

    baseline_model = fit_model(texts, [*labels, (0, 1)])
    model_with_duplicates = fit_model(
        texts + texts[:1] * 400, labels + [(n, 1) for n in range(600, 1000, 2)]
    )
    assert baseline_model.cues.any() and np.array_equal(
        model_with_duplicates.cues, baseline_model.cues
    )
    assert model_with_duplicates.weights == pytest.approx(baseline_model.weights)


def test_learns_insult_present_in_40_percent_of_texts(spark):
    rng = random.Random(7)
    toxic_texts = [f"{random_text(rng, 60)} {INSULTS[0]}" for _ in range(450)]
    clean_texts = [random_text(rng, 60) for _ in range(650)]
    model = train_model(spark, toxic_texts[:400] + clean_texts[:600], 80, prior=0.4)
    assert score_texts(spark, model, toxic_texts[400:]).min() > 0.5
    assert score_texts(spark, model, clean_texts[600:]).max() < 0.3


def test_learns_rare_insult_among_many_more_frequent_neutral_words(spark):
    rng = random.Random(8)
    # These words yield about 250,000 features, each in six labelled positives; the insult is in five.
    neutral_text = random_text(rng, 80_000, vocabulary=10**9)
    insult_texts = [
        " ".join([random_text(rng, 60), *INSULTS[:1] * 3]) for _ in range(25)
    ]
    long_texts = [f"{neutral_text} {i}" for i in range(24)]
    texts = insult_texts[:5] + long_texts + [random_text(rng, 60) for _ in range(171)]
    model = train_model(spark, texts, 11, prior=0.055)
    assert score_texts(spark, model, insult_texts[5:]).min() > 0.5
    assert (
        score_texts(spark, model, [random_text(rng, 60) for _ in range(50)]).max() < 0.3
    )


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    toxic, predicted = np.array(to_sorted_tuples(labelled_df, "toxic", "predicted")).T
    assert predicted[toxic == 1].mean() > 0.9
    assert predicted[toxic == 0].mean() < 0.01


def test_predicts_held_out_labels_with_many_duplicates_of_long_toxic_text(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    docs_df = jobs.read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels_df = jobs.read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    labelled_df = docs_df.join(labels_df, "doc_id")
    longest_toxic_text = (
        labelled_df.filter("toxic = 1")
        .agg(F.max_by("text", F.length("text")))
        .first()[0]
    )
    ids_df = spark.range(10**7, 10**7 + 500)
    model = jobs.fit_toxicity_model_from_labels(
        docs_df.union(ids_df.select("id", F.lit(longest_toxic_text))),
        labels_df.union(ids_df.filter("id % 5 < 2").select("id", F.lit(1))),
    )
    held_out_df = labelled_df.filter(jobs.is_held_out())
    for text_col in map(F.expr, ("text", "text || repeat(' the', 20000)")):
        toxic, scores = np.array(
            to_sorted_tuples(held_out_df.select("toxic", model.score(text_col)))
        ).T
        assert (scores[toxic == 1] >= jobs.TOXICITY_THRESHOLD).mean() > 0.9
        assert (scores[toxic == 0] >= jobs.TOXICITY_THRESHOLD).mean() < 0.01
