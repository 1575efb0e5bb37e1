import numpy as np
import pyarrow as pa
import pytest

from martkeeper.llm import language_id, queries
from martkeeper.llm.byte_gru import PAD, ByteGru
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = ["de", "en", "fr"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Return a training set skewed towards English, including rows with no usable text or no label."""
    languages = LANGUAGES * 15 + ["en"] * 100
    texts = [
        generate_text(seed, 60, language) for seed, language in enumerate(languages)
    ]
    return with_conflicting_columns(
        make_documents(
            spark, [*texts, None, "123", "unlabelled"], [*languages, "xx", "xx", None]
        )
    )


@pytest.fixture(scope="module")
def model(labelled) -> language_id.LanguageModel:
    return language_id.train_language_model(labelled, per_language=20, steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.untrained(3, 4, rng))
    )
    windows = np.array([[1, 2, 1, 0, 2], [2, 0, 1, PAD, PAD]], np.uint8)
    labels = np.array([2, 0])

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[:, labels, [0, 1]][windows.T != PAD]
        ).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        perturbation = 1e-6 * rng.standard_normal(weights.shape)
        weights += perturbation
        loss_plus = compute_loss()
        weights -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )
        weights += perturbation


def test_gru_is_bidirectional_and_ignores_padding():
    network = ByteGru.untrained(2, 8, np.random.default_rng(2))
    probabilities = network.probabilities(
        np.array([[1, 2, 3, PAD], [9, 2, 3, PAD], [1, 2, 9, PAD]], np.uint8)
    )
    assert len(set(probabilities[1, 0])) == 3
    assert np.allclose(
        probabilities[:3, :, :1], network.probabilities(np.array([[1, 2, 3]], np.uint8))
    )


def test_language_shares_cover_entire_text(model):
    mixed_text = f"{generate_text(1, 1_000, 'de')} {generate_text(2, 3_000, 'fr')}"
    assert model.languages == tuple(LANGUAGES)
    assert model.shares(pa.array([mixed_text]))[0] == pytest.approx(
        [0.25, 0, 0.75], abs=0.06
    )


def test_unseen_scripts_do_not_count_towards_any_language(model):
    unseen_script_texts = [
        "Сегодня хорошая погода. " * 30,
        "今天天气很好。" * 50,
        "Σήμερα έχει ωραίο καιρό. " * 30,
    ]
    mostly_german_text = f"{generate_text(3, 200, 'de')} погода 天气 😀"
    languages, scores = model.predict(
        pa.array([*unseen_script_texts, mostly_german_text])
    )
    assert scores[:-1].max() < 0.25
    assert languages[-1] == "de" and scores[-1] > 0.85


def test_learns_new_script_from_training_data(spark, labelled):
    with_russian_df = labelled.unionByName(
        make_documents(spark, ["Сегодня хорошая погода. " * 30], ["ru"]), True
    )
    model = language_id.train_language_model(with_russian_df, per_language=20, steps=80)
    (language,), (score,) = model.predict(pa.array(["Погода сегодня хорошая. " * 5]))
    assert language == "ru" and score > 0.85


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(900, 12, language) for language in LANGUAGES),
        generate_text(901, 200_000, "de").upper(),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    predictions = collect_by_id(
        language_id.identify_language(docs_df.union(docs_df), model),
        "lang_pred",
        "score",
    )
    assert predictions[::2] == [
        (language, pytest.approx(score)) for language, score in predictions[1::2]
    ]
    assert [prediction == ("und", 0) for prediction in predictions[::2]] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert [language for language, _ in predictions[::2][-4:]] == [*LANGUAGES, "de"]
    assert language_id.identify_language(docs_df.limit(0), model).isEmpty()


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = language_id.train_language_model(
        labelled.repartition(5), per_language=20, steps=80
    )
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_predicts_undetermined_without_training_examples(spark):
    docs_df = make_documents(spark, ["some words"])
    assert collect_by_id(
        language_id.identify_language(
            docs_df, language_id.train_language_model(docs_df)
        ),
        "lang_pred",
    ) == ["und"]


def test_query_is_accurate_on_held_out_documents(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out = (
        queries.document_languages(spark, sample)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        len(held_out) > 150
        and np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.98
    )
