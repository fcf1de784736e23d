"""Tests for language identification on held-out documents and two synthetic languages."""

from random import Random
from zlib import crc32

import pytest

from foliograph.llm import queries
from foliograph.llm.language import LanguageModel, detect_language, train_language_model
from tests.llm.support import documents, with_conflicting_columns
from tests.support import stored

SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "ne"],
    "zh": ["zhö", "bly", "gwa", "sch", "ую"],
}


def generate_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    rows = [
        (i, generate_text(language, 80, i + 1), language)
        for i, language in enumerate(["ka"] * 30 + ["zh"] * 40)
    ]
    return [
        *rows,
        rows[0],
        (None, None, "ka"),
        (90, "123", "digits"),
        (91, generate_text("ka", 9), None),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows) -> LanguageModel:
    return train_language_model(
        with_conflicting_columns(documents(spark, training_rows))
    )


def detect_languages(
    spark, model: LanguageModel, texts: list, **options
) -> list[tuple]:
    docs = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    return [
        tuple(row[1])
        for row in sorted(
            docs.select("doc_id", detect_language(model, **options)).collect()
        )
    ]


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(medium_dir, "documents")}
    rows = queries.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.96 * len(is_correct)


def test_training_uses_only_labeled_texts_with_letters(spark, model, training_rows):
    assert list(model.dictionaries) == ["zh", "ka"]
    assert (
        train_language_model(documents(spark, training_rows[:70]).repartition(5))
        == model
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        detect_languages(spark, model, [None, "", " 12 ?! ", "½ €"])
        == [("und", "und", 0.0)] * 4
    )


def test_detection_uses_full_text_and_ignores_case_and_punctuation(spark, model):
    noisy_text = "!! ".join(generate_text("ka", 40).upper().split())
    predictions = detect_languages(
        spark,
        model,
        [
            generate_text("ka", 3_000) + generate_text("zh", 100_000),
            generate_text("ka", 40),
            noisy_text,
        ],
    )
    assert [prediction[0] for prediction in predictions] == ["zh", "ka", "ka"]
    assert predictions[1] == predictions[2]


def test_breaks_ties_by_language_frequency_and_rejects_low_margins(spark, model):
    texts = [
        "q",
        generate_text("ka", 100) + " " + generate_text("zh", 100),
        generate_text("ka", 200),
    ]
    tie, mixed, monolingual = detect_languages(spark, model, texts, min_margin=0.15)
    assert tie == ("und", "zh", 0.0)
    assert mixed[0] == "und" and mixed[1] in SYLLABLES
    assert monolingual[0] == "ka"


def test_untrained_model_returns_undetermined(spark):
    untrained_model = train_language_model(documents(spark, []))
    assert detect_languages(spark, untrained_model, ["words"]) == [("und", "und", 0.0)]
    assert detect_languages(spark, untrained_model, []) == []


def test_raises_when_max_languages_is_exceeded(spark, training_rows):
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(documents(spark, training_rows), max_languages=1)
