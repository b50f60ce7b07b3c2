import random
import string

import pytest

from pageloom.llm.language_id import (
    filter_by_language,
    train_language_model,
    with_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )


def predict_languages(spark, model, texts):
    rows = (
        with_language(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.score) for row in rows]


def test_held_out_accuracy(spark, model):
    languages = list(SYLLABLES) * 100
    predictions = predict_languages(
        spark,
        model,
        [
            generate_text(f"held out {n}", 1 + n % 9, lang)
            for n, lang in enumerate(languages)
        ],
    )
    assert sum(
        lang_pred == lang for (lang_pred, _), lang in zip(predictions, languages)
    ) >= 0.99 * len(languages)
    assert all(0 <= score <= 1 for _, score in predictions)


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(spark):
    examples = [
        (1, "xxxxx " + "ab " * 9, "first"),
        (2, "xxxxxx xxxxxxx " * 9 + "q", "second"),
    ]
    model = train_language_model(documents(spark, examples))
    predictions = predict_languages(
        spark, model, ["XXXXX", "xxxxxxxxx", "zabz", "zqz", "zzz"]
    )
    assert [lang_pred for lang_pred, _ in predictions] == [
        "first",
        "second",
        "first",
        "second",
        "first",
    ]
    assert all(score > 0.5 for _, score in predictions[:4]) and predictions[4][1] == 0


def test_texts_without_known_features_score_zero(spark, model):
    assert predict_languages(spark, model, [None, "", "12 ² Ⅷ _ 😀", "漢字"]) == [
        ("und", 0)
    ] * 3 + [("de", 0)]


def test_prediction_uses_full_text(spark, model):
    texts = [
        generate_text(1, 100_000, "en") + " " + generate_text(2, 300_000, "de"),
        "ciónado" * 50_000,
    ]
    assert [lang_pred for lang_pred, _ in predict_languages(spark, model, texts)] == [
        "de",
        "es",
    ]


def test_filtering_keeps_rows_unchanged(spark, model):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_multiset(filtered_df, "doc_id", "text", "lang") == collect_multiset(
        docs.filter(r"text RLIKE '\\p{L}'"), "doc_id", "text", "lang"
    )
    assert collect_multiset(filter_by_language(docs, model, ["es"]), "lang").keys() == {
        ("es",)
    }
    annotated_df = with_language(docs.withColumn("score", docs.text), model)
    assert annotated_df.dtypes == [
        *docs.dtypes,
        ("score", "double"),
        ("lang_pred", "string"),
        ("familiarity", "double"),
    ]


def test_drops_gibberish_and_unseen_languages_despite_known_characters(spark):
    model = train_language_model(
        documents(spark, [row for row in make_edge_case_documents() if row[2] != "es"])
    )
    rng = random.Random(0)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(200)
    )
    texts = [
        generate_text("new", 200, "en"),
        generate_text("new", 200, "de"),
        "therwhshlying",
        generate_text("new", 200, "es"),
        gibberish,
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert filter_by_language(docs, model, min_familiarity=0).count() == len(texts)
    assert collect_multiset(filter_by_language(docs, model), "doc_id").keys() == {
        (0,),
        (1,),
        (2,),
    }


def test_unsegmented_languages_do_not_require_known_words(spark):
    rng = random.Random(0)
    characters = [chr(0x4E00 + offset) for offset in range(300)]
    texts = [
        "。".join("".join(rng.choices(characters, k=12)) for _ in range(60))
        for _ in range(21)
    ]
    examples = [(n, text, "zh") for n, text in enumerate(texts[1:])] + [
        (99, generate_text(99, 2000), "en")
    ]
    model = train_language_model(documents(spark, examples))
    assert (
        filter_by_language(documents(spark, [(1, texts[0])]), model, ["zh"]).count()
        == 1
    )


def test_training_respects_sample_and_model_size_limits(spark):
    text_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    docs = spark.range(3000).selectExpr(f"{text_expr} AS text", "'one' AS lang")
    num_words = (
        train_language_model(docs, max_rows_per_language=64)
        .features["gram"]
        .to_pylist()
        .count(0)
    )
    assert 32 <= num_words <= 64
    assert 0 < len(train_language_model(docs, max_entries=120).features) <= 120
    with pytest.raises(ValueError, match="more than 20 languages"):
        train_language_model(docs, label_col="text", max_entries=120)


def test_empty_tables(spark, model):
    assert with_language(documents(spark, []), model).count() == 0
    empty_model = train_language_model(documents(spark, []))
    assert predict_languages(spark, empty_model, ["words"]) == [("und", 0)]
