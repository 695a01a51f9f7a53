import re
from collections import Counter

import pytest

from meterworks.llm import language
from meterworks.llm.language import identify_language, learn_profiles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    keeps_clashing_columns,
    with_conflicting_columns,
)

SAMPLES = {
    "de": "Der schnelle braune Fuchs springt über den faulen Hund, und die Katze schläft nicht.",
    "en": "The quick brown fox jumps over the lazy dog, and then the other thing is there.",
    "ru": "Съешь ещё этих мягких французских булок, да выпей же чаю.",
}


def build_ngram_profile(text, size):
    padded = [
        f" {word} "
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split()
    ]
    counts = Counter(
        ngram
        for word in padded
        for n in (1, 2, 3)
        for ngram in re.findall(f"(?=(.{{{n}}}))", word)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def predict_language(text, size):
    doc_profile = build_ngram_profile(text or "", size)
    if not doc_profile:
        return "und", 0.0
    distances = sorted(
        (
            sum(
                abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in (
            (lang, build_ngram_profile(sample, size))
            for lang, sample in SAMPLES.items()
        )
    )
    return distances[0][1], pytest.approx(1 - distances[0][0] / distances[1][0])


@pytest.fixture(scope="module")
def training(spark):
    return documents(
        spark,
        [*SAMPLES.values(), "unlabelled", None, "123"],
        langs=[*SAMPLES, None, "xx", "yy"],
    )


@pytest.mark.parametrize("size", [30, 1000])
def test_predictions_match_out_of_place_distance_reference(spark, training, size):
    texts = [
        "the other dog",
        "DIE FAULE KATZE",
        "выпей чаю",
        "the " * 50 + SAMPLES["de"] * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    predictions_df = identify_language(
        documents(spark, texts), learn_profiles(training, size), size
    )
    actual = collect_by_doc_id(predictions_df, "lang_pred", "score")
    assert actual == [predict_language(text, size) for text in texts]
    assert [lang for lang, _ in actual[:7]] == [
        "en",
        "de",
        "ru",
        "de",
        "und",
        "und",
        "und",
    ]


def test_breaks_ties_alphabetically_and_preserves_extra_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["same"] * 2, ids=[None, None], langs=["zz", "aa"]),
        "score",
        "ngram",
    )
    rows = identify_language(docs_df, learn_profiles(docs_df)).collect()
    assert [(row["lang_pred"], row["score"]) for row in rows] == [("aa", 0.0)] * 2
    assert all(map(keeps_clashing_columns, rows))


def test_handles_empty_tables(spark, training):
    empty_df = documents(spark, [])
    assert identify_language(empty_df, learn_profiles(training)).collect() == []
    assert set(
        collect_by_doc_id(
            identify_language(training, learn_profiles(empty_df)), "lang_pred", "score"
        )
    ) == {("und", 0.0)}


def test_rejects_profiles_exceeding_row_limit(spark, training, monkeypatch):
    monkeypatch.setattr(language, "MAX_PROFILE_ROWS", 10)
    with pytest.raises(ValueError, match="exceed"):
        identify_language(training, learn_profiles(training))
