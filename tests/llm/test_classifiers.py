"""Tests for the toxicity, quality and language classifiers. All texts and insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from logweir.llm.language import fit_language_model, identify_languages
from logweir.llm.lexicon import LexiconMatcher, normalize_words
from logweir.llm.quality import fit_quality_model, score_quality
from logweir.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from logweir.llm.training import PlattCalibration, sample_per_class
from tests.helpers import frame, collect_rows, collect_values
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, prose, words

LABEL_SCHEMA = "doc_id bigint, label int"
CONFLICTING_SCHEMA = f"{DOCUMENT_SCHEMA}, score string, label string"
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka to mi ra su ne",
    "bb": "sch un ge ber ü ein",
    "cc": "да но ре ми ст ов",
}


def make_labels_df(spark, labels):
    return frame(spark, LABEL_SCHEMA, enumerate(labels))


def column(df, name):
    return [value for _, value in collect_rows(df, "doc_id", name)]


def rant(length, seed):
    rng = random.Random(seed)
    tokens = words(length, seed)
    for _ in range(2 + length // 60):
        tokens.insert(
            rng.randrange(length), rng.choice(["zorg", "blorf", "grunk", "snerd"])
        )
    return " ".join(tokens)


def junk(length, seed):
    return "".join(
        f"{word.upper()}{'!#$'[seed % 3] * 3} " for word in words(length, seed)
    )


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("You IDIOT!", [1.0]),
        ("1d10t id!ot ｉｄｉｏｔ іdіоt id\u200biot", [1.0] * 5),
        ("c1own$$$ cl0wning", [0.5, 0.25]),
        ("tr@$h 7r45h", [0.75] * 2),
        ("idiotic antiidiot 10107", []),
        ("a trash can, a TRASH-can, trash canal", [0.75]),
        ("clown fish but shut\n up", [0.5]),
    ],
)
def test_matcher_finds_obfuscated_terms_and_skips_allowlisted_phrases(text, hits):
    weights = {
        "idiot": 1.0,
        "trash": 0.75,
        "clown": 0.5,
        "clown*": 0.25,
        "shut up": 0.5,
    }
    matcher = LexiconMatcher(weights, ["trash can", "clown fish"])
    assert sorted(matcher.hits(normalize_words(text)), reverse=True) == hits


def test_toxicity_score_decreases_with_text_length(spark):
    texts = [f"{prose(length)} zorg" for length in (3, 99, 9_999)]
    scored_df = score_toxicity(documents(spark, texts), Lexicon({"zorg": 1.0}))
    assert column(scored_df, "score") == pytest.approx([5 / 6, 1 / 2, 1 / 11])
    assert column(scored_df, "predicted") == [1, 1, 0]


def test_fitted_lexicon_detects_held_out_toxic_documents(spark):
    labels = [int(i % 5 == 0) for i in range(400)]
    texts = [(rant if label else prose)(30 + i, i) for i, label in enumerate(labels)]
    docs_df = documents(
        spark, [*texts, rant(50_000, 1), prose(50_000), *EDGE_CASE_TEXTS]
    )
    lexicon = fit_lexicon(docs_df, make_labels_df(spark, labels[:300]))
    predictions = column(score_toxicity(docs_df, lexicon), "predicted")
    assert predictions == [*labels, 1, 0, *[0] * len(EDGE_CASE_TEXTS)]
    assert (
        fit_lexicon(docs_df.repartition(5), make_labels_df(spark, labels[:300]))
        == lexicon
    )


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(spark):
    near_duplicates = [f"{rant(60, 1)} picnic {i}" for i in range(20)]
    texts = [
        *near_duplicates,
        *(rant(60, i) for i in range(2, 82)),
        *(prose(60, i) for i in range(90, 990)),
    ]
    labels_df = make_labels_df(spark, [int(i < 100) for i in range(len(texts))])
    lexicon = fit_lexicon(documents(spark, texts), labels_df, docs_per_class=100)
    held_out_df = documents(spark, [f"{prose(60, 999)} picnic", rant(60, 999)])
    assert column(score_toxicity(held_out_df, lexicon), "predicted") == [0, 1]


def test_short_stems_are_learned_only_from_multiple_words(spark):
    insults = ["pathetic", "worthless", "snerdish", "snerdling", "snerdface"]
    toxic_texts = [f"{prose(40, i)} {insults[i % 5]}" for i in range(100)]
    texts = [*toxic_texts, *(prose(40, i) for i in range(100, 400))]
    labels_df = make_labels_df(
        spark, [int(i < len(toxic_texts)) for i in range(len(texts))]
    )
    lexicon = fit_lexicon(documents(spark, texts), labels_df)
    held_out_df = documents(
        spark, ["The path is worth the walk.", "How pathetic.", "You snerdhead."]
    )
    assert column(score_toxicity(held_out_df, lexicon), "predicted") == [0, 1, 1]


def test_quality_model_classifies_held_out_documents(spark):
    labels = [int(i % 4 > 0) for i in range(400)]
    texts = [(prose if label else junk)(40 + i, i) for i, label in enumerate(labels)]
    docs_df = documents(
        spark, [*texts, prose(50_000), prose(100) + junk(50_000, 1), *EDGE_CASE_TEXTS]
    )
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, make_labels_df(spark, labels[:300]))
    )
    assert column(scored_df, "predicted")[:404] == [*labels, 1, 0, 0, 0]
    assert all(0 <= score <= 1 for score in column(scored_df, "score"))


@pytest.mark.parametrize("labels", [[], [1, 1], [None, 7], [0, 1]])
def test_scores_are_valid_with_insufficient_labels(spark, labels):
    docs_df = frame(
        spark, CONFLICTING_SCHEMA, [(0, "a b", "x", "y"), *[(1, "c d", None, None)] * 2]
    )
    labels_df = make_labels_df(spark, labels)
    assert (
        collect_values(
            score_toxicity(docs_df, fit_lexicon(docs_df, labels_df)), "score"
        )
        == [0.0] * 3
    )
    scored_df = score_quality(docs_df, fit_quality_model(docs_df, labels_df))
    assert all(0 <= score <= 1 for score in collect_values(scored_df, "score"))
    assert collect_values(scored_df, "label") == [None, None, "y"]


def test_classifiers_handle_empty_input(spark):
    docs_df = frame(spark, f"{DOCUMENT_SCHEMA}, lang string", [])
    labels_df = make_labels_df(spark, [1, 0])
    assert collect_rows(score_toxicity(docs_df, fit_lexicon(docs_df, labels_df))) == []
    assert (
        collect_rows(score_quality(docs_df, fit_quality_model(docs_df, labels_df)))
        == []
    )
    empty_model = fit_language_model(docs_df)
    assert collect_rows(identify_languages(docs_df, empty_model)) == []
    assert column(
        identify_languages(documents(spark, ["a"]), empty_model), "lang_pred"
    ) == ["und"]


def test_identifies_known_languages_and_rejects_unknown(spark):
    # Language "aa" uses two scripts, which a single centroid would represent poorly.
    variants = [*SYLLABLES_BY_LANGUAGE.items(), ("aa", "κα το μι ρα συ νε")]
    rows = [
        (i, prose(20 + i, i, syllables=variants[i % 4][1]), variants[i % 4][0])
        for i in range(200)
    ]
    edge_case_rows = [
        (200, None, "aa"),
        (201, "12 !", "dd"),
        (202, "ka", None),
        (None, "ka", "ee"),
        rows[0],
    ]
    model = fit_language_model(
        frame(spark, f"{DOCUMENT_SCHEMA}, lang string", rows[:120] + edge_case_rows)
    )
    assert (
        set(model.languages) == set(SYLLABLES_BY_LANGUAGE)
        and model.languages.count("aa") > 1
    )

    unknown_lang_text = prose(300, syllables="xy qw zz ph ja")
    long_text = prose(50_000, syllables=SYLLABLES_BY_LANGUAGE["bb"])
    texts = [
        *(text for _, text, _ in rows[120:]),
        long_text,
        unknown_lang_text,
        None,
        "",
        "12 ½ 🙂 _",
    ]
    result_df = identify_languages(
        documents(spark, texts).withColumn("score", lit("old")), model
    )
    languages = column(result_df, "lang_pred")
    assert languages[:81] == [*(lang for _, _, lang in rows[120:]), "bb"]
    assert languages[81] in SYLLABLES_BY_LANGUAGE and languages[82:] == ["und"] * 3
    assert column(result_df, "rejected") == [False] * 81 + [True] * 4
    assert (
        min(column(result_df, "score")[:81]) > 0.8
        and column(result_df, "score")[82:] == [0.0] * 3
    )


def test_sample_per_class_is_bounded_weighted_and_independent_of_partitioning(spark):
    docs_df = documents(spark, ["text"] * 2_000)
    labels_df = make_labels_df(spark, [int(i < 20) for i in range(3_000)])
    sample = collect_rows(
        sample_per_class(docs_df, labels_df, 99), "label", "weight", "doc_id"
    )
    coalesced_sample_df = sample_per_class(docs_df.coalesce(1), labels_df, 99)
    assert collect_rows(coalesced_sample_df, "label", "weight", "doc_id") == sample
    assert [row[2] for row in sample if row[:2] == (1, 1.0)] == list(range(20))
    assert 70 < sum(row[:2] == (0, 20.0) for row in sample) == len(sample) - 20 < 130


def test_platt_calibration_recovers_true_parameters():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(size=50_000) / 100
    labels = rng.random(len(raw_scores)) < PlattCalibration(200, -1)(raw_scores)
    fitted = PlattCalibration.fit(raw_scores, labels, np.ones(len(labels)))
    assert (fitted.slope, fitted.intercept) == pytest.approx((200, -1), rel=0.05)
