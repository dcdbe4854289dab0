"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulwatch.llm import queries
from haulwatch.llm.deobfuscation import (
    CharacterModel,
    Decoder,
    SpellingCounts,
    count_spellings,
    build_lattice,
    restore_texts,
)
from haulwatch.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from haulwatch.llm.words import split_on_space
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    extra_columns_preserved,
    generate_text,
)
from tests.support import make_df, records, rows

INSULTS = ["idiot", "stupid", "loser", "fool", "moron"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "L0S3R!!!": "loser",
    "f00l": "fool",
    "m o r o n": "moron",
    "s.t.u.p.i.d": "stupid",
    "stuuuupiiiid": "stupid",
    "idiiot": "idiot",
    "l 0 5 3 r,": "loser",
    "mоrоn": "moron",
    "id​iot": "idiot",
    "st*pid": "stupid",
}
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    def make_text(i):
        insults = f"{INSULTS[i % 5]} {INSULTS[i // 4 % 5]}" if i % 4 == 0 else ""
        return f"{generate_text(i, 10 + i % 90)} {insults} {generate_text(-i, 10)}"

    docs_df = documents(
        spark, [(i, make_text(i)) for i in range(400)] + EDGE_CASE_DOCUMENTS
    )
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9004, 0),
        (9004, 0),
        (12345, 1),
        (0, 0),
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + edge_case_labels
    return fit_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA))


def test_trigrams_are_counted_in_plain_words_only(spark):
    docs_df = documents(spark, [(1, "Abc, abc a 4bc"), (2, None), (3, "(a)")])
    assert count_spellings(docs_df).trigrams == {" ab": 2, "abc": 2, "bc ": 2, " a ": 2}


def test_rare_trigrams_are_counted(spark):
    docs_df = documents(spark, [(1, "aaaaaaaaaa " * 200_000), (2, "é xyz")])
    assert count_spellings(docs_df).trigrams.items() >= {" é ": 1, "xyz": 1}.items()


@given(st.text("idol10$.* ", min_size=1, max_size=6))
@settings(deadline=None)
def test_viterbi_finds_minimum_cost_path(token):
    trigrams = {
        " id": 9,
        "idi": 7,
        "dio": 8,
        "ol ": 3,
        " lo": 5,
        "loo": 1,
        "ool": 2,
        " i ": 4,
    }
    step = CharacterModel(trigrams).step

    def compute_path_cost(path):
        context, total = " ", 0.0
        for candidate, channel_cost in (*path, (" ", 0.0)):
            context, language_cost = step(context, candidate)
            total += channel_cost + language_cost
        return total

    min_cost = min(map(compute_path_cost, product(*build_lattice(token))))
    assert Decoder(trigrams).cheapest_path(token)[1] == pytest.approx(min_cost)


def test_sample_corpus_decoder_deobfuscates_and_preserves_plain_words(spark, data_dir):
    decoder = Decoder(*count_spellings(queries.read(spark, data_dir / "sf0.1")))
    restored = decoder.restore(
        pa.array(["1d10t beer worthless morron, a s t u p i d"])
    ).joined()
    assert restored.to_pylist() == ["idiot beer worthless moron a stupid"]


def test_unmatched_labels_do_not_affect_weights(spark):
    docs_df = documents(
        spark, [(i, generate_text(i, 20) + " idiot" * (i % 2)) for i in range(60)]
    )
    labels_df = spark.range(100_000).selectExpr("id AS doc_id", "id % 2 AS toxic")
    all_labels_model, matched_labels_model = (
        fit_toxicity(docs_df, df, 80) for df in (labels_df, labels_df.limit(60))
    )
    assert all_labels_model.stem_weights == matched_labels_model.stem_weights != {}


def test_scores_match_reference_implementation(model):
    texts = [
        f"{generate_text(i, 30 * i)} {'fool idiots ' * (i % 3)}".split()
        for i in range(12)
    ]

    def score(words):
        terms = [word + " " for _, word in set(zip([None, *words], words))]
        matches = sum(
            w * term.startswith(stem)
            for stem, w in model.stem_weights.items()
            for term in terms
        )
        odds = (1 + matches / (1 + len(words) / 200) ** 0.5) ** 9 * np.exp(
            model.intercept
        )
        return odds / (1 + odds)

    actual = model.score(split_on_space(pa.array(map(" ".join, texts))))
    assert list(actual) == pytest.approx(list(map(score, texts)))


def test_restore_texts_deobfuscates_and_preserves_plain_words(spark, model):
    texts = {
        f"anbe {obfuscated} coda": f"anbe {plain} coda"
        for obfuscated, plain in OBFUSCATED_INSULTS.items()
    }
    texts |= {
        "Anbe, coda-elfi 2025 (gohu).": "anbe coda elfi 2025 gohu",
        "a b": "a b",
        "c": "c",
    }
    restored_df = restore_texts(documents(spark, enumerate(texts), 1), model.spellings)
    assert dict(restored_df.select("text", "restored").collect()) == texts


def test_language_model_resolves_ambiguous_characters():
    assert Decoder({" li": 9, "lid": 9, "id ": 9}).decode("11d") == "lid"
    assert Decoder({" il": 9, "ild": 9, "ld ": 9}).decode("11d") == "ild"


def deobfuscate_text(word_counts, text):
    trigrams = Counter()
    for word, count in word_counts.items():
        trigrams.update({f" {word} "[i : i + 3]: count for i in range(len(word))})
    return Decoder(trigrams).restore(pa.array([text])).joined()[0].as_py()


def test_collapses_doubled_letter_even_if_valid_in_other_words():
    word_counts = {
        "moron": 1000,
        "loser": 1000,
        "fool": 1000,
        "sorry": 10,
        "arrow": 10,
        "llosa": 10,
    }
    assert (
        deobfuscate_text(word_counts, "morron lloser fool sorry arrow")
        == "moron loser fool sorry arrow"
    )


def test_restores_words_without_letters_and_preserves_numbers():
    word_counts = {"bigot": 1000, "beast": 1000, "loser": 1000}
    non_words = "2025 1000000 3.14 $50 === 😀"
    assert (
        deobfuscate_text(word_counts, f"81907 83@$7 {non_words}")
        == f"bigot beast {non_words}"
    )


def test_detects_obfuscated_insults_at_end_of_text(spark, model):
    toxic_docs = [
        (-1 - i, f"{generate_text(i, 100)} {insult} anbe {insult}")
        for i, insult in enumerate(OBFUSCATED_INSULTS)
    ]
    clean_docs = [
        (i, generate_text(i, 300)) for i in range(1000, 1040)
    ] + EDGE_CASE_DOCUMENTS
    filtered_df = drop_toxic(
        documents(spark, toxic_docs + clean_docs), model, threshold=0.7
    )
    assert rows(filtered_df) == rows(documents(spark, clean_docs))


def test_repeated_word_counts_once_per_distinct_preceding_word():
    texts = [
        "fool fool fool fool",
        "a fool b fool",
        "a fool a fool",
        "a fool a b",
        "fool a b c",
    ]
    scores = ToxicityModel(SpellingCounts({}), {"foo": 1}, -5.0).score(
        split_on_space(pa.array(texts))
    )
    assert scores[0] == scores[1] > scores[2] == scores[3] == scores[4]


def test_edge_case_rows_are_scored(spark, model):
    actual = records(score_toxicity(documents(spark, EDGE_CASE_DOCUMENTS), model))
    assert len(actual) == len(EDGE_CASE_DOCUMENTS) and extra_columns_preserved(actual)
    min_score = min(row["score"] for row in actual)
    assert min_score > 0 and {row["score"] for row in actual if not row["text"]} == {
        min_score
    }


def test_model_fitted_on_empty_input_returns_neutral_score(spark):
    model = fit_toxicity(documents(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert score_toxicity(documents(spark, [(1, "f00l")]), model).first().score == 0.5
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_held_out_precision_and_recall_on_the_sample_corpus(spark, data_dir):
    labels_df = queries.read(spark, data_dir / "sf0.1", "labels")
    scored_df = queries.toxicity_scores(spark, data_dir / "sf0.1").filter("held_out")
    outcomes = rows(scored_df.join(labels_df, "doc_id").select("toxic", "predicted"))
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.95
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.85
