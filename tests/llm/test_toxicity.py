"""Tests for toxicity scoring. The insults and misspellings are made-up test data."""

import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulwatch.llm import corpus
from haulwatch.llm.kernels.lexicon import (
    LevenshteinAutomaton,
    Lexicon,
    max_edit_distance,
)
from haulwatch.llm.reports import toxicity_scores
from haulwatch.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    TEXT_SCHEMA,
    preserves_colliding_columns,
    make_random_words,
    get_physical_plan,
    read_sample_table,
    with_colliding_columns,
)
from tests.support.tables import create_dataframe, collect_dicts, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("nitwit", "blockhead", "dunce", "oaf")
SEED_MODEL = ToxicityModel(Lexicon(dict.fromkeys(INSULTS, 1.0), frozenset({"dance"})))


def edit_distance(word, term):
    row = list(range(len(term) + 1))
    for i, word_char in enumerate(word, 1):
        prev_row, row = row, [i]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    prev_row[j] + (term_char != word_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@settings(max_examples=200, deadline=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=11)),
    st.lists(st.text("abc", max_size=12)),
)
def test_automaton_finds_closest_term_within_max_edit_distance(terms, words):
    automaton = LevenshteinAutomaton(terms)
    for word in [*words, *(term[1:] + "a" for term in terms)]:
        distances = ((edit_distance(word, term), term) for term in terms)
        matches = [
            (distance, term)
            for distance, term in distances
            if distance <= max_edit_distance(term)
        ]
        assert automaton.closest(word) == min(matches, default=None)


def test_drops_misspelled_abuse_and_keeps_quotations(spark):
    toxic_texts = [
        "What a nitwit.",
        "N1TW1T!!!",
        "you nitwitt, you blokhed",
        'He said "hello" to all of us and left, the dunce',
        "Fine words follow. " * 50_000
        + "Be gone now, you oaf, you dunce, you blockhead!",
    ]
    benign_texts = [
        'She shouted "you blockhead, you nitwit!" and was fined.',
        "The word dunce comes from a name.",
        "« Quel nitwit », a-t-il répondu.",
        "Will you dance with me, will you dance under the oak?",
        "",
    ]
    documents = create_dataframe(
        spark, TEXT_SCHEMA, enumerate(toxic_texts + benign_texts)
    )
    filtered_df = drop_toxic(documents, SEED_MODEL)
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert [text for _, text in collect_sorted_tuples(filtered_df)] == benign_texts


def test_learned_lexicon_is_robust_to_near_duplicates_and_generalises(spark):
    rng = random.Random(1)
    benign_words = [*make_random_words(rng, 300), "dance"]

    def make_text(is_toxic):
        words = rng.choices(benign_words, k=60) + rng.choices(INSULTS, k=3 * is_toxic)
        return " ".join(rng.sample(words, len(words)))

    examples = [(make_text(doc_id % 8 == 0), doc_id % 8 == 0) for doc_id in range(800)]
    duplicated_text = " ".join(make_random_words(rng, 50))
    examples += [
        (f"dunce {duplicated_text} oaf {word}", True) for word in benign_words[:100]
    ]
    documents = create_dataframe(
        spark,
        TEXT_SCHEMA,
        ((doc_id, text) for doc_id, (text, _) in enumerate(examples)),
    )
    labels = [
        (doc_id, int(is_toxic))
        for doc_id, (_, is_toxic) in enumerate(examples)
        if doc_id >= 200
    ]
    model = fit_toxicity(
        documents,
        create_dataframe(spark, LABEL_SCHEMA, [*labels, (None, 1), (1, None), (-1, 1)]),
    )

    assert model.lexicon.weights.keys() == set(INSULTS)
    assert "dance" in model.lexicon.harmless
    scores = collect_sorted_tuples(
        score_toxicity(documents, model), "doc_id", "toxicity"
    )
    assert [score >= 0.5 for _, score in scores] == [
        is_toxic for _, is_toxic in examples
    ]


def test_scores_edge_case_rows_with_seed_terms_when_labels_are_empty(spark):
    rows = [(None, "dunce"), (1, None), (2, ""), (3, "dunce"), (3, "dunce")]
    documents = with_colliding_columns(
        create_dataframe(spark, TEXT_SCHEMA, rows), "toxicity", "toxic", "example"
    )
    model = fit_toxicity(
        documents, create_dataframe(spark, LABEL_SCHEMA, []), seed_terms=["dunce"]
    )
    scored_rows = collect_dicts(score_toxicity(documents, model))
    assert len(scored_rows) == len(rows) and preserves_colliding_columns(scored_rows)
    for row in scored_rows:
        assert 0 < row["toxicity"] < 1 and (row["toxicity"] >= 0.5) == bool(row["text"])
        assert row["toxic_terms"] == (row["text"] or "").split()
    assert score_toxicity(create_dataframe(spark, TEXT_SCHEMA, []), model).isEmpty()


def test_training_excludes_held_out_labels(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(200) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    create_dataframe(
        spark, LABEL_SCHEMA, ((doc_id, 1) for doc_id in held_out_ids)
    ).write.parquet(str(tmp_path / "labels.parquet"))
    documents = create_dataframe(
        spark,
        TEXT_SCHEMA,
        ((doc_id, f"a{doc_id} dunce b{doc_id}") for doc_id in held_out_ids),
    )
    assert corpus.train_toxicity_model(documents, str(tmp_path)).lexicon.weights == {}


def test_predicts_held_out_sample_labels(spark, sample_dir):
    rows_by_id = {
        row["doc_id"]: row for row in collect_dicts(toxicity_scores(spark, sample_dir))
    }
    assert len(rows_by_id) == len(read_sample_table(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = [
        label
        for label in read_sample_table(sample_dir, "labels")
        if rows_by_id[label["doc_id"]]["held_out"]
    ]
    num_misclassified = sum(
        rows_by_id[label["doc_id"]]["predicted"] != label["toxic"] for label in labels
    )
    assert num_misclassified <= 0.05 * len(labels)
