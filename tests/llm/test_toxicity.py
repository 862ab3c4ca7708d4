"""Tests for the toxicity lexicon. The insults and their obfuscated spellings are synthetic."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fareline.llm.insults import COMMON_INSULTS
from fareline.llm.lexicon import PRIOR_WORDS, Lexicon, Matcher
from fareline.llm.queries import toxicity_scores
from fareline.llm.toxicity import drop_toxic, learn_lexicon, score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_df,
    get_physical_plan,
    generate_text,
    read_sample_rows,
)

LEXICON = Lexicon(
    {
        "idiot": 1,
        "loser": 1,
        "stupid": 1,
        "stup*": 0.25,
        "trash": 0.5,
        "shut up": 2,
        "ráta": 1,
    }
)


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("You IDIOT!", 1),
        ("idiot idiot", 2),
        ("1d10t", 1),
        ("1os3r", 1),
        ("іdіоt", 1),
        ("ΙDΙΟΤ", 1),
        ("ｉｄｉｏｔ", 1),
        ("ídìöt", 1),
        ("id\u200bi\u00adot", 1),
        ("id!ot", 1),
        ("$tupid", 1),
        ("@idiot$$$", 1),
        ("Shut,\n up", 2),
        ("stupendous stup", 0.25),
        ("idiotype closer", 0),
        ("ra\u0301ta rata", 1),
        ("the trash can", 0),
        ("an idiot-proof lid", 0),
        ("take out the tr4sh, trash", 0.5),
        ("trash candy", 0.5),
        ("", 0),
    ],
)
def test_density_reflects_matched_term_weights(text, weight):
    matcher = Matcher(LEXICON)
    word_count = len(matcher.readings(text)[0].split())
    assert matcher.density(text) == pytest.approx(weight / (word_count + PRIOR_WORDS))


def test_scores_are_normalised_by_length_and_cover_whole_texts(spark):
    filler = generate_text(0, 20_000)
    rows = [
        (1, "idiot"),
        (2, f"{filler} idiot"),
        (3, filler + " idiot" * 100),
        (4, filler),
    ]
    scores = dict(
        score_documents(documents(spark, rows), LEXICON).drop("density").collect()
    )
    assert scores[4] == 0 < scores[2] < 0.5 < scores[3] < scores[1] < 1


def test_edge_case_rows_score_zero_and_are_retained(spark, awkward_docs):
    scored_df = score_documents(awkward_docs, LEXICON)
    assert to_multiset(scored_df) == to_multiset(
        (doc_id, 0.0, 0.0) for doc_id, _ in EDGE_CASE_ROWS
    )
    mixed_df = awkward_docs.union(documents(spark, [(900, "what a l0ser")]))
    assert to_multiset(drop_toxic(mixed_df, LEXICON)) == to_multiset(awkward_docs)


def test_learns_insults_and_ignores_words_from_duplicated_passage(spark):
    insults = ["zorkax", "zorkel", "zorkim", "zorkup", "wex"]
    clean_texts = [generate_text(n, 80) for n in range(300)]
    sampled_insults = {
        n: " ".join(random.Random(n).sample(insults, 3)) for n in range(400, 460)
    }
    toxic_texts = [
        f"{generate_text(n, 80)} {sampled_insults[n]}" for n in sampled_insults
    ]
    near_duplicates = [
        f"quartzite meadow wex zorkax {generate_text(n, 3)}" for n in range(12)
    ]
    rows = list(enumerate(clean_texts + toxic_texts + near_duplicates))
    labels = [(n, int(n >= 300)) for n, _ in rows] + [
        (None, 1),
        (5, None),
        (6, 0),
        (9999, 1),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS[:2])
    lexicon = learn_lexicon(docs_df, make_labels_df(spark, labels), LEXICON)
    assert {"wex", "zork*"} <= lexicon.weights.keys() and lexicon.weights[
        "shut up"
    ] == 2.0
    matcher = Matcher(lexicon)
    assert matcher.density("an unseen z0rkish word") > lexicon.threshold
    assert matcher.density(f"quartzite meadow {generate_text(999, 500)}") == 0


def test_near_duplicates_count_as_one_training_example(spark):
    base_text = f"{generate_text(0, 150)} wex quartzite meadow"
    rows = [(n, generate_text(n, 50) + " wex" * (n <= 20)) for n in range(1, 100)]
    rows += [(-n, f"{base_text} {generate_text(n, 3)}") for n in range(500)]
    labels_df = make_labels_df(spark, [(n, int(n <= 20)) for n, _ in rows])
    assert learn_lexicon(documents(spark, rows), labels_df).weights.keys() == {"wex"}


def test_does_not_learn_stem_from_single_word(spark):
    rows = [(n, generate_text(n, 50) + " pathetic" * (n < 10)) for n in range(100)]
    labels_df = make_labels_df(spark, [(n, int(n < 10)) for n, _ in rows])
    assert learn_lexicon(documents(spark, rows), labels_df).weights.keys() == {
        "pathetic"
    }


def test_learned_threshold_exceeds_clean_text_density(spark):
    clean_texts = [generate_text(n, 50) + " wex" * (n < 8) for n in range(100)]
    toxic_texts = [generate_text(n, 50) + " wex" * 4 for n in range(100, 140)]
    rows = list(enumerate(clean_texts + toxic_texts))
    docs_df = documents(spark, rows)
    lexicon = learn_lexicon(
        docs_df, make_labels_df(spark, [(n, int(n >= 100)) for n, _ in rows])
    )
    assert sorted(row.doc_id for row in drop_toxic(docs_df, lexicon).collect()) == list(
        range(100)
    )


def test_returns_base_lexicon_with_too_few_examples(spark, awkward_docs, no_docs):
    labels_df = make_labels_df(spark, [(0, 1), (10, 0)])
    assert learn_lexicon(no_docs, labels_df, LEXICON) == LEXICON
    assert learn_lexicon(awkward_docs, labels_df, LEXICON, max_examples=1) == LEXICON
    assert learn_lexicon(awkward_docs, make_labels_df(spark, [])) == Lexicon()
    assert learn_lexicon(awkward_docs, labels_df) == Lexicon()
    assert score_documents(no_docs, Lexicon()).collect() == []


def test_labels_upweight_or_remove_seed_terms(spark):
    suffixes = {0: "wex zorkax", 50: "quartzite", 51: "old meadow"}
    rows = [
        (n, f"{generate_text(n, 50)} {suffixes.get(n, 'wex' * (n < 20))}")
        for n in range(100)
    ]
    labels_df = make_labels_df(spark, [(n, int(n < 20)) for n, _ in rows])
    seed_terms = ["zorkax", "zorkel", "quartzite", "old meadow"]
    weights = learn_lexicon(
        documents(spark, rows), labels_df, presumed=seed_terms
    ).weights
    assert sorted(weights, key=weights.get) == ["zorkel", "zorkax", "wex"]


def test_detects_common_insults_without_labels(spark, awkward_docs):
    texts = [
        "Shut up, you m0r0n",
        "Ta gueule, connard",
        "Du Vollidiot",
        "Cállate, gilipollas",
    ]
    docs_df = awkward_docs.union(documents(spark, enumerate(texts, start=900)))
    lexicon = learn_lexicon(docs_df, make_labels_df(spark, []), presumed=COMMON_INSULTS)
    assert to_multiset(drop_toxic(docs_df, lexicon)) == to_multiset(awkward_docs)


def test_held_out_f1_score(spark, city):
    labels = dict(read_sample_rows(city, "labels", "doc_id", "toxic"))
    scores_df = toxicity_scores(spark, city)
    predictions = dict(
        scores_df.filter("held_out").select("doc_id", "predicted").collect()
    )
    outcomes = [(labels[n], predictions[n]) for n in predictions.keys() & labels.keys()]
    tp, fn, fp = (outcomes.count(case) for case in [(1, 1), (1, 0), (0, 1)])
    assert 2 * tp / (2 * tp + fn + fp) >= 0.8
    assert "Exchange" not in get_physical_plan(scores_df)


def test_held_out_labels_do_not_leak_into_training(spark, small_city, tmp_path):
    flipped_labels = [
        {"doc_id": n, "toxic": toxic if zlib.crc32(str(n).encode()) % 5 else 1 - toxic}
        for n, toxic in read_sample_rows(small_city, "labels", "doc_id", "toxic")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_city}/documents.parquet")
    assert to_multiset(toxicity_scores(spark, str(tmp_path))) == to_multiset(
        toxicity_scores(spark, small_city)
    )
