"""Folding, matching and learning a toxicity lexicon. The insults and their disguises are made up for the tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CLASHING_NAMES,
    as_multiset,
    make_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tripmart.llm import recipe
from tripmart.llm.folding import fold
from tripmart.llm.queries import toxicity_scores
from tripmart.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity

LEXICON = Lexicon(
    {"idiot*": 6, "trash": 5, "worthless": 5, "shut up": 3, "loser": 5, "ass": 5}
)


def labels(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOTS!!!", {"idiot*": 1}),
        ("1d10t, id!ot and ídíót", {"idiot*": 3}),
        ("іdіоt ｉｄｉｏｔ id​iot 𝐢𝐝𝐢𝐨𝐭", {"idiot*": 4}),
        ("w0rth1e$$ 7r@sh, a$$!", {"worthless": 1, "trash": 1, "ass": 1}),
        ("loser! loser$$$ !loser loser loser", {"loser": 5}),
        ("Shut \n up.", {"shut up": 1}),
        ("closer to a classy class of 455, for $455", {}),
        ("an idiot-proof TRASH can", {}),
        ("trash trash can trash", {"trash": 2}),
    ],
)
def test_lexicon_matches_expected_terms(text, terms):
    assert LEXICON.match(text)[0] == terms


@pytest.mark.parametrize(
    ("text", "folded"),
    [("", " "), (" ?\n", " "), ("Été,  24!", " ete 24 "), ("a\x00b", " a b ")],
)
def test_fold_collapses_separators_to_single_spaces(text, folded):
    assert fold(text) == folded


def test_single_insult_flags_short_text_but_not_long_text():
    short_score, long_score = (
        LEXICON.score(*LEXICON.match(f"idiot {random_text(1, n_words)}"))
        for n_words in (8, 5000)
    )
    assert long_score < 0.5 < short_score


def test_edge_case_rows(spark):
    toxic_rows = [
        (1, "what a l0ser"),
        (1, "what a l0ser"),
        (None, random_text(4, 20_000) + " trash" * 30),
    ]
    docs = with_clashing_columns(make_df(spark, edge_case_documents() + toxic_rows))
    scored_df = score_toxicity(docs, LEXICON).selectExpr(
        "doc_id", "score >= 0.5", "score BETWEEN 0 AND 1"
    )
    assert as_multiset(scored_df) == as_multiset(
        (row[0], row in toxic_rows, True) for row in edge_case_documents() + toxic_rows
    )
    assert as_multiset(drop_toxic(docs, LEXICON)) == as_multiset(
        (*row, *CLASHING_NAMES) for row in edge_case_documents()
    )


def test_word_that_merely_cooccurs_with_toxic_terms_is_not_learned_as_toxic(spark):
    toxic_texts = [
        f"{random_text(n, 20)} grok{'aeiou'[n % 5]}{'xyz'[n % 3]} {'bystander' * (n < 6)}"
        for n in range(40)
    ]
    rows = (
        list(enumerate(toxic_texts + [random_text(n, 20) for n in range(40, 300)]))
        + edge_case_documents()
    )
    label_rows = [(n, int(n < 40)) for n in range(300)] * 2 + [
        (None, 1),
        (9001, None),
        (9002, 0),
    ]
    lexicon = learn_lexicon(
        with_clashing_columns(make_df(spark, rows)), labels(spark, label_rows)
    )
    assert (
        lexicon.score(*lexicon.match("a bystander"))
        < 0.5
        < lexicon.score(*lexicon.match("such a GR0KLING"))
    )
    assert not [
        term
        for term in lexicon.weights
        if term.startswith("byst") and term.endswith("*")
    ]


def test_lexicon_trained_on_empty_data_flags_nothing(spark):
    lexicon = learn_lexicon(make_df(spark, []), labels(spark, []))
    assert score_toxicity(make_df(spark, []), lexicon).count() == 0
    assert drop_toxic(make_df(spark, [(1, "idiot"), (2, None)]), lexicon).count() == 2


def test_held_out_f1_score(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    held_out = toxicity_scores(spark, data_dir).filter("held_out").collect()
    confusion = as_multiset(
        (true_labels[row.doc_id], row.predicted)
        for row in held_out
        if row.doc_id in true_labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.85
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    docs, labels_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic",
        F.when(recipe.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline, retrained = (
        recipe.train_toxicity_lexicon(spark, docs, labels_dir)
        for labels_dir in (data_dir, str(tmp_path))
    )
    assert baseline.weights == pytest.approx(retrained.weights)
