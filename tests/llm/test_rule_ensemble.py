"""Test the rule ensemble on held-out labels and on texts with a single known defect."""

import pytest

from callsight.llm.queries import quality_scores
from callsight.llm.rule_ensemble import (
    RuleEnsemble,
    fit_rules,
    score_quality,
    parse_tree_paths,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    compute_holdout_recall,
    generate_text,
    table,
)
from tests.support import assert_rows

TREE_DEBUG_STRING = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 9.5)
   If (feature 0 <= 1.0E-4)
    Predict: 0.0
   Else (feature 0 > 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 9.5)
   Predict: 0.0
"""


def test_parses_one_rule_per_node_without_redundant_conditions():
    assert list(parse_tree_paths(TREE_DEBUG_STRING)) == [
        "n_words <= 9.5D",
        "n_words <= 0.0001D",
        "n_words <= 9.5D AND n_words > 0.0001D",
        "n_words > 9.5D",
    ]


def test_holdout_recall_meets_threshold(spark, sample_dir):
    recall = compute_holdout_recall(
        quality_scores(spark, sample_dir), sample_dir, "quality", 1, of=3
    )
    assert min(recall.values()) >= 0.9


def test_sparse_model_learns_defect_with_capped_training_rows(spark):
    rows = [
        (n, generate_text(n, 20 + n % 30).replace(" ", " " if n % 4 else " | "))
        for n in range(300)
    ]
    labels = [int(n % 4 > 0) for n in range(300)]
    labels_df = table(
        spark, doc_id=[*range(200), 0, None, 9001], label=[*labels[:200], 0, 1, None]
    )
    model = fit_rules(
        documents(spark, rows + EDGE_CASE_ROWS), labels_df, max_rows=120, penalty=0.02
    )
    assert "symbols_per_word" in " ".join(model.weights) and len(model.weights) <= 12
    scored_df = score_quality(documents(spark, rows), model)
    assert_rows(scored_df.select("doc_id", "predicted"), enumerate(labels))


def test_handles_edge_case_rows_and_score_at_threshold(spark):
    model = RuleEnsemble(-2.0, {"n_words > 50.5D AND word_variety > 0.5D": 2.0})
    scored_df = score_quality(documents(spark, EDGE_CASE_ROWS), model)
    length_flags = [
        (doc_id, len((text or "").split()) > 50) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(
        scored_df,
        [
            (d, 0.5, 1) if is_long else (d, 0.119202922022, 0)
            for d, is_long in length_flags
        ],
    )
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([1, 1], 0.75)])
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, [(0, "a"), (1, None)])
    model = fit_rules(docs_df, table(spark, doc_id=range(len(labels)), label=labels))
    assert_rows(score_quality(docs_df, model).select("score"), [(score,)] * 2)
