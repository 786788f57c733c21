"""An interpretable quality classifier based on rule ensembles (Friedman and Popescu).

Shallow trees are trained on statistics of labelled texts. Each root-to-node path is a candidate
rule. Lasso logistic regression selects the useful rules, which are compiled into one column
expression. Scoring therefore needs no MLlib model, Python UDF or shuffle, and computes only the
statistics that the selected rules use.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.llm.corpus import (
    sample_labelled_docs,
    settled,
    text_or_empty,
    select_texts,
    words,
)

MAX_TRAINING_ROWS = 20_000

# SQL expression for each statistic, over ``text``, its ``words`` and its non-empty ``lines``.
STATISTICS = {
    "n_words": "size(words)",
    "chars_per_word": "length(text) / greatest(size(words), 1)",
    "words_per_line": "size(words) / greatest(size(lines), 1)",
    "word_variety": "ln(size(array_distinct(words)) + 2) / ln(size(words) + 2)",
    "line_variety": "(size(array_distinct(lines)) + 1) / (size(lines) + 1)",
    "capitals_per_word": r"regexp_count(text, r'\p{Lu}') / greatest(size(words), 1)",
    "digits_per_word": "regexp_count(text, '[0-9]') / greatest(size(words), 1)",
    "symbols_per_word": "regexp_count(text, '[#*$%&|<>=+~^{}]') / greatest(size(words), 1)",
    "stops_per_word": "regexp_count(text, '[.!?]') / greatest(size(words), 1)",
}

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as ``intercept`` plus the weights of matching rules.

    Each rule is a SQL predicate on ``STATISTICS``, so the model is readable and JSON-serializable.
    """

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        terms = [
            f"IF({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        ]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))"
        )


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = 0.003,
    n_trees: int = 12,
    max_depth: int = 4,
) -> RuleEnsemble:
    """Fit a rule ensemble on up to ``max_rows`` documents with a 0 or 1 ``label`` in ``labels``.

    A higher ``penalty`` selects fewer rules. Null labels are ignored and rows are deduplicated.
    With fewer than two classes, the model has no rules and predicts the smoothed positive rate.
    """
    train_df = with_statistics(
        sample_labelled_docs(docs, labels, max_rows), "doc_id", "label"
    )
    train_df = settled(train_df.distinct().orderBy(train_df.columns).limit(max_rows))
    n_rows, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    prior = RuleEnsemble(math.log((n_positive + 1) / (n_rows - n_positive + 1)), {})
    if not 0 < n_positive < n_rows:
        return prior

    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=512,
        featureSubsetStrategy="0.6",
        seed=1,
    ).fit(train_df.withColumn("features", array_to_vector(F.array(*STATISTICS))))
    rules = sorted(
        {rule for tree in forest.trees for rule in parse_tree_paths(tree.toDebugString)}
    )
    if not rules:
        return prior

    rule_features = F.expr(f"array({', '.join(rules)})").cast("array<double>")
    lasso = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    ).fit(
        settled(
            train_df.select("label", array_to_vector(rule_features).alias("features"))
        )
    )
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5).

    Null and empty texts are scored as having no words, and long texts are not truncated. Null ids
    and duplicate rows are scored like any other row, and empty input returns an empty result.
    """
    statistics = with_statistics(select_texts(docs), "doc_id")
    scored = statistics.select("doc_id", model.probability().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def with_statistics(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and the ``STATISTICS`` computed from ``text``."""
    text = text_or_empty()
    lines = F.array_remove(F.split(text, "\n"), "")
    tokenized = docs.select(
        *keep_cols, text.alias("text"), words(text).alias("words"), lines.alias("lines")
    )
    stat_cols = [
        F.expr(sql).cast("double").alias(name) for name, sql in STATISTICS.items()
    ]
    return tokenized.select(*keep_cols, *stat_cols)


def parse_tree_paths(debug_string: str) -> Iterator[str]:
    """Parse an MLlib tree's debug string and yield a SQL rule for each root-to-node path."""
    feature_names, path = list(STATISTICS), {}
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {level: split for level, split in path.items() if level < len(indent)}
        path[len(indent)] = f"{feature_names[int(feature)]} {comparison}", float(
            threshold
        )
        tightest_bounds = dict(path.values())
        yield " AND ".join(
            f"{condition} {bound!r}D"
            for condition, bound in sorted(tightest_bounds.items())
        )
