"""Train, save and apply classifiers with a deterministic 25% holdout split by call."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.sources.inputs import read_parameters
from callsight.sources.shared import compact_and_checkpoint

MAX_LABELS = 1000


def is_held_out(file_name_col: str) -> Column:
    """Flag holdout calls, whose file name has an MD5 hash starting with 0-3.

    Hashing the file name keeps all rows of a call in the same split.
    """
    return (F.md5(file_name_col) < "4").alias("held_out")


def train(
    examples: DataFrame,
    model_path: str,
    regularization: float,
    stages: Sequence[Estimator] = (),
) -> PipelineModel | None:
    """Fit and save a logistic regression model, or return None if there is no training data.

    ``examples`` must have the columns ``held_out``, ``label`` (string) and, unless ``stages``
    produce it, ``features``. Only labelled rows outside the holdout set are used for training.
    """
    training = examples.filter(~F.col("held_out") & F.col("label").isNotNull())
    label_rows = read_parameters(training.select("label").distinct(), MAX_LABELS)
    labels = sorted(row.label for row in label_rows)
    if not labels:
        return None
    classifier = LogisticRegression(
        labelCol="class",
        family="multinomial",
        regParam=regularization,
        maxIter=50,
        tol=1e-4,
    )
    indexed = training.withColumn(
        "class", F.array_position(F.lit(labels), F.col("label")) - 1
    )
    feature_pipeline = Pipeline(stages=list(stages)).fit(indexed)
    vectors = feature_pipeline.transform(indexed).select("class", "features")
    model = classifier.fit(compact_and_checkpoint(vectors))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels
    )
    PipelineModel([*feature_pipeline.stages, model, label_converter]).save(model_path)
    # Reload to drop the training summary, which references the session and cannot be sent to tasks.
    return PipelineModel.load(model_path)


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and ``beliefs``, a map from label to probability."""
    if model is None:
        null_col = F.lit(None)
        return df.withColumns(
            {
                "predicted": null_col.cast("string"),
                "beliefs": null_col.cast("map<string, double>"),
            }
        )
    labels = F.lit(model.stages[-1].getLabels())
    probabilities = F.map_from_arrays(labels, vector_to_array("probability"))
    return model.transform(df).select(
        *df.columns, "predicted", probabilities.alias("beliefs")
    )
