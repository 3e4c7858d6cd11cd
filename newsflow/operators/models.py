"""The four candidate classifiers and scoring helpers.

Each classifier states its hyper-parameters the way the category model defines
them (``C`` is the inverse regularisation strength over the training rows): an
objective of ``1/2 |w|^2 + C * sum(loss)`` equals ``mean(loss) + reg_param/2 |w|^2``
with ``reg_param = 1 / (C * n)``.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.operators.forest import ForestClassifier
from newsflow.operators.linear import LinearClassifier, log_loss, squared_hinge
from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import broadcast_if_small
from newsflow.operators.sampling import label_encode

LINEAR_SVM = "LinearSVC"
NAIVE_BAYES = "MultinomialNB"
LOGISTIC = "LogisticRegression"
RANDOM_FOREST = "RandomForestClassifier"
MODEL_NAMES = (RANDOM_FOREST, LINEAR_SVM, NAIVE_BAYES, LOGISTIC)

# Non-zero feature values per partition of the data an iterative fit reads.  Every
# iteration is one job over all partitions, so partitions much smaller than this
# spend their time in scheduling rather than in arithmetic.
NONZEROS_PER_FIT_PARTITION = 2_000_000
# Below that, data is spread over the cores as long as each gets this many.
LEAST_NONZEROS_PER_CORE = 200_000

# The iterative fits end when they converge, long before this; it only stops endless ones.
MAX_ITER = 1_000

# Relative change of the objective below which a linear SVM and a logistic model have converged.
SVM_TOLERANCE, LOGISTIC_TOLERANCE = 1e-4, 1e-6

# p (1 - p) of a category's probability p, as it is on average in a fitted logistic model.
LOGISTIC_BEND = 0.02


def linear_svm(n_train: int, c: float = 1.0, max_iter: int = MAX_ITER) -> LinearClassifier:
    """One binary linear SVM per class against the rest, squared hinge loss, L2 penalty, with intercepts."""
    return LinearClassifier(squared_hinge, 1.0 / (c * max(n_train, 1)), max_iter, SVM_TOLERANCE)


def naive_bayes(alpha: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes; the class prior is smoothed with the same ``alpha``."""
    return NaiveBayes(smoothing=alpha, modelType="multinomial")


def logistic(n_train: int, c: float = 1.0, max_iter: int = MAX_ITER) -> LinearClassifier:
    """Multinomial logistic regression, L2 penalty, with intercepts."""
    return LinearClassifier(log_loss, 1.0 / (c * max(n_train, 1)), max_iter, LOGISTIC_TOLERANCE, LOGISTIC_BEND)


def random_forest(num_trees: int = 200, max_depth: int = 3, seed: int = 0) -> ForestClassifier:
    """Bootstrap forest of Gini trees on random feature subsets."""
    return ForestClassifier(num_trees, max_depth, seed)


def fit_partitions(nonzeros: int, cores: int = 1) -> int:
    """Partitions for fitting data with ``nonzeros`` stored feature values."""
    return max(1, math.ceil(nonzeros / NONZEROS_PER_FIT_PARTITION), min(cores, nonzeros // LEAST_NONZEROS_PER_CORE))


def ready_for_fitting(vectors: DataFrame, nonzeros: int) -> DataFrame:
    """``vectors`` in :func:`fit_partitions` partitions, checkpointed."""
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    return materialize(vectors.repartition(fit_partitions(nonzeros, cores)))


def estimator(name: str, n_train: int, seed: int = 0):
    if name == LINEAR_SVM:
        return linear_svm(n_train)
    if name == NAIVE_BAYES:
        return naive_bayes()
    if name == LOGISTIC:
        return logistic(n_train)
    if name == RANDOM_FOREST:
        return random_forest(seed=seed)
    raise ValueError(f"unknown model {name}")


def fit_and_predict(name: str, train: DataFrame, test: DataFrame, seed: int = 0,
                    labels: DataFrame | None = None) -> DataFrame:
    """``test`` with ``predicted``: the category that a model fitted on ``train`` gives each row.

    Both have ``category`` and ``features``.  Only categories with a training row are coded
    and fitted (``labels`` holds their codes, if known), so a category that occurs in
    ``test`` alone counts as an error and no more.  If all training rows share one
    category, it is predicted; without any, NULL is.
    """
    labels = label_encode(train) if labels is None else labels
    known = [r.category for r in labels.limit(2).collect()]
    if len(known) < 2:
        return test.withColumns({"predicted": F.lit(known[0] if known else None).cast("string"),
                                 "probability": array_to_vector(F.array(F.lit(1.0)))})
    coded = train.join(broadcast_if_small(labels), "category").withColumn("label", F.col("label").cast("double"))
    return label_decode(estimator(name, coded.count(), seed).fit(coded).transform(test), labels)


def accuracy(predictions: DataFrame) -> float:
    """Share of rows whose predicted category is their own."""
    right = F.col("predicted").eqNullSafe(F.col("category"))
    return float(predictions.agg(F.avg(right.cast("double"))).first()[0] or 0.0)


def max_probability(predictions: DataFrame) -> DataFrame:
    """Add ``max_probability``: the probability of the predicted class."""
    return predictions.withColumn("max_probability", F.array_max(vector_to_array(F.col("probability"))))


def label_decode(predictions: DataFrame, labels: DataFrame, output: str = "predicted") -> DataFrame:
    """Turn the numeric ``prediction`` back into its category name via the label dictionary."""
    lk = broadcast_if_small(labels.select(F.col("label").cast("double").alias("prediction"),
                                          F.col("category").alias(output)))
    return predictions.join(lk, "prediction", "left")
