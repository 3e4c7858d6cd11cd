"""The production category model: clean text, TF-IDF, one-vs-rest linear SVM."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.operators import features as fx
from newsflow.operators import models, sampling
from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import broadcast_if_small, join_by_id
from newsflow.operators.text import TextCleaner, text_features
from newsflow.sources.model_store import CategoryModel

TEST_SHARE = 0.2


@dataclass
class TrainingResult:
    model: CategoryModel
    test_scores: DataFrame  # id, category, predicted, scores (one for each label code)
    train_rows: int
    test_rows: int
    classes: int

    @property
    def test_predictions(self) -> DataFrame:
        return self.test_scores.drop("scores")


def fit_category_model(articles: DataFrame, cleaner: TextCleaner, vectorizer_stop_words, seed: int = 0,
                       test_share: float = TEST_SHARE, added: DataFrame | None = None) -> TrainingResult:
    """Train on a stratified share of ``articles`` (``id, category, text``); score the rest.

    Text is cleaned (polarity, subjectivity and length are derived alongside, as
    article features, but stay out of the model); vocabulary and IDF come from the
    training part only; one linear SVM is fitted for each category of the training part
    against the rest.  Cleaned text, term counts and vectors are checkpointed before the
    iterative fit.  Rows of ``added``, whose ids must be others, all join the training part.
    """
    docs = materialize(text_features(articles, cleaner))
    split = sampling.stratified_split(docs.select("id", "category"), test_share, seed).select("id", "category", "split")
    if added is not None:
        more = materialize(text_features(added, cleaner))
        docs = docs.unionByName(more)
        split = split.unionByName(more.select("id", "category", F.lit(sampling.TRAIN).alias("split")))
    split = materialize(split)
    labels = materialize(sampling.label_encode(split.where(F.col("split") == "train")))
    counts = materialize(fx.term_counts(fx.document_terms(docs, vectorizer_stop_words, text_col="clean")))
    train_ids = split.where(F.col("split") == "train").select("id")
    n_train = train_ids.count()
    vocab = fx.fit_vocabulary(join_by_id(counts, train_ids, "left_semi"), n_train)
    weights = materialize(fx.weigh(counts, vocab).select("id", "index", "weight"))
    vectors = models.ready_for_fitting(fx.to_vectors(split, weights, vocab.size, keep=["category", "split"]), weights.count())
    train = (vectors.where(F.col("split") == "train").join(broadcast_if_small(labels), "category")
             .withColumn("label", F.col("label").cast("double")))
    test = vectors.where(F.col("split") == "test")
    classifier = models.linear_svm(n_train).fit(train)
    model = CategoryModel(classifier, vocab.table.select("term", "idf", "index"), labels, cleaner,
                          tuple(vectorizer_stop_words), vocab.size)
    test_scores = models.label_decode(classifier.transform(test), labels).select(
        "id", "category", "predicted", vector_to_array("rawPrediction").alias("scores"))
    n_test = test.count()
    return TrainingResult(model, test_scores, n_train, n_test, split.select("category").distinct().count())


def score_texts(model: CategoryModel, docs: DataFrame, text: Column | str = "text", id_col: str = "id") -> DataFrame:
    """``(id, category)``: the model's best category for every row of ``docs``.

    Text is cleaned with the model's saved settings and weighted with its vocabulary and
    IDF; a text with no known term still gets a category (from the intercepts alone).
    """
    text = F.col(text) if isinstance(text, str) else text
    cleaned = model.cleaner.clean(text) if model.clean else text
    staged = docs.select(F.col(id_col).alias("id"), cleaned.alias("_clean"))
    counts = fx.term_counts(fx.document_terms(staged, model.vectorizer_stop_words, text_col="_clean"))
    vocab = fx.Vocabulary(model.vocabulary, model.size, 0)
    weights = fx.weigh(counts, vocab, model.sublinear)
    vectors = fx.to_vectors(staged.select("id"), weights, model.size)
    scored = models.label_decode(model.classifier.transform(vectors), model.labels, "category")
    return scored.select(F.col("id").alias(id_col), "category")


def label_unknown(articles: DataFrame, categories: DataFrame, cleaner: TextCleaner, vectorizer_stop_words) -> DataFrame:
    """``(id, category, predicted)`` for the ``articles`` whose category is not among ``categories``.

    The model learns from all other articles.  If those share one category, it is
    predicted; if there are none, NULL is.
    """
    known = broadcast_if_small(categories.select("category").distinct())
    labelled, unknown = (articles.join(known, "category", how) for how in ("left_semi", "left_anti"))
    seen = labelled.select("category").distinct().limit(2).collect()
    if len(seen) < 2:
        return unknown.select("id", "category", F.lit(seen[0].category if seen else None).cast("string").alias("predicted"))
    model = fit_category_model(labelled, cleaner, vectorizer_stop_words, test_share=0.0).model
    return join_by_id(unknown.select("id", "category"), score_texts(model, unknown).withColumnRenamed("category", "predicted"))
