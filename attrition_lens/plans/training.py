"""Training and evaluation jobs for the attrition decision tree.

The job mirrors the training script: clean, encode six categories on all
cleaned rows, split 70/30, fit a default tree on the training part, and
report accuracy, weighted precision and weighted recall on the test part.
The keyed variants split by a hash of the employee number, so membership
does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition_lens import schema as S
from attrition_lens.operators import features as FE
from attrition_lens.operators import modeling as M
from attrition_lens.plans.staff_reports import cleaned_staff, fixed_rule_predictions
from attrition_lens.session import materialize
from attrition_lens.sources.tables import read_staff


def category_dictionaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.category_dictionaries(cleaned_staff(spark, base_dir))


def encoded_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = cleaned_staff(spark, base_dir)
    encoded = FE.encode(clean, FE.fit_indexer(clean))
    return encoded.select(S.EMPLOYEE_ID, *[c + FE.INDEX_SUFFIX for c in S.FEATURE_CATEGORIES],
                          FE.LABEL)


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = cleaned_staff(spark, base_dir)
    vectors = FE.assemble(FE.encode(clean, FE.fit_indexer(clean)))
    return vectors.select(S.EMPLOYEE_ID, FE.features_as_array(vectors), FE.LABEL)


def keyed_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.keyed_split(cleaned_staff(spark, base_dir))


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.random_split(cleaned_staff(spark, base_dir))


def _encoded_parts(clean: DataFrame, is_train: Column) -> tuple[StringIndexerModel, DataFrame, DataFrame]:
    """The dictionaries of all rows, and the assembled training and test rows.

    The rows are encoded and split once and written: MLlib passes over them
    several times, and fitting and scoring must see the same random draw.
    """
    indexer = FE.fit_indexer(clean)
    encoded = materialize(FE.encode(clean, indexer).withColumn("_train", is_train).select(
        S.EMPLOYEE_ID, S.DEPARTMENT, S.ATTRITION, *FE.FEATURE_COLUMNS, FE.LABEL, "_train"), "encoded-staff")
    rows = FE.assemble(FE.with_categories(encoded, indexer))
    return indexer, rows.where("_train"), rows.where("not _train")


def _keyed_model(spark: SparkSession, base_dir: str) -> tuple[M.AttritionModel, DataFrame]:
    """Model trained on the keyed training rows, and the keyed test rows."""
    indexer, train, test = _encoded_parts(cleaned_staff(spark, base_dir), FE.keyed_train_flag())
    return M.train_attrition_model(indexer, train), test


def tree_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    model, _ = _keyed_model(spark, base_dir)
    return M.feature_importances(model, spark)


def tree_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    model, test = _keyed_model(spark, base_dir)
    return model.score(test).select(S.EMPLOYEE_ID, FE.LABEL, "prediction", "predicted_class")


def tree_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    model, test = _keyed_model(spark, base_dir)
    scored = model.score(test)
    return scored.groupBy(F.col(S.ATTRITION).alias("true_class"), "predicted_class") \
                 .agg(F.count(F.lit(1)).alias("n"))


def predicted_leavers_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    model, test = _keyed_model(spark, base_dir)
    scored = model.score(test)
    return scored.groupBy(S.DEPARTMENT).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col(S.ATTRITION) == S.LEAVER).alias("actual_leavers"),
        F.count_if(F.col("predicted_class") == S.LEAVER).alias("predicted_leavers"))


def evaluate_tree(clean: DataFrame, is_train: Column) -> DataFrame:
    """Fit a tree on the training rows, show ten test rows with its predictions, and return the metrics.

    One row: train_rows, test_rows and the three metrics, which are null if
    either part is empty.
    """
    parts = None if clean.isEmpty() else _encoded_parts(clean, is_train)
    if parts is None or parts[1].isEmpty():
        nothing = F.lit(None).cast("double")
        return clean.agg(F.lit(0).cast("long").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"), *[
            nothing.alias(m) for m in ("accuracy", "weighted_precision", "weighted_recall")])
    indexer, train, test = parts
    scored = M.train_attrition_model(indexer, train).score(test)
    scored.select(FE.LABEL, "prediction").show(10)
    train_rows = train.agg(F.count(F.lit(1))).scalar()
    return M.classification_metrics(scored).select(
        train_rows.alias("train_rows"), F.coalesce("n_rows", F.lit(0)).alias("test_rows"),
        "accuracy", "weighted_precision", "weighted_recall")


def _train_and_evaluate(spark: SparkSession, base_dir: str, is_train: Column) -> DataFrame:
    """Show the raw table and ten predictions, and return the metrics."""
    raw = read_staff(spark, base_dir)
    raw.printSchema()
    raw.show(5)
    return evaluate_tree(cleaned_staff(spark, base_dir), is_train)


def train_evaluate_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training script end to end, on the seeded random 70/30 split."""
    return _train_and_evaluate(spark, base_dir, FE.random_train_flag())


def train_evaluate_tree_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training job on the keyed split."""
    return _train_and_evaluate(spark, base_dir, FE.keyed_train_flag())


def fixed_rule_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.classification_metrics(fixed_rule_predictions(cleaned_staff(spark, base_dir)))


def fixed_rule_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.confusion_counts(fixed_rule_predictions(cleaned_staff(spark, base_dir)))
