"""Feature engineering for the attrition classifier.

Six categorical columns are encoded with one multi-column ``StringIndexer``
(values numbered from 0 by descending frequency, ties by ascending text), so
all dictionaries are learnt in a single pass and carry the nominal metadata
that makes the tree treat the indexes as categories.  The feature vector
holds Age, Experience_Years and Salary unscaled, then five category indexes.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition_lens import schema as S
from attrition_lens.session import new_job_dir

LABEL = "label"
FEATURES = "features"
NUMERIC_FEATURES = [S.AGE, S.EXPERIENCE, S.SALARY]
INDEX_SUFFIX = "Index"
FEATURE_COLUMNS = NUMERIC_FEATURES + [c + INDEX_SUFFIX for c in S.FEATURE_CATEGORIES]
SPLIT_SEED = 42
TRAIN_FRACTION = 0.7
ROWS_PER_TASK = 1_000_000


def category_dictionaries(df: DataFrame,
                          columns: Sequence[str] = tuple(S.CATEGORICAL_COLUMNS)) -> DataFrame:
    """Each column's value-to-index dictionary as rows, most frequent first.

    The counts are a distributed aggregate; the numbering window is
    partitioned by column and sees only its distinct values.  It numbers
    values exactly as ``StringIndexer`` with ``frequencyDesc`` does.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
        .alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("column_name").orderBy(F.desc("_n"), F.asc("value"))
    return counts.select("column_name", "value",
                         (F.row_number().over(order) - 1).cast("double").alias("category_index"))


def fit_indexer(df: DataFrame, columns: Sequence[str] = tuple(S.CATEGORICAL_COLUMNS),
                handle_invalid: str = "error") -> StringIndexerModel:
    """Learn all category dictionaries in one pass over ``df``."""
    return StringIndexer(
        inputCols=list(columns), outputCols=[c + INDEX_SUFFIX for c in columns],
        stringOrderType="frequencyDesc", handleInvalid=handle_invalid).fit(df)


def encode(df: DataFrame, indexer: StringIndexerModel, target: str = S.ATTRITION) -> DataFrame:
    """Add the ``<column>Index`` columns; the target's index becomes ``label``."""
    return indexer.transform(df).withColumnRenamed(target + INDEX_SUFFIX, LABEL)


def with_categories(encoded: DataFrame, indexer: StringIndexerModel) -> DataFrame:
    """Name the categories behind the indexes of an encoded table again, as a file does not keep them."""
    for column in S.FEATURE_CATEGORIES:
        attribute = {"type": "nominal", "name": column + INDEX_SUFFIX, "vals": labels_of(indexer, column)}
        encoded = encoded.withMetadata(column + INDEX_SUFFIX, {"ml_attr": attribute})
    return encoded


def assemble(encoded: DataFrame, columns: Sequence[str] = tuple(FEATURE_COLUMNS)) -> DataFrame:
    """Add the unscaled ``features`` vector in the order of ``columns``."""
    return VectorAssembler(inputCols=list(columns), outputCol=FEATURES).transform(encoded)


def in_even_parts(rows: DataFrame, most: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` written anew so that no task trains on more than ``most`` of them.

    MLlib holds its training rows in memory, at many times their size in files,
    where tens of millions may share one partition. Tables of ``most`` rows or
    fewer stay as they are. Each file is read by a task of its own, which takes a
    setting; it is made in a separate session, so that the caller's stay as they are.
    """
    if rows.count() <= most:
        return rows
    path = new_job_dir(rows.sparkSession, "training-rows")
    rows.write.option("maxRecordsPerFile", most).parquet(path)
    own = rows.sparkSession.newSession()
    own.conf.set("spark.sql.files.openCostInBytes", own.conf.get("spark.sql.files.maxPartitionBytes"))
    return own.read.schema(rows.schema).parquet(path)


def features_as_array(df: DataFrame) -> Column:
    return vector_to_array(F.col(FEATURES)).alias(FEATURES)


def labels_of(indexer: StringIndexerModel, column: str) -> list[str]:
    """The fitted dictionary of one column, index order."""
    cols = indexer.getInputCols()
    return list(indexer.labelsArray[cols.index(column)])


def max_categories(indexer: StringIndexerModel,
                   columns: Sequence[str] = tuple(S.FEATURE_CATEGORIES)) -> int:
    """Largest dictionary among the feature columns (the tree needs that many bins)."""
    return max(len(labels_of(indexer, c)) for c in columns)


def key_number(key: str, seed: int) -> Column:
    """A number from 0 to 2^32 - 1 that depends only on the key and the seed.

    It is the first 8 hex digits of ``md5("<seed>:<key>")``, so every copy of
    an employee gets the same number whatever the partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def keyed_train_flag(key: str = S.EMPLOYEE_ID, seed: int = SPLIT_SEED,
                     train_fraction: float = TRAIN_FRACTION) -> Column:
    """True for training rows of the keyed split: those whose key number
    leaves less than ``fraction * 10000`` when divided by 10000."""
    return (key_number(key, seed) % 10000) < int(round(train_fraction * 10000))


def keyed_part(parts: int, key: str = S.EMPLOYEE_ID, seed: int = SPLIT_SEED + 1) -> Column:
    """The cross-validation part, from 0, that all rows of a key belong to."""
    return (key_number(key, seed) % parts).cast("int")


def keyed_split(df: DataFrame, key: str = S.EMPLOYEE_ID) -> DataFrame:
    """One row per distinct key with ``split`` = ``train`` or ``test``."""
    return (df.select(key).distinct()
            .select(key, F.when(keyed_train_flag(key), "train").otherwise("test").alias("split")))


def random_train_flag(seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> Column:
    """True with probability 0.7, drawn anew for each row."""
    return F.rand(seed) < train_fraction


def random_split(df: DataFrame, seed: int = SPLIT_SEED,
                 train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Every row with ``split`` drawn at random, ``train`` with probability 0.7.

    A seeded ``rand`` per row: one pass, no sort, the parts are disjoint and
    complete.  Which rows land where depends on the input partitioning, as
    with ``randomSplit``.
    """
    return df.withColumn("split", F.when(random_train_flag(seed, train_fraction), "train")
                         .otherwise("test"))
