"""Token-based feature extraction and binary classification.

Tokens are hashed into a fixed-length vector, so model size does not grow with the data and no
vocabulary needs to be saved.
"""

from contextlib import AbstractContextManager

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    floor,
    lit,
    log,
    sort_array,
    transform,
)

from commitsift.frames import create_literal_df
from commitsift.functions import changes, text
from commitsift.session import alongside
from commitsift.sinks.versions import new_version
from commitsift.storage import checkpoint

NUM_HASHED_FEATURES = 1 << 16

# Round scores so that floating-point summation order does not affect the results.
_SCORE_DECIMALS = 6
_AUC_DECIMALS = 4


def token(prefix: str, value: Column) -> Column:
    """Build a prefixed token, such as ``suffix:.cu``, that cannot collide with a word token."""
    return concat_ws(":", lit(prefix), coalesce(value.cast("string"), lit("?")))


def order_of_magnitude(count: Column, base: float = 2.0) -> Column:
    """Return the order of magnitude of a count, or null for null or negative counts."""
    return floor(log(base, count.cast("double") + 1))


def prune_files_to_paths() -> Column:
    """Prune the ``files`` column to the ``path`` field needed by :func:`commit_tokens`."""
    return arrays_zip(col("files.path").alias("path")).alias("files")


def commit_tokens() -> Column:
    """Build feature tokens from a commit's message, file suffixes and bucketed file count."""
    suffixes = transform(
        "files.path", lambda path: token("suffix", changes.suffix(path))
    )
    return concat(
        text.word_set("message"),
        coalesce(sort_array(array_distinct(suffixes)), array()),
        array(token("files", order_of_magnitude(changes.files_changed()))),
    )


def with_features(df: DataFrame) -> DataFrame:
    """Hash the ``tokens`` column into a ``features`` vector."""
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df)


def save_model_in_background(
    spark: SparkSession, model: MLWritable, location: str
) -> AbstractContextManager:
    """Save a model as a new version of ``location``, concurrently with the ``with`` block."""

    def save() -> None:
        with new_version(spark, location) as version_dir:
            model.save(version_dir)

    return alongside(spark, save)


def fit_scorer(
    df: DataFrame, label_col: str, regularization: float
) -> LogisticRegressionModel:
    """Fit a logistic regression on rows that have a non-null label and are not ``held_out``.

    One empty example per class is added so that training succeeds even without labelled rows.
    """
    train_df = df.filter(~col("held_out") & col(label_col).isNotNull())
    placeholders = create_literal_df(
        df.sparkSession, [([], 0.0), ([], 1.0)], "tokens array<string>, label double"
    )
    examples = train_df.select("tokens", col(label_col).cast("double").alias("label"))
    weighted = checkpoint(
        examples.unionByName(placeholders).groupBy("tokens", "label").count()
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=regularization,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    return estimator.fit(with_features(weighted))


def with_score(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``tokens`` with ``score``, the predicted probability of the positive class."""
    score = F.round(vector_to_array(col("probability"))[1], _SCORE_DECIMALS)
    scored = model.transform(with_features(df))
    return scored.select(*df.drop("tokens").columns, score.alias("score"))


def held_out_auc(scored: DataFrame, label_col: str) -> float | None:
    """Compute the held-out ROC AUC from a score histogram, giving tied pairs half credit.

    Returns None unless both classes are present.
    """
    histogram = (
        scored.filter(col("held_out") & col(label_col).isNotNull())
        .groupBy(F.round("score", _AUC_DECIMALS))
        .agg(count_if(col(label_col)), count_if(~col(label_col)))
    )
    u_statistic = num_positives = num_negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        u_statistic += bin_positives * (num_negatives + bin_negatives / 2)
        num_positives += bin_positives
        num_negatives += bin_negatives
    return (
        u_statistic / (num_positives * num_negatives)
        if num_positives and num_negatives
        else None
    )
