"""The one kind of model that the library fits: a regularised logistic regression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit

from tallyframe.functions.quantities import finite_or_zero
from tallyframe.operators.hot_keys import estimated_bytes

BYTES_PER_TASK = 512 * 1024


def with_features(
    rows: DataFrame, features: Sequence[Column], *vector_columns: str
) -> DataFrame:
    """Add the vector `features`: numbers and flags, with 0 for what is null or not finite, then `vector_columns`."""
    numbers = {
        f"_feature_{place}": feature.cast("double")
        for place, feature in enumerate(features)
    }
    cleaned = rows.withColumns(numbers).withColumns(
        {name: finite_or_zero(col(name)) for name in numbers}
    )
    assembler = VectorAssembler(
        inputCols=[*numbers, *vector_columns], outputCol="features"
    )
    return assembler.transform(cleaned).drop(*numbers)


def fit(
    examples: DataFrame, width: int, penalty: float = 1e-3, passes: int = 30
) -> LogisticRegressionModel:
    """Fit the boolean `label` of `examples` from their `features` vector of length `width`.

    One blank example of each label acts as a prior, so that there is a model however little there is to learn
    from. Without any example it scores everything 0.5.
    """
    blank = array_to_vector(array_repeat(lit(0.0), width))
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        blank, col("id").cast("double")
    )
    labelled = examples.select("features", col("label").cast("double")).union(prior)
    # Every pass is a job, so a small training set gets no more tasks than it fills.
    tasks = estimated_bytes(examples) // BYTES_PER_TASK + 1
    if tasks < examples.sparkSession.sparkContext.defaultParallelism:
        labelled = labelled.coalesce(tasks)
    return LogisticRegression(
        family="binomial", regParam=penalty, maxIter=passes, tol=1e-5
    ).fit(labelled)


def score(model: LogisticRegressionModel, rows: DataFrame, name: str) -> DataFrame:
    """Add the column `name`: the modelled chance that a row with these `features` has a true label."""
    chance = F.round(vector_to_array(col("probability"))[1], 9)
    return model.transform(rows).select(*rows.columns, chance.alias(name))
