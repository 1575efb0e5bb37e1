"""Linear models over sparse term features, given as (term, value) pairs such as ('sender billing', 1.0).

Each distinct term maps to its own feature. The vocabulary is a distributed table applied with a join, so only the
model weights (eight bytes per term) need to fit on one machine.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkeeper.operators.joins import lookup_join
from martkeeper.operators.ordered import SortedGroups
from martkeeper.sources.workspace import checkpoint


@dataclass(frozen=True)
class Vocabulary:
    """Maps terms to a 1-based feature ``index``. Feature 0 is reserved for unknown terms and is always zero."""

    indexes: DataFrame
    size: int

    @classmethod
    def of(cls, term_values: DataFrame) -> "Vocabulary":
        terms = checkpoint(
            term_values.selectExpr("term", "0 AS all").dropna().distinct()
        )
        indexes = (
            SortedGroups.of(terms, ["all"], ["term"])
            .with_running_sum("index", F.lit(1))
            .rows
        )
        return cls(indexes.drop("all"), terms.count() + 1)

    def vectors(self, term_values: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Build a sparse ``features`` vector per key of ``term_values`` (keys, term, value), summing values by term."""
        vector_sql = f"named_struct('type', 0, 'size', {self.size}, 'indices', pairs.index, 'values', pairs.value)"
        # A JSON round trip is the only way to convert arrays to a sparse vector without leaving the JVM.
        features = F.from_json(
            F.expr(f"to_json(struct({vector_sql} AS vector))"),
            StructType().add("vector", VectorUDT()),
        )
        return (
            lookup_join(term_values, self.indexes, ["term"])
            .groupBy(*keys, F.expr("coalesce(index, 0) AS index"))
            .agg(F.expr("sum(IF(index IS NULL, 0D, value)) AS value"))
            .groupBy(*keys)
            .agg(F.expr("sort_array(collect_list(struct(index, value))) AS pairs"))
            .select(*keys, features["vector"].alias("features"))
        )


def with_margin(
    df: DataFrame, model: LinearRegressionModel | LogisticRegressionModel
) -> DataFrame:
    """Add ``margin``, the dot product of ``features`` and the model weights plus the intercept.

    Only the weights are sent to the executors. The fitted model references its session, which may not serialize.
    """
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients.toArray(), inputCol="features", outputCol="margin"
    )
    margin = F.aggregate(
        F.unwrap_udt("margin")["values"], F.lit(model.intercept), lambda acc, x: acc + x
    )
    return scaler.transform(df).withColumn("margin", margin)


def predict_probability(
    train_df: DataFrame,
    df: DataFrame,
    terms_col: str,
    label_col: str,
    output_col: str,
    prior_spread: float,
) -> DataFrame:
    """Add the predicted probability of the boolean ``label_col`` to ``df`` as ``output_col``.

    Fits a logistic regression on ``terms_col`` of ``train_df``. ``prior_spread`` is the prior standard deviation of
    a term's effect on the log-odds. It sets the L2 penalty, which shrinks as the training set grows. Unless
    ``train_df`` contains both classes, every row gets the smoothed base rate.
    """
    label = F.expr(f"CAST(`{label_col}` AS int) AS label")
    samples = checkpoint(
        train_df.groupBy(terms_col, label).agg(F.expr("count(*) AS weight"))
    )
    total_count, positive_count = samples.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(weight * label), 0)"
    ).first()
    if positive_count in (0, total_count):
        return df.withColumn(
            output_col, F.lit((positive_count + 1) / (total_count + 2))
        )

    all_samples = samples.unionByName(
        df.select(terms_col).distinct(), allowMissingColumns=True
    )
    term_values = all_samples.selectExpr(
        "*", f"explode_outer(`{terms_col}`) AS term", "1D AS value"
    )
    vectors = checkpoint(
        Vocabulary.of(term_values.where("weight > 0")).vectors(
            term_values, samples.columns
        )
    )
    penalty = 1 / (total_count * prior_spread**2)
    regression = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    scored = with_margin(
        vectors.where("weight IS NULL"), regression.fit(vectors.where("weight > 0"))
    )
    return lookup_join(
        df,
        scored.select(terms_col, F.expr("1 / (1 + exp(-margin))").alias(output_col)),
        [terms_col],
    )
