"""Estimate a product's price from its name and parameters, for pages without a parseable price."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkeeper.functions.text import parse_price
from martkeeper.operators.joins import lookup_join
from martkeeper.operators.linear_models import Vocabulary, with_margin
from martkeeper.sources.workspace import checkpoint

_RIDGE_PENALTY = 1.5


def _build_feature(name: Column, log_value: Column | None = None) -> Column:
    return F.struct(name.alias("term"), F.lit(log_value).cast("double").alias("size"))


def _build_parameter_feature(parameter: Column) -> Column:
    """Encode a parameter as a numeric feature (log value as ``size``) if it is a positive number, else as categorical."""
    name, text = (
        F.lower(F.regexp_replace(parameter[field], r"(?U)^\s+|\s+$", ""))
        for field in ("name", "value")
    )
    number = parse_price(text)
    numeric_feature = _build_feature(F.concat(name, F.lit(" #")), F.ln(number))
    return F.when(number.between(1e-30, 1e30), numeric_feature).otherwise(
        _build_feature(F.concat_ws(" = ", name, text))
    )


def _terms() -> Column:
    """Build a product's distinct features from its name tokens and parameters."""
    tokens = F.expr(r"regexp_extract_all(lower(coalesce(name, '')), r'\pL+', 0)")
    token_features = F.transform(tokens, lambda token: _build_feature(token))
    return F.array_distinct(
        F.concat(token_features, F.transform("parameters", _build_parameter_feature))
    )


def _build_feature_entries(product_features: DataFrame) -> DataFrame:
    """Return an indicator entry per product and term, plus a mean-centered ``size`` entry for each numeric feature."""
    terms = product_features.selectExpr("link", "learn", "inline_outer(terms)")
    train_means = (
        terms.where("learn AND size IS NOT NULL")
        .groupBy("term")
        .agg(F.expr("avg(size) AS usual"))
    )
    numeric_terms = lookup_join(terms, train_means, ["term"], "inner")
    centered_entries = numeric_terms.selectExpr(
        "link", "learn", "term || ' size'", "coalesce(size - usual, 0)"
    )
    return terms.selectExpr("link", "learn", "term", "1D AS value").union(
        centered_entries
    )


def estimate_prices(products: DataFrame, test_every: int = 5) -> DataFrame:
    """Compute a price ``estimate`` for every product, using ridge regression of the log price on its features.

    Products without a positive price are 'unpriced'. Of the others, those whose ``seq`` is divisible by ``test_every``
    are held out as the 'test' split for evaluation, and the rest form the 'train' split. If there are
    no training examples, every estimate is 1.
    """
    split_expr = f"CASE WHEN price IS NULL THEN 'unpriced' WHEN seq % {test_every:d} = 0 THEN 'test' ELSE 'train' END"
    product_features = products.withColumns(
        {"price": F.expr("IF(price > 0, price, NULL)"), "terms": _terms()}
    )
    product_features = product_features.selectExpr(
        "link", f"{split_expr} AS split", "price", "terms"
    )
    product_features = checkpoint(
        product_features.withColumn(
            "learn", F.expr("split = 'train' AND price < double('infinity')")
        )
    )
    train_count = product_features.where("learn").count()
    if not train_count:
        return product_features.selectExpr("link", "split", "price", "1D AS estimate")

    entries = _build_feature_entries(product_features)
    vectors = Vocabulary.of(entries.where("learn")).vectors(entries, ["link"])
    dataset = checkpoint(
        product_features.drop("terms")
        .join(vectors, "link")
        .withColumn("label", F.ln("price"))
    )
    regression = LinearRegression(
        solver="l-bfgs",
        regParam=_RIDGE_PENALTY / train_count,
        standardization=False,
        tol=1e-5,
    )
    predictions = with_margin(dataset, regression.fit(dataset.where("learn")))
    return predictions.selectExpr("link", "split", "price", "exp(margin) AS estimate")
