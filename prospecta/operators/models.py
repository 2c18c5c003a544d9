"""Learned fills with Spark MLlib: monthly revenue of ungraded sites, activity categories.

Both models train and score on executors through ``pyspark.ml`` pipelines; nothing is
collected to the driver but the fitted coefficients.

Revenue model
    Gradient-boosted trees on log monthly revenue of donor sites (all months present,
    level above zero). Features: activity, kind and regime (indexed, unseen values kept
    in an extra bucket), the taxpayer's number of sites, its balance (log-scaled, with a
    missing flag) and months billed. Sites graded zero are scored.

Activity classifier
    Registry activities missing from the lookup are first matched on a normalised text
    (trimmed, upper-cased, accents removed, runs of spaces collapsed) against the lookup;
    the remainder are scored by multinomial naive Bayes over hashed word counts of the
    activity text (lower-cased, Spanish stopwords removed), trained on the lookup's
    (activity, category) rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    SQLTransformer,
    TargetEncoder,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospecta.operators.series import DEFAULT_PERIODS

CATEGORICAL = ("activity", "kind", "regime")
NUMERIC = ("site_count", "log_balance", "has_balance", "n_periods")


def revenue_features(sites: DataFrame) -> DataFrame:
    """Model features per site; ``site_count`` is the taxpayer's number of graded sites."""
    per_taxpayer = sites.groupBy("taxpayer_id").agg(F.count(F.lit(1)).alias("site_count"))
    with_count = sites.join(per_taxpayer, "taxpayer_id", "left")
    out = with_count.select(
        "*",
        F.log1p(F.greatest(F.coalesce(F.col("balance"), F.lit(0.0)), F.lit(0.0))).alias("log_balance"),
        F.col("balance").isNotNull().cast("double").alias("has_balance"),
    )
    for c in CATEGORICAL:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    return out.withColumn("site_count", F.col("site_count").cast("double")).withColumn(
        "n_periods", F.col("n_periods").cast("double")
    )


def revenue_pipeline(seed: int = 7) -> Pipeline:
    """Boosted trees on numbers only: each text value enters as its smoothed mean label.

    So the number of different activities is not limited.
    """
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = TargetEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_mean" for c in CATEGORICAL],
        labelCol="label", targetType="continuous", smoothing=5.0, handleInvalid="keep",
    )
    # The encoder's columns are still marked as categories; a computed column is a plain number.
    numbers = SQLTransformer(
        statement="SELECT *, " + ", ".join(f"{c}_mean + 0.0D AS {c}_number" for c in CATEGORICAL) + " FROM __THIS__"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_number" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=seed)
    return Pipeline(stages=[*indexers, encoder, numbers, assembler, gbt])


def donor_training_set(sites: DataFrame, periods: int = DEFAULT_PERIODS) -> DataFrame:
    donors = sites.where((F.col("n_periods") == periods) & (F.col("level") > 0) & (F.col("revenue") > 0))
    return donors.withColumn("label", F.log(F.col("revenue") / F.lit(float(periods))))


def fit_revenue_model(sites: DataFrame, periods: int = DEFAULT_PERIODS) -> PipelineModel:
    return revenue_pipeline().fit(donor_training_set(revenue_features(sites), periods))


def predict_monthly_revenue(model: PipelineModel, sites: DataFrame, chosen: str = "true") -> DataFrame:
    """Predictions for the ``chosen`` sites; features such as the site count see all of them."""
    scored = model.transform(revenue_features(sites).where(chosen))
    return scored.withColumn("predicted_monthly", F.exp(F.col("prediction")))


def impute_with_model(sites: DataFrame, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """Sites graded zero with their predicted monthly and period revenue."""
    model = fit_revenue_model(sites, periods)
    pred = predict_monthly_revenue(model, sites, "level = 0")
    return pred.select(
        "site_id", "taxpayer_id", "activity", "kind", "regime", "n_periods",
        "predicted_monthly", (F.col("predicted_monthly") * F.lit(float(periods))).alias("predicted_revenue"),
    )


def category_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        StopWordsRemover(inputCol="words", outputCol="terms",
                         stopWords=StopWordsRemover.loadDefaultStopWords("spanish")),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5),
    ])


def category_training_set(lookup: DataFrame) -> DataFrame:
    """Distinct (activity text, category) rows with a non-blank category."""
    return (
        lookup.where(F.col("tipo_actividad").isNotNull() & (F.trim("tipo_actividad") != ""))
        .select(F.col("actividad_economica").alias("text"), F.col("tipo_actividad").alias("category"))
        .distinct()
    )


def fit_category_model(lookup: DataFrame) -> tuple[PipelineModel, list[str]]:
    """The fitted text pipeline and the category of each label index."""
    train = category_training_set(lookup)
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train)
    return category_pipeline().fit(indexer.transform(train)), list(indexer.labels)


def predict_categories(model: PipelineModel, labels: list[str], texts: DataFrame) -> DataFrame:
    """``text`` -> ``predicted_category`` and its posterior ``confidence``."""
    scored = model.transform(texts)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    scored = to_text.transform(scored)
    return scored.select(
        "text", "predicted_category",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def normalized_text(c) -> "F.Column":
    """Trimmed, upper-cased, accent-free text with single spaces."""
    upper = F.upper(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))
    return F.translate(upper, "ÁÉÍÓÚÜ", "AEIOUU")


def classify_missing_activities(lookup: DataFrame, registry_activities: DataFrame) -> DataFrame:
    """Registry activity texts without a lookup row, with a category and how it was found.

    ``method`` is ``normalized_match`` when the normalised text equals a listed activity
    (the smallest category wins if it is listed under several), else ``model``.
    """
    missing = (
        registry_activities.select(F.col("actividad_economica").alias("text"))
        .where(F.col("text").isNotNull())
        .distinct()
        .join(lookup.select(F.col("actividad_economica").alias("text")), "text", "left_anti")
        .withColumn("_key", normalized_text(F.col("text")))
    )
    train = category_training_set(lookup)
    by_key = train.groupBy(normalized_text(F.col("text")).alias("_key")).agg(
        F.min("category").alias("predicted_category")
    )
    matched = missing.join(by_key, "_key", "inner").select(
        "text", "predicted_category", F.lit(1.0).alias("confidence"), F.lit("normalized_match").alias("method")
    )
    rest = missing.join(by_key, "_key", "left_anti").select("text")
    model, labels = fit_category_model(lookup)
    scored = predict_categories(model, labels, rest).withColumn("method", F.lit("model"))
    return matched.unionByName(scored)


