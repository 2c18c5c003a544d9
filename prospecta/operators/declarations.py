"""Categories of declared activities: filling missing ones and finding doubtful ones.

Taxpayers describe their business in their own words, and clerks file each declaration
under a category. Many are not filed yet, and some are filed wrongly. A word model (naive
Bayes, as in :mod:`prospecta.operators.models`) learns from the filed ones in two rounds:

1. Each filed declaration is judged by a model that has not seen its text. Where that model
   is sure of another category, the filed one is doubtful.
2. The final model learns from the others only, so that wrong categories don't spread, and
   fills the missing ones.

Equal texts under one category are a single weighted row of the training set.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospecta.functions.identifiers import trim_all
from prospecta.operators.models import category_pipeline, normalized_text
from prospecta.sources.sinks import materialize

FOLDS = 4
SURE = 0.9
#: Added to the count of every hashed word in every category. There are far more places than
#: words, so a larger number would outweigh what small categories have.
SMOOTHING = 0.01


def prepared(declarations: DataFrame) -> DataFrame:
    """``declaration_id``, ``declared``, ``filed`` (null if blank), and ``text``, its normal form (null if wordless)."""
    text = normalized_text(trim_all("actividad_declarada"))
    filed = trim_all("tipo_actividad")
    return declarations.select(
        F.col("id_declaracion").alias("declaration_id"),
        F.col("actividad_declarada").alias("declared"),
        F.when(filed != "", filed).alias("filed"),
        F.when(text.rlike(r"[\p{L}\p{N}]"), text).alias("text"),
    )


def training_set(rows: DataFrame) -> DataFrame:
    """Distinct texts with their category, how often they occur, and the fold that a text is in."""
    counted = rows.where("text IS NOT NULL AND filed IS NOT NULL").groupBy("text", "filed")
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")
    return counted.agg(F.count(F.lit(1)).cast("double").alias("weight")).withColumn("fold", fold)


def _fit(train: DataFrame) -> PipelineModel:
    """A model of the categories in ``train``: ``text`` to ``category`` and ``confidence``."""
    categories = StringIndexer(inputCol="filed", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    pipeline = category_pipeline()
    pipeline.getStages()[-1].setWeightCol("weight").setSmoothing(SMOOTHING)
    fitted = pipeline.fit(categories.transform(train))
    names = IndexToString(inputCol="prediction", outputCol="category", labels=categories.labels)
    return PipelineModel([*fitted.stages, names])


def _judge(model: PipelineModel, texts: DataFrame, *columns: str) -> DataFrame:
    scored = model.transform(texts)
    return scored.select(*columns, "category", F.array_max(vector_to_array("probability")).alias("confidence"))


def cross_judged(train: DataFrame) -> DataFrame:
    """``text``, ``filed`` and ``weight`` with the ``category`` and ``confidence`` of a model that hasn't seen the text.

    Texts for which there is nothing else to learn from are left out.
    """
    judged = None
    for fold in range(FOLDS):
        others = train.where(F.col("fold") != fold)
        if others.isEmpty():
            continue
        part = _judge(_fit(others), train.where(F.col("fold") == fold), "text", "filed", "weight")
        judged = part if judged is None else judged.unionByName(part)
    if judged is None:
        nothing = F.lit(None)
        judged = train.limit(0).select(
            "text", "filed", "weight", nothing.cast("string").alias("category"), nothing.cast("double").alias("confidence")
        )
    return judged


def categorize_declarations(declarations: DataFrame) -> DataFrame:
    """One row for each declaration: its category, and whether a clerk or the model gave it.

    ``declaration_id``; ``declared``; ``category``; ``origin``: ``filed`` by a clerk, ``learned``
    if that was missing, or ``unknown`` (and no category) if the text has no words to learn
    from or nothing is filed at all; ``confidence`` of a learned category; ``doubtful``: the
    words clearly speak for ``suggested``, another category than the filed one.
    """
    rows = prepared(declarations)
    train = materialize(training_set(rows), "filed-activities")
    if train.isEmpty():
        learned = rows.select("text").limit(0).select(
            "text", F.lit("").alias("learned"), F.lit(0.0).alias("confidence")
        )
        doubts = rows.select("text", "filed").limit(0).withColumn("suggested", F.lit(""))
    else:
        contrary = (F.col("category") != F.col("filed")) & (F.col("confidence") >= SURE)
        doubts = materialize(
            cross_judged(train).where(contrary).select("text", "filed", F.col("category").alias("suggested")), "doubts"
        )
        trusted = train.join(doubts, ["text", "filed"], "left_anti")
        model = _fit(train if trusted.isEmpty() else trusted)
        open_texts = rows.where("filed IS NULL AND text IS NOT NULL").select("text").distinct()
        learned = _judge(model, open_texts, "text").withColumnRenamed("category", "learned")
    missing = rows.where("filed IS NULL").join(learned, "text", "left").withColumn("suggested", F.lit(None).cast("string"))
    given = rows.where("filed IS NOT NULL").join(doubts, ["text", "filed"], "left")
    given = given.withColumn("learned", F.lit(None).cast("string")).withColumn("confidence", F.lit(None).cast("double"))
    origin = F.when(F.col("filed").isNotNull(), "filed").when(F.col("learned").isNotNull(), "learned").otherwise("unknown")
    return given.unionByName(missing).select(
        "declaration_id", "declared", F.coalesce("filed", "learned").alias("category"), origin.alias("origin"),
        "confidence", F.col("suggested").isNotNull().alias("doubtful"), "suggested",
    )


def category_agreement(declarations: DataFrame) -> DataFrame:
    """For each filed category, how well words alone tell it.

    ``category``; ``filed``, declarations with words under it; ``recognized``, those that a model
    which hasn't seen their text puts there too; ``recall`` and ``precision`` in percent; and
    ``most_frequent_share``, the recall over all categories of always naming the largest one.
    """
    judged = materialize(cross_judged(materialize(training_set(prepared(declarations)), "filed-activities")), "judged")
    right = F.sum(F.when(F.col("category") == F.col("filed"), F.col("weight")).otherwise(0.0))
    filed = judged.groupBy(F.col("filed").alias("name")).agg(F.sum("weight").alias("filed"), right.alias("recognized"))
    named = judged.groupBy(F.col("category").alias("name")).agg(F.sum("weight").alias("named"))
    # One row for each category.
    total = filed.agg((F.max("filed") / F.sum("filed") * 100).alias("most_frequent_share"))
    return filed.join(named, "name", "left").crossJoin(total).select(
        F.col("name").alias("category"),
        F.col("filed").cast("long").alias("filed"),
        F.col("recognized").cast("long").alias("recognized"),
        (F.col("recognized") / F.col("filed") * 100).alias("recall"),
        F.try_divide(F.col("recognized") * 100, "named").alias("precision"),
        "most_frequent_share",
    )
