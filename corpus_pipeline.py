"""Prepare the ``documents`` table for language-model training, stage by stage.

Each stage takes the documents that the stage before it left and returns those that it
leaves, with the same columns; the last one returns token ids. ``run`` applies them all:

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "/data/corpus")
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm import byte_pairs, line_dedup, mixing, ngram_join, quality
from prospecta.llm.queries import MIX_WEIGHTS, mix_levels, table, tokenizer_path
from prospecta.sources.sinks import settled


def _keep(docs: DataFrame, kept: Callable[[], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose id is in what ``kept`` returns, null ids included."""
    ids = settled(docs.sparkSession, "kept-ids", lambda: kept().select(F.col("doc_id").alias("_kept")).distinct())
    ids = ngram_join.broadcast_if_small(ids)
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept"]), "left_semi")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return _keep(docs, lambda: quality.quality_verdicts(docs).where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier place; those left empty go."""
    cleaned = line_dedup.without_duplicate_lines(docs)
    cleaned = cleaned.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies: four fifths of the five-word runs in common."""
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return _keep(docs, lambda: ngram_join.ngram_components(docs, size=5, percent=80).where(first))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of domains, languages and sources uses them.

    A document that the budget cuts is taken whole.
    """
    mixture = mixing.mix_sources(docs, mix_levels(), weights=MIX_WEIGHTS)
    times = mixture.groupBy(F.col("doc_id").alias("_used")).agg(
        F.max(F.col("passes") + (F.col("rest") > 0).cast("long")).cast("int").alias("_times")
    )
    used = docs.join(times, docs["doc_id"].eqNullSafe(times["_used"]))
    return used.withColumn("_times", F.explode(F.array_repeat(F.lit(0), F.col("_times")))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, ``token_ids`` (packed 32-bit integers) and ``n_tokens``."""
    ids = byte_pairs.encode("text", tokenizer_path())
    encoded = docs.select("doc_id", "lang", "source", ids.alias("token_ids"))
    return encoded.withColumn("n_tokens", byte_pairs.token_count("token_ids"))


STAGES = [
    ("quality rules", drop_junk),
    ("line deduplication", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mixture", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is stored before the next begins."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(spark, name.replace(" ", "-"), partial(stage, spark, docs, sf_dir))
    return docs
