"""The operators applied to the tables of a folder, one function for each.

Each takes a session and the folder that holds ``documents.parquet`` or
``pages.parquet`` and returns one row for each document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm import (
    byte_pairs,
    exact_dedup,
    fill_middle,
    hard_negatives,
    licenses,
    line_dedup,
    mixing,
    ngram_join,
    piece_pairs,
    quality,
    token_files,
    warc,
    wrappers,
)
from prospecta.session import scratch_dir
from prospecta.sources.sinks import materialize


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text and decode the ids again.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` (SHA-256 of the packed ids) and
    ``decoded_sha256`` (SHA-256 of the decoded text); a null text counts as empty.
    """
    path = tokenizer_path()
    encoded = table(spark, data_dir, "documents").select(
        "doc_id", byte_pairs.encode("text", path).alias("token_ids")
    )
    decoded = encoded.withColumn("decoded", byte_pairs.decode("token_ids", path))
    return decoded.select(
        "doc_id",
        byte_pairs.token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def exact_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of the documents with the same text stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the licenses that its text names and where."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, each closed by id 0, and read them back.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.
    """
    folder = scratch_dir(spark, "token-files")
    manifest = token_files.write_token_files(
        table(spark, data_dir, "documents"), folder, tokenizer_path(), end_id=0
    )
    return token_files.read_token_files(manifest, folder)


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its component of texts that share 90 percent of their word trigrams."""
    return ngram_join.ngram_components(table(spark, data_dir, "documents"), size=3, percent=90)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its counts and whether the quality rules keep it."""
    return quality.quality_verdicts(table(spark, data_dir, "documents"))


def mix_levels() -> dict[str, Column]:
    """Domain, language and source of a document; the domain tells short notes from articles."""
    return {
        "domain": F.when(F.char_length("text") < 1000, "notes").otherwise("articles"),
        "lang": F.col("lang"),
        "source": F.col("source"),
    }


#: Articles count three times as much as notes, and English twice as much as each other language.
MIX_WEIGHTS = {"articles": 3.0, "notes": 1.0, "articles/en": 2.0, "notes/en": 2.0}


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mixture of domains, languages and sources, as many words as the corpus has."""
    return mixing.mix_sources(table(spark, data_dir, "documents"), mix_levels(), weights=MIX_WEIGHTS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that stand, alike or nearly so, in an earlier place."""
    return line_dedup.without_duplicate_lines(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read them back.

    ``page_id``, ``payload_bytes`` and ``payload_digest`` of the whole payload, ``record_type`` and,
    for revisits, ``refers_to``, the page that holds the payload.
    """
    pages = table(spark, data_dir, "pages")
    folder = scratch_dir(spark, "archives")
    warc.write_archives(pages, folder)
    key = pages.schema["page_id"].dataType
    records = materialize(
        warc.read_records(warc.index_archives(spark, folder)).select(
            F.col("page_id").cast(key).alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            F.col("refers_to").cast(key).alias("refers_to"),
        ),
        "records",
    )
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    stored = records.where("record_type = 'response'")
    named = stored.dropDuplicates(["page_id"]).select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    return stored.unionByName(revisits.join(named, "refers_to"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.extract_articles(table(spark, data_dir, "pages"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with a SentencePiece model, begin and end ids included, and decode it again.

    The columns are those of ``token_round_trip``.
    """
    path = tokenizer_path("piece_bpe_32k.model")
    encoded = table(spark, data_dir, "documents").select(
        "doc_id", piece_pairs.encode("text", path, begin=True, end=True).alias("token_ids")
    )
    decoded = encoded.withColumn("decoded", piece_pairs.decode("token_ids", path))
    return decoded.select(
        "doc_id",
        byte_pairs.token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def embedding_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for each hundredth row of an ``embeddings`` table, searched in all of it."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def fill_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fill-in-the-middle example of every document, and the text restored from it.

    ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars``, and the SHA-256 of
    the example and of the restored text.
    """
    made = fill_middle.fill_in_middle(table(spark, data_dir, "documents"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.encode("output", "UTF-8"), 256).alias("output_sha256"),
        F.sha2(F.encode(fill_middle.restore("output", "form"), "UTF-8"), 256).alias("restored_sha256"),
    )
