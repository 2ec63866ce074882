"""The corpus jobs as queries over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribuna.llm import (fill_middle, html_text, line_dedup, mixing, neighbours, packing, piece_spans, pitman_yor,
                         quality_model, quality_rules, similar_sets, url_filter)
from tribuna.llm.store import stored

URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
             ("allow", "org", "/fr/"))

LABELLED_TEXTS = 12_000


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "judged.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = documents(spark, sf_dir).select("doc_id", "source", "text")
    text = F.col("text")
    mixed = mixing.mix_sources(docs, mixing.word_count(text), mixing.plain_share(text))
    return mixed.select("doc_id", "source", "mix.*")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = documents(spark, sf_dir).select("doc_id", "lang", "source", "text")
    measured = stored(quality_rules.with_statistics(docs).drop("text"), "quality")
    judged = quality_rules.judge_quality(measured, measured.select("lang", "source", "statistics.*"))
    return judged.select("doc_id", *[f"statistics.{c}" for c in quality_rules.COUNTS], "quality.*")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is of good quality; every third one, by checksum, is held out of training."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out & F.col("quality").isNotNull())
    weights = quality_model.train(quality_model.labelled_sample(docs, labels, "quality", LABELLED_TEXTS))
    return quality_model.score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack(documents(spark, sf_dir), tokenizer_file()).drop("ids")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return neighbours.nearest(vectors, F.col("vec_id") % 50 == 0)


def lines_dropped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat, and how many those were."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "lines.*", "text")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similar_sets.link_similar(documents(spark, sf_dir))


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of every document; every seventh one, by checksum, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = documents(spark, sf_dir).select("doc_id", held_out.alias("held_out"), "text")
    return pitman_yor.score_texts(docs, F.col("held_out")).select("doc_id", "held_out", "lm.*")


def piece_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = piece_spans.encode_spans(documents(spark, sf_dir).select("doc_id", "text"), model).select("doc_id", "pieces.*")
    ids = docs.select("doc_id", F.col("n_ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return piece_spans.decode_ids(ids, model).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def middle_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle example and of the text restored from it."""
    docs = fill_middle.move_middle(documents(spark, sf_dir).select("doc_id", "text")).select("doc_id", "example.*")
    restored = fill_middle.restored(F.col("output"), F.col("form"))
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))
