"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and returns documents with the same columns; the last one
returns the pieces of the sequences. `run` stores every stage's result, so a failed run loses one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribuna.llm import line_dedup, mixing, packing, quality_rules, similar_sets
from tribuna.llm.queries import tokenizer_file
from tribuna.llm.store import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    measured = quality_rules.with_statistics(docs)
    statistics = stored(quality_rules.with_statistics(docs.select("lang", "source", "text")).drop("text")
                        .select("lang", "source", "statistics.*"), "quality")
    return quality_rules.judge_quality(measured, statistics).where("quality.kept").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; those that consist of such lines only go."""
    cut = line_dedup.drop_repeated_lines(docs)
    left = (F.col("lines.dropped") == 0) | F.col("text").rlike(mixing.WORD)
    length = F.when(F.col("lines.dropped") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return cut.where(left).withColumn("n_chars", length.cast("long")).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    digest = F.xxhash64("text")
    named = docs.withColumns({"name": F.coalesce("doc_id", digest), "digest": digest})
    firsts = stored(similar_sets.link_similar(named, "name").where("name = component_id").select("name").distinct(), "kept-documents")
    return named.join(firsts, "name", "left_semi").dropDuplicates(["name", "digest"]).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it."""
    text = F.col("text")
    mixed = mixing.mix_sources(docs, mixing.word_count(text), mixing.plain_share(text))
    return mixed.where("mix.epochs > 0").withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), "mix.epochs"))).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece, with its place in the training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("similar_documents", keep_one_of_similar),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
