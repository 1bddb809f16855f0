"""From raw documents to encoded training text.

Each stage takes ``(spark, docs, folder)``, where ``docs`` has the columns of
the ``documents`` table and ``folder`` holds the other tables, and returns
what it kept. Its result is written and read again as the next stage's input,
so a stage that fails can be run again by itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.bpe import encode_and_decode
from farebox.llm.mixing import mix_sources, shuffled_shards
from farebox.llm.near_duplicates import near_duplicates
from farebox.llm.quality import fit_quality
from farebox.llm.toxicity import fit_toxicity
from farebox.sources.tables import read_table
from farebox.sources.workspace import new_work_folder

LEAST_QUALITY = 0.5
MOST_TOXICITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good than bad."""
    score = fit_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return docs.where(score("text") >= LEAST_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    add_score = fit_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return add_score(docs, "text", "__toxicity").where(F.col("__toxicity") < MOST_TOXICITY).drop("__toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies.

    Documents are told apart by id and text: texts that share an id are judged
    each on its own, and of rows equal in both one stays. Documents without an
    id are treated like others, those without words all stay, once each.
    """
    told_apart = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    rows = near_duplicates(told_apart, id_col="__row").where("kept").groupBy(F.col("doc_id").alias("__row")).agg(F.count(F.lit(1)).alias("__equal"))
    rows.write.parquet(path := os.path.join(new_work_folder(spark, "kept"), "rows"))
    kept = told_apart.join(spark.read.parquet(path), "__row")
    # Only rows that have equals are compared with each other.
    repeated = kept.where("__equal > 1").dropDuplicates(["__row", "doc_id"])
    return kept.where("__equal = 1").unionByName(repeated).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the shares their sources should have, some of them twice, shuffled."""
    return shuffled_shards(mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_copies),
    ("source mix", mix),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    work = new_work_folder(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(work, f"stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
