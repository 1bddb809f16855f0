"""The operators of this package over the tables of one folder, with their usual settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.bit_slices import top_scores
from farebox.llm.bpe import encode_and_decode
from farebox.llm.conversation_tree import conversation_tree, end_digests
from farebox.llm.conversations import maximal_conversations
from farebox.llm.mixing import mix_sources
from farebox.llm.near_duplicates import near_duplicates
from farebox.llm.page_text import extract_main_text
from farebox.llm.quality import fit_quality
from farebox.llm.repeats import remove_repeats
from farebox.llm.rotated_codes import nearest_by_codes
from farebox.llm.spelling import spelling_variants, word_counts
from farebox.llm.toxicity import fit_toxicity
from farebox.sources.tables import read_table


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding, by one-bit codes."""
    return nearest_by_codes(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles, as components."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def top_quantised_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 greatest integer inner products of every 50th embedding."""
    return top_scores(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold(5, 0)
    add_score = fit_toxicity(docs, read_table(spark, folder, "labels"), learn_from=~held_out)
    return add_score(docs.select("doc_id", held_out.alias("held_out"), "text"), "text", "score").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold(4, 2)
    score = fit_quality(docs, read_table(spark, folder, "labels"), learn_from=~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).select(
        "*", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of every document."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "mix.*")


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_and_decode(read_table(spark, folder, "documents"), vocabulary)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def whole_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The logged conversations that no longer one continues, as training text."""
    return maximal_conversations(read_table(spark, folder, "conversations"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages of 200 bytes, as a digest."""
    cut = remove_repeats(read_table(spark, folder, "documents"), width=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def misspelt_words(docs: DataFrame) -> DataFrame:
    """Words of at least 7 letters that occur twice, with the frequent words they may be misspelt from."""
    return spelling_variants(word_counts(docs, least_letters=7, least_count=2), ratio=10)


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every opening that conversations have, with totals and a digest of the conversations that end there."""
    tree, ends = conversation_tree(turns, conversations)
    return tree.join(end_digests(ends), ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))
    )
