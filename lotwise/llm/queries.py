"""Predefined queries that each apply one operator to a whole corpus. Each takes `(spark, data_dir)`.

They report digests in place of an operator's texts or ids, so that two runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import bpe, presets
from lotwise.llm.documents import read_table
from lotwise.llm.jaccard import SimilarityConfig, near_duplicate_groups
from lotwise.llm.lines import dedup_lines
from lotwise.llm.mixing import plan_mix
from lotwise.llm.quality import fit_quality, score_quality
from lotwise.llm.substrings import remove_repeated_passages
from lotwise.llm.token_counts import count_tokens
from lotwise.llm.toxicity import REJECT_THRESHOLD, fit_toxicity, toxicity_score


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, presets.build_standard_recipe(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and of the decoded bytes."""
    vocabulary = presets.load_bpe_vocabulary(tokenizer_dir)
    id_bytes = (
        token_id.to_bytes(4, "little") for token_id in range(len(vocabulary.pieces))
    )
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.concat_pieces("token_ids", id_bytes), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's counts of words, WordPiece tokens and unknown words."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        presets.load_wordpiece_vocabulary(tokenizer_dir),
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and the classifier."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs, fit_quality(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "probability")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score. A quarter is held out from training so accuracy can be evaluated."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        toxicity_score("text", model).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= REJECT_THRESHOLD).cast("int")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "text",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicate 20-word passages, and a digest of the rest."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=20
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking at 85% Jaccard similarity of four-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs, SimilarityConfig(n=4, percent=85))
