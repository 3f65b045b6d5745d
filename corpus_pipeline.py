"""From raw documents to token ids: drop toxic texts, repeated lines and near copies, then mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

`TABLES` contains `documents.parquet` and `labels.parquet`. Each stage consumes the output of the previous one.
Outputs are materialized as Parquet in the shared folder, so losing an executor never recomputes an earlier stage.

Every stage treats rows with null or duplicate ids as separate documents and returns empty output for empty input.
Null or empty texts pass the filters and produce no tokens. Deduplication keeps the first of identical texts. A null
source is treated like any other source. Extra columns, regardless of name, are preserved by all but the last stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise import build_session
from lotwise.llm import bpe, presets
from lotwise.llm.documents import read_table
from lotwise.llm.jaccard import SimilarityConfig, drop_near_duplicates
from lotwise.llm.lines import drop_repeated_lines
from lotwise.llm.mixing import mix_documents
from lotwise.llm.toxicity import drop_toxic, fit_toxicity
from lotwise.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in `sf_dir`."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first. Drop documents left empty and recompute `n_chars`."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity of five-word shingles, keeping the first of each group."""
    return drop_near_duplicates(docs, SimilarityConfig(n=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the standard source weights."""
    return mix_documents(docs, presets.build_standard_recipe(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return `doc_id`, `source`, `token_ids` and `n_tokens`."""
    encoded_df = bpe.encode(
        docs, presets.load_bpe_vocabulary(), keep=("doc_id", "source")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder with the documents and their labels")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
