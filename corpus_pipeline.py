"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage's output is materialized to shared scratch storage and read by the next stage, so losing
an executor recomputes at most part of one stage. Null and empty texts pass every filter and are
packed as a single end token. Extra columns reach the last stage unchanged, duplicate rows are
treated as near-duplicates, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster import build_session
from muster.llm import decontamination, jaccard_join, packing, secret_scan, toxicity
from muster.llm.support.subwords import tokenizer_path
from muster.llm.support.tables import read_table
from muster.storage.scratch import materialize_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop all documents predicted as toxic."""
    return toxicity.fit(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 on 5-word shingles, keeping the lowest id."""
    return jaccard_join.drop_near_duplicates(docs, n_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks = packing.chunk_documents(docs, tokenizer_path())
    return packing.pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, retaining only the final output."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *filter_stages, (_, final_stage) = STAGES
        for name, stage in filter_stages:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, run_stages, "pipeline")


def main() -> None:
    """Run the pipeline and write the assembled sequences as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("tables", help="The folder of documents, labels and benchmark.")
    parser.add_argument("output", help="A new folder for the sequences.")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
