"""Queries that run each corpus operator on a directory of tables and summarise the results.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, each as
``<name>.parquet``. Summaries contain digests instead of full text, so that runs can be compared.
"""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.llm import (
    decontamination,
    jaccard_join,
    language_model,
    licenses,
    packing,
    secret_scan,
    substring_dedup,
    toxicity,
    vector_search,
    warc,
)
from muster.llm.license_templates import FAMILY_NAMES, TEMPLATES
from muster.llm.support.subwords import tokenizer_path
from muster.llm.support.tables import read_table
from muster.storage.scratch import materialize, new_scratch_path


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        read_table(spark, source, "documents"), min_length=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a fifth of documents from training."""
    docs = read_table(spark, source, "documents")
    return language_model.score_documents(
        docs, tokenizer_path(), _is_held_out(n_folds=5)
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's placement."""
    chunks = packing.chunk_documents(
        read_table(spark, source, "documents"), tokenizer_path()
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 10 embeddings by inner product, using every hundredth id as a query."""
    vectors = vector_search.quantize(read_table(spark, source, "embeddings"))
    # Materialize to avoid recomputation, since the index and the queries both read the vectors.
    vectors = materialize(vectors, "vectors")
    index = vector_search.build_index(vectors, are_stored=True)
    return vector_search.search(index, vectors.where("vec_id % 100 = 0"), k=10)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, and the items it matches."""
    tables = (read_table(spark, source, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's licences. The ``base`` columns cover only the four family names."""
    matches = licenses.find_licenses(read_table(spark, source, "documents"))
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    base_matches = F.filter(
        "licenses", lambda match: match.template.isin(family_indices)
    )
    return matches.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.first_word).alias("first_word"),
        F.array_max(base_matches.first_word).alias("last_word"),
        _join_distinct_labels(base_matches.label).alias("base_labels"),
        _join_distinct_labels(F.col("licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Locate credentials in each document. The counts and digest cover only the generic rules."""

    def filter_by_kind(kinds: Iterable[str]) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return secret_scan.find_secrets(docs).select(
        "doc_id",
        *(
            F.size(filter_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, source, "documents")
    held_out = _is_held_out(n_folds=3)
    model = toxicity.fit(docs, read_table(spark, source, "labels").where(~held_out))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Round-trip all pages through WARC archives in scratch storage and return their inventory."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, source, "pages"), archive_dir, datetime.now(UTC)
    )
    return warc.page_inventory(warc.read_archives(spark, archive_dir))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicates, linking documents with 4-word shingle Jaccard similarity >= 0.85."""
    docs = read_table(spark, source, "documents")
    groups = jaccard_join.find_similarity_groups(docs, n_words=4, threshold=0.85)
    return groups.select("doc_id", "n_shingles", "component_id")


def _is_held_out(n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to fold index 1 of ``n_folds``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
