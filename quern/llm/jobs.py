"""Corpus jobs over the project tables, each a function of ``(spark, tables_folder)``."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.decontaminate import find_benchmark_items
from quern.llm.html_text import extract_text
from quern.llm.jaccard_join import similar_documents
from quern.llm.language_id import identify_languages
from quern.llm.license_scan import scan_licenses
from quern.llm.mixing import mix_sources
from quern.llm.secret_scan import mask_secrets, scan_secrets
from quern.llm.simhash import count_near, fingerprint_documents
from quern.llm.source_terms import compare_sources
from quern.llm.toxicity import learn_toxicity, score_toxicity
from quern.llm.warc import read_records, write_archives
from quern.session import checkpoint_root, cut_lineage
from quern.sources.tables import read_table


# Rows that a Python task holds at a time.  Texts are long, so fewer than Spark's default.
ROWS_PER_BATCH = "1000"


# Target weights of the mixture; branches that are not named weigh 1.
MIXTURE = {"domain": {"long": 3, "short": 1}, "lang": {"en": 4, "de": 2, "fr": 2, "es": 2}}


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def _texts(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    """A table of texts, for work in Python tasks with bounded memory."""
    _small_batches(spark)
    return read_table(spark, base_dir, name)


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of near duplicates for every document: four-word shingles, Jaccard of at least 0.85."""
    return similar_documents(_texts(spark, base_dir), size=4, percent=85)


def _held_out() -> Column:
    """A fifth of the documents, by their id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the other four fifths."""
    docs = _texts(spark, base_dir).select("doc_id", "text", "lang", F.coalesce(_held_out(), F.lit(False)).alias("held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), docs.where("not held_out")).drop("text")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash of every document and of an edited copy.

    ``n_near`` counts the documents with a near fingerprint for every fiftieth id.
    """
    found = cut_lineage(fingerprint_documents(_texts(spark, base_dir)))
    asked = found.where("doc_id % 50 = 0")
    # Only the rows that ask are joined, so copies of a frequent text stay where they are.
    rest = found.where("doc_id is null or doc_id % 50 != 0").withColumn("n_near", F.lit(None).cast("long"))
    return asked.join(count_near(found, asked), "fingerprint").select(rest.columns).union(rest)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four fifths of them."""
    docs = _texts(spark, base_dir).select("doc_id", "text")
    model = learn_toxicity(docs, read_table(spark, base_dir, "labels").where(~_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, copied or reworded."""
    return find_benchmark_items(_texts(spark, base_dir), read_table(spark, base_dir, "benchmark"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(_texts(spark, base_dir, "pages"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Possible secrets of every document and the forest's verdict.  Only a digest of each is returned."""
    return scan_secrets(read_table(spark, base_dir, "documents")).select(
        "doc_id", F.sha2("candidate", 256).alias("digest"), F.length("candidate").alias("size"), "probability", "is_secret")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return scan_licenses(read_table(spark, base_dir, "documents"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of a mixture of half the corpus' tokens, with the epoch and tokens taken."""
    docs = read_table(spark, base_dir, "documents")
    return mix_sources(docs, weights=MIXTURE).select("doc_id", "lang", "source", "epoch", "tokens")


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the typical words of each."""
    return compare_sources(_texts(spark, base_dir))


def page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages into WARC archives and report what their records hold, as read back.

    Index and archives lie in a new folder of each run, below the shared checkpoint folder.
    """
    folder = f"{checkpoint_root(spark)}/quern/archives-{uuid.uuid4().hex}"
    index = write_archives(_texts(spark, base_dir, "pages"), folder)
    return read_records(index).select(
        "page_id", F.coalesce(F.octet_length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", "refers_to")


# Stages of the corpus pipeline: each takes what the one before it kept.

def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that do not look toxic."""
    _small_batches(spark)
    model = learn_toxicity(docs, read_table(spark, base_dir, "labels"))
    # A column ``score`` of the documents themselves stays as it is.
    own = docs.withColumnRenamed("score", "_score")
    return score_toxicity(own, model).where("score < 0.5").drop("score").withColumnRenamed("_score", "score").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the lowest id.

    Rows are told apart by id and text, so rows without an id, or with the id of another
    text, are judged by their texts like all others.  Texts without words all stay.
    """
    _small_batches(spark)
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    kept = (groups.join(rows.select("_row", "doc_id").distinct(), "_row").groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"), F.max("n_shingles").alias("_size"))
            .select("first._row", "_size"))
    # Rows equal in id and text share their number; one of them stays.
    copy = F.when(F.col("_size") == 0, F.monotonically_increasing_id())
    return rows.join(kept, "_row").withColumn("_copy", copy).dropDuplicates(["_row", "_copy"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark.  Rows are judged by their own text, whatever their id."""
    _small_batches(spark)
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    leaks = find_benchmark_items(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, base_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(*docs.columns)


def mask_document_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return mask_secrets(docs)


def mix_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training mixture."""
    return mix_sources(docs, weights=MIXTURE)
