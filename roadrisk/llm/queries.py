"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.decontamination import find_contamination
from roadrisk.llm.jaccard import near_duplicates
from roadrisk.llm.language import fit_languages, identify_language
from roadrisk.llm.licenses import scan_licenses
from roadrisk.llm.maxscore import top_scores, whole_numbers
from roadrisk.llm.packing import cut_documents, pack
from roadrisk.llm.passages import repeated_passages
from roadrisk.llm.quality import score_quality
from roadrisk.llm.recurrent import score_documents
from roadrisk.llm.secrets import find_secrets
from roadrisk.llm.storage import stored
from roadrisk.llm.warc import page_of, plan_records, read_archives, write_archives


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A part of the documents that depends on nothing but their id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as web archives and reads them back: the records, with
    repeated pages as revisits."""
    records = read_archives(write_archives(plan_records(_table(spark, data_dir, "pages"))))
    return records.select(page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of(F.col("refers_to")).alias("refers_to"), "target_uri")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = scan_licenses(_table(spark, data_dir, "documents"))
    return found.select(
        F.col("doc").alias("doc_id"), "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = near_duplicates(_table(spark, data_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a fourth of the documents is held out
    from training to measure accuracy on."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _fold(4) == 2)
    found = identify_language(docs, fit_languages(docs.where("not held_out")))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: how many, and where."""
    found = find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        _digest(listed(base)).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def repeated_passage_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    found = repeated_passages(_table(spark, data_dir, "documents"))
    return found.withColumnsRenamed({"doc": "doc_id", "source": "source_doc_id"})


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of each document under models of the corpus; a fifth of
    the documents is held out from training."""
    docs = _table(spark, data_dir, "documents")
    found = score_documents(docs, training=_fold(5) != 1)
    return found.withColumnRenamed("doc", "doc_id").select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    found = score_quality(_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "n_stop_words", "n_lines",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(stored(cut_documents(_table(spark, data_dir, "documents")), "pieces"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the benchmark in each document."""
    found = find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("doc").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most like each fiftieth one, by their inner product."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding"), 256).alias("vector"))
    found = top_scores(vectors.where("vec_id % 50 = 0"), vectors, k=5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
