"""From crawled documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, as a Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.decontamination import find_contamination
from roadrisk.llm.jaccard import near_duplicates
from roadrisk.llm.packing import cut_documents, pack
from roadrisk.llm.quality import score_quality
from roadrisk.llm.secrets import find_secrets, redact
from roadrisk.llm.storage import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that meet all quality rules."""
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"))
    # Exploding the verdict keeps the optimizer from copying all measures into the filter.
    return scored.select("row", F.explode(F.array("kept")).alias("good")).where("good").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id. Of rows
    that share an id one stays; rows without an id all stay."""
    kept = near_duplicates(docs).where("doc = component").select(F.col("doc").alias("doc_id")).groupBy("doc_id").count()
    chosen = docs.join(kept.where("count = 1"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("count > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(repeated).unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where("n_hit > 0")
    same = docs["doc_id"].eqNullSafe(found["doc"]) & (F.xxhash64(docs["text"]) == found["copy"])
    return docs.join(found, same, "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each secret replaced by a mark."""
    text = find_secrets(docs, spans_col="_secrets").withColumn("text", redact(spans_col="_secrets"))
    return text.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document's pieces in the training sequences, with their token ids."""
    pieces = stored(cut_documents(docs, with_ids=True).withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pack(pieces.drop("ids")).join(pieces.select("row", "ids"), "row").drop("row")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
