"""From collected documents to encoded training text, in five stages.

Each stage is a function of (spark, docs, folder) that takes the documents its predecessor kept. ``folder``
holds the tables ``documents`` and ``labels`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consultlake.llm import jobs
from consultlake.llm.bpe_codec import encode_documents
from consultlake.llm.frames import WorkTables
from consultlake.llm.ngram_join import join_similar_texts
from consultlake.llm.quality_ledger import STANDARD, failures, measures, passes
from consultlake.llm.toxicity import score


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail no rule of the standard policy."""
    measured = docs.withColumn("_measures", measures(F.col("text")))
    return measured.where(passes(STANDARD, failures(F.col("_measures")))).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the limit for toxic ones."""
    model = jobs.toxicity_model(docs, jobs.read(spark, folder, "labels"))
    return docs.where(score(F.col("text"), model)["score"] < jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicate texts."""
    # Ids may be null or repeated, so rows get stored keys. Of a group, the row with the smallest id stays.
    rows = WorkTables(spark, "near-duplicates").write("rows", docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = join_similar_texts(rows, id_col="_row").select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample with the target shares of sources, languages and topics."""
    return jobs.mixed_sample(docs).where("sampled").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document and the digests of ids and decoded text."""
    return encode_documents(docs, jobs.tokenizer_path(), with_ids=True).drop("decoded")


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each one's result written and read again by the next."""
    work = WorkTables(spark, "corpus-pipeline")
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = work.write(name.replace(" ", "-"), stage(spark, docs, folder))
    return docs
