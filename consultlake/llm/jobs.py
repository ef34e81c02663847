"""Corpus jobs: functions of (spark, folder) over the text tables of a folder.

The folder holds ``documents``, ``embeddings``, ``pages``, ``labels`` and ``conversations``, each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consultlake.llm import toxicity
from consultlake.llm.bpe_codec import encode_documents
from consultlake.llm.grid_order_join import near_vectors
from consultlake.llm.license_scan import scan_licenses
from consultlake.llm.mixing import OTHER, mix_to_targets
from consultlake.llm.ngram_join import join_similar_texts
from consultlake.llm.quality_ledger import BASE, STANDARD, build_ledger, passes
from consultlake.llm.quotation_threads import thread_messages
from consultlake.llm.repeated_passages import remove_repeats
from consultlake.llm.spelling_variants import group_spellings
from consultlake.llm.token_counts import count_tokens
from consultlake.llm.url_filter import filter_urls
from consultlake.llm.whitening import fit_whitening, whiten

TOKENIZER = "word_bpe_49k.json"
MAX_TOKENS = 2048
TOXIC_FROM = 0.7
#: Shares of tokens to sample for: one dominant source is held down, English leads, technical text is favoured.
TARGETS = {
    "source": {"src0": 0.20, OTHER: 0.80},
    "lang": {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.12, OTHER: 0.01},
    "topic": {"technical": 0.10, OTHER: 0.90},
}
TECHNICAL_WORDS = ("license", "version", "token", "http")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more: links, components and which ones to keep."""
    return near_vectors(read(spark, folder, "embeddings"), 0.98)


def license_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of every document, with the verdicts of the base and the standard policy."""
    ledger = build_ledger(read(spark, folder, "documents"))
    return ledger.withColumn("base_failed", ~passes(BASE)).withColumn("kept", passes(STANDARD))


def with_topic(docs: DataFrame) -> DataFrame:
    """``docs`` with a topic: technical if the text holds one of a few technical words, else general."""
    text = F.lower(F.coalesce("text", F.lit("")))
    found = text.contains(TECHNICAL_WORDS[0])
    for word in TECHNICAL_WORDS[1:]:
        found = found | text.contains(word)
    return docs.withColumn("topic", F.when(found, "technical").otherwise("general"))


def mixed_sample(docs: DataFrame) -> DataFrame:
    """``docs`` with the probability and draw of each for ``TARGETS``; tokens are words between white space."""
    return mix_to_targets(with_topic(docs), TARGETS, F.size(F.split(F.trim("text"), r"\s+")))


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability and draw for the target mix of sources, languages and topics."""
    return mixed_sample(read(spark, folder, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return filter_urls(read(spark, folder, "pages"))


def held_out() -> F.Column:
    """True for the third of the documents that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.SentenceModel:
    return toxicity.train(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out third."""
    docs = read(spark, folder, "documents")
    scored = toxicity.score_documents(docs, toxicity_model(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
                         "n_toxic_sentences", "worst_sentence")


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    counts = count_tokens(read(spark, folder, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encode_documents(read(spark, folder, "documents"), tokenizer_path())


def threaded_conversations(messages: DataFrame) -> DataFrame:
    """Messages in reply order with quotes resolved, formatted for chat training."""
    return thread_messages(messages)


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose sets of five-word sequences are similar to 0.8 or more: links, components, which to keep."""
    return join_similar_texts(read(spark, folder, "documents"))


def spelling_groups(texts: DataFrame) -> DataFrame:
    """Frequent words of the texts, each with the word that it is probably a misspelling of."""
    return group_spellings(texts)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All sound vectors on their 32 leading principal components, each scaled to variance 1.

    Entries are first rounded down to 64ths, so totals are exact. ``deviation`` is the squared distance of a vector
    from the mean, times the square of ``n``. Vectors that are null or hold null, non-finite or huge entries are dropped.
    """
    size = lambda x: F.coalesce(F.abs(x) < 2.0 ** 40, F.lit(False))
    steps = read(spark, folder, "embeddings").where(F.coalesce(F.forall("embedding", size), F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000).alias("steps"))
    model = fit_whitening(steps, "steps", n_components=32)
    n, totals = (model.n, model.totals) if model else (0, [])
    from_mean = F.zip_with("steps", F.array(*map(F.lit, totals)).cast("array<bigint>"), lambda x, total: n * x - total)
    deviation = F.aggregate(from_mean, F.lit(0).cast("bigint"), lambda sum_, d: sum_ + d * d)
    rows = steps.select("vec_id", "steps", deviation.alias("deviation"))
    return whiten(rows, model, "steps", ["vec_id", "deviation"]).select(
        "vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occurred before: sizes and digest."""
    return remove_repeats(read(spark, folder, "documents"), min_bytes=100)
