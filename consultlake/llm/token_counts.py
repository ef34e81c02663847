"""Token counts of documents, without their ids.

A corpus repeats its words, so a tokenizer needs to see each distinct piece once. Frequent pieces are
counted first and broadcast; a scan of the texts then settles most of every document on the spot and
leaves frequencies of its rare pieces, which are joined to the counts of the distinct rare pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consultlake.llm.frames import WorkTables
from consultlake.llm.pretokens import PieceEncoder, read_spec

SAMPLE = 8
FLUSH_PIECES = 500_000


def count_tokens(docs: DataFrame, tokenizer_path: str, max_frequent: int = 2_000_000, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts are those of the tokenizers library for the whole text, without added special tokens. A null
    text is an empty one and has 0 of both. Repeated rows and null ids stay rows of their own. The tokenizer must drop white space. Pieces
    are broadcast if they make up a share of 1 / ``max_frequent`` or more of a sample of one document in 8,
    so there are never more than ``max_frequent``; the choice affects only speed.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "token-counts")
    spec = spark.sparkContext.broadcast(read_spec(tokenizer_path))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces_of, seen = PieceEncoder(spec.value, len).pieces, Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(pieces_of(text))
                if len(seen) >= FLUSH_PIECES:
                    yield pd.DataFrame(seen.items(), columns=["piece", "n"])
                    seen = Counter()
        yield pd.DataFrame(seen.items(), columns=["piece", "n"]).astype({"n": "int64"})

    def lengths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(spec.value, len)
        for frame in frames:
            yield pd.DataFrame({"piece": frame["piece"], "tokens": encoder.values(frame["piece"].tolist())})

    sampled = rows.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(SAMPLE)) == 0).select("text")
    seen = work.write("sample", sampled.mapInPandas(frequencies, "piece string, n bigint")
                      .groupBy("piece").agg(F.sum("n").alias("n")))
    total = seen.agg(F.sum("n")).first()[0] or 0
    frequent = (seen.where(F.col("n") >= max(2, total / max_frequent)).select("piece")
                .mapInPandas(lengths, "piece string, tokens bigint").toPandas())
    shared = spark.sparkContext.broadcast(dict(zip(frequent["piece"], frequent["tokens"].tolist())))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of, known = PieceEncoder(spec.value, len).pieces, shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            n_bytes, tokens, owners, pieces, counts = [], [], [], [], []
            for d, text in enumerate(texts):
                n_bytes.append(len(text.encode()))
                found = pieces_of(text)
                some = [known.get(p) for p in found]
                rare = Counter(p for p, n in zip(found, some) if n is None) if None in some else {}
                tokens.append(sum(filter(None, some)))
                owners.extend([d] * len(rare))
                pieces.extend(rare)
                counts.extend(rare.values())
            ids, nothing = batch.column("id"), pa.nulls(len(texts), pa.string())
            row = batch.column("row")
            yield pa.record_batch([row, ids, nothing, pa.array(tokens, pa.int64()), pa.array(n_bytes, pa.int64())], names)
            yield pa.record_batch([row.take(pa.array(owners, pa.int64())), pa.nulls(len(owners), ids.type),
                                   pa.array(pieces, pa.string()), pa.array(counts, pa.int64()),
                                   pa.nulls(len(owners), pa.int64())], names)

    names = ["row", "id", "piece", "n", "n_bytes"]
    kind = dict(rows.dtypes)["id"]
    # Row keys are stored with what belongs to them, so a task that runs again can't mix them up.
    settled = work.write("settled", rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        settle, f"row bigint, id {kind}, piece string, n bigint, n_bytes bigint"))
    rare = settled.where(F.col("piece").isNotNull())
    counts = rare.select("piece").distinct().mapInPandas(lengths, "piece string, tokens bigint")
    left = rare.join(counts, "piece").select("row", "id", (F.col("n") * F.col("tokens")).alias("n"), F.lit(None).alias("n_bytes"))
    return (settled.where(F.col("piece").isNull()).select("row", "id", "n", "n_bytes").union(left).groupBy("row")
            .agg(F.max("id").alias("id"), F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens"))
            .drop("row").withColumnRenamed("id", id_col))
