"""Encoding whole texts to BPE ids and back, long ones by tree concatenation.

A text of up to ``leaf_chars`` characters is encoded by its pieces. A longer one is cut into equal parts
that separate tasks encode. Neighbouring parts are then joined two by two: the text around each cut is
encoded again in a window that grows until its tokens agree with those on both sides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consultlake.llm.frames import WorkTables
from consultlake.llm.pretokens import PieceEncoder, read_spec

AGREE = 4  # tokens in a row that have to be equal on each side of a cut
_encoders: dict[int, PieceEncoder] = {}


def join_encoded(ids_of: Callable[[str], list[int]], left: str, left_ids: list[int], right: str,
                 right_ids: list[int], window: int = 64) -> list[int]:
    """Ids of ``left + right`` from the ids of both.

    The window is encoded as a whole and as its two halves. What the whole shares with the left half up to
    some token, and with the right half from some token on, doesn't depend on the cut; there, the halves
    must also equal the ids at hand. Where a window reaches over all of both texts, its ids are the result.
    """
    while window < len(left) or window < len(right):
        a, b = left[-window:], right[:window]
        whole, first, second = ids_of(a + b), ids_of(a), ids_of(b)
        most = min(len(whole), len(first))
        head = next((i for i in range(most) if whole[i] != first[i]), most)
        most = min(len(whole) - head, len(second))
        tail = next((i for i in range(most) if whole[-1 - i] != second[-1 - i]), most)
        cut, skip = len(first) - head, len(second) - tail
        agreed_left = (len(a) == len(left)) or (head >= 2 * AGREE and left_ids[len(left_ids) - cut - AGREE:] == first[head - AGREE:])
        agreed_right = (len(b) == len(right)) or (tail >= 2 * AGREE and right_ids[:skip + AGREE] == second[:skip + AGREE])
        if agreed_left and agreed_right:
            return left_ids[:len(left_ids) - cut] + whole[head:len(whole) - tail] + right_ids[skip:]
        window *= 2
    return ids_of(left + right)


def join_tree(ids_of: Callable[[str], list[int]], texts: list[str], ids: list[list[int]]) -> list[int]:
    """Ids of the joined texts, neighbours joined two by two."""
    parts = list(zip(texts, ids))
    while len(parts) > 1:
        joined = [(a + b, join_encoded(ids_of, a, x, b, y)) for (a, x), (b, y) in zip(parts[::2], parts[1::2])]
        parts = joined + parts[len(joined) * 2:]
    return parts[0][1]


def _encoder(spec: str) -> PieceEncoder:
    """The encoder of this Python worker, which keeps what it has learnt from one task to the next.

    Remembers of each piece the ids and the tokens, both joined by spaces, as one string with a tab between them. That
    takes a third less memory than a tuple of them. Pieces without ids are empty.
    """
    key = hash(spec)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = encoder = PieceEncoder(spec, tuple, max_pieces=300_000)
        token = {i: t for t, i in encoder.tokenizer.get_vocab().items()}.__getitem__
        encoder.value = lambda ids: " ".join(map(str, ids)) + "\t" + " ".join(map(token, ids)) if ids else ""
    return _encoders[key]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def encode_documents(docs: DataFrame, tokenizer_path: str, leaf_chars: int = 32_768, with_ids: bool = False,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, and ``ids`` and ``decoded`` if asked for.

    The ids are those of the tokenizers library for the whole text without added special tokens, and
    ``decoded`` is what it decodes them to, special tokens included. ``ids_sha256`` is taken of the decimal ids
    joined by one space. A null text is an empty one: no ids and an empty decoded text. Repeated rows and
    null ids stay rows of their own. The tokenizer must drop white space.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(read_spec(tokenizer_path))
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>, decoded string" if with_ids else ""
    columns = [c.strip().split()[0] for c in schema.split(",")]

    def result(n: int, ids: str, decoded: str) -> tuple:
        row = (n, _sha256(ids), _sha256(decoded))
        return (*row, [int(i) for i in ids.split()], decoded) if with_ids else row

    def decode(encoder: PieceEncoder, ids: list[int]) -> str:
        return encoder.tokenizer.decode(ids, skip_special_tokens=False)

    # Only texts go to Python: a column of whole numbers with a null among them would come back as fractions.
    @F.pandas_udf(schema)
    def short(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(spec.value)
        plain = encoder.tokenizer.decoder is None  # tokens joined by a space
        for texts in batches:
            out = []
            for text in texts:
                found = [v.partition("\t") for v in encoder.values(encoder.pieces(text)) if v]
                ids = " ".join([v[0] for v in found])
                decoded = " ".join([v[2] for v in found]) if plain else decode(encoder, [int(i) for i in ids.split()])
                out.append(result(ids.count(" ") + 1 if ids else 0, ids, decoded))
            yield pd.DataFrame(out, columns=columns)

    def leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(spec.value)
        for frame in frames:
            ids = [" ".join([v.partition("\t")[0] for v in encoder.values(encoder.pieces(t)) if v]).split() for t in frame["text"]]
            yield frame.assign(ids=[np.array(i, dtype=np.int32).tobytes() for i in ids])

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        encoder, frame = _encoder(spec.value), frame.sort_values("part")
        ids = join_tree(encoder.ids, frame["text"].tolist(), [np.frombuffer(i, np.int32).tolist() for i in frame["ids"]])
        return pd.DataFrame([(frame["row"].iloc[0], *result(len(ids), " ".join(map(str, ids)), decode(encoder, ids)))],
                            columns=["row", *columns])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = F.length("text")
    # Row keys are stored, so a task that runs again can't mix up the parts of two texts.
    long = WorkTables(spark, "bpe-codec").write("long", rows.where(size > leaf_chars).withColumn("row", F.monotonically_increasing_id()))
    parts = (long.select("row", "text", F.explode(F.sequence(F.lit(0), F.floor((size - 1) / leaf_chars).cast("int"))).alias("part"))
             .select("row", "part", F.substring("text", F.col("part") * leaf_chars + 1, F.lit(leaf_chars)).alias("text"))
             .repartition("row", "part")
             .mapInPandas(leaves, "row bigint, part int, text string, ids binary"))
    whole = parts.groupBy("row").applyInPandas(joined, f"row bigint, {schema}")
    return (rows.where(size <= leaf_chars).select("id", short("text").alias("found")).select("id", "found.*")
            .union(long.select("row", "id").join(whole, "row").drop("row")).withColumnRenamed("id", id_col))
