"""Token counts with a cache keyed by content and tokenizer version.

The cache is a Parquet folder of content digests and counts, one subfolder per
tokenizer version.  Texts whose digest is known are never encoded again; of the
others, each distinct content is encoded once and appended.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.llm.encoders import TokenizerFile, encoder, tokenizer_path
from merchlens.llm.words import slices
from merchlens.session import new_work_dir
from merchlens.sources.sinks import Files
from merchlens.sources.tables import read_table

CACHE_SCHEMA = "digest binary, n_tokens long"


def cached_counts(spark: SparkSession, cache_dir: str, file: TokenizerFile) -> DataFrame:
    """Digests and counts known for this tokenizer version; repeated appends count once."""
    path = f"{cache_dir}/version={file.version}"
    if not Files(spark).exists(path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, file: TokenizerFile, cache_dir: str, text_col: str = "text") -> DataFrame:
    """``doc`` (the input row without its text), ``n_bytes`` and ``n_tokens`` of every row.

    Content is compared as UTF-8 bytes, which is all that a count depends on.  A
    null text counts as an empty one: no bytes and no tokens.
    """
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(tuple(file))
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))

    def count(batches):
        known = encoder(TokenizerFile(*held.value))
        for batch in slices(batches, "text"):
            bounds = known.encode(batch["text"])[1]
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": pa.array(np.diff(bounds), pa.int64())})

    known = cached_counts(spark, cache_dir, file)
    misses = docs.select(digest.alias("digest"), text.alias("text")).join(known, "digest", "left_anti")
    misses = misses.groupBy("digest").agg(F.first("text").alias("text"))
    misses.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(f"{cache_dir}/version={file.version}")

    rest = F.struct(F.lit(0).alias("one"), *[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    rows = docs.select(rest.alias("doc"), digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.join(cached_counts(spark, cache_dir, file), "digest").drop("digest")


#: Longest document, in tokens, that fits the context it is meant for.
TOKEN_LIMIT = 512


def document_token_counts(spark: SparkSession, data_dir: str, cache_dir: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds 512 tokens.

    Pass the same ``cache_dir`` again to encode only new content; by default each run has its own.
    """
    file = TokenizerFile.read(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, file, cache_dir or new_work_dir(spark, "token-counts"))
    return counted.select("doc.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
