"""Token counts of texts, kept in a cache table keyed by content and tokenizer."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.llm.tokens import encoder


def token_counts(docs: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the length of each whole text under a tokenizer file.

    ``cache`` is a folder that keeps a count for each content digest and tokenizer digest.
    Only distinct contents without a stored count are encoded, and then appended.  A null
    text counts as empty, and so has no tokens.  Other columns are kept, save one named
    ``n_tokens``, which is replaced.  Two runs may append the same digest; either row
    serves.  Each run writes to a folder of its own, since Spark's commit of one write clears
    the unfinished files of others in the same folder.  Texts move once, and only one copy of each content that a task holds.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest()
    content = F.coalesce(F.col(text), F.lit(""))
    schema = "_digest binary, _count long"
    table = f"{cache.rstrip('/')}/tokenizer={version}"
    own = f"{table}/run={uuid.uuid4().hex}"
    spark.createDataFrame([], schema).write.mode("append").parquet(own)

    def stored_counts() -> DataFrame:
        return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(table).groupBy("_digest").agg(F.max("_count").alias("_count"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = encoder(tokenizer).encode(batch.column("_text"))
            yield pa.record_batch([batch.column("_digest"), np.diff(tokens.bounds)], ["_digest", "_count"])

    digest = F.unhex(F.sha2(content, 256))
    missing = docs.select(digest.alias("_digest"), content.alias("_text")).dropDuplicates(["_digest"]).join(stored_counts(), "_digest", "left_anti")
    missing.mapInArrow(count, schema).write.mode("append").parquet(own)
    # Other columns travel as one, so their names can't clash with those of the cache.
    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "n_tokens")).alias("_others")
    return docs.select(others, digest.alias("_digest")).join(stored_counts(), "_digest").select("_others.*", F.col("_count").alias("n_tokens"))
