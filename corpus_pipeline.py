"""Clean a document table and pack it for training, stage by stage.

Each stage takes the documents that the one before kept and is written to shared storage
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.llm import contamination, language, near_duplicates, packing, substrings
from veilframe.llm.jobs import PACKING_END_ID, PACKING_TOKENIZER, SEQUENCE_TOKENS, table
from veilframe.llm.storage import stored
from veilframe.llm.tokens import tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: no text, or no letters."""
    model = language.fit_languages(docs.where(~language.held_out()))
    if not model.languages:  # nothing to predict from, which says nothing against a text
        return docs.where(F.col("text").rlike(language.LETTER))
    return language.predict_language(docs, model).where(F.col("lang_pred") != language.UNDETERMINED).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; a repeated row stays once.

    Documents without an id belong to no group and all stay.
    """
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id").distinct()
    first = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return first.select(docs.columns).unionByName(docs.where("doc_id is null"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go."""
    cut = substrings.remove_repeats(docs)
    return cut.where("n_removed < n_words").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    found = contamination.find_contamination(docs, table(spark, sf_dir, "benchmark"))
    return found.where(~contamination.contaminated()).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every document in sequences of equal capacity."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents stored below a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
