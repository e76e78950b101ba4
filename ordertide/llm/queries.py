"""Jobs over a folder of corpus tables: documents, labels and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordertide.llm import collocations, decontamination, language_model, mixing, near_duplicates, packing, quality, repeats, search, secrets
from ordertide.sources.tables import read_table


def rank_file() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mixed_words(read_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    return search.nearest_embeddings(read_table(spark, root, "embeddings"))


def scored_texts(spark: SparkSession, root: str) -> DataFrame:
    """How likely a class-based language model finds each document."""
    return language_model.scored_documents(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    return packing.packed_pieces(read_table(spark, root, "documents"), rank_file())


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def found_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in each document."""
    return secrets.secret_digests(read_table(spark, root, "documents"))


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere."""
    return repeats.repeat_digests(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents from a model that has not seen a third of the labels."""
    return quality.held_out_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats items of the benchmark."""
    return decontamination.passage_digests(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def telling_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, root, "documents"))
