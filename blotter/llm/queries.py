"""Runnable jobs over the document tables: each takes a session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    exact_copies, language, near_copies, packing, page_text, personal_data, ranked_search, repeated_passages,
    similar_vectors, spelling, tokens, toxicity, url_rules,
)
from blotter.session import read_table

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    return tokens.round_trip_digests(read_table(spark, tables_dir, "documents"),
                                     tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether it stays."""
    return exact_copies.exact_groups(read_table(spark, tables_dir, "documents"), digest_all=True)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of 2048 tokens."""
    pieces = packing.cut_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack_pieces(pieces)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; the model learns from three of four folds."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = language.is_held_out(F.col("doc_id"))
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> toxicity.ClassifierChain:
    """A chain that first predicts low quality, then toxicity, from the labelled documents."""
    categories = {"low_quality": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    docs = read_table(spark, tables_dir, "documents") if docs is None else docs
    return toxicity.train_toxicity_model(docs, read_table(spark, tables_dir, "labels"), categories)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category probabilities and the toxicity verdict of every document."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every page's URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.parse_rules(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict")


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it stays."""
    return near_copies.near_copy_groups(read_table(spark, tables_dir, "documents"))


def repeated_passages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages that occur more than once."""
    return repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"), digest_only=True)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return similar_vectors.similar_vector_groups(read_table(spark, tables_dir, "embeddings"))


def personal_data_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return personal_data.find_personal_data(docs, personal_data.train_field(docs))


def rank_documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, tables_dir, "benchmark"),
                                        read_table(spark, tables_dir, "documents"))


def spelling_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents, one in 97 damaged, with their likely right forms."""
    return spelling.spelling_groups(spelling.count_words(read_table(spark, tables_dir, "documents"), damage=True))


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page, without menus, adverts and the like."""
    pages = read_table(spark, tables_dir, "pages")
    return page_text.extract_text(pages.select("page_id", "url", "html"), page_text.train_page_model(pages))
