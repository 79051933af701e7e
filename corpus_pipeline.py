"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns a
DataFrame, which is written as Parquet and read again for the next stage.
Null and empty texts pass the first and the fourth stage unchanged; as exact
copies of each other one of them stays, and it is packed as a single token.
Rows that repeat an id are kept or dropped together.  The stages set the
session's Arrow batch size to ``BATCH_ROWS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import exact_copies, near_copies, packing, personal_data, toxicity
from blotter.llm.queries import tokenizer_file, toxicity_model
from blotter.session import read_table, scratch_path


#: Documents handed to a Python worker at a time.  Texts can be long, and Spark's
#: own 10,000 rows would take hundreds of megabytes on both sides.
BATCH_ROWS = 1_000


def _hand_over_few(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier chain does not reject; it learns from the labelled ones."""
    _hand_over_few(spark)
    return toxicity.drop_toxic(docs, toxicity_model(spark, tables_dir, docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    _hand_over_few(spark)
    return near_copies.drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    _hand_over_few(spark)
    return personal_data.mask_personal_data(docs, personal_data.train_field(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token pieces of all documents, packed into sequences of 2048 tokens."""
    _hand_over_few(spark)
    return packing.pack_pieces(packing.cut_documents(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
