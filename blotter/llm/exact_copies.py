"""Exact de-duplication by progressive refinement: length, prefix, full content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.membership import having_ids, without_ids
from blotter.session import materialize

#: Characters that do not count when texts are compared: space, tab to carriage return.
IGNORED = r"[\x20\x09-\x0D]+"
#: Characters of the normalised text that the second level looks at.
PREFIX = 256


def normalised(text: Column) -> Column:
    """``text`` without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), IGNORED, "")


def _measured(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, original length, and the normalised text's length, prefix hash and content."""
    text = F.col(text_col)
    return docs.select(F.col(id_col).alias("_id"), F.coalesce(F.length(text), F.lit(0)).alias("_chars"),
                       normalised(text).alias("_normal")).select(
        "_id", "_chars", F.length("_normal").alias("_length"),
        F.xxhash64(F.substring("_normal", 1, PREFIX)).alias("_prefix"), "_normal")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest_all: bool = False) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Documents are grouped by length and prefix hash on narrow rows; only
    those that share both with another have their full content hashed.  Of
    equal texts the longest original stays, then the smallest id.

    Returns one row per input row: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.  The digest is null
    where the first levels already settled a document, unless ``digest_all``
    asks for every digest: the first scan then takes it along, so that no
    text is read twice.

    Null and empty texts are equal to each other.  Ids are integers; rows
    that repeat an id count separately and are kept or dropped together, and
    rows without an id are always kept.
    """
    measured = _measured(docs, id_col, text_col)
    digest = F.sha2("_normal", 256).alias("_digest")
    key = ["_id", "_chars", "_length", "_prefix"]
    narrow = materialize(measured.select(*key, *([digest] if digest_all else [])))
    shared = narrow.groupBy("_length", "_prefix").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    suspects = narrow.join(shared, ["_length", "_prefix"], "left_semi")
    if not digest_all:
        ids = suspects.select("_id")
        reread = _measured(having_ids(docs.select(id_col, text_col), ids, id_col), id_col, text_col)
        suspects = materialize(reread.select(*key, digest))
    best = F.max(F.struct("_chars", (-F.col("_id")).alias("_back")))
    groups = (suspects.groupBy("_length", "_prefix", "_digest")
              .agg(F.count("*").alias("_size"), best.alias("_best")).where("_size > 1")
              .select("_digest", "_size", (-F.col("_best._back")).alias("_keep")))
    if digest_all:
        found = narrow.join(groups, "_digest", "left")
    else:
        members = suspects.join(groups, "_digest").dropDuplicates(key)
        found = narrow.join(members, key, "left")
    return found.select(
        F.col("_id").alias(id_col), F.coalesce("_keep", "_id").alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("_keep") == F.col("_id"), F.lit(True)).alias("kept"),
        F.col("_digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns kept."""
    return without_ids(docs, exact_groups(docs, id_col, text_col).where("not kept").select(id_col), id_col)
