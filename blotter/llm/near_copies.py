"""Near-duplicate documents by MinHash and an inverted join over signature coordinates.

Every document is posted under each of its signature's coordinate-value
pairs.  Two documents whose shingle sets are 75 % alike collide in most
coordinates, so each document may skip its most frequent values and still
meet every partner under a rarer one (prefix filtering).  Within a posting
list documents are compared with a few leaders at a time, and those already
known to belong together are not compared again; so a list of thousands of
copies costs a few comparisons per document, not one per pair.  Collisions are
counted while two documents meet, in single bits of many more coordinates, and
only pairs with enough of them go on to the comparison of full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.membership import having_ids, without_ids
from blotter.llm.shingles import minhash, shingle_set
from blotter.llm.store import stored

COORDINATES = 64
#: Coordinates in which a pair must collide.  At a similarity of 0.75, 48 are
#: expected, and fewer than 33 happen for about one pair in 100,000.
COLLISIONS = 33
#: Further coordinates of which one bit is kept, and how many of these bits may
#: differ.  At a similarity of 0.75, 64 do, and over 100 for about one pair in 100,000.
SKETCHED = 512
DIFFERENT = 100
SIMILARITY = (3, 4)
#: How many times more leaders each turn compares than the one before.
MORE_LEADERS = 16


def differing(a: str, b: str) -> Column:
    """In how many bits two sketches differ; coordinates that collide never do."""
    return reduce(Column.__add__, (F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(SKETCHED // 64)))


def signatures(docs: DataFrame, id_col: str, text_col: str, keep_shingles: bool = False) -> DataFrame:
    """``doc``, ``n_shingles``, ``set_hash`` and ``signature``; with ``keep_shingles`` also the set and its ``sketch``."""
    coordinates = COORDINATES + SKETCHED * keep_shingles

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sets = [shingle_set(text.as_py()) for text in part.column(1)]
                made = [minhash(s, coordinates).view(np.int64) if len(s) else None for s in sets]
                whole = [int(np.bitwise_xor.reduce(s * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)) if len(s) else None
                         for s in sets]
                columns = [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.int64()),
                           pa.array([None if m is None else m[:COORDINATES] for m in made], pa.list_(pa.int64()))]
                if keep_shingles:
                    columns.append(pa.array([s.tobytes() for s in sets], pa.binary()))
                    columns.append(pa.array([None if m is None else np.packbits(m[COORDINATES:] & 1).view(np.int64)
                                             for m in made], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc", "n_shingles", "set_hash", "signature", *(["shingles", "sketch"] if keep_shingles else [])]
    schema = "doc long, n_shingles long, set_hash long, signature array<long>"
    schema += ", shingles binary, sketch array<long>" * keep_shingles
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema)


def postings(classes: DataFrame) -> DataFrame:
    """The coordinate values under which a document can meet its partners, as ``token``, with ``doc`` and its columns.

    A document needs ``COLLISIONS`` values that others share.  Of those, the
    ``COLLISIONS - 1`` most frequent are skipped: by the same order in every
    document, so a pair with enough collisions still shares one that is left.
    ``met`` counts the documents that share a value with this one, once for
    each value; it is highest for the text that others were copied from.
    ``posted`` names all values that are left, so that two documents can tell
    which of the lists they share comes first.
    """
    tokens = classes.select("doc", "n_shingles", F.explode("signature").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    order = Window.partitionBy("doc").orderBy(F.col("n").desc(), "token")
    whole = Window.partitionBy("doc")
    return tokens.join(shared, "token").select(
        "token", "doc", "n_shingles", F.row_number().over(order).alias("place"), F.sum("n").over(whole).alias("met")).where(
        F.col("place") >= COLLISIONS).drop("place").withColumn("posted", F.collect_list(F.hash("token")).over(whole))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that collide often enough and whose full shingle sets are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, whole = SIMILARITY
        for batch in batches:
            keep = []
            for k in range(batch.num_rows):
                one, two = (batch.column(c)[k].values.to_numpy() for c in (2, 4))
                if (one == two).sum() < COLLISIONS:
                    keep.append(False)
                    continue
                a, b = (np.frombuffer(batch.column(c)[k].as_py(), np.uint64) for c in (3, 5))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(whole * both >= part * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc").alias(side), F.col("signature").alias(f"signature_{side}"),
                                       F.col("shingles").alias(f"shingles_{side}")), side)
    return pairs.select("a", "b", "signature_a", "shingles_a", "signature_b", "shingles_b").mapInArrow(
        run, "a long, b long")


def coverable(sets: DataFrame) -> DataFrame:
    """``doc`` of the sets that can have a partner, and how many of their shingles are ``shared`` with any other set.

    A similar pair has at least three quarters of either set in common, so a
    short text that only shares a widespread passage leaves here, before it
    would be compared with all others that hold the passage.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [np.frombuffer(s.as_py(), np.int64) for s in part.column(1)]
                sizes = [len(f) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.column(0).to_numpy(), sizes)), pa.array(np.repeat(sizes, sizes)),
                     pa.array(np.concatenate(found))], ["doc", "size", "shingle"])

    part, whole = SIMILARITY
    rows = sets.select("doc", "shingles").mapInArrow(run, "doc long, size long, shingle long")
    common = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    return rows.join(common, "shingle", "left_semi").groupBy("doc").agg(
        F.count("*").alias("shared"), F.first("size").alias("size")).where(
        whole * F.col("shared") >= part * F.col("size")).select("doc", "shared")


def linked_components(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``component_id`` over all similar pairs that share a posting list.

    Each turn compares a list's first documents with the rest of it, links
    what is similar, and takes those leaders out.  Lists whose documents have
    all come together are settled; the others get ``MORE_LEADERS`` times as
    many leaders in the next turn, until every pair of different components
    has been compared.  The documents that ``met`` most others lead, since
    edited copies are often similar to their original but not to one another.
    A pair ends there if it collides too rarely, if one of the sets shares
    fewer shingles with all others than the pair would need in common, or if
    the pair also shares another list that is responsible for it.
    """
    links: list[DataFrame] = []
    components, leaders = None, 1
    part, whole = SIMILARITY
    while True:
        if components is None:
            marked = lists.withColumn("component_id", F.col("doc"))
        else:
            marked = lists.join(components.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
                "component_id", F.coalesce("component_id", "doc"))
        unsettled = marked.groupBy("token").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
        marked = marked.join(unsettled.where("low < high").select("token"), "token", "left_semi")
        order = Window.partitionBy("token").orderBy(F.col("met").desc(), "doc")
        marked = stored(marked.withColumn("place", F.row_number().over(order)), "lists")
        if marked.isEmpty():
            break
        lead = marked.where(F.col("place") <= leaders).select(
            "token", F.col("doc").alias("leader"), F.col("component_id").alias("its"), F.col("place").alias("first"),
            F.col("n_shingles").alias("n"), F.col("shared").alias("its_shared"), F.col("sketch").alias("its_sketch"),
            F.col("posted").alias("its_posted"))
        alike = ((part + whole) * F.least("shared", "its_shared") >= part * (F.col("n") + F.col("n_shingles"))) & (
            differing("sketch", "its_sketch") <= DIFFERENT) & (
            F.array_min(F.array_intersect("posted", "its_posted")) == F.hash("token"))
        pairs = stored(marked.join(lead, "token").where("place > first and component_id <> its").where(alike).select(
            F.least("doc", "leader").alias("a"), F.greatest("doc", "leader").alias("b")).distinct(), "pairs")
        if not pairs.isEmpty():
            links.append(stored(_confirmed(pairs, sets), "links"))
            components = stored(connected_components(reduce(DataFrame.unionByName, links)), "components")
        lists = marked.where(F.col("place") > leaders).drop("place", "component_id")
        leaders *= MORE_LEADERS
    if components is None:
        components = lists.select(F.col("doc").alias("node"), F.col("doc").alias("component_id")).limit(0)
    return components


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked when at least three quarters of their distinct
    five-word shingles (case and white space aside) are common to both;
    groups are the connected components.  Equal sets are compared once.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the group's smallest
    id) and ``kept`` (whether that is the document's own).  Documents with
    fewer words than a shingle have all of them as one; null and empty texts
    stand alone.  Ids are integers; rows without one are returned as kept.
    """
    signed = stored(signatures(docs, id_col, text_col), "signatures")
    same_set = ["n_shingles", "set_hash"]
    classes = signed.where("n_shingles > 0 and doc is not null").groupBy(*same_set).agg(
        F.min("doc").alias("doc"), F.min_by("signature", "doc").alias("signature"))
    lists = stored(postings(classes), "postings")
    again = signatures(having_ids(docs.select(id_col, text_col), lists.select("doc"), id_col), id_col, text_col, True)
    sets = stored(again.select("doc", "signature", "shingles", "sketch"), "sets").dropDuplicates(["doc"])
    lists = lists.join(coverable(sets), "doc").join(sets.select("doc", "sketch"), "doc")
    components = linked_components(stored(lists, "postings"), sets)
    least = signed.where("n_shingles > 0 and doc is not null").groupBy(*same_set).agg(F.min("doc").alias("node"))
    known = least.join(components, "node", "left").select(
        *same_set, F.coalesce("component_id", "node").alias("component_id"))
    return signed.select("doc", *same_set).join(known, same_set, "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.coalesce("component_id", "doc").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc"), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept."""
    return without_ids(docs, near_copy_groups(docs, id_col, text_col).where("not kept").select(id_col), id_col)
