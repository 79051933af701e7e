"""The document jobs over whole tables: their columns, one row for each input row, and the pipeline."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

import corpus_pipeline
from blotter.llm import exact_copies, personal_data, queries, similar_vectors, url_rules
from blotter.session import read_table

#: Job, table that it has one row for each row of (None: other), and its first columns.
JOBS = [
    (queries.encode_documents, "documents",
     "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"),
    (queries.repeated_passages_of_documents, "documents",
     "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"),
    (queries.exact_copies_of_documents, "documents",
     "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"),
    (queries.pack_documents, None,
     "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"),
    (queries.personal_data_of_documents, "documents",
     "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"),
    (queries.document_languages, "documents", "doc_id bigint, held_out boolean, lang_pred string, score double"),
    (queries.similar_embeddings, "embeddings", "vec_id bigint, n_links bigint, component_id bigint, kept boolean"),
    (queries.near_copies_of_documents, "documents",
     "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"),
    (queries.judge_pages, "pages", "page_id bigint, host string, path string, rule string, verdict string"),
    (queries.toxic_documents, "documents", "doc_id bigint"),
    (queries.rank_documents_for_items, None, "item_id bigint, rank int, doc_id bigint, score bigint"),
    (queries.main_text_of_pages, "pages", "page_id bigint, url string, text string, n_chars bigint"),
    (queries.spelling_of_documents, None,
     "word string, form string, root string, n bigint, n_near bigint, form_n bigint"),
]


@pytest.mark.parametrize("job,table,columns", JOBS, ids=[j.__name__ for j, _, _ in JOBS])
def test_columns_and_rows(spark, sf0001, job, table, columns):
    result = job(spark, sf0001)
    types = dict(result.dtypes)
    assert {c: types.get(c) for c in (x.split()[0] for x in columns.split(", "))} == dict(
        x.split() for x in columns.split(", "))
    rows = result.collect()
    assert rows
    if table is not None:
        key = result.columns[0]
        assert sorted(r[key] for r in rows) == sorted(
            r[0] for r in read_table(spark, sf0001, table).select(key).collect())


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001).collect()
    documents = {r["doc_id"]: r["text"] for r in read_table(spark, sf0001, "documents").collect()}
    kept = {r["doc_id"] for r in pieces}
    assert kept <= set(documents) and len(kept) > len(documents) / 2
    plain = [re.sub(r"[\x20\x09-\x0D]", "", documents[i] or "") for i in kept]
    assert len(set(plain)) == len(plain)  # no exact copies are left
    filled: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 2048


def test_exact_groups_equal_brute_force(spark):
    draw = random.Random(5)
    rows = [(i, None if i % 50 == 0 else "".join(draw.choice("ab \t ") for _ in range(draw.randrange(7))))
            for i in range(600)]
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    got = exact_copies.exact_groups(spark.createDataFrame(rows, "doc_id long, text string"), digest_all=True)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in got.collect()} == want


def test_url_verdicts_equal_brute_force(spark):
    draw = random.Random(6)
    rules = [("allow", "org/"), ("block", "a.org/x/"), ("allow", "a.org/x/y"), ("block", "b.a.org/"), ("block", "com/x")]
    hosts, paths = ["org", "a.org", "b.a.org", "xa.org", "com", "c.com", "A.ORG"], ["", "/", "/x", "/x/", "/x/y1", "/xy?z", "#/x"]
    urls = [None, "", "no scheme"] + ["http://" + draw.choice(hosts) + draw.choice(paths) for _ in range(200)]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, action string")

    def verdict(url):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path, host = re.match(r"[^?#]*", rest[len(host):])[0], host.lower()
        fits = [(len(r), r, v) for v, r in rules for h, _, p in [r.partition("/")]
                if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        return max(fits)[1:] if fits else (None, "allow")

    parsed = url_rules.parse_rules(spark, rules)
    got = url_rules.judge_urls(pages, parsed).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in got} == {i: verdict(u) for i, u in enumerate(urls)}
    assert {r["action"] for r in got} == {"own"}
    assert url_rules.judge_urls(pages.limit(0), parsed).count() == 0


def test_empty_tables(spark, no_docs):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert similar_vectors.similar_vector_groups(none).count() == 0
    assert personal_data.find_personal_data(no_docs, personal_data.train_field(no_docs)).count() == 0
