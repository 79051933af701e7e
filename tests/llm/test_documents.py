"""Document operators against brute force, exact round trips and hand-written results."""

from __future__ import annotations

import collections
import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from blotter.llm import (
    exact_copies, language, near_copies, packing, personal_data, repeated_passages, similar_vectors, tokens, toxicity,
    url_rules,
)
from blotter.llm.components import connected_components

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_ids_equal_tiktoken_and_decode_back(docs, no_docs, texts, tokenizer_dir):
    ranks = tokens.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    want = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=tokens.parse_ranks(ranks), special_tokens={})
    encoded = tokens.encode(docs, ranks)
    got, back, sums = by_id(encoded), by_id(tokens.decode(encoded, ranks)), by_id(tokens.round_trip_digests(docs, ranks))
    for i, text in texts:
        text = text or ""
        assert got[i]["ids"] == want.encode_ordinary(text)
        assert bytes(back[i]["decoded"]) == text.encode()
        assert all(text[a:b] for a, b in got[i]["offsets"]) and len(got[i]["offsets"]) == len(got[i]["ids"])
        assert sums[i]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert tokens.encode(no_docs, ranks).count() == 0


def test_exact_groups(docs, no_docs):
    for digest_all in (True, False):
        got = {i: (r["keep_id"], r["group_size"], r["kept"])
               for i, r in by_id(exact_copies.exact_groups(docs, digest_all=digest_all)).items()}
        assert [got[i] for i in (1, 4, 14)] == [(14, 3, False), (14, 3, False), (14, 3, True)]  # the longest stays
        assert [got[i][0] for i in (5, 6, 7)] == [7, 7, 7] and got[2] == (2, 1, True)
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 7, 8, 9, 10, 11, 12, 13, 14}
    assert exact_copies.exact_groups(no_docs).count() == 0


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copy_groups_equal_brute_force(spark, docs, no_docs, texts):
    sets = {i: _shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 4 * both >= 3 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(near_copies.near_copy_groups(docs))
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert near_copies.near_copy_groups(no_docs).count() == 0


def test_alike_sets_meet_behind_leaders_that_match_nothing(spark):
    """A posting list may start with sets that no other one can be similar to."""
    alike = " ".join(f"w{n}" for n in range(60))
    texts = [(k, " ".join(f"v{k}x{n}" for n in range(100 * 2 ** k))) for k in range(6)]
    docs = spark.createDataFrame([*texts, (20, alike), (21, alike + " end")], "doc_id long, text string")
    sets = near_copies.signatures(docs, "doc_id", "text", True)
    lists = sets.select(F.lit(1).cast("long").alias("token"), "doc", "n_shingles", F.col("n_shingles").alias("shared"),
                        "sketch", (-F.col("doc")).alias("met"), F.array(F.hash("token")).alias("posted"))
    found = near_copies.linked_components(lists, sets.select("doc", "signature", "shingles")).collect()
    assert {tuple(r) for r in found} == {(20, 20), (21, 20)}


def test_repeated_passages_equal_brute_force(docs, no_docs, texts):
    data = {i: (t or "").encode() for i, t in texts}
    seen = collections.Counter(d[k:k + 400] for d in data.values() for k in range(len(d) - 399))
    got = by_id(repeated_passages.remove_repeated_passages(docs))
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - 399):
            if seen[d[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(d, gone) if not g)
        assert got[i]["n_removed"] == sum(gone) and got[i]["n_bytes"] == len(d)
    assert got[11]["n_spans"] == 1
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_packing_keeps_every_token_once(docs, no_docs, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), "rb") as f:
        definition = f.read()
    pieces = packing.cut_documents(docs, definition, capacity=512)
    got = packing.pack_pieces(pieces, capacity=512, group_rows=40).toPandas()
    assert sorted(map(tuple, got[pieces.columns].values)) == sorted(map(tuple, pieces.toPandas().values))
    packed = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert packed.sum().max() <= 512
    ordered = got.sort_values(["sequence_id", "offset"])
    assert (packed.cumsum() - ordered["length"] == ordered["offset"]).all()
    whole = tokens.saved_tokenizer(definition)
    for row in docs.where("doc_id in (1, 13)").collect():
        assert got[got["doc_id"] == row["doc_id"]]["length"].sum() == len(
            whole.encode(row["text"], add_special_tokens=False).ids) + 1
    assert packing.pack_pieces(packing.cut_documents(no_docs, definition)).count() == 0


def test_swaps_empty_a_bin():
    bins = packing.Bins([6, 4, 5, 3, 2], 10)
    bins.items, bins.free = [[0, 3], [2, 1], [4]], [1, 1, 8]  # 9 + 9 + 2 fills two bins only after an exchange
    bins.search()
    assert sorted(map(len, bins.items))[0] == 0 and sorted(bins.free) == [0, 0, 10]


def test_lengths_that_cannot_share_are_packed_at_once():
    draw = np.random.default_rng(1)
    for low, high, per_bin in ((1100, 1300, 1), (690, 760, 2)):
        number, offset, free = packing.pack_lengths(draw.integers(low, high, 20_000).tolist(), 2048)
        assert number.max() + 1 == 20_000 // per_bin and free.min() >= 0
    assert packing.fewest_bins([], 10) == 0 and packing.fewest_bins([6, 5, 5, 4, 4, 4], 10) == 3


def test_personal_data(spark, no_docs):
    joined = "call +1 (269) 555-3296 4524132264652876 now"  # made-up numbers, too close for the patterns
    rows = [(k, f"word{k} +1 (20{k % 10}) 555-01{k:02d} and a.b{k}@mail.example.com, 10.0.{k}.255 or 4111111111111111 in {k}999")
            for k in range(60)]  # made-up contact data
    docs = spark.createDataFrame([*rows, (98, joined), (99, None)], "doc_id long, text string")
    weights = personal_data.train_field(docs)
    got = by_id(personal_data.find_personal_data(docs, weights))
    assert [got[3][f"n_{k}"] for k in personal_data.KINDS] == [1, 1, 1, 1]
    assert got[98]["n_phone"] == 0 and got[98]["spans"] == "card:23:39,phone:5:22" and got[99]["spans"] == ""
    assert personal_data.masked(joined, weights) == "call <phone> <card> now"
    long = "1" * 50_000 + "@" * 50_000 + "a" * 50_000  # no pattern takes quadratic time
    assert personal_data.base_spans(long)[0] == []
    assert personal_data.train_field(no_docs).shape == (personal_data.FEATURES, 4)


def test_long_tables_of_numbers_are_decoded_in_windows(monkeypatch):
    draw = np.random.default_rng(5)
    rows = ["+1 (201) 555-0143 4524132264652876", "10.0.7.255 4111111111111111", "a.b@mail.example.com 77"] * 20
    weights = personal_data.fit_field(rows[1:2] * 9 + ["+1 (201) 555-0143", "a.b@mail.example.com", "77 812"] * 9)
    text = " ".join([str(draw.integers(10 ** draw.integers(1, 18))) for _ in range(400)] + rows)  # made-up numbers
    whole = personal_data.decode(text, weights)
    monkeypatch.setattr(personal_data, "WINDOW", 7)
    assert personal_data.decode(text, weights) == whole and len(whole) > 50
    monkeypatch.setattr(personal_data, "long_numbers_lose", lambda _: False)
    assert personal_data.decode(text, weights) == whole


def test_language_on_held_out_documents(spark, no_docs):
    words = {"en": "the and of with that this from have", "de": "der und mit nicht auch eine sich werden"}  # made up
    rows = [(k, " ".join(np.random.default_rng(k).choice(words[lang].split(), 30)), lang)
            for k, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 + 4", None)], "doc_id long, text string, lang string")
    held_out = language.is_held_out(F.col("doc_id"))
    model = language.train_language_model(docs.where(~held_out))
    got, unseen = by_id(language.identify_language(docs, model)), by_id(docs.where(held_out))
    right = [got[i]["lang_pred"] == r["lang"] for i, r in unseen.items() if i < 900]
    assert len(right) > 10 and np.mean(right) > 0.95
    assert (got[900]["lang_pred"], got[901]["lang_pred"], got[901]["score"]) == ("und", "und", 0)
    empty = language.train_language_model(no_docs.withColumn("lang", F.lit("en")))
    assert by_id(language.identify_language(docs, empty))[0]["lang_pred"] == "und"


def test_toxicity_finds_unseen_endings(spark, no_docs):
    rows = [(k, "plain " + " ".join(np.random.default_rng(k).choice(list("abcdefgh"), 20)) +
             (f" grumblefix{chr(97 + k % 7)}" if k % 4 == 0 else "")) for k in range(400)]  # a made-up insult
    docs = spark.createDataFrame([*rows, (998, "plain a grumblefixzz"), (999, None)], "doc_id long, text string")
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"),
                                               F.lit(1).alias("quality"))
    categories = {"low_quality": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    chain = toxicity.train_toxicity_model(docs, labels, categories)
    got = by_id(toxicity.score_toxicity(docs, chain))
    assert all(got[k]["toxic"] == (k % 4 == 0) for k in range(400)) and got[998]["toxic"] and not got[999]["toxic"]
    assert toxicity.drop_toxic(docs, chain).count() == 301
    untaught = toxicity.train_toxicity_model(docs, labels.limit(0), categories)
    assert toxicity.score_toxicity(docs, untaught).where("toxic").count() == 0


@pytest.mark.parametrize("column", [0, 1])
def test_toxicity_sees_insults_inside_longer_runs(spark, column):
    def text(k):  # made-up insults, late in a clause without spaces or at the end of a compound
        calm = "".join(np.random.default_rng(k).choice(list("山川田中木林森日月火水金土"), 12))
        first = "".join(np.random.default_rng(k).choice(list("abcdefghijklmn"), 8))
        return (calm + ("怒鬼" if k % 4 == 0 else "") + calm[:5], first + ("grumble" if k % 4 == 0 else "gardens"))

    docs = spark.createDataFrame([(k, text(k)[column], int(k % 4 == 0)) for k in range(500)],
                                 "doc_id long, text string, toxic int")
    chain = toxicity.train_toxicity_model(docs, docs.where("doc_id < 400"), {"toxic": F.col("toxic") == 1})
    got = by_id(toxicity.score_toxicity(docs, chain))
    assert all(got[k]["toxic"] == (k % 4 == 0) for k in range(400, 500))


def test_toxicity_verdicts_do_not_depend_on_the_sample(spark):
    rows = [(k, "plain " + ("doubtful" if k % 10 < 3 else "fine"), int(k % 10 == 0))
            for k in range(2000)]  # one in three texts with the doubtful word is labelled toxic
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for per_class in (2000, 200):
        chain = toxicity.train_toxicity_model(docs, docs, {"toxic": F.col("toxic") == 1}, per_class=per_class)
        got = by_id(toxicity.score_toxicity(docs, chain))
        assert all(abs(got[k]["p_toxic"] - 1 / 3) < 0.1 and not got[k]["toxic"] for k in (0, 1, 2))


def test_similar_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(300, 16))
    x[100:180] = x[5] + draw.normal(size=(80, 16)) * 0.2
    x[200:210] = x[7]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (904, [])]
    got = by_id(similar_vectors.similar_vector_groups(
        spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")), "vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9) & ~np.eye(300, dtype=bool)
    assert [got[k]["n_links"] for k in range(300)] == links.sum(axis=1).tolist()
    assert got[205]["component_id"] == 7 and all(got[k]["n_links"] == 0 and got[k]["kept"] for k, _ in odd)


def test_all_links_between_crowded_shards_are_found(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "SHARDS", 2)
    draw = np.random.default_rng(1)
    centre = draw.normal(size=64)
    x = centre / np.linalg.norm(centre) + draw.normal(size=(8000, 64)) * 0.08  # alike, yet below the threshold
    x[6000:] = x[4000:6000] + draw.normal(size=(2000, 64)) * 0.036
    got = by_id(similar_vectors.similar_vector_groups(
        spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")), "vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert sum(got[k]["n_links"] != links[k] for k in range(8000)) == 0


def test_many_small_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "SHARD_VALUES", 400)  # 25 vectors
    draw = np.random.default_rng(6)
    x = np.repeat(draw.normal(size=(40, 16)), 10, axis=0) + draw.normal(size=(400, 16)) * 0.3
    x[::50] = x[3]
    got = by_id(similar_vectors.similar_vector_groups(
        spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")), "vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    reached = links
    for _ in range(10):
        reached = reached.astype(float) @ reached > 0
    assert [got[k]["n_links"] for k in range(400)] == (links.sum(axis=1) - 1).tolist()
    assert [got[k]["component_id"] for k in range(400)] == reached.argmax(axis=1).tolist()


def test_url_rules(spark):
    rules = url_rules.parse_rules(spark, [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
                                          ("allow", "com/fr/"), ("block", "com/de/")])
    urls = ["http://www.Example.org/es/7?x", "https://example.org/en/12", "https://notexample.org/es/", "http://a.com/de/",
            "http://a.com/fr/#x", "http://a.net/", "http://b.org", None, "no address", "http://example.org/es/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {k: (r["rule"], r["verdict"]) for k, r in by_id(url_rules.judge_urls(pages, rules), "page_id").items()}
    assert got == {0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 2: ("org/", "allow"),
                   3: ("com/de/", "block"), 4: ("com/fr/", "allow"), 5: (None, "allow"), 6: (None, "allow"),
                   7: (None, "allow"), 8: (None, "allow"), 9: ("example.org/es/", "block")}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(90, 80), (80, 80), (None, 3)], "x long, y long")
    got = {r["node"]: r["component_id"] for r in connected_components(links).collect()}
    assert got == {**{k: 0 for k in range(41)}, 80: 80, 90: 80}
