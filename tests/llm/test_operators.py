"""The operators on small tables with null, empty, repeated and missing rows."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskbook.llm import (
    exact_topk,
    fingerprints,
    licenses,
    near_dedup,
    packing,
    page_text,
    sampled_pieces,
    sharding,
)
from riskbook.llm.exact_topk import exact_top_k

WORDS = " ".join(f"w{i}" for i in range(120))
ROWS = [  # id, text, and columns whose names the operators use themselves
    (1, WORDS, 7, "x"), (2, WORDS.replace("w60", "v"), 7, "x"), (3, WORDS, 7, None), (3, WORDS, 7, None),
    (4, None, None, "x"), (5, "", 1, "x"), (None, "Released under the MIT License.", 1, "x"), (6, "a b c", 1, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, size int, sequence_id string").repartition(3).cache()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_fall_into_one_class(docs):
    classes = {(r.doc_id, r.class_id, r.copies) for r in near_dedup.class_members(docs).collect()}
    assert {(1, 1, 3), (2, 1, 1), (3, 1, 3), (4, 4, 2), (5, 4, 2), (6, 6, 1), (None, None, 1)} == classes
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 6]


def test_copies_are_found_among_texts_of_one_template(spark):
    template, texts = [f"t{j}" for j in range(258)], []
    for i in range(300):  # two copies are 0.81 alike, all others 0.74
        both = [f"b{i}x{j}" for j in range(15)]
        texts += [" ".join([*template, *both, *(f"o{i}x{copy}x{j}" for j in range(27))]) for copy in range(2)]
    words = [t.split() for t in texts]
    sets = [{tuple(w[j : j + 5]) for j in range(len(w) - 4)} for w in words]
    expected = list(range(len(sets)))  # brute force
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                expected = [expected[j] if c == expected[i] else c for c in expected]
    assert len(set(expected)) == 300
    classes = near_dedup.class_members(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.class_id for r in sorted(classes)] == expected


def test_few_pairs_are_compared_in_a_group_of_one_template(spark, monkeypatch):
    template, compared = [f"t{j}" for j in range(260)], []
    texts = [" ".join([*template, *(f"o{i}x{j}" for j in range(40))]) for i in range(150)]  # 0.76 alike
    texts.append(texts[7].replace("o7x30", "v"))
    rows = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    compare = near_dedup._compared
    monkeypatch.setattr(near_dedup, "_compared", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    links = near_dedup._remaining_links(
        rows.selectExpr("node", "1L bucket"), rows.selectExpr("node", "node label"), rows, 5, 0.8).collect()
    assert [tuple(sorted(link)) for link in links] == [(7, 150)]
    assert sum(compared) < len(texts)


def test_few_links_are_followed_in_one_step_and_many_give_the_same_classes(spark, monkeypatch):
    chain = np.random.default_rng(3).permutation(60).tolist()
    links = [*zip(chain[:40], chain[1:41], strict=True), (chain[50], chain[51]), (chain[51], chain[50]), (7, 7)]
    expected = {n: n for n in range(60)} | dict.fromkeys(chain[:41], min(chain[:41])) | dict.fromkeys(chain[50:52], min(chain[50:52]))
    labels = spark.createDataFrame([(n, n) for n in range(60)], "node long, label long")
    stored, cut_lineage = [], near_dedup.cut_lineage
    monkeypatch.setattr(near_dedup, "cut_lineage", lambda df: stored.append(df) or cut_lineage(df))
    found = near_dedup.connect(labels, spark.createDataFrame(links, "node long, hub long"))
    assert dict(found.collect()) == expected
    assert len(stored) == 2  # the edges and the result
    monkeypatch.setattr(near_dedup, "FEW_LINKS", 0)
    assert dict(near_dedup.connect(labels, spark.createDataFrame(links, "node long, hub long")).collect()) == expected
    assert near_dedup.connect(labels, spark.createDataFrame([], "node long, hub long")).count() == 60


def test_shingles_count_as_often_as_they_occur(spark):
    line, rest = " ".join(f"l{j}" for j in range(10)), " ".join(f"r{j}" for j in range(190))
    texts = [" ".join([line] * n + [rest]) for n in (1, 2, 20, 21, 60)]
    counts = [Counter(zip(*(t.split()[j:] for j in range(5)))) for t in texts]
    alike = {(i, j) for i in range(5) for j in range(i) if (counts[i] & counts[j]).total() >= 0.8 * (counts[i] | counts[j]).total()}
    assert alike == {(1, 0), (3, 2)}
    classes = near_dedup.class_members(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in classes} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4}


def test_every_row_is_packed_without_gaps(docs):
    packed = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), 64).toPandas()
    assert packed.groupby("doc_id", dropna=False)["piece"].count().sum() == len(packed) > len(ROWS)
    for _, own in packed.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 64


def test_packed_sequences_give_back_every_documents_tokens(spark):
    texts = {1: WORDS * 20, 2: "A short text.", 3: "", 4: WORDS}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    packed = corpus_pipeline.pack(spark, docs, "").toPandas()
    sequences = {n: np.concatenate(own.sort_values("offset")["ids"].tolist()) for n, own in packed.groupby("sequence_id")}
    encode = packing.WordTokenizer(tokenizer("word_bpe_49k.json"))
    for doc_id, own in packed.sort_values("piece").groupby("doc_id"):
        ids = [sequences[r.sequence_id][r.offset : r.offset + r.length] for r in own.itertuples()]
        assert np.concatenate(ids).tolist() == [*np.frombuffer(encode([texts[doc_id]])[0], "<u4"), 0]


def test_shards_number_all_rows(docs):
    placed = sharding.assign_shards(docs, 3).toPandas()
    assert len(placed) == len(ROWS) and set(placed["shard"]) <= {0, 1, 2}
    for _, own in placed.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


def test_shards_of_large_groups_and_equal_rows_are_even(spark):
    equal = spark.range(4000).select(F.lit(1).alias("doc_id"), F.lit("same").alias("text"))
    pairs = spark.range(4000).selectExpr("id doc_id", "repeat(concat('t', id div 2), 1 + id div 2 % 9) text")
    for docs in (equal, equal.union(pairs)):
        placed = sharding.assign_shards(docs.repartition(3), 8).toPandas()
        held = placed.groupby("shard")["size"].sum()
        assert len(placed) == docs.count() and len(held) == 8
        assert held.max() - held.min() <= 0.05 * held.mean()
        for _, own in placed.groupby("shard"):
            assert sorted(own["slot"]) == list(range(len(own)))
    apart = placed[placed["text"] != "same"].groupby("text")["shard"].nunique()
    assert apart.max() == 1  # small groups stay whole


def test_equal_texts_have_equal_fingerprints(docs):
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(docs).collect()}
    assert found[1] == found[3] != found[6] and found[4] == found[5] != found[6]


def edited(text, after):
    half = len(text) // 2
    return text[: len(text) - half] + after[:half]


def test_fingerprints_measure_edits(spark):
    rng = np.random.default_rng(5)
    ids = [-(2**62) - 1, *range(30), 2**62 + 1]  # wide, with outliers
    texts = {i: " ".join(f"w{w}" for w in rng.integers(0, 400, rng.integers(1, 900))) for i in ids}
    texts[3], texts[4] = " ".join(f"a{j}" for j in range(10_000)), " ".join(f"b{j}" for j in range(10_000))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in fingerprints.edit_sensitivity(docs).collect()}
    assert len(got) == len(ids)
    errors = []
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        other = edited(texts[i], texts[after])
        assert got[i].n_chars == len(texts[i])
        assert got[i].edited_sha256 == hashlib.sha256(other.encode()).hexdigest()
        for near, text in ((got[i].near_edited, other), (got[i].near_next, texts[after])):
            a, b = Counter(texts[i].split()), Counter(text.split())
            errors.append(near - (a & b).total() / (a | b).total())
    assert got[3].near_next == 0  # no common word
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.08


def test_sampled_pieces_restore_all_texts(docs):
    model = tokenizer("piece_bpe_32k.model")
    got = sampled_pieces.decode_pieces(sampled_pieces.encode_sampled(docs, model), model).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((i or 0, t or "") for i, t, *_ in ROWS)


def test_licences_and_pages(spark, docs):
    assert [(r.doc_id, r.license) for r in licenses.scan_licenses(docs).collect()] == [(None, "MIT")]
    pages = spark.createDataFrame([(1, None, None), (2, "http://a.b/c", "<article>x</article>")] * 2,
                                  "page_id long, url string, html string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in page_text.extract_main_text(pages).collect())
    assert got == [(1, "", 0), (1, "", 0), (2, "x", 1), (2, "x", 1)]


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.5, None]), (2, None), (3, [2.0, float("nan")]), (4, [1.0, 0.5]), (5, [1.0, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = exact_top_k(vectors, vectors.where("vec_id % 2 = 0"), 1).collect()
    assert sorted(tuple(r) for r in got) == [(0, 1, 4, 5120), (4, 1, 0, 5120)]


@pytest.mark.parametrize("group", [7, 16_384])
def test_top_k_with_wide_outlying_and_repeated_ids_equals_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(exact_topk, "GROUP", group)
    rng = np.random.default_rng(1)
    ids = [-(2**62) - 5, *range(0, 400, 8), 2**62 + 7]
    held = {i: rng.normal(size=5) for i in ids}
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in held.items()] * 2, "vec_id long, embedding array<double>")
    scaled = {i: [int(np.floor(64 * x)) for x in v] for i, v in held.items()}
    expected = set()
    for q in ids:
        scores = sorted((-sum(a * b for a, b in zip(scaled[q], scaled[i])), i) for i in ids if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:4], 1)}
    got = [tuple(r) for r in exact_top_k(vectors.repartition(3), vectors, 4).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_scores_that_do_not_fit_stop_the_search(spark):
    vectors = spark.createDataFrame([(0, [1e30]), (1, [1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="do not fit 64 bits"):
        exact_top_k(vectors, vectors, 1).collect()


def test_empty_tables_stay_empty(docs):
    none = docs.where("false")
    for result in (near_dedup.class_members(none), near_dedup.drop_near_duplicates(none), sharding.assign_shards(none),
                   packing.pack_documents(none, tokenizer("word_bpe_49k.json")), licenses.scan_licenses(none),
                   fingerprints.edit_sensitivity(none)):
        assert result.count() == 0
