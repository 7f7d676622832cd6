"""Line dedup, the Merkle manifest and fill-in-the-middle against plain versions."""

import hashlib
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskbook.llm import fill_in_middle, line_dedup, merkle, queries

WIDE = 3_000_000_000_000_000_001  # not a whole number as a float
SHARED = "This line stands in many texts"
TEXTS = [  # id, text, lang
    (1, f"{SHARED}\nshort\nOnly here, once\n", "en"), (2, f"  {SHARED.upper()}\t\r\nshort\nÉtait-ce une ligne", "en"),
    (3, f"{SHARED}\n{SHARED}", "en"), (WIDE, f"était-ce une ligne\n{SHARED}\n\n", None), (5, None, "de"), (6, "", "de"),
    (7, "Twice in one text\nTwice in one text", "fr"), (8, "<P> a marker\n" + "x" * 40, "fr"), (9, "a1 b2 " * 3000, "fr"),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, lang, 7, "x") for i, t, lang in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_lines int, frames string").repartition(3)


def unique_lines(texts):
    """Brute force: id -> (lines, lines dropped, text left)."""
    white = " \t\n\x0b\x0c\r"

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(white))

    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == i]
        out[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def test_lines_stay_in_the_first_document_only(docs):
    got = line_dedup.keep_lines(docs, line_dedup.line_bitmaps(docs))
    assert set(got.columns) == {*docs.columns, "n_dropped"}
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got.collect()}
    assert found == unique_lines([(i, t) for i, t, _ in TEXTS])
    assert found[3] == (2, 2, "") and found[7][1] == 0


def test_a_line_in_most_documents_is_found_like_any_other(spark):
    texts = [(i, "\n".join([f"line {i} of its own", SHARED][: 1 + (i % 3 > 0)] + [f"pair {i // 2} shared"])) for i in range(900)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    got = line_dedup.keep_lines(rows, line_dedup.line_bitmaps(rows)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == unique_lines(texts)


def test_bitmaps_list_kept_runs_for_changed_documents_only(docs):
    bitmaps = {r.doc_id: [tuple(run) for run in r.keep] for r in line_dedup.line_bitmaps(docs).collect()}
    assert bitmaps == {2: [(1, 2)], 3: [], WIDE: [(0, 1), (2, 2)]}


def test_repeated_rows_and_missing_ids_share_a_bitmap(spark):
    rows = [(None, SHARED), (1, SHARED), (1, SHARED), (1, f"other text\n{SHARED}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = line_dedup.keep_lines(docs, line_dedup.line_bitmaps(docs)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, SHARED), (1, ""), (1, ""), (1, "other text")]


def code(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def proofs(leaves):
    """Brute force: the root of a list of digests, and per leaf its siblings."""
    level, members, siblings = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        for i, own in enumerate(members):
            for leaf in own:
                siblings[leaf] += level[i ^ 1 : (i ^ 1) + 1]
        level = [sha("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
        members = [sum(members[i : i + 2], []) for i in range(0, len(members), 2)]
    return level[0], siblings


def check_manifest(rows, got):
    trees = defaultdict(list)
    for i, lang in sorted(rows, key=lambda r: r[0]):
        trees[lang].append((i, sha(code(i))))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: proofs([leaf for _, leaf in trees[lang]]) for lang in order}
    root, above = proofs([built[lang][0] for lang in order])
    expected = {}
    for lang, steps in zip(order, above):
        for (i, leaf), own in zip(trees[lang], built[lang][1]):
            expected[i] = leaf, built[lang][0], root, sha("".join(own + steps)), root
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected


@pytest.mark.parametrize("depth", [3, 12])
def test_manifest_equals_a_tree_built_in_one_place(spark, depth):
    rows = [(WIDE + i, None if i % 7 == 0 else f"é{i % 5}" if i % 2 else "en") for i in range(203)] + [(-1, "alone")]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string").withColumn("leaf", merkle.row_digest(F.col("doc_id")))
    proof = F.col("proof")
    got = merkle.build_manifest(leaves.repartition(4), depth=depth).select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(proof), merkle.folded(F.col("leaf"), proof))
    check_manifest(rows, got.collect())


def test_manifest_uncovers_changed_rows(spark, sf0001):
    got = queries.audited_manifest(spark, sf0001).toPandas()
    changed = (got["doc_id"].map(lambda i: zlib.crc32(str(i).encode())) % 7) == 0
    assert changed.any() and (got["verified"] == ~changed).all() and got["root"].nunique() == 1


@pytest.mark.parametrize("frame_chars", [1, 7, 1 << 16])
def test_middles_are_cut_at_the_drawn_units(docs, frame_chars):
    got = fill_in_middle.fill_in_middle(docs, frame_chars=frame_chars)
    restored = fill_in_middle.restored_frames("frames", "form")
    rows = {r.doc_id: r for r in got.select("*", fill_in_middle.frames_text("frames").alias("out"),
                                            fill_in_middle.frames_text(restored).alias("back")).collect()}
    forms = set()
    for i, text, _ in TEXTS:
        text, row = text or "", rows[i]
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        draws = [int(sha(f"1:{i}")[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(d % (len(units) + 1) for d in draws[:2])
        pre, mid, suf = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form, out, sizes = "psm", f"<P>{pre}<S>{suf}<M>{mid}", (len(pre), len(mid))
        if draws[3] % 100 < 20:
            form, out = "spm", f"<S>{suf}<P>{pre}<M>{mid}"
        if not text or "<P>" in text or draws[2] % 100 >= 90:
            form, out, sizes = "plain", text, (None, None)
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.out, row.back) == (
            len(units), form, *sizes, out, text)
        forms.add(form)
    assert {"psm", "plain"} <= forms


def test_empty_tables_give_no_rows(docs):
    none = docs.where("false")
    leaves = none.select("doc_id", "lang", F.col("text").alias("leaf"))
    for result in (line_dedup.line_bitmaps(none), line_dedup.keep_lines(none, line_dedup.line_bitmaps(none)),
                   merkle.build_manifest(leaves), fill_in_middle.fill_in_middle(none)):
        assert result.count() == 0
