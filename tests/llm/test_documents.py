import random
import string
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotelake.llm import exact_dedup, parity_join, quality, secret_scan, sharding
from quotelake.llm.components import connected_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: (F.length(text) % 3).cast("string")])
def test_exact_groups(odd_docs, digest):
    """Also with a digest so weak that most documents clash."""
    groups = {}
    for d in odd_docs.collect():
        groups.setdefault((d.text or "").translate(LOWER), []).append(d.doc_id)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = exact_dedup.exact_groups(odd_docs, digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want and len(got) == len(want)
    assert want[4] == (6, 3, False)


def test_exact_store_goes_on(spark, odd_docs, tmp_path):
    store = exact_dedup.DedupStore(spark, str(tmp_path))
    store.add(odd_docs)
    store.add(odd_docs.withColumn("doc_id", F.col("doc_id") + 100))
    whole = odd_docs.select(F.sha2(exact_dedup.folded(F.col("text")).cast("binary"), 256).alias("digest")).distinct()
    assert store.groups().count() == whole.count()
    assert store.groups().agg(F.min("group_size"), F.max("keep_id")).first()[:] == (2, 113)


def test_empty_tables(no_docs, spark):
    assert exact_dedup.exact_groups(no_docs).count() == 0
    assert parity_join.similar_components(no_docs).count() == 0
    assert sharding.interleaved_shards(no_docs).count() == 0
    assert secret_scan.scan_secrets(no_docs).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.score_quality(no_docs, labels).count() == 0


def shingles(text):
    words = (text or "").translate(LOWER).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components_by_hand(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_similar_components(spark, odd_docs):
    """Made-up texts of all sizes, in chains of copies with more and more words changed."""
    pick = random.Random(11)
    rows = [(d.doc_id, d.text) for d in odd_docs.collect()]
    for size in (1, 3, 5, 6, 9, 14, 31, 33, 60, 64, 130, 400):
        for _ in range(3):
            words = [pick.choice(string.ascii_letters) + str(pick.randrange(500)) for _ in range(size)]
            for _ in range(8):
                rows.append((len(rows), " ".join(words)))
                for _ in range(max(1, size // 50)):
                    words[pick.randrange(size)] = "changed" + str(pick.randrange(9))
                words += pick.choices(["more", "words"], k=size // 30)
    got = parity_join.similar_components(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == components_by_hand(rows)
    assert parity_join.drop_similar(odd_docs).columns == odd_docs.columns


def test_a_common_passage_brings_no_unrelated_texts_together(spark, monkeypatch):
    """Made-up texts that share half their words, when counts no longer tell common shingles from rare ones."""
    compared, compare = [], parity_join.compare_groups
    monkeypatch.setattr(parity_join, "shingle_counts", lambda tables: np.zeros(1 << parity_join.COUNT_BITS, np.int64))
    monkeypatch.setattr(parity_join, "compare_groups", lambda rows: compared.extend(rows.select("doc_id", "root").collect()) or compare(rows))
    passage = [f"common{i}" for i in range(100)]
    rows = [(i, " ".join(passage + [f"own{i}x{j}" for j in range(100)])) for i in range(40)]
    rows += [(100 + i, f"{text} end") for i, text in rows[30:]]
    rows += [(200 + i, " ".join(f"long{i // 2}x{j}" for j in range(4090 + i % 2 * 20))) for i in range(4)]
    got = parity_join.similar_components(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components_by_hand(rows)
    pairs = {(i, i) for i in (*range(30, 40), 200, 202)} | {(100 + i, i) for i in range(30, 40)} | {(201, 200), (203, 202)}
    assert {(r.doc_id, r.root) for r in compared} == pairs


def test_pieces_are_matched_by_keys_alone(spark, tmp_path):
    """Made-up sketches: sets 1 and 2 are near, 3 shares their pieces but is far, 4 is near 3."""
    sharing = spark.createDataFrame([(p, k) for p in range(5) for k in (1, 2, 3, 4)], "piece bigint, key bigint")
    sketches = spark.createDataFrame([(k, 90, [bits] * 12) for k, bits in ((1, 0), (2, 1), (3, -1), (4, -2))],
                                     "key bigint, n_shingles bigint, sketch array<bigint>")
    groups = parity_join.candidate_groups(sharing, sketches, str(tmp_path / "pieces"))
    assert {r.node: r.root for r in groups.collect()} == {1: 1, 2: 1, 3: 3, 4: 3}
    assert spark.read.parquet(str(tmp_path / "pieces")).columns == ["piece", "key"]


@pytest.mark.parametrize("block_sets", [1024, 7])
def test_sets_apart_return_links_not_pairs(spark, monkeypatch, tmp_path, block_sets):
    """Made-up sketches of two sizes: set 0, the first of the only piece, is far from all others, which are all near each other
    but for the last ten, which are near nothing."""
    returned, compare = [], parity_join.connected_components
    monkeypatch.setattr(parity_join, "BLOCK_SETS", block_sets, raising=False)
    monkeypatch.setattr(parity_join, "connected_components", lambda edges: returned.append(edges.count()) or compare(edges))
    short, long = [0] * 12, [0] * 24
    rows = [(0, 500, [-1] * 12)] + [(k, 500 + k % 2 * 20, long if k % 2 else short) for k in range(1, 41)]
    rows += [(k, 500, [k * 0x9E3779B97F4A7C15 % (1 << 62)] * 12) for k in range(41, 51)]
    sketches = spark.createDataFrame(rows, "key bigint, n_shingles bigint, sketch array<bigint>")
    groups = parity_join.candidate_groups(sketches.selectExpr("1L AS piece", "key"), sketches, str(tmp_path / "pieces"))
    pairs = (sketches.selectExpr("key AS a", "struct(n_shingles, sketch) AS own").crossJoin(sketches.selectExpr("key AS b", "struct(n_shingles, sketch) AS other"))
             .filter("a < b").filter(parity_join.near("own", "other")).select("a", "b"))
    assert {tuple(r) for r in groups.collect()} == {tuple(r) for r in compare(pairs).collect()}
    assert pairs.count() >= 780
    assert returned[1] < 50 * (1 if block_sets > 50 else 8)


def test_blocks_of_a_large_group_link_like_one(spark, monkeypatch):
    monkeypatch.setattr(parity_join, "BLOCK_SHINGLES", 300)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words[:i % 60], f"own{i}", *words[i % 60 + 1:]]), 56, 1) for i in range(40)]
    links = parity_join.compare_groups(spark.createDataFrame(rows, "doc_id bigint, text string, n_shingles bigint, root bigint"))
    want = components_by_hand([r[:2] for r in rows])
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {i: roots.get(i, i) for i in want} == {i: c for i, (_, c) in want.items()}


@pytest.mark.parametrize("drop, kept_id", [(exact_dedup.drop_exact_copies, 8), (parity_join.drop_similar, 7)])
def test_one_row_stays_of_each_text(spark, drop, kept_id):
    """Rows without a doc_id, with a repeated one, and two texts under one doc_id."""
    same, lone, twice, alone = (" ".join(f"{w}{i}" for i in range(9)) for w in "abcd")
    rows = [(None, same), (7, same), (8, same), (7, lone), (8, alone), (None, twice), (None, twice), (9, lone + "x"), (9, lone + "x")]
    got = drop(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = [(kept_id, same), (7, lone), (8, alone), (None, twice), (9, lone + "x")]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


@pytest.mark.parametrize("first_id", [0, None])
def test_results_stay_with_columns_named_like_helpers(spark, odd_docs, first_id):
    """Also where a missing doc_id makes the rows be numbered."""
    docs = odd_docs.filter("doc_id > 2").unionByName(odd_docs.filter("doc_id = 2").withColumn("doc_id", F.lit(first_id).cast("bigint")))
    labels = spark.createDataFrame([(i, i % 2) for i in range(14)], "doc_id bigint, quality int")
    clashing = docs.withColumns({c: F.lit(7) for c in ("_id", "_label", "_row", "row", "_rows", "_dropped", "dropped")})
    for drop in (exact_dedup.drop_exact_copies, parity_join.drop_similar, lambda d: quality.drop_low_quality(d, labels)):
        got, want = drop(clashing), drop(docs)
        assert got.columns == clashing.columns and {tuple(r)[-7:] for r in got.collect()} == {(7,) * 7}
        assert sorted(map(str, got.select(docs.columns).collect())) == sorted(map(str, want.collect()))


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 50), (40, 45), (60, 60)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 1 for i in range(1, 31)} | {40: 40, 45: 40, 50: 40}


def test_shards_hold_the_mixture(spark, odd_docs):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"),
                                    F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("source"))
    rows = sharding.interleaved_shards(docs, shards=7).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == 2000 and {r["size"] for r in rows} == {12}
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert len(own) in (285, 286) and sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.source == "hot" for r in own) - len(own) * 1333 / 2000) <= 2
    assert sharding.interleaved_shards(odd_docs, shards=5).count() == odd_docs.count()


def test_quality_separates_prose_from_noise(spark, odd_docs):
    """Made-up prose and made-up noise; only rows that are not held out are learnt from."""
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("etaoinshrdlu", k=pick.randint(2, 9)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(pick.randint(20, 80))]
        rows.append((i, " ".join(words) + "." if i % 4 else "!! ".join(words).upper(), int(i % 4 > 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    scored = quality.score_quality(docs.drop("quality"), docs).join(docs, "doc_id").filter("held_out").collect()
    assert 150 < len(scored) < 250 and np.mean([r.predicted == r.quality for r in scored]) > 0.97
    odd = quality.score_quality(odd_docs, docs).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    kept = quality.drop_low_quality(odd_docs, docs)
    assert kept.columns == odd_docs.columns and kept.filter("doc_id = 4").count() == 1
    unlabelled = quality.score_quality(odd_docs, docs.limit(0)).select("score").distinct().collect()
    assert [r.score for r in unlabelled] == [0.5]


# Made up for the tests; none of these is a credential.
KEY, HEX, LONG = "AKIA" + "Q7" * 8, "0a1b" * 10, "q9Zx7Lw2Vt5Rk8Np3Mb6"


@pytest.mark.parametrize("text, want", [
    ("", []),
    ("the token of the secret garden: nothing", []),
    ("Password = 'abcdefgh1'", [(0, "assign", 21)]),
    ("token: secret: abcdefgh", []),  # the first match takes the second word and is too short
    (f"é😀 {KEY} x", [(3, "access", 23)]),
    (f"api_key={HEX}", [(0, "assign", 48), (8, "hex", 48)]),
    (f"bearer {LONG} of", [(7, "novel", 27)]),
    (f"a plain {LONG} of", []),
    (f"auth {LONG}, {LONG}", [(5, "novel", 25), (27, "novel", 47)]),
    (f"auth {LONG}, id/{LONG}", [(5, "novel", 25), (27, "novel", 50)]),
    (f"auth {LONG}{' ' * 2040}auth {LONG}", [(5, "novel", 25), (2070, "novel", 2090)]),
    ("auth some/long_name_of_2_things, other/long_name_of_2_things", []),  # explained by its surroundings
])
def test_find_secrets(text, want):
    assert secret_scan.find_secrets(text) == want


def made_up_key(size, seed=5):
    """Random characters in the shape of a key, made up for the tests."""
    return "".join(random.Random(seed).choices(string.ascii_letters + string.digits + "+/", k=size))


@pytest.mark.parametrize("size", [100, 577, 1624, 50_000])
def test_long_secrets_go_whole(size):
    assert secret_scan.redacted(f"the private key {made_up_key(size)}== is here") == "the private key [secret] is here"


@pytest.mark.parametrize("size", [1624, 3272])
@pytest.mark.parametrize("begin", ["-----BEGIN PRIVATE KEY-----\n", ""])
def test_all_lines_of_a_key_are_found(size, begin):
    """Also where the text starts within the key, and where the last line is short."""
    lines = [made_up_key(size)[i:i + 64] for i in range(0, size, 64)]
    end = "\n-----END PRIVATE KEY-----"
    assert secret_scan.redacted(begin + "\n".join(lines) + end) == begin + "\n".join(["[secret]"] * len(lines)) + end


def test_secrets_around_a_word():
    a, b, c, d = (made_up_key(n, seed=n).replace("+", "x") for n in (36, 120, 43, 20))
    assert secret_scan.redacted(f"bearer {a}.{b}.{c} of") == "bearer [secret].[secret].[secret] of"
    assert secret_scan.redacted(f"{d} is the token") == "[secret] is the token"
    assert secret_scan.redacted(f"/token/{d} of") == "[secret] of"
    assert secret_scan.redacted(f"{d}{' ' * 65}token{' ' * 65}{d[::-1]}") == f"{d}{' ' * 65}token{' ' * 65}{d[::-1]}"


def test_redaction_keeps_rows_and_clean_texts(spark, odd_docs):
    docs = odd_docs.unionByName(odd_docs.limit(1).withColumn("doc_id", F.lit(99)).withColumn("text", F.lit(f"see api_key={HEX} here")))
    before = {r.doc_id: r for r in docs.collect()}
    after = {r.doc_id: r for r in secret_scan.redact_secrets(docs).collect()}
    assert after[99].text == "see [secret] here" and after[99].n_chars == 17
    assert all(after[i].text == before[i].text for i in before if i != 99) and len(after) == len(before)
    digests = {r.doc_id: r for r in secret_scan.span_digests(secret_scan.scan_secrets(docs)).collect()}
    assert (digests[99].n_assign, digests[99].n_hex, digests[99].spans) == (1, 1, "assign:4:52,hex:12:52")
    assert digests[0].spans == ""


def test_quality_fit_holds_no_square_of_unused_terms():
    """Random made-up terms in a fifth of the columns."""
    terms = np.zeros((300, 2500), np.float32)
    terms[:, ::5] = np.random.Generator(np.random.PCG64(7)).random((300, 500))
    tracemalloc.start()
    model = quality.NeighbourVote.fit(terms, np.arange(300) % 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6 and model.to_space.shape == (2500, quality.DIMENSIONS)


def test_short_texts_are_described_a_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"text": [f"short text {i}" for i in range(5000)]})
    tracemalloc.start()
    rows = sum(len(terms) for _, _, terms in quality.term_rows(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 5000 and peak < 30e6


def test_quality_votes_equal_brute_force():
    """Random made-up terms: cosines in the space of the leading singular vectors, one document at a time."""
    pick = np.random.Generator(np.random.PCG64(5))
    terms, labels = pick.random((60, 12)).astype(np.float32), pick.integers(0, 2, 60)
    asked = np.concatenate([pick.random((20, 12)), np.zeros((1, 12))]).astype(np.float32)
    model = quality.NeighbourVote.fit(terms, labels, dimensions=4)
    weights = 1 + np.log((1 + 60) / (1 + np.count_nonzero(terms, axis=0)))
    weighted = terms * weights
    axes = np.linalg.svd(weighted / np.linalg.norm(weighted, axis=1, keepdims=True))[2][:4]
    for row, got in zip(asked, model.score(asked, 7)):
        cosines = [np.dot(axes @ (row * weights), axes @ w) / (np.linalg.norm(axes @ (row * weights)) * np.linalg.norm(axes @ w) + 1e-12)
                   for w in weighted]
        near = sorted(range(60), key=lambda i: -cosines[i])[:7]
        votes = [max(cosines[i], 1e-6) for i in near]
        if row.any():
            assert got == pytest.approx(sum(v * labels[i] for v, i in zip(votes, near)) / sum(votes), abs=1e-4)
        else:
            assert 0 <= got <= 1


def test_quality_reads_the_words(spark):
    """Made-up texts alike in letters, length and marks, good or bad by their words alone."""
    pick = random.Random(8)
    words = {1: ["river", "stone", "cloud", "maple"], 0: ["cheap", "pills", "bonus", "prize"]}
    docs = [(i, " ".join(pick.choice(words[i % 2]) for _ in range(30))) for i in range(90)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in docs], "doc_id bigint, quality int")
    rows = quality.score_quality(spark.createDataFrame(docs, "doc_id bigint, text string"), labels).filter("held_out").collect()
    assert len(rows) > 15 and all(r.predicted == r.doc_id % 2 for r in rows)
