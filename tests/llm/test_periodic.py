import random

import pytest

from quotelake.llm import periodic


def runs_by_hand(words):
    """Every maximal stretch of every period, kept with its smallest period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = q
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(12, 2 * q):
                found.setdefault((start - q, length), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_texts():
    pick = random.Random(8)
    yield from ([], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 300, ["a", "b"] * 6, list("aab" * 9 + "b" * 20))
    yield list("t" * 7 + "uvw") * 2 + list("t" * 7 + "uvwt" * 1 + "t" * 7 + "uvwt")
    yield (["a"] * 40 + ["b"]) * 7 + ["a"] * 90
    for _ in range(400):
        letters = "abcdefgh"[:pick.randint(1, 8)]
        words = []
        while len(words) < pick.randint(10, 260):
            piece = pick.choices(letters, k=pick.randint(1, 40))
            words += (piece * pick.randint(1, 5))[:pick.randint(1, 120)]
        yield words


def test_runs_equal_a_search_of_all_periods():
    texts = list(made_up_texts())
    found = periodic.periodic_runs([[w.encode() for w in t] for t in texts])
    for i, words in enumerate(texts):
        assert found.get(i, []) == runs_by_hand(words), words


@pytest.mark.parametrize("pattern, times", [(["x"], 60_000), ([str(i) for i in range(19)], 6_000), (["line"] * 30 + ["end"], 2_000)])
def test_long_repeats_take_linear_time(pattern, times):
    words = [w.encode() for w in pattern * times]
    found = periodic.periodic_runs([words])[0]
    assert (0, len(words), len(pattern)) in found
    assert periodic.kept_words(words, found)[0] == words[0]


def test_collapsed_texts(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(odd_docs)
    rows = periodic.collapse_runs(docs).collect()
    assert len(rows) == 2 * odd_docs.count()
    texts = {d.doc_id: d.text or "" for d in odd_docs.collect()}
    for r in rows:
        words = texts[r.doc_id].encode().split()
        if len(words) < 1000:
            runs = runs_by_hand(words)
            assert [tuple(x) for x in r.runs] == runs
            dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
            assert r.text.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    digests = {r.doc_id: r for r in periodic.run_digests(periodic.collapse_runs(odd_docs)).collect()}
    assert digests[4][1:6] == (1, 0, 54, 18, 3000) and digests[0][1:6] == (0, None, None, None, None)
    assert digests[0].runs_sha256 == digests[0].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert periodic.collapse_runs(no_docs).count() == 0
