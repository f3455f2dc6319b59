import random

import numpy as np

from quotelake.llm import language

SYLLABLES = {"xa": "ka to mi ra ne", "xb": "sch ung ver ich ein", "xc": "ção que não ões lhe"}  # made-up languages


def made_up_text(pick, lang, words):
    return " ".join("".join(pick.choices(SYLLABLES[lang].split(), k=pick.randint(1, 4))) for _ in range(words))


def test_gradients_equal_differences():
    random_ = np.random.default_rng(3)
    network = language.ByteNetwork.start(["a", "b", "c"])
    windows, held, wanted = random_.integers(0, 256, (7, 4)).astype(np.uint8), np.array([7, 7, 3, 1]), np.array([0, 2, 1, 1])
    for weight in network.weights:
        weight += random_.normal(size=weight.shape).astype(np.float32) * 0.3

    def loss():
        found = language.softmax(network.labels @ network.read(windows, held) + network.priors, 1)
        return -sum(np.log(found[t, wanted[i], i]) for i in range(4) for t in range(held[i])) / held.sum()

    for weight, slopes in zip(network.weights, network.gradients(windows, held, wanted)):
        assert weight.shape == slopes.shape
        for at in random_.permutation(weight.size)[:12]:
            place, before = np.unravel_index(at, weight.shape), weight.flat[at]
            weight[place] = before + 0.01
            high = loss()
            weight[place] = before - 0.01
            low = loss()
            weight[place] = before
            assert abs((high - low) / 0.02 - slopes[place]) < 2e-3


def test_every_byte_counts_once():
    network = language.ByteNetwork.start(["a", "b"])
    texts = [b"x", b"some words " * 70, "漢字".encode() * 50, b"y" * 128, b"some words " * 70]
    together, alone = network.probabilities(texts), np.concatenate([network.probabilities([t]) for t in texts])
    assert np.allclose(together, alone, atol=1e-5) and np.allclose(together.sum(axis=1), 1, atol=1e-5)


def test_languages_of_held_out_documents(spark, odd_docs):
    pick = random.Random(7)
    rows = [(i, made_up_text(pick, lang, pick.randint(5, 300)), lang) for i, lang in enumerate(pick.choices(list(SYLLABLES), k=700))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    more = spark.createDataFrame([(700, None, "xa"), (701, "", "xb"), (702, "12 34 !?", None), (703, rows[0][1], None), (703, rows[0][1], None),
                                  (None, rows[1][1], "xa"), (704, made_up_text(pick, "xb", 40_000), None)], docs.schema)
    found = language.identify_languages(docs.unionByName(more), steps=120).collect()
    assert len(found) == 707 and all(0 <= r.score <= 1 for r in found)
    tested = [r.lang_pred == rows[r.doc_id][2] for r in found if r.held_out and r.doc_id < 700]
    assert 90 < len(tested) < 200 and np.mean(tested) > 0.97
    by_id = {r.doc_id: r.lang_pred for r in found}
    assert [by_id[i] for i in (700, 701, 702, 703, 704)] == ["und", "und", "und", rows[0][2], "xb"]
    assert language.identify_languages(odd_docs, steps=5).count() == odd_docs.count()  # all of one language
    assert [r.lang_pred for r in language.identify_languages(docs.limit(0)).collect()] == []
    unlabelled = more.filter("doc_id = 703").withColumn("lang", more.text.substr(0, 0)).replace("", None)
    assert {r.lang_pred for r in language.identify_languages(unlabelled).collect()} == {"und"}
