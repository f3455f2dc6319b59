import random
import zlib

import numpy as np
import pytest

from quotelake.llm import counting, packing, tokens, transducer, wavelet

PARTS = ["a", "The", " the", "ing", " ", "  ", "   ", "\n", "\t", "\x1c", "\x85", " ", "​", "'s", "don't", ".", "!!", "###", "é",
         "ß", "İ", "Σ", "漢字", " 執", "😀", "1234", "½", "_", "<|endoftext|>", "<|startoftext|>", "World.\nAnd", "x" * 30, "\r\n"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    return ["", " ", "   "] + ["".join(pick.choices(PARTS, k=pick.randint(1, 14))) for _ in range(3000)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(texts, tokenizer, name):
    from tokenizers import Tokenizer

    want = Tokenizer.from_file(tokenizer(name)).encode_batch(texts, add_special_tokens=False)
    got = tokens.Encoder(tokens.read_definition(tokenizer(name))).encode(texts)
    assert all(np.frombuffer(g, "<u4").tolist() == w.ids for g, w in zip(got, want, strict=True))


def test_counts_equal_the_library(texts, tokenizer):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert list(counting.MergeCounter(tokens.read_definition(path)).count(texts)) == [len(w.ids) for w in want]


def test_transducer_equals_the_library_and_decodes(texts, tokenizer):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    with open(path, "rb") as f:
        codes = transducer.PieceTransducer(f.read())
    got = list(codes.encode(texts))
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == SentencePieceProcessor(model_file=path).encode(texts)
    assert [codes.decode(g) for g in got] == texts


@pytest.mark.parametrize("ids", [[], [0], [7] * 9, list(np.random.default_rng(1).integers(0, 70_000, 3000)), list(range(40)) * 5])
def test_wavelet_matrix(ids):
    ids = np.array(ids, np.uint32)
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(ids).to_bytes())
    assert (matrix.decode() == ids).all()
    for at in range(0, len(ids), 7):
        token, places = int(ids[at]), np.flatnonzero(ids == ids[at])
        assert matrix.access(at) == token
        assert matrix.count(token, 1, at) == (ids[1:at] == token).sum()
        assert [matrix.locate(token, n) for n in range(len(places))] == places.tolist()
    assert matrix.count(1 << 20) == 0


def test_token_shards(spark, odd_docs, no_docs, tokenizer, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    wavelet.write_token_shards(odd_docs, path, 2, f"{tmp_path}/a", shard_tokens=100)
    got = wavelet.read_token_shards(spark.read.parquet(f"{tmp_path}/a")).orderBy("doc_id").collect()
    docs = odd_docs.orderBy("doc_id").collect()
    encoded = tokens.encoder(tokens.read_definition(path)).encode([d.text or "" for d in docs])
    start = 0
    for row, doc, ids in zip(got, docs, encoded, strict=True):
        ids += (2).to_bytes(4, "little")
        assert tuple(row) == (doc.doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    wavelet.write_token_shards(no_docs, path, 2, f"{tmp_path}/b")
    assert wavelet.read_token_shards(spark.read.schema(wavelet.SHARD_SCHEMA).parquet(f"{tmp_path}/b")).count() == 0


def test_best_cuts_are_the_cheapest():
    pick = random.Random(2)
    for _ in range(60):
        places = [0, *sorted(pick.sample(range(1, 40), 9)), 40]
        costs = [0, *(pick.choice([0, 1, 6]) for _ in places[1:])]
        cost, found = dict(zip(places, costs)), {0: 0}
        for p in places[1:]:
            found[p] = min((found[q] + 16 - (p - q) + cost[p] for q in places if q < p <= q + 16 and q in found), default=None)
            if found[p] is None:
                del found[p]
        if 40 in found and all(b - a <= 16 for a, b in zip(places, places[1:])):
            cuts = packing.best_cuts(places, costs, 16)
            assert sum(16 - (b - a) + cost[b] for a, b in zip(cuts, cuts[1:])) == found[40]


def test_packing_holds_every_id_once(odd_docs, no_docs, tokenizer):
    path = tokenizer("byte_bpe_50k.json")
    pieces = packing.pack_documents(odd_docs.coalesce(1), path, end_id=0, capacity=64).collect()
    codes = tokens.encoder(tokens.read_definition(path))
    for doc in odd_docs.collect():
        ids = next(codes.encode([doc.text or ""])) + bytes(4)
        own = sorted((p for p in pieces if p.doc_id == doc.doc_id), key=lambda p: p.start)
        at = 0
        for p in own:
            assert p.start == at and p.doc_tokens == len(ids) // 4
            assert p.ids_crc32 == zlib.crc32(ids[at * 4:(at + p.length) * 4])
            at += p.length
        assert at == len(ids) // 4
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 64 and sum(sequences.values()) > 0.85 * 64 * len(sequences)
    assert packing.pack_documents(no_docs, path).count() == 0


def test_counts_and_pieces_of_odd_rows(odd_docs, no_docs, tokenizer):
    rows = {r.doc_id: r for r in counting.count_tokens(odd_docs, tokenizer("byte_bpe_50k.json")).collect()}
    assert (rows[0].n_bytes, rows[0].n_tokens, rows[1].n_tokens, rows[3].n_tokens) == (0, 0, 0, 1)
    assert rows[9].over_limit and not rows[4].over_limit
    assert all(r.decodes_back for r in transducer.piece_digests(odd_docs, tokenizer("piece_bpe_32k.model")).collect())
    assert counting.count_tokens(no_docs, tokenizer("byte_bpe_50k.json")).count() == 0
    assert transducer.encode_pieces(no_docs, tokenizer("piece_bpe_32k.model")).count() == 0


def test_new_chunks_are_computed_once_for_many_texts(tokenizer):
    texts = [f"word{i % 7} Naïve, {'same ' * 50}end" for i in range(200)]
    found = []
    for chars in (1, 1 << 22):
        encoder, looked_up = tokens.Encoder(tokens.read_definition(tokenizer("word_bpe_49k.json"))), []
        take = encoder._cache.take
        encoder._cache.take = lambda chunks: looked_up.extend(chunks) or take(chunks)
        found.append((list(encoder.encode(texts, chars)), len(looked_up)))
    assert found[0][0] == found[1][0] and found[1][1] < found[0][1] / 50
