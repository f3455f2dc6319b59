import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from quotelake.llm import alignment
from quotelake.llm.tokens import byte_letters, read_definition

PARTS = ["a", "The", " the", "ing", " ", "  ", "\n", "\t", " \n", "\x85", "\xa0", "'s", ".", "é", "ß", "漢字", " 執", "😀", "1234", "▁", "\x01",
         "<|endoftext|>", "<s>", " understanding", "internationalization", "x" * 30, "\r\n"]


@pytest.fixture(scope="module")
def files(tokenizer):
    return tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")


def by_hand(texts, files):
    """Groups and links of whole texts, from the libraries and a comparison of all ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    letters = {c: b for b, c in enumerate(byte_letters())}
    groups, links = [], []
    for text in texts:
        whole = (" " + text).encode()
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text))]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            groups.append([])
            links.append([])
            continue
        ends_a, ends_b = (np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b))
        own, i, k = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            j, l = ends_a.index(end) + 1, ends_b.index(end) + 1
            own.append(([t for t, _ in a[i:j]], [t for t, _ in b[k:l]]))
            i, k = j, l
        groups.append(own)
        links.append([(x[-1], y[-1]) for x, y in own])
    return groups, links


def listed(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def test_alignment_equals_all_ends_compared(spark, files):
    pick = random.Random(6)
    texts = ["", " ", "  ", " a"] + ["".join(pick.choices(PARTS, k=pick.randint(1, 12))) for _ in range(1500)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, texts[9]), (-2, texts[9])], "doc_id bigint, text string")
    rows = docs.repartition(5).collect()
    groups, links = by_hand([r.text or "" for r in rows], files)
    counts = Counter(link for own in links for link in own)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    want = []
    for row, own, found in zip(rows, groups, links):
        text = listed(own)
        want.append((row.doc_id, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(found),
                     sum(counts[x] == best[x[1]] for x in found), sum(counts[x] for x in found),
                     hashlib.sha256(text.encode()).hexdigest() if text else ""))
    got = alignment.alignment_figures(docs.repartition(3), *files).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    texts = {r.doc_id: r.groups for r in alignment.aligned_groups(docs, *files).collect()}
    assert texts == {r.doc_id: listed(g) for r, g in zip(rows, groups)}


def test_words_are_forgotten_when_their_memory_is_full(files, monkeypatch):
    """Made-up words, new ones in every text."""
    texts = [" ".join(f"w{'abcdefghij'[i % 10]}{i * 500 + j}" for j in range(500)) for i in range(20)]
    with open(files[1], "rb") as f:
        definition, model = read_definition(files[0]), f.read()
    want = [[w.groups for w in alignment.Aligner(definition, model).align([t])[1]] for t in texts[-2:]]
    monkeypatch.setattr(alignment, "WORD_CACHE_BYTES", 1 << 17)
    monkeypatch.setattr(alignment, "ENCODER_CACHE_BYTES", 1 << 16)
    small = alignment.Aligner(definition, model)
    got = [[w.groups for w in small.align([t])[1]] for t in texts]
    assert got[-2:] == want
    assert len(small._cache.values) < 2000 and len(small._first._cache.values) < 2000


def test_groups_of_any_ends():
    pick = random.Random(1)
    for _ in range(300):
        a, b = ([*sorted(pick.sample(range(1, 60), pick.randint(0, 40))), 60] for _ in "ab")
        want = [(a.index(e) + 1, b.index(e) + 1) for e in a if e in b]
        assert alignment.common_groups(a, b) == want


def test_odd_rows_and_no_rows(odd_docs, no_docs, files):
    rows = alignment.alignment_figures(odd_docs, *files).collect()
    assert len(rows) == odd_docs.count()
    assert {tuple(r)[1:] for r in rows if r.doc_id < 2} == {(0, 0, 0, 0, 0, 0, "")}
    assert alignment.alignment_figures(no_docs, *files).count() == 0
    assert read_definition(files[0])
