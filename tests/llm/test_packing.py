import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from curato.llm import packing


def packed(docs, **options):
    return packing.pack_documents(docs, **options).collect()


def texts():
    rng = random.Random(3)
    letters = ["a", "É", "é", "ß", "Σ", "中", "ก", "1", "23", "'s", "!?", "-", "\x1c", " ", "\u0085", "\n", " ", "\t", "́", "😀"]
    found = [None, "", " ", "Hello, it's me!", "word " * 9000, "x" * 5000, "́ a"]
    return found + ["".join(rng.choices(letters, k=rng.randrange(400))) for _ in range(80)]


def test_pieces_join_to_the_tokens_of_the_whole_text(documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {}
    for r in packed(documents(texts()), max_tokens=256):
        found.setdefault(r["doc_id"], []).append(r)
    for i, text in enumerate(texts()):
        rows = sorted(found[i], key=lambda r: r["start"])
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(r["ids"] for r in rows), dtype="<u4").tolist() == want
        assert {r["doc_tokens"] for r in rows} == {len(want)}
        assert [r["start"] for r in rows] == np.cumsum([0] + [r["length"] for r in rows[:-1]]).tolist()


def test_lengths_are_powers_of_two_and_sequences_differ(documents):
    rows = packed(documents(texts()), max_tokens=256)
    assert all(r["length"] in [1 << bit for bit in range(9)] and len(r["ids"]) == 4 * r["length"] for r in rows)
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert packing.binary_lengths(13, 4) == [4, 4, 4, 1] and packing.binary_lengths(7, 8) == [4, 2, 1]


def test_odd_ids_and_no_rows(documents):
    rows = packed(documents([(None, "a b"), (None, "c"), (5, "a"), (5, "a")]))
    assert sorted(r["doc_tokens"] for r in rows if r["start"] == 0) == [2, 2, 2, 3]
    assert packed(documents([]).limit(0)) == []
    with pytest.raises(ValueError):
        packing.pack_documents(documents(["a"]), max_tokens=1000)


def test_many_words_and_small_batches(documents, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 3)
    monkeypatch.setattr(packing, "BATCH_BYTES", 16)
    assert sorted(r["doc_tokens"] for r in packed(documents(["one two three four five", "six one", ""])) if r["start"] == 0) == [1, 3, 6]
