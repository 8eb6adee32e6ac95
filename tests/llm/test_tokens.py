"""Token counts and packing against the tokenizer library and a piece-by-piece packing."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripyard.llm.packing import Encoder, pack_documents, packed_sequences, plan_packing
from tripyard.llm.pretokens import DEFAULT_TOKENIZER, read_tokenizer
from tripyard.llm.token_counts import token_report

ODD = [None, "", " ", "\n\n", "<|endoftext|> a<|startoftext|>b", "<|ENDOFTEXT|>", "It's we'll ''s !'s 12ab İstanbul ΣΑΣ ǅ é ́x 日本語 ½ ² \x1c a\x85b 😀👍🏽", "ſ K Å ٣٤ ४ ​‍ a­b", "a" * 5000, "a\0b \0 c", "word " * 9000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


def texts_of(df):
    return {r["doc_id"]: r["text"] or "" for r in df.collect()}


def test_counts(docs, odd_documents, tokenizer):
    for df in (docs(ODD), odd_documents, docs(ODD).limit(0)):
        want = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in texts_of(df).items()}
        got = {r["doc_id"]: r for r in token_report(df).collect()}
        assert {i: r["n_tokens"] for i, r in got.items()} == want
        assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in got.values())


def test_packing(docs, odd_documents, tokenizer):
    for df in (docs(ODD), odd_documents):
        rows = pack_documents(df).collect()
        pieces = {(r["doc_id"], r["piece"]): r for r in rows}
        assert len(pieces) == len(rows)
        lengths = []
        for i, text in texts_of(df).items():
            ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
            for n, at in enumerate(range(0, len(ids), 2048)):
                part, r = ids[at : at + 2048], pieces.pop((i, n))
                assert (r["start"], r["length"], r["ids_crc32"]) == (at, len(part), zlib.crc32(part.tobytes()))
                lengths.append(len(part))
        assert not pieces
        sequences = {}
        for r in rows:
            sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        rooms = []
        for parts in sequences.values():
            end = 0
            for offset, length in sorted(parts):
                assert offset == end
                end += length
            assert end <= 2048
            rooms.append(2048 - end)
        assert sorted(rooms) == best_fit(lengths, 2048)
    assert pack_documents(docs(["a"]).limit(0)).count() == 0


def best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


def test_plan_equals_piece_by_piece():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.choice([10, 17, 64])
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(1, 80)))
        used = Counter()
        for length, first, sequence, each, _ in plan_packing(counts, capacity).tolist():
            later = [p[1] for p in plan_packing(counts, capacity).tolist() if p[0] == length and p[1] > first]
            for n in range(min(later, default=counts[length]) - first):
                used[sequence + n // each] += length
        assert sorted(capacity - n for n in used.values()) == best_fit(counts.elements(), capacity)


def test_sequences_hold_their_documents(docs, tokenizer):
    rows = packed_sequences(docs(["one two", None, "three"])).collect()
    assert len(rows) == 1 and sorted(rows[0]["doc_ids"]) == [1, 2, 3]
    assert tokenizer.decode([i for i in np.frombuffer(rows[0]["ids"], "<u4") if i]).replace("</w>", "").split() in (["one", "two", "three"], ["three", "one", "two"])


def test_ids_after_words_were_forgotten(spark, tokenizer, sf_small):
    """An encoder with room for few words gives the library's ids, for words it has dropped and met again too."""
    encoder = Encoder(read_tokenizer())
    encoder.words.limit = 700
    texts = [r["text"] or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").orderBy("doc_id").collect()]
    texts = [t or "" for t in ODD] + texts[:60] + ["b" * 70 + " " + "é" * 33, "a" * 64 + "!"] + texts[:30]
    for at in range(0, len(texts), 7):
        some = texts[at : at + 7]
        ids, offsets = encoder(pa.array(some))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in some]
    assert encoder(pa.array([None, ""], pa.string()))[1].tolist() == [0, 0, 0]
