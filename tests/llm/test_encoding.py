"""Encoders against the tokenizers library, and exact round trips."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from trialscope.llm import bpe, token_files
from trialscope.llm.token_files import Grammar


def words(seed, n):
    """Made-up words over many scripts."""
    chance = random.Random(seed)
    ranges = [(32, 127), (32, 127), (128, 0x600), (0x1E00, 0x3100)]
    return ["".join(chr(chance.randrange(*chance.choice(ranges))) for _ in range(chance.randrange(1, 12))) for _ in range(n)]


@pytest.mark.parametrize("encoder", [bpe.codec, token_files.encoder])
def test_same_ids_as_the_library(encoder, definition, tokenizer):
    texts = [None, "", "It's <|endoftext|> over", *words(1, 3000), " ".join(words(2, 500))]
    found = [ids.tolist() for ids in encoder(definition).encode(pa.array(texts))]
    assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_round_trip_digests(odd_docs, no_docs, definition, tokenizer):
    found = bpe.round_trip(odd_docs, definition).collect()
    expected = []
    for row in odd_docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((row.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert bpe.round_trip(no_docs, definition).count() == 0
    assert bpe.encoded(odd_docs, definition).count() == len(found)


def test_words_are_forgotten_when_there_are_many(definition):
    codec = bpe.BpeCodec(definition, remembered=10, at_once=40)
    texts = pa.array(words(3, 50))
    assert [i.tolist() for i in codec.encode(texts)] == [i.tolist() for i in codec.encode(texts)]


@pytest.mark.parametrize("ids", [[], [5], [7] * 1001, [1, 2, 3] * 400, list(np.random.default_rng(1).integers(0, 30, 5000))])
def test_grammar_gives_back_any_range(ids):
    ids = np.array(ids, np.int32)
    grammar = Grammar.of(ids, frequent=8)
    assert grammar.ids().tolist() == ids.tolist()
    for start in range(0, len(ids), 97):
        assert grammar.ids(start, start + 50).tolist() == ids[start:start + 50].tolist()
    if len(ids) > 1000:
        assert len(grammar.symbols) < len(ids)


def test_no_frequent_pair_is_left():
    chance = np.random.default_rng(2)
    passage = chance.integers(0, 40_000, 400)
    ids = np.concatenate([np.append(chance.integers(0, 40_000, 50), passage) for _ in range(1000)]).astype(np.int32)
    grammar = Grammar.of(ids)
    assert np.array_equal(grammar.ids(), ids) and len(grammar.symbols) < 60_000
    pairs = np.stack([grammar.symbols[:-1], grammar.symbols[1:]])
    assert np.unique(pairs, axis=1, return_counts=True)[1].max() < token_files.FREQUENT


def test_token_files(spark, odd_docs, no_docs, definition, tokenizer, scratch):
    path = f"{scratch}/token_files"
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    token_files.write_token_files(docs, definition, path)
    found = sorted(map(tuple, token_files.read_index(spark, path).collect()))
    expected, start = [], 0
    for row in sorted(docs.collect()):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected
    assert token_files.read_ids(spark, path, 6) == [tokenizer.encode(docs.where("doc_id = 6").first().text).ids + [2]]
    token_files.write_token_files(odd_docs, definition, f"{path}_all")
    assert token_files.read_index(spark, f"{path}_all").count() == odd_docs.count()
    token_files.write_token_files(no_docs, definition, f"{path}_none")
    assert token_files.read_index(spark, f"{path}_none").count() == 0
