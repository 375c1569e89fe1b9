"""Packed sequences read back as the tokenizer's own output."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from linetally.llm import packing
from linetally.llm.packing import WordTokenizer, best_fit, default_tokenizer, pack_texts, packed_sequences, word_tokenizer
from linetally.llm.tokens import read_vocabulary
from tests.llm.texts import SCHEMA, documents

# Made-up pieces that the tokenizer treats in special ways.
PIECES = ["don't", "'S", "'", "É", "́", "≠", "İ", "Σ", "ß", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "x|>", "—", " ", "\x85", "\x1c", "\0", "9", "a", "B", ".", "\n", "  "]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(default_tokenizer())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=3)), max_size=12).map("".join), max_size=4))
def test_tokens_equal_those_of_whole_texts(plain, texts):
    encoder = word_tokenizer(read_vocabulary(default_tokenizer()), 1)
    found = [tokens[a:b].tolist() for _, bounds, tokens in encoder.encode(pa.array(texts, pa.string())) for a, b in zip(bounds, bounds[1:])]
    assert found == [[*plain.encode(t, add_special_tokens=False).ids, 1] for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abefhinrstßéÿαςωайџ", min_size=1), max_size=20))
def test_words_of_small_letters_get_the_same_tokens(plain, words):
    encoder = word_tokenizer(read_vocabulary(default_tokenizer()), 1)
    [(_, _, tokens)] = encoder.encode(pa.array([" ".join(words)]))
    assert tokens.tolist() == [*plain.encode(" ".join(words), add_special_tokens=False).ids, 1]


class Asked:
    """A tokenizer that notes which words it is asked for."""

    def __init__(self, tokenizer):
        self.tokenizer, self.words = tokenizer, []

    def encode_batch_fast(self, words, **options):
        self.words += words
        return self.tokenizer.encode_batch_fast(words, **options)


def test_only_words_that_may_change_are_normalised(plain):
    encoder = WordTokenizer(read_vocabulary(default_tokenizer()), 1)
    encoder._tokenizer = asked = Asked(plain)
    # Made-up texts; "<|x|>" only looks like a control token.
    texts = ["The bear, der Bär, медведь. Don't", "a <|x|> The"]
    found = [tokens[a:b].tolist() for _, bounds, tokens in encoder.encode(pa.array(texts)) for a, b in zip(bounds, bounds[1:])]
    assert found == [[*plain.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert sorted(asked.words) == sorted([",", "медведь.", "don't", "<|x|>", "The"])


def test_tokenizers_that_change_small_letters():
    letters = {c: i for i, c in enumerate(["?", *"abcdefghijklmnopqrstuvwxyz"], 2)}
    tokenizer = Tokenizer(models.WordPiece(letters | {f"##{c}": i + 30 for c, i in letters.items()}, unk_token="?"))
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.BertNormalizer(), pre_tokenizers.BertPreTokenizer()
    text = "Un été à la mer"
    [(_, _, tokens)] = WordTokenizer(tokenizer.to_str().encode(), 1).encode(pa.array([text]))
    assert tokens.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert letters["?"] not in tokens


@given(st.lists(st.integers(1, 50), max_size=60))
def test_best_fit_fills_bins_without_gaps(sizes):
    bins, offsets, fill = best_fit(np.array(sizes, np.int64), 50)
    for b, total in enumerate(fill):
        inside = sorted((offsets[i], sizes[i]) for i in range(len(sizes)) if bins[i] == b)
        assert [o for o, _ in inside] == [sum(s for _, s in inside[:k]) for k in range(len(inside))]
        assert sum(s for _, s in inside) == total <= 50
    assert sum(np.sort(fill)[:2]) > 50 or len(fill) < 2


@pytest.mark.parametrize("merged_bins", [3, 50_000])
def test_sequences_hold_all_texts(spark, plain, monkeypatch, merged_bins):
    monkeypatch.setattr(packing, "MERGED_BINS", merged_bins)
    docs = documents(spark).repartition(12)
    packed = pack_texts(docs, capacity=256, spare=2, keep_tokens=True).cache()
    sequences = {r.sequence_id: r.tokens for r in packed_sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 256
    expected = sorted([*plain.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect())
    assert len(sequences) <= 1.05 * sum(map(len, expected)) / 256 + 2
    texts = defaultdict(dict)
    rows = packed.collect()
    for r in rows:
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == r.tokens
        texts[r.doc_id].setdefault(r.piece, []).append(r.tokens)
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows) == sum(map(len, expected))
    single = {k: sum((p[i][0] for i in range(len(p))), []) for k, p in texts.items() if k is not None and len(p[0]) == 1}
    assert len(single) > 15
    for r in docs.collect():
        if r.doc_id in single:
            assert single[r.doc_id] == [*plain.encode(r.text or "", add_special_tokens=False).ids, 1]
    packed.unpersist()


def test_no_texts(spark):
    assert pack_texts(spark.createDataFrame([], SCHEMA)).count() == 0
