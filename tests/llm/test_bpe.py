import random
from hashlib import sha256

import pyarrow as pa
import pytest
from brute_force import apply_bpe_merges
from corpus_builder import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_stored_texts,
    with_conflicting_columns,
)
from hypothesis import given, settings
from hypothesis import strategies as st

from tillflow.llm import bpe, jobs
from tillflow.llm.backtracking import BacktrackingEncoder
from tillflow.llm.word_cache import WordCache, packed


@pytest.fixture(scope="module")
def codec(tokenizer_file) -> bpe.BpeCodec:
    return bpe.BpeCodec(tokenizer_file.read_text())


def assert_matches_tokenizer(codec, tokenizer, text: str) -> None:
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    encoded = codec.encode(pa.array([text.encode()]))
    assert encoded.to_pylist() == [packed(ids)]
    assert codec.decode(encoded).to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_brute_force_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(vocab), rng.choice(vocab)
        if "".join(pair) not in vocab and len("".join(pair)) <= 6:
            vocab.append("".join(pair))
            merges.append(pair)
    encoder = BacktrackingEncoder(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    for _ in range(200):
        word = rng.choices("aab", k=rng.randint(0, 24))
        assert [
            vocab[token_id] for token_id in encoder.encode("".join(word))
        ] == apply_bpe_merges(word, merges)


@settings(deadline=None, max_examples=300)
@given(st.text())
def test_codec_matches_reference_tokenizer_on_arbitrary_text(codec, tokenizer, text):
    assert_matches_tokenizer(codec, tokenizer, text)


def test_codec_handles_full_vocabulary_and_very_long_words(codec, tokenizer):
    words = sorted(token.removesuffix("</w>") for token in tokenizer.get_vocab())
    for text in (
        " ".join(words),
        "".join(filter(str.isalpha, words)),
        "a" * 100_001,
        "!" * 5000,
    ):
        assert_matches_tokenizer(codec, tokenizer, text)


def test_decode_skips_unknown_token_ids(codec, tokenizer):
    assert codec.decode(pa.array([packed([320, 2**31, 320])])).to_pylist() == [
        tokenizer.decode([320, 2**31, 320])
    ]


def test_rejects_whitespace_preserving_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="white space"):
        bpe.BpeCodec(tokenizer_file.with_name("byte_bpe_50k.json").read_text())


def test_full_word_cache_stays_correct_and_retains_earliest_entries():
    cache_misses = []
    cache = WordCache(
        lambda words: [
            cache_misses.append(word) or packed([int(word)]) for word in words
        ],
        capacity=8,
    )
    for numbers in ([1], range(50), range(50)):
        assert cache.encode([" ".join(map(str, numbers)).encode()]) == [packed(numbers)]
    assert cache_misses.count("1") == 1 and len(cache_misses) > 90


def test_round_trip_preserves_other_columns_for_edge_case_long_and_duplicate_rows(
    spark, tokenizer
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 200_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "token_ids", "decoded"
    ).coalesce(1)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    encoded_df = bpe.encode(docs)
    assert [row.token_ids for row in encoded_df.collect()] == list(
        map(packed, expected_ids)
    )
    decoded = [
        (row.doc_id, row["odd.name"], row.decoded)
        for row in bpe.decode(encoded_df).collect()
    ]
    assert decoded == [
        (doc_id, "extra", tokenizer.decode(ids, False))
        for (doc_id, _), ids in zip(rows, expected_ids)
    ]
    assert bpe.encode_and_decode(documents(spark, {})).count() == 0


def test_sample_digests_match_reference_tokenizer(spark, sample_dir, tokenizer):
    expected = []
    for doc_id, text in sorted(read_stored_texts(sample_dir).items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(data).hexdigest()
            for data in (packed(ids), tokenizer.decode(ids, False).encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert (
        sorted(map(tuple, jobs.bpe_round_trip(spark, sample_dir).collect())) == expected
    )
