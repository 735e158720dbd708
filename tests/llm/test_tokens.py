"""Byte-level BPE against a public encoder with the same ranks."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from roadside.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def pairs(ranks):
    return byte_pairs.BytePairs(ranks)


@pytest.fixture(scope="module")
def public(pairs):
    ids = {token: rank for rank, token in pairs.tokens.items()}
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={})


def test_same_ids_for_mixed_texts(pairs, public):
    rng = random.Random(5)
    # Made-up fragments: white space of all kinds, control characters, scripts.
    parts = ["the ", "ing", "a", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "'s", "’s", "1", "٣", "é", "漢字", "😀", "न", "ि", "_", "ABC", "\x00"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
        assert pairs.encode(text).tolist() == public.encode_ordinary(text), repr(text)


def test_same_ids_for_long_pieces(pairs, public):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdeit", k=rng.randint(1, 3000))) for _ in range(50)]
    for text in [*texts, " " * 50_000, "a" * 50_000, "ab" * 20_000, "=" * 30_000]:
        assert pairs.encode(text).tolist() == public.encode_ordinary(text)


def test_columns_round_trip(spark, ranks, public):
    texts = [None, "", "Grüße an alle!", "x" * 200_000, "the same", "the same", "a\u0000b"]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, ids int")
    encoded = rows.select("text", byte_pairs.encode(ranks, F.col("text")).alias("tokens"))
    for row in encoded.withColumn("back", byte_pairs.decode(ranks, F.col("tokens"))).collect():
        assert row["tokens"] == public.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")
    assert encoded.limit(0).withColumn("back", byte_pairs.decode(ranks, F.col("tokens"))).count() == 0
    assert spark.range(1).select(byte_pairs.decode(ranks, F.lit(None).cast("array<int>"))).first()[0] is None


def test_a_vocabulary_without_all_bytes_is_refused():
    with pytest.raises(ValueError):
        byte_pairs.BytePairs(b"YQ== 0\n")
