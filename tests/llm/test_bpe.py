import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from haulwatch.llm import bpe, queries
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, extra_columns_preserved
from tests.support import make_df, records, rows


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return queries.vocabulary()


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.Codec(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoder(ranks)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text(st.characters(exclude_categories=["Cs"])) | st.text("ae '\n\x1c\x85slt1!é")
)
def test_encoding_matches_tiktoken(codec, expected_ids, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [expected_ids(text)]
    assert codec.decode(ids).to_pylist() == [text.encode()]


def test_pretokenization_matches_tiktoken_for_all_assigned_code_points():
    # With these ranks, a prefix merges with the next byte if and only if both are in the same pre-token.
    single_bytes = [bytes([byte]) for byte in range(256)]
    pairs = [
        prefix + suffix for prefix in (b"a", b"1", b"!") for suffix in single_bytes
    ]
    ranks = {token: rank for rank, token in enumerate(single_bytes + pairs)}
    assigned_chars = regex.sub(
        r"[\p{Cn}\p{Co}\p{Cs}]", "", "".join(map(chr, range(0x110000)))
    )
    codec = bpe.Codec(ranks)
    expected_ids = make_tiktoken_encoder(ranks)
    for start in range(0, len(assigned_chars), 1000):
        text = "".join(
            f"a{char}1{char}!{char}" for char in assigned_chars[start : start + 1000]
        )
        assert codec.encode(
            pa.array([text])
        ).values.to_numpy().tolist() == expected_ids(text)


def test_merges_match_tiktoken_for_arbitrary_ranks():
    rng = random.Random(0)
    for _ in range(60):
        tokens = sorted(
            {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)}
        )
        rng.shuffle(tokens)
        ranks = {
            token: i
            for i, token in enumerate([bytes([b]) for b in range(256)] + tokens)
        }
        texts = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(40)]
        actual = bpe.Codec(ranks).encode(pa.array(texts)).to_pylist()
        assert actual == list(map(make_tiktoken_encoder(ranks), texts))


def test_edge_case_documents_round_trip(spark, ranks, expected_ids):
    actual = records(
        bpe.decode(bpe.encode(documents(spark, EDGE_CASE_DOCUMENTS), ranks), ranks)
    )
    assert len(actual) == len(EDGE_CASE_DOCUMENTS) and extra_columns_preserved(actual)
    for row in actual:
        assert row["token_ids"] == expected_ids(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert bpe.round_trip(documents(spark, []), ranks).count() == 0


def test_lists_with_unknown_ids_decode_to_null(spark, ranks):
    input_rows = [
        (0, None),
        (1, [None]),
        (2, [-1]),
        (3, [10**6]),
        (4, []),
        (5, [ranks[b"a"]]),
    ]
    decoded_df = bpe.decode(
        make_df(spark, input_rows, "n int, token_ids array<int>"), ranks
    )
    assert [row[1] for row in rows(decoded_df.select("n", "decoded"))] == [None] * 4 + [
        b"",
        b"a",
    ]


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents(spark, []), {b"a": 0})


def test_sample_corpus_digests_match_tiktoken(spark, data_dir, expected_ids):
    def compute_digests(doc):
        ids = expected_ids(doc["text"])
        hash_inputs = ",".join(map(str, ids)), doc["text"]
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(x.encode()).hexdigest() for x in hash_inputs),
        )

    docs = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pylist()
    assert rows(queries.bpe_round_trip(spark, data_dir / "sf0.001")) == sorted(
        map(compute_digests, docs)
    )
