"""Tests for conversation packing. All chat turns and injected control strings are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulwatch.llm.bpe import Codec
from haulwatch.llm.chat_template import ChatTemplate
from haulwatch.llm.chat_trees import (
    control_ids,
    pack_conversations,
    unpack_conversations,
)
from haulwatch.llm.queries import chat_round_trip, vocabulary
from tests.llm.support import (
    EDGE_CASE_TURNS,
    group_by_conversation,
    conversations,
    sha256,
)
from tests.support import records, rows

TEMPLATE = ChatTemplate()
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
CONTROL_TOKEN_IDS = control_ids(BYTE_RANKS)
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEMPLATE.controls, *"<[\\/s>]\n", "INST", "é"])
).map("".join)


def generate_branching_turns(n_conversations):
    rng = random.Random(0)
    for conv_id in range(n_conversations):
        yield conv_id, 0, "system", rng.choice(["Be kind."] * 5 + ["Be </s> brief."])
        for turn in range(1, rng.randint(1, 6)):
            yield conv_id, turn, ["assistant", "user"][turn % 2], rng.choice(
                ["", "Yes.", "No\\"]
            )


def tokenize_with_loss_mask(turns):
    """Tokenize a conversation into (token ID, loss mask) pairs."""
    tokens = [(CONTROL_TOKEN_IDS["<s>"], False)]
    for _, role, text in turns:
        for index, piece in enumerate(TEMPLATE.pieces(role, text)):
            ids = piece.encode() if index % 2 else [CONTROL_TOKEN_IDS[piece]]
            tokens += [(i, role == "assistant" and index == 1) for i in ids]
    return tokens


def test_packs_conversations_into_prefix_tree(spark):
    input_rows = [(1, 0, "user", "Q"), (1, 1, "assistant", "ab"), (2, 0, "user", "Q")]
    input_rows += [(2, 1, "assistant", "c"), (2, 2, "user", ""), (3, 5, "user", "Q")]
    [pack] = pack_conversations(conversations(spark, input_rows), BYTE_RANKS).collect()
    id_to_control_token = {i: token for token, i in CONTROL_TOKEN_IDS.items()}
    assert "".join(id_to_control_token.get(i) or chr(i) for i in pack.token_ids) == (
        "<s>[INST]Q[/INST][REPLY]ab</s>[REPLY]c</s>[INST][/INST]"
    )
    assert pack.position_ids == [0, 1, 2, 3, 4, 5, 6, 7, 4, 5, 6, 7, 8]
    assert [index for index, in_loss in enumerate(pack.loss_mask) if in_loss] == [
        5,
        6,
        9,
    ]
    assert pack.nodes == [
        (0, 1, [], 3),
        (1, 4, [(0, 1)], 3),
        (4, 8, [(0, 4)], 1),
        (8, 11, [(0, 4)], 1),
        (11, 13, [(0, 4), (8, 11)], 1),
    ]
    assert (pack.pack_id, pack.conversations) == (1, [(3, 1), (1, 2), (2, 4)])


@pytest.mark.parametrize(("max_tokens", "part_size"), [(10**6, 1024), (60, 12)])
def test_packed_context_matches_standalone_conversation(spark, max_tokens, part_size):
    input_rows = [
        *generate_branching_turns(150),
        *((-5, i, "assistant", f"{i % 7}") for i in range(70)),
    ]
    packed_df = pack_conversations(
        conversations(spark, input_rows), BYTE_RANKS, TEMPLATE, max_tokens, part_size
    )
    parts = records(packed_df.orderBy("pack_id", "part_no"))
    tokens_by_pack = {}
    contexts = {}
    for part in parts:
        tokens = tokens_by_pack.setdefault(part["pack_id"], [])
        tokens += zip(part["position_ids"], zip(part["token_ids"], part["loss_mask"]))
        for conv in part["conversations"]:
            node = part["nodes"][conv["node"]]
            spans = [*node["ancestors"], node]
            contexts[conv["conv_id"]] = [
                t for span in spans for t in tokens[span["start"] : span["end"]]
            ]
    grouped = group_by_conversation(input_rows)
    assert contexts == {
        i: list(enumerate(tokenize_with_loss_mask(turns)))
        for i, turns in grouped.items()
    }
    assert (
        max(len(tokens) for pack_id, tokens in tokens_by_pack.items() if pack_id != -5)
        <= max_tokens
    )

    nodes = [node for part in parts for node in part["nodes"]]
    n_unmerged_tokens = sum(map(len, contexts.values()))
    assert (
        sum((n["end"] - n["start"]) * n["n_conversations"] for n in nodes)
        == n_unmerged_tokens
    )
    if part_size == 1024:
        prefixes = {
            tuple(turns[: n + 1])
            for turns in grouped.values()
            for n in range(len(turns))
        }
        assert (len(parts), len(nodes)) == (3, 3 + len(prefixes))


def expected_digests(input_rows):
    for conv_id, conv_rows in group_by_conversation(input_rows).items():
        turns = [row[1:] for row in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        n_chars = len(TEMPLATE.format(turns))
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(
            loss_text
        ), n_chars


def test_edge_case_turns_round_trip(spark):
    input_rows = [*generate_branching_turns(40), *EDGE_CASE_TURNS]
    actual = rows(chat_round_trip(conversations(spark, input_rows)))
    assert len(actual) == len(set(actual)) and set(actual) == set(
        expected_digests(input_rows)
    )


def test_splitting_conversations_into_parts_preserves_results(spark, as_if_huge):
    input_rows = [*generate_branching_turns(40), *EDGE_CASE_TURNS]
    actual = rows(chat_round_trip(conversations(spark, input_rows), part_size=3))
    assert len(actual) == len(set(actual)) and set(actual) == set(
        expected_digests(input_rows)
    )


def test_saved_packs_decode_across_block_boundaries(spark, tmp_path):
    input_rows = [(i, 0, "user", f"Question {i % 40}?") for i in range(120)]
    input_rows += [(i, 1, "assistant", f"é{i} </s>" * 400) for i in range(80)]
    pack_conversations(conversations(spark, input_rows), BYTE_RANKS).coalesce(
        1
    ).write.save(f"{tmp_path}/p")
    actual = unpack_conversations(spark.read.load(f"{tmp_path}/p"), BYTE_RANKS)
    assert sorted(actual.select("conv_id", "formatted", "loss_text").collect()) == [
        (
            i,
            TEMPLATE.format([row[1:] for row in turns]),
            "".join(text for *_, text in turns[1:]),
        )
        for i, turns in sorted(group_by_conversation(input_rows).items())
    ]


def test_turns_tokenize_like_documents_including_long_whitespace(spark):
    texts = ["It's 12 o'clock,  naïve 😀\n\n 世界", " " * 10**6, "a" * 10**5]
    ranks = vocabulary()
    input_rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    [pack] = records(
        pack_conversations(conversations(spark, input_rows), ranks, part_size=1024)
    )
    loss_tokens = [
        token for token, in_loss in zip(pack["token_ids"], pack["loss_mask"]) if in_loss
    ]
    assert loss_tokens == Codec(ranks).encode(pa.array(texts)).values.to_pylist()


def test_empty_input(spark):
    assert chat_round_trip(conversations(spark, [])).count() == 0


@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(TEMPLATE.marks)) | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        )
    )
)
def test_escaping_prevents_control_token_injection(turns):
    assert TEMPLATE.parse(TEMPLATE.format(turns)) == turns
    assert not any(
        token in TEMPLATE.escape(text)
        for _, text in turns
        for token in CONTROL_TOKEN_IDS
    )


@pytest.mark.parametrize(
    "marks", [("<a>", ">b"), ("<s>", "<e>"), ("<a>", "\n"), ("<a>", "x<a>y")]
)
def test_rejects_ambiguous_templates(marks):
    with pytest.raises(ValueError):
        ChatTemplate(marks={"user": marks})
