"""Format and pack conversations for training, deduplicating shared prefixes.

Conversations with a common prefix are merged into a prefix tree of turns, whose tokens are laid
out depth-first as one *pack*. A token's position id counts only the tokens on its own path, and it
may attend only to its node's ancestor intervals and, causally, to its own node. One forward pass
over the pack therefore gives the model the same context as processing each conversation alone.

Conversations are sorted by their turn hashes, making those with long common prefixes adjacent, and
are grouped into *bundles* of bounded size. This avoids skew when most of the corpus shares a system
prompt. The text is shuffled only after bundles are assigned, and each bundle is then packed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulwatch.functions.columns import aliased_columns
from haulwatch.llm.bpe import SPLIT_PATTERN, Codec
from haulwatch.llm.chat_template import ChatTemplate
from haulwatch.llm.conversations import (
    split_conversations,
    records,
    with_cumulative_load,
)
from haulwatch.llm.ragged import split_by_size, to_list_array, lengths_to_offsets
from haulwatch.llm.tasks import BroadcastObject
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.sizing import shuffle_partitions
from haulwatch.sources.workspace import materialize

Turn = tuple[str, str]
Interval = tuple[int, int]

_INTERVALS_TYPE = "array<struct<start: long, end: long>>"
PACKS_SCHEMA = f"""pack_id long, part_no long, n_parts long,
    token_ids array<int>, position_ids array<long>, loss_mask array<boolean>,
    nodes array<struct<start: long, end: long, ancestors: {_INTERVALS_TYPE}, n_conversations: long>>,
    conversations array<struct<conv_id: long, node: int>>"""
UNPACKED_SCHEMA = """conv_id long, part_no long, n_parts long, formatted string,
    turns array<struct<role: string, text: string>>, loss_text string"""

# Enough turns to fill several packs, so that few packs are underfilled.
BUNDLE_SIZE = 256

_ROWS_PER_BATCH = 64
# Number of tokens decoded per batch.
_READ_BATCH_SIZE = 1 << 16
_ROLE_AND_TEXT = itemgetter("role", "text")


def pack_conversations(
    turns: DataFrame,
    ranks: dict[bytes, int],
    template: ChatTemplate = ChatTemplate(),
    max_tokens: int = 8192,
    part_size: int = BUNDLE_SIZE,
) -> DataFrame:
    """Format, tokenize and pack conversations. Each appears in full in exactly one pack.

    Text is encoded with the byte-level BPE vocabulary ``ranks``, and the template's control strings
    are assigned the subsequent ids. A pack's id is its minimum ``conv_id``. Each pack contains:

    - ``token_ids``, ``position_ids``, and a ``loss_mask`` over the text of the ``learned`` roles.
    - ``nodes``, in depth-first order: the BOS token, followed by turns. Each node has a token range
      ``[start, end)`` and the intervals of its ``ancestors``. Weighting its loss by
      ``n_conversations`` reproduces the loss of the unmerged conversations.
    - ``conversations``, each with its final ``node``. Duplicates end at the same node.

    A conversation exceeding ``max_tokens`` tokens or ``part_size`` turns gets its own pack. In the
    latter case the pack spans ``n_parts`` rows: token offsets continue across rows, while node
    indices restart in each row.

    See :mod:`.conversations` for the handling of nulls, ties, duplicate rows and extra columns.
    Empty text still gets its delimiters, and empty input produces no rows.
    """
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    packer = BroadcastObject(
        turns.sparkSession, ConversationPacker, ranks, template, max_tokens
    )
    schema = to_arrow_schema(StructType.fromDDL(PACKS_SCHEMA))

    def pack(batches):
        return _to_record_batches(packer.get().pack(records(batches)), schema)

    short_df, long_df = split_conversations(turns, part_size)
    packs = _bundle_conversations(short_df, part_size).mapInArrow(pack, PACKS_SCHEMA)
    if long_df is None:
        return packs
    turns_expr = (
        "transform(turns, t -> struct(conversation.conv_id, t.role, t.text)) AS turns"
    )
    repartitioned = long_df.repartition(
        shuffle_partitions(long_df), "conversation", "part_no"
    )
    parts = repartitioned.selectExpr(turns_expr, "part_no", "n_parts").mapInArrow(
        pack, PACKS_SCHEMA
    )
    return packs.unionByName(_apply_part_offsets(materialize(parts, "packed-parts")))


def unpack_conversations(
    packs: DataFrame, ranks: dict[bytes, int], template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last node may attend to.

    Returns one row per ``conv_id`` and ``part_no`` with the ``formatted`` text, its parsed
    ``turns``, and the unescaped ``loss_text`` selected by the loss mask. No shuffle is required.
    """
    reader = BroadcastObject(packs.sparkSession, PackReader, ranks, template)
    schema = to_arrow_schema(StructType.fromDDL(UNPACKED_SCHEMA))

    def unpack(batches):
        blocks = (
            batch[block]
            for batch in batches
            for block in split_by_size(
                batch["token_ids"].value_lengths().to_numpy(), _READ_BATCH_SIZE
            )
        )
        return _to_record_batches(
            chain.from_iterable(map(reader.get().read, blocks)), schema
        )

    required_cols = (
        "part_no",
        "n_parts",
        "token_ids",
        "loss_mask",
        "nodes",
        "conversations",
    )
    return packs.select(*required_cols).mapInArrow(unpack, UNPACKED_SCHEMA)


def control_ids(
    ranks: dict[bytes, int], template: ChatTemplate = ChatTemplate()
) -> dict[str, int]:
    """Map each of the template's control strings to its token id."""
    return {
        control: i
        for i, control in enumerate(template.controls, max(ranks.values()) + 1)
    }


@dataclass
class _TrieNode:
    turn: Turn | None
    tokens: np.ndarray
    is_learned: np.ndarray
    number: int = 0
    start: int = 0
    position: int = 0
    ancestors: list[Interval] = field(default_factory=list)
    n_conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.tokens)

    def visible(self) -> list[Interval]:
        """Return the token intervals of this node and its ancestors, merging adjacent intervals."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


class _PrefixTree:
    """Prefix tree built depth-first from conversations inserted in sorted order."""

    def __init__(self):
        self.nodes: list[_TrieNode] = []
        self.path: list[_TrieNode] = []
        self.ends: list[tuple[int | None, int]] = []

    @property
    def n_tokens(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def shared(self, turns: list[Turn | None]) -> list[_TrieNode]:
        """Return the prefix nodes that ``turns`` shares with the previous conversation."""
        pairs = enumerate(zip(self.path, turns))
        return self.path[
            : next((i for i, (node, turn) in pairs if node.turn != turn), len(turns))
        ]

    def add(
        self, conv_id: int | None, prefix: list[_TrieNode], suffix: Iterable[_TrieNode]
    ) -> None:
        self.path = list(prefix)
        for source in suffix:
            node = _TrieNode(
                source.turn,
                source.tokens,
                source.is_learned,
                len(self.nodes),
                self.n_tokens,
            )
            if self.path:
                parent = self.path[-1]
                node.position = parent.position + len(parent.tokens)
                node.ancestors = parent.visible()
            self.nodes.append(node)
            self.path.append(node)
        for node in self.path:
            node.n_conversations += 1
        self.ends.append((conv_id, self.path[-1].number))

    def as_row(self) -> dict:
        nodes = self.nodes
        return {
            "pack_id": min((i for i, _ in self.ends if i is not None), default=None),
            "token_ids": np.concatenate([n.tokens for n in nodes]),
            "position_ids": np.concatenate(
                [n.position + np.arange(len(n.tokens)) for n in nodes]
            ),
            "loss_mask": np.concatenate([n.is_learned for n in nodes]),
            "nodes": [(n.start, n.end, n.ancestors, n.n_conversations) for n in nodes],
            "conversations": self.ends,
        }


class ConversationPacker:
    """Converts bundles into packs, encoding each distinct turn only once per bundle."""

    def __init__(
        self, ranks: dict[bytes, int], template: ChatTemplate, max_tokens: int
    ):
        self._ranks = ranks
        self._encoding = tiktoken.Encoding(
            "turns", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._template = template
        self._max_tokens = max_tokens
        self._marks = {
            c: np.array([i], np.int32) for c, i in control_ids(ranks, template).items()
        }

    def pack(self, bundles: Iterable[dict]) -> Iterator[dict]:
        """Yield the packed rows for each bundle."""
        return (row for bundle in bundles for row in self._trees(**bundle))

    def _trees(self, turns: list[dict], part_no: int, n_parts: int) -> Iterator[dict]:
        nodes = {turn: self._node(turn) for turn in {None, *map(_ROLE_AND_TEXT, turns)}}
        conversations = [
            (list(map(_ROLE_AND_TEXT, conv_turns)), conv_id)
            for conv_id, conv_turns in groupby(turns, itemgetter("conv_id"))
        ]
        tree = _PrefixTree()
        part_metadata = {"part_no": part_no, "n_parts": n_parts}
        for conv_turns, conv_id in sorted(conversations, key=itemgetter(0)):
            path = conv_turns if part_no else [None, *conv_turns]
            prefix = tree.shared(path)
            suffix = [nodes[turn] for turn in path[len(prefix) :]]
            n_new_tokens = sum(len(node.tokens) for node in suffix)
            if (
                tree.nodes
                and n_new_tokens
                and tree.n_tokens + n_new_tokens > self._max_tokens
            ):
                yield tree.as_row() | part_metadata
                tree, prefix, suffix = _PrefixTree(), [], prefix + suffix
            tree.add(conv_id, prefix, suffix)
        yield tree.as_row() | part_metadata

    def _node(self, turn: Turn | None) -> _TrieNode:
        """Tokenize a turn into a node. ``None`` produces the BOS node."""
        pieces = self._template.pieces(*turn) if turn else [self._template.begin]
        ids = [
            self._encode(text) if i % 2 else self._marks[text]
            for i, text in enumerate(pieces)
        ]
        tokens = np.concatenate(ids)
        loss_mask = np.zeros(len(tokens), bool)
        if turn and turn[0] in self._template.learned:
            loss_mask[-1 - len(ids[-2]) : -1] = True
        return _TrieNode(turn, tokens, loss_mask)

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=()).view(
                np.int32
            )
        except ValueError:
            # Very long whitespace runs overflow tiktoken's stack. Codec produces the same tokens.
            return self._codec.encode(pa.array([text])).values.to_numpy()

    @cached_property
    def _codec(self) -> Codec:
        return Codec(self._ranks)


class PackReader:
    """Reconstructs conversations from packs, decoding shared tokens only once."""

    def __init__(self, ranks: dict[bytes, int], template: ChatTemplate):
        self._template = template
        id_to_token = {i: token for token, i in ranks.items()}
        id_to_token |= {
            i: control.encode() for control, i in control_ids(ranks, template).items()
        }
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    def read(self, packs: pa.RecordBatch) -> Iterator[dict]:
        token_bytes = self._spellings.take(packs["token_ids"].flatten())
        if token_bytes.null_count:
            raise ValueError("The packs hold tokens that are not in this vocabulary")
        mask = packs["loss_mask"].flatten().to_numpy(zero_copy_only=False)
        full_text = _DecodedText(token_bytes)
        loss_text = _DecodedText(token_bytes, mask)
        starts = lengths_to_offsets(
            packs["token_ids"].value_lengths().to_numpy()
        ).tolist()
        for start, pack in zip(
            starts, packs.drop_columns(["token_ids", "loss_mask"]).to_pylist()
        ):
            part_offset = pack["nodes"][0]["start"]
            for conversation in pack["conversations"]:
                node = pack["nodes"][conversation["node"]]
                visible_intervals = [
                    (
                        start + max(span["start"] - part_offset, 0),
                        start + span["end"] - part_offset,
                    )
                    for span in (*node["ancestors"], node)
                ]
                formatted = full_text.within(visible_intervals)
                yield {
                    "conv_id": conversation["conv_id"],
                    "part_no": pack["part_no"],
                    "n_parts": pack["n_parts"],
                    "formatted": formatted,
                    "turns": self._template.parse(formatted),
                    "loss_text": self._template.unescape(
                        loss_text.within(visible_intervals)
                    ),
                }


class _DecodedText:
    """Bytes of a token sequence, optionally filtered by a mask and sliceable by token index."""

    def __init__(self, token_bytes: pa.Array, mask: np.ndarray | None = None):
        lengths = pc.binary_length(token_bytes).to_numpy()
        if mask is not None:
            token_bytes = token_bytes.filter(mask)
            lengths = lengths * mask
        self._bytes = memoryview(token_bytes.buffers()[2])
        self._offsets = lengths_to_offsets(lengths)

    def within(self, intervals: list[Interval]) -> str:
        offsets = self._offsets
        return b"".join(
            self._bytes[offsets[start] : offsets[end]] for start, end in intervals
        ).decode()


def _bundle_conversations(df: DataFrame, bundle_size: int) -> DataFrame:
    """Group conversations by first turn into rows of fewer than ``2 * bundle_size`` turns."""
    path_expr = "sort_array(collect_list(struct(turn, role, xxhash64(role, text) AS step))).step"
    paths = df.groupBy("conversation").agg(
        *aliased_columns(path=path_expr, load="sum(load)")
    )
    paths_with_root = paths.withColumn("root", col("path")[0])
    bundle_ids = (
        with_cumulative_load(paths_with_root, "root", ["path", "conversation"])
        .where("total > load")
        .selectExpr(
            "conversation", f"xxhash64(root, before div {bundle_size}) AS bundle"
        )
    )
    turns_expr = (
        "sort_array(collect_list(struct(conversation.conv_id, turn, role, text)))"
    )
    return (
        lookup_join(
            df.drop("load"),
            materialize(bundle_ids, "related"),
            ["conversation"],
            "left",
        )
        .withColumn("bundle", expr("nvl(bundle, xxhash64(conversation))"))
        .repartition(shuffle_partitions(df), "bundle")
        .groupBy("bundle")
        .agg(*aliased_columns(turns=turns_expr, part_no="0L", n_parts="1L"))
        .drop("bundle")
    )


def _apply_part_offsets(parts: DataFrame) -> DataFrame:
    """Make token positions continuous across the separately packed parts of long conversations."""
    keyed_df = parts.withColumn("pack", struct("pack_id"))
    sizes = keyed_df.selectExpr("pack", "part_no", "size(token_ids) AS load")
    offsets = with_cumulative_load(sizes, "pack", ["part_no"]).select(
        "pack", "part_no", "before"
    )
    ancestors_expr = "filter(array(struct(0L AS start, before + n.start AS end)), span -> span.end > 0)"
    shifted_cols = {
        "position_ids": expr("transform(position_ids, position -> before + position)"),
        "nodes": expr(
            f"""transform(nodes, n -> struct(before + n.start AS start, before + n.end AS end,
                {ancestors_expr} AS ancestors, n.n_conversations AS n_conversations))"""
        ),
    }
    return (
        keyed_df.join(offsets, ["pack", "part_no"])
        .withColumns(shifted_cols)
        .select(*parts.columns)
    )


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def to_arrow_array(values: list, dtype: pa.DataType) -> pa.Array:
        if not isinstance(values[0], np.ndarray):
            return pa.array(values, dtype)
        return to_list_array(
            np.concatenate(values), lengths_to_offsets(list(map(len, values)))
        ).cast(dtype)

    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        columns = [
            to_arrow_array([row[f.name] for row in batch_rows], f.type) for f in schema
        ]
        yield pa.record_batch(columns, schema=schema)
