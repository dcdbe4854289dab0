"""Repair conversations to match the chat training format using minimum-cost edits.

A valid conversation is either empty or has an optional system turn followed by user/assistant
pairs. Roles are identified by their first letter. A turn is **K**ept, assigned a new **R**ole or
**D**eleted, and empty turns are **I**nserted. The sequence of edit codes is the *audit* string.

Faults are detected in Spark. Python receives only each part's *shape*, two characters per turn,
and runs the dynamic programming algorithm in :mod:`.audit_trails` once per distinct shape. Each
part of a long conversation is solved from every entry state, and a tree aggregation over those
results selects the states at the part boundaries.
"""

import functools
from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from haulwatch.functions.columns import Sql, aliased_columns
from haulwatch.llm.audit_trails import Transition, Step, compose_steps, find_best_trails
from haulwatch.llm.conversations import (
    PART_SIZE,
    SORTED_TURNS_EXPR,
    split_conversations,
    with_cumulative_load,
)
from haulwatch.operators.joins import lookup_join
from haulwatch.sources.workspace import materialize

FAULTS = ("blank", "duplicate", "truncated")
MEASURES = ("gaps", *FAULTS, "illegal", "cost")

_START, _PROMPTED, _ASKED, _ANSWERED, _ENDED = range(5)
# Maps each state to its expected role and next state.
_EXPECTED_TRANSITIONS = {
    _START: ("user", _ASKED),
    _PROMPTED: ("user", _ASKED),
    _ASKED: ("assistant", _ANSWERED),
    _ANSWERED: ("user", _ASKED),
}
# A shape encodes each turn as its role and fault initials, with a dash for other or missing values.
_END = "$$"

_TRANSITIONS_SCHEMA = (
    "array<struct<source: int, target: int, cost: long, edits: string>>"
)
_PLAN_SCHEMA = (
    "cost long, audit string, turns array<struct<at: int, role: string, edit: string>>"
)
_TURN_KEYS_EXPR = "transform(turns, t -> concat(sha2(t.text, 256), t.role))"
_PART_KEY = ["conversation", "part_no"]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "No cost may be negative, and inserting must cost something"
            )

    def steps(self) -> dict[str, Step]:
        """Return transitions for each turn type and the end marker, including prior insertions."""
        steps = {
            role + fault: self._step(role, fault)
            for role, fault in product("sua-", "bdt-")
        }
        missing_turns = {_START: 0, _PROMPTED: 2, _ASKED: 1, _ANSWERED: 0}
        end_step = [
            Transition(state, _ENDED, n * self.insert, "I" * n)
            for state, n in missing_turns.items()
        ]
        return steps | {_END: end_step}

    def _step(self, role_code: str, fault_code: str) -> Step:
        transitions = []
        penalty = self.truncated if fault_code == "t" else 0
        for source in _EXPECTED_TRANSITIONS:
            state = source
            # A third insertion would only lead back to the state after the first.
            for insertions in ("", "I", "II"):
                (role, next_state), cost = (
                    _EXPECTED_TRANSITIONS[state],
                    len(insertions) * self.insert,
                )
                transitions.append(
                    Transition(source, state, cost + self.delete, insertions + "D")
                )
                if fault_code not in "bd":
                    cost += penalty
                    transitions.append(
                        Transition(
                            source, next_state, cost + self.rerole, insertions + "R"
                        )
                    )
                    if role_code == role[0]:
                        transitions.append(
                            Transition(source, next_state, cost, insertions + "K")
                        )
                    elif role_code == "s" and state == _START:
                        transitions.append(Transition(source, _PROMPTED, cost, "K"))
                state = next_state
        return list({t[:2]: t for t in sorted(transitions, reverse=True)}.values())


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_size: int = PART_SIZE
) -> DataFrame:
    """Detect and repair faults in each conversation, breaking cost ties by smallest audit string.

    The result has one row per ``conv_id`` and ``part_no`` below ``n_parts``; only very long
    conversations have multiple parts. Metrics are additive across parts, and ``part_size`` affects
    only where conversations are split.

    - ``gaps`` counts skipped turn numbers, and ``illegal`` counts turns whose role is not allowed
      after the previous turn's role.
    - Only a turn's first matching fault is counted: ``blank`` if its text is null or only ASCII
      whitespace; ``duplicate`` if its role and text appeared earlier, including repeated rows;
      ``truncated`` if it does not end in one of ``.!?``. Blanks and duplicates are always deleted.
    - ``cost`` and ``audit`` hold the total edit cost and the edit codes.
    - ``turns`` holds the repaired turns, each with its ``edit``. Insertions have a null ``turn``.

    See :mod:`.conversations` for how other nulls, ties and extra columns are handled. Texts may be
    of any length, and empty input returns no rows.
    """
    short_turns, long_parts = split_conversations(turns, part_size)
    short_parts = short_turns.groupBy("conversation").agg(
        *aliased_columns(part_no="0L", n_parts="1L", turns=SORTED_TURNS_EXPR)
    )
    parts = _detect_faults(
        short_parts.withColumn("seen", array().cast("array<string>"))
    ).withColumns(
        {
            "entry": lit(_START),
            "exit": lit(_ENDED),
            "previous": lit(None).cast("struct<turn: long, role: string>"),
        }
    )
    if long_parts is not None:
        parts = parts.unionByName(
            _with_part_context(materialize(long_parts, "parts"), costs, part_size)
        )
    return _apply_repairs(parts, costs)


def repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode the output of :func:`repair_conversations` into one row per turn, numbered from 0.

    ``source_turn`` is the original turn number, and ``edit`` is the edit that was applied.
    """
    sized_parts = parts.selectExpr(
        "struct(conv_id) AS own", "part_no", "turns", "size(turns) AS load"
    )
    return (
        with_cumulative_load(sized_parts, "own", ["part_no"])
        .selectExpr("own.conv_id", "before", "posexplode(turns) AS (at, mended)")
        .selectExpr(
            "conv_id",
            "before + at AS turn",
            "mended.role",
            "mended.text",
            "mended.turn AS source_turn",
            "mended.edit",
        )
    )


def _detect_faults(parts: DataFrame) -> DataFrame:
    """Add per-turn ``faults`` and the part's ``shape``, given keys ``seen`` in earlier parts."""
    last_char_expr = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM t.text), 1)"
    fault_expr = """CASE WHEN ending = '' THEN 'blank'
        WHEN array_position(keys, keys[i]) <= i OR array_contains(seen, keys[i]) THEN 'duplicate'
        WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"""
    role_code_expr = "if(left(t.role, 1) IN ('s', 'u', 'a'), left(t.role, 1), '-')"
    turn_codes_expr = f"transform(turns, (t, i) -> concat({role_code_expr}, nvl(left(faults[i], 1), '-')))"
    shape_expr = f"concat(array_join({turn_codes_expr}, ''), if(part_no = n_parts - 1, '{_END}', ''))"
    # Evaluate once per row: unlike a projection, a generator is never inlined into the loop that
    # reads its columns.
    precompute_expr = f"inline(array(struct({_TURN_KEYS_EXPR} AS keys, transform(turns, t -> {last_char_expr}) AS endings)))"
    return (
        parts.selectExpr("*", precompute_expr)
        .selectExpr(
            "*",
            f"explode(array(transform(endings, (ending, i) -> {fault_expr}))) AS faults",
        )
        .select(
            *_PART_KEY, "n_parts", "turns", "faults", *aliased_columns(shape=shape_expr)
        )
    )


def _with_part_context(parts: DataFrame, costs: EditCosts, fan_in: int) -> DataFrame:
    """Add faults, boundary states and the preceding turn to each part of a long conversation."""
    turn_keys = parts.selectExpr(
        *_PART_KEY, f"explode(array_distinct({_TURN_KEYS_EXPR})) AS key"
    )
    duplicate_keys = (
        turn_keys.groupBy("conversation", "key")
        .agg(*aliased_columns(first_part="min(part_no)", n_parts="count(*)"))
        .where("n_parts > 1")
    )
    seen_keys = (
        lookup_join(turn_keys, duplicate_keys, ["conversation", "key"])
        .where("part_no > first_part")
        .groupBy(*_PART_KEY)
        .agg(*aliased_columns(seen="collect_list(key)"))
    )
    parts = materialize(
        _detect_faults(parts.join(seen_keys, _PART_KEY, "left")),
        "parts",
        replacing=parts,
    )
    steps = costs.steps()
    summary_udf = _make_cached_row_udf(
        lambda shape: compose_steps(_parse_steps(shape, steps)), _TRANSITIONS_SCHEMA
    )
    summaries = parts.select(*_PART_KEY, "n_parts", summary_udf("shape").alias("moves"))
    last_turn_expr = "element_at(turns, -1)"
    previous_turns = parts.selectExpr(
        "conversation",
        "part_no + 1 AS part_no",
        f"struct({last_turn_expr}.turn AS turn, {last_turn_expr}.role AS role) AS previous",
    )
    return parts.join(_resolve_boundary_states(summaries, fan_in), _PART_KEY).join(
        previous_turns, _PART_KEY, "left"
    )


def _resolve_boundary_states(summaries: DataFrame, fan_in: int) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` state on the optimal path through all ``moves``.

    Parts are combined in groups of ``fan_in``, and each group becomes a part at the next level.
    """

    def to_steps(raw_steps: list[list[dict]]) -> list[Step]:
        return [[Transition(**fields) for fields in step] for step in raw_steps]

    def find_best_path(
        raw_steps: list[list[dict]], entry: int, exit: int
    ) -> list[Transition]:
        return find_best_trails(to_steps(raw_steps), entry)[exit].moves()

    group_columns = aliased_columns(
        part_no=f"part_no div {fan_in}", n_parts=f"(n_parts - 1) div {fan_in} + 1"
    )
    sorted_steps_expr = "array_sort(collect_list(struct(part_no, moves))).moves"
    groups = materialize(
        summaries.groupBy("conversation", *group_columns).agg(
            *aliased_columns(steps=sorted_steps_expr)
        ),
        "groups",
    )
    if groups.where("n_parts > 1").isEmpty():
        groups = groups.withColumns({"entry": lit(_START), "exit": lit(_ENDED)})
    else:
        summary_udf = _make_row_udf(
            lambda raw_steps: compose_steps(to_steps(raw_steps)), _TRANSITIONS_SCHEMA
        )
        group_summaries = groups.select(
            *_PART_KEY, "n_parts", summary_udf("steps").alias("moves")
        )
        groups = groups.join(
            _resolve_boundary_states(group_summaries, fan_in), _PART_KEY
        )
    return (
        groups.select(
            *_PART_KEY,
            _make_row_udf(find_best_path, _TRANSITIONS_SCHEMA)(
                "steps", "entry", "exit"
            ).alias("route"),
        )
        .selectExpr(*_PART_KEY, "posexplode(route) AS (at, move)")
        .selectExpr(
            "conversation",
            f"part_no * {fan_in} + at AS part_no",
            "move.source AS entry",
            "move.target AS exit",
        )
    )


def _apply_repairs(parts: DataFrame, costs: EditCosts) -> DataFrame:
    plan_udf = _make_cached_row_udf(
        functools.partial(_plan_repair, costs.steps()), _PLAN_SCHEMA
    )

    def lag_expr(field: str) -> Sql:
        return f"if(i = 0, previous.{field}, turns[i - 1].{field})"

    gaps_expr = (
        f"transform(turns, (t, i) -> greatest(t.turn - {lag_expr('turn')} - 1, 0))"
    )
    is_illegal_expr = f"concat(left({lag_expr('role')}, 1), left(t.role, 1)) NOT IN ('su', 'ua', 'au')"
    return parts.withColumn("plan", plan_udf("shape", "entry", "exit")).select(
        "conversation.conv_id",
        "part_no",
        "n_parts",
        *aliased_columns(
            gaps=f"aggregate({gaps_expr}, 0L, (total, n) -> total + n)",
            **{
                fault: f"bigint(size(filter(faults, f -> f = '{fault}')))"
                for fault in FAULTS
            },
            illegal=f"bigint(size(filter(turns, (t, i) -> {is_illegal_expr})))",
            cost="plan.cost",
            audit="plan.audit",
            turns="""transform(plan.turns, t -> struct(
                turns[t.at].turn AS turn, nvl(t.role, turns[t.at].role) AS role,
                nvl(turns[t.at].text, '') AS text, t.edit AS edit))""",
        ),
    )


def _parse_steps(shape: str, steps: dict[str, Step]) -> list[Step]:
    return [steps[shape[i : i + 2]] for i in range(0, len(shape), 2)]


def _plan_repair(steps: dict[str, Step], shape: str, entry: int, exit: int) -> tuple:
    """Return the cost, audit string, and each repaired turn's source index, new role and edit."""
    trail = find_best_trails(_parse_steps(shape, steps), entry)[exit]
    transitions, turns = trail.moves(), []
    for index, transition in enumerate(transitions):
        state = transition.source
        for edit in transition.edits.removesuffix("D"):
            role, state = _EXPECTED_TRANSITIONS[state]
            turns.append(
                (None if edit == "I" else index, None if edit == "K" else role, edit)
            )
    return trail.cost, "".join(transition.edits for transition in transitions), turns


def _make_row_udf(
    function: Callable, result_type: str, decorator=lambda f: f
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``function`` per row, reapplying ``decorator`` per batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        wrapped = decorator(function)
        return pa.array([wrapped(*row) for row in rows], arrow_type)

    return arrow_udf(apply, result_type)


def _make_cached_row_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    return _make_row_udf(function, result_type, functools.cache)
