"""Tests for conversation repair. All chat turns and their faults are synthetic."""

import functools
import random
import re
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulwatch.llm.audit_trails import compose_steps, find_best_trails
from haulwatch.llm.queries import repair_report
from haulwatch.llm.repair import EditCosts, repair_conversations, repaired_turns
from tests.llm.support import (
    EDGE_CASE_TURNS,
    group_by_conversation,
    conversations,
    sha256,
)
from tests.support import rows

WHITESPACE = " \t\n\x0b\x0c\r"
TURN_KIND_STRATEGY = st.sampled_from(
    [role + fault for role in "sua-" for fault in "--btd"]
)


def detect_turn_faults(turns):
    for idx, (role, text) in enumerate(turns):
        if not text.strip(WHITESPACE):
            yield "b"
        elif (role, text) in turns[:idx]:
            yield "d"
        else:
            yield "-" if text.rstrip(WHITESPACE)[-1] in ".!?" else "t"


def find_min_cost_repair(role_codes, faults):
    """Find the minimum-cost repair by exhaustive search, breaking ties by audit string.

    Return the cost, the audit string and each output turn's source index and new role.
    """

    @functools.cache
    def solve_suffix(idx, prefix, n_inserted):
        if not re.fullmatch("s?(ua)*u?", prefix):
            return None
        prefix = prefix.replace("uaua", "ua")
        candidates = []
        if idx == len(role_codes) and re.fullmatch("(s?(ua)+)?", prefix):
            candidates.append((0, "", ()))
        edits = [
            ("I", 3, None, role) for role in ("user", "assistant") if n_inserted < 3
        ]
        if idx < len(role_codes):
            edits.append(("D", 4, idx, ""))
            if faults[idx] not in "bd":
                truncation_cost = 3 * (faults[idx] == "t")
                edits += [("K", truncation_cost, idx, None)]
                edits += [
                    ("R", 3 + truncation_cost, idx, role)
                    for role in ("user", "assistant")
                ]
        for edit, cost, source_idx, role in edits:
            next_prefix = prefix + (role_codes[idx] if role is None else role[:1])
            next_state = (
                (idx, next_prefix, n_inserted + 1)
                if edit == "I"
                else (idx + 1, next_prefix, 0)
            )
            if suffix := solve_suffix(*next_state):
                output_turns = () if edit == "D" else ((source_idx, role),)
                candidates.append(
                    (cost + suffix[0], edit + suffix[1], output_turns + suffix[2])
                )
        return min(candidates, key=lambda candidate: candidate[:2], default=None)

    return solve_suffix(0, "", 0)


def brute_force_repairs(turn_rows):
    for conv_id, group in group_by_conversation(turn_rows).items():
        turn_numbers, turns = {row[0] for row in group} - {None}, [
            row[1:] for row in group
        ]
        role_codes, faults = [role[:1] or " " for role, _ in turns], list(
            detect_turn_faults(turns)
        )
        cost, audit, output_turns = find_min_cost_repair(role_codes, faults)
        lines = [
            f"{role or turns[i][0]}:{'' if i is None else turns[i][1]}"
            for i, role in output_turns
        ]
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in pairwise(role_codes)),
            cost,
            audit,
            sha256("\n".join(lines)),
        )


def generate_random_turns():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 3 + ["system", "tool"]
    texts = ["", "cut of", "Yes.", "No!", *(f"Why {i}?" for i in range(12))]
    for conv_id, length in enumerate(
        [150, 40, *(rng.randint(1, 9) for _ in range(150))]
    ):
        for _ in range(length):
            yield conv_id, rng.randrange(2 * length), rng.choice(roles), rng.choice(
                texts
            )
    yield from [(-1, 0, "user", "")] * 30


@pytest.mark.parametrize("part_size", [1024, 4])
def test_repairs_match_brute_force_regardless_of_part_size(spark, part_size):
    turn_rows = [*generate_random_turns(), *EDGE_CASE_TURNS]
    turns_df = conversations(spark, turn_rows)
    assert set(rows(repair_report(turns_df, turns_df, part_size))) == set(
        brute_force_repairs(turn_rows)
    )


def test_repairs_example_conversation_with_default_and_custom_costs(spark):
    turn_rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello!"),
        (1, 2, "user", "Two and two?"),
        (1, 3, "user", "Two and two?"),
        (1, 6, "user", "Four."),
    ]
    parts_df = repair_conversations(conversations(spark, turn_rows))
    assert rows(parts_df.drop("turns")) == [(1, 0, 1, 2, 0, 1, 0, 3, 10, "KIKKDR")]
    assert rows(repaired_turns(parts_df)) == [
        (1, 0, "system", "Be brief.", 0, "K"),
        (1, 1, "user", "", None, "I"),
        (1, 2, "assistant", "Hello!", 1, "K"),
        (1, 3, "user", "Two and two?", 2, "K"),
        (1, 4, "assistant", "Four.", 6, "R"),
    ]
    high_cost_df = repair_conversations(
        conversations(spark, turn_rows), EditCosts(insert=9, rerole=9)
    )
    assert rows(high_cost_df.select("cost", "audit")) == [(17, "KDKDR")]


def test_conversations_without_turns(spark):
    empty_df = conversations(spark, [])
    assert repair_conversations(empty_df).count() == 0
    report_df = repair_report(empty_df, conversations(spark, [(5,), (5,)]))
    assert rows(report_df) == [(5, 0, 0, 0, 0, 0, 0, "", sha256(""))]


def solve_repair(steps, **options):
    [trail] = find_best_trails(steps, 0, **options).values()
    return trail.cost, "".join(move.edits for move in trail.moves())


@given(st.lists(TURN_KIND_STRATEGY, max_size=40), st.sampled_from([1, 3, 2**61 - 1]))
@settings(deadline=None, max_examples=300)
def test_breaks_ties_correctly_despite_hash_collisions(kinds, modulus):
    steps = [*map(EditCosts().steps().get, [*kinds, "$$"])]
    expected = find_min_cost_repair(
        [kind[0] for kind in kinds], [kind[1] for kind in kinds]
    )
    assert solve_repair(steps, modulus=modulus) == expected[:2]
    assert solve_repair([compose_steps(steps)])[0] == expected[0]


def test_resolves_long_run_of_ties_without_comparing_full_audit_trails():
    steps = [*map(EditCosts().steps().get, ["u-"] * 20_001 + ["$$"])]
    assert solve_repair(steps) == (30_003, "KI" + "KR" * 10_000)
