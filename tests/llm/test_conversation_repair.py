"""Test conversation repair against an exhaustive edit search. All chat turns are synthetic."""

import heapq
import itertools
import random
import re
from collections import defaultdict

from pyspark.sql.functions import col, lit, when

from tests.compare import assert_same_rows
from tests.conftest import LOW_SKEW_THRESHOLD_CONF, settings
from tests.llm import corpus
from tests.test_skew import NO_AQE_CONF, largest_task_share
from tillwatch.llm import role_grammar
from tillwatch.llm.conversation_repair import repair_conversations, repair_report
from tillwatch.llm.rows import store

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def find_min_cost_edits(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Repair ``(role, text, defect)`` turns by uniform-cost search; return (cost, audit, turns)."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, offset, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (offset, initials[-1:]) in visited
        ):
            continue
        visited.add((offset, initials[-1:]))
        if offset == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        for role, text, defect in turns[offset : offset + 1]:
            edits.append((3, "D", 1, []))
            if defect not in ("blank", "duplicate"):
                penalty = defect == "truncated"
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (2 + penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, action, consumed, added in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + action,
                    offset + consumed,
                    (*repaired, *added),
                ),
            )


def brute_force(rows: list[tuple]) -> dict:
    """Return the expected report row and repaired turns for each conversation."""
    conversations, results = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        turn_numbers = {turn for has_number, turn, _, _ in turns if has_number}
        messages, defects = [turn[2:] for turn in sorted(turns)], []
        for i, (role, text) in enumerate(messages):
            last_byte = text.encode().rstrip()[-1:]
            checks = [
                not last_byte,
                (role, text) in messages[:i],
                last_byte not in b".!?",
                True,
            ]
            defects.append(
                ["blank", "duplicate", "truncated", None][checks.index(True)]
            )
        transitions = [
            prev[0][:1] + curr[0][:1] for prev, curr in itertools.pairwise(messages)
        ]
        cost, audit, repaired = find_min_cost_edits(
            [(*msg, defect) for msg, defect in zip(messages, defects)]
        )
        report = (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(defects.count, ("blank", "duplicate", "truncated")),
            sum(transition not in ("su", "ua", "au") for transition in transitions),
            cost,
            audit,
        )
        results[conv_id] = report, list(repaired)
    return results


def random_turns(rng: random.Random, conv_id: int | None, count: int) -> list[tuple]:
    rows = []
    for turn in range(count):
        expected_role = ["user", "assistant"][turn % 2]
        role = rng.choice(
            [expected_role] * 8 + ["system", "user", "admin", "Tool", "", None]
        )
        message = corpus.random_text(rng, 3, "ru") + rng.choice(
            [".", "!", "? \n", ".", "", ".\xa0"]
        )
        text = rng.choice([message] * 10 + ["Yes.", "Yes", " \t", "", None])
        rows.append((conv_id, rng.choice([turn] * 9 + [turn + 3, None]), role, text))
    return rows + rng.sample(rows, count // 8)


def assert_matches_brute_force(spark, rows: list[tuple]) -> list:
    turns = corpus.with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    turns = turns.withColumns(
        {name: lit("old") for name in ("action", "serial", "steps")}
    )
    edits_df = store(repair_conversations(turns))
    edits = edits_df.orderBy("conv_id", "position").collect()
    expected = brute_force(rows)
    repaired = defaultdict(list)
    for edit in edits:
        assert edit["a.b`c"] == (None if edit.action == "I" else "a.b`c")
        assert edit.serial == edit.steps == (None if edit.action == "I" else "old")
        repaired[edit.conv_id] += [(edit.role, edit.text)] * (edit.action != "D")
    assert repaired == {
        conv_id: messages for conv_id, (_, messages) in expected.items()
    }
    assert_same_rows(
        repair_report(edits_df).collect(), [row for row, _ in expected.values()]
    )
    return edits


def test_short_sequences_get_min_cost_repair_with_lexicographic_tiebreak():
    for size in range(1, 6):
        for symbols in itertools.product("suaoUA-", repeat=size):
            defects = (
                "blank" if s == "-" else "truncated" * s.isupper() for s in symbols
            )
            turns = [
                (symbol.lower(), "", defect) for symbol, defect in zip(symbols, defects)
            ]
            steps = role_grammar.repair_steps("".join(symbols))
            assert (
                len(steps) == size
                and "".join(steps)[::2] == find_min_cost_edits(turns)[1]
            )


def test_chunked_repair_matches_full_sequence_repair(rng):
    for _ in range(500):
        sizes = [rng.randint(1, 5) for _ in range(rng.randint(1, 6))]
        chunks = ["".join(rng.choices("suauaoSUA-", k=size)) for size in sizes]
        transitions = [
            role_grammar.passages(chunk, n == len(chunks))
            for n, chunk in enumerate(chunks, 1)
        ]
        best_path = role_grammar.find_best_path(transitions)
        steps = [
            role_grammar.repair_steps(chunk, *states)
            for chunk, states in zip(chunks, best_path)
        ]
        assert sum(steps, []) == role_grammar.repair_steps("".join(chunks))


def test_report_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello!"),
        (1, 3, "user", "Why?"),
        (1, 3, "user", "Why?"),
        (1, 4, "user", "Because"),
        (1, 7, "assistant", " "),
    ]
    (report,) = repair_report(
        repair_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    ).collect()
    assert report == (1, 3, 1, 1, 1, 3, 11, "KIKKDRD")


def test_repairs_edge_case_conversations(spark, rng):
    rows = [
        row
        for n in [None, *range(150)]
        for row in random_turns(rng, n, rng.randint(1, 12))
    ]
    long_text = corpus.random_text(rng, 60_000)
    rows += [
        (200, turn, "user", long_text + suffix) for turn, suffix in enumerate(".!.")
    ]
    assert_matches_brute_force(spark, [*rows, (201, None, None, None)])
    assert (
        repair_report(
            repair_conversations(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_long_conversations_are_chunked_and_match_brute_force(spark, rng, sliced):
    rows = (
        random_turns(rng, 1, 500)
        + random_turns(rng, None, 200)
        + random_turns(rng, 2, 5)
    )
    edits = assert_matches_brute_force(
        spark, rows + [(1, None, "user", "Again.")] * 200
    )
    assert len({edit.position.part for edit in edits if edit.conv_id == 1}) > 20


def test_skewed_conversation_of_duplicate_rows_is_balanced_across_tasks(spark):
    conv_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    turns = spark.range(6_000).select(conv_id, lit(1), lit("user"), lit("Hello."))
    with settings(spark, NO_AQE_CONF | LOW_SKEW_THRESHOLD_CONF):
        edits = repair_conversations(turns.toDF("conv_id", "turn", "role", "text"))
        assert largest_task_share(edits) < 0.2
        assert (
            repair_report(edits).filter("conv_id = 0").first().audit
            == "K" + "D" * 1_999 + "I"
        )
