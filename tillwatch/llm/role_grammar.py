"""Find the minimum-cost edits that make a role sequence a valid conversation, using GLR parsing.

Deleting a turn, changing its role and inserting a turn are weighted parser actions, so every turn
forks the stack. Stacks share their lower nodes, and stacks with the same top state are merged by
keeping the cheapest, with ties broken by the lexicographically smallest edit script. In this
grammar the top state alone determines what may follow, so merging loses no repair and at most four
stacks are active.

A turn is encoded as one character: ``s``, ``u`` or ``a`` for its role or ``o`` for any other role,
in uppercase if the turn is truncated, or ``-`` if it must be deleted. Its repair step is a string
with two characters per edit: the action's initial and the resulting role. Insertions precede the
turn, so ``IuKa`` inserts a user turn and keeps an assistant turn.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {KEEP: 0, REROLE: 2, INSERT: 2, DELETE: 3}
TRUNCATION_COST = 1
ROLE_NAMES = {"u": "user", "a": "assistant"}
OTHER_ROLE, UNUSABLE = "o", "-"

# LR parse tables for:  conversation -> empty | dialogue
#                       dialogue -> exchange | s exchange | dialogue exchange
#                       exchange -> u a
START, _SYSTEM, _ASKED, _DIALOGUE, _ANSWERED, _OPENED, _EXTENDED, ACCEPTED = range(8)
_GOTO = {
    (START, "s"): _SYSTEM,
    (START, "u"): _ASKED,
    (START, "exchange"): _OPENED,
    (START, "dialogue"): _DIALOGUE,
    (_SYSTEM, "u"): _ASKED,
    (_SYSTEM, "exchange"): _EXTENDED,
    (_DIALOGUE, "u"): _ASKED,
    (_DIALOGUE, "exchange"): _EXTENDED,
    (_ASKED, "a"): _ANSWERED,
}
# Maps a state to the nonterminal it reduces to and the number of stack nodes to pop.
_REDUCE = {
    _ANSWERED: ("exchange", 2),
    _OPENED: ("dialogue", 1),
    _EXTENDED: ("dialogue", 2),
}
_ACCEPTING_STATES = (START, _DIALOGUE)


class _Node(NamedTuple):
    """A node of the graph-structured stack."""

    state: int
    below: "_Node | None"

    def shift(self, symbol: str) -> "_Node | None":
        """Shift ``symbol``, apply reductions and return the new top, or None if it is invalid here."""
        if (self.state, symbol) not in _GOTO:
            return None
        top = _Node(_GOTO[self.state, symbol], self)
        if top.state not in _REDUCE:
            return top
        nonterminal, pop_count = _REDUCE[top.state]
        for _ in range(pop_count):
            top = top.below
        return top.shift(nonterminal)


_STACK_BOTTOM = _Node(START, None)
_USER_TURN_STACK = _STACK_BOTTOM.shift("u")
_STACK_BY_TOP_STATE = {
    top.state: top
    for top in (
        _STACK_BOTTOM,
        _STACK_BOTTOM.shift("s"),
        _USER_TURN_STACK,
        _USER_TURN_STACK.shift("a"),
    )
}


class _Parse(NamedTuple):
    """An active stack, ordered by cost and then by edit script without storing the full script.

    ``rank`` orders the edit scripts up to the previous turn, none of which is a prefix of another.
    ``step`` holds the edits added since, and ``origin`` is the state that step started from.
    """

    cost: int
    rank: int
    step: str | int
    origin: int
    top: _Node

    def edited(self, action: str, role: str, penalty: int = 0) -> "_Parse":
        top = self.top if action == DELETE else self.top.shift(role)
        cost = self.cost + EDIT_COSTS[action] + penalty
        return _Parse(cost, self.rank, self.step + action + role, self.origin, top)


class SegmentPath(NamedTuple):
    """The best path through a segment of turns between two parser states.

    ``rank`` orders the edit scripts of paths with the same ``entry`` state.
    """

    entry: int
    exit: int
    cost: int
    rank: int


def _merge_parses(parses: Iterable[_Parse]) -> dict[int, _Parse]:
    best_by_state = {}
    for parse in parses:
        if parse.top and (
            parse.top.state not in best_by_state
            or parse < best_by_state[parse.top.state]
        ):
            best_by_state[parse.top.state] = parse
    return best_by_state


def _rank_parses(level: dict[int, _Parse]) -> list[_Parse]:
    sorted_parses = sorted(level.values(), key=lambda parse: (parse.rank, parse.step))
    return [
        _Parse(p.cost, rank, "", p.top.state, p.top)
        for rank, p in enumerate(sorted_parses)
    ]


def _with_insertions(parses: list[_Parse]) -> list[_Parse]:
    """Extend the parses with up to two inserted turns.

    Two insertions form a full exchange, so a third cannot reach a new state.
    """
    for _ in range(2):
        inserted = (
            parse.edited(INSERT, role) for parse in parses for role in ROLE_NAMES
        )
        parses = list(_merge_parses([*parses, *inserted]).values())
    return parses


def _expand_parse(parse: _Parse, turn: str) -> Iterator[_Parse]:
    yield parse.edited(DELETE, UNUSABLE)
    if turn != UNUSABLE:
        penalty = TRUNCATION_COST * turn.isupper()
        yield parse.edited(KEEP, turn.lower(), penalty)
        yield from (parse.edited(REROLE, role, penalty) for role in ROLE_NAMES)


def _initial_parses(state: int) -> dict[int, _Parse]:
    return {state: _Parse(0, 0, "", state, _STACK_BY_TOP_STATE[state])}


def _iter_parse_levels(
    turns: str, entry: int, closing: bool
) -> Iterator[dict[int, _Parse]]:
    """Yield the active parses after each turn, then the ``ACCEPTED`` parse if ``closing``."""
    level = _initial_parses(entry)
    for turn in turns:
        active_parses = _with_insertions(_rank_parses(level))
        level = _merge_parses(
            fork for parse in active_parses for fork in _expand_parse(parse, turn)
        )
        yield level
    if closing:
        active_parses = _with_insertions(_rank_parses(level))
        best = min(
            parse for parse in active_parses if parse.top.state in _ACCEPTING_STATES
        )
        yield {ACCEPTED: best._replace(top=_Node(ACCEPTED, best.top))}


def _path(levels: Sequence[dict[int, _Parse]], state: int) -> list[_Parse]:
    path = []
    for level in reversed(levels):
        path.append(level[state])
        state = level[state].origin
    return path[::-1]


def repair_steps(turns: str, entry: int = START, exit: int = ACCEPTED) -> list[str]:
    """Return one repair step per turn, with trailing insertions appended to the last step.

    ``turns`` must not be empty.
    """
    levels = list(_iter_parse_levels(turns, entry, closing=exit == ACCEPTED))
    steps = [parse.step for parse in _path(levels, exit)]
    return [*steps[: len(turns) - 1], "".join(steps[len(turns) - 1 :])]


def passages(turns: str, closing: bool) -> list[SegmentPath]:
    """Return the best paths through a conversation segment from every possible entry state."""
    paths = []
    for entry in _STACK_BY_TOP_STATE:
        for level in _iter_parse_levels(turns, entry, closing):
            last_level = level
        paths += [
            SegmentPath(entry, p.top.state, p.cost, p.rank)
            for p in _rank_parses(last_level)
        ]
    return paths


def find_best_path(segments: Sequence[Sequence[SegmentPath]]) -> list[tuple[int, int]]:
    """Return each segment's entry and exit states in the best repair of the whole conversation."""
    levels = [_initial_parses(START)]
    for segment_paths in segments:
        candidates = (
            _Parse(
                parse.cost + path.cost,
                parse.rank,
                path.rank,
                path.entry,
                _Node(path.exit, None),
            )
            for parse in _rank_parses(levels[-1])
            for path in segment_paths
            if path.entry == parse.origin
        )
        levels.append(_merge_parses(candidates))
    return [(parse.origin, parse.top.state) for parse in _path(levels[1:], ACCEPTED)]
