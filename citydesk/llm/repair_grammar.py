"""Find the minimum-cost edits that make a conversation well formed, using weighted CYK parsing.

A well-formed conversation is either empty or an optional system turn followed by user/assistant
pairs. The grammar is in Chomsky normal form. Each nonterminal represents a span of such a
conversation and is named by the initials of its first and last role, or is `EPSILON`. Terminal
rules keep, relabel or delete one turn, and binary rules concatenate spans with a valid role
transition. An inserted turn consumes no input, so every cell is closed under insertions at both
ends.

A derivation is a (cost, edit script) pair, where the script lists the edit initials in order. The
lexicographically smallest pair is chosen. Cells can be minimised independently: given two
equal-cost scripts for a span, neither is a prefix of the other, so appending edits preserves their
order.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import cycle, product
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# Penalty for retaining a truncated turn. Turns with any other fault must be deleted.
TRUNCATED_COST = 3

# Allowed role transitions (as pairs of initials), and the roles that an edit can assign.
VALID_TRANSITIONS = ("su", "ua", "au")
ASSIGNABLE_ROLES = ("user", "assistant")

EPSILON = ""
_NONTERMINALS = ("ss", "su", "sa", "uu", "ua", "au", "aa")

# Nonterminals that represent a complete, well-formed conversation.
ACCEPTING_SYMBOLS = (EPSILON, "ua", "sa")

# Binary production rules, mapping each valid (left, right) pair to its parent symbol.
_PRODUCTIONS = {
    (left, right): (left + right)[:1] + (left + right)[-1:]
    for left, right in product((EPSILON, *_NONTERMINALS), repeat=2)
    if EPSILON in (left, right) or left[-1] + right[0] in VALID_TRANSITIONS
}

# Maximum input cells per chart, since CYK takes cubic time. Any split of a well-formed
# conversation yields two nonterminals, so parsing in chunks gives the same result as one chart.
CHART_WIDTH = 8

Derivation = tuple[int, str]
Cell = dict[str, Derivation]

_INSERTION_CELL: Cell = {
    2 * role[0]: (EDIT_COSTS[INSERT], INSERT) for role in ASSIGNABLE_ROLES
}


def _joined(left: Cell, right: Cell) -> Iterator[tuple[str, Derivation]]:
    for (left_symbol, (left_cost, left_edits)), (
        right_symbol,
        (right_cost, right_edits),
    ) in product(left.items(), right.items()):
        if (parent := _PRODUCTIONS.get((left_symbol, right_symbol))) is not None:
            yield parent, (left_cost + right_cost, left_edits + right_edits)


def _relax_cell(cell: Cell, candidates: Iterable[tuple[str, Derivation]]) -> Cell:
    """Update `cell` in place with any better derivations and return the updated entries."""
    updated = {}
    for symbol, derivation in candidates:
        if symbol not in cell or derivation < cell[symbol]:
            cell[symbol] = updated[symbol] = derivation
    return updated


def _insertion_closure(candidates: Iterable[tuple[str, Derivation]]) -> Cell:
    """Build a cell from the best candidates, inserting turns at both ends until it converges."""
    cell: Cell = {}
    updated = _relax_cell(cell, candidates)
    while updated:
        updated = _relax_cell(
            cell,
            [*_joined(_INSERTION_CELL, updated), *_joined(updated, _INSERTION_CELL)],
        )
    return cell


def turn_cell(role_initial: str, fault: str | None) -> Cell:
    """Build the chart cell for a single turn from its role initial and fault."""
    rules = [(EPSILON, (EDIT_COSTS[DELETE], DELETE))]
    if fault not in (BLANK, DUPLICATE):
        penalty = TRUNCATED_COST if fault == TRUNCATED else 0
        rules += [
            (symbol, (EDIT_COSTS[REROLE] + penalty, REROLE))
            for symbol in _INSERTION_CELL
        ]
        if 2 * role_initial in _NONTERMINALS:
            rules.append((2 * role_initial, (EDIT_COSTS[KEEP] + penalty, KEEP)))
    return _insertion_closure(rules)


def cyk_parse(cells: Sequence[Cell]) -> Cell:
    """Fill a CYK chart by increasing span length and return the cell spanning all `cells`."""
    chart = {(start, start + 1): cell for start, cell in enumerate(cells)}
    for length in range(2, len(cells) + 1):
        for start, end in enumerate(range(length, len(cells) + 1)):
            chart[start, end] = _insertion_closure(
                candidate
                for split in range(start + 1, end)
                for candidate in _joined(chart[start, split], chart[split, end])
            )
    return chart[0, len(cells)]


def parse(cells: Sequence[Cell]) -> Cell:
    """Compute the same result as `cyk_parse` in linear time by parsing fixed-size chunks."""
    while len(cells) > 1:
        starts = range(0, len(cells), CHART_WIDTH)
        cells = [cyk_parse(cells[start : start + CHART_WIDTH]) for start in starts]
    return cells[0]


class RepairStep(NamedTuple):
    """An output `turn` with its edit and, where applicable, its assigned role and source turn."""

    turn: int
    edit: str
    given_role: str | None
    source: int | None


def decode_repair_steps(edit_script: str) -> Iterator[RepairStep]:
    """Yield one step per output turn. The count is odd if and only if a system turn comes first."""
    has_system = (len(edit_script) - edit_script.count(DELETE)) % 2
    roles = cycle(reversed(ASSIGNABLE_ROLES) if has_system else ASSIGNABLE_ROLES)
    turn = source = 0
    for edit in edit_script:
        if edit != DELETE:
            role = next(roles)
            given_role = None if edit == KEEP else role
            yield RepairStep(turn, edit, given_role, None if edit == INSERT else source)
            turn += 1
        source += edit != INSERT
