"""Reference implementation of conversation repair using best-first search over edit scripts."""

import heapq
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"

# Valid role transitions, keyed by the first letter of the previous role.
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}


def detect_faults(turns):
    for index, (role, text) in enumerate(turns):
        if not text.strip(WHITESPACE):
            yield "blank"
        elif (role, text) in turns[:index]:
            yield "duplicate"
        else:
            yield None if text.strip(WHITESPACE)[-1] in ".!?" else "truncated"


def find_min_cost_script(turns, faults):
    """Return the cost, edit script and repaired turns of the cheapest complete repair.

    Ties are broken by the lexicographic order of the edit scripts.
    """
    frontier, visited = [(0, "", 0, ())], set()
    while True:
        cost, script, position, repaired = heapq.heappop(frontier)
        last_role = repaired[-1][0][0] if repaired else ""
        if position == len(turns) and last_role in ("", "a"):
            return cost, script, repaired
        if (position, last_role) in visited:
            continue
        visited.add((position, last_role))
        expected_role = ROLE_NAMES[ALLOWED_NEXT_ROLES[last_role][-1]]
        edits = [(3, "I", 0, [(expected_role, "")])]
        if position < len(turns):
            (role, text), penalty = turns[position], 3 * (
                faults[position] == "truncated"
            )
            edits.append((4, "D", 1, []))
            if faults[position] not in ("blank", "duplicate"):
                edits.append((3 + penalty, "R", 1, [(expected_role, text)]))
                edits += [(penalty, "K", 1, [(role, text)])] * (
                    role[:1] in [*ALLOWED_NEXT_ROLES[last_role]]
                )
        for edit_cost, op, n_consumed, new_turns in edits:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    script + op,
                    position + n_consumed,
                    (*repaired, *new_turns),
                ),
            )


def build_report_rows(rows, expected=()):
    """Build a multiset of report rows, one per conversation, from (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    report_rows = Counter()
    for conv_id, conv_rows in conversations.items():
        turns = [row[2:] for row in sorted(conv_rows)]
        turn_numbers = {row[1] for row in conv_rows} - {None}
        faults = list(detect_faults(turns))
        cost, script, repaired = find_min_cost_script(turns, faults)
        fault_counts = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(turns)
            ),
        )
        digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        report_rows[(conv_id, *fault_counts, cost, script, digest)] += 1
    return report_rows
