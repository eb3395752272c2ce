"""Reference implementation of conversation repair using uniform-cost search over all edits."""

import hashlib
import heapq
import re
from itertools import pairwise

from dockhop.llm.repair_automaton import EditCosts


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    def classify_turn(idx: int, text: str) -> str | None:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            return "blank"
        if turns[idx] in turns[:idx]:
            return "duplicate"
        return None if non_whitespace[-1] in ".!?" else "truncated"

    return [classify_turn(idx, text) for idx, (_, text) in enumerate(turns)]


def find_min_cost_repair(
    turns: list[tuple], costs: EditCosts
) -> tuple[int, str, tuple]:
    """Return the minimum cost, the audit string of edits and the repaired ``(role, text)`` turns."""
    faults = find_turn_faults(turns)
    queue = [(0, "", (), 0)]
    while True:
        cost, audit, repaired, idx = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        if idx == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired
        transitions = [
            (costs.insert, "I", [(role, "")], 0) for role in ("user", "assistant")
        ]
        if idx < len(turns):
            transitions.append((costs.delete, "D", [], 1))
            if faults[idx] not in ("blank", "duplicate"):
                penalty, text = costs.truncated * bool(faults[idx]), turns[idx][1]
                transitions.append((penalty, "K", [turns[idx]], 1))
                transitions += [
                    (penalty + costs.rerole, "R", [(x, text)], 1)
                    for x in ("user", "assistant")
                ]
        for edit_cost, edit, added, consumed in transitions:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, (*repaired, *added), idx + consumed),
            )


def build_report_row(
    conv_id, rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple:
    """Build the full report row for one conversation from ``(conv_id, turn, role, text)`` rows."""
    conv_rows = [
        (turn, role or "", text or "")
        for id_, turn, role, text in rows
        if id_ == conv_id
    ]
    conv_rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {row[0] for row in conv_rows} - {None}
    turns = [row[1:] for row in conv_rows]
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = map(
        find_turn_faults(turns).count, ("blank", "duplicate", "truncated")
    )
    illegal_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired = find_min_cost_repair(turns, costs)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (conv_id, gaps, *fault_counts, illegal_transitions, cost, audit, digest)
