"""Repair the order of roles in conversations at the least cost, and render them.

A legal conversation may open with a system turn; user and assistant then
alternate, user first.  For each turn, dynamic programming over these states
chooses to keep it, to merge it into the turn before, to give it another role,
or to put an empty turn before it.

Costs along a conversation add up like products of matrices whose entries are
added and compared.  So a conversation may lie in several partitions: each
reduces its share to a table of four by four costs, the driver joins the two
tables at most that a partition has to share, and the partitions then settle
their turns for themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.llm.storage import bound_batches
from carelytics.session import compute_once
from carelytics.sources.tables import read_table

# States: nothing yet, then the role of the last turn.
ROLES = ["", "system", "user", "assistant"]
LEGAL = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, RELABEL, INSERT = 1, 3, 2


def moves(role: str | None) -> dict[tuple[int, int], tuple[int, str, int]]:
    """From state to state: cost, action, and the role of an inserted turn.

    A turn without a known role takes any role for free.
    """
    own = ROLES.index(role) if role in ROLES[1:] else 0
    out: dict[tuple[int, int], tuple[int, str, int]] = {}

    def offer(before: int, after: int, cost: int, action: str, inserted: int = 0) -> None:
        if (before, after) not in out or cost < out[before, after][0]:
            out[before, after] = cost, action, inserted

    for before in range(4):
        for after in LEGAL[before]:
            offer(before, after, 0 if after == own else RELABEL * bool(own), "keep" if after == own else "relabel")
            for last in LEGAL[after]:
                if last == own:
                    offer(before, last, INSERT, "insert", after)
        if before:
            offer(before, before, MERGE + RELABEL * bool(own and own != before), "merge")
    return out


_MOVES = {role: moves(role) for role in [*ROLES[1:], None]}
_TABLES = {}
for _role, _moves in _MOVES.items():
    _TABLES[_role] = np.full((4, 4), np.inf)
    for (_a, _b), (_cost, _, _) in _moves.items():
        _TABLES[_role][_a, _b] = _cost


def _known(role: str | None) -> str | None:
    role = (role or "").strip().lower()
    return role if role in ROLES[1:] else None


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least cost between states over two stretches of turns."""
    return (a[:, :, None] + b[None]).min(1)


def settle(roles: list[str | None], start: int = 0, end: int | None = None) -> list[tuple[str, int, int]]:
    """Action, inserted role and final role of each turn, at the least total cost.

    ``start`` and ``end`` are the states before and after these turns, where
    they are known.
    """
    cost = np.full(4, np.inf)
    cost[start] = 0
    came = []
    for role in roles:
        total = cost[:, None] + _TABLES[role]
        came.append(total.argmin(0))
        cost = total.min(0)
    state = int(cost.argmin()) if end is None else end
    out = []
    for role, before in zip(reversed(roles), reversed(came), strict=True):
        previous = int(before[state])
        _, action, inserted = _MOVES[role][previous, state]
        out.append((action, inserted, state))
        state = previous
    return out[::-1]


def render(action: str, inserted: int, role: int, text: str | None) -> str:
    """One turn as it stands in the rendered conversation."""
    head = "" if action == "merge" else f"<|{ROLES[role]}|>\n"
    return (f"<|{ROLES[inserted]}|>\n\n" if inserted else "") + head + (text or "") + "\n"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[dict]]]:
    """Conversations of a sorted partition, one at a time."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and row["conv_id"] != held[0]["conv_id"]:
                yield held[0]["conv_id"], held
                held = []
            held.append(row)
    if held:
        yield held[0]["conv_id"], held


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost tables of a partition's first and last conversation."""
    part, first, last = TaskContext.get().partitionId(), None, None
    for conv, rows in _stretches(batches):
        last = conv, rows
        first = first or last
    found = [x for i, x in enumerate((first, last)) if x and (i == 0 or x is not first)]
    tables = []
    for _, rows in found:
        table = _TABLES[_known(rows[0]["role"])]
        for row in rows[1:]:
            table = _join(table, _TABLES[_known(row["role"])])
        tables.append(table.tobytes())
    yield pa.RecordBatch.from_arrays([pa.array([part] * len(found), pa.int32()), pa.array([x[0] for x in found], pa.int64()),
                                      pa.array(tables, pa.binary())], ["part", "conv_id", "costs"])


def _states(edges: list) -> dict[tuple[int, int | None], tuple[int, int]]:
    """States before and after each stretch of a conversation in several partitions."""
    shared: dict[int | None, list] = {}
    for row in sorted(edges, key=lambda r: r.part):
        shared.setdefault(row.conv_id, []).append((row.part, np.frombuffer(row.costs).reshape(4, 4)))
    out = {}
    for conv, stretches in shared.items():
        if len(stretches) < 2:
            continue
        cost, came = np.array([0, np.inf, np.inf, np.inf]), []
        for _, table in stretches:
            total = cost[:, None] + table
            came.append(total.argmin(0))
            cost = total.min(0)
        state = int(cost.argmin())
        for (part, _), before in zip(reversed(stretches), reversed(came), strict=True):
            out[part, conv] = int(before[state]), state
            state = int(before[state])
    return out


def format_chats(turns: DataFrame) -> DataFrame:
    """Every turn with its repaired role and its rendered text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns
    ``conv_id``, ``turn``, ``action`` (keep, merge, relabel or insert),
    ``role`` and ``rendered``; in the order of ``turn``, the rendered texts of
    a conversation join to the whole.  Turns with the same number follow by
    role and text, a null number comes first, and repeated rows are turns of
    their own.  A null text is empty.  A null ``conv_id`` is a conversation
    too.  Other columns are ignored.
    """
    bound_batches(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    # written once, so that both passes see the same partitions
    laid = compute_once(turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
                        .repartitionByRange(*order).sortWithinPartitions(*order))
    states = _states(laid.select("conv_id", "role").mapInArrow(_edges, "part int, conv_id long, costs binary").collect())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for conv, rows in _stretches(batches):
            start, end = states.get((part, conv), (0, None))
            settled = settle([_known(r["role"]) for r in rows], start, end)
            yield pa.RecordBatch.from_arrays([
                pa.array([conv] * len(rows), pa.int64()), pa.array([r["turn"] for r in rows], pa.int64()),
                pa.array([a for a, _, _ in settled]), pa.array([ROLES[s] for _, _, s in settled]),
                pa.array([render(*x, r["text"]) for x, r in zip(settled, rows, strict=True)])],
                ["conv_id", "turn", "action", "role", "rendered"])

    return laid.mapInArrow(run, "conv_id long, turn long, action string, role string, rendered string")


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations, repaired and rendered."""
    return format_chats(read_table(spark, folder, "conversations"))
