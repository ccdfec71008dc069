"""Chat formatting with minimum-cost role repair.

A valid conversation is a path through `NEXT_ROLES` that ends with the assistant. Dynamic
programming finds the minimum-cost edits that make the input valid: a turn may be merged into the
previous turn, relabelled, or preceded by empty turns. No text is ever dropped. The repaired turns
are rendered with a template, and the assistant's text spans are recorded for loss masking.

Long conversations are split into parts without losing optimality: each part produces a cost
matrix between entry and exit states, and only these small matrices are combined.
"""

import math
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfgauge.llm.texts import sanitize_utf8
from shelfgauge.operators.joins import lookup
from shelfgauge.operators.ranking import with_rank
from shelfgauge.sources.scratch import materialize

START, FINAL = "start", "assistant"
NEXT_ROLES = {
    START: ("user", "system"),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "system": ("user",),
    "tool": ("assistant",),
}
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}
_STATES = list(NEXT_ROLES)
_PARTS_PER_BATCH = 256

_RENDERED_SCHEMA = """
    part BIGINT, n_turns INT, n_merged INT, n_relabelled INT, n_inserted INT, repair_cost BIGINT,
    roles ARRAY<STRING>, text STRING, loss_spans ARRAY<STRUCT<start INT, end INT>>"""


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each edit. `guess` applies to turns whose role is null or unknown."""

    merge: int = 2
    insert: int = 3
    relabel: int = 6
    guess: int = 1


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the separator between merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"


class RepairStep(NamedTuple):
    """The repair for one input turn: its assigned `role` and any empty turns inserted before it."""

    role: str
    inserted: tuple[str, ...]
    merged: bool
    cost: int


class RoleRepair:
    """Viterbi search for the minimum-cost role repair over precomputed state transitions."""

    def __init__(self, costs: RepairCosts):
        self.costs = costs
        self.endings = {s: () if s == FINAL else (*_find_bridging_roles(s, FINAL), FINAL) for s in _STATES}
        self._steps = {
            (state, input_role): [step for role in _STATES if (step := self._step(state, input_role, role))]
            for state in _STATES
            for input_role in (*_STATES[1:], None)
        }

    def _step(self, state: str, input_role: str | None, role: str) -> RepairStep | None:
        label_cost = self.costs.guess if input_role is None else self.costs.relabel * (input_role != role)
        candidates = []
        if role == state != START:
            candidates.append(RepairStep(role, (), True, label_cost + self.costs.merge))
        if (inserted := _find_bridging_roles(state, role)) is not None:
            candidates.append(RepairStep(role, inserted, False, label_cost + self.costs.insert * len(inserted)))
        return min(candidates, key=lambda step: step.cost, default=None)

    def ending_cost(self, state: str) -> int:
        """Return the cost of the empty turns needed to end a conversation from `state`."""
        return self.costs.insert * len(self.endings[state])

    def search(self, input_roles: Sequence[str | None], entry: str) -> tuple[dict, list[dict]]:
        """Return the minimum cost from `entry` to each state, and each turn's backpointers."""
        path_costs, backpointers = {entry: 0}, []
        for role in input_roles:
            next_costs, best_steps = {}, {}
            for state, path_cost in path_costs.items():
                for step in self._steps[state, role]:
                    if path_cost + step.cost < next_costs.get(step.role, math.inf):
                        next_costs[step.role], best_steps[step.role] = path_cost + step.cost, (state, step)
            path_costs = next_costs
            backpointers.append(best_steps)
        return path_costs, backpointers

    def plan(self, input_roles: Sequence[str | None], entry: str, leave: str | None) -> list[RepairStep]:
        """Return the minimum-cost repair steps from state `entry` to state `leave`.

        If `leave` is None, use the exit state with the lowest total cost, including `ending_cost`.
        """
        path_costs, backpointers = self.search(input_roles, entry)
        state = leave or min(path_costs, key=lambda s: path_costs[s] + self.ending_cost(s))
        steps = []
        for best_steps in reversed(backpointers):
            state, step = best_steps[state]
            steps.append(step)
        return steps[::-1]


def format_chats(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    *,
    part_turns: int = 1_024,
) -> DataFrame:
    """Repair and render (conv_id, turn, role, text) rows into one row per conversation part.

    Conversations are split into parts of up to `part_turns` turns; concatenating their text in
    `part` order gives the full conversation. Each row also has its edit counts and cost, the
    `roles` of the turns that start in it, and `loss_spans`, the code point ranges of the
    assistant's content in the rendered text.

    Turns are ordered by `turn` with nulls first, breaking ties by role and text. Duplicate rows
    are dropped. Null text is treated as empty, null or unknown roles are inferred, and rows with a
    null `conv_id` form one conversation. Text is never truncated. Empty input gives an empty
    result, and other columns are ignored.
    """
    repair = RoleRepair(costs)
    canonical_roles = {role: role for role in _STATES[1:]} | ROLE_ALIASES
    role_map = F.create_map(*(F.lit(name) for pair in canonical_roles.items() for name in pair))
    normalized_df = turns_df.select("conv_id", "turn", sanitize_utf8("role"), sanitize_utf8()).select(
        "conv_id",
        F.expr("coalesce(concat('=', string(conv_id)), '') AS conversation"),
        "turn",
        F.try_element_at(role_map, F.lower(F.trim("role"))).alias("role"),
        F.expr("coalesce(text, '') AS text"),
    )
    parts_df = (
        _split_into_parts(normalized_df, part_turns, repair)
        .groupBy("conv_id", "part", "entry", "leave", "is_last")
        .agg(F.expr("array_sort(collect_set((turn, role, text))) AS turns"))
    )
    rendered_schema = StructType.fromDDL(_RENDERED_SCHEMA)
    arrow_schema = to_arrow_schema(rendered_schema)

    def render_batches(batches):
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_BATCH):
                chunk = batch.slice(start, _PARTS_PER_BATCH)
                rendered_rows = [_render_part(part, repair, template) for part in chunk.to_pylist()]
                yield pa.RecordBatch.from_pylist(rendered_rows, arrow_schema).add_column(
                    0, "conv_id", chunk["conv_id"]
                )

    return parts_df.mapInArrow(render_batches, StructType([parts_df.schema["conv_id"], *rendered_schema]))


def _find_bridging_roles(state: str, role: str) -> tuple[str, ...] | None:
    """Return the shortest role sequence between `state` and `role`, or None if unreachable."""
    paths = deque([(state,)])
    while paths:
        path = paths.popleft()
        if role in NEXT_ROLES[path[-1]]:
            return path[1:]
        paths.extend((*path, next_role) for next_role in NEXT_ROLES[path[-1]] if next_role not in path)
    return None


def _split_into_parts(turns_df: DataFrame, part_turns: int, repair: RoleRepair) -> DataFrame:
    """Assign each turn to a part, adding the part's entry and exit states and `is_last` flag."""
    single_part_exprs = ("0L AS part", f"'{START}' AS entry", "string(NULL) AS leave", "true AS is_last")
    long_convs_df = turns_df.groupBy("conversation").count().where(F.col("count") > part_turns).drop("count")
    long_convs_df = materialize(long_convs_df, "long-conversations")
    if long_convs_df.isEmpty():
        return turns_df.selectExpr("*", *single_part_exprs)

    long_conv_turns_df = lookup(turns_df, long_convs_df, ["conversation"], "left_semi", spread_by="text").distinct()
    ranked_df = with_rank(long_conv_turns_df, "conversation", "turn", "role", "text")
    min_ranks_df = ranked_df.groupBy("conversation").agg(F.min("rank").alias("first"))
    split_df = lookup(ranked_df, min_ranks_df, ["conversation"], spread_by="rank", bound=long_convs_df)
    split_df = split_df.withColumn("part", F.expr(f"(rank - first) DIV {part_turns}"))
    with_states_df = split_df.join(_compute_part_states(split_df, repair), ["conversation", "part"])
    short_conv_turns_df = lookup(turns_df, long_convs_df, ["conversation"], "left_anti", spread_by="text")
    return short_conv_turns_df.selectExpr("*", *single_part_exprs).unionByName(with_states_df.drop("rank", "first"))


def _compute_part_states(split_df: DataFrame, repair: RoleRepair) -> DataFrame:
    """Compute each part's entry and exit states on its conversation's minimum-cost path."""

    def compute_cost_matrix(part: pa.Table) -> pa.Table:
        input_roles = part.sort_by("rank")["role"].to_pylist()
        path_costs = [repair.search(input_roles, entry)[0] for entry in _STATES]
        cost_matrix = [[float(row.get(state, math.inf)) for state in _STATES] for row in path_costs]
        return part.select(["conversation", "part"])[:1].append_column("prices", [[cost_matrix]])

    def find_boundary_states(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        path_costs, backpointers = np.where(np.array(_STATES) == START, 0, math.inf), []
        for cost_matrix in parts["prices"]:
            candidate_costs = path_costs[:, None] + cost_matrix.as_py()
            path_costs = candidate_costs.min(axis=0)
            backpointers.append(candidate_costs.argmin(axis=0))
        path = [np.argmin(path_costs + [repair.ending_cost(state) for state in _STATES])]
        for predecessors in reversed(backpointers):
            path.append(predecessors[path[-1]])
        states = [_STATES[index] for index in reversed(path)]
        is_last = np.arange(len(parts)) == len(parts) - 1
        key_columns = {name: parts[name] for name in ("conversation", "part")}
        return pa.table(key_columns | {"entry": states[:-1], "leave": states[1:], "is_last": is_last})

    key_schema = "conversation STRING, part BIGINT"
    return (
        split_df.select("conversation", "part", "rank", "role")
        .groupBy("conversation", "part")
        .applyInArrow(compute_cost_matrix, f"{key_schema}, prices ARRAY<ARRAY<DOUBLE>>")
        .groupBy("conversation")
        .applyInArrow(find_boundary_states, f"{key_schema}, entry STRING, leave STRING, is_last BOOLEAN")
    )


def _render_part(part: dict, repair: RoleRepair, template: ChatTemplate) -> dict:
    input_roles = [turn["role"] for turn in part["turns"]]
    steps = repair.plan(input_roles, part["entry"], part["leave"])
    trailing_roles = repair.endings[steps[-1].role] if part["is_last"] else ()
    fragments, roles, loss_spans, length = [], [], [], 0

    def start_turn(role: str) -> str:
        closing = template.closing if roles or part["entry"] != START else ""
        roles.append(role)
        return closing + template.opening.format(role=role)

    for step, turn in zip(steps, part["turns"]):
        new_roles = () if step.merged else (*step.inserted, step.role)
        prefix = template.separator if step.merged else "".join(map(start_turn, new_roles))
        fragments += prefix, turn["text"]
        length += len(prefix) + len(turn["text"])
        if step.role == "assistant" and turn["text"]:
            loss_spans.append((length - len(turn["text"]), length))
    if part["is_last"]:
        fragments += *map(start_turn, trailing_roles), template.closing
    return {
        "part": part["part"],
        "n_turns": len(steps),
        "n_merged": sum(step.merged for step in steps),
        "n_relabelled": sum(step.role != role for step, role in zip(steps, input_roles)),
        "n_inserted": sum(len(step.inserted) for step in steps) + len(trailing_roles),
        "repair_cost": sum(step.cost for step in steps) + repair.costs.insert * len(trailing_roles),
        "roles": roles,
        "text": "".join(fragments),
        "loss_spans": loss_spans,
    }
