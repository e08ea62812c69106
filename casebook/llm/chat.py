"""Minimum-cost repair of conversation roles, and chat template rendering for training.

Conversations are processed in *parts* with a bounded number of turns; nearly all fit in one. For
longer conversations, each part computes the minimum cost for every pair of entry and exit states.
The minimum-cost path through these determines the boundary states, and the parts are then repaired
independently. The total cost equals that of repairing the unsplit conversation.

Only roles are sent to Python workers. The text is assembled with native Spark expressions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from casebook.functions.text import column
from casebook.llm.roles import START, TurnRules, find_min_cost_paths
from casebook.llm.workers import prepare_workers
from casebook.operators.joins import having_keys, lacking_keys
from casebook.operators.ordering import with_running_totals
from casebook.sources.scratch import pin

MAX_TURNS_PER_PART = 4096

_TURN_FIELDS = ("unnumbered", "turn", "role", "text")
_ROLES_TYPE = pa.list_(pa.string())
_EDIT_TYPE = pa.struct(
    {"inserted": _ROLES_TYPE, "role": pa.string(), "merged": pa.bool_()}
)
_PLAN_TYPE = pa.struct(
    {"cost": pa.int64(), "edits": pa.list_(_EDIT_TYPE), "closing": _ROLES_TYPE}
)


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML-style message format: ``before_role``, role, ``after_role``, text and ``end``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    between_merged: str = "\n\n"

    def opening(self, role: Column) -> Column:
        """Render the header that precedes the text of a message."""
        return F.concat(F.lit(self.before_role), role, F.lit(self.after_role))

    def is_imitated_in(self, text: Column) -> Column:
        """Check whether the text contains the template's message start or end marker."""
        return text.contains(self.before_role) | text.contains(
            self.end.strip() or self.end
        )

    def empty_messages(self, roles: Column) -> Column:
        """Render an empty message for each role and concatenate them."""
        messages = F.transform(
            roles, lambda role: F.concat(self.opening(role), F.lit(self.end))
        )
        return F.array_join(messages, "")


def _collect_turns(turns: DataFrame, part: Column) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_FIELDS))).alias("turns")
    return turns.groupBy("key", part.cast("bigint").alias("part")).agg(sorted_turns)


def _resolve_boundary_states(parts: pa.Table, rules: TurnRules) -> pa.Table:
    """Derive the ``entry`` and ``exit`` states of one conversation's parts from their ``costs``."""
    parts = parts.sort_by("part")
    paths = find_min_cost_paths(
        START, (json.loads(costs.as_py()) for costs in parts["costs"])
    )
    _, exits = paths[rules.best_end(paths)]
    is_last = [False] * (len(parts) - 1) + [True]
    states = {"entry": [START, *exits[:-1]], "exit": exits, "is_last": is_last}
    return pa.table({"key": parts["key"], "part": parts["part"], **states})


def _split_long_conversations(
    turns: DataFrame, rules: TurnRules, part_turns: int
) -> DataFrame:
    @F.arrow_udf("string")
    def compute_costs(parts: pa.Array) -> pa.Array:
        def exit_costs(entry: str, roles: list) -> dict:
            return {
                end: (cost, end)
                for end, (cost, _) in rules.repairs(entry, roles).items()
            }

        tables = (
            {s: exit_costs(s, roles) for s in rules.successors}
            for roles in parts.to_pylist()
        )
        return pa.array(map(json.dumps, tables), pa.string())

    def resolve_states(conversation: pa.Table) -> pa.Table:
        return _resolve_boundary_states(conversation, rules)

    indexed = pin(
        turns.withColumns({"serial": F.monotonically_increasing_id(), "n": F.lit(1)})
    )
    numbered = with_running_totals(
        indexed, [*_TURN_FIELDS, "serial"], ["n"], by=["key"]
    )
    parts = pin(_collect_turns(numbered, F.expr(f"(running_n - 1) div {part_turns}")))
    part_costs = parts.select("key", "part", compute_costs("turns.role").alias("costs"))
    schema = f"{part_costs.drop('costs').schema.toDDL()}, entry string, exit string, is_last boolean"
    states = part_costs.groupBy("key").applyInArrow(resolve_states, schema)
    return parts.join(states, ["key", "part"])


def _plan_repairs(rules: TurnRules) -> Column:
    """Compute each part's repair cost, edits and the roles needed to end the conversation there."""

    @F.arrow_udf(from_arrow_type(_PLAN_TYPE))
    def plan_batch(roles: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        @lru_cache
        def plan_part(part_roles: tuple, entry: str, end: str | None) -> tuple:
            paths = rules.repairs(entry, part_roles)
            end = end or rules.best_end(paths)
            return *paths[end], rules.closing(end)

        sequences = map(tuple, roles.to_pylist())
        return pa.array(
            map(plan_part, sequences, entries.to_pylist(), exits.to_pylist()),
            _PLAN_TYPE,
        )

    return plan_batch.asNondeterministic()("turns.role", "entry", "exit")


def _render_parts(
    parts: DataFrame, rules: TurnRules, template: ChatTemplate
) -> DataFrame:
    edits = F.col("plan.edits")
    turns = F.col("turns")
    end = F.lit(template.end)

    def render_turn(edit: Column, index: Column) -> Column:
        is_first = (index == 0) & (F.col("part") == 0)
        header = template.empty_messages(edit["inserted"]), template.opening(
            edit["role"]
        )
        new_message = F.concat(F.when(is_first, "").otherwise(end), *header)
        prefix = F.when(edit["merged"], template.between_merged).otherwise(new_message)
        return F.concat(prefix, turns[index]["text"])

    def get_roles(edit: Column) -> Column:
        return F.when(~edit["merged"], F.array_append(edit["inserted"], edit["role"]))

    closing = F.when(F.col("is_last"), F.col("plan.closing")).otherwise(F.array())
    suffix = F.when(F.col("is_last"), F.concat(end, template.empty_messages(closing)))
    role_unchanged = F.zip_with(edits["role"], turns["role"], F.equal_null)
    return parts.withColumn("plan", _plan_repairs(rules)).select(
        "key.id",
        "part",
        F.size(turns).alias("n_turns"),
        F.size(F.array_remove(edits["merged"], False)).alias("n_merged"),
        F.size(F.array_remove(role_unchanged, True)).alias("n_relabelled"),
        F.size(F.concat(F.flatten(edits["inserted"]), closing)).alias("n_inserted"),
        (F.col("plan.cost") + rules.insert_cost * F.size(closing)).alias("cost"),
        F.concat(
            F.flatten(F.array_compact(F.transform(edits, get_roles))), closing
        ).alias("roles"),
        F.concat_ws("", F.transform(edits, render_turn), suffix).alias("text"),
        F.exists(turns["text"], template.is_imitated_in).alias("has_markers"),
    )


def format_conversations(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Repair and render conversations from rows of id, ``turn``, ``role`` and ``text``.

    Returns one row per part, with the id, the zero-based ``part``, counts of turns and of each edit
    type, the edit ``cost``, the ``roles`` of the messages that start in the part, and its ``text``.
    Concatenating a conversation's parts in order gives its transcript. Turn text is never modified,
    so ``has_markers`` flags parts in which a turn contains the template's own markers.

    No turns are dropped, including duplicates. Turns are sorted by number (nulls last), then by
    role and text. Roles are trimmed and lowercased; null or unknown roles get the lowest-cost role.
    Null text is treated as empty, and rows with a null id form a single conversation.
    """
    prepare_workers(turns.sparkSession)
    rows = turns.select(
        "turn",
        F.struct(column(id_column).alias("id")).alias("key"),
        F.col("turn").isNull().alias("unnumbered"),
        F.lower(F.trim(F.make_valid_utf8(F.col("role").cast("string")))).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    long_keys = pin(
        rows.groupBy("key").count().where(F.col("count") > part_turns).select("key")
    )
    defaults = {
        "entry": F.lit(START),
        "exit": F.lit(None).cast("string"),
        "is_last": F.lit(True),
    }
    parts = _collect_turns(lacking_keys(rows, long_keys), F.lit(0)).withColumns(
        defaults
    )
    if not long_keys.isEmpty():
        parts = parts.unionByName(
            _split_long_conversations(having_keys(rows, long_keys), rules, part_turns)
        )
    return _render_parts(parts, rules, template).withColumnRenamed("id", id_column)
