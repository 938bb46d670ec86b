"""Conversation formatting for supervised training, using only built-in Spark functions.

A ``TurnStateMachine`` is a finite-state machine over roles that validates turn order. A ``ChatTemplate`` defines the
delimiters around each role's text and which segments are included in the loss. Both are plain data.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from thinfile.errors import InvalidInputError
from thinfile.operators.joins import fits_broadcast
from thinfile.operators.ranking import rank_within_group
from thinfile.session import checkpoint

# Maximum turns of a conversation per output row. A row's turn numbers all fall in one bucket of this width.
TURNS_PER_PART = 1024

_ROLE_PLACEHOLDER = "{role}"
_REJECTED_PREFIX = "rejected: "


def _literal_map(entries: Mapping[str, Column]) -> Column:
    return create_map(
        *(item for key, value in entries.items() for item in (lit(key), value))
    )


@dataclass(frozen=True)
class TurnStateMachine:
    """State transitions for each allowed role. Any other role leads to a rejected state that describes the error."""

    start: str
    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]

    def outcomes(self, roles: Column) -> Column:
        """Map every state to the state reached after ``roles``. The maps of consecutive parts can be composed."""
        transition_table = {
            f"{state} {role}": lit(target)
            for state, by_role in self.transitions.items()
            for role, target in by_role.items()
        }
        states = {
            self.start,
            *(
                state
                for by_role in self.transitions.values()
                for state in by_role.values()
            ),
        }

        def step(state: Column, role: Column) -> Column:
            error_state = concat(
                lit(f"{_REJECTED_PREFIX}role '"),
                role,
                lit("' cannot come in state '"),
                state,
                lit("'"),
            )
            next_state = try_element_at(
                _literal_map(transition_table), concat_ws(" ", state, role)
            )
            return when(state.startswith(_REJECTED_PREFIX), state).otherwise(
                coalesce(next_state, error_state)
            )

        return _literal_map(
            {state: aggregate(roles, lit(state), step) for state in sorted(states)}
        )

    def fault(self, outcomes: Column) -> Column:
        """Return a conversation's first validation error from the ordered ``outcomes`` of its parts; null if valid."""
        final_state = aggregate(
            outcomes,
            lit(self.start),
            lambda state, outcome: coalesce(try_element_at(outcome, state), state),
        )
        incomplete_error = when(
            ~final_state.isin(*self.accepting),
            concat(lit("it ends in state '"), final_state, lit("'")),
        )
        return when(
            final_state.startswith(_REJECTED_PREFIX),
            substr(final_state, lit(len(_REJECTED_PREFIX) + 1)),
        ).otherwise(incomplete_error)


@dataclass(frozen=True)
class TurnFormat:
    """The prefix and suffix around a turn's text, and whether the text and suffix are included in the loss."""

    prefix: str
    suffix: str
    loss_on_text: bool = False
    loss_on_suffix: bool = False

    @property
    def pattern(self) -> str:
        """A regex matching one turn. It captures the role (empty if the prefix has no placeholder) and the text."""
        before, placeholder, after = self.prefix.partition(_ROLE_PLACEHOLDER)
        return f"{re.escape(before)}({'.*?' if placeholder else ''}){re.escape(after)}(.*?){re.escape(self.suffix)}"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn format for each known role, plus a fallback format with ``{role}`` in its prefix.

    ``controls`` are the special tokens. Every prefix and suffix must contain one, and none may appear unescaped in text.
    """

    roles: Mapping[str, TurnFormat]
    other: TurnFormat
    controls: tuple[str, ...]
    begin: str = ""

    def __post_init__(self) -> None:
        formats = [*self.roles.values(), self.other]
        delimiters = [
            delimiter for fmt in formats for delimiter in (fmt.prefix, fmt.suffix)
        ]
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise InvalidInputError(
                "A control string needs two characters or more, and no backslash"
            )
        if not all(
            any(control in delimiter for control in self.controls)
            for delimiter in delimiters
        ):
            raise InvalidInputError(
                "Every prefix and suffix must hold a control string, or a text could imitate it"
            )
        if _ROLE_PLACEHOLDER not in self.other.prefix or len(
            {fmt.prefix for fmt in formats}
        ) < len(formats):
            raise InvalidInputError(
                f"Each role needs a prefix of its own, and that of other roles must hold {_ROLE_PLACEHOLDER}"
            )

    def escape(self, text: Column) -> Column:
        """Double every backslash and insert a backslash after the first character of every control string."""
        control_pattern = "|".join(map(re.escape, self.controls))
        return regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse ``escape``, restoring the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def _by_role(
        self,
        predicate: Callable[[str, TurnFormat], Column],
        value_fn: Callable[..., Column],
    ) -> Column:
        """Return ``value_fn(role, format)`` for the first role matching ``predicate``, else ``value_fn(None, other)``."""
        cases = reversed(
            [
                (predicate(role, fmt), value_fn(role, fmt))
                for role, fmt in self.roles.items()
            ]
        )
        return reduce(
            lambda acc, case: when(*case).otherwise(acc),
            cases,
            value_fn(None, self.other),
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Format one turn as prefix, text and suffix segments, each a struct of ``text`` and ``loss``."""

        def build_segments(_: str | None, fmt: TurnFormat) -> Column:
            prefix = replace(lit(fmt.prefix), lit(_ROLE_PLACEHOLDER), self.escape(role))
            parts = [
                (prefix, False),
                (self.escape(text), fmt.loss_on_text),
                (lit(fmt.suffix), fmt.loss_on_suffix),
            ]
            return array(
                *(
                    struct(part.alias("text"), lit(loss).alias("loss"))
                    for part, loss in parts
                )
            )

        return self._by_role(lambda name, _: role == name, build_segments)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each a struct of ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            def extract_fields(name: str | None, fmt: TurnFormat) -> Column:
                role, text = (
                    self.unescape(regexp_extract(turn, rf"(?s)\A{fmt.pattern}\z", n))
                    for n in (1, 2)
                )
                return struct(
                    (role if name is None else lit(name)).alias("role"),
                    text.alias("text"),
                )

            return self._by_role(
                lambda name, fmt: turn.startswith(
                    fmt.prefix.replace(_ROLE_PLACEHOLDER, name)
                ),
                extract_fields,
            )

        turn_pattern = "|".join(
            fmt.pattern for fmt in [*self.roles.values(), self.other]
        )
        return transform(
            regexp_extract_all(formatted, lit(f"(?s){turn_pattern}"), 0), parse_turn
        )


# An optional system turn, then alternating user and assistant turns. The last user turn may be unanswered.
ALTERNATING_TURNS = TurnStateMachine(
    start="start",
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=frozenset({"asked", "answered"}),
)

# Bracket-delimited instruction format. Only the assistant's text is included in the loss.
INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": TurnFormat("[SYS]", "[/SYS]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[REPLY]", "</s>", loss_on_text=True),
    },
    other=TurnFormat("[ROLE]{role}[SAYS]", "[/ROLE]"),
    controls=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[SAYS]",
        "[/ROLE]",
    ),
)


def _split_oversized_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign ``slice`` numbers to split any ``key`` that has too many rows due to duplicate or null turn numbers."""
    oversized_keys = checkpoint(
        rows.groupBy("key").count().where(col("count") > turns_per_part).select("key")
    )
    if oversized_keys.isEmpty():
        return rows
    oversized_keys = (
        broadcast(oversized_keys) if fits_broadcast(oversized_keys) else oversized_keys
    )
    oversized_rows = rows.join(oversized_keys, "key", "left_semi").withColumn(
        "one", lit(1)
    )
    sliced_key = col("key").withField(
        "slice", call_function("div", col("rank_no") - 1, lit(turns_per_part))
    )
    sliced = rank_within_group(
        oversized_rows, "key", ["turn", "role", "text"], "one"
    ).withColumn("key", sliced_key)
    return rows.join(oversized_keys, "key", "left_anti").unionByName(
        sliced.select(*rows.columns)
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    state_machine: TurnStateMachine = ALTERNATING_TURNS,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text with a loss flag per segment.

    Returns ``conv_id``, ``part``, ``n_parts``, ``n_turns``, ``valid``, ``fault``, ``segments`` and ``text`` (the
    concatenated segments). Each conversation produces one row, unless its turn numbers cross a multiple of
    ``turns_per_part``, in which case it is split across rows so that a very long conversation cannot overload one task.
    ``valid`` and ``fault`` always apply to the whole conversation. Conversations with an invalid turn order are still
    formatted, so the caller can keep or drop them.

    A null text or role is treated as empty. Null turn numbers sort last, and rows with duplicate turn numbers are all
    kept, ordered by role and text. Rows with a null ``conv_id`` form a single conversation. Turns sharing a number are
    also split across rows if they exceed the limit. Other columns are ignored, and empty input produces no rows.
    """
    if turns_per_part < 1:
        raise InvalidInputError(f"turns_per_part must be above 0, not {turns_per_part}")
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    bucket_cols = call_function("div", turn_number, lit(turns_per_part)).alias(
        "range"
    ), lit(0).cast("long").alias("slice")
    rows = turns.select(
        struct("conv_id", *bucket_cols).alias("key"),
        turn_number.alias("turn"),
        "role",
        "text",
    )
    rows = _split_oversized_parts(rows.fillna("", ["role", "text"]), turns_per_part)

    # Run the state machine on roles only, so that the text is shuffled just once.
    roles = rows.groupBy("key").agg(
        sort_array(collect_list(struct("turn", "role"))).alias("turns")
    )
    part_outcomes = roles.select(
        "key", state_machine.outcomes(col("turns.role")).alias("outcomes")
    )
    sorted_outcomes = array_sort(
        collect_list(struct("*")),
        lambda a, b: when(a["key"] < b["key"], -1).otherwise(1),
    )
    conversations = part_outcomes.groupBy("key.conv_id").agg(
        sorted_outcomes.alias("runs")
    )
    validated = conversations.select(
        col("runs.key").alias("keys"),
        state_machine.fault(col("runs.outcomes")).alias("fault"),
    )
    validation_results = validated.select(
        "fault", size("keys").alias("n_parts"), posexplode("keys").alias("part", "key")
    )

    parts = rows.groupBy("key").agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )
    bos_segment = struct(
        when(col("part") == 0, template.begin).otherwise("").alias("text"),
        lit(False).alias("loss"),
    )
    turn_segments = flatten(
        transform("turns", lambda turn: template.segments(turn["role"], turn["text"]))
    )
    segments = F.filter(
        concat(array(bos_segment), turn_segments), lambda segment: segment["text"] != ""
    )
    formatted = parts.join(validation_results, "key").select(
        "key.conv_id",
        "part",
        "n_parts",
        size("turns").cast("long").alias("n_turns"),
        isnull("fault").alias("valid"),
        "fault",
        segments.alias("segments"),
    )
    return formatted.withColumn("text", array_join("segments.text", ""))


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Summarize the output of ``format_conversations`` as one row of counts and SHA-256 digests per conversation.

    ``n_turns`` and ``turns_sha256`` come from parsing the formatted text; the digest covers each turn's role and text,
    each followed by a newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped segments included in the loss.
    Digests cannot be computed per part and merged, so each conversation must fit in a single row here. Only multi-part
    conversations are shuffled.
    """
    turns = template.parse(col("text"))
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_texts = transform(
        F.filter("segments", lambda segment: segment["loss"]),
        lambda segment: template.unescape(segment["text"]),
    )
    part = struct(
        "part", lines.alias("lines"), array_join(loss_texts, "").alias("learned")
    )
    key_cols = ["conv_id", "valid", "fault"]
    length = F.length("text").cast("long")
    is_single_part = col("n_parts") == 1
    single_part = formatted.where(is_single_part).select(
        *key_cols, array(part).alias("parts"), length.alias("formatted_chars")
    )
    multi_part = (
        formatted.where(~is_single_part)
        .groupBy(*key_cols)
        .agg(sort_array(collect_list(part)), F.sum(length))
    )
    all_lines = flatten("parts.lines")
    all_loss_text = array_join("parts.learned", "")
    return single_part.union(multi_part).select(
        "conv_id",
        size(all_lines).cast("long").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(all_loss_text).cast("long").alias("loss_chars"),
        sha2(all_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
        "fault",
    )
