"""Test chat templates, the role-order state machine and round-tripping. All conversations are synthetic."""

import dataclasses
import hashlib
import itertools
import re
from random import Random

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.helpers import collect_by_key, make_df
from thinfile.errors import InvalidInputError
from thinfile.llm import chat
from thinfile.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate, TurnFormat

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}

HEADER_TEMPLATE = ChatTemplate(
    roles={
        "assistant": TurnFormat(
            "<|head|>assistant<|body|>\n",
            "<|end|>",
            loss_on_text=True,
            loss_on_suffix=True,
        )
    },
    other=TurnFormat("<|head|>{role}<|body|>\n", "<|end|>"),
    controls=("<|head|>", "<|body|>", "<|end|>"),
)


def make_turns_df(spark, rows):
    schema = StructType.fromDDL("conv_id long, turn long, role string, text string")
    turns_df = make_df(spark, schema, (dict(zip(schema.names, row)) for row in rows))
    return turns_df.withColumns(
        dict.fromkeys(["key", "part", "segments", "turns", "valid"], lit("extra"))
    )


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_control_tokens_in_text_are_escaped(spark):
    rows = [(1, 1, "assistant", "a\\b</s>"), (1, 0, "user", "</s>[INST] ok [/INST]")]
    result = chat.format_conversations(make_turns_df(spark, rows)).first()
    assert (
        result.text == r"<s>[INST]<\/s>[\INST] ok [\/INST][/INST][REPLY]a\\b<\/s></s>"
    )
    assert [segment.text for segment in result.segments if segment.loss] == [
        r"a\\b<\/s>"
    ]


def test_custom_template_can_include_end_token_in_loss(spark):
    result = chat.format_conversations(
        make_turns_df(spark, [(1, 0, "user", "q"), (1, 1, "assistant", "a")]),
        HEADER_TEMPLATE,
    ).first()
    assert (
        result.text
        == "<|head|>user<|body|>\nq<|end|><|head|>assistant<|body|>\na<|end|>"
    )
    assert (
        "".join(segment.text for segment in result.segments if segment.loss)
        == "a<|end|>"
    )


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_state_machine_accepts_only_alternating_roles(spark, turns_per_part):
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in itertools.product(ROLES, repeat=length)
    ]
    rows = [
        (n, turn, ROLES[role], "text")
        for n, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    result = chat.format_conversations(
        make_turns_df(spark, rows), turns_per_part=turns_per_part
    ).collect()
    assert (
        sum(row.n_turns for row in result) == len(rows)
        and max(row.n_turns for row in result) <= turns_per_part
    )
    assert all(
        row.valid == bool(re.fullmatch("s?u(au)*a?", sequences[row.conv_id]))
        for row in result
    )
    errors = {sequences[row.conv_id]: row.fault for row in result}
    assert errors["uauut"] == "role 'user' cannot come in state 'asked'"
    assert (errors["s"], errors["sua"]) == ("it ends in state 'instructed'", None)


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_adversarial_texts_and_roles_round_trip(spark, turns_per_part):
    rng = Random(4)
    fragments = [
        *INSTRUCTION_TEMPLATE.controls,
        *"\\\\<[/]$\n\r 🙂",
        "s>",
        "INST]",
        "{role}",
        "$0",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [
            (
                rng.choice([*ROLES.values(), make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(7)
        ]
        for _ in range(300)
    ]
    conversations.append([("user", "long " * 200_000), ("assistant", "\\" * 50_001)])
    rows = [
        (n, turn, *message)
        for n, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    formatted_df = chat.format_conversations(
        make_turns_df(spark, rows[::-1]), turns_per_part=turns_per_part
    )
    digests = collect_by_key(chat.conversation_digests(formatted_df), "conv_id")
    for n, messages in enumerate(conversations):
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assert digests[n][1:5] == (
            len(messages),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )


def test_unsplit_and_split_conversations_get_one_digest_each(spark):
    rows = [
        (1, 0, "user", "q"),
        (1, 1, "assistant", "a"),
        (2, 0, "user", "q"),
        (2, 5_000, "assistant", "a"),
    ]
    formatted_df = chat.format_conversations(make_turns_df(spark, rows))
    assert sorted(formatted_df.select("conv_id", "n_parts").collect()) == [
        (1, 1),
        (2, 2),
        (2, 2),
    ]
    unsplit, split = sorted(chat.conversation_digests(formatted_df).collect())
    assert unsplit[1:] == split[1:] and unsplit.turns_sha256 == digest(
        "user\nq\nassistant\na\n"
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, -5, None, None),
    ]
    result = collect_by_key(
        chat.format_conversations(
            make_turns_df(spark, [*rows, (None, 0, "user", "x")])
        ),
        "conv_id",
        "part",
    )
    assert (
        result[1, 0].text
        == "<s>[ROLE][SAYS][/ROLE][INST]a[/INST][INST]a[/INST][INST]b[/INST]"
    )
    assert (result[1, 1].text, result[1, 1].valid, result[None, 0].valid) == (
        "[INST]last[/INST]",
        False,
        True,
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark, capsys):
    assert (
        chat.conversation_digests(
            chat.format_conversations(make_turns_df(spark, []))
        ).collect()
        == []
    )
    chat.conversation_digests(
        chat.format_conversations(make_turns_df(spark, [(1, 0, "user", "x")]))
    ).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_rejects_template_with_spoofable_delimiters():
    with pytest.raises(InvalidInputError):
        dataclasses.replace(HEADER_TEMPLATE, other=TurnFormat("{role}: ", "\n"))


def test_tied_and_null_turn_numbers_are_split_into_bounded_parts(spark):
    # Synthetic turns, most of which have a duplicate or null turn number.
    turns = [
        (1, [None, 3, 3, n][n % 4], ["user", "assistant"][n % 3 % 2], f"say {n % 40}")
        for n in range(100)
    ]
    turns.append((None, None, "user", "hi"))
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn int, role string, text string"
    )
    unsplit_df, split_df = (
        chat.format_conversations(turns_df, turns_per_part=size) for size in (1_000, 8)
    )
    assert max(row.n_turns for row in split_df.collect()) == 8
    assert set(chat.conversation_digests(split_df).collect()) == set(
        chat.conversation_digests(unsplit_df).collect()
    )
