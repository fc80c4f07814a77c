"""Tests for chat formatting. All conversation turns are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit, spark_partition_id

from mapweave.llm import format_chats, read_chats
from mapweave.llm.bpe import Codec
from mapweave.llm.chat import ChatCodec, ChatTemplate
from mapweave.llm.jobs import chat_digests
from tests.llm import brute_force, corpus
from tests.support import build
from tests.support.compare import assert_same_rows, collect_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE_MARKERS = ChatTemplate().marks
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        [*TEMPLATE_MARKERS, "\\", "<", "[", "/s>", "INST]", " ", "\n", "é", "ok"]
    )
).map("".join)


@pytest.fixture(scope="module")
def codec():
    return Codec(brute_force.ranks())


def expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = [row[1:] for row in rows if row[0] == conv_id]
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in turns
        )
        trained_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        yield conv_id, len(turns), brute_force.sha256(transcript), len(
            trained_text
        ), brute_force.sha256(trained_text)


def test_markers_use_reserved_ids_and_loss_mask_selects_only_replies(codec):
    text, ids, mask = next(
        ChatCodec(codec).assemble([[("user", "Hello"), ("assistant", "Hello world")]])
    )
    assert text == "<s>[INST]Hello[/INST][REPLY]Hello world</s>"
    assert np.frombuffer(ids, "<u4").tolist() == [
        50256,
        50259,
        15496,
        50260,
        50261,
        15496,
        995,
        50262,
    ]
    assert list(mask) == [0, 0, 0, 0, 0, 1, 1, 0]
    *_, mask = next(
        ChatCodec(codec, ChatTemplate(train_on_stop=True)).assemble(
            [[("assistant", ""), ("user", "")]]
        )
    )
    assert list(mask) == [0, 0, 1, 0, 0]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=6,
    )
)
def test_text_and_role_cannot_inject_template_markers(codec, turns):
    chat_codec = ChatCodec(codec)
    text, ids, mask = next(chat_codec.assemble([turns]))
    assert list(chat_codec.turns(ids)) == turns
    assert chat_codec.trained_text(ids, mask) == "".join(
        content for role, content in turns if role == "assistant"
    )
    assert sum(map(text.count, TEMPLATE_MARKERS)) == np.count_nonzero(
        np.frombuffer(ids, "<u4") >= 50256
    )


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], text)
        for turn, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, -5, None, "first"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ] * 2
    rows += [
        (None, 0, "tool", "</s>"),
        (None, None, None, None),
        (3, 2**40, "assistant", corpus.prose(1, 30_000)),
    ]
    sequences_df = format_chats(
        corpus.with_conflicting_columns(
            build.table(spark, rows, TURN_SCHEMA)
        ).withColumn("block", lit(1))
    )
    assert_same_rows(
        chat_digests(sequences_df).drop("formatted_chars"), expected_digests(rows)
    )
    assert chat_digests(format_chats(build.table(spark, [], TURN_SCHEMA))).isEmpty()


def test_large_conversation_is_split_into_bounded_rows_across_partitions(
    spark, low_limits
):
    rows = [(7, turn // 3, "assistant", f"reply {turn}") for turn in range(3000)] + [
        (8, 0, "user", "hi")
    ]
    sequences_df = format_chats(
        build.table(spark, rows, TURN_SCHEMA), turns_per_block=50, chars_per_part=500
    )
    partition_ids, lengths = zip(
        *collect_rows(
            sequences_df.where("conv_id = 7").select(
                spark_partition_id(), length("text")
            )
        )
    )
    assert len(set(partition_ids)) > 4 and max(lengths) < 700
    digests_df = chat_digests(sequences_df)
    assert_same_rows(digests_df.drop("formatted_chars"), expected_digests(rows))
    assert digests_df.where("conv_id = 7").first().formatted_chars == sum(lengths)


def test_only_oversized_conversations_span_multiple_rows(spark, any_limits):
    rows = [
        (1, 0, "user", "hi"),
        (1, 3, "assistant", "ho"),
        (2, 3, "user", "a"),
        (2, 4, "assistant", "b"),
    ]
    rows += [
        (3, 0, "user", "x" * 40),
        (3, 1, "assistant", "y"),
        (None, 0, "user", "c"),
        (None, None, "user", "d"),
    ]
    rows += [(4, None, "assistant", "e")] * 2
    sequences_df = format_chats(
        build.table(spark, rows, TURN_SCHEMA),
        turns_per_block=4,
        chars_per_part=40,
        read_back=True,
    )
    expected_counts = [
        (1, False, 1),
        (2, True, 2),
        (3, True, 2),
        (None, True, 2),
        (4, False, 1),
    ]
    assert_same_rows(
        sequences_df.groupBy("conv_id", "oversized").count(), expected_counts
    )
    assert_same_rows(
        chat_digests(sequences_df.repartition(3)).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_digests_assemble_each_conversation_once(spark, capsys):
    chat_digests(
        format_chats(build.table(spark, [(1, 0, "user", "hi")], TURN_SCHEMA))
    ).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 3


def test_read_chats_handles_null_ids_and_masks(spark, codec):
    _, ids, mask = next(ChatCodec(codec).assemble([[("assistant", "</s>")]]))
    rows = [(ids, mask, "mine"), (ids, None, "mine"), (None, mask, "mine")]
    decoded_df = read_chats(
        build.table(spark, rows, "token_ids binary, loss_mask binary, turns string")
    )
    texts_df = decoded_df.selectExpr("array_join(turns.text, '')", "trained_text")
    assert_same_rows(texts_df, [("</s>", "</s>"), ("</s>", ""), ("", "")])
