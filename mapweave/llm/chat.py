"""Converts conversations into token sequences with loss masks.

Each message is encoded independently and the template's special tokens are inserted as reserved ids, so no token
crosses a turn boundary and message text cannot inject a special token. Special token strings that appear in a
message are also escaped, which keeps the rendered string as unambiguous as the ids.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mapweave.functions.batch import WorkerResource
from mapweave.kernels.arrays import offsets
from mapweave.llm.batches import (
    rows_to_batches,
    chunk_by_size,
    apply_in_chunks,
    iter_rows,
    make_struct_array,
)
from mapweave.llm.bpe import RANKS, Codec, shared_codec
from mapweave.llm.columns import sanitize_text, expand_struct
from mapweave.llm.vocabularies import TOKEN_ID
from mapweave.operators.balance import adaptive_join

_DECODED_SCHEMA = "turns array<struct<role string, text string>>, trained_text string"
_ARROW_TURNS = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


@dataclass(frozen=True)
class ChatTemplate:
    """The special tokens that delimit turns.

    Each token must have at least two characters and no backslash, and each role needs a unique opening token.
    Roles not in ``roles`` use the tokens in ``other``: before the role, before the text and after the text.
    The loss mask covers messages from ``trained_role``, plus their closing tokens if ``train_on_stop`` is set.
    """

    begin: str = "<s>"
    roles: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    trained_role: str = "assistant"
    train_on_stop: bool = False

    @property
    def marks(self) -> list[str]:
        """All special tokens in id order. Their ids start after the last vocabulary id."""
        return list(
            dict.fromkeys(
                [
                    self.begin,
                    *(token for pair in self.roles.values() for token in pair),
                    *self.other,
                ]
            )
        )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    ranks: str = RANKS,
    *,
    turns_per_block: int = 1024,
    chars_per_part: int = 1 << 20,
    read_back: bool = False,
) -> DataFrame:
    """Assemble rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training sequences.

    Returns ``conv_id``, ``block``, ``part``, the rendered ``text``, its ``token_ids`` and a ``loss_mask`` with
    one byte per id. A typical conversation produces one row. To limit skew and memory use for very large ones,
    a new sequence starts at each multiple of ``turns_per_block`` and after the turn that reaches
    ``chars_per_part`` characters. Sort by ``block`` (nulls last) and ``part`` to restore the order; turns are never
    split or dropped. ``oversized`` flags conversations that reach either limit, and filtering on it skips processing
    the rest. If ``read_back`` is set, the output of :func:`read_chats` is added in the same pass.

    A null role or text is treated as empty, null turns sort last, and null ids form one conversation. Ties on ``turn``
    are broken by role and text, and duplicates are preserved. Other columns are ignored. Empty input gives empty output.
    """
    block = floor(col("turn") / turns_per_block).cast("long").alias("block")
    sanitized_df = turns_df.select(
        sanitize_text().alias("text"),
        sanitize_text("role").alias("role"),
        "conv_id",
        block,
        "turn",
    )
    schema_ddl = (
        "block long, part long, text string, token_ids binary, loss_mask binary"
    )
    schema = StructType([sanitized_df.schema[2], *StructType.fromDDL(schema_ddl)])
    codec = shared_codec(turns_df.sparkSession, ranks)
    assemble = partial(
        _assemble, codec, template, chars_per_part, to_arrow_schema(schema)
    )
    if read_back:
        assemble = partial(
            _assemble_and_decode, assemble, partial(_decode_sequences, codec, template)
        )
        schema = StructType([*schema, *StructType.fromDDL(_DECODED_SCHEMA)])
    keyed_df = sanitized_df.withColumn("key", xxhash64("conv_id"))
    flagged_df = adaptive_join(
        keyed_df, _find_oversized_conversations(keyed_df, chars_per_part), "key", "left"
    ).fillna({"oversized": False})

    def build_sequences(oversized: bool) -> DataFrame:
        subset_df = (
            flagged_df.where(col("oversized") == oversized)
            .select(*sanitized_df.columns)
            .repartition("conv_id", "block")
        )
        sorted_df = subset_df.sortWithinPartitions(
            "conv_id", "block", "turn", "role", "text"
        ).drop("turn")
        return sorted_df.mapInArrow(assemble, schema).withColumn(
            "oversized", lit(oversized)
        )

    return build_sequences(False).union(build_sequences(True))


def read_chats(
    sequences_df: DataFrame, template: ChatTemplate = ChatTemplate(), ranks: str = RANKS
) -> DataFrame:
    """Decode each sequence's ``token_ids`` and ``loss_mask`` into ``turns`` and ``trained_text`` columns.

    Each turn has a ``role`` and a ``text``, and all text is unescaped. Null ids are treated as empty, and a null mask
    selects no tokens. All rows are preserved, including duplicates, and empty input gives empty output. Other columns
    pass through unless an output overwrites them. No shuffle is required.
    """
    decode = partial(
        _decode_sequences, shared_codec(sequences_df.sparkSession, ranks), template
    )
    return expand_struct(
        sequences_df,
        apply_in_chunks(decode, _DECODED_SCHEMA, col("token_ids"), col("loss_mask")),
    )


def _find_oversized_conversations(
    turns_df: DataFrame, chars_per_part: int
) -> DataFrame:
    """Return the ``key`` of each conversation that spans multiple blocks or reaches ``chars_per_part``.

    Blocks are hashed to make the comparison null-safe.
    """
    block_hash = xxhash64("block")
    turn_size = 1 + length("role") + length("text")
    reaches_limit = (F.min(block_hash) != F.max(block_hash)) | (
        F.sum(turn_size) >= chars_per_part
    )
    return (
        turns_df.groupBy("key").agg(reaches_limit.alias("oversized")).where("oversized")
    )


def _decode_sequences(
    codec: WorkerResource,
    template: ChatTemplate,
    token_ids: pa.Array,
    loss_masks: pa.Array,
) -> pa.Array:
    chat_codec = ChatCodec(codec.get(), template)
    sequences = token_ids.fill_null(b"").to_pylist()
    ids_and_masks = zip(sequences, loss_masks.to_pylist())
    return make_struct_array(
        turns=pa.array(
            [list(chat_codec.turns(ids)) for ids in sequences], _ARROW_TURNS
        ),
        trained_text=pa.array(
            [
                chat_codec.trained_text(ids, mask) if ids and mask else ""
                for ids, mask in ids_and_masks
            ]
        ),
    )


def _assemble_and_decode(
    assemble: Callable, read: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in assemble(batches):
        decoded = read(batch["token_ids"], batch["loss_mask"])
        yield pa.record_batch(
            batch.columns + decoded.flatten(),
            names=batch.schema.names + decoded.type.names,
        )


def _assemble(
    codec: WorkerResource,
    template: ChatTemplate,
    chars_per_part: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chat_codec = ChatCodec(codec.get(), template)
    parts = (
        ((*key, part_index), part)
        for key, rows in groupby(iter_rows(batches), lambda row: row[2:])
        for part_index, part in enumerate(_split_conversation(rows, chars_per_part))
    )
    for chunk in chunk_by_size(
        parts, lambda item: sum(len(text) + 1 for _, text in item[1])
    ):
        keys, conversations = zip(*chunk)
        yield from rows_to_batches(
            (
                key + sequence
                for key, sequence in zip(keys, chat_codec.assemble(conversations))
            ),
            schema,
        )


def _split_conversation(
    rows: Iterable[tuple], chars_per_part: int
) -> Iterator[list[tuple[str, str]]]:
    part, size = [], 0
    for text, role, *_ in rows:
        part.append((role, text))
        size += 1 + len(role) + len(text)
        if size >= chars_per_part:
            yield part
            part, size = [], 0
    if part:
        yield part


class _Segment(NamedTuple):
    text: str
    is_mark: bool
    trained: bool = False


class ChatCodec:
    """Encodes and decodes chat sequences for a given template and vocabulary."""

    def __init__(self, codec: Codec, template: ChatTemplate = ChatTemplate()):
        self._codec = codec
        self._template = template
        self._marks = template.marks
        self._first_reserved = len(codec.tokens)
        self._reserved = {
            token: TOKEN_ID.type(token_id).tobytes()
            for token_id, token in enumerate(self._marks, self._first_reserved)
        }
        self._roles = {
            start_token: role for role, (start_token, _) in template.roles.items()
        }
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in self._marks
        )
        self._unsafe = re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, text: str) -> str:
        """Double each backslash and insert a backslash after the first character of each special token."""
        return self._unsafe.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def assemble(
        self, conversations: Iterable[Iterable[tuple[str, str]]]
    ) -> Iterator[tuple[str, bytes, bytes]]:
        """Yield the rendered text, packed token ids and loss mask for each conversation of ``(role, text)`` pairs."""
        segment_lists = [list(self._segments(turns)) for turns in conversations]
        contents = (
            segment.text
            for segments in segment_lists
            for segment in segments
            if not segment.is_mark
        )
        encoded = iter(self._codec.encode_all(contents).to_pylist())
        for segments in segment_lists:
            ids = [
                self._reserved[text] if is_special else next(encoded)
                for text, is_special, _ in segments
            ]
            *starts, end = offsets([len(packed) // TOKEN_ID.itemsize for packed in ids])
            # The mask only changes at segment boundaries, so build it as a cumulative sum of those deltas.
            deltas = np.bincount(
                starts,
                np.diff([segment.trained for segment in segments], prepend=0),
                end,
            )
            yield "".join(segment.text for segment in segments), b"".join(
                ids
            ), deltas.cumsum().astype(bool).tobytes()

    def turns(self, token_ids: bytes) -> Iterator[tuple[str, str]]:
        """Decode a sequence into its original ``(role, text)`` pairs."""
        sections = self._sections(np.frombuffer(token_ids, TOKEN_ID))
        for special_token, text in sections:
            if special_token in self._roles:
                yield self._roles[special_token], text
            elif special_token == self._template.other[0]:
                yield text, next(sections)[1]

    def trained_text(self, token_ids: bytes, loss_mask: bytes) -> str:
        """Return the unescaped text of the tokens selected by the loss mask."""
        ids = np.frombuffer(token_ids, TOKEN_ID)[np.frombuffer(loss_mask, bool)]
        return "".join(
            special_token + text for special_token, text in self._sections(ids)
        )

    def _segments(self, turns: Iterable[tuple[str, str]]) -> Iterator[_Segment]:
        template = self._template
        yield _Segment(template.begin, is_mark=True)
        for role, text in turns:
            if role not in template.roles:
                yield _Segment(template.other[0], is_mark=True)
                yield _Segment(self.escape(role), is_mark=False)
            start_token, end_token = template.roles.get(role, template.other[1:])
            is_trained = role == template.trained_role
            yield _Segment(start_token, is_mark=True)
            yield _Segment(self.escape(text), is_mark=False, trained=is_trained)
            yield _Segment(
                end_token, is_mark=True, trained=is_trained and template.train_on_stop
            )

    def _sections(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Yield each special token with the text that follows it. Leading text is paired with an empty token."""
        positions = np.flatnonzero(ids >= self._first_reserved).tolist()
        for pos, end in zip([-1, *positions], [*positions, len(ids)]):
            special_token = (
                self._marks[ids[pos] - self._first_reserved] if pos >= 0 else ""
            )
            yield special_token, (
                self.unescape(self._codec.decode(ids[pos + 1 : end]).decode())
                if end > pos + 1
                else ""
            )
