"""Chat formatting: render conversations as training texts with a loss mask.

Rendering is vectorized over all turns in a batch. Offsets are computed from the segment lengths, then markers,
roles and texts are scattered into a single buffer that backs the Arrow result.
"""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import (
    CHUNK_BYTES,
    lengths_to_offsets,
    ranges,
    to_byte_buffer,
    to_list_array,
    to_string_array,
)
from lotwise.llm.documents import or_empty
from lotwise.primitives.ordered import OrderedGroups

_FORMATTED_SCHEMA = (
    "struct<text: string, loss_spans: array<struct<start: bigint, end: bigint>>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `begin`, role, `body`, text and `end`.

    Within roles and texts, `escape` is doubled and is also inserted after the first character of any marker.
    Escaped content therefore never contains a marker, and unescaping restores the original.
    """

    begin: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"
    escape: str = "\\"

    def __post_init__(self):
        first_chars = {marker[:1] for marker in self.markers}
        remaining_chars = "".join(marker[1:] for marker in self.markers)
        if len(self.escape) != 1 or not "".join([self.escape, *first_chars]).isascii():
            raise ValueError(
                "the escape and the first character of each marker must be single ASCII characters"
            )
        if (
            self.escape in "".join(self.markers)
            or first_chars & set(remaining_chars)
            or min(map(len, self.markers)) < 2
        ):
            raise ValueError(
                "markers need two characters or more, and none may hold the escape or another's start"
            )
        if any(
            marker.startswith(other) for marker, other in permutations(self.markers, 2)
        ):
            raise ValueError("no marker may begin with another")

    @property
    def markers(self) -> tuple[str, str, str]:
        """The `begin`, `body` and `end` delimiters."""
        return self.begin, self.body, self.end

    def unescape(self, content: str) -> str:
        """Restore an escaped role or text to its original value."""
        return re.sub(f"{re.escape(self.escape)}(.)", r"\1", content, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield `(role, text)` for each turn of a formatted conversation."""
        for turn in re.finditer(
            "(.*?)".join(map(re.escape, self.markers)), formatted, re.DOTALL
        ):
            yield self.unescape(turn[1]), self.unescape(turn[2])


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `text` and `loss_spans`.

    Each loss span is the code point range [`start`, `end`) of one escaped text whose role is in `trained_roles`.
    Conversations longer than `turns_per_part` turns are split into parts, numbered from 0, that concatenate to the
    full text. This bounds row and task size regardless of conversation length.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept. A null role or text is
    treated as empty, and rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    input_df = turns_df.select(
        "conv_id",
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    sort_keys = [F.isnull("turn"), "turn", "role", "text"]
    parts_df = (
        OrderedGroups(["conv_id"], like=turns_df)
        .numbered(input_df, sort_keys, "place")
        .groupBy("conv_id", F.expr(f"(place - 1) DIV {turns_per_part}").alias("part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "turns"
            )
        )
    )

    def format_batch(chats: pa.Array) -> pa.Array:
        _, text_offsets = to_byte_buffer(chats.flatten().field("text"))
        starts = text_offsets[lengths_to_offsets(chats.value_lengths().to_numpy())[:-1]]
        chunk_bounds = [
            *np.unique(starts // CHUNK_BYTES, return_index=True)[1],
            len(chats),
        ]
        return pa.concat_arrays(
            [
                _render_chats(chats[a:b], template, trained_roles)
                for a, b in zip(chunk_bounds, chunk_bounds[1:])
            ]
        )

    formatted_df = parts_df.withColumn(
        "chat", F.arrow_udf(format_batch, _FORMATTED_SCHEMA)("turns")
    )
    return formatted_df.select("conv_id", "part", "chat.text", "chat.loss_spans")


class _Content:
    """The roles or texts of a batch of turns, with the positions that need escaping."""

    def __init__(self, values: pa.Array, template: ChatTemplate):
        self.data, self.offsets = to_byte_buffer(values)
        needs_escape = self.data == ord(template.escape)
        for marker in map(str.encode, template.markers):
            matches = np.flatnonzero(self.data == marker[0])
            matches = matches[
                matches + len(marker)
                <= self.offsets[np.searchsorted(self.offsets, matches, "right")]
            ]
            for i, byte in enumerate(marker):
                matches = matches[self.data[matches + i] == byte]
            needs_escape[matches + 1] = True
        self.escapes_before = lengths_to_offsets(needs_escape)
        self.lengths = np.diff(self.offsets + self.escapes_before[self.offsets])

    def scatter(self, buffer: np.ndarray, starts: np.ndarray) -> None:
        """Copy each value into `buffer` at its start offset, leaving a gap for every escape character."""
        positions = ranges(
            starts - self.escapes_before[self.offsets[:-1]], np.diff(self.offsets)
        )
        buffer[positions + self.escapes_before[1:]] = self.data


class _Marker:
    """A template delimiter, which is identical in every turn."""

    def __init__(self, marker: str, num_turns: int):
        self.data = np.frombuffer(marker.encode(), np.uint8)
        self.lengths = np.full(num_turns, len(self.data))

    def scatter(self, buffer: np.ndarray, starts: np.ndarray) -> None:
        """Copy the marker into `buffer` at each start offset."""
        buffer[starts[:, None] + np.arange(len(self.data))] = self.data


def _render_chats(
    chats: pa.Array, template: ChatTemplate, trained_roles: Collection[str]
) -> pa.Array:
    turns = chats.flatten()
    turn_offsets = lengths_to_offsets(chats.value_lengths().to_numpy())
    begin, body, end = (_Marker(marker, len(turns)) for marker in template.markers)
    segments = [
        begin,
        _Content(turns.field("role"), template),
        body,
        _Content(turns.field("text"), template),
        end,
    ]

    offsets = lengths_to_offsets(
        np.column_stack([segment.lengths for segment in segments]).ravel()
    )
    starts = offsets[:-1].reshape(-1, len(segments)).T
    # Prefill with the escape character, so the gaps left by `scatter` become escapes.
    buffer = np.full(offsets[-1], ord(template.escape), np.uint8)
    for segment, segment_starts in zip(segments, starts):
        segment.scatter(buffer, segment_starts)
    chat_offsets = offsets[turn_offsets * len(segments)]

    code_point_offsets = lengths_to_offsets(buffer & 0xC0 != 0x80)
    chat_starts = np.repeat(
        code_point_offsets[chat_offsets[:-1]], np.diff(turn_offsets)
    )
    is_trained_role = np.asarray(
        pc.is_in(turns.field("role"), pa.array(list(trained_roles), pa.string()))
    )
    spans = pa.StructArray.from_arrays(
        [
            (code_point_offsets[pos] - chat_starts)[is_trained_role]
            for pos in starts[-2:]
        ],
        ["start", "end"],
    )
    columns = [
        to_string_array(buffer, chat_offsets),
        to_list_array(spans, lengths_to_offsets(is_trained_role)[turn_offsets]),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "loss_spans"])
