"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it are the
context, and only its reply is trainable. ``training_examples`` writes each example out in
full. The context of a reply is a prefix of the conversation's transcript, so
``format_conversations`` can also write the transcript once, turn by turn, with contexts
and replies as spans of it; that output grows with the conversation and not with its
square.

Turns are written as ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``.
Control strings inside texts and roles get a backslash after their first character; a
string that already has backslashes there gets one more, so the step can be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Strings that steer common chat models; none may appear unescaped inside a text.
CONTROL_STRINGS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
ESCAPE = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS))
UNESCAPE = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS))
TRAINABLE_ROLE = "assistant"


def escape(text: str) -> str:
    """Break every control string, reversibly."""
    return ESCAPE.sub(lambda _: "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return UNESCAPE.sub("", text)


def escape_role(role: str) -> str:
    """A role on one line: a header ends at its first line feed."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    """Undo ``escape_role``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


TRANSCRIPT = "conv_id long, position long, piece string, piece_start long, context_end long, loss_start long, loss_end long"


@dataclass
class _Place:
    """How far the transcript of the current conversation has come."""

    conversation: int | None = None
    begun: bool = False
    position: int = 0
    chars: int = 0


def _write_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at = _Place()
    for batch in batches:
        rows = []
        for conversation, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not at.begun or conversation != at.conversation:
                at = _Place(conversation, True)
            head = f"{START}{escape_role(role)}\n"
            body = escape(text)
            piece = f"{head}{body}{END}\n"
            reply = at.chars + len(head)
            spans = (reply, reply, reply + len(body)) if role == TRAINABLE_ROLE else (None, None, None)
            rows.append((conversation, at.position, piece, at.chars, *spans))
            at.position += 1
            at.chars += len(piece)
        columns = list(zip(*rows)) or [()] * 7
        kinds = [pa.string() if k == 2 else pa.int64() for k in range(7)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in TRANSCRIPT.split(", ")])


def format_conversations(turns: DataFrame) -> DataFrame:
    """The transcript of every conversation, one row per turn, with its examples.

    ``turns`` has conv_id, turn, role and text. Each row of the result holds the
    formatted ``piece``, its ``position`` in the conversation and the code point
    ``piece_start`` at which it begins in the transcript. A row with ``loss_start`` is an
    example: its context is the transcript up to ``context_end``, and the span from
    ``loss_start`` to ``loss_end`` is the trainable reply.

    Turns are ordered by turn, then role and text, so ties and repeated rows give the
    same transcript in every run; all of them are kept. Null roles and texts count as
    empty, null turns come first, and rows without a conv_id form one conversation. One
    task streams through a conversation, holding one batch of turns at a time.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_write_pieces, TRANSCRIPT)


EXAMPLES = "conv_id long, example long, text string, added_start long, loss_start long, loss_end long"
# Code points of examples that a task collects before it hands them on.
EXAMPLE_CHARS = 4_000_000


def _example_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string() if k == 2 else pa.int64() for k in range(6)]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in EXAMPLES.split(", ")])


def _write_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    size = added = 0
    conversation = last = None
    text = ""
    for batch in batches:
        for own, position, piece, loss_start, loss_end in zip(*(c.to_pylist() for c in batch.columns)):
            if position == 0:
                if added < len(text):
                    rows.append((conversation, last, text[added:], 0, None, None))
                conversation, text, added = own, "", 0
            text += piece
            last = position
            if loss_start is not None:
                rows.append((conversation, position, text, added, loss_start, loss_end))
                size += len(text)
                added = len(text)
            if size >= EXAMPLE_CHARS:
                yield _example_batch(rows)
                rows, size = [], 0
    if added < len(text):
        rows.append((conversation, last, text[added:], 0, None, None))
    if rows:
        yield _example_batch(rows)


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of ``turns``: its whole context and its reply.

    ``text`` is the conversation up to and including the reply, ``example`` the reply's
    position, and the span from ``loss_start`` to ``loss_end`` is trainable. Text before
    ``added_start`` is also in the conversation's previous example. Turns that no reply
    follows are no context of any example; they form a last row without a loss span, so
    that nothing of a conversation is lost. Odd rows are treated as in
    ``format_conversations``.
    """
    # The transcript comes conversation by conversation and in order.
    pieces = format_conversations(turns).select("conv_id", "position", "piece", "loss_start", "loss_end")
    return pieces.mapInArrow(_write_examples, EXAMPLES)


def _split_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation, example, added, start, loss_start, loss_end, chars in zip(*(c.to_pylist() for c in batch.columns)):
            # Texts and roles hold no unescaped end mark.
            pieces = [f"{piece}{END}\n" for piece in added.split(f"{END}\n")[:-1]]
            for left, piece in zip(range(len(pieces) - 1, -1, -1), pieces):
                spans = (None, None, 0) if left else (loss_start, loss_end, chars)
                rows.append((conversation, example - left, piece, start, *spans))
                start += len(piece)
        columns = list(zip(*rows)) or [()] * 7
        kinds = [pa.string() if k == 2 else pa.int64() for k in range(7)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in SPLIT.split(", ")])


SPLIT = "conv_id long, position long, piece string, piece_start long, loss_start long, loss_end long, written long"


def example_digests(examples: DataFrame) -> DataFrame:
    """Read training examples back and summarise each conversation.

    As ``conversation_digests``, but ``formatted_chars`` is the length of all examples.
    """
    added = F.expr("substring(text, cast(added_start + 1 as int))")
    rows = examples.select("conv_id", "example", added.alias("added"), "added_start", "loss_start", "loss_end", F.char_length("text").cast("long").alias("chars"))
    return _digests(rows.mapInArrow(_split_examples, SPLIT))


def example_texts(transcript: DataFrame) -> DataFrame:
    """Examples as full strings: conv_id, example (position of the reply), context, reply.

    The strings repeat each conversation's beginning once per reply, so this suits
    conversations of moderate length.
    """
    pieces = transcript.select(F.col("conv_id").alias("said_in"), F.col("position").alias("before"), F.col("piece").alias("said"))
    own = transcript.where("loss_start is not null").select("conv_id", "position", "piece", "piece_start", "loss_start", "loss_end")
    joined = own.join(pieces, F.col("conv_id").eqNullSafe(F.col("said_in")) & (F.col("before") < F.col("position")), "left")
    parts = F.transform(F.array_sort(F.collect_list(F.when(F.col("before").isNotNull(), F.struct("before", "said")))), lambda p: p["said"])
    head = F.col("loss_start") - F.col("piece_start")
    return (
        joined.groupBy("conv_id", "position", "piece", "piece_start", "loss_start", "loss_end")
        .agg(F.array_join(parts, "").alias("earlier"))
        .select(
            "conv_id",
            F.col("position").alias("example"),
            F.concat("earlier", F.substring("piece", F.lit(1), head.cast("int"))).alias("context"),
            F.substring("piece", (head + 1).cast("int"), (F.col("loss_end") - F.col("loss_start")).cast("int")).alias("reply"),
        )
    )


def parse_piece(piece: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, body = piece.removeprefix(START).partition("\n")
    return unescape_role(role), unescape(body.removesuffix(f"{END}\n"))


class _Digest:
    """What is read back of one conversation."""

    def __init__(self, conversation: int | None):
        self.conversation = conversation
        self.turns = self.loss_chars = self.chars = 0
        self.turns_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()

    def add(self, piece: str, start: int, loss_start: int | None, loss_end: int | None, written: int) -> None:
        role, text = parse_piece(piece)
        self.turns += 1
        self.chars += written
        self.turns_hash.update(f"{role}\n{text}\n".encode())
        if loss_start is not None:
            reply = unescape(piece[loss_start - start : loss_end - start])
            self.loss_chars += len(reply)
            self.loss_hash.update(reply.encode())

    def row(self) -> tuple:
        return self.conversation, self.turns, self.turns_hash.hexdigest(), self.loss_chars, self.loss_hash.hexdigest(), self.chars


DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string() if " string" in c else pa.int64() for c in DIGEST.split(", ")]
    names = [c.split()[0] for c in DIGEST.split(", ")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    current: _Digest | None = None
    for batch in batches:
        done = []
        for conversation, *piece in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conversation != current.conversation:
                done += [current.row()] if current else []
                current = _Digest(conversation)
            current.add(*piece)
        if done:
            yield table(done)
    if current:
        yield table([current.row()])


def conversation_digests(transcript: DataFrame) -> DataFrame:
    """Read a transcript back and summarise each conversation.

    Gives the number of turns, a digest of all roles and texts, the code points under the
    loss mask with a digest of them, and the length of the transcript.
    """
    return _digests(transcript.withColumn("written", F.char_length("piece")))


def _digests(pieces: DataFrame) -> DataFrame:
    """Digests of turns in pieces; ``written`` is the output that each piece stands for."""
    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "piece", "piece_start", "loss_start", "loss_end", "written").mapInArrow(_read_back, DIGEST)
