"""Chat formatting with typed content parts.

A message's content is a list of parts: text, images, audio and documents. A
visitor flattens the parts into one string, in order, with a placeholder for
every attachment, and records which file each placeholder stands for and how
many tokens it takes once a model expands it.

The template marks turns by control strings. The same strings inside a text
are escaped, reversibly: between ``<`` and ``|`` one backslash more is put
than the text has.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.rows import map_rows

START, END = "<|im_start|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
OTHER_PLACEHOLDER = "<|file|>"
TRAINED_ROLE = "assistant"

#: One content part; attachments name their file in ``ref`` and their extent in the other fields.
PART_TYPE = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
_ATTACHMENT = T.StructType(
    [
        T.StructField("turn_index", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("tokens", T.LongType()),
    ]
)
_TURN = T.StructType(
    [
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("placeholders", T.ArrayType(T.StringType())),
    ]
)


def escape(text: str) -> str:
    """``text`` without control strings; :func:`unescape` gives it back."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class PartVisitor:
    """Flattens the parts of one message.

    ``patch`` is the side of the square of pixels that takes one token,
    ``audio_rate`` the tokens per second and ``page_tokens`` those per page.
    """

    def __init__(self, patch: int = 28, audio_rate: float = 25.0, page_tokens: int = 256) -> None:
        self.patch, self.audio_rate, self.page_tokens = patch, audio_rate, page_tokens

    def flatten(self, parts: list[dict]) -> tuple[str, list[dict]]:
        """The message's string and its attachments, with their place in the string."""
        out, plain, length, attachments = [], [], 0, []

        def close_text() -> int:
            # Neighbouring texts are escaped as one: a control string may begin in one and end in the next.
            out.append(escape("".join(plain)))
            plain.clear()
            return len(out[-1])

        for part in parts:
            kind = part["type"] or "text"
            if kind == "text":
                plain.append(part["text"] or "")
                continue
            length += close_text()
            visit = getattr(self, f"visit_{kind}", self.visit_other)
            attachments.append({"type": kind, "ref": part["ref"], "position": length, "tokens": visit(part)})
            out.append(PLACEHOLDERS.get(kind, OTHER_PLACEHOLDER))
            length += len(out[-1])
        close_text()
        return "".join(out), attachments

    def visit_image(self, part: dict) -> int:
        return math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch)

    def visit_audio(self, part: dict) -> int:
        return math.ceil((part["seconds"] or 0) * self.audio_rate)

    def visit_document(self, part: dict) -> int:
        return (part["pages"] or 0) * self.page_tokens

    def visit_other(self, part: dict) -> int:
        return 0


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: list[dict], visitor: PartVisitor) -> dict:
    """One conversation's string, the spans of it that are trained on, and its attachments."""
    out, length, loss, attachments = [], 0, [], []
    for index, turn in enumerate(turns):
        role = turn["role"] or ""
        content, found = visitor.flatten(turn["parts"] or [])
        head = f"{START}{_escape_role(role)}\n"
        start = length + len(head)
        if role == TRAINED_ROLE:
            loss.append({"start": start, "end": start + len(content)})
        attachments += [a | {"turn_index": index, "position": start + a["position"]} for a in found]
        out.append(f"{head}{content}{END}\n")
        length += len(out[-1])
    return {"formatted": "".join(out), "loss_spans": loss, "attachments": attachments}


def read_turns(formatted: str) -> list[dict]:
    """The turns of a formatted conversation; attachments are listed by their placeholders."""
    turns = []
    for head in re.finditer(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", formatted, re.DOTALL):
        pieces = re.split(r"(<\|[a-z]+\|>)", head[2])
        turns.append({"role": _unescape_role(head[1]), "text": "".join(map(unescape, pieces[::2])), "placeholders": pieces[1::2]})
    return turns


def format_chats(
    messages: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    parts_col: str = "parts",
    visitor: PartVisitor | None = None,
) -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``loss_spans`` and ``attachments``.

    ``parts_col`` is an array of :data:`PART_TYPE`. Messages are ordered by
    turn, null first; equal turns by role, then content. Loss spans and
    positions count code points and cover the content of assistant messages. A
    null role or content counts as empty; messages without a conversation id
    form one conversation. Repeated messages stay. A part of unknown type gets
    a general placeholder and no tokens. Other columns are not read; an empty
    table gives an empty result.
    """
    visitor = visitor or PartVisitor()
    schema = T.StructType(
        [
            T.StructField(conv_col, messages.schema[conv_col].dataType),
            T.StructField("formatted", T.StringType()),
            T.StructField("loss_spans", T.ArrayType(_SPAN)),
            T.StructField("attachments", T.ArrayType(_ATTACHMENT)),
        ]
    )
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(parts_col).alias("parts"))
    grouped = messages.groupBy(F.col(conv_col).alias("conv")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(map_rows(lambda r: {conv_col: r["conv"]} | format_turns(r["turns"], visitor), schema), schema)


def read_chats(chats: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The messages read back from formatted conversations.

    Per conversation: its id, ``turns`` (role, text, placeholders) and
    ``loss_text``, the unescaped text under the loss spans.
    """
    schema = T.StructType(
        [
            T.StructField(conv_col, chats.schema[conv_col].dataType),
            T.StructField("turns", T.ArrayType(_TURN)),
            T.StructField("loss_text", T.StringType()),
            T.StructField("formatted_chars", T.LongType()),
        ]
    )

    def read(row: dict) -> dict:
        text = row["formatted"]
        loss = "".join(unescape(text[s["start"] : s["end"]]) for s in row["loss_spans"])
        return {conv_col: row[conv_col], "turns": read_turns(text), "loss_text": loss, "formatted_chars": len(text)}

    return chats.select(conv_col, "formatted", "loss_spans").mapInArrow(map_rows(read, schema), schema)


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format plain text conversations, read them back, and describe what came back by digests.

    Columns: conv_id, n_turns, turns_sha256 (over role, newline, text, newline
    of each turn), loss_chars, loss_sha256 (over all text trained on) and
    formatted_chars. Equal digests on both sides of a transfer show that no
    turn was lost, changed or split by control strings in a text.
    """
    none = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    part = F.struct(
        F.lit("text").alias("type"),
        F.coalesce("text", F.lit("")).alias("text"),
        *[F.lit(None).cast(kind).alias(name) for name, kind in none.items()],
    )
    messages = conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))
    back = read_chats(format_chats(messages))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
