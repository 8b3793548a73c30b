"""Formatting conversations as training text.

A message is a list of typed content parts: text, image, audio or document.
A visitor flattens the parts into one string in which each attachment is an
ordered placeholder, records what the placeholder refers to, and adds up the
tokens that the attachment will take once a model expands it.

The template marks turns with control strings that start with ``<|``.  Inside
texts, a backslash is put between ``<`` and ``|`` (one more where some stand
there already), so no text can forge a mark and every text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, MIDDLE, END = "<|turn:", "|>", "<|end|>"
TRAINED_ROLE = "assistant"

PART_TYPE = ("struct<kind:string, text:string, uri:string, width:int, height:int, "
             "seconds:double, pages:int>")
ATTACHMENT_TYPE = "array<struct<turn:int, number:int, kind:string, uri:string, tokens:long>>"
FORMATTED_SCHEMA = ("conv_id long, formatted string, loss_spans array<struct<start:long, end:long>>, "
                    f"attachments {ATTACHMENT_TYPE}, attachment_tokens long, n_turns long")

_TO_ESCAPE = re.compile(r"<(\\*)\|")
_TO_RESTORE = re.compile(r"<\\(\\*)\|")
_ROLE_TO_ESCAPE = re.compile(r"\|(\\*)>")
_ROLE_TO_RESTORE = re.compile(r"\|\\(\\*)>")
_TURN = re.compile(r"<\|turn:(.*?)\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    """The text without any control string; ``restore`` gives it back."""
    return _TO_ESCAPE.sub(r"<\\\1|", text)


def restore(text: str) -> str:
    """The text that ``escape`` was given."""
    return _TO_RESTORE.sub(r"<\1|", text)


@dataclass
class PartVisitor:
    """Flattens content parts into pieces of text and placeholders; one method for each kind.

    Token costs: an image takes one token for every ``patch`` x ``patch`` tile,
    audio ``audio_rate`` tokens a second, a document ``page_tokens`` a page.
    A part whose size is not known takes one token, and so does one of an unknown
    or missing kind, which becomes an ``attachment``.  Missing parts are left out.
    """

    patch: int = 28
    audio_rate: float = 25.0
    page_tokens: int = 1024
    turn: int = 0
    attachments: list[dict[str, Any]] = field(default_factory=list)

    def flatten(self, parts: list[dict[str, Any]]) -> list[tuple[bool, str]]:
        """(is text, string) pieces in order; neighbouring texts form one piece."""
        pieces: list[tuple[bool, str]] = []
        for part in filter(None, parts):
            visit = getattr(self, f"visit_{part['kind']}", self.visit_unknown)
            is_text, piece = part["kind"] == "text", visit(part)
            if is_text and pieces and pieces[-1][0]:
                piece = pieces.pop()[1] + piece
            pieces.append((is_text, piece))
        return [(is_text, escape(piece) if is_text else piece) for is_text, piece in pieces]

    def visit_text(self, part: dict[str, Any]) -> str:
        return part["text"] or ""

    def visit_image(self, part: dict[str, Any]) -> str:
        tiles = -(-(part["width"] or 0) // self.patch) * -(-(part["height"] or 0) // self.patch)
        return self._attach(part, tiles)

    def visit_audio(self, part: dict[str, Any]) -> str:
        return self._attach(part, round((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: dict[str, Any]) -> str:
        return self._attach(part, (part["pages"] or 0) * self.page_tokens)

    def visit_unknown(self, part: dict[str, Any]) -> str:
        return self._attach({**part, "kind": "attachment"}, 1)

    def _attach(self, part: dict[str, Any], tokens: int) -> str:
        number = len(self.attachments)
        self.attachments.append({"turn": self.turn, "number": number, "kind": part["kind"],
                                 "uri": part["uri"], "tokens": max(1, int(tokens))})
        return f"<|{part['kind']}:{number}|>"


def text_part(text: str) -> F.Column:
    """A column of content parts that hold one text each; null texts are empty."""
    fields = {"kind": F.lit("text"), "text": F.coalesce(F.col(text), F.lit(""))}
    empty = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(*(c.alias(k) for k, c in fields.items()),
                            *(F.lit(None).cast(t).alias(k) for k, t in empty.items())))


def format_conversation(turns: list[tuple[str, list[dict[str, Any]]]],
                        trained_role: str = TRAINED_ROLE) -> dict[str, Any]:
    """One conversation as text, with loss spans (code points) over the trained role's texts."""
    visitor, out, at, spans = PartVisitor(), [], 0, []

    def put(piece: str) -> None:
        nonlocal at
        out.append(piece)
        at += len(piece)

    for number, (role, parts) in enumerate(turns):
        visitor.turn = number
        put(BEGIN + _ROLE_TO_ESCAPE.sub(r"|\\\1>", escape(role)) + MIDDLE)
        for is_text, piece in visitor.flatten(parts):
            if is_text and piece and role == trained_role:
                spans.append({"start": at, "end": at + len(piece)})
            put(piece)
        put(END)
    return {"formatted": "".join(out), "loss_spans": spans, "attachments": visitor.attachments,
            "attachment_tokens": sum(a["tokens"] for a in visitor.attachments), "n_turns": len(turns)}


def read_conversation(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation; attachments stay placeholders."""
    return [(restore(_ROLE_TO_RESTORE.sub(r"|\1>", role)), restore(text))
            for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", parts_col: str = "parts",
                         trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One formatted row for each conversation; ``parts_col`` holds arrays of content parts.

    Turns are ordered by number; turns with equal or missing numbers by role, then
    by content, so that the result never depends on row order.  Repeated rows are
    repeated turns.  A null role is an empty one; rows with a null conversation id
    form one conversation; an empty table gives no rows.  Other columns are ignored.
    """
    def form(batches):
        for rows in batches:
            made = [format_conversation(
                [(t["role"], [p.asDict() if hasattr(p, "asDict") else p for p in t["parts"]])
                 for t in turns], trained_role) for turns in rows["turns"]]
            yield pd.DataFrame({"conv_id": rows["conv_id"].astype("Int64"),
                                **{k: [m[k] for m in made] for k in (
                                    "formatted", "loss_spans", "attachments",
                                    "attachment_tokens", "n_turns")}})

    turn = F.struct(F.col(turn_col).cast("long").alias("turn"),
                    F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col(parts_col), F.array().cast(f"array<{PART_TYPE}>"))
                    .cast(f"array<{PART_TYPE}>").alias("parts"))
    return (turns.groupBy(F.col(conv_col).cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .mapInPandas(form, FORMATTED_SCHEMA))


def conversation_checksums(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` covers all text under the loss mask, and ``loss_chars`` counts it.
    """
    def check(batches):
        for rows in batches:
            made = []
            for text, spans in zip(rows["formatted"], rows["loss_spans"], strict=True):
                turns = read_conversation(text)
                learned = "".join(restore(text[s["start"]: s["end"]]) for s in spans)
                made.append((len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns)),
                             len(learned), sha256(learned), len(text)))
            yield pd.concat([rows[["conv_id"]].reset_index(drop=True), pd.DataFrame(
                made, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                               "formatted_chars"])], axis=1)

    return formatted.select("conv_id", "formatted", "loss_spans").mapInPandas(
        check, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
               "loss_sha256 string, formatted_chars long")


def sha256(text: str) -> str:
    """Lower-case hex digest of the text's UTF-8 bytes."""
    return hashlib.sha256(text.encode()).hexdigest()
