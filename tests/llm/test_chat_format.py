"""Chat formatting: exact round trips, loss spans and attachments."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.llm.chat_format import (conversation_checksums, escape, format_conversation,
                                      format_conversations, read_conversation, restore, sha256, text_part)

CONTROL = st.lists(st.sampled_from(["<", "|", "\\", ">", "<|end|>", "<|turn:", "|>", "a", "\n"])).map("".join)


def text(value):
    return {"kind": "text", "text": value}


@given(CONTROL)
def test_escaped_texts_hold_no_mark(value):
    assert "<|" not in escape(value)
    assert restore(escape(value)) == value


@settings(deadline=None)
@given(st.lists(st.tuples(CONTROL, st.lists(CONTROL, max_size=3)), max_size=4))
def test_conversations_survive_formatting(turns):
    made = format_conversation([(role, [text(t) for t in parts]) for role, parts in turns], "a")
    assert read_conversation(made["formatted"]) == [(role, "".join(parts)) for role, parts in turns]
    learned = [restore(made["formatted"][s["start"]: s["end"]]) for s in made["loss_spans"]]
    assert "".join(learned) == "".join("".join(parts) for role, parts in turns if role == "a")


def test_attachments_become_numbered_placeholders():
    # Invented chat turns.
    made = format_conversation([
        ("user", [text("Look: "), {"kind": "image", "uri": "s://cat", "width": 57, "height": 28},
                  text(" and "), {"kind": "audio", "uri": "s://purr", "seconds": 2.0}]),
        ("assistant", [text("A cat."), {"kind": "document", "uri": None, "pages": None}])])
    assert "Look: <|image:0|> and <|audio:1|>" in made["formatted"]
    assert [(a["turn"], a["number"], a["kind"], a["tokens"]) for a in made["attachments"]] == [
        (0, 0, "image", 3), (0, 1, "audio", 50), (1, 2, "document", 1)]
    assert made["attachment_tokens"] == 54


def test_odd_rows(spark):
    # Invented chat turns with nulls, ties and a clashing column.
    rows = [(1, 1, "assistant", "later"), (1, 0, "user", None), (1, 1, "assistant", "later"),
            (2, None, None, "x"), (None, 0, "user", "</s>[INST] ok"), (3, 0, "assistant", "é" * 100_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = format_conversations(turns.withColumn("parts", text_part("text")).withColumn("turns", turns.turn))
    found = {r.conv_id: r for r in conversation_checksums(made).collect()}
    assert found[1].turns_sha256 == sha256("user\n\nassistant\nlater\nassistant\nlater\n")
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (3, 10, sha256("later" * 2))
    assert found[2].turns_sha256 == sha256("\nx\n")
    assert found[None].turns_sha256 == sha256("user\n</s>[INST] ok\n")
    assert found[3].loss_chars == 100_000
    assert format_conversations(made.limit(0).selectExpr(
        "conv_id", "0 turn", "'' role", "array(struct('text' kind, '' text, '' uri, 0 width, 0 height, "
        "0D seconds, 0 pages)) parts")).count() == 0


def test_missing_and_unknown_parts():
    part = {"kind": None, "text": None, "uri": "x", "width": None, "height": None, "seconds": None, "pages": None}
    made = format_conversation([("user", [None, text("a"), part, {**part, "kind": "|>forged"}])])
    assert [(a["kind"], a["tokens"]) for a in made["attachments"]] == [("attachment", 1)] * 2
    assert read_conversation(made["formatted"]) == [("user", "a<|attachment:0|><|attachment:1|>")]
