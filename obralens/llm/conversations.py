"""Format conversations for training and read them back.

Turns are brought together by a shuffle and a sort; a task then streams them
through a compiled template one message at a time, so a conversation of any
length needs little memory. Long conversations come out in several parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens.llm.chat_template import Escaper, compile_template
from obralens.shipping import ship_by_value

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"

#: Strings with a meaning in this or other common chat formats.
CONTROLS = (START, TEXT, END, "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")

#: Every turn with its role; what assistants say is marked as generated.
TEMPLATE = (
    "{% for m in messages %}" + START + "{{ m.role | escape }}" + TEXT
    + "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    + "{% else %}{{ m.text | escape }}{% endif %}" + END + "{% endfor %}")

#: A part of a formatted conversation ends after this many characters.
PART_CHARS = 1_000_000

FORMATTED = "conv_id long, part int, text string, generated array<struct<start: long, end: long>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        yield from zip(*columns, strict=True)


def _format(batches: Iterable[pa.RecordBatch], template: str, controls: Sequence[str], part_chars: int) -> Iterator[pa.RecordBatch]:
    render = compile_template(template, controls)
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
                        ("generated", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    out: list[dict] = []
    held = 0
    for conv_id, turns in groupby(_rows(batches), key=lambda r: r[0]):
        part, texts, spans, at = 0, [], [], 0
        for text, learnt in render({"role": role, "text": said} for _, role, said in turns):
            if learnt:
                spans.append({"start": at, "end": at + len(text)})
            texts.append(text)
            at += len(text)
            if at >= part_chars:
                yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "part": part, "text": "".join(texts), "generated": spans}], schema)
                part, texts, spans, at = part + 1, [], [], 0
        if texts or not part:
            out.append({"conv_id": conv_id, "part": part, "text": "".join(texts), "generated": spans})
            held += at
        if held >= part_chars:
            yield pa.RecordBatch.from_pylist(out, schema)
            out, held = [], 0
    yield pa.RecordBatch.from_pylist(out, schema)


def format_conversations(turns: DataFrame, template: str = TEMPLATE, controls: Sequence[str] = CONTROLS,
                         part_chars: int = PART_CHARS) -> DataFrame:
    """Format every conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``part`` (0 for most), ``text`` and the ``generated``
    spans of that text, in characters, which training learns from. Turns are
    ordered by ``turn``, equal ones by role and text; null roles and texts are
    empty; rows without a conv_id form one conversation. Repeated turns stay.
    """
    ordered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn"))
    return ordered.mapInArrow(lambda batches: _format(batches, template, controls, part_chars), FORMATTED)


def _digest(batches: Iterable[pa.RecordBatch], controls: Sequence[str]) -> Iterator[pa.RecordBatch]:
    escaper, out = Escaper(controls), []
    for conv_id, parts in groupby(_rows(batches), key=lambda r: r[0]):
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        rest = ""
        for _, text, spans in parts:
            chars += len(text)
            for span in spans:
                said = escaper.unescape(text[span["start"]:span["end"]])
                loss_chars += len(said)
                loss.update(said.encode())
            *whole, rest = (rest + text).split(END)
            for turn in whole:
                role, _, said = turn.removeprefix(START).partition(TEXT)
                turns.update(f"{escaper.unescape(role)}\n{escaper.unescape(said)}\n".encode())
                n_turns += 1
        out.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
    names = [c.split()[0] for c in DIGESTS.split(", ")]
    kinds = [pa.string() if n.endswith("sha256") else pa.int64() for n in names]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names=names)


def digest_conversations(formatted: DataFrame, controls: Sequence[str] = CONTROLS) -> DataFrame:
    """Read conversations in the standard template back and sum each up: its
    turns, a digest of roles and texts, and length and digest of what training
    learns from, all with escapes undone."""
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "text", "generated")
    return ordered.mapInArrow(lambda batches: _digest(batches, controls), DIGESTS)


ship_by_value("obralens.llm.chat_template")
ship_by_value(__name__)
