"""Format conversations for training: text, token ids and a loss mask.

A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. The
two marks are reserved ids after the tokenizer's own; roles and texts are encoded separately
as ordinary text, so no content can produce a reserved id. Control strings in content are
escaped as well, so the formatted text can also be taken apart again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from callcast.llm.textbytes import extended, text_blocks, with_fields
from callcast.llm.tokens import encoder

START, END = "<|im_start|>", "<|im_end|>"
FLUSH_TOKENS = 1 << 20


def escape(text: str) -> str:
    """Put a backslash more before the bar of every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _reserved(tokenizer: str) -> tuple[int, int]:
    size = encoder(tokenizer, True).tokenizer.get_vocab_size()
    return size, size + 1


def format_conversations(turns: DataFrame, tokenizer: str, *, learned_role: str = "assistant") -> DataFrame:
    """One row per conv_id with its formatted text, token ids and loss mask.

    Rows are taken by turn, those without one first and equal turns by role and text. A null
    role or text is empty; line breaks in a role become blanks. The loss mask covers the texts
    of ``learned_role``. A conversation is put together row by row, however many it has.
    """

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, (start, end) = encoder(tokenizer, True), _reserved(tokenizer)
        done: list[tuple] = []
        current, parts = None, []
        for batch in batches:
            ids = batch.column(0).to_pylist()
            roles = [(r or "").replace("\n", " ") for r in batch.column(1).to_pylist()]
            heads = pa.array([f"{escape(r)}\n" for r in roles])
            bodies = pa.array([escape(t or "") for t in batch.column(2).to_pylist()])
            for row, stop, data, bounds in text_blocks(bodies):
                body, body_at = encode(data, bounds)
                _, _, data, bounds = next(text_blocks(heads[row:stop]))
                head, head_at = encode(data, bounds)
                learned = np.array([r == learned_role for r in roles[row:stop]])
                tokens, mask, cuts = _splice(head, head_at, body, body_at, learned, start, end, encode.line_break)
                for i in range(row, stop):
                    if parts and ids[i] != current:
                        done.append((current, parts))
                        parts = []
                        if sum(len(p[1]) for _, ps in done[-1:] for p in ps) > FLUSH_TOKENS or len(done) >= 1000:
                            yield _rows(done)
                            done = []
                    current = ids[i]
                    own = slice(cuts[i - row], cuts[i - row + 1])
                    parts.append((f"{START}{heads[i]}{bodies[i]}{END}\n", tokens[own], mask[own]))
        if parts:
            yield _rows([*done, (current, parts)])

    ordered = turns.select("conv_id", "role", "text", "turn").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.drop("turn").mapInArrow(assemble, "conv_id long, text string, input_ids array<int>, loss_mask array<boolean>")


def _splice(head, head_at, body, body_at, learned, start, end, line_break) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids and loss mask of a block of turns, and where each turn begins."""
    heads, bodies = np.diff(head_at), np.diff(body_at)
    cuts = np.append(0, np.cumsum(heads + bodies + 3))
    begins = cuts[:-1]
    tokens = np.empty(cuts[-1], np.int32)
    tokens[begins] = start
    tokens[np.repeat(begins + 1 - head_at[:-1], heads) + np.arange(len(head))] = head
    text = begins + 1 + heads
    tokens[np.repeat(text - body_at[:-1], bodies) + np.arange(len(body))] = body
    tokens[text + bodies] = end
    tokens[text + bodies + 1] = line_break
    edges = np.zeros(cuts[-1] + 1, np.int32)
    edges[text[learned]] += 1
    edges[(text + bodies)[learned]] -= 1
    return tokens, np.cumsum(edges[:-1]) > 0, cuts


def _rows(done: list[tuple]) -> pa.RecordBatch:
    arrays = [
        pa.array([conv for conv, _ in done], pa.int64()),
        pa.array(["".join(p[0] for p in parts) for _, parts in done], pa.string()),
        pa.array([np.concatenate([p[1] for p in parts]) for _, parts in done], pa.list_(pa.int32())),
        pa.array([np.concatenate([p[2] for p in parts]) for _, parts in done], pa.list_(pa.bool_())),
    ]
    return pa.RecordBatch.from_arrays(arrays, ["conv_id", "text", "input_ids", "loss_mask"])


def read_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Take the token ids apart again: turns (role, text) and learned, the texts under the loss mask.

    Other columns stay; input_ids and loss_mask are dropped.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode, (start, end) = encoder(tokenizer, True).tokenizer.decode, _reserved(tokenizer)
        for batch in batches:
            turns, learned = [], []
            for ids, mask in zip(batch.column("input_ids"), batch.column("loss_mask"), strict=True):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False).astype(np.int8)
                pairs = zip(np.flatnonzero(ids == start), np.flatnonzero(ids == end), strict=True)
                content = [decode(ids[a + 1 : b].tolist(), skip_special_tokens=False).partition("\n") for a, b in pairs]
                turns.append([{"role": unescape(role), "text": unescape(text)} for role, _, text in content])
                edges = np.flatnonzero(np.diff(mask, prepend=0, append=0))
                learned.append([unescape(decode(ids[a:b].tolist(), skip_special_tokens=False)) for a, b in edges.reshape(-1, 2)])
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield extended(batch.drop_columns(["input_ids", "loss_mask"]), turns=pa.array(turns, kind), learned=pa.array(learned, pa.list_(pa.string())))

    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    schema = with_fields(formatted.drop("input_ids", "loss_mask").schema, T.StructField("turns", T.ArrayType(turn)), T.StructField("learned", T.ArrayType(T.StringType())))
    return formatted.mapInArrow(read, schema)
