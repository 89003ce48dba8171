"""Format conversations as training windows of a limited number of tokens.

Turns are written as ``<|turn|>role<|text|>text<|end|>``. Running sums of the turns' tokens cut a
conversation between turns into windows that fit the budget. Every window starts with the
conversation's system turn and the latest turns before it, as far as a smaller budget
allows; these repeats are not trained on again, so each assistant text is under the loss
mask of one window only. A turn is never cut, and the system turn is never left out: a turn that
does not fit into the budget together with the system turn has a window with only that one before it,
which exceeds the budget.

A control string inside a text gets a backslash after its ``<``, and one more if it has some, which
``unescape`` takes back. NULL roles and texts count as empty. Turns without a number come last;
turns with equal numbers are ordered by role and text, and repeated rows stay repeated.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
BUDGET, HISTORY = 1024, 256
TURNS = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
WINDOWS = "conv_id long, window long, text string, n_repeated int, loss_starts array<int>, loss_ends array<int>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(role: Column, text: Column) -> Column:
    """One turn in the template's form."""
    safe = lambda part: F.regexp_replace(F.coalesce(part, F.lit("")), r"<(\\*)\|", r"<\\$1|")
    return F.concat(F.lit(TURN), safe(role), F.lit(TEXT), safe(text), F.lit(END))


class _Conversation:
    """The open window of one conversation and what the next one will repeat."""

    def __init__(self, conv_id: int, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system, self.repeated, self.turns, self.window, self.total = None, [], [], 0, 0

    def add(self, role: str, text: str, tokens: int) -> Iterator[tuple]:
        """Take the next turn; gives the open window if the turn does not fit into it."""
        if self.turns and self.total + tokens > self.budget:
            yield self.close()
            self._repeat(tokens)
        self.turns.append((role, text, tokens))
        self.total += tokens
        if role == "system" and self.system is None:
            self.system = self.turns[-1]

    def _repeat(self, tokens: int) -> None:
        """Start a window with the system turn and the last turns that leave room for the next one."""
        past, self.turns = [*(turn for turn in self.repeated if turn is not self.system), *self.turns], []
        self.repeated = [self.system] if self.system else []
        room = self.budget - tokens - sum(turn[2] for turn in self.repeated)
        room, recent = min(room, self.history), []
        for turn in reversed(past):
            room -= turn[2]
            if room < 0 or turn is self.system:
                break
            recent.insert(0, turn)
        self.repeated += recent
        self.total = sum(turn[2] for turn in self.repeated)

    def close(self) -> tuple:
        text, starts, ends = "".join(turn[1] for turn in self.repeated), [], []
        parts, at = [text], len(text)
        for role, turn, _ in self.turns:
            if role == "assistant":
                starts.append(at + turn.index(TEXT) + len(TEXT))
                ends.append(at + len(turn) - len(END))
            parts.append(turn)
            at += len(turn)
        self.window += 1
        return self.conv_id, self.window - 1, "".join(parts), len(self.repeated), starts, ends


def _cut(budget: int, history: int):
    columns = [part.split()[0] for part in WINDOWS.split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for batch in batches:
            done = []
            for turn in batch.itertuples():
                if now is None or now.conv_id != turn.conv_id:
                    if now:
                        done.append(now.close())
                    now = _Conversation(turn.conv_id, budget, history)
                done.extend(now.add(turn.role, turn.rendered, turn.tokens))
            yield pd.DataFrame(done, columns=columns)
        if now:
            yield pd.DataFrame([now.close()], columns=columns)

    return cut


def format_windows(turns: DataFrame, count_tokens, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``count_tokens`` turns a text column into a column of token counts. Tasks read conversations
    turn by turn and hold one window at a time. ``n_repeated`` turns at the start of a window
    repeat earlier ones; ``loss_starts`` and ``loss_ends`` mark the characters to train on.
    """
    rendered = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), render(F.col("role"), F.col("text")).alias("rendered")
    ).withColumn("tokens", count_tokens(F.col("rendered")))
    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "rendered")
    return ordered.mapInPandas(_cut(budget, history), WINDOWS)


def read_turns(text: str, n_repeated: int = 0) -> list[tuple[str, str]]:
    """Role and text of a window's turns, without the repeated ones."""
    return [(unescape(role), unescape(said)) for role, said in TURNS.findall(text)[n_repeated:]]


def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What windows sorted by conversation hold: turns and trained text, each as a running digest."""
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conv_id, counts, turns, loss = None, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
    close = lambda: (conv_id, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])
    for batch in batches:
        done = []
        for window in batch.itertuples():
            if window.conv_id != conv_id:
                if conv_id is not None:
                    done.append(close())
                conv_id, counts, turns, loss = window.conv_id, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
            for role, text in read_turns(window.text, window.n_repeated):
                turns.update(f"{role}\n{text}\n".encode())
                counts[0] += 1
            for start, end in zip(window.loss_starts, window.loss_ends, strict=True):
                text = unescape(window.text[start:end])
                loss.update(text.encode())
                counts[1] += len(text)
            counts[2] += len(window.text)
        yield pd.DataFrame(done, columns=columns)
    if conv_id is not None:
        yield pd.DataFrame([close()], columns=columns)
