"""Chat formatting: recover who speaks, then write turns in one canonical form.

A hidden Markov model has the roles as states.  It sees a part's speaker marker
(the declared role or, where none is declared, a label such as ``Human:``) and
features of its lines: length, a closing question mark, several lines, and
whether it opens the conversation.  How roles follow each other and which
features they show is counted over all turns with a known role.  The Viterbi path
gives every part its role, also where the marker is missing or wrong.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
# Speaker markers by role, in lower case.
MARKERS = {
    "system": ["system", "developer", "instructions"],
    "user": ["user", "human", "customer", "prompter", "question"],
    "assistant": ["assistant", "ai", "bot", "model", "agent", "answer"],
}
ROLE_OF = {marker: role for role, markers in MARKERS.items() for marker in markers}
LABEL = re.compile(rf"^[ \t]*({'|'.join(ROLE_OF)})[ \t]*:[ \t]*", re.IGNORECASE | re.MULTILINE)
# The chance that a marker is right.
TRUST = 0.98
# A conversation is decoded in stretches of so many turn numbers, so that a very long one spans several tasks.
# Each stretch also sees the last turns before it, which tell how the roles were going.
STRETCH = 4096
LEAD = 64
FEATURES = 40
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _feature(text: Column, opens: Column) -> Column:
    """Line features of a turn as one number below ``FEATURES``."""
    text = F.coalesce(text, F.lit(""))
    length = F.least(F.floor(F.log2(F.length(text) / 16 + 1)), F.lit(4))
    asks = F.rtrim(text).endswith("?").cast("int")
    return (length + 5 * asks + 10 * text.contains("\n").cast("int") + 20 * opens.cast("int")).cast("int")


def line_features(text: str, opens: bool) -> int:
    """The same number for one part of a turn."""
    length = min(int(np.floor(np.log2(len(text) / 16 + 1))), 4)
    return length + 5 * text.rstrip(" ").endswith("?") + 10 * ("\n" in text) + 20 * opens


def fit_roles(turns: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log chances of a role after another (row 3: at the start), and of features given a role.

    ``turns`` has ``conv``, ``stretch``, ``turn``, ``declared`` (a role's
    number or null) and ``text``.  At most a few hundred counts reach the driver.
    """
    order = Window.partitionBy("conv", "stretch").orderBy("turn")
    seen = turns.select("declared", F.lag("declared", 1).over(order).alias("before"), F.row_number().over(order).alias("at"), "stretch", "text")
    opens = (F.col("at") == 1) & (F.col("stretch") == 0)
    before = F.when(opens, len(ROLES)).otherwise(F.col("before"))
    counts = seen.where(F.col("declared").isNotNull()).groupBy(before.alias("before"), "declared", _feature(F.col("text"), opens).alias("feature")).count()
    follows, shows = np.ones((len(ROLES) + 1, len(ROLES))), np.ones((len(ROLES), FEATURES))
    for r in counts.collect():
        if r["before"] is not None:
            follows[r["before"], r["declared"]] += r["count"]
        shows[r["declared"], r["feature"]] += r["count"]
    return np.log(follows / follows.sum(1, keepdims=True)), np.log(shows / shows.sum(1, keepdims=True))


def viterbi(start: np.ndarray, follows: np.ndarray, seen: np.ndarray) -> list[int]:
    """The likeliest states, given log chances at the start, between states, and of what was seen."""
    score, back = start + seen[0], []
    for row in seen[1:]:
        paths = score[:, None] + follows
        back.append(paths.argmax(axis=0))
        score = paths.max(axis=0) + row
    states = [int(score.argmax())]
    for came_from in reversed(back):
        states.append(int(came_from[states[-1]]))
    return states[::-1]


def split_parts(text: str | None, declared: int | None) -> list[tuple[int | None, str]]:
    """Parts of a turn's text, each with the role its marker names.

    A text is divided, and its labels cut off, only if no role is declared, it opens
    with a label and each label names another role than the one before: anything
    else may be ordinary writing with a colon, and stays whole.  A label with
    nothing after it gives an empty part.
    """
    text = text or ""
    labels = list(LABEL.finditer(text)) if declared is None else []
    roles = [ROLES.index(ROLE_OF[m[1].lower()]) for m in labels]
    if not labels or text[: labels[0].start()].strip() or any(a == b for a, b in zip(roles, roles[1:])):
        return [(declared, text)]
    ends = [*[m.start() for m in labels[1:]], len(text)]
    return [(role, text[m.end() : end].strip("\r\n")) for role, m, end in zip(roles, labels, ends)]


def render(role: str, text: str) -> str:
    """A turn in canonical form; turn marks within the text are broken up."""
    safe = text.replace("<|im_", "< |im_")
    return f"{OPEN}{role}\n{safe}{CLOSE}\n"


def _decoder(follows: np.ndarray, shows: np.ndarray):
    marked = np.full((len(ROLES), len(ROLES)), np.log((1 - TRUST) / (len(ROLES) - 1)))
    np.fill_diagonal(marked, np.log(TRUST))

    def decode(held: pd.DataFrame, before: int | None) -> tuple[pd.DataFrame, int | None]:
        rows, seen = [], []
        for conv, stretch, turn, leads, declared, text in held.itertuples(index=False):
            declared = None if pd.isna(declared) else int(declared)
            for k, (role, part) in enumerate(split_parts(text, declared)):
                opens = before is None and stretch == 0 and not rows
                seen.append(shows[:, line_features(part, opens)] + (marked[role] if role is not None else 0))
                rows.append((conv, turn, k, part, leads))
        first = follows[before] if before is not None else follows[-1] if held["stretch"].iloc[0] == 0 else np.zeros(len(ROLES))
        states = viterbi(first, follows[:-1], np.array(seen))
        out = pd.DataFrame(rows, columns=["conv", "turn", "part", "text", "leads"])
        out.insert(3, "role", [ROLES[s] for s in states])
        out = out[~out.pop("leads").astype(bool)]
        out["rendered"] = [render(role, text) for role, text in zip(out["role"], out["text"])]
        return out, states[-1]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, before = None, None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            key = held["conv"].astype("string").fillna("") + ":" + held["stretch"].astype("string")
            starts = np.flatnonzero((key != key.shift()).to_numpy(dtype=bool, na_value=True))
            done = []
            for a, b in zip(starts, starts[1:]):
                out, _ = decode(held.iloc[a:b], before)
                before = None
                done.append(out)
            held = held.iloc[starts[-1] :]
            while len(held) > STRETCH:
                out, before = decode(held.iloc[:STRETCH], before)
                held = held.iloc[STRETCH:]
                done.append(out)
            if done:
                yield pd.concat(done, ignore_index=True)
        if held is not None and len(held):
            yield decode(held, before)[0]

    return run


def format_chats(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Turns with their recovered role and canonical form.

    Columns ``conv_id``, ``turn``, ``part`` (0, or more where speaker labels
    divide a turn), ``role``, ``text`` and ``rendered``; a conversation's
    training text is its ``rendered`` values in order of turn and part.  Every
    turn comes back, and with a declared role its text is kept as it is.  Null
    texts count as empty.  Turns without a conversation are each decoded as a
    conversation of one turn, turns without a number stand first, and repeated
    turns stand side by side.
    """
    known = F.create_map(*[F.lit(x) for marker, r in ROLE_OF.items() for x in (marker, ROLES.index(r))])
    rows = turns.select(
        F.col(conv).cast("bigint").alias("conv"),
        F.when(F.col(conv).isNull(), F.xxhash64(turn, role, text)).otherwise(F.floor(F.coalesce(F.col(turn), F.lit(0)) / STRETCH)).cast("bigint").alias("stretch"),
        F.col(turn).cast("bigint").alias("turn"),
        F.lit(False).alias("leads"),
        F.try_element_at(known, F.lower(F.trim(role))).alias("declared"),
        F.col(text).alias("text"),
    )
    follows, shows = fit_roles(rows.where(F.col("conv").isNotNull()))
    lead = rows.where(F.col("conv").isNotNull() & (F.pmod("turn", F.lit(STRETCH)) >= STRETCH - LEAD))
    rows = rows.unionByName(lead.withColumn("stretch", F.col("stretch") + 1).withColumn("leads", F.lit(True)))
    ordered = rows.repartition("conv", "stretch").sortWithinPartitions("conv", "stretch", "turn", "declared", "text")
    decoded = ordered.mapInPandas(_decoder(follows, shows), "conv bigint, turn bigint, part int, role string, text string, rendered string")
    return decoded.withColumnRenamed("conv", "conv_id")
