"""Brute-force reference implementations of the library's optimized algorithms, for small inputs."""

from collections import Counter, defaultdict
from functools import cache
from xml.sax.saxutils import escape

import numpy as np
import regex


def words(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+", text.lower())


def phrases(text: str) -> set[str]:
    terms = words(text)
    return {f"{a} {b}" for a, b in zip(terms, terms[1:]) if min(len(a), len(b)) >= 4}


@cache
def table_diff(old_text: str, new_text: str) -> tuple[int, int, int, str]:
    """Diff two texts using a full longest common subsequence (LCS) table, indexed by the token stack sizes."""
    old, new = (
        regex.findall(r"\p{White_Space}+|\P{White_Space}+", text)[::-1]
        for text in (old_text, new_text)
    )
    lcs = np.zeros((len(old) + 1, len(new) + 1), dtype=int)
    for i, token in enumerate(old):
        matched = lcs[i, :-1] + [token == new_token for new_token in new]
        lcs[i + 1, 1:] = np.maximum.accumulate(np.maximum(lcs[i, 1:], matched))

    edits = []
    while old or new:
        if old[-1:] == new[-1:]:
            edits.append(("", old.pop()))
            new.pop()
        elif not new or (
            old and lcs[len(old) - 1, len(new)] >= lcs[len(old), len(new) - 1]
        ):
            edits.append(("del", old.pop()))
        else:
            edits.append(("ins", new.pop()))
    counts = Counter(tag for tag, _ in edits)
    markup = "".join(
        f"<{tag}>{escape(token)}</{tag}>" if tag else escape(token)
        for tag, token in edits
    )
    return counts[""], counts["del"], counts["ins"], markup


def replay_edits_sequentially(
    bodies: dict[str, str], events: list[tuple]
) -> dict[str, list[tuple[int, str, str]]]:
    """Replay ``(seq, article, action, text, idx)`` events and return each article's ``(seq, old, new)`` changes."""
    changes, current = defaultdict(list), dict(bodies)
    for seq, article, action, text, idx in sorted(
        set(events), key=lambda event: event[0]
    ):
        if article not in current:
            continue
        history = changes[article]
        if action == "publish" and (text or "") != current[article]:
            history.append((seq, current[article], text or ""))
        elif (
            action == "restore" and idx in range(len(history)) and history[-1 - idx][1]
        ):
            history.append((seq, current[article], history[-1 - idx][1]))
        if history:
            current[article] = history[-1][2]
    return changes
