"""Word-level diff of two texts, implemented as a pandas UDF."""

import html
import math
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pandas_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches runs of whitespace or non-whitespace. Python treats U+001C to U+001F as whitespace, but Unicode does not.
_TOKEN = re.compile(r"[^\S\x1c-\x1f]+|[\S\x1c-\x1f]+")


def _iter_lcs_bitsets(old_tokens: list[str], new_tokens: list[str]) -> Iterator[int]:
    """Yield a bitset per old token marking where deleting it would shorten the longest common subsequence (LCS).

    Bit k represents the last k tokens of ``new_tokens``. Rows of the LCS table are stored as integers and
    advanced with a single addition (Crochemore et al., 2001), whose carry bits form the result.
    The table is filled backwards but read forwards, so for long texts only one row per block is
    checkpointed and the rows in between are recomputed on demand.
    """
    match_masks: dict[str, int] = dict.fromkeys(old_tokens, 0)
    for bit, token in enumerate(reversed(new_tokens)):
        if token in match_masks:
            match_masks[token] |= 1 << bit
    full_mask = (1 << len(new_tokens)) - 1

    def scan_block(block: list[str], row: int) -> tuple[int, list[int]]:
        carries = []
        for token in reversed(block):
            matches = row & match_masks[token]
            total = row + matches
            carries.append(total ^ row ^ matches)
            row = (total | (row ^ matches)) & full_mask
        return row, carries

    block_size = max(1024, math.isqrt(len(old_tokens)))
    blocks = [
        old_tokens[start : start + block_size]
        for start in range(0, len(old_tokens), block_size)
    ]
    checkpoints = [full_mask]
    for block in reversed(blocks[1:]):
        checkpoints.append(scan_block(block, checkpoints[-1])[0])
    for block in blocks:
        yield from reversed(scan_block(block, checkpoints.pop())[1])


def compare_texts(old_text: str, new_text: str) -> tuple[int, int, int, str]:
    """Return the kept, deleted and inserted token counts and the HTML markup. On ties, deletions come first."""
    old_tokens, new_tokens = (
        _TOKEN.findall(html.escape(text, quote=False)) for text in (old_text, new_text)
    )
    fragments, kept_count, remaining = [], 0, len(new_tokens)
    for token, lcs_bitset in zip(old_tokens, _iter_lcs_bitsets(old_tokens, new_tokens)):
        if lcs_bitset >> remaining & 1:
            while new_tokens[-remaining] != token:
                fragments.append(f"<ins>{new_tokens[-remaining]}</ins>")
                remaining -= 1
        if remaining and new_tokens[-remaining] == token:
            fragments.append(token)
            kept_count += 1
            remaining -= 1
        else:
            fragments.append(f"<del>{token}</del>")
    fragments.extend(
        f"<ins>{token}</ins>" for token in new_tokens[len(new_tokens) - remaining :]
    )
    return (
        kept_count,
        len(old_tokens) - kept_count,
        len(new_tokens) - kept_count,
        "".join(fragments),
    )


def word_diff(old_text: Column, new_text: Column) -> Column:
    """Return a struct of ``kept``, ``deleted``, ``inserted`` and HTML ``markup``. Null text is treated as empty."""

    @pandas_udf("kept int, deleted int, inserted int, markup string")
    def compare_batch(old_texts: pd.Series, new_texts: pd.Series) -> pd.DataFrame:
        pairs = list(zip(old_texts, new_texts))
        diff_by_pair = {pair: compare_texts(*pair) for pair in set(pairs)}
        return pd.DataFrame(
            [diff_by_pair[pair] for pair in pairs],
            columns=["kept", "deleted", "inserted", "markup"],
        )

    return compare_batch(coalesce(old_text, lit("")), coalesce(new_text, lit("")))
