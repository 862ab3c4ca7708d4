"""Detect characters on which the Unicode tables of ``regex`` and ``tiktoken`` disagree.

Each Unicode release adds letters and digits. A library with older tables treats them as unassigned,
so the same split pattern splits text containing them at different positions.
"""

import re
import sys
import unicodedata
from functools import cache
from itertools import groupby

import regex
import tiktoken

# A noncharacter code point, which no Unicode release will ever assign.
UNASSIGNED = chr(0xFFFF)


@cache
def unknown_to_tiktoken() -> re.Pattern:
    """Return a pattern matching one character assigned in ``regex`` but not in ``tiktoken``."""
    assigned = regex.sub(
        r"[\p{Cn}\p{Cs}\p{Co}]+", "", "".join(map(chr, range(sys.maxunicode)))
    )
    new_chars = "".join(char for char in assigned if unicodedata.category(char) == "Cn")
    codes = list(map(ord, _matched_by_tiktoken(r"\p{Cn}", new_chars) or UNASSIGNED))
    runs = [
        list(run)
        for _, run in groupby(enumerate(codes), lambda pair: pair[1] - pair[0])
    ]
    char_ranges = "".join(f"{run[0][1]:c}-{run[-1][1]:c}" for run in runs)
    # The outer range rejects Latin text without checking each individual range.
    return re.compile(f"[{codes[0]:c}-{codes[-1]:c}](?<=[{char_ranges}])")


def _matched_by_tiktoken(pattern: str, text: str) -> str:
    """Return the text that ``tiktoken`` matches; a byte-level round trip drops everything else."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.decode(encoding.encode_ordinary(text))
