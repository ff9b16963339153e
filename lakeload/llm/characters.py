"""Unicode code point lookup tables for vectorized character classification."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from lakeload.llm.arrays import concat_text_bytes

# Unicode scripts that are classified individually. All remaining letters map to "Other".
NAMED_SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Han Hangul Hebrew "
    "Hiragana Katakana Latin Tamil Telugu Thai"
).split()
SCRIPTS = ["None", "Other", *NAMED_SCRIPTS]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and each text's length in code points."""
    utf32_bytes = str(concat_text_bytes(texts), "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), np.asarray(pc.utf8_length(texts))


@cache
def build_char_class_table(*char_classes: str) -> np.ndarray:
    """Map each code point to the 1-based index of the last matching regex class, or 0 if none."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros(len(code_points), np.uint8)
    for class_id, char_class in enumerate(char_classes, 1):
        for run in regex.finditer(f"{char_class}+", all_chars):
            table[run.start() : run.end()] = class_id
    return table


@cache
def build_script_table() -> np.ndarray:
    """Map each code point to its script's index in ``SCRIPTS``, or 0 for non-letters."""
    scripts = build_char_class_table(
        *[rf"\p{{Script={name}}}" for name in NAMED_SCRIPTS]
    )
    return build_char_class_table(r"\p{L}") * (scripts + 1)
