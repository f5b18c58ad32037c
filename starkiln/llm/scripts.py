"""Lookup table from Unicode letters to their script (writing system)."""

import sys
from functools import cache

import numpy as np

# Unicode blocks by script, as inclusive code point ranges. All other letters share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

NO_LETTER = 0
N_SCRIPTS = len(SCRIPT_RANGES) + 2


@cache
def script_numbers() -> np.ndarray:
    """Return an array of script ids indexed by code point, with ``NO_LETTER`` for non-letters."""
    script_ids = np.full(sys.maxunicode + 1, N_SCRIPTS - 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id
    return script_ids * np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    )
