"""Pre-tokenization: splitting text into the segments within which BPE merges are applied.

Letter and digit classes depend on the Unicode version. tiktoken uses Unicode 16, while the `regex`
package supports later versions, so newer characters are masked before matching.
"""

from __future__ import annotations

import re

import regex

# The split pattern used to build the rank files.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code points classified as letters or numbers only after Unicode 16.
POST_UNICODE_16_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
POST_UNICODE_16_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
_POST_UNICODE_16_RANGES = re.sub(
    r"\s*(\w+)",
    lambda match: chr(int(match[1], 16)),
    POST_UNICODE_16_LETTERS + POST_UNICODE_16_NUMBERS,
)
# The leading character class is a fast path that skips Latin, Greek and Cyrillic text.
POST_UNICODE_16_PATTERN = re.compile(rf"[^\x00-\u052f](?<=[{_POST_UNICODE_16_RANGES}])")


def pretokenize(text: str, pattern: regex.Pattern) -> list[str]:
    """Return the matches of `pattern`, treating characters added after Unicode 16 as symbols."""
    masked_text, n_masked = (
        (text, 0) if text.isascii() else POST_UNICODE_16_PATTERN.subn("\ufffd", text)
    )
    if n_masked:
        return [
            text[match.start() : match.end()] for match in pattern.finditer(masked_text)
        ]
    return pattern.findall(text, concurrent=False)
