"""Normalization rules, such as NFKC, that a SentencePiece model applies before encoding.

The ``tokenizers`` library reads the same rules, but applies them per grapheme and takes the
shortest match. That drops accents on ligatures and leaves Hangul syllables decomposed.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

_NO_MATCH = "(?!)"


class CharacterMap:
    """Text normalizer that applies replacement rules using leftmost-longest matching.

    Strings in ``protected`` are left unchanged.
    """

    def __init__(self, precompiled: bytes, protected: Sequence[str] = ()) -> None:
        longest_first = map(re.escape, sorted(protected, key=len, reverse=True))
        self._protected = re.compile(
            f"({'|'.join(longest_first)})" if protected else _NO_MATCH
        )
        self._rules = _parse_trie_rules(precompiled) if precompiled else {}
        self._singles = {
            ord(old): new for old, new in self._rules.items() if len(old) == 1
        }
        self._longest = max(map(len, self._rules), default=0)
        suffix_chars = "".join(
            sorted({char for old in self._rules for char in old[1:]})
        )
        # Multi-character rules can only match within one of these clusters.
        self._cluster = re.compile(
            f"(?s)(.[{re.escape(suffix_chars)}]+)" if suffix_chars else _NO_MATCH
        )

    def __call__(self, text: str) -> str:
        if not self._rules:
            return text
        parts = self._protected.split(text)
        parts[::2] = map(self._replace_all, parts[::2])
        return "".join(parts)

    def _replace_all(self, text: str) -> str:
        parts = self._cluster.split(text)
        parts[::2] = [part.translate(self._singles) for part in parts[::2]]
        parts[1::2] = map(self._replace_longest, parts[1::2])
        return "".join(parts)

    def _replace_longest(self, cluster: str) -> str:
        parts, start = [], 0
        while start < len(cluster):
            prefixes = (
                cluster[start : start + size] for size in range(self._longest, 1, -1)
            )
            longest_match = next(
                filter(self._rules.__contains__, prefixes), cluster[start]
            )
            parts.append(self._rules.get(longest_match, longest_match))
            start += len(longest_match)
        return "".join(parts)


def _parse_trie_rules(precompiled: bytes) -> dict[str, str]:
    """Parse the rules from a buffer holding the trie size, a double-array trie and replacements.

    Each trie unit holds a byte label, an end-of-key flag and the offset of its children.
    The child for byte 0 stores the offset of the key's null-terminated replacement.
    """
    trie_size = int.from_bytes(precompiled[:4], "little")
    units = np.frombuffer(precompiled, "<u4", trie_size // 4, 4).tolist()
    replacements = precompiled[4 + trie_size :]
    children = defaultdict(list)
    for index, unit in enumerate(units):
        if unit & 0xFF and not unit >> 31:
            children[index ^ (unit & 0xFF)].append(index)

    rules, stack = {}, [(0, b"")]
    while stack:
        index, key = stack.pop()
        unit = units[index]
        base = index ^ (unit >> 10 << (8 if unit & 0x200 else 0))
        if unit & 0x100:
            start = units[base] & 0x7FFFFFFF
            rules[key.decode()] = replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [(child, key + bytes([child ^ base])) for child in children[base]]
    return rules
