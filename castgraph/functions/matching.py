"""Dictionary matching as one Java regular expression.

The names of a dictionary are folded into a prefix tree and written as a
single pattern, so that ``regexp_extract_all`` finds, left to right, the
longest name starting at each position and continues after the match.  At a
tree node the branches that read one more character come before the branch
that ends the name there, so the first success is the longest name.

A name that starts with a Latin letter may not start right after another
Latin letter, and one that ends with a Latin letter may not end right before
one: names inside longer Latin words are no mentions.  Both rules are
zero-width look-arounds, so a refused candidate falls back to the next
shorter name at the same position, as the scan requires.

Characters are written as ``\\x{...}`` escapes, so no name can break the
pattern, whatever it holds.
"""

from __future__ import annotations

import math

import regex

# A Latin letter: a letter of the Latin script.
LATIN_LETTER_CLASS = r"[\p{IsLatin}&&\p{L}]"

_LATIN_LETTER = regex.compile(r"(?V1)[\p{Script=Latin}&&\p{L}]")


def is_latin_letter(ch: str) -> bool:
    """Python twin of LATIN_LETTER_CLASS, for building guards and for tests."""
    return _LATIN_LETTER.fullmatch(ch) is not None


def _esc(ch: str) -> str:
    return "\\x{%x}" % ord(ch)


def _build_trie(names):
    root: dict = {}
    for name in names:
        node = root
        for ch in name:
            node = node.setdefault(ch, {})
        node[""] = True
    return root


# Alternations longer than this are split into groups of consecutive first
# characters, each behind a look-ahead on the code-point range the group
# spans.  A range test is one comparison (a class of scattered characters
# is tested one character at a time), and groups are split again, so the tests
# at a position grow with the logarithm of the dictionary.
DISPATCH_WIDTH = 8


def _dispatch(branches: list[tuple[str, str]]) -> str:
    """Alternation of (first character, branch pattern) pairs sorted by first character."""
    if len(branches) <= DISPATCH_WIDTH:
        return "|".join(p for _, p in branches)
    size = max(DISPATCH_WIDTH, math.ceil(len(branches) / DISPATCH_WIDTH))
    groups = []
    for i in range(0, len(branches), size):
        group = branches[i:i + size]
        span = _esc(group[0][0]) + "-" + _esc(group[-1][0])
        groups.append("(?=[" + span + "])(?:" + _dispatch(group) + ")")
    return "|".join(groups)


def _node_pattern(node: dict, last_char: str, guards: bool) -> str:
    children = [(ch, _esc(ch) + _node_pattern(child, ch, guards))
                for ch, child in sorted(node.items()) if ch != ""]
    parts = [_dispatch(children)] if children else []
    if "" in node:
        guarded = guards and is_latin_letter(last_char)
        parts.append("(?!" + LATIN_LETTER_CLASS + ")" if guarded else "")
    if len(parts) == 1 and len(children) <= 1:
        return parts[0]
    return "(?:" + "|".join(parts) + ")"


def dictionary_pattern(names, latin_guards: bool = True) -> str:
    """One pattern that yields the leftmost-longest dictionary names in order.

    Without latin_guards a name also counts inside a longer Latin word.
    """
    names = sorted({n for n in names if n})
    if not names:
        return r"(?!)"
    root = _build_trie(names)
    branches = []
    for ch, child in sorted(root.items()):
        guarded = latin_guards and is_latin_letter(ch)
        guard = "(?<!" + LATIN_LETTER_CLASS + ")" if guarded else ""
        branches.append((ch, guard + _esc(ch) + _node_pattern(child, ch, latin_guards)))
    return "(?:" + _dispatch(branches) + ")"


def scan_leftmost_longest(line: str, names) -> list[str]:
    """Plain Python statement of the scan, used to test the pattern."""
    names = {n for n in names if n}
    lengths = sorted({len(n) for n in names}, reverse=True)
    out, i = [], 0
    while i < len(line):
        hit = None
        for k in lengths:
            cand = line[i:i + k]
            if len(cand) < k or cand not in names:
                continue
            if is_latin_letter(cand[0]) and i > 0 and is_latin_letter(line[i - 1]):
                continue
            end = i + k
            if is_latin_letter(cand[-1]) and end < len(line) and is_latin_letter(line[end]):
                continue
            hit = cand
            break
        if hit is None:
            i += 1
        else:
            out.append(hit)
            i += len(hit)
    return out
