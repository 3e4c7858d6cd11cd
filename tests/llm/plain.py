"""The rules of the operators in plain Python, on all pairs or all windows."""

from __future__ import annotations

import re
from collections import defaultdict

NOT_SPACE = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def components(nodes, edges) -> dict:
    """Each node's smallest reachable node."""
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def near_copies(texts: dict, size: int, percent: int) -> dict:
    """``{id: (shingles, component)}``."""
    sets = {}
    for i, text in texts.items():
        words = NOT_SPACE.findall(lower(text))
        k = min(size, len(words))
        sets[i] = {tuple(words[j:j + k]) for j in range(len(words) - k + 1)} if k else set()
    edges = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    lowest = components(sets, edges)
    return {i: (len(sets[i]), lowest[i]) for i in sets}


def without_repeats(texts: dict, window: int) -> dict:
    """``{id: kept words}``."""
    words = {i: NOT_SPACE.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][j:j + window]), i)
    kept = {}
    for i, own in words.items():
        gone = {j + k for j in range(len(own) - window + 1) if first[tuple(own[j:j + window])] < i for k in range(window)}
        kept[i] = [w for j, w in enumerate(own) if j not in gone]
    return kept


def contamination(texts: dict, items: dict, window: int) -> dict:
    """``{id: (words, words hit, items)}``."""
    owners = defaultdict(set)
    for item, text in items.items():
        words = ALPHANUMERIC.findall(lower(text))
        k = min(window, len(words))
        for j in range(len(words) - k + 1 if k else 0):
            owners[tuple(words[j:j + k])].add(str(item))
    out = {}
    for i, text in texts.items():
        words, hit, found = ALPHANUMERIC.findall(lower(text)), set(), set()
        for k in {len(w) for w in owners}:
            for j in range(len(words) - k + 1):
                if tuple(words[j:j + k]) in owners:
                    found |= owners[tuple(words[j:j + k])]
                    hit |= set(range(j, j + k))
        out[i] = (len(words), len(hit), sorted(found))
    return out
