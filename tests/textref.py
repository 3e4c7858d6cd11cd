"""Plain-Python statements of the text rules, used to check the Spark expressions row by row."""

from __future__ import annotations

import regex

SPLIT = {"cannot", "gimme", "gonna", "gotta", "lemme", "wanna"}
RULES = [("s", ""), ("ies", "y"), ("es", "e"), ("es", ""), ("ed", "e"), ("ed", ""), ("ing", "e"), ("ing", "")]


def normalize(s):
    if s is None:
        return None
    return regex.sub(r"[^\p{L}\p{Nl}\p{No}_]+", " ", s.replace("'", "")).lower()


def tokenize(s):
    n = normalize(s)
    if n is None:
        return None
    out = []
    for t in n.split(" "):
        if not t:
            continue
        if t in SPLIT:
            out += [t[:3], t[3:]]
        else:
            out.append(t)
    return out


def keep(tokens, stops):
    if tokens is None:
        return None
    return [t for t in tokens if len(t) >= 3 and t not in stops]


def lemma(t, bases, exceptions):
    if t in exceptions:
        return exceptions[t]
    cands = [t] if t in bases else []
    for suf, rep in RULES:
        if t.endswith(suf):
            c = t[: len(t) - len(suf)] + rep
            if c in bases:
                cands.append(c)
    if not cands:
        return t
    return min(cands, key=lambda c: (len(c), c))


def clean_tokens(s, stops, bases, exceptions):
    k = keep(tokenize(s), stops)
    if k is None:
        return None
    return keep([lemma(t, bases, exceptions) for t in k], stops)


def sentiment(tokens, lexicon):
    if tokens is None:
        return None
    ps, ss = [], []
    for i, t in enumerate(tokens):
        e = lexicon.get(t)
        if e is None or e[2] is not None:
            continue
        mult = 1.0
        if i > 0:
            prev = lexicon.get(tokens[i - 1])
            if prev is not None and prev[2] is not None:
                mult = prev[2]
        ps.append(e[0] * mult)
        ss.append(e[1] * mult)
    if not ps:
        return 0.0, 0.0
    return (min(max(sum(ps) / len(ps), -1.0), 1.0), min(max(sum(ss) / len(ss), 0.0), 1.0))


def raw_count(s):
    return len(regex.findall(r"[^\p{White_Space}]+", s))
