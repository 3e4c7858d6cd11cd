"""Text cleaning as Spark expressions: normalise, tokenise, filter, lemmatise, score.

Word lists (stop words, verbs, the sentiment lexicon) are passed in as Python
collections that were read from small, size-checked tables; they are inlined into
the expressions, where a list test becomes a hash-set lookup (``InSet``), so every
step runs per row inside generated code with no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of decimal digits or non-word characters.  Word characters are letters, letter
# numbers, other numbers and the underscore; everything else, white space included, is a
# separator.  The classes are Unicode-aware, so accented letters survive.
NON_WORD_RUN = r"[^\p{L}\p{Nl}\p{No}_]+"
APOSTROPHE = "'"

# Tokens the tokeniser splits after their third letter (``cannot`` -> ``can``, ``not``).
SPLIT_AFTER_THIRD = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

# Shortest token kept by the token filter, in code points.
MIN_TOKEN_LENGTH = 3

# Suffix rewrites tried when reducing a word to a verb lemma, in order: (suffix, replacement).
VERB_SUFFIX_RULES = (("s", ""), ("ies", "y"), ("es", "e"), ("es", ""), ("ed", "e"), ("ed", ""),
                     ("ing", "e"), ("ing", ""))

# Runs of white space separating raw tokens (Unicode White_Space).
RAW_TOKEN = r"[^\p{IsWhite_Space}]+"


def normalize_text(text: Column) -> Column:
    """Delete apostrophes, turn digit/non-word runs into one space, lower-case."""
    return F.lower(F.regexp_replace(F.regexp_replace(text, APOSTROPHE, ""), NON_WORD_RUN, " "))


def tokenize(normalized: Column) -> Column:
    """Runs of non-space characters, with the six contractions split after letter three."""
    raw = F.regexp_extract_all(normalized, F.lit("[^ ]+"), 0)
    split = F.transform(raw, lambda t: F.when(
        t.isin(*SPLIT_AFTER_THIRD), F.array(t.substr(F.lit(1), F.lit(3)), t.substr(F.lit(4), F.length(t))))
        .otherwise(F.array(t)))
    return F.flatten(split)


def filter_tokens(tokens: Column, stop_words: Collection[str], min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """Tokens in order, less stop words and tokens shorter than ``min_length``."""
    stops = sorted(set(stop_words))

    def keep(t: Column) -> Column:
        cond = F.length(t) >= F.lit(min_length)
        return cond & ~t.isin(*stops) if stops else cond

    return F.filter(tokens, keep)


def lemma_table(verb_forms: Sequence[tuple[str, str, str]]) -> tuple[set[str], dict[str, str]]:
    """Base verbs and, for each exception form, its lemma (shortest, then smallest)."""
    bases = {form for form, _, kind in verb_forms if kind == "base"}
    exceptions: dict[str, str] = {}
    for form, lemma, kind in verb_forms:
        if kind == "exception":
            best = exceptions.get(form)
            if best is None or (len(lemma), lemma) < (len(best), best):
                exceptions[form] = lemma
    return bases, exceptions


def lemmatize(token: Column, bases: Collection[str], exceptions: Mapping[str, str]) -> Column:
    """Verb lemma of one token; a word that is no known verb form is returned unchanged."""
    base_list = sorted(bases)

    def is_base(c: Column) -> Column:
        return c.isin(*base_list) if base_list else F.lit(False)

    candidates = [F.when(is_base(token), F.struct(F.length(token).alias("n"), token.alias("w")))]
    for suffix, repl in VERB_SUFFIX_RULES:
        stem = token.substr(F.lit(1), F.length(token) - F.lit(len(suffix)))
        cand = F.concat(stem, F.lit(repl))
        ok = token.endswith(suffix) & is_base(cand)
        candidates.append(F.when(ok, F.struct(F.length(cand).alias("n"), cand.alias("w"))))
    best = F.array_min(F.array(*candidates))["w"]
    by_rule = F.coalesce(best, token)
    if not exceptions:
        return by_rule
    forms = sorted(exceptions)
    lookup = F.create_map(*[x for f in forms for x in (F.lit(f), F.lit(exceptions[f]))])
    return F.when(token.isin(*forms), F.element_at(lookup, token)).otherwise(by_rule)


def raw_token_count(text: Column) -> Column:
    """Number of white-space separated tokens of a raw text."""
    return F.size(F.regexp_extract_all(text, F.lit(RAW_TOKEN), 0))


def sentiment(tokens: Column, lexicon: Mapping[str, tuple[float, float, float | None]]) -> Column:
    """Struct ``(polarity, subjectivity)`` of a token list from a sentiment lexicon.

    ``lexicon`` maps a word to ``(polarity, subjectivity, intensity)``.  A word with an
    intensity is a modifier: it scores nothing itself and scales the next word's scores.
    Polarity is the mean of the scored polarities clipped to [-1, 1], subjectivity the
    mean of the scored subjectivities clipped to [0, 1]; both are 0 when nothing scores.
    """
    words = sorted(lexicon)
    scored = sorted(w for w in words if lexicon[w][2] is None)
    mods = sorted(w for w in words if lexicon[w][2] is not None)

    def lit_map(values: Mapping[str, float]) -> Column:
        if not values:
            return F.create_map().cast("map<string,double>")
        return F.create_map(*[x for w in sorted(values) for x in (F.lit(w), F.lit(float(values[w])))])

    pol = lit_map({w: lexicon[w][0] for w in scored})
    subj = lit_map({w: lexicon[w][1] for w in scored})
    inten = lit_map({w: lexicon[w][2] for w in mods})

    def is_in(c: Column, ws: list[str]) -> Column:
        return c.isin(*ws) if ws else F.lit(False)

    def score(t: Column, i: Column) -> Column:
        prev = F.when(i > 0, F.get(tokens, i - 1))
        mult = F.when(prev.isNotNull() & is_in(prev, mods), F.element_at(inten, prev)).otherwise(F.lit(1.0))
        hit = is_in(t, scored)
        return F.when(hit, F.struct((F.element_at(pol, t) * mult).alias("p"),
                                    (F.element_at(subj, t) * mult).alias("s")))

    hits = F.filter(F.transform(tokens, score), lambda x: x.isNotNull())
    n = F.size(hits)
    p_sum = F.aggregate(hits, F.lit(0.0), lambda acc, x: acc + x["p"])
    s_sum = F.aggregate(hits, F.lit(0.0), lambda acc, x: acc + x["s"])
    polarity = F.when(n > 0, F.least(F.greatest(p_sum / n, F.lit(-1.0)), F.lit(1.0))).otherwise(F.lit(0.0))
    subjectivity = F.when(n > 0, F.least(F.greatest(s_sum / n, F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))
    return F.when(tokens.isNotNull(), F.struct(polarity.alias("polarity"), subjectivity.alias("subjectivity")))
