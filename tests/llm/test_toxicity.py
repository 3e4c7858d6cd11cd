import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsflow.llm.rows import SLICE_ROWS, slices
from newsflow.llm.term_automaton import WHOLE, TermAutomaton, allowed_edits
from newsflow.llm.toxicity import ToxicityModel, context_features, drop_toxic, fit_toxicity, is_held_out, learn_lexicon, toxicity_scores, with_features
from tests.llm.tables import documents, odd_documents, prose

# Insults made up for the tests.
INSULTS = ["blorkhead", "snarvelling", "grimpous", "vexwart", "dunderflop"]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def misspelled(rng: random.Random, word: str) -> str:
    at = rng.randrange(1, len(word))
    return rng.choice([word[:at] + word[at + 1:], word[:at] + "z" + word[at:], word[:at] + "z" + word[at + 1:]])


def test_automaton_equals_the_edit_distance_to_every_term():
    rng = random.Random(7)
    letters = "abc"
    terms = list({"".join(rng.choices(letters, k=rng.randrange(2, 12))) + rng.choice(["", WHOLE]) for _ in range(25)})
    automaton = TermAutomaton(terms)
    for _ in range(3000):
        word = "".join(rng.choices(letters, k=rng.randrange(1, 14)))
        best = None
        for term in terms:
            stem, whole = term.removesuffix(WHOLE), term.endswith(WHOLE)
            if stem[0] != word[0]:
                continue
            ends = [len(word)] if whole else range(1, len(word) + 1)
            # the first letter stands, so only what follows may differ
            d = min(distance(word[1:n], stem[1:]) for n in ends)
            if d <= allowed_edits(len(stem), whole) and (best is None or d < best):
                best = d
        found = automaton.match(word)
        assert (found and found[0]) == best, word


def labelled(spark, n: int, first: int = 0):
    """Half of the toxic texts misspell their insults; clean ones may quote one."""
    rng, texts, toxic = random.Random(first), {}, {}
    for i in range(first, first + n):
        words = prose(rng, rng.randrange(20, 120))
        toxic[i] = int(rng.random() < 0.3)
        if toxic[i]:
            for _ in range(rng.randrange(2, 5)):
                word = rng.choice(INSULTS)
                words.insert(rng.randrange(len(words)), misspelled(rng, word) if i % 2 else word)
        elif rng.random() < 0.2:
            words.insert(rng.randrange(len(words)), f'"{rng.choice(INSULTS)}"')
        texts[i] = " ".join(words)
    return documents(spark, texts), spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int")


def test_held_out_accuracy(spark, tmp_path):
    docs, labels = labelled(spark, 1500)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    scores = toxicity_scores(spark, str(tmp_path))
    held_out = scores.join(labels, "doc_id").where("held_out").toPandas()
    assert len(held_out) > 200 and held_out["score"].between(0, 1).all()
    assert (held_out["predicted"] == held_out["toxic"]).mean() > 0.95


def test_labels_of_held_out_documents_are_not_used(spark, tmp_path):
    docs, labels = labelled(spark, 600)
    flipped = labels.select("doc_id", F.when(is_held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")).alias("toxic"))
    scores = []
    for name, used in (("as_is", labels), ("flipped", flipped)):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        used.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        scores.append({r.doc_id: round(r.score, 9) for r in toxicity_scores(spark, f"{tmp_path}/{name}").collect()})
    assert scores[0] == scores[1]


def test_common_words_near_a_term_are_no_misspellings(spark):
    rng, texts, toxic = random.Random(4), {}, {}
    for i in range(600):
        words, toxic[i] = prose(rng, 50), int(i % 4 == 0)
        words[20] = rng.choice(["loser", "clown", "idiot"]) if toxic[i] else words[20]
        texts[i] = " ".join(words)
    clean = {i: " ".join(prose(rng, 49) + [rng.choice(["lower", "lover", "crown", "idiom"])]) for i in range(1000, 1200)}
    docs = documents(spark, texts | clean | {2000: " ".join(prose(rng, 49) + ["looser"])})
    model = fit_toxicity(docs, spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int"))
    kept = {r.doc_id for r in drop_toxic(docs, model).collect()}
    assert set(clean) <= kept and 2000 not in kept and not kept & {i for i in toxic if toxic[i]}


def test_rare_terms_and_whole_words_beside_their_beginnings(spark):
    rng, rows = random.Random(6), []
    for i in range(4800):
        words = prose(rng, 30)
        if i < 1200:
            words[10] = "vexwart" if i < 15 else rng.choice(["idiot", "idiots"])
        rows.append((" ".join(words), int(i < 1200)))
    rows += [(" ".join(prose(rng, 30) + ["copied"]), 1)] * 50
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    automaton = TermAutomaton(list(lexicon))
    assert automaton.match("vexwart") and automaton.match("idoit") is None and automaton.match("idiott") and automaton.match("idot")
    assert automaton.match("copied") is None


def test_a_large_vocabulary_of_insults_is_learned_whole(spark):
    rng = random.Random(8)
    insults = sorted({"".join(rng.choices("bcdfgaeiou", k=8)) for _ in range(1000)})
    rows = [(" ".join(prose(rng, 20) + [insults[(7 * i + k) % len(insults)] for k in range(7)]), 1) for i in range(3000)]
    rows += [(" ".join(prose(rng, 30)), 0) for _ in range(6000)]
    automaton = TermAutomaton(list(learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))))
    assert all(automaton.match(w) == (0, automaton.match(w)[1]) for w in insults)


def test_long_quotations_count_as_quotations():
    before = ["word"] * 200
    quoted = context_features(f'he wrote "{" ".join(before)} grimpous" once', [(202, 2.0, 0)])
    assert quoted[0] == 0 and quoted[1] > 0
    after = context_features(f'he wrote "{" ".join(before)}" grimpous', [(202, 2.0, 0)])
    assert after[0] > 0 and after[1] == 0


def test_quoted_terms_count_apart():
    said = context_features("you grimpous fool", [(1, 2.0, 0)])
    quoted = context_features('he wrote "grimpous" once', [(2, 2.0, 0)])
    assert said[0] > 0 and said[1] == 0 and quoted[0] == 0 and quoted[1] > 0


@pytest.mark.parametrize("labels", ["toxic in (0, 1)", "toxic = 1", "toxic = 0", "toxic is null"])
def test_odd_rows(spark, labels):
    docs, known = labelled(spark, 200)
    model = fit_toxicity(docs, known.where(labels))
    odd = odd_documents(spark)
    kept = drop_toxic(odd, model)
    assert kept.columns == odd.columns
    if labels != "toxic = 1":
        assert kept.count() == odd.count()
    assert drop_toxic(odd.limit(0), model).count() == 0
    assert with_features(odd, model.lexicon, "doc_id").count() == odd.count()


def test_a_worker_holds_few_texts_at_a_time():
    whole = pa.RecordBatch.from_pydict({"text": [f"text {i}" for i in range(2 * SLICE_ROWS + 1)]})
    parts = list(slices(iter([whole, whole.slice(0, 0)])))
    assert pa.Table.from_batches(parts) == pa.Table.from_batches([whole])
    assert max(p.num_rows for p in parts) == SLICE_ROWS


def test_texts_reach_the_scoring_step_once(spark):
    """Long texts fill a worker's memory, so a second copy beside them is one too many."""
    docs, labels = labelled(spark, 60)
    plan = drop_toxic(docs, ToxicityModel({"blorkhead$": 2.0}, [1.0] * 5, 0.0))._jdf.queryExecution().analyzed().toString()
    sent = next(line for line in plan.splitlines() if "MapInArrow" in line)
    assert sent.split("find(")[1].split(")")[0].count("#") == 2, sent  # the text and the packed rest
