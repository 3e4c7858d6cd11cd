import random

from newsflow.llm.decontaminate import contamination, drop_contaminated
from tests.llm import plain
from tests.llm.tables import documents, odd_documents, prose


def tables(spark):
    rng = random.Random(4)
    items = {f"q{i}": ", ".join(prose(rng, rng.choice([1, 4, 9, 10, 11, 40]))) + "?" for i in range(20)}
    items |= {"none": None, "blank": " -- ", "twin": items["q3"].upper()}
    texts = {}
    for i in range(80):
        words = prose(rng, rng.randrange(60))
        for _ in range(rng.randrange(3)):
            part = plain.ALPHANUMERIC.findall(rng.choice([t for t in items.values() if t]).lower())
            at = rng.randrange(3)
            words += part[at:at + rng.choice([9, 10, 12, 50])] + prose(rng, 3)
        texts[i] = rng.choice([" ", "--", "\n"]).join(words)
    texts |= {100: None, 101: "", 102: "..."}
    return texts, items, documents(spark, texts), spark.createDataFrame(list(items.items()), "item_id string, text string")


def test_hits_equal_those_of_all_windows(spark):
    texts, items, docs, benchmark = tables(spark)
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(docs, benchmark).collect()}
    want = plain.contamination(texts, items, 10)
    assert got == want and any(n for _, n, _ in want.values())
    kept = {r.doc_id for r in drop_contaminated(docs, benchmark).collect()}
    assert kept == {i for i, (_, n, _) in want.items() if not n}


def test_odd_rows(spark):
    odd = odd_documents(spark)
    benchmark = spark.createDataFrame([(None, "one"), ("a", None), ("b", "")], "item_id string, text string")
    kept = drop_contaminated(odd, benchmark)
    assert kept.columns == odd.columns and sorted(map(str, kept.collect())) == sorted(map(str, odd.where("text <> 'one' or text is null").collect()))
    assert drop_contaminated(odd, benchmark.limit(0)).count() == odd.count()
    assert contamination(odd.limit(0), benchmark).count() == 0
