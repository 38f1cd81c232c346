import random

from pyspark.sql import functions as F

from hirelake.llm import phrase_dedup
from tests.llm.rows import ODD_TEXTS, documents


def repetitive_texts(seed, n=150):
    """Texts that share passages of all lengths, some with a changed word, some looping."""
    rng = random.Random(seed)
    passages = [[f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 90))] for _ in range(12)]
    texts = list(ODD_TEXTS) + ["a " * 70, "a b " * 40, "a " * 19, "x\n" + "a\t" * 20]
    for _ in range(n):
        words = []
        for _ in range(rng.randrange(5)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "other"
            words += [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(9))] + passage[rng.randrange(4):]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts + texts[-9:]


def by_hand(texts, window=20):
    seen, result = set(), []
    for text in texts:
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - window + 1):
            phrase = tuple(words[i:i + window])
            if phrase in seen:
                gone.update(range(i, i + window))
            seen.add(phrase)
        result.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return result


def test_result_equals_a_search_of_all_windows(spark):
    texts = repetitive_texts(2)
    docs = documents(spark, texts).withColumn("version", F.lit("x")).withColumn("runs", F.lit(1))
    rows = {r.doc_id: tuple(r)[1:] for r in phrase_dedup.remove_repeated_phrases(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == by_hand(texts)
    assert sum(r[1] for r in rows.values()) > 1000


def test_anchors_with_more_excerpts_than_a_task_holds(spark):
    texts = repetitive_texts(4)
    docs = documents(spark, texts)
    rows = {r.doc_id: tuple(r)[1:] for r in phrase_dedup.remove_repeated_phrases(docs, most=3).collect()}
    assert [rows[i] for i in range(len(texts))] == by_hand(texts)
    held = phrase_dedup.remove_repeated_phrases(docs.unionAll(docs), most=1).collect()
    assert sorted(map(str, held)) == sorted(map(str, phrase_dedup.remove_repeated_phrases(docs.unionAll(docs)).collect()))


def test_repeated_rows_and_no_rows(spark):
    docs = documents(spark, [" ".join(map(str, range(30)))])
    twice = docs.unionAll(docs).unionAll(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert sorted((str(r.doc_id), r.n_removed) for r in phrase_dedup.remove_repeated_phrases(twice).collect()) == [("0", 30), ("0", 30), ("None", 0)]
    assert phrase_dedup.remove_repeated_phrases(docs.limit(0)).count() == 0
