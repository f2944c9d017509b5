"""All stages of the corpus pipeline over small made-up documents."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    rnd = random.Random(seed)
    return [f"w{rnd.randrange(5000)}" for _ in range(n)]


def run(spark, folder, rows, labels):
    spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in rows], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_one_of_each_near_copy_is_packed(spark, tmp_path):
    clean = [(k, " ".join(words(k, 120))) for k in range(30)]
    near = []
    for k in range(5):
        text = words(k, 120)
        text[60] = "other"                          # two runs of at least 50 words are left
        near.append((100 + k, " ".join(text)))
        text = words(k, 120)
        for place in (40, 80):                      # no run of 50 words is left, similarity 0.84
            text[place] = "changed"
        near.append((200 + k, " ".join(text)))
    odd = [(300, None), (301, ""), (None, " ".join(words(400, 90))), (302, "too short"), clean[7]]
    packed = run(spark, tmp_path, clean + near + odd, [(i, 1, 0) for i, _ in clean])
    totals = {}
    for p in packed.select("doc_id", "length", "doc_tokens").collect():
        totals.setdefault((p.doc_id, p.doc_tokens), []).append(p.length)
    assert {i for i, _ in totals if i is not None} == {i for i, _ in clean}
    # Each document once, the repeated row included.
    assert all(sum(lengths) == tokens for (_, tokens), lengths in totals.items())


def test_empty_tables_pass_through(spark, tmp_path):
    assert run(spark, tmp_path, [], []).count() == 0
