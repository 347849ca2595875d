"""The pipeline from raw documents to packed sequences."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_near_duplicates, run


def test_stages_on_odd_documents(spark):
    # Made-up documents: null and empty texts, no letters, copies, a shared line and an extra column.
    common = " ".join(f"word{i % 13}" for i in range(30))
    own = lambda i: " ".join(f"{w}{i * k % 97}" for k, w in enumerate(["alpha", "beta", "gamma"] * 30))
    rows = [(i, f"{own(i)}\n{common}", "en", "s", 1) for i in range(12)] + [(20, own(3) + "\n" + common, "en", "s", 1)]
    rows += [(30, None, None, None, None), (31, "", "en", "s", 0), (32, "12 34", None, "s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({"_id": F.lit(1), "_gone": F.lit("x"), "_had_words": F.lit(False)})
    columns, sizes = docs.columns, []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == columns
        sizes.append({r.doc_id: r.text for r in docs.collect()})
    assert set(sizes[0]) == {*range(12), 20}
    assert [d for d, t in sizes[1].items() if common in t] == [0]
    assert set(sizes[1]) == set(range(12))  # the copy lost all its lines
    assert len(STAGES[-1][1](spark, docs, "").select("doc_id").distinct().collect()) == docs.count()


def test_near_copies_from_four_fifths_on(spark):
    # Made-up texts: of 296 shingles, 6 changed words leave 82 percent in common and 8 leave 76.
    text = [f"word{i}" for i in range(300)]
    edited = lambda n, at: " ".join(f"other{i}" if i % 30 == at and i < 30 * n else w for i, w in enumerate(text))
    docs = spark.createDataFrame([(1, " ".join(text)), (2, edited(6, 10)), (3, edited(8, 20))], "doc_id long, text string")
    assert {r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_run(spark, sf0001):
    pieces = run(spark, sf0001)
    assert pieces.count() > 0 and pieces.where("length > 4096").count() == 0
