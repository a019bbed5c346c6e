"""Tables whose columns are called like the ones that operators add, in made-up documents with odd rows."""

import corpus_pipeline
from pyspark.sql import functions as F

from wayfare.llm import language
from wayfare.llm.decontaminate import with_contamination
from wayfare.llm.quotes import reply_threads
from wayfare.llm.repeats import without_repeats
from wayfare.llm.simhash import without_near_duplicates

CLASHING = ["_key", "_copy", "_rows", "_spans", "_cuts", "_kept", "_at", "_host", "_prior", "_evidence", "_group", "_top", "__key", "key", "count"]
RESULTS = ["language", "confidence", "kept", "n_words", "n_removed", "found", "contaminated"]
PASSAGE = " ".join(f"word{i}" for i in range(15))
ROWS = [(1, f"the first one {PASSAGE}", "en"), (2, f"{PASSAGE} and then another end", "en"), (2, "a repeated id with other words", "en"), (3, None, None),
        (3, None, None), (4, "", "en"), (None, "a text without any id at all", "fr"), (5, "plain words that nobody else has here", "English")]


def _documents(spark, names):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string").withColumns({"source": F.lit("web"), "n_chars": F.length("text").cast("long")})
    return docs.withColumns({name: F.lit(f"my {name}") for name in names})


def _unharmed(out, names):
    rows = out.collect()
    assert rows and all(r[name] == f"my {name}" for r in rows for name in names)
    return rows


def test_operators_keep_columns_of_any_name(spark):
    docs = _documents(spark, CLASHING)
    text, lang = F.col("text"), F.col("lang")
    assert len(_unharmed(language.with_language(docs, language.fit(docs, text, lang), text, lang, F.col("source")), CLASHING)) == len(ROWS)
    assert len(_unharmed(without_repeats(docs), CLASHING)) == len(ROWS)
    assert len(_unharmed(with_contamination(docs, docs.limit(0), item="doc_id"), CLASHING)) == len(ROWS)
    assert len(_unharmed(reply_threads(docs.withColumn("conv_id", F.lit(1)), order="doc_id"), CLASHING)) == len(ROWS)
    _unharmed(without_near_duplicates(docs), CLASHING)


def test_pipeline_stages_keep_the_columns_of_documents(spark, scratch):
    names = CLASHING + RESULTS
    docs = _documents(spark, names)
    spark.createDataFrame([("b1", ROWS[-1][1])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        kept[name] = sorted((r.doc_id or 0, r.text or "") for r in _unharmed(out, names))
        assert stage(spark, docs.limit(0), scratch).isEmpty()
    texts = sorted((i or 0, t or "") for i, t, _ in ROWS)
    assert kept["language identification"] == [x for x in texts if x[1]]
    assert kept["near-duplicates"] == sorted([x for x in texts if x[1]] + [(3, "")])  # texts without words are alike
    assert (2, "and then another end") in [(i, t.strip()) for i, t in kept["repeated passages"]]
    assert kept["benchmark decontamination"] == [x for x in texts if x[0] != 5]
