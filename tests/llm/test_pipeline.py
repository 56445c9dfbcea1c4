import corpus_pipeline
from innsight.llm import bpe
from innsight.llm.batches import AT_ONCE


def test_every_stage_takes_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, counts = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        counts.append((docs.count(), docs.select("text").distinct().count()))
    (good, texts), (single, _), (apart, _), (mixed, _) = counts
    assert 800 < good < 1000 and single == texts and apart < single and mixed != apart
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.count() == mixed and encoded.where("not restored").count() == 0


def test_texts_are_encoded_in_small_batches(spark, monkeypatch):
    encode, most, rows = bpe._encode_batches, AT_ONCE, "spark.sql.execution.arrow.maxRecordsPerBatch"

    def watched(batches, path, compare):
        def checked():
            for batch in batches:
                assert len(batch) <= most
                yield batch

        return encode(checked(), path, compare)

    monkeypatch.setattr(bpe, "_encode_batches", watched)
    before = spark.conf.get(rows)
    docs = spark.range(3 * AT_ONCE, numPartitions=1).selectExpr("id as doc_id", "concat('text ', id) as text", "'s' as source")
    assert corpus_pipeline.encode_texts(spark, docs, "").where("restored").count() == 3 * AT_ONCE
    assert spark.conf.get(rows) == before


def test_copies_are_dropped_by_row_where_ids_repeat_or_are_missing(spark):
    words = [f"word{i}" for i in range(400)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "changed"]), " ".join(reversed(words))
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "c"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(corpus_pipeline.drop_exact_copies(spark, docs, "").collect(), key=str) == [(1, "a"), (2, "c"), (None, "b")]
    docs = spark.createDataFrame([(5, text), (7, near), (7, other), (None, near)], "doc_id long, text string")
    assert sorted(corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [(5, text), (7, other)]
    docs = spark.createDataFrame([(7, text), (7, near), (None, other), (None, other)], "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 7]


def test_stages_keep_clashing_columns_and_take_empty_tables(spark, data_dir):
    labels = f"{data_dir}/sf0.001"
    words = " ".join(f"w{i}" for i in range(80))
    schema = "doc_id long, text string, lang string, source string, row string, place string, row_key string, kept string, ids string, full string"
    docs = spark.createDataFrame([(i, f"{words} {i} {i * words[:9]}", "en", "s", "my row", "my place", "mine", "k", "i", "f") for i in range(3)], schema)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        found = stage(spark, docs, labels).collect()
        assert found and {tuple(r[4:]) for r in found} == {("my row", "my place", "mine", "k", "i", "f")}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), labels).count() == 0
