import corpus_pipeline


def test_stages_follow_each_other(spark, data_root):
    data = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    rows = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data)
        assert kept.columns == docs.columns
        found = kept.collect()
        before = {r.doc_id for r in docs.collect()}
        assert 0 < len({r.doc_id for r in found}) <= len(before)
        assert all(r == rows[r.doc_id] and r.doc_id in before for r in found), name
        docs = spark.createDataFrame(found, docs.schema)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in found}


def test_empty_documents(spark, data_root):
    data = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data).collect() == []


def test_missing_and_repeated_ids(spark, data_root):
    # Ids are taken away or repeated; one text is very long, some are empty.
    data = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    rows = [r.asDict() for r in docs.orderBy("doc_id").collect()]
    long = " ".join(f"{r['text'] or ''}" for r in rows[:40] if r["lang"] == rows[0]["lang"]) * 5
    changed = [r | {"doc_id": None if i % 3 == 0 else 7 if i % 3 == 1 else r["doc_id"]} for i, r in enumerate(rows)]
    changed += [rows[0] | {"text": long, "doc_id": None}, rows[0] | {"text": None, "doc_id": None}, rows[0] | {"text": "", "doc_id": None}]
    changed = [r | {"doc_id_row": i} for i, r in enumerate(changed)]
    schema = docs.selectExpr("*", "0 AS doc_id_row").schema
    odd, plain = spark.createDataFrame(changed, schema), spark.createDataFrame([r | {"doc_id": i} for i, r in enumerate(changed)], schema)
    for name, stage in corpus_pipeline.STAGES[:3]:
        if name == "near_duplicates":
            found, want = ([r.doc_id_row for r in stage(spark, df, data).collect()] for df in (odd, plain))
            assert sorted(found) == sorted(want), name
            assert len(set(found)) == len(found) < len(changed)
        else:
            # The classifiers learn from rows with known ids, so they may differ; no row may be lost twice or doubled.
            found = [r.doc_id_row for r in stage(spark, odd, data).collect()]
            assert len(set(found)) == len(found) > len(changed) / 3
    mixed = corpus_pipeline.mix(spark, odd, data).collect()
    counts = {i: sum(r.doc_id_row == i for r in mixed) for i in range(len(changed))}
    assert max(counts.values()) == 2
    assert all(r.asDict() == changed[r.doc_id_row] for r in mixed)
    packed = corpus_pipeline.pack(spark, odd, data)
    assert packed.agg({"words": "sum"}).first()[0] == sum(len(r["text"].split()) for r in changed if r["text"])

