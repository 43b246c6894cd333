import corpus_pipeline


def test_stages_pass_odd_tables_on(odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(docs.sparkSession, docs, "").columns == docs.columns
        tokens = corpus_pipeline.STAGES[-1][1](docs.sparkSession, docs, "")
        assert tokens.count() == docs.count()


def test_run_over_a_folder(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf0001).collect()
    assert out and all(r.n_tokens == len(r.token_ids) == len(r.decoded.split(" ")) for r in out)
    assert {r.doc_id for r in out} <= {r.doc_id for r in docs.select("doc_id").collect()}
