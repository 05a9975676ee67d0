import corpus_pipeline


def test_stages_keep_the_columns_and_drop_copies(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    given = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        before = docs.count()
        stage(spark, docs, sf0001).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert docs.columns == given
        assert 0 < docs.count() <= before * (1 if number < 3 else 2)
        if number == 2:
            assert docs.selectExpr("lower(text)").distinct().count() == docs.count()
    assert corpus_pipeline.encode_texts(spark, docs, sf0001).count() == docs.count()


def test_near_copies_from_a_similarity_of_four_fifths_are_dropped(spark, sf0001):
    # Invented texts of 100 words: two replaced words leave a similarity of 86/106, three leave 81/111.
    words = [f"w{n}" for n in range(100)]
    two, three = list(words), [f"v{n}" for n in range(100)]
    other = list(three)
    two[30] = two[60] = "x"
    other[20] = other[50] = other[80] = "x"
    docs = spark.createDataFrame([(n, " ".join(x)) for n, x in enumerate([words, two, three, other])], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, sf0001).collect()) == [0, 2, 3]


def test_encoded_texts_are_decoded_again(spark, sf0001):
    docs = spark.createDataFrame([(1, "Größe  und\n«été» 🙂"), (2, "")], "doc_id long, text string")
    wanted = {r.doc_id: r.digest for r in docs.selectExpr("doc_id", "sha2(text, 256) digest").collect()}
    assert {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.encode_texts(spark, docs, sf0001).collect()} == wanted


def test_exact_copies_go_and_a_column_named_place_stays(spark, sf0001):
    docs = spark.createDataFrame([(1, "a", "Rome"), (2, "A", "Oslo"), (3, None, None), (4, "", "Bern")], "doc_id long, text string, Place string")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, sf0001)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(2, "A", "Oslo"), (4, "", "Bern")]
