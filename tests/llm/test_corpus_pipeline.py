import corpus_pipeline
from siftgate.llm.corpus import read_table, store
from tests.llm.texts import documents, prose, sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = prose(-1, 15)
SHARED_LINE = prose(-2, 12)
STORY = prose(-3, 200)


def write_corpus(spark, output_dir, rows, labels, benchmark_item=ITEM):
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in rows
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, benchmark_item)], "item_id long, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_each_stage_removes_only_targeted_documents(spark, tokenizer, tmp_path):
    # "grobnak" is an insult made up for the test.
    toxic = {
        doc_id: f"{prose(1_000 + doc_id, 30)} grobnak" for doc_id in range(100, 160)
    }
    expected = {doc_id: prose(1_000 + doc_id, 30) for doc_id in range(100)} | toxic
    expected |= {
        200: SHARED_LINE,
        201: f"own words\n{SHARED_LINE} more",
        202: SHARED_LINE,
    }
    expected |= {
        300: STORY,
        301: STORY.upper(),
        400: f"{prose(400, 40)} {ITEM}",
        500: None,
        501: "",
        None: "no id",
    }
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(160)]
    data_dir = write_corpus(
        spark, tmp_path, [*expected.items(), (0, expected[0])], labels
    )

    docs_df = read_table(spark, data_dir, "documents")
    input_dtypes = docs_df.dtypes
    duplicate_rows = [(0, expected[0])]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic, [202], [301, 501], [400]]
    ):
        docs_df = store(stage(spark, docs_df, data_dir), name)
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids
        }
        if name == "line_dedup":
            expected[201] = "own words"
        elif name == "simhash_near_dedup":
            duplicate_rows = []
        assert docs_df.dtypes == input_dtypes
        assert sorted_tuples(
            docs_df.select("doc_id", "text").collect()
        ) == sorted_tuples([*expected.items(), *duplicate_rows])
    assert docs_df.filter("doc_id = 201").first().n_chars == len("own words")

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).select(
        "doc_id", "ids"
    )
    assert dict(encoded_df.collect()) == {
        doc_id: tokenizer.encode(text or "").ids for doc_id, text in expected.items()
    }


def test_decontamination_removes_partial_item_left_by_line_dedup(spark, tmp_path):
    first_line = prose(-4, 9)
    second_line = prose(-5, 14)
    item = f"{first_line}\n{second_line}"
    clean = {doc_id: prose(1_000 + doc_id, 30) for doc_id in range(40)}
    # "grobnak" is an insult made up for the test.
    toxic = {doc_id: f"{prose(1_000 + doc_id, 30)} grobnak" for doc_id in range(40, 80)}
    contaminated = {doc_id: f"{prose(doc_id, 40)} {item}" for doc_id in (200, 201)}
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic]
    data_dir = write_corpus(
        spark, tmp_path, (clean | toxic | contaminated).items(), labels, item
    )

    docs_df = read_table(spark, data_dir, "documents")
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, data_dir), name)
        texts_by_stage[name] = dict(docs_df.select("doc_id", "text").collect())
    assert texts_by_stage["simhash_near_dedup"] == clean | contaminated | {
        201: f"{prose(201, 40)} {first_line}"
    }
    assert texts_by_stage["decontamination"] == clean


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert (result_df.columns, result_df.count()) == (["doc_id", "ids", "n_tokens"], 0)
