"""The packed output reflects every pipeline stage. The toxic term is synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    edited,
    make_dataframe,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def write_tables(spark, data_dir, documents, labels, benchmark):
    tables = {
        "documents": with_conflicting_columns(
            make_dataframe(spark, documents, DOCUMENT_SCHEMA)
        ),
        "labels": make_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_dataframe(spark, benchmark, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"].columns


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    item, texts = generate_text("item", 30), {
        n: generate_text(n, 80) for n in range(200)
    }
    texts |= {n: f"{texts[n]} snarkle snarkle" for n in range(0, 200, 5)}
    texts |= {
        201: texts[1],
        202: edited(texts[2], 0, 1),
        203: f"{texts[3]} {edited(item, 0, 3)}",
    }
    texts |= {204: None, 205: "", None: generate_text("nameless", 80)}
    rows = [(n, text, ("a", "b", "a", None)[(n or 0) % 4]) for n, text in texts.items()]
    labels = [(n, int(n % 5 == 0)) for n in range(150)]
    columns = write_tables(spark, tmp_path, rows + rows[6:8], labels, [(1, item)])

    packs = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in stage_names[:-1]
    ]
    assert all(df.columns == columns for df in stage_outputs)
    non_toxic, deduplicated, decontaminated, mixed = (
        Counter(x.doc_id for x in df.collect()) for df in stage_outputs
    )
    assert non_toxic == Counter([*texts, 6, 7]) - Counter(range(0, 200, 5))
    assert deduplicated == non_toxic - Counter([6, 7, 201, 202])
    assert decontaminated == deduplicated - Counter([203])
    assert set(mixed) < set(decontaminated) and max(mixed.values()) in (2, 3)
    assert Counter(doc_id for row in packs for doc_id in row.doc_ids) == mixed


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
