"""Test the pipeline end to end on a corpus with injected defects, and every corpus query on empty tables."""

import inspect
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from cartonledger.llm import queries
from cartonledger.llm.encoding import Encoder
from cartonledger.llm.guessing import cheapest_segmentation
from cartonledger.llm.textcnn import TextCnn
from cartonledger.runtime import save
from tests.llm.corpus import documents, replace_random_words, generate_words
from tests.support.tables import collect_sorted

FOOTER = "ka lo ka mi ka"


def write_corpus(spark, output_dir, rows=(), labels=(), items=()):
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(
            labels, "doc_id BIGINT, quality INT, toxic INT"
        ),
        "benchmark": spark.createDataFrame(items, "item_id BIGINT, text STRING"),
        "pages": spark.createDataFrame([], "page_id BIGINT, url STRING"),
        "embeddings": spark.createDataFrame(
            [], "vec_id BIGINT, embedding ARRAY<FLOAT>"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = Random(1)

    def generate_short_words(length):
        return [word for word in generate_words(rng, 4 * length) if len(word) == 2][
            :length
        ]

    base = generate_short_words(150)
    benchmark_item = generate_short_words(25)
    rows = [
        (n, " ".join(generate_words(rng, 100)) + f"\n{FOOTER}" * (n % 2))
        for n in range(100)
    ]
    injected_docs = {
        100: None,
        101: "",
        102: "zz## qq$$ " * 40,
        103: " ".join(generate_short_words(80) + benchmark_item),
    }
    injected_docs |= dict.fromkeys(range(105, 115), " ".join(base))
    injected_docs |= {
        104: " ".join(generate_short_words(30_000)),
        115: " ".join(replace_random_words(rng, base, 1)),
    }
    rows += [
        *injected_docs.items(),
        (116, " ".join(generate_short_words(50)), None, None),
        (None, " ".join(generate_short_words(50))),
        rows[1],
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, 1, 0) for n in range(100)],
        [(0, " ".join(benchmark_item))],
    )

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(save(stage(spark, results[-1], data_dir), f"{tmp_path}/{name}"))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    quality_ids, stripped_ids, deduplicated_ids, decontaminated_ids = (
        [n for (n,) in collect_sorted(result, "doc_id")] for result in results[1:-1]
    )
    assert quality_ids == stripped_ids == [0, 1, *range(1, 100), *range(103, 117)]
    assert deduplicated_ids == [*range(100), 103, 104, 105, 116]
    assert decontaminated_ids == [n for n in deduplicated_ids if n != 103]
    expected_texts = {
        row[0]: row[1] and row[1].removesuffix(f"\n{FOOTER}") for row in rows
    }
    cleaned = collect_sorted(results[-2], "doc_id", "text", "n_chars", "box")
    assert cleaned == [
        (n, expected_texts[n], len(expected_texts[n]), "extra")
        for n in decontaminated_ids
    ]
    assert {n for (n,) in collect_sorted(results[-1], "doc_id")} == set(
        decontaminated_ids
    )


def test_all_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    functions = [
        function for _, function in inspect.getmembers(queries, inspect.isfunction)
    ]
    entry_points = [
        corpus_pipeline.run,
        *(
            query
            for query in functions
            if "sf_dir" in inspect.signature(query).parameters
        ),
    ]
    data_dir = write_corpus(spark, tmp_path)
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda query: query(spark, data_dir).collect(), entry_points)
        ) == [[]] * len(entry_points)
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


@pytest.mark.parametrize("query", [queries.boilerplate_lines, queries.benchmark_leaks])
def test_native_queries_do_not_serialize_python_code(
    spark, sample_dir, monkeypatch, query
):
    monkeypatch.delattr(cloudpickle, "dumps")
    assert (
        query(spark, sample_dir).toArrow().num_rows
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )


def test_executor_code_unpickles_without_package_installed(tmp_path, tokenizer_dir):
    executor_objects = [
        Encoder(str(tokenizer_dir / "byte_bpe_50k.json")),
        TextCnn,
        cheapest_segmentation,
    ]
    command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        command, input=cloudpickle.dumps(executor_objects), cwd=tmp_path, check=True
    )
