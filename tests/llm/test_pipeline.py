"""Test the pipeline on synthetic cases and every query on empty tables."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from tests.llm.corpus import (
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows
from tillmark.llm import queries
from tillmark.sources.inputs import read_table
from tillmark.sources.scratch import materialize

EXPECTED_SCHEMAS = {
    queries.near_duplicate_documents: "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint",
    queries.benchmark_contamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.document_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    queries.documents_without_repeated_lines: "doc_id:bigint,n_lines:bigint,n_removed:bigint,text:string",
    queries.near_duplicate_embeddings: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.document_toxicity: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.document_quality: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.document_token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    corpus_pipeline.run: "doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint,shard:int,slot:bigint",
}


def test_empty_tables_return_empty_results_with_expected_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path)

    def assert_empty_result(query):
        result = query(spark, data_dir)
        assert (
            result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
            and result.collect() == []
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(assert_empty_result, EXPECTED_SCHEMAS))


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    rng = random.Random(15)
    benchmark_item = generate_text(rng, 30)
    clean = [generate_text(rng, 150) for _ in range(300)] + [
        None,
        "",
        f"{generate_text(rng, 5000)} {benchmark_item}",
    ]
    # The two nonsense words are placeholders for toxic terms.
    toxic = [
        f"{generate_text(rng, 50)} blorch {generate_text(rng, 50)} wuxx"
        for _ in range(40)
    ]
    duplicates = [
        clean[0],
        clean[1].replace(" ", "\n"),
        make_near_duplicate(rng, clean[2], 1),
    ]
    contaminated = [f"{generate_text(rng, 100)} {benchmark_item}"]
    texts = clean + contaminated + duplicates + toxic
    data_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": n, "text": text, "source": ("a", "b", None)[n % 3]}
            for n, text in enumerate(texts)
        ],
        labels=[
            {"doc_id": n, "toxic": int(text in toxic)} for n, text in enumerate(texts)
        ],
        benchmark=[(1, benchmark_item)],
    )

    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage.append(
            sorted(doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id"))
        )
    assert ids_by_stage[:3] == [
        list(range(len(clean) + remaining))
        for remaining in (len(contaminated + duplicates), len(contaminated), 0)
    ]
    assert ids_by_stage[3] == ids_by_stage[4] and set(ids_by_stage[3]) <= set(
        ids_by_stage[2]
    )
    assert {Counter(ids_by_stage[3])[n] for n in range(0, len(clean), 3)} == {2}
    assert docs.columns == [*columns, "shard", "slot"] and len(
        set(collect_sorted_rows(docs, "shard", "slot"))
    ) == len(ids_by_stage[4])
