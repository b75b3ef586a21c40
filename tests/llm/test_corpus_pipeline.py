import random

import corpus_pipeline
from lendflow.llm.corpus import stored
from tests.llm.corpora import make_corpus
from tests.support.tables import read_records


def test_each_filter_stage_removes_its_injected_document(spark, data_dir):
    source = str(data_dir / "sf0.01")
    texts = {doc["doc_id"]: doc["text"] for doc in read_records(source, "documents")}
    labels = read_records(source, "labels")
    high_quality_docs = [
        texts[label["doc_id"]].split() for label in labels if label["quality"]
    ]
    low_quality_text = max(
        (texts[label["doc_id"]] for label in labels if not label["quality"]), key=len
    )
    # Generate clean documents by shuffling the words of high-quality ones, 60 words per line.
    rng, clean_texts = random.Random(0), []
    for words in [words for words in high_quality_docs if 200 < len(words) < 600][:12]:
        rng.shuffle(words)
        lines = (
            " ".join(words[start : start + 60]) for start in range(0, len(words), 60)
        )
        clean_texts.append("\n".join(f"{line.rstrip('.,')}." for line in lines))
    benchmark_text = read_records(source, "benchmark")[0]["text"]
    injected_texts = [
        low_quality_text,
        clean_texts[0].replace(" ", "  "),
        f"{clean_texts[1]} More.",
        f"{clean_texts.pop()}\n{benchmark_text}",
    ]
    rows = [
        (doc_id, text, "ab"[doc_id % 2])
        for doc_id, text in enumerate(clean_texts + injected_texts)
    ]

    docs = make_corpus(spark, rows, "source string")
    columns = docs.columns
    expected_ids = set(range(len(rows)))
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for injected_id, (name, stage) in enumerate(filter_stages, len(clean_texts)):
        docs = stored(stage(spark, docs, source))
        expected_ids.remove(injected_id)
        assert docs.columns == columns
        assert sorted(row.doc_id for row in docs.collect()) == sorted(
            expected_ids
        ), name
    mixed = mix_stage(spark, docs, source).collect()
    sampled_ids = {
        name: [row.doc_id for row in mixed if row.source == name] for name in "ab"
    }
    assert (
        len(sampled_ids["a"]) < 6
        and len(sampled_ids["b"]) > len(set(sampled_ids["b"])) == 5
    )


def test_pipeline_outputs_one_id_per_text(spark, small_source):
    mixed = corpus_pipeline.run(spark, small_source)
    assert mixed.columns == list(read_records(small_source, "documents")[0])
    id_count, text_count = mixed.selectExpr(
        "count(DISTINCT doc_id)", "count(DISTINCT text)"
    ).first()
    assert 50 < id_count == text_count < 200


def test_stages_handle_empty_input(spark, small_source):
    docs = make_corpus(spark, [], "source string")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_source).isEmpty(), name
