"""Every operator on nulls, empty and very long texts, ties, repeated rows, empty tables
and extra columns whose names clash with its own."""

import pytest
from pyspark.sql import functions as F

from valuator.llm import (
    alignment, counts, credentials, exact, language, mixing, pages, passages, quality, search, simhash, tokenization, toxicity,
)
import corpus_pipeline

LONG = "word " * 3000 + "x" * 200_000
TEXTS = [None, "", " \n\t ", "one", LONG, "same text here\nand there", "same text here\nand there", "é 中   🙂"]
CLASHES = ["size", "label", "key", "hash", "print", "n", "kept", "text_hash", "words", "taken", "ids", "number", "score"]

OPERATORS = {
    "exact": exact.exact_duplicates,
    "near": simhash.near_duplicates,
    "mixture": mixing.mixture,
    "mixed": mixing.mixed_documents,
    "quality": quality.judged,
    "good": quality.good_documents,
    "secrets": credentials.secret_report,
    "passages": passages.without_repeated_passages,
    "counts": counts.token_counts,
    "codec": tokenization.token_digests,
    "toxicity": lambda d: toxicity.scored(d, toxicity.ToxicityModel(["idiot"], [3.0, 1.0], [-2.0, 1.0, 0.1, 1.0])),
    "pages": lambda d: pages.extracted(d, "text", "main"),
    "search": lambda d: search.ranked(d, d, item_col="doc_id"),
    "language": lambda d: language.scored(d, F.col("doc_id") != 3),
    "alignment": lambda d: alignment.token_links(d)[0],
}
DROPS_ROWS = {"mixed", "good", "search"}


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 3 == 0 else "s", 1) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "s", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    return df.select("*", *[F.lit("other").alias(c) for c in CLASHES])


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_a_row_for_every_odd_row(odd, name):
    rows = OPERATORS[name](odd).collect()
    assert name in DROPS_ROWS or len(rows) == len(TEXTS) + 1


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_an_empty_result(odd, name):
    assert OPERATORS[name](odd.where("false")).count() == 0


def test_pipeline_runs_on_odd_rows(spark, odd, tmp_path):
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "source", "n_tokens", "ids", "decoded_sha256"]


def test_encoded_texts_decode_to_themselves(spark, odd):
    out = corpus_pipeline.encode_texts(spark, odd, "").select("doc_id", "decoded_sha256")
    want = odd.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256))
    assert sorted(out.collect()) == sorted(want.collect())


def test_one_row_of_each_group_reaches_the_mix_once(spark):
    """Repeated rows do not multiply, and rows without an id stay."""
    def text(word):
        return " ".join(f"{word}{i}" for i in range(64))

    rows = [(1, text("a"), "s")] * 5 + [(1, text("b"), "s"), (None, text("c"), "s"), (None, text("d"), "s"),
                                        (None, text("a"), "s"), (2, text("e"), "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, df, "")
    assert sorted(r.text[0] + str(r.doc_id) for r in kept.collect()) == ["a1", "b1", "cNone", "dNone", "e2"]
    for docs in (df, kept):
        taken = sum(r.taken for r in mixing.mixture(docs).collect())
        assert sum(len(r.text.split()) for r in mixing.mixed_documents(docs).collect()) == taken == 96 * docs.count()


def test_training_without_labels_gives_a_model_without_stems(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.train(odd, labels).stems == []
