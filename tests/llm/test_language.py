import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr, lit

from loanloom.llm import jobs
from loanloom.llm.corpus import sample_labelled_documents
from loanloom.llm.language import (
    FrequencyTable,
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.helpers import collect_sorted_by_id, make_documents_df, make_labels_df

# Synthetic training sentences.
TRAINING = [
    ("en", "the children were walking and singing through the morning"),
    ("de", "die kinder gingen durch die lichtung und suchten die richtung"),
    ("ru", "дети шли через лес и пели песни"),
    (None, "ignored ignored"),
    ("xx", None),
    ("yy", "123"),
]


def train(spark, rows):
    docs = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, lang string, text string",
    )
    return train_language_model(docs.withColumn("label", lit("extra")))


def test_identifies_language_for_known_words_unseen_words_and_edge_cases(spark):
    model = train(spark, TRAINING)
    cases = {
        "The children": "en",
        "throwing": "en",
        "Dichtung": "de",
        "песня": "ru",
        "die " * 50_000: "de",
    }
    cases |= {
        "ing" * 20_000: "en",
        None: "und",
        "": "und",
        "12 + 3 😀": "und",
        "\u0301": "und",
    }
    rows = collect_sorted_by_id(
        identify_languages(make_documents_df(spark, list(cases)), model)
    )
    assert model.languages == ["de", "en", "ru"]
    assert [row.lang_pred for row in rows] == list(cases.values())
    assert all(
        1 / 3 < row.score <= 1 if row.lang_pred != "und" else row.score == 0
        for row in rows
    )

    rows = identify_languages(
        make_documents_df(spark, ["漢字"] * 3, [1, 1, None]), model
    ).collect()
    assert (
        len(rows) == 3
        and len({row[1:] for row in rows}) == 1
        and rows[0].lang_pred in model.languages
    )
    assert identify_languages(make_documents_df(spark, []), model).count() == 0


def test_backs_off_from_words_to_progressively_shorter_ngrams():
    def make_biased_table(token: str, lang_index: int):
        return FrequencyTable(
            pa.array([token] * 3),
            np.arange(3),
            np.where(np.arange(3) == lang_index, 0.3, 0.001),
        )

    model = LanguageModel(
        ["a", "b", "c"],
        {
            1: make_biased_table("x", 0),
            3: make_biased_table("xyz", 1),
            0: make_biased_table("xyzx", 2),
        },
    )
    assert model.classify(pa.array(["xyzx", "xxyzxx", "xx", "q"])).field(
        "lang_pred"
    ).to_pylist() == list("cbaa")


def test_predicts_undetermined_with_empty_training_set(spark):
    assert [
        row[1:]
        for row in identify_languages(
            make_documents_df(spark, ["text"]), train(spark, [])
        ).collect()
    ] == [("und", 0)]


def test_sample_is_bounded_and_keeps_all_rare_label_rows(spark):
    labels = [0] * 3000 + [1] * 5 + [None]
    docs = make_documents_df(spark, [f"text {n}" for n in range(len(labels))])
    rows = sample_labelled_documents(docs, make_labels_df(spark, labels), 100).collect()
    assert len(rows) == 100 and sum(row.label for row in rows) == 5
    assert round(sum(row.weight for row in rows)) == 3005


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, corpus_dir, corpus, tmp_path
):
    rows = collect_sorted_by_id(jobs.language_predictions(spark, corpus_dir))
    assert (
        np.mean(
            [
                row.lang_pred == doc["lang"]
                for row, doc in zip(rows, corpus, strict=True)
                if row.held_out
            ]
        )
        > 0.97
    )

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    mislabelled_df = docs.withColumn(
        "lang", expr("IF(crc32(string(doc_id)) % 4 = 2, 'wrong', lang)")
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_by_id(jobs.language_predictions(spark, str(tmp_path))) == rows
