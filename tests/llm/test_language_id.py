import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablemend.errors import DataError
from tablemend.llm.language_id import fit_language_model, identify_languages
from tablemend.llm.queries import document_languages
from tablemend.llm.sampling import is_held_out
from tests.llm.support import (
    assert_colliding_columns_preserved,
    collect_column,
    make_documents,
    generate_text,
    read_parquet_rows,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows

# Synthetic languages. "sr" is written in two scripts, Latin and Cyrillic.
LANGUAGE_SYLLABLES = [
    ("ka", "ka lo mi ne su"),
    ("zh", "zhu wen xia qo yü"),
    ("sr", "dra vić pro gje"),
    ("sr", "дра вић про гје"),
]


def make_labelled_texts(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, rng.randint(10, 80), syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES * 40
    ]
    rows += [(None, "ka"), ("123", "digits"), ("qqq", None), rows[0]]
    return fit_language_model(with_colliding_columns(make_labelled_texts(spark, rows)))


def test_each_script_of_a_language_has_a_separate_centroid(model):
    rng = random.Random(2)
    assert set(model.languages) == {"ka", "zh", "sr"}
    for lang, syllables in LANGUAGE_SYLLABLES * 10:
        nearest, score, rejected, accepted = model.guess(
            generate_text(rng, 60, syllables).upper()
        )
        assert (nearest, rejected, accepted) == (lang, False, lang)
        assert 0.9 < score <= 1


def test_unknown_language_is_rejected(model):
    for text in (
        "Αυτό είναι ένα ελληνικό κείμενο",
        "the quick brown fox jumps over the lazy dog",
    ):
        nearest, _, rejected, accepted = model.guess(text)
        assert nearest in model.languages and (rejected, accepted) == (True, "und")


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(3)
    texts = [
        None,
        "",
        "12 ?! 🙂 \u0301",
        "1 " * 500_000 + generate_text(rng, 40, LANGUAGE_SYLLABLES[1][1]),
        "kalo mine",
        "kalo mine",
    ]
    rows = (
        identify_languages(with_colliding_columns(make_documents(spark, texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row.language) for row in rows[:3]] == [("und", 0.0, True, "und")] * 3
    assert [row.language.nearest for row in rows[3:]] == ["zh", "ka", "ka"]
    assert_colliding_columns_preserved(rows)


def test_prediction_is_independent_of_chunk_size(model, monkeypatch):
    text = generate_text(random.Random(4), 50).replace("a ", "a,  ")
    expected = model.guess(text)
    for chunk_size in (1, 2, 7):
        monkeypatch.setattr("tablemend.llm.language_id.CHARACTERS_AT_ONCE", chunk_size)
        assert model.guess(text) == expected


def reference_features(text: str) -> Counter:
    """Count hashed character 1-, 2- and 3-grams of the lowercased words, joined and padded with single spaces."""

    def hash_ngram(ngram: str) -> int:
        value = 0
        for char in ngram:
            value = (value // 128 + value + ord(char)) * 0x9E3779B1 % 2**32
        return value >> 17

    normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    ngrams = (
        normalized[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(normalized) - size + 1)
    )
    return Counter(hash_ngram(ngram) for ngram in ngrams if ngram != " ")


def test_scores_match_tf_idf_cosine_similarity(spark):
    rng = random.Random(5)
    rows = [
        (generate_text(rng, 20, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES[:3] * 8
    ]
    doc_freqs = Counter(
        feature for text, _ in rows for feature in reference_features(text)
    )

    def l2_normalize(weights: dict) -> Counter:
        return Counter(
            {
                feature: weight / math.hypot(*weights.values())
                for feature, weight in weights.items()
            }
        )

    def vectorize(text: str) -> Counter:
        counts = reference_features(text).items()
        return l2_normalize(
            {
                f: math.sqrt(n) * (1 + math.log((len(rows) + 1) / (doc_freqs[f] + 1)))
                for f, n in counts
            }
        )

    vectors_by_lang = {
        lang: [vectorize(text) for text, label in rows if label == lang]
        for lang, _ in LANGUAGE_SYLLABLES[:3]
    }
    centroids = {
        lang: l2_normalize(sum(vectors, Counter()))
        for lang, vectors in vectors_by_lang.items()
    }
    model = fit_language_model(
        make_labelled_texts(spark, rows), centroids_per_language=1
    )
    for text in (
        "Kalo, 12 zhuwen!",
        "a",
        *(generate_text(rng, 9, "ka lo zhu yü dra vić") for _ in range(20)),
    ):
        cosines = {
            lang: sum(centroid[f] * weight for f, weight in vectorize(text).items())
            for lang, centroid in centroids.items()
        }
        assert model.guess(text)[:2] == (
            max(cosines, key=cosines.get),
            pytest.approx(max(cosines.values()), abs=1e-5),
        )


def test_exceeding_max_centroids_raises(spark):
    with pytest.raises(DataError, match="max_centroids=7"):
        fit_language_model(
            make_labelled_texts(spark, [("one", "a"), ("other", "b")]), max_centroids=7
        )


def test_held_out_labels_do_not_affect_predictions(spark, small_tables, tmp_path):
    documents = spark.read.parquet(f"{small_tables}/documents.parquet")
    relabelled_df = documents.withColumn(
        "lang", F.when(is_held_out(), "wrong").otherwise(F.col("lang"))
    )
    relabelled_df.drop("source").write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        document_languages(spark, str(tmp_path))
    ) == collect_sorted_rows(document_languages(spark, small_tables))


def test_ties_resolve_to_first_language_in_sort_order(spark):
    assert (
        fit_language_model(
            make_labelled_texts(spark, [("same words", "b"), ("Same words!", "a")])
        ).guess("same")[0]
        == "a"
    )


def test_empty_tables(spark, model):
    assert identify_languages(make_documents(spark, []), model).collect() == []
    empty_model = fit_language_model(make_labelled_texts(spark, []))
    assert collect_column(
        identify_languages(make_documents(spark, ["word"]), empty_model),
        "language.nearest",
    ) == ["und"]


def test_held_out_accuracy(spark, medium_tables):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(medium_tables, "documents")
    }
    rows = document_languages(spark, medium_tables).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        key: zlib.crc32(b"%d" % key) % 5 == 0 for key in labels
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)
