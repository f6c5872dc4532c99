import math
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from meterline.llm import queries
from meterline.llm.license_texts import TEMPLATES
from meterline.llm.licenses import scan_licenses
from tests.llm.support import collect_row_counts, generate_text, read_table_rows

SCHEMA = "doc_id bigint, path string, text string"


def get_license_text(license_id):
    return max(
        (text for template_id, text in TEMPLATES if template_id == license_id), key=len
    )


def make_license_header(license_id):
    return textwrap.indent(
        f"Copyright 2020 Ann\nAll rights reserved.\n\n{textwrap.fill(get_license_text(license_id))}",
        "# ",
    )


def create_files_df(spark, rows):
    return spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )


def test_detects_notices_in_sample_documents_without_false_positives(
    spark, medium_data
):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    docs_df = queries.load_texts(spark, medium_data).withColumn(
        "path", col("doc_id").cast("string")
    )
    detected_licenses = dict(
        scan_licenses(docs_df).select("doc_id", "license").collect()
    )
    for doc_id, text in read_table_rows(medium_data):
        assert detected_licenses[doc_id] in (
            [
                license_id
                for phrase, license_id in license_by_phrase.items()
                if phrase in text
            ]
            or [None]
        )


def test_detects_every_license_from_wrapped_header(spark):
    license_ids = sorted({license_id for license_id, _ in TEMPLATES})
    rows = [
        (
            license_id,
            f"{make_license_header(license_id)}\n{generate_text(license_id, 300)}",
        )
        for license_id in license_ids
    ]
    assert collect_row_counts(
        scan_licenses(create_files_df(spark, rows)), "path", "own_license"
    ) == Counter(zip(license_ids, license_ids))


def test_files_inherit_from_nearest_license_file(spark):
    cases = [
        ("a/LICENSE", get_license_text("MIT"), "MIT", "a/LICENSE"),
        ("a/main.py", generate_text(1, 50), "MIT", "a/LICENSE"),
        ("/a//deep/./er/x.py", None, "MIT", "a/LICENSE"),
        (
            "a/own.py",
            f"{generate_text(2, 200_000)}\nLicensed under the ISC License.",
            "ISC",
            "a/own.py",
        ),
        (
            "a/vendor/COPYING.txt",
            get_license_text("GPL-3.0"),
            "GPL-3.0",
            "a/vendor/COPYING.txt",
        ),
        *[("a/vendor/lib/y.c", "", "GPL-3.0", "a/vendor/COPYING.txt")] * 2,
        ("a/closed/licence", "Ask Ann first.", None, "a/closed/licence"),
        ("a/closed/z.c", "int z;", None, "a/closed/licence"),
        ("ab/outside.py", "pass", None, None),
        ("", "pass", None, None),
        (None, "pass", None, None),
    ]
    files_df = create_files_df(spark, [case[:2] for case in cases]).withColumns(
        {"license": lit(1), "folder": lit(None)}
    )
    expected = [
        (path, license_id, source_path, license_id is not None and source_path != path)
        for path, _, license_id, source_path in cases
    ]
    assert collect_row_counts(
        scan_licenses(files_df), "path", "license", "source_path", "inherited"
    ) == Counter(expected)


def test_similarity_is_tf_idf_cosine_over_all_files(spark):
    templates = [("open", "use it and share it"), ("closed", "do not share")]
    texts = ["use it, use it and share", "share", "not it", "unrelated"]
    term_counts = {
        text: Counter(re.findall(r"\w+", text)) for text in [*texts, templates[0][1]]
    }

    def compute_tf_idf(text):
        doc_freq = {
            term: sum(term in term_counts[doc] for doc in texts)
            for term in term_counts[text]
        }
        return {
            term: (1 + math.log(n)) * (1 + math.log(5 / (1 + doc_freq[term])))
            for term, n in term_counts[text].items()
        }

    doc_vector = compute_tf_idf(texts[0])
    template_vector = compute_tf_idf(templates[0][1])
    cosine = (
        sum(doc_vector[term] * template_vector[term] for term in doc_vector)
        / math.hypot(*doc_vector.values())
        / math.hypot(*template_vector.values())
    )
    row = (
        scan_licenses(
            create_files_df(spark, [(text, text) for text in texts]), templates
        )
        .filter("doc_id = 0")
        .first()
    )
    assert (row.license, row.similarity) == ("open", pytest.approx(cosine))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_files_df(spark, [])).collect() == []
