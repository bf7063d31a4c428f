"""Tests for license scanning, using the sample data and synthetic notices."""

import re
import textwrap
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from tapehouse.llm import queries
from tapehouse.llm.licenses.scanning import scan_licenses
from tapehouse.llm.licenses.training import train_license_model
from tests.llm.corpus import (
    assert_clashing_columns_passed_through,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import physical_plan, collect_rows

SAMPLE_NOTICES = {
    "Apache License": "apache",
    "CC BY-NC": "cc-by-nc",
    "GNU General Public": "gpl",
    "MIT License": "mit",
    "All rights reserved": "proprietary",
}
# None of these texts appears in the training examples.
UNSEEN_NOTICES = {
    "You can use this library under the MIT licence, as long as you keep this note.": "mit",
    "Copyright 2020 Example Ltd. Made available under Apache License 2.0": "apache",
    "Photo by A. Person (CC BY-SA 3.0), cropped": "cc-by-sa",
    "Our data are shared under a Creative Commons Attribution 4.0 licence": "cc-by",
    "Course notes, CC BY-NC-ND 2.5": "cc-by-nc",
    "Covered by the GNU Lesser General Public License v3": "lgpl",
    "The server falls under the GNU AFFERO GENERAL PUBLIC LICENSE": "agpl",
    "Free software according to the GNU General Public License, v2 or later": "gpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "Redistribution and use in source and binary forms, with or without": "bsd",
    "(c) 2024 Example Corp - ALL RIGHTS RESERVED": "proprietary",
    "To the extent possible, waived through CC0 1.0": "public-domain",
    "My fishing license expired under the old law.": "unknown",
    "Apache helicopters were seen by the general public.": "unknown",
    "Er kam mit dem Zug, alle Plätze waren reserviert.": "unknown",
    "The software was released in version 3 last week.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        documents(spark, [(1, None), (None, random_text(1)), (2, "MIT License")])
    )


def test_detects_sample_notices_without_false_positives(
    spark, sample_dir, sample_documents
):
    result_df = queries.document_licenses(spark, sample_dir)
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "RDD")
        if keyword in physical_plan(result_df)
    ]
    assert {row["doc_id"]: row["families"] for row in collect_rows(result_df)} == {
        row["doc_id"]: [
            family for phrase, family in SAMPLE_NOTICES.items() if phrase in row["text"]
        ]
        for row in sample_documents
    }


def test_classifies_unseen_notices(spark, model):
    scanned_df = scan_licenses(documents(spark, enumerate(UNSEEN_NOTICES)), model)
    assert {
        row["text"]: row["license"] for row in collect_rows(scanned_df)
    } == UNSEEN_NOTICES


HEADERS = {
    "Creative Commons Attribution NonCommercial 4.0": ["cc-by-nc"],
    "Released under the MIT License.": ["mit"],
    "Copyright 2020 The Authors. All rights reserved. Use of this source code is governed by a "
    "BSD-style license that can be found in the LICENSE file.": ["bsd"],
    "Copyright (c) Example Corp. All rights reserved. Licensed under the MIT License.": [
        "mit"
    ],
    "Copyright 2019 Example Inc. All Rights Reserved. Licensed under the Apache License, Version "
    '2.0 (the "License"); you may not use this file except in compliance with it.': [
        "apache"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "mpl"
    ],
    "Copyright 2021 Example Ltd. All rights reserved.": ["proprietary"],
    "Photo: A. Person, CC BY 4.0": ["cc-by"],
    "Please send me a cc by Friday.": [],
    "This file is not released under the MIT License.": [],
    "Our fonts are not licensed under the GNU General Public License.": [],
}


def test_header_classification_is_independent_of_line_wrapping(spark, model):
    expected = {
        "\n".join(
            prefix + line for line in textwrap.wrap(text, width, break_long_words=False)
        ): families
        for text, families in HEADERS.items()
        for width in (*range(5, 100), 999)
        for prefix in ("", "// ")
    }
    actual = collect_rows(scan_licenses(documents(spark, enumerate(expected)), model))
    assert {row["text"]: row["families"] for row in actual} == expected
    assert all([row["license"]] == (row["families"] or ["unknown"]) for row in actual)


def test_license_grant_overrides_all_rights_reserved_but_not_explicit_restriction(
    spark, model
):
    grant = "\n\nReleased under the MIT License."
    rows = [
        (1, f"All rights reserved.{grant}"),
        (2, f"Proprietary and confidential.{grant}"),
    ]
    actual = collect_rows(
        scan_licenses(documents(spark, rows), model).orderBy("doc_id")
    )
    assert [row["families"] for row in actual] == [["mit"], ["mit", "proprietary"]]


def reference_ngrams(text):
    def chain_hash(*values):
        state = 42
        for value in values:
            state = xxhash.xxh64_intdigest(value, state)
        return state.to_bytes(8, "little")

    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    hashes = [chain_hash(word.encode()) for word in words]
    ngrams = {*hashes, *(chain_hash(*pair) for pair in pairwise(hashes))}
    return {int.from_bytes(ngram, "little", signed=True) for ngram in ngrams}


def test_scores_match_numpy_reference(spark, model):
    for row in collect_rows(
        scan_licenses(documents(spark, enumerate([*UNSEEN_NOTICES, *HEADERS])), model)
    ):
        known_ngrams = reference_ngrams(row["text"]) & model.weights.keys()
        exp_logits = np.exp(
            np.sum([model.bias, *map(model.weights.get, known_ngrams)], axis=0)
        )
        expected = model.classes[exp_logits.argmax()], pytest.approx(
            exp_logits.max() / exp_logits.sum(), abs=1e-6
        )
        actual = [
            (notice["family"], notice["probability"]) for notice in row["notices"]
        ]
        assert actual == ([expected] if exp_logits.argmax() else [])


def test_probability_ties_resolve_to_last_family_alphabetically(spark, model):
    saturated_model = replace(
        model,
        weights={
            ngram: [99 * w for w in weights] for ngram, weights in model.weights.items()
        },
    )
    rows = [(1, "MIT License\n\nBSD License"), (2, "BSD License\n\nMIT License")]
    for row in collect_rows(scan_licenses(documents(spark, rows), saturated_model)):
        assert [notice["probability"] for notice in row["notices"]] == [1, 1]
        assert row["license"] == "mit"


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    text = (
        "Redistribution of source code in binary forms is permitted with a disclaimer"
    )
    (row,) = collect_rows(scan_licenses(documents(spark, [(1, text)]), model))
    assert [(notice["family"], notice["confirmed"]) for notice in row["notices"]] == [
        ("bsd", False)
    ]
    assert (row["license"], row["families"]) == ("unknown", [])


def test_handles_edge_case_rows(spark, model):
    dual_license_text = (
        f"{random_text(1)}\n\nReleased under the MIT License.\nLicensed under the GPL."
    )
    long_text = f"{random_text(2, 100_000)} Licensed under CC BY 4.0."
    rows = [
        (1, None),
        (2, ""),
        (3, dual_license_text),
        (3, dual_license_text),
        (3, random_text(3)),
        (None, long_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "license", "notices")
    actual = collect_rows(scan_licenses(docs_df, model))
    assert (
        sorted(row["families"] for row in actual)
        == [[]] * 3 + [["cc-by"]] + [["gpl", "mit"]] * 2
    )
    notices = next(row["notices"] for row in actual if row["text"] == dual_license_text)
    lines = list(enumerate(filter(None, dual_license_text.split("\n"))))
    assert [(notice["paragraph"], notice["text"]) for notice in notices] == lines[1:]
    assert_clashing_columns_passed_through(actual)


def test_training_and_scanning_handle_empty_corpus(spark):
    empty_df = documents(spark, [])
    assert collect_rows(scan_licenses(empty_df, train_license_model(empty_df))) == []
